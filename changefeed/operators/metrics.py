"""Watching records as they pass, without changing them.

Counts are attached to the plan with ``observe``: a batch job reads them
from an ``Observation`` after its action, a streaming query from each
micro-batch's progress (``lastProgress['observedMetrics']``). Only counts
are reported, never field values such as card numbers or documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def count_where(name: str, cond: Column) -> Column:
    """A named count of the records matching ``cond``."""
    return F.count(F.when(cond, 1)).alias(name)


def tap(df: DataFrame, name: str, *metrics: Column) -> tuple[DataFrame, Observation | None]:
    """Attach ``metrics`` (aggregate columns) to ``df`` under ``name``.

    Returns the same rows and, for a batch DataFrame, the ``Observation``
    holding the values once an action has run; for a stream the values are
    in the query progress and the second item is None.
    """
    metrics = metrics or (F.count(F.lit(1)).alias("records"),)
    if df.isStreaming:
        return df.observe(name, *metrics), None
    obs = Observation(name)
    return df.observe(obs, *metrics), obs
