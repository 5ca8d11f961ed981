"""Data-quality checks over any table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.functions.documents import document_class


def audit_documents(df: DataFrame, column: str, by: Sequence[str], scheme: str) -> DataFrame:
    """Count ``valid``, ``invalid`` and ``malformed`` documents in ``column``
    per group of ``by`` columns, under check-digit ``scheme`` ('sample' or
    'official'). Nothing is filtered: every row lands in one count."""
    cls = document_class(F.col(column), scheme)
    return df.groupBy(*by).agg(
        *[F.count(F.when(cls == k, 1)).alias(k) for k in ("valid", "invalid", "malformed")])
