"""Size-checked joins and row totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most rows a side may hold to be sent whole to every executor; with the few
# narrow columns such sides carry, about 100 MB.
BROADCAST_ROWS = 4_000_000


def join_measured(big: DataFrame, table: DataFrame, on, how: str = "inner", *,
                  max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``table``, a narrow table already written to storage
    (so counting it reads only file footers). Up to ``max_rows`` rows it is
    broadcast and ``big`` is not shuffled; beyond, both sides shuffle and
    adaptive execution splits skewed keys. The rows are the same either way."""
    return big.join(F.broadcast(table) if table.count() <= max_rows else table, on, how)


def total_rows(df: DataFrame) -> Column:
    """Row count of ``df`` as a scalar subquery column, usable in any
    expression of another DataFrame without a join."""
    return df.select(F.count(F.lit(1))).scalar()
