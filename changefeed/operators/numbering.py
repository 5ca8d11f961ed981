"""Positions without gaps for the rows of a whole table.

A running number over a table needs an order over all of its rows, which one
window without partitions would give to a single task. Here the rows are dealt
into ranges of the order, sorted and counted within each range, and every row
adds the rows of earlier ranges to its place in its own. No task sees more
than one range, and a group (a topic, a source) that holds most of the rows is
spread over as many ranges as its rows need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefeed.operators.graph import write_table
from changefeed.operators.sizing import join_measured

# Rows of one task in monotonically_increasing_id.
_TASK_BITS = 33


def number_rows(df: DataFrame, groups: Sequence[str], order: Sequence[Column], out: str = "position",
                total: str | None = None) -> DataFrame:
    """``df`` with 0, 1, 2, ... along ``order`` within each of ``groups``
    (nulls are a group), and the rows of the group as ``total``.

    The dealt rows are written before they are counted, so a lost executor
    cannot change the ranges in between. Rows equal in ``order`` get their
    numbers in any order.
    """
    keys = [F.col(g).asc_nulls_first() for g in groups]
    dealt = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order).withColumn(
        "_id", F.monotonically_increasing_id())
    dealt = write_table(dealt.withColumn("_range", F.shiftright("_id", _TASK_BITS)), "numbered")
    counts = write_table(dealt.groupBy(*groups, "_range").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows")), "range-counts")
    # One row for each range and group: nothing grows with the rows themselves.
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = write_table(counts.select(
        F.struct(*groups, "_range").alias("_place"), (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("_total")), "range-starts")
    placed = join_measured(dealt.withColumn("_place", F.struct(*groups, "_range")), starts, "_place")
    extra = [F.col("_total").alias(total)] if total else []
    return placed.select(*df.columns, (F.col("_id") + F.col("_shift")).alias(out), *extra)
