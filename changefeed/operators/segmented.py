"""Skew-safe per-key scans: running values, row numbers, previous and next rows.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key in
one task. One document can hold a large share of all card events, so every
per-key scan here is split into buckets: the caller supplies a bucket column
that never decreases along the order (a time slice of the arrival, an offset
block, a range of log positions). The scan then runs in three steps:

1. the scan inside each (key, bucket), a window over a bounded group, which
   also marks the last row of each bucket;
2. the last rows give one summary per (key, bucket) with no extra shuffle;
3. a prefix scan over those summaries per key, whose size is the number of
   buckets a key touches, not its number of rows; the carried value is then
   joined back on (key, bucket).

Steps 1 and 2 share one hash partitioning on (key, bucket), and the join in
step 3 reuses it on the large side, so only the small summary table moves
again. A hot key is spread over as many tasks as it has buckets.

Rows with a null key share one bucket of their key group (they are scanned
together, unsplit), and a null bucket sorts before every other bucket, so
plain equi-joins stay correct and keep the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_seg_bucket"
# Bucket of rows with a null key or a null bucket value: before all others.
NULL_BUCKET = -(1 << 62)


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _ordering(order: Sequence[str | Column], reverse: bool) -> list[Column]:
    cols = _cols(order)
    return [c.desc_nulls_last() for c in cols] if reverse else [c.asc_nulls_first() for c in cols]


def bucket_for(keys: Sequence[str], bucket: Column) -> Column:
    """The scan bucket of a row: ``bucket`` as a long, ``NULL_BUCKET`` when
    it is null or any key is null."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return F.when(any_null, F.lit(NULL_BUCKET)).otherwise(
        F.coalesce(bucket.cast("long"), F.lit(NULL_BUCKET)))


def _with_bucket(df: DataFrame, keys: list[str], bucket: Column | str,
                 prepared: bool) -> tuple[DataFrame, str]:
    """``df`` with its scan bucket column, and that column's name. A bucket
    given by name is an existing, prepared column and is used as it is, so
    scans over the same keys and buckets share one partitioning."""
    if isinstance(bucket, str):
        return df, bucket
    b = bucket if prepared else bucket_for(keys, bucket)
    return df.withColumn(_B, b), _B


def _carried(summary: DataFrame, keys: list[str], bcol: str, value: str, kind: str,
             reverse: bool = False) -> DataFrame:
    """Per (key, bucket): the scan value of all earlier buckets of the key
    (later buckets, for a reverse scan)."""
    b = F.col(bcol).desc() if reverse else F.col(bcol).asc()
    w = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    if kind == "last":
        agg = F.last(value, ignorenulls=True).over(w)
    elif kind == "max":
        agg = F.max(value).over(w)
    else:
        agg = F.coalesce(F.sum(value).over(w), F.lit(0))
    return summary.select(*keys, bcol, agg.alias("_seg_carry"))


def _join_carry(d: DataFrame, carry: DataFrame, keys: list[str], bcol: str) -> DataFrame:
    return d.join(carry, keys + [bcol], "left")


def _last_in_bucket(keys: list[str], bcol: str, order, reverse: bool) -> Column:
    w = Window.partitionBy(*keys, bcol).orderBy(*_ordering(order, reverse))
    return F.lead(F.lit(1)).over(w).isNull()


def _done(df: DataFrame, bcol: str, extra) -> DataFrame:
    drop = list(extra) + ([_B] if bcol == _B else [])
    return df.drop(*drop)


def carry_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
               bucket: Column | str, value: Column, out: str, *, inclusive: bool = True,
               reverse: bool = False, prepared_bucket: bool = False) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among the rows of the same keys
    up to this row (``inclusive``) or strictly before it, in ``order``.

    With ``reverse`` the scan runs from the end: the first non-null value at
    or after the row. ``bucket`` is an expression, or the name of a column
    already made by :func:`bucket_for` (as is an expression with
    ``prepared_bucket``).
    """
    keys = list(keys)
    d, bcol = _with_bucket(df, keys, bucket, prepared_bucket)
    d = d.withColumn("_seg_v", value)
    w = Window.partitionBy(*keys, bcol).orderBy(*_ordering(order, reverse))
    upto = F.last("_seg_v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    d = d.withColumn("_seg_upto", upto).withColumn("_seg_end", _last_in_bucket(keys, bcol, order, reverse))
    if inclusive:
        d = d.withColumn("_seg_local", F.col("_seg_upto"))
    else:
        d = d.withColumn("_seg_local", F.last("_seg_v", ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, -1)))
    summary = d.where("_seg_end").select(*keys, bcol, F.col("_seg_upto").alias("_seg_s"))
    carry = _carried(summary, keys, bcol, "_seg_s", "last", reverse)
    out_df = _join_carry(d, carry, keys, bcol).withColumn(out, F.coalesce("_seg_local", "_seg_carry"))
    return _done(out_df, bcol, ("_seg_v", "_seg_upto", "_seg_end", "_seg_local", "_seg_carry"))


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                bucket: Column | str, value: Column, out: str, *, inclusive: bool = True,
                summary_from: DataFrame | None = None, prepared_bucket: bool = False) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same keys up to
    this row (``inclusive``) or strictly before it, in ``order``.

    ``summary_from`` may supply the rows for the per-bucket maxima when they
    are cheaper to read there (for example the input before a
    deduplication, since copies do not change a maximum); it must hold the
    key columns and what ``bucket`` and ``value`` read.
    """
    keys = list(keys)
    d, bcol = _with_bucket(df, keys, bucket, prepared_bucket)
    d = d.withColumn("_seg_v", value)
    w = Window.partitionBy(*keys, bcol).orderBy(*_ordering(order, False))
    d = d.withColumn("_seg_local", F.max("_seg_v").over(
        w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)))
    if summary_from is None:
        d = d.withColumn("_seg_end", _last_in_bucket(keys, bcol, order, False)).withColumn(
            "_seg_upto", F.max("_seg_v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        summary = d.where("_seg_end").select(*keys, bcol, F.col("_seg_upto").alias("_seg_s"))
    else:
        src, _ = _with_bucket(summary_from, keys, bucket, prepared_bucket)
        summary = src.withColumn("_seg_v", value).groupBy(*keys, bcol).agg(F.max("_seg_v").alias("_seg_s"))
    carry = _carried(summary, keys, bcol, "_seg_s", "max")
    out_df = _join_carry(d, carry, keys, bcol).withColumn(out, F.greatest("_seg_local", "_seg_carry"))
    return _done(out_df, bcol, ("_seg_v", "_seg_local", "_seg_carry", "_seg_end", "_seg_upto"))


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                bucket: Column | str, out: str) -> DataFrame:
    """Add ``out``: 1, 2, ... along ``order`` within each key (as ``row_number``)."""
    keys = list(keys)
    d, bcol = _with_bucket(df, keys, bucket, False)
    w = Window.partitionBy(*keys, bcol).orderBy(*_ordering(order, False))
    d = d.withColumn("_seg_local", F.row_number().over(w)).withColumn(
        "_seg_end", _last_in_bucket(keys, bcol, order, False))
    summary = d.where("_seg_end").select(*keys, bcol, F.col("_seg_local").alias("_seg_s"))
    carry = _carried(summary, keys, bcol, "_seg_s", "sum")
    out_df = _join_carry(d, carry, keys, bcol).withColumn(
        out, (F.col("_seg_local") + F.coalesce(F.col("_seg_carry"), F.lit(0))).cast("int"))
    return _done(out_df, bcol, ("_seg_local", "_seg_end", "_seg_carry"))


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   bucket: Column | str, value: Column, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the row just before this one in its key (as
    ``lag``), null for the first row. ``value`` may be null on any row; a
    wrapper keeps such rows in the scan."""
    d = carry_last(df, keys, order, bucket, F.struct(value.alias("v")), "_seg_prev",
                   inclusive=False)
    return d.withColumn(out, F.col("_seg_prev.v")).drop("_seg_prev")


def next_value(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
               bucket: Column | str, value: Column, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the row just after this one in its key (as
    ``lead``), null for the last row."""
    d = carry_last(df, keys, order, bucket, F.struct(value.alias("v")), "_seg_next",
                   inclusive=False, reverse=True)
    return d.withColumn(out, F.col("_seg_next.v")).drop("_seg_next")


def has_next(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
             bucket: Column | str, out: str) -> DataFrame:
    """Add boolean ``out``: whether any row follows this one in its key."""
    d = next_value(df, keys, order, bucket, F.lit(True), "_seg_has")
    return d.withColumn(out, F.col("_seg_has").isNotNull()).drop("_seg_has")
