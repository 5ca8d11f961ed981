"""Time and order on logs: arrival, latest value per key, point-in-time lookup.

Records of one topic partition are applied in offset order, and a consumer
that reads several topics takes the input whose next timestamp is lowest. A
record's position in that merged order is its *arrival*: the greatest
timestamp among the records of its partition up to its own offset, so a
broker timestamp that steps back does not move a record ahead of the records
that precede it in its partition.

The point-in-time lookup gives each event the last update of its key that
precedes it in that merged order, the state a stream-table join sees when
the event arrives. A later update never changes an earlier event's result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefeed.operators import segmented
from changefeed.sources.tables import OFFSET_BLOCK, offset_block

# Width of the time slices that split one key's timeline into independent
# pieces (microseconds). Any width gives the same answer; it bounds how many
# rows of a hot key a single task sorts.
TIME_SLICE_US = 10 * 60 * 1_000_000


def time_slice(ts: Column | str, width_us: int = TIME_SLICE_US) -> Column:
    """Slice number of a timestamp: whole ``width_us`` microsecond periods."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c.cast("timestamp")) / F.lit(width_us)).cast("long")


def _slice_of(df: DataFrame, name: str, width: int) -> Column:
    """Slice of a timestamp column, or of a number (divided by ``width``)."""
    if isinstance(df.schema[name].dataType, (T.TimestampType, T.TimestampNTZType)):
        return time_slice(name, width)
    if isinstance(df.schema[name].dataType, T.IntegralType):
        return F.expr(f"`{name}` div {width}")  # exact, where a double would merge neighbouring slices
    return F.floor(F.col(name) / F.lit(width)).cast("long")


def with_arrival(df: DataFrame, out: str = "arrival", partition_keys: Sequence[str] = ("partition",),
                 block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``out``: the running maximum of ``timestamp`` by ``offset`` within
    each partition of the log (inclusive of the record itself)."""
    return segmented.running_max(
        df, list(partition_keys), ["offset"], offset_block("offset", block),
        F.col("timestamp"), out,
    )


def log_records(df: DataFrame, out: str = "arrival", block: int = OFFSET_BLOCK) -> DataFrame:
    """One row per record of a log, with its arrival, in a single shuffle.

    Copies with equal (partition, offset) collapse. The deduplication and
    the arrival scan both group on (partition, offset block); grouping the
    deduplication on the block as well (a function of the offset, so the
    result is unchanged) lets the scan reuse its partitioning.
    """
    cols = df.columns
    blocked = df.withColumn("_log_blk", segmented.bucket_for(["partition"], offset_block("offset", block)))
    d = (
        blocked.repartition("partition", "_log_blk")
        .dropDuplicates(["partition", "_log_blk", "offset"])
    )
    d = segmented.running_max(d, ["partition"], ["offset"], "_log_blk", F.col("timestamp"), out,
                              summary_from=blocked.select("partition", "offset", "timestamp", "_log_blk"))
    return d.select(*cols, out)


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  value: Column, out: str = "latest") -> DataFrame:
    """One row per key with the ``value`` of its last row in ``order``.

    A hash aggregate with partial aggregation on the map side, so a hot key
    is reduced inside each input task before the shuffle. Rows with a null
    key are skipped. ``value`` may be null (a tombstone); callers drop those
    rows after aggregating, never before, or a deleted entry comes back.
    """
    keys = list(keys)
    order_key = F.struct(*[
        (F.col(c) if isinstance(c, str) else c).alias(f"o{i}") for i, c in enumerate(order)
    ])
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return (
        df.where(cond)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(value.alias("v")), order_key).alias("_lk"))
        .select(*keys, F.col("_lk.v").alias(out))
    )


def point_in_time_lookup(events: DataFrame, updates: DataFrame, on: str,
                         order: Sequence[str], slice_col: str, payload: str,
                         out: str = "match", how: str = "left", *,
                         forward: bool = False,
                         slice_width_us: int = TIME_SLICE_US) -> DataFrame:
    """Give every event the ``payload`` of the last update of its key before it.

    ``events`` and ``updates`` share the key column ``on`` and the order
    columns ``order`` (usually arrival, side, partition, offset, with the side
    telling which input wins a tie). ``slice_col`` is a timestamp or number
    that never decreases along ``order`` (usually the leading order column);
    its slices of ``slice_width_us`` split a key's timeline. ``payload`` names a column of
    ``updates``; a null payload is a tombstone that clears the key, so a
    later event sees nothing until the next update.

    ``how='left'`` keeps every event, with a null ``out`` when nothing is in
    force; ``how='inner'`` keeps only matched events. Events with a null key
    never match; updates with a null key are ignored.

    With ``forward`` the lookup runs the other way: each event gets the
    first update of its key after it.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    carried = list(order) + ([slice_col] if slice_col not in order else [])
    ups = (
        updates.where(F.col(on).isNotNull())
        .select(on, *carried, F.struct(F.col(payload).alias("v")).alias("_pit_update"))
        .withColumn("_pit_event", F.lit(False))
    )
    evs = events.withColumn("_pit_event", F.lit(True))
    both = evs.unionByName(ups, allowMissingColumns=True)
    scanned = segmented.carry_last(
        both, [on], list(order), _slice_of(both, slice_col, slice_width_us),
        F.col("_pit_update"), "_pit_state", inclusive=True, reverse=forward,
    )
    result = (
        scanned.where("_pit_event")
        .withColumn(out, F.col("_pit_state.v"))
        .drop("_pit_update", "_pit_event", "_pit_state")
    )
    if how == "inner":
        result = result.where(F.col(out).isNotNull())
    return result
