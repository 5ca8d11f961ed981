"""Health of the topic logs and change tables, the consumer's view.

Delivery is at least once: a record can land twice (same partition and
offset) or be re-sent by a producer under a new offset. Broker timestamps can
step back within a partition, and the capture can fall behind the database.
These reports measure all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.functions.time import utc_date, utc_hour
from changefeed.operators import segmented
from changefeed.plans import feeds
from changefeed.sources.tables import distinct_records, offset_block, read_table

FEED_TABLES = ("proposal_feed", "card_feed", "client_feed")
CHANGE_TABLES = ("proposal_changes", "card_changes")


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic table: rows, distinct records, rows landed twice, and records
    re-sent with the same key and value under a higher offset.

    Copies of a record are equal rows, so grouping on the whole record counts
    its copies; grouping those records again on (partition, key, value)
    counts re-sends: every record after the first of a group. Both steps are
    aggregations with map-side combining.
    """
    out = None
    for name in FEED_TABLES:
        df = read_table(spark, tables_dir, name)
        copies = df.groupBy("partition", "offset", "key", "value").agg(F.count(F.lit(1)).alias("n"))
        sends = copies.groupBy("partition", "key", "value").agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("records"))
        one = sends.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
            F.coalesce(F.sum(F.col("records") - 1), F.lit(0)).alias("resent"),
        ).select(
            F.lit(name).alias("source"),
            F.col("rows").cast("long"),
            F.col("records").cast("long"),
            (F.col("rows") - F.col("records")).cast("long").alias("relanded"),
            F.col("resent").cast("long"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def _records(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    df = read_table(spark, tables_dir, name)
    tomb = F.col("value").isNull() if name in FEED_TABLES else F.col("op").isNull()
    return distinct_records(df).select(
        F.lit(name).alias("source"), "partition", "offset", "timestamp", tomb.alias("tombstone"))


def _all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = None
    for name in FEED_TABLES + CHANGE_TABLES:
        r = _records(spark, tables_dir, name)
        out = r if out is None else out.unionByName(r)
    return out


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and partition: records, records whose timestamp is below that
    of an earlier offset (late for event-time processing), and the greatest
    lateness in microseconds."""
    r = segmented.running_max(
        _all_records(spark, tables_dir), ["source", "partition"], ["offset"],
        offset_block("offset"), F.col("timestamp"), "_prev_max", inclusive=False,
    )
    lateness = F.when(F.col("timestamp") < F.col("_prev_max"),
                      F.unix_micros("_prev_max") - F.unix_micros("timestamp"))
    return r.groupBy("source", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(lateness).alias("late"),
        F.coalesce(F.max(lateness), F.lit(0)).cast("long").alias("max_lateness_us"),
    )


def partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and partition: records, offset and time range, tombstones."""
    return _all_records(spark, tables_dir).groupBy("source", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"),
        F.count(F.when(F.col("tombstone"), 1)).alias("tombstones"),
    )


def _lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture delay of every decoded record with a commit time: topic append
    time in whole milliseconds minus the commit time (may be negative)."""
    def lag(d: DataFrame) -> DataFrame:
        return d.where(F.col("ts_ms").isNotNull()).select(
            "topic", "ts_ms",
            (F.floor(F.unix_micros("timestamp") / 1000).cast("long") - F.col("ts_ms")).alias("lag_ms"),
        )
    return lag(feeds.decoded_proposals(spark, tables_dir)).unionByName(
        lag(feeds.decoded_cards(spark, tables_dir)))


def capture_lag_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture delay per topic and commit hour: records, worst and mean lag."""
    l = _lags(spark, tables_dir).withColumn(
        "hour", utc_hour(F.timestamp_millis("ts_ms")))
    return l.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.avg("lag_ms").alias("mean_lag_ms"),
    )


def capture_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile capture delay per topic, from a
    mergeable quantile sketch (rank error about 1/``accuracy``)."""
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    g = _lags(spark, tables_dir).groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), q.alias("q"))
    return g.select("topic", "records", *[F.col("q")[i].cast("double").alias(n)
                                          for i, n in enumerate(("p50_ms", "p90_ms", "p99_ms"))])


def approx_distinct_documents_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Events per topic and day, with an estimate of distinct holder
    documents from a HyperLogLog++ sketch."""
    p = feeds.decoded_proposals(spark, tables_dir).where(F.col("outcome") == "event").select(
        "topic", "timestamp", F.col("proponentdocument").alias("document"))
    c = feeds.decoded_cards(spark, tables_dir).where(F.col("outcome") == "event").select(
        "topic", "timestamp", F.col("portadordocument").alias("document"))
    e = p.unionByName(c).withColumn("day", utc_date(F.col("timestamp")))
    return e.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("document", rsd).cast("double").alias("documents"),
    )


def tombstone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per JSON topic: deletes, deletes followed by a tombstone of the same
    key before any other record of it, and tombstones no delete precedes."""
    out = None
    for source, decoded in (("proposal_feed", feeds.decoded_proposals(spark, tables_dir)),
                            ("card_feed", feeds.decoded_cards(spark, tables_dir))):
        r = decoded.select(
            "partition", "offset", "record_key_bytes",
            (F.col("outcome") == "tombstone").alias("is_tomb"),
            (F.col("outcome").isin("event", "incomplete") & (F.col("deleted") == "true")).alias("is_del"),
        )
        keys = ["partition", "record_key_bytes"]
        b = offset_block("offset")
        r = segmented.next_value(r, keys, ["offset"], b, F.col("is_tomb"), "next_tomb")
        r = segmented.previous_value(r, keys, ["offset"], b, F.col("is_del"), "prev_del")
        one = r.agg(
            F.count(F.when(F.col("is_del"), 1)).alias("deletes"),
            F.count(F.when(F.col("is_del") & F.coalesce(F.col("next_tomb"), F.lit(False)), 1)).alias("paired"),
            F.count(F.when(F.col("is_tomb"), 1)).alias("tombstones"),
            F.count(F.when(F.col("is_tomb") & ~F.coalesce(F.col("prev_del"), F.lit(False)), 1)).alias("orphans"),
        ).select(
            F.lit(source).alias("source"), "deletes", "paired",
            (F.col("deletes") - F.col("paired")).alias("unpaired"), "tombstones", "orphans")
        out = one if out is None else out.unionByName(one)
    return out


# ----------------------------------------------------- reference SQL (DuckDB)

DUPLICATE_DELIVERIES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS source, (SELECT count(*) FROM {t}) AS "rows",
       (SELECT count(*) FROM (SELECT DISTINCT "partition", "offset" FROM {t})) AS records,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT "partition", "offset" FROM {t})) AS relanded,
       (SELECT count(*) FROM (
          SELECT * FROM (SELECT DISTINCT ON ("partition", "offset") * FROM {t})
          QUALIFY row_number() OVER (PARTITION BY "partition", "key", "value" ORDER BY "offset") > 1)) AS resent"""
    for t in FEED_TABLES)

_RECORDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS source, "partition", "offset", "timestamp",
           {'"value" IS NULL' if t in FEED_TABLES else 'op IS NULL'} AS tombstone
    FROM (SELECT DISTINCT ON ("partition", "offset") * FROM {t})"""
    for t in FEED_TABLES + CHANGE_TABLES)

LATE_RECORDS_SQL = f"""
WITH r AS (
  SELECT *, max("timestamp") OVER (PARTITION BY source, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM ({_RECORDS_SQL})
)
SELECT source, "partition", count(*) AS records,
       count(*) FILTER (WHERE "timestamp" < prev_max) AS late,
       coalesce(max(epoch_us(prev_max) - epoch_us("timestamp")) FILTER (WHERE "timestamp" < prev_max), 0)
         AS max_lateness_us
FROM r GROUP BY source, "partition\""""

PARTITION_STATS_SQL = f"""
SELECT source, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
       count(*) FILTER (WHERE tombstone) AS tombstones
FROM ({_RECORDS_SQL}) GROUP BY source, "partition\""""

CAPTURE_LAG_HOURLY_SQL = f"""
WITH l AS (
  SELECT topic, ts_ms, floor(epoch_us("timestamp") / 1000)::BIGINT - ts_ms AS lag_ms
  FROM ({feeds.PROPOSAL_DECODED_SQL}) WHERE ts_ms IS NOT NULL
  UNION ALL
  SELECT topic, ts_ms, floor(epoch_us("timestamp") / 1000)::BIGINT - ts_ms
  FROM ({feeds.CARD_DECODED_SQL}) WHERE ts_ms IS NOT NULL
)
SELECT topic, date_trunc('hour', make_timestamptz(ts_ms * 1000)) AS hour, count(*) AS records,
       max(lag_ms) AS max_lag_ms, avg(lag_ms) AS mean_lag_ms
FROM l GROUP BY ALL"""

TOMBSTONE_PAIRS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS source,
       count(*) FILTER (WHERE is_del) AS deletes,
       count(*) FILTER (WHERE is_del AND coalesce(next_tomb, false)) AS paired,
       count(*) FILTER (WHERE is_del) - count(*) FILTER (WHERE is_del AND coalesce(next_tomb, false)) AS unpaired,
       count(*) FILTER (WHERE is_tomb) AS tombstones,
       count(*) FILTER (WHERE is_tomb AND NOT coalesce(prev_del, false)) AS orphans
FROM (
  SELECT *, lead(is_tomb) OVER w AS next_tomb, lag(is_del) OVER w AS prev_del
  FROM (SELECT "partition", "offset", record_key_bytes, outcome = 'tombstone' AS is_tomb,
               outcome IN ('event', 'incomplete') AND deleted = 'true' AS is_del
        FROM ({sql}))
  WINDOW w AS (PARTITION BY "partition", record_key_bytes ORDER BY "offset")
)""" for name, sql in (("proposal_feed", feeds.PROPOSAL_DECODED_SQL), ("card_feed", feeds.CARD_DECODED_SQL)))
