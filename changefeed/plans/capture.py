"""Captured tables as topics, and the credit book they add up to.

``capture_topics`` writes what a capture connector would have published: the
rows that existed at its start, then every later change in commit order.
``credit_book_daily`` counts the rows that were live at the end of each day
from the moments at which versions begin and end, so no version is copied once
for every day it lasts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefeed.functions.time import utc_date
from changefeed.operators.numbering import number_rows
from changefeed.plans import changes
from changefeed.schemas import CAPTURE_START_MS, CARD_CDC_TOPIC, CARD_FIELDS, PROPOSAL_CDC_TOPIC, PROPOSAL_FIELDS
from changefeed.session import new_work_dir
from changefeed.sources.tables import read_table

CAPTURE_FIRST_DAY = dt.date(2026, 3, 2)
CAPTURE_DAYS = 91

# Fields of both tables; a topic lacks those of the other table.
_FIELDS = ("proposalnumber", "proponentdocument", "product", "cardnumber", "portadordocument", "status")
_ORDER = ("_phase", "_key", "_lsn", "_partition", "_offset")


def _topic(spark: SparkSession, tables_dir: str, table: str, topic: str, fields: tuple[str, ...]) -> DataFrame:
    """Rows at capture start and later changes of one table, flattened, with the columns that order them."""
    def row(image: str) -> list:
        types = {"proposalnumber": "long"}
        return [(F.col(image + f) if f in fields else F.lit(None)).cast(types.get(f, "string")).alias(f) for f in _FIELDS]

    existing = read_table(spark, tables_dir, f"{table}_rows").select(
        F.lit(topic).alias("topic"), "key", *row(""), F.lit("false").alias("__deleted"), F.lit("r").alias("__op"),
        F.lit(CAPTURE_START_MS).cast("long").alias("__ts_ms"), F.lit(0).alias("_phase"), F.col("key").alias("_key"),
        F.lit(None).cast("long").alias("_lsn"), F.lit(None).cast("int").alias("_partition"), F.lit(None).cast("long").alias("_offset"))
    later = changes.distinct_changes(spark, tables_dir, f"{table}_changes", F.col("op").isNotNull()).withColumn(
        "_image", F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))).select(
        F.lit(topic).alias("topic"), "key", *row("_image."), F.when(F.col("op") == "d", "true").otherwise("false").alias("__deleted"),
        F.col("op").alias("__op"), F.col("ts_ms").alias("__ts_ms"), F.lit(1).alias("_phase"), F.lit(None).cast("string").alias("_key"),
        F.col("source.lsn").alias("_lsn"), F.col("partition").alias("_partition"), F.col("offset").alias("_offset"))
    return existing.unionByName(later)


def write_capture_topics(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write both tables as topics, a folder each, whose files follow one
    another in the order of ``position`` (1, 2, ... without gaps)."""
    records = _topic(spark, tables_dir, "proposal", PROPOSAL_CDC_TOPIC, PROPOSAL_FIELDS).unionByName(
        _topic(spark, tables_dir, "card", CARD_CDC_TOPIC, CARD_FIELDS))
    placed = number_rows(records, ["topic"], [F.col(c).asc_nulls_first() for c in _ORDER], "position")
    rows = placed.withColumn("position", F.col("position") + 1).drop(*_ORDER)
    rows.repartitionByRange("topic", "position").sortWithinPartitions("topic", "position").write.partitionBy("topic").parquet(out_dir)


def capture_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both captured tables as the change topics that a capture publishes."""
    out_dir = new_work_dir(spark, "capture-topics")
    write_capture_topics(spark, tables_dir, out_dir)
    return spark.read.parquet(out_dir).select(
        F.col("topic").cast("string").alias("topic"), "position", "key", *_FIELDS, "__deleted", "__op", "__ts_ms")


def live_by_day(versions: DataFrame, groups: list[str], first: dt.date, days: int) -> DataFrame:
    """How many ``versions`` (``valid_from``, ``valid_to``) were live at the
    end of each of ``days`` UTC days, for each of ``groups``.

    A version adds one on the day it begins and takes one away on the day it
    ends; sums of these, carried over quiet days, are the counts. A version
    that ends on the day it begins, or before, is never counted.
    """
    begin, end = utc_date(F.col("valid_from")), utc_date(F.col("valid_to"))
    lasting = versions.where(F.col("valid_from").isNotNull() & (F.col("valid_to").isNull() | (begin < end)))
    steps = lasting.select(*groups, F.explode(F.array(
        F.struct(F.greatest(begin, F.lit(first)).alias("day"), F.lit(1).alias("step")),
        F.struct(F.when(end.isNotNull(), F.greatest(end, F.lit(first))).alias("day"), F.lit(-1).alias("step")))).alias("s"))
    after = first + dt.timedelta(days=days)
    daily = steps.where(F.col("s.day") < F.lit(after)).groupBy(*groups, "s.day").agg(F.sum("s.step").alias("step"))
    # At most one row a day for each group comes together here.
    by_day = Window.partitionBy(*groups).orderBy("day")
    held = daily.select(*groups, "day", F.sum("step").over(by_day).alias("live"),
                        F.coalesce(F.lead("day").over(by_day), F.lit(after)).alias("until"))
    return held.where("live > 0").select(
        F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), *groups, "live")


def credit_book_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live proposals and cards in each status at the end of every day of the capture."""
    columns = ["source", "status", "valid_from", "valid_to"]
    versions = changes.proposal_history(spark, tables_dir).withColumn("source", F.lit("proposal")).select(*columns).unionByName(
        changes.card_history(spark, tables_dir).withColumn("source", F.lit("credit_card")).select(*columns))
    return live_by_day(versions, ["source", "status"], CAPTURE_FIRST_DAY, CAPTURE_DAYS).select("day", "source", "status", "live")


# ----------------------------------------------------- reference SQL (DuckDB)

def _topic_sql(table: str, topic: str, fields: tuple[str, ...]) -> str:
    kinds = {"proposalnumber": "BIGINT"}

    def row(image: str) -> str:
        return ", ".join((f'{image}"{f}"' if f in fields else f"NULL::{kinds.get(f, 'VARCHAR')}") + f' AS "{f}"' for f in _FIELDS)

    return f"""
SELECT '{topic}' AS topic, row_number() OVER (
         ORDER BY phase, k NULLS FIRST, lsn NULLS FIRST, p NULLS FIRST, o NULLS FIRST) AS position,
       * EXCLUDE (phase, k, lsn, p, o)
FROM (
  SELECT "key", {row("")}, 'false' AS __deleted, 'r' AS __op, {CAPTURE_START_MS} AS __ts_ms,
         0 AS phase, "key" AS k, NULL::BIGINT AS lsn, NULL::INT AS p, NULL::BIGINT AS o
  FROM {table}_rows
  UNION ALL
  SELECT "key", {row("image.")}, CASE WHEN op = 'd' THEN 'true' ELSE 'false' END, op, ts_ms,
         1, NULL, "source".lsn, "partition", "offset"
  FROM (SELECT DISTINCT ON ("partition", "offset") *, CASE WHEN op = 'd' THEN before ELSE after END AS image
        FROM {table}_changes WHERE op IS NOT NULL)
)"""


CAPTURE_TOPICS_SQL = f"""
{_topic_sql("proposal", PROPOSAL_CDC_TOPIC, PROPOSAL_FIELDS)}
UNION ALL
{_topic_sql("card", CARD_CDC_TOPIC, CARD_FIELDS)}"""

CREDIT_BOOK_DAILY_SQL = f"""
WITH versions AS (
  SELECT 'proposal' AS source, status, valid_from, valid_to FROM ({changes.PROPOSAL_HISTORY_SQL})
  UNION ALL
  SELECT 'credit_card', status, valid_from, valid_to FROM ({changes.CARD_HISTORY_SQL})
),
days AS (SELECT CAST(DATE '{CAPTURE_FIRST_DAY}' + CAST(i AS INT) AS DATE) AS day FROM range({CAPTURE_DAYS}) t(i))
SELECT day, source, status, count(*) AS live
FROM days JOIN versions
  ON epoch_ms(valid_from) < epoch_ms(CAST(day AS TIMESTAMP) + INTERVAL 1 DAY)
 AND (valid_to IS NULL OR epoch_ms(valid_to) >= epoch_ms(CAST(day AS TIMESTAMP) + INTERVAL 1 DAY))
GROUP BY day, source, status"""
