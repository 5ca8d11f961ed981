"""What the onboarding flow counts at each stage, week by week.

Both change topics are read as one stream whose micro-batches end at the same
moment of arrival in both: the records of a week are written apart and then
handed to the stream as one folder, which is one micro-batch. The latest
proposal of each document is kept from week to week, so a card finds a proposal
of any earlier week and never one of a later week.

The counts of a week and the proposals after it are committed together. A
micro-batch that is delivered again after a stop finds its commit and changes
nothing. Only counts are kept and logged, no card number and no document.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.functions.time import utc_week
from changefeed.operators.temporal import latest_by_key, log_records
from changefeed.plans import feeds
from changefeed.plans.flow import stage_counts
from changefeed.schemas import CARD_FIELDS, PROPOSAL_FIELDS
from changefeed.session import is_folder, move_folder, new_work_dir
from changefeed.sources.json_feed import decode_json
from changefeed.sources.keyed_tables import KeyedTables
from changefeed.sources.tables import read_table

_LOG = logging.getLogger(__name__)

_RECORDS = ("source string, key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
            "arrival timestamp, week date")
_SCHEMAS = {"proposals": "proponentdocument string, product string",
            "counts": "week date, stage string, outcome string, records long"}
# What decoding gives and no count reads; records are kept without it.
_UNUSED = ("record_key_bytes", "raw_value", "reason", "op", "ts_ms", "field_names")
_KEYS = {"proposals": "proponentdocument", "counts": "week"}


def _store(spark: SparkSession, work_dir: str) -> KeyedTables:
    return KeyedTables(spark, os.path.join(work_dir, "tables"), _SCHEMAS, _KEYS)


def count_week(store: KeyedTables, records: DataFrame, batch: int) -> None:
    """Count one week of ``records`` and keep its proposals, once a batch."""
    if store.batch is not None and batch <= store.batch:
        return
    decoded = [decode_json(records.where(F.col("source") == name), fields).drop(*_UNUSED).persist()
               for name, fields in (("proposal_feed", PROPOSAL_FIELDS), ("card_feed", CARD_FIELDS))]
    held = [*decoded]
    try:
        # Proposals of earlier weeks stand before every record of this one.
        known = store.read("proposals").select(
            "*", F.timestamp_micros(F.lit(0)).alias("arrival"), F.lit(-1).alias("source_partition"),
            F.lit(-1).cast("long").alias("source_offset"))
        # Only those whose holder gets a card this week can be found by one.
        holders = feeds.card_events(decoded[1]).select(F.col("portadordocument").alias("proponentdocument")).distinct()
        known = known.join(holders, "proponentdocument", "left_semi").persist()
        held.append(known)
        week = records.select("week").first().week
        counts = [(week, *c) for c in stage_counts(*decoded, in_force=known).collect()]
        _LOG.info("week %s: %s", week, ", ".join(f"{stage} {outcome} {n}" for _, stage, outcome, n in counts))
        new = latest_by_key(feeds.proposal_events(decoded[0]), ["proponentdocument"],
                            ["arrival", "source_partition", "source_offset"], F.col("product"), "product").persist()
        held.append(new)
        buckets = store.touched("proposals", new)
        kept = store.read("proposals", buckets).join(new, "proponentdocument", "left_anti")
        store.write("proposals", kept.unionByName(new), buckets)
    finally:
        for d in held:
            d.unpersist()
    rows = store.spark.createDataFrame(counts, _SCHEMAS["counts"])
    buckets = store.touched("counts", rows)
    store.write("counts", store.read("counts", buckets).unionByName(rows), buckets)
    store.commit(batch)


def _count_waiting(spark: SparkSession, work_dir: str) -> None:
    """One micro-batch over the week that was handed over, if it still waits."""
    store = _store(spark, work_dir)
    stream = spark.readStream.schema(_RECORDS).parquet(os.path.join(work_dir, "weeks"))
    stream.writeStream.option("checkpointLocation", os.path.join(work_dir, "checkpoint")).foreachBatch(
        lambda records, batch: count_week(store, records, batch)).trigger(availableNow=True).start().awaitTermination()


def count_weeks(spark: SparkSession, tables_dir: str, work_dir: str) -> None:
    """Count every week of arrival that was not counted yet, in order.

    A week is counted once, so the logs should hold all of its records.
    """
    if is_folder(spark, os.path.join(work_dir, "weeks")):
        _count_waiting(spark, work_dir)  # a week that an earlier run left
    last = _store(spark, work_dir).read("counts").agg(F.max("week")).first()[0]
    logs = [log_records(read_table(spark, tables_dir, name)).select(F.lit(name).alias("source"), "*") for name in ("proposal_feed", "card_feed")]
    records = logs[0].unionByName(logs[1]).withColumn("week", utc_week(F.col("arrival")))
    if last:
        records = records.where(F.col("week") > F.lit(last))
    apart = os.path.join(work_dir, f"apart-{uuid.uuid4().hex}")
    records.write.partitionBy("week").parquet(apart)
    # The names of the folders tell the weeks, so no record is read for them.
    files = spark.read.schema(_RECORDS).parquet(apart).inputFiles()
    for week in sorted({file.split("/")[-2] for file in files}):
        move_folder(spark, os.path.join(apart, week), os.path.join(work_dir, "weeks", week))
        _count_waiting(spark, work_dir)


def counted_weeks(spark: SparkSession, work_dir: str) -> DataFrame:
    """The counts of all finished micro-batches."""
    return _store(spark, work_dir).read("counts")


def batch_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records at each stage of the flow in every week of arrival."""
    work_dir = new_work_dir(spark, "weekly-counts")
    count_weeks(spark, tables_dir, work_dir)
    return counted_weeks(spark, work_dir)
