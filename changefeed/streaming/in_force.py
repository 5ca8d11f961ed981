"""The latest proposal of each document, kept current by continuous jobs.

Every micro-batch is stamped with arrivals, looked up and merged by the same
skew-safe scans as the batch jobs, so neither a topic partition nor a document
with a large share of all cards is held by one task. What lasts from one
micro-batch to the next (each document's latest proposal, with no expiry, and
how far each topic partition has come) is committed together; a micro-batch that
is delivered again writes its output anew or, after its commit, changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators import segmented
from changefeed.operators.temporal import latest_by_key, point_in_time_lookup, time_slice
from changefeed.sources.keyed_tables import KeyedTables
from changefeed.sources.tables import offset_block

PROPOSAL_SRC = "proposal"
CARD_SRC = "card"

_SCHEMAS = {
    "proposals": "document string, arrival timestamp, partition int, offset long, "
                 "proposal struct<key: string, proposalnumber: string, product: string, status: string, deleted: string, "
                 "partition: int, offset: long>",
    "places": "place string, last long, latest timestamp",
}
_KEYS = {"proposals": "document", "places": "place"}
_ORDER = ["arrival", "side", "partition", "offset"]


def open_store(spark: SparkSession, work_dir: str) -> KeyedTables:
    return KeyedTables(spark, os.path.join(work_dir, "tables"), _SCHEMAS, _KEYS)


def stamp(records: DataFrame, places: DataFrame) -> DataFrame:
    """``records`` with their arrival, the running maximum timestamp of their
    topic partition. A record that comes after later ones of its partition is
    stamped from its own micro-batch, so it never looks newer than it is."""
    local = segmented.running_max(records, ["src", "partition"], ["offset"], offset_block("offset"), F.col("timestamp"), "arrival")
    return local.join(F.broadcast(places), "place", "left").withColumn(
        "arrival", F.when(F.col("offset") > F.col("last"), F.greatest("arrival", "latest")).otherwise(F.col("arrival"))
    ).drop("last", "latest")


def cards_in_force(known: DataFrame, proposals: DataFrame, events: DataFrame) -> DataFrame:
    """Every card event with the proposal in force at its arrival (``p_*``
    null when none)."""
    cards = events.where(F.col("src") == CARD_SRC).select(
        "document", "arrival", F.lit(1).alias("side"), "partition", "offset", F.col("key").alias("card_key"), "cardnumber",
        F.col("status").alias("card_status"), F.col("deleted").alias("card_deleted"), F.col("timestamp").alias("card_timestamp"))
    joined = point_in_time_lookup(cards, known.unionByName(proposals), "document", _ORDER, "arrival", "proposal", out="p")
    fields = ("key", "proposalnumber", "product", "status", "deleted", "partition", "offset")
    return joined.select(*cards.columns, *[F.col(f"p.{f}").alias(f"p_{f}") for f in fields])


def replaced_proposals(known: DataFrame, proposals: DataFrame, events: DataFrame) -> DataFrame:
    """Every proposal event, in its document's order, with the key and offset of
    the one it replaced."""
    rows = known.withColumn("new", F.lit(False)).unionByName(proposals.withColumn("new", F.lit(True)))
    entry = F.struct(F.col("proposal.key").alias("key"), F.col("proposal.offset").alias("offset"))
    rows = segmented.previous_value(rows, ["document"], _ORDER, time_slice("arrival"), entry, "previous")
    return rows.where("new").select(
        "document", *[f"proposal.{f}" for f in ("key", "proposalnumber", "product", "status", "deleted")],
        "timestamp", "arrival", "partition", "offset",
        F.col("previous.key").alias("previous_key"), F.col("previous.offset").alias("previous_offset"))


def apply_batch(store: KeyedTables, batch: DataFrame, number: int, result: Callable[..., DataFrame],
                write: Callable[[DataFrame, int], None]) -> None:
    """Write the ``result`` of one micro-batch of decoded records and keep its
    latest proposals. ``result`` gets the proposals known before, which stand
    before every record of the batch, and the batch's proposals and events."""
    if store.batch is not None and number <= store.batch:
        # The steps before this one still have to finish the batch.
        batch.write.format("noop").mode("overwrite").save()
        return
    batch = batch.withColumn("place", F.concat_ws("/", "src", "partition")).persist(StorageLevel.DISK_ONLY)
    places = store.read("places")
    events = stamp(batch, places).where("outcome = 'event'").persist(StorageLevel.DISK_ONLY)
    try:
        reached = batch.groupBy("place").agg(F.max("offset").alias("last"), F.max("timestamp").alias("latest"))
        reached = places.unionByName(reached).groupBy("place").agg(F.max("last").alias("last"), F.max("latest").alias("latest"))
        proposals = events.where(F.col("src") == PROPOSAL_SRC).select(
            "document", "arrival", F.lit(0).alias("side"), "partition", "offset", "timestamp",
            F.struct("key", "proposalnumber", "product", "status", "deleted", "partition", "offset").alias("proposal"))
        # These read the records and then the events in one pass each, before steps that
        # run side by side and would each work out what is not kept yet.
        place_buckets = store.touched("places", reached)
        buckets = store.touched("proposals", proposals)
        held = store.read("proposals")
        known = held.select(
            "document", F.timestamp_micros(F.lit(0)).alias("arrival"), F.lit(0).alias("side"), F.lit(-1).alias("partition"),
            F.lit(-1).cast("long").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp"), "proposal")
        write(result(known, proposals, events), number)

        entry = ["arrival", "partition", "offset", "proposal"]
        merged = store.read("proposals", buckets).unionByName(proposals.select("document", *entry))
        store.write("proposals", latest_by_key(merged, ["document"], entry[:3], F.struct(*entry), "e").select("document", "e.*"), buckets)
        store.write("places", reached, place_buckets)
        store.commit(number)
    finally:
        events.unpersist()
        batch.unpersist()
