"""Continuous versions of the onboarding jobs (Structured Streaming).

Each job reads the topic tables as append-only streams from their earliest
record, keeps what it must remember in checkpointed state, and writes every
micro-batch to a folder named after the batch id. A batch that is replayed
after a failure carries the same input and state, and overwrites its own
folder, so the output holds every row exactly once after any stop and
restart. Late records are never dropped for being late: no job uses a
watermark. Per-batch counts are attached with ``observe`` and appear in the
query's progress.

The ``*_feed`` style functions of ``(spark, tables_dir)`` run a job to the
end of its input (``availableNow``) in a fresh folder under the checkpoint
root and return what it wrote; ``start_*`` functions start the same query
against given folders for a long-running deployment.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changefeed.operators.cdc import history
from changefeed.operators.routing import product_topic
from changefeed.operators.temporal import latest_by_key, log_records
from changefeed.schemas import CARD_FIELDS, CLIENT_FIELDS, CLIENT_SUBJECT, PROPOSAL_FIELDS
from changefeed.session import STATE_STORE, is_folder, new_work_dir
from changefeed.sources.avro_frames import decode_frames
from changefeed.sources.json_feed import decode_json
from changefeed.sources.tables import distinct_records, offset_block, read_table, read_table_stream
from changefeed.schemas import CAPTURE_START_MS
from changefeed.streaming.in_force import (
    CARD_SRC, PROPOSAL_SRC, apply_batch, cards_in_force, open_store, replaced_proposals,
)
from changefeed.streaming.processors import ReplicaMerge, SeenOffsets

# Buckets that key-grouped state is spread over. Each micro-batch makes at
# most this many Python calls per stateful step, each over many keys; state
# stays per key inside a bucket. Fixed for the lifetime of a checkpoint.
STATE_BUCKETS = 1024

# Offsets of a topic partition whose copies are found together. Fixed for the
# lifetime of a checkpoint.
SEEN_BLOCK = 1 << 20


def by_state_bucket(df: DataFrame, key: str, buckets: int = STATE_BUCKETS):
    """``df`` grouped by a stable hash bucket of its ``key`` column."""
    return df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")).groupBy("_bucket")

# A raw topic record, as read.
RAW_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

PROPOSAL_EVENT_SCHEMA = T.StructType([
    T.StructField("document", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("proposalnumber", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("deleted", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])


# ------------------------------------------------------------------ plumbing

def _batch_folder(out_dir: str, name: str, batch_id: int) -> str:
    return os.path.join(out_dir, name, f"batch_id={batch_id}")


def _write_outputs(batch: DataFrame, batch_id: int, out_dir: str, outputs: dict, partition_by: dict | None = None) -> None:
    """Write each named output of a micro-batch to its own batch folder
    (overwritten when the batch is replayed)."""
    for name, select in outputs.items():
        w = select(batch).write.mode("overwrite")
        if partition_by and name in partition_by:
            w = w.partitionBy(*partition_by[name])
        w.parquet(_batch_folder(out_dir, name, batch_id))


def _writer(out_dir: str, outputs: dict, partition_by: dict | None = None):
    """foreachBatch function writing the named outputs of each micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_outputs(batch, batch_id, out_dir, outputs, partition_by)
        finally:
            batch.unpersist()

    return write


def start(stream: DataFrame, out_dir: str, checkpoint: str, outputs: dict, *,
          output_mode: str = "append", partition_by: dict | None = None,
          available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start ``stream`` writing ``outputs`` (name -> batch selector) under
    ``out_dir``, with its checkpoint at ``checkpoint``."""
    return start_batches(stream, checkpoint, _writer(out_dir, outputs, partition_by),
                         output_mode=output_mode, available_now=available_now, query_name=query_name)


def start_batches(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], *,
                  output_mode: str = "append", available_now: bool = True,
                  query_name: str | None = None) -> StreamingQuery:
    """Start ``stream`` giving each micro-batch and its id to ``handle``.

    The stateful steps keep several state variables each, which only the
    RocksDB state store supports, so it is selected here whatever the session
    was built with.
    """
    stream.sparkSession.conf.set(*STATE_STORE)
    w = (stream.writeStream.outputMode(output_mode)
         .option("checkpointLocation", checkpoint)
         .foreachBatch(handle))
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def read_output(spark: SparkSession, out_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """All rows a job wrote to output ``name``, without the batch column."""
    path = os.path.join(out_dir, name)
    if not is_folder(spark, path):  # no micro-batch ran: the input was empty
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------ stream shapes

def once_per_record(raw: DataFrame) -> DataFrame:
    """A raw topic stream with re-delivered copies dropped, in any arrival
    order. State is kept per topic partition and block of offsets, as merged
    intervals of the offsets seen; a micro-batch reads and writes only the
    blocks that it has records of, and their number is what runs at once.
    Records of several topics are told apart by a column ``src``."""
    fields = RAW_SCHEMA.fields + ([T.StructField("src", T.StringType())] if "src" in raw.columns else [])
    schema = T.StructType(fields)
    topic = ["src"] if "src" in raw.columns else []
    blocks = raw.select(*schema.fieldNames(), offset_block("offset", SEEN_BLOCK).alias("offset_block"))
    return blocks.groupBy(*topic, "partition", "offset_block").transformWithStateInPandas(
        statefulProcessor=SeenOffsets(schema.fieldNames()), outputStructType=schema,
        outputMode="Append", timeMode="None")


def _observed(df: DataFrame, name: str) -> DataFrame:
    return df.observe(name, *[F.count(F.when(F.col("outcome") == o, 1)).alias(o)
                              for o in ("event", "incomplete", "undecodable", "tombstone")])


_BOTH_FIELDS = list(dict.fromkeys(list(PROPOSAL_FIELDS) + list(CARD_FIELDS)))


def _decoded_changes(streams: dict[str, DataFrame]) -> DataFrame:
    """Raw topic streams (source name -> stream) as one stream of distinct
    records, decoded in a single pass. Records that are no events stay, since
    their timestamps count for the arrival of later ones."""
    raw = reduce(DataFrame.unionByName, [s.select(*RAW_SCHEMA.fieldNames(), F.lit(src).alias("src"))
                                         for src, s in streams.items()])
    d = decode_json(once_per_record(raw), _BOTH_FIELDS, required=[])
    is_p = F.col("src") == PROPOSAL_SRC

    def complete(fields):
        return reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in fields])

    outcome = (F.when(F.col("outcome") != "event", F.col("outcome"))
               .when(is_p & complete(PROPOSAL_FIELDS), F.lit("event"))
               .when(~is_p & complete(CARD_FIELDS), F.lit("event"))
               .otherwise(F.lit("incomplete")))
    d = d.withColumn("outcome", outcome).observe(
        "outcomes", *[F.count(F.when((F.col("src") == src) & (F.col("outcome") == o), 1)).alias(f"{src}_{o}")
                      for src in streams for o in ("event", "incomplete", "undecodable", "tombstone")])
    return d.select(
        "src", "partition", "offset", "timestamp", "outcome",
        F.when(is_p, F.col("proponentdocument")).otherwise(F.col("portadordocument")).alias("document"),
        "key", "proposalnumber", "product", "cardnumber", "status", "deleted")


def _run_with_proposals(spark: SparkSession, streams: dict[str, DataFrame], work: str, result: Callable[..., DataFrame],
                        outputs: dict, partition_by: dict | None = None) -> str:
    """Run the streams to their end with the latest proposal per document at
    hand (see ``in_force.apply_batch``), write the ``outputs`` of each
    micro-batch's ``result``, and return the folder they are in."""
    out, store = os.path.join(work, "out"), open_store(spark, work)

    def write(rows: DataFrame, batch_id: int) -> None:
        _write_outputs(rows, batch_id, out, outputs, partition_by)

    run_to_end(start_batches(_decoded_changes(streams), os.path.join(work, "checkpoint"),
                             lambda batch, batch_id: apply_batch(store, batch, batch_id, result, write)))
    return out


def client_columns(joined: DataFrame) -> DataFrame:
    """Client-created events from matched cards of the joined stream."""
    return joined.where(F.col("p_key").isNotNull()).select(
        F.col("document").alias("record_key"), F.col("document").alias("key"),
        F.col("cardnumber").alias("cardNumber"), F.col("p_proposalnumber").alias("proposalNumber"),
        "document", F.col("p_product").alias("product"), F.lit("CREATED").alias("status"),
        F.col("card_timestamp").alias("timestamp"),
        F.col("partition").alias("card_partition"), F.col("offset").alias("card_offset"),
    )


def unmatched_columns(joined: DataFrame) -> DataFrame:
    """Card events of the joined stream with no proposal in force."""
    return joined.where(F.col("p_key").isNull()).select(
        "document", "card_key", "cardnumber", F.col("card_timestamp").alias("timestamp"),
        F.col("partition").alias("card_partition"), F.col("offset").alias("card_offset"),
    )


def _schema_of(df_fn, stream: DataFrame) -> T.StructType:
    return df_fn(stream).schema


# ---------------------------------------------------------------- the jobs

def _created_feed(spark: SparkSession, tables_dir: str, table: str, fields, doc: str,
                  max_files_per_trigger: int | None = None, work_dir: str | None = None) -> DataFrame:
    work = work_dir or new_work_dir(spark, f"{table}-created")
    raw = read_table_stream(spark, tables_dir, table, max_files_per_trigger)
    d = _observed(decode_json(once_per_record(raw), fields), "outcomes")

    def events(b: DataFrame) -> DataFrame:
        return b.where(F.col("outcome") == "event").select(
            F.col(doc).alias("record_key"), *fields, "timestamp",
            F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))

    def quarantine(b: DataFrame) -> DataFrame:
        return b.where(F.col("outcome").isin("undecodable", "incomplete")).select(
            "partition", "offset", "timestamp", "outcome",
            F.coalesce(F.col("reason"), F.lit("missing required field")).alias("reason"),
            F.col("record_key_bytes").alias("key"), F.col("raw_value").alias("value"))

    q = start(d, os.path.join(work, "out"), os.path.join(work, "checkpoint"),
              {"events": events, "quarantine": quarantine})
    run_to_end(q)
    return read_output(spark, os.path.join(work, "out"), "events", _schema_of(events, d))


def proposal_created_feed(spark: SparkSession, tables_dir: str, *,
                          max_files_per_trigger: int | None = None,
                          work_dir: str | None = None) -> DataFrame:
    """Continuously turn the proposal change topic into proposal-created
    events keyed by document; undecodable or incomplete records go to a
    quarantine output."""
    return _created_feed(spark, tables_dir, "proposal_feed", PROPOSAL_FIELDS, "proponentdocument",
                         max_files_per_trigger, work_dir)


def card_created_feed(spark: SparkSession, tables_dir: str, *,
                      max_files_per_trigger: int | None = None,
                      work_dir: str | None = None) -> DataFrame:
    """Continuously turn the card change topic into card-created events keyed
    by the holder's document."""
    return _created_feed(spark, tables_dir, "card_feed", CARD_FIELDS, "portadordocument",
                         max_files_per_trigger, work_dir)


def _joined_job(spark: SparkSession, tables_dir: str, name: str, outputs: dict,
                partition_by: dict | None, max_files_per_trigger: int | None,
                work_dir: str | None) -> str:
    streams = {PROPOSAL_SRC: read_table_stream(spark, tables_dir, "proposal_feed", max_files_per_trigger),
               CARD_SRC: read_table_stream(spark, tables_dir, "card_feed", max_files_per_trigger)}
    return _run_with_proposals(spark, streams, work_dir or new_work_dir(spark, name), cards_in_force, outputs, partition_by)


def client_created_feed(spark: SparkSession, tables_dir: str, *,
                        max_files_per_trigger: int | None = None,
                        work_dir: str | None = None) -> DataFrame:
    """Continuously join each arriving card event to the proposal in force
    for its document, with the latest proposal per document as durable
    state; matched cards become client-created events."""
    out = _joined_job(spark, tables_dir, "client-created", {"clients": client_columns}, None,
                      max_files_per_trigger, work_dir)
    return read_output(spark, out, "clients", _client_schema())


def _client_schema() -> T.StructType:
    return T.StructType([
        T.StructField("record_key", T.StringType()), T.StructField("key", T.StringType()),
        T.StructField("cardNumber", T.StringType()), T.StructField("proposalNumber", T.StringType()),
        T.StructField("document", T.StringType()), T.StructField("product", T.StringType()),
        T.StructField("status", T.StringType(), False), T.StructField("timestamp", T.TimestampType()),
        T.StructField("card_partition", T.IntegerType()), T.StructField("card_offset", T.LongType()),
    ])


def unmatched_cards_feed(spark: SparkSession, tables_dir: str, *,
                         max_files_per_trigger: int | None = None,
                         work_dir: str | None = None) -> DataFrame:
    """Continuously report card events that found no proposal in force, the
    cards the flow loses, as a side output."""
    out = _joined_job(spark, tables_dir, "unmatched-cards", {"unmatched": unmatched_columns}, None,
                      max_files_per_trigger, work_dir)
    schema = T.StructType([
        T.StructField("document", T.StringType()), T.StructField("card_key", T.StringType()),
        T.StructField("cardnumber", T.StringType()), T.StructField("timestamp", T.TimestampType()),
        T.StructField("card_partition", T.IntegerType()), T.StructField("card_offset", T.LongType()),
    ])
    return read_output(spark, out, "unmatched", schema)


def _routed(joined: DataFrame) -> DataFrame:
    c = client_columns(joined)
    topic = product_topic(F.col("product"))
    return c.where(topic.isNotNull()).select(topic.alias("topic"), *c.columns)


def onboarding_feed(spark: SparkSession, tables_dir: str, *,
                    max_files_per_trigger: int | None = None,
                    work_dir: str | None = None) -> DataFrame:
    """Proposal decoding, card decoding, the point-in-time join and product
    routing as one continuous job with no intermediate topics; one output
    folder per product topic."""
    out = _joined_job(spark, tables_dir, "onboarding", {"routed": _routed},
                      {"routed": ["topic"]}, max_files_per_trigger, work_dir)
    schema = T.StructType([T.StructField("topic", T.StringType())] + _client_schema().fields)
    return read_output(spark, out, "routed", schema).select(*schema.fieldNames())


def client_product_topics(spark: SparkSession, tables_dir: str, *,
                          max_files_per_trigger: int | None = None,
                          work_dir: str | None = None) -> DataFrame:
    """Continuously route decoded client events to the consignado and private
    topics by product; one read feeds both topics."""
    work = work_dir or new_work_dir(spark, "client-topics")
    raw = read_table_stream(spark, tables_dir, "client_feed", max_files_per_trigger)
    registry = read_table(spark, tables_dir, "schema_versions")
    d = decode_frames(once_per_record(raw), registry, CLIENT_SUBJECT, CLIENT_FIELDS)
    d = d.withColumn("topic", product_topic(F.col("product"))).observe(
        "routing",
        F.count(F.when(F.col("topic") == "event-new-client-consignado", 1)).alias("consignado"),
        F.count(F.when(F.col("topic") == "event-new-client-private", 1)).alias("private"),
        F.count(F.when((F.col("outcome") == "event") & F.col("topic").isNull(), 1)).alias("dropped"))

    def routed(b: DataFrame) -> DataFrame:
        return b.where((F.col("outcome") == "event") & F.col("topic").isNotNull()).select(
            "topic", F.col("record_key_bytes").cast("string").alias("record_key"), *CLIENT_FIELDS,
            F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))

    run_to_end(start(d, os.path.join(work, "out"), os.path.join(work, "checkpoint"),
                     {"routed": routed}, partition_by={"routed": ["topic"]}))
    schema = routed(d).schema
    return read_output(spark, os.path.join(work, "out"), "routed", schema).select(*schema.fieldNames())


def latest_proposal_upserts(spark: SparkSession, tables_dir: str, *,
                            max_files_per_trigger: int | None = None,
                            work_dir: str | None = None) -> DataFrame:
    """Keep the current proposal per document up to date as an updating
    table with no expiry, whatever order the records come in.

    Inside a topic partition the greatest offset is the latest, so the stream
    keeps that event per document and partition and each micro-batch emits the
    ones that moved. Which partition's event is the latest of a document
    depends on arrivals, which are worked out from the log when the table is
    read: one row per document."""
    work = work_dir or new_work_dir(spark, "latest-proposals")
    raw = read_table_stream(spark, tables_dir, "proposal_feed", max_files_per_trigger)
    events = _observed(decode_json(raw, PROPOSAL_FIELDS), "proposal_outcomes").where(
        (F.col("outcome") == "event") & F.col("proponentdocument").isNotNull())
    entry = F.struct("offset", "key", "proposalnumber", "product", "status", "timestamp")
    upserts = events.select(F.col("proponentdocument").alias("document"), F.col("partition").alias("topic_partition"),
                            "offset", entry.alias("entry")).groupBy("document", "topic_partition").agg(
        F.max_by("entry", "offset").alias("entry")).select(
            "document", F.col("topic_partition").alias("partition"), "entry.*")
    run_to_end(start(upserts, os.path.join(work, "out"), os.path.join(work, "checkpoint"),
                     {"upserts": lambda b: b}, output_mode="update"))
    return current_table(read_output(spark, os.path.join(work, "out"), "upserts", upserts.schema),
                         read_table(spark, tables_dir, "proposal_feed"))


def current_table(upserts: DataFrame, log: DataFrame) -> DataFrame:
    """The per-document table from its emitted upserts: the newest per
    document, by arrival in ``log``."""
    fields = ["key", "proposalnumber", "product", "status", "timestamp", "offset"]
    newest = latest_by_key(upserts, ["document", "partition"], ["offset"], F.struct(*fields), "p").select(
        "document", "partition", *[f"p.{f}" for f in fields])
    arrivals = log_records(log.select("partition", "offset", "timestamp")).select("partition", "offset", "arrival")
    t = latest_by_key(newest.join(arrivals, ["partition", "offset"]), ["document"], ["arrival", "partition", "offset"],
                      F.struct("partition", *fields), "p")
    return t.select(
        "document", "p.key", "p.proposalnumber", "p.product", "p.status", "p.timestamp",
        F.col("p.partition").alias("source_partition"), F.col("p.offset").alias("source_offset"))


def proposal_table_changelog(spark: SparkSession, tables_dir: str, *,
                             max_files_per_trigger: int | None = None,
                             work_dir: str | None = None) -> DataFrame:
    """Every update of the per-document proposal table as a stream of
    changes: the new entry and the entry it replaced."""
    work = work_dir or new_work_dir(spark, "proposal-changelog")
    streams = {PROPOSAL_SRC: read_table_stream(spark, tables_dir, "proposal_feed", max_files_per_trigger)}
    schema = T.StructType(PROPOSAL_EVENT_SCHEMA.fields + [
        T.StructField("previous_key", T.StringType()), T.StructField("previous_offset", T.LongType())])
    out = _run_with_proposals(spark, streams, work, replaced_proposals, {"changes": lambda b: b})
    return read_output(spark, out, "changes", schema)


def proposal_replica_upserts(spark: SparkSession, tables_dir: str, *,
                             max_files_per_trigger: int | None = None,
                             work_dir: str | None = None) -> DataFrame:
    """Continuously merge captured proposal changes into a current copy of
    the proposal table, starting from its rows at capture start; an older or
    replayed change never overwrites a newer one."""
    work = work_dir or new_work_dir(spark, "proposal-replica")
    rows = read_table(spark, tables_dir, "proposal_rows")
    fields = [f for f in rows.columns if f != "key"]
    changes = read_table_stream(spark, tables_dir, "proposal_changes", max_files_per_trigger)
    image_fields = ["image_key"] + fields
    images = changes.where(F.col("op").isNotNull()).select(
        "key", "op",
        F.when(F.col("op") == "d", F.col("before.key")).otherwise(F.col("after.key")).alias("image_key"),
        *[F.when(F.col("op") == "d", F.col(f"before.{f}")).otherwise(F.col(f"after.{f}")).alias(f)
          for f in fields],
        F.col("source.lsn").alias("lsn"), "partition", "offset")
    schema = T.StructType(
        [T.StructField("key", T.StringType()), T.StructField("op", T.StringType()),
         T.StructField("image_key", T.StringType())]
        + [rows.schema[f] for f in fields]
        + [T.StructField("lsn", T.LongType()), T.StructField("partition", T.IntegerType()),
           T.StructField("offset", T.LongType()), T.StructField("deleted", T.BooleanType())])
    merged = by_state_bucket(images, "key").transformWithStateInPandas(
        statefulProcessor=ReplicaMerge(image_fields, schema.fieldNames()), outputStructType=schema,
        outputMode="Update", timeMode="None")
    run_to_end(start(merged, os.path.join(work, "out"), os.path.join(work, "checkpoint"),
                     {"merged": lambda b: b}, output_mode="update"))
    return replica_view(rows, read_output(spark, os.path.join(work, "out"), "merged", schema))


def replica_view(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """The replica table: capture-start rows overlaid with the merged
    changes, newest position per key, deleted keys absent."""
    fields = [f for f in rows.columns if f != "key"]
    base = rows.select("key", F.col("key").alias("image_key"), *fields,
                       F.lit(0).alias("_phase"), F.lit(None).cast("long").alias("lsn"),
                       F.lit(None).cast("int").alias("partition"),
                       F.lit(None).cast("long").alias("offset"), F.lit(False).alias("deleted"))
    changed = merged.select("key", "image_key", *fields, F.lit(1).alias("_phase"),
                            "lsn", "partition", "offset", "deleted")
    t = latest_by_key(base.unionByName(changed), ["key"], ["_phase", "lsn", "partition", "offset"],
                      F.struct("deleted", "image_key", *fields), "r")
    return t.where(~F.col("r.deleted")).select(
        F.col("r.image_key").alias("key"), *[F.col(f"r.{f}").alias(f) for f in fields])


def history_feed(spark: SparkSession, tables_dir: str, table: str = "proposal", *,
                 max_files_per_trigger: int | None = None,
                 work_dir: str | None = None) -> DataFrame:
    """Keep the type 2 history of ``<table>_rows`` up to date from
    ``<table>_changes``: each micro-batch keeps its changes and writes the
    versions of every changed key anew, so an older change that arrives late
    moves the versions after it. The history reads as the newest emission per
    (key, version), over the capture-start rows as the first versions."""
    work = work_dir or new_work_dir(spark, f"{table}-history")
    rows = read_table(spark, tables_dir, f"{table}_rows")
    changes = read_table_stream(spark, tables_dir, f"{table}_changes", max_files_per_trigger)
    out, kept = os.path.join(work, "out"), os.path.join(work, "kept")
    kept_schema = T.StructType(changes.schema.fields + [T.StructField("batch_id", T.IntegerType())])

    def write_versions(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("op").isNotNull()).write.mode("overwrite").parquet(_batch_folder(kept, "changes", batch_id))
        known = spark.read.schema(kept_schema).parquet(os.path.join(kept, "changes"))
        new = known.where((F.col("batch_id") == batch_id) & F.col("key").isNotNull())
        changed = new.select("key").distinct()
        # Only earlier changes can be of other keys, so only they are joined.
        earlier = known.where(F.col("batch_id") < batch_id).join(changed, "key", "left_semi")
        versions = history(rows.join(changed, "key", "left_semi"), distinct_records(new.unionByName(earlier).drop("batch_id")))
        _write_outputs(versions, batch_id, out, {"versions": lambda v: v})

    run_to_end(start_batches(changes, os.path.join(work, "checkpoint"), write_versions))
    return history_view(spark, rows, out)


def history_view(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """The history table from the emitted versions: the newest emission of
    each (key, version) wins; capture-start rows are the open first versions
    of keys that have not changed yet."""
    fields = [f for f in rows.columns if f != "key"]
    interval = ["valid_from", "valid_to", "is_current"]
    allv = rows.select("key", F.lit(1).alias("version"), *fields,
                       F.timestamp_millis(F.lit(CAPTURE_START_MS)).alias("valid_from"),
                       F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"),
                       F.lit(-1).alias("batch_id"))
    path = os.path.join(out_dir, "versions")
    if is_folder(spark, path):
        allv = allv.unionByName(spark.read.schema(allv.schema).parquet(path))
    latest = latest_by_key(allv, ["key", "version"], ["batch_id"], F.struct(*fields, *interval), "v")
    return latest.select("key", "version", *[F.col(f"v.{f}").alias(f) for f in fields + interval])


def proposal_history_feed(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Continuous type 2 history of the proposal table (see history_feed)."""
    return history_feed(spark, tables_dir, "proposal", **options)


def card_history_feed(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Continuous type 2 history of the credit card table (see history_feed)."""
    return history_feed(spark, tables_dir, "card", **options)
