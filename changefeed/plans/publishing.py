"""The onboarding flow as four jobs chained through topics.

* ``proposal-created`` and ``card-created`` read the captured change topics and
  publish created-events keyed by the holder's document;
* ``client-created`` reads these two topics, gives each card the proposal in
  force for its document and publishes client-created events;
* ``client-by-product`` reads those and publishes each to its product's topic.

Each run of a job takes up where its last one ended (see ``topic_store``).
With ``on_error='fail'`` a job stops at a record that does not decode or lacks
a required field, naming it; with ``'skip'`` it sends such records to the
dead-letter topic while good ones pass on. :func:`replay` publishes records
that were repaired there.

The client job keeps the latest proposal of each document from run to run. A
proposal read by an earlier run is in force for every card read later.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators.routing import product_topic
from changefeed.operators.temporal import latest_by_key, point_in_time_lookup
from changefeed.plans import recovery
from changefeed.schemas import (
    CARD_CREATED_SCHEMA_ID, CARD_CREATED_TOPIC, CARD_FIELDS, CARD_SUBJECT, CLIENT_CREATED_TOPIC, CLIENT_FIELDS,
    CLIENT_READER_SCHEMA_ID, CLIENT_SUBJECT, CLIENT_TOPIC_PREFIX, PROPOSAL_CREATED_SCHEMA_ID, PROPOSAL_CREATED_TOPIC,
    PROPOSAL_FIELDS, PROPOSAL_SUBJECT, ROUTED_PRODUCTS,
)
from changefeed.session import new_work_dir
from changefeed.sources.avro_frames import decode_frames, encode_frame
from changefeed.sources.json_feed import decode_json, missing_fields
from changefeed.sources.tables import read_table
from changefeed.sources.topic_store import DEAD_LETTERS, PARTITIONS, PUBLISHED, JobRun, read_topic

CLIENT_TOPICS = tuple(CLIENT_TOPIC_PREFIX + p for p in ROUTED_PRODUCTS)

# (change table, topic, fields, column with the document, schema id)
_PROPOSALS = ("proposal_feed", PROPOSAL_CREATED_TOPIC, PROPOSAL_FIELDS, "proponentdocument", PROPOSAL_CREATED_SCHEMA_ID)
_CARDS = ("card_feed", CARD_CREATED_TOPIC, CARD_FIELDS, "portadordocument", CARD_CREATED_SCHEMA_ID)

_ORDER = ["arrival", "side", "partition", "offset"]
_LATEST_PROPOSAL = "document string, proposal struct<proposalnumber: string, product: string>"


def _outcomes(decoded: DataFrame, topic: Column, key: Column, fields: Sequence[str], schema_id: int,
              required: Sequence[str] = ()) -> DataFrame:
    """Each decoded record as the event it becomes or, when it is rejected, as
    a dead letter with its key and value as received. One pass over the input
    gives both."""
    good = F.col("outcome") == "event"
    reason = F.coalesce("reason", F.concat(F.lit("missing "), F.array_join(missing_fields(required), ", "))) if required else F.col("reason")
    # Tombstones are known by their null value; asking for the outcome would decode every record twice.
    rows = decoded.where(F.col("raw_value").isNotNull()).select(
        F.when(good, topic).otherwise(F.lit(DEAD_LETTERS)).alias("to"),
        F.when(good, F.col("arrival")).otherwise(F.col("timestamp")).alias("timestamp"),
        F.when(good, F.encode(key, "UTF-8")).otherwise(F.col("record_key_bytes")).alias("key"),
        F.when(good, encode_frame([F.col(f) for f in fields], schema_id)).otherwise(F.col("raw_value")).alias("value"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.col("topic").alias("source_topic"), F.when(~good, F.col("outcome")).alias("outcome"), F.when(~good, reason).alias("reason"))
    return rows.where(F.col("to").isNotNull()).withColumnRenamed("to", "topic").select(*PUBLISHED)


def _created(run: JobRun, tables_dir: str, on_error: str, job: tuple, repaired: DataFrame | None = None) -> None:
    table, topic, fields, document, schema_id = job
    if repaired is None:
        records = run.new_records(table, read_table(run.spark, tables_dir, table))
    else:
        records = repaired.withColumn("arrival", F.col("timestamp"))
    events = _outcomes(decode_json(records, fields, on_error=on_error), F.lit(topic), F.col(document), fields, schema_id, fields)
    if repaired is not None:
        events = run.not_yet_published(events, [topic, DEAD_LETTERS])
    run.publish(events, [topic, DEAD_LETTERS], PARTITIONS)


def _read_events(run: JobRun, tables_dir: str, on_error: str, topic: str, subject: str, fields: Sequence[str]) -> DataFrame:
    """New events of a published topic, placed where their source record was."""
    records = run.new_records(topic, read_topic(run.spark, run.topics_dir, topic))
    decoded = decode_frames(records, read_table(run.spark, tables_dir, "schema_versions"), subject, fields, on_error=on_error)
    return decoded.where(F.col("outcome") == "event").select(
        *fields, F.col("timestamp").alias("arrival"), F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"), F.col("source_topic"))


def _client_created(run: JobRun, tables_dir: str, on_error: str) -> None:
    proposals = _read_events(run, tables_dir, on_error, PROPOSAL_CREATED_TOPIC, PROPOSAL_SUBJECT, PROPOSAL_FIELDS).select(
        F.col("proponentdocument").alias("document"), "arrival", F.lit(0).alias("side"), "partition", "offset",
        F.struct("proposalnumber", "product").alias("proposal"))
    known = run.state(_LATEST_PROPOSAL).select(
        "document", F.timestamp_micros(F.lit(0)).alias("arrival"), F.lit(0).alias("side"), F.lit(-1).alias("partition"),
        F.lit(-1).cast("long").alias("offset"), "proposal")
    updates = known.unionByName(proposals)
    cards = _read_events(run, tables_dir, on_error, CARD_CREATED_TOPIC, CARD_SUBJECT, CARD_FIELDS).select(
        F.col("portadordocument").alias("document"), "arrival", F.lit(1).alias("side"), "partition", "offset", "cardnumber", "source_topic")
    matched = point_in_time_lookup(cards, updates, "document", _ORDER, "arrival", "proposal", out="proposal", how="inner")
    client = {"key": F.col("document"), "cardNumber": F.col("cardnumber"), "proposalNumber": F.col("proposal.proposalnumber"),
              "document": F.col("document"), "product": F.col("proposal.product"), "status": F.lit("CREATED")}
    events = matched.select(
        F.lit(CLIENT_CREATED_TOPIC).alias("topic"), F.col("arrival").alias("timestamp"), F.encode("document", "UTF-8").alias("key"),
        encode_frame([client[f] for f in CLIENT_FIELDS], CLIENT_READER_SCHEMA_ID).alias("value"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "source_topic",
        F.lit(None).cast("string").alias("outcome"), F.lit(None).cast("string").alias("reason"))
    latest = latest_by_key(updates, ["document"], _ORDER, F.col("proposal"), "proposal")
    run.publish(events, [CLIENT_CREATED_TOPIC], PARTITIONS, state=latest)


def _route(run: JobRun, records: DataFrame, tables_dir: str, on_error: str) -> DataFrame:
    decoded = decode_frames(records, read_table(run.spark, tables_dir, "schema_versions"), CLIENT_SUBJECT, CLIENT_FIELDS, on_error=on_error)
    return _outcomes(decoded, product_topic(F.col("product")), F.col("record_key_bytes").cast("string"), CLIENT_FIELDS,
                     CLIENT_READER_SCHEMA_ID)


def _by_product(run: JobRun, tables_dir: str, on_error: str) -> None:
    clients = run.new_records(CLIENT_CREATED_TOPIC, read_topic(run.spark, run.topics_dir, CLIENT_CREATED_TOPIC))
    # A routed client still names the card record it came from.
    source = clients.select("key", "value", "timestamp", "arrival", F.col("source_partition").alias("partition"),
                            F.col("source_offset").alias("offset"), F.col("source_topic").alias("topic"))
    run.publish(_route(run, source, tables_dir, on_error), [*CLIENT_TOPICS, DEAD_LETTERS], PARTITIONS)


def _feed_by_product(run: JobRun, tables_dir: str, on_error: str) -> None:
    clients = run.new_records("client_feed", read_table(run.spark, tables_dir, "client_feed"))
    run.publish(_route(run, clients, tables_dir, on_error), [*CLIENT_TOPICS, DEAD_LETTERS], PARTITIONS)


JOBS: dict[str, Callable[[JobRun, str, str], None]] = {
    "proposal-created": lambda run, tables, on_error: _created(run, tables, on_error, _PROPOSALS),
    "card-created": lambda run, tables, on_error: _created(run, tables, on_error, _CARDS),
    "client-created": _client_created,
    "client-by-product": _by_product,
    # The same routing for client events that another system publishes.
    "client-feed-by-product": _feed_by_product,
    # Clients that the join lost, found again once their proposal is there.
    recovery.JOB: recovery.publish_recovered,
}
FLOW = ("proposal-created", "card-created", "client-created", "client-by-product")


def run_job(spark: SparkSession, job: str, tables_dir: str, topics_dir: str, on_error: str = "fail") -> None:
    """Publish what is new for ``job`` since its last run."""
    JOBS[job](JobRun(spark, topics_dir, job), tables_dir, on_error)


def replay(spark: SparkSession, job: str, repaired: DataFrame, topics_dir: str) -> None:
    """Publish ``repaired`` records of the input of ``proposal-created`` or
    ``card-created``. Records keep their partition, offset and timestamp; a
    record that was published before is left out, so a second replay of the
    same ones publishes nothing."""
    source = {"proposal-created": _PROPOSALS, "card-created": _CARDS}[job]
    _created(JobRun(spark, topics_dir, job), "", "skip", source, repaired)


def published_records(spark: SparkSession, tables_dir: str, topics_dir: str | None = None) -> DataFrame:
    """Every record that the four chained jobs publish."""
    topics_dir = topics_dir or new_work_dir(spark, "topics")
    for job in FLOW:
        run_job(spark, job, tables_dir, topics_dir, on_error="skip")
    topics = [read_topic(spark, topics_dir, t) for t in (PROPOSAL_CREATED_TOPIC, CARD_CREATED_TOPIC, CLIENT_CREATED_TOPIC, *CLIENT_TOPICS)]
    out = topics[0]
    for topic in topics[1:]:
        out = out.unionByName(topic)
    return out.select("topic", "partition", "offset", "timestamp", "key", "value", "source_partition", "source_offset")


def dead_letters(spark: SparkSession, topics_dir: str) -> DataFrame:
    """The rejected records as they were received, each with the reason."""
    return read_topic(spark, topics_dir, DEAD_LETTERS).select(
        F.col("source_topic").alias("topic"), F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
        "timestamp", "key", "value", "outcome", "reason")


def dead_letter_records(spark: SparkSession, tables_dir: str, topics_dir: str | None = None) -> DataFrame:
    """Every record of the three topics that decoding rejects, read back from
    the dead-letter topic that the jobs fill beside their good records."""
    topics_dir = topics_dir or new_work_dir(spark, "topics")
    for job in ("proposal-created", "card-created", "client-feed-by-product"):
        run_job(spark, job, tables_dir, topics_dir, on_error="skip")
    return dead_letters(spark, topics_dir)
