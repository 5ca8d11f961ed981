"""New clients that the onboarding join lost, found again and published.

A card that arrives before its holder's proposal gives no client, and neither
does one whose document was typed in another way than the proposal's. Once
both are in the logs, the holder can be told by the digits of the document.
The clients go to the topic that the join publishes to, so the product job
routes them like any others.

The job compares the whole logs each time, because a proposal of today can
recover a card of any earlier day. Every run keeps the clients it published,
and later runs leave their cards out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.functions.documents import holder_digits
from changefeed.operators.graph import write_table
from changefeed.operators.temporal import point_in_time_lookup
from changefeed.plans import feeds
from changefeed.plans.flow import CARD_SIDE, JOIN_ORDER, PROPOSAL_SIDE, cards_with_proposal
from changefeed.schemas import CARD_CDC_TOPIC, CLIENT_CREATED_TOPIC, CLIENT_FIELDS, CLIENT_READER_SCHEMA_ID
from changefeed.session import new_work_dir
from changefeed.sources.avro_frames import encode_frame
from changefeed.sources.topic_store import PARTITIONS, JobRun

JOB = "recovered-clients"
RECOVERED = ("card_key string, key string, cardNumber string, proposalNumber string, document string, product string, "
             "status string, cause string")
_COLUMNS = [c.split()[0] for c in RECOVERED.split(", ")]
# Microseconds of a moment before every record of a log.
_BEFORE_ALL = -(1 << 55)


def lost_cards(proposals: DataFrame, cards: DataFrame) -> DataFrame:
    """Cards that had no proposal in force at any of their events, each with
    the document, number and place of its last event."""
    last = F.struct("document", "cardnumber", "arrival", "partition", "offset")
    by_card = cards_with_proposal(proposals, cards).groupBy("card_key").agg(
        F.max_by(last, F.struct("arrival", "partition", "offset")).alias("last"),
        F.max(F.col("proposal").isNotNull()).alias("joined"))
    return by_card.where("not joined").select("card_key", "last.*", F.lit(CARD_SIDE).alias("side"))


def recover(proposals: DataFrame, cards: DataFrame) -> DataFrame:
    """The client of each lost card whose holder has a proposal: the last one
    before the card (``cause`` is ``typing``), else the first one after it
    (``late``). Columns as in ``RECOVERED``, and the card event's place."""
    content = ["proposalnumber", "product"]
    updates = proposals.select(
        holder_digits(F.col("proponentdocument")).alias("holder"), "arrival", F.lit(PROPOSAL_SIDE).alias("side"),
        F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
        F.struct(*content, F.lit("typing").alias("cause")).alias("proposal")).where("holder is not null")
    # With none before a card, the first one after it is the holder's first.
    # Placed before everything, it is what such a card finds in the same scan.
    first = updates.groupBy("holder").agg(
        F.min_by("proposal", F.struct("arrival", "partition", "offset")).alias("p")).select(
        "holder", F.timestamp_micros(F.lit(_BEFORE_ALL)).alias("arrival"), F.lit(PROPOSAL_SIDE).alias("side"),
        F.lit(-1).alias("partition"), F.lit(-1).cast("long").alias("offset"),
        F.struct(*[F.col(f"p.{c}") for c in content], F.lit("late").alias("cause")).alias("proposal"))
    lost = lost_cards(proposals, cards).withColumn("holder", holder_digits(F.col("document")))
    found = point_in_time_lookup(lost, first.unionByName(updates), "holder", JOIN_ORDER, "arrival", "proposal",
                                 out="proposal", how="inner")
    return found.select(
        "card_key", F.col("document").alias("key"), F.col("cardnumber").alias("cardNumber"),
        F.col("proposal.proposalnumber").alias("proposalNumber"), "document", "proposal.product",
        F.lit("CREATED").alias("status"), "proposal.cause", "arrival", "partition", "offset")


def publish_recovered(run: JobRun, tables_dir: str, on_error: str = "skip") -> None:
    """Publish the recovered clients that no earlier run has published."""
    proposals = write_table(feeds.proposal_events(feeds.decoded_proposals(run.spark, tables_dir, on_error)), "proposal-events")
    cards = write_table(feeds.card_events(feeds.decoded_cards(run.spark, tables_dir, on_error)), "card-events")
    known = run.all_states(RECOVERED).select("card_key")
    fresh = write_table(recover(proposals, cards).join(known, "card_key", "left_anti"), "recovered")
    events = fresh.select(
        F.lit(CLIENT_CREATED_TOPIC).alias("topic"), F.col("arrival").alias("timestamp"), F.encode("document", "UTF-8").alias("key"),
        encode_frame([F.col(f) for f in CLIENT_FIELDS], CLIENT_READER_SCHEMA_ID).alias("value"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.lit(CARD_CDC_TOPIC).alias("source_topic"), F.lit(None).cast("string").alias("outcome"),
        F.lit(None).cast("string").alias("reason"))
    run.publish(events, [CLIENT_CREATED_TOPIC], PARTITIONS, state=fresh.select(*_COLUMNS))


def recovered_clients(spark: SparkSession, tables_dir: str, topics_dir: str | None = None) -> DataFrame:
    """Every client that was recovered and published, one for each card."""
    topics_dir = topics_dir or new_work_dir(spark, "topics")
    publish_recovered(JobRun(spark, topics_dir, JOB), tables_dir)
    return JobRun(spark, topics_dir, JOB).all_states(RECOVERED)


# ----------------------------------------------------- reference SQL (DuckDB)

_DIGITS_SQL = "regexp_replace(translate({c}, '０１２３４５６７８９', '0123456789'), '[^0-9]', '', 'g')"
_HOLDER_SQL = f"CASE WHEN length({_DIGITS_SQL}) BETWEEN 1 AND 11 THEN lpad({_DIGITS_SQL}, 11, '0') END"

RECOVERED_CLIENTS_SQL = f"""
WITH lost AS (
  SELECT {_HOLDER_SQL.format(c='document')} AS holder, *
  FROM (
    SELECT card_key, arg_max(document, (arrival, "partition", "offset")) AS document,
           arg_max(cardnumber, (arrival, "partition", "offset")) AS cardnumber,
           max((arrival, 1, "partition", "offset")) AS place
    FROM ({feeds.CARDS_WITH_PROPOSAL_SQL}) WHERE side = 1
    GROUP BY card_key HAVING bool_and(inforce IS NULL)
  )
), p AS (
  SELECT {_HOLDER_SQL.format(c='proponentdocument')} AS holder, proposalnumber, product,
         (arrival, 0, "partition", "offset") AS place
  FROM ({feeds.PROPOSAL_DECODED_SQL}) WHERE outcome = 'event'
), ranked AS (
  SELECT lost.card_key, document, cardnumber, proposalnumber, product, p.place < lost.place AS before,
         row_number() OVER (PARTITION BY lost.card_key, p.place < lost.place ORDER BY p.place) AS nth,
         count(*) OVER (PARTITION BY lost.card_key, p.place < lost.place) AS of_them,
         bool_or(p.place < lost.place) OVER (PARTITION BY lost.card_key) AS any_before
  FROM lost JOIN p ON lost.holder = p.holder
)
SELECT card_key, document AS "key", cardnumber AS "cardNumber", proposalnumber AS "proposalNumber", document, product,
       'CREATED' AS status, CASE WHEN before THEN 'typing' ELSE 'late' END AS cause
FROM ranked WHERE before = any_before AND nth = CASE WHEN before THEN of_them ELSE 1 END"""
