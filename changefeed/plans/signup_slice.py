"""The smallest end-to-end slice of the flow, on a generic event stream.

Signups act as proposals and purchases as cards, each holder identified by
a zero-padded document made from its user id. Every card takes the proposal
in force for its document at the card's time (the latest proposal with a
time not after it, the greater event id on a tie) and matched cards are
routed to the product topics. Rows are not deduplicated: repeated events
count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators.routing import product_topic
from changefeed.operators.temporal import point_in_time_lookup
from changefeed.sources.tables import read_table

# Product of a signup: element (event_id mod 5) of this list.
SIGNUP_PRODUCTS = ("consignado", "private", "CONSIGNADO", "Private", "other")


def _document() -> F.Column:
    user = F.col("user_id").cast("string")
    return F.when(F.length(user) < 11, F.lpad(user, 11, "0")).otherwise(user)


def new_client_feeds(events: DataFrame) -> DataFrame:
    """Routed new clients from an ``events`` table (``event_id``, ``ts``,
    ``user_id``, ``event_type``)."""
    ev = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    products = F.array(*[F.lit(p) for p in SIGNUP_PRODUCTS])
    proposals = ev.where(F.col("event_type") == "signup").select(
        _document().alias("document"), "ts", F.lit(0).alias("side"), "event_id",
        F.struct(
            F.col("event_id").cast("string").alias("proposalNumber"),
            F.element_at(products, (F.pmod(F.col("event_id"), F.lit(5)) + 1).cast("int")).alias("product"),
        ).alias("proposal"),
    )
    cards = ev.where(F.col("event_type") == "purchase").select(
        _document().alias("document"), "ts", F.lit(1).alias("side"), "event_id",
        F.col("event_id").cast("string").alias("cardNumber"),
    )
    j = point_in_time_lookup(cards, proposals, "document", ["ts", "side", "event_id"], "ts",
                             "proposal", out="proposal", how="inner")
    topic = product_topic(F.col("proposal.product"))
    return j.where(topic.isNotNull()).select(
        topic.alias("topic"),
        F.col("document").alias("key"),
        "cardNumber",
        F.col("proposal.proposalNumber").alias("proposalNumber"),
        "document",
        F.col("proposal.product").alias("product"),
        F.lit("CREATED").alias("status"),
    )


def new_client_feeds_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed new clients from the ``events`` table of ``tables_dir``."""
    return new_client_feeds(read_table(spark, tables_dir, "events"))


# ----------------------------------------------------- reference SQL (DuckDB)
# Proposals and cards derived from the events table, joined as of each card's
# time (greatest proposal time not after it, greater event id on a tie).

NEW_CLIENT_FEEDS_SQL = """
WITH ev AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
u AS (
  SELECT lpad(user_id::VARCHAR, greatest(11, length(user_id::VARCHAR))::INTEGER, '0') AS document, ts, 0 AS side, event_id,
         {'num': event_id::VARCHAR,
          'product': ['consignado', 'private', 'CONSIGNADO', 'Private', 'other'][event_id % 5 + 1]} AS p
  FROM ev WHERE event_type = 'signup'
  UNION ALL
  SELECT lpad(user_id::VARCHAR, greatest(11, length(user_id::VARCHAR))::INTEGER, '0'), ts, 1, event_id, NULL FROM ev WHERE event_type = 'purchase'
), s AS (
  SELECT *, last_value(p IGNORE NULLS) OVER (PARTITION BY document ORDER BY ts, side, event_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS inforce
  FROM u
)
SELECT 'event-new-client-' || lower(inforce.product) AS topic, document AS "key",
       event_id::VARCHAR AS "cardNumber", inforce.num AS "proposalNumber", document,
       inforce.product AS product, 'CREATED' AS status
FROM s WHERE side = 1 AND lower(inforce.product) IN ('consignado', 'private')"""
