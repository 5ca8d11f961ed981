"""The onboarding flow as batch jobs: events, the point-in-time join, routing.

Proposal and card change topics become created-events keyed by document; each
card is joined to the proposal in force for its holder's document when the
card arrived; matched cards become client-created events, which are routed
to one topic per product. The reports in this module look at the same join
from other angles (lost cards, stale proposals, deletes, timing).

Join order: events are ordered by arrival, then proposals before cards, then
partition, then offset. A proposal replaces the earlier one of its document
whatever its key, and a delete record still counts as a proposal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.functions.time import utc_date, utc_week
from changefeed.operators.routing import product_topic, route
from changefeed.operators.segmented import bucket_for, next_value, row_numbers
from changefeed.operators.temporal import latest_by_key, point_in_time_lookup, time_slice
from changefeed.plans import feeds
from changefeed.schemas import CLIENT_FIELDS

JOIN_ORDER = ["arrival", "side", "partition", "offset"]
PROPOSAL_SIDE = 0
CARD_SIDE = 1


def _proposal_updates(proposals: DataFrame) -> DataFrame:
    """Proposal events as updates of the per-document table."""
    return proposals.select(
        F.col("proponentdocument").alias("document"),
        "arrival",
        F.lit(PROPOSAL_SIDE).alias("side"),
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        F.struct(
            "key", "proposalnumber", "product", "status", "deleted", "arrival", "timestamp",
            F.col("source_partition").alias("partition"),
            F.col("source_offset").alias("offset"),
        ).alias("proposal"),
    )


def _card_lookups(cards: DataFrame) -> DataFrame:
    """Card events in the join's shape."""
    return cards.select(
        F.col("portadordocument").alias("document"),
        "arrival",
        F.lit(CARD_SIDE).alias("side"),
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        F.col("key").alias("card_key"),
        "cardnumber",
        F.col("status").alias("card_status"),
        F.col("deleted").alias("card_deleted"),
        F.col("timestamp").alias("card_timestamp"),
    )


def cards_with_proposal(proposals: DataFrame, cards: DataFrame, how: str = "left") -> DataFrame:
    """Every card event with the proposal in force for its document
    (``proposal``, null when none), as a point-in-time lookup."""
    return point_in_time_lookup(
        _card_lookups(cards), _proposal_updates(proposals), "document",
        JOIN_ORDER, "arrival", "proposal", out="proposal", how=how,
    )


def joined_cards(spark: SparkSession, tables_dir: str, how: str = "left",
                 on_error: str = "skip") -> DataFrame:
    proposals = feeds.proposal_events(feeds.decoded_proposals(spark, tables_dir, on_error))
    cards = feeds.card_events(feeds.decoded_cards(spark, tables_dir, on_error))
    return cards_with_proposal(proposals, cards, how)


def to_client_events(joined: DataFrame) -> DataFrame:
    """Client-created events from matched cards: the card's document as key
    and document, card number, the proposal's number and product unchanged,
    status ``CREATED`` whatever either input's status says."""
    return joined.where(F.col("proposal").isNotNull()).select(
        F.col("document").alias("record_key"),
        F.col("document").alias("key"),
        F.col("cardnumber").alias("cardNumber"),
        F.col("proposal.proposalnumber").alias("proposalNumber"),
        F.col("document"),
        F.col("proposal.product").alias("product"),
        F.lit("CREATED").alias("status"),
        F.col("card_timestamp").alias("timestamp"),
        F.col("partition").alias("card_partition"),
        F.col("offset").alias("card_offset"),
    )


# ---------------------------------------------------------------- named jobs

def proposal_created_events(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Proposal change topic to proposal-created events keyed by document.

    One row per decoded record with all five fields present, delete records
    included; tombstones, undecodable and incomplete records give no row.
    """
    ev = feeds.proposal_events(feeds.decoded_proposals(spark, tables_dir, on_error))
    return ev.select("record_key", "key", "proposalnumber", "proponentdocument", "product",
                     "status", "timestamp", "source_partition", "source_offset")


def card_created_events(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Card change topic to card-created events keyed by the holder's document."""
    ev = feeds.card_events(feeds.decoded_cards(spark, tables_dir, on_error))
    return ev.select("record_key", "key", "cardnumber", "portadordocument", "status",
                     "timestamp", "source_partition", "source_offset")


def lookup_join_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card event with the proposal in force for its document when it
    arrived, or nulls, so unmatched cards stay visible."""
    j = joined_cards(spark, tables_dir, "left")
    return j.select(
        "document", "card_key", "cardnumber", "card_timestamp",
        F.col("partition").alias("card_partition"), F.col("offset").alias("card_offset"),
        F.col("proposal.key").alias("proposal_key"),
        F.col("proposal.proposalnumber").alias("proposalnumber"),
        F.col("proposal.product").alias("product"),
        F.col("proposal.status").alias("proposal_status"),
        F.col("proposal.partition").alias("proposal_partition"),
        F.col("proposal.offset").alias("proposal_offset"),
    )


def client_created_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client-created events for cards with a proposal in force; cards that
    arrive before any proposal of their document give nothing."""
    return to_client_events(joined_cards(spark, tables_dir, "inner"))


def routed_clients(clients: DataFrame) -> DataFrame:
    """Client events with a product topic, topic first."""
    r = route(clients)
    return r.select("topic", *[c for c in clients.columns])


def onboarding_routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposal decoding, card decoding, the join and product routing in one
    plan: one row per client event whose product has a topic."""
    return routed_clients(client_created_events(spark, tables_dir))


def clients_by_product(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Framed Avro client events routed to the consignado or private topic by
    product, ignoring letter case; all other products are dropped."""
    ev = feeds.client_events(feeds.decoded_clients(spark, tables_dir, on_error))
    return route(ev).select("topic", "record_key", *CLIENT_FIELDS, "source_partition", "source_offset")


def latest_proposal_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current proposal per document: the document's last proposal event by
    arrival, partition and offset, whatever its proposal key."""
    ev = feeds.proposal_events(feeds.decoded_proposals(spark, tables_dir))
    latest = latest_by_key(
        ev, ["proponentdocument"], ["arrival", "source_partition", "source_offset"],
        F.struct("key", "proposalnumber", "product", "status", "timestamp",
                 "source_partition", "source_offset"), "p",
    )
    return latest.select(
        F.col("proponentdocument").alias("document"),
        *[F.col(f"p.{c}").alias(c) for c in
          ("key", "proposalnumber", "product", "status", "timestamp", "source_partition", "source_offset")],
    )


def current_proposals_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The proposal topic as a table by record key: the last update per key
    wins and a tombstone deletes it. Undecodable records never delete."""
    d = feeds.decoded_proposals(spark, tables_dir)
    ups = d.where(F.col("outcome") != "undecodable").withColumn(
        "record_key", F.col("record_key_bytes").cast("string"))
    row = F.struct("outcome", "key", "proposalnumber", "proponentdocument", "product", "status",
                   "deleted", "partition", "offset", "timestamp")
    # Within one partition the greatest offset wins; across partitions the
    # winners compare by timestamp, then partition.
    per_partition = latest_by_key(ups, ["record_key", "partition"], ["offset"], row, "r")
    winner = latest_by_key(per_partition, ["record_key"],
                           [F.col("r.timestamp"), F.col("partition")], F.col("r"), "w")
    return winner.where(F.col("w.outcome") != "tombstone").select(
        "record_key",
        *[F.col(f"w.{c}").alias(c) for c in
          ("key", "proposalnumber", "proponentdocument", "product", "status", "deleted",
           "partition", "offset")],
    )


def document_proposal_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, which proposal was in force over which arrival interval."""
    ev = feeds.proposal_events(feeds.decoded_proposals(spark, tables_dir))
    order = ["arrival", "source_partition", "source_offset"]
    t = ev.withColumnRenamed("proponentdocument", "document")
    # Both scans share one slice column, hence one partitioning of the rows.
    t = t.withColumn("_slice", bucket_for(["document"], time_slice("arrival")))
    t = row_numbers(t, ["document"], order, "_slice", "seq")
    t = next_value(t, ["document"], order, "_slice", F.col("arrival"), "in_force_to")
    return t.select("document", "seq", "key", "proposalnumber", "product", "status",
                    F.col("arrival").alias("in_force_from"), "in_force_to")


def final_vs_in_force_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched cards whose proposal in force differs from their document's
    final proposal, the error a join against the final table would make."""
    matched = lookup_join_left(spark, tables_dir).where(F.col("proposal_key").isNotNull())
    final = latest_proposal_by_document(spark, tables_dir).select(
        "document", F.col("key").alias("final_key"), F.col("product").alias("final_product"),
        "source_partition", "source_offset")
    j = matched.join(final, "document", "inner")
    return j.where(
        (F.col("proposal_partition") != F.col("source_partition"))
        | (F.col("proposal_offset") != F.col("source_offset"))
    ).select(
        "card_partition", "card_offset", "document",
        F.col("proposal_key").alias("in_force_key"),
        F.col("product").alias("in_force_product"),
        "final_key", "final_product",
        (~F.col("product").eqNullSafe(F.col("final_product"))).alias("product_changed"),
    )


def _unmatched_with_next_proposal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards with no proposal in force, each with the first proposal event of
    its document that comes after it in join order (``next_proposal``).

    No proposal of such a card's document precedes it, so the first one
    after it is the document's first proposal event overall: a
    map-side-combined aggregate per document, then an equi-join.
    """
    proposals = feeds.proposal_events(feeds.decoded_proposals(spark, tables_dir))
    cards = feeds.card_events(feeds.decoded_cards(spark, tables_dir))
    lost = cards_with_proposal(proposals, cards, "left").where(F.col("proposal").isNull()).drop("proposal")
    ups = _proposal_updates(proposals)
    first = ups.groupBy("document").agg(
        F.min_by("proposal", F.struct("arrival", "partition", "offset")).alias("next_proposal"))
    return lost.join(first, "document", "left")


def card_first_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards lost because they arrived before any proposal of their
    document, and how long until one did arrive."""
    r = _unmatched_with_next_proposal(spark, tables_dir).where(F.col("next_proposal").isNotNull())
    return r.select(
        F.col("partition").alias("card_partition"),
        F.col("offset").alias("card_offset"),
        "document",
        F.col("arrival").alias("card_arrival"),
        F.col("next_proposal.arrival").alias("proposal_arrival"),
        (F.unix_micros("next_proposal.arrival") - F.unix_micros("arrival")).alias("delay_us"),
    )


def lost_cards_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards without a proposal in force per day, split by whether a
    proposal for the document arrived later or never."""
    r = _unmatched_with_next_proposal(spark, tables_dir).select(
        utc_date(F.col("card_timestamp")).alias("day"),
        F.when(F.col("next_proposal").isNotNull(), F.lit("proposal_later"))
        .otherwise(F.lit("never")).alias("reason"),
        "document",
    )
    return r.groupBy("day", "reason").agg(
        F.count(F.lit(1)).alias("cards"), F.countDistinct("document").alias("documents"))


def clients_by_proposal_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client events per status of the proposal they came from; clients from
    rejected or cancelled proposals are still created."""
    m = lookup_join_left(spark, tables_dir).where(F.col("proposal_key").isNotNull())
    return m.groupBy("proposal_status").agg(
        F.count(F.lit(1)).alias("clients"), F.countDistinct("card_key").alias("cards"))


def clients_from_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client events built from a deleted card or from a deleted proposal
    still in force; the flow treats both as creations."""
    j = joined_cards(spark, tables_dir, "inner")
    out = j.select(
        F.col("partition").alias("card_partition"),
        F.col("offset").alias("card_offset"),
        "document",
        F.coalesce(F.col("card_deleted") == "true", F.lit(False)).alias("card_deleted"),
        F.coalesce(F.col("proposal.deleted") == "true", F.lit(False)).alias("proposal_deleted"),
    )
    return out.where(F.col("card_deleted") | F.col("proposal_deleted"))


def time_to_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the time from its first proposal to its first card after it."""
    proposals = _proposal_updates(
        feeds.proposal_events(feeds.decoded_proposals(spark, tables_dir))).where(
        F.col("document").isNotNull())
    first = proposals.groupBy("document").agg(
        F.min_by(F.struct("arrival", "partition", "offset"),
                 F.struct("arrival", "partition", "offset")).alias("p"))
    cards = _card_lookups(feeds.card_events(feeds.decoded_cards(spark, tables_dir)))
    card_pos = F.struct(F.col("arrival").alias("a"), F.col("side").alias("s"),
                        F.col("partition").alias("p"), F.col("offset").alias("o"))
    proposal_pos = F.struct(F.col("p.arrival").alias("a"), F.lit(PROPOSAL_SIDE).alias("s"),
                            F.col("p.partition").alias("p"), F.col("p.offset").alias("o"))
    after = cards.join(first, "document").where(card_pos > proposal_pos)
    firsts = after.groupBy("document").agg(
        F.first("p.arrival").alias("first_proposal_arrival"),
        F.min_by("arrival", F.struct("arrival", "partition", "offset")).alias("first_card_arrival"),
    )
    return firsts.select(
        "document", "first_proposal_arrival", "first_card_arrival",
        (F.unix_micros("first_card_arrival") - F.unix_micros("first_proposal_arrival")).alias("delay_us"),
    )


def client_dedup_by_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One client event per card number, the first in join order, with the
    number of client events the card number produced."""
    j = joined_cards(spark, tables_dir, "inner")
    row = F.struct(
        F.col("document"),
        F.col("proposal.proposalnumber").alias("proposalNumber"),
        F.col("proposal.product").alias("product"),
        F.col("partition").alias("card_partition"),
        F.col("offset").alias("card_offset"),
    )
    g = j.groupBy(F.col("cardnumber").alias("cardNumber")).agg(
        F.min_by(row, F.struct("arrival", "partition", "offset")).alias("f"),
        F.count(F.lit(1)).alias("clients"),
    )
    return g.select("cardNumber", "f.document", "f.proposalNumber", "f.product",
                    "f.card_partition", "f.card_offset", "clients")


def unknown_product_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product values of client events that match no product topic, the
    events routing drops silently."""
    ev = feeds.client_events(feeds.decoded_clients(spark, tables_dir))
    dropped = ev.where(product_topic(F.col("product")).isNull())
    return dropped.groupBy("product").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("document").alias("documents"))


def product_feed_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New clients per product topic and day, with distinct holders."""
    ev = feeds.client_events(feeds.decoded_clients(spark, tables_dir))
    r = route(ev).withColumn("day", utc_date(F.col("timestamp")))
    return r.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("clients"), F.countDistinct("document").alias("holders"))


def approx_distinct_holders_by_topic(spark: SparkSession, tables_dir: str,
                                     rsd: float = 0.01) -> DataFrame:
    """Clients per product topic and week, with an estimate of distinct
    holders from a HyperLogLog++ sketch (``rsd`` relative standard error)."""
    ev = feeds.client_events(feeds.decoded_clients(spark, tables_dir))
    r = route(ev).withColumn("week", utc_week(F.col("timestamp")))
    return r.groupBy("topic", "week").agg(
        F.count(F.lit(1)).alias("clients"),
        F.approx_count_distinct("document", rsd).cast("double").alias("holders"),
    )


def onboarding_funnel_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly funnel: proposals created, cards created, clients joined and
    clients routed to a product topic."""
    dp = feeds.decoded_proposals(spark, tables_dir)
    dc = feeds.decoded_cards(spark, tables_dir)
    created = (F.col("outcome") == "event") & (F.col("op") == "c")
    proposals = dp.where(created).select("timestamp", F.lit("proposals").alias("kind"))
    cards = dc.where(created).select("timestamp", F.lit("cards").alias("kind"))
    clients = to_client_events(cards_with_proposal(
        feeds.proposal_events(dp), feeds.card_events(dc), "inner"))
    # A client's row also tells whether it is routed, so cards are looked up once.
    clients = route(clients, keep_unrouted=True).select("timestamp", F.lit("clients").alias("kind"), "topic")
    allk = proposals.unionByName(cards).unionByName(clients, allowMissingColumns=True)
    weekly = allk.withColumn("week", utc_week(F.col("timestamp")))
    return weekly.groupBy("week").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in ("proposals", "cards", "clients")],
        F.count("topic").alias("routed"))


STAGE_OUTCOMES = (
    [("proposal_read", o) for o in ("event", "tombstone", "undecodable", "incomplete")]
    + [("card_read", o) for o in ("event", "tombstone", "undecodable", "incomplete")]
    + [("client", "matched"), ("client", "unmatched")]
    + [("route", "event-new-client-consignado"), ("route", "event-new-client-private"),
       ("route", "dropped")]
)


def stage_counts(decoded_proposals: DataFrame, decoded_cards: DataFrame, in_force: DataFrame | None = None) -> DataFrame:
    """Records at each stage of the flow, as (stage, outcome, records).
    ``in_force`` holds proposal events of earlier inputs that cards may match;
    they are not counted."""
    reads = (
        decoded_proposals.select(F.lit("proposal_read").alias("stage"), "outcome")
        .unionByName(decoded_cards.select(F.lit("card_read").alias("stage"), "outcome"))
    )
    proposals = feeds.proposal_events(decoded_proposals)
    if in_force is not None:
        proposals = proposals.unionByName(in_force, allowMissingColumns=True)
    joined = cards_with_proposal(proposals, feeds.card_events(decoded_cards), "left")
    matched = F.col("proposal").isNotNull()
    # Each card's row gives both of its outcomes, so cards are looked up once.
    outcomes = joined.select(
        F.when(matched, F.lit("matched")).otherwise(F.lit("unmatched")).alias("client"),
        F.when(matched, F.coalesce(product_topic(F.col("proposal.product")), F.lit("dropped"))).alias("route"),
    ).unpivot([], ["client", "route"], "stage", "outcome").where(F.col("outcome").isNotNull())
    counted = reads.unionByName(outcomes).groupBy("stage", "outcome").agg(F.count(F.lit(1)).alias("records"))
    spark = decoded_proposals.sparkSession
    domain = spark.createDataFrame(STAGE_OUTCOMES, "stage string, outcome string")
    return domain.join(counted, ["stage", "outcome"], "left").select(
        "stage", "outcome", F.coalesce("records", F.lit(0)).cast("long").alias("records"))


def onboarding_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final record counts per stage and outcome of the onboarding flow; no
    card number or document is part of the output."""
    return stage_counts(feeds.decoded_proposals(spark, tables_dir),
                        feeds.decoded_cards(spark, tables_dir))


# ----------------------------------------------------- reference SQL (DuckDB)

_ROUTE_SQL = ("CASE lower(translate({c}, 'İıſK', 'iisk')) "
              "WHEN 'consignado' THEN 'event-new-client-consignado' "
              "WHEN 'private' THEN 'event-new-client-private' END")

PROPOSAL_CREATED_EVENTS_SQL = f"""
SELECT proponentdocument AS record_key, "key", proposalnumber, proponentdocument, product, status,
       "timestamp", "partition" AS source_partition, "offset" AS source_offset
FROM ({feeds.PROPOSAL_DECODED_SQL}) WHERE outcome = 'event'"""

CARD_CREATED_EVENTS_SQL = f"""
SELECT portadordocument AS record_key, "key", cardnumber, portadordocument, status,
       "timestamp", "partition" AS source_partition, "offset" AS source_offset
FROM ({feeds.CARD_DECODED_SQL}) WHERE outcome = 'event'"""

LOOKUP_JOIN_LEFT_SQL = f"""
SELECT document, card_key, cardnumber, card_timestamp,
       "partition" AS card_partition, "offset" AS card_offset,
       inforce.key AS proposal_key, inforce.proposalnumber AS proposalnumber,
       inforce.product AS product, inforce.status AS proposal_status,
       inforce.partition AS proposal_partition, inforce.offset AS proposal_offset
FROM ({feeds.CARDS_WITH_PROPOSAL_SQL}) WHERE side = 1"""

CLIENT_CREATED_EVENTS_SQL = f"""
SELECT document AS record_key, document AS "key", cardnumber AS "cardNumber",
       inforce.proposalnumber AS "proposalNumber", document, inforce.product AS product,
       'CREATED' AS status, card_timestamp AS "timestamp",
       "partition" AS card_partition, "offset" AS card_offset
FROM ({feeds.CARDS_WITH_PROPOSAL_SQL}) WHERE side = 1 AND inforce IS NOT NULL"""

ONBOARDING_ROUTED_SQL = f"""
SELECT {_ROUTE_SQL.format(c='product')} AS topic, *
FROM ({CLIENT_CREATED_EVENTS_SQL})
WHERE {_ROUTE_SQL.format(c='product')} IS NOT NULL"""

LATEST_PROPOSAL_BY_DOCUMENT_SQL = f"""
SELECT proponentdocument AS document, "key", proposalnumber, product, status, "timestamp",
       "partition" AS source_partition, "offset" AS source_offset
FROM ({feeds.PROPOSAL_DECODED_SQL}) WHERE outcome = 'event'
QUALIFY row_number() OVER (PARTITION BY proponentdocument
                           ORDER BY arrival DESC, "partition" DESC, "offset" DESC) = 1"""

DOCUMENT_PROPOSAL_TIMELINE_SQL = f"""
SELECT proponentdocument AS document,
       row_number() OVER w AS seq, "key", proposalnumber, product, status,
       arrival AS in_force_from, lead(arrival) OVER w AS in_force_to
FROM ({feeds.PROPOSAL_DECODED_SQL}) WHERE outcome = 'event'
WINDOW w AS (PARTITION BY proponentdocument ORDER BY arrival, "partition", "offset")"""

CURRENT_PROPOSALS_FROM_FEED_SQL = f"""
WITH ups AS (
  SELECT decode(record_key_bytes) AS record_key, * FROM ({feeds.PROPOSAL_DECODED_SQL})
  WHERE outcome <> 'undecodable'
), per_partition AS (
  SELECT * FROM ups
  QUALIFY row_number() OVER (PARTITION BY record_key, "partition" ORDER BY "offset" DESC) = 1
)
SELECT record_key, "key", proposalnumber, proponentdocument, product, status, deleted, "partition", "offset"
FROM per_partition
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY "timestamp" DESC, "partition" DESC) = 1
    AND outcome <> 'tombstone'"""

FINAL_VS_IN_FORCE_DIFF_SQL = f"""
WITH m AS ({LOOKUP_JOIN_LEFT_SQL}), f AS ({LATEST_PROPOSAL_BY_DOCUMENT_SQL})
SELECT m.card_partition, m.card_offset, m.document, m.proposal_key AS in_force_key,
       m.product AS in_force_product, f."key" AS final_key, f.product AS final_product,
       m.product IS DISTINCT FROM f.product AS product_changed
FROM m JOIN f ON m.document = f.document
WHERE m.proposal_key IS NOT NULL
  AND (m.proposal_partition <> f.source_partition OR m.proposal_offset <> f.source_offset)"""

_LOST_WITH_NEXT_SQL = f"""
SELECT *, first_value(CASE WHEN side = 0 THEN arrival END IGNORE NULLS) OVER (
            PARTITION BY document ORDER BY arrival, side, "partition", "offset"
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_proposal_arrival
FROM ({feeds.CARDS_WITH_PROPOSAL_SQL})"""

CARD_FIRST_RACE_SQL = f"""
SELECT "partition" AS card_partition, "offset" AS card_offset, document, arrival AS card_arrival,
       next_proposal_arrival AS proposal_arrival,
       epoch_us(next_proposal_arrival) - epoch_us(arrival) AS delay_us
FROM ({_LOST_WITH_NEXT_SQL})
WHERE side = 1 AND inforce IS NULL AND next_proposal_arrival IS NOT NULL"""

LOST_CARDS_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', card_timestamp) AS DATE) AS day,
       CASE WHEN next_proposal_arrival IS NOT NULL THEN 'proposal_later' ELSE 'never' END AS reason,
       count(*) AS cards, count(DISTINCT document) AS documents
FROM ({_LOST_WITH_NEXT_SQL})
WHERE side = 1 AND inforce IS NULL
GROUP BY ALL"""

CLIENTS_BY_PROPOSAL_STATUS_SQL = f"""
SELECT proposal_status, count(*) AS clients, count(DISTINCT card_key) AS cards
FROM ({LOOKUP_JOIN_LEFT_SQL}) WHERE proposal_key IS NOT NULL
GROUP BY proposal_status"""

CLIENTS_FROM_DELETES_SQL = f"""
SELECT "partition" AS card_partition, "offset" AS card_offset, document,
       coalesce(card_deleted = 'true', false) AS card_deleted,
       coalesce(inforce.deleted = 'true', false) AS proposal_deleted
FROM ({feeds.CARDS_WITH_PROPOSAL_SQL})
WHERE side = 1 AND inforce IS NOT NULL
  AND (coalesce(card_deleted = 'true', false) OR coalesce(inforce.deleted = 'true', false))"""

TIME_TO_CARD_SQL = f"""
WITH u AS ({feeds.CARDS_WITH_PROPOSAL_SQL}),
ranked AS (
  SELECT *, count(*) FILTER (WHERE side = 0) OVER (
              PARTITION BY document ORDER BY arrival, side, "partition", "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS proposals_so_far
  FROM u
), firsts AS (
  SELECT document,
         min(arrival) FILTER (WHERE side = 0) AS first_proposal_arrival,
         arg_min(arrival, (arrival, "partition", "offset")) FILTER (WHERE side = 1 AND proposals_so_far > 0)
           AS first_card_arrival
  FROM ranked GROUP BY document
)
SELECT document, first_proposal_arrival, first_card_arrival,
       epoch_us(first_card_arrival) - epoch_us(first_proposal_arrival) AS delay_us
FROM firsts WHERE first_card_arrival IS NOT NULL"""

CLIENT_DEDUP_BY_CARD_SQL = f"""
SELECT cardnumber AS "cardNumber",
       arg_min(document, (arrival, "partition", "offset")) AS document,
       arg_min(inforce.proposalnumber, (arrival, "partition", "offset")) AS "proposalNumber",
       arg_min(inforce.product, (arrival, "partition", "offset")) AS product,
       arg_min("partition", (arrival, "partition", "offset")) AS card_partition,
       arg_min("offset", (arrival, "partition", "offset")) AS card_offset,
       count(*) AS clients
FROM ({feeds.CARDS_WITH_PROPOSAL_SQL})
WHERE side = 1 AND inforce IS NOT NULL
GROUP BY cardnumber"""

ONBOARDING_FUNNEL_WEEKLY_SQL = f"""
WITH k AS (
  SELECT "timestamp", 'proposals' AS kind FROM ({feeds.PROPOSAL_DECODED_SQL}) WHERE outcome = 'event' AND op = 'c'
  UNION ALL
  SELECT "timestamp", 'cards' FROM ({feeds.CARD_DECODED_SQL}) WHERE outcome = 'event' AND op = 'c'
  UNION ALL
  SELECT "timestamp", 'clients' FROM ({CLIENT_CREATED_EVENTS_SQL})
  UNION ALL
  SELECT "timestamp", 'routed' FROM ({ONBOARDING_ROUTED_SQL})
)
SELECT CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week,
       count(*) FILTER (WHERE kind = 'proposals') AS proposals,
       count(*) FILTER (WHERE kind = 'cards') AS cards,
       count(*) FILTER (WHERE kind = 'clients') AS clients,
       count(*) FILTER (WHERE kind = 'routed') AS routed
FROM k GROUP BY ALL"""

# ``domain``: every stage and outcome; ``c``: one row for each record at a stage.
_STAGES_SQL = f"""
WITH domain(stage, outcome) AS (VALUES
  ('proposal_read', 'event'), ('proposal_read', 'tombstone'), ('proposal_read', 'undecodable'),
  ('proposal_read', 'incomplete'), ('card_read', 'event'), ('card_read', 'tombstone'),
  ('card_read', 'undecodable'), ('card_read', 'incomplete'), ('client', 'matched'),
  ('client', 'unmatched'), ('route', 'event-new-client-consignado'),
  ('route', 'event-new-client-private'), ('route', 'dropped')
), j AS (SELECT * FROM ({feeds.CARDS_WITH_PROPOSAL_SQL}) WHERE side = 1),
c AS (
  SELECT 'proposal_read' AS stage, outcome, arrival FROM ({feeds.PROPOSAL_DECODED_SQL})
  UNION ALL SELECT 'card_read', outcome, arrival FROM ({feeds.CARD_DECODED_SQL})
  UNION ALL SELECT 'client', CASE WHEN inforce IS NULL THEN 'unmatched' ELSE 'matched' END, arrival FROM j
  UNION ALL SELECT 'route', coalesce({_ROUTE_SQL.format(c='inforce.product')}, 'dropped'), arrival
            FROM j WHERE inforce IS NOT NULL
)"""

ONBOARDING_STAGE_COUNTS_SQL = f"""{_STAGES_SQL}
SELECT d.stage, d.outcome, count(c.stage) AS records
FROM domain d LEFT JOIN c ON d.stage = c.stage AND d.outcome = c.outcome
GROUP BY d.stage, d.outcome"""

WEEKLY_STAGE_COUNTS_SQL = f"""{_STAGES_SQL},
w AS (SELECT *, CAST(date_trunc('week', timezone('UTC', arrival)) AS DATE) AS week FROM c)
SELECT weeks.week, d.stage, d.outcome, count(w.stage) AS records
FROM (SELECT DISTINCT week FROM w) weeks CROSS JOIN domain d
LEFT JOIN w ON weeks.week = w.week AND d.stage = w.stage AND d.outcome = w.outcome
GROUP BY ALL"""
