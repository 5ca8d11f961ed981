"""Holder documents and card numbers: skew, reuse and linked identities.

One document can hold a large share of all card events; these reports find
such keys before they skew a partitioned join or a state store, and find
card and proposal numbers that are not the identifiers they look like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefeed.functions.text import digits_only
from changefeed.operators.graph import connected_components
from changefeed.operators.sizing import total_rows
from changefeed.plans import feeds


def _card_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.card_events(feeds.decoded_cards(spark, tables_dir))


def hot_documents_topk(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` documents with the most card events, with their share of all
    card events; ties go to the lower document."""
    ev = _card_events(spark, tables_dir)
    counts = ev.groupBy(F.col("portadordocument").alias("document")).agg(
        F.count(F.lit(1)).alias("cards"))
    top = counts.orderBy(F.col("cards").desc(), F.col("document").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("cards").desc(), F.col("document").asc())))
    return ranked.select(
        F.col("rank").cast("int"), "document", "cards",
        (F.col("cards") / total_rows(ev)).alias("share"),
    )


def heavy_hitter_documents(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Documents carrying at least ``support`` of all card events.

    Counts come from a distributed hash aggregation with map-side combining,
    which spills rather than growing without bound; the counts are exact, so
    every heavy document is found and none below the threshold is reported.
    """
    ev = _card_events(spark, tables_dir)
    counts = ev.groupBy(F.col("portadordocument").alias("document")).agg(
        F.count(F.lit(1)).alias("cards"))
    return counts.where(F.col("cards") >= F.lit(support) * total_rows(ev)).select(
        "document", F.col("cards").cast("double").alias("est_cards"))


def multi_card_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with two or more distinct cards, counting card keys and card
    numbers (spaces removed), with first and last sighting."""
    ev = _card_events(spark, tables_dir)
    g = ev.groupBy(F.col("portadordocument").alias("document")).agg(
        F.countDistinct("key").alias("card_keys"),
        F.countDistinct(digits_only(F.col("cardnumber"))).alias("card_numbers"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return g.where(F.col("card_keys") >= 2)


def card_holder_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked, directly or through chains, by sharing a card
    number: each document with its component (the least document in it) and
    the component's numbers of documents and card numbers."""
    ev = _card_events(spark, tables_dir)
    edges = ev.select(
        F.col("portadordocument").alias("document"),
        digits_only(F.col("cardnumber")).alias("number"),
    ).where(F.col("document").isNotNull() & F.col("number").isNotNull()).distinct()
    labels = connected_components(edges, "document", "number")
    sizes_docs = labels.groupBy("component").agg(F.count(F.lit(1)).alias("documents"))
    sizes_cards = (
        edges.join(labels, "document")
        .groupBy("component").agg(F.countDistinct("number").alias("cards"))
    )
    return (
        labels.join(sizes_docs, "component").join(sizes_cards, "component")
        .select("document", "component", "documents", "cards")
    )


def proposal_number_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposal numbers (exact text) shared by several proposals, with how
    many proposals and documents share each."""
    ev = feeds.proposal_events(feeds.decoded_proposals(spark, tables_dir))
    g = ev.groupBy("proposalnumber").agg(
        F.countDistinct("key").alias("proposals"),
        F.countDistinct("proponentdocument").alias("documents"),
    )
    return g.where(F.col("proposals") >= 2)


# ----------------------------------------------------- reference SQL (DuckDB)

_CARD_EVENTS_SQL = f"SELECT * FROM ({feeds.CARD_DECODED_SQL}) WHERE outcome = 'event'"

HOT_DOCUMENTS_TOPK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cards DESC, document) AS INTEGER) AS "rank", document, cards,
       cards / (SELECT count(*) FROM ({_CARD_EVENTS_SQL})) AS share
FROM (SELECT portadordocument AS document, count(*) AS cards FROM ({_CARD_EVENTS_SQL}) GROUP BY 1)
ORDER BY cards DESC, document LIMIT 20"""

HEAVY_HITTER_DOCUMENTS_SQL = f"""
SELECT portadordocument AS document, CAST(count(*) AS DOUBLE) AS est_cards
FROM ({_CARD_EVENTS_SQL}) GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ({_CARD_EVENTS_SQL}))"""

MULTI_CARD_HOLDERS_SQL = f"""
SELECT portadordocument AS document, count(DISTINCT "key") AS card_keys,
       count(DISTINCT replace(cardnumber, ' ', '')) AS card_numbers,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM ({_CARD_EVENTS_SQL}) GROUP BY 1 HAVING count(DISTINCT "key") >= 2"""

PROPOSAL_NUMBER_REUSE_SQL = f"""
SELECT proposalnumber, count(DISTINCT "key") AS proposals, count(DISTINCT proponentdocument) AS documents
FROM ({feeds.PROPOSAL_DECODED_SQL}) WHERE outcome = 'event'
GROUP BY 1 HAVING count(DISTINCT "key") >= 2"""
