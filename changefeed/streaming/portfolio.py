"""One current row for each holder document, kept up to date from the changes
of both captured tables.

Every micro-batch first updates the current copy of both tables: the newest
change of a row wins by its place in the database's log, whatever order changes
arrive in, and a deleted row leaves a mark so that an old change cannot bring
it back. Each row that changed is then taken from the document it counted for
and added to the one it counts for now, which also moves a proposal whose
document was corrected. Only documents named by these rows are merged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.plans.changes import CARD_REPLICA_MERGE_SQL, PROPOSAL_REPLICA_MERGE_SQL
from changefeed.session import new_work_dir
from changefeed.sources.keyed_tables import KeyedTables
from changefeed.sources.tables import read_table, read_table_stream

_ROW = "id string, place struct<phase: int, lsn: long, partition: int, offset: long>, live boolean, document string, product string"
_SCHEMAS = {
    "rows": _ROW,
    "holders": "document string, proposals long, cards long, products array<struct<product: string, proposals: long>>",
}
_KEYS = {"rows": "id", "holders": "document"}
_TABLES = {"proposal": ("proponentdocument", F.col), "card": ("portadordocument", lambda _: F.lit(None).cast("string"))}
_LOADED = -1


def _rows(source: DataFrame, table: str, image: str, place: list, live) -> DataFrame:
    """Row states of one table in the common shape; ``id`` tells tables apart."""
    document, product = _TABLES[table]
    return source.select(
        F.concat(F.lit(f"{table}/"), F.col("key")).alias("id"), F.struct(*place).alias("place"), live.alias("live"),
        F.col(image + document).alias("document"), product(image + "product").alias("product"))


def _existing(rows: DataFrame, table: str) -> DataFrame:
    place = [F.lit(0).alias("phase"), *(F.lit(None).cast(t).alias(n) for n, t in (("lsn", "long"), ("partition", "int"), ("offset", "long")))]
    return _rows(rows, table, "", place, F.lit(True))


def _changed(changes: DataFrame, table: str) -> DataFrame:
    place = [F.lit(1).alias("phase"), F.col("source.lsn").alias("lsn"), "partition", "offset"]
    return _rows(changes.where(F.col("op").isNotNull()), table, "after.", place, F.col("op") != "d")


def merge_rows(store: KeyedTables, changed: DataFrame, batch: int) -> None:
    """Merge row states into the current rows and the holders, once a batch."""
    if store.batch is not None and batch <= store.batch:
        return
    changed = changed.select("id", F.struct("place", "live", "document", "product").alias("state"))
    changed = changed.persist()
    try:
        buckets = store.touched("rows", changed)
        known = store.read("rows", buckets).select("id", F.struct("place", "live", "document", "product").alias("state"))
        # States compare by place first, so the greatest is the newest.
        merged = known.withColumn("known", F.lit(True)).unionByName(changed.withColumn("known", F.lit(False))).groupBy("id").agg(
            F.max("state").alias("state"), F.max(F.when(F.col("known"), F.col("state"))).alias("before"))
        moved = ~F.col("before").eqNullSafe(F.col("state"))
        rows = store.write("rows", merged.select("id", "state.*", F.when(moved, F.col("before")).alias("before"), moved.alias("moved")), buckets)
    finally:
        changed.unpersist()
    kind = F.split_part("id", F.lit("/"), F.lit(1))
    steps = rows.where("moved").select(kind.alias("kind"), F.explode(F.array(
        F.struct(F.lit(-1).alias("step"), F.col("before.live").alias("live"), F.col("before.document").alias("document"),
                 F.col("before.product").alias("product")),
        F.struct(F.lit(1).alias("step"), "live", "document", "product"))).alias("s")).select("kind", "s.*").where("live and document is not null")
    proposal = F.when(F.col("kind") == "proposal", F.col("step")).otherwise(0)
    steps = steps.groupBy("document", "product").agg(
        F.sum(proposal).alias("proposals"), F.sum(F.col("step") - proposal).alias("cards"))
    buckets = store.touched("holders", steps)
    held = store.read("holders", buckets)
    # A holder's counts by product; its cards stand with the null product.
    counts = held.select("document", F.explode("products").alias("p")).select("document", "p.product", "p.proposals", F.lit(0).cast("long").alias("cards")).unionByName(
        held.select("document", F.lit(None).cast("string").alias("product"), F.lit(0).cast("long").alias("proposals"), "cards")).unionByName(steps)
    by_product = counts.groupBy("document", "product").agg(F.sum("proposals").alias("proposals"), F.sum("cards").alias("cards"))
    holders = by_product.groupBy("document").agg(
        F.sum("proposals").alias("proposals"), F.sum("cards").alias("cards"),
        F.sort_array(F.collect_list(F.when(F.col("proposals") != 0, F.struct("product", "proposals")))).alias("products"))
    store.write("holders", holders.where("proposals > 0 or cards > 0"), buckets)
    store.commit(batch)


def keep_portfolio(spark: SparkSession, tables_dir: str, work_dir: str, max_files_per_trigger: int | None = None,
                   available_now: bool = True):
    """Start the query that keeps the holders under ``work_dir`` current. The
    rows at capture start are loaded before the first one; a query started
    again continues where the last one stopped."""
    folder = os.path.join(work_dir, "tables")
    store = KeyedTables(spark, folder, _SCHEMAS, _KEYS)
    if store.batch is None:
        rows = [_existing(read_table(spark, tables_dir, f"{table}_rows"), table) for table in _TABLES]
        merge_rows(store, rows[0].unionByName(rows[1]), _LOADED)
    streams = [_changed(read_table_stream(spark, tables_dir, f"{table}_changes", max_files_per_trigger), table) for table in _TABLES]
    writer = streams[0].unionByName(streams[1]).writeStream.option("checkpointLocation", os.path.join(work_dir, "checkpoint")).foreachBatch(
        lambda batch, number: merge_rows(store, batch, number))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_holders(spark: SparkSession, work_dir: str) -> DataFrame:
    """The holders as of the last finished micro-batch."""
    held = KeyedTables(spark, os.path.join(work_dir, "tables"), _SCHEMAS, _KEYS).read("holders")
    products = F.filter(F.transform("products", lambda p: p["product"]), lambda p: p.isNotNull())
    return held.select("document", "proposals", "cards", products.alias("products"))


def holder_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holder document's live proposals and cards after all changes."""
    work_dir = new_work_dir(spark, "portfolio")
    keep_portfolio(spark, tables_dir, work_dir).awaitTermination()
    return current_holders(spark, work_dir)


# ----------------------------------------------------- reference SQL (DuckDB)

HOLDER_PORTFOLIO_SQL = f"""
WITH live AS (
  SELECT proponentdocument AS document, 1 AS proposal, 0 AS card, product FROM ({PROPOSAL_REPLICA_MERGE_SQL})
  UNION ALL
  SELECT portadordocument, 0, 1, NULL FROM ({CARD_REPLICA_MERGE_SQL})
)
SELECT document, CAST(sum(proposal) AS BIGINT) AS proposals, CAST(sum(card) AS BIGINT) AS cards,
       coalesce(list_sort(list(DISTINCT product) FILTER (WHERE product IS NOT NULL)), []) AS products
FROM live WHERE document IS NOT NULL GROUP BY document"""
