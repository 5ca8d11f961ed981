"""Jobs over the typed change envelopes and the rows at capture start.

``proposal_rows`` and ``card_rows`` hold each table's rows when the capture
started; ``proposal_changes`` and ``card_changes`` hold every change after
that. From them: the capture's unwrapping, snapshot envelopes, current
replicas, type 2 histories, envelope validation, document audits, and the
whole onboarding flow run from the envelopes in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators import cdc, segmented
from changefeed.operators.quality import audit_documents
from changefeed.operators.routing import product_topic
from changefeed.operators.temporal import point_in_time_lookup
from changefeed.sources.tables import distinct_records, read_table


def distinct_changes(spark: SparkSession, tables_dir: str, name: str, wanted: Column | None = None) -> DataFrame:
    """The change records of a table, each once. Copies are equal, so records
    that are not ``wanted`` go before the shuffle that finds copies."""
    records = read_table(spark, tables_dir, name)
    return distinct_records(records if wanted is None else records.where(wanted))


def unwrap_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposal envelopes replaced by their new row state; deletes and
    tombstones dropped (the capture's default unwrapping)."""
    return cdc.unwrap_changes(distinct_changes(spark, tables_dir, "proposal_changes", F.col("op").isin(*cdc.UPSERT_OPS)))


def unwrap_changes_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposal envelopes unwrapped with deletes kept as their old row
    flagged ``__deleted='true'``, and the operation and commit time copied
    into the row."""
    return cdc.unwrap_changes(distinct_changes(spark, tables_dir, "proposal_changes", F.col("op").isNotNull()),
                              deletes="rewrite", add_fields=("op", "ts_ms"))


def snapshot_changes_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The proposal table's rows at capture start as snapshot-read envelopes."""
    return cdc.snapshot_changes(read_table(spark, tables_dir, "proposal_rows"))


def snapshot_changes_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card table's rows at capture start as snapshot-read envelopes."""
    return cdc.snapshot_changes(read_table(spark, tables_dir, "card_rows"))


def proposal_replica_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current proposal table: capture-start rows with every change applied."""
    return cdc.replica(read_table(spark, tables_dir, "proposal_rows"),
                       read_table(spark, tables_dir, "proposal_changes"))


def card_replica_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current card table: capture-start rows with every change applied."""
    return cdc.replica(read_table(spark, tables_dir, "card_rows"),
                       read_table(spark, tables_dir, "card_changes"))


def proposal_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every proposal row with its validity interval."""
    return cdc.history(read_table(spark, tables_dir, "proposal_rows"),
                       distinct_changes(spark, tables_dir, "proposal_changes", F.col("op").isNotNull()))


def card_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every card row with its validity interval."""
    return cdc.history(read_table(spark, tables_dir, "card_rows"),
                       distinct_changes(spark, tables_dir, "card_changes", F.col("op").isNotNull()))


def _proposal_changes_in_order(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str], str]:
    return cdc.changes_in_order(read_table(spark, tables_dir, "proposal_rows"),
                                distinct_changes(spark, tables_dir, "proposal_changes", F.col("op").isNotNull()))


def document_key_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposal versions whose holder document differs from the previous
    version's; the old document's entry stays in force in a per-document
    table."""
    v, order, bucket = _proposal_changes_in_order(spark, tables_dir)
    v = v.where(F.col("op") != "d").select("key", *order, bucket, "valid_from", F.col("image.proponentdocument").alias("new_document"))
    v = segmented.row_numbers(v, ["key"], order, bucket, "version")
    v = segmented.carry_last(v, ["key"], order, bucket, F.struct("new_document"), "_previous", inclusive=False)
    return v.where(F.col("_previous").isNotNull()
                   & ~F.col("_previous.new_document").eqNullSafe(F.col("new_document"))).select(
        "key", "version", F.col("_previous.new_document").alias("old_document"), "new_document",
        F.timestamp_millis("valid_from").alias("changed_at"))


def proposal_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status pairs between consecutive versions of each proposal, with a
    final ``DELETED`` state for rows removed at the end."""
    v, order, bucket = _proposal_changes_in_order(spark, tables_dir)
    v = v.select("key", *order, bucket, "op", "valid_from", F.col("image.status").alias("from_status"))
    v = segmented.carry_last(v, ["key"], order, bucket, F.when(F.col("op") != "d", F.struct("from_status")), "_version",
                             inclusive=False, reverse=True)
    v = segmented.carry_last(v, ["key"], order, bucket, F.struct("valid_from"), "_change", inclusive=False, reverse=True)
    removed = F.col("_version").isNull() & F.col("_change.valid_from").isNotNull()
    pairs = v.where((F.col("op") != "d") & (F.col("_version").isNotNull() | removed)).select(
        "from_status", F.when(removed, F.lit("DELETED")).otherwise(F.col("_version.from_status")).alias("to_status"), "key")
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("key").alias("proposals"))


def proposal_rows_vs_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that disagree with the rows at capture start: updates or
    deletes of keys not present at that point, creates of keys present."""
    rows = read_table(spark, tables_dir, "proposal_rows").select("key", F.lit(True).alias("_had_row"))
    env = distinct_changes(spark, tables_dir, "proposal_changes", F.col("op").isNotNull()).select(
        "key", "partition", "offset", "op", F.col("source.lsn").alias("lsn"))
    order = ["lsn", "partition", "offset"]
    bucket = F.floor(F.col("lsn") / F.lit(cdc.LSN_BUCKET))
    env = segmented.previous_value(env, ["key"], order, bucket, F.struct("op"), "_prev")
    env = env.join(rows, "key", "left")
    present = F.when(F.col("_prev").isNull(), F.coalesce(F.col("_had_row"), F.lit(False))).otherwise(
        F.col("_prev.op") != "d")
    issue = (F.when(F.col("op").isin("u", "d") & ~present, F.lit("missing"))
             .when((F.col("op") == "c") & present, F.lit("exists")))
    return env.select("key", "partition", "offset", "op", issue.alias("issue")).where(
        F.col("issue").isNotNull())


def key_only_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete envelopes whose old row holds only the primary key (or no row
    at all), which break jobs that expect a full row with a document."""
    out = None
    for name in ("proposal_changes", "card_changes"):
        c = distinct_changes(spark, tables_dir, name, F.col("op") == "d")
        others = [f for f in c.schema["before"].dataType.fieldNames() if f != "key"]
        only_key = F.col("before.key").isNotNull()
        for f in others:
            only_key = only_key & F.col(f"before.{f}").isNull()
        sel = c.where(F.col("before").isNull() | only_key).select(
            F.lit(name).alias("source"), "key", "partition", "offset", "ts_ms")
        out = sel if out is None else out.unionByName(sel)
    return out


def envelope_rules():
    """Rules every change envelope must satisfy: (label, broken condition)."""
    return (
        ("unknown op", ~(F.col("op").isNull() | F.col("op").isin("c", "r", "u", "d"))),
        ("create or read needs only an after image",
         F.col("op").isin("c", "r") & (F.col("before").isNotNull() | F.col("after").isNull())),
        ("update needs an after image", (F.col("op") == "u") & F.col("after").isNull()),
        ("delete needs only a before image",
         (F.col("op") == "d") & (F.col("after").isNotNull() | F.col("before").isNull())),
        ("image key differs from row key",
         (F.col("before").isNotNull() & ~F.col("before.key").eqNullSafe(F.col("key")))
         | (F.col("after").isNotNull() & ~F.col("after.key").eqNullSafe(F.col("key")))),
        ("tombstone carries content",
         F.col("op").isNull() & (F.col("before").isNotNull() | F.col("after").isNotNull()
                                 | F.col("ts_ms").isNotNull() | F.col("source").isNotNull())),
        ("change lacks ts_ms or source",
         F.col("op").isNotNull() & (F.col("ts_ms").isNull() | F.col("source").isNull())),
    )


def envelope_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes whose operation, images, keys and metadata disagree; one row
    per envelope naming every broken rule."""
    out = None
    for name in ("proposal_changes", "card_changes"):
        c = distinct_changes(spark, tables_dir, name)
        broken = F.filter(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) for label, cond in envelope_rules()]),
            lambda x: x.isNotNull())
        sel = c.select(F.lit(name).alias("source"), "partition", "offset", broken.alias("_broken")).where(
            F.size("_broken") > 0).select("source", "partition", "offset",
                                          F.array_join("_broken", "; ").alias("rule"))
        out = sel if out is None else out.unionByName(sel)
    return out


def _audit(spark: SparkSession, tables_dir: str, scheme: str) -> DataFrame:
    docs = (
        read_table(spark, tables_dir, "proposal_rows").select(
            F.lit("proposal_rows").alias("source"), "status", F.col("proponentdocument").alias("doc"))
        .unionByName(read_table(spark, tables_dir, "card_rows").select(
            F.lit("card_rows").alias("source"), "status", F.col("portadordocument").alias("doc")))
    )
    return audit_documents(docs, "doc", ["source", "status"], scheme)


def audit_documents_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, invalid and malformed holder documents per table and status,
    under the demo generator's check-digit rule. Auditing filters nothing."""
    return _audit(spark, tables_dir, "sample")


def audit_documents_official(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, invalid and malformed holder documents per table and status,
    under the official check-digit rule. Auditing filters nothing."""
    return _audit(spark, tables_dir, "official")


# ------------------------------------------------- onboarding from envelopes

def _images(spark: SparkSession, tables_dir: str, rows_name: str, changes_name: str,
            side: int) -> DataFrame:
    """Row states of one table in flow order: capture-start rows first (by
    key), then each envelope's row (after image, or before image of a
    delete) by commit position. Columns: ``row``, ``card_lsn`` and the
    order columns ``phase``, ``lsn``, ``side``, ``row_key``, ``partition``,
    ``offset``."""
    rows = read_table(spark, tables_dir, rows_name)
    fields = rows.columns
    src = rows.select(
        F.struct(*fields).alias("row"),
        F.lit(0).alias("phase"), F.lit(None).cast("long").alias("lsn"), F.lit(side).alias("side"),
        F.col("key").alias("row_key"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
    )
    ch = distinct_changes(spark, tables_dir, changes_name, F.col("op").isNotNull())
    env = ch.select(
        F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after")).alias("row"),
        F.lit(1).alias("phase"), F.col("source.lsn").alias("lsn"), F.lit(side).alias("side"),
        F.lit(None).cast("string").alias("row_key"),
        "partition", "offset",
    )
    both = src.unionByName(env)
    complete = None
    for f in fields:
        c = F.col(f"row.{f}").isNotNull()
        complete = c if complete is None else complete & c
    return both.where(F.col("row").isNotNull() & complete)


_E2E_ORDER = ["phase", "lsn", "side", "row_key", "partition", "offset"]


_CODE_POINTS = 0x110000


def _key_prefix_rank(key) -> "F.Column":
    """A number that never decreases along the string order of ``key``:
    its first three code points in base 0x110000 (a missing one counts 0)."""
    rank = F.lit(0).cast("long")
    for i in range(1, 4):
        rank = rank * F.lit(_CODE_POINTS) + F.coalesce(F.ascii(F.substring(key, i, 1)), F.lit(0)).cast("long")
    return rank


def _e2e_slice():
    # Capture-start rows: one slice per table and key prefix; then envelopes
    # without a commit position; then ranges of commit positions. Never
    # decreasing along the order above.
    rows_slice = F.lit(-(1 << 62)) + F.col("side") * F.lit(1 << 61) + _key_prefix_rank(F.col("row_key"))
    env_slice = F.coalesce(F.floor(F.col("lsn") / F.lit(cdc.LSN_BUCKET)), F.lit(-1))
    return F.when(F.col("phase") == 0, rows_slice).otherwise(env_slice)


def onboarding_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole onboarding flow from captured changes in one plan: unwrap,
    key by document, point-in-time join, route by product; no intermediate
    topics. A rerun over the same input gives the same rows."""
    props = _images(spark, tables_dir, "proposal_rows", "proposal_changes", 0).select(
        F.col("row.proponentdocument").alias("document"), *_E2E_ORDER,
        F.struct(F.col("row.proposalnumber").cast("string").alias("proposalnumber"),
                 F.col("row.product").alias("product")).alias("proposal"))
    cards = _images(spark, tables_dir, "card_rows", "card_changes", 1).select(
        F.col("row.portadordocument").alias("document"), *_E2E_ORDER,
        F.col("row.cardnumber").alias("cardNumber"), F.col("row.key").alias("card_key"),
    )
    props = props.withColumn("_slice", _e2e_slice())
    cards = cards.withColumn("_slice", _e2e_slice())
    j = point_in_time_lookup(cards, props, "document", _E2E_ORDER, "_slice",
                             "proposal", out="proposal", how="inner", slice_width_us=1)
    topic = product_topic(F.col("proposal.product"))
    return j.where(topic.isNotNull()).select(
        topic.alias("topic"),
        F.col("document").alias("record_key"),
        "cardNumber",
        F.col("proposal.proposalnumber").alias("proposalNumber"),
        "document",
        F.col("proposal.product").alias("product"),
        F.lit("CREATED").alias("status"),
        "card_key",
        F.col("lsn").alias("card_lsn"),
    )


# ----------------------------------------------------- reference SQL (DuckDB)

def _distinct_changes_sql(table: str) -> str:
    return f'(SELECT DISTINCT ON ("partition", "offset") * FROM {table})'


UNWRAP_CHANGES_SQL = f"""
SELECT after."key" AS "key", after.proposalnumber AS proposalnumber,
       after.proponentdocument AS proponentdocument, after.product AS product,
       after.status AS status, "partition", "offset"
FROM {_distinct_changes_sql('proposal_changes')} WHERE op IN ('c', 'u', 'r')"""

UNWRAP_CHANGES_REWRITE_SQL = f"""
SELECT img."key" AS "key", img.proposalnumber AS proposalnumber,
       img.proponentdocument AS proponentdocument, img.product AS product, img.status AS status,
       CASE WHEN op = 'd' THEN 'true' ELSE 'false' END AS __deleted,
       op AS __op, ts_ms AS __ts_ms, "partition", "offset"
FROM (SELECT *, CASE WHEN op = 'd' THEN "before" ELSE after END AS img
      FROM {_distinct_changes_sql('proposal_changes')} WHERE op IS NOT NULL)"""


def _snapshot_sql(rows: str, fields) -> str:
    st = ", ".join(f"'{f}': \"{f}\"" for f in fields)
    return f"""
SELECT "key", 'r' AS op, NULL AS "before", {{{st}}} AS after, 1772409600000::BIGINT AS ts_ms
FROM {rows}"""


SNAPSHOT_CHANGES_PROPOSALS_SQL = _snapshot_sql(
    "proposal_rows", ("key", "proposalnumber", "proponentdocument", "product", "status"))
SNAPSHOT_CHANGES_CARDS_SQL = _snapshot_sql(
    "card_rows", ("key", "cardnumber", "portadordocument", "status"))


def _versions_sql(rows: str, changes: str, fields) -> str:
    st = ", ".join(f"'{f}': \"{f}\"" for f in fields)
    return f"""
SELECT "key", 's' AS op, {{{st}}} AS image, 1772409600000::BIGINT AS valid_from,
       0 AS phase, NULL::BIGINT AS lsn, NULL::INTEGER AS "partition", NULL::BIGINT AS "offset"
FROM {rows}
UNION ALL
SELECT "key", op, CASE WHEN op <> 'd' THEN after END, ts_ms, 1, source.lsn, "partition", "offset"
FROM {_distinct_changes_sql(changes)} WHERE op IS NOT NULL"""


def _replica_sql(rows: str, changes: str, fields) -> str:
    cols = ", ".join(f"image.\"{f}\" AS \"{f}\"" for f in fields)
    return f"""
SELECT {cols} FROM ({_versions_sql(rows, changes, fields)})
QUALIFY row_number() OVER (PARTITION BY "key"
          ORDER BY phase DESC, lsn DESC NULLS LAST, "partition" DESC NULLS LAST, "offset" DESC NULLS LAST) = 1
    AND op <> 'd'"""


def _history_sql(rows: str, changes: str, fields) -> str:
    cols = ", ".join(f"image.\"{f}\" AS \"{f}\"" for f in fields if f != "key")
    return f"""
WITH v AS (
  SELECT *, lead(valid_from) OVER w AS next_from, count(*) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
  FROM ({_versions_sql(rows, changes, fields)})
  WINDOW w AS (PARTITION BY "key" ORDER BY phase, lsn NULLS FIRST, "partition" NULLS FIRST, "offset" NULLS FIRST)
)
SELECT "key", CAST(row_number() OVER (PARTITION BY "key" ORDER BY phase, lsn NULLS FIRST,
                                        "partition" NULLS FIRST, "offset" NULLS FIRST) AS INTEGER) AS version,
       {cols}, make_timestamptz(valid_from * 1000) AS valid_from,
       make_timestamptz(next_from * 1000) AS valid_to, later = 0 AS is_current
FROM v WHERE op <> 'd'"""


_PROPOSAL_ROW = ("key", "proposalnumber", "proponentdocument", "product", "status")
_CARD_ROW = ("key", "cardnumber", "portadordocument", "status")
PROPOSAL_REPLICA_MERGE_SQL = _replica_sql("proposal_rows", "proposal_changes", _PROPOSAL_ROW)
CARD_REPLICA_MERGE_SQL = _replica_sql("card_rows", "card_changes", _CARD_ROW)
PROPOSAL_HISTORY_SQL = _history_sql("proposal_rows", "proposal_changes", _PROPOSAL_ROW)
CARD_HISTORY_SQL = _history_sql("card_rows", "card_changes", _CARD_ROW)

DOCUMENT_KEY_CHANGES_SQL = f"""
SELECT "key", version, old_document, proponentdocument AS new_document, valid_from AS changed_at
FROM (SELECT *, lag(proponentdocument) OVER w AS old_document, lag(version) OVER w AS prev_version
      FROM ({PROPOSAL_HISTORY_SQL}) WINDOW w AS (PARTITION BY "key" ORDER BY version))
WHERE prev_version IS NOT NULL AND old_document IS DISTINCT FROM proponentdocument"""

PROPOSAL_STATUS_TRANSITIONS_SQL = f"""
WITH h AS ({PROPOSAL_HISTORY_SQL}),
allv AS (
  SELECT "key", version, status FROM h
  UNION ALL
  SELECT "key", version + 1, 'DELETED' FROM h
  WHERE NOT is_current AND valid_to IS NOT NULL
    AND version = (SELECT max(version) FROM h h2 WHERE h2."key" = h."key")
), pairs AS (
  SELECT "key", lag(status) OVER w AS from_status, status AS to_status, lag(version) OVER w AS pv
  FROM allv WINDOW w AS (PARTITION BY "key" ORDER BY version)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT "key") AS proposals
FROM pairs WHERE pv IS NOT NULL GROUP BY from_status, to_status"""

PROPOSAL_ROWS_VS_CHANGES_SQL = f"""
WITH e AS (
  SELECT "key", "partition", "offset", op, source.lsn AS lsn,
         lag(op) OVER (PARTITION BY "key" ORDER BY source.lsn NULLS FIRST, "partition", "offset") AS prev_op,
         row_number() OVER (PARTITION BY "key" ORDER BY source.lsn NULLS FIRST, "partition", "offset") AS n
  FROM {_distinct_changes_sql('proposal_changes')} WHERE op IS NOT NULL
), p AS (
  SELECT e.*, CASE WHEN n = 1 THEN r."key" IS NOT NULL ELSE prev_op <> 'd' END AS present
  FROM e LEFT JOIN proposal_rows r ON e."key" = r."key"
)
SELECT "key", "partition", "offset", op,
       CASE WHEN op IN ('u', 'd') AND NOT present THEN 'missing'
            WHEN op = 'c' AND present THEN 'exists' END AS issue
FROM p
WHERE (op IN ('u', 'd') AND NOT present) OR (op = 'c' AND present)"""

KEY_ONLY_DELETES_SQL = f"""
SELECT 'proposal_changes' AS source, "key", "partition", "offset", ts_ms
FROM {_distinct_changes_sql('proposal_changes')}
WHERE op = 'd' AND ("before" IS NULL OR ("before"."key" IS NOT NULL AND "before".proposalnumber IS NULL
      AND "before".proponentdocument IS NULL AND "before".product IS NULL AND "before".status IS NULL))
UNION ALL
SELECT 'card_changes', "key", "partition", "offset", ts_ms
FROM {_distinct_changes_sql('card_changes')}
WHERE op = 'd' AND ("before" IS NULL OR ("before"."key" IS NOT NULL AND "before".cardnumber IS NULL
      AND "before".portadordocument IS NULL AND "before".status IS NULL))"""


def _audit_sql(scheme: str) -> str:
    d = [f"CAST(substr(doc, {i + 1}, 1) AS INTEGER)" for i in range(11)]
    if scheme == "official":
        s1 = " + ".join(f"{d[i]} * {10 - i}" for i in range(9))
        c1 = f"(CASE WHEN ({s1}) % 11 < 2 THEN 0 ELSE 11 - ({s1}) % 11 END)"
        s2 = " + ".join(f"{d[i]} * {11 - i}" for i in range(9)) + f" + {c1} * 2"
    else:
        s1 = " + ".join(f"{d[i]} * ({1 - i})" for i in range(9))
        s2 = " + ".join(f"{d[i]} * ({2 - i})" for i in range(1, 9))
    def check(s):
        r = f"((({s}) % 11 + 11) % 11)"
        return f"(CASE WHEN {r} < 2 THEN 0 ELSE 11 - {r} END)"
    cls = (f"CASE WHEN doc IS NULL OR NOT regexp_full_match(doc, '[0-9]{{11}}') THEN 'malformed' "
           f"WHEN {d[9]} = {check(s1)} AND {d[10]} = {check(s2)} THEN 'valid' ELSE 'invalid' END")
    return f"""
WITH docs AS (
  SELECT 'proposal_rows' AS source, status, proponentdocument AS doc FROM proposal_rows
  UNION ALL
  SELECT 'card_rows', status, portadordocument FROM card_rows
), c AS (SELECT source, status, {cls} AS cls FROM docs)
SELECT source, status, count(*) FILTER (WHERE cls = 'valid') AS valid,
       count(*) FILTER (WHERE cls = 'invalid') AS invalid,
       count(*) FILTER (WHERE cls = 'malformed') AS malformed
FROM c GROUP BY source, status"""


AUDIT_DOCUMENTS_SAMPLE_SQL = _audit_sql("sample")
AUDIT_DOCUMENTS_OFFICIAL_SQL = _audit_sql("official")

ONBOARDING_END_TO_END_SQL = f"""
WITH img AS (
  SELECT 0 AS side, 0 AS phase, NULL::BIGINT AS lsn, "key" AS row_key, NULL::INTEGER AS "partition",
         NULL::BIGINT AS "offset", proponentdocument AS doc, CAST(proposalnumber AS VARCHAR) AS pnum,
         product, NULL::VARCHAR AS cnum, NULL::VARCHAR AS ckey,
         "key" IS NOT NULL AND proposalnumber IS NOT NULL AND proponentdocument IS NOT NULL
           AND product IS NOT NULL AND status IS NOT NULL AS complete
  FROM proposal_rows
  UNION ALL
  SELECT 1, 0, NULL, "key", NULL, NULL, portadordocument, NULL, NULL, cardnumber, "key",
         "key" IS NOT NULL AND cardnumber IS NOT NULL AND portadordocument IS NOT NULL AND status IS NOT NULL
  FROM card_rows
  UNION ALL
  SELECT 0, 1, source.lsn, NULL, "partition", "offset", r.proponentdocument, CAST(r.proposalnumber AS VARCHAR),
         r.product, NULL, NULL,
         r."key" IS NOT NULL AND r.proposalnumber IS NOT NULL AND r.proponentdocument IS NOT NULL
           AND r.product IS NOT NULL AND r.status IS NOT NULL
  FROM (SELECT *, CASE WHEN op = 'd' THEN "before" ELSE after END AS r
        FROM {_distinct_changes_sql('proposal_changes')} WHERE op IS NOT NULL)
  UNION ALL
  SELECT 1, 1, source.lsn, NULL, "partition", "offset", r.portadordocument, NULL, NULL, r.cardnumber, r."key",
         r."key" IS NOT NULL AND r.cardnumber IS NOT NULL AND r.portadordocument IS NOT NULL AND r.status IS NOT NULL
  FROM (SELECT *, CASE WHEN op = 'd' THEN "before" ELSE after END AS r
        FROM {_distinct_changes_sql('card_changes')} WHERE op IS NOT NULL)
), s AS (
  SELECT *, last_value(CASE WHEN side = 0 THEN {{'pnum': pnum, 'product': product}} END IGNORE NULLS) OVER (
              PARTITION BY doc ORDER BY phase, lsn NULLS FIRST, side, row_key NULLS FIRST,
                                        "partition" NULLS FIRST, "offset" NULLS FIRST
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM img WHERE complete AND doc IS NOT NULL
)
SELECT CASE lower(translate(p.product, 'İıſK', 'iisk'))
         WHEN 'consignado' THEN 'event-new-client-consignado'
         WHEN 'private' THEN 'event-new-client-private' END AS topic,
       doc AS record_key, cnum AS "cardNumber", p.pnum AS "proposalNumber", doc AS document,
       p.product AS product, 'CREATED' AS status, ckey AS card_key, lsn AS card_lsn
FROM s
WHERE side = 1 AND p IS NOT NULL AND lower(translate(p.product, 'İıſK', 'iisk')) IN ('consignado', 'private')"""
