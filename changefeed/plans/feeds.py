"""The onboarding flow's topic logs, decoded, and the events built from them.

``proposal_feed`` and ``card_feed`` carry the captured rows as flat JSON;
``client_feed`` carries client-created events as schema-id-framed Avro.
Each log is read once per job, deduplicated on (partition, offset), stamped
with its arrival and decoded; the event projections below are the records
the downstream jobs consume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators.temporal import log_records
from changefeed.schemas import CARD_FIELDS, CLIENT_FIELDS, CLIENT_SUBJECT, PROPOSAL_FIELDS
from changefeed.sources.avro_frames import decode_frames
from changefeed.sources.json_feed import decode_json
from changefeed.sources.tables import read_table


def decoded_proposals(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Every distinct record of ``proposal_feed``, with arrival and outcome."""
    raw = log_records(read_table(spark, tables_dir, "proposal_feed"))
    return decode_json(raw, PROPOSAL_FIELDS, on_error=on_error)


def decoded_cards(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Every distinct record of ``card_feed``, with arrival and outcome."""
    raw = log_records(read_table(spark, tables_dir, "card_feed"))
    return decode_json(raw, CARD_FIELDS, on_error=on_error)


def decoded_clients(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Every distinct record of ``client_feed``, with arrival, schema id and outcome."""
    raw = log_records(read_table(spark, tables_dir, "client_feed"))
    registry = read_table(spark, tables_dir, "schema_versions")
    return decode_frames(raw, registry, CLIENT_SUBJECT, CLIENT_FIELDS, on_error=on_error)


def proposal_events(decoded: DataFrame) -> DataFrame:
    """Proposal-created events: complete decoded records keyed by document.

    Delete records (``deleted='true'``) are events too; values are kept
    exactly as captured.
    """
    return decoded.where(F.col("outcome") == "event").select(
        F.col("proponentdocument").alias("record_key"),
        *PROPOSAL_FIELDS, "deleted", "timestamp", "arrival",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )


def card_events(decoded: DataFrame) -> DataFrame:
    """Card-created events: complete decoded records keyed by the holder's document."""
    return decoded.where(F.col("outcome") == "event").select(
        F.col("portadordocument").alias("record_key"),
        *CARD_FIELDS, "deleted", "timestamp", "arrival",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )


def client_events(decoded: DataFrame) -> DataFrame:
    """Decoded client-created events with their record key as text."""
    return decoded.where(F.col("outcome") == "event").select(
        F.col("record_key_bytes").cast("string").alias("record_key"),
        *[F.col(f) for f in CLIENT_FIELDS],
        "timestamp", "arrival",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )


# ----------------------------------------------------- reference SQL (DuckDB)
# The decoded logs stated in DuckDB SQL over the tables, for checking the
# jobs above and the queries built on them: one row per distinct record, its
# arrival, outcome and fields.

def _decoded_sql(table: str, fields) -> str:
    required = " OR ".join(f"json_extract_string(obj, '$.{f}') IS NULL" for f in fields)
    cols = ", ".join(f"json_extract_string(obj, '$.{f}') AS \"{f}\"" for f in fields)
    return f"""
SELECT "topic", "partition", "offset", "timestamp", arrival,
       "key" AS record_key_bytes, "value" AS raw_value,
       CASE WHEN "value" IS NULL THEN 'tombstone'
            WHEN obj IS NULL THEN 'undecodable'
            WHEN {required} THEN 'incomplete'
            ELSE 'event' END AS outcome,
       {cols},
       json_extract_string(obj, '$.__deleted') AS deleted,
       json_extract_string(obj, '$.__op') AS op,
       TRY_CAST(json_extract_string(obj, '$.__ts_ms') AS BIGINT) AS ts_ms,
       json_keys(obj) AS field_names
FROM (
  SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj
  FROM (
    SELECT *, CASE WHEN json_valid(txt) THEN txt END AS js
    FROM (
      SELECT *, try(decode("value")) AS txt,
             max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS arrival
      FROM (SELECT DISTINCT ON ("partition", "offset") * FROM {table})
    )
  )
)"""


PROPOSAL_DECODED_SQL = _decoded_sql("proposal_feed", PROPOSAL_FIELDS)
CARD_DECODED_SQL = _decoded_sql("card_feed", CARD_FIELDS)

# Proposal and card events in join order, and every card with the proposal in
# force when it arrived (``inforce``, null when none).
CARDS_WITH_PROPOSAL_SQL = f"""
WITH p AS (SELECT * FROM ({PROPOSAL_DECODED_SQL}) WHERE outcome = 'event'),
c AS (SELECT * FROM ({CARD_DECODED_SQL}) WHERE outcome = 'event'),
u AS (
  SELECT proponentdocument AS document, arrival, 0 AS side, "partition", "offset",
         NULL::VARCHAR AS card_key, NULL::VARCHAR AS cardnumber, NULL::VARCHAR AS card_deleted,
         NULL::TIMESTAMPTZ AS card_timestamp,
         {{'key': "key", 'proposalnumber': proposalnumber, 'product': product, 'status': status,
          'deleted': deleted, 'arrival': arrival, 'partition': "partition", 'offset': "offset"}} AS prop
  FROM p
  UNION ALL BY NAME
  SELECT portadordocument AS document, arrival, 1 AS side, "partition", "offset",
         "key" AS card_key, cardnumber, deleted AS card_deleted, "timestamp" AS card_timestamp,
         NULL AS prop
  FROM c
)
SELECT *, last_value(prop IGNORE NULLS) OVER (
            PARTITION BY document ORDER BY arrival, side, "partition", "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS inforce
FROM u"""
