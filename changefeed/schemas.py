"""Fixed record schemas, topic names and constants of the onboarding flow.

Schemas are declared, never inferred: a JSON feed carries no schema and an
Avro feed carries only a schema id.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Row fields of the two captured tables, in table order.
PROPOSAL_FIELDS = ("key", "proposalnumber", "proponentdocument", "product", "status")
CARD_FIELDS = ("key", "cardnumber", "portadordocument", "status")
# Fields of the client-created event, in the registered reader order.
CLIENT_FIELDS = ("key", "cardNumber", "proposalNumber", "document", "product", "status")

# Metadata the capture's unwrapping copies into each JSON row.
CDC_META_FIELDS = ("__deleted", "__op", "__ts_ms")

# Topic names of the flow.
PROPOSAL_CDC_TOPIC = "cdc.lending.public.proposal"
CARD_CDC_TOPIC = "cdc.lending.public.credit_card"
CLIENT_CREATED_TOPIC = "event-client-created"
PROPOSAL_CREATED_TOPIC = "event-proposal-created"
CARD_CREATED_TOPIC = "event-card-created"
CLIENT_TOPIC_PREFIX = "event-new-client-"
# Products that have their own client topic.
ROUTED_PRODUCTS = ("consignado", "private")

# Registry subjects of the Avro value schemas.
CLIENT_SUBJECT = "event-client-created-value"
PROPOSAL_SUBJECT = "event-proposal-created-value"
CARD_SUBJECT = "event-card-created-value"
# Registered id of the client reader schema (fields in CLIENT_FIELDS order).
CLIENT_READER_SCHEMA_ID = 1
# Registered schema ids of the created-event topics.
PROPOSAL_CREATED_SCHEMA_ID = 4
CARD_CREATED_SCHEMA_ID = 5

# Moment the capture started: rows that existed then form the snapshot.
CAPTURE_START = "2026-03-02 00:00:00"
CAPTURE_START_MS = 1772409600000


def string_struct(fields) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


PROPOSAL_ROW = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("proposalnumber", T.LongType()),
    T.StructField("proponentdocument", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("status", T.StringType()),
])
CARD_ROW = string_struct(CARD_FIELDS)
CLIENT_EVENT = string_struct(CLIENT_FIELDS)

# Raw topic record, as a topic consumer sees it.
RAW_LOG = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

SOURCE_META = T.StructType([
    T.StructField("connector", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("lsn", T.LongType()),
    T.StructField("tx_id", T.LongType()),
    T.StructField("snapshot", T.StringType()),
])


def change_envelope(row: T.StructType) -> T.StructType:
    """Typed change envelope of a table with row schema ``row``."""
    return T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("before", row),
        T.StructField("after", row),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("source", SOURCE_META),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ])


PROPOSAL_CHANGE = change_envelope(PROPOSAL_ROW)
CARD_CHANGE = change_envelope(CARD_ROW)
