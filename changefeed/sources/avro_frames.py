"""Schema-id-framed Avro values of flat records of required strings.

A frame is byte 0x00, a 4-byte big-endian schema id, then one Avro binary
record. Every record in this flow is a flat list of required strings, and a
string is its UTF-8 byte length as a zigzag variable-length integer followed
by the bytes. The writer schema comes from the registry table
(``schema_versions``) by id; fields are matched to the reader schema by name,
so a writer may order them differently or add fields.

Encoding is built from column expressions and stays on the JVM. Decoding
needs a byte-level loop over variable-length fields, so it runs as an
Arrow-batched pandas UDF over the value and the writer's field names; the
registry is joined in by schema id beforehand. Schemas with a non-string or
optional field are rejected: such frames are undecodable.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_AVRO_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
    ]))),
])

# The decoder runs in Python workers; ship this module's code with the UDF
# so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def frame_schema_id(value: Column) -> Column:
    """Schema id of a frame: bytes 1-4 big-endian, when byte 0 is 0x00 and
    the value has at least 5 bytes; else null."""
    ok = (F.length(value) >= 5) & (F.substring(value, 1, 1) == F.unhex(F.lit("00")))
    return F.when(ok, F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long"))


def registry_fields(schema_versions: DataFrame, subject: str) -> DataFrame:
    """Writer field names per schema id of one subject.

    ``fields`` is null for a schema this codec cannot read (not a record, or
    a field that is not a required string).
    """
    parsed = F.from_json("schema_json", _AVRO_SCHEMA)
    return (
        schema_versions.where(F.col("subject") == subject)
        .select("schema_id", parsed.alias("s"))
        .select(
            "schema_id",
            F.when(
                (F.col("s.type") == "record")
                & F.forall("s.fields", lambda f: f["type"] == "string"),
                F.transform("s.fields", lambda f: f["name"]),
            ).alias("fields"),
        )
    )


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    """Zigzag varint at ``pos``; returns (value, next position)."""
    shift = 0
    acc = 0
    while True:
        if pos >= len(buf):
            raise ValueError("cut short")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if b < 0x80:
            break
        shift += 7
        if shift > 63:
            raise ValueError("varint too long")
    return (acc >> 1) ^ -(acc & 1), pos


def decode_record(body: bytes, writer: Sequence[str], reader: Sequence[str]):
    """Decode one Avro record of strings; returns reader-ordered values.

    Raises ``ValueError`` when the bytes are not exactly one record of the
    writer schema or a reader field is absent from it.
    """
    pos = 0
    values = {}
    for name in writer:
        n, pos = _read_varint(body, pos)
        if n < 0:
            raise ValueError("negative length")
        end = pos + n
        if end > len(body):
            raise ValueError("cut short")
        values[name] = body[pos:end].decode("utf-8")
        pos = end
    if pos != len(body):
        raise ValueError("trailing bytes")
    return [values[r] for r in reader]


def _decoder_udf(reader: Sequence[str]):
    reader = list(reader)
    out_type = T.StructType(
        [T.StructField("error", T.StringType())]
        + [T.StructField(f, T.StringType()) for f in reader]
    )

    @F.pandas_udf(out_type)
    def decode(values: pd.Series, writers: pd.Series) -> pd.DataFrame:
        rows = []
        empty = [None] * len(reader)
        for value, writer in zip(values, writers):
            if value is None or writer is None:
                rows.append([None] + empty)
                continue
            try:
                rows.append([None] + decode_record(bytes(value)[5:], list(writer), reader))
            except (ValueError, KeyError, UnicodeDecodeError) as e:
                msg = "invalid UTF-8" if isinstance(e, UnicodeDecodeError) else (
                    f"reader field {e} missing from writer" if isinstance(e, KeyError) else str(e))
                rows.append([f"body: {msg}"] + empty)
        return pd.DataFrame(rows, columns=["error"] + reader)

    return decode


def decode_frames(df: DataFrame, schema_versions: DataFrame, subject: str,
                  reader: Sequence[str], on_error: str = "skip") -> DataFrame:
    """Decode the ``value`` of raw log records holding Avro frames.

    Keeps the input's columns, with the raw key and value renamed
    ``record_key_bytes`` and ``raw_value``, and adds ``schema_id``, ``outcome`` (``event``, ``undecodable`` or
    ``tombstone``), ``reason`` and the ``reader`` fields (null unless the
    outcome is ``event``). With ``on_error='fail'`` an undecodable frame
    stops the job, naming its partition and offset.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError(f"on_error must be 'skip' or 'fail', not {on_error!r}")
    registry = registry_fields(schema_versions, subject).withColumnRenamed("schema_id", "_sid")
    passthrough = [c for c in df.columns if c not in ("key", "value")]
    framed = df.select(
        *passthrough, F.col("key").alias("record_key_bytes"), F.col("value"),
        frame_schema_id(F.col("value")).alias("schema_id"),
    )
    joined = framed.join(registry, framed["schema_id"] == registry["_sid"], "left")
    # Decode once per record: the one-row generator keeps filters on the
    # decoded fields above it, so the optimizer cannot run the decoder twice.
    decoded = joined.select(
        "*", F.inline(F.array(F.struct(F.when(
            F.col("fields").isNotNull(),
            _decoder_udf(reader)(F.col("value"), F.col("fields"))).alias("_d")))),
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit(None))
        .when(F.length("value") == 0, F.lit("empty value"))
        .when(F.length("value") < 5, F.lit("cut short: no frame header"))
        .when(F.substring("value", 1, 1) != F.unhex(F.lit("00")), F.lit("wrong magic byte"))
        .when(F.col("_sid").isNull(), F.lit("unknown schema id"))
        .when(F.col("fields").isNull(), F.lit("unsupported writer schema"))
        .otherwise(F.col("_d.error"))
    )
    outcome = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(F.col("reason").isNotNull(), F.lit("undecodable"))
        .otherwise(F.lit("event"))
    )
    if on_error == "fail":
        outcome = F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.format_string(
                "undecodable frame in %s at partition %d offset %d: %s",
                F.col("topic"), F.col("partition"), F.col("offset"), F.col("reason"))),
        ).otherwise(outcome)
    ev = F.col("reason").isNull() & F.col("value").isNotNull()
    return (
        decoded.withColumn("reason", reason)
        .withColumn("outcome", outcome)
        .select(
            *passthrough, "record_key_bytes", F.col("value").alias("raw_value"),
            "schema_id", "outcome", "reason",
            *[F.when(ev, F.col(f"_d.{f}")).alias(f) for f in reader],
        )
    )


def _byte(n: Column) -> Column:
    """The binary of one byte with the value ``n``, cut from all 256."""
    return F.substring(F.lit(bytes(range(256))), (n + 1).cast("int"), F.lit(1))


def _varint(n: Column) -> Column:
    """Avro variable-length encoding of a non-negative long ``n`` (already
    zigzag-encoded), as binary. Lengths of Spark strings fit in five bytes."""
    parts = []
    for i in range(5):
        chunk = F.shiftright(n, 7 * i)
        more = F.shiftright(n, 7 * (i + 1)) > 0
        part = _byte(F.when(more, (chunk % 128) + 128).otherwise(chunk % 128))
        parts.append(part if i == 0 else F.when(chunk > 0, part).otherwise(F.unhex(F.lit(""))))
    # Most strings are short, and their length is a single byte.
    return F.when(n < 128, _byte(n)).otherwise(F.concat(*parts))


def avro_string(c: Column) -> Column:
    """One Avro string: zigzag varint of the UTF-8 byte length, then the bytes."""
    b = F.encode(c, "UTF-8")
    return F.concat(_varint(F.length(b).cast("long") * 2), b)


def encode_frame(fields: Sequence[Column], schema_id: int) -> Column:
    """Frame of one record of required strings: 0x00, the 4-byte big-endian
    schema id, then each field. A null field is an error (fields are
    required)."""
    header = F.unhex(F.lit("00" + format(schema_id, "08x")))
    checked = [
        F.when(c.isNull(), F.raise_error(F.lit("null value in a required Avro string field")))
        .otherwise(c)
        for c in fields
    ]
    return F.concat(header, *[avro_string(c) for c in checked])
