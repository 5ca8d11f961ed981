"""Decoding topic records whose values are flat JSON objects.

A value decodes when it is valid UTF-8 text of exactly one JSON object with
double-quoted strings. Fields are bound by exact, case-sensitive name against
a fixed schema; a JSON number bound to a string field keeps its literal text;
absent fields are null and other fields are ignored. Each record gets an
``outcome``:

* ``tombstone``   -- the value is null (a delete marker of the log);
* ``undecodable`` -- the value does not decode (empty bytes included); it is
  never mistaken for a tombstone;
* ``incomplete``  -- decoded, but a required field is null;
* ``event``       -- decoded with every required field present.

Decoding is ``from_json`` with a corrupt-record column, entirely on the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefeed.schemas import CDC_META_FIELDS

_CORRUPT = "_corrupt_record"
# Text that starts a JSON object, and text that ends one.
_OBJECT_START = r"^[ \t\r\n]*\{"
_OBJECT_END = r"\}[ \t\r\n]*$"

# A bare number, with everything since the last one: strings are skipped whole.
_NUMBER = (r'''\G((?:[^"0-9\-]|"(?:[^"\\]|\\.)*+")*+)'''
           r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+\-]?[0-9]+)?)")

# Where a bare number that has more than digits can start: after a colon, comma or bracket.
_PLACE_OF_NUMBER = r"[:,\[]\s*(?:-0|-?[0-9]+[.eE])"

OUTCOMES = ("event", "incomplete", "undecodable", "tombstone")


def _json_schema(fields: Sequence[str]) -> T.StructType:
    names = list(fields) + [f for f in CDC_META_FIELDS if f not in fields]
    return T.StructType(
        [T.StructField(n, T.StringType()) for n in names]
        + [T.StructField(_CORRUPT, T.StringType())]
    )


def _numbers_as_text(text: Column) -> Column:
    """JSON with its numbers quoted, so that ``1.50`` and ``1e3`` keep their
    literal text; integers keep theirs anyway. Two quick searches spare most
    records the slow one: identifiers are full of digits before an ``e``."""
    return F.when(text.rlike("[0-9][.eE]") & text.rlike(_PLACE_OF_NUMBER), F.regexp_replace(text, _NUMBER, '$1"$2"')).otherwise(text)


def undecodable_reason(value: Column, text: Column, parsed: Column) -> Column:
    """Short reason why a non-null value does not decode, else null."""
    return (
        F.when(F.length(value) == 0, F.lit("empty value"))
        .when(~F.is_valid_utf8(value), F.lit("invalid UTF-8"))
        .when(~text.rlike(_OBJECT_START), F.lit("not a JSON object"))
        .when(parsed.isNull() | parsed[_CORRUPT].isNotNull() | ~text.rlike(_OBJECT_END)
              | ~F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(F.lit(1)),
              F.when(text.contains("'") & ~text.contains('"'), F.lit("single-quoted JSON"))
              .otherwise(F.lit("malformed or cut-short JSON")))
    )


def decode_json(df: DataFrame, fields: Sequence[str], required: Sequence[str] | None = None,
                on_error: str = "skip") -> DataFrame:
    """Decode the ``value`` of raw log records against ``fields``.

    Returns the input's columns (``topic``, ``partition``, ``offset``,
    ``timestamp`` and any others) with the raw key and value renamed
    ``record_key_bytes`` and ``raw_value``, then
    ``outcome``, ``reason`` (for undecodable values), the bound ``fields``,
    ``deleted``, ``op`` and ``ts_ms`` (the capture metadata) and
    ``field_names`` (the object's top-level names, for drift checks).

    ``on_error='fail'`` stops the job at a record that does not decode or
    lacks a required field, naming its partition and offset; ``'skip'`` keeps
    such rows for the caller to count, quarantine or drop.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError(f"on_error must be 'skip' or 'fail', not {on_error!r}")
    required = list(fields if required is None else required)
    text = F.col("value").cast("string")
    parsed = F.from_json(
        _numbers_as_text(text), _json_schema(fields),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
         "allowSingleQuotes": "false", "allowUnquotedFieldNames": "false",
         "allowNonNumericNumbers": "false"},
    )
    passthrough = [c for c in df.columns if c not in ("key", "value")]
    # Parse once per record: the one-row generator keeps filters on the
    # decoded fields above it, so the optimizer cannot copy the parse into them.
    d = df.select(
        *passthrough,
        F.col("key").alias("record_key_bytes"), F.col("value").alias("raw_value"),
        F.inline(F.array(F.struct(parsed.alias("_j"), text.alias("_text")))),
    )
    reason = undecodable_reason(F.col("raw_value"), F.col("_text"), F.col("_j"))
    missing = F.lit(False)
    for f in required:
        missing = missing | F.col(f"_j.{f}").isNull()
    outcome = (
        F.when(F.col("raw_value").isNull(), F.lit("tombstone"))
        .when(F.col("reason").isNotNull(), F.lit("undecodable"))
        .when(missing, F.lit("incomplete"))
        .otherwise(F.lit("event"))
    )
    if on_error == "fail":
        outcome = F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.format_string(
                "undecodable record in %s at partition %d offset %d: %s",
                F.col("topic"), F.col("partition"), F.col("offset"), F.col("reason"))),
        ).when(
            F.col("raw_value").isNotNull() & missing,
            F.raise_error(F.format_string(
                "required fields %s missing in %s at partition %d offset %d",
                F.array_join(_missing([F.col(f"_j.{f}") for f in required], required), ", "),
                F.col("topic"), F.col("partition"), F.col("offset"))),
        ).otherwise(outcome)
    ok = F.col("reason").isNull() & F.col("raw_value").isNotNull()
    bound = [F.when(ok, F.col(f"_j.{f}")).alias(f) for f in fields]
    return (
        d.withColumn("reason", F.when(F.col("raw_value").isNotNull(), reason))
        .select(
            *passthrough, "record_key_bytes", "raw_value",
            outcome.alias("outcome"), "reason", *bound,
            F.when(ok, F.col("_j.__deleted")).alias("deleted"),
            F.when(ok, F.col("_j.__op")).alias("op"),
            F.when(ok, F.col("_j.__ts_ms")).try_cast("long").alias("ts_ms"),
            F.when(ok, F.json_object_keys(F.col("_text"))).alias("field_names"),
        )
    )


def _missing(values: Sequence[Column], names: Sequence[str]) -> Column:
    found = [F.when(v.isNull(), F.lit(n)) for v, n in zip(values, names, strict=True)]
    return F.filter(F.array(*found), lambda x: x.isNotNull())


def missing_fields(required: Sequence[str]) -> Column:
    """Array of the required fields that are null, in the given order."""
    return _missing([F.col(f) for f in required], required)


def require_fields(df: DataFrame, fields: Sequence[str], on_error: str = "fail") -> DataFrame:
    """Enforce the event contract: every field in ``fields`` is non-null.

    ``'fail'`` stops the job at the first record with a missing field, naming
    the fields, its partition and offset; ``'skip'`` drops such records;
    ``'flag'`` keeps every record and adds ``missing``, the list of missing
    fields (empty when complete).
    """
    missing = missing_fields(fields)
    if on_error == "flag":
        return df.withColumn("missing", missing)
    if on_error == "skip":
        return df.where(F.size(missing) == 0)
    if on_error != "fail":
        raise ValueError(f"on_error must be 'fail', 'skip' or 'flag', not {on_error!r}")
    check = F.when(F.size(missing) > 0, F.raise_error(F.format_string(
        "required fields %s missing at partition %d offset %d",
        F.array_join(missing, ", "), F.col("partition"), F.col("offset"))))
    # The check lives in a kept column, so column pruning cannot drop it.
    return df.withColumn("_contract", check).where(F.col("_contract").isNull()).drop("_contract")
