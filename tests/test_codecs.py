"""JSON decoding, Avro frames and document check digits on small inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changefeed.functions.documents import document_class
from changefeed.schemas import CARD_FIELDS, CLIENT_FIELDS, PROPOSAL_FIELDS
from changefeed.sources.avro_frames import decode_frames, decode_record, encode_frame
from changefeed.sources.json_feed import decode_json, missing_fields

RAW = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
BASE = (b'{"key":"p1","proposalnumber":123,"proponentdocument":"12345678989",'
        b'"product":"private","status":"CREATED","__deleted":"false","__op":"c",'
        b'"__ts_ms":1704067200000}')


def _raw(spark, values):
    import datetime as dt
    rows = [(b"k", v, "t", 0, i, dt.datetime(2026, 3, 2)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RAW)


def test_json_outcomes(spark):
    values = [
        BASE,
        BASE.replace(b',"status":"CREATED"', b""),                  # missing status
        BASE.replace(b"proposalnumber", b"proposalNumber"),          # camelCase name
        b"{bad",
        b'[{"key":"p1"}]',
        b"{'key':'p1'}",
        b"",
        None,
        b"\xff\xfe{}",
        BASE.replace(b'"proposalnumber":123', b'"proposalnumber":"000123"'),  # zero-padded string
        BASE[:-1] + b',"channel":"app","notes":"x"}',                # unknown extra fields
    ]
    d = decode_json(_raw(spark, values), PROPOSAL_FIELDS).orderBy("offset").collect()
    assert [r.outcome for r in d] == [
        "event", "incomplete", "incomplete", "undecodable", "undecodable", "undecodable",
        "undecodable", "tombstone", "undecodable", "event", "event"]
    assert d[0].proposalnumber == "123" and d[0].op == "c" and d[0].ts_ms == 1704067200000
    assert d[0].deleted == "false"
    assert d[9].proposalnumber == "000123"
    assert d[2].proposalnumber is None
    assert [r.reason for r in d][6:9] == ["empty value", None, "invalid UTF-8"]
    assert d[4].reason == "not a JSON object"


def test_json_fail_mode_names_the_record(spark):
    df = decode_json(_raw(spark, [BASE, b"{bad"]), PROPOSAL_FIELDS, on_error="fail")
    with pytest.raises(Exception, match="partition 0 offset 1"):
        df.where(F.col("outcome") == "event").collect()


def test_missing_fields_in_order(spark):
    df = spark.createDataFrame([("c1", None, "", None)], "key string, cardnumber string, "
                               "portadordocument string, status string")
    assert df.select(missing_fields(CARD_FIELDS).alias("m")).first().m == ["cardnumber", "status"]


# Frame bytes of a card ("c1", "4111", "D1", "CREATED") with schema id 1.
CARD_FRAME = bytes.fromhex("00" "00000001" "046331" "0834313131" "044431" "0E43524541544544")


def test_encode_known_bytes(spark):
    df = spark.createDataFrame([("c1", "4111", "D1", "CREATED")], ", ".join(f"{f} string" for f in CARD_FIELDS))
    got = df.select(encode_frame([F.col(f) for f in CARD_FIELDS], 1).alias("v")).first().v
    assert bytes(got) == CARD_FRAME


@pytest.mark.parametrize("text,hexbytes", [("", "00"), ("ã", "04C3A3"), ("x" * 64, "8001" + "78" * 64),
                                           ("y" * 8192, "808001" + "79" * 8192)])
def test_encode_string_lengths(spark, text, hexbytes):
    df = spark.createDataFrame([(text,)], "s string")
    v = bytes(df.select(encode_frame([F.col("s")], 7).alias("v")).first().v)
    assert v[:5] == bytes.fromhex("0000000007")
    assert v[5:] == bytes.fromhex(hexbytes)


def test_decode_record_rejects_bad_bodies():
    assert decode_record(CARD_FRAME[5:], CARD_FIELDS, CARD_FIELDS) == ["c1", "4111", "D1", "CREATED"]
    with pytest.raises(ValueError):
        decode_record(CARD_FRAME[5:-2], CARD_FIELDS, CARD_FIELDS)
    with pytest.raises(ValueError):
        decode_record(CARD_FRAME[5:] + b"\x00", CARD_FIELDS, CARD_FIELDS)


def _registry(spark):
    def schema(fields):
        inner = ",".join('{"name":"%s","type":"string"}' % f for f in fields)
        return '{"type":"record","name":"ClientCreated","fields":[%s]}' % inner
    import datetime as dt
    reordered = ["document", "product", "key", "cardNumber", "proposalNumber", "status"]
    rows = [
        (1, "event-client-created-value", 1, schema(CLIENT_FIELDS), dt.datetime(2026, 1, 1)),
        (2, "event-client-created-value", 2, schema(reordered), dt.datetime(2026, 1, 2)),
        (3, "event-client-created-value", 3, schema(list(CLIENT_FIELDS) + ["channel"]), dt.datetime(2026, 1, 3)),
        (5, "event-card-created-value", 1, schema(CARD_FIELDS), dt.datetime(2026, 1, 1)),
    ]
    return spark.createDataFrame(
        rows, "schema_id long, subject string, version int, schema_json string, registered_at timestamp")


def _frame(schema_id, values):
    body = b""
    for v in values:
        b = v.encode()
        n = len(b) * 2
        while n >= 0x80:
            body += bytes([(n & 0x7F) | 0x80])
            n >>= 7
        body += bytes([n]) + b
    return b"\x00" + schema_id.to_bytes(4, "big") + body


def test_decode_frames_schema_evolution(spark):
    vals = ["D1", "4111", "777", "D1", "Private", "CREATED"]
    by_name = dict(zip(CLIENT_FIELDS, vals))
    frames = [
        _frame(1, vals),
        _frame(2, [by_name[f] for f in ["document", "product", "key", "cardNumber", "proposalNumber", "status"]]),
        _frame(3, vals + ["app"]),
        _frame(9, vals),                 # unregistered id
        b"\x01" + _frame(1, vals)[1:],   # wrong magic byte
        _frame(1, vals)[:-3],            # cut short
        _frame(5, vals[:4]),             # id of another subject
        b"",
        None,
    ]
    d = decode_frames(_raw(spark, frames), _registry(spark), "event-client-created-value",
                      CLIENT_FIELDS).orderBy("offset").collect()
    assert [r.outcome for r in d] == ["event"] * 3 + ["undecodable"] * 5 + ["tombstone"]
    for r in d[:3]:
        assert [r[f] for f in CLIENT_FIELDS] == vals
    assert [r.schema_id for r in d] == [1, 2, 3, 9, None, 1, 5, None, None]
    assert d[3].reason == "unknown schema id" and d[4].reason == "wrong magic byte"


def test_round_trip_through_reader_schema(spark):
    vals = [("D1", "4111 1111", "12", "D1", "ﬁnal ã", "CREATED"), ("", "", "", "", "", "")]
    df = spark.createDataFrame(vals, ", ".join(f"{f} string" for f in CLIENT_FIELDS))
    enc = df.select(F.lit(b"k").alias("key"), encode_frame([F.col(f) for f in CLIENT_FIELDS], 1).alias("value"),
                    F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                    F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"))
    back = decode_frames(enc, _registry(spark), "event-client-created-value", CLIENT_FIELDS)
    assert sorted(tuple(r[f] for f in CLIENT_FIELDS) for r in back.collect()) == sorted(vals)


@pytest.mark.parametrize("doc,sample,official", [
    ("12345678989", "valid", "invalid"),
    ("12345678909", "invalid", "valid"),
    ("11144477787", "valid", "invalid"),
    ("11144477735", "invalid", "valid"),
    ("00000000000", "valid", "valid"),
    ("123.456.789-09", "malformed", "malformed"),
    ("1234567890", "malformed", "malformed"),
    (" 12345678909", "malformed", "malformed"),
    ("１２３４５６７８９０９", "malformed", "malformed"),
    (None, "malformed", "malformed"),
])
def test_check_digits(spark, doc, sample, official):
    df = spark.createDataFrame([(doc,)], "d string")
    r = df.select(document_class(F.col("d"), "sample").alias("s"),
                  document_class(F.col("d"), "official").alias("o")).first()
    assert (r.s, r.o) == (sample, official)


def test_json_numbers_keep_their_text_and_only_one_object_decodes(spark):
    from changefeed.sources.json_feed import decode_json

    values = ['{"a": 1.50, "b": "x 2.5"}', '{"a":1e3,"b":-7}', '{"a":"1"}{"b":2}', '{"a":"1"} junk}', '{"a":12,"b":"q\\"1.0"}']
    rows = [(None, v.encode(), "t", 0, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    got = {r.offset: (r.outcome, r.a, r.b) for r in decode_json(df, ["a", "b"], required=[]).collect()}
    assert got[0] == ("event", "1.50", "x 2.5") and got[1] == ("event", "1e3", "-7") and got[4] == ("event", "12", 'q"1.0')
    assert got[2][0] == got[3][0] == "undecodable"
