"""Point-in-time lookup and routing on small, hand-written logs.

Each case is the log of one document: ``p1:private@10`` is proposal ``p1``
with that product at time 10, ``c1@20`` a card, ``del@15`` a tombstone of the
document's proposal. Offsets follow the written order.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from changefeed.operators.routing import product_topic
from changefeed.operators.temporal import point_in_time_lookup

ORDER = ["arrival", "side", "partition", "offset"]
BASE = dt.datetime(2026, 3, 2)

CASES = [
    # name, log, left join (card=proposal or -), routed (card=topic word or -)
    ("happy path", "p1:consignado@10 c1@20", "c1=p1", "c1=consignado"),
    ("no proposal", "c1@20", "c1=-", "-"),
    ("no card", "p1:private@10", "", "-"),
    ("card first", "c1@10 p1:private@20 c2@30", "c1=- c2=p1", "c2=private"),
    ("replaced", "p1:private@10 c1@20 p2:consignado@30 c2@40", "c1=p1 c2=p2",
     "c1=private c2=consignado"),
    ("repeated card", "p1:private@10 c1@20 c1@30", "c1=p1 c1=p1", "c1=private c1=private"),
    ("tombstone", "p1:private@10 del@15 c1@20 p2:private@30 c2@40", "c1=- c2=p2", "c2=private"),
    ("tie across sides", "c1@10 p1:private@10", "c1=p1", "c1=private"),
    ("tie between proposals", "p1:private@10 p2:consignado@10 c1@20", "c1=p2", "c1=consignado"),
    ("upper case", "p1:PRIVATE@10 c1@20", "c1=p1", "c1=private"),
    ("dotless i", "p1:prıvate@10 c1@20", "c1=p1", "c1=private"),
    ("dotted capital I", "p1:PRİVATE@10 c1@20", "c1=p1", "c1=private"),
    ("long s", "p1:conſignado@10 c1@20", "c1=p1", "c1=consignado"),
    ("leading space", "p1:_private@10 c1@20", "c1=p1", "-"),
    ("unknown product hides known", "p1:private@10 p2:other@15 c1@20", "c1=p2", "-"),
]


def _parse(log: str, doc: str = "D1"):
    updates, events = [], []
    for offset, item in enumerate(log.split()):
        name, at = item.split("@")
        ts = BASE + dt.timedelta(seconds=int(at))
        if name == "del":
            updates.append((doc, ts, 0, 0, offset, None))
        elif ":" in name:
            key, product = name.split(":")
            updates.append((doc, ts, 0, 0, offset, (key, product.replace("_", " "))))
        else:
            events.append((doc, ts, 1, 0, offset, name))
    return updates, events


def _frames(spark, log, doc="D1"):
    updates, events = _parse(log, doc)
    u = spark.createDataFrame(
        updates,
        "document string, arrival timestamp, side int, partition int, offset long, "
        "proposal struct<key:string, product:string>")
    e = spark.createDataFrame(
        events, "document string, arrival timestamp, side int, partition int, offset long, card string")
    return e, u


def _expected(spec: str):
    out = []
    for item in spec.split():
        card, val = item.split("=")
        out.append((card, None if val == "-" else val))
    return sorted(out, key=lambda t: (t[0], t[1] or ""))


@pytest.mark.parametrize("name,log,left,routed", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("width_us", [1, 5_000_000, 10 ** 12])
def test_lookup_and_routing(spark, name, log, left, routed, width_us):
    e, u = _frames(spark, log)
    j = point_in_time_lookup(e, u, "document", ORDER, "arrival", "proposal", out="p",
                             slice_width_us=width_us)
    got = sorted(((r.card, r.key) for r in j.select("card", "p.key").collect()),
                 key=lambda t: (t[0], t[1] or ""))
    assert got == (_expected(left) if left else [])
    topic = product_topic(F.col("p.product"))
    r = j.where(topic.isNotNull()).select("card", F.regexp_replace(topic, "^event-new-client-", "").alias("w"))
    got_routed = sorted((x.card, x.w) for x in r.collect())
    assert got_routed == ([] if routed == "-" else _expected(routed))


def test_null_key_never_matches(spark):
    e, u = _frames(spark, "p1:private@10 c1@20")
    e = e.withColumn("document", F.lit(None).cast("string"))
    u = u.withColumn("document", F.lit(None).cast("string"))
    j = point_in_time_lookup(e, u, "document", ORDER, "arrival", "proposal", out="p")
    assert [r.p for r in j.collect()] == [None]


def test_inner_drops_unmatched_and_keys_stay_separate(spark):
    e1, u1 = _frames(spark, "p1:private@10 c1@20", "A")
    e2, u2 = _frames(spark, "c2@20 p2:private@30", "B")
    j = point_in_time_lookup(e1.unionByName(e2), u1.unionByName(u2), "document", ORDER,
                             "arrival", "proposal", out="p", how="inner")
    assert [(r.card, r.p.key) for r in j.collect()] == [("c1", "p1")]


def test_forward_lookup_finds_next_update(spark):
    e, u = _frames(spark, "c1@10 p1:private@20 c2@30 p2:consignado@40")
    j = point_in_time_lookup(e, u, "document", ORDER, "arrival", "proposal", out="p",
                             forward=True, slice_width_us=1_000_000)
    assert sorted((r.card, r.p.key if r.p else None) for r in j.collect()) == [("c1", "p1"), ("c2", "p2")]
