"""Queries without reference SQL, checked against plain-Python versions,
exact round trips or their stated error bounds."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changefeed.plans import changes, flow, holders, logs
from changefeed.schemas import CLIENT_FIELDS
from changefeed.streaming import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tdir(request):
    return os.path.join(data_dir(), request.param)


def _records(tdir, name):
    """Distinct (partition, offset) records of a table, as Python dicts."""
    seen = {}
    for r in pq.read_table(os.path.join(tdir, f"{name}.parquet")).to_pylist():
        seen.setdefault((r["partition"], r["offset"]), r)
    return list(seen.values())


def _registry(tdir):
    out = {}
    for r in pq.read_table(os.path.join(tdir, "schema_versions.parquet")).to_pylist():
        if r["subject"] == "event-client-created-value":
            s = json.loads(r["schema_json"])
            out[r["schema_id"]] = [f["name"] for f in s["fields"]]
    return out


def _varint(buf, pos):
    shift = acc = 0
    while True:
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if b < 0x80:
            return (acc >> 1) ^ -(acc & 1), pos
        shift += 7


def _decode(value, registry):
    """(outcome, schema_id, fields) of one client frame, by hand."""
    if value is None:
        return "tombstone", None, None
    sid = int.from_bytes(value[1:5], "big") if len(value) >= 5 and value[0] == 0 else None
    if sid not in registry:
        return "undecodable", sid, None
    pos, vals = 5, {}
    try:
        for name in registry[sid]:
            n, pos = _varint(value, pos)
            if n < 0 or pos + n > len(value):
                return "undecodable", sid, None
            vals[name] = value[pos:pos + n].decode("utf-8")
            pos += n
    except (IndexError, UnicodeDecodeError):
        return "undecodable", sid, None
    if pos != len(value):
        return "undecodable", sid, None
    return "event", sid, tuple(vals[f] for f in CLIENT_FIELDS)


def _one_char(s):
    return s if len(s) == 1 else None


def _java_equals_ignore_case(a, b):
    if a is None or len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x == y:
            continue
        ux, uy = _one_char(x.upper()) or x, _one_char(y.upper()) or y
        if ux == uy:
            continue
        lx = {"İ": "i"}.get(x, _one_char(ux.lower()) or ux)
        ly = {"İ": "i"}.get(y, _one_char(uy.lower()) or uy)
        if lx != ly:
            return False
    return True


def _expected_clients(tdir):
    reg = _registry(tdir)
    out = []
    for r in _records(tdir, "client_feed"):
        outcome, sid, vals = _decode(r["value"], reg)
        out.append((r, outcome, sid, vals))
    return out


def test_routing_and_unknown_products(spark, tdir):
    routed, unknown = Counter(), Counter()
    for r, outcome, _, vals in _expected_clients(tdir):
        if outcome != "event":
            continue
        product = vals[4]
        topic = next((w for w in ("consignado", "private") if _java_equals_ignore_case(product, w)), None)
        if topic:
            routed[(r["partition"], r["offset"], "event-new-client-" + topic)] += 1
        else:
            unknown[product] += 1
    got = Counter((r.source_partition, r.source_offset, r.topic)
                  for r in flow.clients_by_product(spark, tdir).collect())
    assert got == routed
    got_unknown = {r.product: r.records for r in flow.unknown_product_values(spark, tdir).collect()}
    assert got_unknown == dict(unknown)


def test_components_match_union_find(spark, tdir):
    ev = flow.card_created_events(spark, tdir).select("portadordocument", "cardnumber").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in ev:
        a, b = ("d", r.portadordocument), ("n", r.cardnumber.replace(" ", ""))
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    members = defaultdict(set)
    for node in list(parent):
        members[find(node)].add(node)
    exp = {}
    for nodes in members.values():
        docs = sorted(v for k, v in nodes if k == "d")
        cards = sum(1 for k, _ in nodes if k == "n")
        for d in docs:
            exp[d] = (docs[0], len(docs), cards)
    got = {r.document: (r.component, r.documents, r.cards)
           for r in holders.card_holder_components(spark, tdir).collect()}
    assert got == exp


def test_lag_quantiles_within_rank_error(spark, tdir):
    lags = defaultdict(list)
    for r in logs._lags(spark, tdir).collect():
        lags[r.topic].append(r.lag_ms)
    for r in logs.capture_lag_quantiles(spark, tdir).collect():
        vals = np.sort(np.array(lags[r.topic]))
        n = len(vals)
        assert r.records == n
        for q, got in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            rank = math.ceil(q * n)
            lo = vals[max(0, int(rank - 0.01 * n) - 1)]
            hi = vals[min(n - 1, int(math.ceil(rank + 0.01 * n)) - 1)]
            assert lo <= got <= hi


def test_distinct_estimates_within_bounds(spark, tdir):
    d = logs.approx_distinct_documents_daily(spark, tdir)
    exact = (flow.proposal_created_events(spark, tdir).select(
        F.lit("cdc.lending.public.proposal").alias("topic"), "timestamp", F.col("proponentdocument").alias("doc"))
        .unionByName(flow.card_created_events(spark, tdir).select(
            F.lit("cdc.lending.public.credit_card").alias("topic"), "timestamp",
            F.col("portadordocument").alias("doc")))
        .groupBy("topic", F.to_date("timestamp").alias("day")).agg(F.countDistinct("doc").alias("n")))
    rows = d.join(exact, ["topic", "day"]).collect()
    assert len(rows) == d.count()
    errs = [abs(r.documents - r.n) / r.n for r in rows]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def _rules(r):
    broken = []
    op, before, after = r["op"], r["before"], r["after"]
    if op not in (None, "c", "r", "u", "d"):
        broken.append(1)
    if op in ("c", "r") and (before is not None or after is None):
        broken.append(2)
    if op == "u" and after is None:
        broken.append(3)
    if op == "d" and (after is not None or before is None):
        broken.append(4)
    if (before is not None and before["key"] != r["key"]) or (after is not None and after["key"] != r["key"]):
        broken.append(5)
    if op is None and any(r[c] is not None for c in ("before", "after", "ts_ms", "source")):
        broken.append(6)
    if op is not None and (r["ts_ms"] is None or r["source"] is None):
        broken.append(7)
    return broken


def test_envelope_consistency_matches_rules(spark, tdir):
    exp = {}
    for name in ("proposal_changes", "card_changes"):
        for r in _records(tdir, name):
            b = _rules(r)
            if b:
                exp[(name, r["partition"], r["offset"])] = len(b)
    got = {(r.source, r.partition, r.offset): len(r.rule.split("; "))
           for r in changes.envelope_consistency(spark, tdir).collect()}
    assert got == exp


def test_changelog_replays_to_current_table(spark, tables_dir):
    log = jobs.proposal_table_changelog(spark, tables_dir).collect()
    by_doc = defaultdict(list)
    for r in log:
        by_doc[r.document].append(r)
    final = {}
    for doc, rows in by_doc.items():
        rows.sort(key=lambda r: (r.arrival, r.partition, r.offset))
        prev = None
        for r in rows:
            assert (r.previous_key, r.previous_offset) == ((prev.key, prev.offset) if prev else (None, None))
            prev = r
        final[doc] = (prev.key, prev.offset)
    exp = {r.document: (r.key, r.source_offset)
           for r in flow.latest_proposal_by_document(spark, tables_dir).collect()}
    assert final == exp
