"""Bucketed per-key scans equal a plain replay of each key's rows in order."""

from __future__ import annotations

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changefeed.operators import segmented

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),      # key, nulls form their own group
        st.integers(0, 40),                           # position (ties allowed)
        st.one_of(st.none(), st.integers(-5, 5)),     # value, may be null
    ),
    min_size=0, max_size=40,
)


def _frame(spark, rows):
    data = [(k, p, i, v) for i, (k, p, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, pos int, seq int, v int")


def _replay(rows):
    """Per row id: last non-null value at or before, previous value, next
    value, row number and running max, by (pos, seq) within each key."""
    out = {}
    groups = {}
    for i, (k, p, v) in enumerate(rows):
        groups.setdefault(k, []).append((p, i, v))
    for k, items in groups.items():
        items.sort()
        last = None
        mx = None
        for n, (p, i, v) in enumerate(items):
            if v is not None:
                last = v
                mx = v if mx is None else max(mx, v)
            prev = items[n - 1][2] if n > 0 else None
            nxt = items[n + 1][2] if n + 1 < len(items) else None
            out[i] = (last, prev, nxt, n + 1, mx)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, width=st.sampled_from([1, 3, 7, 1000]))
def test_scans_match_replay(spark, rows, width):
    df = _frame(spark, rows)
    order = ["pos", "seq"]
    bucket = F.floor(F.col("pos") / F.lit(width))
    d = segmented.carry_last(df, ["k"], order, bucket, F.col("v"), "last")
    d = segmented.previous_value(d, ["k"], order, bucket, F.col("v"), "prev")
    d = segmented.next_value(d, ["k"], order, bucket, F.col("v"), "nxt")
    d = segmented.row_numbers(d, ["k"], order, bucket, "rn")
    d = segmented.running_max(d, ["k"], order, bucket, F.col("v"), "mx")
    got = {r.seq: (r.last, r.prev, r.nxt, r.rn, r.mx) for r in d.collect()}
    assert got == _replay(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, width=st.sampled_from([1, 5, 1000]))
def test_reverse_carry_is_first_value_after(spark, rows, width):
    df = _frame(spark, rows)
    d = segmented.carry_last(df, ["k"], ["pos", "seq"], F.floor(F.col("pos") / F.lit(width)),
                             F.col("v"), "after", inclusive=False, reverse=True)
    got = {r.seq: r.after for r in d.collect()}
    expected = {}
    groups = {}
    for i, (k, p, v) in enumerate(rows):
        groups.setdefault(k, []).append((p, i, v))
    for items in groups.values():
        items.sort()
        for n, (_, i, _) in enumerate(items):
            expected[i] = next((v for _, _, v in items[n + 1:] if v is not None), None)
    assert got == expected
