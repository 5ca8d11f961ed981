"""The seen-offset intervals behind exactly-once reading of a topic
partition, against a plain set of offsets."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from changefeed.streaming.processors import SeenOffsets, covered, merge_intervals

batches = st.lists(st.lists(st.integers(min_value=0, max_value=60), max_size=15), max_size=8)


@settings(max_examples=300, deadline=None)
@given(batches)
def test_intervals_track_the_seen_set(bs):
    starts = ends = np.zeros(0, dtype="int64")
    seen: set[int] = set()
    for b in bs:
        offsets = np.unique(np.asarray(b, dtype="int64"))
        hit = covered(offsets, starts, ends)
        assert hit.tolist() == [int(o) in seen for o in offsets]
        fresh = offsets[~hit]
        seen.update(int(o) for o in fresh)
        starts, ends = merge_intervals(np.concatenate([starts, fresh]), np.concatenate([ends, fresh]))
        # Sorted, disjoint, not touching, and exactly the seen set.
        assert all(ends[i] + 1 < starts[i + 1] for i in range(len(starts) - 1))
        assert {o for s, e in zip(starts, ends) for o in range(s, e + 1)} == seen


def test_in_order_delivery_keeps_one_interval():
    starts = ends = np.zeros(0, dtype="int64")
    for lo in range(0, 1000, 100):
        fresh = np.arange(lo, lo + 100, dtype="int64")
        starts, ends = merge_intervals(np.concatenate([starts, fresh]), np.concatenate([ends, fresh]))
    assert starts.tolist() == [0] and ends.tolist() == [999]


class _Value:
    """A value state in memory, for a processor run without Spark."""

    def __init__(self):
        self.value = None

    def getValueState(self, name, schema):
        return self

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def _processor(state):
    seen = SeenOffsets(["offset", "value"])
    seen.init(state)
    return seen


def _piece(*offsets):
    return pd.DataFrame({"offset": offsets, "value": [b"v"] * len(offsets), "offset_block": 0})


def test_records_pass_piece_by_piece():
    read = []

    def pieces():
        for i in range(3):
            read.append(i)
            yield _piece(i, i + 1)

    out = _processor(_Value()).handleInputRows((0, 0), pieces(), None)
    assert next(out)["offset"].tolist() == [0, 1]
    assert read == [0]  # the rest of the partition is not in memory yet
    assert [p["offset"].tolist() for p in out] == [[2], [3]]


def test_copies_of_earlier_micro_batches_are_dropped():
    state = _Value()
    for pieces, passed in (([_piece(5, 9), _piece(9, 7)], [5, 9, 7]), ([_piece(9, 6), _piece(5)], [6])):
        out = list(_processor(state).handleInputRows((0, 0), iter(pieces), None))
        assert [o for p in out for o in p["offset"]] == passed
