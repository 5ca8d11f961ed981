"""Stateful processors for the continuous jobs (``transformWithStateInPandas``).

* :class:`SeenOffsets`, keyed by topic partition and block of offsets: drops
  copies of records already seen, whatever order the partition's records
  arrive in. State: the block's seen offsets as merged intervals.
* :class:`ReplicaMerge`, keyed by a bucket of primary keys: applies
  captured changes by commit position, ignoring replayed or older changes;
  readers merge its output over the rows at capture start.

Grouping by a hash bucket rather than by the key itself keeps the number of
Python calls per micro-batch bounded by the bucket count, and each call
handles its documents with vectorized pandas; the state is still kept per
key, in a map state. Spark gives no order within a group, so each processor
sorts the group's rows before applying them. Work per group is bounded by
the micro-batch.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

# Processors run in Python workers; ship this module with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NO_POSITION = -(1 << 63)


def _concat(rows) -> pd.DataFrame:
    parts = [p for p in rows if len(p)]
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()


def merge_intervals(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of closed integer intervals, as sorted disjoint intervals;
    intervals that overlap or touch (end + 1 == next start) merge."""
    if len(starts) == 0:
        return starts, ends
    order = np.argsort(starts, kind="stable")
    s, e = starts[order], ends[order]
    reach = np.maximum.accumulate(e)
    new_run = np.ones(len(s), dtype=bool)
    new_run[1:] = s[1:] > reach[:-1] + 1
    first = np.flatnonzero(new_run)
    last = np.append(first[1:] - 1, len(s) - 1)
    return s[first], reach[last]


def covered(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each offset lies in one of the sorted disjoint intervals."""
    if len(starts) == 0:
        return np.zeros(len(offsets), dtype=bool)
    i = np.searchsorted(starts, offsets, side="right") - 1
    ok = i >= 0
    hit = np.zeros(len(offsets), dtype=bool)
    hit[ok] = offsets[ok] <= ends[i[ok]]
    return hit


class SeenOffsets(StatefulProcessor):
    """Per block of a topic partition's offsets: pass each record once,
    dropping copies of records seen in this or an earlier micro-batch, in any
    arrival order. Rows pass through piece by piece, so memory holds one piece
    and the block's intervals however many records a micro-batch has."""

    def __init__(self, out_cols) -> None:
        self.out_cols = list(out_cols)

    def init(self, handle) -> None:
        self.seen = handle.getValueState("seen", "starts array<long>, ends array<long>")

    def handleInputRows(self, key, rows, timerValues):
        st = self.seen.get() if self.seen.exists() else ([], [])
        starts, ends = np.asarray(st[0], dtype="int64"), np.asarray(st[1], dtype="int64")
        changed = False
        for pdf in rows:
            pdf = pdf.drop_duplicates("offset")
            offsets = pdf["offset"].to_numpy(dtype="int64")
            fresh = ~covered(offsets, starts, ends)
            if not fresh.any():
                continue
            changed, offsets = True, offsets[fresh]
            starts, ends = merge_intervals(np.concatenate([starts, offsets]), np.concatenate([ends, offsets]))
            yield pdf.loc[fresh, self.out_cols]
        if changed:
            self.seen.update((starts.tolist(), ends.tolist()))

    def close(self) -> None:
        pass


class ReplicaMerge(StatefulProcessor):
    """Per bucket of primary keys: the row after each key's newest applied
    change.

    Input rows carry ``key``, ``op``, the change's row image fields and its
    position (``lsn``, ``partition``, ``offset``). A change at or below the
    key's applied position is ignored. Emits each moved key's new state once
    per micro-batch: the image fields, ``deleted`` and the position. State:
    the applied position of every key.
    """

    def __init__(self, fields, out_cols) -> None:
        self.fields = list(fields)
        self.out_cols = list(out_cols)

    def init(self, handle) -> None:
        self.applied = handle.getMapState("position", "key string",
                                          "lsn long, partition int, offset long")

    def handleInputRows(self, key, rows, timerValues):
        pdf = _concat(rows)
        if pdf.empty:
            return
        # A change without a log position sorts before every positioned one.
        pdf = pdf.assign(lsn_pos=pdf["lsn"].fillna(_NO_POSITION).astype("int64"))
        last = pdf.sort_values(["key", "lsn_pos", "partition", "offset"], kind="stable").groupby(
            "key", sort=False).tail(1)
        keep = []
        for i, r in enumerate(last.itertuples(index=False)):
            pos = (int(r.lsn_pos), int(r.partition), int(r.offset))
            done = self.applied.getValue((r.key,))
            if done is not None and tuple(done) >= pos:
                continue
            self.applied.updateValue((r.key,), pos)
            keep.append(i)
        if not keep:
            return
        out = last.iloc[keep][["key", "op", *self.fields, "lsn", "partition", "offset"]]
        out = out.assign(lsn=out["lsn"].astype("Int64"))
        yield out.assign(deleted=out["op"] == "d")[self.out_cols]

    def close(self) -> None:
        pass
