"""Documents packed into as few token sequences as possible.

Only the number of pieces of each length decides how to pack, and there are
no more lengths than tokens in a sequence. So tasks count lengths, the plan is
made from that small table whatever the corpus size, and tasks give every
piece its place from its rank among the pieces of the same length.

The plan rounds large lengths up within groups of equal cardinality, which
leaves few sizes. A linear program chooses how often to use each way of
filling a sequence with these sizes; the real pieces take the places of the
rounded ones, and all others, largest first, go where they leave the least
room (best fit).

A document ends with ``end_id``, so a null or empty text is one piece of one
token. Repeated rows and ids are separate documents.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefeed.llm.token_ids import encoder_for
from changefeed.operators.graph import write_table
from changefeed.operators.sizing import join_measured
from changefeed.session import ship_package

GROUPS = 100
# A length is large from this share of a sequence on.
LARGE_SHARE = 1 / 3
_PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, part int, local_rank long"


def _ways_to_fill(sizes: list[int], room: int, first: int = 0) -> Iterator[tuple[int, ...]]:
    """Every multiset of ``sizes`` (by index) that fits into ``room``."""
    for i in range(first, len(sizes)):
        if sizes[i] <= room:
            yield (i,)
            for rest in _ways_to_fill(sizes, room - sizes[i], i):
                yield (i, *rest)


def _best_mix(ways: np.ndarray, need: np.ndarray) -> np.ndarray:
    """How often to use each way (a column of item counts) so that together
    they hold ``need`` with the fewest sequences: a revised simplex method
    that starts from one item per sequence and turns the basis inverse by one
    pivot a step. It uses elementwise arithmetic only: matrix inversion by
    numpy's threaded routines may never return beside a running JVM."""
    n = len(need)
    basis = [int(np.flatnonzero((ways.sum(axis=0) == 1) & (ways[i] == 1))[0]) for i in range(n)]
    inverse, amounts = np.eye(n), need.astype(float)
    for _ in range(200 * n):
        gain = (inverse.sum(axis=0)[:, None] * ways).sum(axis=0)
        entering = int(gain.argmax())
        if gain[entering] <= 1 + 1e-9:
            break
        change = (inverse * ways[:, entering]).sum(axis=1)
        ratio = np.where(change > 1e-9, amounts / np.maximum(change, 1e-9), np.inf)
        leaving = int(ratio.argmin())
        row, amount = inverse[leaving] / change[leaving], ratio[leaving]
        inverse -= change[:, None] * row
        amounts -= change * amount
        inverse[leaving], amounts[leaving], basis[leaving] = row, amount, entering
    out = np.zeros(ways.shape[1])
    out[basis] = np.maximum(amounts, 0)
    return out


class Plan:
    """Places for all pieces, by length. A run of sequences is (first
    sequence, how many, tokens used in each)."""

    def __init__(self, lengths: dict[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.left = Counter({k: n for k, n in lengths.items() if n})
        self.placed: Counter = Counter()
        self.entries: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        self.open: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        self._place_large()
        for length in sorted(self.left, reverse=True):
            self._best_fit(length)

    def _new(self, n: int) -> tuple[int, int, int]:
        self.sequences += n
        return self.sequences - n, n, 0

    def _put(self, length: int, n: int, run: tuple[int, int, int], each: int) -> None:
        """``n`` pieces into a run's first sequences, ``each`` to a sequence."""
        self.entries[length].append((self.placed[length], run[0], each, run[2]))
        self.placed[length] += n
        self.left[length] -= n

    def _keep(self, run: tuple[int, int, int]) -> None:
        if run[1] and run[2] < self.capacity:
            self.open[self.capacity - run[2]].append(run)

    def _place_large(self) -> None:
        large = sorted(k for k in self.left if LARGE_SHARE * self.capacity < k < self.capacity)
        if not large:
            return
        share = -(-sum(self.left[k] for k in large) // GROUPS)
        groups, total = defaultdict(list), 0
        for length in large:
            groups[total // share].append(length)
            total += self.left[length]
        members = [g[::-1] for g in groups.values()]
        ways = list(_ways_to_fill([g[0] for g in members], self.capacity))
        columns = np.zeros((len(members), len(ways)), int)
        for j, way in enumerate(ways):
            for i in way:
                columns[i, j] += 1
        need = np.array([sum(self.left[k] for k in g) for g in members], float)
        for way, times in zip(ways, np.floor(_best_mix(columns, need) + 1e-6).astype(int), strict=True):
            if times:
                self._substitute([members[i] for i in way], int(times))

    def _substitute(self, slots: list[list[int]], times: int) -> None:
        """Fill ``times`` sequences with real pieces, one of each slot's group."""
        runs = [self._new(times)]
        for group in slots:
            filled = []
            for first, n, used in runs:
                while n:
                    length = next((k for k in group if self.left[k]), None)
                    if length is None:  # the group is used up
                        filled.append((first, n, used))
                        break
                    m = min(n, self.left[length])
                    self._put(length, m, (first, m, used), 1)
                    filled.append((first, m, used + length))
                    first, n = first + m, n - m
            runs = filled
        for run in runs:
            self._keep(run)

    def _best_fit(self, length: int) -> None:
        while n := self.left[length]:
            room = next((r for r in range(length, self.capacity) if self.open[r]), self.capacity)
            each = room // length
            first, m, used = self.open[room].pop() if room < self.capacity else self._new(-(-n // each))
            full, rest = divmod(min(n, m * each), each)
            self._put(length, full * each + rest, (first, m, used), each)
            self._keep((first, full, used + each * length))
            if rest:
                self._keep((first + full, 1, used + rest * length))
            taken = full + bool(rest)
            self._keep((first + taken, m - taken, used))

    def tables(self) -> dict[int, np.ndarray]:
        """For each length, rows (first rank, first sequence, pieces to a sequence, offset)."""
        return {length: np.array(rows, np.int64) for length, rows in self.entries.items()}


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, *, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Every document as pieces of at most ``capacity`` tokens, of which only
    the first may be shorter, with each piece's rank among those of its length
    in its task."""
    ship_package(documents.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, seen = encoder_for(tokenizer), TaskContext.get().partitionId(), defaultdict(count)
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            rows = []
            for key, body in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(body or "") + end
                n, begin = len(ids) // 4, 0
                stop = (n - 1) % capacity + 1
                for piece in range(-(-n // capacity)):
                    rows.append((None if pd.isna(key) else int(key), piece, begin, stop - begin,
                                 zlib.crc32(ids[4 * begin:4 * stop]), part, next(seen[stop - begin])))
                    begin, stop = stop, stop + capacity
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _PIECES.split(", ")]).astype({"doc_id": "Int64"})

    return documents.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInPandas(
        cut, _PIECES)


def pack(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, **columns: str) -> DataFrame:
    """Every piece with its ``sequence_id`` and its ``offset`` there."""
    pieces = write_table(token_pieces(documents, tokenizer, end_id, capacity, **columns), "token-pieces")
    counts = write_table(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    shared = documents.sparkSession.sparkContext.broadcast(Plan(lengths, capacity).tables())
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = write_table(counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")),
                        "piece-ranks")

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for value, at in length.groupby(length).indices.items():
            plan, mine = shared.value[value], rank.to_numpy()[at]
            row = plan[np.searchsorted(plan[:, 0], mine, "right") - 1]
            nth = mine - row[:, 0]
            out[at, 0] = row[:, 1] + nth // row[:, 2]
            out[at, 1] = row[:, 3] + nth % row[:, 2] * value
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = join_measured(pieces, ranks, ["part", "length"]).withColumn(
        "place", place("length", F.col("local_rank") + F.col("earlier")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
