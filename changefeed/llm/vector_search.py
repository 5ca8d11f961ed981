"""Nearest vectors by cosine, through several indexes over binary codes.

Vectors become binary codes: rotations learned on a sample turn them so that
the signs of their coordinates keep as much as possible of their direction. A
code is split into substrings and every substring has an index. Two codes that
differ in at most r bits agree up to r / (number of substrings) bits in one of
them, so looking up the substrings that close to the query's finds every code
within r; these are then ranked by their exact cosine.

The radius is learned on the sample too: it holds nearly all true neighbours
there, and neighbours only come closer as vectors are added. Where looking up
substrings would touch more entries than there are codes, the codes are
compared directly, which gives the same set. A query that finds fewer than k
codes within the radius of a block is compared with all its vectors.

Vectors are packed into blocks of ``BLOCK_ROWS`` and the given query set into
blocks of ``BLOCK_QUERIES``; each pair of blocks is one row of work and
returns k candidates a query. Vectors that are null, zero or hold null or
non-finite components, or have another dimension than most, take no part. An id that
occurs on several rows counts once, with its least vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefeed.operators.graph import write_table
from changefeed.session import ship_package

SAMPLE = 10_000
CODE_BITS = 256
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 1_024
# Share of the sample's true neighbours that the radius must hold.
RADIUS_HOLDS = 0.99
_ROTATION_ROUNDS = 20
_BLOCK = "ids binary, vectors binary"
_BITS = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def unit(vectors: np.ndarray) -> np.ndarray:
    v = vectors.astype(np.float64)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of every code of ``a`` and every code of ``b``."""
    signs = [np.unpackbits(x, axis=1).astype(np.float32) * 2 - 1 for x in (a, b)]
    return ((8 * a.shape[1] - signs[0] @ signs[1].T) / 2).round().astype(np.int32)


@dataclass
class Codes:
    """Turns unit vectors into codes of ``rotation.shape[1]`` bits."""

    rotation: np.ndarray
    radius: int

    def encode(self, units: np.ndarray) -> np.ndarray:
        return np.packbits(units @ self.rotation > 0, axis=1)


def learn_codes(vectors: np.ndarray, k: int, seed: int = 0) -> Codes:
    """Rotations that bring the vectors close to the corners of a cube
    (alternating between the nearest corners and the best rotation to them),
    and the radius for ``k`` neighbours."""
    units, rng = unit(vectors), np.random.default_rng(seed)
    dim = units.shape[1]
    axes = np.linalg.svd(units.T @ units)[0][:, :CODE_BITS]
    turns = []
    for _ in range(max(1, CODE_BITS // axes.shape[1])):
        turn = np.linalg.qr(rng.standard_normal((axes.shape[1],) * 2))[0]
        low = units @ axes
        for _ in range(_ROTATION_ROUNDS):
            left, _, right = np.linalg.svd(np.where(low @ turn > 0, 1.0, -1.0).T @ low)
            turn = (left @ right).T
        turns.append(axes @ turn)
    rotation = np.concatenate(turns, axis=1)
    rotation = rotation[:, :max(8, rotation.shape[1] // 8 * 8)]
    if rotation.shape[1] % 8:
        rotation = np.concatenate([rotation, rng.standard_normal((dim, -rotation.shape[1] % 8))], axis=1)
    codes = Codes(rotation, 8 * CODE_BITS)
    asked, packed = units[:500], codes.encode(units)
    near = asked @ units.T
    near[np.arange(len(asked)), np.arange(len(asked))] = -2
    best = np.argsort(-near, axis=1)[:, :k]
    apart = np.take_along_axis(hamming(packed[:len(asked)], packed), best, axis=1)
    codes.radius = int(np.quantile(apart, RADIUS_HOLDS)) + 1
    return codes


class MultiIndex:
    """An index for every byte of the codes: which codes hold each value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = [np.searchsorted(codes[self.order[:, i], i], np.arange(257)) for i in range(codes.shape[1])]

    def within(self, queries: np.ndarray, radius: int) -> Iterator[np.ndarray]:
        """Rows of all codes within ``radius`` of each query."""
        substrings = self.codes.shape[1]
        close = _BITS <= radius // substrings
        if close[0].mean() * substrings >= 1:
            for row in hamming(queries, self.codes) <= radius:
                yield np.flatnonzero(row)
            return
        for query in queries:
            found = [self.order[self.starts[i][v]:self.starts[i][v + 1], i]
                     for i in range(substrings) for v in np.flatnonzero(close[query[i]])]
            rows = np.unique(np.concatenate(found))
            yield rows[np.bitwise_count(self.codes[rows] ^ query).sum(axis=1) <= radius]


def nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, codes: Codes,
            k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of each query among those within the radius."""
    units, asked, out = unit(vectors), unit(queries), []
    index = MultiIndex(codes.encode(units))
    for name, query, rows in zip(query_ids, asked, index.within(codes.encode(asked), codes.radius), strict=True):
        if (ids[rows] != name).sum() < k:
            rows = np.arange(len(ids))
        rows = rows[ids[rows] != name]
        score = np.clip((units[rows] * query).sum(axis=1), -1.0, 1.0)
        best = np.lexsort((ids[rows], -score))[:k]
        out.append(pd.DataFrame({"query_id": name, "vec_id": ids[rows][best], "score": score[best]}))
    return pd.concat(out)


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """``vectors`` packed into rows of up to ``rows`` ids and vectors each."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        def block() -> pd.DataFrame:
            data = pd.concat(held)
            return pd.DataFrame({"ids": [data["vec_id"].to_numpy(np.int64).tobytes()],
                                 "vectors": [np.stack(data["embedding"]).astype(np.float64).tobytes()]})

        for batch in batches:
            for i in range(0, len(batch), rows):
                part = batch.iloc[i:i + rows]
                if size and size + len(part) > rows:
                    yield block()
                    held, size = [], 0
                held.append(part)
                size += len(part)
        if held:
            yield block()

    return vectors.mapInPandas(pack, _BLOCK)


def search(vectors: DataFrame, is_query: str, *, k: int = 5, vec_id: str = "vec_id",
           embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of every row that satisfies ``is_query``, a
    condition on ``vec_id``: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & whole & F.exists("embedding", lambda x: x != 0))
    valid = write_table(valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "valid-vectors")
    sample = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dim = int(sample["embedding"].map(len).mode()[0])
    codes = spark.sparkContext.broadcast(learn_codes(np.stack([v for v in sample["embedding"] if len(v) == dim]), k))
    valid = valid.where(F.size("embedding") == dim)
    rows = write_table(_blocks(valid, BLOCK_ROWS), "vector-blocks")
    asked = write_table(_blocks(valid.where(is_query), BLOCK_QUERIES).withColumnsRenamed(
        {"ids": "query_ids", "vectors": "queries"}), "query-blocks")

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                ids, names = (np.frombuffer(b, np.int64) for b in (block.ids, block.query_ids))
                known, queries = (np.frombuffer(b).reshape(-1, dim) for b in (block.vectors, block.queries))
                yield nearest(ids, known, names, queries, codes.value, k)

    # Rows are whole blocks here: every block of vectors meets every block of the given queries.
    found = rows.crossJoin(asked).mapInPandas(answer, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
