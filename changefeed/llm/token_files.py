"""Token ids in directly addressable files.

A file stores the lowest byte of every id in its first level, with a bitmap
that says which ids continue in the next level, and so on. A directory of set
bits before every block of the bitmap gives the place of an id in the next
level, so any token or range is read with a few short reads, without decoding
what stands before it.

Documents are sorted by id over all files (range partitioning; documents with
the same id follow each other in the order of their texts' hashes). A task
starts a new file every ``FILE_TOKENS`` tokens, so its memory is bounded. A
null text is an empty document and holds only the end id; null ids come first.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefeed.llm.store import open_file, write_file
from changefeed.llm.token_ids import encoder_for
from changefeed.operators.graph import write_table
from changefeed.session import new_work_dir, ship_package

FILE_TOKENS = 4_000_000
_BLOCK_BYTES = 64
_MAGIC = b"TOKDAC01"
_WRITTEN = "part int, file int, path string, n_tokens long"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def encode_levels(ids: np.ndarray) -> list[bytes]:
    """A file's parts for ``ids``: magic, level count and level sizes, then
    for each level its bytes, bitmap and directory."""
    levels, sizes, rest = [], [], ids.astype(np.uint32)
    while not levels or len(rest):
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % _BLOCK_BYTES))
        counts = np.bitwise_count(bits.reshape(-1, _BLOCK_BYTES)).sum(axis=1, dtype=np.uint64)
        levels += [(rest & 0xFF).astype(np.uint8).tobytes(), bits.tobytes(), (np.cumsum(counts) - counts).tobytes()]
        sizes.append(len(rest))
        rest = rest[more] >> np.uint32(8)
    return [_MAGIC, struct.pack(f"<I{len(sizes)}Q", len(sizes), *sizes), *levels]


class TokenFile:
    """Reads tokens at any place of a seekable file."""

    def __init__(self, file):
        self.file = file
        if self._read(0, 8) != _MAGIC:
            raise ValueError("not a token file")
        n, = struct.unpack("<I", self._read(8, 4))
        self.sizes = struct.unpack(f"<{n}Q", self._read(12, 8 * n))
        at, self.places = 12 + 8 * n, []
        for size in self.sizes:
            blocks = -(-size // (8 * _BLOCK_BYTES))
            self.places.append((at, at + size, at + size + blocks * _BLOCK_BYTES))
            at += size + blocks * (_BLOCK_BYTES + 8)
        self.end = at

    def __len__(self) -> int:
        return self.sizes[0]

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def tokens(self, begin: int, end: int, level: int = 0) -> np.ndarray:
        """Ids ``begin`` to ``end`` (exclusive)."""
        if begin >= end:
            return np.zeros(0, np.uint32)
        values, bitmap, directory = self.places[level]
        low = np.frombuffer(self._read(values + begin, end - begin), np.uint8).astype(np.uint32)
        block = begin // (8 * _BLOCK_BYTES)
        first = 8 * _BLOCK_BYTES * block
        bits = np.unpackbits(np.frombuffer(self._read(bitmap + first // 8, -(-(end - first) // 8)), np.uint8),
                             bitorder="little")
        more = bits[begin - first:end - first].astype(bool)
        if more.any():
            before = struct.unpack("<Q", self._read(directory + 8 * block, 8))[0] + int(bits[:begin - first].sum())
            low[more] |= self.tokens(before, before + int(more.sum()), level + 1) << np.uint32(8)
        return low

    def documents(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the documents, whether each is present (not null), and where each ends."""
        n, = struct.unpack("<Q", self._read(self.end, 8))
        table = np.frombuffer(self._read(self.end + 8, 17 * n), np.uint8)
        return table[:8 * n].view(np.int64), table[16 * n:].astype(bool), table[8 * n:16 * n].view(np.int64)


def write_tokens(documents: DataFrame, tokenizer: str, end_id: int, *, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Write the ids of every document, ``end_id`` after each, and return the
    files in order: ``path``, ``n_tokens`` and ``start``, the tokens before it."""
    ship_package(documents.sparkSession)
    folder = new_work_dir(documents.sparkSession, "token-files")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = encoder_for(tokenizer), TaskContext.get().partitionId()
        end, ids, docs, size, files = np.uint32(end_id).tobytes(), [], [], 0, 0

        def close() -> pd.DataFrame:
            ends = np.cumsum([len(x) // 4 for x in ids])
            named = np.array([d is not None for d in docs])
            keys = np.array([0 if d is None else d for d in docs], np.int64)
            table = [struct.pack("<Q", len(docs)), keys.tobytes(), ends.astype(np.int64).tobytes(), named.tobytes()]
            path = write_file(folder, ".tok", encode_levels(np.frombuffer(b"".join(ids), "<u4")) + table)
            return pd.DataFrame({"part": [part], "file": [files], "path": [path], "n_tokens": [int(ends[-1])]})

        for batch in batches:
            for key, body in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(encoder.encode(body or "") + end)
                docs.append(None if pd.isna(key) else int(key))
                size += len(ids[-1]) // 4
                if size >= FILE_TOKENS:
                    yield close()
                    ids, docs, size, files = [], [], 0, files + 1
        if docs:
            yield close()

    rows = documents.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).cast("string").alias("text"))
    order = [F.col("doc_id").cast("long"), F.xxhash64("text")]
    files = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(write, _WRITTEN)
    files = write_table(files, "token-file-list")
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def read_documents(files: DataFrame) -> DataFrame:
    """The documents of ``files`` (from :func:`write_tokens`): ``doc_id``,
    ``start``, ``n_tokens`` and ``ids_crc32``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                with open_file(path) as raw:
                    file = TokenFile(raw)
                    keys, named, ends = file.documents()
                    ids = file.tokens(0, len(file)).astype("<u4")
                begins = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({
                    "doc_id": pd.array(keys, "Int64").copy() if named.all() else pd.Series(keys, dtype="Int64").where(named),
                    "start": start + begins, "n_tokens": ends - begins,
                    "ids_crc32": [zlib.crc32(ids[b:e]) for b, e in zip(begins, ends, strict=True)]})

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "path").mapInPandas(read, _DOCUMENTS)
