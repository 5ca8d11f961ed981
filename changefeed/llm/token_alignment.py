"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut a text into runs of bytes. Where a token of each ends at
the same byte, the text can be cut without cutting a token, so these common
ends slice the tokens of both into groups that hold the same bytes. They are
found by galloping: each end of the shorter list looks for itself in the
longer one in steps that double until they pass it, then halves the last step.
An end's rank in its list is a token's position, so two neighbouring common
ends give the range of tokens on either side.

All pairs of tokens in one group are linked. Over a corpus, the count of a
pair of ids is the number of texts that link them.

Texts are aligned in blocks laid end to end; the end of a text is common to
both lists, so no group reaches into the next text. A text that is null, empty
or not restored byte by byte by both tokenizers has no tokens here.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.llm.sentence_pieces import MARKER, codec_for
from changefeed.llm.token_ids import byte_letters, encoder_for
from changefeed.operators.graph import write_table
from changefeed.operators.sizing import join_measured
from changefeed.session import ship_package

# Bytes of text aligned at once, unless a single text is longer.
_BLOCK_BYTES = 1 << 18
# One in so many ends searches from the start; those between, from its place.
_STRIDE = 32
# Groups with more links than this are reduced to distinct ids first.
_MANY_LINKS = 64
# Most id pairs that are sent to every executor: about 100 MB.
_BROADCAST_PAIRS = 2_000_000

_ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "pairs array<struct<a: int, b: int, links: long>>")
_PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("links", pa.int64())])


def gallop(wanted: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Position in ``ends`` of the first value not below each of ``wanted``,
    searched from ``start``, which must not lie beyond it. No value of
    ``wanted`` is above the last end."""
    low, high, step = start.copy(), start.copy(), 1
    going = np.flatnonzero(ends[high] < wanted)
    while len(going):
        low[going] = high[going] + 1
        high[going] = np.minimum(high[going] + step, len(ends) - 1)
        going, step = going[ends[high[going]] < wanted[going]], 2 * step
    going = np.flatnonzero(low < high)
    while len(going):
        middle = (low[going] + high[going]) // 2
        below = ends[middle] < wanted[going]
        low[going] = np.where(below, middle + 1, low[going])
        high[going] = np.where(below, high[going], middle)
        going = going[low[going] < high[going]]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the values that two rising lists with the same last value share."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    posts = gallop(a[::_STRIDE], b, np.zeros(-(-len(a) // _STRIDE), np.int64))
    place = gallop(a, b, np.repeat(posts, _STRIDE)[:len(a)])
    mine = np.flatnonzero(b[place] == a)
    return mine, place[mine]


class Vocabulary:
    """The bytes of every token of a tokenizer, and how it encodes a text."""

    def __init__(self, tokens: list[bytes], encode):
        self.tokens, self.encode = np.array([*tokens, b""], object)[:-1], encode
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        # Each id in decimal digits, after one byte for the mark before it and padded with zero bytes.
        width = len(str(len(tokens)))
        self.written = np.array([b"," + str(i).encode() for i in range(len(tokens))], f"S{width + 1}").view(np.uint8).reshape(
            len(tokens), width + 1)

    def restores(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(self.tokens[ids].tolist()) == text


@cache
def byte_level(file: str) -> Vocabulary:
    """A byte-level vocabulary file; it gets the space before the text."""
    encoder = encoder_for(file, plain_names=True)
    of_letter = {letter: byte for byte, letter in enumerate(byte_letters())}
    named = {token.content for token in encoder.tokenizer.get_added_tokens_decoder().values()}
    tokens = [b""] * encoder.tokenizer.get_vocab_size()
    for token, i in encoder.tokenizer.get_vocab().items():
        tokens[i] = token.encode() if token in named else bytes(map(of_letter.__getitem__, token))
    return Vocabulary(tokens, lambda text: encoder.encode(" " + text))


@cache
def pieces(file: str) -> Vocabulary:
    """A SentencePiece vocabulary, which puts the space there itself."""
    codec = codec_for(file)
    library = codec.library
    tokens = [bytes([int(piece[1:-1], 16)]) if library.is_byte(i) else piece.replace(MARKER, " ").encode()
              for i, piece in ((i, library.id_to_piece(i)) for i in range(library.get_piece_size()))]
    return Vocabulary(tokens, codec.encode)


@dataclass
class Alignment:
    """The groups of a block of texts: where each group's tokens stop on
    either side, and the text each belongs to."""

    a: np.ndarray
    b: np.ndarray
    a_stop: np.ndarray
    b_stop: np.ndarray
    text: np.ndarray
    a_ids: int

    @property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return np.diff(self.a_stop, prepend=0), np.diff(self.b_stop, prepend=0)

    def linked_pairs(self, b_ids: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct linked id pairs of each text, as the number
        (text, A id, B id) with ``b_ids`` B ids, and how many links each has."""
        n_a, n_b = self.sizes
        links, text = n_a * n_b, self.text * self.a_ids
        few = np.flatnonzero(links <= _MANY_LINKS)
        group = np.repeat(few, links[few])
        nth = np.arange(len(group)) - np.repeat(np.cumsum(links[few]) - links[few], links[few])
        a, b = (self.a_stop - n_a)[group] + nth // n_b[group], (self.b_stop - n_b)[group] + nth % n_b[group]
        pairs, times = np.unique((text[group] + self.a[a]) * b_ids + self.b[b], return_counts=True)
        many = []
        for g in np.flatnonzero(links > _MANY_LINKS):
            (a, times_a), (b, times_b) = (
                np.unique(ids[stop[g] - n[g]:stop[g]], return_counts=True)
                for ids, stop, n in ((self.a, self.a_stop, n_a), (self.b, self.b_stop, n_b)))
            many.append((np.add.outer((text[g] + a) * b_ids, b).ravel(), np.outer(times_a, times_b).ravel()))
        if many:
            pairs, place = np.unique(np.concatenate([pairs, *(m[0] for m in many)]), return_inverse=True)
            times = np.bincount(place, np.concatenate([times, *(m[1] for m in many)])).astype(np.int64)
        return pairs, times


def align(a: list[np.ndarray], b: list[np.ndarray], left: Vocabulary, right: Vocabulary) -> Alignment:
    """Align the ids of texts, given one array a text on either side."""
    all_a, all_b = np.concatenate([*a, []]).astype(np.int64), np.concatenate([*b, []]).astype(np.int64)
    at_a, at_b = common_ends(np.cumsum(left.lengths[all_a]), np.cumsum(right.lengths[all_b]))
    text = np.searchsorted(np.cumsum([len(ids) for ids in a]), at_a, "right")
    return Alignment(all_a, all_b, at_a + 1, at_b + 1, text, len(left.tokens))


def written_groups(found: Alignment, left: Vocabulary, right: Vocabulary, texts: int) -> list[memoryview]:
    """Each text's groups as decimal ids: ``a1,a2|b1;a3|b2``."""
    n_a, n_b = found.sizes
    rows = np.zeros((len(found.a) + len(found.b), max(left.written.shape[1], right.written.shape[1])), np.uint8)
    # A token stands after all tokens of earlier groups, and B's after A's of its own group.
    for side, ids, before, start, mark in (
            (left, found.a, np.repeat(found.b_stop - n_b, n_a), found.a_stop - n_a, b";"),
            (right, found.b, np.repeat(found.a_stop, n_b), found.b_stop - n_b, b"|")):
        place = np.arange(len(ids)) + before
        rows[place, :side.written.shape[1]] = side.written[ids]
        rows[place[start], 0] = ord(mark)
    filled = rows != 0
    groups = np.searchsorted(found.text, np.arange(texts + 1))
    stops = np.concatenate([[0], found.a_stop + found.b_stop])[groups]
    ends = np.concatenate([[0], np.cumsum(filled.sum(axis=1))])[stops]
    out = memoryview(rows[filled])
    return [out[begin + 1:end] for begin, end in zip(ends[:-1], ends[1:], strict=True)]


def _block(first_row: int, keys: list, texts: list[str | None], left: Vocabulary, right: Vocabulary) -> pa.RecordBatch:
    a, b, none = [], [], np.zeros(0, np.uint32)
    for text in texts:
        ids = [np.frombuffer(side.encode(text), "<u4") if text else none for side in (left, right)]
        whole = (" " + text).encode() if text else b""
        kept = all(side.restores(i, whole) for side, i in zip((left, right), ids, strict=True))
        a.append(ids[0] if kept else none)
        b.append(ids[1] if kept else none)
    found = align(a, b, left, right)
    n_a, n_b = found.sizes
    numbers, links = found.linked_pairs(len(right.tokens))
    pair_a, pair_b = np.divmod(numbers, len(right.tokens))
    pairs = pa.StructArray.from_arrays(
        [pa.array((pair_a % len(left.tokens)).astype(np.int32)), pa.array(pair_b.astype(np.int32)), pa.array(links)],
        fields=list(_PAIR))
    starts = np.searchsorted(pair_a, np.arange(len(texts) + 1) * len(left.tokens))
    digests = [sha256(groups).hexdigest() if groups else "" for groups in written_groups(found, left, right, len(texts))]
    columns = [
        pa.array(np.arange(first_row, first_row + len(texts))), pa.array(keys, pa.int64()),
        pa.array([len(ids) for ids in a], pa.int64()), pa.array([len(ids) for ids in b], pa.int64()),
        pa.array(np.bincount(found.text, minlength=len(texts)), pa.int64()),
        pa.array(np.bincount(found.text, n_a * n_b, len(texts)).astype(np.int64)),
        pa.array(digests), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pairs)]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _ALIGNED.split(", ")[:8]])


def aligned_documents(documents: DataFrame, byte_level_file: str, pieces_file: str, *, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Each document's numbers of tokens, groups and links, a digest of its
    groups, and its distinct linked id pairs with their number of links."""
    ship_package(documents.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = byte_level(byte_level_file), pieces(pieces_file)
        row, keys, texts, size = TaskContext.get().partitionId() << 40, [], [], 0
        for batch in batches:
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(key)
                texts.append(body.as_py())
                size += 1 + len(texts[-1] or "")
                if size >= _BLOCK_BYTES:
                    yield _block(row, keys, texts, left, right)
                    row, keys, texts, size = row + len(keys), [], [], 0
        if keys:
            yield _block(row, keys, texts, left, right)

    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        cut, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each pair of ids, and whether no other pair of
    its A id has more."""
    counts = write_table(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair.a", "pair.b").agg(
        F.count(F.lit(1)).alias("documents")), "pair-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return write_table(counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best")),
                       "ranked-pairs")


def score_alignments(documents: DataFrame, byte_level_file: str, pieces_file: str, **columns: str) -> DataFrame:
    """Every document's alignment, with how common its links are in the
    corpus: ``n_best`` links are the most common for their A id, and
    ``count_sum`` adds up the counts of all links."""
    aligned = write_table(aligned_documents(documents, byte_level_file, pieces_file, **columns), "aligned")
    links = aligned.select("row", F.explode("pairs").alias("pair")).select("row", "pair.*")
    sums = join_measured(links, pair_counts(aligned), ["a", "b"], max_rows=_BROADCAST_PAIRS).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("documents")).alias("count_sum"))
    return aligned.drop("pairs").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
