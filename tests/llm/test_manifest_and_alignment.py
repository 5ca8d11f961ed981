"""Proofs, token alignment and SentencePiece round trips against plain Python.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from changefeed.llm import merkle_manifest, sentence_pieces, token_alignment
from changefeed.llm.token_ids import tokenizer_file

ODD = [None, "", " ", "  a", "a ", "a  b   c", "line\n\nand\ttabs ", "▁ marked▁text", "日本語 テキスト 123", "🙂🙂🙃 ok", "\x00 nul",
       "see <|endoftext|> and <s> </s> <unk> <0x41>", "ーーーーーーーーーーーーーーーーーーー", "=" * 700 + " " * 300 + "-" * 77, "Ünïcödé ÇA ß"]
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(4)
    words = ["the", "tokenizer", "alignment", "of", "Straße", "x=1;", "ñandú", "covers", "bytes,", "unhappily"]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(60)] + [" ".join(rng.choices(words, k=20000))]
    return [*enumerate(texts), (3, ODD[3]), (None, "no id")]


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(digests: list[str]) -> tuple[str, list[str]]:
    """The top digest and each leaf's proof text."""
    proofs, nodes, members = [""] * len(digests), digests, [[i] for i in range(len(digests))]
    while len(nodes) > 1:
        above = []
        for s in range(0, len(nodes), 16):
            run = nodes[s:s + 16]
            for i in range(len(run)):
                for leaf in members[s + i]:
                    proofs[leaf] += "".join(run[:i] + run[i + 1:])
            above.append((_digest("".join(run)), [leaf for m in members[s:s + 16] for leaf in m]))
        nodes, members = [d for d, _ in above], [m for _, m in above]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 17, "a": 300, "B": 16, "é": 4200, "z": 1}, {str(i): 1 + i % 3 for i in range(270)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    table = [(i, s) for s, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(table)
    leaves = spark.createDataFrame(table, "id long, source string").withColumn("leaf", merkle_manifest.row_digest("id", "source"))
    proofs = merkle_manifest.build_manifest(leaves, "source", "id", "leaf").proofs()
    got = {(r.source, r.id): r for r in proofs.select(
        "row.*", "subroot", "root", merkle_manifest.proof_text("path").alias("proof"), merkle_manifest.fold("leaf", "path").alias("folded"),
        merkle_manifest.fold(merkle_manifest.row_digest("row.id"), "path").alias("other")).collect()}
    assert len(got) == len(table)
    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([_digest(f"{len(str(i))}:{i}" + ("-" if s is None else f"{len(s.encode())}:{s}")) for i in range(sizes[s])])
             for s in sources}
    root, above = _tree([trees[s][0] for s in sources])
    for s, upper in zip(sources, above, strict=True):
        for i in range(sizes[s]):
            r = got[s, i]
            assert (r.subroot, r.root, r.folded, r.proof) == (trees[s][0], root, root, trees[s][1][i] + upper)
            assert r.other != root


def test_manifest_of_no_rows_and_of_equal_rows(spark):
    leaves = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, None, "y")], "id long, source string, leaf string")
    assert merkle_manifest.build_manifest(leaves.limit(0), "source", "id", "leaf").proofs().isEmpty()
    found = merkle_manifest.build_manifest(leaves, "source", "id", "leaf").proofs()
    assert found.where(merkle_manifest.fold("leaf", "path") == F.col("root")).count() == 3


def test_pieces_equal_the_library(spark, rows):
    file = tokenizer_file(PIECES)
    library = sentence_pieces.codec_for(file).library
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, words int")
    got = sentence_pieces.encode_and_decode(docs, file).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded == library.decode(ids), r.text
    assert sentence_pieces.encode_and_decode(docs.limit(0), file).isEmpty()


def _aligned(text: str | None, left, right) -> tuple[list[int], list[int], list[tuple]]:
    ids = [np.frombuffer(side.encode(text), "<u4").tolist() if text else [] for side in (left, right)]
    parts = [[side.tokens[i] for i in some] for side, some in zip((left, right), ids, strict=True)]
    if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
        return [], [], []
    common = set.intersection(*(set(np.cumsum([len(t) for t in p]).tolist()) for p in parts))
    groups = []
    for some, side in zip(ids, parts, strict=True):
        at, mine = 0, [[]]
        for i, token in zip(some, side, strict=True):
            mine[-1].append(i)
            at += len(token)
            if at in common:
                mine.append([])
        groups.append(mine[:-1])
    return *ids, list(zip(*groups, strict=True))


def test_alignment_equals_plain_python(spark, rows):
    files = tokenizer_file(BYTE_LEVEL), tokenizer_file(PIECES)
    left, right = token_alignment.byte_level(files[0]), token_alignment.pieces(files[1])
    counts, best, plain = Counter(), defaultdict(int), []
    for key, text in rows:
        a, b, groups = _aligned(text, left, right)
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        counts.update(links.keys())
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        plain.append((key, len(a), len(b), len(groups), links, _digest(written) if written else ""))
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    expected = [(key, a, b, g, sum(links.values()), sha, sum(n for p, n in links.items() if counts[p] == best[p[0]]),
                 sum(n * counts[p] for p, n in links.items())) for key, a, b, g, links, sha in plain]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = token_alignment.score_alignments(docs, *files)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert token_alignment.score_alignments(docs.limit(0), *files).isEmpty()


def test_galloping_finds_common_ends():
    rng = np.random.default_rng(3)
    for n, m in ((1, 1), (5, 900), (900, 5), (3000, 3100)):
        a, b = (np.unique([*rng.integers(1, 9000, k), 9000]) for k in (n, m))
        at_a, at_b = token_alignment.common_ends(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
