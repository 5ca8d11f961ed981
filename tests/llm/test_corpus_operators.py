"""Corpus operators against plain Python on small rows, odd ones included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import io
import os
import random
import re
import zlib

import numpy as np
import pytest

from changefeed.llm import (
    chat_format, decontamination, jaccard_join, language_id, license_scan, packing, token_files, url_filter,
    vector_search, warc_bundles,
)
from changefeed.llm.token_ids import Encoder, tokenizer_file

WORDS = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("a", "en", "ir", "ost", "u")]


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _edited(rng: random.Random, text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """(doc_id, text) with families of near copies, exact copies, a long text and odd rows."""
    rng = random.Random(3)
    out = []
    for n in (4, 12, 40, 150, 400):
        base = _text(rng, n)
        out += [_edited(rng, base, e) for e in (0, 0, 1, 2, 3, n // 25, n // 12)]
    out += [_text(rng, n) for n in range(1, 30)] + [_text(rng, 9000), "", None, " \n", "Ba  ba\tBA", "ba ba ba"]
    rows = list(enumerate(out, 10))
    return [*rows, rows[0], (None, out[3])]


def _links(texts: list[tuple], size: int, percent: int) -> list[tuple]:
    sets = []
    for _, text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    ids = {g: min((t[0] for t, h in zip(texts, group) if h == g and t[0] is not None), default=None) for g in group}
    return sorted(((t[0], len(s), ids[g]) for t, s, g in zip(texts, sets, group)), key=str)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (2, 60)])
def test_similar_documents_equal_all_pairs(spark, texts, size, percent):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = jaccard_join.linked_documents(docs, shingle_words=size, percent=percent).collect()
    assert sorted(map(tuple, got), key=str) == _links(texts, size, percent)


def test_one_document_of_each_group_stays(spark, texts):
    docs = spark.createDataFrame([(*t, "x", 1) for t in texts], "doc_id long, text string, `group` string, n_shingles int")
    kept = jaccard_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    expected = {c for _, n, c in _links(texts, 5, 80) if n} | {i for i, n, _ in _links(texts, 5, 80) if not n}
    rows = kept.collect()
    assert len(rows) == len({(r.doc_id, r.text) for r in rows})
    # A document without an id counts as the smallest of its group.
    assert len(rows) == len(expected) and {r.doc_id for r in rows} - {None} <= expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.linked_documents(docs).count() == 0
    assert jaccard_join.one_of_each_group(docs).count() == 0
    assert decontamination.find_contamination(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert vector_search.search(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").count() == 0
    assert chat_format.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    assert packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2).count() == 0
    assert warc_bundles.read_archives(warc_bundles.write_archives(
        spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0
    assert language_id.learn(spark.createDataFrame([], "id long, text string, language string")).languages == []


def test_reparameterised_questions_are_found(spark):
    item = "A farmer sells 12 apples and then 12 pears to Maria before he drives 40 km to the next market town"
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    docs = [(1, f"Before it. {item} After it."), (2, item.replace("12", "7").replace("40", "90").replace("Maria", "Jonas")),
            (3, item.replace("12 apples", "7 apples").replace("12 pears", "8 pears")),
            (4, "A farmer sells his farm and then moves to another market town"), (5, None), (6, ""), (1, item)]
    docs = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int")
    found = decontamination.find_contamination(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (1, 1), (2, 1)]
    left = decontamination.without_contamination(docs, benchmark)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [3, 4, 5, 6]


def _found(spark, items: list[str], texts: list[str]) -> set[tuple]:
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = [(r.doc_id, r.item_id) for r in decontamination.find_contamination(docs, benchmark).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_questions_without_telling_runs_are_found(spark):
    assert _found(spark, ["Why?"], ["I asked her why she left the town.", "Why?"]) == set()
    items = ["What is 12 + 34 * 5?", "Compute 17 * 23 - 48 / 6.", "Solve 3x + 7 = 22.", "Who wrote Hamlet?",
             "Who wrote the novel Emma?", "?!"]
    texts = [f"An exercise, {item} It ends here." for item in items[:5]]
    clean = ["Who wrote Faust?", "Solve it with 3x + 7 = 21.", "They wrote Hamlet 12 34 5", "?!"]
    assert _found(spark, items, texts + clean) == {(i, i) for i in range(5)}


def test_every_place_of_a_document_is_judged(spark):
    item = "A farmer sells 12 apples and then 12 pears to Maria before he drives 40 km to the next market town"
    variant = item.replace("12 apples", "7 apples").replace("12 pears", "8 pears")
    edited = item.replace("before he", "on the day before he")
    assert _found(spark, [item], [f"{variant}. {variant}. {item}.", f"{variant}. {variant}.", f"{variant}. {edited}",
                                  variant.replace("before he", "on the day before he")]) == {(0, 0), (2, 0)}


def test_short_questions_must_match_whole(spark):
    items = ["What is the capital of France?", "Which of the following is the best example of a mutualistic relationship?"]
    texts = ["Madrid is the capital of Spain.", "So, What is the capital of France?", "What is the capital of Peru?",
             "What is the capital of debate? Madrid is the capital of Spain.",
             "Which of the following is the best example of a metaphor?"]
    assert _found(spark, items, texts) == {(1, 0), (2, 0)}


def test_snapshots_collapse_to_the_longest(spark):
    turns = [("user", "a"), ("assistant", "b"), ("user", None), ("assistant", "<|im_end|>")]
    rows = [(c, t, *turns[t]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for t in range(n)]
    rows += [(5, 0, "user", "other"), (5, 0, "user", "other"), (None, 0, "user", "a"), (6, None, None, None)]
    out = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in out.collect()}
    assert set(got) == {2, 5, 6} and got[2].n_copies == 2 and got[5].n_turns == 1
    assert got[2].transcript == ("<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
                                 "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n< |im_end|><|im_end|>\n")


def test_languages_on_texts_not_learned_from(spark):
    rng = random.Random(1)
    sounds = {"xa": ["ka", "ro", "mi"], "xb": ["sch", "ung", "ei"], "xc": ["oui", "eau", "que"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[k], k=3)) for _ in range(30)), k)
            for i, k in enumerate(sorted(sounds) * 60)]
    model = language_id.learn(spark.createDataFrame(rows[:150], "id long, text string, language string"))
    odd = [(900, None, "xa"), (901, "", None), (902, "123 !?", "xb"), (903, "жщю жщю цчш " * 9, "xc")]
    out = language_id.identify(spark.createDataFrame(rows[150:] + odd, "id long, text string, score string"), "text", model)
    got = {r.id: r.language for r in out.collect()}
    assert all(got[i].language == k and not got[i].rejected for i, _, k in rows[150:])
    assert all(got[i].language == "und" and got[i].score == 0 for i in (900, 901, 902)) and got[903].rejected


def test_license_phrases_and_suppression(spark):
    rows = [(1, "Licensed under the GNU Lesser General Public License. All  rights-reserved; ALL RIGHTS RESERVED"),
            (2, "cc-by CC BY accby"), (3, None), (4, ""), (5, "nothing é here")]
    out = license_scan.scan_licenses(spark.createDataFrame(rows, "id long, text string"), "text").collect()
    got = {r.id: r.licenses for r in out}
    assert (got[1].n_base, got[1].first_word, got[1].last_word) == (3, 5, 11)
    assert got[1].base_labels == "gpl,reserved" and got[1].labels == "gpl,lgpl,reserved"
    assert (got[2].n_words, got[2].n_base, got[2].base_labels) == (5, 2, "cc-by")
    assert [tuple(got[i])[:6] for i in (3, 4)] == [(0, None, None, "", "", 0.0)] * 2 and got[5].n_words == 3


def test_short_license_ids_and_personal_use():
    scan = license_scan.Scanner(license_scan.BASE_PHRASES).scan
    tags = {"MIT": "mit", "Apache-2.0": "apache-2.0", "GPL-2.0-only": "gpl-2.0", "ISC": "isc", "MPL-2.0": "mpl-2.0",
            "MIT-0": "mit-0", "BSD-3-Clause": "bsd-3-clause", "CC0-1.0": "cc0", "LGPL-2.1-or-later": "lgpl-2.1",
            "(MIT OR Apache-2.0)": "apache-2.0,mit", "GPL-2.0-only WITH Classpath-exception-2.0 OR ISC": "gpl-2.0,isc",
            "CC-BY-NC-4.0": "cc-by,cc-by-nc", "LicenseRef-own": ""}
    assert {tag: scan(f"# SPDX-License-Identifier: {tag}\n# Text")[4] for tag in tags} == tags
    assert [scan(f"for personal{gap}use only")[4] for gap in "- \n"] == ["personal-use"] * 3


def test_common_notices_and_denied_ones():
    scan = license_scan.Scanner(license_scan.BASE_PHRASES).scan
    notices = {"This program is free software; you can redistribute it": "gpl", 'THE SOFTWARE IS PROVIDED "AS IS"': "warranty-disclaimer",
               "Licensed under GPLv3": "gpl-3.0", "available under AGPL-3.0": "agpl", "Copyright \u00a9 2020": "copyright",
               "Not released under the MIT license": "", "Released under the MIT license": "mit", "a mit of gpl": ""}
    assert {text: scan(text)[4] for text in notices} == notices


def test_findings_are_suppressed_as_by_comparing_all():
    rng = random.Random(2)
    rules = [license_scan._rule("x", str(i), "x", rng.randrange(5), 1.0) for i in range(30)]
    for _ in range(200):
        found = [(b, b + rng.randrange(1, 9), rng.choice(rules)) for b in (rng.randrange(20) for _ in range(rng.randrange(25)))]
        kept: list = []
        for begin, end, rule in sorted(found, key=lambda f: (-f[2].priority, f[0] - f[1])):
            if not any(b <= begin and end <= e for b, e, _ in kept):
                kept.append((begin, end, rule))
        assert license_scan._unsuppressed(found) == kept


def test_block_decisions_reach_aliases(spark):
    link, refresh = '<link href="{}" rel=canonical>', '<meta http-equiv="refresh" content="0; url={}">'
    pages = [(1, "http://bad.net/es/1", ""), (2, "http://a.org/x", link.format("http://bad.net/es/1")),
             (3, "https://b.org/y", refresh.format("//a.org/x")), (4, "http://c.org/", None), (5, None, "x"),
             (6, "http://d.org/z", link.format("http://ok.com/1")), (7, "http://ok.com/1", link.format("http://bad.net/es/2")),
             (8, "http://bad.net/es/2?q", ""), (9, "no address", ""), (10, "HTTP://X.BAD.net/es/", "")]
    rules = [("allow", "com/"), ("block", "net/es/")]
    got = {r.page_id: r for r in url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert {i for i, r in got.items() if r.verdict == "block"} == {1, 2, 3, 8, 10}
    assert got[10].host == "x.bad.net" and got[10].rule == "net/es/" and (got[5].host, got[9].path) == ("", "")


def _verdicts(spark, pages: list[tuple], rules: list[tuple]) -> dict:
    rows = [(i, *page) for i, page in enumerate(pages)]
    out = url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()
    assert len(out) == len(pages)
    return {r.page_id: r.verdict for r in out}


def test_rules_count_for_link_targets_that_are_no_pages(spark):
    link = "<link rel=canonical href={}>"
    pages = [("http://a.org/", link.format("http://bad.net/es/1")), ("http://b.org/", link.format("http://c.org/")),
             ("http://bad.net/es/2", link.format("http://d.org/")), ("http://d.org/", link.format("http://ok.com/")),
             ("http://e.org/", link.format("http://d.org/"))]
    got = _verdicts(spark, pages, [("allow", "com/"), ("block", "net/es/")])
    assert got == {0: "block", 1: "allow", 2: "block", 3: "allow", 4: "allow"}


def test_both_links_and_relative_ones_join_aliases(spark):
    link, refresh = "<link rel=canonical href='{}'>", "<meta http-equiv=refresh content='0; url={}'>"
    pages = [("http://a.org/", refresh.format("http://b.org/") + link.format("http://bad.net/es/1")), ("http://b.org/", ""),
             ("http://c.org/x/y/z?q", link.format("../a")), ("http://c.org/x/a", link.format("index.html")),
             ("http://c.org/x/index.html", link.format("?p=1")), ("http://c.org/x/index.html?p=1", link.format("/../d/./e/..")),
             ("http://c.org/d", link.format("http://bad.net/es/2")), ("http://f.org", link.format("g?u=http://bad.net/es/")),
             ("http://f.org/g?u=http://bad.net/es/", link.format("mailto:x@bad.net")), ("no address", link.format("g"))]
    got = _verdicts(spark, pages, [("block", "net/es/")])
    assert {i for i, v in got.items() if v == "block"} == {0, 1, 2, 3, 4, 5, 6}


def test_links_are_read_as_html_writes_them(spark):
    link = "<link rel=canonical href='{}'>"
    pages = [("http://a.org/", link.format("http://b.org/?x=1&amp;y=2")), ("http://b.org/?x=1&y=2", link.format("http://bad.net&#47;es&#x2F;")),
             ("http://c.org/", link.format("http://b.org/?x=1"))]
    assert _verdicts(spark, pages, [("block", "net/es/")]) == {0: "block", 1: "block", 2: "allow"}
    assert _verdicts(spark, [], [("block", "net/es/")]) == {}


def test_encoder_equals_the_library():
    from tokenizers import Tokenizer

    odd = ["", " ", "  a", " a", "a ", "a  b   c", "a \n b\t c\n\nd ", "It's 5km, don't! 3.5%", "ÀÉ ñandú ß İ ΟΔΟΣ",
           "日本語 テキスト 123", "<|endoftext|> x", "see <|endoftext|> x", "a  <|startoftext|>  b<|endoftext|>c", "<|ENDOFTEXT|> x", "x" * 300 + " b", "\x85 a\x1c b", "ﬁ ½ ² x²", "é a"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder, plain = Encoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
        for text in odd:
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_any_token_is_addressable():
    rng = np.random.default_rng(0)
    ids = rng.choice([3, 200, 256, 49407, 70000, 2**32 - 1], 3000).astype(np.uint32)
    file = token_files.TokenFile(io.BytesIO(b"".join(token_files.encode_levels(ids))))
    assert len(file) == 3000 and (file.tokens(0, 3000) == ids).all()
    for i in rng.integers(0, 3000, 200):
        assert file.tokens(i, i + 1)[0] == ids[i] and (file.tokens(i, min(i + 700, 3000)) == ids[i:i + 700]).all()


def test_token_files_and_packing_hold_every_token(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    file = tokenizer_file("byte_bpe_50k.json")
    encoder = Encoder(file)
    ids = {t: encoder.encode(t[1] or "") + np.uint32(2).tobytes() for t in texts}
    stored = token_files.read_documents(token_files.write_tokens(docs, file, end_id=2)).orderBy("start").collect()
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in stored), key=str) == sorted(
        ((t[0], len(ids[t]) // 4, zlib.crc32(ids[t])) for t in texts), key=str)
    assert [r.start for r in stored] == np.cumsum([0, *[r.n_tokens for r in stored[:-1]]]).tolist()
    assert [r.doc_id or -1 for r in stored] == sorted(r.doc_id or -1 for r in stored)
    pieces = packing.pack(docs, file, end_id=2, capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    assert pieces["length"].sum() == sum(len(ids[t]) // 4 for t in texts)
    by = pieces.groupby("sequence_id")["length"]
    assert (pieces["offset"] == by.cumsum() - pieces["length"]).all() and by.sum().max() <= 256
    assert by.ngroups <= -(-pieces["length"].sum() // 256) + 2


def test_plan_is_near_the_least_number_of_sequences():
    rng = np.random.default_rng(5)
    lengths = dict(zip(*(x.tolist() for x in np.unique(rng.integers(1, 1025, 20000), return_counts=True)), strict=True))
    plan = packing.Plan(lengths, 1024)
    assert plan.placed == lengths
    assert plan.sequences <= 1.02 * sum(k * n for k, n in lengths.items()) / 1024


def test_archives_round_trip(spark):
    pages = [(1, "http://a/", "<p>é</p>"), (2, "http://b/\r\nX: y", "<p>é</p>"), (3, None, None), (4, "u", ""), (5, "u", "a\r\n\r\nb")]
    index = warc_bundles.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.page_id: r for r in warc_bundles.read_archives(index).collect()}
    assert [(got[i].record_type, got[i].refers_to, got[i].payload_bytes) for i in range(1, 6)] == [
        ("revisit", 2, 9), ("response", None, 9), ("revisit", 4, 0), ("response", None, 0), ("response", None, 6)]
    assert got[1].payload_digest == got[2].payload_digest and re.fullmatch("[A-Z2-7]{32}", got[1].payload_digest)
    path = index.first().path.removeprefix("file://")
    with open(path, "rb") as file:
        file.seek(-9, os.SEEK_END)
        assert file.read()[-4:] == bytes.fromhex("b1ea928f")


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((20, 24))
    vectors = (centres[rng.integers(0, 20, 1500)] + 0.3 * rng.standard_normal((1500, 24))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2004, []), rows[7]]
    found = vector_search.search(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), "vec_id % 50 = 0")
    got = found.toPandas()
    units = vector_search.unit(vectors)
    hits = sum(len(set(np.argsort(-(units @ units[q]))[1:6]) & set(got[got["query_id"] == q]["vec_id"])) for q in range(0, 1500, 50))
    assert len(got) == 150 and hits >= 0.9 * 150
    index = vector_search.MultiIndex(rng.integers(0, 256, (500, 16), dtype=np.uint8))
    query = index.codes[:5] ^ np.uint8(1)
    for rows_found, distance in zip(index.within(query, 15), vector_search.hamming(query, index.codes), strict=True):
        assert rows_found.tolist() == np.flatnonzero(distance <= 15).tolist()
