"""The corpus pipeline from documents to packed sequences, on made-up texts."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from changefeed.llm.token_ids import Encoder, tokenizer_file

SOUNDS = {"xa": ["ka", "ro", "mi"], "xb": ["sch", "ung", "ei"]}
QUESTION = "A farmer sells 12 apples and then 12 pears to Maria before he drives 40 km to the next market town"


def _text(rng: random.Random, language: str) -> str:
    return " ".join("".join(rng.choices(SOUNDS[language], k=3)) for _ in range(40))


@pytest.mark.parametrize("labelled", [True, False])
def test_stages_keep_clean_documents_and_pack_them(spark, scratch, labelled):
    rng = random.Random(7)
    rows = [(i, _text(rng, k), k) for i, k in enumerate(["xa", "xb"] * 60)]
    unwanted = [(200, rows[3][1], "xb"), (201, f"{rows[5][1]} {QUESTION}. {_text(rng, 'xb')}", "xb")]
    unknown = [(202, "\u0436\u0449\u044e " * 60, None), (203, None, None), (204, "", None)]
    table = [(i, text, k if labelled else None, "s", len(text or "")) for i, text, k in rows + unwanted + unknown]
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).toPandas()
    kept = {r[0] for r in rows} | (set() if labelled else {202, 203, 204})
    assert set(packed["doc_id"]) == kept
    encoder = Encoder(tokenizer_file("byte_bpe_50k.json"))
    texts = {i: text or "" for i, text, *_ in table}
    assert packed["length"].sum() == sum(len(encoder.encode(texts[i])) // 4 + 1 for i in kept)


def test_no_documents_give_no_sequences(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).isEmpty()
