"""A training corpus from raw documents, stage by stage.

``run`` keeps documents in a known language, one of each group of similar
texts and none that holds a benchmark question, then packs their tokens into
sequences. Each stage is written before the next one reads it, so a lost
executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm import decontamination, jaccard_join, language_id, packing
from changefeed.llm.token_ids import tokenizer_file
from changefeed.operators.graph import write_table
from changefeed.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the language models do not reject: all of them when none
    has a label to learn from."""
    model = language_id.learn(docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("language")))
    if not model.languages:
        return docs
    return language_id.identify(docs, "text", model, "_judged").where("not _judged.rejected").drop("_judged")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with similar five-word shingles."""
    return jaccard_join.one_of_each_group(docs, shingle_words=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question, re-parameterised or not."""
    return decontamination.without_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1024."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
