"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, tables_dir)`` and returns its whole result over
whole tables.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm import (
    chat_format, decontamination, jaccard_join, language_id, license_scan, merkle_manifest, packing, sentence_pieces,
    token_alignment, token_files, url_filter, vector_search, warc_bundles,
)
from changefeed.llm.token_ids import tokenizer_file
from changefeed.sources.tables import read_table

# Longest fitting rule first; the paths start at the slash.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a question of the benchmark, with the item and the
    share of its text found."""
    return decontamination.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("text_digest")


def chat_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcripts of all logged conversations that no longer one contains."""
    return chat_format.format_conversations(read_table(spark, tables_dir, "conversations"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The fifth of all documents that language models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labels of
    those not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.learn(docs.where(~held_out()).select(
        F.col("doc_id").alias("id"), "text", F.col("lang").alias("language")))
    judged = language_id.identify(docs.select("doc_id", "text", held_out().alias("held_out")), "text", model)
    return judged.select("doc_id", "held_out", F.col("language.language").alias("lang_pred"), "language.score",
                         "language.rejected")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    found = license_scan.scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "text")
    return found.select("doc_id", *[f"licenses.{c}" for c in (
        "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")])


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page, by rule or through its aliases."""
    return url_filter.judge_pages(read_table(spark, tables_dir, "pages"), URL_RULES)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids as read back from directly addressable files."""
    files = token_files.write_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_documents(files)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record as read back from the archives."""
    return warc_bundles.read_archives(warc_bundles.write_archives(read_table(spark, tables_dir, "pages")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents connected by a Jaccard similarity of 0.9 of their three-word shingles."""
    return jaccard_join.linked_documents(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=90)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return vector_search.search(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0", k=5)


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded
    from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = sentence_pieces.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def proved_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the manifest of its table, with a check that
    a fifth of them, put into lower case, no longer lead to the root."""
    docs = read_table(spark, tables_dir, "documents")
    values = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = docs.select("doc_id", "source", merkle_manifest.row_digest(*values, "text").alias("leaf"),
                         F.when(held_out(), merkle_manifest.row_digest(*values, lowered)).alias("tampered"))
    proofs = merkle_manifest.build_manifest(leaves, "source", "doc_id", "leaf").proofs()
    folded = merkle_manifest.fold(F.coalesce("row.tampered", "leaf"), "path")
    return proofs.select(
        "row.doc_id", "leaf", "subroot", "root", F.sha2(merkle_manifest.proof_text("path"), 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how common the pairs of
    tokens are that cover the same bytes."""
    return token_alignment.score_alignments(
        read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
