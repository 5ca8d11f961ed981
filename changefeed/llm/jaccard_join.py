"""Exact join of texts whose shingle sets are similar (Jaccard).

Lists by position. The hash range is cut into more blocks than two linked
sets can differ in elements, so linked sets agree on the whole content of at
least one block. A set enters an index list for each of its fullest blocks,
named by the block's position and content; all lists of other positions and
contents are skipped. A passage that many texts share seldom fills a block
alone, so it makes few lists.

Answers from a similar set. The members of a list are not compared with each
other but with one of them, its leader. What a member adds to and lacks of the
leader then decides the rest: two members can only be linked when both are
linked to the leader, which puts them into one component already, or when they
share differences. So second lists are made of shared differences, and only
pairs in different components are looked at there. A parity bitmap of each
set bounds from below how much two sets differ, which leaves hardly any pair
but the linked ones to compare in full.

The result is the connected components over all links, without leaving one
out. Equal sets are one set throughout. Null and empty texts, and texts of
white space, have an empty set and are linked with nothing. Repeated rows are
equal sets; a document without an id takes part and counts as the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefeed.llm.shingles import mix, shingle_sets
from changefeed.operators.graph import connected_components, write_table
from changefeed.operators.sizing import join_measured
from changefeed.session import ship_package

# Sizes of one level lie within this ratio; its sets share one cut into blocks.
LEVEL_RATIO = 1.6
PARITY_BITS = 512


def _top_size(level: int) -> int:
    return int(8 * LEVEL_RATIO**level)


def _level(n: int) -> int:
    level = 0
    while _top_size(level) < n:
        level += 1
    return level


def block_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """Names of the index lists that a set enters: for its level, and for the
    next ones where a larger linked set may be."""
    n, keys = len(elements), []
    content = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements + np.uint64(1)))])
    for level in range(_level(n), _level(n * 100 // percent) + 1):
        top = _top_size(level)
        differ = (100 - percent) * 2 * top // (100 + percent)
        blocks = differ + 1 + differ // 8
        cuts = np.searchsorted((elements >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32), np.arange(blocks + 1))
        mine = min((100 - percent) * n // percent, (100 - percent) * (n + top) // (100 + percent))
        # All but ``mine`` blocks agree with any linked set, so the fullest that agrees is among
        # the ``mine + 1`` fullest of both sets. Nearly empty blocks, which agree by chance, go.
        listed = np.argsort(cuts[:-1] - cuts[1:], kind="stable")[:mine + 1]
        place = mix(np.arange(blocks, dtype=np.uint64) + np.uint64((level + 1) << 40))
        keys.append(mix(content[cuts[1:]] - content[cuts[:-1]] + place)[listed])
    return np.concatenate(keys)


def _fingerprint(elements: np.ndarray) -> int:
    return int(mix(elements ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64))


def _index(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Of every row: ``row_key``, ``doc_id``, ``n_shingles``, ``set_id`` (null
    for the empty set) and, once per task for each set, its ``parity`` bitmap
    and its lists ``keys``."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            n, ids, keys, parity = [], [], [], []
            for elements in shingle_sets(list(batch["text"]), size):
                n.append(len(elements))
                ids.append(_fingerprint(elements) if len(elements) else None)
                first = len(elements) and ids[-1] not in seen
                keys.append(block_keys(elements, percent).view(np.int64) if first else None)
                parity.append(_parity(elements) if first else None)
                seen.add(ids[-1])
            yield pd.DataFrame({"row_key": batch["row_key"], "doc_id": batch["doc_id"], "n_shingles": n,
                                "set_id": pd.array(ids, "Int64"), "parity": parity, "keys": keys})

    return write_table(texts.mapInPandas(
        build, "row_key long, doc_id string, n_shingles long, set_id long, parity array<long>, keys array<long>"), "shingle-index").withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def _parity(elements: np.ndarray) -> np.ndarray:
    """A bitmap in which every element flips one bit. The bits in which two
    sets' bitmaps differ are at most as many as the elements in which they do."""
    flips = np.bincount((elements >> np.uint64(20)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS)
    return np.packbits(flips.astype(np.uint8) & 1).view(np.int64)


def _may_link(percent: int) -> Column:
    """Whether the bitmaps of two sets (the second's columns start with
    ``other_``) allow a link. Linked sets differ in at most (100 - percent) /
    (100 + percent) of the sum of their sizes."""
    apart = sum(F.bit_count(F.get("parity", F.lit(i)).bitwiseXOR(F.get("other_parity", F.lit(i)))) for i in range(PARITY_BITS // 64))
    return (100 + percent) * apart <= (100 - percent) * (F.col("n") + F.col("other_n"))


def _sets(texts: DataFrame, size: int) -> DataFrame:
    """``set_id`` and ``elements`` of the texts' sets."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [s for s in shingle_sets(list(batch["text"]), size) if len(s)]
            yield pd.DataFrame({"set_id": [_fingerprint(s) for s in sets],
                                "elements": [s.view(np.int64) for s in sets]})

    found = texts.select("text").mapInPandas(build, "set_id long, elements array<long>")
    return write_table(found.dropDuplicates(["set_id"]), "compared-sets")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (``set_id``, ``leader``) with the elements ``a`` and ``b`` of
    both and whether they are ``linked``."""
    both = pairs.join(sets.withColumnRenamed("elements", "a"), "set_id").join(
        sets.select(F.col("set_id").alias("leader"), F.col("elements").alias("b")), "leader")
    both = both.withColumn("common", F.size(F.array_intersect("a", "b")))
    return both.withColumn("linked", 100 * F.col("common") >= percent * (F.size("a") + F.size("b") - F.col("common")))


def _components(links: DataFrame) -> DataFrame:
    hubs = links.select(F.explode(F.array("set_id", "leader")).alias("set_id"), "leader")
    return write_table(connected_components(hubs, "set_id", "leader"), "set-components")


def _sharing_differences(led: DataFrame, about: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of one leader that may be linked though at least one of
    them is not linked to the leader."""
    led = led.join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    unsettled = led.groupBy("leader").agg(F.bool_and("linked").alias("settled")).where("not settled").select("leader")
    same_list = Window.partitionBy("leader", "difference")
    lists = led.join(unsettled, "leader").select("leader", F.explode("differences").alias("difference"), "set_id", "component")
    lists = lists.repartition("leader", "difference")  # not by leader alone, which may have many members
    lists = lists.withColumn("open", F.min("component").over(same_list) != F.max("component").over(same_list)).where("open")
    lists = write_table(lists.drop("open"), "difference-lists")
    lists = write_table(lists.join(about, "set_id").select("leader", "difference", "set_id", "component", "n", "parity"),
                        "open-differences")
    other = lists.select("leader", "difference", *[F.col(c).alias(f"other_{c}") for c in lists.columns[2:]])
    return lists.join(other, ["leader", "difference"]).where(
        (F.col("set_id") < F.col("other_set_id")) & (F.col("component") != F.col("other_component")) & _may_link(percent)).select(
        "set_id", F.col("other_set_id").alias("leader")).distinct()


def similar_groups(documents: DataFrame, *, shingle_words: int, percent: int, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Every row of ``documents`` as ``row_key`` (a hash of its id and text),
    ``doc_id``, ``n_shingles`` and ``group``, which connected sets share.
    ``group`` is null for an empty set."""
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).cast("string").alias("text"))
    texts = texts.withColumn("row_key", F.xxhash64("doc_id", "text"))
    index = _index(texts, shingle_words, percent)
    same_list = Window.partitionBy("key")
    listed = write_table(index.select(F.explode("keys").alias("key"), "set_id").withColumn(
        "members", F.count(F.lit(1)).over(same_list)).where("members > 1"), "shared-lists")
    about = write_table(index.where("keys is not null").select("set_id", F.col("n_shingles").alias("n"), "parity")
                        .dropDuplicates(["set_id"]), "set-bitmaps")
    # The set on most lists leads: it is the centre of its similar sets, so few leaders serve them all.
    places = write_table(listed.groupBy("set_id").agg((-F.count(F.lit(1))).alias("places")), "list-places")
    leader = F.min(F.struct("places", "set_id")).over(same_list)["set_id"]
    pairs = write_table(listed.join(places, "set_id").withColumn("leader", leader).where("set_id != leader").groupBy(
        "set_id", "leader").agg(F.max("members").alias("members")), "led-sets")
    # Two sets alone on their lists matter only if they are linked themselves.
    pairs = write_table(pairs.join(about, "set_id").join(
        about.select(F.col("set_id").alias("leader"), F.col("n").alias("other_n"), F.col("parity").alias("other_parity")), "leader")
        .where((F.col("members") > 2) | _may_link(percent)).select("set_id", "leader"), "pairs-to-compare")
    ids = write_table(pairs.select(F.explode(F.array("set_id", "leader")).alias("set_id")).distinct(), "led-ids")
    rows = join_measured(index.where("keys is not null").select("set_id", "row_key"), ids, "set_id").groupBy("set_id").agg(
        F.min("row_key").alias("row_key"))
    sets = _sets(join_measured(texts, write_table(rows.select("row_key").distinct(), "led-rows"), "row_key", "left_semi"), shingle_words)
    # Two linked sets differ in at most this many elements less one, so one of so many differences is shared.
    enough = F.floor(F.lit(100 - percent) * F.size("a") / percent).cast("int") + 1
    differences = F.slice(F.concat(F.sort_array(F.array_except("a", "b")), F.sort_array(F.array_except("b", "a"))), F.lit(1), enough)
    led = write_table(_compared(pairs, sets, percent).select(
        "set_id", "leader", "linked", differences.alias("differences")), "compared-with-leader")
    links = led.where("linked").select("set_id", "leader")
    more = write_table(_sharing_differences(led, about, _components(links), percent), "sharing-differences")
    links = links.unionByName(_compared(more, sets, percent).where("linked").select("set_id", "leader"))
    return index.join(_components(links), "set_id", "left").select(
        "row_key", "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("group"))


def linked_documents(documents: DataFrame, *, shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document: the
    least id that links reach from it, its own included."""
    rows = write_table(similar_groups(documents, shingle_words=shingle_words, percent=percent), "similar-documents")
    least = write_table(rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id")),
                        "component-ids")
    return rows.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame, *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of similar texts, the one with
    the smallest id; all columns unchanged. Rows with empty sets stay."""
    rows = write_table(similar_groups(documents, shingle_words=shingle_words, percent=percent).where("group is not null"),
                       "similar-documents")
    kept = rows.groupBy("group").agg(F.min(F.struct("doc_id", "row_key")).alias("kept"))
    marked = rows.join(write_table(kept, "kept-documents"), "group").select("row_key", (F.col("row_key") == F.col("kept.row_key")).alias("stays"))
    counts = write_table(marked.groupBy("row_key", "stays").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or not stays")
                         .withColumnRenamed("row_key", "_row_key"), "other-documents")
    key = F.xxhash64(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    once = join_measured(documents, counts, key == F.col("_row_key"), "left_anti")
    repeated = join_measured(documents, counts.where("stays"), key == F.col("_row_key"), "left_semi")
    return once.unionByName(repeated.dropDuplicates(["doc_id", "text"]))
