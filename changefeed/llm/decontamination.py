"""Benchmark questions found in documents, even with other numbers and names.

Texts are turned into templates: numbers, units after numbers and names (a
capital inside a sentence) become typed placeholders. Every run of five
template words of a document is looked up among those of the benchmark. A
document holds an item when, at one place of it, at least half of the item's
runs occur, enough words are the item's (all of them when the item is short)
and the slots agree: wherever the item repeats a number or name, the document
repeats its own. Every such place is judged, so a variant with other values
does not hide the item further on. A place allows for words put in or left
out, up to a quarter of the item's, unless the item is short.

Runs with more than two placeholders tell too little. An item with fewer than
two telling runs, such as a sum or a very short question, is also looked up by
its plain words, whole when it has fewer than five.

Only column functions and joins are used. The benchmark's runs are written
first, so the planner knows their size: a small benchmark is sent to every
executor and documents are read in one pass without a shuffle (two passes if
some items are looked up by plain words).

Defined cases: null texts and those without a word hold nothing and are never
found; an item of a single word proves nothing about a text and is never found
either; equal texts are judged once and reported for each document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.operators.graph import write_table
from changefeed.operators.sizing import join_measured

RUN_WORDS = 5
LEAST_SHARE = 0.5
# Words that a place must share with an item; shorter items must match whole.
LEAST_WORDS = 13
_NAME, _NUMBER, _UNIT = "\u0001", "\u0002", "\u0003"
_UNITS = ("percent|km|cm|mm|kg|mg|ml|m|g|l|lb|lbs|oz|ft|mph|kmh|usd|eur|dollars?|euros?|cents?|pounds?|miles?|feet|"
          "inch(?:es)?|met(?:er|re)s?|lit(?:er|re)s?|grams?|seconds?|minutes?|hours?|days?|weeks?|months?|years?")


def _spaced(text: Column) -> Column:
    """Digits set apart from the letters beside them, so ``5km`` is two words."""
    return F.regexp_replace(text, r"(?<=[0-9])(?=\p{L})|(?<=\p{L})(?=[0-9])", " ")


def template_words(text: Column) -> Column:
    """Lower-case words of ``text`` with placeholders for names, numbers and
    units, one for one with :func:`plain_words`."""
    t = F.regexp_replace(_spaced(text), r"(?<=[\p{L}0-9,;] )\p{Lu}\p{L}*", _NAME)
    t = F.regexp_replace(t, rf"(?<=[0-9] )(?:{_UNITS})(?![\p{{L}}0-9])", _UNIT)
    t = F.regexp_replace(t, "[0-9]+", _NUMBER)
    return F.split(F.lower(t), rf"[^\p{{L}}\p{{N}}{_NAME}-{_UNIT}]+")


def plain_words(text: Column) -> Column:
    return F.split(F.lower(_spaced(text)), r"[^\p{L}\p{N}]+")


def _runs(words: Column) -> Column:
    """Hash of the ``RUN_WORDS`` words from each place on; the last few, which
    have fewer, match nothing."""
    return F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, RUN_WORDS)]))


def _plain_runs(words: Column, sizes: Sequence[int]) -> Column:
    """From each place on, the hash of as many plain words as each of
    ``sizes`` says; it differs from that of any template run."""
    return F.transform(words, lambda w, i: F.array(*[
        F.xxhash64(F.lit(size), w, *[F.get(words, i + k) for k in range(1, size)]) for size in sizes]))


def _is_slot(word: Column) -> Column:
    return word.isin(_NAME, _NUMBER, _UNIT)


def benchmark_runs(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The items' words (``item_id``, ``item`` with ``word`` and ``plain``)
    and their runs (``run``, ``item_id``, ``item_at``, ``n_words``, ``n_runs``
    and ``size``, the number of plain words in a run or 0 for template runs)."""
    both = F.arrays_zip(template_words(F.col("text")).alias("word"), plain_words(F.col("text")).alias("plain"))
    zipped = items.where(F.col("text").isNotNull()).select("item_id", F.filter(both, lambda w: w["word"] != "").alias("item"))
    words = write_table(zipped.where(F.size("item") > 1).distinct(), "benchmark-words")
    n_words = F.size("item").alias("n_words")
    slots = F.size(F.filter(F.slice("words", F.col("item_at") + 1, RUN_WORDS), _is_slot))
    telling = words.select("item_id", n_words, F.col("item.word").alias("words")).select(
        "*", F.posexplode(_runs(F.col("words"))).alias("item_at", "run")).where(
        (F.col("item_at") <= F.col("n_words") - RUN_WORDS) & (slots <= 2))
    counts = telling.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_runs"))
    columns = ["run", "item_id", "item_at", "n_words", "n_runs", "size"]
    runs = telling.join(counts, "item_id").withColumn("size", F.lit(0)).select(columns)
    # One run is too few: what stands before a copy can change its first word's template.
    size = F.least("n_words", F.lit(RUN_WORDS))
    plain = words.join(counts.where("n_runs > 1"), "item_id", "left_anti").select(
        "item_id", n_words, F.col("item.plain").alias("words")).select(
        "item_id", "n_words", size.alias("size"), (F.col("n_words") - size + 1).alias("n_runs"),
        F.posexplode(_plain_runs(F.col("words"), range(1, RUN_WORDS + 1))).alias("item_at", "by_size")).where("item_at < n_runs")
    plain = plain.withColumn("run", F.get("by_size", F.col("size") - 1)).select(columns)
    return words, write_table(runs.union(plain), "benchmark-runs")


def _places(found: DataFrame) -> DataFrame:
    """The runs found (``at`` in the text) gathered by text, item and place:
    ``share`` of the item's runs, and ``stretches`` of the item (``first`` to
    ``last`` run) that stand ``shift`` words further on in the text."""
    width = F.when(F.col("n_words") > LEAST_WORDS, F.ceil(F.col("n_words") / 4)).otherwise(1)
    part = F.floor(F.col("shift") / width)
    # Parts overlap by half, so that none cuts through a copy with small edits.
    parts = F.when(width > 1, F.array(part, part + 1)).otherwise(F.array(part))
    gathered = found.withColumn("shift", F.col("at") - F.col("item_at")).withColumn("place", F.explode(parts)).groupBy(
        "text_digest", "item_id", "n_runs", "size", "place").agg(F.collect_list(F.struct("shift", "item_at")).alias("hits"))

    def stretch(shift: Column) -> Column:
        at = F.transform(F.filter("hits", lambda h: h["shift"] == shift), lambda h: h["item_at"])
        return F.struct(shift.alias("shift"), F.array_min(at).alias("first"), F.array_max(at).alias("last"))

    return gathered.select("text_digest", "item_id", (F.size(F.array_distinct("hits.item_at")) / F.col("n_runs")).alias("share"),
                           F.transform(F.array_distinct("hits.shift"), stretch).alias("stretches"))


def _aligned(item: Column, doc: Column, stretches: Column, main: Column) -> Column:
    """Each word of the item with the text's word that stands in its place:
    by the stretch ``main``, by another where only that one covers the word."""
    def counterpart(word: Column, i: Column) -> Column:
        covering = F.filter(F.concat(F.array(main), stretches), lambda s: (s["first"] <= i) & (i < s["last"] + RUN_WORDS))
        shift = F.coalesce(F.get(covering, F.lit(0))["shift"], main["shift"])
        return F.struct(word.alias("item"), F.get(doc, i + shift).alias("doc"))

    return F.transform(item, counterpart)


def _slots_agree(aligned: Column) -> Column:
    """Whether each slot value of the item always meets the same value in the text."""
    both = F.filter(aligned, lambda z: _is_slot(z["item"]["word"]) & (z["item"]["word"] == z["doc"]["word"]))
    pairs = F.array_distinct(F.transform(both, lambda z: F.struct(z["item"]["plain"].alias("item"), z["doc"]["plain"].alias("doc"))))
    return F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["item"])))


def _enough_words(aligned: Column) -> Column:
    same = F.filter(aligned, lambda z: (z["item"]["word"] == z["doc"]["word"]) | (z["item"]["plain"] == z["doc"]["plain"]))
    return F.size(same) >= F.least(F.size(aligned), F.lit(LEAST_WORDS))


def find_contamination(documents: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                       least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents that hold items of ``benchmark`` (``item_id``, ``text``):
    ``doc_id``, ``item_id``, ``share`` of the item's runs, ``text_digest``."""
    items, runs = benchmark_runs(benchmark)
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).where("text is not null")
    digest = F.md5("text").alias("text_digest")
    found = docs.select(digest, template_words(F.col("text")).alias("words")).select(
        "text_digest", F.posexplode(_runs(F.col("words"))).alias("at", "run")).join(runs, "run")
    sizes = [r["size"] for r in runs.where("size > 0").select("size").distinct().collect()]
    if sizes:
        plain = docs.select(digest, plain_words(F.col("text")).alias("words")).select(
            "text_digest", F.posexplode(_plain_runs(F.col("words"), sizes)).alias("at", "by_size"))
        found = found.unionByName(plain.select("text_digest", "at", F.explode("by_size").alias("run")).join(runs, "run"))
    likely = write_table(_places(found.distinct()).where(F.col("share") >= least_share).groupBy("text_digest", "item_id").agg(
        F.collect_list(F.struct("share", "stretches")).alias("places")).join(items, "item_id"), "likely-contamination")
    # Only digests are sent to all executors; few texts meet the items' words.
    digests = write_table(likely.select("text_digest").distinct(), "likely-texts")
    held = join_measured(docs.select("doc_id", "text", digest), digests, "text_digest", "left_semi").join(likely, "text_digest")
    # A generator keeps the words from being worked out anew for each use.
    words = F.arrays_zip(template_words(F.col("text")).alias("word"), plain_words(F.col("text")).alias("plain"))
    held = held.select("doc_id", "item_id", "text_digest", "item", "places", F.explode(F.array(words)).alias("doc"))

    def holds(place: Column) -> Column:
        aligned = F.transform(place["stretches"], lambda main: _aligned(F.col("item"), F.col("doc"), place["stretches"], main))
        return F.exists(aligned, lambda a: _slots_agree(a) & _enough_words(a))

    shares = F.transform(F.filter("places", holds), lambda p: p["share"])
    best = F.slice(F.sort_array(shares, asc=False), 1, 1)
    return held.select("doc_id", "item_id", F.explode(best).alias("share"), "text_digest")


def without_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without those that hold an item of ``benchmark``, all
    columns unchanged. Texts decide, so null or repeated ids do no harm."""
    held = write_table(find_contamination(documents.select(F.lit(0).alias("doc_id"), F.col(text).alias("text")), benchmark)
                       .select(F.col("text_digest").alias("_held")).distinct(), "contaminated-texts")
    digest = F.coalesce(F.md5(F.col(text).cast("string")), F.lit(""))
    return join_measured(documents, held, digest == held["_held"], "left_anti")
