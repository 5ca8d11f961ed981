"""Language identification with character language models.

One interpolated Kneser-Ney model per language scores every letter of a text
given the three before it. The text gets the language with the lowest
cross-entropy per letter, and is rejected when even that one explains it much
worse than it explains its own texts.

Learning reads at most ``SAMPLE_PER_LANGUAGE`` labelled texts per language
(those with the lowest hash of their id), counts their n-grams on the
executors and builds the tables on the driver, whose size the sample bounds.
A repeated id counts once, with its least text.
A model is two sorted hash arrays per order: n-grams with their
log-probability in every language, and contexts with their back-off weight in
every language. Scoring reads whole texts, in one pass, with no shuffle.

Defined cases: a null text, an empty one or one without a letter is ``und``
with score 0 and counts as rejected; equally good languages go to the first
name; without any labelled text everything is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefeed.operators.graph import write_table
from changefeed.operators.sizing import join_measured
from changefeed.session import ship_package

ORDER = 4
SAMPLE_PER_LANGUAGE = 3000
# Nats per letter by which a text may be harder than its language's usual text.
REJECT_MARGIN = 1.0
UNDETERMINED = "und"
_SLICE_CHARS = 1 << 18
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEPARATOR = 32


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased letters of ``texts``, runs of anything else as one
    separator, with ``ORDER - 1`` separators before each text; and the index
    of each symbol's text, -1 for that padding."""
    pad = "\0" * (ORDER - 1)
    lowered = [pad + t.lower() for t in texts]
    x = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, lowered), np.int64, len(lowered))
    starts = np.cumsum(lengths) - lengths
    text = np.repeat(np.arange(len(texts)), lengths)
    padding = np.zeros(len(x), bool)
    for k in range(ORDER - 1):
        padding[starts + k] = True
    letter = np.strings.isalpha(x.view("<U1"))
    keep = letter | padding
    keep[1:] |= letter[:-1]
    x = np.where(letter, x, _SEPARATOR)[keep].astype(np.uint64)
    return x, np.where(padding, -1, text)[keep]


def _hashes(x: np.ndarray) -> list[np.ndarray]:
    """Element k - 1 holds, for each symbol, the hash of the k symbols ending there."""
    mixed = (x + np.uint64(1)) * _MULTIPLIER
    out = [mixed ^ (mixed >> np.uint64(29))]
    for _ in range(ORDER - 1):
        before = np.concatenate([np.zeros(1, np.uint64), out[-1][:-1]])
        h = (before + np.uint64(0x632BE59BD9B4E019)) * _MULTIPLIER + out[0]
        out.append((h ^ (h >> np.uint64(31))) * _MULTIPLIER)
    return out


class SortedHashes:
    """Rows of values under sorted 64-bit keys. The leading bits of a key give
    the place where its few neighbours start."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(2**64 - 1))
        self.values = values[order].astype(np.float32)
        bits = max(8, min(20, int(np.ceil(np.log2(len(keys) + 1))) + 1))
        self.shift = np.uint64(64 - bits)
        first = np.arange(2**bits, dtype=np.uint64) << self.shift
        self.starts = np.searchsorted(self.keys[:-1], first)
        self.longest = int(np.diff(np.append(self.starts, len(keys))).max(initial=0))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Row of each wanted key, -1 where it is missing."""
        at = self.starts[wanted >> self.shift]
        found = np.full(len(wanted), -1)
        left = np.arange(len(wanted))
        for _ in range(self.longest):
            here = self.keys[at]
            hit = here == wanted[left]
            found[left[hit]] = at[hit]
            more = here < wanted[left]
            left, at = left[more], at[more] + 1
        found[found >= len(self.values)] = -1
        return found


@dataclass
class LanguageModel:
    languages: list[str]
    grams: list[SortedHashes]
    contexts: list[SortedHashes]
    unseen: float
    usual: np.ndarray | None = None
    spread: np.ndarray | None = None
    sharpness: float = 8.0

    def letter_scores(self, hashes: list[np.ndarray]) -> np.ndarray:
        """Log-probability of each symbol in every language: that of the
        longest n-gram known, after the back-off weights of longer contexts."""
        n = len(hashes[0])
        out = np.zeros((n, len(self.languages)), np.float32)
        left = np.arange(n)
        for k in range(ORDER, 0, -1):
            row = self.grams[k - 1].find(hashes[k - 1][left])
            known = row >= 0
            out[left[known]] += self.grams[k - 1].values[row[known]]
            left = left[~known]
            if not len(left):
                return out
            if k > 1:
                row = self.contexts[k - 1].find(hashes[k - 2][left - 1])
                seen = row >= 0
                out[left[seen]] += self.contexts[k - 1].values[row[seen]]
        out[left] += self.unseen
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per symbol of each text in every language, and its
        number of letters."""
        total = np.zeros((len(texts), len(self.languages)))
        letters, symbols = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        begin = 0
        while begin < len(texts):
            end, size = begin + 1, len(texts[begin])
            while end < len(texts) and size + len(texts[end]) <= _SLICE_CHARS:
                size += len(texts[end])
                end += 1
            x, owner = _symbols(texts[begin:end])
            scores, real = self.letter_scores(_hashes(x)), owner >= 0
            n = end - begin
            for i in range(len(self.languages)):
                total[begin:end, i] = np.bincount(owner[real], scores[real, i], n)
            letters[begin:end] = np.bincount(owner[real & (x != _SEPARATOR)], minlength=n)
            symbols[begin:end] = np.bincount(owner[real], minlength=n)
            begin = end
        return -total / np.maximum(symbols, 1)[:, None], letters

    def judge(self, texts: list[str]) -> pd.DataFrame:
        out = pd.DataFrame({"language": [UNDETERMINED] * len(texts), "score": 0.0, "rejected": True})
        if not self.languages or not texts:
            return out
        entropy, letters = self.entropies(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        share = 1 / np.exp(-self.sharpness * (entropy - lowest[:, None])).sum(axis=1)
        slack = np.maximum(REJECT_MARGIN, 2 * self.spread[best] / np.sqrt(np.maximum(letters, 1)))
        some = letters > 0
        out["language"] = np.where(some, np.array(self.languages, object)[best], UNDETERMINED)
        out["score"] = np.where(some, share, 0.0)
        out["rejected"] = ~some | (lowest > self.usual[best] + slack)
        return out


def _kneser_ney(grams: pd.DataFrame, languages: list[str]) -> LanguageModel:
    """Interpolated Kneser-Ney tables from counts (language, gram, n) of the
    longest n-grams. Shorter n-grams count the different symbols before them."""
    code = {name: i for i, name in enumerate(languages)}
    symbols = np.frombuffer("".join(grams["gram"]).encode("utf-32-le", "surrogatepass"),
                            np.uint32).reshape(-1, ORDER).astype(np.uint64)
    lang, counts = grams["language"].map(code).to_numpy(), grams["n"].to_numpy(float)
    alphabet = len(np.unique(symbols)) + 1
    levels = {}
    for k in range(ORDER, 0, -1):
        level = pd.DataFrame({"lang": lang, "n": counts} | {i: symbols[:, i] for i in range(k)})
        levels[k] = level
        shorter = level.groupby(["lang", *range(1, k)], sort=False).size().reset_index(name="n")
        lang, counts = shorter["lang"].to_numpy(), shorter["n"].to_numpy(float)
        symbols = shorter[list(range(1, k))].to_numpy(np.uint64)
    tables, contexts, lower = [], [], None
    width = len(languages)
    for k in range(1, ORDER + 1):
        level = levels[k]
        rows = level[list(range(k))].to_numpy(np.uint64)
        uniq, at = np.unique(rows, axis=0, return_inverse=True)
        count = np.zeros((len(uniq), width))
        np.add.at(count, (at.ravel(), level["lang"].to_numpy()), level["n"].to_numpy())
        once, twice = (count == 1).sum(axis=0), (count == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        heads, of = np.unique(uniq[:, :-1], axis=0, return_inverse=True)
        of = of.ravel()
        total, kinds = np.zeros((len(heads), width)), np.zeros((len(heads), width))
        np.add.at(total, of, count)
        np.add.at(kinds, of, count > 0)
        backoff = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        if k == 1:
            below = np.full((len(uniq), width), 1 / alphabet)
        else:
            below = np.exp(lower.values[lower.find(_gram_hash(uniq[:, 1:]))].astype(float))
        p = np.maximum(count - discount, 0) / np.maximum(total[of], 1) + backoff[of] * below
        lower = SortedHashes(_gram_hash(uniq), np.log(p))
        tables.append(lower)
        contexts.append(SortedHashes(_gram_hash(heads) if k > 1 else np.zeros(1, np.uint64), np.log(backoff)))
    # An unknown symbol: the mass that single symbols leave, spread evenly.
    return LanguageModel(languages, tables, contexts, float(np.log(0.1 / alphabet / 100)))


def _gram_hash(rows: np.ndarray) -> np.ndarray:
    """Hash of each row's symbols, equal to :func:`_hashes` for that n-gram."""
    def single(c):
        mixed = (c + np.uint64(1)) * _MULTIPLIER
        return mixed ^ (mixed >> np.uint64(29))

    h = single(rows[:, 0])
    for i in range(1, rows.shape[1]):
        g = (h + np.uint64(0x632BE59BD9B4E019)) * _MULTIPLIER + single(rows[:, i])
        h = (g ^ (g >> np.uint64(31))) * _MULTIPLIER
    return h


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, texts in batch.groupby("language")["text"]:
            x, owner = _symbols(list(texts))
            ends = np.flatnonzero(owner >= 0)
            _, first, n = np.unique(_hashes(x)[-1][ends], return_index=True, return_counts=True)
            rows = np.stack([x[ends[first] - k] for k in range(ORDER - 1, -1, -1)], axis=1)
            text = rows.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
            yield pd.DataFrame({"language": language, "n": n,
                                "gram": [text[i:i + ORDER] for i in range(0, len(text), ORDER)]})


def learn(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model from ``labelled`` (``id``, ``text``, ``language``), of which up
    to ``sample`` texts per language are read; a fifth of them calibrate it."""
    ship_package(labelled.sparkSession)
    named = labelled.where(F.col("language").isNotNull() & F.col("id").isNotNull()).select("language", "id")
    sizes = write_table(named.groupBy("language").agg(F.count(F.lit(1)).alias("_size")), "language-sizes")
    # The lowest hashes lie in a part of the range that a language's size tells, so only few rows are ranked.
    place = F.xxhash64("id") / F.lit(2.0**64) + 0.5
    low = join_measured(named, sizes, "language").where(place * F.col("_size") < 1.2 * sample + 100).select("language", "id")
    by_hash = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    ids = low.distinct().withColumn("_n", F.row_number().over(by_hash)).where(F.col("_n") <= sample)
    ids = write_table(ids.select("id", "language", (F.col("_n") % 5 == 0).alias("calibrates")), "language-sample")
    texts = join_measured(labelled.where(F.col("text").isNotNull()), ids, ["id", "language"])
    texts = write_table(texts.groupBy("id", "language", "calibrates").agg(F.min("text").alias("text")).drop("id"),
                        "language-texts")
    grams = texts.where(~F.col("calibrates")).select("language", "text").mapInPandas(
        _count_grams, "language string, n long, gram string").groupBy("language", "gram").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(grams["language"].unique())
    if not languages:
        return LanguageModel([], [], [], 0.0)
    model = _kneser_ney(grams, languages)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            entropy, letters = model.entropies(list(batch["text"]))
            yield pd.DataFrame({"language": batch["language"], "letters": letters, "entropy": list(entropy)})

    held = texts.where("calibrates").select("language", "text").mapInPandas(
        measure, "language string, letters long, entropy array<double>").where("letters > 0").toPandas()
    held = held[held["language"].isin(languages)]
    return _calibrate(model, held)


def _calibrate(model: LanguageModel, held: pd.DataFrame) -> LanguageModel:
    """Set each language's usual cross-entropy and its spread, and the
    sharpness that makes the scores most likely on texts not learned from."""
    width = len(model.languages)
    model.usual, model.spread = np.full(width, np.log(40.0)), np.zeros(width)
    if len(held):
        entropy = np.stack(held["entropy"])
        own = held["language"].map({n: i for i, n in enumerate(model.languages)}).to_numpy()
        mine, letters = entropy[np.arange(len(own)), own], held["letters"].to_numpy()
        for i in np.unique(own):
            at = own == i
            model.usual[i] = np.median(mine[at])
            model.spread[i] = np.quantile(np.maximum(mine[at] - model.usual[i], 0) * np.sqrt(letters[at]), 0.999)
        losses = {s: np.log(np.exp(-s * (entropy - mine[:, None])).sum(axis=1)).mean() for s in (1, 2, 4, 8, 16, 32)}
        model.sharpness = float(min(losses, key=losses.get))
    return model


def identify(texts: DataFrame, text: str, model: LanguageModel, out: str = "language") -> DataFrame:
    """``texts`` with a struct column ``out``: ``language``, ``score`` (0 to 1)
    and ``rejected``. All other columns stay as they are."""
    ship_package(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double, rejected boolean")
    def judge(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield shared.value.judge(["" if t is None else t for t in part])

    return texts.withColumn(out, judge(F.col(text).cast("string")))
