"""Text matching expressions.

Product routing compares letter by letter, ignoring case the way a
character-wise case-insensitive comparison does: two letters match when their
upper-case forms match or their lower-case forms do. Beyond ASCII case, that
makes dotless ``ı`` and dotted ``İ`` match ``i``, the long ``ſ`` match
``s`` and the Kelvin sign ``K`` match ``k``. Spark's ``lower`` alone turns
``İ`` into two characters and leaves ``ı`` and ``ſ`` alone, so those letters
are mapped first. Nothing is trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters whose case forms meet an ASCII letter, and that ASCII letter.
_FOLD_FROM = "İıſK"
_FOLD_TO = "iisk"


def fold_case(c: Column) -> Column:
    """Case-folded text for letter-by-letter case-insensitive comparison
    against ASCII words."""
    return F.lower(F.translate(c, _FOLD_FROM, _FOLD_TO))


def equals_ignore_case(c: Column, word: str) -> Column:
    """``c`` equals the ASCII ``word`` ignoring letter case, letter by letter."""
    return fold_case(c) == F.lit(word.lower())


def matching_word(c: Column, words: Sequence[str]) -> Column:
    """The lower-case word of ``words`` that ``c`` equals ignoring case, else null."""
    folded = fold_case(c)
    expr = None
    for w in words:
        cond = folded == F.lit(w.lower())
        expr = F.when(cond, F.lit(w.lower())) if expr is None else expr.when(cond, F.lit(w.lower()))
    return expr


def digits_only(c: Column) -> Column:
    """Card number digits: the text with spaces removed."""
    return F.regexp_replace(c, " ", "")
