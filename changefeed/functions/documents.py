"""Check digits of 11-digit taxpayer documents.

A document is nine base digits d0..d8 and two check digits d9, d10. Each
check digit comes from a weighted sum of digits: with ``r = sum mod 11``
(never negative), the digit is 0 when ``r < 2`` and ``11 - r`` otherwise.

Two weightings are in use:

* ``official``: the first digit weights d0..d8 by 10, 9, ..., 2; the second
  weights d0..d8 by 11, 10, ..., 3 and the first check digit by 2.
* ``sample``: the weighting of the demo data generator. The first digit
  weights d0..d8 by 1, 0, -1, ..., -7; the second weights d1..d8 by
  1, 0, -1, ..., -6. Sums go negative, hence ``pmod``.

Everything is a column expression; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEMES = ("sample", "official")
_ELEVEN_DIGITS = r"\A[0-9]{11}\z"


def is_well_formed(doc: Column) -> Column:
    """Exactly 11 ASCII digits (false for null)."""
    return F.coalesce(doc.rlike(_ELEVEN_DIGITS), F.lit(False))


def _digit(doc: Column, i: int) -> Column:
    return F.substring(doc, i + 1, 1).cast("int")


def _check(total: Column) -> Column:
    r = F.pmod(total, F.lit(11))
    return F.when(r < 2, F.lit(0)).otherwise(F.lit(11) - r)


def check_digits(doc: Column, scheme: str) -> tuple[Column, Column]:
    """The two check digits computed from the base digits of ``doc``."""
    d = [_digit(doc, i) for i in range(9)]
    if scheme == "official":
        first = _check(sum(d[i] * (10 - i) for i in range(9)))
        second = _check(sum(d[i] * (11 - i) for i in range(9)) + first * 2)
    elif scheme == "sample":
        first = _check(sum(d[i] * (1 - i) for i in range(9)))
        second = _check(sum(d[i] * (2 - i) for i in range(1, 9)))
    else:
        raise ValueError(f"scheme must be one of {SCHEMES}, not {scheme!r}")
    return first, second


def document_class(doc: Column, scheme: str) -> Column:
    """``'malformed'``, ``'valid'`` or ``'invalid'`` under ``scheme``."""
    first, second = check_digits(doc, scheme)
    valid = (_digit(doc, 9) == first) & (_digit(doc, 10) == second)
    return (
        F.when(~is_well_formed(doc), F.lit("malformed"))
        .when(valid, F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )


def holder_digits(doc: Column) -> Column:
    """The 11 digits a typed document stands for, whatever else was typed:
    full-width digits count, other characters do not, and leading zeros that
    were left out are added. Null without a digit or with more than 11."""
    digits = F.regexp_replace(F.translate(doc, "０１２３４５６７８９", "0123456789"), "[^0-9]", "")
    return F.when(F.length(digits).between(1, 11), F.lpad(digits, 11, "0"))
