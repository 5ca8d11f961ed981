"""The partition that a topic gives a key.

Log clients spread keys over partitions with the 32-bit MurmurHash2 of the key
bytes, so a record published from here shares its partition with those that
other programs publish under the same key.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of the hash, and the seed log clients use.
_SEED = 0x9747B28C
_M = 0x5BD1E995
_WORD = 0xFFFFFFFF


def _times(value: Column) -> Column:
    """``value`` times the hash's multiplier, modulo 2**32, without leaving a long."""
    low, high = value.bitwiseAND(F.lit(0xFFFF)), F.shiftright(value, 16)
    return (low * F.lit(_M) + (high * F.lit(_M)).bitwiseAND(F.lit(0xFFFF)) * F.lit(65536)).bitwiseAND(F.lit(_WORD).cast("long"))


def _mixed(value: Column, shift: int) -> Column:
    return value.bitwiseXOR(F.shiftright(value, shift))


def _big_endian(data: Column, start: Column) -> Column:
    """The number in up to four bytes of a binary from byte ``start`` (from 0) on."""
    return F.conv(F.hex(F.substring(data, start + 1, F.lit(4))), 16, 10).cast("long")


def _turned(value: Column, size: int) -> Column:
    """The number with the ``size`` bytes of ``value`` in opposite order."""
    parts = [F.shiftleft(F.shiftright(value, 8 * i).bitwiseAND(F.lit(0xFF)), 8 * (size - 1 - i)) for i in range(size)]
    return reduce(Column.bitwiseOR, parts)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def murmur2(key: Column) -> Column:
    """32-bit MurmurHash2 of binary ``key``, as a long; null for a null key."""
    def hashed(data: Column) -> Column:
        size = F.length(data).cast("long")
        whole = F.floor(size / 4).cast("int")
        places = F.when(whole > 0, F.sequence(F.lit(0), whole - 1)).otherwise(F.array().cast("array<int>"))
        # One pass for each step: a step uses its input twice, so nesting them would repeat all earlier ones.
        words = F.transform(places, lambda i: _big_endian(data, 4 * i))
        for step in (lambda w: _turned(w, 4), _times, lambda w: _mixed(w, 24), _times):
            words = F.transform(words, step)
        h = F.aggregate(words, size.bitwiseXOR(F.lit(_SEED).cast("long")), lambda state, w: _times(state).bitwiseXOR(w))
        rest = size % 4
        tail = _once(_big_endian(data, 4 * whole), lambda w: F.when(rest == 1, w).when(rest == 2, _turned(w, 2)).otherwise(_turned(w, 3)))
        h = F.when(rest == 0, h).otherwise(_once(h.bitwiseXOR(tail), _times))
        for step in (lambda x: _mixed(x, 13), _times, lambda x: _mixed(x, 15)):
            h = _once(h, step)
        return h

    return _once(key, hashed)


def key_partition(key: Column, partitions: int) -> Column:
    """Partition of a binary record key in a topic of ``partitions``."""
    return (murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")
