"""Sets of word shingles as sorted 64-bit hashes, for many texts at once.

Words are what ASCII white space separates, with A-Z lower-cased. A text with
fewer words than a shingle has its whole word sequence as its only shingle;
one without words has the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SLICE_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each hash over the whole hash."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and how many words each text has. A word's hash is
    a polynomial of its bytes, taken as a difference of running sums."""
    raw = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    powers = np.full(len(raw), _BASE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.cumsum(raw.astype(np.uint64) * powers)
    back = np.full(len(raw), _INVERSE)
    back[0] = 1
    np.cumprod(back, out=back)
    words = mix((sums[ends - 1] - sums[starts - 1]) * back[starts] + (ends - starts).astype(np.uint64))
    limits = np.cumsum([len(t) + 1 for t in texts]) + 1
    return words, np.diff(np.searchsorted(starts, limits), prepend=0)


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    begin = 0
    raw = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    while begin < len(raw):
        end, total = begin + 1, len(raw[begin])
        while end < len(raw) and total + len(raw[end]) <= _SLICE_BYTES:
            total += len(raw[end])
            end += 1
        words, counts = _word_hashes(raw[begin:end])
        whole = words[:max(len(words) - size + 1, 0)].copy()
        for k in range(1, size):
            whole = mix(whole) * _BASE + words[k:k + len(whole)]
        whole = mix(whole)
        at = 0
        for n in counts.tolist():
            if n >= size:
                yield np.unique(whole[at:at + n - size + 1])
            elif n:
                one = words[at:at + 1].copy()
                for k in range(1, n):
                    one = mix(one) * _BASE + words[at + k]
                yield mix(one + np.uint64(n))
            else:
                yield words[:0]
            at += n
        begin = end
