"""Token ids of whole texts, with the ids of recurring words remembered.

Encoding a word costs far more than looking it up, and most words of a corpus
recur. A text is cut before every space that follows a character other than
white space, where both byte-level and word-level vocabularies always begin a
new token, so the pieces' ids joined are the text's ids. A text that holds
the name of an added token, such as an end marker, is encoded whole.

A byte-level vocabulary whose ids follow its merges is also a table of ranks.
Texts in Latin letters are then encoded by ``tiktoken``, which gives the same
ids several times faster and needs to remember nothing.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import cache
from sys import getsizeof

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Memory that a process spends on words, and on parts of words.
_WORD_BYTES = 128 << 20
_PART_BYTES = 64 << 20
_LONGEST_REMEMBERED = 48
# What a dictionary itself takes for an entry.
_ENTRY_BYTES = 32
# Letters beyond these may be classed differently by versions of Unicode.
_LAST_LETTER = "\u024f"
# Longer words and gaps are left to the tokenizer itself.
_LONG_RUN = re.compile(r"\S{2000}|\s{2000}")
_IRREGULAR = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) ")
# How a byte-level vocabulary splits text unless its file says otherwise.
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable
    bytes stand for themselves, the others follow from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _split_pattern(config: dict) -> str | None:
    """The pattern by which a tokenizer splits text before its vocabulary
    applies, when that is all it does besides writing bytes as letters."""
    if any(not token["special"] for token in config["added_tokens"]):
        return None
    steps = config["pre_tokenizer"] or {}
    steps = steps.get("pretokenizers", [steps])
    if [s.get("type") for s in steps] == ["ByteLevel"] and not steps[0]["add_prefix_space"] and steps[0]["use_regex"]:
        return _BYTE_LEVEL_SPLIT
    if [s.get("type") for s in steps] == ["Split", "ByteLevel"] and steps[0]["invert"] and steps[0]["behavior"] == "Removed" \
            and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]:
        return steps[0]["pattern"].get("Regex")
    return None


def _ranked(tokenizer: Tokenizer, config: dict, pattern: str | None) -> tiktoken.Encoding | None:
    """The vocabulary as ranks, when its ids rise with its merges."""
    model, vocabulary = config["model"], tokenizer.get_vocab(with_added_tokens=False)
    merged = [vocabulary["".join(pair)] for pair in map(lambda m: m.split(" ") if isinstance(m, str) else m, model["merges"])]
    if pattern is None or config["normalizer"] or model.get("end_of_word_suffix") or merged != list(range(256, 256 + len(merged))):
        return None
    of_letter = {letter: byte for byte, letter in enumerate(byte_letters())}
    ranks = {bytes(map(of_letter.__getitem__, token)): i for token, i in vocabulary.items() if i < 256 + len(merged)}
    return tiktoken.Encoding("ranked", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _normalized(tokenizer: Tokenizer, config: dict) -> Callable[[str], str]:
    """The tokenizer's normalization of a piece of Latin text."""
    steps = config["normalizer"] or {"normalizers": []}
    kinds = [s["type"] for s in steps.get("normalizers", [steps])]
    if not kinds:
        return str
    # Latin letters are composed already, and the split drops white space.
    return str.lower if kinds == ["NFC", "Replace", "Lowercase"] else tokenizer.normalizer.normalize_str


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Remembered(dict):
    """What a function gives for short texts, computed once while it fits
    into ``max_bytes``; then the memory starts anew."""

    def __init__(self, function: Callable[[str], bytes], max_bytes: int):
        super().__init__()
        self.function, self.max_bytes, self.room = function, max_bytes, max_bytes

    def __missing__(self, text: str) -> bytes:
        out = self.function(text)
        if len(text) <= _LONGEST_REMEMBERED:
            self.room -= getsizeof(text) + getsizeof(out) + _ENTRY_BYTES
            if self.room < 0:
                self.clear()
                self.room = self.max_bytes
            self[text] = out
        return out


class Encoder:
    """Encodes texts with a ``tokenizers`` vocabulary file. With
    ``plain_names``, the names of added tokens are ordinary text."""

    def __init__(self, file: str, plain_names: bool = False):
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.encode_special_tokens = plain_names
        config = json.loads(self.tokenizer.to_str())
        self.added_names = [] if plain_names else [token["content"] for token in config["added_tokens"]]
        pattern = _split_pattern(config)
        self.ranked = _ranked(self.tokenizer, config, pattern)
        self.split = regex.compile(pattern).findall if pattern else None
        self.normalize, self.model = _normalized(self.tokenizer, config), self.tokenizer.model
        self.letters = dict(enumerate(byte_letters()))
        self.parts = Remembered(self._part_ids, _PART_BYTES)
        self.words = Remembered(lambda word: self._ids(" " + word), _WORD_BYTES)

    def _part_ids(self, part: str) -> bytes:
        """Ids of what the vocabulary's own split leaves in one part."""
        if part.isascii() and part.isprintable():  # of these bytes, only the space has another letter
            letters = part.replace(" ", self.letters[32])
        else:
            letters = part.encode().decode("latin-1").translate(self.letters)
        return _packed([token.id for token in self.model.tokenize(letters)])

    def _ids(self, piece: str) -> bytes:
        if self.split is None or max(piece, default=" ") > _LAST_LETTER:
            return _packed(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return b"".join(map(self.parts.__getitem__, self.split(self.normalize(piece))))

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if any(name in text for name in self.added_names):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if self.ranked and (text.isascii() or max(text) <= _LAST_LETTER) and not _LONG_RUN.search(text):
            return np.array(self.ranked.encode_ordinary(text), "<u4").tobytes()
        first, *words = _CUT.split(text) if _IRREGULAR.search(text) else text.split(" ")
        # A space in front belongs to the first word, unless another follows it.
        start = b"" if text[:1] == " " and not first else self._ids(first)
        return start + b"".join(map(self.words.__getitem__, words))


@cache
def encoder_for(file: str, plain_names: bool = False) -> Encoder:
    """This process's encoder for ``file``: a worker keeps what it has
    learned from one task to the next."""
    return Encoder(file, plain_names)
