"""SentencePiece encoding and decoding of whole texts.

SentencePiece writes a space as a visible marker and puts one before the text.
Where no piece of a vocabulary has a marker after another character, none can
cross from one marked word into the next. So the library segments each
distinct marked word once, into a table, and the ids of a text are those of
its words, joined by position. The words of a corpus recur so often that most
of the work is looking them up. A model that does not allow this (pieces over
several words, a normalization that changes white space) encodes whole texts.

A null or empty text has no pieces, so its ids are the begin and end marks
alone. Texts of any length are encoded whole, and a lost executor costs only
its own tasks: each builds its table from the words it meets.
"""

from __future__ import annotations

import re
import struct
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from changefeed.llm.token_ids import Remembered
from changefeed.session import ship_package

MARKER = "▁"
# Memory that a process spends on its table of words.
_TABLE_BYTES = 64 << 20
_CUT = re.compile(f"(?<=[^ {MARKER}])[ {MARKER}]")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceCodec:
    """Ids of texts, as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, model_file: str):
        self.library = SentencePieceProcessor(model_file=model_file)
        model = ModelProto.FromString(self.library.serialized_model_proto())
        plain = model.normalizer_spec
        kinds = ModelProto.SentencePiece
        self.by_words = (
            plain.add_dummy_prefix and not plain.remove_extra_whitespaces and not plain.precompiled_charsmap
            and not model.trainer_spec.treat_whitespace_as_suffix
            and not any(p.type == kinds.USER_DEFINED or MARKER in p.piece.lstrip(MARKER) for p in model.pieces))
        self.lead = len(self.library.encode("a"))
        self.words = Remembered(self._word_ids, _TABLE_BYTES)

    def _word_ids(self, word: str) -> bytes:
        # The library puts a marker before the "a", and the one before the word keeps them apart.
        return _packed(self.library.encode("a" + MARKER + word)[self.lead:])

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` without begin and end marks."""
        if not self.by_words or not text:
            return _packed(self.library.encode(text))
        regular = text[0] != " " and "  " not in text and MARKER not in text
        return b"".join(map(self.words.__getitem__, text.split(" ") if regular else _CUT.split(text)))

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@cache
def codec_for(model_file: str) -> PieceCodec:
    """This process's codec: a worker keeps its table from one task to the next."""
    return PieceCodec(model_file)


def piece_ids(text: Column | str, model_file: str) -> Column:
    """Ids of a text between the begin and end marks, as little-endian
    unsigned 32-bit integers."""
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        codec = codec_for(model_file)
        begin, end = _packed([codec.library.bos_id()]), _packed([codec.library.eos_id()])
        return pd.Series([begin + codec.encode(text or "") + end for text in texts], dtype=object)

    return encode(F.col(text) if isinstance(text, str) else text)


def decoded_text(ids: Column | str, model_file: str) -> Column:
    """The text that the ids of :func:`piece_ids` stand for."""
    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        codec = codec_for(model_file)
        return pd.Series([None if ids is None else codec.decode(ids) for ids in packed], dtype=object)

    return decode(F.col(ids) if isinstance(ids, str) else ids)


def encode_and_decode(documents: DataFrame, model_file: str, text: str = "text", ids: str = "ids",
                      decoded: str = "decoded") -> DataFrame:
    """``documents`` with the ids of each text and the text decoded from them."""
    ship_package(documents.sparkSession)
    return documents.withColumn(ids, piece_ids(text, model_file)).withColumn(decoded, decoded_text(ids, model_file))
