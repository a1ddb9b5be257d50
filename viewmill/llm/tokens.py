"""Batch text tokenization using a tokenizer file from the ``tokenizers`` library."""

import os
import re
import struct
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from viewmill.llm.arrays import join_runs, split_words

# Token ids are stored in Spark binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"

_WORD_CACHE_SIZE = 400_000

# Latin letters with optional trailing punctuation, excluding apostrophes and special-token prefixes.
_PLAIN_WORD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]{0,8})")
_BRACKETED_TOKEN_PATTERN = re.compile(r"[<\[]\S*")
_PROBE_TEXT = " It's a  Mixed\tprobe,\nwith CamelCase. Größe, ÉTÉ?! señor 2024 a1b (x) it 's\r\n\v\fend "


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class DocumentTokenizer:
    """A tokenizer broadcast to executors. Its file only needs to exist on the driver."""

    definition: Broadcast
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "DocumentTokenizer":
        """Load and broadcast a tokenizer file, with ``end_id`` as the end-of-document token."""
        return cls(
            spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8")), end_id
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids plus ``end_id``, adding no other special tokens."""
        ids = _get_encoder(self.definition.value).encode(texts)
        return pc.binary_join_element_wise(ids, _pack_ids([self.end_id]), b"")


class _CachingEncoder:
    """An encoder that tokenizes each distinct word once when that matches the library's output.

    This requires a tokenizer that drops whitespace and encodes words independently (checked with a
    probe text), and whose added tokens are bracketed. Otherwise it falls back to full-text encoding.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._split_stem = self._tokenizer.model.tokenize
        self._marks = lru_cache(maxsize=4096)(self._whole)
        letters = filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(256)))
        self._spelling = {ord(letter): self._prepared(letter) for letter in letters}
        self._known: dict[str, bytes] = {}
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        passes_probe = b"".join(map(self._word, _PROBE_TEXT.split())) == self._whole(
            _PROBE_TEXT
        )
        self._by_word = passes_probe and all(
            map(_BRACKETED_TOKEN_PATTERN.fullmatch, added_tokens)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            return pa.array(
                [self._whole(text) for text in texts.to_pylist()], pa.binary()
            )
        words, offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = [self._known.get(word) or self._word(word) for word in unique_words]
        if len(self._known) < _WORD_CACHE_SIZE:
            repeated_indices = np.flatnonzero(
                np.bincount(dict_encoded.indices.to_numpy()) > 1
            ).tolist()
            self._known.update(
                (unique_words[index], ids[index]) for index in repeated_indices
            )
        return join_runs(
            pa.array(ids, pa.binary()).take(dict_encoded.indices), offsets, b""
        )

    def _word(self, word: str) -> bytes:
        """Encode a word, bypassing the expensive normalizer and pre-tokenizer for plain letters."""
        match = _PLAIN_WORD_PATTERN.fullmatch(word)
        if match is None:
            return self._whole(word)
        stem, punctuation = match.groups()
        ids = punctuation and self._known.get(stem)
        if not ids:
            ids = _pack_ids(
                [token.id for token in self._split_stem(stem.translate(self._spelling))]
            )
        return ids + self._marks(punctuation)

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _prepared(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            letter = normalizer.normalize_str(letter)
        if pre_tokenizer is not None:
            letter = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
        return letter


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
