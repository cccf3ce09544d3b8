"""Tokenize text in Spark tasks using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rxledger.llm.arrays import counts_to_offsets, concat_ranges, segment_sums
from rxledger.llm.words import Words

# The concatenated token ids of a batch of texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]

# A plain word consists of Latin letters and an optional trailing punctuation mark.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x130))))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = re.compile(f"[{_LETTERS}]+[{_PUNCTUATION}]?")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file on the driver and an optional end-of-document token id.

    Set ``by_word`` only if the tokenizer drops whitespace and never uses context across it. Word
    encodings are then cached, which gives the same ids several times faster. Special token strings
    map to their ids, unless ``literal_specials`` is set to treat them as ordinary text.
    """

    path: str
    end_id: int | None = None
    by_word: bool = False
    literal_specials: bool = False

    def id_type(self) -> np.dtype:
        """Return a little-endian dtype: uint16 if every token id fits, otherwise uint32."""
        max_id = max(
            self.end_id or 0, *Tokenizer.from_file(self.path).get_vocab().values()
        )
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encoder(self, spark: SparkSession) -> Callable[[pa.Array], Encoded]:
        """Broadcast the vocabulary and return a function that encodes non-null texts in tasks."""
        broadcast_state = spark.sparkContext.broadcast(
            {"file": Path(self.path).read_text("utf-8")}
        )

        def encode(texts: pa.Array) -> Encoded:
            # Cache the encoder in the broadcast value, which a worker reuses across a job's tasks.
            state = broadcast_state.value
            if "encode" not in state:
                tokenizer = Tokenizer.from_str(state["file"])
                tokenizer.no_truncation()
                tokenizer.no_padding()
                tokenizer.encode_special_tokens = self.literal_specials
                state["encode"] = (CachedWordEncoder if self.by_word else TextEncoder)(
                    tokenizer
                ).encode
            ids, counts = state["encode"](texts)
            if self.end_id is None:
                return ids, counts
            return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1

        return encode


class TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> Encoded:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return _flatten_token_ids([encoding.ids for encoding in encodings])


class CachedWordEncoder:
    """Encoder that tokenizes only the words missing from a fixed-size cache.

    The cache is direct-mapped by word hash, so a slot collision evicts the existing entry. The
    defaults use at most 112 MB.
    """

    def __init__(
        self, tokenizer: Tokenizer, slot_bits: int = 22, max_ids: int = 12 << 20
    ):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = _build_normalization_table(tokenizer)
        self._shift = 64 - slot_bits
        self._max_ids = max_ids
        self._slots = np.zeros(
            1 << slot_bits, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._ids = np.empty(max_ids, id_type)
        self._used = 0

    def encode(self, texts: pa.Array) -> Encoded:
        if self._used > self._max_ids * 0.9:
            self._slots[:], self._used = 0, 0
        words = Words(texts)
        hashes = words.hashes()
        entries = self._slots.take((hashes >> self._shift).view(np.int64))
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        entries[misses] = self._remember(new_hashes, words.strings(misses[first_idx]))[
            inverse
        ]
        ids = self._ids[concat_ranges(entries["start"], entries["count"])]
        return ids.astype(np.uint32), segment_sums(entries["count"], words.bounds)

    def _remember(self, hashes: np.ndarray, words: list[str]) -> np.ndarray:
        ids, counts = _flatten_token_ids(list(map(self._encode_word, words)))
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = ids
        starts = start + counts_to_offsets(counts)[:-1]
        entries = np.rec.fromarrays([hashes, starts, counts], dtype=self._slots.dtype)
        self._slots[hashes >> self._shift] = entries
        return entries

    def _encode_word(self, word: str) -> list[int]:
        if self._spelling and _PLAIN_WORD_PATTERN.fullmatch(word):
            pieces = word.translate(self._spelling).split(" ")
            return [
                token.id for piece in pieces for token in self._model.tokenize(piece)
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids


def _build_normalization_table(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Build a translation table that reproduces normalization and pre-tokenization of plain words.

    These steps dominate tokenization time. Return None if they cannot be applied per character.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not tokenizer.pre_tokenizer or any(
        set(text) <= set(_LETTERS + _PUNCTUATION) for text in added_tokens
    ):
        return None
    table = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS}
    table |= {ord(mark): " " + "".join(pre_tokenize(mark)) for mark in _PUNCTUATION}
    probes = (2 * _LETTERS + mark for mark in _PUNCTUATION)
    return (
        table
        if all(pre_tokenize(p) == p.translate(table).split(" ") for p in probes)
        else None
    )


def _flatten_token_ids(ids: list[list[int]]) -> Encoded:
    return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
        map(len, ids), np.int64
    )


def as_binary(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack ``ids`` into an Arrow binary array, with ``counts[i]`` consecutive ids in value i."""
    offsets = (counts_to_offsets(counts) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)
