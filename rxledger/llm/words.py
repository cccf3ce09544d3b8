"""Vectorized tokenization and hashing of a batch of texts, without a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxledger.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)

# ASCII whitespace, for use inside a regex character class.
WHITESPACE_CHAR_CLASS = r"\x20\x09-\x0D"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each word. See ``Words.window_starts``."""
    return skip_gram_hashes(hashes, range(size))


def skip_gram_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the skip-gram at the given ``offsets`` from each word. The first offset must be 0."""
    gram_hashes = hashes.copy()
    for offset in offsets[1:]:
        gram_hashes *= _GOLDEN_GAMMA
        gram_hashes[:-offset] += hashes[offset:]
    return gram_hashes


class Words:
    """The tokenized words of one or more non-null texts, indexed across the whole batch.

    Texts are split on ASCII whitespace. With ``folded``, they are lowercased and also split on
    punctuation. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` starts at byte
    ``offsets[t]`` and contains the words in ``[bounds[t], bounds[t + 1])``.
    """

    def __init__(self, texts: pa.Array, folded: bool = False):
        texts = (pc.utf8_lower(texts) if folded else texts).cast(pa.string())
        # Padding terminates each text's last word and keeps 8-byte lane reads in bounds.
        _, offsets, data = pc.binary_join_element_wise(
            texts, " " * _LANE_BYTES, ""
        ).buffers()
        self.offsets = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(np.int64)
        self.data = np.frombuffer(data, np.uint8, self.offsets[-1])
        in_word = (
            _is_alphanumeric(self.data)
            if folded
            else (self.data != 32) & (self.data - 9 > 4)
        )
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's text index and its position within that text."""
        text_indices = np.searchsorted(self.bounds, word_indices, side="right") - 1
        return text_indices, word_indices - self.bounds[text_indices]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def prefixes(self, size: int) -> np.ndarray:
        """Pack the first ``size`` bytes of each word (at most eight) into an integer."""
        return self._lanes(self.starts, np.minimum(self.ends - self.starts, size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        sizes = self.ends - self.starts
        hashes = mix64(
            self.prefixes(_LANE_BYTES) + sizes.astype(np.uint64) * _GOLDEN_GAMMA
        )
        long_idx = np.flatnonzero(sizes > _LANE_BYTES)
        n_tail = (sizes[long_idx] - 1) // _LANE_BYTES
        idx = long_idx[counts_to_parent_indices(n_tail)]
        pos = concat_ranges(1, n_tail) * _LANE_BYTES
        lanes = self._lanes(
            self.starts[idx] + pos, np.minimum(sizes[idx] - pos, _LANE_BYTES)
        )
        tail_hashes = mix64(mix64(lanes) + pos.astype(np.uint64) * _GOLDEN_GAMMA)
        hashes[long_idx] += np.add.reduceat(tail_hashes, counts_to_offsets(n_tail)[:-1])
        return hashes

    def strings(self, word_indices: np.ndarray) -> list[str]:
        """Decode the selected words to Python strings."""
        sizes = self.ends[word_indices] - self.starts[word_indices] + 1
        joined = self.data[concat_ranges(self.starts[word_indices], sizes)]
        joined[np.cumsum(sizes) - 1] = ord(" ")
        return joined.tobytes().decode(errors="replace").split(" ")[:-1]

    def character_spans(
        self, first: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word ranges to half-open code point ranges within their texts."""
        text_indices = self.locate(first)[0]
        positions = np.stack(
            [self.offsets[text_indices], self.starts[first], self.ends[end - 1]]
        )
        text_start, start, stop = positions - np.searchsorted(
            self.continuation_bytes(), positions
        )
        return start - text_start, stop - text_start

    def continuation_bytes(self) -> np.ndarray:
        """Return the positions of UTF-8 continuation bytes."""
        return np.flatnonzero(self.data >> 6 == 2)

    def passages(self, first: np.ndarray, end: np.ndarray) -> pa.Array:
        """Return the text of each half-open word range."""
        return self._bytes_between(self.starts[first], self.ends[end - 1]).view(
            pa.string()
        )

    def texts_without(self, first: np.ndarray, end: np.ndarray) -> pa.Array:
        """Remove sorted, disjoint word ranges and their trailing whitespace from the texts."""
        text_indices = self.locate(first)[0]
        text_ends = self.offsets[1:] - _LANE_BYTES
        cut_ends = np.minimum(
            np.append(self.starts, len(self.data))[end], text_ends[text_indices]
        )
        starts = np.sort(np.concatenate([self.offsets[:-1], cut_ends]))
        ends = np.sort(np.concatenate([self.starts[first], text_ends]))
        segments = self._bytes_between(starts, ends)
        list_offsets = counts_to_offsets(
            np.bincount(text_indices, minlength=len(self.counts)) + 1
        )
        segments_by_text = pa.ListArray.from_arrays(
            pa.array(list_offsets, pa.int32()), segments
        )
        return pc.binary_join(segments_by_text, b"").view(pa.string())

    def _bytes_between(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        spans = zip(starts.tolist(), ends.tolist())
        return pa.array(
            [self.data[start:end].tobytes() for start, end in spans], pa.binary()
        )

    def _lanes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read ``sizes`` bytes at each offset in ``starts`` as little-endian integers."""
        strided_view = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return strided_view[starts] & _LANE_MASKS[sizes]


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Flag the bytes of lowercase UTF-8 that are neither whitespace nor common punctuation."""
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    # U+0080 to U+00BF: the no-break space and the Latin-1 symbols.
    symbols = np.flatnonzero(data == 0xC2)
    # U+2000 to U+203F and U+3000 to U+303F: spaces, dashes, quotes and CJK punctuation.
    punct = np.flatnonzero(data - 0xE2 < 2)
    punct = punct[data[punct + 1] == 0x80]
    in_word[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = False
    return in_word
