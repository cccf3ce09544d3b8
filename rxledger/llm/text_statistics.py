"""Per-document length, symbol and repetition statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxledger.llm.arrays import coverage_mask, segment_sums
from rxledger.llm.corpus import Columns, map_texts, select_texts
from rxledger.llm.words import Words, ngram_hashes

# Characters that are more common in markup and spam than in prose.
SYMBOLS = b"#*$%&|<>"

_STATISTICS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long"
)


def compute_text_statistics(docs: DataFrame, window_words: int = 8) -> DataFrame:
    """Compute word, symbol and repetition counts over each document's full text.

    ``n_words`` counts words split on ASCII whitespace, ``word_chars`` the code points in those
    words, and ``n_symbols`` the occurrences of ``SYMBOLS``. ``n_dup_lines`` counts non-blank lines
    that duplicate an earlier line. ``n_repeat_words`` counts words in any window of
    ``window_words`` words that occurs at least twice in the text, including its first occurrence.

    All counts are zero for null or empty text. Rows with a null id are ignored, rows are
    deduplicated by id, and other columns are not read.
    """

    def compute_chunk_statistics(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"])
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        continuation_counts = np.diff(
            np.searchsorted(words.continuation_bytes(), words.offsets)
        )
        return {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "word_chars": segment_sums(words.ends - words.starts, words.bounds)
            - continuation_counts,
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in texts
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
            "n_repeat_words": _count_words_in_repeated_windows(words, window_words),
        }

    return map_texts(select_texts(docs), compute_chunk_statistics, _STATISTICS_SCHEMA)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_words_in_repeated_windows(words: Words, window_words: int) -> np.ndarray:
    starts = words.window_starts(window_words)
    rows = words.locate(starts)[0].astype(np.uint64)
    window_hashes = ngram_hashes(words.hashes(), window_words)[starts] + rows
    _, inverse, counts = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    duplicate_starts = starts[counts[inverse] > 1]
    return segment_sums(
        coverage_mask(duplicate_starts, duplicate_starts + window_words, len(words)),
        words.bounds,
    )
