"""Detect benchmark contamination in training documents, including edited and paraphrased copies.

The rare n-grams of each benchmark item serve as seeds. A seed hit in a document makes the passage
around it a candidate for that item, and a word-level Smith-Waterman alignment scores the pair. Both
sides also use skip-grams, so a copy can be found even if no n consecutive words match.

An n-gram is rare if the corpus frequencies of its words make it unlikely to occur by chance. The
n-gram's own count would be misleading, because it grows with every leaked copy of the item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, octet_length

from rxledger.llm.arrays import index_in, counts_to_parent_indices, concat_ranges
from rxledger.llm.corpus import (
    Columns,
    map_batches,
    map_texts,
    iter_text_chunks,
    select_texts,
    exclude_documents,
)
from rxledger.llm.offsets import with_offsets
from rxledger.llm.words import Words, skip_gram_hashes
from rxledger.scratch import materialize

# Alignment scores per word.
MATCH, MISMATCH, GAP = 2, -1, -1

# Spaced seed patterns: the number of consecutive words between skips, or None for no skips.
_ITEM_RUNS, _TEXT_RUNS = (None, 2), (None, 2, 1)
_PREFILTER_BITS = 22

_LEAKS_SCHEMA = (
    "doc_id long, item_id long, score long, similarity double, start long, end long"
)


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a passage to a benchmark item.

    Seeds have ``seed_words`` words and a probability of at most ``max_chance`` of occurring at a
    given position by chance. Each item's ``min_seeds`` rarest n-grams per pattern are always seeds.
    An alignment must reach ``min_similarity`` times the score of a verbatim copy. Regardless of
    item length, the score of ``ample_words`` matching words is sufficient, and the score of fewer
    than ``scant_words`` is sufficient only if the whole item matches.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    min_seeds: int = 3
    min_similarity: float = 0.5
    scant_words: int = 8
    ample_words: int = 25

    def required_score(self, item_length: int) -> float:
        num_words = min(
            max(self.min_similarity * item_length, self.scant_words), self.ample_words
        )
        return MATCH * min(num_words, item_length)


class _BenchmarkIndex(NamedTuple):
    """Index of a block of benchmark items: concatenated word hashes, and seeds sorted by hash.

    ``sieve`` is a prefilter that rules out non-seed hashes by their leading bits.
    """

    ids: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    sieve: np.ndarray
    seeds: np.ndarray
    seed_items: np.ndarray
    seed_positions: np.ndarray


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return one row per document and matching item of ``benchmark_df`` (``item_id``, ``text``).

    Each row has the best alignment's ``score``, its ``similarity`` (1 for a verbatim copy), and its
    ``start`` and ``end`` offsets in the document, in code points. Matching ignores case and
    punctuation. Ties between alignments are broken by earliest end, then shortest length.
    Items are broadcast in blocks of ``block_bytes`` of text, plus at most one item. Each block
    requires two scans of the corpus, which is never shuffled, so no seed can become a hot key.

    Null texts, empty texts and items shorter than a seed never match. Rows with a null id are
    dropped, documents and items are deduplicated by id, and other columns are not read.
    """
    texts_df = select_texts(docs_df)
    items_df = select_texts(benchmark_df.select(col("item_id").alias("doc_id"), "text"))
    items_df = with_offsets(
        items_df, ["doc_id"], before=octet_length("text").cast("long")
    )
    items_df = materialize(
        items_df.withColumn("block", expr(f"before DIV {block_bytes}")), "items"
    )
    block_ids = sorted(
        row.block for row in items_df.select("block").distinct().collect()
    )
    if not block_ids:
        return docs_df.sparkSession.createDataFrame([], _LEAKS_SCHEMA)
    leak_dfs = (
        _find_block_leaks(texts_df, items_df.filter(col("block") == n), criteria)
        for n in block_ids
    )
    return reduce(DataFrame.union, leak_dfs)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Drop documents that contain a copy of any benchmark item, preserving all columns."""
    return exclude_documents(docs_df, find_leaks(docs_df, benchmark_df, criteria))


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the best local alignment's score and exclusive end offset in ``passage``, in words."""
    gaps = GAP * np.arange(len(passage) + 1)
    row, best = np.zeros((2, len(passage) + 1), np.int64)
    for word in item:
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        # The gap penalty is linear, so a running maximum evaluates all gap lengths at once.
        row = np.maximum.accumulate(np.maximum(row, 0) - gaps) + gaps
        np.maximum(best, row, out=best)
    return int(best.max()), int(best.argmax())


def _find_block_leaks(
    docs_df: DataFrame, block_df: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    sc = docs_df.sparkSession.sparkContext
    broadcast_index = sc.broadcast(
        tuple(_build_benchmark_index(docs_df, block_df, criteria))
    )

    def align(chunk: pa.RecordBatch) -> Columns:
        index = _BenchmarkIndex(*broadcast_index.value)
        words = Words(chunk["text"], folded=True)
        hashes = words.hashes()
        best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, item_idx, start, end in _iter_candidate_passages(
            words, hashes, index, criteria.seed_words
        ):
            item = index.words[index.bounds[item_idx] : index.bounds[item_idx + 1]]
            min_score, passage_words = criteria.required_score(len(item)), set(
                hashes[start:end].tolist()
            )
            if MATCH * sum(word in passage_words for word in item.tolist()) < min_score:
                continue
            score, length = smith_waterman(item, hashes[start:end])
            if score >= min_score and score > best_matches.get((row, item_idx), [0])[0]:
                end = start + length
                _, length = smith_waterman(item[::-1], hashes[start:end][::-1])
                best_matches[row, item_idx] = score, end - length, end
        matches = np.array(
            [(*pair, *match) for pair, match in best_matches.items()], np.int64
        )
        rows, item_idxs, scores, word_starts, ends = matches.reshape(-1, 5).T
        starts, ends = words.character_spans(word_starts, ends)
        return {
            "doc_id": chunk["doc_id"].take(rows),
            "item_id": index.ids[item_idxs],
            "score": scores,
            "similarity": scores
            / (MATCH * (index.bounds[item_idxs + 1] - index.bounds[item_idxs])),
            "start": starts,
            "end": ends,
        }

    leaks_df = materialize(map_texts(docs_df, align, _LEAKS_SCHEMA), "leaks")
    broadcast_index.destroy()
    return leaks_df


def _build_benchmark_index(
    docs_df: DataFrame, block_df: DataFrame, criteria: MatchCriteria
) -> _BenchmarkIndex:
    ids, texts = zip(*block_df.select("doc_id", "text").collect())
    words = Words(pa.array(texts), folded=True)
    hashes = words.hashes()
    vocab, word_ids = np.unique(hashes, return_inverse=True)
    word_log_probs = np.log(_compute_word_frequencies(docs_df, vocab))[word_ids]

    seeds = []
    for run_length in _ITEM_RUNS:
        offsets = _spaced_seed_offsets(criteria.seed_words, run_length)
        starts = words.window_starts(offsets[-1] + 1)
        log_probs = sum(word_log_probs[starts + n] for n in offsets)
        item_idxs = words.locate(starts)[0]
        is_seed = log_probs <= np.log(criteria.max_chance)
        rarity_order = np.lexsort((log_probs, item_idxs))
        is_seed[
            rarity_order[concat_ranges(0, np.bincount(item_idxs)) < criteria.min_seeds]
        ] = True
        seeds.append(
            (starts[is_seed], skip_gram_hashes(hashes, offsets)[starts[is_seed]])
        )
    starts, ngram_hashes = map(np.concatenate, zip(*seeds))
    order = np.argsort(ngram_hashes)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[_leading_bits(ngram_hashes)] = True
    locations = words.locate(starts[order])
    return _BenchmarkIndex(
        np.array(ids), hashes, words.bounds, prefilter, ngram_hashes[order], *locations
    )


def _spaced_seed_offsets(size: int, run_length: int | None) -> list[int]:
    """Return the word offsets of an n-gram that skips one word after every ``run_length`` words."""
    return [i + i // (run_length or size) for i in range(size)]


def _leading_bits(ngram_hashes: np.ndarray) -> np.ndarray:
    return (ngram_hashes >> (64 - _PREFILTER_BITS)).view(np.int64)


def _compute_word_frequencies(docs_df: DataFrame, vocab: np.ndarray) -> np.ndarray:
    """Compute the relative corpus frequency of each hashed word, with add-one smoothing."""
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocab)
    num_bins = len(vocab) + 1

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(num_bins, np.int64)
        for text in (batch["text"] for batch in batches):
            hashes = [
                Words(text[chunk], folded=True).hashes()
                for chunk in iter_text_chunks(text)
            ]
            counts += np.bincount(
                index_in(np.concatenate(hashes), broadcast_vocab.value),
                minlength=num_bins,
            )
        yield {"kind": np.flatnonzero(counts), "n": counts[counts > 0]}

    counts_df = map_batches(docs_df.select("text"), count_words, "kind long, n long")
    totals = np.ones(num_bins)
    for word_id, count in counts_df.groupBy("kind").sum("n").collect():
        totals[word_id] += count
    broadcast_vocab.destroy()
    return totals[:-1] / totals.sum()


def _iter_candidate_passages(
    words: Words, hashes: np.ndarray, index: _BenchmarkIndex, seed_words: int
) -> Iterator[tuple[int, int, int, int]]:
    """Iterate over ``(row, item index, start word, end word)`` for the passages around seed hits.

    A passage is the span a verbatim copy would occupy, padded by the item's length on each side.
    Overlapping passages for the same item are merged.
    """
    candidates = []
    for run_length in _TEXT_RUNS:
        offsets = _spaced_seed_offsets(seed_words, run_length)
        ngram_hashes = skip_gram_hashes(hashes, offsets)
        starts = np.flatnonzero(index.sieve.take(_leading_bits(ngram_hashes)))
        starts = starts[
            starts + offsets[-1] < words.bounds[words.locate(starts)[0] + 1]
        ]
        candidates.append((starts, ngram_hashes[starts]))
    starts, ngram_hashes = map(np.concatenate, zip(*candidates))
    first_hits = np.searchsorted(index.seeds, ngram_hashes)
    hit_counts = np.searchsorted(index.seeds, ngram_hashes, side="right") - first_hits
    seed_idxs = concat_ranges(first_hits, hit_counts)
    hit_starts = starts[counts_to_parent_indices(hit_counts)]

    rows, item_idxs = words.locate(hit_starts)[0], index.seed_items[seed_idxs]
    length = index.bounds[item_idxs + 1] - index.bounds[item_idxs]
    copy_start = hit_starts - index.seed_positions[seed_idxs]
    start = np.maximum(copy_start - length, words.bounds[rows])
    end = np.minimum(copy_start + 2 * length, words.bounds[rows + 1])
    order = np.lexsort((copy_start, rows, item_idxs))
    rows, item_idxs, start, end = (
        rows[order],
        item_idxs[order],
        start[order],
        end[order],
    )
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (item_idxs[1:] != item_idxs[:-1]) | (start[1:] >= end[:-1])
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    return zip(
        *(
            x.tolist()
            for x in (
                rows[is_first],
                item_idxs[is_first],
                start[is_first],
                end[is_last],
            )
        )
    )
