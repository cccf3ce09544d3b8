"""Bin-pack documents into training sequences: pair large pieces, then best-fit the small ones.

Pieces of equal length are interchangeable, so the plan is computed from a length histogram, which
has at most ``capacity`` entries regardless of corpus size. The pieces are ranked by length in
parallel, and each placement is looked up by rank. The result matches packing the whole corpus
sequentially, with no space wasted at partition boundaries.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from rxledger.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from rxledger.llm.corpus import Columns, map_texts, select_texts
from rxledger.llm.offsets import with_offsets
from rxledger.llm.tokens import Vocabulary, as_binary
from rxledger.scratch import materialize


class BinAllocation(NamedTuple):
    """Consecutive bins that each hold ``per_bin`` pieces of one length, starting at ``offset``."""

    length: int
    first_bin: int
    bins: int
    per_bin: int
    offset: int


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize documents and split them into pieces every ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, its ``start`` in the document, ``length`` and the token ``ids``
    as little-endian uint32 values. A null or empty text produces only the vocabulary's end token,
    or no piece if there is no end token. Rows with a null id are dropped, documents are
    deduplicated by id, and other columns are not read.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encode = vocabulary.encoder(docs.sparkSession)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, token_counts = encode(batch["text"])
        piece_counts = -(-token_counts // capacity)
        row_idx = counts_to_parent_indices(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        lengths = np.minimum(token_counts[row_idx] - piece_idx * capacity, capacity)
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": piece_idx,
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": as_binary(token_ids.astype("<u4", copy=False), lengths),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(select_texts(docs), split_batch, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to the output of ``tokenize_and_split``.

    Existing columns with these names are replaced, and all others are preserved. Ties in length are
    broken by ``doc_id`` and ``piece``, so the result does not depend on the partitioning.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan = np.array(sorted(plan_bins(counts, capacity)), np.int64).reshape(
        -1, len(BinAllocation._fields)
    )
    broadcast_plan = pieces.sparkSession.sparkContext.broadcast(plan)

    def lookup_placement(rank: pa.Array) -> pa.Array:
        allocations = BinAllocation(*broadcast_plan.value.T)
        first_ranks = counts_to_offsets(allocations.bins * allocations.per_bin)
        plan_idx = np.searchsorted(first_ranks, rank.to_numpy(), side="right") - 1
        bin_idx, slot_idx = divmod(
            rank.to_numpy() - first_ranks[plan_idx], allocations.per_bin[plan_idx]
        )
        sequence_id = allocations.first_bin[plan_idx] + bin_idx
        offset = allocations.offset[plan_idx] + slot_idx * allocations.length[plan_idx]
        return pa.StructArray.from_arrays(
            [sequence_id, offset], ["sequence_id", "offset"]
        )

    order_by = ["length", "doc_id", "piece"]
    ranked = with_offsets(pieces.select(*order_by), order_by, rank=lit(1))
    placements = ranked.withColumn(
        "at", arrow_udf(lookup_placement, "sequence_id long, offset long")("rank")
    )
    return pieces.join(
        placements.select("doc_id", "piece", "at.*"), ["doc_id", "piece"]
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and, for attention masks, ordered ``pieces``."""
    piece_struct = struct("offset", "length", "doc_id", "piece", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece_struct)).alias("all")
    )
    return grouped.select(
        "sequence_id",
        aggregate("all.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        transform("all", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinAllocation]:
    """Compute a bin-packing plan for ``counts[length]`` pieces of each length.

    A bin holds at most two pieces longer than a third of its capacity, so those are paired first.
    The remaining pieces are placed using best-fit decreasing.
    """
    allocations: list[BinAllocation] = []
    # Sorted ranges of bins with equal free space, as (free space, first bin, bin count).
    free_ranges: list[tuple[int, int, int]] = []
    next_bin = 0
    large_counts = {
        length: count for length, count in counts.items() if 3 * length > capacity
    }
    for first_length, second_length, num_bins in _pair_large_pieces(
        large_counts, capacity
    ):
        allocations.append(BinAllocation(first_length, next_bin, num_bins, 1, 0))
        if second_length:
            allocations.append(
                BinAllocation(second_length, next_bin, num_bins, 1, first_length)
            )
        insort(
            free_ranges, (capacity - first_length - second_length, next_bin, num_bins)
        )
        next_bin += num_bins
    insort(free_ranges, (capacity, next_bin, sum(counts.values())))

    for length in sorted(counts.keys() - large_counts.keys(), reverse=True):
        remaining = counts[length]
        while remaining:
            free_space, first_bin, available_bins = free_ranges.pop(
                bisect_left(free_ranges, (length,))
            )
            # The selected bin remains the best fit until it has no room for another such piece.
            per_bin = min(free_space // length, remaining)
            num_bins = min(available_bins, remaining // per_bin)
            allocations.append(
                BinAllocation(
                    length, first_bin, num_bins, per_bin, capacity - free_space
                )
            )
            remaining -= num_bins * per_bin
            insort(free_ranges, (free_space - per_bin * length, first_bin, num_bins))
            if num_bins < available_bins:
                insort(
                    free_ranges,
                    (free_space, first_bin + num_bins, available_bins - num_bins),
                )
    return allocations


def _pair_large_pieces(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int, int]]:
    """Greedily pair the longest remaining piece with the longest one that fits in the same bin.

    Yields (first length, second length or 0 if unpaired, bin count).
    """
    remaining, lengths = dict(counts), sorted(counts)
    while lengths:
        first_length = lengths[-1]
        num_candidates = bisect_right(
            lengths,
            capacity - first_length,
            hi=len(lengths) - (remaining[first_length] == 1),
        )
        second_length = lengths[num_candidates - 1] if num_candidates else 0
        pair_lengths = (
            [first_length, second_length] if second_length else [first_length]
        )
        num_bins = min(
            remaining[length] // pair_lengths.count(length) for length in pair_lengths
        )
        yield first_length, second_length, num_bins
        for length in pair_lengths:
            remaining[length] -= num_bins
            if not remaining[length]:
                lengths.remove(length)
