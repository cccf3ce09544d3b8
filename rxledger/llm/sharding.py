"""Split a corpus into shards balanced by byte size, using minimax contiguous partitioning.

Identical texts form a group that is never split across shards. The groups are sorted, a binary
search finds the smallest capacity at which a greedy pass fits them into the shards, and that pass
sets the shard boundaries. Only built-in functions run on the executors.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    from_json,
    lit,
    when,
    zeroifnull,
)

from rxledger.llm.corpus import select_texts, deduplicate_by_doc_id
from rxledger.llm.offsets import with_offsets
from rxledger.operators.joins import skew_aware_join
from rxledger.scratch import materialize

# Groups larger than this fraction of the average shard size are sorted first, largest to smallest.
_HEAVY_SHARE = 1 / 8


def assign_shards(
    docs: DataFrame, num_shards: int, max_probes: int = 1024
) -> DataFrame:
    """Return each document's ``size``, ``text_crc32``, ``shard`` and gapless per-shard ``slot``.

    ``size`` is the text's UTF-8 byte length plus one. Groups are shuffled by sorting on their
    digests, except that large groups come first so that small ones can balance the shards. The
    boundaries minimize the largest shard for that order. Each group is ordered by ``doc_id``.
    ``max_probes`` limits the offsets fetched per boundary per iteration and does not affect the
    result.

    Null text is treated as empty. If there are too few groups, the trailing shards are empty. Rows
    with a null id are ignored, rows are deduplicated by id, and other columns are not read.
    """
    if num_shards < 1 or max_probes < 8:
        raise ValueError("there must be a shard, and at least 8 probes")
    doc_stats = select_texts(docs).selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "unhex(md5(text)) AS digest",
    )
    doc_stats = materialize(doc_stats, "members")
    num_docs, total_bytes = doc_stats.agg(count("*"), zeroifnull(F.sum("size"))).first()
    groups = doc_stats.groupBy("digest").agg(
        F.sum("size").alias("bytes"), count("*").alias("docs")
    )
    large_group_bytes = when(
        col("bytes") > _HEAVY_SHARE * total_bytes / num_shards, col("bytes")
    )
    ranked_groups = with_offsets(
        groups,
        [large_group_bytes.desc_nulls_last(), "digest"],
        rank=lit(1),
        bytes_before=col("bytes"),
        docs_before=col("docs"),
    )
    ranked_groups = materialize(ranked_groups, "groups")
    doc_position_by_offset = {0: 0, total_bytes: num_docs}

    def fetch_offsets(ranks: set[int]) -> dict[int, int]:
        rank_column = explode(from_json(lit(str(sorted(ranks))), "array<long>"))
        requested_ranks = docs.sparkSession.range(1).select(rank_column.alias("rank"))
        rows = (
            ranked_groups.join(broadcast(requested_ranks), "rank")
            .drop("digest")
            .collect()
        )
        doc_position_by_offset.update(
            (row.bytes_before, row.docs_before) for row in rows
        )
        return {row.bytes_before: row.rank for row in rows}

    boundaries = find_minimax_boundaries(
        ranked_groups.count(), total_bytes, num_shards, fetch_offsets, max_probes
    )
    shard_starts = [doc_position_by_offset[offset] for offset in [0, *boundaries[:-1]]]
    ranked_docs = skew_aware_join(
        doc_stats, ranked_groups.select("digest", "rank"), "digest"
    ).drop("digest")
    indexed_docs = with_offsets(ranked_docs, ["rank", "doc_id"], position=lit(1))
    shard = _find_interval(col("position"), shard_starts, 0, len(shard_starts))
    return indexed_docs.withColumn("shard", shard).select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (col("position") - lit(shard_starts)[col("shard")]).alias("slot"),
    )


def write_shards(docs: DataFrame, num_shards: int, output_dir: str) -> None:
    """Write the documents to ``output_dir/shard=N`` as Parquet, sorted by slot.

    Any existing ``shard`` and ``slot`` columns are replaced.
    """
    assignments = assign_shards(docs, num_shards).select("doc_id", "shard", "slot")
    sharded_docs = (
        deduplicate_by_doc_id(docs).drop("shard", "slot").join(assignments, "doc_id")
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def find_minimax_boundaries(
    num_groups: int,
    total_bytes: int,
    num_shards: int,
    fetch_offsets: Callable[[set[int]], Mapping[int, int]],
    max_probes: int,
) -> list[int]:
    """Find each shard's end byte offset, fetching only a sample of the group offsets.

    ``fetch_offsets(ranks)`` maps the start offset of each requested group to its rank. Ranges whose
    offsets have not been fetched are assumed to be splittable anywhere, which can only lower the
    capacity. Ranges containing a shard boundary are sampled more finely until every boundary falls
    on a real group offset. The capacity is then both feasible and a lower bound, so it is optimal.
    """
    rank_by_offset = {0: 0, total_bytes: num_groups}
    while True:
        offsets = sorted(rank_by_offset)
        boundaries = _find_greedy_boundaries(offsets, rank_by_offset, num_shards)
        ranks_to_fetch: set[int] = set()
        for boundary in set(boundaries) - rank_by_offset.keys():
            next_index = bisect_right(offsets, boundary)
            low = rank_by_offset[offsets[next_index - 1]]
            high = rank_by_offset[offsets[next_index]]
            # The next capacity shifts the boundary slightly, so also probe both sides of the range.
            step = max(1, 4 * (high - low) // max_probes)
            middle = (low + high) // 2 // step * step
            radius = max_probes // 2 * step
            ranks_to_fetch.update(
                range(max(middle - radius, 0), min(middle + radius, num_groups), step)
            )
        if not ranks_to_fetch:
            return boundaries
        rank_by_offset.update(fetch_offsets(ranks_to_fetch))


def _find_greedy_boundaries(
    offsets: list[int], rank_by_offset: Mapping[int, int], num_shards: int
) -> list[int]:
    """Return the greedy shard boundaries at the smallest feasible capacity.

    If the first group alone determines that capacity, it gets its own shard and the search is
    repeated for the remaining groups and shards.
    """
    total_bytes = offsets[-1]

    def pack_greedily(start: int, max_shards: int, capacity: int) -> list[int]:
        ends = []
        while len(ends) < max_shards and start < total_bytes:
            start = min(start + capacity, total_bytes)
            index = bisect_right(offsets, start) - 1
            if (
                start < total_bytes
                and rank_by_offset[offsets[index + 1]]
                == rank_by_offset[offsets[index]] + 1
            ):
                start = offsets[index]
            ends.append(start)
        return ends

    boundaries: list[int] = []
    start = 0
    while start < total_bytes:
        remaining_shards = num_shards - len(boundaries)
        capacity = bisect_left(
            range(total_bytes + 1),
            total_bytes,
            key=lambda c: pack_greedily(start, remaining_shards, c)[-1],
        )
        if rank_by_offset.get(start + capacity) != rank_by_offset[start] + 1:
            return boundaries + pack_greedily(start, remaining_shards, capacity)
        start += capacity
        boundaries.append(start)
    return boundaries


def _find_interval(position: Column, starts: list[int], low: int, high: int) -> Column:
    """Build a binary search expression for the interval that contains ``position``.

    It evaluates to the last index ``i`` in ``[low, high)`` with ``starts[i] <= position``.
    """
    if high - low == 1:
        return lit(low)
    middle = (low + high) // 2
    left_branch = when(
        position < starts[middle], _find_interval(position, starts, low, middle)
    )
    return left_branch.otherwise(_find_interval(position, starts, middle, high))
