"""Cosine nearest-neighbour search using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes every vector to one bit per random hyperplane and stores the hashes in a sorted
array, so vectors that share a prefix form a contiguous range. The search finds a query's longest
matching prefix by binary search, then ascends all trees in lockstep, scoring the candidates that
each shorter prefix adds. It stops once any vector closer than the k-th best would have been visited
with high probability (Aumüller et al., 2019), so recall does not degrade as the table grows.

The index is hash-partitioned by id into segments, and the queries into blocks. A shallow first pass
over a few trees gives each query a lower bound on its neighbours' similarity. The second pass starts
every segment from that bound, so a segment with no neighbours is pruned after a binary search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rxledger.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from rxledger.llm.corpus import slice_by_size
from rxledger.llm.vectors import as_matrix, filter_finite_vectors, vector_dimensions
from rxledger.scratch import materialize

# A key is a one-byte tree index followed by the hash bits.
_HASH_BITS = 56
_FIRST_ASCENT_TREES = 24
_FIRST_ASCENT_RECALL = 0.3
_HASH_BATCH_SIZE = 128
_PAIRS_PER_BATCH = 1 << 21
_ENTRIES_PER_BATCH = 1 << 16
# Treat cosines this close as equal, since summation order affects floating-point rounding.
_ROUNDING_TOLERANCE = 1e-12
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest settings. More ``trees`` cost more hashing but leave fewer candidates to score.

    A task holds about ``segment_rows`` indexed vectors and ``block_rows`` queries at a time.
    """

    trees: int = 128
    segment_rows: int = 16_384
    block_rows: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.trees <= 255 or min(self.segment_rows, self.block_rows) < 1:
            raise ValueError(
                "a forest has 1 to 255 trees, and segments and blocks need rows"
            )

    def hyperplanes(self, dimension: int) -> np.ndarray:
        """Return random hyperplanes, one column per bit of each tree, identical across segments."""
        rng = np.random.default_rng([self.seed, dimension])
        return rng.standard_normal((dimension, self.trees * _HASH_BITS), np.float32)


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours in ``embeddings``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``. Every row is indexed, and each true neighbour is found with
    probability at least ``recall``. The score is the exact cosine similarity, with ties broken by
    the smaller id. A query never matches its own id, and gets all other rows if there are fewer
    than ``k``.

    Rows are dropped if the id is null or the vector is null, empty, zero, or has a null or
    non-finite element. Rows are deduplicated by id, keeping the greatest vector. Only vectors of
    the same dimension are compared. Identical vectors are spread across segments and scored once
    per segment. Other columns are not read, and the result is empty if either input is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    tiles = _SearchTiles(embeddings, queries, forest)
    valid_queries = tiles.asking

    def run_search_pass(
        bounded_queries: DataFrame, config: ForestConfig, target_recall: float
    ) -> DataFrame:
        def search_segment(segment: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_segment(segment, query_block, config, k, target_recall)

        return tiles.best(bounded_queries, search_segment, k)

    small_forest = replace(forest, trees=min(forest.trees, _FIRST_ASCENT_TREES))
    first_pass = run_search_pass(
        valid_queries.selectExpr("*", "double(NULL) AS bound"),
        small_forest,
        _FIRST_ASCENT_RECALL,
    )
    bounds = first_pass.where(f"rank = {k}").selectExpr(
        "query_id AS vec_id", "score AS bound"
    )
    return run_search_pass(
        valid_queries.join(materialize(bounds, "bounds"), "vec_id", "left"),
        forest,
        recall,
    )


def measure_recall(
    results: DataFrame,
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Compare ``find_nearest_neighbours`` results with a brute-force search for ``queries``.

    Returns each ``query_id`` with its number of true ``neighbours`` (at most ``k``) and the number
    of ``hits`` in ``results``. A vector tied with a true neighbour counts as a hit. Every query is
    scored against all ``embeddings``, using the segment and block sizes of ``forest``. Invalid and
    duplicate rows are handled as in the search, and queries with no candidates are omitted.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def scan_segment(segment: pa.Table, query_block: pa.Table) -> pa.Table:
        return _brute_force_segment(segment, query_block, k)

    tiles = _SearchTiles(embeddings, queries, forest)
    exact = tiles.best(tiles.asking, scan_segment, k).groupBy("query_id")
    exact = exact.agg(count("*").alias("neighbours"), F.min("score").alias("bound"))
    retrieved = (
        results.where(f"rank <= {k}").select("query_id", "vec_id", "score").distinct()
    )
    hits = count_if(col("score") >= col("bound") - _ROUNDING_TOLERANCE).alias("hits")
    return (
        exact.join(retrieved, "query_id", "left")
        .groupBy("query_id", "neighbours")
        .agg(hits)
    )


class _SearchTiles:
    """The cross product of query blocks and index segments, with one tile per pair."""

    def __init__(self, embeddings: DataFrame, queries: DataFrame, forest: ForestConfig):
        indexed = _prepare_vectors(embeddings)
        self.asking = _prepare_vectors(queries)
        num_segments = max(-(-indexed.count() // forest.segment_rows), 1)
        num_blocks = max(-(-self.asking.count() // forest.block_rows), 1)
        self._held = indexed.withColumns(
            {
                "segment": _hash_bucket(num_segments),
                "block": _explode_buckets(num_blocks),
            }
        )
        self._visits = {
            "segment": _explode_buckets(num_segments),
            "block": _hash_bucket(num_blocks),
        }

    def best(
        self,
        queries: DataFrame,
        search: Callable[[pa.Table, pa.Table], pa.Table],
        k: int,
    ) -> DataFrame:
        """Run ``search`` on every tile and return the top ``k`` results per query."""
        query_groups = queries.withColumns(self._visits).groupBy("segment", "block")
        tiles = self._held.groupBy("segment", "block").cogroup(query_groups)
        candidates = tiles.applyInArrow(search, from_arrow_schema(_NEIGHBOURS_SCHEMA))
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score").where(
            f"rank <= {k}"
        )


class SegmentIndex:
    """An LSH forest over a segment's unit vectors. Equal vectors share a leaf that lists their ids.

    A directory maps each short prefix to its offset in the sorted arrays, with about one entry per
    leaf. It resolves the upper tree levels directly and narrows the binary search for deeper ones.
    """

    def __init__(self, ids: np.ndarray, unit_vectors: np.ndarray, forest: ForestConfig):
        self._planes = forest.hyperplanes(unit_vectors.shape[1])
        self._trees = forest.trees
        _, unique_idx, leaf_idx, counts = np.unique_all(
            unit_vectors.view(f"V{unit_vectors[0].nbytes}").ravel()
        )
        self._leaves = unit_vectors[unique_idx]
        self._rough_leaves = self._leaves.astype(np.float32)
        self._ids = ids[np.lexsort((ids, leaf_idx))]
        self._id_bounds = counts_to_offsets(counts)
        keys = np.ascontiguousarray(self._hash(self._leaves).T)
        order = np.argsort(keys, axis=1)
        self._keys = np.take_along_axis(keys, order, axis=1).ravel()
        self._leaf_at = order.astype(np.int32).ravel()
        directory_bits = len(unique_idx).bit_length()
        self._unlisted_bits = np.uint64(_HASH_BITS - directory_bits)
        prefixes = (self._keys >> self._unlisted_bits).view(np.int64)
        sizes = np.bincount(prefixes, minlength=self._trees << directory_bits)
        self._directory = counts_to_offsets(sizes).astype(np.int32)
        self.scored_pairs = 0

    def search(
        self,
        ids: np.ndarray,
        unit_vectors: np.ndarray,
        bounds: np.ndarray,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query indices, ids, scores) for each query's top ``k`` at or above its bound."""
        keys = self._hash(unit_vectors)
        bounds = bounds.copy()
        low = self._find(keys)
        high = low.copy()
        active = np.arange(len(unit_vectors))
        visited = np.zeros(len(unit_vectors) * len(self._leaves), bool)
        top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        while True:
            depth = self._longest_prefix_outside(
                keys[active], low[active], high[active]
            )
            below_target = self._miss_chance(bounds[active], depth + 1) >= 1 - recall
            active = active[below_target & (depth >= 0)]
            depth = depth[below_target & (depth >= 0)]
            if not len(active):
                return top_k

            next_low, next_high = self._prefix_ranges(keys[active], depth)
            starts = np.hstack([next_low, high[active]])
            ends = np.hstack([low[active], next_high])
            low[active], high[active] = next_low, next_high
            query_idx, leaf_idx = self._meet(visited, active, starts, ends)
            query_idx, leaf_idx = self._screen(
                unit_vectors, query_idx, leaf_idx, bounds
            )
            scores = self._cosines(unit_vectors, query_idx, leaf_idx)

            meets_bound = scores >= bounds[query_idx]
            candidates = self._members(
                query_idx[meets_bound],
                leaf_idx[meets_bound],
                scores[meets_bound],
                ids,
                k,
            )
            top_k, is_kth = _top_k_per_query(
                *map(np.concatenate, zip(top_k, candidates)), k
            )
            bounds[top_k[0][is_kth]] = top_k[2][is_kth]

    def _hash(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's key in each tree."""
        keys = np.empty((len(unit_vectors), self._trees, 8), np.uint8)
        keys[:, :, 0] = np.arange(self._trees)
        for start in range(0, len(unit_vectors), _HASH_BATCH_SIZE):
            batch = slice(start, start + _HASH_BATCH_SIZE)
            sign_bits = np.packbits(
                unit_vectors[batch].astype(np.float32) @ self._planes > 0, axis=1
            )
            keys[batch, :, 1:] = sign_bits.reshape(len(sign_bits), self._trees, -1)
        return keys.view(">u8")[:, :, 0].astype(np.uint64)

    def _longest_prefix_outside(
        self, keys: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each query's longest prefix match outside its ranges in bits; negative if none."""
        sentinel = np.iinfo(np.uint64).max
        left_xor = np.where(
            low > 0, keys ^ self._keys.take(low - 1, mode="clip"), sentinel
        )
        right_xor = np.where(
            high < len(self._keys), keys ^ self._keys.take(high, mode="clip"), sentinel
        )
        powers = np.uint64(1) << np.arange(_HASH_BITS + 1, dtype=np.uint64)
        return _HASH_BITS - np.searchsorted(
            powers, np.minimum(left_xor, right_xor).min(axis=1), "right"
        )

    def _prefix_ranges(
        self, keys: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        suffix_mask = ((1 << (_HASH_BITS - depth)) - 1).astype(np.uint64)[:, None]
        return self._find(keys & ~suffix_mask), self._find(
            (keys | suffix_mask) + np.uint64(1)
        )

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's leftmost insertion point in the sorted arrays."""
        targets = keys.ravel()
        prefixes = targets >> self._unlisted_bits
        low = self._directory.take(prefixes.view(np.int64))
        pending = np.flatnonzero(prefixes << self._unlisted_bits != targets)
        high = self._directory.take(prefixes[pending].view(np.int64) + 1)
        while (unresolved := low[pending] < high).any():
            pending = pending[unresolved]
            high = high[unresolved]
            middle = low[pending] + (high - low[pending]) // 2
            is_smaller = self._keys[middle] < targets[pending]
            low[pending[is_smaller]], high = middle[is_smaller] + 1, np.where(
                is_smaller, high, middle
            )
        return low.reshape(keys.shape)

    def _miss_chance(self, cosines: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Return the probability of no ``depth``-bit prefix match in any tree, for each cosine."""
        collision_prob = 1 - np.arccos(cosines.clip(-1, 1)) / np.pi
        return (
            1 - np.where(depth > _HASH_BITS, 0, collision_prob**depth)
        ) ** self._trees

    def _meet(
        self,
        visited: np.ndarray,
        query_idx: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Mark leaves in each query's ranges as visited and return the new (query, leaf) pairs."""
        query_offsets = np.repeat(query_idx * len(self._leaves), starts.shape[1])
        starts, sizes, new_pairs = starts.ravel(), (ends - starts).ravel(), []
        for batch in slice_by_size(sizes, _PAIRS_PER_BATCH // 8):
            leaf_idx = self._leaf_at[concat_ranges(starts[batch], sizes[batch])]
            pairs = np.repeat(query_offsets[batch], sizes[batch]) + leaf_idx
            pairs = np.sort(pairs[~visited[pairs]])
            new_pairs.append(pairs[np.diff(pairs, prepend=-1) > 0])
            visited[new_pairs[-1]] = True
        return np.divmod(np.concatenate(new_pairs), len(self._leaves))

    def _screen(
        self,
        unit_vectors: np.ndarray,
        query_idx: np.ndarray,
        leaf_idx: np.ndarray,
        bounds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep pairs whose float32 score meets the bound, allowing for worst-case rounding."""
        vectors_f32 = unit_vectors.astype(np.float32)
        scores = np.empty(len(query_idx), np.float32)
        for batch in _pair_slices(len(query_idx), unit_vectors.shape[1]):
            operands = self._rough_leaves.take(
                leaf_idx[batch], axis=0
            ), vectors_f32.take(query_idx[batch], axis=0)
            np.einsum("ij,ij->i", *operands, out=scores[batch])
        self.scored_pairs += len(query_idx)
        max_error = (unit_vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)
        is_candidate = scores >= (bounds - max_error)[query_idx]
        return query_idx[is_candidate], leaf_idx[is_candidate]

    def _cosines(
        self, unit_vectors: np.ndarray, query_idx: np.ndarray, leaf_idx: np.ndarray
    ) -> np.ndarray:
        # Avoid matrix multiplication: its rounding depends on position, so identical vectors in
        # different segments would get different scores.
        scores = np.empty(len(query_idx))
        for batch in _pair_slices(len(query_idx), unit_vectors.shape[1]):
            products = self._leaves.take(leaf_idx[batch], axis=0)
            products *= unit_vectors.take(query_idx[batch], axis=0)
            products.sum(axis=1, out=scores[batch])
        return scores

    def _members(
        self,
        query_idx: np.ndarray,
        leaf_idx: np.ndarray,
        scores: np.ndarray,
        query_ids: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand scored leaves to vector ids, excluding self-matches.

        Ids in a leaf have the same score, so only the first ``k`` other than the query's can rank.
        """
        counts = np.minimum(
            self._id_bounds[leaf_idx + 1] - self._id_bounds[leaf_idx], k + 1
        )
        pair_idx = counts_to_parent_indices(counts)
        ids = self._ids[concat_ranges(self._id_bounds[leaf_idx], counts)]
        not_self = ids != query_ids[query_idx[pair_idx]]
        return query_idx[pair_idx[not_self]], ids[not_self], scores[pair_idx[not_self]]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize non-zero rows to unit length, pre-scaling by a power of two to avoid overflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _pair_slices(num_pairs: int, dimension: int) -> list[slice]:
    batch_size = max(_ENTRIES_PER_BATCH // dimension, 1)
    return [
        slice(start, start + batch_size) for start in range(0, num_pairs, batch_size)
    ]


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    finite_vectors = filter_finite_vectors(embeddings).where(isnotnull("vec_id"))
    nonzero_vectors = finite_vectors.where(exists("vector", lambda x: x != 0))
    return materialize(
        nonzero_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")),
        "vectors",
    )


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _search_segment(
    segment: pa.Table,
    query_block: pa.Table,
    forest: ForestConfig,
    k: int,
    recall: float,
) -> pa.Table:
    query_vectors = query_block["vector"].combine_chunks()
    query_ids = query_block["vec_id"].to_numpy()
    bounds = query_block["bound"].fill_null(-np.inf).to_numpy()
    results = []
    for ids, vectors, query_rows in _group_by_dimension(segment, query_vectors):
        index = SegmentIndex(ids, vectors, forest)
        for batch in slice_by_size(
            np.full(len(query_rows), len(vectors) + 8 * forest.trees), _PAIRS_PER_BATCH
        ):
            batch_rows = query_rows[batch]
            unit_queries = l2_normalize(
                as_matrix(query_vectors, batch_rows, vectors.shape[1])
            )
            query_idx, *neighbours = index.search(
                query_ids[batch_rows], unit_queries, bounds[batch_rows], k, recall
            )
            results.append(
                pa.record_batch(
                    [query_ids[batch_rows][query_idx], *neighbours],
                    schema=_NEIGHBOURS_SCHEMA,
                )
            )
    return pa.Table.from_batches(results, _NEIGHBOURS_SCHEMA)


def _brute_force_segment(segment: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    """Find candidates for each query's top ``k`` by brute force, breaking ties arbitrarily."""
    query_vectors = query_block["vector"].combine_chunks()
    query_ids = query_block["vec_id"].to_numpy()
    results = []
    for ids, vectors, query_rows in _group_by_dimension(segment, query_vectors):
        num_candidates = min(k + 1, len(vectors))
        for batch in slice_by_size(
            np.full(len(query_rows), len(vectors)), _PAIRS_PER_BATCH
        ):
            scores = (
                l2_normalize(
                    as_matrix(query_vectors, query_rows[batch], vectors.shape[1])
                )
                @ vectors.T
            )
            top_idx = np.argpartition(scores, -num_candidates, axis=1)[
                :, -num_candidates:
            ]
            query_idx, candidate_idx = np.nonzero(
                ids[top_idx] != query_ids[query_rows[batch], None]
            )
            vector_idx = top_idx[query_idx, candidate_idx]
            columns = [
                query_ids[query_rows[batch][query_idx]],
                ids[vector_idx],
                scores[query_idx, vector_idx],
            ]
            results.append(pa.record_batch(columns, schema=_NEIGHBOURS_SCHEMA))
    return pa.Table.from_batches(results, _NEIGHBOURS_SCHEMA)


def _group_by_dimension(
    segment: pa.Table, query_vectors: pa.ListArray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (vector ids, unit vectors, query row indices) for each dimension in both inputs."""
    vectors = segment["vector"].combine_chunks()
    ids = segment["vec_id"].to_numpy()
    for dimension in np.intersect1d(
        vector_dimensions(vectors), vector_dimensions(query_vectors)
    ).tolist():
        vector_idx = np.flatnonzero(vector_dimensions(vectors) == dimension)
        unit_vectors = l2_normalize(as_matrix(vectors, vector_idx, dimension))
        yield ids[vector_idx], unit_vectors, np.flatnonzero(
            vector_dimensions(query_vectors) == dimension
        )


def _top_k_per_query(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """Return the top ``k`` results per query and a mask of those ranked ``k``-th."""
    ranks = concat_ranges(1, np.bincount(query_idx))
    top_idx = np.lexsort((ids, -scores, query_idx))[ranks <= k]
    return (query_idx[top_idx], ids[top_idx], scores[top_idx]), ranks[ranks <= k] == k
