"""Test LSH prefix forest nearest-neighbour search against brute-force search."""

import numpy as np
import pytest

from rxledger.llm.corpus import read
from rxledger.llm.prefix_forest import (
    ForestConfig,
    SegmentIndex,
    measure_recall,
    find_nearest_neighbours,
    l2_normalize,
)
from rxledger.llm.queries import nearest_embeddings
from tests.llm.support import make_embeddings_df
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows

SMALL_BLOCK_FOREST = ForestConfig(trees=16, segment_rows=40, block_rows=7)


def exact_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    norms = np.linalg.norm(matrix, axis=1)
    neighbours = []
    for query_id in query_ids:
        query = np.array(vectors[query_id], np.float64)
        scores = (matrix * query).sum(axis=1) / (norms * np.linalg.norm(query))
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        neighbours += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def compute_recall(actual, exact):
    return len(
        {(q, v) for q, _, v, _ in actual} & {(q, v) for q, _, v, _ in exact}
    ) / len(exact)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_nearest_embeddings_recall_and_scores(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    vectors = dict(
        read(spark, data_dir, "embeddings").select("vec_id", "embedding").collect()
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    result_df = nearest_embeddings(spark, data_dir)
    actual = collect_sorted_rows(result_df)
    exact = exact_neighbours(vectors, query_ids, 5)
    assert [row[:2] for row in actual] == sorted(row[:2] for row in exact)
    assert compute_recall(actual, exact) >= 0.9
    cosines = {
        (q, v): score for q, _, v, score in exact_neighbours(vectors, query_ids, 100)
    }
    assert all(
        score == pytest.approx(cosines[q, v], abs=1e-14) for q, _, v, score in actual
    )
    assert "Cartesian" not in get_executed_plan(
        result_df
    ) and "NestedLoop" not in get_executed_plan(result_df)


def test_full_recall_search_is_exact_across_segments_and_blocks(spark):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(150, 9)).tolist()))
    embeddings_df = make_embeddings_df(spark, vectors)
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id < 20"), 4, 1.0, SMALL_BLOCK_FOREST
    )
    assert_same_rows(neighbours_df.collect(), exact_neighbours(vectors, range(20), 4))


def test_measure_recall_matches_brute_force_for_low_recall_search(spark):
    vectors = dict(enumerate(np.random.default_rng(6).normal(size=(400, 24)).tolist()))
    embeddings_df = make_embeddings_df(spark, vectors)
    queries_df = embeddings_df.filter("vec_id < 20")
    neighbours_df = find_nearest_neighbours(
        embeddings_df, queries_df, 5, 0.2, ForestConfig(2)
    ).filter("query_id != 3")
    pairs = set(collect_sorted_rows(neighbours_df, "query_id", "vec_id"))
    hits = [
        q for q, _, v, _ in exact_neighbours(vectors, range(20), 5) if (q, v) in pairs
    ]
    assert 0 < len(hits) < 95
    recall_df = measure_recall(
        neighbours_df.union(neighbours_df),
        embeddings_df,
        queries_df,
        5,
        SMALL_BLOCK_FOREST,
    )
    assert collect_sorted_rows(recall_df) == [
        (query_id, 5, hits.count(query_id)) for query_id in range(20)
    ]


def test_measure_recall_counts_ties_as_hits_and_skips_invalid_vectors(spark):
    vectors = dict.fromkeys(range(9), [0.1, 0.7]) | {9: None, 10: [0.0, 0.0], 11: [1.0]}
    embeddings_df = make_embeddings_df(spark, vectors | {12: [1.0] * 3, 13: [-1.0] * 3})
    neighbours_df = find_nearest_neighbours(embeddings_df, embeddings_df, 2)
    expected = [(query_id, 2, 2) for query_id in range(9)] + [(12, 1, 1), (13, 1, 1)]
    assert (
        collect_sorted_rows(
            measure_recall(neighbours_df, embeddings_df, embeddings_df, 2)
        )
        == expected
    )
    assert measure_recall(
        neighbours_df, embeddings_df.limit(0), embeddings_df
    ).isEmpty()


def test_clustered_vectors_reach_high_recall_with_few_comparisons():
    rng = np.random.default_rng(2)
    centroids = np.repeat(rng.normal(size=(800, 32)), 10, axis=0)
    unit_vectors = l2_normalize(centroids + 0.3 * rng.normal(size=centroids.shape))
    ids = np.arange(8000)
    segment = SegmentIndex(ids, unit_vectors, ForestConfig())
    query_ids = ids[::100]
    query_indices, neighbour_ids, _ = segment.search(
        query_ids, unit_vectors[query_ids], np.full(80, -np.inf), 5, 0.95
    )
    exact = exact_neighbours(dict(enumerate(unit_vectors)), query_ids.tolist(), 5)
    assert (
        compute_recall(
            [(query_ids[q], 0, v, 0) for q, v in zip(query_indices, neighbour_ids)],
            exact,
        )
        >= 0.95
    )
    assert segment.scored_pairs < 0.01 * 80 * 8000


@pytest.mark.parametrize(
    "trees, rows, spread", [(1, 1, 1), (255, 40, 1), (8, 3000, 0.01)]
)
def test_prefix_ranges_match_binary_search(trees, rows, spread):
    unit_vectors = l2_normalize(
        1 + spread * np.random.default_rng(4).normal(size=(rows + 20, 5))
    )
    segment = SegmentIndex(np.arange(rows), unit_vectors[:rows], ForestConfig(trees))
    keys = segment._hash(unit_vectors[rows - 1 :])
    for depth in range(57):
        suffix_mask = np.uint64((1 << (56 - depth)) - 1)
        low, high = segment._prefix_ranges(keys, np.full(len(keys), depth))
        assert (low == np.searchsorted(segment._keys, keys & ~suffix_mask)).all()
        assert (
            high == np.searchsorted(segment._keys, keys | suffix_mask, "right")
        ).all()


def test_ranking_is_exact_for_cosine_differences_below_float32_precision():
    rng = np.random.default_rng(5)
    unit_vectors = l2_normalize(
        rng.normal(size=300) + 1e-9 * rng.normal(size=(500, 300))
    )
    queries = l2_normalize(rng.normal(size=(10, 300)))
    exact_scores = np.array([(unit_vectors * query).sum(axis=1) for query in queries])
    segment = SegmentIndex(np.arange(500), unit_vectors, ForestConfig(8))
    fifth_best = np.sort(exact_scores)[:, -5]
    _, neighbour_ids, _ = segment.search(np.full(10, -1), queries, fifth_best, 5, 1.0)
    assert neighbour_ids.tolist() == np.argsort(-exact_scores)[:, :5].ravel().tolist()


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors = dict(enumerate(np.random.default_rng(3).normal(size=(300, 6)).tolist()))
    vectors |= dict.fromkeys(range(0, 300, 3), vectors[0])
    embeddings_df = make_embeddings_df(spark, vectors)
    neighbours_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id IN (3, 297)"),
        3,
        forest=SMALL_BLOCK_FOREST,
    )
    assert [row[2] for row in collect_sorted_rows(neighbours_df)] == [0, 6, 9, 0, 3, 6]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    # Synthetic invalid vectors: null, empty, zero-norm, or with null or non-finite elements.
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(0, [1e300, 0.0]), (1, [-1e-300, 0.0]), (2, [0.0, 1.0]), (2, [0.0, 1.0])]
    rows += [
        (2, [-1.0, 1.0]),
        (None, [1.0, 0.0]),
        (3, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, 4),
    ]
    embeddings_df = make_embeddings_df(spark, rows).selectExpr(
        "*", "1 AS vector", "2 AS score", "3 AS segment"
    )
    assert collect_sorted_rows(
        find_nearest_neighbours(embeddings_df, embeddings_df)
    ) == [
        (0, 1, 2, 0.0),
        (0, 2, 1, -1.0),
        (1, 1, 2, 0.0),
        (1, 2, 0, -1.0),
        (2, 1, 0, 0.0),
        (2, 2, 1, 0.0),
    ]


def test_empty_embeddings_or_queries_return_no_rows(spark):
    embeddings_df = make_embeddings_df(spark, {0: [1.0], 1: [2.0]})
    assert find_nearest_neighbours(embeddings_df.limit(0), embeddings_df).isEmpty()
    assert find_nearest_neighbours(embeddings_df, embeddings_df.limit(0)).isEmpty()
