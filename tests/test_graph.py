"""Tests for connected components, PageRank and the edit-distance join against brute force."""

from collections import defaultdict
from itertools import combinations, product
from random import Random

import pytest

from rxledger.operators.graph import bipartite_pagerank, connected_components
from rxledger.operators.similarity import find_similar_pairs
from rxledger.tables import Table
from tests.support import assert_same_rows, frame, collect_sorted_rows


def make_input_df(spark, rows, **schema):
    return frame(
        spark, Table("inputs", schema), (dict(zip(schema, row)) for row in rows)
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    chain = rng.sample(range(1500), 1500)
    edges = [*zip(chain, chain[1:]), *((2999, leaf) for leaf in range(2000, 2999))]
    edges += [tuple(rng.sample(range(3000, 3400), 2)) for _ in range(200)] * 2

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    labels_df = connected_components(make_input_df(spark, edges, a="int", b="int"))
    assert collect_sorted_rows(labels_df) == sorted(
        (node, min(component)) for node, component in components.items()
    )


@pytest.mark.parametrize("iterations", [0, 1, 6])
def test_pagerank_with_salted_hubs(spark, iterations):
    rng = Random(1)
    edges = {
        (rng.choice([0, rng.randrange(12)]), rng.randrange(30)) for _ in range(120)
    }
    adjacency = defaultdict(list)
    for company, drug in edges:
        adjacency["company", company].append(("drug", drug))
        adjacency["drug", drug].append(("company", company))
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(scores)
            + 0.85 * sum(scores[n] / len(adjacency[n]) for n in neighbours)
            for node, neighbours in adjacency.items()
        }
    expected = [
        (n[1], len(adjacency[n]), s) for n, s in scores.items() if n[0] == "company"
    ]

    edges_df = make_input_df(spark, edges, company="int", drug="int")
    ranks_df = bipartite_pagerank(
        edges_df, "company", "drug", iterations, edges_per_task=4
    )
    assert_same_rows(ranks_df.collect(), expected)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("crowd", [3, 1000])
def test_find_similar_pairs_returns_exactly_the_pairs_within_two_edits(spark, crowd):
    rng = Random(2)
    names = {
        "".join(letters)
        for size in range(1, 4)
        for letters in product("aé😀", repeat=size)
    }
    for base in ("aaaaaaaaaaaa", "ababab", "vexin hydrochloride"):
        for _ in range(60):
            name = base
            for _ in range(rng.randint(1, 3)):
                pos = rng.randint(0, len(name))
                name = (
                    name[:pos]
                    + rng.choice(["", *"ab😀"])
                    + name[pos + rng.randrange(2) :]
                )
            names.add(name)
    distances = ((a, b, edit_distance(a, b)) for a, b in combinations(sorted(names), 2))

    pairs_df = find_similar_pairs(
        make_input_df(spark, zip(names), name="string"), "name", crowd
    )
    assert collect_sorted_rows(pairs_df, "a.name", "b.name", "distance") == [
        pair for pair in distances if pair[2] <= 2
    ]


def test_long_common_suffix_needs_only_two_passes(spark):
    common_suffix = " hydrochloride extended release" * 40
    rng = Random(3)
    prefixes = sorted({"".join(rng.choices("ABCDEF", k=6)) for _ in range(300)})
    distances = ((a, b, edit_distance(a, b)) for a, b in combinations(prefixes, 2))

    names_df = make_input_df(
        spark, ([prefix + common_suffix] for prefix in prefixes), name="string"
    )
    pairs_df = find_similar_pairs(names_df, "name").selectExpr(
        "left(a.name, 6)", "left(b.name, 6)", "distance"
    )
    assert collect_sorted_rows(pairs_df) == [pair for pair in distances if pair[2] <= 2]
    pass_dirs = {
        path.rpartition("/")[0]
        for path in pairs_df.inputFiles()
        if "/segments-" in path
    }
    assert len(pass_dirs) == 2
