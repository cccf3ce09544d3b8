"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random

import pytest
from xxhash import xxh64_intdigest

from rxledger.llm import queries, simhash
from rxledger.llm.corpus import read
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    generate_text,
    table,
    split_words,
)
from tests.support import collect_sorted_rows


def plain_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def make_fingerprints_df(spark, fingerprints):
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    return table(spark, "node long, fingerprint long", signed_rows)


def test_fingerprints_match_reference_on_edge_cases(spark):
    actual = collect_by_doc_id(
        simhash.compute_simhashes(make_corpus_df(spark, EDGE_CASE_TEXTS)), "fingerprint"
    )
    assert [actual[n] % 2**64 for n in sorted(actual)] == list(
        map(plain_fingerprint, EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 6])
def test_finds_all_pairs_within_hamming_distance(spark, distance):
    rng, values = random.Random(distance), set()
    for _ in range(700):
        base = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), distance + rng.choice([0, 0, 1]))
        values |= {base, base ^ sum(1 << bit for bit in flipped_bits)}
    fingerprints = dict(enumerate(values))
    edges = set(
        collect_sorted_rows(
            simhash.find_near_duplicate_edges(
                make_fingerprints_df(spark, fingerprints), distance, 8192
            )
        )
    )
    assert edges == {
        (a, b) for a, b in brute_force_close_pairs(fingerprints, distance) if a < b
    }


def test_tiling_skewed_bucket_preserves_connected_components(spark):
    rng, values = random.Random(0), set()
    for _ in range(200):
        high_bits = rng.getrandbits(32)
        values |= {
            high_bits << 32,
            (high_bits ^ sum(1 << n for n in rng.sample(range(32), 2))) << 32 | 4,
        }
    fingerprints = dict(enumerate(values))
    edges = collect_sorted_rows(
        simhash.find_near_duplicate_edges(
            make_fingerprints_df(spark, fingerprints), 3, tile_rows=30
        )
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, brute_force_close_pairs(fingerprints, 3)
    )


def test_dense_cluster_edge_count_is_linear_in_size(spark):
    fingerprints = dict(enumerate(range(2048)))
    edges = collect_sorted_rows(
        simhash.find_near_duplicate_edges(
            make_fingerprints_df(spark, fingerprints), 3, 8192
        )
    )
    assert set(reference_connected_components(fingerprints, edges).values()) == {0}
    assert len(edges) < 34 * len(fingerprints)


def test_near_duplicate_groups_match_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    fingerprints = {
        n: plain_fingerprint(text)
        for n, text in collect_by_doc_id(
            read(spark, data_dir, "documents"), "text"
        ).items()
    }
    components = reference_connected_components(
        fingerprints, brute_force_close_pairs(fingerprints, 3)
    )
    actual = collect_sorted_rows(queries.near_duplicate_groups(spark, data_dir))
    assert actual == sorted(
        (n, f"{fingerprints[n]:016x}", components[n]) for n in fingerprints
    )


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    long_text = generate_text(1, 3000)
    texts = {
        9: long_text,
        4: long_text.upper() + " more",
        6: generate_text(2, 50),
        7: None,
        8: " ",
        5: long_text,
    }
    assert sorted(
        collect_by_doc_id(
            simhash.drop_near_duplicates(make_corpus_df(spark, texts)), "text"
        )
    ) == [4, 6, 7]
