"""Test seed-and-extend substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from rxledger.llm import queries, sql, substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows


def reference_removals(texts, window_size):
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = [
            tuple(words[n : n + window_size])
            for n in range(len(words) - window_size + 1)
        ]
        starts = [n for n, window in enumerate(windows) if window in seen]
        removed[doc_id] = {n + offset for n in starts for offset in range(window_size)}
        seen.update(windows)
    return removed


def generate_overlapping_texts(seed, vocab_size):
    """Generate texts from fragments of a few sources, so anchors recur in many contexts."""
    rng = random.Random(seed)
    sources = [generate_text(n, 60, vocab_size).split() for n in range(4)]

    def sample_fragment():
        start = rng.randrange(60)
        return " ".join(rng.choice(sources)[start : start + rng.randrange(25)])

    texts = [
        "\n".join(sample_fragment() for _ in range(rng.randrange(7)))
        for _ in range(150)
    ]
    long_text = generate_text(seed, 3000, vocab_size)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text[:9000]} edited {long_text[9000:]}",
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "size, seed_words, vocabulary",
    [(13, 6, 5000), (13, 6, 2), (5, 1, 12), (4, 4, 6), (20, 3, 40)],
)
def test_removes_exactly_the_repeated_windows(spark, size, seed_words, vocabulary):
    assert_matches_reference(
        spark, generate_overlapping_texts(size, vocabulary), size, seed_words
    )


def test_handles_multi_section_texts_with_seeds_on_every_diagonal(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_SECTION_WORDS", 2048)
    repetitive = generate_text(0, 20_000, 3)
    varied = generate_text(1, 20_000)
    texts = [
        repetitive,
        generate_text(2, 20_000, 3),
        varied,
        f"{varied[50_000:]} {varied[:50_000]}",
    ]
    assert_matches_reference(spark, dict(enumerate(texts)), 13, 6)


@pytest.mark.parametrize("period", ["0", "a b c d e f g"])
def test_periodic_text_match_count_is_bounded_by_period_length(spark, period):
    periodic_text = f"{period} " * (1_000_000 // len(period.split()))
    docs_df = make_corpus_df(
        spark, [f"x {periodic_text}y", f"z {periodic_text}z", f"{period} " * 20]
    )
    assert substrings.find_repeats(docs_df).count() <= 2 * len(period.split()) + 2
    deduplicated = collect_by_doc_id(substrings.remove_repeats(docs_df), "text")
    assert deduplicated == {0: f"x {periodic_text}y", 1: "z z", 2: ""}


def assert_matches_reference(spark, texts, window_size, seed_words):
    expected = reference_removals(texts, window_size)
    rows = substrings.remove_repeats(
        make_corpus_df(spark, texts).repartition(5), window_size, seed_words
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words, removed_indices = split_words(texts[row.doc_id]), expected[row.doc_id]
        assert {n for span in row.removed for n in range(*span)} == removed_indices
        assert (row.n_words, row.n_removed) == (len(words), len(removed_indices))
        assert split_words(row.text) == [
            word for n, word in enumerate(words) if n not in removed_indices
        ]
        assert removed_indices or row.text == (texts[row.doc_id] or "")


def test_extends_matches_in_both_directions(spark):
    shared = generate_text(0, 70)
    texts = [f"a b c {shared} d", f"e {shared} f g", f"{shared} h"]
    matches_df = substrings.find_repeats(make_corpus_df(spark, texts))
    columns = "doc_id", "start", "length", "source_id", "source_start"
    assert collect_sorted_rows(matches_df, *columns) == [
        (1, 1, 70, 0, 3),
        (2, 0, 70, 0, 3),
    ]


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c", " x\t\ty\na  b c \n z\n"]
    assert (
        collect_by_doc_id(
            substrings.remove_repeats(make_corpus_df(spark, texts), 3, 2), "text"
        )[1]
        == " x\t\ty\nz\n"
    )


def test_shared_passage_yields_one_match_per_duplicate(spark):
    texts = [f"first{n} {generate_text(0, 40)} last{n}" for n in range(3000)]
    matches_df = substrings.find_repeats(make_corpus_df(spark, texts).repartition(6))
    assert collect_sorted_rows(matches_df, "doc_id", "source_id", "length") == [
        (n, 0, 40) for n in range(1, 3000)
    ]


def test_repeated_passages_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    expected = connect_duckdb(data_dir).sql(sql.REPEATED_PASSAGES).fetchall()
    assert_same_rows(queries.repeated_passages(spark, data_dir).collect(), expected)
