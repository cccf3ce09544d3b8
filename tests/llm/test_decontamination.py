"""Test seeded alignment against full Smith-Waterman and injected copies of benchmark items."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxledger.llm import decontamination, queries
from rxledger.llm.corpus import read
from tests.llm.support import make_corpus_df, generate_text, table
from tests.support import collect_sorted_rows

WORDS = st.lists(st.integers(0, 3), min_size=1, max_size=20)


@given(WORDS, WORDS)
@settings(deadline=None)
def test_smith_waterman_matches_full_score_matrix(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = scores[i, j] + (2 if a == b else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    actual = decontamination.smith_waterman(np.array(item), np.array(passage))
    assert actual == (scores.max(), scores.max(axis=0).argmax())


def make_benchmark_df(spark, items):
    return table(spark, "item_id long, text string", list(enumerate(items)))


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_detects_edited_copies_and_ignores_incidental_overlaps(spark, block_bytes):
    items = [generate_text("a", 40), generate_text("b", 5), generate_text("c", 400)]
    words = items[0].split()
    long_item_words = items[2].split()
    injected = {
        0: ", ".join(words).upper(),
        1: " ".join("other" if n % 5 == 2 else word for n, word in enumerate(words)),
        2: " ".join([*words[:10], "two", "more", *words[10:25], *words[28:]]),
        3: items[1],
        4: " ".join(long_item_words[100:130]),
        5: " ".join(words[5:15]),
        6: " ".join(reversed(words)),
        7: items[1].rpartition(" ")[0],
    }
    texts = {
        n: f"é {generate_text(n, 90)}\n{copy}. {generate_text(-n - 1, 60)}"
        for n, copy in injected.items()
    }
    leaks_df = decontamination.find_leaks(
        make_corpus_df(spark, texts),
        make_benchmark_df(spark, items),
        block_bytes=block_bytes,
    )
    rows = collect_sorted_rows(leaks_df)
    assert [row[:3] for row in rows] == [
        (0, 0, 80),
        (1, 0, 56),
        (2, 0, 69),
        (3, 1, 10),
        (4, 2, 60),
    ]
    assert all(texts[n][start:end] == injected[n] for n, *_, start, end in rows)


def test_reports_first_match_when_scores_tie(spark):
    item = generate_text("item", 20)
    texts = [f"x {item} {generate_text(0, gap)} {item}" for gap in (0, 3, 500)]
    leaks_df = decontamination.find_leaks(
        make_corpus_df(spark, texts), make_benchmark_df(spark, [item])
    )
    assert (
        collect_sorted_rows(leaks_df, "score", "start", "end")
        == [(40, 2, 2 + len(item))] * 3
    )


def make_random_replacer(probability):
    return lambda n, word, rng: "other" if rng.random() < probability else word


EDITS = {
    **{
        f"{rate:.0%} replaced at random": make_random_replacer(rate)
        for rate in (0.1, 0.2, 0.3)
    },
    "every fourth replaced": lambda n, word, _: "other" if n % 4 == 3 else word,
    "every third replaced": lambda n, word, _: "other" if n % 3 == 2 else word,
    "every third dropped": lambda n, word, _: "" if n % 3 == 2 else word,
    "one added after every second": lambda n, word, _: (
        f"{word} other" if n % 2 else word
    ),
    "one added after each": lambda n, word, _: f"{word} other",
}


def test_recall_against_brute_force_alignment(spark, data_root):
    def encode(text):
        return np.array(
            [word_ids.setdefault(word, len(word_ids)) for word in tokenize(text)]
        )

    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    data_dir = f"{data_root}/sf0.01"
    rng = random.Random(0)
    word_ids = {}
    items = [
        text
        for _, text in collect_sorted_rows(
            read(spark, data_dir, "benchmark"), "item_id", "text"
        )
    ]
    corpus_texts = [
        text
        for _, text in collect_sorted_rows(
            read(spark, data_dir, "documents"), "doc_id", "text"
        )
    ]
    copies = [
        " ".join(edit(n, word, rng) for n, word in enumerate(tokenize(item)))
        for edit, item in product(EDITS.values(), items)
    ]
    contaminated = [
        f"{context[:100]} {copy} {context[-100:]}"
        for copy, context in zip(copies, corpus_texts)
    ]
    pairs = product(enumerate(map(encode, contaminated)), enumerate(map(encode, items)))
    expected = {
        (doc_id, item_id, score)
        for (doc_id, text), (item_id, item) in pairs
        if (score := decontamination.smith_waterman(item, text)[0])
        >= decontamination.MatchCriteria().required_score(len(item))
    }
    leaks_df = decontamination.find_leaks(
        make_corpus_df(spark, contaminated + corpus_texts),
        make_benchmark_df(spark, items),
    )
    actual = set(
        collect_sorted_rows(
            leaks_df.filter(leaks_df.doc_id < len(contaminated)),
            "doc_id",
            "item_id",
            "score",
        )
    )
    assert actual <= expected
    for edit_index, name in enumerate(EDITS):
        expected_for_edit = {
            pair for pair in expected if pair[0] // len(items) == edit_index
        }
        print(f"{name}: {len(expected_for_edit & actual)} of {len(expected_for_edit)}")
        assert len(expected_for_edit & actual) >= 0.9 * len(expected_for_edit) > 0


def test_detects_item_leaked_into_nearly_every_document(spark):
    item = generate_text("item", 30)
    docs_df = make_corpus_df(
        spark, [f"{item} {n}" if n else generate_text(0, 50) for n in range(300)]
    )
    assert collect_sorted_rows(
        decontamination.drop_contaminated(docs_df, make_benchmark_df(spark, [item])),
        "doc_id",
    ) == [(0,)]


def test_benchmark_leaks_finds_every_verbatim_copy(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs, items = (
        read(spark, data_dir, name).collect() for name in ("documents", "benchmark")
    )
    verbatim = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    actual = set(
        collect_sorted_rows(
            queries.benchmark_leaks(spark, data_dir), "doc_id", "item_id"
        )
    )
    assert verbatim and verbatim <= actual and len(actual) < 0.05 * len(docs)
