"""Test histogram-based token statistics against direct aggregation over all documents."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from rxledger.llm import token_counts
from rxledger.llm.queries import load_word_vocabulary
from rxledger.llm.tokens import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    generate_text,
    token_ids,
)
from tests.support import collect_sorted_rows

TEXTS = [*EDGE_CASE_TEXTS, *(generate_text(n % 30, n % 30) for n in range(70))]


@pytest.fixture(scope="module")
def lengths():
    return np.array([len(token_ids(text)) for text in TEXTS])


@pytest.fixture(scope="module")
def histogram(spark):
    return token_counts.length_histogram(
        token_counts.token_lengths(make_corpus_df(spark, TEXTS), load_word_vocabulary())
    )


def test_histogram_aggregates_match_numpy_for_each_length(histogram, lengths):
    assert collect_sorted_rows(histogram) == [
        (
            n,
            sum(lengths == n),
            sum(lengths >= n),
            sum(lengths[lengths >= n]),
            sum(lengths <= n) / len(lengths),
            sum(np.minimum(lengths, n)),
            len(lengths),
            sum(lengths),
        )
        for n in np.unique(lengths)
    ]


def test_quantiles_are_exact(histogram, lengths):
    probabilities = [0, 0.25, 0.5, 0.99, 1]
    expected = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert collect_sorted_rows(
        token_counts.length_quantiles(histogram, probabilities)
    ) == list(zip(probabilities, expected))


def test_truncated_totals_support_arbitrary_context_limits(histogram, lengths):
    limits = [0, 1, 17, 500, 10**10]
    assert collect_sorted_rows(token_counts.truncated_totals(histogram, limits)) == [
        (
            n,
            sum(lengths > n),
            sum(np.minimum(lengths, n)),
            sum(np.maximum(lengths - n, 0)),
        )
        for n in limits
    ]


def test_empty_histogram_returns_null_quantiles_and_zero_totals(histogram):
    assert collect_sorted_rows(
        token_counts.length_quantiles(histogram.limit(0), [0.5])
    ) == [(0.5, None)]
    assert collect_sorted_rows(
        token_counts.truncated_totals(histogram.limit(0), [8])
    ) == [(8, 0, 0, 0)]


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference_tokenizer = Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True
    lengths_df = token_counts.token_lengths(
        make_corpus_df(spark, TEXTS), Vocabulary(path, literal_specials=True)
    )
    assert collect_by_doc_id(lengths_df, "length") == {
        doc_id: len(reference_tokenizer.encode(text or ""))
        for doc_id, text in enumerate(TEXTS)
    }
