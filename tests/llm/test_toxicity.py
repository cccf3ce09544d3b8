"""Test the CRF against brute-force enumeration, and toxicity scores against held-out labels."""

from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from rxledger.llm import crf, queries, toxicity
from rxledger.llm.arrays import counts_to_offsets
from rxledger.llm.corpus import read
from rxledger.llm.words import Words
from tests.llm.support import collect_by_doc_id, make_corpus_df, generate_text, table


def brute_force_marginals(scores, coupling):
    taggings = np.array(list(product([0, 1], repeat=len(scores))))
    pairs = taggings * np.pad(taggings, [(0, 0), (1, 0)])[:, :-1]
    weights = np.exp(taggings @ scores + coupling * pairs.sum(axis=1))
    return np.array([weights @ taggings, weights @ pairs]) / weights.sum()


@given(
    st.lists(st.lists(st.floats(-12, 12), max_size=9), min_size=1, max_size=4),
    st.floats(-6, 6),
)
@settings(deadline=None)
def test_marginals_match_brute_force(sequences, coupling):
    offsets = counts_to_offsets(np.array(list(map(len, sequences))))
    marginals = np.array(
        crf.forward_backward(np.array(sum(sequences, [])), coupling, offsets)
    )
    for scores, (start, end) in zip(sequences, pairwise(offsets)):
        if scores:
            assert marginals[:, start:end] == pytest.approx(
                brute_force_marginals(scores, coupling)
            )


def test_fit_converges_to_stationary_point_of_brute_force_objective():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 3, (30, 4))
    sample_weights = rng.uniform(0.5, 2, 30)
    tags = rng.random((30, 4)) < np.array([0.1, 0.3, 0.9])[features]
    taggings = np.array(list(product([0, 1], repeat=4)))

    def objective(parameters):
        weights, (bias, coupling) = parameters[:3], parameters[3:]
        scores = bias + weights[features]
        gold_scores = (scores * tags).sum(axis=1) + coupling * (
            tags[:, 1:] & tags[:, :-1]
        ).sum(axis=1)
        path_scores = scores @ taggings.T + coupling * (
            taggings[:, 1:] * taggings[:, :-1]
        ).sum(axis=1)
        log_likelihood = sample_weights @ (
            gold_scores - np.log(np.exp(path_scores).sum(axis=1))
        )
        return log_likelihood - 0.3 / 2 * (weights @ weights + coupling**2)

    offsets = np.arange(0, 121, 4)
    model = crf.fit_crf(
        features.reshape(1, -1), tags.ravel(), offsets, sample_weights, 0.3, 3000
    )
    fitted = np.append(model.weights, [model.bias, model.coupling])
    gradient = [
        (objective(fitted + h) - objective(fitted - h)) / 2e-5 for h in 1e-5 * np.eye(5)
    ]
    assert gradient == pytest.approx([0] * 5, abs=1e-4)


def test_document_score_is_consistent_with_brute_force_marginals(spark):
    # Nonsense words stand in for toxic terms.
    weights = {"blorf": 4.0, "snarg": 1.5}
    word_hashes = Words(pa.array(list(weights))).hashes()
    tagger = crf.ChainCrf(word_hashes, np.array(list(weights.values())), -2.0, 0.7)
    texts = ["you blorf snarg of a snarg", "nothing here", "blorf"]
    model = toxicity.ToxicityModel(tagger, np.array([-3.0, 2.0, 0.5]))
    scores = collect_by_doc_id(
        toxicity.score_documents(make_corpus_df(spark, texts), model), "score"
    )
    for doc_id, words in enumerate(map(str.split, texts)):
        toxic_count = brute_force_marginals(
            [weights.get(word, 0) - 2 for word in words], 0.7
        )[0].sum()
        odds = (
            np.exp(-3)
            * (1 + toxic_count) ** 2
            * (1 + 100 * toxic_count / (len(words) + 50)) ** 0.5
        )
        assert scores[doc_id] == pytest.approx(odds / (1 + odds))


def test_forward_backward_is_stable_on_long_chain_with_extreme_scores():
    scores = np.tile([500.0, 500.0, -500.0], 100_000)
    marginals, _ = crf.forward_backward(scores, 8.0, np.array([0, len(scores)]))
    assert np.array_equal(marginals > 0.5, scores > 0)


def test_tagger_learns_context_dependent_tags_from_labelled_spans(spark):
    # Synthetic toxic terms: "blorf" is always toxic, and "head" only directly after it.
    toxic_examples = [
        (
            f"{generate_text(n, 3)} blorf head {generate_text(-n, 1)}",
            [False] * 3 + [True, True, False],
        )
        for n in range(99)
    ]
    benign_examples = [
        (f"{generate_text(n, 3)} head {generate_text(-n, 1)}", [False] * 5)
        for n in range(99, 300)
    ]
    tagger = toxicity.fit_tagger(
        table(
            spark, "text string, tags array<boolean>", toxic_examples + benign_examples
        )
    )
    texts = ["Où? You BLORF head, mind your head."]
    model = toxicity.ToxicityModel(tagger, np.zeros(3))
    [span] = collect_by_doc_id(
        toxicity.score_documents(make_corpus_df(spark, texts), model), "spans"
    )[0]
    assert texts[0][span.start : span.end] == "BLORF head" and span.probability > 0.8


@pytest.fixture(scope="module")
def labelled(spark):
    # Every fifth document contains synthetic toxic terms; one of those has 40 near-duplicates.
    texts = [
        f"{generate_text(n, 40)} {'' if n % 5 else 'blorf and snarg'} {generate_text(-n, 20)}"
        for n in range(300)
    ]
    texts += [f"copy {n} of a harmless lighthouse {texts[0]}" for n in range(40)]
    labels = [(n, int("blorf" in text)) for n, text in enumerate(texts)]
    docs_df = make_corpus_df(spark, texts)
    labels = table(spark, "doc_id long, toxic int", labels)
    return docs_df, labels, queries.train_toxicity_model(docs_df, labels)


def test_learns_toxic_terms_from_document_labels_without_overfitting_duplicates(
    spark, labelled
):
    texts = [
        f"{generate_text('x', 30)} Snarg, blorf!",
        "a copy of a harmless lighthouse",
        "",
        None,
        generate_text("y", 9000),
    ]
    scores = collect_by_doc_id(
        toxicity.score_documents(make_corpus_df(spark, texts), labelled[2]), "score"
    )
    assert scores.pop(0) > 0.7 and all(0 < score < 0.1 for score in scores.values())


def test_held_out_labels_do_not_leak_into_training(labelled):
    docs_df, labels_df, model = labelled
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    retrained_model = queries.train_toxicity_model(
        docs_df, labels_df.withColumn("toxic", flipped_label)
    )
    assert retrained_model.tagger.weights == pytest.approx(model.tagger.weights)
    assert retrained_model.calibration == pytest.approx(model.calibration)


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = collect_by_doc_id(read(spark, data_dir, "labels"), "toxic")
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    tp, fn, fp = (held_out.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)])
    assert tp > 0.9 * (tp + fn) and tp > 0.9 * (tp + fp)
