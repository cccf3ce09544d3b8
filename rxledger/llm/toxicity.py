"""Tag toxic spans with a conditional random field and score documents from its marginals.

The tagger is trained on token labels. When only document labels are available, ``label_tokens``
derives weak token labels: words and stems that are significantly overrepresented in toxic documents
are tagged as toxic in those documents. There is no built-in word list.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    log,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rxledger.llm.arrays import (
    counts_to_offsets,
    index_in,
    counts_to_parent_indices,
    concat_ranges,
    runs,
    build_struct_lists,
    segment_sums,
)
from rxledger.llm.corpus import (
    Columns,
    map_batches,
    map_texts,
    iter_text_chunks,
    select_texts,
    exclude_documents,
)
from rxledger.llm.crf import ChainCrf, fit_crf
from rxledger.llm.words import Words, mix64, ngram_hashes
from rxledger.scratch import materialize

_STEM_BYTES = (4, 5, 6, 7)
_SNIPPET_WORDS = 16
_NEAR_DUPLICATE_HASHES = 3
_MAX_VOTES = 3
_COUNT_CHUNK_BYTES = 2 << 20
# A cue is tagged only if its evidence exceeds this fraction of the maximum in its document.
_RELATIVE_EVIDENCE = 0.1


class ToxicityModel(NamedTuple):
    """A CRF tagger and the logistic weights that map its marginals to a document score."""

    tagger: ChainCrf
    calibration: np.ndarray


def train(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> ToxicityModel:
    """Fit a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``max_documents`` are sampled by id hash. Null labels are ignored, and conflicting
    labels resolve to toxic. Unless both classes are present, every document scores roughly the
    toxic base rate, or near zero if there are no examples at all.
    """
    sample = _sample_labelled_documents(select_texts(docs), labels, max_documents)
    tagger = fit_tagger(label_tokens(sample))
    tagged = _tag_documents(sample, ToxicityModel(tagger, np.zeros(3))).join(
        sample.drop("text"), "doc_id"
    )
    rows = sorted(tagged.select("toxic_words", "n_words", "toxic").collect())
    toxic_words, n_words, targets = np.array(rows, np.float64).reshape(-1, 3).T
    return ToxicityModel(
        tagger, _fit_logistic(_extract_document_features(toxic_words, n_words), targets)
    )


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``score`` (0 to 1), ``n_words``, ``toxic_words`` and ``spans``.

    ``toxic_words`` is the sum of the marginals. A span is a run of words with marginals above 0.5,
    with its ``start`` and ``end`` in code points and its mean ``probability``. Scores use the full
    text and no other input, and no shuffle is required.

    Null or empty text scores like any text with no toxic words. Rows with a null id are dropped,
    documents are deduplicated by id, and other columns are not read.
    """
    return _tag_documents(select_texts(docs), model)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    toxic_ids = (
        score_documents(docs, model).filter(col("score") >= threshold).select("doc_id")
    )
    return exclude_documents(docs, materialize(toxic_ids, "toxic"))


def fit_tagger(snippets: DataFrame, max_snippets: int = 6000) -> ChainCrf:
    """Fit the tagger on ``text`` snippets whose ``tags`` hold one boolean per normalized word.

    Sampling is by hash, stratified by whether a snippet has a toxic tag. At most ``max_snippets``
    per class are collected, weighted by the inverse of the class's sampling rate.
    """
    snippets = snippets.select(
        "text", "tags", array_contains("tags", True).alias("marked")
    )
    snippets = materialize(snippets.dropna(), "snippets")
    texts, tags, sample_weights = [""], [[]], [0.0]
    for is_positive, count in sorted(snippets.groupBy("marked").count().collect()):
        stratum = snippets.filter(col("marked") == is_positive).orderBy(
            xxhash64("text", "tags")
        )
        sample = stratum.limit(max_snippets).collect()
        texts += [row.text for row in sample]
        tags += [row.tags for row in sample]
        sample_weights += [count / len(sample)] * len(sample)
    words = Words(pa.array(texts), folded=True)
    if words.counts.tolist() != [len(snippet_tags) for snippet_tags in tags]:
        raise ValueError("every snippet needs exactly one tag per word")
    flat_tags = np.array([tag for snippet_tags in tags for tag in snippet_tags], bool)
    return fit_crf(
        _extract_token_features(words),
        flat_tags,
        words.bounds,
        np.array(sample_weights),
    )


def label_tokens(labelled_docs: DataFrame, min_evidence: float = 7.0) -> DataFrame:
    """Split documents with a boolean ``toxic`` label into snippets and tag their words.

    A cue is a word or stem that occurs mostly in toxic documents, with a log-likelihood ratio of at
    least ``min_evidence`` against the base rate. Each toxic document is joined to all of its cues.
    """

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"], folded=True)
        features = _extract_token_features(words)
        doc_idx = counts_to_parent_indices(words.counts)
        _, unique_idx = np.unique(features + doc_idx.view(np.uint64), return_index=True)
        return {
            "doc_id": chunk["doc_id"].take(np.tile(doc_idx, len(features))[unique_idx]),
            "cue": features.ravel()[unique_idx].view(np.int64),
        }

    def tag_cues(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"], folded=True)
        cues = chunk["cues"].flatten()
        cue_hashes = cues.field("cue").to_numpy().view(np.uint64)
        cue_evidence = np.append(cues.field("evidence").to_numpy(), 0.0)
        features = _extract_token_features(words)
        doc_idx = counts_to_parent_indices(words.counts)
        word_evidence = (
            cue_evidence[index_in(features.ravel(), cue_hashes)]
            .reshape(features.shape)
            .max(axis=0)
        )
        max_evidence = np.zeros(len(chunk))
        np.maximum.at(max_evidence, doc_idx, word_evidence)
        tags = word_evidence > _RELATIVE_EVIDENCE * max_evidence[doc_idx]
        tags &= chunk["toxic"].to_numpy(zero_copy_only=False)[doc_idx]
        bounds = np.append(
            np.flatnonzero(concat_ranges(0, words.counts) % _SNIPPET_WORDS == 0),
            len(words),
        )
        return {
            "text": words.passages(bounds[:-1], bounds[1:]),
            "tags": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), tags),
        }

    candidates = map_texts(
        labelled_docs.filter("toxic"), extract_features, "doc_id long, cue long"
    )
    doc_cues = candidates.join(
        materialize(_find_cues(labelled_docs, min_evidence), "cues"), "cue"
    )
    doc_cues = doc_cues.groupBy("doc_id").agg(
        collect_list(struct("cue", "evidence")).alias("cues")
    )
    docs_with_cues = labelled_docs.join(doc_cues, "doc_id", "left")
    return map_texts(docs_with_cues, tag_cues, "text string, tags array<boolean>")


def _extract_token_features(words: Words) -> np.ndarray:
    """Return a matrix of word and stem hashes, with one column per word."""
    stems = (
        mix64(words.prefixes(size) | np.uint64(size << 56)) for size in _STEM_BYTES
    )
    return np.stack([words.hashes(), *stems])


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample labelled documents and remove near-duplicates with MinHash.

    Repeated copies of one toxic page would otherwise make all its rare words look like cues.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(col("toxic").cast("int")) > 0).alias("toxic")
    )
    matched_labels = doc_labels.dropna().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = broadcast(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    sample = materialize(docs.join(sampled_labels, "doc_id"), "labelled")

    def compute_minhashes(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"], folded=True)
        trigrams = ngram_hashes(words.hashes(), 3)[words.window_starts(3)]
        rows = np.flatnonzero(words.counts >= 3)
        starts = counts_to_offsets(words.counts[rows] - 2)[:-1]
        minhashes = [
            np.minimum.reduceat(mix64(trigrams + n), starts)
            for n in range(_NEAR_DUPLICATE_HASHES)
        ]
        return {
            "doc_id": chunk["doc_id"].take(np.tile(rows, _NEAR_DUPLICATE_HASHES)),
            "family": np.concatenate(minhashes).view(np.int64),
        }

    buckets = map_texts(sample, compute_minhashes, "doc_id long, family long").groupBy(
        "family"
    )
    duplicate_ids = array_remove(collect_list("doc_id"), F.min("doc_id"))
    duplicates = buckets.agg(duplicate_ids.alias("ids")).select(
        explode("ids").alias("doc_id")
    )
    return sample.join(
        broadcast(materialize(duplicates, "copies")), "doc_id", "left_anti"
    )


def _find_cues(labelled_docs: DataFrame, min_evidence: float) -> DataFrame:
    """Return each ``cue`` whose log-likelihood ratio (``evidence``) reaches ``min_evidence``."""

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in iter_text_chunks(batch["text"], _COUNT_CHUNK_BYTES):
                yield from _count_votes(batch[row_slice])

    n_docs, n_toxic = labelled_docs.agg(F.count("*"), count_if("toxic")).first()
    base_rate = (n_toxic + 0.5) / (n_docs + 1)
    vote_counts = map_batches(
        labelled_docs, count_votes, "cue long, toxic_votes int, votes int"
    )
    toxic_votes = F.sum("toxic_votes")
    votes = F.sum("votes")
    evidence = sum(
        zeroifnull(count * log(count / (votes * rate)))
        for count, rate in (
            (toxic_votes, base_rate),
            (votes - toxic_votes, 1 - base_rate),
        )
    )
    is_mostly_toxic = toxic_votes / votes >= (1 + base_rate) / 2
    scored_cues = vote_counts.groupBy("cue").agg(
        when(is_mostly_toxic, evidence).alias("evidence")
    )
    return scored_cues.filter(col("evidence") >= min_evidence)


def _count_votes(chunk: pa.RecordBatch) -> Iterator[Columns]:
    """Yield total and toxic vote counts for each word and stem.

    Within a document, a word counts once and a stem once per distinct word, up to ``_MAX_VOTES``.
    """
    words = Words(chunk["text"], folded=True)
    features = _extract_token_features(words)
    doc_idx = counts_to_parent_indices(words.counts).view(np.uint64)
    _, unique_idx = np.unique(features[0] + doc_idx, return_index=True)
    doc_idx = doc_idx[unique_idx]
    is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[doc_idx]
    for feature in features[:, unique_idx]:
        _, first_idx, word_counts = np.unique(
            feature + doc_idx, return_index=True, return_counts=True
        )
        cues, inverse = np.unique(feature[first_idx], return_inverse=True)
        votes = np.minimum(word_counts, _MAX_VOTES)
        yield {
            "cue": cues.view(np.int64),
            "toxic_votes": np.bincount(inverse, votes * is_toxic[first_idx]).astype(
                np.int32
            ),
            "votes": np.bincount(inverse, votes).astype(np.int32),
        }


def _tag_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tuple(model.tagger))
    calibration = model.calibration

    def tag_spans(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"], folded=True)
        marginals = ChainCrf(*broadcast_tagger.value).marginals(
            _extract_token_features(words), words.bounds
        )
        toxic_words = segment_sums(marginals, words.bounds)
        is_toxic = marginals > 0.5
        starts, ends = runs(is_toxic, words.bounds)
        char_starts, char_ends = words.character_spans(starts, ends)
        mean_probs = segment_sums(
            marginals[is_toxic], counts_to_offsets(ends - starts)
        ) / (ends - starts)
        rows = words.locate(starts)[0]
        return {
            "doc_id": chunk["doc_id"],
            "score": _sigmoid(
                _extract_document_features(toxic_words, words.counts) @ calibration
            ),
            "n_words": words.counts,
            "toxic_words": toxic_words,
            "spans": build_struct_lists(
                rows,
                len(chunk),
                start=char_starts,
                end=char_ends,
                probability=mean_probs,
            ),
        }

    spans_type = "array<struct<start long, end long, probability double>>"
    schema = f"doc_id long, score double, n_words long, toxic_words double, spans {spans_type}"
    return map_texts(docs, tag_spans, schema)


def _extract_document_features(
    toxic_words: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Return an intercept and the log-scaled toxic word count and percentage.

    The percentage is smoothed toward zero for very short texts.
    """
    percentage = 100 * toxic_words / (n_words + 50)
    return np.column_stack(
        [np.ones(len(n_words)), np.log1p(toxic_words), np.log1p(percentage)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression with Newton's method.

    A weak prior assumes that a text without toxic words is rarely toxic.
    """
    prior = np.array([-3.0, 0, 0])
    precision = np.diag([0.3, 1.0, 0.1])
    weights = np.zeros(3)
    for _ in range(100):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (labels - predicted) - precision @ (weights - prior)
        hessian = (features.T * predicted * (1 - predicted)) @ features + precision
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return weights
