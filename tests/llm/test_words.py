"""Test vectorized word splitting, hashing and encoding against plain Python."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rxledger.llm.corpus import map_batches
from rxledger.llm.offsets import with_offsets
from rxledger.llm.tokens import CachedWordEncoder
from rxledger.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    token_ids,
    tokenizer,
    split_words,
)
from tests.support import collect_sorted_rows

TEXTS = st.lists(
    st.text("aB \n\t\x00Éßİĳµ😀.,'s", max_size=40) | st.text(), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_hashes_match_reference_split(texts):
    words = Words(pa.array(["before", *texts])[1:])
    expected = [split_words(text) for text in texts]
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings(np.arange(len(words))) == flat_words
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_folded_words_ignore_case_and_punctuation_and_preserve_character_spans():
    text = "“Élan”—VITAL, x2。ok"
    words = Words(pa.array(["é", text]), folded=True)
    word_indices = np.arange(1, len(words))
    assert words.strings(word_indices) == ["élan", "vital", "x2", "ok"]
    spans = zip(*words.character_spans(word_indices, word_indices + 1))
    assert [text[start:end] for start, end in spans] == ["Élan", "VITAL", "x2", "ok"]


@given(TEXTS)
@settings(deadline=None, max_examples=50)
def test_cached_encoder_matches_tokenizer_when_cache_overflows(texts):
    encoder = CachedWordEncoder(tokenizer(), slot_bits=4, max_ids=50)
    for batch in (
        texts,
        [generate_text(1, 200, 30)],
        texts,
        EDGE_CASE_TEXTS[1:8],
        texts,
    ):
        ids, counts = encoder.encode(pa.array(batch))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, counts.cumsum()[:-1])
        ] == list(map(token_ids, batch))


def test_offsets_accumulate_across_partitions(spark):
    df = spark.range(0, 200_000, numPartitions=7).selectExpr(
        "id", "IF(id % 3 = 0, 0, hash(id)) AS k"
    )
    rows = collect_sorted_rows(
        with_offsets(df, ["k", "id"], before=col("id")), "k", "id", "before"
    )
    assert [row[2] for row in rows] == [0, *accumulate(row[1] for row in rows[:-1])]


def test_map_batches_limits_batch_size(spark):
    def get_batch_sizes(batches):
        return ({"size": [batch.nbytes]} for batch in batches)

    texts_df = spark.range(0, 2000, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )
    assert max(
        collect_sorted_rows(map_batches(texts_df, get_batch_sizes, "size long"))
    ) < (5 << 20,)
