"""Test the Feistel permutation and the write/read round trip of binary token shards."""

from types import SimpleNamespace
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rxledger.llm import token_shards
from rxledger.llm.feistel import FeistelPermutation
from rxledger.llm.queries import training_order_index, load_word_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, generate_text, token_ids
from tests.support import collect_sorted_rows

EOS_TOKEN_ID = 49407
TEXTS = [*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(40))]


@given(st.integers(0, 1100), st.text(max_size=5))
@settings(deadline=None)
def test_permutation_is_bijective_and_round_trips(size, key):
    permutation = FeistelPermutation(size, key)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == indices.tolist()
    assert (
        permutation.inverse(permutation.forward(indices)).tolist() == indices.tolist()
    )


def test_permutation_is_uncorrelated_with_input_and_across_keys():
    indices = np.arange(20_000)
    order_a, order_b = (
        FeistelPermutation(10**12, key).forward(indices) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([indices, order_a, order_b, np.roll(order_a, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )


def write(docs_df, shard_dir):
    return token_shards.write_training_shards(
        docs_df, load_word_vocabulary(EOS_TOKEN_ID), str(shard_dir), "k", 50, 16
    )


def read_shard_bytes(shard_dir):
    return [path.read_bytes() for path in sorted(shard_dir.glob("*.bin"))]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards")
    return shard_dir, collect_sorted_rows(
        write(make_corpus_df(spark, TEXTS), shard_dir)
    )


def test_shards_contain_permuted_token_stream(written):
    shard_dir, index = written
    stream = [token for text in TEXTS for token in [*token_ids(text), EOS_TOKEN_ID]]
    sequences = np.array(list(token_shards.read_sequences(str(shard_dir))))
    slots = FeistelPermutation(len(sequences), "k").forward(np.arange(len(sequences)))
    assert sequences[slots].ravel().tolist() == stream + [EOS_TOKEN_ID] * (
        -len(stream) % 50
    )
    assert sum(row[3] for row in index) == len(stream)
    shard_bytes = read_shard_bytes(shard_dir)
    assert {len(content) for content in shard_bytes[:-1]} == {16 * 100}
    for slot, shard, offset, _, checksum, _ in index:
        assert (
            checksum
            == crc32(shard_bytes[shard][offset : offset + 100])
            == crc32(sequences[slot])
        )


@pytest.mark.parametrize("slot", [1, 16, 37, 10_000])
def test_reading_resumes_at_any_slot(written, slot):
    all_sequences, resumed_sequences = (
        list(map(bytes, token_shards.read_sequences(str(written[0]), n)))
        for n in (0, slot)
    )
    assert resumed_sequences == all_sequences[slot:]


@pytest.mark.parametrize("partitions", [1, 4, 13])
def test_shards_are_independent_of_partitioning_and_row_order(
    spark, written, tmp_path, partitions
):
    docs_df = (
        make_corpus_df(spark, TEXTS)
        .repartition(partitions)
        .sortWithinPartitions(F.hash("doc_id"))
    )
    write(docs_df, tmp_path)
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])
    assert [path.name for path in tmp_path.iterdir() if path.is_dir()] == ["index"]


def test_document_text_cannot_inject_eos_token(spark, tmp_path):
    # Synthetic texts containing literal EOS markers.
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|ENDOFTEXT|>y", *EDGE_CASE_TEXTS]
    make_corpus_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    index_df = training_order_index(spark, str(tmp_path))
    sequences = token_shards.read_sequences(
        index_df.inputFiles()[0].partition("/index/")[0]
    )
    unpadded = (
        ids[:n]
        for ids, (_, n) in zip(
            sequences, collect_sorted_rows(index_df, "slot", "n_tokens")
        )
    )
    assert sum((ids == EOS_TOKEN_ID).sum() for ids in unpadded) == len(texts)


def test_write_raises_if_output_already_exists(spark, written):
    with pytest.raises(FileExistsError):
        write(make_corpus_df(spark, TEXTS), written[0])


def test_nondeterministic_input_produces_consistent_shards(spark, tmp_path):
    random_length_sql = "int(double(reflect('java.lang.Math', 'random')) * 500)"
    docs_df = spark.range(40).select(
        col("id").alias("doc_id"), expr(f"repeat('a ', {random_length_sql}) AS text")
    )
    token_count = sum(row.n_tokens for row in write(docs_df, tmp_path).collect())
    sequences = np.array(list(token_shards.read_sequences(str(tmp_path))))
    assert (
        token_shards.read_layout(str(tmp_path)).tokens
        == token_count
        == (sequences != EOS_TOKEN_ID).sum() + 40
    )


def test_every_document_is_encoded_once(spark, tmp_path):
    encoded_count = spark.sparkContext.accumulator(0)
    encode = load_word_vocabulary(EOS_TOKEN_ID).encoder(spark)

    def count_and_encode(texts):
        encoded_count.add(len(texts))
        return encode(texts)

    vocabulary = SimpleNamespace(
        end_id=EOS_TOKEN_ID,
        id_type=load_word_vocabulary(EOS_TOKEN_ID).id_type,
        encoder=lambda _: count_and_encode,
    )
    token_shards.write_training_shards(
        make_corpus_df(spark, TEXTS), vocabulary, str(tmp_path), "k"
    )
    assert encoded_count.value == len(TEXTS)
