"""Test histogram-based bin packing against a per-piece reference, and check token round trips."""

from collections import Counter, defaultdict
from math import ceil
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxledger.llm import packing, queries
from rxledger.llm.corpus import read
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    generate_text,
    table,
    token_ids,
)
from tests.support import collect_sorted_rows


def reference_packing(lengths, capacity):
    large_lengths = sorted(n for n in lengths if 3 * n > capacity)
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop())
        if paired_length := max(
            (n for n in large_lengths if loads[-1] + n <= capacity), default=0
        ):
            large_lengths.remove(paired_length)
            loads[-1] += paired_length
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if best_fit_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


@given(st.lists(st.integers(1, 30), max_size=80))
@settings(deadline=None, max_examples=300)
def test_plan_bins_matches_reference(lengths):
    loads, packed_counts = defaultdict(int), Counter()
    for fill in packing.plan_bins(Counter(lengths), 30):
        for bin_id in range(fill.first_bin, fill.first_bin + fill.bins):
            assert loads[bin_id] == fill.offset
            loads[bin_id] += fill.per_bin * fill.length
            packed_counts[fill.length] += fill.per_bin
    assert packed_counts == Counter(lengths)
    assert sorted(loads.values()) == reference_packing(lengths, 30)


def test_tokens_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_text(n % 20, n % 20) for n in range(90)),
    ]
    pieces_df = packing.tokenize_and_split(
        make_corpus_df(spark, texts), queries.load_word_vocabulary(end_id=1), 64
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    pieces_by_doc = defaultdict(dict)
    for sequence in packing.assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) <= 64
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.piece] = ids[
                piece.offset : piece.offset + piece.length
            ]
    for doc_id, text in enumerate(texts):
        ids = [*token_ids(text), 1]
        assert pieces_by_doc[doc_id] == {
            n // 64: ids[n : n + 64] for n in range(0, len(ids), 64)
        }
    assert collect_sorted_rows(
        packing.pack_pieces(pieces_df.repartition(3), 64)
    ) == collect_sorted_rows(packed_df)


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length"):
        packing.pack_pieces(
            table(spark, "doc_id long, piece int, length long", [(1, 0, 11)]), 10
        )


def test_packed_pieces_uses_near_optimal_sequence_count(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    texts = collect_by_doc_id(read(spark, data_dir, "documents"), "text")
    rows = queries.packed_pieces(spark, data_dir).collect()
    for row in rows:
        ids = [*token_ids(texts[row.doc_id]), 1][row.start : row.start + 4096]
        assert (row.length, row.ids_crc32) == (len(ids), crc32(np.array(ids, "<u4")))
    assert (
        len({row.sequence_id for row in rows})
        <= ceil(sum(row.length for row in rows) / 4096) + 1
    )
