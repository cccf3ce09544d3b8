"""Cross-document substring deduplication using seed-and-extend matching.

1. **Seed.** Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects an anchor n-gram in every
   window of ``min_words`` words, based only on content, so identical windows share an anchor.
2. **Join.** Each occurrence of an anchor is linked only to its first occurrence in the corpus, so
   a passage found in a million documents produces a million links rather than all pairs.
3. **Extend.** Seeds on the same diagonal (offset from the source) are grouped into a span. The
   surrounding source words are fetched and compared in both directions. Maximal matches of at
   least ``min_words`` words are duplicates.
4. **Resolve the rest.** Where a match ends next to a seed, the window may still match another
   occurrence of the anchor. These few unresolved windows are compared with each other.

A window that repeats within a document emits no seed and is kept or removed along with its first
occurrence there, so periodic text needs only the seeds of one period. Long documents are extended
one section at a time. Words and windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    isnull,
    struct,
    when,
    xxhash64,
)

from rxledger.llm.arrays import (
    coverage_mask,
    count_interval_coverage,
    index_in,
    counts_to_parent_indices,
    concat_ranges,
    runs,
    build_struct_lists,
)
from rxledger.llm.corpus import (
    Columns,
    freeing_shuffles,
    map_batches,
    map_texts,
    iter_text_chunks,
    select_texts,
)
from rxledger.llm.words import Words, mix64, ngram_hashes
from rxledger.scratch import materialize

# Each occurrence has either a resolved source or a key for looking the source up later.
_OCCURRENCES_SCHEMA = (
    "key long, doc_id long, start int, source_id long, source_start int"
)
_REMOVAL_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, end long>>"
_SEED_SPAN_WORDS = 1024
_SECTION_WORDS = 256 * _SEED_SPAN_WORDS
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def remove_repeats(
    docs: DataFrame, min_words: int = 13, seed_words: int = 6
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace without normalization, and matching always uses the original
    texts. Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``removed``,
    the maximal ranges of removed word positions. The first document containing a passage keeps it,
    including any repeats within that document. ``seed_words`` affects performance, not the result.

    Null text is treated as empty, and text without duplicates is returned unchanged. Rows with a
    null id are ignored, rows are deduplicated by id, and other columns are not read.
    """

    def remove_batch_spans(text: pa.Array, packed_spans: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(text)
        return pa.concat_arrays(
            [
                _remove_spans(text[chunk], packed_spans[chunk], min_words)
                for chunk in chunks
            ]
        )

    documents = select_texts(docs)
    repeats = _find_repeats(documents, min_words, seed_words)
    # Pack the longest match at each start into one long, using at most eight bytes per word.
    longest_matches = repeats.groupBy("doc_id", "start").agg(
        F.max("length").alias("length")
    )
    packed_span = expr("shiftleft(bigint(length), 32) + start")
    spans_by_doc = longest_matches.groupBy("doc_id").agg(
        collect_list(packed_span).alias("cuts")
    )
    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    remove_udf = arrow_udf(
        remove_batch_spans, _REMOVAL_RESULT_SCHEMA
    ).asNondeterministic()
    docs_with_spans = documents.join(spans_by_doc, "doc_id", "left")
    return docs_with_spans.select(
        "doc_id", remove_udf("text", "cuts").alias("left")
    ).select("doc_id", "left.*")


def find_repeats(
    docs: DataFrame, min_words: int = 13, seed_words: int = 6
) -> DataFrame:
    """Return the possibly overlapping matches that ``remove_repeats`` removes.

    In each row, the ``length`` words at ``start`` in ``doc_id`` match those at ``source_start`` in
    the earlier document ``source_id``. A passage that repeats within a document may be reported
    only at its first occurrence.
    """
    return _find_repeats(select_texts(docs), min_words, seed_words)


def _find_repeats(documents: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    if not 1 <= seed_words <= min_words:
        raise ValueError("seed_words must be from 1 to min_words")

    def extend_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            unresolved = []
            for chunk in iter_text_chunks(batch["text"]):
                matches, chunk_unresolved = _extend_seed_matches(
                    batch[chunk], min_words, seed_words
                )
                unresolved.append(chunk_unresolved)
                yield matches
            windows = _link_sources_within_batch(unresolved)
            yield {**windows, "length": np.full(len(windows["key"]), min_words)}

    with freeing_shuffles(documents.sparkSession):
        seed_spans = _group_seed_spans(
            _find_seed_matches(documents, min_words, seed_words), min_words, seed_words
        )
    spans_by_section = (
        _attach_source_passages(seed_spans, documents)
        .select("doc_id", struct("*").dropFields("doc_id").alias("stretch"))
        .repartition("doc_id")
        .groupBy("doc_id", expr(f"stretch.first_seed DIV {_SECTION_WORDS} AS section"))
        .agg(collect_list("stretch").alias("stretches"))
    )
    sections = documents.join(spans_by_section, "doc_id").sortWithinPartitions(
        "doc_id", "section"
    )
    candidates = _link_sources_across_batches(
        map_batches(sections, extend_seeds, f"{_OCCURRENCES_SCHEMA}, length int")
    )
    # A window linked to an identical window in the same document inherits that window's source.
    canonical_start = expr("IF(source_id = doc_id, source_start, start)")
    window_spec = Window.partitionBy("doc_id", canonical_start, "length")
    earliest_source = F.min(struct("source_id", "source_start")).over(window_spec)
    resolved = candidates.repartition("doc_id").withColumn("source", earliest_source)
    return resolved.select("doc_id", "start", "length", "source.*").filter(
        "source_id < doc_id"
    )


def _find_seed_matches(
    documents: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    """Return each repeat occurrence of an anchor, with the first occurrence as its source."""

    def select_seeds(chunk: pa.RecordBatch) -> np.ndarray:
        words = Words(chunk["text"])
        hashes = words.hashes()
        windows = words.window_starts(min_words)
        seed_hashes = ngram_hashes(hashes, seed_words)
        is_first = _is_first_occurrence(
            _hash_windows_per_text(words, hashes, min_words)[windows]
        )
        anchors = _winnow(seed_hashes, min_words - seed_words + 1)[windows[is_first]]
        return _build_occurrences(
            chunk, words, seed_hashes, anchors[np.diff(anchors, prepend=-1) != 0]
        )

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield _link_sources_within_batch(
                [select_seeds(batch[c]) for c in iter_text_chunks(batch["text"])]
            )

    # Sorting also ensures that a retried task produces the same batches.
    seeds = map_batches(
        documents.sortWithinPartitions("doc_id"), generate_seeds, _OCCURRENCES_SCHEMA
    )
    links = (
        _link_sources_across_batches(seeds)
        .withColumn("local", isnull("key"))
        .drop("key")
    )
    links = materialize(links, "seed-links")
    global_links, local_links = (
        links.filter(col("local") == is_local).drop("local")
        for is_local in (False, True)
    )
    origin_lookup = global_links.toDF(
        "source_id", "source_start", "origin_id", "origin_start"
    )
    resolved_links = local_links.join(
        origin_lookup, ["source_id", "source_start"], "left"
    ).selectExpr(
        "doc_id",
        "start",
        "coalesce(origin_id, source_id) AS source_id",
        "coalesce(origin_start, source_start) AS source_start",
    )
    return global_links.unionByName(resolved_links)


def _group_seed_spans(links: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """Group nearby seeds on a diagonal into spans and add the source range their windows cover."""
    diagonals = links.groupBy(
        "doc_id",
        "source_id",
        expr("start - source_start AS shift"),
        expr(f"start DIV {_SEED_SPAN_WORDS} AS section"),
    ).agg(F.min("start").alias("first_seed"), F.max("start").alias("last_seed"))
    source_range = {
        "source_from": expr(
            f"greatest(first_seed - shift - {min_words - seed_words}, 0)"
        ),
        "source_to": expr(f"last_seed - shift + {min_words}"),
    }
    return materialize(diagonals.withColumns(source_range).drop("section"), "stretches")


def _attach_source_passages(seed_spans: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each seed span to its source ``passage``, extracting each distinct range only once."""
    source_ranges = (
        seed_spans.selectExpr("source_id AS doc_id", "source_from", "source_to")
        .distinct()
        .repartition("doc_id")
        .groupBy("doc_id", expr(f"source_from DIV {_SECTION_WORDS} AS section"))
        .agg(collect_list(struct("source_from", "source_to")).alias("wanted"))
    )
    schema = "source_id long, source_from int, source_to int, passage string"
    passages = map_texts(documents.join(source_ranges, "doc_id"), _quote, schema)
    return seed_spans.join(passages, ["source_id", "source_from", "source_to"])


def _winnow(hashes: np.ndarray, choices: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``choices`` hashes."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < choices:
        step = min(width, choices - width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & _POSITION_MASK).astype(np.int64)


def _hash_windows_per_text(words: Words, hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the window starting at each word, salted by row so hashes match only within a text."""
    return ngram_hashes(hashes, size) + mix64(
        counts_to_parent_indices(words.counts).view(np.uint64)
    )


def _is_first_occurrence(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    duplicates = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    is_first = index_in(values, duplicates) == len(duplicates)
    duplicate_indices = np.flatnonzero(~is_first)
    is_first[
        duplicate_indices[np.unique(values[duplicate_indices], return_index=True)[1]]
    ] = True
    return is_first


def _build_occurrences(
    chunk: pa.RecordBatch, words: Words, keys: np.ndarray, at: np.ndarray
) -> np.ndarray:
    rows, starts = words.locate(at)
    return np.stack([keys[at].view(np.int64), chunk["doc_id"].to_numpy()[rows], starts])


def _link_sources_within_batch(places: list[np.ndarray]) -> Columns:
    """Link sorted occurrences to the first occurrence of the same key in the batch.

    Only the first keeps its key, so even a hot key sends just one row per batch to its reduce task.
    """
    keys, doc_ids, starts = np.concatenate(places, axis=1)
    _, first_indices, inverse = np.unique(keys, return_index=True, return_inverse=True)
    source_indices = first_indices[inverse]
    is_first = source_indices == np.arange(len(keys))
    return {
        "key": pa.array(keys, mask=~is_first),
        "doc_id": doc_ids,
        "start": starts,
        "source_id": pa.array(doc_ids[source_indices], mask=is_first),
        "source_start": pa.array(starts[source_indices], mask=is_first),
    }


def _link_sources_across_batches(places: DataFrame) -> DataFrame:
    """Link keyed occurrences to their key's first occurrence in the corpus, which is dropped."""
    salted = places.withColumn("key", coalesce("key", xxhash64("doc_id", "start")))
    frame_bounds = Window.unboundedPreceding, Window.currentRow
    window_spec = (
        Window.partitionBy("key").orderBy("doc_id", "start").rowsBetween(*frame_bounds)
    )
    return salted.withColumns(
        {
            "key": when(isnull("source_id"), col("key")),
            "source_id": coalesce("source_id", first("doc_id").over(window_spec)),
            "source_start": coalesce("source_start", first("start").over(window_spec)),
        }
    ).filter("doc_id != source_id OR start != source_start")


def _unnest(lists: pa.ListArray, *names: str) -> list[np.ndarray]:
    """Flatten lists of structs into their parent row indices, followed by the named fields."""
    structs = lists.flatten()
    rows = counts_to_parent_indices(lists.value_lengths().fill_null(0).to_numpy())
    return [rows, *(structs.field(name).to_numpy() for name in names)]


def _quote(chunk: pa.RecordBatch) -> Columns:
    words = Words(chunk["text"])
    rows, starts, ends = _unnest(chunk["wanted"], "source_from", "source_to")
    doc_offsets = words.bounds[rows]
    return {
        "source_id": chunk["doc_id"].to_numpy()[rows],
        "source_from": starts,
        "source_to": ends,
        "passage": words.passages(
            doc_offsets + starts, doc_offsets + np.minimum(ends, words.counts[rows])
        ),
    }


def _extract_section_words(
    chunk: pa.RecordBatch, margin: int
) -> tuple[Words, np.ndarray]:
    """Return each row's section, extended by ``margin`` words per side, and its start position."""
    words = Words(chunk["text"])
    section_starts = chunk["section"].to_numpy() * _SECTION_WORDS
    starts = np.maximum(section_starts - margin, 0)
    ends = np.minimum(section_starts + _SECTION_WORDS + margin, words.counts)
    if (ends - starts < words.counts).any():
        words = Words(
            words.passages(words.bounds[:-1] + starts, words.bounds[:-1] + ends)
        )
    return words, starts


def _extend_seed_matches(
    chunk: pa.RecordBatch, min_words: int, seed_words: int
) -> tuple[Columns, np.ndarray]:
    """Extend seeds into matches of at least ``min_words`` words with earlier documents.

    Returns the matches and the occurrences of the windows that remain unresolved.
    """
    words, section_offsets = _extract_section_words(chunk, min_words)
    doc_ids = chunk["doc_id"].to_numpy()
    hashes = words.hashes()
    source_words = Words(chunk["stretches"].flatten().field("passage"))
    rows, source_ids, source_from, shift, first_seed, last_seed = _unnest(
        chunk["stretches"],
        "source_id",
        "source_from",
        "shift",
        "first_seed",
        "last_seed",
    )
    row_starts = words.bounds[rows]
    row_ends = words.bounds[rows + 1]
    doc_offsets = row_starts - section_offsets[rows]

    # Align the source words along each diagonal and find matching runs of at least min_words.
    span_indices = counts_to_parent_indices(source_words.counts)
    aligned_indices = concat_ranges(
        doc_offsets + source_from + shift, source_words.counts
    )
    is_equal = hashes.take(aligned_indices, mode="clip") == source_words.hashes()
    in_bounds = (row_starts[span_indices] <= aligned_indices) & (
        aligned_indices < row_ends[span_indices]
    )
    run_starts, run_ends = runs(is_equal & in_bounds, source_words.bounds)
    is_match = run_ends - run_starts >= min_words
    span_indices = span_indices[run_starts[is_match]]
    starts = aligned_indices[run_starts[is_match]]
    lengths = (run_ends - run_starts)[is_match]
    matched_ranges = np.stack([starts, starts + lengths - min_words + 1])
    is_cross_doc = source_ids[span_indices] != doc_ids[rows[span_indices]]

    # A window is unresolved if a seed span contains its anchor but does not match the window.
    anchors = _winnow(ngram_hashes(hashes, seed_words), min_words - seed_words + 1)
    seeded_ranges = np.searchsorted(
        anchors, [doc_offsets + first_seed, doc_offsets + last_seed + 1]
    )
    resolved_ranges = matched_ranges.clip(*seeded_ranges[:, span_indices])
    is_unresolved = count_interval_coverage(
        *seeded_ranges, len(words)
    ) > count_interval_coverage(*resolved_ranges, len(words))
    is_unresolved &= ~coverage_mask(*matched_ranges[:, is_cross_doc], len(words))
    windows = words.window_starts(min_words)
    windows = windows[is_unresolved[windows]]

    span_indices, positions = (
        span_indices[is_cross_doc],
        (starts - doc_offsets[span_indices])[is_cross_doc],
    )
    matches = {
        "key": pa.nulls(len(span_indices), pa.int64()),
        "doc_id": doc_ids[rows[span_indices]],
        "start": positions,
        "source_id": source_ids[span_indices],
        "source_start": positions - shift[span_indices],
        "length": lengths[is_cross_doc],
    }
    unresolved = _build_occurrences(
        chunk, words, ngram_hashes(hashes, min_words), windows
    )
    unresolved[2] += section_offsets[words.locate(windows)[0]]
    return matches, unresolved


def _remove_spans(
    text: pa.Array, packed_spans: pa.ListArray, min_words: int
) -> pa.StructArray:
    words = Words(text)
    lengths, starts = np.divmod(packed_spans.flatten().to_numpy(), 1 << 32)
    starts += words.bounds[
        counts_to_parent_indices(packed_spans.value_lengths().fill_null(0).to_numpy())
    ]
    hashes = _hash_windows_per_text(words, words.hashes(), min_words)
    matched_hashes = hashes[
        coverage_mask(starts, starts + lengths - min_words + 1, len(words))
    ]
    windows = words.window_starts(min_words)
    duplicate_starts = windows[
        index_in(hashes[windows], matched_hashes) < len(matched_hashes)
    ]
    run_starts, run_ends = runs(
        coverage_mask(duplicate_starts, duplicate_starts + min_words, len(words)),
        words.bounds,
    )
    rows, positions = words.locate(run_starts)
    fields = {
        "text": words.texts_without(run_starts, run_ends),
        "n_words": words.counts,
        "n_removed": np.bincount(rows, run_ends - run_starts, len(text)).astype(
            np.int64
        ),
        "removed": build_struct_lists(
            rows, len(text), start=positions, end=positions + run_ends - run_starts
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
