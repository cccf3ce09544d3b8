"""SimHash near-duplicate detection, using the anchor-points algorithm to generate candidates.

Anchors are the codewords of a covering code (Afrati, Das Sarma, Rajaraman, Rule, Salihoglu and
Ullman, 2014). Every point has a nearest anchor, its ``home``, within the covering radius. Any
neighbour within the distance threshold of that point is within radius plus threshold of that
anchor. It is therefore enough to replicate each point to all anchors within that distance, and to
compare each anchor's home points with all the points it receives.

A Hamming code over all 64 bits would need about 10,000 replicas per fingerprint for a Hamming
distance of three. However, such fingerprints differ by at most one bit in one of their halves, so
each half is covered separately with a threshold of one. This takes 33 replicas over 2 x 2^27
anchors and misses no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    shiftrightunsigned,
)
from xxhash import xxh64_intdigest

from rxledger.llm.arrays import concat_ranges
from rxledger.llm.corpus import (
    Columns,
    map_batches,
    map_texts,
    slice_by_size,
    select_texts,
    exclude_documents,
)
from rxledger.operators.graph import connected_components
from rxledger.operators.joins import skew_aware_join
from rxledger.scratch import materialize

_BITS = 64
_HASH_SEED = 42
_COVERING_RADIUS = 1
_ANCHOR_BITS = 33
_COMPARISONS_PER_BATCH = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are the connected components of documents whose fingerprints differ in at most
    ``max_distance`` bits. Fingerprints are deduplicated before the search. Anchors with more than
    ``tile_rows`` rows are split into tiles, which does not affect the result.

    Null and empty texts have fingerprint zero and are matched as usual. Rows with a null id are
    ignored, rows are deduplicated by id, and other columns are not read.
    """
    if not 0 <= max_distance < _BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {_BITS // 2 - 1}")
    fingerprints = materialize(compute_simhashes(docs, shingle_words), "fingerprints")
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "points"
    )
    components = connected_components(
        find_near_duplicate_edges(points, max_distance, tile_rows)
    )
    labels = points.join(components, "node", "left").selectExpr(
        "fingerprint", "coalesce(component, node) AS component_id"
    )
    return skew_aware_join(fingerprints, labels, "fingerprint")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return exclude_documents(docs, groups.filter("doc_id != component_id"))


def compute_simhashes(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's SimHash as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 shingle hashes, counting duplicates.
    ASCII letters are lowercased first. A text shorter than ``shingle_words`` is a single shingle.
    """

    def hash_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        packed = b"".join(_simhash_text(text, shingle_words) for text in texts)
        return {
            "doc_id": chunk["doc_id"],
            "fingerprint": np.frombuffer(packed, np.int64),
        }

    return map_texts(select_texts(docs), hash_chunk, "doc_id long, fingerprint long")


def find_near_duplicate_edges(
    points: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges ``(a, b)`` connecting all nodes whose fingerprints are within ``max_distance``.

    ``points`` holds one ``node`` per distinct ``fingerprint``. Each task emits a spanning forest of
    its matches, so a dense cluster never produces all pairs.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _build_spanning_forest(batch, max_distance)
            for batch in _rebatch_by_cell(batches)
        )

    cells = _tile_skewed_anchors(_assign_anchors(points, max_distance), tile_rows)
    partitioned = cells.repartition("cell").sortWithinPartitions("cell", desc("home"))
    return map_batches(partitioned, find_edges, "a long, b long")


def _simhash_text(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _assign_anchors(points: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each point to every ``anchor`` in range; ``home`` flags the nearest per block."""
    num_blocks = max(2, max_distance // 2 + 1)
    width = _BITS // num_blocks
    threshold = max_distance // num_blocks
    block_keys = [
        shiftrightunsigned("fingerprint", block * width).bitwiseAND((1 << width) - 1)
        + (block << width)
        for block in range(num_blocks)
    ]
    xor_masks = _anchor_xor_masks(col("part"), width, _COVERING_RADIUS + threshold)
    return (
        points.select("node", "fingerprint", explode(array(*block_keys)).alias("part"))
        .select("*", posexplode(xor_masks).alias("nearness", "flip"))
        .selectExpr(
            "node", "fingerprint", "part ^ flip AS anchor", "nearness = 0 AS home"
        )
    )


def _anchor_xor_masks(value: Column, width: int, max_weight: int) -> Column:
    """Return the XOR masks that map ``value`` to an anchor, in ascending order of Hamming weight.

    Each mask has at most ``max_weight`` bits set. The anchors form the longest Hamming code that
    fits in ``width`` bits, with any remaining bits unconstrained. The code is linear, so the masks
    depend only on the value's syndrome.
    """
    num_checks = (width + 1).bit_length() - 1
    parity_masks = [
        sum(1 << bit for bit in range(2**num_checks - 1) if (bit + 1) >> check & 1)
        for check in range(num_checks)
    ]
    masks_by_syndrome: list[list[str]] = [[] for _ in range(2**num_checks)]
    for weight in range(max_weight + 1):
        for bits in combinations(range(width), weight):
            mask = sum(1 << bit for bit in bits)
            syndrome = sum(
                (mask & p).bit_count() % 2 << n for n, p in enumerate(parity_masks)
            )
            masks_by_syndrome[syndrome].append(f"{mask}L")
    lookup = array(*(expr(f"array({', '.join(masks)})") for masks in masks_by_syndrome))
    return lookup[
        sum(
            bit_count(value.bitwiseAND(p)) % 2 * 2**n
            for n, p in enumerate(parity_masks)
        )
    ]


def _tile_skewed_anchors(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Add the partition key ``cell``: the anchor, salted with a tile index if the anchor is skewed.

    A skewed anchor's tiles form a grid. Home points are replicated across one grid row (band) and
    all points across one grid column (stripe), so every candidate pair shares a tile.
    """
    skewed_anchors = assignments.groupBy("anchor").agg(
        ceil(greatest(count_if("home"), lit(1)) / tile_rows).alias("bands"),
        ceil(count("*") / tile_rows).alias("stripes"),
    )
    skewed_anchors = materialize(
        skewed_anchors.filter("stripes > 1"), "crowded-anchors"
    )
    band = "pmod(xxhash64(node), bands)"
    stripe = "pmod(xxhash64(node), stripes)"
    stripe_tiles = f"sequence({stripe}, bands * stripes - 1, stripes)"
    band_tiles = f"sequence({band} * stripes, ({band} + 1) * stripes - 1)"
    tiles = f"""CASE WHEN bands IS NULL THEN array(0L)
                     WHEN home THEN array_union({stripe_tiles}, {band_tiles})
                     ELSE {stripe_tiles} END"""
    tiled = assignments.join(skewed_anchors, "anchor", "left").withColumn(
        "tile", explode(expr(tiles))
    )
    return tiled.selectExpr(
        f"anchor + shiftleft(tile, {_ANCHOR_BITS}) AS cell",
        f"home AND (bands IS NULL OR tile DIV stripes = {band}) AS home",
        "node",
        "fingerprint",
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``cell`` so that no cell is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        cells = batch["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        yield batch[:last_cell_start]
        pending = [batch[last_cell_start:]]
    yield from pending


def _build_spanning_forest(batch: pa.RecordBatch, max_distance: int) -> Columns:
    cells = batch["cell"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    home_rows = np.flatnonzero(batch["home"].to_numpy(zero_copy_only=False))
    pair_counts = np.searchsorted(cells, cells[home_rows], side="right") - home_rows - 1
    for chunk in slice_by_size(pair_counts, _COMPARISONS_PER_BATCH):
        left = np.repeat(home_rows[chunk], pair_counts[chunk])
        right = concat_ranges(home_rows[chunk] + 1, pair_counts[chunk])
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        _union_sets(roots, node_indices[left[is_match]], node_indices[right[is_match]])
    is_non_root = nodes[roots] != nodes
    return {"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]}


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each ``(a, b)`` pair in place, compressing all paths to each set's smallest node."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
