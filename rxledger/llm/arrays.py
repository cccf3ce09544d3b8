"""Helpers for ragged arrays: variable-length sequences concatenated into one NumPy array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent sequence."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty sequence."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    non_empty_indices = np.flatnonzero(np.diff(offsets))
    totals = np.zeros(len(offsets) - 1, dtype)
    totals[non_empty_indices] = np.add.reduceat(
        values, offsets[non_empty_indices], dtype=dtype
    )
    return totals


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values within each sequence."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def count_interval_coverage(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Count the half-open intervals that cover each position."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any of the half-open intervals."""
    return count_interval_coverage(starts, ends, size) > 0


def index_in(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Return the first index of each value in ``lookup``, or ``len(lookup)`` if not found."""
    return (
        pc.index_in(pa.array(values), pa.array(lookup))
        .fill_null(len(lookup))
        .to_numpy()
    )


def build_struct_lists(
    parent_indices: np.ndarray, size: int, **fields: np.ndarray
) -> pa.ListArray:
    """Group structs into ``size`` lists by ``parent_indices``, which must be sorted ascending."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = np.searchsorted(parent_indices, np.arange(size + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
