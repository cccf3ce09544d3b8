"""Validate embeddings and convert vector columns to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (cast to doubles) for rows with a finite ``embedding``.

    Null vectors and vectors containing a null, infinite or NaN element are dropped.
    """
    vectors = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return vectors.filter(forall("vector", lambda x: F.abs(x) < float("inf")))


def vector_dimensions(vectors: pa.ListArray) -> np.ndarray:
    """Return the dimension of each vector."""
    return vectors.value_lengths().to_numpy()


def as_matrix(vectors: pa.ListArray, indices: np.ndarray, dimension: int) -> np.ndarray:
    """Stack the vectors at ``indices`` as float64 rows. Each must have ``dimension`` elements."""
    values = vectors.take(indices).flatten().to_numpy().astype(np.float64, copy=False)
    return values.reshape(len(indices), dimension)
