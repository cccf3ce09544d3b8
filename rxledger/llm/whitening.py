"""PCA whitening: project embeddings onto their leading components and scale to unit variance.

Each task centres its vectors and computes a partial Gram matrix, which Spark then sums. Only the
covariance matrix, whose size depends on the dimension alone, is collected and passed to ``feast``.

Inputs need a ``vector`` column of finite numbers, as returned by ``vectors.filter_finite_vectors``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    floor,
    from_json,
    greatest,
    least,
    lit,
    posexplode,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
)

from rxledger.llm.arrays import counts_to_offsets
from rxledger.llm.corpus import Columns, map_batches
from rxledger.llm.feast import leading_eigenpairs
from rxledger.llm.vectors import as_matrix, filter_finite_vectors, vector_dimensions


class Moments(NamedTuple):
    """The count, mean and covariance of a set of vectors.

    The mean is stored as ``origin + offset`` for more precision than a single double.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    covariance: np.ndarray


class Whitener(NamedTuple):
    """A PCA fit of ``moments``. ``components`` has unit columns, by descending ``eigenvalues``."""

    moments: Moments
    eigenvalues: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / np.trace(self.moments.covariance)


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize the finite embeddings to integers as ``floor(scale * x)``.

    Vectors that differ only by rounding noise become equal, so they can be deduplicated before
    fitting. Values are clamped to the range of a long.
    """
    bounds = lit(-(2.0**63)), lit(2.0**63 - 1024)
    return filter_finite_vectors(embeddings).withColumn(
        "vector",
        transform(
            "vector", lambda x: floor(least(greatest(scale * x, bounds[0]), bounds[1]))
        ),
    )


def fit(vectors: DataFrame, n_components: int) -> Whitener:
    """Fit a whitener with the top ``n_components`` eigenvectors of the population covariance.

    Rows are not deduplicated. If dimensions differ, only the most common is fitted, with ties going
    to the larger. Zero-variance directions cannot be whitened, so there may be fewer components
    than requested, and there are none for an empty table or a single vector.
    """
    length_counts = (
        vectors.groupBy(size("vector").alias("length")).count().filter("length > 0")
    )
    most_common = length_counts.orderBy(desc("count"), desc("length")).first()
    stats = moments(vectors, most_common.length if most_common else 0)
    return Whitener(stats, *leading_eigenpairs(stats.covariance, n_components))


def refit(whitener: Whitener, vectors: DataFrame, n_components: int) -> Whitener:
    """Return the fit incrementally updated with ``vectors``, without rereading earlier rows.

    Vectors that do not match the whitener's dimension are ignored, unless it was fitted on no data.
    """
    old = whitener.moments
    if not len(old.origin):
        return fit(vectors, n_components)
    new = moments(vectors, len(old.origin))
    count = old.count + new.count
    mean_delta = (new.origin - old.origin) + (new.offset - old.offset)
    new_weight = new.count / count
    old_weight = old.count / count
    pooled_covariance = old_weight * old.covariance + new_weight * new.covariance
    covariance = pooled_covariance + new_weight * old_weight * np.outer(
        mean_delta, mean_delta
    )
    merged = Moments(
        count, old.origin, old.offset + new_weight * mean_delta, covariance
    )
    return Whitener(merged, *leading_eigenpairs(covariance, n_components))


def save(spark: SparkSession, whitener: Whitener, path: str) -> None:
    """Save the whitener as Parquet in a new directory, so later vectors get the same transform.

    The first row holds the count and eigenvalues, followed by one row per dimension.
    """
    count, origin, offset, covariance = whitener.moments
    matrix = np.column_stack([origin, offset, covariance, whitener.components])
    rows = pa.array(
        [np.append(count, whitener.eigenvalues), *matrix], pa.list_(pa.float64())
    )
    table = pa.table({"line": np.arange(len(rows)), "numbers": rows})
    spark.createDataFrame(table).write.parquet(path)


def load(spark: SparkSession, path: str) -> Whitener:
    """Load a whitener written by ``save``, with no loss of precision."""
    rows = (
        spark.read.parquet(path).toArrow().sort_by("line")["numbers"].combine_chunks()
    )
    (count, *eigenvalues), dimension = rows[0].as_py(), len(rows) - 1
    matrix = as_matrix(
        rows, np.arange(1, dimension + 1), 2 + dimension + len(eigenvalues)
    )
    stats = Moments(
        int(count), matrix[:, 0], matrix[:, 1], matrix[:, 2 : 2 + dimension]
    )
    return Whitener(stats, np.array(eigenvalues), matrix[:, 2 + dimension :])


def whiten(vectors: DataFrame, whitener: Whitener) -> DataFrame:
    """Add a ``whitened`` column with one value per component, or null on a dimension mismatch.

    All rows and other columns are preserved, and no shuffle is required.
    """
    _, origin, offset, _ = whitener.moments
    weights = whitener.components / np.sqrt(whitener.eigenvalues)

    def project(column: pa.Array) -> pa.Array:
        is_valid = vector_dimensions(column) == len(origin)
        centred = (
            as_matrix(column, np.flatnonzero(is_valid), len(origin)) - origin - offset
        )
        offsets = pa.array(counts_to_offsets(is_valid * weights.shape[1]), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, (centred @ weights).ravel(), mask=pa.array(~is_valid)
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    project_udf = arrow_udf(project, "array<double>").asNondeterministic()
    return vectors.withColumn("whitened", project_udf("vector"))


def identity_error(vectors: DataFrame, whitener: Whitener) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity."""
    n_components = len(whitener.eigenvalues)
    stats = moments(
        whiten(vectors, whitener).selectExpr("whitened AS vector"), n_components
    )
    return float(np.abs(stats.covariance - np.eye(n_components)).max(initial=0))


def moments(vectors: DataFrame, dimension: int) -> Moments:
    """Compute the mean and covariance of vectors of the given dimension, centring them first."""
    vectors = vectors.select("vector").filter(size("vector") == dimension)
    origin = np.zeros(dimension)
    gram_size = dimension + 1
    for pos, mean in (
        vectors.select(posexplode("vector")).groupBy("pos").avg("col").collect()
    ):
        origin[pos] = mean

    def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Append a column of ones so that the Gram matrix also holds the count and the sums.
        gram = np.zeros((gram_size, gram_size))
        for batch in batches:
            centred = np.ones((len(batch), gram_size))
            centred[:, :-1] = (
                as_matrix(batch["vector"], np.arange(len(batch)), dimension) - origin
            )
            gram += centred.T @ centred
        flat_idx = np.flatnonzero(np.triu(gram))
        yield {"cell": flat_idx, "product": gram.ravel()[flat_idx]}

    partial_sums = map_batches(
        vectors, compute_partial_gram, "cell long, product double"
    )
    flat_idx, totals = partial_sums.groupBy("cell").sum("product").toArrow().columns
    upper = np.zeros((gram_size, gram_size))
    upper.flat[flat_idx.to_numpy()] = totals.to_numpy()
    count = round(upper[-1, -1])
    means = (upper + np.triu(upper, 1).T) / max(count, 1)
    offset = means[-1, :-1]
    return Moments(count, origin, offset, means[:-1, :-1] - np.outer(offset, offset))


def grid_deviation(vectors: DataFrame, stats: Moments) -> Column:
    """Sum ``(n * x - S) ** 2`` over ``vector``, given ``n`` quantized ``vectors`` with sums ``S``.

    This is exactly the squared distance from the mean, times ``n ** 2``. The result is null if it
    overflows a long or the vector's dimension does not match.
    """
    is_valid = size("vector") == len(stats.origin)
    count = lit(stats.count).cast("long")
    elements = vectors.filter(is_valid).select(posexplode("vector"))
    sums = sorted(
        elements.groupBy("pos").agg(F.sum(col("col").cast("decimal(28)"))).collect()
    )
    # With S = n * quotient + remainder, no intermediate value overflows unless the result does.
    divmods = [divmod(int(total), stats.count) for _, total in sums]
    quotients, remainders = (
        from_json(lit(str([p[n] for p in divmods])), "array<long>") for n in (0, 1)
    )

    def compute_deviation(x: Column, pos: Column) -> Column:
        return try_subtract(
            try_multiply(count, try_subtract(x, quotients[pos])), remainders[pos]
        )

    def add_square(acc: Column, x: Column) -> Column:
        return try_add(acc, try_multiply(x, x))

    return when(
        is_valid,
        aggregate(
            transform("vector", compute_deviation), lit(0).cast("long"), add_square
        ),
    )
