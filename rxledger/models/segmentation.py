"""Cluster suppliers by their shortage profiles using k-means."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, lit

from rxledger.functions.status import is_active, is_resolved
from rxledger.functions.text import canonical_name
from rxledger.parallel import in_parallel
from rxledger.scratch import materialize

_FEATURES = {
    "size": "ln(shortage_count)",
    "active": "active_share",
    "resolved": "resolved_share",
}


def build_company_profiles(clean: DataFrame) -> DataFrame:
    """Compute each company's shortage count and the shares that are active and resolved."""
    return (
        clean.groupBy(canonical_name("company_name").alias("company"))
        .agg(
            count("*").alias("shortage_count"),
            avg(is_active().cast("int")).alias("active_share"),
            avg(is_resolved().cast("int")).alias("resolved_share"),
        )
        .filter("company IS NOT NULL")
    )


def cluster_companies(
    clean: DataFrame, n_clusters: int = 5, n_init: int = 3
) -> DataFrame:
    """Assign each company profile a ``cluster_no`` using the best of ``n_init`` seeded runs."""
    profiles = materialize(build_company_profiles(clean), "company-profiles")
    stddev_exprs = (f"stddev_pop({sql}) AS {name}" for name, sql in _FEATURES.items())
    [stddevs] = profiles.selectExpr(*stddev_exprs).collect()
    # K-means is translation-invariant, so scale by the standard deviation without centering.
    scaled = {
        name: expr(sql) / stddevs[name]
        for name, sql in _FEATURES.items()
        if stddevs[name]
    }
    if not scaled:
        return profiles.withColumn("cluster_no", lit(0))
    assembler = VectorAssembler(inputCols=list(scaled), outputCol="features")
    features = assembler.transform(profiles.withColumns(scaled))
    trials = (
        KMeans(k=n_clusters, seed=seed, predictionCol="cluster_no")
        for seed in range(n_init)
    )
    models = in_parallel(
        clean.sparkSession, [partial(trial.fit, features) for trial in trials]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select(*profiles.columns, "cluster_no")
