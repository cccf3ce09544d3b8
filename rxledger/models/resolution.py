"""Predict the probability that an active shortage is resolved within a horizon.

Training uses snapshots spaced one horizon apart, going back from the cutoff. Each shortage that is
active in a snapshot yields one example, whose label was known by the cutoff.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    max_by,
    struct,
    to_date,
)

from rxledger.functions.dates import parse_feed_date
from rxledger.functions.status import is_active, is_resolved
from rxledger.functions.text import canonical_name
from rxledger.scratch import materialize
from rxledger.tables import ARRIVAL_ORDER

_STATE_COLUMNS = (
    "fetched_at",
    "status",
    "therapeutic_category",
    "dosage_form",
    "company_name",
    "initial_posting_date",
    "change_date",
)
_FEATURES = (
    "category",
    "form",
    "company",
    "log_age",
    "silence",
    "resolved_before",
    "has_changed",
)


def predict_resolution(
    records: DataFrame, cutoff: date, horizon_days: int = 90, lookbacks: int = 3
) -> DataFrame:
    """Score every shortage that was active on ``cutoff`` with a logistic regression.

    Return the predicted ``probability`` and ``resolved``, the actual outcome from later records.
    Records fetched after the cutoff never leak into the model.
    """
    examples = materialize(
        _build_examples(records, cutoff, horizon_days, lookbacks), "examples"
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=2**13
    )
    examples = hasher.transform(examples)
    training = examples.filter("lookback > 0")
    to_score = examples.filter("lookback = 0")
    if training.isEmpty():
        return to_score.select(
            "shortage_key", "resolved", lit(0.5).alias("probability")
        )
    # Without standardization, regularization shrinks rare companies and forms toward the average.
    regression = LogisticRegression(
        regParam=0.002, standardization=False, maxIter=30, tol=1e-3
    )
    model = regression.fit(training.withColumn("label", col("resolved").cast("double")))
    return model.transform(to_score).select(
        "shortage_key",
        "resolved",
        vector_to_array("probability")[1].alias("probability"),
    )


def area_under_roc(predictions: DataFrame) -> float:
    """Compute the ROC AUC for the output of ``predict_resolution``."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return evaluator.evaluate(
        predictions.withColumn("label", col("resolved").cast("double"))
    )


def _build_examples(
    records: DataFrame, cutoff: date, horizon_days: int, lookbacks: int
) -> DataFrame:
    """Build one example per key and ``lookback`` where it was active; lookback 0 is the cutoff."""
    # Period n ends on the snapshot date of lookback n. Period -1 is the horizon after the cutoff.
    period = floor(datediff(lit(cutoff), to_date("fetched_at")) / horizon_days)
    period_states = (
        records.withColumn("period", least(period, lit(lookbacks)))
        .filter("period >= -1")
        .groupBy("shortage_key", "period")
        .agg(
            max_by(struct(*_STATE_COLUMNS), struct(*ARRIVAL_ORDER)).alias("state"),
            bool_or(is_resolved()).alias("resolved"),
        )
    )
    snapshots = (
        period_states.withColumn("lookback", explode(lit(list(range(lookbacks + 1)))))
        .groupBy("shortage_key", "lookback")
        .agg(
            expr("min_by(state, period) FILTER (WHERE period >= lookback) AS state"),
            expr("bool_or(resolved AND period >= lookback) AS resolved_before"),
            expr("bool_or(resolved AND period = lookback - 1) AS resolved"),
        )
        .select("*", "state.*")
    )
    as_of = date_sub(lit(cutoff), col("lookback") * horizon_days)
    age_days = greatest(
        datediff(as_of, parse_feed_date("initial_posting_date")), lit(0)
    )
    staleness = least(datediff(as_of, to_date("fetched_at")) / horizon_days, lit(2.0))
    return snapshots.filter(is_active()).select(
        "shortage_key",
        "lookback",
        "resolved",
        col("therapeutic_category").alias("category"),
        canonical_name("dosage_form").alias("form"),
        canonical_name("company_name").alias("company"),
        log1p(age_days / horizon_days).alias("log_age"),
        (staleness * staleness).alias("silence"),
        "resolved_before",
        isnotnull("change_date").alias("has_changed"),
    )
