"""Queries that train, apply and evaluate the ML models. Evaluation metrics are logged."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxledger.models import categories, forecast, resolution, segmentation
from rxledger.operators.days import calendar_days
from rxledger.operators.history import active_by_category
from rxledger.operators.records import get_latest_daily_records
from rxledger.queries.inputs import read_keyed_archive, read_input
from rxledger.scratch import materialize
from rxledger.tables import ARCHIVE, CLEAN

log = logging.getLogger(__name__)

TRAINING_CUTOFF = date(2024, 9, 30)


def predict_resolution(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each shortage active on ``cutoff`` resolves within 90 days."""
    scored_df = resolution.predict_resolution(
        read_keyed_archive(spark, data_dir), cutoff, horizon_days=90
    )
    log.info("area under the ROC curve: %.3f", resolution.area_under_roc(scored_df))
    return scored_df.withColumnRenamed("resolved", "resolved_within_90d")


def impute_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict therapeutic categories for uncategorized shortages and for a holdout set."""
    clean_df = read_input(spark, data_dir, CLEAN)
    imputed_df = materialize(
        categories.impute_categories(clean_df), "imputed-categories"
    )
    log.info("accuracy on held-out rows: %s", categories.held_out_accuracy(imputed_df))
    return imputed_df


def forecast_active_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast of active shortages per category on the archive's last four weeks."""
    calendar_df = calendar_days(read_input(spark, data_dir, ARCHIVE), "fetched_at")
    counts_df = active_by_category(
        get_latest_daily_records(read_keyed_archive(spark, data_dir)), calendar_df
    )
    backtest_df = materialize(forecast.backtest(counts_df, calendar_df), "forecast")
    log.info("summed absolute errors: %s", forecast.sum_absolute_errors(backtest_df))
    return backtest_df.drop("last_value")


def cluster_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group suppliers into five clusters by shortage profile."""
    return segmentation.cluster_companies(read_input(spark, data_dir, CLEAN))
