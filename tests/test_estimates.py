"""Tests that validate sketches against exact results and models against held-out data."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr, to_date

from rxledger.models import categories, forecast, resolution
from rxledger.operators.sketches import estimate_frequent_drugs
from rxledger.queries import models, reports
from rxledger.queries.inputs import read_keyed_archive
from rxledger.queries.sql import load_sql
from rxledger.sources.parquet import read_table
from rxledger.tables import CLEAN, Table
from tests.support import assert_same_rows, connect_duckdb, frame, collect_sorted_rows


@pytest.fixture(scope="module")
def large(data_root):
    return f"{data_root}/sf0.1"


def run_exact_query(folder, query, source="normalized"):
    return (
        connect_duckdb(folder)
        .sql(f"WITH source AS ({load_sql(source)}) {query}")
        .fetchall()
    )


def test_age_percentile_rank_error_is_within_one_percent(spark, folder):
    groups = run_exact_query(
        folder,
        """SELECT date_trunc('month', fetched_at)::DATE, therapeutic_category,
                  list(fetched_at::DATE - initial_posting_date)
           FROM source
           WHERE origin = 'archive' AND status = 'Current' AND initial_posting_date <= fetched_at
           GROUP BY ALL""",
    )
    ages_by_group = {
        (month, category): np.array(ages) for month, category, ages in groups
    }
    rows = reports.approx_age_percentiles(spark, folder).collect()
    assert len(rows) == len(ages_by_group)
    for month, category, count, *estimates in rows:
        ages = ages_by_group[month, category]
        assert count == len(ages)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in ages
            assert (
                (ages < estimate).mean() - 0.01
                <= quantile
                <= (ages <= estimate).mean() + 0.01
            )


def test_distinct_key_estimates_are_within_five_percent(spark, folder):
    query = "SELECT fetched_at::DATE, list(shortage_key) FROM source WHERE origin = 'archive'"
    keys_by_day = dict(run_exact_query(folder, f"{query} GROUP BY ALL"))
    rows = reports.approx_distinct_keys(spark, folder).collect()
    assert len(rows) == len(keys_by_day)
    for day, count, *estimates in rows:
        assert count == len(keys_by_day[day])
        for window_days, estimate in zip((1, 30, 10**6), estimates):
            keys = set().union(
                *(
                    keys
                    for d, keys in keys_by_day.items()
                    if 0 <= (day - d).days < window_days
                )
            )
            assert abs(estimate - len(keys)) <= max(2, 0.05 * len(keys))


def test_frequent_drug_estimates_are_within_error_bounds(spark, folder):
    query = """SELECT lower(trim(generic_name, (FROM source))) AS drug, count(*)
               FROM feed_records WHERE drug != '' GROUP BY ALL"""
    exact_counts = dict(run_exact_query(folder, query, "white_space"))
    total = sum(exact_counts.values())
    rows = reports.approx_frequent_drugs(spark, folder).collect()
    assert {drug for drug, n in exact_counts.items() if n >= 0.002 * total} <= {
        row.drug for row in rows
    }
    for drug, estimate, total_count in rows:
        assert total_count == total
        assert abs(estimate - exact_counts[drug]) <= 0.001 * total <= exact_counts[drug]


def test_finds_frequent_drugs_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 = 1 THEN 'warm'
              WHEN id % 1200 = 2 THEN 'cool' ELSE string(id) END AS generic_name"""
    records_df = spark.range(0, 300_000, numPartitions=5).selectExpr(name_expr)
    estimated_counts = dict(
        collect_sorted_rows(
            estimate_frequent_drugs(records_df), "drug", "estimated_count"
        )
    )
    assert estimated_counts == pytest.approx({"hot": 100_000, "warm": 1000}, abs=300)


def test_resolution_outcomes_are_exact(spark, folder):
    expected = run_exact_query(
        folder,
        """SELECT shortage_key, count(*) FILTER (
                      status = 'Resolved' AND fetched_at::DATE - DATE '2024-09-30' BETWEEN 1 AND 90
                  ) > 0
           FROM source WHERE origin = 'archive' GROUP BY shortage_key
           HAVING last(status ORDER BY fetched_at, page_id, pos)
               FILTER (fetched_at < DATE '2024-10-01') = 'Current'""",
    )
    predictions = models.predict_resolution(spark, folder).collect()
    assert_same_rows((row[:2] for row in predictions), expected)
    assert all(0 <= row.probability <= 1 for row in predictions)


def test_resolution_model_meets_auc_threshold_without_temporal_leakage(spark, large):
    records_df = read_keyed_archive(spark, large)
    cutoff = models.TRAINING_CUTOFF
    predictions_df = resolution.predict_resolution(records_df, cutoff)
    assert resolution.area_under_roc(predictions_df) >= 0.7
    cutoff_predictions_df = resolution.predict_resolution(
        records_df.filter(to_date("fetched_at") <= cutoff), cutoff
    )
    full_scores, cutoff_scores = (
        dict(collect_sorted_rows(df, "shortage_key", "probability"))
        for df in (predictions_df, cutoff_predictions_df)
    )
    assert full_scores == pytest.approx(cutoff_scores, abs=1e-4)


def test_imputes_training_categories_for_unlabelled_and_held_out_rows(spark, folder):
    query = """SELECT shortage_key, therapeutic_category,
                      therapeutic_category IS NULL OR sha1(drug) < '3'
               FROM source WHERE drug IS NOT NULL"""
    named_shortages = run_exact_query(folder, query, "named_shortages")
    imputed_rows = models.impute_category(spark, folder).collect()
    assert_same_rows(
        (row[:2] for row in imputed_rows),
        (row[:2] for row in named_shortages if row[2]),
    )
    training_categories = {
        category
        for _, category, needs_prediction in named_shortages
        if not needs_prediction
    }
    assert {row.predicted_category for row in imputed_rows} <= training_categories


def test_category_model_meets_accuracy_threshold_without_label_leakage(spark, large):
    clean_df = read_table(spark, large, CLEAN)
    imputed_df = categories.impute_categories(clean_df)
    assert categories.held_out_accuracy(imputed_df) >= 0.7
    assert imputed_df.filter("predicted_category IS NULL").isEmpty()

    relabelled_df = clean_df.join(imputed_df, "shortage_key", "left").withColumn(
        "therapeutic_category",
        expr("nvl2(actual_category, 'leak', therapeutic_category)"),
    )
    columns = ("shortage_key", "predicted_category")
    assert collect_sorted_rows(
        categories.impute_categories(relabelled_df), *columns
    ) == collect_sorted_rows(imputed_df, *columns)


def check_and_sum_forecast_errors(spark, folder):
    """Validate the forecast rows and return (model error, naive error, sum of actuals).

    Both errors are sums of absolute errors. The naive baseline repeats the last training value.
    """
    counts = run_exact_query(folder, "FROM source", "daily_active_by_category")
    series = defaultdict(
        int, {(day, category): active for day, category, active in counts}
    )
    rows = models.forecast_active_shortages(spark, folder).collect()
    last_training_day = min(row.forecast_date for row in rows) - timedelta(days=1)
    assert len(rows) == 28 * len({c for d, c in series if d <= last_training_day})
    assert all(actual == series[day, category] for day, category, actual, _ in rows)
    model_error = sum(abs(actual - predicted) for _, _, actual, predicted in rows)
    naive_error = sum(
        abs(actual - series[last_training_day, c]) for _, c, actual, _ in rows
    )
    return model_error, naive_error, sum(row.actual_active for row in rows)


def test_forecast_outperforms_naive_baseline(spark, large):
    model_error, naive_error, actual_total = check_and_sum_forecast_errors(spark, large)
    assert model_error < naive_error and model_error <= 0.1 * actual_total


def test_forecast_error_is_bounded_on_small_dataset(spark, data_root):
    model_error, naive_error, actual_total = check_and_sum_forecast_errors(
        spark, f"{data_root}/sf0.01"
    )
    assert model_error <= 1.5 * naive_error and model_error <= 0.1 * actual_total


def test_forecast_covers_every_category_with_finite_values(spark, folder):
    assert np.isfinite(check_and_sum_forecast_errors(spark, folder)).all()


def test_forecast_extrapolates_trend_without_using_holdout_data(spark):
    days = [models.TRAINING_CUTOFF + timedelta(days=n) for n in range(14)]
    schema = {
        "state_date": "date",
        "therapeutic_category": "string",
        "active_shortages": "bigint",
    }
    rows = [(day, None, 23 - 2 * n) for n, day in enumerate(days[:10])]
    rows += [(days[11], None, 500), (days[12], "late", 7)]
    counts_df = frame(
        spark, Table("counts", schema), (dict(zip(schema, row)) for row in rows)
    )
    result = (
        forecast.backtest(counts_df, days, horizon_days=4).drop("last_value").collect()
    )
    assert_same_rows(
        result, zip(days[10:], [None] * 4, [0, 500, 0, 0], [3.0, 1.0, 0.0, 0.0])
    )


def test_identical_supplier_profiles_share_a_cluster(spark, folder):
    rows = models.cluster_companies(spark, folder).collect()
    query = """SELECT company, count(*), avg(active::INT),
                      count(*) FILTER (status = 'Resolved') / count(*)
               FROM source WHERE company IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        (row[:4] for row in rows), run_exact_query(folder, query, "named_shortages")
    )
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_supplier_clusters_have_low_within_cluster_variance(spark, data_root, scale):
    rows = models.cluster_companies(spark, f"{data_root}/{scale}").collect()
    features = np.array([(np.log(row.shortage_count), *row[2:4]) for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.cluster_no for row in rows])
    assert set(labels) == set(range(5))
    within_cluster_sse = sum(
        features[labels == n].var(axis=0).sum() * (labels == n).sum() for n in range(5)
    )
    assert within_cluster_sse <= 0.4 * (features**2).sum()
