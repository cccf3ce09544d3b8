"""Tests for the physical plan properties that the library relies on at scale."""

import re
from contextlib import contextmanager
from datetime import date, timedelta

import pytest

from rxledger.functions.dates import is_in_dates
from rxledger.operators import snapshots
from rxledger.operators.days import create_days_df
from rxledger.operators.joins import skew_aware_join
from rxledger.queries import dashboard, history, reports
from rxledger.sources.parquet import read_table
from rxledger.tables import SNAPSHOTS
from tests.odd_tables import write_edge_case_tables
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.fixture
def folder(data_root):
    return f"{data_root}/sf0.001"


@contextmanager
def settings(spark, **values):
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            spark.conf.unset(name)


@pytest.mark.parametrize(
    "query", [history.status_transitions, reports.longest_active_per_category]
)
def test_partial_window_group_limit_runs_before_first_shuffle(spark, folder, query):
    pre_shuffle_plan = get_executed_plan(query(spark, folder)).rpartition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_unused_columns_and_hashes_are_pruned(spark, folder):
    plan = get_executed_plan(history.status_transitions(spark, folder))
    assert "sha2" not in plan and "proprietary_name" not in plan
    assert "payload" not in get_executed_plan(dashboard.refresh_status(spark, folder))


def test_explorer_pushes_down_filters_and_avoids_global_sort(spark, folder):
    plan = get_executed_plan(dashboard.explorer_top(spark, folder))
    assert "EqualTo(status,Current)" in plan and "TakeOrderedAndProject" in plan


def test_change_detection_reads_two_partitions(spark, store, folder):
    store.replace(SNAPSHOTS, read_table(spark, folder, SNAPSHOTS))
    changes_df = snapshots.changes_between(
        store.read(SNAPSHOTS), date(2025, 3, 30), date(2025, 3, 31)
    )
    scanned_dates = re.findall(
        r"PartitionFilters: \[[^]]* = ([\d-]+)\)", get_executed_plan(changes_df)
    )
    assert sorted(scanned_dates) == ["2025-03-30", "2025-03-31"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_aware_join_splits_skewed_partition(spark, how):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key"
    )
    with settings(
        spark,
        autoBroadcastJoinThreshold="-1",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="1k",
        adaptive_skewJoin_skewedPartitionFactor="2",
        adaptive_advisoryPartitionSizeInBytes="1k",
    ):
        joined_df = skew_aware_join(
            skewed_df, skewed_df.groupBy("key").count(), "key", how
        )
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_date_filter_handles_many_non_contiguous_dates(spark):
    days = [date(2000, 1, 1) + timedelta(days=n) for n in range(4000)]
    selected_days = days[:10] + days[20::3]
    calendar_df = create_days_df(spark, days, "day")
    assert collect_sorted_rows(
        calendar_df.filter(is_in_dates("day", selected_days))
    ) == list(zip(selected_days))
    assert calendar_df.filter(~is_in_dates("day", selected_days)).count() == len(
        days
    ) - len(selected_days)


def test_snapshot_compaction_round_trips(spark, tmp_path):
    write_edge_case_tables(tmp_path)
    snapshots_df = read_table(spark, str(tmp_path), SNAPSHOTS)
    calendar_df = snapshots.snapshot_calendar(snapshots_df)
    ranges_df = snapshots.compact(snapshots_df, calendar_df)
    assert ranges_df.count() < snapshots_df.count()
    assert collect_sorted_rows(
        snapshots.expand_ranges(ranges_df, calendar_df)
    ) == collect_sorted_rows(snapshots_df)
