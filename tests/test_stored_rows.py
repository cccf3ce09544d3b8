"""Tests that copying or replacing stored rows does not trigger a full shuffle of them."""

from datetime import date

import pytest

from rxledger.operators import days
from rxledger.plans import backfill
from rxledger.queries.inputs import copied_store, read_input
from rxledger.sources import parquet
from rxledger.sources.store import TableStore
from rxledger.tables import CHANGES, RAW, SNAPSHOTS
from tests import test_costs
from tests.scenario import NOW
from tests.support import export_table, frame, get_executed_plan, collect_sorted_rows
from tests.test_increments import KEY_COUNT, make_listing_page

session = test_costs.session
shuffled = test_costs.shuffled


def make_snapshot_records(day, ndc_codes):
    base_record = {"snapshot_date": date(2024, 3, day), "record_hash": "stale"}
    return [base_record | {"shortage_key": f"ndc:{code}"} for code in ndc_codes]


def test_pages_and_snapshots_are_copied_without_a_shuffle(session, shuffled, tmp_path):
    export_table(tmp_path, RAW, [make_listing_page(1, 1), make_listing_page(2, 2)])
    export_table(
        tmp_path,
        SNAPSHOTS,
        make_snapshot_records(2, range(KEY_COUNT))
        + make_snapshot_records(1, range(KEY_COUNT)),
    )
    target_store = copied_store(session, str(tmp_path), RAW, SNAPSHOTS)
    for table in (RAW, SNAPSHOTS):
        assert collect_sorted_rows(target_store.read(table)) == collect_sorted_rows(
            read_input(session, str(tmp_path), table)
        )
        assert table.name in shuffled and shuffled[table.name] == 0


@pytest.mark.parametrize(
    "day_count, width, arranged", [(3, 10, False), (100, 10, True), (3, 1000, True)]
)
def test_rebalances_partitions_exceeding_day_or_byte_limit(
    spark, monkeypatch, day_count, width, arranged
):
    monkeypatch.setattr(days, "_MAX_BYTES_IN_PLACE", 50_000)
    df = spark.range(0, 200, numPartitions=2).selectExpr(
        f"date_from_unix_date(int(id % {day_count})) AS day",
        f"repeat('x', {width}) AS text",
        "string(NULL) AS absent",
    )
    assert (
        "REBALANCE" in get_executed_plan(days.repartition_by_day_if_needed(df, "day"))
    ) == arranged


@pytest.mark.parametrize(
    "usual, small",
    [("134217728b", 32 << 20), ("1GB", 32 << 20), ("4m", 4 << 20), ("900", 900)],
)
def test_small_splits_caps_split_size_and_restores_config(session, usual, small):
    conf_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(conf_key, usual)
    with pytest.raises(OSError, match="power cut"), parquet.small_splits(session):
        assert int(session.conf.get(conf_key)) == small
        raise OSError("power cut")
    assert session.conf.get(conf_key) == usual


@pytest.mark.parametrize("strays", [0, 2])
def test_backfill_does_not_shuffle_replaced_rows(session, shuffled, tmp_path, strays):
    store = TableStore(session, str(tmp_path))
    store.append(RAW, frame(session, RAW, [make_listing_page(1, 1)]))
    store.replace(
        SNAPSHOTS,
        frame(session, SNAPSHOTS, make_snapshot_records(1, range(KEY_COUNT + strays))),
    )
    shuffled.clear()
    backfill.backfill(store, NOW)
    assert store.read(SNAPSHOTS).count() == KEY_COUNT + strays
    assert store.read(SNAPSHOTS).filter("record_hash = 'stale'").count() == strays
    assert collect_sorted_rows(store.read(CHANGES), "change_type") == [("NEW",)] * (
        KEY_COUNT + strays
    )
    assert shuffled[SNAPSHOTS.name] == KEY_COUNT + strays
