"""Tests for the daily run and its parity with the backfill and streaming jobs."""

from datetime import date

import pytest
from pyspark.sql.functions import expr
from rxledger.plans import backfill, daily
from rxledger.plans.migrate import migrate
from rxledger.plans.publish import publish_dashboard
from rxledger.streaming.ledger import maintain_daily_runs
from rxledger.streaming.replay import StreamReplay
from rxledger.tables import (
    CHANGES,
    CLEAN,
    KPIS,
    LEDGER_TABLES,
    LEGACY_KPIS,
    RAW,
    RESPONSES,
    SNAPSHOTS,
)
from tests.scenario import NOW, PAGES, RUN_DAYS
from tests.support import frame, make_raw_page, collect_sorted_rows

LATEST_SAME_DAY_PAGE = make_raw_page(
    9, "2024-03-01 23:00", [{"package_ndc": "A", "status": "Resolved"}]
)


def test_additional_same_day_page_does_not_rewrite_stored_rows(spark, store):
    replay = StreamReplay(
        frame(spark, RAW, PAGES[:2] + [LATEST_SAME_DAY_PAGE]), expr("int(id > 2)")
    )
    job = maintain_daily_runs(replay.stream, store, replay.checkpoint)
    replay.play(job, batches=1)
    initial_files = set(store.read(SNAPSHOTS).inputFiles())
    replay.play(job)
    assert initial_files < set(store.read(SNAPSHOTS).inputFiles())
    assert store.held_rows(SNAPSHOTS).count() == 5 + 1
    assert collect_sorted_rows(daily.summarize_runs(store, RUN_DAYS[:1])) == [
        (RUN_DAYS[0], 5, 3, 1, 30.0, 30.0, 5, 5, 0, 0)
    ]


@pytest.mark.parametrize("mode", ["batch", "stream"])
def test_catch_up_respects_baseline_and_new_fallback_options(spark, store, mode):
    options = {"baseline": "previous", "new_fallback": False}
    first_page, second_page, _, day3_page, day5_page = PAGES
    if mode == "batch":
        for pages in (
            [first_page, second_page, LATEST_SAME_DAY_PAGE],
            [day3_page, day5_page],
        ):
            store.append(RAW, frame(spark, RAW, pages))
            backfill.backfill(
                store, NOW, since=pages[0]["fetched_at"].date(), **options
            )
    else:
        # Day 3 arrives after day 5, then a late page changes day 3's baseline.
        pages = frame(
            spark,
            RAW,
            [first_page, second_page, day5_page, day3_page, LATEST_SAME_DAY_PAGE],
        )
        replay = StreamReplay(
            pages, expr("CASE id WHEN 4 THEN 1 WHEN 9 THEN 2 ELSE 0 END")
        )
        replay.play(
            maintain_daily_runs(replay.stream, store, replay.checkpoint, **options)
        )
    later_changes_df = store.read(CHANGES, RUN_DAYS[1:])
    assert collect_sorted_rows(
        later_changes_df, "change_date", "shortage_key", "change_type"
    ) == [
        (RUN_DAYS[2], "ndc:A", "UPDATED"),
        (RUN_DAYS[2], "ndc:B", "UPDATED"),
    ]
    assert [
        new_count
        for _, new_count in collect_sorted_rows(
            store.read(KPIS), "kpi_date", "new_shortages"
        )
    ] == [5, 0, 0]


def test_migration_is_idempotent(spark, store):
    row = dict(zip(LEGACY_KPIS.columns, (date.min, 1, 2, 3, 4, NOW)))
    legacy_df = frame(spark, LEGACY_KPIS, [row])
    for _ in range(2):
        migrate(store, legacy_df)
        assert all(store.version(table) for table in LEDGER_TABLES)
        assert collect_sorted_rows(store.read(KPIS)) == [
            (date.min, 1, 2, 3, 4, None, NOW)
        ]
