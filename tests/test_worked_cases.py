"""Tests for audits and reports using small inputs and hand-calculated expected results."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from rxledger.operators import (
    episodes,
    feed_quality,
    history,
    ledger_quality,
    suppliers,
)
from rxledger.operators.records import (
    EXTRA_DATE_PATTERNS_CONF,
    get_latest_daily_records,
    normalize,
    extract_page_records,
)
from rxledger.tables import CHANGES, CLEAN, KPIS, RAW, RESPONSES, SNAPSHOTS, Table
from tests.support import (
    assert_same_rows,
    frame,
    make_raw_page,
    make_response,
    collect_sorted_rows,
)

DAYS = [date(2024, 3, 1) + timedelta(days=n) for n in range(200)]


def make_table_df(spark, table, columns, rows):
    """Build a DataFrame for ``table``, mapping each tuple to the space-separated ``columns``."""
    return frame(spark, table, (dict(zip(columns.split(), row)) for row in rows))


def make_ad_hoc_df(spark, rows, **column_types):
    return make_table_df(
        spark, Table("rows", column_types), " ".join(column_types), rows
    )


def make_changes_df(spark, rows):
    return make_table_df(spark, CHANGES, "change_date shortage_key change_type", rows)


def test_survival_curve_censors_open_and_discontinued_episodes(spark):
    episode_rows = [
        (2, "Resolved"),
        (3, None),
        (5, "Resolved"),
        (5, "Discontinued"),
        (9, "Resolved"),
    ]
    column_types = {
        "therapeutic_category": "string",
        "duration_days": "bigint",
        "end_status": "string",
    }
    curve_df = episodes.survival_curves(
        make_ad_hoc_df(spark, [(None, *row) for row in episode_rows], **column_types)
    )
    expected = [(None, 2, 5, 1, 4 / 5), (None, 5, 3, 1, 8 / 15), (None, 9, 1, 1, 0.0)]
    assert_same_rows(curve_df.collect(), expected)


def test_run_completeness_counts_missing_duplicate_empty_and_invalid_offset_pages(
    spark,
):
    page_specs = [([{}, {}], 0), ([{}, None], 0), ([], 300), ([{}], "100"), ([{}], 250)]
    pages = [
        make_raw_page(
            n,
            "2024-03-04 06:00",
            results,
            meta={"skip": skip, "last_updated": "2024-03-01"},
        )
        for n, (results, skip) in enumerate(page_specs)
    ]
    pages[0]["meta_last_updated"] = DAYS[1]
    raw_df = frame(spark, RAW, pages)
    assert collect_sorted_rows(feed_quality.run_completeness(raw_df)) == [
        (DAYS[3], 5, 5, 1, 2, 1, 2, 2)
    ]
    assert collect_sorted_rows(feed_quality.page_metadata(raw_df))[0] == (
        0,
        DAYS[3],
        DAYS[1],
        DAYS[0],
        2,
        0,
    )


def test_spike_must_exceed_three_standard_deviations_and_five_updates(spark):
    baseline_changes = [
        (DAYS[n], "a", "UPDATED") for n in range(28) for _ in range(1 + 2 * (n % 2))
    ]
    latest_changes = [(DAYS[28], "a", "UPDATED")] * 6 + [
        (DAYS[28], "unknown", "UPDATED")
    ] * 4
    clean_df = make_table_df(
        spark, CLEAN, "shortage_key therapeutic_category", [("a", "Oncology")]
    )
    assert_same_rows(
        ledger_quality.detect_update_spikes(
            make_changes_df(spark, baseline_changes + latest_changes), clean_df
        ).collect(),
        [
            (DAYS[28], "Oncology", 6, 2.0, (28 / 27) ** 0.5, True),
            (DAYS[28], None, 4, 0.0, 0.0, False),
        ],
    )


def test_reconciliation_distinguishes_relisted_from_first_seen_keys(spark):
    changes_df = make_changes_df(
        spark, [(DAYS[0], "a", "NEW"), (DAYS[2], "a", "NEW"), (DAYS[2], "b", "NEW")]
    )
    kpis_df = make_table_df(spark, KPIS, "kpi_date new_shortages", [(DAYS[2], 2)])
    reconciled_df = ledger_quality.reconcile_new_counts(changes_df, kpis_df)
    assert collect_sorted_rows(reconciled_df) == [
        (DAYS[0], 1, 0, None),
        (DAYS[2], 1, 1, 2),
    ]


def test_fetch_health_reports_attempts_and_delay_per_offset(spark):
    responses = [
        make_response(1, 0, None, status=503),
        make_response(2, 0, "{", at="2024-03-01 06:00:02"),
        make_response(3, 0, {}, at="2024-03-01 06:00:07"),
        make_response(4, 100, {"meta": {"last_updated": "soon"}}),
    ]
    health_df = feed_quality.fetch_health(frame(spark, RESPONSES, responses))
    assert collect_sorted_rows(health_df) == [
        (0, 3, 1, 1, 0, 1, 7),
        (100, 1, 0, 0, 1, 0, None),
    ]


def test_reporting_lag_counts_only_newer_updates(spark):
    observations = [
        ("a", DAYS[run_day], DAYS[update_day])
        for run_day, update_day in [(1, 0), (5, 3), (6, 0), (7, 3), (20, 8)]
    ]
    daily_df = make_ad_hoc_df(
        spark, observations, shortage_key="string", run_date="date", update_date="date"
    )
    assert_same_rows(
        history.reporting_lag(daily_df).collect(), [(DAYS[0], 2, 7.0, 11.0, 12)]
    )


def test_counts_remaining_suppliers_after_discontinuations(spark):
    discontinuations = [
        ("A", DAYS[9]),
        ("B", DAYS[180]),
        ("b ", None),
        ("C", DAYS[181]),
        ("D", DAYS[0]),
    ]
    columns = "generic_name company_name discontinued_date"
    clean_df = make_table_df(
        spark, CLEAN, columns, [("Heparin", *row) for row in discontinuations]
    )
    assert collect_sorted_rows(suppliers.discontinuations(clean_df, DAYS[0])) == [
        ("heparin", None, 2, DAYS[9], 2)
    ]


def test_reports_stale_missing_and_duplicate_rows_as_discrepancies(spark):
    snapshot_rows = [
        (DAYS[0], "a", "1", "Current"),
        (DAYS[1], "a", "2", "Resolved"),
        (DAYS[1], "b", "3", None),
    ]
    discrepancies_df = ledger_quality.find_discrepancies(
        make_table_df(
            spark,
            CLEAN,
            "shortage_key record_hash",
            [("a", "2"), ("b", "4"), ("c", "5")],
        ),
        make_table_df(
            spark,
            SNAPSHOTS,
            "snapshot_date shortage_key record_hash status",
            snapshot_rows,
        ),
        make_changes_df(
            spark,
            [(DAYS[0], "z", "NEW"), (DAYS[1], "b", "NEW"), (DAYS[1], "b", "UPDATED")],
        ),
        make_table_df(
            spark,
            KPIS,
            "kpi_date active_shortages resolved_shortages",
            [(DAYS[1], 1, 1)],
        ),
    )
    assert collect_sorted_rows(discrepancies_df) == [
        ("changes", DAYS[1], "a", None, "RESOLVED", 0),
        ("changes", DAYS[1], "b", "NEW", "NEW", 2),
        ("kpis", DAYS[0], "active_shortages", None, "1", 0),
        ("kpis", DAYS[0], "resolved_shortages", None, "0", 0),
        ("kpis", DAYS[1], "active_shortages", "1", "0", 1),
        ("snapshot", DAYS[1], "b", "3", "4", 1),
        ("snapshot", DAYS[1], "c", None, "5", 0),
    ]


def test_extra_date_patterns_are_configurable(spark):
    results = [
        {"update_date": text} for text in ("Mar 4, 2024", "4.3.2024", "3/4/2024")
    ]
    session = spark.newSession()
    records_df = extract_page_records(
        frame(session, RAW, [make_raw_page(1, "2024-03-05", results)])
    )
    assert collect_sorted_rows(normalize(records_df), "update_date") == [
        (DAYS[3],),
        (None,),
        (None,),
    ]
    session.conf.set(EXTRA_DATE_PATTERNS_CONF, "MMM d, yyyy|d.M.yyyy")
    assert collect_sorted_rows(normalize(records_df), "update_date") == [(DAYS[3],)] * 3


@pytest.fixture(scope="module")
def deliveries(spark):
    """Return feed records for two keys.

    Key a has its date reformatted, is resolved, and is overwritten by its initial record in May.
    Key b appears once.
    """
    initial_record = {
        "package_ndc": "a",
        "status": "Current",
        "update_date": "2/20/2024",
    }
    resolved_record = initial_record | {
        "status": "Resolved",
        "update_date": "3/9/2024",
        "company_name": "",
    }
    pages = [
        make_raw_page(1, "2024-03-01 06:00", [resolved_record, initial_record]),
        make_raw_page(
            2,
            "2024-03-03 06:00",
            [initial_record | {"update_date": "February 20, 2024"}],
        ),
        make_raw_page(4, "2024-03-11 06:00", [resolved_record]),
        make_raw_page(3, "2024-03-11 06:00", [initial_record]),
        make_raw_page(5, "2024-04-30 23:59", [{"package_ndc": "b"}]),
        make_raw_page(6, "2024-05-01 00:00", [initial_record]),
    ]
    return extract_page_records(frame(spark, RAW, pages))


def test_reverting_to_earlier_content_creates_new_version(deliveries):
    versions = collect_sorted_rows(
        history.build_version_history(get_latest_daily_records(deliveries))
    )
    assert [row[:6] for row in versions] == [
        ("ndc:a", 1, DAYS[0], DAYS[10], DAYS[2], 2),
        ("ndc:a", 2, DAYS[10], DAYS[61], DAYS[10], 1),
        ("ndc:a", 3, DAYS[61], None, DAYS[61], 1),
        ("ndc:b", 1, DAYS[60], None, DAYS[60], 1),
    ]
    assert versions[0][6] == versions[2][6] != versions[1][6]


def test_month_end_states_forward_fill_months_without_records(deliveries):
    states_df = history.month_end_states(deliveries, lit(DAYS[61]))
    assert collect_sorted_rows(
        states_df, "month_end", "shortage_key", "status", "last_seen"
    ) == [
        (DAYS[30], "ndc:a", "Resolved", DAYS[10]),
        (DAYS[60], "ndc:a", "Resolved", DAYS[10]),
        (DAYS[60], "ndc:b", None, DAYS[60]),
        (DAYS[91], "ndc:a", "Current", DAYS[61]),
        (DAYS[91], "ndc:b", None, DAYS[60]),
    ]


def test_field_changes_detect_null_vs_empty_and_ignore_date_format(deliveries):
    expected_changes = [
        ("company_name", None, ""),
        ("status", "Current", "Resolved"),
        ("update_date", "2024-02-20", "2024-03-09"),
    ]
    assert collect_sorted_rows(
        history.field_changes(get_latest_daily_records(deliveries))
    ) == [
        *(("ndc:a", DAYS[10], field, old, new) for field, old, new in expected_changes),
        *(("ndc:a", DAYS[61], field, new, old) for field, old, new in expected_changes),
    ]


def test_stale_overwrite_detection_uses_only_latest_daily_record(deliveries):
    assert collect_sorted_rows(
        history.find_stale_overwrites(get_latest_daily_records(deliveries))
    ) == [("ndc:a", DAYS[61], "Current", date(2024, 2, 20), DAYS[8], 18)]


def test_scorecard_counts_distinct_drugs_and_resolved_keys(spark):
    rows = [
        ("a", "Acme", "Heparin", "Current", DAYS[90]),
        ("b", " ACME", "heparin\xa0", "Current", DAYS[97]),
        ("c", "acme", " ", "Current", DAYS[101]),
        ("d", "Acme", "Insulin", "current", DAYS[0]),
        ("e", "", "Insulin", "Current", None),
    ]
    columns = "shortage_key company_name generic_name status initial_posting_date"
    resolutions = [
        (11, "a"),
        (100, "a"),
        (10, "b"),
        (101, "c"),
        (11, "d"),
        (50, "unknown"),
    ]
    changes = [(DAYS[day], key, "RESOLVED") for day, key in resolutions] + [
        (DAYS[50], "e", "NEW")
    ]
    scorecard_df = suppliers.build_scorecard(
        make_table_df(spark, CLEAN, columns, rows),
        make_changes_df(spark, changes),
        DAYS[100],
    )
    assert collect_sorted_rows(scorecard_df) == [
        ("acme", 4, 3, 1, 6.5, 0.75, 2),
        (None, 1, 1, 1, None, 0.25, 0),
    ]


def test_alternative_supplier_must_have_no_active_shortage(spark):
    packages_by_drug = {
        "unknown": [(" ", "Current")],
        "sole": [("A", "Current"), ("a ", "Resolved"), (None, "Resolved")],
        "none": [
            ("A", "Current"),
            ("B", "Resolved"),
            ("B", "Current"),
            ("C", "RESOLVED"),
        ],
        "some": [("A", "Current"), ("B", "Resolved")],
        "over": [("A", "Resolved")],
        "": [("A", "Current")],
    }
    rows = [
        (drug, *package)
        for drug, packages in packages_by_drug.items()
        for package in packages
    ]
    risks_df = suppliers.supply_risk(
        make_table_df(spark, CLEAN, "generic_name company_name status", rows)
    )
    assert collect_sorted_rows(risks_df) == [
        ("none", None, 4, 2, 3, 2, 0, "no_alternative"),
        ("sole", None, 3, 1, 1, 1, 0, "sole_source"),
        ("some", None, 2, 1, 2, 1, 1, "has_alternative"),
        ("unknown", None, 1, 1, 0, 0, 0, "unknown"),
    ]
