"""Generate small edge-case tables: nulls, ties, duplicates, orphan keys, gaps and malformed JSON.

All values are synthetic, including the deliberately corrupted strings.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from rxledger import tables
from tests.support import export_table

NAMES = [
    *(
        "Amoxilen",
        " amoxilen\t",
        "AMOXILEN\xa0",
        "Amoxilan",
        "Moxilen",
        "Épinol 5%",
        "epinol 5_",
    ),
    *(
        'Say "so"',
        "back\\slash",
        "two\nlines\x01\x7f",
        "药品",
        "药😀品",
        "ocean",
        "",
        " ",
        None,
    ),
]
FORMS = ["Tablet", "tablet ", "Injection", "Capsule", "", None]
COMPANIES = ["Acme", " ACME", "Beta", "Gamma", "Delta", "ocean", "", None]
STATUSES = [
    *["Current"] * 5,
    *["Resolved"] * 3,
    "current",
    "RESOLVED",
    "Unresolved",
    "",
    None,
]
CATEGORIES = [
    ["Pain", "Eye"],
    ["Eye"],
    ["Eye", "Eye", "Pain"],
    [None, "Eye"],
    [""],
    [],
    None,
]
DATES = [
    *(
        "3/4/2024",
        "03/04/2024",
        " 2024-03-04\xa0",
        "20240304",
        "MARCH 4, 2024",
        "May 05, 2023",
    ),
    *(
        "2024-01-31t23:30:00-05:00",
        "2024-02-29 10:00",
        "12/31/2030",
        "4/2/2025",
        "2025-03-31",
    ),
    *("TBD", "02/30/2024", "2024-3-4", "3/4/24", "2024", "Mar 4, 2024", "13/04/2024"),
    *("", " ", None),
]
NDC_CODES = [*(f"{n:03}" for n in range(25)), *["hot"] * 12, " 001", "", None, None]
NON_STRING_VALUES = [7, 2.5, True, ["x", 1], {"a": None}, 20240304]
MALFORMED_PAGES = [
    *(
        "",
        "null",
        "[]",
        '"text"',
        '{"results": [{"status": "Cur',
        '{"results": [{}]} trailing',
    ),
    *(
        '{"results": {"a": 1}}',
        '{"results": "[{}]"}',
        '{"Results": [{}]}',
        '{"results": null}',
    ),
]
SEARCH_TERMS = [
    *(None, "", " ", "OXIL", "o_i", "%", "É", "药_品", "o\nl"),
    *("5\\%", "5\\", "\\a\\mox", "k\\\\s"),
]


def write_edge_case_tables(data_dir, seed=0):
    random = Random(seed)
    for table, generate_rows in (
        (tables.ARCHIVE, _generate_archive),
        (tables.RAW, _generate_raw_pages),
        (tables.RESPONSES, _generate_responses),
        (tables.CLEAN, _generate_clean_rows),
        (tables.SNAPSHOTS, _generate_snapshots),
        (tables.CHANGES, _generate_changes),
        (tables.KPIS, _generate_kpis),
        (tables.LEGACY_KPIS, _generate_kpis),
        (tables.SAVED_FILTERS, _generate_saved_filters),
    ):
        rows = list(generate_rows(random))
        random.shuffle(rows)
        export_table(data_dir, table, rows)


def write_empty_tables(data_dir):
    for table in vars(tables).values():
        if isinstance(table, tables.Table):
            export_table(data_dir, table, [])


def _random_record(random):
    return {
        "package_ndc": random.choice(NDC_CODES),
        "generic_name": random.choice(NAMES),
        "proprietary_name": random.choice(["Brand®", "", None]),
        "dosage_form": random.choice(FORMS),
        "status": random.choice(STATUSES),
        "therapeutic_category": random.choice(CATEGORIES),
        **{name: random.choice(DATES) for name in tables.DATE_FIELDS},
        "update_type": random.choice(["New", None]),
        "company_name": random.choice(COMPANIES),
    }


def _random_element(random):
    if random.random() < 0.1:
        return random.choice(
            [None, "{}", 3, [], {}, {"Status": "Current", "extra": {"a": [1]}}]
        )
    fields = {
        name: value
        for name, value in _random_record(random).items()
        if random.random() < 0.85
    }
    if random.random() < 0.3:
        fields[random.choice(tables.FEED_FIELDS)] = random.choice(
            [*NON_STRING_VALUES, '["x"]']
        )
    return fields


def _random_page(random):
    skip = random.choice([0, 0, 100, 500, -100, 150, 200.0, "300", None])
    meta = random.choice(
        [{"skip": skip, "last_updated": "2025-03-30"}, {"skip": skip}, None, "x"]
    )
    results = [_random_element(random) for _ in range(random.randint(1, 12))]
    return json.dumps(
        {"meta": meta, "results": results}, ensure_ascii=random.random() < 0.5
    )


def _random_day(random, start, days):
    return start + timedelta(days=random.randrange(days))


def _random_key(random):
    return f"ndc:{random.randrange(10, 45):03}"


def _generate_archive(random):
    record_pool = [_random_record(random) for _ in range(120)]
    days = [
        *range(12),
        14,
        15,
        30,
        31,
        95,
        96,
        180,
        181,
        250,
        272,
        273,
        274,
        300,
        340,
        365,
    ]
    for page_id in range(70):
        time_offset = timedelta(
            days=random.choice(days), seconds=random.choice([0, 0, 86399.999999])
        )
        for pos in range(random.randint(1, 12)):
            lineage = {
                "page_id": page_id,
                "pos": pos,
                "fetched_at": datetime(2024, 1, 1) + time_offset,
            }
            yield from [lineage | random.choice(record_pool)] * random.choice(
                [1, 1, 1, 3]
            )


def _generate_raw_pages(random):
    pages = [(_random_page(random), random.choice([0, 2, 3, 5, 8])) for _ in range(25)]
    pages += [(text, random.choice([2, 4])) for text in MALFORMED_PAGES]
    for page_id, (payload, day_offset) in enumerate(pages, start=-5):
        yield {
            "id": page_id,
            "fetched_at": datetime(2025, 3, 31, random.choice([0, 23]))
            + timedelta(days=day_offset),
            "meta_last_updated": random.choice([None, None, date(2025, 4, 1)]),
            "payload": payload,
        }


def _generate_responses(random):
    invalid_dates = [
        "pending",
        "2025-02-30",
        "2025-3-30",
        " 2025-03-30",
        "2025-03-30\n",
        20250330,
        "",
    ]
    responses = [(200, _random_page(random), random.randrange(9)) for _ in range(12)]
    responses += [
        (200, json.dumps({"meta": {"last_updated": text}}), 0) for text in invalid_dates
    ]
    responses += [(200, text, 1) for text in MALFORMED_PAGES[:6]]
    responses += [(200, text, 6) for text in MALFORMED_PAGES[6:]]
    responses += [
        (503, "{}", 0),
        (None, None, 2),
        (200, None, 2),
        (None, _random_page(random), 3),
    ]
    for response_id, (status, body, page_index) in enumerate(responses, start=-3):
        yield {
            "response_id": response_id,
            "requested_at": datetime(2025, 4, 1, 6, random.randrange(3)),
            "page_offset": page_index * 100,
            "http_status": status,
            "body": body,
        }


def _generate_clean_rows(random):
    for ndc in range(15, 120):
        yield _random_record(random) | {
            "shortage_key": f"ndc:{ndc:03}",
            "therapeutic_category": random.choice(["Pain", "Eye", "", None]),
            **{
                name: random.choice(
                    [
                        None,
                        date(2025, 3, 31),
                        _random_day(random, date(2021, 6, 1), 1700),
                    ]
                )
                for name in tables.DATE_FIELDS
            },
            "record_hash": random.choice("ab"),
            "ingested_at": _random_day(random, datetime(2025, 3, 29), 8),
        }


def _generate_snapshots(random):
    for day_offset in (-6, -5, -2, -1, 0, 1, 3, 4, 7):
        for key in sorted({_random_key(random) for _ in range(60)}):
            yield {
                "snapshot_date": date(2025, 3, 31) + timedelta(days=day_offset),
                "shortage_key": key,
                "record_hash": random.choice("aaab"),
                "status": random.choice(
                    [None, None, None, "Current", "Resolved", "unRESOLVED"]
                ),
                "update_date": random.choice([None, None, None, date(2025, 1, 1)]),
            }


def _generate_changes(random):
    for change_id in range(500):
        is_spike = change_id < 40
        yield {
            "id": change_id * 3,
            "change_date": (
                date(2025, 3, 20)
                if is_spike
                else _random_day(random, date(2024, 12, 28), 100)
            ),
            "shortage_key": _random_key(random),
            "change_type": random.choice(
                ["NEW", "RESOLVED", "UPDATED", "UPDATED", "updated"]
            ),
            "created_at": datetime(2025, 1, 1),
        }


def _generate_kpis(random):
    for day_offset in random.sample(range(40), 20):
        yield {
            "kpi_date": date(2025, 3, 1) + timedelta(days=day_offset),
            **{name: random.randrange(100) for name in tables.KPI_COUNTS},
            "avg_active_duration_days": random.choice([0.25, 1234.45, 400000.0]),
            "median_active_duration_days": random.choice([None, 0.0]),
            "created_at": datetime(2025, 1, 1),
        }


def _generate_saved_filters(random):
    statuses = [
        None,
        [],
        [],
        [None],
        ["Resolved", None, "Resolved", ""],
        ["Current", "current"],
    ]
    forms = [None, [], [], [None], ["Tablet", "Tablet", ""]]
    for request_id in range(80):
        yield {
            "request_id": request_id,
            "statuses": random.choice(statuses),
            "dosage_forms": random.choice(forms),
            "search_text": SEARCH_TERMS[request_id % len(SEARCH_TERMS)],
        }
