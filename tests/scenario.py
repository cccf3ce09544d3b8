"""Four daily runs with hand-computed results: a duplicate key, an empty fetch and a skipped day."""

from datetime import date, datetime

from tests.support import make_raw_page

_A = {
    "package_ndc": "A",
    "generic_name": "Amoxicillin",
    "initial_posting_date": "02/20/2024",
}
_B = {
    "package_ndc": "B",
    "generic_name": "Bupivacaine",
    "status": "Current",
    "therapeutic_category": "Anesthesia",
    "initial_posting_date": "2024-01-31",
    "company_name": "Beta",
}
_B_REFORMATTED = _B | {
    "therapeutic_category": ["Anesthesia", "Other"],
    "initial_posting_date": "01/31/2024",
    "extra": 1,
}
_C = {"package_ndc": "C", "generic_name": "Cisplatin"}
_E = {"package_ndc": "E", "generic_name": "Épinéphrine"}
_F = {
    "package_ndc": "F",
    "generic_name": "Dextrose 5%",
    "initial_posting_date": "3/2/2024",
}
_H = {"generic_name": " Heparin", "dosage_form": None, "company_name": "Acme "}
_CURRENT = {"status": "Current"}
_RESOLVED = {"status": "Resolved"}

HEPARIN_KEY = "hash:a0e26414afb0570415624fe88fb42e7b3dc47ce4"

PAGES = [
    make_raw_page(
        1,
        "2024-03-01 06:00:00",
        [
            _A | _CURRENT,
            _B | {"company_name": "Acme"},
            _C | _RESOLVED | {"company_name": "Acme"},
        ],
    ),
    make_raw_page(
        2,
        "2024-03-01 06:00:01",
        [_C | _CURRENT | {"initial_posting_date": "03/03/2024"}, _H | _CURRENT, _E],
    ),
    make_raw_page(
        3,
        "2024-03-02 06:00",
        [_A | _RESOLVED, _B, _E | {"status": "resolved"}, _F | _CURRENT],
    ),
    make_raw_page(4, "2024-03-03 06:00", [_A | _CURRENT, _B_REFORMATTED]),
    make_raw_page(5, "2024-03-05 06:00", []),
]

RUN_DAYS = [date(2024, 3, day) for day in (1, 2, 3, 5)]
NOW = datetime(2024, 3, 6)

# Columns: run date; new, active and resolved counts; mean and median age; snapshot row count;
# NEW, RESOLVED and UPDATED change counts.
EXPECTED_SUMMARIES = [
    (RUN_DAYS[0], 5, 4, 0, 20.0, 20.0, 5, 5, 0, 0),
    (RUN_DAYS[1], 1, 4, 1, 15.5, 15.5, 6, 1, 2, 1),
    (RUN_DAYS[2], 2, 5, 0, 11.25, 6.5, 6, 0, 0, 1),
    (RUN_DAYS[3], 6, 5, 0, 13.25, 8.5, 6, 6, 0, 0),
]
