"""Table schemas, primary keys and required columns. The library never infers a schema.

Timestamps are UTC wall-clock values (``timestamp_ntz``), so no result depends on the session's
time zone.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table's schema, constraints and storage layout.

    ``day`` names the date partition column. If ``day_from`` is set, the partition column is derived
    from that timestamp column instead of being supplied by writers. Files are sorted by
    ``clustered_by``. An upserted row with a null in the ``withdrawn_if_null`` column is a tombstone:
    it deletes the existing row with the same key.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    day: str | None = None
    day_from: str | None = None
    clustered_by: tuple[str, ...] = ()
    withdrawn_if_null: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


# The normalized fields that describe a shortage.
FIELDS = {
    "generic_name": "string",
    "proprietary_name": "string",
    "dosage_form": "string",
    "status": "string",
    "therapeutic_category": "string",
    "initial_posting_date": "date",
    "update_date": "date",
    "change_date": "date",
    "discontinued_date": "date",
    "update_type": "string",
    "company_name": "string",
}
DATE_FIELDS = tuple(name for name, dtype in FIELDS.items() if dtype == "date")

# The fields of a feed record. The package NDC is only used to build the key.
FEED_FIELDS = ("package_ndc", *FIELDS)

# The number of records requested per feed page.
PAGE_SIZE = 100

# Sorting ascending by these columns orders records from earliest to latest arrival.
ARRIVAL_ORDER = ("fetched_at", "page_id", "pos")

KPI_COUNTS = ("new_shortages", "active_shortages", "resolved_shortages")
KPI_METRICS = (*KPI_COUNTS, "avg_active_duration_days", "median_active_duration_days")

RAW = Table(
    "raw_shortages",
    {
        "id": "bigint",
        "fetched_at": "timestamp_ntz",
        "meta_last_updated": "date",
        "payload": "string",
        # Lineage columns; null for pages that were adopted or imported.
        "response_id": "bigint",
        "page_offset": "bigint",
        "element_count": "bigint",
        "fetch_id": "string",
        "attempt_no": "int",
        "run_date": "date",
    },
    key=("id",),
    required=("fetched_at", "payload"),
    day="run_date",
    day_from="fetched_at",
)

CLEAN = Table(
    "shortages_clean",
    {
        "shortage_key": "string",
        **FIELDS,
        "record_hash": "string",
        "ingested_at": "timestamp_ntz",
    },
    key=("shortage_key",),
    required=("record_hash", "ingested_at"),
    clustered_by=("status", "dosage_form"),
)

SNAPSHOTS = Table(
    "shortages_snapshot",
    {
        "snapshot_date": "date",
        "shortage_key": "string",
        "record_hash": "string",
        "status": "string",
        "update_date": "date",
    },
    key=("snapshot_date", "shortage_key"),
    required=("record_hash",),
    day="snapshot_date",
    clustered_by=("shortage_key",),
)

CHANGES = Table(
    "shortage_changes",
    {
        "id": "bigint",
        "change_date": "date",
        "shortage_key": "string",
        "change_type": "string",
        "created_at": "timestamp_ntz",
    },
    key=("id",),
    required=("change_date", "shortage_key", "change_type", "created_at"),
    day="change_date",
    clustered_by=("shortage_key",),
    withdrawn_if_null="change_type",
)

KPIS = Table(
    "daily_kpis",
    {
        "kpi_date": "date",
        "new_shortages": "bigint",
        "active_shortages": "bigint",
        "resolved_shortages": "bigint",
        "avg_active_duration_days": "double",
        "median_active_duration_days": "double",
        "created_at": "timestamp_ntz",
    },
    key=("kpi_date",),
    required=(*KPI_COUNTS, "created_at"),
)

# The tables maintained by the daily run, in write order.
LEDGER_TABLES = (RAW, CLEAN, SNAPSHOTS, CHANGES, KPIS)

LEGACY_KPIS = Table(
    "daily_kpis_legacy",
    {
        name: dtype
        for name, dtype in KPIS.columns.items()
        if name != "median_active_duration_days"
    },
    key=KPIS.key,
    required=KPIS.required,
)

RESPONSES = Table(
    "feed_responses",
    {
        "response_id": "bigint",
        "requested_at": "timestamp_ntz",
        "page_offset": "bigint",
        "http_status": "int",
        "body": "string",
    },
    key=("response_id",),
    required=("requested_at", "page_offset"),
)

ARCHIVE = Table(
    "feed_records",
    {
        "page_id": "bigint",
        "pos": "int",
        "fetched_at": "timestamp_ntz",
        **dict.fromkeys(FEED_FIELDS, "string"),
        "therapeutic_category": "array<string>",
    },
    required=("page_id", "pos", "fetched_at"),
)

SAVED_FILTERS = Table(
    "explorer_requests",
    {
        "request_id": "bigint",
        "statuses": "array<string>",
        "dosage_forms": "array<string>",
        "search_text": "string",
    },
    key=("request_id",),
)
