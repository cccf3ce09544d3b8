"""Publish dashboard panels as small tables that a front end can read directly."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from rxledger.operators import dashboard, explorer
from rxledger.parallel import in_parallel
from rxledger.sources.store import TableStore
from rxledger.tables import CHANGES, CLEAN, KPIS, RAW

# The column summed to produce each panel's control total.
CONTROL_TOTALS = {
    "refresh_status": "raw_pages",
    "latest_kpi_cards": "active_shortages",
    "kpi_trend_long": "value",
    "change_counts": "change_count",
    "status_counts": "shortage_count",
}

# The source table and builder function for each panel below the header.
_BODY_PANELS = {
    "latest_kpi_cards": (KPIS, dashboard.kpi_cards),
    "kpi_trend_long": (KPIS, dashboard.kpi_trend),
    "change_dates": (CHANGES, dashboard.change_dates),
    "change_counts": (CHANGES, dashboard.change_counts),
    "filter_options": (CLEAN, dashboard.filter_options),
    "explorer_top": (
        CLEAN,
        lambda clean: explorer.get_most_recent_rows(explorer.search(clean)),
    ),
    "status_counts": (CLEAN, dashboard.status_counts),
}


def build_dashboard_panels(store: TableStore) -> dict[str, DataFrame]:
    """Build the panels by name from one read of each table. Without KPIs, build only the header."""
    tables = {table.name: store.read(table) for table in (RAW, CLEAN, CHANGES, KPIS)}
    header = {"refresh_status": dashboard.refresh_status(tables[RAW.name])}
    if tables[KPIS.name].isEmpty():
        return header
    return header | {
        name: build_panel(tables[table.name])
        for name, (table, build_panel) in _BODY_PANELS.items()
    }


def publish_dashboard(store: TableStore, target: TableStore) -> dict[str, DataFrame]:
    """Overwrite each panel's table in ``target`` and return the written panels.

    Panels missing from this refresh are unpublished.
    """
    panels = build_dashboard_panels(store)
    for name in _BODY_PANELS.keys() - panels.keys():
        target.withdraw(name)
    writes = [partial(target.save, name, rows) for name, rows in panels.items()]
    return dict(zip(panels, in_parallel(store.spark, writes)))


def compute_control_totals(panels: dict[str, DataFrame]) -> DataFrame:
    """Return one row per panel with its row count and control total, if it has one."""

    def summarize_panel(name: str) -> DataFrame:
        column = CONTROL_TOTALS.get(name)
        total_expr = f"coalesce(sum({column}), 0)" if column else "bigint(NULL)"
        return panels[name].selectExpr(
            f"'{name}' AS panel", "count(*) AS row_count", f"{total_expr} AS total"
        )

    return reduce(DataFrame.union, map(summarize_panel, panels))
