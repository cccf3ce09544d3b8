"""Simple DuckDB SQL reference implementations of the queries, used by tests to verify results.

Each file is named after the result it computes. Its first line may declare dependencies on other
files, as ``-- uses: a, b``, which are then available as CTEs. Helper files that are not standalone
queries are in ``shared``.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def has_sql(name: str) -> bool:
    """Return whether the named query has a reference SQL implementation."""
    return (_SQL_DIR / f"{name}.sql").exists()


def load_sql(name: str) -> str:
    """Build a self-contained statement over the exported tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _add_cte(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _add_cte(name: str, ctes: dict[str, str]) -> None:
    folder = _SQL_DIR if has_sql(name) else _SQL_DIR / "shared"
    sql = (folder / f"{name}.sql").read_text(encoding="utf-8")
    if sql.startswith(_USES_DIRECTIVE):
        for dependency in sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(","):
            _add_cte(dependency.strip(), ctes)
    ctes.setdefault(name, sql)
