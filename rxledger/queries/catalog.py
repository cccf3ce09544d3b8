"""Registry of built-in queries by name, with parameter parsing."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from inspect import isfunction
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from rxledger.queries import (
    audits,
    dashboard,
    history,
    models,
    records,
    reports,
    runs,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (runs, records, dashboard, history, audits, reports, streams, models)
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

_PARAMETER_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence: lambda text: text.split("|") if text else [],
}


def parameter_types(name: str) -> dict[str, type]:
    """Return a query's parameter types without ``| None``, excluding ``spark`` and ``data_dir``."""
    hints = get_type_hints(QUERIES[name])
    param_hints = {
        key: hint
        for key, hint in hints.items()
        if key not in ("spark", "data_dir", "return")
    }
    unwrapped_hints = {
        key: get_args(hint)[0] if isinstance(hint, UnionType) else hint
        for key, hint in param_hints.items()
    }
    return {key: get_origin(hint) or hint for key, hint in unwrapped_hints.items()}


def parse_parameters(name: str, raw_params: Mapping[str, str]) -> dict[str, object]:
    """Parse a query's arguments from strings. List values are pipe-delimited."""
    types = parameter_types(name)
    if unknown := sorted(raw_params.keys() - types.keys()):
        raise ValueError(
            f"{name} has no parameter {unknown[0]}; it takes {list(types)}"
        )
    return {
        key: _PARAMETER_PARSERS[types[key]](text) for key, text in raw_params.items()
    }
