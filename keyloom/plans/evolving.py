"""Additive schema evolution for stored wide tables. Existing columns are never renamed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from keyloom.functions.parsing import parse_structure
from keyloom.functions.quoting import identifier
from keyloom.plans.discovery import collect_keys
from keyloom.plans.naming import ColumnNamer
from keyloom.plans.projection import DOCUMENT, ViewColumn


def top_level_keys(df: DataFrame, payload: str) -> list[str]:
    """Return the distinct top-level payload keys in ``df``, sorted by code point."""
    keys = df.selectExpr(
        "'any'", f"explode({parse_structure(identifier(payload)).keys()})"
    )
    return sorted(key for _, key in collect_keys(keys.distinct()))


def add_key_columns(
    columns: Mapping[str, str], keys: Iterable[str], envelope: Sequence[str]
) -> dict[str, str]:
    """Return the name-to-key mapping ``columns`` with a column appended for each new key."""
    namer = ColumnNamer(envelope, taken=columns)
    new_keys = sorted(set(keys) - set(columns.values()))
    return {**columns, **{namer.assign(key): key for key in new_keys}}


def key_columns(columns: Mapping[str, str]) -> list[ViewColumn]:
    """Build projection columns from a mapping of column names to top-level keys."""
    return [
        ViewColumn(name, DOCUMENT.child(key), (key,)) for name, key in columns.items()
    ]
