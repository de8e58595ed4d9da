"""Unpivot wide tables to one row per cell, so tables with different schemas can be combined."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from keyloom.functions.quoting import identifier, literal

CELL_COLUMNS = "column_no int, column_name string, value string"
PACKED_COLUMNS = "_table_no int, _cells array<string>"


def cell_array_sql(columns: Iterable[str]) -> str:
    """Return a SQL expression that combines string columns into one array."""
    return _string_array_sql(map(identifier, columns))


def non_null_count_sql(columns: Iterable[str]) -> str:
    """Return a SQL expression that counts a row's non-null values in the given string columns."""
    return f"size(array_compact({cell_array_sql(columns)}))"


def filled_cells(
    wide_df: DataFrame, keep: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot non-null cells of ``columns``, returning ``keep`` expressions and ``CELL_COLUMNS``.

    Column numbers are 1-based. A row with no non-null cells yields ``(0, null, null)``.
    """
    return unpack_cells(pack_cells(wide_df, keep, columns), [columns])


def pack_cells(
    wide_df: DataFrame, keep: Sequence[str], columns: Sequence[str], table_no: int = 0
) -> DataFrame:
    """Select the ``keep`` expressions and ``PACKED_COLUMNS``, a common schema for unions."""
    cells = _string_array_sql(["NULL", *map(identifier, columns)])
    return wide_df.selectExpr(*keep, f"{table_no} AS _table_no", f"{cells} AS _cells")


def unpack_cells(
    packed_df: DataFrame, columns_by_table: Sequence[Sequence[str]]
) -> DataFrame:
    """Unpivot packed tables as in :func:`filled_cells`, given column names by table number."""
    name_arrays_sql = ", ".join(
        _string_array_sql(["NULL", *map(literal, names)])
        for names in columns_by_table or [[]]
    )
    return (
        packed_df.selectExpr("*", "posexplode_outer(_cells) AS (column_no, _value)")
        .filter("_value IS NOT NULL OR (column_no = 0 AND array_max(_cells) IS NULL)")
        .selectExpr(
            "* EXCEPT (_table_no, _cells, _value)",
            f"array({name_arrays_sql})[_table_no][column_no] AS column_name",
            "_value AS value",
        )
    )


def unpivot_with_json_keys(
    wide_df: DataFrame, keep: Sequence[str], json_keys: Mapping[str, str]
) -> DataFrame:
    """Return the ``keep`` expressions, ``json_key`` and ``value`` for every cell, including nulls.

    ``json_keys`` maps each column name to its JSON key.
    """
    keys_sql = _string_array_sql(map(literal, json_keys.values()))
    return wide_df.selectExpr(
        *keep, f"posexplode({cell_array_sql(json_keys)}) AS (_at, _value)"
    ).selectExpr(
        "* EXCEPT (_at, _value)", f"get({keys_sql}, _at) AS json_key", "_value AS value"
    )


def _string_array_sql(items: Iterable[str]) -> str:
    return f"CAST(array({', '.join(items)}) AS array<string>)"
