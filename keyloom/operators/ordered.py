"""Window functions for skewed keys with too many rows for a single task.

Each key's rows are split into ordered slices. The window is evaluated within each slice, and one
summary row per slice propagates counts, lag/lead values and maxima across slice boundaries.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    from_json,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from keyloom.operators.lookup import Salting
from keyloom.sources.staging import stage

SLICE_COLUMN = "_slice"

# Sentinel slice ID for keys that are not split and therefore need no summary.
_UNSLICED = -1


class SlicedFunction(Protocol):
    """A window function that can be computed slice by slice."""

    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate for one slice."""

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return the state carried over from the key's other slice summaries, or null if none."""

    def result(self, carry: Column, row_window: WindowSpec) -> Column:
        """Return the final value for each row."""


class RowNumber:
    """The 1-based row number within each key."""

    def summary(self, sort_key: Column) -> Column:
        return count("*")

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def result(self, carry: Column, row_window: WindowSpec) -> Column:
        return coalesce(carry, lit(0)) + row_number().over(row_window)


@dataclass(frozen=True)
class Lag:
    """The value of a column in the previous row."""

    column: str

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.column, sort_key)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lag(summary).over(slice_window)

    def result(self, carry: Column, row_window: WindowSpec) -> Column:
        has_previous_row = lag(lit(True)).over(row_window)
        return when(has_previous_row, lag(self.column).over(row_window)).otherwise(
            carry
        )


@dataclass(frozen=True)
class Lead:
    """The value of a column in the next row."""

    column: str

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.column, sort_key)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lead(summary).over(slice_window)

    def result(self, carry: Column, row_window: WindowSpec) -> Column:
        has_next_row = lead(lit(True)).over(row_window)
        return when(has_next_row, lead(self.column).over(row_window)).otherwise(carry)


@dataclass(frozen=True)
class RunningMax:
    """The cumulative maximum of a column, up to and including the current row."""

    column: str

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.column)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.max(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def result(self, carry: Column, row_window: WindowSpec) -> Column:
        cumulative_window = row_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return greatest(carry, F.max(self.column).over(cumulative_window))


def slice_by_range(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add the slice column using range partitioning, which balances any value distribution.

    Range boundaries vary between runs, so the result is staged to keep them stable. Spark reads
    ``df`` twice to choose them, so stage it first if it is expensive to compute.
    """
    partitioned_df = df.repartitionByRange(key, *order_by)
    return stage(partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id()))


def slice_by_counter(df: DataFrame, key: str, counter: str) -> DataFrame:
    """Add the slice column when the leading sort column is an integer unique within each key.

    Only hot keys are split, at per-key quantiles of ``counter``, so gaps in its values don't
    matter. Computing the boundaries reads only these two columns, and nothing is staged.
    """
    salting = Salting.of(df, key)
    quantiles = [i / salting.salts for i in range(1, salting.salts)]
    hot_df = df.filter(col(key).isin(list(salting.hot_keys)))
    boundaries = (
        hot_df.groupBy(key).agg(percentile_approx(counter, quantiles)).collect()
        if quantiles
        else []
    )
    if not boundaries:
        return df.withColumn(SLICE_COLUMN, lit(_UNSLICED))
    boundaries_json = json.dumps(
        {str(value): key_boundaries for value, key_boundaries in boundaries}
    )
    key_boundaries = from_json(lit(boundaries_json), "map<string, array<bigint>>")[
        col(key).cast("string")
    ]
    slice_id = array_size(
        F.filter(key_boundaries, lambda boundary: boundary < col(counter))
    )
    return df.withColumn(SLICE_COLUMN, coalesce(slice_id, lit(_UNSLICED)))


def sliced_window(
    sliced_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    /,
    **outputs: SlicedFunction,
) -> DataFrame:
    """Add window ``outputs`` per non-null ``key``, sorted by ``order_by`` (no ties allowed)."""
    sort_key = struct(*order_by)
    slice_window = Window.partitionBy(key).orderBy(SLICE_COLUMN)
    row_window = Window.partitionBy(key, SLICE_COLUMN).orderBy(*order_by)
    summaries, carries, results = [], {}, {}
    for name, function in outputs.items():
        carry_column = f"_carry_{name}"
        summaries.append(function.summary(sort_key).alias(carry_column))
        carries[carry_column] = function.carry(col(carry_column), slice_window)
        results[name] = function.result(col(carry_column), row_window)

    carry_df = (
        sliced_df.filter(col(SLICE_COLUMN) != _UNSLICED)
        .groupBy(key, SLICE_COLUMN)
        .agg(*summaries)
        .withColumns(carries)
        .dropna("all", subset=list(carries))
    )
    return (
        sliced_df.join(carry_df, [key, SLICE_COLUMN], "left")
        .withColumns(results)
        .drop(SLICE_COLUMN, *carries)
    )
