"""Materialize intermediate results as Parquet in the shared folder.

A staged result is computed only once, survives executor loss, and has a known size, which lets
Spark choose a broadcast join only when it is safe.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation

from keyloom.functions.quoting import identifier, literal
from keyloom.session import settings_for_block
from keyloom.sources.files import ScratchFolder, temporary_folder
from keyloom.sources.registry import BucketSpec, register_parquet

_SLOT_COLUMN = "slot_of_split"
# Shuffle files aren't needed after the write, but by default Spark keeps them on executor disks
# until the next garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_staging_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Files are kept until :func:`release` or application exit."""
    folder = ScratchFolder(rows.sparkSession)
    staged_df = _write_and_read_back(rows, folder.path)
    _staging_folders[staged_df] = folder
    return staged_df


def stage_bucketed(rows: DataFrame, buckets: BucketSpec) -> DataFrame:
    """Like :func:`stage`, but bucket the output for repeated joins on the same keys."""
    spark = rows.sparkSession
    folder = ScratchFolder(rows.sparkSession)
    buckets.write(rows, folder.path)
    table = register_parquet(spark, "staged", folder.path, rows.schema, buckets)
    staged_df = spark.table(table)
    # The DataFrame is already resolved, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table}")
    _staging_folders[staged_df] = folder
    return staged_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing staged DataFrames. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _staging_folders.pop(df, None):
            folder.remove()


def stage_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`stage`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return stage(rows.observe(observation, *metrics)), observation.get


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` for the duration of the context."""
    with temporary_folder(rows.sparkSession) as folder:
        yield _write_and_read_back(rows, folder)


@contextmanager
def held_apart(
    rows: DataFrame, column: str, values: Sequence[Any]
) -> Iterator[dict[Any, DataFrame]]:
    """Stage ``rows`` partitioned by ``column`` in a single pass, for the duration of the context.

    Yields a dict mapping each of ``values`` to a DataFrame of its matching rows.
    """
    when_clauses = " ".join(
        f"WHEN {identifier(column)} <=> {literal(value)} THEN {index}"
        for index, value in enumerate(values)
    )
    indexed_df = rows.selectExpr(
        "*", f"CASE {when_clauses} WHEN false THEN -1 END AS {_SLOT_COLUMN}"
    )
    with temporary_folder(rows.sparkSession) as folder:
        staged_df = _write_and_read_back(
            indexed_df.filter(f"{_SLOT_COLUMN} IS NOT NULL"), folder, _SLOT_COLUMN
        )
        yield {
            value: staged_df.filter(f"{_SLOT_COLUMN} = {index}").drop(_SLOT_COLUMN)
            for index, value in enumerate(values)
        }


def _write_and_read_back(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    with settings_for_block(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.partitionBy(*partition_by).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
