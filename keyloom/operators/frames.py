"""Helpers for creating, unioning and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MIN_BYTES_PER_TASK = 256 * 2**10
_SPARK_MIN_BYTES_PER_TASK = 4 * 2**20
_UNKNOWN_SIZE = 2**63 - 1


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large when statistics are missing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_scan_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources ``df`` reads, excluding those of unknown size."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size()))
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it is so small that Spark would leave most cores idle.

    Spark assigns each task at least 4 MB of Parquet, which takes seconds to parse as JSON.
    A DataFrame large enough to use all cores is returned unchanged, avoiding a shuffle.
    """
    n_partitions = choose_partition_count(df)
    return df.repartition(n_partitions) if n_partitions else df


def choose_partition_count(df: DataFrame) -> int | None:
    """Return the partition count for :func:`repartition_if_small`, or None to leave ``df`` as is."""
    size = estimate_size_bytes(df)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size // _MIN_BYTES_PER_TASK
    )
    default_partitions = size // _SPARK_MIN_BYTES_PER_TASK + 1
    return n_partitions if n_partitions >= 2 * default_partitions else None


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames, using a balanced tree to keep planning fast for many inputs."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).union(union_all(dfs[mid:]))


def union_with_schema(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union zero or more DataFrames whose column order and types match ``schema``."""
    return union_all([create_empty_df(spark, schema), *dfs])


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan."""
    row = lit(None).cast(f"struct<{schema}>" if isinstance(schema, str) else schema)
    return spark.range(0).where("false").select(row.alias("row")).select("row.*")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. of view or column names) readable without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
