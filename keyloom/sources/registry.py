"""Register Parquet folders in the catalog so that views and SQL queries can read them."""

from __future__ import annotations

import hashlib
import math
import re
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from keyloom.functions.quoting import identifier, literal
from keyloom.sources.files import Location

SOURCE_NAMESPACE = "document_sources"

_BYTES_PER_BUCKET = 256 * 2**20
_MIN_BUCKETS = 8


class BucketSpec(NamedTuple):
    """Hash bucketing on ``keys``, which lets Spark join and group on them without a shuffle."""

    keys: Sequence[str]
    count: int

    @classmethod
    def for_size(cls, spark: SparkSession, size_bytes: int, *keys: str) -> BucketSpec:
        """Return a spec that splits a table of ``size_bytes`` into task-sized buckets."""
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(
            keys,
            min(
                max(math.ceil(size_bytes / _BYTES_PER_BUCKET), _MIN_BUCKETS),
                max_buckets,
            ),
        )

    def write(self, df: DataFrame, folder: str, salt: str | None = None) -> None:
        """Write bucketed Parquet to a new folder. ``salt`` splits a bucket into multiple files."""
        keys = list(map(identifier, self.keys))
        temp_table = _table_name("writing", uuid.uuid4().hex)
        salted_exprs = [f"pmod(hash({', '.join(keys)}), {self.count})", salt]
        repartitioned_df = df.repartition(
            self.count, *map(expr, salted_exprs if salt else keys)
        )
        _create_namespace(df.sparkSession)
        repartitioned_df.write.bucketBy(self.count, *self.keys).sortBy(
            *self.keys
        ).saveAsTable(
            temp_table, "parquet", path=Location(df.sparkSession, folder).qualified()
        )
        # Bucketed writes require a named table. It is external, so dropping it keeps the files.
        df.sparkSession.sql(f"DROP TABLE {temp_table}")


def register_parquet(
    spark: SparkSession,
    name: str,
    path: str,
    schema: str | StructType,
    buckets: BucketSpec | None = None,
) -> str:
    """Register an external Parquet table and return its name. Call again to pick up new files."""
    # The catalog would treat a missing folder as an empty table and resolve a relative path
    # against its own location.
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(path)
    definition = (
        f"({schema if isinstance(schema, str) else _columns_ddl(schema)}) USING parquet"
    )
    if buckets:
        keys = ", ".join(map(identifier, buckets.keys))
        definition += (
            f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets.count} BUCKETS"
        )
    return _register_external_table(
        spark, name, f"{definition} LOCATION {literal(location.qualified())}"
    )


def register_partitioned_table(
    spark: SparkSession,
    path: str,
    data_fields: Sequence[StructField],
    partition_columns: Sequence[str],
    partition_paths: Mapping[tuple[str, ...], str],
) -> str:
    """Register a partitioned external table and return its name.

    ``partition_paths`` maps the string values of ``partition_columns`` to folders under ``path``.
    """
    root = Location(spark, path).qualified()
    quoted_columns = list(map(identifier, partition_columns))
    partition_ddl = ", ".join(f"{column} string" for column in quoted_columns)
    definition = (
        f"({_columns_ddl(data_fields)}) USING parquet PARTITIONED BY ({partition_ddl})"
    )
    table = _register_external_table(
        spark, "parts", f"{definition} LOCATION {literal(root)}"
    )
    partition_clauses = []
    for values, folder in partition_paths.items():
        partition_spec = ", ".join(
            f"{column} = {literal(value)}"
            for column, value in zip(quoted_columns, values)
        )
        partition_clauses.append(
            f"PARTITION ({partition_spec}) LOCATION {literal(f'{root}/{folder}')}"
        )
    if partition_clauses:
        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
        )
    return table


class AliasView:
    """A catalog view that gives a stored output a stable name across versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.name = _table_name(
            path.rpartition("/")[2], Location(spark, path).qualified()
        )

    def version(self) -> str | None:
        """Return the version the view points to, or ``None`` if the view doesn't exist."""
        exists = self.spark.catalog.tableExists(self.name)
        return self.spark.catalog.getTable(self.name).description if exists else None

    def point_at(self, query: str, version: str) -> None:
        """Create or replace the view with ``query`` in a single statement."""
        _create_namespace(self.spark)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} COMMENT {literal(version)} AS {query}"
        )


def _register_external_table(spark: SparkSession, name: str, definition: str) -> str:
    table = _table_name(name, definition)
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(table)
    else:
        _create_namespace(spark)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {definition}")
    return table


def _create_namespace(spark: SparkSession) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {SOURCE_NAMESPACE}")


def _table_name(name: str, hash_input: str) -> str:
    prefix = re.sub("[^a-z0-9]", "_", name.lower())[:60]
    return f"{SOURCE_NAMESPACE}.{prefix}_{hashlib.sha256(hash_input.encode()).hexdigest()[:12]}"


def _columns_ddl(fields: StructType | Sequence[StructField]) -> str:
    return ", ".join(
        f"{identifier(field.name)} {field.dataType.simpleString()}" for field in fields
    )
