"""Partitioned and bucketed storage layouts for index-like lookups on a JSON field.

Spark can't prune files on a value inside a JSON string. Extracting the field to a column and
partitioning or bucketing by it lets a filter scan only the files that can contain a match.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from keyloom.functions.quoting import identifier, literal
from keyloom.operators.frames import repartition_if_small, choose_partition_count
from keyloom.operators.lookup import Salting
from keyloom.sources.documents import ByColumn, DocType, DocumentTable
from keyloom.sources.registry import BucketSpec
from keyloom.sources.stored import StoredTable

_PARTITION_COLUMN = "folder"


class PartitionedLayout:
    """A table partitioned by a low-cardinality ``column``, such as a document type."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.table = StoredTable(spark, path)
        self.column = column

    def read(self) -> DataFrame:
        """Return all rows."""
        return self.table.read().drop(_PARTITION_COLUMN)

    def lookup(self, value: DocType | None) -> DataFrame:
        """Return the rows matching ``value``, using partition pruning."""
        return (
            self.table.read()
            .filter(_ByPartition(self.column).scan_filter("", value))
            .drop(_PARTITION_COLUMN)
        )

    def write(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Overwrite the table."""
        self.table.replace(self._placed(df), notes, partition_by=_PARTITION_COLUMN)

    def append(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Append rows to an existing table. They are immediately visible in its views."""
        self.table.append(self._placed(df), notes)

    def follow(
        self, source: str, schema: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Sync the table with the Parquet files at ``source``, applying ``transform``.

        Files modified after the stored watermark are appended. The manifest keeps a checksum of
        the ingested files' paths, sizes and modification times. If any of them has been changed or
        deleted, or a new file appears at or before the watermark, the table is fully rebuilt.
        """
        self.table.reload()
        spark, (watermark, stored_checksum) = self.table.spark, self.table.manifest.get(
            "source", (-1, None)
        )
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(source)
        )
        mtime_sql = "unix_millis(modificationTime)"
        hash_sql = "xxhash64(path, length, modificationTime)"
        max_mtime, current_checksum, old_files_checksum = files_df.selectExpr(
            f"coalesce(max({mtime_sql}), -1)",
            f"zeroifnull(bit_xor({hash_sql}))",
            f"zeroifnull(bit_xor({hash_sql}) FILTER (WHERE {mtime_sql} <= {watermark}))",
        ).first()
        if current_checksum == stored_checksum:
            return
        write_fn, watermark = (
            (self.append, watermark)
            if old_files_checksum == stored_checksum
            else (self.write, -1)
        )
        mtime_filter = f"unix_millis(_metadata.file_modification_time) BETWEEN {watermark + 1} AND {max_mtime}"
        df = spark.read.schema(schema).parquet(source).filter(mtime_filter)
        try:
            write_fn(transform(df), {"source": [max_mtime, current_checksum]})
        except FileExistsError:
            # A concurrent job committed first, so retry from its manifest.
            self.follow(source, schema, transform)

    def documents(
        self, name: str, envelope: Sequence[str], payload: str = "json"
    ) -> DocumentTable:
        """Return a document table whose per-type views scan only their own partitions."""
        split = _ByPartition(self.column)
        relation = self.table.relation
        return DocumentTable(
            self.table.spark, name, relation(), envelope, payload, split, relation
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add the partition column and repartition: one file per rare value, more if frequent."""
        with_partition_df = df.selectExpr(
            "*",
            f"{_partition_name_sql(identifier(self.column))} AS {_PARTITION_COLUMN}",
        )
        if num_partitions := choose_partition_count(df):
            return with_partition_df.repartitionByRange(
                num_partitions, _PARTITION_COLUMN, identifier(df.columns[0])
            )
        return with_partition_df.hint("rebalance", _PARTITION_COLUMN)


class BucketedLayout:
    """A table bucketed and sorted by a high-cardinality ``column``, such as an ID.

    A SQL equality filter reads a single bucket, and joins on the column don't shuffle this table.
    """

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.table = StoredTable(spark, path)
        self.column = column

    @property
    def hot_values(self) -> list[str | None]:
        """The skewed values that had too many rows for a single task at write time."""
        return self.table.manifest["hot_values"]

    def read(self) -> DataFrame:
        """Return all rows."""
        return self.table.spark.table(self.table.relation())

    def lookup(self, value: str | None) -> DataFrame:
        """Return the rows matching ``value``, using bucket pruning."""
        comparison = "IS NULL" if value is None else f"= {literal(value)}"
        return self.read().filter(f"{identifier(self.column)} {comparison}")

    def write(self, df: DataFrame, bucket_key: Column, size_bytes: int) -> None:
        """Overwrite the table with ``df``, adding ``bucket_key`` as the bucketing column.

        ``size_bytes`` determines the bucket count. Hot keys are salted across multiple files so
        they can be written and read in parallel.
        """
        salting = Salting.of(df, bucket_key)
        salt = salting.salt(
            identifier(self.column), ", ".join(map(identifier, df.columns))
        )
        self.table.replace(
            repartition_if_small(df).withColumn(self.column, bucket_key),
            {"hot_values": salting.hot_keys},
            buckets=BucketSpec.for_size(df.sparkSession, size_bytes, self.column),
            salt=salt if salting.hot_keys else None,
        )

    def documents(
        self, name: str, envelope: Sequence[str], payload: str = "json"
    ) -> DocumentTable:
        """Return a document table with ``column`` appended to the envelope."""
        columns = [*envelope, self.column]
        relation = self.table.relation
        return DocumentTable(
            self.table.spark, name, relation(), columns, payload, None, relation
        )


class _ByPartition(ByColumn):
    def scan_filter(self, payload: str, doc_type: DocType | None) -> str:
        value_sql = literal(doc_type)
        return f"{_PARTITION_COLUMN} = {_partition_name_sql(value_sql)} AND {identifier(self.name)} <=> {value_sql}"


def _partition_name_sql(value_sql: str) -> str:
    """Return SQL for a short, readable partition name with a hash suffix.

    Raw values are unsafe as folder names because they can be empty, long or differ only in case.
    """
    prefix_sql = f"left(regexp_replace(string({value_sql}), '[^A-Za-z0-9]+', '_'), 40)"
    return f"concat_ws('-', {prefix_sql}, hex(xxhash64(string({value_sql}))))"
