"""Parquet outputs with atomic, manifest-based commits.

An in-place overwrite loses data if the job fails midway, and an append duplicates rows when a batch
is replayed. Instead, each write goes to a new folder (a part) and becomes visible only when a
versioned manifest references it. Nothing is deleted automatically: a superseded folder can be
removed once its readers have finished.
"""

from __future__ import annotations

import bisect
import json
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyloom.functions.quoting import identifier, literal
from keyloom.operators.frames import create_empty_df, union_all
from keyloom.sources.files import Location, ManagedFolder
from keyloom.sources.registry import (
    BucketSpec,
    AliasView,
    register_partitioned_table,
    register_parquet,
)

MAX_PARTS = 16

_PART_COLUMN = "part_of_table"

_parts_made_here: dict[str, ManagedFolder] = {}


class Output:
    """A single-writer output folder whose current state is defined by its latest manifest."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.reload()

    def reload(self) -> None:
        """Load the latest manifest, including commits from other sessions."""
        self.version = self._latest_version()
        self.manifest: dict[str, Any] = (
            json.loads(self._manifest_file(self.version).read_text())
            if self.version
            else {}
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version > 0

    @property
    def parts(self) -> list[str]:
        """The relative paths of the current version's data folders, oldest first."""
        return self.manifest.get("parts", [])

    def folders(self) -> list[str]:
        """Return the full paths of the :attr:`parts`."""
        return [f"{self.path}/{part}" for part in self.parts]

    def superseded(self) -> list[str]:
        """List the folders left by superseded or failed writes, excluding in-progress writes."""
        names = Location(self.spark, f"{self.path}/parts").names()
        finished_parts = [
            name for name in names if int(name.split("-")[0]) <= self.version
        ]
        return sorted(
            {f"{self.path}/parts/{name}" for name in finished_parts}
            - set(self.folders())
        )

    def new_part(self) -> str:
        """Generate a unique relative path for the next write attempt."""
        return f"parts/{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def commit(self, **changes: Any) -> None:
        """Write the next manifest version by merging ``changes`` into the current one."""
        manifest = {**self.manifest, **changes}
        self._manifest_file(self.version + 1).create_text(json.dumps(manifest))
        self.version, self.manifest = self.version + 1, manifest

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/manifests/{version:06d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by binary search.

        A long-running stream produces too many manifests to list.
        """

        def is_missing(version: int) -> bool:
            return not self._manifest_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


class StoredTable(Output):
    """A versioned Parquet table. Writes can commit metadata (``notes``) atomically with their data.

    When the part count exceeds ``max_parts``, the newest parts are compacted, starting at the first
    one that is no larger than all later parts combined. This bounds the part count and keeps write
    amplification low as the table grows.
    """

    def __init__(self, spark: SparkSession, path: str, max_parts: int = MAX_PARTS):
        super().__init__(spark, path)
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        """Return all rows. Columns added by schema evolution are null in older rows."""
        return self._read_folders(self.folders())

    def relation(self) -> str:
        """Return the name of a catalog view that tracks the table's latest version."""
        self.reload()
        alias_view = AliasView(self.spark, self.path)
        version = f"{self.version} {self.parts[-1:]}"
        if alias_view.version() != version:
            alias_view.point_at(self._query(), version)
        return alias_view.name

    def schema(self) -> StructType:
        """Return the table schema."""
        return StructType.fromJson(self.manifest["schema"])

    def create(
        self, schema: StructType, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Create an empty table."""
        self.commit(parts=[], schema=schema.jsonValue(), **(notes or {}))

    def replace(
        self,
        rows: DataFrame,
        notes: Mapping[str, Any] | None = None,
        *,
        partition_by: str | None = None,
        buckets: BucketSpec | None = None,
        salt: str | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, optionally bucketed or partitioned.

        Partition values must be path-safe. Rows appended later are not bucketed.
        """
        buckets = buckets or self._first_part_buckets(rows)
        layout = {"partition_by": partition_by, "buckets": buckets}
        self._write(rows, [], {**(notes or {}), **layout}, partition_by, buckets, salt)

    def append(self, rows: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Append ``rows``, which must include all existing columns and may add new ones."""
        self._write_after(self.parts, rows, notes or {})
        if len(self.parts) > self.max_parts:
            sizes = [Location(self.spark, folder).size() for folder in self.folders()]
            start_indices = (
                i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
            )
            self.compact(next(start_indices, -2))

    def compact(self, start_index: int = 0) -> None:
        """Compact the parts from ``start_index`` onward into a single part."""
        merged_df = self._merged(self._read_folders(self.folders()[start_index:]))
        self._write_after(self.parts[:start_index], merged_df, {})

    def commit(self, **changes: Any) -> None:
        super().commit(**changes)
        self.repoint()

    def repoint(self) -> None:
        """Refresh the view created by :meth:`relation`, if it exists."""
        if AliasView(self.spark, self.path).version():
            self.relation()

    def remove_superseded(self) -> list[str]:
        """Delete the superseded folders written by this application and return the rest."""
        for folder in _parts_made_here.keys() & self.superseded():
            _parts_made_here.pop(folder).remove()
        return self.superseded()

    def _first_part_buckets(self, rows: DataFrame) -> BucketSpec | None:
        return None

    def _merged(self, rows: DataFrame) -> DataFrame:
        """Return the rows to write during compaction. Subclasses may deduplicate or aggregate."""
        return rows

    def _write_after(
        self, kept: list[str], rows: DataFrame, notes: Mapping[str, Any]
    ) -> None:
        if kept:
            self._write(rows, kept, notes, self.manifest.get("partition_by"))
        else:
            self.replace(rows, notes, partition_by=self.manifest.get("partition_by"))

    def _write(
        self,
        rows: DataFrame,
        kept: list[str],
        notes: Mapping[str, Any],
        partition_by: str | None,
        buckets: BucketSpec | None = None,
        salt: str | None = None,
    ) -> None:
        part = self.new_part()
        folder = f"{self.path}/{part}"
        _parts_made_here[folder] = ManagedFolder(self.spark, folder)
        if buckets:
            buckets.write(rows, folder, salt)
        else:
            rows.write.parquet(folder, mode="append", partitionBy=partition_by)
        self.commit(parts=[*kept, part], schema=rows.schema.jsonValue(), **notes)

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema())
        read_parquet = self.spark.read.schema(self.schema()).parquet
        if self.manifest.get("partition_by"):
            return union_all(map(read_parquet, folders))
        return read_parquet(*folders)

    def _query(self) -> str:
        """Return the SQL equivalent of :meth:`read`, for use in a view definition."""
        return self._select(self.parts)

    def _select(self, parts: list[str]) -> str:
        schema = self.schema()
        partition_by = self.manifest.get("partition_by")
        columns = ", ".join(map(identifier, schema.names))
        if self.manifest.get("buckets") and parts == self.parts[:1]:
            buckets = BucketSpec(*self.manifest["buckets"])
            table = register_parquet(
                self.spark, "buckets", self.folders()[0], schema, buckets
            )
            return f"SELECT {columns} FROM {table}"

        partition_paths = {(part,): part for part in parts}
        if partition_by:
            partition_paths = {
                (part, name.removeprefix(f"{partition_by}=")): f"{part}/{name}"
                for part in parts
                for name in Location(self.spark, f"{self.path}/{part}").names()
                if name.startswith(f"{partition_by}=")
            }
        data_fields = [field for field in schema if field.name != partition_by]
        partition_columns = (
            [_PART_COLUMN, partition_by] if partition_by else [_PART_COLUMN]
        )
        table = register_partitioned_table(
            self.spark, self.path, data_fields, partition_columns, partition_paths
        )
        part_literals = ", ".join(map(literal, parts or [None]))
        return (
            f"SELECT {columns} FROM {table} WHERE {_PART_COLUMN} IN ({part_literals})"
        )
