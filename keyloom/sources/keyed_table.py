"""A stored table with one row per key that supports upserts without shuffling unchanged rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from keyloom.functions.quoting import identifier
from keyloom.operators.frames import estimate_scan_bytes
from keyloom.operators.latest import latest_per_key
from keyloom.sources.registry import BucketSpec
from keyloom.sources.stored import MAX_PARTS, StoredTable


class KeyedTable(StoredTable):
    """A merge-on-read table whose first part is a base snapshot and whose later parts are deltas.

    The base is bucketed by key, so reads and upserts shuffle only the deltas. It is rewritten only
    once the deltas reach its size. Rows are deduplicated by key, keeping the one with the highest
    ``rank`` column values; nulls rank lowest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        rank: Sequence[str],
        max_updates: int = MAX_PARTS,
    ):
        super().__init__(spark, path, max_updates)
        self.key = key
        self.rank = list(rank)

    def read(self) -> DataFrame:
        """Return the highest-ranked row for each key."""
        return self.spark.sql(self._query())

    def winners(self, candidates_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the highest-ranked candidate per key, if it is new or outranks the stored row.

        The ``rival`` struct holds the stored row's rank columns and ``extra_columns``, or is null
        for a new key.
        """
        latest_df = latest_per_key(candidates_df, [self.key], self.rank)
        existing_df = self.rows_for(candidates_df).select(
            self.key, struct(*self.rank, *extra_columns).alias("rival")
        )
        is_newer = struct(*self.rank) > struct(*(f"rival.{name}" for name in self.rank))
        return latest_df.join(existing_df, self.key, "left").filter(
            col("rival").isNull() | is_newer
        )

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``lookup_df``."""
        keys_df = lookup_df.select(self.key).distinct().hint("shuffle_hash")
        return self.read().join(keys_df, self.key, "left_semi")

    def update(
        self, updates_df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Upsert rows. Keys must be unique, and each row must outrank the row it replaces."""
        self.append(updates_df, notes)

    def _first_part_buckets(self, rows: DataFrame) -> BucketSpec:
        return BucketSpec.for_size(self.spark, estimate_scan_bytes(rows), self.key)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, [self.key], self.rank)

    def _query(self) -> str:
        base_sql = self._select(self.parts[:1])
        if len(self.parts) < 2:
            return base_sql
        key = identifier(self.key)
        delta_sql = self._select(self.parts[1:])
        order_by = ", ".join(
            f"{identifier(name)} DESC NULLS LAST" for name in self.rank
        )
        row_number_sql = (
            f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS _place"
        )
        return (
            f"SELECT /*+ SHUFFLE_HASH(changed) */ * FROM ({base_sql}) base"
            f" ANTI JOIN ({delta_sql}) changed ON base.{key} = changed.{key} UNION ALL"
            f" SELECT * EXCEPT (_place) FROM (SELECT *, {row_number_sql} FROM ({delta_sql})) WHERE _place = 1"
        )
