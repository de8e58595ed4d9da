"""A stored table of running aggregates that batches append to without reading existing data."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from keyloom.sources.stored import MAX_PARTS, StoredTable


class AggregateTable(StoredTable):
    """A table that stores each batch's partial aggregates as a part and merges them on read.

    ``merge_fn`` reduces its input to one row per key, preserving the columns. It must give the same
    result whether applied once or incrementally, as sum, min and max do.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(spark, path, max_parts)
        self.fold = merge_fn

    def read(self) -> DataFrame:
        """Return the merged aggregates, one row per key."""
        partials_df = super().read()
        return self.fold(partials_df) if len(self.folders()) > 1 else partials_df

    def add(
        self, partials_df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Append one batch's partial aggregates, which must have at most one row per key."""
        self.append(partials_df, notes)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self.fold(rows)
