"""Smoothing statistics for words whose trigrams span multiple shards.

A context's *totals* are the number of tokens and the number of distinct words that follow it. Each
shard computes partial counts, which Spark aggregates and writes to shared files. Every such word
has one or more files, which are searched in place.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from keyloom.llm.arrays import flag_run_starts, stable_argsort
from keyloom.llm.shared_arrays import load_arrays, write_arrays
from keyloom.llm.word_ids import UNKNOWN, WordIds
from keyloom.sources.staging import release, stage

_COLUMNS = ["file", "before", "tokens", "followers"]
CONTEXT_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in _COLUMNS)


@dataclass(frozen=True, eq=False)
class ContextTotals:
    """Totals for all contexts whose last word belongs to a class flagged in ``is_split``."""

    words: WordIds
    is_split: np.ndarray
    contexts_per_file: int

    def tallies(
        self, first_ids: np.ndarray, middle_ids: np.ndarray, totals: np.ndarray
    ) -> pa.Table:
        """Return one shard's partial counts as rows of :data:`CONTEXT_COUNTS_SCHEMA`."""
        return pa.table(
            [self._files(first_ids, middle_ids), first_ids, *totals], _COLUMNS
        )

    def write(self, partial_counts: DataFrame) -> None:
        """Aggregate the partial counts from all shards and write the totals."""
        file_ids = partial_counts.sparkSession.range(
            int(self._files_by_class @ self.words.class_sizes)
        )
        totals = (
            partial_counts.union(file_ids.select("id", lit(UNKNOWN), lit(0), lit(0)))
            .groupBy("file", "before")
            .sum("tokens", "followers")
        )
        written_files = totals.groupBy("file").applyInArrow(
            lambda group: self._store(group), "file long"
        )
        release(stage(written_files))

    def find(self, first_ids: np.ndarray, middle_ids: np.ndarray) -> np.ndarray:
        """Look up both totals for each context, returning zeros for unseen contexts."""
        file_ids = self._files(first_ids, middle_ids)
        totals = np.zeros((2, len(middle_ids)), np.int64)
        order = stable_argsort(file_ids)
        for indices in np.split(
            order, np.flatnonzero(flag_run_starts(file_ids[order]))
        )[1:]:
            keys, *count_columns = load_arrays(self._path(file_ids[indices[0]]))
            pos = np.minimum(np.searchsorted(keys, first_ids[indices]), len(keys) - 1)
            totals[:, indices] = np.where(
                keys[pos] == first_ids[indices],
                [counts[pos] for counts in count_columns],
                0,
            )
        return totals

    @property
    def _files_by_class(self) -> np.ndarray:
        sizes = self.words.class_sizes
        max_contexts = np.minimum(self.words.class_tokens // sizes, sizes.sum())
        return (max_contexts // self.contexts_per_file + 1) * self.is_split

    def _files(self, first_ids: np.ndarray, middle_ids: np.ndarray) -> np.ndarray:
        return self.words.parts(middle_ids, self._files_by_class, first_ids)

    def _path(self, file_id: int) -> str:
        return f"{self.words.folder}/totals-{file_id}.arrow"

    def _store(self, group: pa.Table) -> pa.Table:
        file_ids, *columns = (
            values.to_numpy() for values in group.sort_by("before").columns
        )
        write_arrays(self._path(file_ids[0]), columns)
        return group.select(["file"])[:1]
