"""Block multiplication for sparse binary matrices."""

from __future__ import annotations

import numpy as np

from keyloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    stable_argsort,
    slice_by_weight,
)

# Use dense multiplication for columns that contribute to more than one in this many output cells.
_DENSE_SPEEDUP_FACTOR = 256
_DENSE_COLUMNS = 1024
_SPARSE_STEPS = 2**21

Block = tuple[np.ndarray, np.ndarray]


def count_overlaps(left: Block, right: Block) -> np.ndarray:
    """Count the columns that each row of ``left`` shares with each row of ``right``.

    Each block is a CSR-style pair of column IDs (arbitrary integers) and row offsets.
    """
    unique_columns, column_indices = np.unique(
        np.concatenate([left[0], right[0]]), return_inverse=True
    )
    left_csc = _ColumnMajorBlock(
        column_indices[: len(left[0])], left[1], len(unique_columns)
    )
    right_csc = _ColumnMajorBlock(
        column_indices[len(left[0]) :], right[1], len(unique_columns)
    )
    counts = np.zeros((left_csc.height, right_csc.height), np.int32)
    pairs_per_column = left_csc.lengths * right_csc.lengths

    dense_columns = np.flatnonzero(
        pairs_per_column * _DENSE_SPEEDUP_FACTOR > counts.size
    )
    for start in range(0, len(dense_columns), _DENSE_COLUMNS):
        batch_columns = dense_columns[start : start + _DENSE_COLUMNS]
        counts += (
            left_csc.dense(batch_columns) @ right_csc.dense(batch_columns).T
        ).astype(np.int32)

    pairs_per_column[dense_columns] = 0
    sparse_columns = np.flatnonzero(pairs_per_column)
    for batch in slice_by_weight(pairs_per_column[sparse_columns], _SPARSE_STEPS):
        entry_columns = np.repeat(
            sparse_columns[batch], left_csc.lengths[sparse_columns[batch]]
        )
        left_rows = np.repeat(
            left_csc.rows_of(sparse_columns[batch]), right_csc.lengths[entry_columns]
        )
        np.add.at(
            counts.ravel(),
            left_rows * right_csc.height + right_csc.rows_of(entry_columns),
            np.int32(1),
        )
    return counts


def find_connected_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a Boolean matrix with its component's first row, or -1 if isolated."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return row_roots, column_roots


class _ColumnMajorBlock:
    """A matrix block in compressed sparse column (CSC) format."""

    def __init__(self, columns: np.ndarray, row_offsets: np.ndarray, width: int):
        self.height = len(row_offsets) - 1
        self.lengths = np.bincount(columns, minlength=width)
        self._starts = lengths_to_offsets(self.lengths)
        self._rows = lengths_to_segment_ids(np.diff(row_offsets))[
            stable_argsort(columns)
        ]

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[concat_ranges(self._starts[columns], self.lengths[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.height, len(columns)), np.float32)
        matrix[self.rows_of(columns), lengths_to_segment_ids(self.lengths[columns])] = 1
        return matrix
