"""Helpers for ragged arrays: many short segments stored as one flat array plus offsets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment, wrapping around on 64-bit overflow."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    # Pack each index into its key's low bits: sorting values is several times faster than argsort.
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of non-negative integers and each key's index into them."""
    order = stable_argsort(keys)
    sorted_keys = keys[order]
    is_run_start = flag_run_starts(sorted_keys)
    codes = np.empty(len(keys), np.int64)
    codes[order] = np.cumsum(is_run_start) - 1
    return sorted_keys[is_run_start], codes


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> tuple[tuple, np.ndarray]:
    """Apply :func:`factorize` to pairs of integers that together fit in 63 bits."""
    bits = int(right.max(initial=0)).bit_length()
    pairs, codes = factorize(left << bits | right)
    return (pairs >> bits, pairs & (1 << bits) - 1), codes


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices, each weighing less than ``limit`` excluding its last element."""
    starts = np.flatnonzero(
        flag_run_starts(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(weights)])]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> np.uint64(31))).view(np.int64)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array that contains no nulls."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of a string array that contains no nulls."""
    utf32_bytes = str(to_utf8_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets, treating null lists as empty."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return pc.list_flatten(list_array).to_numpy(), lengths_to_offsets(lengths)
