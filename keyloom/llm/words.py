"""64-bit hashing of words and word n-grams. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from keyloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    to_utf8_bytes,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)
_ODD_MULTIPLIER = 0x2545F4914F6CDD1D


class Words:
    """The words in a batch of texts, stored as byte spans in ``data`` with per-text offsets."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = to_utf8_bytes(texts)
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is deterministic across processes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        int64_view = np.ndarray(len(self.data) + 1, "<i8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = splitmix64(
            int64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, n_extra_blocks)
        byte_offsets = concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks) << 3
        blocks = int64_view[self.starts[word_idx] + byte_offsets]
        blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        blocks = splitmix64(splitmix64(blocks) + byte_offsets)
        hashes[long_word_idx] += np.add.reduceat(
            blocks, lengths_to_offsets(n_extra_blocks)[:-1]
        )
        return hashes + lengths * _ODD_MULTIPLIER


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes. Results are indexed by window start."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= _ODD_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return splitmix64(combined)
