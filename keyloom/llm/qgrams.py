"""Approximate passage matching within an edit distance, using q-gram filtering and banded alignment.

By the q-gram lemma, a passage of ``m`` characters that matches with at most ``k`` edits shares at
least ``m + 1 - q (k + 1)`` q-grams with the match, and these lie on ``k + 1`` adjacent diagonals
(text position minus passage position). Diagonal bands with fewer hits are pruned without false
negatives, and only the remaining bands are aligned.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from keyloom.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    flag_run_starts,
    slice_by_weight,
)

Q = 8

_SPACE = ord(" ")
_HITS_AT_ONCE = 2**20
_BAND_BATCH_SIZE = 2**11
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# An alignment score packs the starting diagonal into these low bits and the edit count above them.
_ORIGIN_BITS = 12


class NormalizedTexts:
    """Lowercased texts with each run of non-alphanumeric characters collapsed to one space.

    The texts are concatenated in ``points`` with ``gap`` zeros of padding around each, so a short
    alignment cannot cross a text boundary.
    """

    def __init__(self, texts: pa.Array, gap: int):
        code_points, self._text_offsets = to_code_points(texts)
        normalized = _build_normalization_table(
            max(int(code_points.max(initial=0)).bit_length(), 8)
        ).take(code_points)
        is_start = np.zeros(len(code_points) + 1, bool)
        is_start[self._text_offsets] = True
        keep_mask = normalized != _SPACE
        keep_mask[1:] |= keep_mask[:-1] & ~is_start[1:-1]
        self._origins = np.flatnonzero(keep_mask)

        offsets = np.searchsorted(self._origins, self._text_offsets)
        self.points = np.insert(normalized[self._origins], np.repeat(offsets, gap), 0)
        self.starts = offsets[:-1] + gap * np.arange(1, len(texts) + 1)
        self.lengths = np.diff(offsets)
        self.lengths -= self.points[self.starts + self.lengths - 1] == _SPACE
        self._offsets, self._gap = offsets, gap

    def original(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Map spans of ``points`` to ``(text index, start, end)`` in the original texts."""
        text_ids = (
            np.searchsorted(self.starts, (starts + ends + self._gap) // 2, "right") - 1
        )
        first, last = (
            self._offsets[text_ids]
            + np.clip(positions - self.starts[text_ids], 0, self.lengths[text_ids] - 1)
            for positions in (starts, ends - 1)
        )
        text_starts = self._text_offsets[text_ids]
        return (
            text_ids,
            self._origins[first] - text_starts,
            self._origins[last] + 1 - text_starts,
        )


class PassageIndex:
    """A q-gram index over items that are split into overlapping passages.

    Passages are ``passage_chars`` characters long and start a quarter of that length apart. A
    shorter item is a single passage if it has at least ``min_chars`` characters. The edit budget is
    ``max_edit_percent`` of the passage length, capped so that at least one q-gram stays intact.
    """

    def __init__(
        self,
        items: Sequence[str],
        passage_chars: int,
        max_edit_percent: int,
        min_chars: int,
    ):
        normalized = NormalizedTexts(pa.array(items, pa.string()), gap=Q)
        step = max(passage_chars // 4, 1)
        max_offsets = np.maximum(normalized.lengths - passage_chars, 0)
        passage_counts = np.where(
            normalized.lengths >= max(min_chars, Q), -(-max_offsets // step) + 1, 0
        )
        self.item = lengths_to_segment_ids(passage_counts)
        offsets = np.minimum(
            concat_ranges(np.zeros_like(passage_counts), passage_counts) * step,
            max_offsets[self.item],
        )
        self._points, self._starts = (
            normalized.points,
            normalized.starts[self.item] + offsets,
        )
        self._lengths = np.minimum(normalized.lengths, passage_chars)[self.item]
        self._edits = np.minimum(
            self._lengths * max_edit_percent // 100, self._lengths // Q - 1
        )
        self._least_hits = self._lengths + 1 - Q * (self._edits + 1)
        self._stride = int(self._edits.max(initial=0)) + 1
        self._reach = passage_chars + self._stride

        qgram_counts = self._lengths - Q + 1
        qgrams = _encode_qgrams(normalized.points)[
            concat_ranges(self._starts, qgram_counts)
        ]
        self._bits = max(len(np.unique(qgrams)).bit_length() + 4, 8)
        buckets = self._bucket(qgrams)
        order = np.argsort(buckets)
        self._passage_of = lengths_to_segment_ids(qgram_counts)[order].astype(np.int32)
        self._place_of = concat_ranges(np.zeros_like(qgram_counts), qgram_counts)[
            order
        ].astype(np.int32)
        self._buckets = lengths_to_offsets(
            np.bincount(buckets, minlength=2**self._bits)
        ).astype(np.int32)
        self._is_filled = np.diff(self._buckets) > 0

    def search(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return ``(text, item, start, end, edits)`` for passage matches, possibly with duplicates.

        Every passage that occurs in a text is reported at least once with its minimum edit distance.
        """
        normalized = NormalizedTexts(texts, gap=2 * self._stride + Q)
        passages, diagonals = self._promising_bands(normalized.points)
        alignments = [np.empty((4, 0), np.int64)]
        for batch_start in range(0, len(passages), _BAND_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _BAND_BATCH_SIZE)
            alignments.append(
                self._align(normalized.points, passages[batch], diagonals[batch])
            )
        passages, starts, ends, edits = np.hstack(alignments)
        text_ids, starts, ends = normalized.original(starts, ends)
        return text_ids, self.item[passages], starts, ends, edits

    def _bucket(self, qgrams: np.ndarray) -> np.ndarray:
        """Hash q-grams to buckets. Collisions can add hits but never lose any."""
        return (qgrams * _HASH_MULTIPLIER >> np.uint64(64 - self._bits)).view(np.int64)

    def _promising_bands(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and first diagonal of each band that meets the hit threshold.

        Bands are two strides wide and start one stride apart, so every match fits within a band.
        """
        buckets = self._bucket(_encode_qgrams(code_points))
        positions = np.flatnonzero(self._is_filled.take(buckets))
        bucket_starts = self._buckets[buckets[positions]]
        bucket_sizes = self._buckets[buckets[positions] + 1] - bucket_starts
        num_strips = (len(code_points) + self._reach) // self._stride + 2
        candidates = [np.empty(0, np.int64)]
        for batch in slice_by_weight(bucket_sizes, _HITS_AT_ONCE):
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + self._reach),
            )
            hits = concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            diagonals = (
                np.repeat(positions[batch] + self._reach, bucket_sizes[batch])
                - self._place_of[hits]
            )
            cells = (
                self._passage_of[hits] * np.int64(num_strips)
                + diagonals // self._stride
            )
            candidates.append(
                self._full_enough(cells, self._place_of[hits], num_strips)
            )
        passages, strip_ids = np.divmod(
            np.unique(np.concatenate(candidates)), num_strips
        )
        return passages, strip_ids * self._stride - self._reach

    def _full_enough(
        self, cells: np.ndarray, qgram_offsets: np.ndarray, num_strips: int
    ) -> np.ndarray:
        """Return the (passage, strip) cells that meet the hit threshold together with the next strip."""
        bits = self._reach.bit_length()
        hits = np.sort(cells << bits | qgram_offsets)
        run_starts = np.flatnonzero(flag_run_starts(hits >> bits))
        cells = hits[run_starts] >> bits
        counts = np.diff(run_starts, append=len(hits))
        counts[:-1] += counts[1:] * (np.diff(cells) == 1)
        candidates = np.flatnonzero(counts >= self._least_hits[cells // num_strips])
        cells = cells[candidates]
        counts = counts[candidates]

        # Deduplicate hits: repetitive text matches the same q-grams many times, but each counts once.
        qgram_offsets = (
            hits[concat_ranges(run_starts[candidates], counts)] & (1 << bits) - 1
        )
        band_hits = np.sort(lengths_to_segment_ids(counts) << bits | qgram_offsets)
        distinct_counts = np.bincount(band_hits[flag_run_starts(band_hits)] >> bits)
        return cells[distinct_counts >= self._least_hits[cells // num_strips]]

    def _align(
        self, code_points: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return ``(passage, start, end, edits)`` for each band's best alignment within the edit budget."""
        lengths = self._lengths[passages]
        min_diagonals = diagonals - self._stride
        band = np.arange(4 * self._stride, dtype=np.int32)[:, None]
        passage_points = self._points.take(
            self._starts[passages] + np.c_[: lengths.max()], mode="clip"
        )
        text_points = code_points.take(
            min_diagonals + np.c_[: lengths.max() + len(band)], mode="clip"
        )

        edit_cost = np.int32(1 << _ORIGIN_BITS)
        scores = np.repeat(band, len(passages), axis=1)
        for row, character in enumerate(passage_points):
            next_scores = scores + edit_cost * (
                text_points[row : row + len(band)] != character
            )
            np.minimum(next_scores[:-1], scores[1:] + edit_cost, out=next_scores[:-1])
            next_scores = (
                np.minimum.accumulate(next_scores - edit_cost * band) + edit_cost * band
            )
            np.copyto(scores, next_scores, where=row < lengths)
        edits, origin = np.divmod(scores.min(axis=0), edit_cost)
        alignments = [
            passages,
            min_diagonals + origin,
            min_diagonals + lengths + scores.argmin(axis=0),
            edits,
        ]
        return np.array(alignments)[:, edits <= self._edits[passages]]


def _encode_qgrams(code_points: np.ndarray) -> np.ndarray:
    """Pack the q-gram at each position into one integer, using the low byte of each character."""
    low_bytes = np.concatenate([code_points.astype(np.uint8), np.zeros(Q, np.uint8)])
    return np.ndarray(len(code_points), "<u8", low_bytes, strides=1)


@cache
def _build_normalization_table(bits: int) -> np.ndarray:
    """Build a lookup table from each code point below ``2 ** bits`` to its normalized form."""
    characters = map(chr, range(min(2**bits, 0x110000)))
    normalized = (
        c.lower()[0] if unicodedata.category(c)[0] in "LMN" else " " for c in characters
    )
    return np.fromiter(map(ord, normalized), np.uint32)
