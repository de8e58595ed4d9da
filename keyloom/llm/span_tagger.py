"""Span tagging for texts of any length with a character-level BiLSTM-CRF.

Each text is scored in overlapping windows, and each character uses the scores from the window in
which it is furthest from an edge. Viterbi decoding then finds a single path through the whole
text, so spans that cross window boundaries are not split.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from keyloom.llm import crf
from keyloom.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    flag_run_starts,
)
from keyloom.llm.bilstm import BiLstmCrf

Span = tuple[str, int, int]

EXAMPLE_CHARS = 48

_WINDOW_BATCH_SIZE = 1024

# The network's inputs are character classes. Unlisted characters are treated as lowercase letters.
_WHITESPACE = string.whitespace + "\0\N{NO-BREAK SPACE}"
_CHAR_CLASSES = (
    _WHITESPACE,
    string.digits,
    string.ascii_uppercase,
    *"at",
    *string.punctuation,
)
_CHAR_TO_SYMBOL = np.array(
    [
        next(
            (i for i, char_class in enumerate(_CHAR_CLASSES) if chr(c) in char_class),
            len(_CHAR_CLASSES),
        )
        for c in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class SpanTagger:
    """A small model (a few KB) that tags each character with one of ``kinds`` or leaves it untagged."""

    kinds: Sequence[str]
    network: BiLstmCrf
    window: int = 400
    margin: int = 24

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, Sequence[Span]]],
        hidden_size: int = 8,
        steps: int = 700,
        seed: int = 0,
    ) -> SpanTagger:
        """Train on annotated snippets of up to :data:`EXAMPLE_CHARS`. Requires at least one span."""
        kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})
        symbols, _ = _encode_symbols(
            pa.array([text.ljust(EXAMPLE_CHARS) for text, _ in examples])
        )
        tags = np.zeros((len(examples), EXAMPLE_CHARS), np.uint8)
        for row, (_, spans) in zip(tags, examples):
            for kind, start, end in spans:
                row[start:end] = kinds.index(kind) + 1
        network = BiLstmCrf.untrained(
            len(_CHAR_CLASSES) + 1, len(kinds) + 1, 7, hidden_size, seed
        )
        network = network.trained(
            symbols.reshape(tags.shape).T, tags.T, steps, 32, 0.02, seed
        )
        return cls(kinds, network)

    def spans(
        self, texts: pa.Array, touching: re.Pattern | None = None
    ) -> list[list[Span]]:
        """Predict the spans of each text, independently of the other texts in the batch.

        ``touching`` is an optional regex prefilter that avoids scoring windows far from a match.
        Spans that overlap none of its matches may be omitted; all other spans are unaffected.
        """
        symbols, offsets = _encode_symbols(texts)
        lengths = np.diff(offsets)
        stride = self.window - 2 * self.margin
        window_counts = -(-lengths // stride)
        padded_offsets = lengths_to_offsets(window_counts * stride + 2 * self.margin)
        padded = np.zeros(padded_offsets[-1] + self.window, np.uint8)
        for dest, start, end in zip(padded_offsets + self.margin, offsets, offsets[1:]):
            padded[dest : dest + end - start] = symbols[start:end]
        starts = (
            np.repeat(padded_offsets[:-1], window_counts)
            + concat_ranges(np.zeros_like(window_counts), window_counts) * stride
        )

        if touching is None:
            positions, scores = self._doubtful(padded, starts)
        else:
            matches = _iter_matches(texts, touching, padded_offsets + self.margin)
            positions, scores = self._doubtful_around(
                matches, padded, starts, lengths_to_segment_ids(window_counts)
            )
        text_ids = np.searchsorted(padded_offsets, positions, "right") - 1
        in_bounds = positions - padded_offsets[text_ids] < lengths[text_ids]
        text_ids, positions, scores = (
            text_ids[in_bounds],
            (positions - padded_offsets[text_ids])[in_bounds],
            scores[in_bounds],
        )
        segment_keys = positions - np.arange(len(positions))
        segment_lengths = np.diff(
            np.flatnonzero(flag_run_starts(text_ids, segment_keys)),
            append=len(positions),
        )
        tags = crf.viterbi_decode(scores, segment_lengths, self.network.transitions)

        spans_per_text = [[] for _ in lengths]
        run_starts = np.flatnonzero(flag_run_starts(text_ids, segment_keys, tags))
        runs = np.array(
            [
                text_ids[run_starts],
                tags[run_starts],
                positions[run_starts],
                np.diff(run_starts, append=len(positions)),
            ]
        )
        for text_id, tag, start, length in runs.T[tags[run_starts] > 0].tolist():
            spans_per_text[text_id].append((self.kinds[tag - 1], start, start + length))
        return spans_per_text

    def _doubtful(
        self, padded: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate span positions and their scores. Only these need Viterbi decoding."""
        windows = sliding_window_view(padded, self.window)
        interior = slice(self.margin, self.window - self.margin)
        positions = [starts[:0]]
        candidate_scores = [np.empty((0, len(self.kinds) + 1), "f4")]
        for batch_offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_starts = starts[batch_offset : batch_offset + _WINDOW_BATCH_SIZE]
            scores = self.network.scores(windows[batch_starts].T)[interior]
            score_diffs = (scores[:, 1:].max(axis=1) - scores[:, 0]).T
            window_ids, offsets = np.nonzero(
                crf.find_candidate_positions(score_diffs, self.network.transitions)
            )
            positions.append(batch_starts[window_ids] + offsets)
            candidate_scores.append(scores[offsets, :, window_ids])
        return np.concatenate(positions), np.concatenate(candidate_scores)

    def _doubtful_around(
        self,
        matches: Iterable[slice],
        padded: np.ndarray,
        starts: np.ndarray,
        text_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the complete segments of :meth:`_doubtful` positions that overlap any of ``matches``.

        Windows that overlap a match are scored first. If a matching segment borders an unscored
        window, the rest of that text is scored too, so no path is decoded from partial scores.
        """
        match_mask = np.zeros(len(padded), bool)
        for match in matches:
            match_mask[match] = True

        def is_in_matching_segment(positions: np.ndarray) -> np.ndarray:
            segment_ids = flag_run_starts(
                positions - np.arange(len(positions))
            ).cumsum()
            return np.isin(
                segment_ids, segment_ids[match_mask[positions + self.margin]]
            )

        has_match = sliding_window_view(match_mask, self.window)[starts].any(axis=1)
        positions, scores = self._doubtful(padded, starts[has_match])
        keep_mask = is_in_matching_segment(positions)
        adjacent_positions = [starts - 1, starts + self.window - 2 * self.margin]
        borders_segment = ~has_match & np.isin(
            adjacent_positions, positions[keep_mask], kind="table"
        ).any(axis=0)
        if borders_segment.any():
            needs_scoring = ~has_match & np.isin(text_ids, text_ids[borders_segment])
            positions, scores = _merged(
                positions, scores, *self._doubtful(padded, starts[needs_scoring])
            )
            keep_mask = is_in_matching_segment(positions)
        return positions[keep_mask], scores[keep_mask]


def _iter_matches(
    texts: pa.Array, pattern: re.Pattern, offsets: np.ndarray
) -> Iterator[slice]:
    """Yield a slice for each match of ``pattern``, shifted by its text's entry in ``offsets``."""
    for text, offset in zip(texts, offsets.tolist()):
        for match in pattern.finditer(text.as_py()):
            yield slice(offset + match.start(), offset + match.end())


def _merged(
    positions: np.ndarray,
    scores: np.ndarray,
    other_positions: np.ndarray,
    other_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted position arrays and their scores."""
    insert_indices = np.searchsorted(positions, other_positions)
    return np.insert(positions, insert_indices, other_positions), np.insert(
        scores, insert_indices, other_scores, axis=0
    )


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points, offsets = to_code_points(texts)
    return _CHAR_TO_SYMBOL.take(code_points, mode="clip"), offsets
