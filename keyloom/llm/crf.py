"""A linear-chain conditional random field over a network's emission scores. Tag 0 is "outside"."""

from __future__ import annotations

import numpy as np

from keyloom.llm.arrays import lengths_to_offsets


def compute_loss_and_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``tags`` and its emission and transition gradients.

    Shapes are (position, tag, sequence) for ``emissions``, (position, sequence) for ``tags``, and
    (previous tag, next tag) for ``transitions``.
    """
    emissions = emissions - emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions.astype(float))
    exp_transitions = np.exp(transitions.astype(float))
    forward = exp_emissions.copy()
    scales = np.empty_like(exp_emissions[:, :1])
    for t in range(len(emissions)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    backward = np.ones_like(exp_emissions)
    exp_emissions = exp_emissions / scales
    for t in range(len(emissions) - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_emissions[t] * backward[t])

    one_hot_tags = tags[:, None] == np.c_[: len(transitions)]
    observed = np.zeros_like(exp_transitions)
    np.add.at(observed, (tags[:-1], tags[1:]), 1)
    expected = exp_transitions * np.tensordot(
        forward[:-1], (exp_emissions * backward)[1:], ([0, 2], [0, 2])
    )
    loss = (
        np.log(scales).sum()
        - emissions[one_hot_tags].sum()
        - (observed * transitions).sum()
    )
    return (
        loss,
        (forward * backward - one_hot_tags).astype(emissions.dtype),
        expected - observed,
    )


def find_candidate_positions(
    margins: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where the best path can have a nonzero tag.

    ``margins`` holds each position's best score margin over tag 0. A run of nonzero tags must
    outscore tag 0 both up to a position and from it onward, or the best path would drop that part.
    Positions lie along the last axis and may be a chunk of a longer sequence: the result holds
    regardless of the surrounding context.
    """
    relative = transitions - transitions[0, 0]
    continue_score = relative[1:, 1:].max()
    entry_scores = np.full(margins.shape[-1], relative[0, 1:].max())
    exit_scores = np.full(margins.shape[-1], relative[1:, 0].max())
    # Inside a run and at chunk boundaries, the adjacent tag is unknown, so use the upper bound.
    entry_scores[0] = max_entry = (relative[:, 1:] - relative[:, :1]).max()
    exit_scores[-1] = max_exit = (relative[1:] - relative[0]).max()

    gains = np.ascontiguousarray(margins + continue_score)
    inclusive_sums = gains.cumsum(axis=-1, dtype=float)
    exclusive_sums = inclusive_sums - gains
    best_start = np.maximum.accumulate(entry_scores - exclusive_sums, axis=-1)
    best_end = np.maximum.accumulate(
        (inclusive_sums + exit_scores)[..., ::-1], axis=-1
    )[..., ::-1]
    return (best_start + inclusive_sums >= continue_score - max_exit) & (
        best_end - exclusive_sums >= continue_score - max_entry
    )


def viterbi_decode(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the best tags for segments of (position, tag) scores, with tag 0 on both sides."""
    order = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[order]
    lengths = lengths[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    best_scores = np.full((len(starts), len(transitions)), -np.inf)
    best_scores[:, 0] = 0
    backpointers = np.empty(emissions.shape, np.uint8)
    for step, count in enumerate(active_counts):
        pos = starts[:count] + step
        path_scores = best_scores[:count, :, None] + transitions
        backpointers[pos], best_scores[:count] = (
            path_scores.argmax(axis=1),
            path_scores.max(axis=1) + emissions[pos],
        )

    tags = np.empty(len(emissions), np.uint8)
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step, count in reversed(list(enumerate(active_counts))):
        pos = starts[:count] + step
        tags[pos] = current_tags[:count]
        current_tags[:count] = backpointers[pos, current_tags[:count]]
    return tags
