"""One shard of a trigram model, stored as a trie with Elias-Fano encoded levels.

For a trigram ``a b c`` the levels are::

    heads       b             the backoff weight from b to unigrams
    followers   b -> c        the probability of c given b
    contexts    b -> a        the backoff weight from a b to b
    trigrams    (b, a) -> c   the probability of c given a b

The last level encodes ``c`` as its rank among the followers of ``b``, which is much smaller than
its ID. Probabilities are smoothed by interpolated absolute discounting and stored as *costs*:
negative log10 probabilities in integer units of :data:`COST_QUANTIZATION_STEP`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from keyloom.llm.arrays import (
    factorize_pairs,
    factorize,
    lengths_to_offsets,
    flag_run_starts,
)
from keyloom.llm.elias_fano import EliasFano, PackedIntegers

COST_QUANTIZATION_STEP = 1 / 32
# Sentinel for ``a`` that denotes the single-word context ``b``.
ANY_WORD = -1

# Maps contexts ``(a, head)`` to corpus-wide counts of the tokens and distinct words following each.
# Both are zero for unsplit words, whose head has all their trigrams and can use local counts.
SharedTotals = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class TrieLevel:
    """The children of all nodes in the previous level, each with a key and a cost.

    ``pointers`` holds the start offset of each parent's children. Each child is stored as its key
    plus one, added to the last value of the previous parent, so ``keys`` is strictly increasing.
    ``keys`` begins with a zero.
    """

    pointers: EliasFano
    keys: EliasFano
    costs: PackedIntegers

    @classmethod
    def of(
        cls, parents: np.ndarray, keys: np.ndarray, probabilities: np.ndarray
    ) -> TrieLevel:
        """Build a level from children sorted by parent and key. Every parent must have a child."""
        gaps = np.where(flag_run_starts(parents), keys + 1, np.diff(keys, prepend=0))
        costs = quantize_probabilities(probabilities)
        return cls(
            EliasFano.of(lengths_to_offsets(np.bincount(parents, minlength=1))),
            EliasFano.of(lengths_to_offsets(gaps)),
            PackedIntegers.of(costs, int(costs.max(initial=0)).bit_length()),
        )

    def find(self, parents: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the child position for each (parent, key), or -1 if missing or either is -1."""
        valid_idx = np.flatnonzero((parents >= 0) & (keys >= 0))
        (query_parents, query_keys), query_idx = factorize_pairs(
            parents[valid_idx], keys[valid_idx]
        )
        targets = self.keys[self.pointers[query_parents]] + query_keys + 1
        candidate_idx = np.minimum(
            self.keys.successors(targets), self.pointers[query_parents + 1]
        )
        positions = np.full(len(parents), -1)
        positions[valid_idx] = np.where(
            self.keys[candidate_idx] == targets, candidate_idx - 1, -1
        )[query_idx]
        return positions

    def cost(self, positions: np.ndarray, default: np.ndarray | int) -> np.ndarray:
        """Return the cost at each position, or ``default`` where the position is -1."""
        return np.where(positions >= 0, self.costs[positions], default)


@dataclass(frozen=True, eq=False)
class Trie:
    """A four-level trie holding one shard's probabilities and backoff weights."""

    heads: TrieLevel
    followers: TrieLevel
    contexts: TrieLevel
    trigrams: TrieLevel

    @classmethod
    def estimate(
        cls,
        trigrams: Sequence[np.ndarray],
        counts: np.ndarray,
        unigram_prob: Callable[[np.ndarray], np.ndarray],
        get_shared_totals: SharedTotals,
        discounts: tuple[float, float],
    ) -> Trie:
        """Build a trie from ``(a, head, c)`` trigrams and their counts. Duplicates are summed."""
        prev_words, head_ids, next_words = trigrams
        heads, head_ids = factorize(head_ids)
        (follower_head, follower_word), follower_idx = factorize_pairs(
            head_ids, next_words
        )
        (context_head, context_word), context_idx = factorize_pairs(
            head_ids, prev_words
        )
        (trigram_context, trigram_follower), trigram_idx = factorize_pairs(
            context_idx, follower_idx
        )

        totals = get_shared_totals(np.full_like(heads, ANY_WORD), heads)
        discounted_probs, head_backoff = _apply_discount(
            follower_head, follower_idx, counts, totals, discounts[0]
        )
        bigram_probs = discounted_probs + head_backoff[follower_head] * unigram_prob(
            follower_word
        )
        totals = get_shared_totals(context_word, heads[context_head])
        discounted_probs, context_backoff = _apply_discount(
            trigram_context, trigram_idx, counts, totals, discounts[1]
        )
        backoff_probs = (
            context_backoff[trigram_context] * bigram_probs[trigram_follower]
        )
        first_follower = np.flatnonzero(flag_run_starts(follower_head))[
            context_head[trigram_context]
        ]
        ranks = trigram_follower - first_follower
        return cls(
            TrieLevel.of(np.zeros_like(heads), heads, head_backoff),
            TrieLevel.of(follower_head, follower_word, bigram_probs),
            TrieLevel.of(context_head, context_word, context_backoff),
            TrieLevel.of(trigram_context, ranks, discounted_probs + backoff_probs),
        )

    @classmethod
    def from_buffers(cls, buffers: Sequence[np.ndarray]) -> Trie:
        """Create a zero-copy trie over the output of :meth:`buffers`."""
        return cls(
            *(
                TrieLevel(
                    EliasFano(PackedIntegers(pointers_low), pointers_high),
                    EliasFano(PackedIntegers(keys_low), keys_high),
                    PackedIntegers(costs),
                )
                for pointers_low, pointers_high, keys_low, keys_high, costs in batched(
                    buffers, 5
                )
            )
        )

    def buffers(self) -> list[np.ndarray]:
        """Return the trie's underlying buffers."""
        buffers = []
        for level in (self.heads, self.followers, self.contexts, self.trigrams):
            for sequence in (level.pointers, level.keys):
                buffers += [sequence.low.data, sequence.high]
            buffers.append(level.costs.data)
        return buffers

    def costs(
        self,
        trigrams: Sequence[np.ndarray],
        unigram_costs: np.ndarray,
        get_shared_totals: SharedTotals,
        discounts: tuple[float, float],
    ) -> np.ndarray:
        """Return the cost of ``c`` in each ``(a, head, c)``, backing off as needed."""
        prev_words, heads, next_words = trigrams

        def get_backoff_costs(
            level: TrieLevel, positions: np.ndarray, words: np.ndarray, discount: float
        ) -> np.ndarray:
            # A context missing from this head may exist under another head of the same word.
            costs = level.cost(positions, 0)
            missing_idx = np.flatnonzero(positions < 0)
            token_counts, follower_counts = get_shared_totals(
                words[missing_idx], heads[missing_idx]
            )
            is_seen = token_counts > 0
            costs[missing_idx[is_seen]] = quantize_probabilities(
                discount * follower_counts[is_seen] / token_counts[is_seen]
            )
            return costs

        head_idx = self.heads.find(np.zeros_like(heads), heads)
        follower_idx = self.followers.find(head_idx, next_words)
        context_idx = self.contexts.find(head_idx, prev_words)
        ranks = follower_idx - self.followers.pointers[np.maximum(head_idx, 0)]
        head_backoff = get_backoff_costs(
            self.heads, head_idx, np.full_like(heads, ANY_WORD), discounts[0]
        )
        context_backoff = get_backoff_costs(
            self.contexts, context_idx, prev_words, discounts[1]
        )
        bigram_costs = self.followers.cost(follower_idx, head_backoff + unigram_costs)
        return self.trigrams.cost(
            self.trigrams.find(context_idx, ranks), context_backoff + bigram_costs
        )


def count_contexts(
    trigrams: Sequence[np.ndarray], counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each context's ``a`` and ``head``, with its total and distinct follower counts."""
    prev_words, heads, next_words = trigrams
    context_counts = []
    for words in (np.full_like(prev_words, ANY_WORD), prev_words):
        (context_head, context_word), context_idx = factorize_pairs(
            heads, words - ANY_WORD
        )
        (follower_context, _), _ = factorize_pairs(context_idx, next_words)
        token_counts = np.bincount(context_idx, counts).astype(np.int64)
        context_counts.append(
            [
                context_word + ANY_WORD,
                context_head,
                token_counts,
                np.bincount(follower_context),
            ]
        )
    combined = np.hstack(context_counts)
    return combined[0], combined[1], combined[2:]


def quantize_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to quantized negative log10 costs."""
    return np.rint(np.log10(probabilities) / -COST_QUANTIZATION_STEP).astype(np.int64)


def _apply_discount(
    parents: np.ndarray,
    children: np.ndarray,
    counts: np.ndarray,
    shared_totals: np.ndarray,
    discount: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each child's discounted probability and each parent's backoff weight."""
    child_counts = np.bincount(children, counts)
    local_totals = np.bincount(parents, child_counts), np.bincount(parents)
    token_counts, follower_counts = np.where(
        shared_totals > 0, shared_totals, local_totals
    )
    return (child_counts - discount) / token_counts[
        parents
    ], discount * follower_counts / token_counts
