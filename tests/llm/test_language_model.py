"""Tests that scores from the sharded trie match a dictionary-based reference model."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from keyloom.llm import parcels
from keyloom.llm.elias_fano import EliasFano
from keyloom.llm.language_model import TrigramModel, _TrieCache
from keyloom.llm.ngram_trie import COST_QUANTIZATION_STEP
from tests.datasets import assert_same_rows, rows_of
from tests.llm.corpus import make_df, make_edge_case_rows, prose, split_words

END, DISCOUNTS = " end", (0.7, 0.85)


class ReferenceModel:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            for *context, word in self.trigrams(text):
                for start in range(3):
                    self.after[tuple(context[start:])][word] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }

    @staticmethod
    def trigrams(text):
        tokens = [" start", " start", *split_words(text), END]
        return zip(tokens, tokens[1:], tokens[2:])

    def scores(self, text):
        """Return total and in-vocabulary token counts, and unigram and trigram log10 probabilities."""
        counts, total = self.after[()], np.zeros(4)
        for *context, word in self.trigrams(text):
            unigram_prob = (counts[word] + 0.1) / (
                self.totals.get((), 0) + 0.1 * (len(counts) + 1)
            )
            prob = unigram_prob
            for history, discount in zip(
                (tuple(context[1:]), tuple(context)), DISCOUNTS
            ):
                if next_counts := self.after.get(history):
                    discounted = max(next_counts[word] - discount, 0)
                    prob = (
                        discounted + discount * len(next_counts) * prob
                    ) / self.totals[history]
            total += 1, counts[word] > 0, math.log10(unigram_prob), math.log10(prob)
        return total


@given(st.lists(st.integers(0, 2**50) | st.integers(0, 300), min_size=1), st.data())
def test_elias_fano_returns_values_and_successors(values, data):
    values = np.sort(values)
    encoded = EliasFano.of(values)
    queries = np.array([0, *values, *values + 1, data.draw(st.integers(0, 2**52))])
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    assert (
        encoded.successors(queries).tolist()
        == np.searchsorted(values, queries).tolist()
    )


def test_elias_fano_size_is_within_theoretical_bound():
    encoded = EliasFano.of(
        np.sort(np.random.default_rng(0).integers(2**24, size=2**16))
    )
    assert 8 * (
        encoded.low.data.nbytes + encoded.high.nbytes
    ) / 2**16 < 2.01 + math.log2(2**24 / 2**16)


@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 70_000))))
def test_pack_unpack_round_trip(records):
    columns = np.array(records, np.int64).reshape(-1, 2).T
    assert parcels.unpack(parcels.pack(*columns)).tolist() == columns.tolist()


def test_scores_match_reference_within_quantization_error(spark, tmp_path):
    train_rows = [*((n, prose(n, n % 50)) for n in range(200)), *make_edge_case_rows()]
    texts = [text for _, text in train_rows[180:]]
    texts += [prose(n, n % 7) + " new" for n in range(500, 550)]
    model_dir = str(tmp_path / "with space")
    TrigramModel.train(
        make_df(spark, train_rows), model_dir, DISCOUNTS, shard_size=8000
    )
    model = TrigramModel.load(spark, model_dir)
    reference = ReferenceModel(text for _, text in train_rows)
    assert model.words.tokens == reference.totals[()]
    assert len(list(tmp_path.rglob("trie-*"))) > 3

    scored_rows = sorted(model.score(make_df(spark, enumerate(texts))).collect())
    for (_, *metrics, score), text in zip(scored_rows, texts, strict=True):
        *expected_metrics, expected_score = reference.scores(text)
        assert metrics == pytest.approx(expected_metrics)
        assert score == pytest.approx(
            expected_score, abs=COST_QUANTIZATION_STEP * (2 + metrics[0] / 2)
        )


def test_probabilities_sum_to_one_including_after_split_words(spark, as_if_large):
    rng = Random(1)
    words = [f"w{n}" for n in range(40)]
    lines = (" ".join(rng.choices(["hot"] * 30 + words, k=20)) for _ in range(60))
    model = TrigramModel.train(make_df(spark, enumerate(lines)), shard_size=200)
    assert model._heads_by_class.max() > 5

    word_ids = np.arange(1, model.words.class_sizes.sum())
    for first_id, middle_id in [(2, 2), (5, 2), (2, 5), (0, 0), (1, 1)]:
        total_prob = 0
        for next_id in word_ids:
            head = model._heads(np.array([middle_id]), np.array([next_id]))
            request = model._dealt(*np.c_[[first_id, head[0], next_id, 0, 0]])
            *_, cost = model._answers(_TrieCache(), request)
            total_prob += 10 ** (-cost[0] * COST_QUANTIZATION_STEP)
        assert total_prob == pytest.approx(1, abs=0.05)


def test_scores_are_independent_of_sharding(spark):
    rng = Random(2)
    words = ["hot"] * 30 + ["warm"] * 10 + [f"w{n}" for n in range(90)]
    lines = [" ".join(rng.choices(words, k=rng.randrange(20))) for _ in range(160)]
    # Only one word ever follows "lone", so most of the heads it is split into are empty.
    train_df = make_df(spark, enumerate([*lines[:100], *["lone w1"] * 70]))
    test_df = make_df(
        spark, enumerate([*lines, "new hot new", "lone w2 lone hot lone", None])
    )
    unsplit_model, split_model = (
        TrigramModel.train(train_df, shard_size=size) for size in (2**20, 60)
    )
    assert (
        unsplit_model._heads_by_class.max() == 1
        and split_model._heads_by_class.max() > 5
    )
    assert_same_rows(split_model.score(test_df), rows_of(unsplit_model.score(test_df)))


def test_scores_are_unchanged_by_multi_stage_shuffle(spark, monkeypatch):
    docs_df = make_df(spark, [(n, prose(n, 30)) for n in range(40)])
    expected = rows_of(TrigramModel.train(docs_df, shard_size=200).score(docs_df))
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 2)
    assert_same_rows(
        TrigramModel.train(docs_df, shard_size=200).score(docs_df), expected
    )


def test_handles_duplicate_rows_and_empty_input(spark):
    model = TrigramModel.train(make_df(spark, []))
    assert model.score(make_df(spark, [])).collect() == []
    scored_rows = model.score(make_df(spark, [(None, "a b")] * 2)).collect()
    assert list(map(tuple, scored_rows)) == [(None, 3, 0, 0.0, 0.0)] * 2


def test_train_does_not_overwrite_saved_model(spark, tmp_path):
    (tmp_path / "settings.json").touch()
    with pytest.raises(FileExistsError):
        TrigramModel.train(make_df(spark, []), str(tmp_path))
