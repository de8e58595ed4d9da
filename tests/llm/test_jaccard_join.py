"""Tests that the block matrix Jaccard join matches a brute-force all-pairs comparison."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from keyloom.llm.arrays import lengths_to_offsets
from keyloom.llm.jaccard_join import JaccardJoin
from keyloom.llm.sparse_product import count_overlaps
from tests.datasets import assert_same_rows
from tests.llm.corpus import make_df, make_edge_case_rows, prose, split_words


def reference_groups(rows, shingle_size, min_percent):
    """Return each row's shingle count, the rows in its connected component, and its degree."""
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (split_words(text) for _, text in rows)
    ]
    groups = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for i, shingles in enumerate(shingle_sets):
        for j in range(i):
            overlap = len(shingles & shingle_sets[j])
            if overlap and 100 * overlap >= min_percent * (
                len(shingles) + len(shingle_sets[j]) - overlap
            ):
                degrees[i] += 1
                degrees[j] += 1
                for member in (merged := groups[i] | groups[j]):
                    groups[member] = merged
    return [
        (len(shingles), [rows[i] for i in group], n)
        for shingles, group, n in zip(shingle_sets, groups, degrees)
    ]


def min_row_by_id(rows):
    return min(rows, key=lambda row: (row[0] is None, row[0]))


def corpus():
    """Build rows with edit chains, template variants, near-threshold texts and shared passages."""
    rng, texts = Random(1), []
    for seed in range(12):
        words = prose(100 + seed, 10 + 12 * seed).split()
        for _ in range(8):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = prose(rng.random(), 1).split()
            texts.append(" ".join(words))
    for length in (30, 120):
        texts += [
            f"{prose(5, length)} own{n} {prose(6, 9)} w{n % 3}" for n in range(25)
        ]
    texts += [
        " ".join(f"n{n}" for n in range(length)) for length in (19, 20, 23, 24, 29, 43)
    ]
    texts += [prose(7, 60) + " " + prose(200 + n, n) for n in range(30)]
    texts += ["a b", "A  b", "a b c", "a " * 50, "a " * 9, *texts[:5]]
    return [*zip(rng.sample(range(1000), len(texts)), texts), *make_edge_case_rows()]


@pytest.mark.parametrize("join", [JaccardJoin(4, 85), JaccardJoin(2, 50, block_rows=4)])
def test_components_and_degrees_match_reference(spark, as_if_large, join):
    rows = corpus()
    expected = reference_groups(rows, join.shingle_words, join.min_percent)
    assert_same_rows(
        join.components(make_df(spark, rows)),
        [
            (row[0], size, min_row_by_id(group)[0], n)
            for row, (size, group, n) in zip(rows, expected)
        ],
    )


def test_deduplicate_keeps_one_row_per_group_and_all_columns(spark):
    rows = corpus()
    docs_df = make_df(spark, rows)
    groups = reference_groups(rows, 5, 80)
    deduped_df = JaccardJoin(block_rows=2).deduplicate(docs_df)
    rows_without_words = [row for row in rows if not split_words(row[1])]
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [
            *rows_without_words,
            *{min_row_by_id(group) for size, group, _ in groups if size},
        ],
    )


def test_connects_large_group_without_multiplying_all_block_pairs(spark, monkeypatch):
    words = prose(1, 400).split()
    rng = Random(2)
    pair_counts = []
    edit_positions = (rng.sample(range(400), 2) for _ in range(600))
    texts = [
        " ".join("x" if i in edits else w for i, w in enumerate(words))
        for edits in edit_positions
    ]

    def multiply_spy(join, matrix, pairs, multiply=JaccardJoin._multiplied):
        pair_counts.append(pairs.count())
        return multiply(join, matrix, pairs)

    monkeypatch.setattr(JaccardJoin, "_multiplied", multiply_spy)
    deduped_df = JaccardJoin(block_rows=10).deduplicate(
        make_df(spark, enumerate(texts))
    )
    assert_same_rows(deduped_df.select("doc_id"), [(0,)])
    assert sum(pair_counts) < 6 * 60


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(make_df(spark, [])).collect() == []


def test_count_overlaps_handles_dense_and_sparse_columns():
    rng = np.random.default_rng(0)
    density = np.where(np.arange(3000) < 1100, 0.4, 0.02)
    left, right = (rng.random((num_rows, 3000)) < density for num_rows in (70, 90))
    blocks = [
        (np.nonzero(matrix)[1] - 50, lengths_to_offsets(matrix.sum(axis=1)))
        for matrix in (left, right)
    ]
    assert (count_overlaps(*blocks) == left.astype(int) @ right.T).all()
