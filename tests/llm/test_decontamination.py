"""Tests that q-gram filtering finds every match that brute-force alignment finds."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from keyloom.llm import qgrams
from keyloom.llm.decontamination import find_leaks
from tests.datasets import assert_same_rows
from tests.llm.corpus import make_df, make_edge_case_rows, prose

ITEMS_SCHEMA = "item_id long, text string"


def fewest_edits(passage: str, text: str) -> int:
    """Return the minimum edit distance between the passage and any substring of the text."""
    chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.append(row[0] + 1, np.minimum(row[:-1] + (chars != char), row[1:] + 1))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def edited(text: str, num_edits: int, rng: Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("letters", ["ab", "abcdéš"])
def test_search_returns_exactly_the_matches_within_max_edit_distance(
    monkeypatch, letters
):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 500)
    rng = Random(1)

    def random_text(length: int) -> str:
        return "".join(rng.choices(letters, k=length))

    items = [random_text(length) for length in (40, 47, 60, 80, 80)]
    texts = [
        random_text(rng.choice([0, 3, 90]))
        + edited(rng.choice(items), rng.randrange(13), rng)
        + random_text(rng.choice([0, 3, 90]))
        for _ in range(200)
    ]
    distances = {
        (text_id, item_id): fewest_edits(items[item_id], texts[text_id])
        for text_id in range(len(texts))
        for item_id in range(len(items))
    }
    actual = {}
    index = qgrams.PassageIndex(items, 80, 10, 8)
    for text_id, item_id, _, _, edits in zip(*index.search(pa.array(texts))):
        actual[text_id, item_id] = min(edits, actual.get((text_id, item_id), edits))
    assert actual == {
        pair: n for pair, n in distances.items() if n <= len(items[pair[1]]) // 10
    }
    assert 50 < len(actual) < len(texts)


@pytest.mark.parametrize("chars_per_pass", [2**20, 400])
def test_finds_leaks_despite_case_punctuation_and_typos(spark, chars_per_pass):
    first = prose(11, 50).strip(".,")
    second = prose(12, 60)
    items = [(1, first), (1, first), (None, second), (3, None), (4, ""), (5, "one")]
    prefix = prose(13, 30) + "  É "
    texts = [
        prefix + first + " " + prose(14, 30),
        "!! ".join(first.upper().split()),
        prose(15, 9000) + edited(first, 12, Random(1)),
        f"{prose(16, 20)} {second[70:190]} {prose(17, 20)} {first}",
        first[:50],
        first[50:100],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    leaks_df = find_leaks(
        make_df(spark, rows),
        make_df(spark, items, ITEMS_SCHEMA),
        chars_per_pass=chars_per_pass,
    )
    expected_item_ids = {0: "[1]", 1: "[1]", 2: "[1]", 3: "[null, 1]"}
    assert_same_rows(
        leaks_df.selectExpr("doc_id", "string(leaks.item_id)"),
        [(doc_id, expected_item_ids.get(doc_id, "[]")) for doc_id, _ in rows],
    )
    exact_match_df = leaks_df.filter("doc_id = 0").selectExpr("inline(leaks)")
    assert_same_rows(exact_match_df, [(1, len(prefix), len(prefix + first), 0)])


def test_skips_alignment_for_text_repeating_a_few_qgrams(monkeypatch):
    index = qgrams.PassageIndex(
        [f"{prose(1, 9)} the the the {prose(2, 9)}"], 80, 10, 24
    )
    monkeypatch.setattr(index, "_align", None)
    assert len(index.search(pa.array(["the " * 1000]))[0]) == 0


def test_handles_empty_documents_or_items(spark):
    docs_df = make_df(spark, [(1, "text")])
    items_df = make_df(spark, [(1, prose(1, 30))], ITEMS_SCHEMA)
    assert find_leaks(docs_df.limit(0), items_df).collect() == []
    assert list(map(tuple, find_leaks(docs_df, items_df.limit(0)).collect())) == [
        (1, [])
    ]
