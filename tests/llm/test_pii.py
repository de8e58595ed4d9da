"""Tests for the BiLSTM-CRF tagger, its decoding and the PII regexes. All PII here is synthetic."""

from __future__ import annotations

import itertools
import re
from dataclasses import astuple, fields, replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm import crf, pii, pii_patterns
from keyloom.llm.bilstm import BiLstmCrf
from keyloom.llm.pii_examples import generate_training_examples
from keyloom.llm.pii_patterns import pattern_spans
from keyloom.llm.span_tagger import SpanTagger
from keyloom.llm.spans import SPANS_SCHEMA
from tests.datasets import assert_same_rows
from tests.llm.corpus import make_df, make_edge_case_rows, prose

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"@.+- _a(é٣",
    "a@b.c",
    "1.",
    "0255.",
    "256",
    "4242",
    "42424242",
    "+1",
]


def is_valid(kind, value):
    digits = [int(char) for char in re.findall("[0-9]", value)][::-1]
    luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits))
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    checks = {
        "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }
    return checks.get(kind, True)


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train_tagger(
        make_df(
            spark, [*((n, prose(n, 80)) for n in range(60)), *make_edge_case_rows()]
        )
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("", []),
        ("a@b.c_d@e.f", [("email", 0, 5), ("email", 5, 11)]),
        ("a@b@c.d @e.f g@", [("email", 2, 7)]),
        ("1.2.3.4.5.6.7.8", [("ip", 0, 7), ("ip", 8, 15)]),
        ("1234.2.3.4 ٣001.2.3.4", [("ip", 12, 21)]),
    ],
)
def test_matches_can_be_adjacent_but_not_start_inside_rejected_match(text, expected):
    assert pattern_spans(text) == expected


@pytest.mark.parametrize("kind", pii_patterns.PII_KINDS)
def test_pattern_starts_with_literal_or_character_class_for_fast_search(kind):
    assert pii_patterns._PATTERNS[kind].startswith(("[", r"\+"))


def test_patterns_avoid_excessive_backtracking_on_long_runs():
    assert pattern_spans("a" * 10**6 + " @ " + "7" * 10**6 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = astuple(BiLstmCrf.untrained(symbols=5, tags=3, width=2, hidden=3, seed=0))
    model = BiLstmCrf(*(3 * weight.astype(float) for weight in weights))
    symbols = rng.integers(5, size=(6, 4))
    tags = rng.integers(3, size=(6, 4))
    loss, gradients = model.gradients(symbols, tags, leak=0)
    for field, gradient in zip(fields(model), gradients, strict=True):
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        perturbed_model = replace(
            model, **{field.name: getattr(model, field.name) + perturbation}
        )
        loss_delta = perturbed_model.gradients(symbols, tags)[0] - loss
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_brute_force_and_candidates_cover_spans(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(3, 3)) + 2 * np.eye(3)
    lengths = np.array([2, 6, 1])
    scores = rng.normal(size=(9, 3)) * 3 + [2, 0, 0]

    def score_path(emissions, path):
        steps = itertools.pairwise([0, *path, 0])
        return emissions[range(len(emissions)), path].sum() + sum(
            transitions[step] for step in steps
        )

    expected = []
    for emissions in np.split(scores, [2, 8]):
        best_path = max(
            itertools.product(range(3), repeat=len(emissions)),
            key=lambda p: score_path(emissions, p),
        )
        is_candidate = crf.find_candidate_positions(
            emissions[:, 1:].max(axis=1) - emissions[:, 0], transitions
        )
        assert is_candidate[np.array(best_path) > 0].all()
        expected += best_path
    assert crf.viterbi_decode(scores, lengths, transitions).tolist() == expected


@pytest.mark.parametrize("seed", range(20))
def test_per_chunk_candidates_cover_full_sequence_spans(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(3, 3)) + seed % 5 * np.eye(3)
    scores = rng.normal(size=(600, 3)) * 4 + [3, 0, 0]
    tags = crf.viterbi_decode(scores, np.array([600]), transitions)
    margins = scores[:, 1:].max(axis=1) - scores[:, 0]
    for length in (1, 2, 5, 600):
        assert (
            crf.find_candidate_positions(margins.reshape(-1, length), transitions)
            .ravel()[tags > 0]
            .all()
        )


def test_exact_match_accuracy_on_held_out_examples(tagger):
    examples = generate_training_examples(
        [(prose(n, 80), []) for n in range(900, 920)], 1000, seed=7
    )
    predictions = tagger.spans(pa.array([text for text, _ in examples]))
    assert (
        sum(
            predicted == list(spans)
            for predicted, (_, spans) in zip(predictions, examples)
        )
        >= 970
    )


def test_spans_are_not_split_at_window_boundaries(tagger):
    phone, filler = "(555) 010-4477", prose(1, 200)
    texts = [f"{filler[:offset]} {phone} {filler}" for offset in range(300, 420)]
    expected = [
        [("phone", offset + 1, offset + 1 + len(phone))] for offset in range(300, 420)
    ]
    assert tagger.spans(pa.array(texts)) == expected


def test_scores_only_candidate_windows(tagger, monkeypatch):
    window_counts = []
    original_scores = BiLstmCrf.scores

    def scores_spy(network, symbols):
        window_counts.append(symbols.shape[1])
        return original_scores(network, symbols)

    monkeypatch.setattr(BiLstmCrf, "scores", scores_spy)
    filler = "see page 12 of part 3 and so on " * 100
    texts = pa.array([prose(1, 500), filler, f"{filler}call 555-010-4477 or {filler}"])
    assert pii._find_spans(texts, tagger)[1] == [[], [], [("phone", 3205, 3217)]]
    assert sum(window_counts) == 1


@pytest.mark.parametrize("seed", range(20))
def test_spans_overlapping_prefilter_hits_match_full_scan(tagger, seed):
    # Random weights and tiny windows produce spans that cross many window boundaries.
    network = BiLstmCrf.untrained(tagger.network.embedding.shape[1], 3, 4, 4, seed)
    network = replace(network, output=network.output * 2 ** (seed % 7))
    random_tagger = SpanTagger(["a", "b"], network, window=8, margin=seed % 3)
    rng = Random(seed)
    fragments = ["@", *"7 .-xé😀" * 3, "word " * 4, "9" * 30, " " * 30]
    texts = ["".join(rng.choices(fragments, k=count)) for count in range(80)]
    full_scan, prefiltered = (
        random_tagger.spans(pa.array(texts), pattern)
        for pattern in (None, re.compile("@"))
    )
    for text, all_spans, actual in zip(texts, full_scan, prefiltered, strict=True):
        assert actual == [
            span
            for span in all_spans
            if span in actual or "@" in text[span[1] : span[2]]
        ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*TEXT_FRAGMENTS, *"7\n²"]), max_size=8).map("".join))
def test_every_plausible_span_overlaps_a_candidate_match(text):
    candidates = [match.span() for match in pii._CANDIDATE_PATTERN.finditer(text)]
    for start, end in itertools.combinations(range(len(text) + 1), 2):
        if any(
            pii._is_plausible(text, kind, start, end)
            for kind in ("email", *pii._DIGIT_COUNT_RANGES)
        ):
            assert any(
                match_start < end and start < match_end
                for match_start, match_end in candidates
            )


def test_detects_kind_without_rule_in_text_without_digits():
    def make_example(seed):
        prefix = prose(seed, 12)[: seed % 30] + " "
        return f"{prefix}PX#QR and so on", [("patient", len(prefix), len(prefix) + 5)]

    text, spans = make_example(999)
    tagger = SpanTagger.fit([make_example(seed) for seed in range(200)], steps=100)
    assert pii._find_spans(pa.array([text]), tagger)[1] == [spans]


def test_null_empty_and_duplicate_rows_keep_their_own_spans(spark, tagger):
    text = "call 555-010-4477 now"
    phone_spans = [("phone", 5, 17)]
    rows = [
        (1, None, []),
        (2, text, phone_spans),
        (2, text, phone_spans),
        (2, "", []),
        (3, "page 7", []),
    ]
    rows += [
        (None, text, phone_spans),
        (None, None, []),
        (4, "@", []),
        (5, " \n\0😀", []),
    ]
    docs_df = make_df(spark, [row[:2] for row in rows]).coalesce(1)
    actual = pii.find_pii(docs_df, tagger, keep=["doc_id", "text"]).collect()
    actual = [(row.doc_id, row.text, list(map(tuple, row.spans))) for row in actual]
    assert sorted(actual, key=repr) == sorted(rows, key=repr)


def test_tagger_supplements_regexes_and_ignores_non_pii_numbers(spark, tagger):
    masked_by_text = {
        "write to ann.lee@mail.example.com today": "write to [EMAIL] today",
        "é😀 from 192.0.2.17, call 555-010-4477 now": "é😀 from [IP], call [PHONE] now",
        "card 4242 4242 4242 4241 and id 900-12-3456.": "card [CARD] and id [SSN].",
        "both +15550104477@example.com at once": "both [EMAIL] at once",
    }
    clean_texts = [
        "Version 2.0 of 2024-03-01 costs $1,250.99.",
        f"key {Random(1).getrandbits(160):x}",
    ]
    unchanged_rows = [*enumerate(clean_texts, 10), *make_edge_case_rows()]
    docs_df = make_df(spark, [*enumerate(masked_by_text), *unchanged_rows])

    masked_df = pii.mask_pii(docs_df, tagger)
    assert masked_df.columns == docs_df.columns
    assert_same_rows(
        masked_df.select("doc_id", "text"),
        [*enumerate(masked_by_text.values()), *unchanged_rows],
    )
    row = pii.find_pii(docs_df, tagger).filter("doc_id = 1").first()
    assert list(map(tuple, row["pattern_spans"])) == [("ip", 8, 18)]
    assert list(map(tuple, row["spans"])) == [("ip", 8, 18), ("phone", 25, 37)]


def test_learns_new_kinds_from_labelled_spans(spark):
    def make_example(seed):
        prefix, value = (
            prose(seed, 12) + " ",
            f"PX#{Random(seed).randrange(10**4, 10**5)}",
        )
        span = {"kind": "patient", "start": len(prefix), "end": len(prefix + value)}
        return f"{prefix}{value} {prose(-seed, 12)}", [span, None]

    labelled_df = make_df(
        spark, map(make_example, range(300)), f"text string, marked {SPANS_SCHEMA}"
    )
    text, [span, _] = make_example(999)
    actual = pii.train_tagger(labelled_df, "marked").spans(pa.array([text]))
    assert actual == [[tuple(span.values())]]


def test_empty_input_returns_no_rows(spark, tagger):
    assert pii.find_pii(make_df(spark, []), tagger).collect() == []
