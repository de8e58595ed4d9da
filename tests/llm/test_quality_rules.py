"""Tests that quality metrics match a reference and host blocking uses smoothed failure rates."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from keyloom.llm.quality_rules import (
    QUALITY_METRICS,
    BetaPrior,
    filter_accepted_documents,
    evaluate_quality_by_host,
)
from keyloom.operators.frames import create_small_df
from tests.datasets import assert_same_rows
from tests.llm.corpus import make_df, make_edge_case_rows, prose, split_words

SCHEMA = "doc_id long, text string, source string"


def reference_metrics(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines),
        duplicate_lines,
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "é\n",
        "# ",
        "\n",
        "a_rather_long_word_1 ",
        "a_rather_long_word_2 ",
    ]
    texts = ["".join(rng.choices(fragments[: 4 + n % 5], k=n % 90)) for n in range(300)]
    rows = [
        (doc_id, text, "host")
        for doc_id, text in [*enumerate(texts), *make_edge_case_rows()]
    ]
    assert_same_rows(
        evaluate_quality_by_host(make_df(spark, rows, SCHEMA)).select(
            "doc_id", *QUALITY_METRICS
        ),
        [(doc_id, *reference_metrics(text)) for doc_id, text, _ in rows],
    )


def test_high_failure_rate_blocks_large_host_but_not_small_host(spark, as_if_large):
    counts_by_host = {
        "spam": (180, 20),
        "unlucky": (2, 1),
        None: (30, 1),
        "giant": (60, 540),
    }
    counts_by_host |= {f"usual {n}": (2 + n % 4, 30) for n in range(20)}
    rows = [
        (doc_id, "too short" if doc_id < num_failing else prose(doc_id, 30), host)
        for host, (num_failing, num_clean) in counts_by_host.items()
        for doc_id in range(num_failing + num_clean)
    ]
    docs_df = make_df(spark, rows, SCHEMA).selectExpr(
        "*", "map('any', 'type') AS extra"
    )
    evaluated_df = evaluate_quality_by_host(docs_df, keep=["source"])
    assert evaluated_df.count() == len(rows)
    for accepted_df in (
        evaluated_df.filter("accepted"),
        filter_accepted_documents(docs_df),
    ):
        assert_same_rows(
            accepted_df.groupBy("source").count(),
            [
                (host, num_clean)
                for host, (_, num_clean) in counts_by_host.items()
                if host != "spam"
            ],
        )


def test_only_host_in_corpus_is_not_blocked(spark):
    rows = [(0, prose(0, 30), "only"), *((n, None, "only") for n in range(1, 50))]
    evaluated_df = evaluate_quality_by_host(make_df(spark, rows, SCHEMA))
    assert_same_rows(evaluated_df.filter("accepted").select("doc_id"), [(0,)])


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = Random(2)
    sizes = [rng.randint(1, 60) for _ in range(5000)]
    host_stats = [
        (size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes
    ]
    prior = BetaPrior.fit(
        create_small_df(spark, host_stats, "host_docs long, host_failures long")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality_by_host(make_df(spark, [], SCHEMA)).collect() == []
