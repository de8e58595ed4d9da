"""Tests that the indexed secret scan matches a full regex scan. All credentials are fake."""

from __future__ import annotations

import re
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from keyloom.llm.secret_scan import (
    RULES,
    SecretRule,
    find_candidates,
    find_secrets,
    build_trigram_index,
)
from keyloom.llm.spans import format_spans
from keyloom.llm.trigram_queries import MATCH_ALL, build_trigram_query
from keyloom.sources.staging import stage
from tests.datasets import assert_same_rows, physical_plan
from tests.llm.corpus import make_df, make_edge_case_rows, prose

TEXT_FRAGMENTS = [
    *(
        "token",
        "Secret",
        "PASSWD",
        "api_key",
        "apikey",
        "toKen",
        "ſecret",
        "AKIA",
        "=",
        ": ",
        '"',
    ),
    *("ABCD1234", "0123456789abcdef", " ", "\n", "é😀", "xoxb-", "ghp_", "://me:", "@"),
]
INDEXED_PATTERNS = [
    "a(bc|de)+f?ghi",
    "(?i)Ab[cd]e{2,}fg",
    "(foo|bar)[0-9]*ba[rz]",
    r"^key(?!x).é?end$",
]


def reference_spans(text, rules=RULES):
    matches = sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if re.search(rule.confirm or "", match[0], re.ASCII)
    )
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in matches)


def holds(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(holds(term, text) for term in query.terms)


@pytest.mark.parametrize(
    "pattern", [*INDEXED_PATTERNS, RULES[0].pattern, RULES[4].pattern]
)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    query = build_trigram_query(pattern)
    assert holds(query, data.draw(st.from_regex(re.compile(pattern, re.ASCII))))
    assert not holds(query, "harmless words")


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{32,}", "abc|.", "(abc)*", "[^a]bc", r"\p{L}abc"]
)
def test_patterns_without_required_trigram_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_spans_match_full_scan(spark, as_if_large):
    rng = Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(400)]
    texts += ["." * offset + "token=abcdefgh" for offset in range(1018, 1026)]
    texts += ["token=secret: abcdefghij", "token='short' " + "token=abcdefgh é" * 3000]
    rows = [*enumerate(texts), *make_edge_case_rows(), *[(None, "AKIA" + "A1" * 8)] * 2]
    secrets_df = find_secrets(make_df(spark, rows))
    assert_same_rows(
        secrets_df.select("doc_id", format_spans("spans")),
        [(doc_id, reference_spans(text)) for doc_id, text in rows],
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(secrets_df))


def test_stored_index_supports_new_rules_and_prunes_candidates(spark):
    rows = [
        *((n, prose(n, 50)) for n in range(50)),
        (50, "a ZQK-1234 key"),
        (51, "zqk- only"),
    ]
    docs_df = make_df(spark, rows)
    rule = SecretRule("licence", r"ZQK-\d+")
    postings_df = stage(build_trigram_index(docs_df))
    assert (
        find_candidates(postings_df, {0: build_trigram_query(rule.pattern)}).count()
        == 2
    )
    secrets_df = find_secrets(docs_df, [rule], postings_df).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_same_rows(secrets_df, [(50, "licence", 2, 10)])


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_df(spark, [])).collect() == []
