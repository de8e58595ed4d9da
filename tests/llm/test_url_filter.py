"""Tests that reputations match exact PageRank and URL rules take precedence. All hosts are fake."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from keyloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_pages,
    compute_host_reputations,
)
from tests.datasets import assert_same_rows
from tests.llm.corpus import make_df

PAGES_SCHEMA = "page_id long, url string, html string"
RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "test", "/ok"),
]


def pagerank(links, seeds, num_hosts, damping):
    restart = np.bincount(seeds, minlength=num_hosts) / len(seeds)
    transitions = np.zeros((num_hosts, num_hosts))
    for source, target in links:
        transitions[target, source] = 1
    out_degrees = transitions.sum(axis=0)
    transitions = np.where(
        out_degrees > 0, transitions / np.maximum(out_degrees, 1), restart[:, None]
    )
    return len(seeds) * np.linalg.solve(
        np.eye(num_hosts) - damping * transitions, (1 - damping) * restart
    )


def run_url_filter(spark, rows):
    return filter_pages(make_df(spark, rows, PAGES_SCHEMA), RULES)


def test_trust_propagates_forward_and_distrust_backward(spark, as_if_large):
    rng = Random(1)
    links = [(rng.randrange(40), rng.choice([0, rng.randrange(40)])) for _ in range(90)]
    seeds = [(1, ALLOW), (2, ALLOW), (2, ALLOW), (0, BLOCK), (None, BLOCK), (3, None)]
    reputations_df = compute_host_reputations(
        make_df(spark, [*links, (None, 1)], "source int, target int"),
        make_df(spark, seeds, "host int, verdict string"),
        damping=0.5,
        tolerance=0.001,
    )
    actual = np.zeros((2, 40))
    for host, trust, distrust, _ in reputations_df.collect():
        actual[:, host] = trust, distrust
    assert actual[0] == pytest.approx(pagerank(links, [1, 2], 40, 0.5), abs=0.003)
    assert actual[1] == pytest.approx(
        pagerank(map(reversed, links), [0], 40, 0.5), abs=0.003
    )


def test_blocks_hosts_linking_to_blocked_hosts_unless_trusted(spark):
    html_by_host = {
        "big-casino.test": "",
        "farm.test": '<a href="https://Big-Casino.test/">',
        "feeder.test": "<A HREF=//farm.test>",
        "news.test": "<a href='http://big-casino.test?story'>",
        "library.org": '<a href="http://news.test/a"> <a href="/local">',
        "apart.test": None,
        "sub.farm.test": None,
        "seller.test": '<a href="http://uncrawled-pills.test">',
    }
    rows = [
        (n, f"http://{host}/", html)
        for n, (host, html) in enumerate(html_by_host.items())
    ]
    result_df = run_url_filter(spark, [*rows, (9, "http://farm.test/ok/1", "")])
    assert_same_rows(
        result_df.filter("verdict = 'block'").select("host"),
        [
            (f"{name}.test",)
            for name in ("big-casino", "farm", "feeder", "sub.farm", "seller")
        ],
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected_by_url = {
        "https://WWW.Example.ORG/es/a?b#c": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            BLOCK,
        ),
        "x://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "x://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "x://example.org?/es/": ("example.org", "", None, ALLOW),
        "a/?b://É\n.test:1/://c": ("É\n.test:1", "/://c", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    result_df = run_url_filter(
        spark, [(None, url, "<p>" * 50_000) for url in expected_by_url] * 2
    )
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"),
        [*expected_by_url.values()] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []).collect() == []
