"""URL filtering based on allow/block rules and host reputation in the link graph.

Good sites rarely link to bad ones, so trust propagates forward along links from trusted hosts, and
distrust propagates backward along links to blocked hosts. Both scores are personalised PageRank.
A host is blocked when its distrust clearly outweighs its trust.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    explode_outer,
    expr,
    greatest,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    translate,
    when,
)

from keyloom.llm.tasks import (
    PassthroughColumns,
    column,
    pack_passthrough,
    unpack_passthrough,
)
from keyloom.operators.frames import repartition_if_small
from keyloom.operators.lookup import Salting, lookup_join
from keyloom.sources.staging import held, release, stage, stage_with_metrics

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, pharma spam and adult sites.
BLOCKED_WORDS = ("bets", "betting", "casino", "pills", "poker", "porn", "viagra", "xxx")

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
_PARENT_DOMAIN_PATTERN = r"^[^.]+\.(.+\.[^.\d]+)$"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def covers(self, host: Column) -> Column:
        """Check whether ``host`` is the rule's host or one of its subdomains."""
        return (host == self.host) | host.endswith(f".{self.host}")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    reputations: DataFrame,
    url: str = "url",
    keep: PassthroughColumns = ("page_id",),
) -> DataFrame:
    """Return the ``host``, ``path``, ``rule``, ``verdict`` and host reputation for each row.

    The longest matching rule applies, with ties going to the first. If no rule matches, the verdict
    comes from ``reputations``, and unknown hosts are allowed. A null URL, or one without ``://``,
    has an empty host and path. Input rows are not deduplicated.
    """
    host, path = col("host"), col("path")
    decisions = (
        when(
            rule.covers(host) & path.startswith(rule.path),
            lit([str(rule), rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    )
    urls = pages.select(
        pack_passthrough(keep),
        extract_host(url).alias("host"),
        _extract_url_part(url, 2).alias("path"),
    )
    classified = (
        lookup_join(urls, host=reputations)
        .withColumn("decision", coalesce(*decisions, lit(None).cast("array<string>")))
        .selectExpr(
            "kept",
            "host",
            "path",
            "decision[0] AS rule",
            f"coalesce(decision[1], if(blocked, '{BLOCK}', '{ALLOW}')) AS verdict",
            "zeroifnull(trust) AS trust",
            "zeroifnull(distrust) AS distrust",
        )
    )
    return unpack_passthrough(classified)


def extract_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_host_links(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return the distinct ``(source, target)`` edges between hosts, excluding self-loops.

    Each absolute link in a page produces an edge. A subdomain also gets an edge to its parent
    domain, so it inherits distrust if the parent is blocked.
    """
    linked_hosts = regexp_extract_all(
        coalesce(column(html), lit("")), lit(_LINKED_HOST_PATTERN)
    )
    parent_domain = regexp_extract_all(extract_host(url), lit(_PARENT_DOMAIN_PATTERN))
    return (
        pages.select(
            extract_host(url).alias("source"),
            explode_outer(array_union(linked_hosts, parent_domain)),
        )
        .select("source", _ascii_lower(col("col")).alias("target"))
        .filter("source != '' AND source != target")
        .distinct()
    )


def select_seed_hosts(
    hosts: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Return ``(host, verdict)`` for hosts that match a blocked word or a host-wide rule."""
    host = col("host")
    blocked_pattern = "|".join(map(re.escape, blocked_words)) or "(?!)"
    whole_host_rules = sorted(
        (rule for rule in rules if rule.path in ("", "/")),
        key=lambda rule: -len(rule.host),
    )
    verdict = coalesce(
        when(host.rlike(f"(?<![a-z])(?:{blocked_pattern})(?![a-z])"), BLOCK),
        *(when(rule.covers(host), rule.verdict) for rule in whole_host_rules),
    )
    return hosts.select("host", verdict.alias("verdict")).dropna()


def filter_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url: str = "url",
    html: str = "html",
    keep: PassthroughColumns = ("page_id",),
) -> DataFrame:
    """Run :func:`classify_urls` with reputations computed from the pages' own link graph.

    Seeds are selected from both the pages' hosts and the hosts they link to.
    """
    with held(extract_host_links(repartition_if_small(pages), url, html)) as links:
        hosts = (
            pages.select(extract_host(url).alias("host"))
            .union(links.select("target"))
            .distinct()
        )
        reputations = compute_host_reputations(links, select_seed_hosts(hosts, rules))
    return classify_urls(pages, rules, reputations, url, keep)


def compute_host_reputations(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.005,
    min_distrust: float = 0.02,
    distrust_ratio: float = 2.0,
) -> DataFrame:
    """Compute ``(host, trust, distrust, blocked)`` for the seeds and all hosts reachable from them.

    ``links`` is ``(source, target)`` and ``seeds`` is ``(host, verdict)``; duplicates and rows with
    nulls are ignored. Trust and distrust each sum to their seed count, so a score of 1 corresponds
    to a seed without links. Seeds are blocked only if their verdict says so. Any other host is
    blocked if its distrust reaches both ``min_distrust`` and ``distrust_ratio`` times its trust.

    Each iteration propagates the rank received in the previous one by one hop, until the residual
    per seed is within ``tolerance`` for both scores. Rank that reaches a dangling node restarts at
    the seeds, which is equivalent to normalising the totals at the end.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    transitions = _build_transitions(links)
    salting = Salting.of(transitions, "host")
    ranks = seeds.select("host", "verdict").dropna().distinct()
    ranks = ranks.selectExpr("*", "true AS is_seed", "1D AS rank", "1D AS arrived")
    metric_exprs = {
        f"{verdict}_{name}": expr(
            f"zeroifnull(sum(if(verdict = '{verdict}', {value}, 0D)))"
        )
        for verdict in (ALLOW, BLOCK)
        for name, value in (
            ("seeds", "double(is_seed)"),
            ("rank", "rank"),
            ("moving", "arrived"),
        )
    }
    prev_ranks = ranks
    while True:
        ranks, metrics = stage_with_metrics(ranks, **metric_exprs)
        release(prev_ranks)
        if all(
            metrics[f"{v}_moving"] <= tolerance * metrics[f"{v}_seeds"]
            for v in (ALLOW, BLOCK)
        ):
            break
        prev_ranks = ranks
        ranks = _propagate_ranks(ranks, transitions, salting, damping)

    def normalize_rank(verdict: str) -> Column:
        scale = metrics[f"{verdict}_seeds"] / (metrics[f"{verdict}_rank"] or 1)
        return F.sum(when(col("verdict") == verdict, col("rank") * scale).otherwise(0))

    threshold = greatest(lit(min_distrust), distrust_ratio * col("trust"))
    reputations = stage(
        ranks.groupBy("host")
        .agg(
            normalize_rank(ALLOW).alias("trust"),
            normalize_rank(BLOCK).alias("distrust"),
            F.max(when(col("is_seed"), col("verdict") == BLOCK)).alias("blocked"),
        )
        .withColumn("blocked", coalesce("blocked", col("distrust") >= threshold))
    )
    release(transitions, ranks)
    return reputations


def _build_transitions(links: DataFrame) -> DataFrame:
    """Build the trust and distrust transition probabilities as ``(host, verdict, next, share)``."""
    bidirectional_edges = stage(
        links.select("source", "target")
        .dropna()
        .distinct()
        .selectExpr(
            f"stack(2, source, '{ALLOW}', target, target, '{BLOCK}', source) (host, verdict, next)"
        )
    )
    degrees = _sum_by_verdict(bidirectional_edges, lit(1))
    transitions = stage(
        lookup_join(bidirectional_edges, host=degrees).selectExpr(
            "host", "verdict", "next", "1 / by_verdict[verdict] AS share"
        )
    )
    release(bidirectional_edges)
    return transitions


def _propagate_ranks(
    ranks: DataFrame, transitions: DataFrame, salting: Salting, damping: float
) -> DataFrame:
    outgoing = _sum_by_verdict(ranks.filter("arrived > 0"), col("arrived") * damping)
    contributions = (
        salting.join(transitions, outgoing, "host", "inner")
        .selectExpr("next", "verdict", "false", "by_verdict[verdict] * share AS amount")
        .filter("amount > 0")
        .select("*", "amount")
    )
    return (
        ranks.withColumn("arrived", lit(0.0))
        .union(contributions)
        .groupBy("host", "verdict")
        .agg(
            F.max("is_seed").alias("is_seed"),
            F.sum("rank").alias("rank"),
            F.sum("arrived").alias("arrived"),
        )
    )


def _sum_by_verdict(df: DataFrame, value: Column) -> DataFrame:
    """Return one row per host, with a map from each verdict to the sum of ``value``."""
    sums = [F.sum(when(col("verdict") == verdict, value)) for verdict in (ALLOW, BLOCK)]
    return df.groupBy("host").agg(
        map_from_arrays(lit([ALLOW, BLOCK]), array(*sums)).alias("by_verdict")
    )


def _extract_url_part(url: str | Column, group: int) -> Column:
    return coalesce(regexp_extract(column(url), _URL_PATTERN, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
