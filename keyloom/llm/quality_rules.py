"""Rule-based document quality filtering and host-level blocking.

If most of a host's documents fail the rules, the ones that pass are likely to be low quality too.
Raw failure rates would block small hosts by chance, so each rate is shrunk towards the mean host
rate using a beta prior fitted to all hosts (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    var_pop,
    when,
)

from keyloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    flag_run_starts,
    splitmix64,
    segment_sums,
)
from keyloom.llm.tasks import (
    PassthroughColumns,
    column,
    map_texts,
    pack_passthrough,
    unpack_passthrough,
)
from keyloom.llm.words import WORD_PATTERN, Words, window_hashes
from keyloom.operators.lookup import Salting, lookup_join
from keyloom.sources.staging import stage

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Each rule is a SQL predicate on the quality metrics that is true for failing documents.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
}
RULES = {
    **BASE_RULES,
    "symbol_heavy": "4 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}

MAX_HOST_FAILURE_RATE = 0.6

_PASSES_ALL_RULES_SQL = "size(failed_rules) = 0"
# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on a host's failure rate."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> BetaPrior:
        """Fit the prior to ``(host_docs, host_failures)`` rows by the method of moments.

        Hosts are weighted equally so that one very large host can't dominate the prior. Sampling
        variance is subtracted from the observed variance of the rates.
        """
        failure_rate = expr("host_failures / host_docs")
        mean, variance, sampling_noise = host_stats.agg(
            avg(failure_rate), var_pop(failure_rate), avg(1 / col("host_docs"))
        ).first()
        min_strength, max_strength = _PRIOR_STRENGTH
        if not variance or sampling_noise == 1:
            return cls(mean or 0.0, max_strength)
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        return cls(
            mean, max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)
        )

    def shrunk(self, failure_count: Column, doc_count: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failure_count + self.mean * self.strength) / (doc_count + self.strength)


def evaluate_quality_by_host(
    documents: DataFrame,
    host_col: str | Column = "source",
    rules: Mapping[str, str] = RULES,
    max_host_rate: float = MAX_HOST_FAILURE_RATE,
    text_col: str = "text",
    keep: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Compute :data:`QUALITY_METRICS`, ``failed_rules`` and the ``accepted`` flag for each row.

    A host is blocked if its smoothed failure rate, ``host_rate``, exceeds both ``max_host_rate``
    and the mean host rate, so the only host in a dataset is never blocked. A document is accepted
    if it passes every rule and its host is not blocked.

    Null texts have zero words. Rows with a null host are evaluated on the rules alone. Duplicate
    rows are all counted and returned, and empty input produces an empty result.
    """
    metrics_df = stage(
        _with_quality_metrics(documents, host_col, rules, text_col, keep)
    )
    evaluated_df = lookup_join(
        metrics_df, host=evaluate_hosts(metrics_df, max_host_rate)
    ).selectExpr(
        "kept",
        *QUALITY_METRICS,
        "failed_rules",
        "host_rate",
        "host_blocked IS TRUE AS host_blocked",
        f"{_PASSES_ALL_RULES_SQL} AND host_blocked IS NOT TRUE AS accepted",
    )
    return unpack_passthrough(evaluated_df)


def filter_accepted_documents(
    documents: DataFrame,
    host_col: str | Column = "source",
    rules: Mapping[str, str] = RULES,
    max_host_rate: float = MAX_HOST_FAILURE_RATE,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality_by_host` accepts, with all input columns.

    Metrics are computed twice, which is cheaper than staging the texts while hosts are evaluated.
    """
    host_results = evaluate_hosts(
        _with_quality_metrics(documents, host_col, rules, text_col, [lit(0)]),
        max_host_rate,
    )
    blocked_hosts = stage(host_results.filter("host_blocked").select("host"))
    passing_df = _with_quality_metrics(
        documents, host_col, rules, text_col, documents.columns
    ).filter(_PASSES_ALL_RULES_SQL)
    salting = Salting.of(documents, column(host_col).cast("string"))
    return unpack_passthrough(
        salting.join(passing_df, blocked_hosts, "host", "anti").select("kept")
    )


def evaluate_hosts(documents: DataFrame, max_host_rate: float) -> DataFrame:
    """Aggregate ``(host, failed_rules)`` rows into ``(host, host_rate, host_blocked)``."""
    host_stats = stage(
        documents.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").alias("host_docs"),
            count_if(size("failed_rules") > 0).alias("host_failures"),
        )
    )
    prior = BetaPrior.fit(host_stats)
    failure_count = col("host_failures")
    doc_count = col("host_docs")
    smoothed_rate = prior.shrunk(failure_count, doc_count)
    is_blocked = (smoothed_rate > max_host_rate) & (
        failure_count / doc_count > prior.mean
    )
    return host_stats.select(
        "host", smoothed_rate.alias("host_rate"), is_blocked.alias("host_blocked")
    )


def _with_quality_metrics(
    documents: DataFrame,
    host_col: str | Column,
    rules: Mapping[str, str],
    text_col: str,
    keep: PassthroughColumns,
) -> DataFrame:
    schema = ", ".join(f"{name} long" for name in QUALITY_METRICS)
    passthrough_cols = [
        pack_passthrough(keep),
        column(host_col).cast("string").alias("host"),
    ]
    failed_rules = [when(expr(condition), name) for name, condition in rules.items()]
    return map_texts(
        documents, text_col, passthrough_cols, _compute_metrics, schema
    ).select(
        "kept.*",
        *QUALITY_METRICS,
        array_compact(array(*failed_rules)).alias("failed_rules"),
    )


def _compute_metrics(texts: pa.Array) -> list[np.ndarray]:
    words = Words(texts)

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.text_offsets))

    continuation_bytes = count_per_text(words.data & 0xC0 == 0x80)
    return [
        words.counts,
        segment_sums(words.ends - words.starts, words.offsets) - continuation_bytes,
        count_per_text(
            np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
        ),
        *_count_lines(texts),
        _count_repeated_words(words),
    ]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's lines that contain a word, and how many of those duplicate an earlier line."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = pc.list_flatten(lines_per_text)
    has_word = pc.match_substring_regex(lines, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    text_ids = lengths_to_segment_ids(pc.list_value_length(lines_per_text).to_numpy())[
        has_word
    ]
    line_keys = np.sort(
        text_ids << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    duplicate_text_ids = line_keys[~flag_run_starts(line_keys)] >> 32
    return np.bincount(text_ids, minlength=len(texts)), np.bincount(
        duplicate_text_ids, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by any window that occurs more than once in the same text."""
    window_counts = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(words.offsets[:-1], window_counts)
    keys = window_hashes(words.hashes(), REPEAT_WINDOW)[starts] ^ splitmix64(
        lengths_to_segment_ids(window_counts)
    )
    sorted_keys = np.sort(keys)
    is_repeated = pc.is_in(keys, pa.array(sorted_keys[~flag_run_starts(sorted_keys)]))
    repeated_starts = starts[is_repeated.to_numpy(zero_copy_only=False)]
    newly_covered = np.minimum(
        np.diff(repeated_starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return np.diff(
        lengths_to_offsets(newly_covered)[
            np.searchsorted(repeated_starts, words.offsets)
        ]
    )
