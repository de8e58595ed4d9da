"""Tests that job output on the sample tables matches plain Python or DuckDB references."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from keyloom.llm import jobs
from keyloom.llm.pii_patterns import pattern_spans
from keyloom.portable_sql import get_duckdb_sql
from tests.datasets import assert_same_rows, rows_of
from tests.llm.test_language_model import ReferenceModel
from tests.llm.test_quality_rules import reference_metrics

SECRETS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def read(data_dir, table_name, key_col, value_col):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def span_report(kinds, spans):
    counts = [sum(kind == span_kind for span_kind, *_ in spans) for kind in kinds]
    return *counts, digest(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read(sample_dir, "documents", "doc_id", "text")


def test_predicts_quality_of_held_out_documents(spark, tables_dir):
    data_dir = os.path.join(tables_dir, "sf0.1")
    labels = read(data_dir, "labels", "doc_id", "quality")
    scored_rows = rows_of(jobs.score_document_quality(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, *_ in scored_rows
    )
    for label in (0, 1):
        correct = [
            row[3] == label
            for row in scored_rows
            if row[1] and labels.get(row[0]) == label
        ]
        assert sum(correct) >= 0.95 * len(correct) > 50


def test_language_model_scores(spark, sample_dir, texts):
    reference = ReferenceModel(
        text for doc_id, text in texts.items() if zlib.crc32(b"%d" % doc_id) % 10
    )
    scored_rows = jobs.score_with_language_model(spark, sample_dir).collect()
    assert len(scored_rows) == len(texts)
    for (
        doc_id,
        _,
        num_tokens,
        num_known,
        num_train_tokens,
        base_score,
        _,
    ) in scored_rows:
        assert [num_tokens, num_known, base_score] == pytest.approx(
            reference.scores(texts[doc_id])[:3], rel=1e-9
        )
        assert num_train_tokens == reference.totals[()]
    assert (
        sum(row["score"] - row["base_score"] for row in scored_rows if row["held_out"])
        > 0
    )


def test_benchmark_leaks(spark, sample_dir, texts):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = list(
        map(normalize, read(sample_dir, "benchmark", "item_id", "text").values())
    )
    assert_same_rows(
        jobs.detect_benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"),
        [
            (doc_id, any(map(normalize(text).__contains__, items)))
            for doc_id, text in texts.items()
        ],
    )


def test_near_duplicate_groups(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(get_duckdb_sql(jobs.near_duplicate_groups))
        result_df = jobs.near_duplicate_groups(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_host_quality_verdicts(spark, sample_dir, texts):
    labels = read(sample_dir, "labels", "doc_id", "quality")
    for row in jobs.evaluate_host_quality(spark, sample_dir).collect():
        words, chars, symbols, _, duplicate_lines, repeated_words = reference_metrics(
            texts[row["doc_id"]]
        )
        failed = words < 20 or 100 * repeated_words > 30 * words
        assert row[1:7] == (
            words,
            chars,
            symbols,
            duplicate_lines,
            repeated_words,
            failed,
        )
        if failed or labels.get(row["doc_id"]) == 1:
            assert row["kept"] != failed


def test_secret_spans(spark, sample_dir, texts):
    def find_expected_spans(text):
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in SECRETS.items()
            for match in filter(is_valid, re.finditer(pattern, text))
        ]
        return sorted(spans, key=lambda span: span[1])

    assert_same_rows(
        jobs.detect_secret_spans(spark, sample_dir).drop("spans"),
        [
            (doc_id, *span_report(SECRETS, find_expected_spans(text)))
            for doc_id, text in texts.items()
        ],
    )


def test_url_verdicts(spark, sample_dir):
    rows = jobs.evaluate_urls(spark, sample_dir).collect()
    assert len(rows) == len(read(sample_dir, "pages", "page_id", "url"))
    verdict_by_rule = {str(rule): rule.verdict for rule in jobs.URL_RULES}
    assert {row["rule"] for row in rows} == {*verdict_by_rule, None}
    for row in rows:
        hostname_verdict = (
            "block" if re.search("casino|pills|bets", row["host"]) else "allow"
        )
        assert row["verdict"] == verdict_by_rule.get(row["rule"], hostname_verdict)


def test_pii_spans(spark, sample_dir, texts):
    kinds = "email", "ip", "card", "phone"
    rows = jobs.detect_pii_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *report, spans in rows:
        regex_spans = pattern_spans(texts[doc_id])
        assert tuple(report) == span_report(kinds, regex_spans)
        assert {f"{kind}:{start}:{end}" for kind, start, end in regex_spans} <= set(
            spans.split(",")
        )
        assert not spans or re.search(r"@|[0-9.]{7}|[0-9]{4}", texts[doc_id])


def test_token_counts_and_bpe_round_trip(spark, sample_dir, texts, tokenizer):
    token_ids = {doc_id: tokenizer.encode(text).ids for doc_id, text in texts.items()}
    assert_same_rows(
        jobs.count_section_tokens(spark, sample_dir).groupBy("doc_id").sum("n_tokens"),
        [(doc_id, len(ids)) for doc_id, ids in token_ids.items()],
    )
    assert_same_rows(
        jobs.verify_bpe_round_trip(spark, sample_dir),
        [
            (
                n,
                len(token_ids[n]),
                digest(",".join(map(str, token_ids[n]))),
                digest(texts[n]),
            )
            for n in token_ids
        ],
    )
