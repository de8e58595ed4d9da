"""End-to-end tests that every pipeline stage is applied. All documents and PII are synthetic."""

from __future__ import annotations

import corpus_pipeline
from tests.datasets import assert_same_rows
from tests.llm.corpus import make_df, make_edge_case_rows, prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = prose(50, 40)


def data_dir(spark, base_dir, documents, items):
    rows = [(doc_id, text, None, "site", len(text or "")) for doc_id, text in documents]
    make_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{base_dir}/documents.parquet"
    )
    make_df(spark, items, "item_id long, text string").write.parquet(
        f"{base_dir}/benchmark.parquet"
    )
    return str(base_dir)


def test_encodes_only_clean_deduplicated_documents(spark, tokenizer, tmp_path):
    clean_rows = [(n, prose(100 + n, 150)) for n in range(30)]
    dropped_rows = [
        (40, "far too short"),
        (41, "again and again " * 40),
        (42, clean_rows[0][1]),
        (43, clean_rows[1][1] + " and a little more"),
        (44, f"{prose(60, 80)} {BENCHMARK_ITEM.upper()} {prose(61, 80)}"),
    ]
    pii_template = prose(62, 80) + " mail {} soon"
    edge_cases = make_edge_case_rows()
    rows = [
        *clean_rows,
        *dropped_rows,
        (45, pii_template.format("ann@example.com")),
        *edge_cases,
    ]

    result_df = corpus_pipeline.run(
        spark, data_dir(spark, tmp_path, rows, [(1, BENCHMARK_ITEM)])
    )
    lossless_df = result_df.filter("decode_exactly")
    expected = [
        *clean_rows,
        (45, pii_template.format("[EMAIL]")),
        edge_cases[7],
        edge_cases[9],
        edge_cases[11],
        edge_cases[12],
    ]
    assert_same_rows(
        lossless_df.selectExpr("doc_id", "text", "n_chars", "string(ids)", "score"),
        [
            (doc_id, text, len(text), str(tokenizer.encode(text).ids), "unused")
            for doc_id, text in expected
        ],
    )


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    input_dir = data_dir(spark, tmp_path, [], [])
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, input_dir)
        assert result_df.collect() == []
        assert (
            result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
        )
