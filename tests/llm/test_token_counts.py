"""Tests that per-section token counts match a reference computed from tokenizer offsets."""

from __future__ import annotations

from random import Random

import pytest

from keyloom.llm.spans import SPANS_SCHEMA
from keyloom.llm.token_counts import RULES, count_tokens_by_section, split_into_sections
from tests.datasets import assert_same_rows
from tests.llm.corpus import make_df, make_edge_case_rows, prose


def reference_counts(offsets, length, sections, rule):
    section_by_pos = {}
    for section_id, (_, start, end) in enumerate(sections):
        first_pos = max([start or 0, *(pos + 1 for pos in section_by_pos)])
        section_by_pos |= dict.fromkeys(
            range(first_pos, min(length if end is None else end, length)), section_id
        )
    token_counts = [0] * len(sections)
    crossing_counts = [0] * len(sections)
    for start, end in offsets:
        section_ids = [
            section_by_pos[pos] for pos in range(start, end) if pos in section_by_pos
        ]
        for section_id in set(section_ids):
            crossing_counts[section_id] += section_ids.count(section_id) < end - start
            token_counts[section_id] += {
                "largest": section_id == max(section_ids, key=section_ids.count),
                "first": section_id == section_ids[0],
                "proportional": section_ids.count(section_id) / len(section_ids),
            }[rule]
    return zip(token_counts, crossing_counts)


@pytest.mark.parametrize("rule", RULES)
def test_sections_with_gaps_and_overlaps(spark, vocabulary, tokenizer, rule):
    rng, rows, expected = Random(1), [], []
    for doc_id in range(150):
        text = "Internationalization 漢字😀 " + prose(doc_id, doc_id % 9)
        starts = sorted(rng.choices(range(len(text) + 5), k=1 + doc_id % 12))
        sections = [("part", start, start + rng.randint(-1, 9)) for start in starts]
        sections = [("all", None, None)] if doc_id == 0 else sections
        offsets = tokenizer.encode(text).offsets
        rows.append(
            (
                doc_id,
                text,
                [dict(zip(("kind", "start", "end"), section)) for section in sections],
            )
        )
        counts = enumerate(reference_counts(offsets, len(text), sections, rule))
        expected += [
            (doc_id, n, round(tokens, 6), crossing, len(offsets))
            for n, (tokens, crossing) in counts
        ]

    docs_df = make_df(spark, rows, f"doc_id long, text string, parts {SPANS_SCHEMA}")
    counts_df = count_tokens_by_section(docs_df, "parts", vocabulary, rule)
    columns = "doc_id", "section", "round(n_tokens, 6)", "n_crossing", "doc_tokens"
    assert_same_rows(counts_df.selectExpr(*columns), expected)


def test_splits_text_into_lead_and_paragraphs(spark, vocabulary):
    docs_df = make_df(spark, [(1, "Hello there. More text.\n\nThe end")])
    assert_same_rows(
        count_tokens_by_section(docs_df, split_into_sections(), vocabulary).drop(
            "doc_id", "doc_tokens"
        ),
        [
            (0, "lead", 0, 13, 3, 1),
            (1, "paragraph", 13, 25, 5, 1),
            (2, "paragraph", 25, 32, 2, 0),
        ],
    )


def test_section_counts_sum_to_document_total_for_edge_cases(
    spark, vocabulary, tokenizer
):
    texts = [text for _, text in make_edge_case_rows()] + [
        "\n\nlate start",
        "line\n" * 5000,
    ]
    counts_df = count_tokens_by_section(
        make_df(spark, enumerate(texts)), split_into_sections(), vocabulary
    )
    totals = [len(tokenizer.encode(text or "").ids) for text in texts]
    assert_same_rows(
        counts_df.groupBy("doc_id", "doc_tokens").sum("n_tokens"),
        zip(range(99), totals, totals),
    )


def test_keeps_rows_without_sections_and_handles_empty_input(spark, vocabulary):
    schema = f"doc_id long, text string, parts {SPANS_SCHEMA}"
    for rows in ([], [(None, "two words", None), (None, "two words", [])]):
        counts_df = count_tokens_by_section(
            make_df(spark, rows, schema), "parts", vocabulary
        )
        assert_same_rows(
            counts_df.select("section", "doc_tokens"), [(None, 2)] * len(rows)
        )
