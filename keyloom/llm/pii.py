"""Detect and mask personally identifiable information (PII).

Regex patterns match strictly formatted email addresses, IP addresses, card numbers and phone
numbers. A character-level BiLSTM-CRF tagger adds what they miss, such as phone numbers without a
country code, mistyped card numbers and social security numbers. The tagger skips only passages that
cannot contain a plausible span of any kind it supports.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, pmod, xxhash64

from keyloom.llm.pii_examples import generate_training_examples
from keyloom.llm.pii_patterns import (
    PII_KINDS,
    PREFILTER_PATTERN,
    extract_digits,
    pattern_spans,
)
from keyloom.llm.span_tagger import Span, SpanTagger
from keyloom.llm.spans import SPANS_SCHEMA
from keyloom.llm.tasks import PassthroughColumns, column, map_texts, unpack_passthrough

# The number of digits a predicted span must contain to be valid for its kind.
_DIGIT_COUNT_RANGES = {
    "ip": range(4, 13),
    "card": range(13, 20),
    "phone": range(10, 16),
    "ssn": range(9, 10),
}
_MIN_ADDITIONAL_DIGITS = (
    min(counts.start for counts in _DIGIT_COUNT_RANGES.values()) - 1
)
# Every plausible email or number overlaps a match: "@", or enough digits with no letters between.
_CANDIDATE_PATTERN = re.compile(
    f"[0-9@](?:(?<=@)|(?:[^0-9A-Za-z]*+[0-9]){{{_MIN_ADDITIONAL_DIGITS},}}+)"
)


def train_tagger(
    documents: DataFrame,
    spans_col: str | None = None,
    sample_rows: int = 1000,
    max_example_chars: int = 8192,
    num_snippets: int = 12_000,
    text_col: str = "text",
) -> SpanTagger:
    """Train a tagger on a bounded sample of ``documents``, using the labels in ``spans_col``.

    If ``spans_col`` is omitted, the regex patterns provide the labels. The sample is selected by
    text hash and contains at most ``sample_rows`` distinct texts, none longer than
    ``max_example_chars``. Empty input still produces a tagger, trained on the common formats only.
    """
    labels = (column(spans_col) if spans_col else lit(None)).cast(SPANS_SCHEMA)
    sample_fraction = min(4 * sample_rows / max(documents.count(), 1), 1)
    sample_df = (
        documents.select(column(text_col).alias("text"), labels.alias("spans"))
        .withColumn("draw", pmod(xxhash64("text"), 2**52) / 2**52)
        .filter(
            (F.col("draw") < sample_fraction)
            & length("text").between(1, max_example_chars)
        )
        .distinct()
        .orderBy("draw", "spans")
        .limit(sample_rows)
    )
    labeled_texts = [
        (
            text,
            (
                _drop_incomplete_spans(spans)
                if spans_col
                else pattern_spans(text, check_luhn=False)
            ),
        )
        for text, spans, _ in sample_df.collect()
    ]
    return SpanTagger.fit(generate_training_examples(labeled_texts, num_snippets))


def find_pii(
    documents: DataFrame,
    tagger: SpanTagger,
    text_col: str = "text",
    keep: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Return each row's ``pattern_spans`` (regex only) and ``spans`` (regex and tagger).

    Spans are sorted by kind and start offset. A predicted span is added if it is plausible for its
    kind and overlaps no regex span. Null and empty texts have no spans, and identical texts have
    identical spans.
    """
    result_schema = f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}"
    return unpack_passthrough(
        map_texts(
            documents,
            text_col,
            keep,
            lambda texts: _find_spans(texts, tagger),
            result_schema,
        )
    )


def mask_pii(
    documents: DataFrame, tagger: SpanTagger, text_col: str = "text"
) -> DataFrame:
    """Replace each PII span in ``text_col`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one mask. Null texts stay null; other columns are unchanged.
    """

    def mask_batch(texts: pa.Array) -> list:
        texts_with_spans = zip(texts, _find_spans(texts, tagger)[1])
        return [
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ]
        ]

    masked_df = map_texts(
        documents, text_col, documents.columns, mask_batch, "masked string"
    )
    output_cols = {name: F.col("kept")[name] for name in documents.columns}
    output_cols[text_col] = coalesce("masked", output_cols[text_col])
    return masked_df.select(*(col.alias(name) for name, col in output_cols.items()))


def _drop_incomplete_spans(spans: Sequence[Span] | None) -> list[Span]:
    return [tuple(span) for span in spans or () if span and None not in tuple(span)]


def _find_spans(
    texts: pa.Array, tagger: SpanTagger
) -> tuple[list[list[Span]], list[list[Span]]]:
    candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN)
    predictions = _predict_spans(texts, tagger, candidate_mask)
    kind_rank = [*PII_KINDS, *tagger.kinds].index
    regex_results, combined_results = [], []
    for value, is_candidate, predicted_spans in zip(
        texts, candidate_mask.to_pylist(), predictions
    ):
        text = value.as_py() if is_candidate or predicted_spans else ""
        regex_spans = pattern_spans(text) if is_candidate else []
        covered = bytearray(len(text))
        for _, start, end in regex_spans:
            covered[start:end] = b"\1" * (end - start)
        extra_spans = [
            s
            for s in predicted_spans
            if not any(covered[s[1] : s[2]]) and _is_plausible(text, *s)
        ]
        regex_results.append(regex_spans)
        combined_results.append(
            sorted(
                regex_spans + extra_spans,
                key=lambda span: (kind_rank(span[0]), span[1]),
            )
        )
    return regex_results, combined_results


def _predict_spans(
    texts: pa.Array, tagger: SpanTagger, has_digit_or_at: pa.Array
) -> list[list[Span]]:
    """Predict spans for each text, skipping some that :func:`_is_plausible` would reject."""
    # Kinds without a validation rule are plausible anywhere, so prefiltering cannot be used.
    if set(tagger.kinds) - {"email", *_DIGIT_COUNT_RANGES}:
        return tagger.spans(texts)
    predictions = iter(
        tagger.spans(texts.filter(has_digit_or_at), touching=_CANDIDATE_PATTERN)
    )
    return [
        next(predictions) if is_candidate else []
        for is_candidate in has_digit_or_at.to_pylist()
    ]


def _is_plausible(text: str, kind: str, start: int, end: int) -> bool:
    if kind == "email":
        return "." in text[start + 1 : end].partition("@")[2]
    if kind not in _DIGIT_COUNT_RANGES:
        return True
    is_inside_word = any(map(str.isalpha, text[max(start - 1, 0) : end + 1]))
    return (
        len(extract_digits(text[start:end])) in _DIGIT_COUNT_RANGES[kind]
        and not is_inside_word
    )


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
