"""Jobs that run each operator on a full table in a data directory, using production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    expr,
    lit,
    sha2,
    size,
    to_json,
)

from keyloom.llm import (
    bpe,
    pii,
    pii_patterns,
    quality_rules,
    secret_scan,
    token_counts,
    url_filter,
)
from keyloom.llm.decontamination import find_leaks
from keyloom.llm.jaccard_join import JaccardJoin
from keyloom.llm.language_model import TrigramModel
from keyloom.llm.quality_classifier import train_classifier
from keyloom.llm.spans import filter_spans_by_kind, format_spans
from keyloom.llm.url_filter import ALLOW, BLOCK, UrlRule
from keyloom.operators.frames import repartition_if_small

GOOD_QUALITY_SCORE = 0.7
URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on 75% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    classifier = train_classifier(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return classifier.score(repartition_if_small(documents)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted"),
        "margin",
    )


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the documents."""
    documents = _read_documents(spark, data_dir)
    is_held_out = _in_fold(0, of=10)
    model = TrigramModel.train(documents.filter(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.words.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def detect_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with matched items and minimum edit distance."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_leaks(_read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(cast(leaks.item_id AS array<string>), ',') AS item_ids",
        "array_min(leaks.edits) AS fewest_edits",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and links (4-word shingle Jaccard >= 85%)."""
    return JaccardJoin(shingle_words=4, min_percent=85).components(
        _read_documents(spark, data_dir)
    )


def evaluate_host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rule and host filters."""
    base_rules = lit(list(quality_rules.BASE_RULES))
    return quality_rules.evaluate_quality_by_host(
        _read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        col("accepted").alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_rate",
        "host_blocked",
    )


def detect_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, keys and tokens in each document."""
    spans_df = secret_scan.find_secrets(_read_documents(spark, data_dir))
    return _build_span_report(
        spans_df, [rule.kind for rule in secret_scan.BASE_RULES], "spans"
    )


def evaluate_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation."""
    return url_filter.filter_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def count_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens in each document's lead sentence and paragraphs; the counts sum to its total."""
    return token_counts.count_tokens_by_section(
        _read_documents(spark, data_dir),
        token_counts.split_into_sections(),
        bpe.Vocabulary.load(),
    )


def detect_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of email and IP addresses and card, phone and ID numbers per document."""
    documents = read_table(spark, data_dir, "documents")
    spans_df = pii.find_pii(
        repartition_if_small(documents), pii.train_tagger(documents)
    )
    return _build_span_report(spans_df, list(pii_patterns.PII_KINDS), "pattern_spans")


def verify_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning hashes of the token IDs and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    encoded_df = bpe.encode(_read_documents(spark, data_dir), vocabulary)
    # Serializing to JSON joins the IDs with commas without allocating a string per ID.
    encoded_df = encoded_df.withColumn("listed", to_json("ids").cast("binary"))
    ids_csv = expr("substring(listed, 2, length(listed) - 2)")
    summary_cols = [
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
    ]
    decoded_df = bpe.decode(encoded_df, vocabulary, keep=summary_cols)
    return decoded_df.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _build_span_report(
    spans_df: DataFrame, base_kinds: list[str], base_col: str
) -> DataFrame:
    """Return counts and a hash of the ``base_kinds`` spans in ``base_col``, plus all spans."""
    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans_by_kind(base_col, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans_by_kind(base_col, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
