"""Preprocessing pipeline that converts raw documents into token ids for training.

Each stage takes the session, the previous stage's output, and the data directory. All but the
last preserve the input columns. See the operators in :mod:`keyloom.llm` for how nulls, empty
texts, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from keyloom.llm import bpe, pii
from keyloom.llm.decontamination import find_leaks
from keyloom.llm.jaccard_join import JaccardJoin
from keyloom.llm.jobs import read_table
from keyloom.llm.quality_rules import filter_accepted_documents
from keyloom.llm.tasks import pack_passthrough
from keyloom.operators.frames import repartition_if_small
from keyloom.sources.staging import release, stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (e.g. null or empty) or have a blocked source."""
    return filter_accepted_documents(repartition_if_small(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over five-word shingles.

    Keeps the lowest id in each cluster, as well as all texts that contain no words.
    """
    return JaccardJoin(shingle_words=5, min_percent=80).deduplicate(
        repartition_if_small(docs)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    checked_docs = find_leaks(
        repartition_if_small(docs),
        benchmark,
        keep=[pack_passthrough(docs.columns).alias("document")],
    )
    return checked_docs.filter("size(leaks) = 0").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` if present. No rows are dropped."""
    masked = pii.mask_pii(repartition_if_small(docs), pii.train_tagger(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, adding ``ids``, ``n_tokens`` and the ``decode_exactly`` round-trip flag.

    A null or empty text has no tokens.
    """
    encoded = bpe.encode_and_verify(
        repartition_if_small(docs), bpe.Vocabulary.load(), keep=docs.columns
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = stage(stage_fn(spark, docs, sf_dir))
        release(previous_docs)
    return docs
