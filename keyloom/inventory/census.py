"""Profile the document types and top-level keys of every source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, count_if, is_variant_null, row_number

from keyloom.functions.parsing import parse_structure
from keyloom.functions.quoting import literal
from keyloom.operators.frames import union_all
from keyloom.plans.projection import DOCUMENT, parse_with_required_keys
from keyloom.sources.documents import ByField
from keyloom.sources.tables import STORED_SOURCES, DocumentSource


def count_document_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per document type, showing which views a refresh will create."""
    typed_df = union_all(
        source.scan(spark, data_dir).selectExpr(
            f"{literal(source.name)} AS source_table",
            f"{source.doc_type_text()} AS doc_type",
            f"{source.payload} IS NOT NULL AS has_payload",
            f"{source.deleted_at} IS NOT NULL AS is_deleted",
        )
        for source in STORED_SOURCES
        if source.split
    )
    return typed_df.groupBy("source_table", "doc_type").agg(
        count("*").alias("row_count"),
        count_if("has_payload").alias("payload_rows"),
        count_if("is_deleted").alias("deleted_rows"),
    )


def build_top_level_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List top-level keys per document type in column order, with present and non-null counts."""

    def explode_members(source: DocumentSource) -> DataFrame:
        source_df = source.scan(spark, data_dir)
        if isinstance(source.split, ByField):
            typed_df = parse_with_required_keys(
                source_df, source.payload, doc_type=source.split.name
            )
            document = DOCUMENT
        else:
            typed_df = source_df.selectExpr(
                "*", f"{source.doc_type_text()} AS doc_type"
            )
            document = parse_structure(source.payload)
        return typed_df.filter("doc_type IS NOT NULL").selectExpr(
            f"{literal(source.name)} AS source_table",
            "doc_type",
            f"explode({document.members()}) AS (json_key, value)",
        )

    key_order_window = Window.partitionBy("source_table", "doc_type").orderBy(
        "json_key"
    )
    return (
        union_all(map(explode_members, STORED_SOURCES))
        .groupBy("source_table", "doc_type", "json_key")
        .agg(
            row_number().over(key_order_window).alias("key_no"),
            count("*").alias("present_rows"),
            count_if(~is_variant_null("value")).alias("filled_rows"),
        )
    )
