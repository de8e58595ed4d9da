"""Data profiling and type inference for the string columns of form views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    length,
    min_by,
    nullifzero,
    struct,
)

from keyloom.forms.answers import explode_answers, with_value_format
from keyloom.sources.tables import SUBMISSIONS

# Candidate types in order of preference, mapped to the value formats that each accepts.
_TYPE_FORMATS = {
    "boolean": ["boolean"],
    "integer": ["integer"],
    "decimal": ["integer", "decimal"],
    "date": ["date"],
    "timestamp": ["timestamp"],
    "json": ["json"],
}
_MIN_TYPE_MATCH_PERCENT = 95

_MIN_FREQUENT_SHARE = 0.15
_TOP_K_ANSWERS = 8
_MAX_TRACKED_ANSWERS = 384


def profile_form_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form column's non-null count, distinct count, maximum length and mode.

    Deleted submissions are excluded. Ties for the mode are broken by taking the smallest value.
    """
    submissions = SUBMISSIONS.scan_live(spark, data_dir)
    form_row_counts = submissions.groupBy("xform_id").agg(count("*").alias("form_rows"))
    return (
        explode_answers(submissions)
        .groupBy("xform_id", "json_key", "value")
        .agg(count("value").alias("uses"))
        .groupBy("xform_id", "json_key")
        .agg(
            F.sum("uses").alias("filled_rows"),
            count("value").alias("distinct_values"),
            F.max(length("value")).alias("max_chars"),
            min_by("value", struct(-col("uses"), "value")).alias("top_value"),
            nullifzero(F.max("uses")).alias("top_count"),
        )
        .join(form_row_counts, "xform_id")
        .select(
            "xform_id",
            "json_key",
            "form_rows",
            "filled_rows",
            "distinct_values",
            "max_chars",
            "top_value",
            "top_count",
        )
    )


def infer_form_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the first type matching 95% of each column's non-blank values; count mismatches."""
    match_counts = [
        count_if(col("format").isin(formats)).alias(f"fits_{name}")
        for name, formats in _TYPE_FORMATS.items()
    ]
    when_clauses = " ".join(
        f"WHEN value_count > 0 AND 100 * fits_{name} >= {_MIN_TYPE_MATCH_PERCENT} * value_count"
        f" THEN struct('{name}' AS suggested_type, value_count - fits_{name} AS misfit_count)"
        for name in _TYPE_FORMATS
    )
    string_fallback = "struct('string' AS suggested_type, 0L AS misfit_count)"
    return (
        with_value_format(explode_answers(SUBMISSIONS.scan(spark, data_dir), "variant"))
        .groupBy("xform_id", "json_key")
        .agg(count("format").alias("value_count"), *match_counts)
        .selectExpr("*", f"CASE {when_clauses} ELSE {string_fallback} END AS choice")
        .select("xform_id", "json_key", "value_count", "choice.*")
    )


def estimate_frequent_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the answers that make up about 15% or more of a column, in one pass.

    Each column uses a fixed-size frequent-items sketch to avoid shuffling free text. The count
    error is less than 1% of the column's non-null rows. Deleted submissions are excluded.
    """
    top_k = expr(f"approx_top_k(value, {_TOP_K_ANSWERS}, {_MAX_TRACKED_ANSWERS})")
    return (
        explode_answers(SUBMISSIONS.scan_live(spark, data_dir))
        .filter("value IS NOT NULL")
        .groupBy("xform_id", "json_key")
        .agg(count("*").alias("filled_rows"), top_k.alias("leading"))
        .selectExpr("*", "inline(leading) AS (value, approx_count)")
        .filter(col("approx_count") >= _MIN_FREQUENT_SHARE * col("filled_rows"))
        .select("xform_id", "json_key", "value", "filled_rows", "approx_count")
    )
