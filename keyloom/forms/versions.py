"""Detect schema drift between consecutive form versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from keyloom.forms.answers import VERSION_KEY
from keyloom.plans.projection import DOCUMENT, parse_with_required_keys
from keyloom.sources.staging import stage
from keyloom.sources.tables import SUBMISSIONS


def detect_form_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys ``added`` or ``dropped`` in each form version relative to the previous one.

    Versions are ordered by their earliest submission.
    """
    return compute_key_changes(SUBMISSIONS.scan(spark, data_dir))


def get_versioned_submissions(submissions: DataFrame) -> DataFrame:
    """Parse the submissions that have a form ID and a version, adding ``form_version``."""
    with_form_id = submissions.filter("xform_id IS NOT NULL")
    return parse_with_required_keys(with_form_id, "json", form_version=VERSION_KEY)


def compute_key_changes(submissions: DataFrame) -> DataFrame:
    """Compute the output of :func:`detect_form_schema_drift` for any submissions DataFrame."""
    version_cols = ["xform_id", "form_version"]
    keys = stage(
        get_versioned_submissions(submissions)
        .selectExpr(
            *version_cols, "date_created", f"explode({DOCUMENT.keys()}) AS json_key"
        )
        .groupBy(*version_cols, "json_key")
        .agg(
            count("*").alias("submission_count"),
            F.min("date_created").alias("first_created"),
        )
    )
    # Every submission here has the version key, so that key's row describes the whole version.
    version_window = Window.partitionBy("xform_id").orderBy(
        "first_created", "form_version"
    )
    transitions = (
        keys.filter(col("json_key") == VERSION_KEY)
        .select(
            *version_cols,
            lag("form_version").over(version_window).alias("previous_version"),
        )
        .filter("previous_version IS NOT NULL")
    )
    current_keys = transitions.join(keys, version_cols)
    previous_keys = transitions.join(
        keys.withColumnRenamed("form_version", "previous_version"),
        ["xform_id", "previous_version"],
    )
    join_keys = [*version_cols, "previous_version", "json_key"]
    return (
        current_keys.selectExpr(*join_keys, "submission_count AS now")
        .join(
            previous_keys.selectExpr(*join_keys, "submission_count AS before"),
            join_keys,
            "full",
        )
        .filter("now IS NULL OR before IS NULL")
        .selectExpr(
            *join_keys,
            "if(before IS NULL, 'added', 'dropped') AS change",
            "coalesce(now, before) AS submission_count",
        )
    )
