"""Resource version history. Version counts can be heavily skewed, so windows are sliced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from keyloom.functions.parsing import parse
from keyloom.functions.trees import LEAF_POINTERS
from keyloom.functions.variants import OPAQUE, Json
from keyloom.operators.lookup import lookup_join
from keyloom.operators.ordered import (
    Lead,
    Lag,
    RunningMax,
    slice_by_counter,
    slice_by_range,
    sliced_window,
)
from keyloom.operators.records import Field, field_text_sql, with_fields
from keyloom.resources.identity import VERSION_ORDER, with_reference_strings
from keyloom.sources.staging import stage
from keyloom.sources.tables import FORCED_IDS, RESOURCE_VERSIONS


def resource_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's validity interval for point-in-time queries.

    An interval starts at the running maximum of the update timestamp, so intervals have no
    overlaps or gaps even when timestamps are out of order.
    """
    return sliced_window(
        slice_by_counter(
            RESOURCE_VERSIONS.scan(spark, data_dir), "res_id", "res_ver"
        ).selectExpr("*", f"{field_text_sql('res_text_vc', 'status')} AS status"),
        "res_id",
        VERSION_ORDER,
        valid_from=RunningMax("res_updated"),
        next_written=Lead("res_updated"),
    ).selectExpr(
        "pid",
        "res_id",
        "res_type",
        "res_ver",
        "valid_from",
        "if(next_written IS NULL, NULL, greatest(valid_from, next_written)) AS valid_to",
        "res_deleted_at IS NOT NULL AS is_deleted",
        "status",
    )


def resource_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List leaves ``added``, ``removed`` or ``changed`` between consecutive parseable versions.

    Each body is shuffled once to pair it with the previous body. The diff is computed within that
    row, so leaves are never shuffled.
    """
    versions = slice_by_counter(
        RESOURCE_VERSIONS.scan(spark, data_dir), "res_id", "res_ver"
    )
    version_pairs = sliced_window(
        with_fields(versions, "res_text_vc", body=Field((), OPAQUE)).filter(
            "body IS NOT NULL"
        ),
        "res_id",
        VERSION_ORDER,
        old_body=Lag("res_text_vc"),
        previous_ver=Lag("res_ver"),
    )

    def build_leaf_map(body_col: str) -> str:
        leaves = LEAF_POINTERS.ends(parse(body_col))
        return f"map_from_entries(transform({leaves}, leaf -> (leaf.pointer, to_json(leaf.value))))"

    zipped_leaves = (
        f"map_zip_with({build_leaf_map('old_body')}, {build_leaf_map('res_text_vc')},"
        " (pointer, old_json, new_json) -> struct(old_json, new_json))"
    )
    return (
        version_pairs.filter("old_body != res_text_vc")
        .selectExpr("*", f"explode({zipped_leaves}) AS (pointer, leaf)")
        .filter("NOT leaf.old_json <=> leaf.new_json")
        .selectExpr(
            "res_id",
            "res_ver",
            "previous_ver",
            "pointer",
            "CASE WHEN leaf.old_json IS NULL THEN 'added' WHEN leaf.new_json IS NULL THEN 'removed'"
            " ELSE 'changed' END AS change",
            "leaf.*",
        )
    )


def observation_patient_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each observation version to the patient version that was current at the time.

    Observation and patient versions are unioned into one timeline per patient, and the highest
    patient version is forward-filled. This avoids joining an observation to every version of its
    patient.
    """
    versions = RESOURCE_VERSIONS.scan(spark, data_dir)
    patient_versions = versions.filter("res_type = 'Patient'")
    patient_ids = patient_versions.select("res_id", "res_type").distinct()
    patient_lookup = (
        with_reference_strings(patient_ids, FORCED_IDS.read(spark, data_dir))
        .groupBy(col("reference_string").alias("subject_reference"))
        .agg(F.min("res_id").alias("patient_res_id"))
    )
    subject = Field("subject.reference", "variant")
    observations = (
        with_fields(
            versions.filter("res_type = 'Observation'"), "res_text_vc", subject=subject
        )
        .withColumn(
            "subject_reference", expr(Json("subject").if_kind("string", "string"))
        )
        .filter("subject_reference IS NOT NULL")
        .select("pid", "res_updated", "subject_reference")
    )
    patient_states = patient_versions.selectExpr(
        "pid",
        "res_updated",
        "res_id AS patient_res_id",
        "struct(res_ver AS patient_ver, res_deleted_at IS NOT NULL AS patient_deleted,"
        f" {field_text_sql('res_text_vc', 'managingOrganization.reference')} AS organization) AS state",
    )
    timeline = (
        lookup_join(stage(observations), subject_reference=patient_lookup)
        .unionByName(patient_states, allowMissingColumns=True)
        .selectExpr("*", "subject_reference IS NOT NULL AS is_observation")
    )
    # On timestamp ties, sort the patient version first so that the observation matches it.
    order_cols = ["res_updated", "is_observation", "pid"]
    return (
        sliced_window(
            slice_by_range(timeline, "patient_res_id", order_cols),
            "patient_res_id",
            order_cols,
            then=RunningMax("state"),
        )
        .filter("is_observation")
        .select("pid", "res_updated", "subject_reference", "patient_res_id", "then.*")
    )
