"""Resolve each resource's current version and reference string.

A reference string is ``<type>/<forced id>`` if the resource has a row in the forced ID table,
even when that ID is null, and ``<type>/<res_id>`` otherwise.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from keyloom.operators.latest import latest_per_key
from keyloom.operators.lookup import Salting
from keyloom.sources.documents import DocumentTable
from keyloom.sources.tables import FORCED_IDS, RESOURCE_VERSIONS

VERSION_ORDER = ("res_ver", "pid")

_PUBLIC_ID = (
    "if(count(*) = 1, coalesce(max(forced_id), ''),"
    " raise_error(concat('Resource ', resource_pid, ' has more than one forced id')))"
)
_REFERENCE_STRING = "concat(res_type, '/', coalesce(_public_id, string(res_id)))"


def with_reference_strings(resources: DataFrame, forced_ids: DataFrame) -> DataFrame:
    """Add ``has_forced_id`` and ``reference_string`` to a DataFrame with one row per resource.

    Evaluating the result fails if a resource has multiple forced IDs. The forced ID table grows
    with the number of resources, so Spark is left to choose the join strategy by size.
    """
    public_ids = forced_ids.groupBy("resource_pid").agg(expr(_PUBLIC_ID))
    return resources.join(
        public_ids.toDF("res_id", "_public_id"), "res_id", "left"
    ).selectExpr(
        "* EXCEPT (_public_id)",
        "_public_id IS NOT NULL AS has_forced_id",
        f"{_REFERENCE_STRING} AS reference_string",
    )


def with_dynamic_reference_strings(
    versions: DocumentTable, forced_ids: str
) -> DocumentTable:
    """Add a ``reference_string`` to all versions, resolved each time a view is queried.

    Resources that currently have very many versions are salted to spread their rows across
    tasks. Keys that become skewed later are left to Spark's own skew handling.
    """
    salting = Salting.of(versions.rows(), "res_id")
    salted = f"SELECT *, explode({salting.all_salts('resource_pid')}) AS _salt FROM {forced_ids}"
    # Spark infers that the join key is unique here, and eliminates the join when it is unused.
    lookup = f"SELECT resource_pid, _salt, {_PUBLIC_ID} AS _public_id FROM ({salted}) GROUP BY 1, 2"
    joined = (
        f"(SELECT versions.*, {_REFERENCE_STRING} AS reference_string"
        f" FROM {versions.relation} AS versions LEFT JOIN ({lookup})"
        f" ON res_id = resource_pid AND _salt = {salting.salt('res_id', 'pid')})"
    )
    return replace(versions, relation=joined)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each resource, including deleted resources."""
    return latest_per_key(versions, ["res_id"], VERSION_ORDER)


def get_active_resources(versions: DataFrame) -> DataFrame:
    """Return the latest version of each resource, unless that version is marked as deleted."""
    return get_latest_versions(versions).filter("res_deleted_at IS NULL")


def keep_bodies_for_types(versions: DataFrame, *res_types: str) -> DataFrame:
    """Null out the bodies of types not in ``res_types`` to avoid parsing or shuffling them."""
    is_selected_type = col("res_type").isin(*res_types)
    return versions.withColumn(
        "res_text_vc", when(is_selected_type, col("res_text_vc"))
    )


def resource_reference_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference string and version count of each stored resource."""
    resources = (
        RESOURCE_VERSIONS.read(spark, data_dir).groupBy("res_id", "res_type").count()
    )
    return with_reference_strings(
        resources, FORCED_IDS.read(spark, data_dir)
    ).selectExpr(
        "res_id",
        "res_type",
        "has_forced_id",
        "reference_string",
        "count AS version_count",
    )
