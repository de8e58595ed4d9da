"""Flatten resources into long-format leaf tables and profile the leaves across all versions.

A leaf is a non-object value reached through objects only: arrays and JSON nulls are leaves, and
empty objects are dropped. Locations within a document are expressed as JSON Pointers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    xxhash64,
)

from keyloom.functions.compression import gunzip_text
from keyloom.functions.parsing import parse, parse_structure
from keyloom.functions.trees import (
    LEAF_PATHS,
    LEAF_POINTERS,
    MEMBER,
    MEMBER_POINTER,
    MEMBER_TYPE,
    OBJECT_MEMBERS,
    SCALARS,
    TreeTraversal,
    unflatten_to_json,
)
from keyloom.functions.variants import Json
from keyloom.operators.unfold import explode_leaf_paths, explode_tree
from keyloom.plans.projection import DOCUMENT, build_parse_expr
from keyloom.resources.identity import get_active_resources, with_reference_strings
from keyloom.sources.tables import FORCED_IDS, RESOURCE_VERSIONS

_BODY = parse("res_text_vc")
_BODY_STRUCTURE = parse_structure("res_text_vc")
_VALUE = Json("value")

# Server-generated fields: resource metadata and the rendered narrative.
_SERVER_KEYS = ("meta", "text")

# Keeps the standard error of distinct counts under 1%. Counts are exact at low cardinality.
_SKETCH_SIZE_LOG2 = 14

# Each object also emits itself as an extra member with a null key.
_KINDS_WALK = TreeTraversal(
    carried={"pointer": "string", "kind": "string"},
    root="struct('', NULL, NULL)",
    members=f"array_append({OBJECT_MEMBERS}, CAST(struct(NULL, NULL) AS {MEMBER_TYPE}))",
    child=f"""struct(
        if(_member.key IS NULL, _node.pointer, {MEMBER_POINTER}),
        if(_member.key IS NULL, 'object', {MEMBER.kind()}),
        _member.value)""",
    usual_depth=3,
)


def leaf_path_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each type's leaf paths with version and resource counts and first and last seen times.

    A path can only be duplicated within a version if its keys contain dots, so version IDs are
    deduplicated only for those leaves.
    """
    versions = RESOURCE_VERSIONS.scan(spark, data_dir)
    keep_cols = ["pid", "res_id", "res_type", "res_updated"]
    return (
        explode_leaf_paths(versions, keep_cols, _BODY_STRUCTURE)
        .filter("size(path) > 0")
        .selectExpr(
            *keep_cols,
            "size(path) AS depth",
            "if(contains(array_join(path, ''), '.'), pid, NULL) AS ambiguous_in",
            "array_join(path, '.') AS path",
        )
        .groupBy("res_type", "path", "depth")
        .agg(
            expr("count_if(ambiguous_in IS NULL) + count(DISTINCT ambiguous_in)").alias(
                "version_count"
            ),
            count_distinct("res_id").alias("resource_count"),
            F.min("res_updated").alias("first_seen"),
            F.max("res_updated").alias("last_seen"),
        )
    )


def path_kind_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths with conflicting JSON types across the versions of a resource type."""
    versions = RESOURCE_VERSIONS.scan(spark, data_dir)
    return (
        explode_tree(versions, ["pid", "res_type"], _BODY_STRUCTURE, _KINDS_WALK)
        .filter("kind != 'null'")
        .groupBy("res_type", "pointer", "kind")
        .agg(count("*").alias("version_count"), F.min("pid").alias("first_pid"))
        .withColumn("kinds", count("*").over(Window.partitionBy("res_type", "pointer")))
        .filter("kinds > 1")
        .drop("kinds")
    )


def approx_leaf_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each leaf's cardinality to distinguish identifiers from categorical fields."""
    versions = RESOURCE_VERSIONS.scan(spark, data_dir)
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(expr(_VALUE.text())), _SKETCH_SIZE_LOG2)
    approx_distinct = hll_sketch_estimate(sketch)
    return (
        explode_tree(versions, ["res_type"], _BODY, LEAF_POINTERS)
        .filter("NOT is_variant_null(value)")
        .groupBy("res_type", "pointer")
        .agg(count("*").alias("value_count"), approx_distinct.alias("approx_distinct"))
    )


def resource_array_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten both the arrays and the objects of each version into one row per scalar."""
    versions = RESOURCE_VERSIONS.scan(spark, data_dir)
    return explode_tree(versions, ["pid", "res_type"], _BODY, SCALARS).selectExpr(
        "pid",
        "res_type",
        "pointer",
        f"{_VALUE.kind()} AS kind",
        f"{_VALUE.text()} AS value",
    )


def current_resource_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest version of each active resource.

    The latest versions are selected first, so older ones are never parsed. A resource without
    leaves produces one row with an empty pointer.
    """
    resources = with_reference_strings(
        get_active_resources(RESOURCE_VERSIONS.read(spark, data_dir)),
        FORCED_IDS.read(spark, data_dir),
    )
    keep_cols = ["res_id", "res_ver", "reference_string"]
    return resources.selectExpr(
        *keep_cols, f"inline_outer({LEAF_POINTERS.ends(_BODY)})"
    ).selectExpr(
        *keep_cols, "coalesce(pointer, '') AS pointer", f"{_VALUE.text()} AS value"
    )


def compressed_resource_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten versions with gzip-compressed bodies, which appear empty in the views.

    A body that can't be decompressed into a JSON object produces one row with ``readable`` false.
    """
    decoded = (
        RESOURCE_VERSIONS.scan(spark, data_dir)
        .filter("res_encoding = 'JSONC'")
        .select("pid", "res_type", gunzip_text("res_text").alias("body"))
        .selectExpr("pid", "res_type", build_parse_expr("body"))
        .selectExpr("*", f"{DOCUMENT.is_object()} AS readable")
    )
    return (
        explode_tree(
            decoded,
            ["pid", "res_type", "readable"],
            DOCUMENT,
            LEAF_POINTERS,
            with_root=True,
        )
        .filter("pointer != '' OR NOT readable")
        .selectExpr(
            "pid", "res_type", "pointer", f"{_VALUE.text()} AS value", "readable"
        )
    )


def rebuild_nested_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each version, drop nulls and server-generated fields, and rebuild the nested JSON.

    Each version's leaves are processed within its row, so no shuffle is needed.
    """
    predicate = (
        f"NOT is_variant_null(leaf.value) AND leaf.path[0] NOT IN {_SERVER_KEYS}"
    )
    filtered_leaves = f"filter({LEAF_PATHS.ends(_BODY)}, leaf -> {predicate})"
    return (
        RESOURCE_VERSIONS.scan(spark, data_dir)
        .selectExpr("pid", "res_type", f"explode(array({filtered_leaves})) AS leaves")
        .filter("size(leaves) > 0")
        .selectExpr(
            "*",
            "size(leaves) AS leaf_count",
            f"{unflatten_to_json('leaves')} AS document",
        )
        .drop("leaves")
    )
