"""Examples of each flattening strategy, applied to DataFrames or to a single document type."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_variant_get

from keyloom.care.views import CONTACT_VISIT_VIEW, EVENT_TYPE_VIEWS
from keyloom.forms.views import publish_largest_form
from keyloom.functions.quoting import literal
from keyloom.operators.cells import CELL_COLUMNS, filled_cells, non_null_count_sql
from keyloom.operators.frames import union_with_schema
from keyloom.plans.catalog import VIEW_NAMESPACE, publish, union_views, summarize_views
from keyloom.plans.flatten import flatten, tables_by_type
from keyloom.plans.groups import KeyedArray, SubObject, TopLevel
from keyloom.resources.views import (
    DOCUMENT_NAMESPACE,
    DOCUMENT_VIEWS,
    LEAF_VIEWS,
    publish_deep_views,
)
from keyloom.sources.documents import DocType
from keyloom.sources.tables import (
    CLIENTS,
    EVENT_FEED,
    EVENTS,
    RESOURCE_VERSIONS,
    SUBMISSIONS,
)


def flatten_top_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each submission's ``validation_status`` JSON into one column per key."""
    return flatten(
        SUBMISSIONS.read(spark, data_dir), ["id", "xform_id"], "validation_status"
    )


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all events, expanding ``details`` one level, and return the populated cells."""
    details = SubObject(("details",), prefix="details")
    wide_df = flatten(EVENTS.scan(spark, data_dir), ["id"], "json", TopLevel(), details)
    return filled_cells(wide_df, ["id"], wide_df.columns[1:])


def flatten_keyed_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten client addresses by address type and attribute, and return the populated cells."""
    addresses = KeyedArray(("addresses",), "addressType", prefix="addresses")
    wide_df = flatten(CLIENTS.scan(spark, data_dir), ["id"], "json", addresses)
    return filled_cells(wide_df, ["id"], wide_df.columns[1:])


def flatten_embedded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the feed's contact visits, parsing JSON-encoded strings, and return the cells."""
    [visits] = publish(EVENT_FEED.documents(spark, data_dir), CONTACT_VISIT_VIEW)
    return visits.cells("id", "server_version")


def flatten_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the largest form and return its cells."""
    return union_views(
        spark,
        publish_largest_form(spark, data_dir),
        lambda form: form.cells("id"),
        f"id bigint, {CELL_COLUMNS}",
    )


def flatten_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively flatten all patient versions into one column per leaf and return the cells."""
    [patients] = publish_deep_views(spark, data_dir, "Patient")
    return patients.cells("pid")


def typed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract patient family names by JSON path from the parsed-document view."""
    versions = RESOURCE_VERSIONS.documents(spark, data_dir)
    [patients] = publish(
        versions, DOCUMENT_VIEWS.for_type("Patient"), namespace=DOCUMENT_NAMESPACE
    )
    family_name = try_variant_get("Patient", "$.name[0].family", "string")
    return patients.read().select(
        "pid", "res_id", "res_ver", family_name.alias("family_name")
    )


def leaf_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up observation codes by dotted path in the leaf map view."""
    versions = replace(RESOURCE_VERSIONS.documents(spark, data_dir), envelope=["pid"])
    [leaf_view] = publish(
        versions, LEAF_VIEWS.for_type("Observation"), namespace=VIEW_NAMESPACE
    )
    return leaf_view.read().selectExpr(
        "pid",
        "size(Observation) AS leaf_count",
        "string(Observation['code.text']) AS code",
    )


def split_by_json_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into one wide table per event type and return the table sizes."""
    feed = replace(EVENT_FEED.by_type(spark, data_dir), envelope=["id"])
    return _summarize_table_sizes(spark, tables_by_type(feed, *EVENT_TYPE_VIEWS.groups))


def split_by_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split submissions into one wide table per form and return the table sizes."""
    submissions = replace(SUBMISSIONS.by_type(spark, data_dir), envelope=["id"])
    return _summarize_table_sizes(spark, tables_by_type(submissions))


def split_typed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and summarize a parsed-document view for each resource type."""
    versions = RESOURCE_VERSIONS.by_type(spark, data_dir)
    return summarize_views(
        spark, publish(versions, DOCUMENT_VIEWS, namespace=DOCUMENT_NAMESPACE)
    )


def split_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and summarize a flattened view for each resource type that has a payload."""
    return summarize_views(spark, publish_deep_views(spark, data_dir))


def _summarize_table_sizes(
    spark: SparkSession, tables: Mapping[DocType, DataFrame]
) -> DataFrame:
    count_dfs = []
    for doc_type, df in tables.items():
        _, *keys = df.columns
        count_dfs.append(
            df.selectExpr(
                literal(str(doc_type)), str(len(keys)), non_null_count_sql(keys)
            )
        )
    return (
        union_with_schema(
            spark, count_dfs, "doc_type string, column_count int, filled int"
        )
        .groupBy("doc_type", "column_count")
        .agg(count("*").alias("row_count"), F.sum("filled").alias("filled_cells"))
    )
