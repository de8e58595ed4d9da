"""Recipes for schema discovery, column naming and column ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.care.views import CLIENT_DETAILED_VIEW, CLIENT_VIEWS, EVENT_VIEWS
from keyloom.forms.answers import SUBMISSION_KEYS
from keyloom.forms.views import form_column_names
from keyloom.functions.quoting import literal
from keyloom.plans.dictionary import column_dictionary, build_column_lists
from keyloom.plans.discovery import build_key_table
from keyloom.resources.views import DEEP_VIEWS
from keyloom.sources.tables import (
    CLIENTS,
    EVENT_FEED,
    EVENTS,
    RESOURCE_VERSIONS,
    SUBMISSIONS,
)


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the top-level, identifier and attribute keys of clients in a single scan."""
    parent_keys = ", ".join(
        literal(group.replaces(())) for group in CLIENT_DETAILED_VIEW.groups
    )
    return (
        build_key_table(CLIENTS.documents(spark, data_dir), [CLIENT_DETAILED_VIEW])
        .filter("path IS NOT NULL")
        .selectExpr(
            f"array({parent_keys})[group_no] AS parent_key", "path[0] AS json_key"
        )
    )


def discover_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct event types across the events table and the event feed."""
    events = EVENTS.scan(spark, data_dir).union(EVENT_FEED.scan(spark, data_dir))
    return events.selectExpr(f"{EVENTS.doc_type_text()} AS event_type").distinct()


def column_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ordered columns of each client and event view that a refresh would publish."""
    clients = build_column_lists(CLIENTS.documents(spark, data_dir), *CLIENT_VIEWS)
    events = build_column_lists(EVENTS.documents(spark, data_dir), *EVENT_VIEWS)
    return clients.union(events).selectExpr(
        "view_name", "array_join(columns, ', ') AS column_list"
    )


def order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordinal position of each generated column in the flattened resource views."""
    columns = column_dictionary(
        RESOURCE_VERSIONS.documents(spark, data_dir), DEEP_VIEWS
    )
    return columns.selectExpr("doc_type AS res_type", "column_no", "column_name")


def shorten_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map form keys that exceed the column name length limit to their shortened names."""
    names = form_column_names(spark, data_dir)
    return names.filter("shortened").select("xform_id", "json_key", "column_name")


def resolve_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the client columns that were renamed to avoid name collisions."""
    columns = column_dictionary(
        CLIENTS.documents(spark, data_dir), CLIENT_DETAILED_VIEW
    )
    return columns.filter("wanted_name != column_name").select(
        "wanted_name", "column_name"
    )


def match_and_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each form's slash-delimited keys into question group and question."""
    return (
        SUBMISSIONS.scan(spark, data_dir)
        .selectExpr("xform_id", f"explode({SUBMISSION_KEYS}) AS json_key")
        .filter("json_key LIKE '%/%'")
        .distinct()
        .selectExpr("*", "substring_index(json_key, '/', -1) AS question")
        .selectExpr("*", "regexp_extract(json_key, '(?s)(.*)/') AS question_group")
    )
