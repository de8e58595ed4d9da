"""Jobs over contact visits, whose details contain JSON-encoded strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from keyloom.care.fields import (
    CONTACT_VISIT,
    ENTITY_ID,
    EVENT_DATE,
    EVENT_TYPE,
    SUBMISSION_ID,
    select_events_by_type,
)
from keyloom.functions.keyed import entries_to_map
from keyloom.functions.parsing import parse_embedded_elements, parse, parse_structure
from keyloom.functions.scalars import parse_utc_timestamp, epoch_millis_to_utc
from keyloom.functions.variants import Json
from keyloom.operators.latest import latest_per_key
from keyloom.operators.lookup import lookup_join
from keyloom.operators.records import with_fields
from keyloom.sources.staging import stage
from keyloom.sources.tables import EVENTS

_TASK_SCHEMA = (
    "struct<key: string, value: string, isComplete: variant, createdAt: variant>"
)


def visit_details_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a fixed set of fields from each visit's details, without key discovery."""
    visits = select_events_by_type(
        EVENTS.scan(spark, data_dir),
        CONTACT_VISIT,
        entity_id=ENTITY_ID,
        contact="details.Contact",
        form_submission_ids="details.form_submission_ids",
        previous="details.previous_contacts",
    )
    return with_fields(
        visits.select("id", "entity_id", "contact", "form_submission_ids", "previous"),
        "previous",
        previous_date="contact_date",
        previous_weight="weight",
        previous_gest_age="gest_age",
    ).drop("previous")


def open_test_task_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each visit's double-encoded task list into a typed row per task, numbered from 1."""
    visits = select_events_by_type(
        EVENTS.scan(spark, data_dir),
        CONTACT_VISIT,
        entity_id=ENTITY_ID,
        task_list="details.open_test_tasks",
    )
    return (
        visits.selectExpr(
            "id", "entity_id", f"posexplode({_parse_tasks('task_list')}) AS (at, task)"
        )
        .filter("task IS NOT NULL")
        .selectExpr(
            "id",
            "at + 1 AS task_no",
            "entity_id",
            "task.key AS task_key",
            "task.value AS task_value",
            f"{_is_complete('task')} AS is_complete",
            f"{epoch_millis_to_utc(Json('task.createdAt'))} AS created_at",
        )
    )


def compute_open_task_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients whose latest visit left a test open, grouped by site and test."""
    visits = (
        select_events_by_type(
            EVENTS.scan_live(spark, data_dir),
            CONTACT_VISIT,
            entity_id=ENTITY_ID,
            event_date=EVENT_DATE,
            site="locationId",
            task_list="details.open_test_tasks",
        )
        .filter("entity_id IS NOT NULL")
        .selectExpr("*", f"{parse_utc_timestamp('event_date')} AS event_time")
    )
    keyed_tasks = f"filter({_parse_tasks('task_list')}, task -> task.key IS NOT NULL)"
    states = f"transform({keyed_tasks}, task -> struct(task.key, {_is_complete('task')} AS value))"
    return (
        latest_per_key(visits, ["entity_id"], ["event_time", "id"])
        .selectExpr(
            "coalesce(site, '') AS location_id",
            "event_time",
            f"explode({entries_to_map(states)}) AS (task_key, is_complete)",
        )
        .filter("is_complete IS NOT TRUE")
        .groupBy("location_id", "task_key")
        .agg(
            count("*").alias("open_clients"), F.min("event_time").alias("oldest_visit")
        )
    )


def count_monthly_attention_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits that assessed each flag and those that raised it, by month and team."""
    visits = (
        select_events_by_type(
            EVENTS.scan_live(spark, data_dir),
            CONTACT_VISIT,
            entity_id=ENTITY_ID,
            event_date=EVENT_DATE,
            team="team",
            facts="details.attention_flag_facts",
        )
        .selectExpr(
            "*",
            f"trunc(date({parse_utc_timestamp('event_date')}), 'month') AS month_start",
        )
        .filter("team IS NOT NULL AND month_start IS NOT NULL")
    )
    is_flagged = col("fact").rlike(r"(?i)^true\z")
    return (
        visits.selectExpr(
            "*", f"explode({parse('facts').members('string')}) AS (flag, fact)"
        )
        .groupBy("month_start", "team", "flag")
        .agg(
            count("*").alias("assessed_visits"),
            count_if(is_flagged).alias("flagged_visits"),
            count_distinct(when(is_flagged, col("entity_id"))).alias("flagged_clients"),
        )
    )


def link_visits_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each visit to the form events it references; missing forms get a ``match_count`` of 0.

    A single pass over the payloads produces both sides of the join: each event's own submission
    ID, and the submission IDs that each visit references.
    """
    events = with_fields(
        EVENTS.scan_live(spark, data_dir),
        "json",
        event_type=EVENT_TYPE,
        own_id=SUBMISSION_ID,
        id_list="details.form_submission_ids",
    )
    string_ids = (
        f"transform({parse_structure('id_list').elements()},"
        f" entry -> {Json('entry').if_kind('string', 'string')})"
    )
    referenced_ids = (
        f"if(event_type = '{CONTACT_VISIT}', array_distinct({string_ids}), NULL)"
    )
    all_ids = f"concat(array(own_id), coalesce({referenced_ids}, array()))"
    exploded_ids = stage(
        events.selectExpr(
            "id", "event_type", f"posexplode({all_ids}) AS (at, form_submission_id)"
        ).filter("form_submission_id IS NOT NULL")
    )
    event_lookup = (
        exploded_ids.filter("at = 0")
        .groupBy("form_submission_id")
        .agg(
            count("*").alias("matches"),
            F.min(struct("id", "event_type")).alias("first"),
        )
    )
    visit_references = exploded_ids.filter("at > 0").select("id", "form_submission_id")
    return lookup_join(visit_references, form_submission_id=event_lookup).selectExpr(
        "id AS visit_id",
        "form_submission_id",
        "coalesce(matches, 0) AS match_count",
        "first.id AS event_id",
        "first.event_type",
    )


def _parse_tasks(task_list: str) -> str:
    """Parse a JSON task list into an array of task structs, with null for non-task elements."""
    return parse_embedded_elements(parse(task_list), _TASK_SCHEMA)


def _is_complete(task: str) -> str:
    return Json(f"{task}.isComplete").if_kind("boolean", "boolean")
