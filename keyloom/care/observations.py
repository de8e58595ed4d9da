"""Jobs that process the keyed array of observations in each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    map_from_entries,
    percentile_approx,
    struct,
)

from keyloom.care.fields import (
    ENTITY_ID,
    EVENT_DATE,
    EVENT_TYPE,
    FIELD_NAME,
    OBSERVATIONS,
    PHYSICAL_EXAM,
    observations_field,
    select_events_by_type,
)
from keyloom.functions.keyed import element_name, flag_first_occurrences
from keyloom.functions.scalars import reading, parse_utc_timestamp
from keyloom.functions.variants import Json
from keyloom.operators.records import Field, with_fields
from keyloom.sources.staging import stage
from keyloom.sources.tables import EVENTS

EXAM_READINGS = ("weight", "height", "bp_systolic", "bp_diastolic", "temperature")

# A quantile's rank error is at most the number of readings divided by this value.
_QUANTILE_ACCURACY = 2000


def observation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode observations into one row per value, keeping the duplicates that views merge.

    Observations and values are numbered from 1. An observation without values has ``value_no`` 0.
    """
    events = with_fields(
        EVENTS.scan(spark, data_dir),
        "json",
        event_type=EVENT_TYPE,
        entity_id=ENTITY_ID,
        obs=observations_field("fieldDataType: string", "values: array<string>"),
    )
    return (
        _explode_observations(events)
        .selectExpr("*", "posexplode_outer(observation.values) AS (value_at, value)")
        .selectExpr(
            "id",
            "obs_at + 1 AS obs_no",
            "coalesce(value_at + 1, 0) AS value_no",
            "event_type",
            "entity_id",
            "field_name",
            "observation.fieldDataType AS data_type",
            "value",
        )
    )


def build_observation_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List observation columns per event type and count values overwritten by duplicate keys."""
    events = with_fields(
        EVENTS.scan(spark, data_dir),
        "json",
        event_type=EVENT_TYPE,
        obs=Field(OBSERVATIONS, "array<map<string, string>>"),
    ).filter("event_type IS NOT NULL")
    column = f"struct({element_name('element', FIELD_NAME)} AS field_name, key AS attribute_name)"
    obs_columns = (
        f"transform(array_remove(map_keys(element), '{FIELD_NAME}'), key -> {column})"
    )
    columns = f"flatten(transform(array_compact(obs), element -> {obs_columns}))"
    return (
        events.selectExpr("event_type", f"inline({flag_first_occurrences(columns)})")
        .groupBy("event_type", "item.field_name", "item.attribute_name")
        .agg(
            count("*").alias("element_count"), count_if("is_first").alias("event_count")
        )
        .selectExpr("*", "element_count - event_count AS overwritten")
    )


def compute_monthly_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of events containing each observation field, by event type and month.

    Months in which the type has events but the field never appears are reported as 0, so that new,
    renamed and retired fields stand out.
    """
    events = (
        with_fields(
            EVENTS.scan(spark, data_dir),
            "json",
            event_type=EVENT_TYPE,
            event_date=EVENT_DATE,
            obs=observations_field(),
        )
        .selectExpr(
            "*",
            f"trunc(date({parse_utc_timestamp('event_date')}), 'month') AS month_start",
        )
        .filter("event_type IS NOT NULL AND month_start IS NOT NULL")
    )
    # Every event gets exactly one null sentinel field, whose count is the total number of events.
    distinct_fields = f"array_union(coalesce(obs.{FIELD_NAME}, array()), array(NULL))"
    counts = stage(
        events.selectExpr(
            "event_type", "month_start", f"explode({distinct_fields}) AS field_name"
        )
        .groupBy("event_type", "field_name", "month_start")
        .count()
    )
    monthly_totals = counts.filter("field_name IS NULL").selectExpr(
        "event_type", "month_start", "count AS type_events"
    )
    field_counts = (
        counts.filter("field_name IS NOT NULL")
        .groupBy("event_type", "field_name")
        .agg(
            map_from_entries(collect_list(struct("month_start", "count"))).alias(
                "by_month"
            )
        )
    )
    return (
        field_counts.join(monthly_totals, "event_type")
        .withColumn("field_events", expr("coalesce(by_month[month_start], 0)"))
        .select(
            "event_type", "field_name", "month_start", "type_events", "field_events"
        )
        .selectExpr("*", "field_events / type_events AS coverage")
    )


def count_observation_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct clients per answer for each choice field.

    ``share`` is relative to the events of that type that answered the field. Soft-deleted events
    are excluded.
    """
    events = with_fields(
        EVENTS.scan_live(spark, data_dir),
        "json",
        event_type=EVENT_TYPE,
        entity_id=ENTITY_ID,
        obs=observations_field("fieldDataType: string", "values: array<string>"),
    ).filter("event_type IS NOT NULL")
    is_answered = (
        f"o.{FIELD_NAME} IS NOT NULL AND o.fieldDataType IN ('choice', 'multi')"
        " AND array_max(o.values) IS NOT NULL"
    )
    # Add a null sentinel to every answered field to count the events that answered it.
    obs_answers = (
        f"transform(array_union(o.values, array(NULL)),"
        f" answer -> struct(o.{FIELD_NAME} AS field_name, answer))"
    )
    answers = f"flatten(transform(filter(obs, o -> {is_answered}), o -> {obs_answers}))"
    counts = stage(
        events.selectExpr(
            "event_type", "entity_id", f"inline({flag_first_occurrences(answers)})"
        )
        .filter("is_first")
        .groupBy("event_type", "item.field_name", "item.answer")
        .agg(
            count("*").alias("event_count"),
            count_distinct("entity_id").alias("client_count"),
        )
    )
    field_totals = counts.filter("answer IS NULL").selectExpr(
        "event_type", "field_name", "event_count AS answered"
    )
    return (
        counts.filter("answer IS NOT NULL")
        .join(field_totals, ["event_type", "field_name"])
        .selectExpr("* EXCEPT (answered)", "event_count / answered AS share")
    )


def get_latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest values of every observation field for each client, across event types.

    Readings are ordered by event time, then event id, then position in the event. They are
    partially aggregated before the shuffle, so a client with many events does not cause skew.
    """
    events = (
        with_fields(
            EVENTS.scan_live(spark, data_dir),
            "json",
            entity_id=ENTITY_ID,
            event_date=EVENT_DATE,
            obs=observations_field("values: string"),
        )
        .filter("entity_id IS NOT NULL")
        .selectExpr("*", f"{parse_utc_timestamp('event_date')} AS event_time")
    )
    return (
        _explode_observations(events)
        .filter("field_name IS NOT NULL AND observation.values IS NOT NULL")
        .groupBy("entity_id", "field_name")
        .agg(
            F.max(struct("event_time", "id", "obs_at", "observation.values")).alias(
                "latest"
            ),
            count("*").alias("reading_count"),
        )
        .selectExpr(
            "entity_id",
            "field_name",
            "latest.id AS event_id",
            "latest.event_time",
            "latest.values AS latest_values",
            "reading_count",
        )
    )


def typed_exam_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse physical exam readings into numeric columns and count the non-numeric values.

    A reading is the first value of the last observation with that field name. Blank values are
    not counted as invalid.
    """
    exams = select_events_by_type(
        EVENTS.scan_live(spark, data_dir),
        PHYSICAL_EXAM,
        entity_id=ENTITY_ID,
        event_date=EVENT_DATE,
        obs=observations_field("values: array<variant>"),
    )
    raw_exprs = []
    numeric_exprs = []
    invalid_flags = []
    for name in EXAM_READINGS:
        raw_value = Json(f"{name}_entered")
        last_obs = f"try_element_at(filter(obs, o -> o.{FIELD_NAME} = '{name}'), -1)"
        raw_exprs.append(f"get({last_obs}.values, 0) AS {raw_value.root}")
        numeric_exprs.append(f"{reading(raw_value)} AS {name}")
        invalid_flags.append(
            f"if({name} IS NULL AND trim({raw_value.text()}) != '', 1, 0)"
        )
    return (
        exams.selectExpr(
            "id",
            "entity_id",
            f"{parse_utc_timestamp('event_date')} AS event_time",
            *raw_exprs,
        )
        .selectExpr("*", *numeric_exprs)
        .selectExpr(
            "id",
            "entity_id",
            "event_time",
            *EXAM_READINGS,
            f"{' + '.join(invalid_flags)} AS bad_readings",
        )
    )


def estimate_observation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile of every numeric field with mergeable sketches.

    Count, min and max are exact. Soft-deleted events are excluded.
    """
    events = with_fields(
        EVENTS.scan_live(spark, data_dir),
        "json",
        event_type=EVENT_TYPE,
        obs=observations_field("values: array<variant>"),
    ).filter("event_type IS NOT NULL")
    return (
        _explode_observations(events)
        .filter("field_name IS NOT NULL")
        .selectExpr(
            "event_type", "field_name", "explode(observation.values) AS entered"
        )
        .selectExpr("*", f"{reading(Json('entered'))} AS reading")
        .filter("reading IS NOT NULL")
        .groupBy("event_type", "field_name")
        .agg(
            count("*").alias("reading_count"),
            F.min("reading").alias("min_value"),
            F.max("reading").alias("max_value"),
            percentile_approx("reading", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY).alias(
                "cuts"
            ),
        )
        .selectExpr(
            "* EXCEPT (cuts)", "cuts[0] AS p05", "cuts[1] AS p50", "cuts[2] AS p95"
        )
    )


def _explode_observations(events: DataFrame) -> DataFrame:
    """Explode non-null ``obs`` elements into ``observation``, ``field_name`` and ``obs_at``."""
    return (
        events.selectExpr("*", "posexplode(obs) AS (obs_at, observation)")
        .filter("observation IS NOT NULL")
        .selectExpr("*", f"observation.{FIELD_NAME} AS field_name")
    )
