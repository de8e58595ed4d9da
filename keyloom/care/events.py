"""Event-level jobs: timelines, duplicate detection, schema profiling and detail flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
)

from keyloom.care.fields import ENTITY_ID, EVENT_DATE, EVENT_TYPE, SUBMISSION_ID
from keyloom.functions.parsing import may_contain_text, parse
from keyloom.functions.scalars import parse_utc_timestamp
from keyloom.functions.trees import DECODED_SCALARS
from keyloom.functions.variants import Json
from keyloom.operators.lookup import lookup_join
from keyloom.operators.ordered import Lag, RowNumber, slice_by_range, sliced_window
from keyloom.operators.records import with_fields
from keyloom.operators.unfold import explode_tree
from keyloom.plans.projection import DOCUMENT, parse_with_required_keys
from keyloom.sources.staging import stage
from keyloom.sources.tables import EVENTS

# The server reassigns these each time it receives an event.
_DELIVERY_KEYS = ("_id", "serverVersion")


def build_client_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each client's events by event time and compute the gap since the previous event.

    Soft-deleted events and events without a client id or a valid timestamp are excluded. The sort
    for a skewed client id is split across multiple tasks.
    """
    events = stage(
        with_fields(
            EVENTS.scan_live(spark, data_dir),
            "json",
            entity_id=ENTITY_ID,
            event_type=EVENT_TYPE,
            event_date=EVENT_DATE,
        )
        .selectExpr(
            "id",
            "entity_id",
            "event_type",
            f"{parse_utc_timestamp('event_date')} AS event_time",
        )
        .filter("entity_id IS NOT NULL AND event_time IS NOT NULL")
    )
    order_by = ["event_time", "id"]
    return sliced_window(
        slice_by_range(events, "entity_id", order_by),
        "entity_id",
        order_by,
        seq_no=RowNumber(),
        previous_type=Lag("event_type"),
        previous_time=Lag("event_time"),
    ).selectExpr(
        "id",
        "entity_id",
        "seq_no",
        "event_type",
        "event_time",
        "previous_type",
        "timestampdiff(MILLISECOND, previous_time, event_time) AS gap_ms",
    )


def find_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events with a duplicate submission id so that they can be excluded from counts.

    The original is the event with the lowest id. Contents are compared by a SHA-256 digest of the
    canonical document, so no payload is shuffled.
    """
    live_events = EVENTS.scan_live(spark, data_dir)
    parsed = parse_with_required_keys(
        live_events, "json", form_submission_id=SUBMISSION_ID
    )
    digest = f"unhex(sha2({DOCUMENT.without(_DELIVERY_KEYS)}, 256)) AS digest"
    events = stage(
        parsed.selectExpr("id", "server_version", "form_submission_id", digest)
    )
    originals = (
        events.groupBy("form_submission_id")
        .agg(
            F.min(struct("id", "server_version", "digest")).alias("original"),
            count("*").alias("sendings"),
        )
        .filter("sendings > 1")
    )
    return (
        lookup_join(events, "inner", form_submission_id=originals)
        .filter("id != original.id")
        .selectExpr(
            "id",
            "form_submission_id",
            "original.id AS original_id",
            "digest = original.digest AS same_content",
            "try_subtract(server_version, original.server_version) AS delay_ms",
        )
    )


def count_document_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of top-level keys per event type, ranked by descending frequency."""
    frequency_window = Window.partitionBy("event_type").orderBy(
        desc("event_count"), "first_id"
    )
    return (
        parse_with_required_keys(
            EVENTS.scan(spark, data_dir), "json", event_type=EVENT_TYPE
        )
        .groupBy("event_type", sort_array(expr(DOCUMENT.keys())).alias("keys"))
        .agg(count("*").alias("event_count"), F.min("id").alias("first_id"))
        .select(
            "event_type",
            to_json("keys").alias("shape"),
            size("keys").alias("key_count"),
            "event_count",
            "first_id",
            row_number().over(frequency_window).alias("shape_rank"),
        )
    )


def embedded_json_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode event details into one row per scalar, recursively decoding embedded JSON strings."""
    events = EVENTS.scan(spark, data_dir).filter(may_contain_text("json", "details"))
    return explode_tree(
        events, ["id"], parse("json").child("details"), DECODED_SCALARS
    ).selectExpr("id", "pointer", "decode_count", f"{Json('value').text()} AS value")
