"""Examples of reading sources, publishing views, and partitioning or bucketing for lookups."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from keyloom.care.fields import CONTACT_VISIT
from keyloom.care.storage import store_by_entity, store_by_event_type
from keyloom.care.views import CareViews
from keyloom.functions.quoting import literal
from keyloom.operators.frames import union_all
from keyloom.plans.catalog import VIEW_NAMESPACE, publish, summarize_views
from keyloom.plans.specs import FLAT_VIEW
from keyloom.sources.files import resolve_output_folder
from keyloom.sources.tables import CLIENTS, EVENT_FEED, EVENTS, STORED_SOURCES


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's row count and payload bytes, the volume that discovery must scan."""
    return union_all(
        source.read(spark, data_dir).selectExpr(
            f"{literal(source.name)} AS source_table",
            "count(*) AS row_count",
            f"coalesce(sum(octet_length({source.payload})), 0) AS payload_bytes",
        )
        for source in STORED_SOURCES
    )


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flat client view to the catalog and return each column's non-null count."""
    [clients] = publish(
        CLIENTS.documents(spark, data_dir), FLAT_VIEW, namespace=VIEW_NAMESPACE
    )
    return clients.fill_counts()


def republish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish an event view over the union of the events and the feed, and flag new columns."""
    events = replace(EVENTS.documents(spark, data_dir), name="delivered_event")
    [before] = publish(events, FLAT_VIEW)
    union_sql = f"(TABLE {events.relation} UNION ALL TABLE {EVENT_FEED.register(spark, data_dir)})"
    [after] = publish(replace(events, relation=union_sql), FLAT_VIEW)
    is_new = ~col("json_key").isin(list(before.view.keys.values()))
    return after.fill_counts().withColumn("is_new", is_new)


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all client and event views in the catalog and return a summary of them."""
    tables = CLIENTS.documents(spark, data_dir), EVENTS.by_type(spark, data_dir)
    return summarize_views(
        spark, CareViews(*tables, namespace=VIEW_NAMESPACE).refresh()
    )


def partition_by_json_field(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the events partitioned by type, then read only the contact visit partition."""
    layout = store_by_event_type(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    return layout.lookup(CONTACT_VISIT)


def bucket_by_json_field(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bucket the events by entity, then read the most frequent entity's events from one bucket."""
    layout = store_by_entity(
        spark, data_dir, resolve_output_folder(spark, output_dir), EVENTS
    )
    event_counts = (
        layout.read().filter("entity_id IS NOT NULL").groupBy("entity_id").count()
    )
    top_entity = event_counts.orderBy(desc("count"), "entity_id").first()
    return (
        layout.lookup(top_entity["entity_id"]) if top_entity else layout.read().limit(0)
    )
