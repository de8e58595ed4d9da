"""Jobs that write event and client tables and update them incrementally."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from keyloom.care.fields import ENTITY_ID, EVENT_TYPE
from keyloom.functions.parsing import diagnose_payload
from keyloom.functions.quoting import let
from keyloom.operators.cells import unpivot_with_json_keys
from keyloom.operators.records import field_text_sql
from keyloom.plans.evolving import key_columns, top_level_keys, add_key_columns
from keyloom.plans.projection import project
from keyloom.session import map_concurrently
from keyloom.sources.documents import DocumentTable
from keyloom.sources.files import Location, resolve_output_folder
from keyloom.sources.keyed_table import KeyedTable
from keyloom.sources.layouts import BucketedLayout, PartitionedLayout
from keyloom.sources.staging import held
from keyloom.sources.stored import StoredTable
from keyloom.sources.tables import CLIENTS, EVENT_FEED, EVENTS, DocumentSource

# Determines precedence between versions of an event. Together with the id these cover every
# column, so the result is unaffected by out-of-order or duplicate delivery.
EVENT_ORDERING_COLUMNS = ("server_version", "date_deleted", "json")

# The reason a feed row can't be flattened into a table keyed by id; null for valid rows.
REJECTION_REASON_SQL = (
    "CASE WHEN id IS NULL THEN 'no_id' WHEN json IS NULL THEN 'no_payload' ELSE "
    + let(
        "_found",
        diagnose_payload("json"),
        "if(_found != 'malformed', 'not_object', _found)",
    )
    + " END"
)


class EventStore:
    """Event table with one row per id; ``action`` tracks changes since the initial load."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/events", "id", EVENT_ORDERING_COLUMNS)
        self.quarantine = StoredTable(spark, f"{folder}/events_quarantine")

    def documents(self) -> DocumentTable:
        """Return a document table whose views reflect later merges without being republished."""
        relation = self.table.relation
        return replace(EVENTS.over(self.table.spark, relation()), catch_up=relation)

    def load_once(self, events: DataFrame) -> None:
        """Initialize the table from a full snapshot if it does not exist."""
        if not self.table.exists():
            self.table.replace(events.withColumn("action", lit("unchanged")))

    def merge(self, feed: DataFrame) -> None:
        """Upsert feed rows that have an id and are new or supersede the stored row.

        Soft deletes are included. The merge is idempotent: replayed rows supersede nothing, so
        nothing is written for them.
        """
        is_new = "rival IS NULL OR rival.action = 'inserted'"
        upserts = self.table.winners(
            feed.filter("id IS NOT NULL"), "action"
        ).selectExpr(*EVENTS.columns, f"if({is_new}, 'inserted', 'updated') AS action")
        with held(upserts) as changes:
            if changes.isEmpty():
                # An interrupted merge may have written its rows without updating the catalog.
                self.table.repoint()
            else:
                self.table.update(changes)


class FlatEventStore:
    """Wide event table with a string column for each top-level key seen so far.

    The raw payload is also stored because it breaks ties between versions of an event.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/flat_events", "id", EVENT_ORDERING_COLUMNS
        )
        self.quarantine = StoredTable(spark, f"{folder}/flat_events_quarantine")

    @property
    def keys(self) -> dict[str, str]:
        """Mapping from generated column name to JSON key."""
        return self.table.manifest.get("keys", {})

    def load_once(self, events: DataFrame) -> None:
        """Initialize the table from a full snapshot if it does not exist."""
        if not self.table.exists():
            self._store(events)

    def merge(self, feed: DataFrame) -> None:
        """Flatten and upsert only the valid feed rows that are new or supersede the stored row."""
        valid_rows = feed.filter(f"{REJECTION_REASON_SQL} IS NULL")
        with held(self.table.winners(valid_rows).drop("rival")) as upserts:
            if not upserts.isEmpty():
                self._store(upserts)

    def _store(self, events: DataFrame) -> None:
        passthrough = list(EVENTS.columns)
        keys = add_key_columns(self.keys, top_level_keys(events, "json"), passthrough)
        self.table.update(
            project(events, passthrough, "json", key_columns(keys)), {"keys": keys}
        )


def event_feed_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the event feed into a stored copy of the events and return the resulting table.

    Only changed rows are written. Feed rows without an id are quarantined.
    """
    folder = resolve_output_folder(spark, output_dir)
    feed = EVENT_FEED.read(spark, data_dir)
    store = EventStore(spark, folder)
    store.load_once(EVENTS.read(spark, data_dir))
    store.quarantine.replace(feed.filter("id IS NULL"))
    store.merge(feed)
    return store.table.read()


def flat_table_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the event feed into a stored wide table and return its non-null values, unpivoted.

    New keys become columns that are null in existing rows, which are never backfilled. Feed rows
    without an id or a JSON object are quarantined with a rejection reason.
    """
    folder = resolve_output_folder(spark, output_dir)
    feed = EVENT_FEED.read(spark, data_dir)
    store = FlatEventStore(spark, folder)
    store.load_once(EVENTS.scan(spark, data_dir))
    store.quarantine.replace(find_invalid_feed_rows(feed))
    store.merge(feed)
    unpivoted = unpivot_with_json_keys(store.table.read(), EVENTS.envelope, store.keys)
    return unpivoted.filter("value IS NOT NULL")


def find_invalid_feed_rows(feed: DataFrame) -> DataFrame:
    """Return feed rows that lack an id or a JSON object, with the reason in ``problem``."""
    return feed.selectExpr(
        "*", f"explode(array_compact(array({REJECTION_REASON_SQL}))) AS problem"
    )


def build_event_type_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write events partitioned by type and return size statistics for each partition."""
    return (
        store_by_event_type(spark, data_dir, resolve_output_folder(spark, output_dir))
        .read()
        .groupBy("event_type")
        .agg(
            count("*").alias("row_count"),
            count("date_deleted").alias("deleted_rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            expr("sum(coalesce(octet_length(json), 0))").alias("payload_bytes"),
        )
    )


def build_entity_lookup_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write clients and events bucketed by entity id and count each entity's rows in both tables.

    A count of 0 indicates orphaned events or a client without events.
    """
    folder = resolve_output_folder(spark, output_dir)

    def store_and_count(source: DocumentSource) -> DataFrame:
        bucketed_df = store_by_entity(spark, data_dir, folder, source).read()
        return (
            bucketed_df.filter("entity_id IS NOT NULL")
            .groupBy("entity_id")
            .agg(
                count("*").alias(f"{source.view_stem}_rows"),
                F.max("id").alias(f"last_{source.view_stem}_id"),
            )
        )

    client_counts, event_counts = map_concurrently(
        spark, store_and_count, [CLIENTS, EVENTS]
    )
    return (
        client_counts.join(event_counts, "entity_id", "full")
        .fillna(0, ["client_rows", "event_rows"])
        .select(
            "entity_id", "client_rows", "event_rows", "last_client_id", "last_event_id"
        )
    )


def store_by_event_type(
    spark: SparkSession, data_dir: str, folder: str
) -> PartitionedLayout:
    """Write all events partitioned by ``event_type`` to enable partition pruning."""
    layout = PartitionedLayout(spark, f"{folder}/events_by_type", "event_type")
    events = EVENTS.scan(spark, data_dir)
    layout.write(
        events.selectExpr("*", f"{field_text_sql('json', EVENT_TYPE)} AS event_type")
    )
    return layout


def store_by_entity(
    spark: SparkSession, data_dir: str, folder: str, source: DocumentSource
) -> BucketedLayout:
    """Write all clients or events bucketed by ``entity_id`` for efficient point lookups."""
    layout = BucketedLayout(
        spark, f"{folder}/{source.view_stem}s_by_entity", "entity_id"
    )
    # Use the same bucket count for both tables so that they can be joined without a shuffle.
    max_size = max(
        Location(spark, table.path(data_dir)).size() for table in (CLIENTS, EVENTS)
    )
    layout.write(
        source.read(spark, data_dir), expr(field_text_sql("json", ENTITY_ID)), max_size
    )
    return layout
