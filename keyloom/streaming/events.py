"""Streaming jobs over the event feed, which has at-least-once, unordered delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from keyloom.care.fields import ENTITY_ID, EVENT_TYPE
from keyloom.care.storage import (
    REJECTION_REASON_SQL,
    EventStore,
    find_invalid_feed_rows,
)
from keyloom.functions.quoting import identifier
from keyloom.operators.cells import non_null_count_sql
from keyloom.operators.digests import with_digest
from keyloom.operators.records import with_fields
from keyloom.plans.evolving import key_columns, top_level_keys, add_key_columns
from keyloom.plans.projection import DOCUMENT, ViewColumn, project
from keyloom.sources.files import resolve_output_folder
from keyloom.sources.stored import StoredTable
from keyloom.sources.tables import EVENT_FEED, EVENTS
from keyloom.streaming.runner import MicroBatch, run_batches


def stream_event_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored copy of the events and return the non-deleted ones.

    Deleted events are retained as tombstones, so a late-arriving older version can't restore
    them. Replaying a batch is idempotent because none of its rows supersedes a stored row.
    """
    folder = resolve_output_folder(spark, output_dir)
    EventStore(spark, folder).load_once(EVENTS.read(spark, data_dir))

    def upsert_batch(batch: MicroBatch) -> None:
        EventStore(batch.rows.sparkSession, folder).merge(batch.rows)

    run_batches(
        EVENT_FEED.read_stream(spark, data_dir),
        f"{folder}/events_checkpoint",
        upsert_batch,
    )
    events = EventStore(spark, folder).table.read().filter("date_deleted IS NULL")
    fields = {"revision": "_rev", "event_type": EVENT_TYPE, "entity_id": ENTITY_ID}
    return with_fields(events, "json", **fields).select("id", "server_version", *fields)


class FlatFeed:
    """The event feed as a deduplicated wide table with a fixed schema.

    JSON fields without a column are collected in ``rescued``. Duplicates can arrive arbitrarily
    late, which rules out a watermark. To avoid keeping every row in streaming state, each batch
    is anti-joined on ``digest`` against stored rows with nearby server versions. Server versions
    are arrival times, so those rows span only a few files. Invalid rows are quarantined.
    """

    _CARRIED = (*EVENTS.envelope, "digest")

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(spark, f"{folder}/flat_feed")
        self.quarantine = StoredTable(spark, f"{folder}/flat_feed_quarantine")

    @property
    def keys(self) -> dict[str, str]:
        """Mapping from generated column name to JSON key."""
        return self.table.manifest["keys"]

    def fix_columns_once(self, events: DataFrame) -> None:
        """Create the table if it doesn't exist, with one column per top-level key in ``events``."""
        if not self.table.exists():
            keys = add_key_columns(
                {}, top_level_keys(events, "json"), [*self._CARRIED, "rescued"]
            )
            self.table.create(
                self._flattened(with_digest(events), keys).schema, {"keys": keys}
            )

    def append(self, batch: MicroBatch) -> None:
        """Append a batch to the table and the quarantine, skipping any that already committed it."""
        df = with_digest(batch.rows)
        version_filter = build_range_filter(batch.rows, "server_version")
        if not batch.is_in(self.table):
            valid_df = _filter_new_rows(
                df.filter(f"{REJECTION_REASON_SQL} IS NULL"), self.table, version_filter
            )
            self.table.append(self._flattened(valid_df, self.keys), batch.receipt)
        if not batch.is_in(self.quarantine):
            invalid_df = _filter_new_rows(
                find_invalid_feed_rows(df), self.quarantine, version_filter
            )
            self.quarantine.append(invalid_df, batch.receipt)

    def _flattened(self, events: DataFrame, keys: dict[str, str]) -> DataFrame:
        rescued_column = ViewColumn("rescued", DOCUMENT.without(keys.values()))
        return project(
            events, self._CARRIED, "json", [*key_columns(keys), rescued_column]
        )


def stream_flatten_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed to a wide table with the stored events' columns, and summarize each row."""
    folder = resolve_output_folder(spark, output_dir)
    flat_feed = FlatFeed(spark, folder)
    flat_feed.fix_columns_once(EVENTS.scan(spark, data_dir))
    stream_df = EVENT_FEED.read_stream(spark, data_dir)
    run_batches(stream_df, f"{folder}/flat_feed_checkpoint", flat_feed.append)

    column_by_key = {key: identifier(name) for name, key in flat_feed.keys.items()}
    return flat_feed.table.read().selectExpr(
        *EVENTS.envelope,
        f"{column_by_key.get(EVENT_TYPE, 'string(NULL)')} AS event_type",
        f"{column_by_key.get(ENTITY_ID, 'string(NULL)')} AS entity_id",
        f"{non_null_count_sql(flat_feed.keys)} AS filled_cells",
        "rescued",
    )


def build_range_filter(df: DataFrame, column: str, num_ranges: int = 64) -> str:
    """Build a predicate for Parquet pushdown that covers all values of an integer column in ``df``.

    The value range is split into ``num_ranges`` equal buckets, each narrowed to its min and max.
    """
    values = df.select(column).dropna()
    low, high = values.agg(F.min(column), F.max(column)).first()
    bucket = expr(f"{column} DIV {((high or 0) - (low or 0)) // num_ranges + 1}")
    bounds = values.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
    predicates = (
        f"({column} >= {lower} AND {column} <= {upper})" for _, lower, upper in bounds
    )
    return " OR ".join([f"{column} IS NULL", *predicates])


def _filter_new_rows(
    df: DataFrame, table: StoredTable, version_filter: str
) -> DataFrame:
    distinct_df = df.distinct()
    return (
        distinct_df.join(table.read().filter(version_filter), "digest", "left_anti")
        if table.exists()
        else distinct_df
    )
