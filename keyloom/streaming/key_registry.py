"""Streaming job that detects schema drift: event feed keys missing from the published views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from keyloom.care.fields import EVENT_TYPE, OBSERVATIONS
from keyloom.care.views import OBSERVATION_COLUMNS
from keyloom.plans.projection import DOCUMENT, parse_with_required_keys
from keyloom.sources.files import resolve_output_folder
from keyloom.sources.stored import StoredTable
from keyloom.sources.tables import EVENT_FEED, EVENTS
from keyloom.streaming.runner import MicroBatch, run_batches

_KEY_COLUMNS = ["event_type", "json_key"]
_REGISTRY_SCHEMA = (
    "event_type string, json_key string, deliveries bigint,"
    " first_version bigint, last_version bigint, is_new boolean"
)


def stream_key_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a registry table of the JSON keys seen in the feed for each event type.

    ``is_new`` flags keys absent from all stored events of that type, and therefore from the views.
    The registry has one row per type and key, so it is cheap to overwrite on every batch.
    """
    folder = resolve_output_folder(spark, output_dir)
    known_keys = StoredTable(spark, f"{folder}/known_keys")
    if not known_keys.exists():
        known_keys.replace(
            _extract_event_keys(EVENTS.scan(spark, data_dir))
            .select(*_KEY_COLUMNS)
            .distinct()
        )
    registry = StoredTable(spark, f"{folder}/key_registry")
    if not registry.exists():
        registry.create(StructType.fromDDL(_REGISTRY_SCHEMA))

    def register_keys(batch: MicroBatch) -> None:
        if not batch.is_in(registry):
            registry.replace(
                _update_registry(registry.read(), batch.rows, known_keys.read()),
                batch.receipt,
            )

    stream_df = EVENT_FEED.read_stream(spark, data_dir)
    run_batches(stream_df, f"{folder}/key_registry_checkpoint", register_keys)
    return registry.read()


def _update_registry(
    registry: DataFrame, batch_df: DataFrame, known_keys: DataFrame
) -> DataFrame:
    key_occurrences = _extract_event_keys(batch_df).selectExpr(
        *_KEY_COLUMNS,
        "1L AS deliveries",
        "server_version AS first_version",
        "server_version AS last_version",
    )
    return (
        key_occurrences.unionByName(registry.drop("is_new"))
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.min("first_version").alias("first_version"),
            F.max("last_version").alias("last_version"),
        )
        .join(known_keys.withColumn("is_new", lit(False)), _KEY_COLUMNS, "left")
        .fillna(True, ["is_new"])
    )


def _extract_event_keys(events: DataFrame) -> DataFrame:
    """Return one row per distinct key of each event that has a type, flattening observations."""
    prefix = f"concat('{OBSERVATIONS}.', named.name, '.')"
    keys_per_observation = (
        f"coalesce(transform(named.keys, key -> concat({prefix}, key)), array())"
    )
    observation_keys = f"flatten(transform({OBSERVATION_COLUMNS.key_lists()}, named -> {keys_per_observation}))"
    top_level_keys = f"array_remove({DOCUMENT.keys()}, '{OBSERVATIONS}')"
    keys = f"array_union({top_level_keys}, coalesce({observation_keys}, array()))"
    parsed_df = parse_with_required_keys(events, "json", event_type=EVENT_TYPE)
    return parsed_df.selectExpr(
        "event_type", f"explode({keys}) AS json_key", "server_version"
    )
