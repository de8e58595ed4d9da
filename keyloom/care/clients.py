"""Jobs that process client records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from keyloom.care.fields import ENTITY_ID, EVENT_TYPE
from keyloom.functions.keyed import entries_to_object, keyed_entries
from keyloom.functions.variants import Json
from keyloom.operators.graph import connected_components
from keyloom.operators.latest import latest_per_key
from keyloom.operators.lookup import lookup_join
from keyloom.operators.records import Field, with_fields
from keyloom.sources.staging import stage
from keyloom.sources.tables import CLIENTS, EVENTS


def client_address_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each client's addresses into one object keyed by ``addresses.<type>.<attribute>``."""
    clients = with_fields(
        CLIENTS.scan(spark, data_dir),
        "json",
        addresses=Field("addresses", "array<map<string, variant>>"),
    )
    entries = entries_to_object(
        keyed_entries("addresses", "addressType", prefix="addresses")
    )
    return (
        clients.selectExpr("id", f"{entries.variant()} AS entries")
        .selectExpr("*", f"greatest(size({Json('entries').keys()}), 0) AS entry_count")
        .selectExpr(
            "id", "if(entry_count > 0, to_json(entries), NULL) AS folded", "entry_count"
        )
    )


def enrich_events_with_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich events with the name, care id, age and due date from the latest client record.

    Soft-deleted rows are excluded on both sides. Events with no matching client are kept.
    """
    events = with_fields(
        EVENTS.scan_live(spark, data_dir),
        "json",
        event_type=EVENT_TYPE,
        entity_id=ENTITY_ID,
    ).selectExpr("id AS event_id", "event_type", "entity_id")
    client_fields = {
        "first_name": "firstName",
        "anc_id": "identifiers.ANC_ID",
        "age": "attributes.age",
        "edd": "attributes.edd",
    }
    records = with_fields(
        CLIENTS.scan_live(spark, data_dir), "json", entity_id=ENTITY_ID, **client_fields
    ).filter("entity_id IS NOT NULL")
    latest_records = latest_per_key(records, ["entity_id"], ["server_version", "id"])
    clients = latest_records.selectExpr("entity_id", "id AS client_id", *client_fields)
    joined = lookup_join(stage(events), entity_id=clients)
    return joined.select(*events.columns, "client_id", *client_fields)


def resolve_client_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client records that share an entity id or identifier, directly or transitively.

    Identifiers are trimmed and lowercased before matching. Each record is linked only to the
    lowest id with the same match key, so a key shared by n records yields O(n) edges, not O(n^2).
    """
    clients = CLIENTS.scan_live(spark, data_dir)
    non_blank_entries = (
        "filter(map_entries(identifiers), entry -> trim(entry.value) != '')"
    )
    normalised = "to_json(array(lower(entry.key), lower(trim(entry.value))))"
    identifier_keys = (
        f"coalesce(transform({non_blank_entries}, entry -> {normalised}), array())"
    )
    match_keys_sql = (
        f"array_union({identifier_keys}, array(concat('entity ', entity_id)))"
    )
    match_keys = stage(
        with_fields(
            clients,
            "json",
            entity_id=ENTITY_ID,
            identifiers=Field("identifiers", "map<string, string>"),
        )
        .selectExpr("id AS high", f"explode({match_keys_sql}) AS mark")
        .filter("mark IS NOT NULL")
    )
    shared_keys = (
        match_keys.groupBy("mark")
        .agg(F.min("high").alias("low"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = lookup_join(match_keys, "inner", mark=shared_keys).filter("high > low")
    components = connected_components(edges.select("high", "low")).withColumnRenamed(
        "node", "id"
    )
    return clients.join(components, "id", "left").selectExpr(
        "id", "coalesce(component, id) AS group_id", "coalesce(size, 1) AS group_size"
    )
