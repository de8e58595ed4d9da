"""Recipes for extracting parts of JSON documents without schema discovery or views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    count,
    map_from_entries,
    sort_array,
    struct,
    to_json,
)

from keyloom.care.fields import (
    CONTACT_VISIT,
    ENTITY_ID,
    FIELD_NAME,
    OBSERVATIONS,
    select_events_by_type,
)
from keyloom.care.observations import get_latest_observations
from keyloom.forms.answers import VERSION_KEY
from keyloom.functions.keyed import entries_to_object, keyed_entries, entries_to_map
from keyloom.functions.parsing import (
    canonicalize,
    parse_embedded_elements,
    parse,
    parse_structure,
)
from keyloom.functions.scalars import reading
from keyloom.functions.trees import LEAF_PATHS, LEAF_POINTERS
from keyloom.functions.variants import Json
from keyloom.operators.records import Field, field_text_sql, with_fields
from keyloom.operators.unfold import explode_tree
from keyloom.plans.projection import DOCUMENT, ViewColumn, project
from keyloom.resources.identity import (
    resource_reference_strings,
    with_dynamic_reference_strings,
)
from keyloom.sources.tables import (
    CLIENTS,
    EVENT_FEED,
    EVENTS,
    FORCED_IDS,
    RESOURCE_VERSIONS,
    SUBMISSIONS,
)

_PAYLOAD = parse("json")
_OBSERVATION_ENTRIES = keyed_entries(
    _PAYLOAD.child(OBSERVATIONS).elements("map<string, variant>"),
    FIELD_NAME,
    prefix=OBSERVATIONS,
)


def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize each event feed payload so that equal documents serialize identically."""
    feed = EVENT_FEED.scan(spark, data_dir)
    return feed.selectExpr(
        "id", "server_version", f"{canonicalize('json')} AS document"
    )


def json_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each client's household relationships as JSON."""
    household = _PAYLOAD.child("relationships").child("household")
    return CLIENTS.scan(spark, data_dir).selectExpr(
        "id", f"{household.compact()} AS household"
    )


def json_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each client's first name as a string."""
    first_name = _PAYLOAD.child("firstName").text()
    return CLIENTS.scan(spark, data_dir).selectExpr("id", f"{first_name} AS first_name")


def json_path_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subject reference from each resource version."""
    subject = field_text_sql("res_text_vc", "subject.reference")
    return RESOURCE_VERSIONS.scan(spark, data_dir).selectExpr(
        "pid", f"{subject} AS subject"
    )


def project_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a subset of each submission's envelope columns, followed by its form version."""
    version_column = ViewColumn("form_version", DOCUMENT.child(VERSION_KEY))
    envelope = ["id", "xform_id", "date_created", "status"]
    return project(
        SUBMISSIONS.scan(spark, data_dir), envelope, "json", [version_column]
    )


def project_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a typed record for each client. Rows with missing fields are kept, with nulls."""
    clients = with_fields(
        CLIENTS.scan(spark, data_dir),
        "json",
        gender="gender",
        birthdate="birthdate",
        age=Field("attributes.age", "variant"),
    )
    return clients.selectExpr(
        "id", "gender", "birthdate", f"{reading(Json('age'))} AS age"
    )


def exclude_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client document without the objects that the detailed view flattens."""
    pruned = _PAYLOAD.without(["identifiers", "attributes"])
    return CLIENTS.scan(spark, data_dir).selectExpr("id", f"{pruned} AS document")


def filter_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Task version's status. The type filter is pushed down to the Parquet scan."""
    versions = with_fields(
        RESOURCE_VERSIONS.scan(spark, data_dir), "res_text_vc", status="status"
    )
    return versions.filter("res_type = 'Task'").select(
        "pid", "res_id", "res_ver", "status"
    )


def filter_by_json_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registration events with their client IDs."""
    registrations = select_events_by_type(
        EVENTS.scan(spark, data_dir), "Registration", entity_id=ENTITY_ID
    )
    return registrations.select(*EVENTS.envelope, "entity_id")


def filter_has_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the versions with a non-null payload per resource type."""
    with_payload = RESOURCE_VERSIONS.read(spark, data_dir).filter(
        "res_text_vc IS NOT NULL"
    )
    return with_payload.groupBy("res_type").agg(count("*").alias("payload_rows"))


def filter_by_json_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the versions in which each top-level key holds an object, per resource type."""
    members = parse_structure("res_text_vc").members()
    return (
        RESOURCE_VERSIONS.scan(spark, data_dir)
        .selectExpr("res_type", f"explode({members}) AS (json_key, value)")
        .filter(Json("value").is_object())
        .groupBy("res_type", "json_key")
        .agg(count("*").alias("version_count"))
    )


def unnest_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each client's attributes into key-value rows."""
    attributes = _PAYLOAD.child("attributes").members("string")
    explode_expr = f"explode({attributes}) AS (json_key, value)"
    return CLIENTS.scan(spark, data_dir).selectExpr("id", explode_expr)


def unnest_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each submission's attachments into rows with zero-based positions."""
    attachments = _PAYLOAD.child("_attachments").elements("string")
    explode_expr = f"posexplode({attachments}) AS (position, attachment)"
    return SUBMISSIONS.scan(spark, data_dir).selectExpr("id", explode_expr)


def decode_embedded_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each visit's JSON-encoded string of previous findings into one row per finding."""
    visits = select_events_by_type(
        EVENTS.scan(spark, data_dir), CONTACT_VISIT, past="details.previous_contacts"
    )
    findings = parse("past").members("string")
    return visits.selectExpr("id", f"explode({findings}) AS (finding, value)")


def decode_embedded_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each visit's double-encoded task list to plain JSON. Invalid tasks become null."""
    visits = select_events_by_type(
        EVENTS.scan(spark, data_dir), CONTACT_VISIT, encoded="details.open_test_tasks"
    )
    tasks = parse_embedded_elements(parse("encoded"), "map<string, variant>")
    return visits.selectExpr("id", f"to_json({tasks}) AS tasks")


def keyed_array_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each event's observations to one object keyed by ``obs.<field>.<attribute>``."""
    observations_json = entries_to_object(_OBSERVATION_ENTRIES).compact()
    return (
        EVENTS.scan(spark, data_dir)
        .selectExpr("id", f"{observations_json} AS folded")
        .selectExpr("id", "if(folded = '{}', NULL, folded) AS folded")
    )


def attach_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's envelope columns and recorded weight, derived without a join."""
    weight = Json(f"{entries_to_map(_OBSERVATION_ENTRIES)}['obs.weight.values']").text()
    return EVENTS.scan(spark, data_dir).selectExpr(
        *EVENTS.envelope, f"{weight} AS weight"
    )


def build_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each dotted name generated from observations."""
    names = EVENTS.scan(spark, data_dir).selectExpr(
        f"explode({_OBSERVATION_ENTRIES}.key) AS name"
    )
    return names.groupBy("name").agg(count("*").alias("element_count"))


def collect_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each client's latest observations into an object with at most one key per field."""
    entry = struct("field_name", "latest_values")
    record = to_json(map_from_entries(sort_array(collect_list(entry))))
    return (
        get_latest_observations(spark, data_dir)
        .groupBy("entity_id")
        .agg(record.alias("record"))
    )


def walk_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each client document into one row per leaf, with its dotted path."""
    return explode_tree(
        CLIENTS.scan(spark, data_dir), ["id"], _PAYLOAD, LEAF_PATHS
    ).selectExpr(
        "id", "array_join(path, '.') AS path", f"{Json('value').text()} AS value"
    )


def replace_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each form's distinct leaf JSON Pointers, escaping ``/`` and ``~`` in keys."""
    submissions = SUBMISSIONS.scan(spark, data_dir)
    leaves = explode_tree(
        submissions, ["xform_id"], parse_structure("json"), LEAF_POINTERS
    )
    return leaves.select("xform_id", "pointer").distinct()


def has_forced_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resources of each type with and without a forced (sender-assigned) ID."""
    resources = resource_reference_strings(spark, data_dir)
    return resources.groupBy("res_type", "has_forced_id").agg(
        count("*").alias("resource_count")
    )


def resolve_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the reference string for each resource version."""
    versions = with_dynamic_reference_strings(
        RESOURCE_VERSIONS.documents(spark, data_dir),
        FORCED_IDS.register(spark, data_dir),
    )
    return versions.rows().select("pid", "reference_string")
