"""Pure-Python reference implementations of the recipes."""

from __future__ import annotations

from collections import Counter

from tests.models import care, forms, resources
from tests.models.documents import (
    MALFORMED,
    get_distinct_keys,
    as_array,
    as_object,
    at,
    body,
    compact,
    resolve_column_names,
    group_by_key,
    group_by_non_null_key,
    pivot_keyed_array,
    leaves,
    load,
    pointer,
    reading,
    text,
    build_wide_view,
)
from tests.models.inventory import SOURCES


def _cells(rows, *groups):
    return care.view_cells(
        rows,
        lambda view_rows: build_wide_view(view_rows, groups, ["id"]),
        lambda row: [row["id"]],
    )


def _filter_by_resource_type(tables, res_type):
    return [row for row in tables.resource_versions if row["res_type"] == res_type]


def _count_occurrences(items):
    return [(*item, count) for item, count in Counter(items).items()]


def _summarize_view(doc_type, names, cells):
    return (
        str(doc_type),
        len(names),
        len(cells),
        sum(c is not None for row in cells for c in row),
    )


def _count_non_null_by_key(rows):
    documents = list(map(body, rows))
    for key in get_distinct_keys(documents):
        yield key, len(rows), sum(
            document.get(key) is not None for document in documents
        )


def flatten_top_level(tables):
    rows = tables.form_submissions
    _, cells = build_wide_view(
        rows, [lambda row: as_object(load(row["validation_status"]))], ()
    )
    return [(row["id"], row["xform_id"], *values) for row, values in zip(rows, cells)]


def flatten_nested(tables):
    def extract_details(row):
        return care.prefixed("details", body(row).get("details"))

    return _cells(
        tables.event_docs, care.top_level_extractor("details"), extract_details
    )


def flatten_keyed_array(tables):
    def extract_addresses(row):
        return pivot_keyed_array(body(row).get("addresses"), "addressType", "addresses")

    return _cells(tables.client_docs, extract_addresses)


def flatten_embedded(tables):
    visits = care.contact_visits(tables.event_feed)
    return care.view_cells(
        visits, care.visit_view, lambda row: (row["id"], row["server_version"])
    )


def flatten_form(tables):
    largest_form_ids = {row[1] for row in forms.one_form_view(tables)}
    return [
        cell[1:] for cell in forms.form_views(tables) if cell[0] in largest_form_ids
    ]


def flatten_deep(tables):
    return [
        cell[1:]
        for cell in resources.resource_flat_views(tables)
        if cell[0] == "Patient"
    ]


def typed_documents(tables):
    for row in _filter_by_resource_type(tables, "Patient"):
        name_entry, *_ = as_array(body(row).get("name")) or [None]
        yield row["pid"], row["res_id"], row["res_ver"], text(name_entry, "family")


def leaf_map(tables):
    for row in _filter_by_resource_type(tables, "Observation"):
        if flattened := {
            ".".join(path): value for path, value in leaves(body(row)).items()
        }:
            yield row["pid"], len(flattened), text(flattened, "code.text")


def split_by_json_field(tables):
    by_type = group_by_non_null_key(tables.event_feed, care.event_type)
    return [
        _summarize_view(type_name, *care.type_view(rows))
        for type_name, rows in by_type.items()
    ]


def split_by_form(tables):
    return [
        _summarize_view(form_id, *care.flat_view(rows))
        for form_id, rows in forms.group_by_form(tables).items()
    ]


def discover_keys(tables):
    documents = list(map(body, tables.client_docs))
    yield from ((None, key) for key in get_distinct_keys(documents))
    for parent in ("identifiers", "attributes"):
        yield from (
            (parent, key)
            for key in get_distinct_keys(as_object(d.get(parent)) for d in documents)
        )


def discover_types(tables):
    return {(care.event_type(row),) for row in tables.event_docs + tables.event_feed}


def column_manifest(tables):
    for view_name, (rows, build_view) in care.all_views(tables).items():
        yield view_name, ", ".join([*care.ENVELOPE, *build_view(rows)[0]])


def order_columns(tables):
    for res_type, rows in resources.types_with_payload(tables).items():
        for position, name in enumerate(
            resources.column_names(res_type, rows), start=1
        ):
            yield res_type, position, name


def shorten_column_names(tables):
    return [row[:3] for row in forms.form_column_names(tables) if row[4]]


def resolve_name_clashes(tables):
    keys = [
        pair
        for pair in discover_keys(tables)
        if pair[0] or pair[1] not in care.CLIENT_OBJECTS
    ]
    names = [f"{parent}.{key}" if parent else key for parent, key in keys]
    return [
        pair
        for pair in zip(names, resolve_column_names(names, care.ENVELOPE))
        if pair[0] != pair[1]
    ]


def match_and_slice(tables):
    keys = {
        (row["xform_id"], key) for row in tables.form_submissions for key in body(row)
    }
    return [
        (form_id, key, *reversed(key.rsplit("/", 1)))
        for form_id, key in keys
        if "/" in key
    ]


def scan_documents(tables):
    for table, (_, payload_col, *_) in SOURCES.items():
        rows = getattr(tables, table)
        yield table, len(rows), sum(
            len((row[payload_col] or "").encode()) for row in rows
        )


def publish_view(tables):
    return _count_non_null_by_key(tables.client_docs)


def republish_view(tables):
    old_keys = get_distinct_keys(map(body, tables.event_docs))
    key_counts = _count_non_null_by_key(tables.event_docs + tables.event_feed)
    return [(*counts, counts[0] not in old_keys) for counts in key_counts]


def partition_by_json_field(tables):
    return [
        (*care.whole(row), "Contact Visit")
        for row in care.contact_visits(tables.event_docs)
    ]


def bucket_by_json_field(tables):
    by_entity = group_by_key(tables.event_docs, care.entity)
    top_entity = min(
        by_entity.keys() - {None}, key=lambda entity: (-len(by_entity[entity]), entity)
    )
    return [(*care.whole(row), top_entity) for row in by_entity[top_entity]]


def parse_payload(tables):
    for row in tables.event_feed:
        document = load(row["json"])
        yield row["id"], row["server_version"], (
            None if document is MALFORMED else compact(document)
        )


def json_child(tables):
    for row in tables.client_docs:
        relationships = as_object(body(row).get("relationships"))
        yield row["id"], (
            compact(relationships["household"])
            if "household" in relationships
            else None
        )


def json_text(tables):
    return [(row["id"], text(body(row), "firstName")) for row in tables.client_docs]


def json_path_text(tables):
    for row in tables.resource_versions:
        yield row["pid"], text(body(row), "subject", "reference")


def project_envelope(tables):
    for row in tables.form_submissions:
        envelope = row["id"], row["xform_id"], row["date_created"], row["status"]
        yield *envelope, text(body(row), "__version__")


def project_record(tables):
    for row in tables.client_docs:
        age = reading(at(body(row), "attributes", "age"))
        yield row["id"], text(body(row), "gender"), text(body(row), "birthdate"), age


def exclude_keys(tables):
    for row in tables.client_docs:
        remaining_fields = care.top_level_extractor(*care.CLIENT_OBJECTS)(row)
        yield row["id"], compact(remaining_fields) if remaining_fields else None


def filter_by_column(tables):
    for row in _filter_by_resource_type(tables, "Task"):
        yield row["pid"], row["res_id"], row["res_ver"], text(body(row), "status")


def filter_by_json_field(tables):
    registrations = group_by_key(tables.event_docs, care.event_type)["Registration"]
    return [(*care.envelope(row), care.entity(row)) for row in registrations]


def filter_has_payload(tables):
    rows_with_payload = [
        row for row in tables.resource_versions if row["res_text_vc"] is not None
    ]
    return _count_occurrences((row["res_type"],) for row in rows_with_payload)


def filter_by_json_kind(tables):
    return _count_occurrences(
        (row["res_type"], key)
        for row in tables.resource_versions
        for key, value in body(row).items()
        if isinstance(value, dict)
    )


def unnest_object(tables):
    for row in tables.client_docs:
        for key, value in as_object(body(row).get("attributes")).items():
            yield row["id"], key, text(value)


def unnest_array(tables):
    for row in tables.form_submissions:
        for position, attachment in enumerate(as_array(body(row).get("_attachments"))):
            yield row["id"], position, text(attachment)


def decode_embedded_object(tables):
    for row in care.contact_visits(tables.event_docs):
        for key, value in as_object(care.detail(row, "previous_contacts")).items():
            yield row["id"], key, text(value)


def decode_embedded_array(tables):
    for row in care.contact_visits(tables.event_docs):
        tasks = [task if isinstance(task, dict) else None for task in care.tasks(row)]
        is_list = isinstance(care.detail(row, "open_test_tasks"), list)
        yield row["id"], compact(tasks) if is_list else None


def keyed_array_to_map(tables):
    for row in tables.event_docs:
        observation_map = care.observation_columns(row)
        yield row["id"], compact(observation_map) if observation_map else None


def attach_derived(tables):
    for row in tables.event_docs:
        yield *care.envelope(row), text(
            care.observation_columns(row), "obs.weight.values"
        )


def build_names(tables):
    return _count_occurrences(
        (name,)
        for row in tables.event_docs
        for obs in care.observations(row)
        for name in pivot_keyed_array([obs], care.FIELD_NAME_KEY, "obs")
    )


def collect_object(tables):
    for entity_id, fields in group_by_key(
        care.latest_observations(tables), lambda row: row[0]
    ).items():
        yield entity_id, compact({field[1]: field[4] for field in fields})


def walk_paths(tables):
    for row in tables.client_docs:
        for path, value in leaves(body(row)).items():
            yield row["id"], ".".join(path), text(value)


def replace_text(tables):
    rows = tables.form_submissions
    return {
        (row["xform_id"], pointer(path)) for row in rows for path in leaves(body(row))
    }


def has_forced_id(tables):
    return _count_occurrences(
        row[1:3] for row in resources.resource_reference_strings(tables)
    )


def resolve_reference(tables):
    return [(row["pid"], row["reference"]) for row in resources.versions(tables)]
