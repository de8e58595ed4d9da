"""Pure-Python reference implementations of the jobs that span all source tables."""

from __future__ import annotations

from tests.models.care import event_type
from tests.models.documents import (
    get_distinct_keys,
    at,
    body,
    decoded,
    group_by_key,
    group_by_non_null_key,
    kind,
    load,
)

# Table name -> (ID column, payload column, soft-delete column, document type extractor).
SOURCES = {
    "client_docs": ("id", "json", "date_deleted", lambda row: "client"),
    "event_docs": ("id", "json", "date_deleted", event_type),
    "form_submissions": (
        "id",
        "json",
        "deleted_at",
        lambda row: None if row["xform_id"] is None else str(row["xform_id"]),
    ),
    "resource_versions": (
        "pid",
        "res_text_vc",
        "res_deleted_at",
        lambda row: row["res_type"],
    ),
}


def document_type_census(tables):
    for table in SOURCES.keys() - {"client_docs"}:
        _, payload_col, deleted_col, get_doc_type = SOURCES[table]
        for doc_type, rows in group_by_key(
            getattr(tables, table), get_doc_type
        ).items():
            counts = [
                sum(row[column] is not None for row in rows)
                for column in (payload_col, deleted_col)
            ]
            yield table, doc_type, len(rows), *counts


def top_level_key_catalog(tables):
    for table, (*_, get_doc_type) in SOURCES.items():
        for doc_type, rows in group_by_non_null_key(
            getattr(tables, table), get_doc_type
        ).items():
            documents = list(map(body, rows))
            for position, key in enumerate(get_distinct_keys(documents), start=1):
                values = [document[key] for document in documents if key in document]
                yield table, doc_type, key, position, len(values), sum(
                    v is not None for v in values
                )


def payload_validation(tables):
    for table, (id_col, payload_col, *_) in SOURCES.items():
        for row in getattr(tables, table):
            if (
                row[payload_col] is not None
                and kind(load(row[payload_col])) != "object"
            ):
                yield table, row[id_col], kind(load(row[payload_col])), len(
                    row[payload_col]
                )


def nested_field_validation(tables):
    def validate_field(table, row, path, expected_type):
        decode = decoded if len(path) > 1 else lambda value: value
        value = decode(at(body(row), *path))
        if kind(value) not in ("null", expected_type):
            error = "undecodable" if kind(value) == "malformed" else "wrong_kind"
            yield table, row["id"], path[-1], error, None
        elif kind(value) == "array" and (
            invalid_count := sum(kind(decode(e)) != "object" for e in value)
        ):
            yield table, row["id"], path[-1], "bad_elements", invalid_count

    for row in tables.client_docs:
        yield from validate_field("client_docs", row, ["identifiers"], "object")
        yield from validate_field("client_docs", row, ["attributes"], "object")
    for row in tables.event_docs:
        yield from validate_field("event_docs", row, ["obs"], "array")
        if event_type(row) == "Contact Visit":
            yield from validate_field("event_docs", row, ["details"], "object")
            yield from validate_field(
                "event_docs", row, ["details", "previous_contacts"], "object"
            )
            yield from validate_field(
                "event_docs", row, ["details", "attention_flag_facts"], "object"
            )
            yield from validate_field(
                "event_docs", row, ["details", "open_test_tasks"], "array"
            )


def published_views(tables):
    """Yield the expected catalog directory rows, excluding the views' storage names."""
    name_templates = {
        "event_docs": "event_{}_view",
        "form_submissions": "form_submissions_xform_id_{}_view",
        "resource_versions": "{}_all_versions_view",
    }
    for table, doc_type, row_count, payload_count, _ in document_type_census(tables):
        if doc_type is not None and (payload_count or table != "resource_versions"):
            yield table, name_templates[table].format(doc_type), row_count
