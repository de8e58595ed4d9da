"""Tests for published views: naming, lifecycle and rejected records."""

from __future__ import annotations

import os
import re
import uuid
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from keyloom import FLAT_VIEW, ViewCatalog, publish
from keyloom.care.views import EVENT_TYPE_VIEWS, CareViews, republish_event_views
from keyloom.forms.merging import publish_merged_views
from keyloom.operators.frames import create_small_df
from keyloom.recipes.flattening import split_deep, split_typed_documents
from keyloom.recipes.publishing import refresh_all
from keyloom.resources.identity import resource_reference_strings
from keyloom.sources.tables import CLIENTS, EVENTS, RESOURCE_VERSIONS, SUBMISSIONS
from tests.datasets import (
    add_rows,
    assert_same_rows,
    make_care_row,
    python_tables,
    rows_of,
    make_submission,
    version,
)
from tests.models import care, resources


@pytest.fixture(params=["session", "catalog"])
def namespace(request):
    return f"views_{uuid.uuid4().hex}" if request.param == "catalog" else None


@pytest.fixture
def events(spark):
    """Create an empty event table with a unique name."""
    name = f"t{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} ({EVENTS.schema}) USING parquet")
    return replace(EVENTS.over(spark, name), name=name)


def insert(table, *documents):
    rows = [make_care_row(row_id, doc).values() for row_id, doc in enumerate(documents)]
    inserted_df = create_small_df(table.spark, rows, EVENTS.schema)
    inserted_df.write.insertInto(table.relation)
    return inserted_df


def test_new_rows_appear_immediately_and_new_keys_after_refresh(events, namespace):
    insert(events, {"b": 1})
    [view] = publish(events, FLAT_VIEW, namespace=namespace)
    insert(events, {"a": 2, "b": 3})
    assert_same_rows(view.read().drop(*EVENTS.envelope), [("1",), ("3",)])
    publish(events, FLAT_VIEW, namespace=namespace)
    assert_same_rows(view.read().drop(*EVENTS.envelope), [(None, "1"), ("2", "3")])


def test_similar_view_names_do_not_collide(spark, events, namespace):
    event_types = ["a b", "A b", "a/b"]
    insert(events, *({"eventType": name} for name in event_types))
    [first_view] = publish(
        events, EVENT_TYPE_VIEWS.for_type("a b"), namespace=namespace
    )
    runs = [publish(events, EVENT_TYPE_VIEWS, namespace=namespace) for _ in range(2)]

    assert runs[0] == runs[1]
    assert first_view in runs[0]
    for name in event_types:
        view_df = ViewCatalog(spark, namespace).read(f"{events.name}_{name}_view")
        assert_same_rows(view_df.select("eventType"), [(name,)])


def test_invalid_payloads_appear_in_rejects_view(spark, events, namespace):
    # The first payload is intentionally truncated.
    insert(events, '{"a": ', "[]", None, {"a": 1})
    [view] = publish(events, FLAT_VIEW, namespace=namespace)
    rejects = ViewCatalog(spark, namespace).read(f"{events.name}_rejects")
    assert_same_rows(
        rejects.select("json", "problem"), [('{"a": ', "malformed"), ("[]", "array")]
    )
    assert view.read().count() == 4


def test_source_accepts_relative_path(spark, tmp_path):
    data_dir = add_rows(tmp_path / "with space", client_docs=[make_care_row(1, {})])
    assert CLIENTS.documents(spark, os.path.relpath(data_dir)).rows().count() == 1


def test_strict_publish_raises_on_invalid_payload(spark, events):
    insert(events, {"a": 1}, "[]")
    with pytest.raises(ValueError, match="id 1 is array"):
        publish(events, FLAT_VIEW, strict=True)
    assert not ViewCatalog(spark).holds(f"{events.name}_view")


def test_failed_discovery_leaves_views_unchanged(spark, events):
    clients = replace(
        CLIENTS.over(spark, events.relation), name=f"{events.name}_client"
    )
    insert(events, {"old": 1})
    CareViews(clients, events).refresh()
    insert(events, {"new": 1})
    with pytest.raises(AnalysisException):
        CareViews(clients, replace(events, relation="no_such_table")).refresh()
    assert spark.table(f"{clients.name}_view").columns == [*CLIENTS.envelope, "old"]


def test_only_views_with_new_keys_are_republished(spark, events, tmp_path):
    republish_event_views(
        events, insert(events, {"eventType": "a"}, {"eventType": "b"}), tmp_path
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {events.name}_a_view AS SELECT 1 AS left_alone"
    )

    inserted_df = insert(
        events, {"eventType": "a"}, {"eventType": "b", "k": 1}, {"eventType": "c"}
    )
    assert_same_rows(
        republish_event_views(events, inserted_df, tmp_path),
        [
            ("a", "unchanged", 1, 1, None),
            ("b", "replaced", 1, 2, "k"),
            ("c", "created", 0, 1, "eventType"),
        ],
    )
    assert spark.table(f"{events.name}_a_view").columns == ["left_alone"]
    assert_same_rows(
        spark.table(f"{events.name}_b_view").select("k"), [(None,), ("1",)]
    )


def test_raw_array_counts_as_key_until_flattened(spark, events, tmp_path):
    observations = [{"formSubmissionField": "kg", "values": []}]
    reports = [
        rows_of(
            republish_event_views(
                events, insert(events, {"eventType": "a", **extra}), tmp_path
            )
        )
        for extra in ({}, {"obs": []}, {"obs": observations})
    ]
    assert reports[1:] == [
        [("a", "replaced", 1, 2, "obs")],
        [("a", "replaced", 2, 2, "obs.kg.values")],
    ]


def test_care_views_can_be_published_to_catalog(spark, awkward_dir):
    assert_same_rows(
        refresh_all(spark, awkward_dir).select(
            "view_name", "row_count", "column_count"
        ),
        care.refresh_all_care_views(python_tables(awkward_dir)),
    )


def test_types_without_payload_get_document_view_but_no_flat_view(spark, awkward_dir):
    tables = python_tables(awkward_dir)
    flat = {
        (
            f"{name}_all_versions_view",
            len(rows),
            13 + len(resources.column_names(name, rows)),
        )
        for name, rows in resources.types_with_payload(tables).items()
    }
    parsed = {(name, count, 14) for name, count, _ in flat} | {
        ("Binary_all_versions_view", 6, 14)
    }
    summary_columns = "view_name", "row_count", "column_count"
    assert_same_rows(
        split_typed_documents(spark, awkward_dir).select(*summary_columns), parsed
    )
    assert_same_rows(split_deep(spark, awkward_dir).select(*summary_columns), flat)
    columns = spark.table("generated_views.Task_all_versions_view").columns
    assert columns[:14] == [*RESOURCE_VERSIONS.envelope, "Task.referenceString"]


def test_key_renames_resolve_transitively_and_ignore_cycles(spark, tmp_path):
    documents = [{"a": 1, "x": 4}, {"b": 2, "y": 5}, {"a": 0, "c": 3}]
    rows = [make_submission(row_id, 7, doc) for row_id, doc in enumerate(documents)]
    submissions = SUBMISSIONS.documents(
        spark, add_rows(tmp_path, form_submissions=rows)
    )
    [merged] = publish_merged_views(
        submissions, [(7, *pair) for pair in ("ab", "bc", "xy", "yx")]
    )
    assert merged.view.generated == ["c", "superseded_answers", "x", "y"]
    assert_same_rows(
        merged.read().select(merged.view.generated),
        [
            ("1", None, "4", None),
            ("2", None, None, "5"),
            ("3", '{"a":"0"}', None, None),
        ],
    )


@pytest.mark.parametrize("job", [resource_reference_strings])
def test_raises_on_multiple_forced_ids_per_resource(spark, tmp_path, job):
    data_dir = add_rows(
        tmp_path,
        resource_versions=[version(1, 10, 1, "Patient", {"a": 1})],
        forced_ids=[
            {"resource_pid": 10, "forced_id": forced_id} for forced_id in ("one", "two")
        ],
    )
    with pytest.raises(Exception, match="Resource 10 has more than one forced id"):
        job(spark, data_dir).collect()
