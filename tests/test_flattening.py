"""Test column selection, naming and ordering in flattened tables, using synthetic documents."""

from __future__ import annotations

import json

import pytest
from hypothesis import given

from keyloom import (
    FLAT_VIEW,
    ByField,
    DocumentTable,
    Leaves,
    SubObject,
    TooManyKeys,
    detailed_view,
    discover,
    flatten,
    flatten_by_type,
    plan_views,
)
from keyloom.care.views import CONTACT_VISIT_VIEW, EVENT_TYPE_VIEWS
from keyloom.operators.frames import create_small_df
from keyloom.plans.evolving import add_key_columns
from keyloom.plans.naming import ColumnNamer, shorten_key
from tests.datasets import assert_same_rows, payload
from tests.models import documents as model
from tests.strategies import batches_of, documents, few_examples


def make_payload_df(spark, *payloads):
    return create_small_df(
        spark, enumerate(map(payload, payloads), start=1), "id int, json string"
    )


def assert_table(df, expected_columns, *expected_rows):
    assert df.columns == expected_columns
    assert_same_rows(df, expected_rows)


def test_sub_object_fields_replace_parent_columns_in_given_order(spark):
    df = make_payload_df(
        spark,
        {
            "name": "A",
            "ids": {"anc": "A-1"},
            "attributes": {"age": 29, "home": {"zone": "N"}},
        },
        {"name": None, "ids": {"nid": "77"}, "tags": ["x"]},
        None,
    )
    assert_table(
        flatten(df, ["id"], "json", *detailed_view("ids", "attributes").groups),
        [
            "id",
            "name",
            "tags",
            "ids.anc",
            "ids.nid",
            "attributes.age",
            "attributes.home",
        ],
        (1, "A", None, "A-1", None, "29", '{"zone":"N"}'),
        (2, None, '["x"]', None, "77", None, None),
        (3, None, None, None, None, None, None),
    )


def test_per_type_schema_keeps_raw_obs_only_if_type_has_no_observations(spark):
    weights = [{"formSubmissionField": "kg", "values": [kg]} for kg in (60, 61)]
    df = make_payload_df(
        spark,
        {"eventType": "Check", "obs": [*weights, {"values": [0]}]},
        {"eventType": "Check"},
        {"eventType": "Close", "obs": []},
        {"untyped": True},
    )
    tables = flatten_by_type(
        df, ["id"], "json", ByField("eventType"), *EVENT_TYPE_VIEWS.groups
    )
    assert list(tables) == ["Check", "Close"]
    assert_table(
        tables["Check"],
        ["id", "eventType", "obs..values", "obs.kg.values"],
        (1, "Check", "[0]", "[61]"),
        (2, "Check", None, None),
    )
    assert_table(tables["Close"], ["id", "eventType", "obs"], (3, "Close", "[]"))


def test_supports_numeric_type_and_element_names(spark):
    df = make_payload_df(
        spark, '{"eventType": 1e3, "obs": [{"formSubmissionField": 2e1, "v": 1}]}'
    )
    tables = flatten_by_type(
        df, ["id"], "json", ByField("eventType"), *EVENT_TYPE_VIEWS.groups
    )
    assert_table(tables["1000"], ["id", "eventType", "obs.20.v"], (1, "1000", "1"))


def test_decodes_embedded_json_and_preserves_quotes(spark):
    details = {
        "Contact": "2",
        "previous_contacts": json.dumps({"kg": "60"}),
        "open_test_tasks": json.dumps([json.dumps({"key": "hb", "note": 'a "{b}"'})]),
        "other": "dropped",
    }
    df = make_payload_df(spark, {"details": details}, {})
    assert_table(
        flatten(df, ["id"], "json", *CONTACT_VISIT_VIEW.groups),
        [
            "id",
            "Contact",
            "form_submission_ids",
            "prev_cntcts.kg",
            "open_t_tasks.hb.note",
        ],
        (1, "2", None, "60", 'a "{b}"'),
        (2, None, None, None, None),
    )


def test_mixed_type_leaf_column_serializes_objects_as_json(spark):
    df = make_payload_df(
        spark, {"x": 1, "empty": {}, "a.b": 1, "a": {"b": 2}}, {"x": {"y": [2]}}
    )
    assert_table(
        flatten(df, ["id"], "json", Leaves()),
        ["id", "a.b", "a.b~2", "x", "x.y"],
        (1, "2", "1", "1", None),
        (2, None, None, '{"y":[2]}', "[2]"),
    )


def test_table_without_json_keys_has_only_envelope_columns(spark):
    assert_table(
        flatten(make_payload_df(spark, {}, "[1]"), ["id"], "json"), ["id"], (1,), (2,)
    )


def test_supports_variant_payload(spark):
    df = make_payload_df(spark, {"a": [1]}).selectExpr(
        "id", "parse_json(json) AS parsed"
    )
    assert_table(flatten(df, ["id"], "parsed"), ["id", "a"], (1, "[1]"))


def test_duplicate_keys_keep_last_value(spark):
    df = make_payload_df(spark, '{"a": 1, "a": 2}')
    assert_table(flatten(df, ["id"], "json"), ["id", "a"], (1, "2"))


@few_examples
@given(batches_of(documents))
def test_columns_are_union_of_keys_across_partitions(spark, batch):
    rows = [{"json": json.dumps(doc)} for doc in batch]
    names, cells = model.build_wide_view(rows, [model.body], ["id"])
    assert_table(
        flatten(make_payload_df(spark, *batch).repartition(3), ["id"], "json"),
        ["id", *names],
        *((row_id, *values) for row_id, values in enumerate(cells, start=1)),
    )


def test_exceeding_max_keys_raises_instead_of_truncating(spark):
    df = make_payload_df(spark, {str(i): 1 for i in range(20)})
    with pytest.raises(TooManyKeys):
        discover(DocumentTable.from_frame(df, "t", ["id"]), [FLAT_VIEW], max_keys=10)


def test_per_type_views_require_split(spark):
    with pytest.raises(ValueError, match="needs a split"):
        plan_views(
            DocumentTable.from_frame(make_payload_df(spark, {}), "t", ["id"]),
            EVENT_TYPE_VIEWS,
        )


def test_sub_object_rejects_string_path():
    with pytest.raises(TypeError, match="tuple of keys"):
        SubObject("details", prefix="details")


def test_only_long_grouped_keys_are_shortened():
    for key in ("g/" + "k" * 57, "k" * 60):
        assert shorten_key(key) == key
    key = "household/members/antenatal_care_history/number_of_visits_in_last_pregnancy"
    assert (
        shorten_key(key)
        == "household~l_care_history/number_of_visits_in_last_pregnancy"
    )


def test_column_names_are_unique_ignoring_case():
    namer = ColumnNamer(["id"])
    requested = ["A", "ID", "a", "a~2", "id", "json.id", "σ", "ς"]
    expected = ["A", "json.ID", "a~2", "a~2~2", "json.id~2", "json.id~3", "σ", "ς~2"]
    assert [namer.assign(name) for name in requested] == expected


def test_existing_column_keeps_name_when_new_key_sorts_first():
    assert add_key_columns({"a": "a"}, ["A", "a"], ["id"]) == {"a": "a", "A~2": "A"}
