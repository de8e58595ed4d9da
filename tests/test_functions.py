"""Test row-level JSON expressions against the Python reference model on generated documents."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from keyloom.functions.parsing import (
    MAX_DEPTH,
    canonicalize,
    may_contain_text,
    parse,
    parse_as,
    diagnose_payload,
)
from keyloom.functions.quoting import identifier, literal
from keyloom.functions.scalars import parse_utc_timestamp
from keyloom.functions.shredding import ShreddingSchema, group_disjoint_paths
from keyloom.functions.trees import (
    DECODED_SCALARS,
    LEAF_PATHS,
    SCALARS,
    unflatten_to_json,
)
from keyloom.operators.frames import create_small_df
from keyloom.operators.records import field_text_sql
from keyloom.operators.unfold import explode_leaf_paths, explode_tree
from keyloom.plans.flatten import flatten
from tests import awkward
from tests.datasets import assert_same_rows
from tests.models import documents as model
from tests.strategies import batches_of, documents, few_examples, texts


def make_payload_df(spark, payloads):
    return create_small_df(spark, list(enumerate(payloads)), "id int, json string")


def evaluate(spark, expression, payloads):
    rows = make_payload_df(spark, payloads).selectExpr("id", expression).collect()
    return [value for _, value in sorted(rows)]


@few_examples
@given(batches_of(documents), st.booleans())
def test_documents_serialize_to_canonical_json(spark, batch, ensure_ascii):
    payloads = [json.dumps(doc, ensure_ascii=ensure_ascii, indent=1) for doc in batch]
    expected = [model.compact(model.load(payload)) for payload in payloads]
    assert evaluate(spark, parse("json").compact(), payloads) == expected


@few_examples
@given(batches_of(documents))
def test_explode_tree_matches_recursive_traversal(spark, batch):
    payloads = list(map(json.dumps, batch))
    df = make_payload_df(spark, payloads)
    parsed = list(map(model.load, payloads))
    assert_same_rows(
        explode_tree(df, ["id"], parse("json"), SCALARS).selectExpr(
            "id", "pointer", "to_json(value)"
        ),
        [
            (row_id, model.pointer(path), model.compact(value))
            for row_id, document in enumerate(parsed)
            for path, value in model.walk_scalars(document)
        ],
    )


@few_examples
@given(batches_of(documents))
def test_explode_leaf_paths_finds_all_paths_without_dropping_rows(spark, batch):
    batch = [
        *batch,
        {},
        [1],
        {"a": {"b": {"c": {"d": {}}}}},
        {"a": {"b": {"c": {"d": None}}}},
    ]
    actual = explode_leaf_paths(
        make_payload_df(spark, map(json.dumps, batch)), ["id"], parse("json")
    ).collect()
    expected = [
        (row_id, path) for row_id, doc in enumerate(batch) for path in model.leaves(doc)
    ]
    assert sorted((row_id, tuple(path)) for row_id, path in actual if path) == sorted(
        expected
    )
    assert {row_id for row_id, _ in actual} == set(range(len(batch)))


@few_examples
@given(batches_of(documents.filter(model.leaves)))
def test_unflatten_round_trip_preserves_leaves(spark, batch):
    payloads = list(map(json.dumps, batch))
    rebuilt = evaluate(
        spark, unflatten_to_json(LEAF_PATHS.ends(parse("json"))), payloads
    )
    for before, after in zip(payloads, rebuilt):
        assert model.leaves(model.load(after)) == model.leaves(model.load(before))
        assert model.compact(model.load(after)) == after


@few_examples
@given(batches_of(st.text('{}[]",:01e.- tu\\', max_size=8)))
def test_only_standard_json_is_accepted(spark, batch):
    payloads = [*batch, *filter(None, awkward.MALFORMED_PAYLOADS)]
    kinds = [model.kind(model.load(payload)) for payload in payloads]
    expected = [None if kind == "object" else kind for kind in kinds]
    assert evaluate(spark, diagnose_payload("json"), payloads) == expected


def test_explode_tree_imposes_no_depth_limit(spark):
    df = make_payload_df(spark, [json.dumps(awkward.make_nested(300, "bottom"))])
    depth_df = explode_tree(df, [], parse("json"), LEAF_PATHS).selectExpr(
        "max(size(path))", "count(*)"
    )
    assert_same_rows(depth_df, [(300, 301)])


def test_explode_tree_does_not_exhaust_memory_on_large_document(spark):
    encoded = [json.dumps({"n": i, "padding": "x" * 20}) for i in range(20_000)]
    df = make_payload_df(spark, [json.dumps({"long": encoded})]).repartition(1)
    assert explode_tree(df, [], parse("json"), DECODED_SCALARS).count() == 2 * len(
        encoded
    )


@pytest.mark.parametrize(
    "read",
    [parse("json").child("n").text(), parse_as("json", "struct<n: string>") + ".n"],
    ids=["whole", "part"],
)
def test_numbers_use_plain_notation_without_precision_loss(spark, read):
    cases = {
        "1.50": "1.5",
        "100.0": "100",
        "12345678.9": "12345678.9",
        "1e3": "1000",
        "-1.25E+7": "-12500000",
        "25e-7": "0.0000025",
        "0e5": "0",
        "1.2345678901234567890123e22": "12345678901234567890123",
        '["1e3", 1e3]': '["1e3",1000]',
        "1e0003": "1000",
        "1e40": "1" + "0" * 40,
        "-1e400": "-1" + "0" * 400,
        "6.62607015e-34": "0." + "0" * 33 + "662607015",
        "1e-38": "0." + "0" * 37 + "1",
        "1234567890" * 4: "1234567890" * 4,
        "9" * 38 + ".000": "9" * 38,
        "1.5" + "0" * 50: "1.5",
        "7" * 3000: "7" * 3000,
        "1e999999": "1e999999",
        "01e3": None,
        "{" + "1" * 40 + ": 1e3}": None,
    }
    assert evaluate(spark, read, [f'{{"n": {n}}}' for n in cases]) == list(
        cases.values()
    )


def test_large_numbers_stay_unquoted_in_serialized_json(spark):
    digits = "1" + "0" * 40
    payload = f'{{"b": [1e40, "{digits}"], "a": -0.0e0, "c": 1e40}}'
    array = f'[{digits},"{digits}"]'
    assert evaluate(spark, canonicalize("json"), [payload]) == [
        f'{{"a":0,"b":{array},"c":{digits}}}'
    ]
    assert evaluate(spark, field_text_sql("json", "b"), [payload]) == [array]
    assert_same_rows(
        flatten(make_payload_df(spark, [payload]), ["id"], "json"),
        [(0, "0", array, digits)],
    )


def test_long_strings_and_deep_nesting_are_not_malformed(spark):
    def make_nested_json(depth: int) -> str:
        return '{"n": 1, "a":' * depth + "0" + "}" * depth

    long_string = json.dumps({"n": 1, "a": "x" * 20_000_001})
    payloads = [
        long_string,
        make_nested_json(1001),
        make_nested_json(MAX_DEPTH + 1),
        make_nested_json(MAX_DEPTH + 1)[:-1],
    ]
    expression = (
        f"coalesce({diagnose_payload('json')}, {parse('json').child('n').text()})"
    )
    assert evaluate(spark, expression, payloads) == ["1", "1", "too_large", "malformed"]


def test_timestamps_require_time_zone_and_convert_to_utc(spark):
    cases = {
        "2024-11-03T05:00:00Z": datetime(2024, 11, 3, 5),
        "2024-03-01T01:30:00.5+07:00": datetime(2024, 2, 29, 18, 30, 0, 500000),
        "2024-03-01T10:00-0330": datetime(2024, 3, 1, 13, 30),
        "2024-03-01T10:00:00": None,
        "2024-02-30T10:00:00Z": None,
        "2024-03-01T10:00:00Z\n": None,
        "0001-01-01T00:00:00+07:00": None,
        "01-03-2024": None,
        "": None,
    }
    assert evaluate(spark, parse_utc_timestamp("json"), cases) == list(cases.values())


@pytest.mark.parametrize(
    ("written", "value"),
    [
        ('"a\\/b"', "a/b"),
        ('"\\u0061"', "a"),
        ('"a\\"\\n"', 'a"\n'),
        ("5.0", "5"),
        ("[ ]", "[]"),
    ],
)
def test_substring_filter_accepts_equivalent_json_encodings(spark, written, value):
    assert evaluate(
        spark, may_contain_text("json", value), [f'{{"k": {written}}}']
    ) == [True]


@few_examples
@given(batches_of(texts))
def test_sql_quoting_preserves_arbitrary_text(spark, batch):
    values = [*batch, *awkward.EDGE_CASE_KEYS]
    df = spark.sql(
        "SELECT " + ", ".join(f"{literal(v)} AS {identifier(v)}" for v in values)
    )
    assert df.columns == list(df.first()) == values


def test_overlapping_paths_require_separate_casts():
    paths = [("a",), ("a", "b"), ("c", "d"), ("a", "b", "c")]
    assert group_disjoint_paths(paths) == [
        [("a",), ("c", "d")],
        [("a", "b")],
        [("a", "b", "c")],
    ]
    with pytest.raises(ValueError, match="one cast"):
        ShreddingSchema(dict.fromkeys(paths, "string"))
