"""Tests for schema inference from JSON skeletons and for per-column statistics."""

from __future__ import annotations

from keyloom.plans.shapes import json_skeleton_sql
from keyloom.resources.typed import typed_resource_tables
from tests.datasets import add_rows, assert_same_rows, python_tables
from tests.models import resources as models


def write_resource_versions(data_dir, payloads):
    rows = [
        {
            "pid": n,
            "res_id": n,
            "res_ver": 1,
            "res_type": "Task",
            "res_text_vc": payload,
        }
        for n, payload in enumerate(payloads)
    ]
    return add_rows(data_dir, resource_versions=rows)


def test_json_skeleton_preserves_keys_and_types_but_not_values(spark):
    long_numbers = '{"a":[1e2,-1.5E-3,9223372036854775808,0.0000000000000000001]}'
    cases = [
        ('{"a":"x","b":-7,"c":3.00,"d":3.05}', '{"a":"11","b":11,"c":11,"d":1.1}'),
        ('{"a":[false,true,null,"false",{}]}', '{"a":[true,true,null,"11",{}]}'),
        (r'{"false 2\":" : "\":\\", "3.5":[0]}', r'{"false 2\":" : "11", "3.5":[11]}'),
        ('{"a":["",":",1e2,4]}', '{"a":["11","11",1e2,11]}'),
        ('{"a":"' + r"x\n" * 100_000 + '"}', '{"a":"11"}'),
        (long_numbers, long_numbers),
    ]
    df = spark.createDataFrame(cases, "text string, expected string")
    assert_same_rows(df.selectExpr("text", json_skeleton_sql("text")), cases)


def test_computes_column_stats_without_exploding_values(spark, tmp_path, monkeypatch):
    monkeypatch.delattr("keyloom.resources.typed.all_values")
    payloads = [
        '{"a":[[1,null],null,[9223372036854775807]],"b":{"c":"é😀","C":1.5},"d":[{"e":true},null]}',
        '{"a":[],"b":null,"d":[{"e":false},{}],"f":1,"g.h":null}',
        '{"b":{"c":"","C":-2},"f":{"x":[1]}}',
    ]
    data_dir = write_resource_versions(tmp_path, payloads * 2)
    stats_df = typed_resource_tables(spark, data_dir)
    assert_same_rows(stats_df, models.typed_resource_tables(python_tables(data_dir)))


def test_computes_column_stats_beyond_arrow_nesting_limit(spark, tmp_path):
    data_dir = write_resource_versions(
        tmp_path, ['{"s":"ab","n":' * 70 + "2.5" + "}" * 70]
    )
    assert_same_rows(
        typed_resource_tables(spark, data_dir),
        models.typed_resource_tables(python_tables(data_dir)),
    )
