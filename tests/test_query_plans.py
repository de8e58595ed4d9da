"""Tests for query plan properties that determine job performance on large tables."""

from __future__ import annotations

import re

import pytest

from keyloom import FLAT_VIEW, plan_views, publish
from keyloom.__main__ import find_jobs
from keyloom.care.storage import store_by_event_type
from keyloom.care.views import CONTACT_VISIT_VIEW, EVENT_TYPE_VIEWS
from keyloom.operators.frames import repartition_if_small
from keyloom.plans import discovery
from keyloom.resources.identity import get_latest_versions
from keyloom.sources.tables import EVENTS, RESOURCE_VERSIONS
from tests.datasets import physical_plan, get_shuffle_plans

JOBS = find_jobs()


def count_json_parses(df) -> int:
    return physical_plan(df).count("parseJson(")


def test_single_scan_discovers_all_types_and_groups(spark, sample_dir, monkeypatch):
    key_dfs = []
    monkeypatch.setattr(
        discovery, "collect_keys", lambda df, _: key_dfs.append(df) or []
    )
    plan_views(
        EVENTS.documents(spark, sample_dir),
        FLAT_VIEW,
        EVENT_TYPE_VIEWS,
        CONTACT_VISIT_VIEW,
    )
    [plan] = map(physical_plan, key_dfs)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_filtered_event_view_scans_and_parses_once(spark, sample_dir):
    events = EVENTS.documents(spark, sample_dir)
    [exams] = publish(events, EVENT_TYPE_VIEWS.for_type("Physical Exam"))
    df = exams.read().filter("team = 'North' AND id > 5")
    plan = physical_plan(df)
    assert (plan.count("FileScan"), plan.count("Exchange"), count_json_parses(df)) == (
        1,
        0,
        1,
    )
    assert "GreaterThan(id,5)" in plan


def test_event_type_view_prunes_to_one_partition(spark, sample_dir, tmp_path):
    events = store_by_event_type(spark, sample_dir, tmp_path).documents(
        "laid_out", ["id"]
    )
    [exams] = publish(
        events, EVENT_TYPE_VIEWS.for_type("Physical Exam"), namespace="laid_out"
    )
    assert re.search(
        r"PartitionFilters: [^\]]*= Physical_Exam-", physical_plan(exams.read())
    )


@pytest.mark.parametrize(
    "name",
    [
        "event_type_views",
        "split_by_form",
        "split_by_json_field",
    ],
)
def test_each_fan_out_branch_scans_a_distinct_partition(spark, sample_dir, name):
    scans = re.findall(
        r"FileScan(?!.*forced_ids).*", physical_plan(JOBS[name](spark, sample_dir))
    )
    partition_filter_pattern = re.compile(
        r"PartitionFilters: [^\]]*folder#\d+ = ([\w-]+)"
    )
    partitions = [partition_filter_pattern.search(scan)[1] for scan in scans]
    assert len(set(partitions)) == len(partitions) > 5


def test_version_comparison_shuffles_payloads_once(spark, sample_dir):
    assert (
        len(get_shuffle_plans(JOBS["resource_version_changes"](spark, sample_dir))) == 1
    )


def test_old_versions_are_dropped_before_the_shuffle(spark, sample_dir):
    plan = physical_plan(get_latest_versions(RESOURCE_VERSIONS.read(spark, sample_dir)))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "client_address_objects",
        "embedded_json_leaves",
        "form_repeat_rows",
        "nested_field_validation",
        "observation_rows",
        "open_test_task_rows",
        "rebuild_nested_documents",
        "resource_array_leaves",
        "typed_exam_table",
        "visit_details_record",
    ],
)
def test_per_document_jobs_avoid_shuffles_and_python_udfs(spark, sample_dir, name):
    plan = physical_plan(JOBS[name](spark, sample_dir))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_large_tables_are_not_repartitioned(spark):
    large_df = spark.range(10**10)
    assert repartition_if_small(large_df) is large_df
