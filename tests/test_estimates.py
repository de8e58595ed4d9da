"""Test the error bounds of sketches and the accuracy of ML models on held-out data."""

from __future__ import annotations

import bisect
import os
import random
from collections import Counter, defaultdict

import pytest

from keyloom.care.observations import estimate_observation_quantiles
from keyloom.care.typing_model import predict_event_type
from keyloom.forms.families import cluster_submission_shapes
from keyloom.forms.merging import publish_auto_merged_views
from keyloom.forms.profiles import estimate_frequent_answers
from keyloom.forms.renames import suggest_renamed_keys
from keyloom.resources.leaves import approx_leaf_cardinality
from tests.datasets import (
    add_rows,
    assert_same_rows,
    make_care_row,
    python_tables,
    rows_of,
    make_submission,
)
from tests.models import care, forms
from tests.models.documents import (
    body,
    group_by_key,
    leaves,
    load,
    pointer,
    reading,
    text,
)


@pytest.fixture(scope="module")
def larger_dir(tables_dir):
    return os.path.join(tables_dir, "sf0.1")


@pytest.fixture(params=["awkward_dir", "larger_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_ten_percent(spark, data_dir):
    values_by_path = defaultdict(list)
    for row in python_tables(data_dir).resource_versions:
        for path, value in leaves(body(row)).items():
            if value is not None:
                values_by_path[row["res_type"], pointer(path)].append(text(value))

    results = {
        row[:2]: row[2:] for row in rows_of(approx_leaf_cardinality(spark, data_dir))
    }
    assert results.keys() == values_by_path.keys()
    for path_key, (count, estimate) in results.items():
        exact = len(set(values_by_path[path_key]))
        assert count == len(values_by_path[path_key])
        assert abs(estimate - exact) <= max(2, exact / 10)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    readings_by_field = {
        field: sorted(
            reading(value) for *_, value in values if reading(value) is not None
        )
        for field, values in care.recorded_values(python_tables(data_dir)).items()
    }
    results = {
        row[:2]: row[2:]
        for row in rows_of(estimate_observation_quantiles(spark, data_dir))
    }
    assert results.keys() == {
        field for field, readings in readings_by_field.items() if readings
    }
    for field, (count, min_value, max_value, *quantiles) in results.items():
        readings = readings_by_field[field]
        assert (count, min_value, max_value) == (
            len(readings),
            readings[0],
            readings[-1],
        )
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles):
            ranks = range(
                bisect.bisect_left(readings, quantile) + 1,
                bisect.bisect_right(readings, quantile) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_frequent_answers_include_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    results = group_by_key(
        rows_of(estimate_frequent_answers(spark, data_dir)), lambda row: row[:2]
    )
    for form, key, values in forms.columns(python_tables(data_dir), with_deleted=False):
        exact = Counter(text(value) for value in values if value is not None)
        total = exact.total()
        estimates = {
            value: (non_null, count)
            for _, _, value, non_null, count in results.pop((form, key), [])
        }
        assert {
            value for value, count in exact.items() if count > 0.2 * total
        } <= estimates.keys()
        for value, (non_null, count) in estimates.items():
            assert non_null == total
            assert exact[value] >= 0.1 * total
            assert abs(count - exact[value]) <= 0.05 * total
    assert not results


def test_predicts_held_out_event_types(spark, larger_dir):
    source_rows = python_tables(larger_dir).event_docs
    events = [row for row in source_rows if isinstance(load(row["json"]), dict)]
    unseen = [
        row for row in events if row["id"] % 5 == 0 or care.event_type(row) is None
    ]
    results = rows_of(predict_event_type(spark, larger_dir))

    assert sorted(row[:2] for row in results) == sorted(
        (r["id"], care.event_type(r)) for r in unseen
    )
    assert all(0 <= confidence <= 1 for *_, confidence in results)
    is_correct = [
        actual == predicted for _, actual, predicted, _ in results if actual is not None
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct)


@pytest.mark.parametrize(
    ("training", "expected"), [([], None), ([{"eventType": "only"}], "only")]
)
def test_prediction_with_empty_or_single_class_training_set(
    spark, tmp_path, training, expected
):
    events = [
        make_care_row(5, {"eventType": "held out", "k": 1}),
        *(make_care_row(1, d) for d in training),
    ]
    predictions_df = predict_event_type(spark, add_rows(tmp_path, event_docs=events))
    assert_same_rows(predictions_df, [(5, "held out", expected, expected and 1.0)])


def test_prediction_uses_rare_features_in_large_vocabulary(spark, tmp_path):
    common_fields = {"details": {f"key {i}": 0 for i in range(2**18 + 10)}}
    examples = [("a", "one"), ("b", "other"), ("a", "one"), ("b", "other")]
    events = [
        make_care_row(row_id, {"eventType": label, feature: 0, **common_fields})
        for row_id, (label, feature) in zip((1, 2, 5, 10), examples)
    ]
    predictions_df = predict_event_type(spark, add_rows(tmp_path, event_docs=events))
    assert_same_rows(
        predictions_df.select("actual_type", "predicted_type"), ["aa", "bb"]
    )


def test_suggests_renamed_keys_in_sample_tables(spark, larger_dir):
    suggestions = rows_of(
        suggest_renamed_keys(spark, larger_dir).select("old_key", "new_key")
    )
    assert len(suggestions) == 14
    assert all(new.startswith(old) for old, new in suggestions)


def test_clusters_are_determined_by_key_set_and_mostly_match_forms(spark, data_dir):
    key_sets = {
        row["id"]: frozenset(body(row))
        for row in python_tables(data_dir).form_submissions
    }
    results = rows_of(cluster_submission_shapes(spark, data_dir))

    assert sorted(row[0] for row in results) == sorted(filter(key_sets.get, key_sets))
    assert {row[2] for row in results} <= set(range(12))
    assert len({(key_sets[row[0]], row[2]) for row in results}) == len(
        {key_sets[row[0]] for row in results}
    )
    labeled_rows = [row for row in results if row[1] is not None]
    clusters = group_by_key(labeled_rows, lambda row: row[2]).values()
    majority_count = sum(
        max(Counter(row[1] for row in members).values()) for members in clusters
    )
    assert majority_count >= 0.85 * len(labeled_rows)


def test_distinguishes_renamed_keys_from_added_and_dropped_keys(spark, tmp_path):
    # The form and its answers are synthetic.
    rng = random.Random(4)
    questions = [
        (
            "home/water",
            "home/water_source",
            lambda: rng.choice(["well", "river", "tap"]),
        ),
        ("head/age", "respondent/age", lambda: str(rng.randrange(18, 80))),
        ("q7", "roof_material", lambda: rng.choice(["tin", "thatch", "tile"])),
        ("home/built", None, lambda: f"20{rng.randrange(10, 24)}-01-15"),
        (None, "home/area", lambda: str(rng.randrange(200, 900) / 10)),
        ("health/smokes", None, lambda: rng.choice(["yes", "no"])),
        (None, "assets/owns_radio", lambda: rng.choice(["yes", "no"])),
        ("sante/fume", None, lambda: rng.choice(["oui", "non"])),
        (None, "biens/velo", lambda: rng.choice(["oui", "non"])),
        ("visit/rating", None, lambda: rng.choice("12345")),
        (None, "farm/goats", lambda: rng.choice("12345")),
    ]
    rows = []
    for row_id in range(200):
        version = row_id // 100
        answers = {
            question[version]: question[2]()
            for question in questions
            if question[version]
        }
        rows.append(
            make_submission(row_id, 1, {"__version__": f"v{version}", **answers})
        )

    data_dir = add_rows(tmp_path, form_submissions=rows)
    suggestions_df = suggest_renamed_keys(spark, data_dir)
    assert_same_rows(
        suggestions_df.select("previous_version", "form_version", "old_key", "new_key"),
        [("v0", "v1", old, new) for old, new, _ in questions if old and new],
    )
    assert_same_rows(
        publish_auto_merged_views(spark, data_dir).groupBy("column_name").count(),
        [
            ("__version__", 200),
            *((new or old, 200 if old and new else 100) for old, new, _ in questions),
        ],
    )
