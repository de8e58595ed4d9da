"""Test that column names computed on the cluster match those of the planned views."""

from __future__ import annotations

import pytest

from keyloom import FLAT_VIEW, Leaves, ViewSpec, plan_views, publish
from keyloom.care.views import CLIENT_VIEWS, EVENT_VIEWS
from keyloom.plans.dictionary import build_column_lists
from keyloom.sources.tables import CLIENTS, EVENTS
from tests.datasets import add_rows, make_care_row


def assert_column_names_match(table, specs):
    expected = {
        view.name: [*view.envelope, *view.generated]
        for view in plan_views(table, *specs)
    }
    assert dict(build_column_lists(table, *specs).collect()) == expected


@pytest.mark.parametrize(
    ("source", "specs"),
    [
        (CLIENTS, [*CLIENT_VIEWS, ViewSpec("leaves", (Leaves(),))]),
        (EVENTS, EVENT_VIEWS),
    ],
)
def test_column_names_match_on_edge_cases(spark, awkward_dir, source, specs):
    assert_column_names_match(source.documents(spark, awkward_dir), specs)


def test_column_names_match_on_unicode_case_and_suffix_collisions(spark, tmp_path):
    keys = "ß ẞ ss SS ΟΣ οσ ος İD ıd Id K k K B b B~2 b~2 b~2~2 b~3 JSON.id json.id~2".split()
    data_dir = add_rows(tmp_path, client_docs=[make_care_row(1, dict.fromkeys(keys))])
    assert_column_names_match(CLIENTS.documents(spark, data_dir), [FLAT_VIEW])
