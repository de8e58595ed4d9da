"""Test that every job with an exact result matches its brute-force reference model."""

from __future__ import annotations

import pytest

from keyloom.__main__ import find_jobs
from tests.datasets import assert_same_rows, python_tables
from tests.models import care, forms, inventory, recipes, resources

JOBS = find_jobs()
MODELS = {
    name: getattr(module, name)
    for module in (care, forms, resources, inventory, recipes)
    for name in JOBS
    if hasattr(module, name)
}


@pytest.mark.parametrize("name", MODELS)
def test_job_matches_model_on_edge_cases(spark, awkward_dir, name):
    assert_same_rows(
        JOBS[name](spark, awkward_dir), MODELS[name](python_tables(awkward_dir))
    )


@pytest.mark.parametrize("name", MODELS)
def test_job_matches_model_on_sample_tables(spark, sample_dir, name):
    expected = list(MODELS[name](python_tables(sample_dir)))
    assert expected
    assert_same_rows(JOBS[name](spark, sample_dir), expected)
