"""Tests that the compression classifier is accurate on held-out data and scores the full text."""

from __future__ import annotations

import pytest

from keyloom.llm.quality_classifier import train_classifier
from tests.llm.corpus import make_df, make_edge_case_rows, prose

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed: int, words: int) -> str:
    return "%%% ".join(prose(seed, words).upper().split())


def make_labelled_documents(doc_ids):
    return [(n, (prose if n % 3 else junk)(n, 30 + n % 200)) for n in doc_ids]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(n, int(n % 3 > 0)) for n in range(300)] + [
        (None, 1),
        (9003, None),
        (4, 0),
        (5, 1),
    ]
    docs_df = make_df(
        spark, make_labelled_documents(range(300)) + make_edge_case_rows()
    )
    return train_classifier(docs_df, make_df(spark, labels, LABELS_SCHEMA))


def scores(spark, classifier, rows):
    return classifier.score(make_df(spark, rows)).select("doc_id", "score").collect()


def test_classifies_held_out_documents(spark, classifier):
    for doc_id, score in scores(
        spark, classifier, make_labelled_documents(range(1000, 1200))
    ):
        assert score > 0.9 if doc_id % 3 else score < 0.1


def test_junk_after_clean_prefix_lowers_score(spark, classifier):
    texts = [prose(7, 20_000), prose(7, 1000) + junk(8, 19_000)]
    score_by_id = dict(scores(spark, classifier, enumerate(texts)))
    assert score_by_id[0] > 0.9 > 0.1 > score_by_id[1]


def test_scores_all_edge_cases_and_treats_null_as_empty(spark, classifier):
    scored_rows = scores(spark, classifier, make_edge_case_rows())
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert dict(scored_rows)[9000] == dict(scored_rows)[9001]
    assert scores(spark, classifier, []) == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_df(spark, make_labelled_documents(range(90)))
    labels_df = make_df(spark, [(n, int(n % 3 > 0)) for n in range(90)], LABELS_SCHEMA)
    single_partition_model, multi_partition_model = (
        train_classifier(
            docs_df.repartition(num_partitions), labels_df, examples_per_class=2
        )
        for num_partitions in (1, 5)
    )
    assert single_partition_model == multi_partition_model
    assert len(single_partition_model.dictionaries.good) < 4000


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    rows = make_labelled_documents(range(5))
    classifier = train_classifier(
        make_df(spark, rows), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert [score for _, score in scores(spark, classifier, rows)] == pytest.approx(
        [expected] * 5
    )
