"""Streams give the same result in any order of arrival, and across a crash."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from keyloom.operators.frames import create_small_df
from keyloom.sources.stored import Output, StoredTable
from keyloom.sources.tables import EVENT_FEED, EVENTS
from keyloom.streaming.dumps import load_event_dump, write_event_dump
from keyloom.streaming.events import stream_event_upsert, stream_flatten_events
from keyloom.streaming.forms import FormTables, stream_split_forms
from keyloom.streaming.key_registry import stream_key_registry
from keyloom.streaming.resources import stream_current_resources
from keyloom.streaming.runner import run_batches
from tests import awkward
from tests.datasets import (
    add_rows,
    assert_same_rows,
    make_care_row,
    python_tables,
    make_submission,
)
from tests.models import care, forms, resources

STREAMS = [
    (stream_event_upsert, care, "event_feed"),
    (stream_flatten_events, care, "event_feed"),
    (stream_key_registry, care, "event_feed"),
    (stream_split_forms, forms, "form_submissions"),
    (stream_current_resources, resources, "resource_versions"),
]


def crash_after_first_commit(run):
    """Stop a stream when it has stored a batch but has not yet recorded that in its checkpoint."""
    commit = Output.commit

    def commit_and_crash(output, **changes):
        commit(output, **changes)
        raise RuntimeError("crashed on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Output, "commit", commit_and_crash)
        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            run()


@pytest.mark.parametrize(("job", "models", "source"), STREAMS)
def test_order_and_a_crash_make_no_difference(
    spark, awkward_dir, tmp_path, job, models, source
):
    tables = awkward.tables()
    arriving = random.Random(3).sample(tables[source], len(tables[source]))
    data_dir = add_rows(tmp_path / "in", **{**tables, source: arriving[::2]})

    def run():
        return job(spark, data_dir, tmp_path / "out")

    run()
    add_rows(tmp_path / "in", **{source: arriving[1::2]})
    crash_after_first_commit(run)
    assert_same_rows(run(), getattr(models, job.__name__)(python_tables(awkward_dir)))


def test_a_new_checkpoint_does_not_inherit_batch_numbers(spark, awkward_dir, tmp_path):
    output = Output(spark, tmp_path / "out")
    written_before = []

    def record(batch):
        written_before.append(batch.is_in(output))
        output.commit(**batch.receipt)

    for name in ("first", "second"):
        run_batches(
            EVENT_FEED.read_stream(spark, awkward_dir), str(tmp_path / name), record
        )
    assert written_before == [False, False]


def test_a_late_redelivery_is_dropped_and_unusable_rows_are_quarantined(
    spark, tmp_path
):
    feed = [
        make_care_row(1, {"known": 1, "new": 2}),
        make_care_row(None, {}),
        make_care_row(2, "[]"),
    ]
    add_rows(tmp_path / "in", event_docs=[make_care_row(9, {"known": 0})])
    for _ in range(2):
        stream_flatten_events(
            spark, add_rows(tmp_path / "in", event_feed=feed), tmp_path
        )
    written = StoredTable(spark, tmp_path / "flat_feed").read()
    assert_same_rows(written.select("id", "known", "rescued"), [(1, "1", '{"new":2}')])
    quarantine = StoredTable(spark, tmp_path / "flat_feed_quarantine").read()
    assert_same_rows(
        quarantine.select("id", "problem"), [(None, "no_id"), (2, "not_object")]
    )


def test_a_form_table_gains_columns_and_keeps_their_names(spark, tmp_path):
    first = [make_submission(1, 7, {"age": 1})]
    second = [make_submission(2, 7, {"Age": 2}), make_submission(3, None, {})]
    for rows in (first, second):
        stream_split_forms(
            spark, add_rows(tmp_path / "in", form_submissions=rows), tmp_path
        )
    tables = FormTables(spark, tmp_path / "form_tables")
    answers = tables.table(7).read().select("id", "age", "Age~2")
    assert_same_rows(answers, [(1, "1", None), (2, None, "2")])
    assert_same_rows(tables.table(None).read().select("id", "json"), [(3, "{}")])


def test_a_dump_is_loaded_once_however_its_files_arrive(spark, awkward_dir, tmp_path):
    dump = str(tmp_path / "dump")
    feed = list(map(care.whole, awkward.event_feed()))

    def load():
        return load_event_dump(spark, dump, str(tmp_path / "out"))

    write_event_dump(create_small_df(spark, feed[::2], EVENTS.schema), dump)
    load()
    write_event_dump(create_small_df(spark, feed[1::2], EVENTS.schema), dump)
    # This line is cut off on purpose.
    (tmp_path / "dump" / "broken.json").write_text('{"id": 1, "js\n')
    crash_after_first_commit(load)

    unreadable = (None, None, None, '{"id": 1, "js', 1, "unreadable_line")
    for _ in range(2):
        assert_same_rows(
            load(), [*care.event_dump_load(python_tables(awkward_dir)), unreadable]
        )
