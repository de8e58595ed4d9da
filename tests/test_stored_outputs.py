"""Rerun, recovery and lookup tests for stored tables, layouts and exports, using synthetic data."""

from __future__ import annotations

import csv
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from keyloom import FLAT_VIEW, publish
from keyloom.care.storage import (
    EventStore,
    FlatEventStore,
    event_feed_merge,
    flat_table_upsert,
    store_by_entity,
    store_by_event_type,
)
from keyloom.forms.export import get_form_export_path, export_and_profile_forms
from keyloom.inventory.validation import payload_validation
from keyloom.operators.frames import create_small_df
from keyloom.resources.tables import ResourceTables
from keyloom.sources.csv_files import read_csv, write_csv
from keyloom.sources.files import get_shared_folder
from keyloom.sources.folded_table import AggregateTable
from keyloom.sources.keyed_table import KeyedTable
from keyloom.sources.stored import Output, StoredTable
from keyloom.sources.tables import EVENTS, FORCED_IDS, RESOURCE_VERSIONS
from tests.datasets import (
    add_rows,
    assert_same_rows,
    get_scanned_buckets,
    make_care_row,
    physical_plan,
    python_tables,
    rows_of,
    make_submission,
    version,
)
from tests.models import care
from tests.models.documents import group_by_key
from tests.strategies import batches_of, few_examples, texts


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_failed_write_preserves_existing_table(spark, tmp_path):
    StoredTable(spark, tmp_path).replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        failing_df = spark.range(8).selectExpr(
            "if(id < 7, id, raise_error('stopped')) AS id"
        )
        StoredTable(spark, tmp_path).replace(failing_df)
    assert_same_rows(StoredTable(spark, tmp_path).read(), [(0,), (1,), (2,)])


def test_replaced_folders_are_listed_for_removal(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(1))
    original_folders = table.folders()
    table.replace(spark.range(2))
    (tmp_path / table.new_part()).mkdir()
    assert table.superseded() == original_folders


def test_loads_latest_manifest_and_rejects_stale_writer(spark, tmp_path):
    stale_writer = Output(spark, tmp_path)
    for number in range(1, 20):
        Output(spark, tmp_path).commit(number=number)
        assert Output(spark, tmp_path).manifest == {"number": number}
    with pytest.raises(FileExistsError):
        stale_writer.commit(number=0)


def test_updates_are_compacted_periodically(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "id", ["revision"], max_updates=3)
    for revision in range(5):
        table.update(
            spark.range(revision, 5).selectExpr("id", f"{revision} AS revision")
        )
        assert_same_rows(table.read(), [(key, min(key, revision)) for key in range(5)])
    assert len(table.manifest["parts"]) == 2


def test_compaction_preserves_aggregate_results(spark, tmp_path):
    table = AggregateTable(
        spark, tmp_path, lambda df: df.selectExpr("sum(id) AS id"), max_parts=2
    )
    for number in range(1, 5):
        table.add(spark.range(number, number + 1))
        assert_same_rows(table.read(), [(number * (number + 1) // 2,)])
    assert len(table.folders()) == 2


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    ("job", "store", "outcomes"),
    [
        (event_feed_merge, EventStore, {"no_id"}),
        (
            flat_table_upsert,
            FlatEventStore,
            {"no_id", "no_payload", "malformed", "not_object"},
        ),
    ],
)
def test_feed_upsert_is_idempotent(spark, awkward_dir, tmp_path, job, store, outcomes):
    first_run_rows = rows_of(job(spark, awkward_dir, tmp_path))
    original_mtimes = get_parquet_mtimes(store(spark, tmp_path).table.path)
    assert_same_rows(job(spark, awkward_dir, tmp_path), first_run_rows)
    assert get_parquet_mtimes(store(spark, tmp_path).table.path) == original_mtimes

    feed = python_tables(awkward_dir).event_feed
    invalid_rows = [row for row in feed if care.outcome(row) in outcomes]
    quarantine_df = store(spark, tmp_path).quarantine.read()
    assert_same_rows(quarantine_df.drop("problem"), map(care.whole, invalid_rows))


def test_event_store_views_return_merged_rows(spark, tmp_path):
    stored = [make_care_row(1, {"a": "old"})]
    feed = [make_care_row(1, {"a": "new", "b": 2}, version=2)]
    event_feed_merge(
        spark, add_rows(tmp_path / "in", event_docs=stored, event_feed=feed), tmp_path
    )
    [view] = publish(EventStore(spark, tmp_path).documents(), FLAT_VIEW)
    assert_same_rows(view.read(), [(1, None, 2, "new", "2")])


def test_quarantined_rows_keep_their_payload(spark, tmp_path):
    data_dir = add_rows(
        tmp_path / "in", form_submissions=[make_submission(1, 1, "<html>")]
    )
    payload_validation(spark, data_dir, tmp_path)
    quarantine_df = StoredTable(spark, tmp_path / "payload_quarantine").read()
    assert_same_rows(quarantine_df, [("form_submissions", 1, "malformed", "<html>")])


def test_lookup_prunes_partitions_and_rerun_overwrites_table(
    spark, awkward_dir, tmp_path
):
    events = python_tables(awkward_dir).event_docs
    for _ in range(2):
        by_type = store_by_event_type(spark, awkward_dir, tmp_path)
        by_entity = store_by_entity(spark, awkward_dir, tmp_path, EVENTS)
    for layout, key_fn in ((by_type, care.event_type), (by_entity, care.entity)):
        assert layout.read().count() == len(events)
        for key, rows in group_by_key(events, key_fn).items():
            df = layout.lookup(key)
            assert_same_rows(df, [(*care.whole(row), key) for row in rows])
            if layout is by_type:
                assert re.search(
                    r"PartitionFilters: [^\]]*\(folder#\d+ = ", physical_plan(df)
                )
            else:
                assert len(get_scanned_buckets(df)) == 1


def test_resumed_run_writes_only_pending_types(spark, tmp_path):
    rows = [version(n, n, 1, res_type, {"n": n}) for n, res_type in enumerate("ABC")]
    data_dir = add_rows(tmp_path / "in", resource_versions=rows)

    def open_tables():
        versions = RESOURCE_VERSIONS.documents(spark, data_dir)
        return ResourceTables(
            versions, FORCED_IDS.register(spark, data_dir), tmp_path / "out"
        )

    open_tables().write(at_most=1)
    uncommitted_table = open_tables().tables["B"]
    spark.range(9).write.parquet(
        f"{uncommitted_table.path}/{uncommitted_table.new_part()}"
    )
    committed_mtimes = get_parquet_mtimes(open_tables().tables["A"].path)

    resumed = open_tables()
    assert resumed.pending() == ["B", "C"]
    resumed.write()
    assert get_parquet_mtimes(resumed.tables["A"].path) == committed_mtimes
    assert_same_rows(
        open_tables().summary(), [(res_type, 1, 1, 1, 1) for res_type in "ABC"]
    )


def test_export_includes_headers_and_dictionary_and_overwrites_on_rerun(
    spark, tmp_path
):
    def read_csv_records(folder):
        records = []
        for path in sorted(Path(folder).glob("*.csv")):
            with path.open(encoding="utf-8", newline="") as file:
                records.extend(csv.DictReader(file))
        return records

    for run, answer in enumerate(["first", ' a,"b"\r\né\\ ']):
        rows = [make_submission(1, 7, {"status": answer})]
        export_and_profile_forms(
            spark, add_rows(tmp_path / f"in{run}", form_submissions=rows), tmp_path
        )
        export = Output(spark, tmp_path / "form_export")
        assert read_csv_records(get_form_export_path(export, 7)) == [
            {"id": "1", "json.status": answer}
        ]
    assert read_csv_records(
        Path(get_form_export_path(export, 7)).with_name("dictionary")
    ) == [{"xform_id": "7", "column_name": "json.status", "json_key": "status"}]


@few_examples
@given(batches_of(st.tuples(st.none() | texts, st.none() | texts)))
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, batch):
    edge_cases = [
        ("", None),
        ('""', '"'),
        ("\r", "a\r"),
        ("\0", '\0"'),
        ("\ufeffa", "#"),
        ("\\", "\\N"),
    ]
    rows = [(row_id, *values) for row_id, values in enumerate([*batch, *edge_cases])]
    df = create_small_df(spark, rows, "id int, a string, b string")
    path = str(tmp_path_factory.mktemp("csv") / "rows")
    write_csv(df, path)
    assert_same_rows(read_csv(spark, path, df.schema), rows)
