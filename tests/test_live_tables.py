"""Test view freshness and the read and update efficiency of stored tables, using synthetic data."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from keyloom import FLAT_VIEW, publish
from keyloom.care.entities import EntityViews
from keyloom.care.erasure import ErasureStore, erase_deleted_clients
from keyloom.care.storage import EventStore, event_feed_merge
from keyloom.care.views import EVENT_TYPE_VIEWS
from keyloom.recipes.publishing import bucket_by_json_field
from keyloom.sources import stored
from keyloom.sources.keyed_table import KeyedTable
from keyloom.sources.layouts import PartitionedLayout
from keyloom.sources.tables import CLIENTS, EVENT_FEED, EVENTS
from keyloom.streaming.events import build_range_filter, stream_event_upsert
from tests.datasets import (
    add_rows,
    assert_same_rows,
    get_scanned_buckets,
    make_care_row,
    day,
    physical_plan,
    rows_of,
    get_shuffle_plans,
)


@pytest.mark.parametrize("namespace", [None, "following"])
def test_published_view_reflects_later_updates_inserts_and_deletes(
    spark, tmp_path, namespace
):
    data_dir = add_rows(
        tmp_path / "in", event_docs=[make_care_row(n, {"a": "old"}) for n in (1, 2, 3)]
    )
    stream_event_upsert(spark, data_dir, tmp_path)
    [view] = publish(
        EventStore(spark, tmp_path).documents(), FLAT_VIEW, namespace=namespace
    )
    assert spark.table(view.relation).count() == 3

    feed = [
        make_care_row(1, {"a": "new"}, 2),
        make_care_row(2, {}, 2, day(1)),
        make_care_row(4, {"a": "added"}),
    ]
    stream_event_upsert(spark, add_rows(tmp_path / "in", event_feed=feed), tmp_path)
    assert_same_rows(
        spark.sql(f"SELECT id, date_deleted, a FROM {view.relation}"),
        [(1, None, "new"), (2, day(1), None), (3, None, "old"), (4, None, "added")],
    )


def test_view_read_picks_up_externally_added_files(spark, tmp_path):
    data_dir = add_rows(tmp_path, client_docs=[make_care_row(1, {})])
    [view] = publish(CLIENTS.documents(spark, data_dir), FLAT_VIEW)
    assert view.read().count() == 1
    add_rows(tmp_path, client_docs=[make_care_row(2, {})])
    assert view.read().count() == 2


def test_by_type_copy_is_incremental_unless_source_files_are_deleted(spark, tmp_path):
    def append_event(event_id: int) -> str:
        return add_rows(
            tmp_path / "in", event_docs=[make_care_row(event_id, {"eventType": "a"})]
        )

    def list_output_files() -> set[Path]:
        return set((tmp_path / "out").rglob("*.parquet"))

    data_dir = append_event(1)
    [view] = publish(
        EVENTS.by_type(spark, data_dir, tmp_path / "out"), EVENT_TYPE_VIEWS
    )
    [first_file] = list_output_files()
    EVENTS.by_type(spark, append_event(2), tmp_path / "out")
    assert_same_rows(spark.table(view.relation).select("id"), [(1,), (2,)])
    append_event(3)
    assert_same_rows(view.read().select("id"), [(1,), (2,), (3,)])
    assert [
        pq.read_metadata(path).num_rows for path in list_output_files() - {first_file}
    ] == [1, 1]

    Path(EVENTS.path(data_dir), "part-0.parquet").unlink()
    assert_same_rows(view.read().select("id"), [(2,), (3,)])


def test_incremental_merges_match_single_merge(spark, tmp_path):
    add_rows(tmp_path / "in", event_docs=[make_care_row(1, {})])
    for version in (2, 3):
        feed = [make_care_row(event_id, {"v": version}, version) for event_id in (1, 2)]
        data_dir = add_rows(tmp_path / "in", event_feed=feed)
        incremental_df = event_feed_merge(spark, data_dir, tmp_path / "stepwise")
    assert_same_rows(incremental_df, rows_of(event_feed_merge(spark, data_dir)))
    assert_same_rows(
        incremental_df.select("id", "action"), [(1, "updated"), (2, "inserted")]
    )


def test_bucketed_base_table_is_not_shuffled(spark, as_if_large, sample_dir, tmp_path):
    event_feed_merge(spark, sample_dir, tmp_path)
    table = EventStore(spark, tmp_path).table
    for df in (table.read(), table.winners(EVENT_FEED.read(spark, sample_dir))):
        assert "Bucketed: true" in physical_plan(df)
        # Only stored rows whose keys appear in a batch may be shuffled.
        for shuffle_plan in get_shuffle_plans(df):
            assert "buckets_" not in shuffle_plan or "LeftSemi" in shuffle_plan


def test_repeated_updates_are_compacted_without_rewriting_base(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "id", ["revision"], max_updates=6)
    table.replace(spark.range(100_000).selectExpr("id", "0 AS revision"))
    base_part = table.parts[0]
    for revision in range(1, 41):
        table.update(
            spark.range(1, numPartitions=1).selectExpr("id", f"{revision} AS revision")
        )
        assert len(table.parts) <= 6
    assert table.parts[0] == base_part
    assert_same_rows(table.read().groupBy("revision").count(), [(0, 99_999), (40, 1)])


def test_partitioned_layout_compacts_small_parts(spark, tmp_path):
    layout = PartitionedLayout(spark, tmp_path, "id")
    layout.table.max_parts = 2
    layout.write(spark.range(3))
    for _ in range(4):
        layout.append(spark.range(3))
    assert len(layout.table.parts) <= 2
    assert_same_rows(layout.lookup(1), [(1,)] * 5)


def test_range_filter_covers_batch_and_prunes_most_stored_rows(spark):
    stored_df = spark.range(10_000)
    batch_df = stored_df.filter("id >= 9900 OR id BETWEEN 50 AND 59")
    candidates_df = stored_df.filter(build_range_filter(batch_df, "id"))
    assert batch_df.subtract(candidates_df).isEmpty()
    assert candidates_df.count() < 500


def test_entity_views_prune_buckets_and_join_without_shuffle(
    spark, as_if_large, sample_dir, tmp_path
):
    views = EntityViews.publish(spark, sample_dir, tmp_path, "by_entity")
    [hot_entity_id] = views.hot_entities
    lookup_df = spark.sql(
        f"SELECT * FROM by_entity.event_by_entity_view WHERE entity_id = '{hot_entity_id}'"
    )
    assert (
        len(get_scanned_buckets(lookup_df))
        == 1
        < len(get_scanned_buckets(views.events.rows()))
    )
    assert lookup_df.select(spark_partition_id()).distinct().count() > 1

    joined_df = spark.sql(
        "SELECT firstName, eventType FROM by_entity.client_by_entity_view"
        " JOIN by_entity.event_by_entity_view USING (entity_id)"
    )
    assert get_shuffle_plans(joined_df) == []


def test_most_frequent_entity_ignores_null_entity_ids(spark, tmp_path):
    events = [
        make_care_row(1, {}),
        make_care_row(2, {}),
        make_care_row(3, {"baseEntityId": "a"}),
    ]
    result_df = bucket_by_json_field(spark, add_rows(tmp_path, event_docs=events))
    assert_same_rows(result_df.select("id"), [(3,)])


@pytest.fixture
def erasable_dir(tmp_path):
    erased_doc = {"baseEntityId": "gone", "note": "private"}
    retained_doc = {"baseEntityId": "stays"}
    clients = [
        make_care_row(1, erased_doc, 1, day(1)),
        make_care_row(2, retained_doc, 1, day(1)),
        make_care_row(3, retained_doc),
    ]
    events = [make_care_row(1, retained_doc), make_care_row(2, erased_doc)]
    return add_rows(tmp_path / "in", client_docs=clients, event_docs=events)


def read_parquet_as_text(directory: Path) -> str:
    return str(
        [
            pq.read_table(path).to_pylist()
            for path in sorted(directory.rglob("*.parquet"))
        ]
    )


def test_interrupted_erasure_resumes_and_purges_payloads(spark, erasable_dir, tmp_path):
    store = ErasureStore(spark, tmp_path / "out")
    store.load_once(erasable_dir)
    views = store.publish()

    def count_view_rows() -> list[int]:
        return [spark.table(view.relation).count() for view in views]

    store.copies[EVENTS.name].replace = None
    with pytest.raises(TypeError):
        store.erase()
    assert count_view_rows() == [2, 2]

    assert ErasureStore(spark, tmp_path / "out").erase() == []
    assert count_view_rows() == [2, 1]
    assert "private" not in (after_erasure := read_parquet_as_text(tmp_path / "out"))
    erase_deleted_clients(spark, erasable_dir, tmp_path / "out")
    assert read_parquet_as_text(tmp_path / "out") == after_erasure


def test_erasure_warns_about_files_from_previous_run(
    spark, erasable_dir, tmp_path, monkeypatch
):
    ErasureStore(spark, tmp_path / "out").load_once(erasable_dir)
    monkeypatch.setattr(stored, "_parts_made_here", {})
    with pytest.warns(UserWarning, match=re.escape("kept_event_docs/parts/000001")):
        erase_deleted_clients(spark, erasable_dir, tmp_path / "out")
