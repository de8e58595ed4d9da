"""Helpers for reading and writing test input tables as Python rows."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from keyloom.sources.tables import EVENT_FEED, FORCED_IDS, STORED_SOURCES

TABLES = {table.name: table for table in (*STORED_SOURCES, EVENT_FEED, FORCED_IDS)}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: float) -> datetime:
    return datetime(2024, 1, 1, microsecond=123456) + timedelta(days=offset)


def payload(document) -> str | None:
    """Serialize a document to JSON, passing strings and None through unchanged."""
    return (
        document
        if document is None or isinstance(document, str)
        else json.dumps(document)
    )


def make_care_row(row_id, document, version=1, date_deleted=None) -> dict:
    envelope = {"id": row_id, "date_deleted": date_deleted, "server_version": version}
    return {**envelope, "json": payload(document)}


def make_submission(row_id, form_id, document, **columns) -> dict:
    timestamps = {"date_created": day(row_id), "date_modified": day(row_id)}
    return {
        "id": row_id,
        "xform_id": form_id,
        "json": payload(document),
        **timestamps,
        **columns,
    }


def version(pid, res_id, res_ver, res_type, document, **columns) -> dict:
    return {
        "pid": pid,
        "res_id": res_id,
        "res_ver": res_ver,
        "res_type": res_type,
        "res_text_vc": payload(document),
        "res_encoding": "JSON",
        "res_published": day(0),
        "res_updated": day(res_ver),
        **columns,
    }


def add_rows(folder: Path, **rows_by_table: list[dict]) -> str:
    """Append a Parquet file of rows to each named table, and create other missing tables empty."""
    for name, table in TABLES.items():
        table_dir = Path(table.path(str(folder)))
        if name in rows_by_table or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            schema = pa.schema(
                {column: _ARROW_TYPES[dtype] for column, dtype in table.columns.items()}
            )
            arrow_table = pa.Table.from_pylist(rows_by_table.get(name, []), schema)
            pq.write_table(
                arrow_table,
                table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
            )
    return str(folder)


@cache
def python_tables(data_dir: str) -> SimpleNamespace:
    """Read all tables as lists of dicts. The result is cached, so the data must not change."""
    return SimpleNamespace(
        **{
            name: pq.read_table(table.path(data_dir)).to_pylist()
            for name, table in TABLES.items()
        }
    )


def physical_plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def get_shuffle_plans(frame) -> list[str]:
    """Return the plan subtree of each shuffle in a DataFrame that hasn't been executed yet."""
    plans = []
    stack = [frame._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            plans.append(node.toString())
        stack += map(node.children().apply, range(node.children().size()))
    return plans


def get_scanned_buckets(frame) -> set[str]:
    """Return the bucket IDs of the files in a simple scan's input partitions."""
    scan = frame._jdf.queryExecution().executedPlan().collectLeaves().head()
    files = (
        file for partition in scan.inputRDD().partitions() for file in partition.files()
    )
    return {re.search(r"_(\d+)\.c\d+\.", file.toString())[1] for file in files}


def rows_of(frame) -> list[tuple]:
    return [tuple(row) for row in frame.collect()]


def assert_same_rows(frame, expected) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual_counts = Counter(rows_of(frame))
    expected_counts = Counter(map(tuple, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (extra[:5], missing[:5]) == (
        [],
        [],
    ), f"{len(extra)} extra rows, {len(missing)} missing"
