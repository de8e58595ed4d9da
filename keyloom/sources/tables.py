"""The input tables, each kept as ``<name>.parquet`` (a file or a folder) in one data folder."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from keyloom.functions.parsing import parse_as
from keyloom.functions.quoting import identifier, literal
from keyloom.operators.frames import repartition_if_small
from keyloom.sources.documents import ByColumn, ByField, DocumentTable
from keyloom.sources.files import Location
from keyloom.sources.layouts import PartitionedLayout
from keyloom.sources.registry import register_parquet

# Bounds the work that a stream repeats after a stop, and what one micro-batch holds at a time.
_BYTES_PER_BATCH = 256 * 2**30


@dataclass(frozen=True)
class Table:
    """An input table with a declared schema, so that opening it reads no file."""

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        """The columns in DDL form."""
        return ", ".join(f"{name} {as_type}" for name, as_type in self.columns.items())

    def path(self, data_dir: str) -> str:
        """Where the table lies."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """The table as it is now."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """The table's files as a stream, in the order in which they arrive."""
        path = self.path(data_dir)
        if Location(spark, path).is_file():
            # A file stream takes a folder or a pattern, so name the one file by a pattern.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = spark.readStream.schema(self.schema)
        return reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH).parquet(path)

    def register(self, spark: SparkSession, data_dir: str) -> str:
        """Make the table known to the catalog, and give its SQL name."""
        return register_parquet(spark, self.name, self.path(data_dir), self.schema)


@dataclass(frozen=True)
class DocumentSource(Table):
    """An input table with a JSON payload. All its other columns are the envelope."""

    view_stem: str
    payload: str = "json"
    row_id: str = "id"
    deleted_at: str = "date_deleted"
    split: ByColumn | ByField | None = None

    @property
    def envelope(self) -> list[str]:
        """The columns other than the payload."""
        return [name for name in self.columns if name != self.payload]

    def scan(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """The table, for a job that goes on to parse its payloads."""
        return repartition_if_small(self.read(spark, data_dir))

    def scan_live(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """:meth:`scan` without the rows that are marked as deleted."""
        return self.scan(spark, data_dir).filter(f"{self.deleted_at} IS NULL")

    def doc_type_text(self) -> str:
        """SQL for a row's type as text. A table that isn't split is one type."""
        if isinstance(self.split, ByField):
            field = identifier(self.split.name)
            return f"{parse_as(self.payload, f'struct<{field}: string>')}.{field}"
        return f"string({self.split.name})" if self.split else literal(self.view_stem)

    def over(self, spark: SparkSession, relation: str) -> DocumentTable:
        """A table of this shape that the session already knows as ``relation``."""
        return DocumentTable(
            spark, self.view_stem, relation, self.envelope, self.payload, self.split
        )

    def documents(self, spark: SparkSession, data_dir: str) -> DocumentTable:
        """The stored table, ready for views to be generated over it."""
        register = partial(self.register, spark, data_dir)
        return replace(self.over(spark, register()), catch_up=register)

    def by_type(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        convert: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DocumentTable:
        """Like :meth:`documents`, but over a lasting copy with a folder per type.

        Reading the views of all types then costs one scan, and not one each. The copy is made
        once, in ``output_dir`` or else in the warehouse, of the rows as ``convert`` leaves them.
        Later calls append new files to it, and published views show their rows from then on.
        """
        source = Location(spark, self.path(data_dir))
        if not source.exists():
            raise FileNotFoundError(source.path)
        origin = source.qualified() + (convert.__name__ if convert else "")
        name = f"{self.name}_by_type_{hashlib.sha256(origin.encode()).hexdigest()[:10]}"
        folder = output_dir or spark.conf.get("spark.sql.warehouse.dir")
        column = "doc_type" if isinstance(self.split, ByField) else self.split.name
        layout = PartitionedLayout(spark, f"{folder}/{name}", column)

        def prepare(rows: DataFrame) -> DataFrame:
            rows = convert(rows) if convert else rows
            if column in self.columns:
                return rows
            return repartition_if_small(rows).withColumn(
                column, expr(self.doc_type_text())
            )

        def catch_up() -> None:
            layout.follow(source.path, self.schema, prepare)
            layout.table.repoint()

        catch_up()
        documents = layout.documents(self.view_stem, self.envelope, self.payload)
        return replace(documents, catch_up=catch_up)


_CARE_COLUMNS = {
    "id": "bigint",
    "date_deleted": "timestamp_ntz",
    "server_version": "bigint",
    "json": "string",
}

CLIENTS = DocumentSource("client_docs", _CARE_COLUMNS, view_stem="client")
EVENTS = DocumentSource(
    "event_docs", _CARE_COLUMNS, view_stem="event", split=ByField("eventType")
)
EVENT_FEED = DocumentSource(
    "event_feed", _CARE_COLUMNS, view_stem="event_feed", split=EVENTS.split
)

SUBMISSIONS = DocumentSource(
    "form_submissions",
    {
        "id": "bigint",
        "xml": "string",
        "date_created": "timestamp_ntz",
        "date_modified": "timestamp_ntz",
        "deleted_at": "timestamp_ntz",
        "status": "string",
        "uuid": "string",
        "geom": "string",
        "survey_type_id": "int",
        "user_id": "int",
        "xform_id": "int",
        "xml_hash": "string",
        "validation_status": "string",
        "is_synced_with_mongo": "boolean",
        "posted_to_kpi": "boolean",
        "json": "string",
    },
    view_stem="form_submissions",
    deleted_at="deleted_at",
    split=ByColumn("xform_id"),
)

RESOURCE_VERSIONS = DocumentSource(
    "resource_versions",
    {
        "pid": "bigint",
        "partition_date": "date",
        "partition_id": "int",
        "res_deleted_at": "timestamp_ntz",
        "res_version": "string",
        "has_tags": "boolean",
        "res_published": "timestamp_ntz",
        "res_updated": "timestamp_ntz",
        "res_encoding": "string",
        "res_text": "binary",
        "res_id": "bigint",
        "res_type": "string",
        "res_ver": "bigint",
        "res_text_vc": "string",
    },
    view_stem="resource_versions",
    payload="res_text_vc",
    row_id="pid",
    deleted_at="res_deleted_at",
    split=ByColumn("res_type"),
)

FORCED_IDS = Table("forced_ids", {"resource_pid": "bigint", "forced_id": "string"})

STORED_SOURCES = (CLIENTS, EVENTS, SUBMISSIONS, RESOURCE_VERSIONS)
