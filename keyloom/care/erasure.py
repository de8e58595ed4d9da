"""Erase entities whose client records are all soft-deleted from the tables backing the views."""

from __future__ import annotations

import warnings
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, lit
from pyspark.sql.types import StructType

from keyloom.care.fields import ENTITY_ID
from keyloom.operators.frames import union_all
from keyloom.operators.lookup import lookup_join
from keyloom.operators.records import field_text_sql
from keyloom.plans.catalog import Published, publish
from keyloom.plans.specs import FLAT_VIEW
from keyloom.sources.files import resolve_output_folder
from keyloom.sources.keyed_table import KeyedTable
from keyloom.sources.staging import held
from keyloom.sources.stored import StoredTable
from keyloom.sources.tables import CLIENTS, EVENTS

_SOURCES = (CLIENTS, EVENTS)


class ErasureStore:
    """Stored clients and events, with an audit log of each erased row's source table and id."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log = StoredTable(spark, f"{folder}/erasure_log")
        self.copies = {
            source.name: KeyedTable(
                spark, f"{folder}/kept_{source.name}", "id", ["server_version"]
            )
            for source in _SOURCES
        }

    def load_once(self, data_dir: str) -> None:
        """Create the log and run each table's initial load, skipping any that already exist."""
        if not self.log.exists():
            self.log.create(StructType.fromDDL("source_table string, id bigint"))
        for source in _SOURCES:
            if not self.copies[source.name].exists():
                source_df = source.scan(self.spark, data_dir)
                entity_id_sql = f"{field_text_sql('json', ENTITY_ID)} AS entity_id"
                self.copies[source.name].replace(
                    source_df.selectExpr("*", entity_id_sql)
                )

    def publish(self, namespace: str | None = None) -> list[Published]:
        """Publish ``kept_client_view`` and ``kept_event_view``, which reflect later erasures."""
        views = []
        for source in _SOURCES:
            relation = self.copies[source.name].relation
            documents = source.over(self.spark, relation())
            documents = replace(
                documents, name=f"kept_{source.view_stem}", catch_up=relation
            )
            views += publish(documents, FLAT_VIEW, namespace=namespace)
        return views

    def erase(self) -> list[str]:
        """Log the rows to erase, then rewrite the tables without them.

        Calling this again resumes an interrupted run. Superseded files are deleted if this
        application wrote them. Folders from earlier applications are returned for their owner
        to delete.
        """
        with held(
            self._doomed().join(self.log.read(), ["source_table", "id"], "anti")
        ) as new_entries:
            if not new_entries.isEmpty():
                self.log.append(new_entries)
        for name, table in self.copies.items():
            logged_ids = (
                self.log.read().filter(col("source_table") == name).select("id")
            )
            if not table.rows_for(logged_ids).isEmpty():
                table.replace(
                    table.read().join(logged_ids.hint("shuffle_hash"), "id", "anti")
                )
            table.repoint()
        return [
            folder
            for table in self.copies.values()
            for folder in table.remove_superseded()
        ]

    def rows(self) -> DataFrame:
        """Return the retained rows and the log entries, distinguished by the ``erased`` flag."""
        retained = union_all(
            table.read().select(
                lit(name).alias("source_table"),
                "id",
                lit(False).alias("erased"),
                *list(CLIENTS.columns)[1:],
            )
            for name, table in self.copies.items()
        )
        log_entries = self.log.read().withColumn("erased", lit(True))
        return retained.unionByName(log_entries, allowMissingColumns=True)

    def _doomed(self) -> DataFrame:
        deleted_entities = (
            self.copies[CLIENTS.name]
            .read()
            .groupBy("entity_id")
            .agg(every(col("date_deleted").isNotNull()).alias("all_deleted"))
            .filter("all_deleted")
        )
        return union_all(
            lookup_join(
                table.read().select("id", "entity_id"),
                "inner",
                entity_id=deleted_entities,
            ).select(lit(name).alias("source_table"), "id")
            for name, table in self.copies.items()
        )


def erase_deleted_clients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Erase the stored clients and events of entities whose client rows are all soft-deleted.

    Returns the retained rows, plus the source table and id of each erased row.
    """
    store = ErasureStore(spark, resolve_output_folder(spark, output_dir))
    store.load_once(data_dir)
    store.publish(namespace)
    if stale_folders := store.erase():
        warnings.warn(
            f"Earlier runs' folders may hold erased rows: {stale_folders}", stacklevel=2
        )
    return store.rows()
