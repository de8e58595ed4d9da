"""Materialize the flattened resource views as tables, with support for resuming a stopped run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from keyloom.functions.quoting import identifier, literal
from keyloom.operators.cells import non_null_count_sql
from keyloom.operators.frames import union_with_schema
from keyloom.plans.discovery import discover
from keyloom.plans.groups import Leaves
from keyloom.plans.projection import project
from keyloom.plans.views import define_view
from keyloom.resources.identity import with_dynamic_reference_strings
from keyloom.resources.views import DEEP_VIEWS
from keyloom.session import map_concurrently
from keyloom.sources.documents import DocumentTable
from keyloom.sources.files import resolve_output_folder
from keyloom.sources.staging import held_apart
from keyloom.sources.stored import Output, StoredTable
from keyloom.sources.tables import FORCED_IDS, RESOURCE_VERSIONS


class ResourceTables:
    """A single export of the source, stored in one folder as a wide table per resource type.

    Leaf paths are discovered once and persisted, so every run uses the same plan. A table is
    complete once its manifest exists; the manifest is written after all of its data files.
    """

    def __init__(self, versions: DocumentTable, forced_ids: str, folder: str):
        self.versions = versions
        self.forced_ids = forced_ids
        plan = Output(versions.spark, f"{folder}/plan")
        if not plan.exists():
            keys = discover(versions, [DEEP_VIEWS])
            types = sorted(keys.types_with_payload)
            plan.commit(
                paths={name: sorted(keys.paths[name, Leaves()]) for name in types}
            )
        self._paths = {
            name: list(map(tuple, paths))
            for name, paths in plan.manifest["paths"].items()
        }
        self.tables = {
            name: StoredTable(versions.spark, f"{folder}/type_{index:03d}")
            for index, name in enumerate(self._paths)
        }

    def pending(self) -> list[str]:
        """Return the resource types whose tables are not yet complete."""
        return [name for name, table in self.tables.items() if not table.exists()]

    def write(self, at_most: int | None = None) -> None:
        """Write the pending tables, up to ``at_most`` if given, in one pass over the source."""
        versions = self.versions
        types = self.pending()[:at_most]
        if not types:
            return
        versions_with_refs = with_dynamic_reference_strings(
            versions, self.forced_ids
        ).rows()
        with held_apart(versions_with_refs, "res_type", types) as by_type:

            def write_table(name: str) -> None:
                view = define_view(versions, DEEP_VIEWS, name, [(), self._paths[name]])
                wide_df = project(
                    by_type[name], versions.envelope, versions.payload, view.columns
                )
                self.tables[name].replace(wide_df, {"res_type": name})

            map_concurrently(versions.spark, write_table, types)

    def summary(self) -> DataFrame:
        """Count rows, distinct references, leaf columns and non-null cells per completed table."""

        def compute_row_metrics(name: str) -> DataFrame:
            wide_df = self.tables[name].read()
            ref_col, *leaves = wide_df.columns[len(self.versions.envelope) :]
            return wide_df.selectExpr(
                literal(name),
                identifier(ref_col),
                str(len(leaves)),
                non_null_count_sql(leaves),
            )

        spark = self.versions.spark
        completed = [name for name, table in self.tables.items() if table.exists()]
        schema = "res_type string, reference string, leaves int, filled int"
        return (
            union_with_schema(
                spark, map_concurrently(spark, compute_row_metrics, completed), schema
            )
            .groupBy("res_type")
            .agg(
                count("*").alias("row_count"),
                count_distinct("reference").alias("reference_count"),
                F.max("leaves").alias("leaf_columns"),
                F.sum("filled").alias("filled_cells"),
            )
        )


def resource_tables_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_limit: int = 3,
) -> DataFrame:
    """Materialize each type's flattened view over two runs and summarize the written tables.

    The first run stops after ``first_run_limit`` types. The second recovers its state from the
    output folder, as it would after a crash, and writes only the remaining tables.
    """
    versions = RESOURCE_VERSIONS.documents(spark, data_dir)
    forced_ids = FORCED_IDS.register(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/resource_tables"
    ResourceTables(versions, forced_ids, folder).write(at_most=first_run_limit)
    resumed = ResourceTables(versions, forced_ids, folder)
    resumed.write()
    return resumed.summary()
