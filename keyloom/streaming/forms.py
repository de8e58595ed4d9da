"""Streaming job that routes submissions into one wide table per form."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from keyloom.forms.answers import SUBMISSION_KEYS
from keyloom.operators.cells import non_null_count_sql
from keyloom.operators.frames import union_with_schema
from keyloom.plans.discovery import collect_keys
from keyloom.plans.evolving import key_columns, add_key_columns
from keyloom.plans.projection import project
from keyloom.session import map_concurrently
from keyloom.sources.files import resolve_output_folder
from keyloom.sources.staging import held_apart
from keyloom.sources.stored import Output, StoredTable
from keyloom.sources.tables import SUBMISSIONS
from keyloom.streaming.runner import MicroBatch, run_batches


class FormTables:
    """One wide table per form, with schema evolution: each new question adds a column.

    Submissions with a null form ID are stored unchanged in ``table(None)``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._index = Output(spark, folder)

    @property
    def forms(self) -> list[int]:
        """IDs of the forms that have a table."""
        return self._index.manifest.get("forms", [])

    def table(self, form_id: int | None) -> StoredTable:
        """Return a form's table. Its manifest's ``keys`` entry maps column names to JSON keys."""
        name = "without_form" if form_id is None else f"form_{form_id}"
        return StoredTable(self.spark, f"{self._index.path}/{name}")

    def append(self, batch: MicroBatch) -> None:
        """Append a batch to the form tables, skipping any that already committed it."""
        keys_by_form = defaultdict(set)
        keys_df = batch.rows.selectExpr(
            "xform_id", f"explode_outer({SUBMISSION_KEYS})"
        ).distinct()
        for form_id, key in collect_keys(keys_df):
            keys_by_form[form_id].add(key)
        with held_apart(batch.rows, "xform_id", list(keys_by_form)) as df_by_form:
            map_concurrently(
                self.spark,
                lambda form_id: self._append_form(
                    form_id, df_by_form[form_id], keys_by_form[form_id] - {None}, batch
                ),
                keys_by_form,
            )
        if new_form_ids := keys_by_form.keys() - {None, *self.forms}:
            self._index.commit(forms=sorted({*self.forms, *new_form_ids}))

    def _append_form(
        self, form_id: int | None, df: DataFrame, keys: set[str], batch: MicroBatch
    ) -> None:
        table = self.table(form_id)
        if batch.is_in(table):
            return
        if form_id is None:
            table.append(df, batch.receipt)
        else:
            columns = add_key_columns(
                table.manifest.get("keys", {}), keys, SUBMISSIONS.envelope
            )
            wide_df = project(df, SUBMISSIONS.envelope, "json", key_columns(columns))
            table.append(wide_df, {"keys": columns, **batch.receipt})


def stream_split_forms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route incoming submissions into per-form tables and return size statistics for each table."""
    folder = resolve_output_folder(spark, output_dir)
    tables = FormTables(spark, f"{folder}/form_tables")
    stream_df = SUBMISSIONS.read_stream(spark, data_dir)
    run_batches(stream_df, f"{folder}/form_tables_checkpoint", tables.append)

    def compute_row_stats(form_id: int) -> DataFrame:
        table = tables.table(form_id)
        keys = table.manifest["keys"]
        count_exprs = str(len(keys)), non_null_count_sql(keys)
        return table.read().selectExpr("xform_id", *count_exprs, "date_created")

    schema = "xform_id int, keys int, filled int, date_created timestamp_ntz"
    return (
        union_with_schema(
            spark, map_concurrently(spark, compute_row_stats, tables.forms), schema
        )
        .groupBy("xform_id")
        .agg(
            count("*").alias("row_count"),
            F.max("keys").alias("key_columns"),
            F.sum("filled").alias("filled_cells"),
            F.max("date_created").alias("last_created"),
        )
    )
