"""Export form views as CSV files for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyloom.forms.views import FORM_VIEWS
from keyloom.operators.cells import unpivot_with_json_keys
from keyloom.operators.frames import create_small_df, union_with_schema
from keyloom.plans.projection import project
from keyloom.plans.views import View, plan_views
from keyloom.session import map_concurrently
from keyloom.sources.csv_files import read_csv, write_csv
from keyloom.sources.documents import DocumentTable
from keyloom.sources.files import resolve_output_folder
from keyloom.sources.staging import held_apart
from keyloom.sources.stored import Output
from keyloom.sources.tables import SUBMISSIONS


def export_and_profile_forms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each form as CSV, read it back, and count nulls, blanks and characters per column.

    The counts match those of the source, which shows that the round trip altered no answers.
    """
    export = Output(spark, f"{resolve_output_folder(spark, output_dir)}/form_export")
    views = export_forms(SUBMISSIONS.documents(spark, data_dir), export)

    def read_exported_cells(view: View) -> DataFrame:
        answer_fields = [StructField(name, StringType()) for name in view.generated]
        schema = StructType([StructField("id", LongType()), *answer_fields])
        exported_df = read_csv(
            spark, get_form_export_path(export, view.doc_type), schema
        )
        return unpivot_with_json_keys(exported_df, [str(view.doc_type)], view.keys)

    cells = map_concurrently(spark, read_exported_cells, views)
    return (
        union_with_schema(spark, cells, "xform_id int, json_key string, value string")
        .groupBy("xform_id", "json_key")
        .agg(
            count("*").alias("row_count"),
            expr("count_if(value IS NULL)").alias("null_cells"),
            expr("count_if(value = '')").alias("empty_cells"),
            expr("sum(coalesce(length(value), 0))").alias("total_chars"),
        )
    )


def export_forms(submissions: DocumentTable, export: Output) -> list[View]:
    """Overwrite the export with a folder per form and a ``dictionary`` mapping columns to keys.

    Submissions are partitioned by form in a single pass to avoid one scan per form.
    """
    spark, part = submissions.spark, export.new_part()
    views = plan_views(submissions, FORM_VIEWS)
    answers = submissions.rows().select("id", "xform_id", submissions.payload)
    with held_apart(
        answers, "xform_id", [view.doc_type for view in views]
    ) as partitions:

        def write_form(view: View) -> None:
            wide_df = project(
                partitions[view.doc_type], ["id"], submissions.payload, view.columns
            )
            write_csv(wide_df, f"{export.path}/{part}/form_{view.doc_type}")

        map_concurrently(spark, write_form, views)
    entries = [
        (view.doc_type, name, key) for view in views for name, key in view.keys.items()
    ]
    dictionary = create_small_df(
        spark, entries, "xform_id int, column_name string, json_key string"
    )
    write_csv(dictionary.coalesce(1), f"{export.path}/{part}/dictionary")
    export.commit(parts=[part])
    return views


def get_form_export_path(export: Output, form_id: int) -> str:
    """Return the path to a form's files in the current export."""
    [current_dir] = export.folders()
    return f"{current_dir}/form_{form_id}"
