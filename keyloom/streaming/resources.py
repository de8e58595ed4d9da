"""Streaming job that maintains the current state of every resource."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from keyloom.operators.records import field_text_sql
from keyloom.resources.identity import VERSION_ORDER, with_reference_strings
from keyloom.sources.files import resolve_output_folder
from keyloom.sources.folded_table import AggregateTable
from keyloom.sources.tables import FORCED_IDS, RESOURCE_VERSIONS
from keyloom.streaming.runner import MicroBatch, run_batches

_STATE_COLUMNS = (
    "res_updated",
    "reference_string",
    "is_deleted",
    "status",
    "versions_seen",
)


def stream_current_resources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table with the highest version of each resource, regardless of arrival order.

    Versions can be arbitrarily late, so streaming state would grow without bound. State lives in
    the table instead: each batch is pre-aggregated before the shuffle and writes only affected rows.
    """
    folder = resolve_output_folder(spark, output_dir)
    forced_ids = FORCED_IDS.read(spark, data_dir)
    stream_df = RESOURCE_VERSIONS.read_stream(spark, data_dir)
    table = AggregateTable(spark, f"{folder}/current_resources", _merge_states)
    if not table.exists():
        table.create(_compute_states(stream_df, forced_ids).schema)

    def write_batch(batch: MicroBatch) -> None:
        if not batch.is_in(table):
            table.add(_compute_states(batch.rows, forced_ids), batch.receipt)

    run_batches(stream_df, f"{folder}/current_resources_checkpoint", write_batch)
    return table.read().select("res_id", "res_ver", *_STATE_COLUMNS)


def _compute_states(versions: DataFrame, forced_ids: DataFrame) -> DataFrame:
    """Compute the latest state of each resource from the given versions."""
    states = versions.selectExpr(
        "res_id",
        *VERSION_ORDER,
        "res_type",
        "res_updated",
        "res_deleted_at IS NOT NULL AS is_deleted",
        f"{field_text_sql('res_text_vc', 'status')} AS status",
        "1L AS versions_seen",
    )
    return with_reference_strings(_merge_states(states), forced_ids)


def _merge_states(states: DataFrame) -> DataFrame:
    value_columns = states.drop("res_id", "versions_seen", *VERSION_ORDER).columns
    latest_state = F.max(struct(*VERSION_ORDER, *value_columns)).alias("highest")
    return (
        states.groupBy("res_id")
        .agg(latest_state, F.sum("versions_seen").alias("versions_seen"))
        .select("res_id", "highest.*", "versions_seen")
    )
