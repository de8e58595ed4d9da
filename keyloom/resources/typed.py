"""One table per resource type, storing documents as nested, typed columns that need no parsing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_variant_object
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.functions.parsing import diagnose_payload
from keyloom.functions.variants import Json
from keyloom.operators.frames import (
    create_small_df,
    repartition_if_small,
    union_with_schema,
)
from keyloom.plans.shapes import all_values, infer_shapes
from keyloom.session import map_concurrently, settings_for_block
from keyloom.sources.files import resolve_output_folder
from keyloom.sources.staging import stage
from keyloom.sources.stored import Output
from keyloom.sources.tables import RESOURCE_VERSIONS

_VERSION_COLUMNS = ("pid", "res_id", "res_ver")
_PARTIAL_STATS_SCHEMA = (
    "steps array<string>, count bigint, min double, max double, chars bigint"
)
# Arrow rejects columns nested more than 64 levels deep, and Spark adds some levels of its own.
_MAX_ARROW_DEPTH = 48
_WIDE_BATCH_SETTINGS = {
    # The reader buffers each row's nesting levels per column, and there can be thousands of columns.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # To enforce a byte limit per batch, Spark would measure every column after each row.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
}


class TypedTables(Output):
    """The per-type tables and their ``rejects`` table, replaced together in one commit."""

    def table(self, res_type: str) -> DataFrame:
        """Read one resource type's table: ``pid``, ``res_id``, ``res_ver`` and ``document``."""
        type_index = self.manifest["types"].index(res_type)
        return self.spark.read.parquet(f"{self.folders()[0]}/type_{type_index}")

    def rejects(self) -> DataFrame:
        """Read the versions with malformed or non-object payloads; ``problem`` holds the reason."""
        return self.spark.read.parquet(f"{self.folders()[0]}/rejects")


def typed_resource_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each resource type with a schema inferred from all its documents, and profile it.

    Returns each path (``*`` marks array elements) with its data type, value count, numeric min and
    max, and total string length. A path whose values have no common type falls back to string.
    Keys that differ only in case get the field name suffixes ``~2``, ``~3`` and so on.
    """
    versions = RESOURCE_VERSIONS.by_type(spark, data_dir)
    payload, split = versions.payload, versions.split
    checked_df = versions.rows().selectExpr(
        "*", f"{diagnose_payload(payload)} AS problem"
    )
    valid_df = checked_df.where(f"{payload} IS NOT NULL AND problem IS NULL")
    shapes = infer_shapes(repartition_if_small(valid_df), split.name, payload)

    tables = TypedTables(
        spark, f"{resolve_output_folder(spark, output_dir)}/typed_resources"
    )
    part, types = tables.new_part(), sorted(shapes)

    def write_table(res_type: str) -> None:
        df = repartition_if_small(valid_df.where(split.scan_filter(payload, res_type)))
        typed_df = df.selectExpr(
            *_VERSION_COLUMNS, f"{shapes[res_type].read(payload)} AS document"
        )
        typed_df.write.parquet(f"{tables.path}/{part}/type_{types.index(res_type)}")

    map_concurrently(spark, write_table, types)
    rejects = checked_df.where("problem IS NOT NULL").select(
        *_VERSION_COLUMNS, split.name, payload, "problem"
    )
    rejects.write.parquet(f"{tables.path}/{part}/rejects")
    tables.commit(parts=[part], types=types)

    dfs_by_type = dict(zip(types, map_concurrently(spark, tables.table, types)))
    path_rows = [
        (res_type, *path_info)
        for res_type, rows in dfs_by_type.items()
        for path_info in shapes[res_type].places(rows.schema["document"].dataType)
    ]
    deep_types = {
        res_type for res_type, _, steps, _ in path_rows if len(steps) > _MAX_ARROW_DEPTH
    }
    schema = "res_type string, path string, steps array<string>, data_type string"
    is_numeric = "data_type IN ('bigint', 'double')"
    return (
        create_small_df(spark, path_rows, schema)
        .join(
            _compute_path_stats(spark, dfs_by_type, deep_types),
            ["res_type", "steps"],
            "left",
        )
        .selectExpr(
            "res_type",
            "path",
            "data_type",
            "zeroifnull(value_count) AS value_count",
            f"if({is_numeric}, min_value, NULL) AS min_value",
            f"if({is_numeric}, max_value, NULL) AS max_value",
            "if(data_type = 'string', zeroifnull(total_chars), NULL) AS total_chars",
        )
    )


def _compute_path_stats(
    spark: SparkSession, tables: dict[str, DataFrame], deep_types: set[str]
) -> DataFrame:
    """Compute statistics for each path with values. An aggregate per path would be slow to plan."""
    partial_stats = (
        (
            _partial_stats_by_value
            if res_type in deep_types
            else _partial_stats_by_column
        )(rows).select(lit(res_type), "*")
        for res_type, rows in tables.items()
        if rows.dtypes[-1][1] != "string"
    )
    stats = (
        union_with_schema(
            spark, partial_stats, f"res_type string, {_PARTIAL_STATS_SCHEMA}"
        )
        .groupBy("res_type", "steps")
        .agg(
            F.sum("count").alias("value_count"),
            F.min("min").alias("min_value"),
            F.max("max").alias("max_value"),
            F.sum("chars").alias("total_chars"),
        )
    )
    with settings_for_block(spark, _WIDE_BATCH_SETTINGS):
        return stage(stats)


def _partial_stats_by_column(rows: DataFrame) -> DataFrame:
    """Compute partial statistics per Arrow batch, where each path's values form one array."""
    schema = to_arrow_schema(StructType.fromDDL(_PARTIAL_STATS_SCHEMA))

    def compute_stats(values: pa.Array, steps: list[str | None]) -> Iterator[dict]:
        stats = {"steps": steps, "count": len(values) - values.null_count}
        if not stats["count"]:
            return
        if pa.types.is_struct(values.type):
            for field, child_values in zip(values.type, values.flatten()):
                yield from compute_stats(child_values, [*steps, field.name])
        elif pa.types.is_list(values.type):
            yield from compute_stats(values.flatten(), [*steps, None])
        elif values.type in (pa.int64(), pa.float64()):
            stats |= {
                stat: float(value) for stat, value in pc.min_max(values).as_py().items()
            }
        elif values.type != pa.bool_():
            stats["chars"] = pc.sum(pc.utf8_length(values)).as_py()
        yield stats

    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(compute_stats(batch["document"], [])), schema
            )

    return rows.select("document").mapInArrow(summarize_batches, _PARTIAL_STATS_SCHEMA)


def _partial_stats_by_value(rows: DataFrame) -> DataFrame:
    """Compute partial statistics per value. Slower than Arrow, but works at any nesting depth."""
    documents = rows.select(to_variant_object("document").alias("document"))
    number = Json("value").cast("double")
    text = Json("value").text()
    return (
        all_values(documents, [], Json("document"))
        .where("narrowest != 'null'")
        .selectExpr(
            "steps", "1", f"{number} AS min", f"{number} AS max", f"length({text})"
        )
    )
