"""Helpers for applying vectorised functions to DataFrame text columns in size-bounded batches."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.functions.quoting import identifier
from keyloom.llm.arrays import slice_by_weight
from keyloom.sources.files import Location, create_scratch_folder

PassthroughColumns = Sequence[str | Column]

SLICE_BYTES = 2 * 2**20
_BYTES_PER_ROW = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 * 2**20

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def column(name: str | Column) -> Column:
    """Return the column with this exact name, treating dots as part of the name."""
    return col(identifier(name)) if isinstance(name, str) else name


def select_passthrough_and_text(
    df: DataFrame, text: str | Column, keep: PassthroughColumns
) -> DataFrame:
    """Select ``(kept, text)``: the passthrough struct and the text cleaned by :func:`readable`."""
    return df.select(pack_passthrough(keep), readable(text).alias("text"))


def readable(text: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column(text)), lit(""))


def pack_passthrough(keep: PassthroughColumns) -> Column:
    """Pack passthrough columns into the ``kept`` struct to avoid clashing with operator columns."""
    return struct(*map(column, keep)).alias("kept")


def unpack_passthrough(df: DataFrame) -> DataFrame:
    """Flatten ``kept`` ahead of the result columns, which take precedence on name collisions."""
    result_cols = [name for name in df.columns if name != "kept"]
    passthrough_cols = [
        name
        for name in df.schema["kept"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("kept")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def map_texts(
    df: DataFrame,
    text: str | Column,
    keep: PassthroughColumns,
    func: Callable[[pa.Array], Sequence],
    result_schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of texts, returning ``kept`` and the ``result_schema`` columns."""
    return map_values(select_passthrough_and_text(df, text, keep), func, result_schema)


def map_values(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to all columns after ``kept`` and replace them with its output.

    ``func`` receives slices of about ``slice_bytes``, measured on the first of these columns, and
    must return one value per row for each column in ``result_schema``.
    """
    result_struct = StructType.fromDDL(result_schema)
    arrow_types = to_arrow_schema(result_struct).types

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            passthrough, *values = batch.columns
            results = map(pa.array, func(*values), arrow_types)
            yield pa.record_batch(
                [passthrough, *results], ["kept", *result_struct.names]
            )

    prepare_session(df.sparkSession)
    return df.mapInArrow(
        process_batches, StructType([df.schema["kept"], *result_struct])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices whose second column holds about ``target_bytes``."""
    for batch in batches:
        values = batch.column(1)
        if pa.types.is_list(values.type):
            sizes = pc.multiply(
                pc.list_value_length(values), values.type.value_type.byte_width
            )
        else:
            sizes = pc.binary_length(values)
        sizes = sizes.fill_null(0).to_numpy() + _BYTES_PER_ROW
        bytes_per_slice = sizes.sum() // max(round(sizes.sum() / target_bytes), 1) + 1
        for row_slice in slice_by_weight(sizes, bytes_per_slice):
            yield batch[row_slice]


def prepare_session(spark: SparkSession) -> None:
    """Configure a session to run this package's Python tasks.

    Lowers the session's Arrow batch size unless it is already set, because each task holds
    several copies of a batch off-heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that don't have it installed."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    # A package imported from an archive was submitted with the job, so executors already have it.
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    zip_location = Location(
        spark,
        f"{create_scratch_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip",
    )
    zip_location.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.qualified())
    _contexts_with_package.add(spark.sparkContext)
