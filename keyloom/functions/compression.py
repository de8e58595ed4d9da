"""Decompression of column values, the only operation here with no built-in Spark function."""

from __future__ import annotations

import gzip
import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def gunzip_text(column: Column | str) -> Column:
    """Decompress gzipped UTF-8 to a string; null if the data is truncated, not gzip or not UTF-8."""

    # Nested functions are pickled by value, so executors don't need this package installed.
    def decompress(compressed: bytes | None) -> str | None:
        try:
            return None if compressed is None else gzip.decompress(compressed).decode()
        except (OSError, EOFError, zlib.error, UnicodeDecodeError):
            return None

    @arrow_udf("string")
    def decompress_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(decompress, batch.to_pylist()), pa.string())

    return decompress_batch(column)
