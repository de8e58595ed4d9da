"""Read and write CSV files with lossless round-tripping of strings.

Spark's defaults trim whitespace, escape with backslashes and read empty strings as null. Here,
quotes are doubled as in RFC 4180, null is an empty field, and an empty string is ``""``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder of CSV files, each with a header."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by :func:`write_csv`."""
    # Use a null marker that matches no value, so only unquoted empty fields are read as null.
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.options(multiLine=True, nullValue=uuid.uuid4().hex).csv(path)
