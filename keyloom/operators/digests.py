"""Row hashes for identifying stored rows without reading their payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, struct, to_json, unhex

# By default, Spark truncates timestamps to milliseconds when writing JSON.
EXACT_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def with_digest(df: DataFrame) -> DataFrame:
    """Add a ``digest`` column containing the SHA-256 hash of all columns in the row."""
    row_json = to_json(struct("*"), EXACT_JSON_OPTIONS)
    return df.withColumn("digest", unhex(sha2(row_json, 256)))
