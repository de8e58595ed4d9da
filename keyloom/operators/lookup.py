"""Many-to-one joins that handle skewed join keys.

Hot keys are detected by sampling. Only their rows are salted across tasks, and only the matching
lookup rows are replicated. Sampling affects load balancing but never the join result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from keyloom.functions.quoting import identifier, literal
from keyloom.operators.frames import estimate_size_bytes

# Inputs below this row count can't overload a task, regardless of skew.
MIN_ROWS = 20_000

_SAMPLE_ROWS = 200_000
_MIN_HOT_SHARE = 0.001
_SALT_BUCKETS_PER_TASK = 4
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b")


@dataclass(frozen=True)
class Salting:
    """The hot keys to salt and the number of salt buckets. Null can also be a hot key."""

    hot_keys: Sequence[str | int | None] = ()
    salts: int = 1

    @classmethod
    def of(cls, rows: DataFrame, key: str | Column) -> Salting:
        """Configure salting for keys that would fill at least half a task (at most about 1,000).

        If ``key`` is an expression, it is evaluated only on the sampled rows.
        """
        spark = rows.sparkSession
        # Each row takes at least one byte, so very small DataFrames can skip the count.
        if (
            estimate_size_bytes(rows) < MIN_ROWS
            or (row_count := rows.count()) < MIN_ROWS
        ):
            return cls()
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_tasks = max(num_partitions, spark.sparkContext.defaultParallelism)

        sample_size = min(row_count, _SAMPLE_ROWS)
        is_hot = col("count") >= sample_size * max(_MIN_HOT_SHARE, 0.5 / num_tasks)
        sample_df = rows.sample(sample_size / row_count, seed=0)
        key_counts = sample_df.groupBy(
            identifier(key) if isinstance(key, str) else key
        ).count()
        hot_counts = dict(key_counts.filter(is_hot).collect())
        max_fraction = max(hot_counts.values(), default=1) / sample_size
        return cls(
            list(hot_counts),
            math.ceil(max_fraction * num_tasks * _SALT_BUCKETS_PER_TASK),
        )

    def join(
        self, rows: DataFrame, lookup: DataFrame, key: str, how: str = "left"
    ) -> DataFrame:
        """Join ``rows`` to ``lookup``, which must have at most one row per key."""
        if not self.hot_keys:
            return rows.join(lookup, key, how)
        hash_columns = (
            identifier(name)
            for name, dtype in rows.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        )
        salted_df = rows.selectExpr(
            "*", f"{self.salt(identifier(key), ', '.join(hash_columns))} AS _salt"
        )
        replicated_df = lookup.selectExpr(
            "*", f"explode({self.all_salts(identifier(key))}) AS _salt"
        )
        return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")

    def salt(self, key: str, hash_input_sql: str) -> str:
        """Return SQL for a row's salt, using a hash so it is deterministic across task retries."""
        return f"if({self._is_hot(key)}, int(pmod(xxhash64({hash_input_sql}), {self.salts})), 0)"

    def all_salts(self, key: str) -> str:
        """Return SQL for the array of possible salt values for this key."""
        return f"if({self._is_hot(key)}, sequence(0, {self.salts - 1}), array(0))"

    def _is_hot(self, key: str) -> str:
        if not self.hot_keys:
            return "false"
        return f"{key} IS NULL OR {key} IN ({', '.join(sorted(map(literal, self.hot_keys)))})"


def lookup_join(
    rows: DataFrame, how: str = "left", /, **lookups: DataFrame
) -> DataFrame:
    """Join ``rows`` to each lookup, using its keyword name as the join key.

    ``how`` must be left or inner, and each lookup must have at most one row per key. ``rows`` is
    read more than once, so stage it first if it is expensive to compute.
    """
    joined_df = rows
    for key, lookup in lookups.items():
        joined_df = Salting.of(rows, key).join(joined_df, lookup, key, how)
    return joined_df
