"""Column helpers for ``(kind, start, end)`` text spans, in code points with an exclusive end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    zeroifnull,
)

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array column.

    Uses a Hillis-Steele scan, which doubles the stride at each step. Appending one sum at a time
    would copy the array for every element.
    """

    def apply_scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - stride)))

    steps = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
    return aggregate(steps, values, apply_scan_step)


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    fields = ("kind", "start", "end")
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")


def filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    """Keep only spans of the given kinds, preserving their order."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))
