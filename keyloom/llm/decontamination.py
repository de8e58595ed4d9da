"""Detect benchmark contamination in documents by exact or approximate passage matching."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, sort_array

from keyloom.llm.arrays import to_list_array, flag_run_starts
from keyloom.llm.qgrams import PassageIndex
from keyloom.llm.tasks import (
    PassthroughColumns,
    column,
    select_passthrough_and_text,
    map_texts,
    unpack_passthrough,
)
from keyloom.sources.staging import release, stage

_LEAKS_SCHEMA = "array<struct<item_id: long, start: int, end: int, edits: int>>"


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    passage_chars: int = 80,
    max_edit_percent: int = 10,
    min_item_chars: int = 24,
    chars_per_pass: int = 2**20,
    text_col: str = "text",
    keep: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Return each row's ``leaks``: one ``(item_id, start, end, edits)`` per matched benchmark item.

    ``benchmark`` has columns ``(item_id, text)``. Texts are normalized by lowercasing and
    collapsing each run of non-alphanumeric characters to one space. Items are split into
    overlapping passages of ``passage_chars`` characters. A document matches an item if it contains
    one of its passages with at most ``max_edit_percent`` of the characters inserted, deleted or
    substituted. The span runs from the first matching passage to the last, and ``edits`` is the
    edit distance of the closest match.

    Null and empty texts match nothing. Items that are null or shorter than ``min_item_chars`` are
    not evidence of contamination and are skipped. Benchmark items are deduplicated, while
    duplicate document rows produce duplicate results.

    Documents are never shuffled. The benchmark is indexed and broadcast in batches of about
    ``chars_per_pass`` characters, so a larger benchmark takes multiple passes over the documents.
    """
    df = select_passthrough_and_text(documents, text_col, keep).withColumn(
        "leaks", array().cast(_LEAKS_SCHEMA)
    )
    previous_df = df
    for items, is_last in _batch_benchmark_items(benchmark, chars_per_pass):
        texts = [item["text"] for item in items]
        index = PassageIndex(texts, passage_chars, max_edit_percent, min_item_chars)
        item_ids = pa.array([item["item_id"] for item in items], pa.int64())
        df = _with_leaks(df, index, item_ids, ["kept"] if is_last else ["kept", "text"])
        if not is_last:
            df = stage(df)
            release(previous_df)
            previous_df = df
    return unpack_passthrough(df)


def _batch_benchmark_items(
    benchmark: DataFrame, max_chars: int
) -> Iterator[tuple[list, bool]]:
    """Yield ``(items, is_last)`` batches. An empty benchmark yields one empty batch."""
    items = benchmark.select(column("item_id").cast("long"), "text").dropna(
        subset="text"
    )
    batch, batch_chars = [], 0
    for item in items.distinct().toLocalIterator():
        if batch and batch_chars + len(item["text"]) > max_chars:
            yield batch, False
            batch, batch_chars = [], 0
        batch.append(item)
        batch_chars += len(item["text"]) + 1
    yield batch, True


def _with_leaks(
    df: DataFrame,
    index: PassageIndex,
    item_ids: pa.Array,
    passthrough_cols: PassthroughColumns,
) -> DataFrame:
    broadcast_index = df.sparkSession.sparkContext.broadcast((index, item_ids))
    search_results = map_texts(
        df,
        "text",
        [*passthrough_cols, "leaks"],
        lambda texts: [_find_batch_leaks(texts, *broadcast_index.value)],
        f"found {_LEAKS_SCHEMA}",
    )
    merged_leaks = sort_array(concat("kept.leaks", "found")).alias("leaks")
    return search_results.select(
        *(f"kept.{name}" for name in passthrough_cols), merged_leaks
    )


def _find_batch_leaks(
    texts: pa.Array, index: PassageIndex, item_ids: pa.Array
) -> pa.Array:
    matches = np.array(index.search(texts))
    text_indices, item_indices, starts, ends, edits = matches[
        :, np.lexsort(matches[1::-1])
    ]
    group_starts = np.flatnonzero(flag_run_starts(text_indices, item_indices))
    aggregations = ((np.minimum, starts), (np.maximum, ends), (np.minimum, edits))
    fields = [
        ufunc.reduceat(values, group_starts).astype(np.int32)
        for ufunc, values in aggregations
    ]
    leaks = pa.StructArray.from_arrays(
        [item_ids.take(item_indices[group_starts]), *fields],
        ["item_id", "start", "end", "edits"],
    )
    return to_list_array(
        leaks, np.searchsorted(text_indices[group_starts], np.arange(len(texts) + 1))
    )
