"""Batched shuffles for large numbers of small records.

One Spark row per token would be several times larger than the text. A *message* is a single row
that packs many records with the same destination as compressed integer columns, the first of which
is the address. Each task's fan-out is bounded, so messages stay large regardless of the number of
addresses; beyond that limit, records are partitioned further after an additional shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from keyloom.llm.arrays import flag_run_starts, splitmix64, stable_argsort

MAX_FAN_OUT = 512

Columns = Sequence[np.ndarray]

_MESSAGE_SCHEMA = "address long, payload binary"
_ARROW_MESSAGE_SCHEMA = pa.schema({"address": pa.int64(), "payload": pa.binary()})
_RECORD_BATCH_SIZE = 400_000


def pack(*columns: np.ndarray) -> bytes:
    """Compress equal-length columns by byte plane, after subtracting each column's minimum."""
    bounds = [
        (int(col.min()), int(col.max())) if len(col) else (0, 0) for col in columns
    ]
    layout = [
        (min_value, ((max_value - min_value).bit_length() + 7) // 8)
        for min_value, max_value in bounds
    ]
    raw_size = len(columns[0]) * sum(width for _, width in layout)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(raw_size)
    parts = [np.array([(len(columns[0]), len(columns)), *layout], "<i8").tobytes()]
    for values, (min_value, width) in zip(columns, layout):
        for plane in (
            np.subtract(values, min_value, dtype="<i8")
            .view("u1")
            .reshape(-1, 8)
            .T[:width]
        ):
            parts.append(compressor.compress(plane.tobytes()))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def unpack(*payloads: bytes) -> np.ndarray:
    """Decode and concatenate :func:`pack` payloads into an array with one row per packed column."""
    unpacked = []
    for payload in payloads:
        num_records, num_columns = np.frombuffer(payload, "<i8", 2)
        layout = np.frombuffer(payload, "<i8", 2 * num_columns, offset=16).reshape(
            -1, 2
        )
        planes = np.frombuffer(
            zstandard.decompress(payload[16 + layout.nbytes :]), np.uint8
        )
        columns = np.zeros((num_columns, num_records, 8), np.uint8)
        plane_views = [
            col[:, byte]
            for col, (_, width) in zip(columns, layout)
            for byte in range(width)
        ]
        for view, plane in zip(
            plane_views, planes.reshape(len(plane_views), num_records)
        ):
            view[:] = plane
        unpacked.append(columns.view("<i8")[..., 0] + layout[:, :1])
    return np.hstack(unpacked)


def unpack_messages(parcels: pa.Table) -> np.ndarray:
    """Decode the messages for one address into records, dropping the address column."""
    return unpack(*parcels["payload"].to_pylist())[1:]


def send_messages(
    rows: DataFrame, to_records: Callable[..., Columns], addresses: int
) -> DataFrame:
    """Expand each large row's values with ``to_records`` and pack the records into messages."""
    return _route_records(
        rows, lambda values: (to_records(*row) for row in values), addresses
    )


def forward_messages(
    parcels: DataFrame, transform: Callable[[np.ndarray], Columns], addresses: int
) -> DataFrame:
    """Apply ``transform`` to bounded batches of each address's records and emit new messages.

    Spark may split the records of a skewed address across several tasks.
    """
    return _route_records(
        _partition_by_address(parcels),
        lambda rows: map(transform, _iter_record_batches(rows)),
        addresses,
    )


def pad_with_empty_messages(
    parcels: DataFrame, addresses: int, columns: int
) -> DataFrame:
    """Add an empty message for each address in ``range(addresses)``, so each has at least one."""
    empty_payload = lit(pack(*np.empty((columns, 0), np.int64)))
    return parcels.union(
        parcels.sparkSession.range(addresses).select("id", empty_payload)
    )


def _route_records(
    rows: DataFrame,
    to_records: Callable[[Iterable[tuple]], Iterable[Columns]],
    addresses: int,
    prev_num_buckets: int = 1,
) -> DataFrame:
    num_buckets = prev_num_buckets * MAX_FAN_OUT
    is_final_stage = addresses <= num_buckets

    def partition_records(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = (
            [cell.as_py() for cell in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for records in to_records(values):
            yield _build_message_batch(
                records[0] if is_final_stage else splitmix64(records[0]) % num_buckets,
                records,
            )
            pa.default_memory_pool().release_unused()

    messages_df = rows.mapInArrow(partition_records, _MESSAGE_SCHEMA)
    return (
        messages_df
        if is_final_stage
        else _route_records(
            _partition_by_address(messages_df),
            _iter_record_batches,
            addresses,
            num_buckets,
        )
    )


def _build_message_batch(destinations: np.ndarray, records: Columns) -> pa.RecordBatch:
    if (destinations[1:] < destinations[:-1]).any():
        order = stable_argsort(destinations)
        destinations, records = destinations[order], [
            values[order] for values in records
        ]
    starts = np.flatnonzero(flag_run_starts(destinations))
    runs = (slice(*bounds) for bounds in pairwise([*starts, len(destinations)]))
    payloads = [pack(*(values[run] for values in records)) for run in runs]
    return pa.record_batch(
        [destinations[starts], payloads], schema=_ARROW_MESSAGE_SCHEMA
    )


def _partition_by_address(parcels: DataFrame) -> DataFrame:
    return parcels.hint("rebalance", "address").sortWithinPartitions("address")


def _iter_record_batches(parcels: Iterable[tuple]) -> Iterator[np.ndarray]:
    for _, group in groupby(parcels, key=itemgetter(0)):
        buffer, num_records = [], 0
        for _, payload in group:
            if num_records > _RECORD_BATCH_SIZE:
                yield unpack(*buffer)
                buffer, num_records = [], 0
            buffer.append(payload)
            num_records += int.from_bytes(payload[:8], "little")
        yield unpack(*buffer)
