"""Helpers for tasks to read and write NumPy arrays as Arrow IPC files on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def write_arrays(uri: str, arrays: Sequence[np.ndarray]) -> None:
    """Write arrays to a file atomically, so that task retries are safe."""
    filesystem, path = _store(uri)
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
    ]
    batch = pa.record_batch(columns, [str(i) for i in range(len(columns))])
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(temp_path, path)


def load_arrays(uri: str) -> list[np.ndarray]:
    """Load arrays from a file, memory-mapping it if it is on a locally mounted filesystem."""
    filesystem, path = _store(uri)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, LocalFileSystem)
        else filesystem.open_input_file
    )
    with open_file(path) as source:
        return [
            column.values.to_numpy()
            for column in pa.ipc.open_file(source).get_batch(0).columns
        ]


def _store(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://", 1))
