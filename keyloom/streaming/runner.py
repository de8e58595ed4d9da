"""Write a stream's micro-batches to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from keyloom.operators.frames import repartition_if_small
from keyloom.sources.stored import Output


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Spark may replay it after a restart, with the same rows and batch ID."""

    rows: DataFrame
    stream: str
    number: int

    @property
    def receipt(self) -> dict[str, int]:
        """Commit metadata to store with the batch's rows, so :meth:`is_in` can detect a replay."""
        return {self.stream: self.number}

    def is_in(self, output: Output) -> bool:
        """Return whether the batch has already been committed to ``output``."""
        return output.manifest.get(self.stream, -1) >= self.number


def run_batches(
    stream_df: DataFrame, checkpoint_dir: str, handler: Callable[[MicroBatch], None]
) -> None:
    """Call ``handler`` on each micro-batch available since the last checkpointed run, then stop."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a new checkpoint doesn't inherit old batch IDs.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(
            MicroBatch(repartition_if_small(batch_df), f"stream {query_id}", batch_id)
        )

    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_batch)
    writer.trigger(availableNow=True).start().awaitTermination()
