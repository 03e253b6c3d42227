"""Helpers for writing streaming micro-batches to stored tables exactly once."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from passagework.sources.filesystem import Folder
from passagework.sources.scratch import workspace
from passagework.sources.stored import Batch, StoredTable

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_stream_start_lock = Lock()


@dataclass(frozen=True)
class Progress:
    """Checkpoint, trigger and state settings for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory for offsets and state.
        available_now: Whether to stop after processing all available data.
        state_partitions: Number of state store partitions. Defaults to the session's shuffle
            partitions. It is fixed on first start, and Spark never coalesces small ones.
    """

    checkpoint: str
    available_now: bool = False
    state_partitions: int | None = None

    def branch(self, name: str) -> "Progress":
        """Return a copy with its own checkpoint subdirectory, for one of a job's queries."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, Batch], None],
    progress: Progress,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query. After a failure ``write_batch`` may get the same ``Batch`` again."""
    checkpoint = Folder(stream.sparkSession, progress.checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 for each new checkpoint, so qualify them with its query ID.
        stream_id = json.loads(checkpoint.read_text("metadata"))["id"]
        with workspace():
            write_batch(batch_df, Batch(f"stream {stream_id}", batch_id))

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    if progress.available_now:
        writer = writer.trigger(availableNow=True)
    with _override_shuffle_partitions(stream.sparkSession, progress.state_partitions):
        return writer.start(checkpointLocation=progress.checkpoint)


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, num_partitions: int | None
) -> Iterator[None]:
    """Override shuffle partitions only while a query starts, when it copies the session config."""
    with _stream_start_lock:
        original = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(_SHUFFLE_PARTITIONS, num_partitions or original)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original)


def skip(batch_df: DataFrame) -> None:
    """Send a committed batch to the noop sink, as Spark saves state only for evaluated batches."""
    batch_df.write.save(format="noop", mode="append")


def get_or_compute_batch_changes(
    spark: SparkSession,
    progress: Progress,
    batch: Batch,
    compute_changes: Callable[[], DataFrame],
) -> DataFrame:
    """Return a batch's change set, computing it from the target tables and persisting it once.

    A retry after a partial failure then reapplies the same changes instead of recomputing them
    from partially updated tables.
    """
    changes_table = StoredTable(spark, f"{progress.checkpoint}/changes")
    if not changes_table.holds(batch):
        changes_table.replace(compute_changes(), batch)
    return changes_table.read()
