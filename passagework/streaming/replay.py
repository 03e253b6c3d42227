"""Replay a table through a streaming job, for backfills or to test restart recovery."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passagework.sources.scratch import Scratch
from passagework.streaming.batches import Progress

StreamingJob = Callable[[DataFrame, Progress], StreamingQuery | list[StreamingQuery]]


def replay(
    df: DataFrame, job: StreamingJob, batches_per_run: Sequence[int] = (2, 1)
) -> None:
    """Replay ``df`` through a job as a file stream, restarting the job between runs.

    Rows are assigned to batches round-robin, so most arrive late and out of order.
    """
    spark = df.sparkSession
    batch_id = F.pmod(F.monotonically_increasing_id(), F.lit(sum(batches_per_run)))
    with Scratch(spark) as scratch:
        pending_dir = scratch.path("waiting")
        df.withColumn("delivery", batch_id).write.parquet(
            pending_dir, partitionBy="delivery"
        )
        pending = [
            name for name in scratch.names("waiting") if name.startswith("delivery=")
        ]

        # State is no larger than the table, so one state partition per scan partition is enough.
        scan_partitions = (
            spark.read.schema(df.schema).parquet(pending_dir).rdd.getNumPartitions()
        )
        state_partitions = max(scan_partitions, spark.sparkContext.defaultParallelism)
        progress = Progress(scratch.path("progress"), state_partitions=state_partitions)

        stream = spark.readStream.schema(df.schema).parquet(scratch.path("arrived/*"))
        for count in batches_per_run:
            queries = job(stream, progress)
            _process_deliveries(
                pending[:count],
                scratch,
                queries if isinstance(queries, list) else [queries],
            )
            pending = pending[count:]


def _process_deliveries(
    batch_dirs: list[str], scratch: Scratch, queries: list[StreamingQuery]
) -> None:
    """Feed batches to the queries, waiting for each to be processed, then stop the queries."""
    try:
        for name in batch_dirs:
            scratch.move(f"waiting/{name}", f"arrived/{name.removeprefix('delivery=')}")
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
