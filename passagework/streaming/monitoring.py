"""Streaming queries that monitor the log. They set no watermark, as late data must be kept."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passagework import schemas
from passagework.functions.times import utc_day
from passagework.operators.history import (
    RUN_GAP,
    merge_run_fragments,
    aggregate_run_fragments,
)
from passagework.operators.load_reports import hourly_loads
from passagework.sources.scratch import stage
from passagework.sources.stored import Batch, StoredTable
from passagework.streaming.batches import (
    Progress,
    get_or_compute_batch_changes,
    start_foreach_batch,
    skip,
)


class RunTable(StoredTable):
    """Ingest runs, partitioned by UTC end date."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(
            spark, location, f"{schemas.RUNS}, day string", partition_by="day"
        )


def count_hourly_loads(
    records: DataFrame, progress: Progress, counts: StoredTable, dimension: int
) -> StreamingQuery:
    """Maintain a table of hourly load counts. The state store holds one row per hour."""

    def write_batch(hourly_counts: DataFrame, batch: Batch) -> None:
        if counts.holds(batch):
            skip(hourly_counts)
        else:
            counts.replace(hourly_counts, batch)

    return start_foreach_batch(
        hourly_loads(records, dimension), write_batch, progress, "complete"
    )


def track_runs(
    records: DataFrame, progress: Progress, runs: RunTable
) -> StreamingQuery:
    """Incrementally sessionize log records into a table of ingest runs per document.

    Each batch is pre-aggregated by source and minute to limit skew from high-volume sources. It is
    merged only with runs of the same sources that overlap its days, and only the affected day
    partitions are rewritten.
    """

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        fragments = stage(aggregate_run_fragments(batch_df))
        active_days = fragments.select(
            "source", utc_day("started_at").alias("day")
        ).distinct()
        min_day = fragments.agg(utc_day(F.min("started_at") - RUN_GAP)).first()[0]
        bounds = F.col("started_at") - RUN_GAP, F.col("ended_at") + RUN_GAP
        days = F.sequence(*(utc_day(bound).cast("date") for bound in bounds)).cast(
            "array<string>"
        )
        runs_by_day = (
            runs.read()
            .filter(F.col("day") >= min_day)
            .withColumn("day", F.explode(days))
        )
        candidates = stage(
            runs_by_day.join(active_days, ["source", "day"], "left_semi")
            .drop("day")
            .distinct()
        )
        merged = merge_run_fragments(candidates.unionByName(fragments)).withColumn(
            "stays", F.lit(True)
        )
        changes = merged.unionByName(candidates.withColumn("stays", F.lit(False)))
        return changes.withColumn("day", utc_day("ended_at"))

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        changes = get_or_compute_batch_changes(
            runs.spark, progress, batch, lambda: compute_changes(batch_df)
        )

        def apply_changes(existing: DataFrame) -> DataFrame:
            unchanged = existing.join(changes, ["source", "started_at"], "left_anti")
            return unchanged.unionByName(changes.filter("stays").drop("stays"))

        affected_days = [row.day for row in changes.select("day").distinct().collect()]
        runs.rewrite_partitions(affected_days, apply_changes, batch)

    return start_foreach_batch(
        records.select("metadata", "processed_at"), write_batch, progress
    )
