"""Jobs that validate, compact, repair and erase records from the log."""

import logging
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.splitting import Splitter
from passagework.functions.times import utc_day
from passagework.operators import withdrawals
from passagework.operators.history import drop_superseded_records
from passagework.operators.records import split_valid_invalid, newest_per_id
from passagework.plans.concurrency import run_concurrently
from passagework.sources.collection import ChunkLog, SnapshotExport
from passagework.sources.scratch import stage
from passagework.sources.stored import StoredTable

logger = logging.getLogger(__name__)


class CompactionResult(NamedTuple):
    kept: int
    dropped: int


def validate_records(
    records: DataFrame,
    valid_table: StoredTable,
    quarantine: StoredTable,
    dimension: int,
    max_chunk_size: int = Splitter.size,
) -> DataFrame:
    """Store valid records, and quarantine invalid ones with the ``rules`` they violate.

    Returns one ``(id, processed_at, rule)`` row per record and violated rule.
    """
    valid, invalid = split_valid_invalid(records, dimension, max_chunk_size)
    run_concurrently(
        records.sparkSession,
        lambda: valid_table.replace(valid),
        lambda: quarantine.replace(invalid),
    )
    return quarantine.read().select(
        "id", "processed_at", F.explode("rules").alias("rule")
    )


def compact(log: ChunkLog, keep_from: datetime) -> CompactionResult:
    """Drop duplicates, and superseded records before ``keep_from``. The snapshot is unchanged."""
    count_before = log.read().count()
    log.rewrite(lambda records: drop_superseded_records(records, keep_from))
    count_after = log.read().count()
    counts = CompactionResult(count_after, count_before - count_after)
    logger.info("compacted %s: %s", log.location, counts)
    return counts


def repair_date_partitions(log: ChunkLog) -> DataFrame:
    """Move records to the partition for their UTC date, rewriting only the affected partitions.

    Returns ``(processed_dt, rows_before, moved_out, moved_in, rows_after)`` for every partition.
    """
    processed_dt = F.col("processed_dt")
    expected_dt = F.coalesce(utc_day("processed_at"), processed_dt)
    partition_counts = stage(
        log.read().groupBy(processed_dt, expected_dt.alias("right_day")).count()
    )
    mismatches = partition_counts.filter(~processed_dt.eqNullSafe(F.col("right_day")))

    # Safe to collect: one value per log partition, which Spark has already listed on the driver.
    affected_partitions = mismatches.select(
        F.explode(F.array(processed_dt, "right_day"))
    ).distinct()
    if dates := [row[0] for row in affected_partitions.collect()]:
        log.rewrite_partitions(
            dates, lambda records: records.withColumn("processed_dt", expected_dt)
        )

    metrics = {
        "rows_before": partition_counts.select(processed_dt, "count"),
        "moved_out": mismatches.select(processed_dt, "count"),
        "moved_in": mismatches.select("right_day", "count"),
        "rows_after": log.read().groupBy(processed_dt).count(),
    }
    metric_dfs = (df.withColumn("tally", F.lit(name)) for name, df in metrics.items())
    by_date = reduce(DataFrame.union, metric_dfs).groupBy(processed_dt)
    return by_date.pivot("tally", list(metrics)).sum("count").fillna(0)


def erase_documents(
    log: ChunkLog, snapshot: SnapshotExport, notices: DataFrame
) -> DataFrame:
    """Erase withdrawn documents from the log and snapshot, so a refresh cannot restore them.

    ``notices`` has ``path`` and ``withdrawn_at`` columns. Records loaded after a document's latest
    withdrawal are retained, and only the affected date partitions are rewritten. Returns one row
    per document: ``(source, withdrawn_at, erased_rows, kept_rows, kept_ids)``.
    """
    withdrawn = stage(withdrawals.get_withdrawn_documents(notices))
    candidates = withdrawals.select_withdrawn_rows(
        log.read(), withdrawn, "id", "processed_at", "processed_dt"
    )
    erased_by_partition = stage(
        candidates.filter(withdrawals.should_erase())
        .groupBy("source", "processed_dt")
        .count()
    )
    if dates := [
        row[0]
        for row in erased_by_partition.select("processed_dt").distinct().collect()
    ]:
        log.rewrite_partitions(
            dates, lambda records: withdrawals.drop_erased_records(records, withdrawn)
        )
    snapshot.export(newest_per_id(log.read()))
    # Each export retains the previous version, so export again to purge the documents from it too.
    snapshot.export(snapshot.read())

    erased_counts = erased_by_partition.groupBy("source").agg(
        F.sum("count").alias("erased_rows")
    )
    remaining = withdrawals.select_withdrawn_rows(
        log.read(), withdrawn, "id", "processed_at"
    )
    remaining_counts = remaining.groupBy("source").agg(
        F.count("*").alias("kept_rows"), F.count_distinct("id").alias("kept_ids")
    )
    return stage(
        withdrawn.join(erased_counts, "source", "left")
        .join(remaining_counts, "source", "left")
        .fillna(0)
    )
