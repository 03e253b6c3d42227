"""Jobs that refresh the vector index from the log.

Every job uses the latest record per id. A record with a missing id or an invalid vector is
quarantined, with no fallback to an older version.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.times import as_utc
from passagework.operators.records import INDEX_COLUMNS, newest_per_id, rejection_reason
from passagework.plans.concurrency import run_concurrently
from passagework.sources.collection import Collection
from passagework.sources.scratch import Scratch
from passagework.sources.stored import Batch, StoredTable, AffectedBuckets

logger = logging.getLogger(__name__)

_NO_BUCKET = -1


@dataclass(frozen=True)
class RefreshCounts:
    """Counts of upserted and rejected records, and the total index entries after a refresh."""

    upserted: int
    rejected: int
    total: int


class _RefreshStats(NamedTuple):
    """Valid record counts per index bucket, the rejected count, and the latest partition date."""

    touched: AffectedBuckets
    rejected: int
    newest_day: str


def refresh(
    log: DataFrame,
    collection: Collection,
    batch: Batch | None = None,
    single_file: bool = False,
    time: datetime | None = None,
) -> RefreshCounts:
    """Overwrite the snapshot and quarantine from the latest records, and upsert the valid ones.

    No index entries are deleted. ``time`` is the run timestamp and defaults to now.
    """
    with Scratch(collection.spark) as scratch:
        latest = scratch.stage(_get_latest_records(log, collection))
        stats = _collect_refresh_stats(latest, collection, time)
        counts = _run_writes(
            stats,
            collection,
            lambda: collection.index.upsert(_entries(latest), batch, stats.touched),
            lambda: collection.snapshot.export(
                latest.drop("reason"), batch, single_file
            ),
            lambda: collection.rejected_records.replace(
                _get_rejected_records(latest), batch
            ),
        )
    collection.index.note(newest_day=stats.newest_day)
    return counts


def refresh_incremental(
    log: DataFrame,
    collection: Collection,
    start_date: str | None = None,
    batch: Batch | None = None,
    time: datetime | None = None,
    written_ids: StoredTable | None = None,
) -> RefreshCounts:
    """Upsert from log partitions on or after ``start_date`` (default: the stored high-water mark).

    That date is reprocessed because it may have new records. Earlier partitions are not read, so
    late-arriving records need a full ``refresh``. Upserted ids are written to ``written_ids``.
    """
    index = collection.index
    quarantine = collection.rejected_records
    start_date = start_date or index.notes().get("newest_day", "")
    recent = log.filter(F.col("processed_dt") >= start_date)
    with Scratch(collection.spark) as scratch:
        latest = scratch.stage(_get_latest_records(recent, collection))
        already_quarantined = quarantine.read().select(latest.columns)
        stats = _collect_refresh_stats(latest, collection, time)
        (latest_date,) = recent.agg(_latest_valid_date(time)).first()
        counts = _run_writes(
            stats,
            collection,
            lambda: index.upsert(_entries(latest), batch, stats.touched),
            lambda: quarantine.append(
                _get_rejected_records(latest).subtract(already_quarantined), batch
            ),
        )
        if written_ids:
            written_ids.replace(_entries(latest).select("id"))
    index.note(newest_day=latest_date or start_date)
    return counts


def rebuild_index(
    log: DataFrame, collection: Collection, before: datetime
) -> RefreshCounts:
    """Create or overwrite the index from the records logged earlier than ``before``."""
    before_cutoff = log.filter(F.col("processed_at") < as_utc(before))
    collection.index.note(newest_day="")
    with Scratch(collection.spark) as scratch:
        latest = scratch.stage(_get_latest_records(before_cutoff, collection))
        counts = _run_writes(
            _collect_refresh_stats(latest, collection, before),
            collection,
            lambda: collection.index.replace(_entries(latest)),
            lambda: collection.rejected_records.replace(_get_rejected_records(latest)),
        )
    return counts


def _get_latest_records(log: DataFrame, collection: Collection) -> DataFrame:
    return newest_per_id(log).withColumn(
        "reason", rejection_reason(collection.index.dimension)
    )


def _latest_valid_date(time: datetime | None) -> Column:
    """Return the high-water mark for the next incremental refresh.

    Malformed and future dates are ignored, because they would cause valid partitions to be skipped.
    """
    processed_dt = F.col("processed_dt")
    is_valid = processed_dt.rlike(r"\A\d{4}-\d\d-\d\d\z") & (
        processed_dt <= as_utc(time).date().isoformat()
    )
    # Take the max as a date: on a string, Spark would fall back to sort-based aggregation.
    return F.max(F.when(is_valid, processed_dt.try_cast("date"))).cast("string")


def _collect_refresh_stats(
    latest: DataFrame, collection: Collection, time: datetime | None
) -> _RefreshStats:
    """Collect all refresh statistics in a single column-pruned scan."""
    bucket = F.when(F.col("reason").isNull(), collection.index.bucket()).otherwise(
        _NO_BUCKET
    )
    bucket_stats = (
        latest.groupBy(bucket).agg(F.count("*"), _latest_valid_date(time)).collect()
    )
    bucket_counts = {bucket_id: count for bucket_id, count, _ in bucket_stats}
    rejected_count = bucket_counts.pop(_NO_BUCKET, 0)
    return _RefreshStats(
        bucket_counts,
        rejected_count,
        max((date for _, _, date in bucket_stats if date), default=""),
    )


def _entries(latest: DataFrame) -> DataFrame:
    return latest.filter(F.col("reason").isNull()).select(INDEX_COLUMNS)


def _get_rejected_records(latest: DataFrame) -> DataFrame:
    return latest.filter(F.col("reason").isNotNull()).hint("rebalance")


def _run_writes(
    stats: _RefreshStats, collection: Collection, *writes: Callable[[], object]
) -> RefreshCounts:
    """Run the writes concurrently, then log and return the refresh counts."""
    run_concurrently(collection.spark, *writes)
    total = collection.index.read().count()
    counts = RefreshCounts(sum(stats.touched.values()), stats.rejected, total)
    logger.info("refreshed %s: %s", collection.index.location, counts)
    return counts
