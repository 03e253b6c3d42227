"""Streaming ingestion into the log and the index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passagework.operators.records import (
    INDEX_COLUMNS,
    filter_indexable,
    newest_per_id,
    filter_non_indexable,
)
from passagework.operators.skew import bloom_filter_num_words, bloom_prefilter
from passagework.plans.concurrency import run_concurrently
from passagework.plans.ingest import IngestSettings, load_files
from passagework.sources.collection import Collection
from passagework.sources.scratch import Scratch, stage
from passagework.sources.stored import Batch, KeyedTable, AffectedBuckets
from passagework.streaming.batches import (
    Progress,
    get_or_compute_batch_changes,
    start_foreach_batch,
)

_VERSIONS_SCHEMA = "id string, processed_at timestamp, processed_dt string"


def start_file_ingestion(
    files: DataFrame,
    progress: Progress,
    collection: Collection,
    settings: IngestSettings,
) -> StreamingQuery:
    """Log each file exactly once, with ``modified_at`` as event time, however late it arrives."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not collection.log.holds(batch):
            with Scratch(collection.spark) as scratch:
                load_files(
                    batch_df, collection, settings, scratch, F.col("modified_at"), batch
                )

    return start_foreach_batch(files, write_batch, progress)


def start_index_upserts(
    records: DataFrame, progress: Progress, collection: Collection
) -> StreamingQuery:
    """Upsert the latest valid record for each ID and quarantine invalid records.

    The query is stateless. A versions table in the checkpoint directory tracks the timestamp of
    each entry written, so a stale, late-arriving record never overwrites a newer one. Each batch
    reads and rewrites only its documents' buckets. Timestamps are compared first to avoid
    shuffling the text and vectors of stale records; full entries are fetched only to break ties.
    """
    index, spark = collection.index, collection.spark
    location = f"{progress.checkpoint}/versions"
    versions = KeyedTable(
        spark,
        location,
        _VERSIONS_SCHEMA,
        key="id",
        locality=index.locality,
        buckets=index.buckets(),
    )

    def get_affected_buckets(
        keys: DataFrame,
    ) -> tuple[AffectedBuckets, AffectedBuckets]:
        """Return the keys' index and version buckets, computed once if bucket counts match."""
        index_buckets = index.touched(keys)
        same_bucketing = versions.buckets() == index.buckets()
        return index_buckets, (
            index_buckets if same_bucketing else versions.touched(keys)
        )

    def drop_stale(
        timestamps: DataFrame,
        index_buckets: AffectedBuckets,
        version_buckets: AffectedBuckets,
    ) -> DataFrame:
        """Drop timestamps older than the stored version and flag ties. Null counts as oldest."""
        entries = index.lookup(timestamps, index_buckets, exact=False)
        indexed = versions.lookup(timestamps, version_buckets, exact=False).join(
            entries, "id", "left_semi"
        )
        current = indexed.select(
            "id", F.struct("processed_at", "processed_dt").alias("standing")
        )
        incoming_ts = F.col("processed_at")
        current_ts = F.col("standing.processed_at")
        return (
            timestamps.join(current, "id", "left")
            .filter(incoming_ts.eqNullSafe(F.greatest(incoming_ts, current_ts)))
            .withColumn(
                "tied",
                F.col("standing").isNotNull() & incoming_ts.eqNullSafe(current_ts),
            )
        )

    def compute_upserts(batch_df: DataFrame) -> DataFrame:
        valid = filter_indexable(batch_df, index.dimension)
        incoming = stage(
            valid.groupBy("id").agg(F.max("processed_at").alias("processed_at"))
        )
        index_buckets, version_buckets = get_affected_buckets(incoming)
        scratch = Scratch(batch_df.sparkSession)
        timestamps = scratch.stage_by(
            drop_stale(incoming, index_buckets, version_buckets), "tied"
        )
        candidates = bloom_prefilter(
            valid,
            timestamps,
            ["id", "processed_at"],
            bloom_filter_num_words(sum(index_buckets.values())),
        )
        tied = timestamps.filter("tied").select("id", "standing.*")
        latest = newest_per_id(
            candidates.unionByName(tied.join(index.lookup(tied, exact=False), "id"))
        )
        # Drop stale records that passed the Bloom filter as false positives. Use an inner join, as
        # Spark would push a semi-join below the window, adding a shuffle.
        return latest.join(timestamps.select("id"), "id")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        upserts = get_or_compute_batch_changes(
            spark, progress, batch, lambda: compute_upserts(batch_df)
        )
        timestamps = upserts.select("id", "processed_at", "processed_dt")
        index_buckets, version_buckets = get_affected_buckets(upserts)
        rejected = filter_non_indexable(batch_df, index.dimension)
        run_concurrently(
            spark,
            lambda: index.upsert(upserts.select(INDEX_COLUMNS), batch, index_buckets),
            lambda: versions.upsert(timestamps, batch, version_buckets),
            lambda: collection.rejected_records.append(rejected, batch),
        )

    return start_foreach_batch(records, write_batch, progress)
