"""Refreshing, maintaining and reporting on the vector index."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.operators import index_reports
from passagework.operators.records import flatten
from passagework.plans import index_upkeep, refresh
from passagework.queries.inputs import (
    DIMENSION,
    RUN_TIME,
    new_seeded_collection,
    read_document_paths,
    new_collection,
    new_table,
)
from passagework.sources.tables import read_spread, read_table

LAST_REFRESH_DAY = "2025-03-15"
BACKFILL_START = datetime(2025, 2, 17, tzinfo=timezone.utc)


def refresh_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index after a full refresh from the log."""
    collection = new_seeded_collection(spark, data_dir, index=True)
    refresh.refresh(read_table(spark, data_dir, "chunk_log"), collection)
    return flatten(collection.index.read())


def refresh_index_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index after an incremental refresh, with upserted entries flagged."""
    collection = new_seeded_collection(spark, data_dir, index=True)
    log = read_table(spark, data_dir, "chunk_log")
    ids_table = new_table(spark, "written_ids")
    refresh.refresh_incremental(
        log, collection, LAST_REFRESH_DAY, time=RUN_TIME, written_ids=ids_table
    )
    upserted_ids = ids_table.read().withColumn("upserted", F.lit(True))
    return (
        flatten(collection.index.read())
        .join(upserted_ids, "id", "left")
        .fillna({"upserted": False})
    )


def index_rebuild_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new index from the log records processed before the backfill."""
    collection = new_collection(spark)
    refresh.rebuild_index(
        read_table(spark, data_dir, "chunk_log"), collection, BACKFILL_START
    )
    return flatten(collection.index.read())


def index_prune_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and return the stale trailing chunks of documents that have become shorter."""
    index = new_seeded_collection(spark, data_dir, index=True).index
    return index_upkeep.prune(index, read_table(spark, data_dir, "chunk_log")).entries


def index_remove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and return the entries of documents that were withdrawn and not re-ingested."""
    index = new_seeded_collection(spark, data_dir, index=True).index
    log, withdrawals = (
        read_table(spark, data_dir, name) for name in ("chunk_log", "withdrawals")
    )
    return index_upkeep.remove_documents(index, log, withdrawals).entries


def restore_index_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new index from the valid lines of exported snapshots."""
    index = new_collection(spark).index
    lines = read_spread(spark, data_dir, "snapshot_lines")
    index_upkeep.restore_index(lines, index, new_table(spark, "damaged_lines"))
    return flatten(index.read())


def index_upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records a refresh would insert, update, leave unchanged and reject."""
    index = read_table(spark, data_dir, "vector_index")
    return index_reports.count_refresh_changes(
        index, read_table(spark, data_dir, "chunk_log"), DIMENSION
    )


def index_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the index against the log and return the mismatched ids."""
    index = read_table(spark, data_dir, "vector_index")
    return index_reports.find_mismatches(
        index, read_table(spark, data_dir, "chunk_log"), DIMENSION
    )


def document_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document as searchable, not indexed, not ingested or missing its file."""
    return index_reports.compute_document_coverage(
        read_document_paths(spark, data_dir),
        read_table(spark, data_dir, "chunk_log"),
        read_table(spark, data_dir, "vector_index"),
    )


def index_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each indexed document's size, missing chunks and unnormalized vectors."""
    return index_reports.summarize_indexed_documents(
        read_table(spark, data_dir, "vector_index")
    )
