"""Storing, maintaining and reporting on the chunk log."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework import schemas
from passagework.operators import history, load_reports
from passagework.operators.records import flatten, newest_per_id
from passagework.plans import log_upkeep, publishing
from passagework.queries.inputs import (
    DIMENSION,
    RUN_TIME,
    new_seeded_collection,
    load_current_model,
    new_scratch_path,
    new_table,
)
from passagework.sources.collection import ChunkLog, SnapshotExport
from passagework.sources.tables import read_table

BACKFILL_NOON = datetime(2025, 2, 17, 12, tzinfo=timezone.utc)
START_OF_MARCH = datetime(2025, 3, 1, tzinfo=timezone.utc)


def log_append_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two batches that share a date partition to a new log, then read it back."""
    records = read_table(spark, data_dir, "chunk_log")
    is_before_cutoff = F.coalesce(F.col("processed_at") < BACKFILL_NOON, F.lit(False))
    log = ChunkLog(spark, new_scratch_path(spark, "log"))
    log.append(records.filter(is_before_cutoff))
    log.append(records.filter(~is_before_cutoff))
    return flatten(log.read())


def latest_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each chunk id."""
    return flatten(newest_per_id(read_table(spark, data_dir, "chunk_log")))


def snapshot_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest records as JSON Lines, overwrite the export, then read it back."""
    latest_records = newest_per_id(read_table(spark, data_dir, "chunk_log"))
    snapshot = SnapshotExport(spark, new_scratch_path(spark, "snapshot"))
    snapshot.export(latest_records)
    snapshot.export(latest_records)
    return flatten(snapshot.read())


def log_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records into clean and quarantine tables, and return the rule violations."""
    clean = new_table(spark, "clean")
    quarantine = new_table(spark, "quarantine")
    records = read_table(spark, data_dir, "chunk_log")
    return log_upkeep.validate_records(records, clean, quarantine, DIMENSION)


def log_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log: deduplicate it and drop superseded records from before March."""
    log = new_seeded_collection(spark, data_dir, log=True).log
    log_upkeep.compact(log, START_OF_MARCH)
    return flatten(log.read())


def log_repair_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move records to their correct date partition and count the moves per partition."""
    return log_upkeep.repair_date_partitions(
        new_seeded_collection(spark, data_dir, log=True).log
    )


def log_erase_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge each withdrawn document from the log and snapshot; count its deleted and retained rows."""
    collection = new_seeded_collection(spark, data_dir, log=True)
    withdrawals = read_table(spark, data_dir, "withdrawals")
    return log_upkeep.erase_documents(collection.log, collection.snapshot, withdrawals)


def publish_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two batches, then read the three output paths directly and summarize each by date."""
    root = new_scratch_path(spark, "published")
    model = load_current_model(spark, data_dir)
    tables = ("chunk_log", "questions", "vector_index")
    records, questions, index = (read_table(spark, data_dir, name) for name in tables)
    is_before_cutoff = F.coalesce(F.col("processed_at") < START_OF_MARCH, F.lit(False))
    publication = publishing.Publication(spark, root)
    for batch_filter, run_time in (
        (is_before_cutoff, RUN_TIME - timedelta(days=1)),
        (~is_before_cutoff, RUN_TIME),
    ):
        publication.publish_records(records.filter(batch_filter))
        publication.publish_answers(questions, index, model, run_time)

    def summarize_output(
        output_name: str, df: DataFrame, date_col: Column, text_col: str
    ) -> DataFrame:
        return df.groupBy(
            F.lit(output_name).alias("output"), date_col.alias("processed_dt")
        ).agg(
            F.count("*").alias("records"),
            F.sum(F.coalesce(F.length(text_col), F.lit(0))).alias("characters"),
        )

    log = spark.read.schema(schemas.LOG).parquet(f"{root}/{publishing.LOG_FOLDER}")
    snapshot = spark.read.json(f"{root}/{publishing.SNAPSHOT_FOLDER}", schemas.SNAPSHOT)
    answers = spark.read.json(f"{root}/{publishing.ANSWERS_FILE}", schemas.ANSWERS)
    return (
        summarize_output("log", log, F.col("processed_dt"), "chunk")
        .union(summarize_output("snapshot", snapshot, F.col("processed_dt"), "chunk"))
        .union(
            summarize_output(
                "answers", answers, F.substring_index("processed_at", "T", 1), "query"
            )
        )
    )


def chunk_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text version history of each chunk id, with validity intervals."""
    return history.build_text_versions(read_table(spark, data_dir, "chunk_log"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks added or changed in text, vector or metadata since the start of March."""
    return history.get_changes_since(
        read_table(spark, data_dir, "chunk_log"), START_OF_MARCH
    )


def daily_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily load volume and cumulative corpus growth."""
    return load_reports.summarize_daily_loads(read_table(spark, data_dir, "chunk_log"))


def log_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of ids, documents and texts per day, per month and overall."""
    return load_reports.estimate_distinct(read_table(spark, data_dir, "chunk_log"))
