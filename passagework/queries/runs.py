"""Ingestion runs and the end-to-end pipeline."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.models import body_text
from passagework.operators.extraction import pages_to_document_items
from passagework.operators.layout import build_ocr_readers
from passagework.operators.records import flatten
from passagework.plans import ingest
from passagework.plans.run import run
from passagework.queries.inputs import (
    RUN_TIME,
    read_all_files,
    new_seeded_collection,
    default_settings,
    new_collection,
    new_table,
)
from passagework.sources.collection import Collection
from passagework.sources.scratch import Scratch, stage
from passagework.sources.tables import read_spread, read_table


def ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk and embed the raw files, append the records to the log, and return them."""
    files = read_spread(spark, data_dir, "source_files")
    return _ingest_and_flatten(files, default_settings(spark, data_dir))


def ingest_untagged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``ingest_files``, but also ingest the archive's untagged and scanned PDFs."""
    ocr_readers = build_ocr_readers(read_table(spark, data_dir, "scan_glyphs"))
    settings = replace(default_settings(spark, data_dir), line_readers=ocr_readers)
    return _ingest_and_flatten(read_all_files(spark, data_dir), settings)


def ingest_parsed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk and embed the parsed documents, append the records to the log, and return them."""
    items = read_table(spark, data_dir, "text_items")
    settings = default_settings(spark, data_dir)
    records = ingest.load_items(
        items, new_collection(spark), settings, Scratch(spark), RUN_TIME
    )
    return flatten(records)


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk and embed web page paragraphs, append the records to the log, and return them."""
    scratch = Scratch(spark)
    settings = default_settings(spark, data_dir)
    items = scratch.stage(
        pages_to_document_items(read_spread(spark, data_dir, "pages"))
    )
    return flatten(
        ingest.load_items(items, new_collection(spark), settings, scratch, RUN_TIME)
    )


def ingest_with_guessed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``ingest_parsed_items``, but include unlabelled items classified as body text."""
    scratch = Scratch(spark)
    settings = default_settings(spark, data_dir)
    items = read_table(spark, data_dir, "text_items")
    model_path = scratch.path("model")
    body_text.train(items, model_path)
    labelled = (
        body_text.fill_labels(items, model_path) if scratch.exists("model") else items
    )
    return flatten(
        ingest.load_items(labelled, new_collection(spark), settings, scratch, RUN_TIME)
    )


def ingest_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only new and modified files, and return the status of every file."""
    return ingest.load_changed_files(
        read_spread(spark, data_dir, "source_files"),
        new_seeded_collection(spark, data_dir, log=True),
        default_settings(spark, data_dir),
        Scratch(spark),
        RUN_TIME,
    )


def ingest_requested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queued ingest requests and return the status of each."""
    return ingest.load_requested_files(
        read_table(spark, data_dir, "ingest_requests"),
        read_spread(spark, data_dir, "source_files"),
        new_collection(spark),
        new_table(spark, "failed_requests"),
        default_settings(spark, data_dir),
        Scratch(spark),
    )


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files, refresh the snapshot and index, and return the top 3 hits per question."""
    collection = new_seeded_collection(spark, data_dir, log=True, index=True)
    report = _build_full_job(data_dir, collection)(RUN_TIME)
    question_hits = read_table(spark, data_dir, "questions").join(
        report.hits, "query_id"
    )
    similarity = F.col("distance").alias("similarity")
    return question_hits.select("query_id", "query", "rank", "id", "text", similarity)


def full_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and resume the pipeline twice, then return the log and index state for each id."""
    collection = new_seeded_collection(spark, data_dir, log=True, index=True)
    run_job = _build_full_job(data_dir, collection)
    run_job(RUN_TIME, stop_after="log")
    run_job(RUN_TIME, stop_after="index")
    run_job(RUN_TIME)

    log_counts = (
        collection.log.read()
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count("*").alias("log_rows"),
            F.count_if(F.col("processed_at") == RUN_TIME).alias("run_rows"),
        )
    )
    index_entries = collection.index.read().select(
        "id", F.lit(True).alias("in_index"), "chunk"
    )
    fill_values = {"log_rows": 0, "run_rows": 0, "in_index": False}
    return log_counts.join(index_entries, "id", "full").fillna(fill_values)


def full_run_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on an empty collection and again a day later; return row counts per run."""
    collection = new_collection(spark)
    run_job = _build_full_job(data_dir, collection)

    def run_and_count(run_number: int) -> DataFrame:
        run_time = RUN_TIME + timedelta(days=run_number - 1)
        report = run_job(run_time)
        snapshot_counts = collection.snapshot.read().agg(
            F.count("*").alias("snapshot_rows"),
            F.count_if(F.col("processed_at") == run_time).alias("fresh_rows"),
        )
        return snapshot_counts.select(
            F.lit(run_number).alias("run"),
            F.lit(report.appended).cast("bigint").alias("appended"),
            collection.log.read().agg(F.count("*")).scalar().alias("log_rows"),
            "snapshot_rows",
            "fresh_rows",
            F.lit(report.refreshed.upserted).cast("bigint").alias("upserted"),
            F.lit(report.refreshed.total).cast("bigint").alias("index_entries"),
            collection.answers.read().agg(F.count("*")).scalar().alias("answers"),
        )

    return stage(run_and_count(1)).union(run_and_count(2))


def _ingest_and_flatten(files: DataFrame, settings: ingest.IngestSettings) -> DataFrame:
    collection = new_collection(files.sparkSession)
    scratch = Scratch(files.sparkSession)
    records = ingest.load_files(
        files, collection, settings, scratch, RUN_TIME, with_vectors=True
    )
    return flatten(records)


def _build_full_job(data_dir: str, collection: Collection) -> partial:
    """Bind the pipeline to the raw files and standing questions; the result takes a run time."""
    spark = collection.spark
    return partial(
        run,
        read_spread(spark, data_dir, "source_files"),
        read_table(spark, data_dir, "questions"),
        collection.locations,
        default_settings(spark, data_dir),
    )
