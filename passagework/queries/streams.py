"""Streaming queries. Each replays a full table in micro-batches, with a restart in between."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from passagework import schemas
from passagework.operators.records import flatten
from passagework.plans.approximate import CellIndex
from passagework.queries.inputs import (
    DIMENSION,
    new_seeded_collection,
    default_settings,
    new_collection,
    new_scratch_path,
    new_table,
    embed_standing_questions,
)
from passagework.sources.tables import read_spread, read_table
from passagework.streaming import loading, monitoring, searching
from passagework.streaming.replay import replay


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw files through ingestion and return the chunk log."""
    collection = new_collection(spark)
    settings = default_settings(spark, data_dir)
    job = partial(
        loading.start_file_ingestion, collection=collection, settings=settings
    )
    replay(read_spread(spark, data_dir, "source_files"), job)
    return flatten(collection.log.read())


def stream_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all log records as upserts and return the resulting index."""
    collection = new_seeded_collection(spark, data_dir, index=True)
    job = partial(loading.start_index_upserts, collection=collection)
    replay(read_table(spark, data_dir, "chunk_log"), job)
    return flatten(collection.index.read())


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all search requests and return the stored hits."""
    cell_index = CellIndex(spark, new_scratch_path(spark, "cells"), DIMENSION)
    searcher = searching.RequestSearcher(
        read_table(spark, data_dir, "vector_index"), cell_index
    )
    outputs = searching.RequestOutputs.under(spark, new_scratch_path(spark, "requests"))
    job = partial(
        searching.answer_streaming_requests, searcher=searcher, outputs=outputs
    )
    replay(read_table(spark, data_dir, "search_requests"), job)
    return outputs.hits.read()


def stream_standing_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all index entries and return the top passages for each standing question."""
    best_hits = new_table(spark, "best_hits", schemas.HITS)
    job = partial(
        searching.track_top_k_matches,
        queries=embed_standing_questions(spark, data_dir),
        best=best_hits,
    )
    replay(read_table(spark, data_dir, "vector_index"), job)
    return best_hits.read()


def stream_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all log records and return the hourly load counts."""
    counts = new_table(spark, "hourly_loads", schemas.HOURLY_LOADS)
    job = partial(monitoring.count_hourly_loads, counts=counts, dimension=DIMENSION)
    replay(read_table(spark, data_dir, "chunk_log"), job)
    return counts.read()


def stream_run_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all log records and return each document's sessionized ingest runs."""
    runs = monitoring.RunTable(spark, new_scratch_path(spark, "runs"))
    replay(
        read_table(spark, data_dir, "chunk_log"),
        partial(monitoring.track_runs, runs=runs),
    )
    return runs.read().drop("day")
