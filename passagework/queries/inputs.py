"""Shared query inputs: the run timestamp, embedding models and stored copies of input tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from passagework.models.embedding import TokenVectorModel
from passagework.operators.search import questions_to_queries
from passagework.plans.concurrency import run_concurrently
from passagework.plans.ingest import IngestSettings
from passagework.sources.collection import Collection
from passagework.sources.scratch import Scratch
from passagework.sources.stored import StoredTable
from passagework.sources.tables import read_spread, read_table

RUN_TIME = datetime(2025, 4, 1, 6, 0, 0, 123456, tzinfo=timezone.utc)

# Embedding dimensions of the two models in the token_vectors table.
DIMENSION = 64
NEXT_DIMENSION = 96


def load_current_model(spark: SparkSession, data_dir: str) -> TokenVectorModel:
    """Load the embedding model used to build the current index."""
    weights = read_table(spark, data_dir, "token_vectors").withColumnRenamed(
        "vector_v1", "vector"
    )
    return TokenVectorModel(weights, DIMENSION)


def load_next_model(spark: SparkSession, data_dir: str) -> TokenVectorModel:
    """Load the next version of the embedding model."""
    weights = read_table(spark, data_dir, "token_vectors").withColumnRenamed(
        "vector_v2", "vector"
    )
    return TokenVectorModel(weights, NEXT_DIMENSION)


def default_settings(spark: SparkSession, data_dir: str) -> IngestSettings:
    return IngestSettings(load_current_model(spark, data_dir))


def embed_standing_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the standing questions with the current model."""
    questions = read_table(spark, data_dir, "questions")
    return questions_to_queries(questions, load_current_model(spark, data_dir))


def read_document_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``path`` of every raw file and parsed item."""
    raw_paths = read_table(spark, data_dir, "source_files").select("path")
    return raw_paths.union(read_table(spark, data_dir, "text_items").select("path"))


def read_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw files from the input buckets with the archive's untagged and scanned files."""
    archive_files = read_spread(spark, data_dir, "layout_files")
    return read_spread(spark, data_dir, "source_files").union(archive_files)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    return Scratch(spark).path(name)


def new_table(spark: SparkSession, name: str, schema: str | None = None) -> StoredTable:
    return StoredTable(spark, new_scratch_path(spark, name), schema)


def new_collection(spark: SparkSession) -> Collection:
    """A collection in which nothing is stored yet."""
    return Collection(spark, new_scratch_path(spark, "collection"), DIMENSION)


def new_seeded_collection(
    spark: SparkSession, data_dir: str, *, log: bool = False, index: bool = False
) -> Collection:
    """Create a collection seeded with a copy of chunk_log, vector_index or both."""
    collection = new_collection(spark)
    copy_tasks = []
    if log:
        copy_tasks.append(
            lambda: collection.log.append(read_table(spark, data_dir, "chunk_log"))
        )
    if index:
        copy_tasks.append(
            lambda: collection.index.replace(
                read_table(spark, data_dir, "vector_index")
            )
        )
    run_concurrently(spark, *copy_tasks)
    return collection
