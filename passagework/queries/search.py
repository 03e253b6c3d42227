"""Exact nearest-neighbour search queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.models.embedding import HashingModel
from passagework.operators import chunking, search
from passagework.operators.evaluation import evaluate_against_labels
from passagework.operators.requests import rename_to_request_id, requests_to_queries
from passagework.plans import answering
from passagework.queries.inputs import DIMENSION, new_table, embed_standing_questions
from passagework.sources.scratch import Scratch
from passagework.sources.tables import read_spread, read_table

DISTANCE_THRESHOLD = 0.4


def knn_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest chunks for each standing question."""
    return search.search_passages(*_load_queries_and_index(spark, data_dir))


def search_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest chunks for each question by cosine distance."""
    return search.search_passages_cosine(*_load_queries_and_index(spark, data_dir))


def search_within_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all chunks within ``DISTANCE_THRESHOLD`` of each question."""
    return search.search_passages_within_radius(
        *_load_queries_and_index(spark, data_dir), DISTANCE_THRESHOLD
    )


def search_each_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest chunks per document for each question."""
    return search.search_passages_per_document(
        *_load_queries_and_index(spark, data_dir)
    )


def search_top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-matching documents for each question."""
    return search.documents(*_load_queries_and_index(spark, data_dir))


def search_distinct_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three hits per question, deduplicated by text so boilerplate cannot dominate."""
    return search.search_passages_distinct(*_load_queries_and_index(spark, data_dir))


def search_diverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three diverse chunks per question using maximal marginal relevance (MMR)."""
    return search.search_passages_mmr(*_load_queries_and_index(spark, data_dir))


def search_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit with its preceding and following chunks."""
    return search.search_passages_with_context(
        *_load_queries_and_index(spark, data_dir)
    )


def knn_bulk_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest chunks for each request that has no source filter."""
    requests, index = _load_requests_and_index(spark, data_dir)
    quarantine = new_table(spark, "quarantine")
    return answering.search_unscoped_requests(requests, index, DIMENSION, quarantine)


def search_scoped_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest chunks within each request's source document."""
    requests, index = _load_requests_and_index(spark, data_dir)
    quarantine = new_table(spark, "quarantine")
    return answering.search_requests_by_source(
        requests, index, DIMENSION, quarantine, Scratch(spark)
    )


def retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate document-scoped hits against human relevance labels."""
    requests, index = _load_requests_and_index(spark, data_dir)
    queries = requests_to_queries(requests, DIMENSION, "source")
    hits = search.search_passages_in_source(queries, index, with_text=False)
    return evaluate_against_labels(
        rename_to_request_id(hits), read_table(spark, data_dir, "hit_labels")
    )


def search_text_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk, feature-hash and search a text table in one pass, with no stored index or weights."""
    model = HashingModel(DIMENSION)
    documents = read_spread(spark, data_dir, "documents").select(
        F.format_string("doc_%d.txt", "doc_id").alias("source"),
        F.split("text", "\n").alias("body"),
    )
    chunks = chunking.chunk_documents(documents).filter(F.col("chunk").isNotNull())
    chunks_with_ids = chunks.withColumn(
        "id", chunking.chunk_id(F.col("source"), F.col("chunk_index"))
    )
    questions = read_table(spark, data_dir, "benchmark").select(
        F.col("item_id").alias("query_id"), F.col("text").alias("query")
    )
    index = model.embed(chunks_with_ids, "chunk", "embeddings")
    hits = search.search_passages(search.questions_to_queries(questions, model), index)
    return hits.withColumnRenamed("query_id", "item_id")


def _load_queries_and_index(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return embed_standing_questions(spark, data_dir), read_table(
        spark, data_dir, "vector_index"
    )


def _load_requests_and_index(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    requests = read_table(spark, data_dir, "search_requests")
    return requests, read_table(spark, data_dir, "vector_index")
