"""Embedding questions and chunks, and migrating to a new model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from passagework.models.neural import BatchedModel, onnx_encoder, onnx_model
from passagework.operators import chunking, search
from passagework.operators.evaluation import compute_hit_overlap
from passagework.operators.records import flatten
from passagework.operators.reembedding import embed_or_reuse, reembed_entries
from passagework.plans.index_upkeep import migrate_index
from passagework.queries.inputs import (
    DIMENSION,
    load_current_model,
    new_scratch_path,
    new_table,
    load_next_model,
    embed_standing_questions,
)
from passagework.sources.collection import VectorIndex
from passagework.sources.tables import read_spread, read_table


def embed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding of each standing question."""
    questions = read_table(spark, data_dir, "questions")
    embedded = load_current_model(spark, data_dir).embed(
        questions, "query", "embedding"
    )
    return embedded.select("query_id", "embedding")


def embed_with_neural_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the parsed documents' chunks with a neural encoder, using bounded batches and retries.

    Set ``spark.passagework.onnx.folder`` and ``spark.passagework.onnx.dimension`` to override the
    ONNX model stored in the encoder_files table.
    """
    if model_dir := spark.conf.get("spark.passagework.onnx.folder", None):
        dimension = int(spark.conf.get("spark.passagework.onnx.dimension"))
        model = BatchedModel(partial(onnx_encoder, model_dir), dimension)
    else:
        model = onnx_model(read_table(spark, data_dir, "encoder_files"), DIMENSION)
    chunks = chunking.add_chunk_metadata(
        chunking.chunk_items(read_table(spark, data_dir, "text_items"))
    )
    embedded = model.embed(chunks, "chunk", "embeddings")
    return embedded.select("path", "metadata.chunk_index", "id", "embeddings")


def embed_changed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the parsed documents' chunks, reusing embeddings for text that is already indexed."""
    chunks = chunking.chunk_items(read_table(spark, data_dir, "text_items"))
    index = read_table(spark, data_dir, "vector_index")
    embedded = chunking.add_chunk_metadata(
        embed_or_reuse(chunks, index, load_current_model(spark, data_dir))
    )
    return embedded.select("path", "metadata.chunk_index", "id", "reused", "embeddings")


def reembed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new index by re-embedding the stored texts with the next model."""
    model = load_next_model(spark, data_dir)
    new_index = VectorIndex(spark, new_scratch_path(spark, "index"), model.dimension)
    migrate_index(
        read_spread(spark, data_dir, "vector_index"),
        model,
        new_index,
        new_table(spark, "set_aside"),
    )
    return flatten(new_index.read())


def model_change_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each question's search hits between the current and next models."""
    index = read_table(spark, data_dir, "vector_index")
    model = load_next_model(spark, data_dir)
    new_index = reembed_entries(read_spread(spark, data_dir, "vector_index"), model)
    new_queries = search.questions_to_queries(
        read_table(spark, data_dir, "questions"), model
    )
    old_hits = search.search_passages(
        embed_standing_questions(spark, data_dir), index, with_text=False
    )
    new_hits = search.search_passages(new_queries, new_index, with_text=False)
    return compute_hit_overlap(new_queries, old_hits, new_hits)
