"""Training models on the corpus and on user feedback."""

from pyspark.sql import DataFrame, SparkSession

from passagework.models import body_text, relevance
from passagework.models.word_vectors import learn_word_vectors
from passagework.queries.inputs import DIMENSION, new_scratch_path, new_table
from passagework.sources.tables import read_spread, read_table


def body_item_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a body text classifier and return predictions for held-out and unlabelled items."""
    items = read_spread(spark, data_dir, "text_items")
    return body_text.train(items, new_scratch_path(spark, "model")).predictions


def relevance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on user relevance labels and predict each held-out pair's relevance probability."""
    training_result = relevance.train(
        read_table(spark, data_dir, "hit_labels"),
        read_table(spark, data_dir, "search_requests"),
        read_table(spark, data_dir, "vector_index"),
        DIMENSION,
        new_scratch_path(spark, "model"),
    )
    return training_result.predictions


def corpus_embedding_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word vectors on the indexed texts and store them as ``(token, chunks, vector)``."""
    weights = new_table(spark, "word_vectors")
    index = read_table(spark, data_dir, "vector_index")
    weights.replace(learn_word_vectors(index, "chunk", DIMENSION))
    return weights.read()
