"""Relevance model: predicts the probability that a passage is judged relevant to a request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.text import tokens
from passagework.functions.vectors import dot, norm
from passagework.models import classifier
from passagework.operators.requests import rename_to_request_id, requests_to_queries
from passagework.operators.skew import salted_join
from passagework.sources.scratch import stage

_FOLDS = 5


def with_features(
    pairs: DataFrame, requests: DataFrame, index: DataFrame, dimension: int
) -> DataFrame:
    """Add a ``features`` column to distinct ``(request_id, id)`` pairs.

    The features are cosine similarity, the fraction of query tokens found in the passage, whether
    the request's source matches the passage's document, and log passage length. Pairs without an
    index entry or a valid request vector are dropped.
    """
    queries = rename_to_request_id(
        requests_to_queries(requests, dimension, "query", "source")
    )
    entries = index.select(
        "id", "chunk", "embeddings", F.col("metadata.source").alias("document")
    )
    with_request = salted_join(pairs, queries, "request_id", spread_by=["id"])
    joined = salted_join(
        with_request, entries, "id", spread_by=["request_id"], counted=pairs
    )

    query_tokens = F.array_distinct(tokens("query"))
    overlap_count = F.array_size(F.array_intersect(query_tokens, tokens("chunk")))
    features = [
        F.try_divide(dot("vector", "embeddings"), norm("vector") * norm("embeddings")),
        F.try_divide(overlap_count, F.array_size(query_tokens)),
        (F.col("source") == F.col("document")).cast("double"),
        F.log1p(F.length("chunk")),
    ]
    feature_vector = F.array(*(F.coalesce(feature, F.lit(0.0)) for feature in features))
    return joined.select(*pairs.columns, feature_vector.alias("features"))


def train(
    labels: DataFrame,
    requests: DataFrame,
    index: DataFrame,
    dimension: int,
    location: str,
) -> classifier.TrainingResult:
    """Train on ``(request_id, id, relevant)`` labels, holding out every fifth request.

    A pair is relevant if any of its labels is positive. Predictions are ``(request_id, id,
    relevant, probability)`` rows for the held-out pairs.
    """
    valid_labels = labels.filter(F.col("relevant").isNotNull())
    pairs = valid_labels.groupBy("request_id", "id").agg(
        F.bool_or("relevant").alias("target")
    )
    examples = with_features(pairs, requests, index, dimension)
    is_held_out = F.pmod("request_id", F.lit(_FOLDS)) == 0
    result = classifier.train(
        stage(examples.withColumn("held_out", is_held_out)), location
    )
    relevant = F.col("target").alias("relevant")
    predictions = result.predictions.select("request_id", "id", relevant, "probability")
    return classifier.TrainingResult(predictions, result.quality)
