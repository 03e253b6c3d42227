"""Search requests: questions with a precomputed embedding and an optional document filter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.vectors import is_valid_vector


def requests_to_queries(
    requests: DataFrame, dimension: int, *passthrough_columns: str
) -> DataFrame:
    """Convert requests with a valid vector to queries, deduplicating redelivered requests."""
    valid_requests = requests.filter(is_valid_vector("query_embedding", dimension))
    queries = valid_requests.select(
        F.col("request_id").alias("query_id"),
        F.col("query_embedding").alias("vector"),
        *passthrough_columns
    )
    return queries.dropDuplicates(["query_id"])


def get_invalid_requests(requests: DataFrame, dimension: int) -> DataFrame:
    """Return deduplicated requests with an invalid vector, with ``reason`` set to "bad_vector"."""
    invalid_requests = requests.filter(~is_valid_vector("query_embedding", dimension))
    return invalid_requests.dropDuplicates(["request_id"]).withColumn(
        "reason", F.lit("bad_vector")
    )


def rename_to_request_id(hits: DataFrame) -> DataFrame:
    """Rename ``query_id`` to ``request_id`` to match the request schema."""
    return hits.withColumnRenamed("query_id", "request_id")
