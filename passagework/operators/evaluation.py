"""Evaluate search results against relevance labels and against other searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.operators.answers import collect_by_rank


def evaluate_against_labels(hits: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute recall and reciprocal rank for each request that has hits and a relevant id.

    An id is relevant if any of its ``(request_id, id, relevant)`` labels is true.
    """
    relevant_ids = (
        labels.filter("relevant").select("request_id", "id", "relevant").distinct()
    )
    relevant_counts = relevant_ids.groupBy("request_id").agg(
        F.count("*").alias("relevant_ids")
    )
    hit_stats = (
        hits.join(relevant_ids, ["request_id", "id"], "left")
        .groupBy("request_id")
        .agg(
            F.count("relevant").alias("found"),
            F.min(F.when(F.col("relevant"), F.col("rank"))).alias("first_rank"),
        )
    )
    return relevant_counts.join(hit_stats, "request_id").select(
        "request_id",
        "relevant_ids",
        "found",
        (F.col("found") / F.col("relevant_ids")).alias("recall"),
        F.coalesce(1 / F.col("first_rank"), F.lit(0.0)).alias("reciprocal_rank"),
    )


def compute_hit_overlap(
    queries: DataFrame, old_hits: DataFrame, new_hits: DataFrame
) -> DataFrame:
    """Return each query's old and new ids, their overlap count and whether the top hits match."""
    id_lists = queries.select("query_id")
    for name, hits in (("old_ids", old_hits), ("new_ids", new_hits)):
        ids = hits.groupBy("query_id").agg(collect_by_rank("id").alias(name))
        id_lists = id_lists.join(ids, "query_id", "left").withColumn(
            name, F.coalesce(name, F.array())
        )
    same_top_hit = F.coalesce(F.get("old_ids", 0) == F.get("new_ids", 0), F.lit(False))
    overlap_count = F.size(F.array_intersect("old_ids", "new_ids"))
    return id_lists.withColumns({"shared": overlap_count, "same_top": same_top_hit})


def evaluate_against_exact(
    approximate_hits: DataFrame, exact_hits: DataFrame, *settings: str
) -> DataFrame:
    """Count approximate hits within the maximum exact hit distance, per query and setting."""
    max_distances = exact_hits.groupBy("query_id").agg(
        F.max("distance").alias("exact_distance")
    )
    return (
        approximate_hits.join(max_distances, "query_id")
        .groupBy("query_id", *settings)
        .agg(
            collect_by_rank("id").alias("ids"),
            F.max("exact_distance").alias("exact_distance"),
            F.count_if(F.col("distance") <= F.col("exact_distance"))
            .cast("int")
            .alias("found"),
        )
    )
