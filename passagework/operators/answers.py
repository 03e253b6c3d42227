"""Build answer records and compute statistics over the answer history."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagework.functions.text import digest
from passagework.functions.times import to_iso_string, utc_day
from passagework.operators.skew import with_previous_row
from passagework.sources.scratch import stage

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def collect_by_rank(value: Column | str) -> Column:
    """Aggregate ``value`` over a query's hits into an array ordered by rank, nearest first."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct("rank", value.alias("value"))))["value"]


def assemble_answers(
    questions: DataFrame, hits: DataFrame, processed_at: datetime
) -> DataFrame:
    """Return one ``(query_id, processed_at, query, results)`` row per question, even without hits.

    Each result holds the hit's ``text`` and ``similarity``, which is a distance: lower is closer.
    """
    result = F.struct("text", F.col("distance").alias("similarity"))
    results = hits.groupBy("query_id").agg(collect_by_rank(result).alias("results"))
    return questions.join(results, "query_id", "left").select(
        "query_id",
        F.lit(to_iso_string(processed_at)).alias("processed_at"),
        "query",
        F.coalesce("results", F.array()).alias("results"),
    )


def explode_results(answers: DataFrame) -> DataFrame:
    """Explode loaded answers into one row per result. An empty answer keeps one row with rank 0."""
    results = answers.select(
        "*", F.posexplode_outer("results").alias("place", "result")
    )
    rank = F.coalesce(F.col("place") + 1, F.lit(0)).alias("rank")
    return results.select("line_id", rank, "processed_at", "query", "result.*")


def find_changed_answers(answers: DataFrame) -> DataFrame:
    """Return loaded answers whose passages differ from the previous answer to the same question.

    Answers are deduplicated on ``(query, processed_at)``, keeping the lowest ``line_id``.
    """
    passage_hashes = F.transform("results", lambda result: digest(result.text))
    deduped = answers.groupBy("query", "processed_at").agg(
        F.min("line_id").alias("line_id"),
        F.min_by(passage_hashes, "line_id").alias("texts"),
    )
    lagged = with_previous_row(
        stage(deduped), "query", "processed_at", ["processed_at", "texts"]
    )
    current = F.col("texts")
    previous = F.col("previous.texts")
    return lagged.filter(current != previous).select(
        "line_id",
        "query",
        "processed_at",
        F.col("previous.processed_at").alias("previous_at"),
        F.size(F.array_except(F.array_compact(current), previous)).alias("entered"),
        F.size(F.array_except(F.array_compact(previous), current)).alias("dropped"),
        (~F.get(current, 0).eqNullSafe(F.get(previous, 0))).alias("top_changed"),
    )


def distance_quantiles(results: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate distance quantiles per UTC month and rank, with relative error 1 / ``accuracy``."""
    month = F.substring_index(utc_day("processed_at"), "-", 2).alias("month")
    quantiles = F.percentile_approx("similarity", list(_QUANTILES.values()), accuracy)
    monthly_stats = (
        results.filter(F.col("similarity").isNotNull())
        .groupBy(month, "rank")
        .agg(F.count("*").alias("hits"), quantiles.alias("quantiles"))
    )
    quantile_cols = (
        F.col("quantiles")[i].alias(name) for i, name in enumerate(_QUANTILES)
    )
    return monthly_stats.select("month", "rank", "hits", *quantile_cols)


def find_frequent_passages(
    results: DataFrame, min_support: float = 0.002, lanes: int = 16
) -> DataFrame:
    """Find heavy hitters: texts that make up at least the fraction ``min_support`` of results.

    Counts come from single-pass frequent-item sketches, which overestimate by less than
    ``min_support / 4`` of all results, so no text below ``min_support / 2`` is returned. Texts are
    hashed into ``lanes`` buckets so that no single task merges all sketches.
    """
    top_k = math.ceil(2 / min_support)
    max_tracked = math.ceil(12 / min_support)
    sketches = (
        results.filter(F.col("text").isNotNull())
        .groupBy(F.pmod(F.xxhash64("text"), F.lit(lanes)))
        .agg(
            F.expr(f"approx_top_k(text, {top_k}, {max_tracked})").alias("top"),
            F.count("*").alias("lane_hits"),
        )
    )
    # The unpartitioned window is safe because there is only one row per bucket.
    with_total = sketches.withColumn(
        "total_hits", F.sum("lane_hits").over(Window.partitionBy())
    )
    counts = with_total.select(F.inline("top").alias("text", "hits"), "total_hits")
    return counts.filter(F.col("hits") >= 0.75 * min_support * F.col("total_hits"))
