"""Reports on load volume over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passagework.functions.text import total_length
from passagework.functions.times import utc_day, utc_hour
from passagework.functions.vectors import is_valid_vector


def hourly_loads(log: DataFrame, dimension: int) -> DataFrame:
    """Records, text, document loads and unusable vectors per UTC hour. Also runs on a stream."""
    records = log.filter(F.col("processed_at").isNotNull())
    return records.groupBy(utc_hour("processed_at").alias("hour_start")).agg(
        F.count("*").alias("records"),
        total_length("chunk").alias("characters"),
        F.count_if(F.col("metadata.chunk_index") == 0).alias("first_chunks"),
        F.count_if(~is_valid_vector("embeddings", dimension)).alias("bad_vectors"),
    )


def summarize_daily_loads(log: DataFrame) -> DataFrame:
    """Return load volume, new id count and cumulative id count per ``processed_dt``."""
    records = log.filter(F.col("processed_dt").isNotNull())
    volume = (
        records.groupBy("processed_dt", "metadata.source")
        .agg(F.count("*").alias("records"), total_length("chunk").alias("characters"))
        .groupBy("processed_dt")
        .agg(
            F.sum("records").alias("records"),
            F.sum("characters").alias("characters"),
            F.count("source").alias("sources"),
        )
    )
    # The set of days collected per id is bounded by the number of log partitions.
    id_counts = (
        records.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("processed_dt")).alias("days"))
        .select(F.posexplode("days").alias("earlier_days", "processed_dt"))
        .groupBy("processed_dt")
        .agg(
            F.count("*").alias("ids"),
            F.count_if(F.col("earlier_days") == 0).alias("new_ids"),
        )
    )
    daily_stats = volume.join(id_counts, "processed_dt", "left").fillna(
        0, ["ids", "new_ids"]
    )
    total_ids = F.sum("new_ids").over(Window.orderBy("processed_dt")).alias("total_ids")
    return daily_stats.select(
        "processed_dt", "records", "characters", "ids", "sources", "new_ids", total_ids
    )


def estimate_distinct(log: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct id, source and text counts per UTC day, per month and overall ("all").

    The log is read once into daily theta sketches, which are merged for the longer periods.
    A sketch keeps the ``2 ** sketch_bits`` smallest hashes: it is exact below that many values,
    has a standard error of ``2 ** (-sketch_bits / 2)`` above, and ignores order and duplicates.
    """
    sketch_columns = {"ids": "id", "sources": "metadata.source", "texts": "chunk"}
    # Hash the values first because sketches skip empty strings.
    sketches = (
        F.theta_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), sketch_bits
        ).alias(name)
        for name, column in sketch_columns.items()
    )
    daily_sketches = (
        log.filter(F.col("processed_at").isNotNull())
        .groupBy(utc_day("processed_at").alias("day"))
        .agg(F.count("*").alias("records"), *sketches)
    )
    periods = F.array("day", F.substring_index("day", "-", 2), F.lit("all"))
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, sketch_bits)).alias(name)
        for name in sketch_columns
    )
    by_period = daily_sketches.withColumn("period", F.explode(periods)).groupBy(
        "period"
    )
    return by_period.agg(F.sum("records").alias("records"), *estimates)
