"""Derive chunk and document history from the log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passagework.functions.text import digest
from passagework.functions.times import MICROSECOND, as_utc, period_start, utc_day
from passagework.operators.records import (
    LOG_COLUMNS,
    change_type,
    unpack_recency_struct,
    newest_per_id,
    recency,
)
from passagework.operators.skew import with_time_ranges

# Records have no run id, so a document's records at most this far apart count as one run.
RUN_GAP = timedelta(seconds=60)


def drop_superseded_records(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep distinct records from ``cutoff`` onwards, plus each id's latest regardless of age."""
    is_recent = F.coalesce(F.col("processed_at") >= as_utc(cutoff), F.lit(False))
    retained_old_records = newest_per_id(log).filter(~is_recent)
    return (
        log.filter(is_recent)
        .distinct()
        .unionByName(retained_old_records)
        .select(LOG_COLUMNS)
    )


def get_changes_since(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ids whose latest record differs in content from their latest before ``cutoff``.

    ``change`` is "added", "text", "vector" or "metadata". Both states come from one aggregation.
    """
    recency_before_cutoff = F.when(
        F.col("processed_at") < as_utc(cutoff), F.col("recency")
    )
    states = (
        log.filter(F.col("id").isNotNull())
        .withColumn("recency", recency())
        .groupBy("id")
        .agg(F.min(recency_before_cutoff).alias("old"), F.min("recency").alias("new"))
        .select(
            "id",
            unpack_recency_struct("old").alias("old"),
            unpack_recency_struct("new").alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    changes = states.select(
        "id",
        F.when(old.processed_at.isNull(), "added")
        .otherwise(change_type(old, new))
        .alias("change"),
        old.chunk.alias("old_chunk"),
        new.chunk.alias("new_chunk"),
        new.processed_at.alias("processed_at"),
    )
    return changes.filter(F.col("change").isNotNull())


def build_text_versions(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per id and text version, and its validity period.

    Consecutive loads with the same text form one version. Loads are compared within time ranges,
    which are linked through one summary row each, so no task has to hold an id's entire history.
    """
    records = log.filter(F.col("id").isNotNull() & F.col("processed_at").isNotNull())
    loads = records.groupBy("id", "processed_at").agg(F.min("chunk").alias("chunk"))
    range_window = Window.partitionBy("id", "time_range").orderBy("processed_at")
    text_changed = ~F.col("chunk").eqNullSafe(F.lag("chunk").over(range_window))
    flagged_loads = (
        with_time_ranges(loads, "processed_at", measured=records)
        .withColumn("changed", text_changed & (F.row_number().over(range_window) > 1))
        .withColumn("next_at", F.lead("processed_at").over(range_window))
        .withColumn("changes", F.count_if("changed").over(range_window))
    )
    version = (F.col("first_version") + F.col("changes")).cast("int").alias("version")
    return (
        flagged_loads.join(_link_time_ranges(flagged_loads), ["id", "time_range"])
        .groupBy("id", version)
        .agg(
            F.min("chunk").alias("chunk"),
            F.min("processed_at").alias("valid_from"),
            F.max_by(F.coalesce("next_at", "next_range_at"), "processed_at").alias(
                "valid_to"
            ),
            F.count("*").alias("loads"),
        )
    )


def _link_time_ranges(flagged_loads: DataFrame) -> DataFrame:
    """Return the starting version and the next range's start time for each id and time range."""
    text_hash = F.coalesce(digest("chunk"), F.lit(b""))
    ranges = flagged_loads.groupBy("id", "time_range").agg(
        F.min("processed_at").alias("first_at"),
        F.min_by(text_hash, "processed_at").alias("first_text"),
        F.max_by(text_hash, "processed_at").alias("last_text"),
        F.max("changes").alias("changes"),
    )
    id_window = Window.partitionBy("id").orderBy("time_range")
    starts_version = ~F.col("first_text").eqNullSafe(F.lag("last_text").over(id_window))
    return ranges.withColumn(
        "versions", F.col("changes") + starts_version.cast("int")
    ).select(
        "id",
        "time_range",
        (F.sum("versions").over(id_window) - F.col("changes")).alias("first_version"),
        F.lead("first_at").over(id_window).alias("next_range_at"),
    )


def aggregate_run_fragments(log: DataFrame, gap: timedelta = RUN_GAP) -> DataFrame:
    """Aggregate records by source and time bucket of length ``gap``; no bucket spans two runs."""
    records = log.select(
        "metadata.source", "metadata.chunk_index", "processed_at"
    ).dropna(subset=["source", "processed_at"])
    fragments = records.groupBy(
        "source", period_start("processed_at", gap).alias("period")
    ).agg(
        F.min("processed_at").alias("started_at"),
        F.max("processed_at").alias("ended_at"),
        F.count("*").alias("records"),
        F.max("chunk_index").alias("last_index"),
    )
    return fragments.drop("period")


def merge_run_fragments(fragments: DataFrame, gap: timedelta = RUN_GAP) -> DataFrame:
    """Merge a source's fragments, or existing runs, that overlap or are at most ``gap`` apart.

    Fragments are sorted within each source and day, and days are linked through one row each.
    """
    with_day = fragments.withColumn("day", utc_day("started_at"))
    with_previous_end = _with_preceding_max(with_day, "ended_at", "reach")
    continues_run = (
        F.unix_micros("started_at") - F.unix_micros("reach") <= gap // MICROSECOND
    )
    run_start = F.when(continues_run, None).otherwise(F.col("started_at"))
    with_run_start = _with_preceding_max(
        with_previous_end.withColumn("opening", run_start), "opening", "opened_at"
    )
    return with_run_start.groupBy(
        "source", F.coalesce("opening", "opened_at").alias("started_at")
    ).agg(
        F.max("ended_at").alias("ended_at"),
        F.sum("records").alias("records"),
        F.max("last_index").alias("last_index"),
    )


def _with_preceding_max(
    fragments: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of ``input_col`` over the same source's fragments that start earlier."""
    preceding_frame = Window.unboundedPreceding, -1
    daily_max = fragments.groupBy("source", "day").agg(
        F.max(input_col).alias(output_col)
    )
    prior_days_window = (
        Window.partitionBy("source").orderBy("day").rowsBetween(*preceding_frame)
    )
    prior_days_max = daily_max.withColumn(
        output_col, F.max(output_col).over(prior_days_window)
    )
    day_window = Window.partitionBy("source", "day").orderBy(
        F.unix_micros("started_at")
    )
    preceding_max = F.greatest(
        output_col, F.max(input_col).over(day_window.rangeBetween(*preceding_frame))
    )
    return fragments.join(prior_days_max, ["source", "day"]).withColumn(
        output_col, preceding_max
    )
