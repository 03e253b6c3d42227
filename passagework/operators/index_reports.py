"""Vector index health reports and reconciliation against the log."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.paths import base_name
from passagework.functions.text import total_length
from passagework.functions.times import MICROSECOND
from passagework.functions.vectors import norm
from passagework.operators.history import RUN_GAP
from passagework.operators.records import change_type, newest_per_id, rejection_reason
from passagework.operators.skew import salted_join


def compare_with_log(index: DataFrame, log: DataFrame, dimension: int) -> DataFrame:
    """Return one ``(id, state, processed_at, indexed)`` row per id in the index or the log.

    An id is "unlogged" if it is only in the index, "blocked" if its latest record fails validation,
    "missing" if it has no index entry, "outdated" if the entry differs, and "current" otherwise.
    """
    content = F.struct("chunk", "metadata", "embeddings")
    latest_records = newest_per_id(log).select(
        "id",
        "processed_at",
        content.alias("record"),
        rejection_reason(dimension).alias("reason"),
    )
    record, entry = F.col("record"), F.col("entry")
    state = (
        F.when(record.isNull(), "unlogged")
        .when(F.col("reason").isNotNull(), "blocked")
        .when(entry.isNull(), "missing")
        .when(change_type(record, entry).isNotNull(), "outdated")
        .otherwise("current")
    )
    joined = latest_records.join(
        index.select("id", content.alias("entry")), "id", "full"
    )
    return joined.select(
        "id", state.alias("state"), "processed_at", entry.isNotNull().alias("indexed")
    )


def find_mismatches(index: DataFrame, log: DataFrame, dimension: int) -> DataFrame:
    """Return the ids that differ between the index and the log, with their state."""
    states = compare_with_log(index, log, dimension)
    return states.filter(F.col("id").isNotNull() & (F.col("state") != "current")).drop(
        "indexed"
    )


def count_refresh_changes(
    index: DataFrame, log: DataFrame, dimension: int
) -> DataFrame:
    """Return one row counting the changes that refreshing the index from the log would make."""
    state = F.col("state")
    return compare_with_log(index, log, dimension).agg(
        F.count_if("indexed").alias("entries_before"),
        F.count_if(state.isin("missing", "outdated", "current")).alias("upserted"),
        F.count_if(state == "blocked").alias("rejected"),
        F.count_if(state == "missing").alias("inserted"),
        F.count_if(state == "outdated").alias("changed"),
        F.count_if(state == "current").alias("unchanged"),
        F.count_if(F.col("indexed") | (state == "missing")).alias("entries_after"),
    )


def find_stale_entries(
    index: DataFrame, log: DataFrame, run_duration: timedelta = RUN_GAP
) -> DataFrame:
    """Return entries beyond ``last_index``, the last chunk index of their document's latest run."""
    records = log.select(
        "metadata.source",
        "metadata.chunk_index",
        F.unix_micros("processed_at").alias("time"),
    ).dropna()
    end_times = records.groupBy("source").agg(F.max("time").alias("end"))
    salt_columns = ["time", "chunk_index"]
    latest_runs = (
        salted_join(
            records.distinct(),
            end_times,
            "source",
            spread_by=salt_columns,
            counted=records,
        )
        .filter(F.col("end") - F.col("time") <= run_duration // MICROSECOND)
        .groupBy("source")
        .agg(F.max("chunk_index").alias("last_index"))
    )
    entries = index.select("id", "metadata.source", "metadata.chunk_index").dropna()
    joined = salted_join(entries, latest_runs, "source", spread_by=["id"])
    stale_entries = joined.filter(F.col("chunk_index") > F.col("last_index"))
    return stale_entries.select("id", "source", "chunk_index", "last_index")


def compute_document_coverage(
    documents: DataFrame, log: DataFrame, index: DataFrame
) -> DataFrame:
    """Count ``paths``, log ``records`` and index ``entries`` per file name, and add its state.

    ``state`` is "no_file" if the name is only in the log or the index. Otherwise it is
    "searchable" with entries, "not_indexed" with only records, and "not_ingested" with neither.
    """
    stages = {
        "paths": documents.select("path")
        .distinct()
        .select(base_name("path").alias("source")),
        "records": log.select("metadata.source"),
        "entries": index.select("metadata.source"),
    }
    stage_dfs = (
        df.dropna().withColumn("stage", F.lit(name)) for name, df in stages.items()
    )
    counts = (F.count_if(F.col("stage") == name).alias(name) for name in stages)
    state = (
        F.when(F.col("paths") == 0, "no_file")
        .when(F.col("entries") > 0, "searchable")
        .when(F.col("records") > 0, "not_indexed")
        .otherwise("not_ingested")
    )
    return (
        reduce(DataFrame.union, stage_dfs)
        .groupBy("source")
        .agg(*counts)
        .withColumn("state", state)
    )


def summarize_indexed_documents(index: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Count entries, characters, missing chunks and non-unit-norm vectors per source."""
    with_norms = index.withColumn("length", norm("embeddings"))
    chunk_stats = with_norms.groupBy("metadata.source", "metadata.chunk_index").agg(
        F.count("*").alias("entries"),
        total_length("chunk").alias("characters"),
        F.count_if(~F.col("length").between(1 - tolerance, 1 + tolerance)).alias(
            "odd_vectors"
        ),
    )
    expected_chunks = F.greatest(F.max("chunk_index").cast("bigint") + 1, F.lit(0))
    return chunk_stats.groupBy("source").agg(
        F.sum("entries").alias("entries"),
        F.sum("characters").alias("characters"),
        F.max("chunk_index").alias("last_index"),
        (expected_chunks - F.count_if(F.col("chunk_index") >= 0)).alias(
            "missing_chunks"
        ),
        F.sum("odd_vectors").alias("odd_vectors"),
    )
