"""Identify index entries and log records of documents withdrawn from the storage buckets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.paths import base_name
from passagework.operators.skew import (
    bloom_prefilter,
    salted_join,
    split_by_bloom_filter,
)


def get_withdrawn_documents(notices: DataFrame) -> DataFrame:
    """Return ``(source, withdrawn_at)`` with the latest withdrawal time for each file name.

    The directory part of ``path`` is ignored, because chunk ids contain only file names.
    """
    with_source = notices.select(base_name("path").alias("source"), "withdrawn_at")
    by_source = with_source.filter(F.col("source") != "").groupBy("source")
    return by_source.agg(F.max("withdrawn_at").alias("withdrawn_at"))


def document_name() -> Column:
    """Return a row's document name from ``metadata.source``, falling back to its id prefix."""
    name_from_id = F.regexp_extract("id", r"(?s)\A(.*)_chunk_", 1)
    return F.coalesce("metadata.source", F.nullif(name_from_id, F.lit("")))


def should_erase() -> Column:
    """Return a predicate for records that have a ``withdrawn_at`` and were not loaded after it."""
    is_reloaded = F.coalesce(
        F.col("processed_at") > F.col("withdrawn_at"), F.lit(False)
    )
    return F.col("withdrawn_at").isNotNull() & ~is_reloaded


def select_withdrawn_rows(
    df: DataFrame, withdrawn: DataFrame, *columns: str
) -> DataFrame:
    """Select ``columns``, ``source`` and ``withdrawn_at`` for rows of withdrawn documents."""
    candidates = bloom_prefilter(
        df.select(*columns, document_name().alias("source")), withdrawn, ["source"]
    )
    joined = salted_join(candidates, withdrawn, "source", spread_by=list(columns))
    return joined.select(*columns, "source", "withdrawn_at")


def exclude_reloaded_documents(withdrawn: DataFrame, log: DataFrame) -> DataFrame:
    """Return the withdrawn documents that have no log record after their withdrawal."""
    by_source = log.groupBy(document_name().alias("source"))
    last_loads = by_source.agg(F.max("processed_at").alias("processed_at"))
    return (
        withdrawn.join(last_loads, "source", "left")
        .filter(should_erase())
        .drop("processed_at")
    )


def drop_erased_records(log: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Drop records matching ``should_erase``. Rows ruled out by a Bloom filter skip the join."""
    with_source = log.withColumn("source", document_name())
    candidates, unaffected = split_by_bloom_filter(with_source, withdrawn, ["source"])
    joined = salted_join(
        candidates, withdrawn, "source", "left", spread_by=["id", "processed_at"]
    )
    return (
        joined.filter(~should_erase())
        .select(log.columns)
        .union(unaffected.select(log.columns))
    )
