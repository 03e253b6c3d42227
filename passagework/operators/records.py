"""Timestamping, deduplication and validation of chunk records."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.times import utc_day
from passagework.functions.vectors import is_finite, is_valid_vector
from passagework.operators.chunking import chunk_id
from passagework.operators.skew import top_n_per_key

LOG_COLUMNS = ["id", "chunk", "metadata", "processed_at", "processed_dt", "embeddings"]
INDEX_COLUMNS = ["id", "chunk", "metadata", "embeddings"]
METADATA_FIELDS = ["source", "chunk_index", "title", "chunk_size"]


def add_processing_time(df: DataFrame, timestamp: Column) -> DataFrame:
    """Add ``processed_at`` and its UTC date, ``processed_dt``, together to keep them consistent."""
    return df.withColumns(
        {"processed_at": timestamp, "processed_dt": utc_day(timestamp)}
    )


def flatten(df: DataFrame) -> DataFrame:
    """Replace the ``metadata`` struct with its fields as top-level columns."""
    return df.select(
        *("metadata.*" if name == "metadata" else name for name in df.columns)
    )


def newest_per_id(records: DataFrame) -> DataFrame:
    """Return the latest full record per id; null ids form one group. See ``recency`` for ties.

    Each task shuffles at most one row per id. On a stream this is a stateful aggregation.
    """
    keyed = records.select("id", recency().alias("recency"))
    if records.isStreaming:
        latest = keyed.groupBy("id").agg(F.min("recency").alias("recency"))
    else:
        latest = top_n_per_key(keyed, ["id"], ["recency"], 1)
    return latest.select("id", unpack_recency_struct("recency").alias("record")).select(
        "id", "record.*"
    )


def recency() -> Column:
    """Pack a record, excluding its id, into a struct that sorts latest first.

    Timestamp ties are broken by chunk, date, metadata fields and vector, all ascending. Nulls sort
    last, even inside a vector. The ordering is total, so results do not depend on input row order.
    """
    scalars = {
        "age": -F.unix_micros("processed_at"),
        "chunk": F.col("chunk"),
        "processed_dt": F.col("processed_dt"),
        **{name: F.col(f"metadata.{name}") for name in METADATA_FIELDS},
    }
    fields = []
    for name, value in scalars.items():
        fields += [value.isNull().alias(f"no_{name}"), value.alias(name)]
    vector = F.col("embeddings")
    non_finite_vector = F.when(~is_finite(vector), vector)
    return F.struct(
        *fields,
        vector.isNull().alias("no_vector"),
        F.coalesce(F.transform(non_finite_vector, _nulls_last_sort_key), vector).alias(
            "vector"
        ),
        F.col("metadata").isNull().alias("no_metadata"),
        non_finite_vector.alias("odd_vector"),
    )


def _nulls_last_sort_key(value: Column) -> Column:
    """Shift infinity and NaN down so null elements can sort last; Spark sorts them first."""
    max_float = F.lit(float(np.finfo(np.float32).max))
    shifted = F.when(value.isNull(), math.nan).when(F.isnan(value), math.inf)
    return shifted.otherwise(F.least(value, max_float)).cast("float")


def unpack_recency_struct(column_name: str) -> Column:
    """Extract the original record from a column of ``recency`` structs."""
    sort_key = F.col(column_name)
    metadata = F.struct(*(sort_key[field].alias(field) for field in METADATA_FIELDS))
    return F.struct(
        F.timestamp_micros(-sort_key.age).alias("processed_at"),
        sort_key.processed_dt.alias("processed_dt"),
        sort_key.chunk.alias("chunk"),
        F.when(~sort_key.no_metadata, metadata).alias("metadata"),
        F.coalesce(sort_key.odd_vector, sort_key.vector).alias("embeddings"),
    )


def change_type(left: Column, right: Column) -> Column:
    """Return where two records first differ: "text", "vector" or "metadata"; null if they match."""

    def select_metadata(record: Column) -> Column:
        return F.struct(
            *(record.metadata[name].alias(name) for name in METADATA_FIELDS)
        )

    return (
        F.when(~left.chunk.eqNullSafe(right.chunk), "text")
        .when(~left.embeddings.eqNullSafe(right.embeddings), "vector")
        .when(~select_metadata(left).eqNullSafe(select_metadata(right)), "metadata")
    )


def rejection_reason(dimension: int) -> Column:
    """Return why a record cannot be indexed: "no_id" or "bad_vector"; null if it is indexable."""
    has_invalid_vector = ~is_valid_vector("embeddings", dimension)
    return F.when(F.col("id").isNull(), "no_id").when(has_invalid_vector, "bad_vector")


def filter_indexable(records: DataFrame, dimension: int) -> DataFrame:
    """Return the records that can be indexed."""
    return records.filter(rejection_reason(dimension).isNull())


def filter_non_indexable(records: DataFrame, dimension: int) -> DataFrame:
    """Return the records that cannot be indexed, with their rejection ``reason``."""
    return records.withColumn("reason", rejection_reason(dimension)).filter(
        F.col("reason").isNotNull()
    )


def split_valid_invalid(
    records: DataFrame, dimension: int, max_chunk_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split records into valid and invalid, listing the failed schema checks in ``rules``.

    A comparison with a null value does not count as a violation.
    """
    metadata = F.col("metadata")
    length = F.length("chunk")
    violations = {
        "no_id": F.col("id").isNull(),
        "no_text": F.coalesce(length, F.lit(0)) == 0,
        "too_long": length > max_chunk_size,
        "no_metadata": F.greatest(
            *(metadata[name].isNull() for name in METADATA_FIELDS)
        ),
        "no_time": F.col("processed_at").isNull() | F.col("processed_dt").isNull(),
        "bad_vector": ~is_valid_vector("embeddings", dimension),
        "wrong_id": F.col("id") != chunk_id(metadata.source, metadata.chunk_index),
        "wrong_size": metadata.chunk_size != length,
        "wrong_day": F.col("processed_dt") != utc_day("processed_at"),
    }
    is_invalid = F.greatest(*violations.values())
    failed_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    )
    return records.filter(~is_invalid), records.filter(is_invalid).withColumn(
        "rules", failed_rules
    )
