"""DataFrame helpers shared by the corpus operators.

Aggregates are staged before being joined back to their source rows. Both sides of the join are then
plain shuffles, so adaptive query execution can split a skewed partition across many tasks, or
broadcast the aggregate if its runtime size allows.
"""

from functools import cached_property

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.functions.slicing import sliced_udf as sliced_udf
from passagework.functions.slicing import use_small_batches as use_small_batches
from passagework.operators.skew import (
    bloom_filter_num_words,
    unique_column_name,
    split_by_bloom_filter,
)


class BroadcastValue:
    """A broadcast model or vocabulary whose size is independent of the corpus.

    The class is serialised with the value, so executors do not need this package installed.
    """

    def __init__(self, spark: SparkSession, value):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self):
        return cloudpickle.loads(self._pickled.value)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns of the same name."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def text_column(name: str = "text") -> Column:
    """Cast a column to valid UTF-8, handling invalid bytes and untyped all-null columns."""
    return F.make_valid_utf8(F.col(name).cast("string"))


def document_key() -> Column:
    """Build a join key that distinguishes texts even when ``doc_id`` is null or duplicated."""
    return F.struct("doc_id", F.xxhash64(text_column()).alias("text_hash"))


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not in the staged ``keys_df``.

    Uses a Bloom filter to avoid a shuffle, so false positives may remain.
    """
    return _split(df, keys_df, key)[0]


def left_join_sparse(
    documents: DataFrame, findings: DataFrame, output_col: str
) -> tuple[DataFrame, DataFrame]:
    """Left-join staged ``(key, finding)`` rows that match a minority of the documents.

    Returns two DataFrames, both with the finding in ``output_col``. The first contains all matched
    documents plus Bloom filter false positives. The second contains the remaining documents, which
    have a null finding and are not shuffled.
    """
    key = unique_column_name(documents, "_document")
    lookup = findings.select(
        F.col("key").alias(key), F.col("finding").alias(output_col)
    )
    candidates, unmatched = _split(
        documents.withColumn(key, document_key()), lookup, key
    )
    typed_null = F.lit(None).cast(lookup.schema[output_col].dataType)
    return candidates.join(lookup, key, "left").drop(key), unmatched.withColumn(
        output_col, typed_null
    ).drop(key)


def _split(df: DataFrame, keys_df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    return split_by_bloom_filter(
        df, keys_df, [key], bloom_filter_num_words(keys_df.count())
    )
