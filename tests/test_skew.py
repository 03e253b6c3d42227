import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from passagework.operators import skew
from passagework.operators.chunking import chunk_items
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_tuples,
)


@pytest.fixture
def shuffling(spark):
    """Return a session without auto-broadcast or partition coalescing, to mimic a large job."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


def get_largest_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in collect_sorted_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def create_skewed_df(session, num_rows: int, hot_key: int | None = 0):
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id") % 1000)
    return session.range(num_rows).withColumn("key", key)


@pytest.mark.parametrize(
    ("how", "hot_key"), [("inner", 0), ("left", 0), ("left", None)]
)
def test_salted_join_matches_unsalted_join_and_reduces_skew(shuffling, how, hot_key):
    df = create_skewed_df(shuffling, 6000, hot_key)
    lookup_df = shuffling.range(900).select(
        (F.col("id") % 800).alias("key"), F.col("id").alias("x")
    )
    salted_df = skew.salted_join(
        df, lookup_df, "key", how, spread_by=["id"], rows_per_salt=50
    )
    unsalted_df = df.join(lookup_df, "key", how)
    assert_same_rows(salted_df, unsalted_df)
    assert (
        get_largest_partition_fraction(salted_df)
        < 0.2
        < 0.5
        < get_largest_partition_fraction(unsalted_df)
    )


def test_fan_out_join_is_not_broadcast(spark):
    df = create_skewed_df(spark, 100)
    lookup_df = create_skewed_df(spark, 1000).drop("id")
    salted_df = skew.salted_join(
        df, lookup_df, "key", spread_by=["id"], multiplies=True
    )
    assert "SortMergeJoin" in get_physical_plan(salted_df)


def test_salted_join_matches_int_and_bigint_keys(shuffling):
    df = create_skewed_df(shuffling, 1000)
    lookup_df = shuffling.range(3).select(F.col("id").cast("int").alias("key"))
    salted_df = skew.salted_join(
        df, lookup_df, "key", spread_by=["id"], rows_per_salt=10
    )
    assert salted_df.count() == df.join(lookup_df, "key").count()


def test_long_document_chunk_numbering_avoids_partition_skew(shuffling):
    items_df = create_skewed_df(shuffling, 8000).select(
        F.col("key").cast("string").alias("path"),
        F.col("id").alias("item_index"),
        *(F.lit("text").alias(name) for name in ("title", "label", "text")),
    )
    assert (
        get_largest_partition_fraction(
            chunk_items(items_df, items_per_block=64).filter("chunk_index >= 0")
        )
        < 0.2
    )


def test_with_previous_row_avoids_partition_skew_on_clustered_timestamps(shuffling):
    micros = F.when(F.col("key") == 0, F.col("id")).otherwise(F.col("id") * 10**9)
    df = create_skewed_df(shuffling, 6000).withColumns(
        {
            "time": F.timestamp_micros(micros),
            "value": F.nullif(F.col("id") % 3, F.lit(0)),
        }
    )
    lag_col = F.lag(F.struct("value")).over(Window.partitionBy("key").orderBy("time"))
    actual_df = skew.with_previous_row(df, "key", "time", ["value"])
    assert_same_rows(actual_df, df.withColumn("previous", lag_col))
    assert get_largest_partition_fraction(actual_df) < 0.2


def test_bloom_prefilter_keeps_matching_rows(spark):
    df = spark.range(100)
    keys_df = create_df("id int", [(3,), (3,), (5,), (700,)])
    assert collect_sorted_tuples(skew.bloom_prefilter(df, keys_df, ["id"])) == [
        (3,),
        (5,),
    ]
    assert skew.bloom_prefilter(df, keys_df.limit(0), ["id"]).isEmpty()


@pytest.mark.parametrize(("words", "most_others"), [(1000, 1500), (1, 95_000)])
def test_undersized_bloom_prefilter_has_no_false_negatives(spark, words, most_others):
    filtered_df = skew.bloom_prefilter(
        spark.range(100_000), spark.range(5000), ["id"], words
    )
    assert filtered_df.filter("id < 5000").count() == 5000
    assert filtered_df.filter("id >= 5000").count() <= most_others
