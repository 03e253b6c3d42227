"""Pre-ingestion data quality checks for documents and their items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passagework.functions import paths
from passagework.functions.splitting import Splitter
from passagework.functions.text import strip
from passagework.operators.chunking import BODY_LABEL, select_body_text
from passagework.operators.skew import salted_join


def parse_input_paths(requests: DataFrame) -> DataFrame:
    """Split the ``input_path`` of each ``run_id`` into bucket, key and file name."""
    distinct_requests = requests.select("run_id", "input_path").distinct()
    return distinct_requests.select(
        "run_id",
        paths.is_remote("input_path").alias("is_remote"),
        paths.bucket("input_path").alias("bucket"),
        paths.object_key("input_path").alias("object_key"),
        paths.base_name("input_path").alias("base_name"),
        paths.cluster_path("input_path").alias("cluster_path"),
    )


def find_documents_without_body(items: DataFrame) -> DataFrame:
    """Return documents that produce no chunks, with item counts to help diagnose why."""
    is_body = F.col("label") == BODY_LABEL
    item_counts = (
        _item_lengths(items)
        .groupBy("path")
        .agg(
            F.count("*").alias("items"),
            F.count_if(is_body).alias("blank_body_items"),
            F.count_if(F.col("label").isNull()).alias("unlabelled_items"),
            F.count_if(is_body & (F.col("length") > 0)).alias("usable"),
        )
    )
    return item_counts.filter(F.col("usable") == 0).drop("usable")


def find_name_collisions(documents: DataFrame) -> DataFrame:
    """Return paths whose chunk ids collide because they share a file name."""
    sources = (
        documents.select("path")
        .distinct()
        .withColumn("source", paths.base_name("path"))
    )
    path_counts = sources.groupBy("source").agg(F.count("*").alias("paths"))
    collisions = salted_join(
        sources, path_counts.filter(F.col("paths") > 1), "source", spread_by=["path"]
    )
    return collisions.select("path", "source", "paths")


def summarize_text_by_label(items: DataFrame) -> DataFrame:
    """Return each label's item, document and character counts, and its share of all text."""
    document_stats = (
        _item_lengths(items)
        .groupBy("label", "path")
        .agg(
            F.count("*").alias("items"),
            F.count_if(F.col("length") == 0).alias("blank_items"),
            F.sum("length").alias("characters"),
        )
    )
    label_stats = document_stats.groupBy("label").agg(
        F.col("label").eqNullSafe(BODY_LABEL).alias("searchable"),
        F.sum("items").alias("items"),
        F.sum("blank_items").alias("blank_items"),
        F.count("*").alias("documents"),
        F.sum("characters").alias("characters"),
    )
    # An unpartitioned window is safe here: there is only one row per label.
    total_characters = F.sum("characters").over(Window.partitionBy())
    return label_stats.withColumn("share", F.try_divide("characters", total_characters))


def compare_splitters(items: DataFrame, splitters: Sequence[Splitter]) -> DataFrame:
    """Return one row of chunk statistics per splitter, computed in one pass over the items."""
    lengths = select_body_text(items).select(
        *(
            F.transform(splitter.chunks(F.col("text")), F.length).alias(f"lengths_{i}")
            for i, splitter in enumerate(splitters)
        )
    )
    splitter_stats = (
        F.struct(
            F.lit(splitter.size).alias("size"),
            F.lit(splitter.overlap).alias("overlap"),
            F.coalesce(F.sum(F.size(name)), F.lit(0)).alias("chunks"),
            F.coalesce(F.sum(F.aggregate(name, F.lit(0), F.try_add)), F.lit(0)).alias(
                "characters"
            ),
            F.max(F.array_max(name)).alias("longest"),
            F.count_if(F.size(name) > 1).alias("split_items"),
        )
        for name, splitter in zip(lengths.columns, splitters)
    )
    return lengths.agg(F.array(*splitter_stats).alias("settings")).select(
        F.inline("settings")
    )


def _item_lengths(items: DataFrame) -> DataFrame:
    """Return deduplicated items, with the text replaced by its stripped length."""
    length = F.coalesce(F.length(strip("text")), F.lit(0)).alias("length")
    return items.select("path", "item_index", "label", length).distinct()
