"""Queries that run each corpus operator on a folder of Parquet tables and summarise the result."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.llm.frames import sliced_udf, use_small_batches
from passagework.llm.frequent_lines import remove_frequent_lines
from passagework.llm.html_extraction import extract_main_text
from passagework.llm.language import identify_language, train_language_model
from passagework.llm.mixing import cyclic_weights, mix_sources, word_count
from passagework.llm.near_duplicates import BottomKSettings, find_near_duplicate_groups
from passagework.llm.neighbors import TreeIndex
from passagework.llm.quality import score_quality, train_quality_model
from passagework.llm.sharding import assign_shards, shard_id
from passagework.llm.statistics import with_text_statistics
from passagework.llm.substrings import remove_repeats
from passagework.llm.tokenizing import Tokenizer
from passagework.llm.vocabulary import Vocabulary
from passagework.sources.filesystem import escape_glob
from passagework.sources.scratch import stage
from passagework.sources.tables import spread

SHARDS = 24


def jump_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot for 24 shards, and its shard for 25.

    Null text is treated as empty.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = _read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = assign_shards(stage(metadata_df), SHARDS, tie_breakers=["text_crc32"])
    return sharded_df.withColumn("grown_shard", shard_id("doc_id", SHARDS + 1))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and 50-word passages that already occur in an earlier document."""
    deduplicated_df = remove_repeats(
        _read_repartitioned(spark, data_dir, "documents", "doc_id", "text")
    )
    has_repeats = (F.col("removed_words") > 0).alias("has_repeats")
    return deduplicated_df.select(
        "doc_id", has_repeats, "removed_words", "removed_spans", "text"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard threshold of 0.85 on 5-word shingles."""
    documents = _read_repartitioned(spark, data_dir, "documents", "doc_id", "text")
    return find_near_duplicate_groups(documents, BottomKSettings(threshold=0.85))


def line_frequency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's length, repetition and remaining text after frequent-line removal."""
    documents = _read_repartitioned(
        spark, data_dir, "documents", "doc_id", "text", "source"
    )
    cleaned_df = remove_frequent_lines(with_text_statistics(documents))
    n_words = F.col("n_words")
    base_failed = (n_words < 20) | (100 * F.col("n_repeat_words") > 30 * n_words)
    return cleaned_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("depleted")).alias("kept"),
        *("removed_lines", "removed_words"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(
        _read_repartitioned(spark, data_dir, "pages", "page_id", "url", "html")
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded bytes."""
    tokenizer = Tokenizer(spark, Vocabulary.read())
    return tokenizer.encode(
        _read_repartitioned(spark, data_dir, "documents", "doc_id", "text")
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sliced_udf(_decimal_checksums, "string")("token_ids").alias("ids_sha256"),
        F.sha2(tokenizer.decode(), 256).alias("decoded_sha256"),
    )


def tree_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product of each vector whose id is divisible by 20.

    The search is exact, since more aggressive pruning hurts recall when vector norms differ.
    """
    vectors_df = _read_table(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(F.col("vec_id") % 20 == 0)
    return TreeIndex.build(vectors_df).search(queries_df, k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    train_df = _read_table(spark, data_dir, "documents").filter(_fold_id(3) != 1)
    documents = _read_repartitioned(spark, data_dir, "documents", "doc_id", "text")
    predictions_df = identify_language(documents, train_language_model(train_df))
    held_out = (_fold_id(3) == 1).alias("held_out")
    return predictions_df.select("doc_id", held_out, "lang_pred", "score", "rejected")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    documents = _read_repartitioned(spark, data_dir, "documents", "doc_id", "text")
    model = train_quality_model(
        documents, _read_table(spark, data_dir, "labels").filter(_fold_id(5) != 0)
    )
    scored_df = score_quality(documents, model, threshold=0.3)
    return scored_df.select(
        "doc_id", (_fold_id(5) == 0).alias("held_out"), "score", "predicted"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document in a 150% mix with cyclic source weights 5, 2, 1."""
    documents = _read_repartitioned(
        spark, data_dir, "documents", "doc_id", "source", "text"
    )
    word_counts_df = stage(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    mixed_df = mix_sources(
        word_counts_df,
        cyclic_weights(5, 2, 1),
        total=1.5,
        max_rate=2,
        size=F.col("size"),
        keep_skipped=True,
    )
    sampled_words = (F.count("copy") * F.col("size")).alias("taken")
    return mixed_df.groupBy("doc_id", "size", "source_size", "target").agg(
        sampled_words
    )


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))


def _read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    use_small_batches(spark)
    return spread(
        _read_table(spark, data_dir, table_name).select(*columns), data_dir, table_name
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _decimal_checksums(ids: pa.ListArray) -> pa.Array:
    id_strings = pc.binary_join(ids.cast(pa.list_(pa.string())), " ")
    return pa.array(
        [sha256(value.as_buffer()).hexdigest() for value in id_strings], pa.string()
    )
