"""Readers for input tables stored as ``NAME.parquet`` under a common directory."""

from pyspark.sql import DataFrame, SparkSession

from passagework import schemas
from passagework.sources.filesystem import Folder, escape_glob

TABLE_SCHEMAS = {
    "source_files": schemas.FILES,
    "ingest_requests": "run_id bigint, requested_at timestamp, input_path string",
    "text_items": schemas.ITEMS,
    "chunk_log": schemas.LOG,
    "vector_index": schemas.INDEX,
    "token_vectors": "token string, vector_v1 array<float>, vector_v2 array<float>",
    "questions": schemas.QUESTIONS,
    "search_requests": schemas.SEARCH_REQUESTS,
    "hit_labels": "request_id bigint, id string, relevant boolean",
    "snapshot_lines": schemas.LINES,
    "answer_lines": schemas.LINES,
    "withdrawals": "withdrawal_id bigint, withdrawn_at timestamp, path string",
    "layout_files": schemas.FILES,
    "scan_glyphs": "glyph string, pixels array<int>",
    "encoder_files": "name string, content binary",
    "pages": "page_id bigint, html string",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}

_LEAST_BYTES_PER_TASK = 128 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, from either a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning if needed for expensive per-row work such as parsing."""
    return spread(read_table(spark, data_dir, name), data_dir, name)


def spread(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition rows read from a small table to make use of the available cores.

    A table with fewer files than the cluster has cores may have too few row groups to keep them
    busy, so it is repartitioned round-robin, subject to a minimum size per task. Tables with
    enough files keep their partitioning, which avoids a shuffle.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    file_sizes = Folder(spark, data_dir).file_sizes(
        f"{name}.parquet", at_most=num_cores
    )
    num_partitions = min(num_cores, sum(file_sizes) // _LEAST_BYTES_PER_TASK)
    return df.repartition(num_partitions) if len(file_sizes) < num_partitions else df
