"""Reading, parsing and chunking documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.functions.paths import base_name
from passagework.functions.splitting import Splitter
from passagework.operators import chunking, corpus_reports, extraction, layout
from passagework.plans import ingest
from passagework.queries.inputs import (
    read_all_files,
    read_document_paths,
    new_scratch_path,
    new_table,
)
from passagework.sources.files import read_folder, write_folder
from passagework.sources.tables import read_spread, read_table


def source_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bucket, key and file name from each ingest request's input path."""
    return corpus_reports.parse_input_paths(
        read_table(spark, data_dir, "ingest_requests")
    )


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the buckets to a directory tree and list its documents with their checksums."""
    scheme = "s3://"
    mirror_dir = new_scratch_path(spark, "mirror")
    files = read_spread(spark, data_dir, "source_files")
    write_folder(
        files.withColumn("path", F.regexp_replace("path", f"^{scheme}", "")), mirror_dir
    )
    relative_path = F.substr("path", F.lit(len(f"{mirror_dir}/") + 1))
    return read_folder(spark, mirror_dir).select(
        F.concat(F.lit(scheme), relative_path).alias("path"),
        base_name("path").alias("source"),
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def extract_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract labelled text items from the PDF and text files."""
    return extraction.extract_file_items(read_spread(spark, data_dir, "source_files"))


def extract_layout_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract items from tagged, untagged and scanned PDFs, and report parse failures."""
    files = read_all_files(spark, data_dir).filter(F.lower("path").endswith(".pdf"))
    readers = layout.build_ocr_readers(read_table(spark, data_dir, "scan_glyphs"))
    return layout.parse_layout_items(files, readers)


def extract_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract labelled text items from the web pages."""
    return extraction.extract_html_items(read_spread(spark, data_dir, "pages"))


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that produce no chunks, with the rejection reason."""
    files = read_spread(spark, data_dir, "source_files")
    return ingest.check_files(files, new_table(spark, "rejected_files"))


def body_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whitespace-trimmed body paragraphs of the parsed documents."""
    return chunking.select_body_text(read_table(spark, data_dir, "text_items"))


def chunk_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each body paragraph into overlapping chunks."""
    return chunking.split_items(read_table(spark, data_dir, "text_items"))


def chunk_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parsed document's chunks with their chunk index, id and metadata."""
    chunks = chunking.chunk_items(read_table(spark, data_dir, "text_items"))
    return chunking.add_chunk_metadata(chunks).select(
        "path", "id", "chunk", "metadata.*"
    )


def empty_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed documents that have no body text."""
    return ingest.check_items(read_table(spark, data_dir, "text_items"))


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw and parsed documents that share a file name and would overwrite each other."""
    return corpus_reports.find_name_collisions(read_document_paths(spark, data_dir))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize text volume by label, showing how much is not searchable."""
    return corpus_reports.summarize_text_by_label(
        read_table(spark, data_dir, "text_items")
    )


def chunk_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model input volume at 0.5x, 1x and 2x the default chunk size."""
    splitters = [Splitter(375, 50), Splitter(750, 100), Splitter(1500, 200)]
    return corpus_reports.compare_splitters(
        read_table(spark, data_dir, "text_items"), splitters
    )
