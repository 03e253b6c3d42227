"""Jobs that turn documents into embedded chunk records and append them to the log.

Each job parses and embeds once, producing *outcomes*: one row per chunk, plus one row with a
``reason`` per document that yields no chunks. Returned DataFrames read from the caller's scratch
directory, so they are valid only while that directory exists.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.paths import base_name, storage_path
from passagework.functions.splitting import Splitter
from passagework.functions.times import as_utc, utc_day
from passagework.models.embedding import Embedder
from passagework.operators import chunking, layout
from passagework.operators.corpus_reports import find_documents_without_body
from passagework.operators.extraction import DEFAULT_PARSERS, Parser
from passagework.operators.records import (
    INDEX_COLUMNS,
    LOG_COLUMNS,
    add_processing_time,
)
from passagework.operators.skew import bloom_prefilter, salted_join
from passagework.sources.collection import Collection
from passagework.sources.files import read_folder, read_file_contents
from passagework.sources.scratch import Scratch
from passagework.sources.stored import Batch, StoredTable

# Each request fans out to all of its file's chunks, so hot files need few requests per salt.
_REQUESTS_PER_SALT = 64


class RejectedDocumentsError(ValueError):
    """Raised in strict mode when a document yields no chunks."""


@dataclass(frozen=True)
class IngestSettings:
    """Settings for parsing, chunking and embedding documents.

    Attributes:
        model: Embeds the chunks.
        splitter: Splits body text into chunks.
        parsers: The parser for each file extension.
        strict: Fail before appending to the log if a document yields no chunks.
        name_by_path: Build ids from full paths, so that identical file names do not collide.
        line_readers: Layout-based fallback readers by file extension, used when the parser finds
            no items, as in an untagged or scanned PDF. See ``operators.layout``.
    """

    model: Embedder
    splitter: Splitter = Splitter()
    parsers: Mapping[str, Parser] = field(default_factory=lambda: DEFAULT_PARSERS)
    strict: bool = False
    name_by_path: bool = False
    line_readers: Mapping[str, Parser] = field(default_factory=dict)

    def source(self) -> Column:
        return F.col("path") if self.name_by_path else base_name("path")


def load_files(
    files: DataFrame | str,
    collection: Collection,
    settings: IngestSettings,
    scratch: Scratch,
    time: datetime | Column | None = None,
    batch: Batch | None = None,
    with_vectors: bool = False,
) -> DataFrame:
    """Ingest a directory or a table of ``(path, content)`` rows. Returns the records with paths.

    ``time`` is the processing time: a fixed timestamp (default: now) or a column of ``files``.
    Vectors are written directly to the log; ``with_vectors`` also returns them, at the cost of
    staging a second copy.
    """
    if isinstance(files, str):
        files = read_folder(collection.spark, files, settings.parsers)
    one_day = not isinstance(time, Column)
    bodies = _extract_bodies(_timestamp_files(files, time), settings, scratch)
    if with_vectors:
        outcomes = scratch.stage(_chunk_and_embed(bodies, collection, settings))
        return _write_outcomes(outcomes, collection, settings, batch, one_day)
    outcomes = _chunk_and_embed(bodies, collection, settings, scratch)
    return _write_outcomes(outcomes, collection, settings, batch, one_day).drop(
        "embeddings"
    )


def load_items(
    items: DataFrame,
    collection: Collection,
    settings: IngestSettings,
    scratch: Scratch,
    time: datetime | None = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Ingest documents that are already parsed into items. Returns the records with paths."""
    records = _embed_chunks(
        chunking.chunk_items(items, settings.splitter), collection, settings
    )
    empty_docs = chunking.find_paths_without_body(items).withColumn(
        "reason", F.lit("no_chunks")
    )
    outcomes = add_processing_time(
        records.unionByName(empty_docs, allowMissingColumns=True), F.lit(as_utc(time))
    )
    return _write_outcomes(
        scratch.stage(outcomes), collection, settings, batch, one_day=True
    )


def load_changed_files(
    files: DataFrame | str,
    collection: Collection,
    settings: IngestSettings,
    scratch: Scratch,
    time: datetime | None = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Ingest files whose name is not in the log, or whose ``modified_at`` is after their last load.

    Unchanged files are skipped and, for directory input, never opened. Returns ``(path, state,
    last_processed_at, chunks)`` for every file; ``state`` is "new", "modified" or "unchanged".
    """
    input_dir = files if isinstance(files, str) else None
    if input_dir:
        files = read_folder(collection.spark, input_dir, settings.parsers)
    last_processed_at = F.col("last_processed_at")
    by_source = collection.log.read().groupBy("metadata.source")
    last_loads = by_source.agg(F.max("processed_at").alias("last_processed_at"))
    file_metadata = files.select(
        "path", "modified_at", settings.source().alias("source")
    )
    state = F.when(last_processed_at.isNull(), "new").when(
        F.col("modified_at") > last_processed_at, "modified"
    )
    joined = salted_join(
        file_metadata, last_loads, "source", "left", spread_by=["path"]
    )
    states = scratch.stage(
        joined.select(
            "path", state.otherwise("unchanged").alias("state"), last_processed_at
        )
    )

    changed_paths = states.filter(F.col("state") != "unchanged").select("path")
    candidates = (
        read_file_contents(changed_paths, input_dir)
        if input_dir
        else bloom_prefilter(files, changed_paths, ["path"])
    )
    bodies = _extract_bodies(_timestamp_files(candidates, time), settings, scratch)
    if not input_dir:
        # Drop Bloom filter false positives after parsing, to avoid shuffling raw file contents.
        bodies = bodies.join(changed_paths, "path", "left_semi")
    outcomes = _chunk_and_embed(scratch.stage(bodies), collection, settings)
    records = _write_outcomes(outcomes, collection, settings, batch, one_day=True)
    chunk_counts = records.groupBy("path").agg(F.count("*").alias("chunks"))
    return states.join(chunk_counts, "path", "left").fillna(0, ["chunks"])


def load_requested_files(
    requests: DataFrame,
    files: DataFrame,
    collection: Collection,
    failed_requests: StoredTable,
    settings: IngestSettings,
    scratch: Scratch,
    batch: Batch | None = None,
) -> DataFrame:
    """Process each ``(run_id, requested_at, input_path)`` request as a separate run.

    A file is parsed and embedded once, then logged once per request with that request's
    timestamp. Returns ``(run_id, input_path, status, chunks, processed_dt)``, where ``status`` is
    "no_path", "not_found", the file's rejection reason, or "loaded".
    """
    runs = requests.dropDuplicates(["run_id"]).withColumn(
        "path", F.nullif(storage_path("input_path"), F.lit(""))
    )
    bodies = _extract_bodies(
        bloom_prefilter(files.select("path", "content"), runs, ["path"]),
        settings,
        scratch,
    )
    outcomes = scratch.stage(_chunk_and_embed(bodies, collection, settings))

    file_statuses = outcomes.groupBy("path").agg(
        F.coalesce(F.max("reason"), F.lit("loaded")).alias("status"),
        F.count("id").alias("chunks"),
    )
    missing_file_status = F.when(F.col("path").isNull(), "no_path").otherwise(
        "not_found"
    )
    joined = salted_join(
        runs, file_statuses, "path", "left", spread_by=["run_id"]
    ).fillna(0, ["chunks"])
    statuses = scratch.stage(
        joined.withColumn("status", F.coalesce("status", missing_file_status))
    )
    is_loaded = F.col("status") == "loaded"
    failures = statuses.filter(~is_loaded).select(
        "run_id", "requested_at", "input_path", "status"
    )
    failed_requests.append(failures, batch)
    if settings.strict:
        raise_if_rejected(failures.select(F.col("input_path").alias("path")))

    records = salted_join(
        statuses.filter(is_loaded).select("run_id", "requested_at", "path"),
        outcomes.filter(F.col("reason").isNull()).select("path", *INDEX_COLUMNS),
        "path",
        spread_by=["run_id"],
        rows_per_salt=_REQUESTS_PER_SALT,
        multiplies=True,
    )
    collection.log.append(
        add_processing_time(records, F.col("requested_at")).select(LOG_COLUMNS), batch
    )
    processed_dt = F.when(is_loaded, utc_day("requested_at")).alias("processed_dt")
    return statuses.select("run_id", "input_path", "status", "chunks", processed_dt)


def check_files(
    files: DataFrame,
    rejects: StoredTable,
    parsers: Mapping[str, Parser] = DEFAULT_PARSERS,
    strict: bool = False,
) -> DataFrame:
    """Dry run: store and return ``(path, reason)`` for the files that would be rejected."""
    bodies = chunking.extract_body_text(files.select("path", "content"), parsers)
    rejects.replace(bodies.filter(F.col("reason").isNotNull()).select("path", "reason"))
    if strict:
        raise_if_rejected(rejects.read())
    return rejects.read()


def check_items(items: DataFrame, strict: bool = False) -> DataFrame:
    """Dry run: return the parsed documents that would be rejected."""
    empty_docs = find_documents_without_body(items)
    if strict:
        raise_if_rejected(empty_docs)
    return empty_docs


def raise_if_rejected(rejects: DataFrame) -> None:
    """Raise ``RejectedDocumentsError`` with sample paths if any documents were rejected."""
    if sample_paths := [row.path for row in rejects.select("path").take(3)]:
        raise RejectedDocumentsError(
            f"some documents yield no chunk, such as {sample_paths}"
        )


def _timestamp_files(files: DataFrame, time: datetime | Column | None) -> DataFrame:
    timestamped = add_processing_time(
        files, time if isinstance(time, Column) else F.lit(as_utc(time))
    )
    return timestamped.select("path", "content", "processed_at", "processed_dt")


def _extract_bodies(
    files: DataFrame, settings: IngestSettings, scratch: Scratch
) -> DataFrame:
    if not settings.line_readers:
        return chunking.extract_body_text(files, settings.parsers)
    parsed = layout.parse_with_layout_fallback(
        files, settings.parsers, settings.line_readers, scratch
    )
    return chunking.extract_body_text_from_parsed(parsed)


def _chunk_and_embed(
    bodies: DataFrame,
    collection: Collection,
    settings: IngestSettings,
    scratch: Scratch | None = None,
) -> DataFrame:
    chunks = chunking.chunk_documents(bodies, settings.splitter, scratch)
    return _embed_chunks(chunks, collection, settings)


def _embed_chunks(
    chunks: DataFrame, collection: Collection, settings: IngestSettings
) -> DataFrame:
    collection.index.require_dimension(settings.model.dimension)
    return settings.model.embed(
        chunking.add_chunk_metadata(chunks, settings.source()), "chunk", "embeddings"
    )


def _write_outcomes(
    outcomes: DataFrame,
    collection: Collection,
    settings: IngestSettings,
    batch: Batch | None,
    one_day: bool,
) -> DataFrame:
    rejects = outcomes.filter(F.col("reason").isNotNull()).select(
        "path", "reason", "processed_at"
    )
    collection.rejected_files.append(rejects.hint("rebalance"), batch)
    if settings.strict:
        raise_if_rejected(rejects)
    records = outcomes.filter(F.col("reason").isNull()).select("path", *LOG_COLUMNS)
    collection.log.append(records.drop("path"), batch, one_partition=one_day)
    return records
