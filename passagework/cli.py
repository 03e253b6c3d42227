"""Ingest documents into a collection, keep its index current, and answer questions from it."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from passagework.formats.any_pdf import LayoutModelParser
from passagework.functions.splitting import Splitter
from passagework.functions.times import as_utc
from passagework.models.embedding import Embedder, HashingModel, TokenVectorModel
from passagework.models.neural import BatchedModel, onnx_encoder, server_encoder
from passagework.operators import layout
from passagework.operators.extraction import DEFAULT_PARSERS
from passagework.operators.search import DEFAULT_TOP_K
from passagework.plans import answering, index_upkeep, ingest, log_upkeep, refresh
from passagework.plans.run import run
from passagework.session import get_local_session, get_cluster_session
from passagework.sources.collection import Collection, Locations
from passagework.sources.files import read_folder_stream
from passagework.sources.lines import read_questions
from passagework.sources.scratch import Scratch, workspace
from passagework.sources.stored import StoredTable
from passagework.streaming.batches import Progress
from passagework.streaming.loading import start_file_ingestion

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or (
        get_local_session(options.cores) if options.cores else get_cluster_session()
    )
    try:
        locations = Locations.under(
            options.collection,
            log_format=options.log_format,
            index_buckets=options.buckets,
        )
        with workspace():
            options.command(Collection(spark, locations, options.dimension), options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"passagework: {error}\n")


def _run(collection: Collection, options: Namespace) -> None:
    """Ingest documents, refresh the index and answer questions."""
    run_time = as_utc(options.time)
    print(f"to resume this run, pass --time {run_time.isoformat()}")
    report = run(
        options.documents,
        read_questions(collection.spark, options.questions),
        collection.locations,
        _build_ingest_settings(collection.spark, options),
        run_time,
        k=options.hits,
        single_file=options.single_file,
    )
    if report.appended is not None:
        print(f"logged {report.appended} records")
    if report.refreshed:
        _print_counts(report.refreshed)
    print("answers:", collection.answers.location)


def _ingest(collection: Collection, options: Namespace) -> None:
    """Append the chunks of documents to the log."""
    spark = collection.spark
    files = options.documents
    settings = _build_ingest_settings(spark, options)
    run_time = as_utc(options.time)
    with Scratch(spark) as scratch:
        if options.changed_only:
            report = ingest.load_changed_files(
                files, collection, settings, scratch, run_time
            )
            logged_count = report.groupBy().sum("chunks").first()[0] or 0
        else:
            logged_count = ingest.load_files(
                files, collection, settings, scratch, run_time
            ).count()
    rejected_df = collection.rejected_files.read()
    rejected_count = rejected_df.filter(rejected_df.processed_at == run_time).count()
    print(f"logged {logged_count} records, rejected {rejected_count} files")


def _watch(collection: Collection, options: Namespace) -> None:
    """Append the chunks of documents to the log as the files arrive."""
    spark = collection.spark
    progress = Progress(
        f"{options.collection}/watch_progress", available_now=options.once
    )
    file_stream = read_folder_stream(spark, options.documents)
    settings = _build_ingest_settings(spark, options)
    start_file_ingestion(file_stream, progress, collection, settings).awaitTermination()


def _refresh(collection: Collection, options: Namespace) -> None:
    """Bring the index up to date from the log."""
    refresh_fn = refresh.refresh_incremental if options.recent else refresh.refresh
    _print_counts(refresh_fn(_require_table(collection.log).read(), collection))


def _answer(collection: Collection, options: Namespace) -> None:
    """Write each question's nearest passages as JSON Lines."""
    spark = collection.spark
    with Scratch(spark) as scratch:
        answering.answer(
            read_questions(spark, options.questions),
            _require_table(collection.index).read(),
            _build_embedder(spark, options),
            collection.answers,
            scratch,
            k=options.hits,
            single_file=options.single_file,
            overwrite=not options.no_overwrite,
        )
    print("answers:", collection.answers.location)


def _compact(collection: Collection, options: Namespace) -> None:
    """Drop repeated and old superseded records from the log."""
    retained_count, dropped_count = log_upkeep.compact(
        _require_table(collection.log), options.keep_from
    )
    print(f"kept {retained_count} records, dropped {dropped_count}")


def _prune(collection: Collection, options: Namespace) -> None:
    """Delete the index entries that documents left behind when they shrank."""
    counts = index_upkeep.prune(collection.index, _require_table(collection.log).read())
    print(f"deleted {counts.deleted} entries, {counts.remaining} remain")


def _delete_withdrawn(collection: Collection, options: Namespace) -> None:
    """Take withdrawn documents out of the log, the snapshot and the index."""
    log = _require_table(collection.log)
    notices_df = collection.spark.read.parquet(options.notices)
    report = log_upkeep.erase_documents(log, collection.snapshot, notices_df)
    erased_count = report.groupBy().sum("erased_rows").first()[0] or 0
    counts = index_upkeep.remove_documents(collection.index, log.read(), notices_df)
    print(
        f"erased {erased_count} records, deleted {counts.deleted} entries, {counts.remaining} remain"
    )


def _require_table(table: StoredTable) -> StoredTable:
    """Raise if the table is missing, since reading it as empty would hide a mistyped path."""
    if not table.exists():
        raise FileNotFoundError(f"nothing is stored at {table.location}")
    return table


def _print_counts(counts: refresh.RefreshCounts) -> None:
    print(
        f"upserted {counts.upserted}, rejected {counts.rejected}, {counts.total} in the index"
    )


def _build_ingest_settings(
    spark: SparkSession, options: Namespace
) -> ingest.IngestSettings:
    parser_overrides = {"pdf": LayoutModelParser()} if options.any_pdf else {}
    line_readers = {} if options.tagged_only else layout.DEFAULT_READERS
    if options.glyphs:
        line_readers = layout.build_ocr_readers(spark.read.parquet(options.glyphs))
    return ingest.IngestSettings(
        _build_embedder(spark, options),
        Splitter(options.chunk_size, options.chunk_overlap),
        parsers={**DEFAULT_PARSERS, **parser_overrides},
        strict=options.strict,
        name_by_path=options.name_by_path,
        line_readers=line_readers,
    )


def _build_embedder(spark: SparkSession, options: Namespace) -> Embedder:
    if options.token_vectors:
        return TokenVectorModel(
            spark.read.parquet(options.token_vectors), options.dimension
        )
    if options.onnx:
        return BatchedModel(partial(onnx_encoder, options.onnx), options.dimension)
    if options.server:
        return BatchedModel(partial(server_encoder, *options.server), options.dimension)
    logger.warning(
        "no model was named: using feature hashing, which matches words, not meaning"
    )
    return HashingModel(options.dimension)


def _to_hadoop_path(path: str) -> str:
    """Rewrite ``s3://`` URIs to the ``s3a://`` scheme used by Hadoop's connector."""
    return f"s3a{path[2:]}" if path.startswith("s3://") else path


def _parse_count(text: str) -> int:
    if not text.isdigit() or int(text) < 1:
        raise ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="passagework", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in (_add_collection_options, *option_groups):
            add_options(subparser)
        return subparser

    add_command(
        "run",
        _run,
        _add_document_options,
        _add_time_option,
        _add_question_options,
        _add_model_options,
    )
    add_command(
        "ingest", _ingest, _add_document_options, _add_time_option, _add_model_options
    ).add_argument(
        "--changed-only",
        action="store_true",
        help="skip files that are logged as they are",
    )
    add_command(
        "watch", _watch, _add_document_options, _add_model_options
    ).add_argument(
        "--once",
        action="store_true",
        help="stop when all files that are there now are logged",
    )
    add_command("refresh", _refresh).add_argument(
        "--recent",
        action="store_true",
        help="read only the days since the last refresh",
    )
    add_command(
        "answer", _answer, _add_question_options, _add_model_options
    ).add_argument(
        "--no-overwrite", action="store_true", help="fail if there are answers already"
    )
    add_command("compact", _compact).add_argument(
        "--keep-from",
        type=datetime.fromisoformat,
        required=True,
        help="keep history from then on",
    )
    add_command("prune", _prune)
    add_command("withdraw", _delete_withdrawn).add_argument(
        "--notices",
        type=_to_hadoop_path,
        required=True,
        help="Parquet table of path, withdrawn_at",
    )
    return parser


def _add_collection_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "collection", type=_to_hadoop_path, help="folder of the log, index and exports"
    )
    parser.add_argument(
        "--dimension",
        type=_parse_count,
        default=64,
        help="of the vectors (default: 64)",
    )
    parser.add_argument(
        "--log-format", default="parquet", help="parquet (default), orc or json"
    )
    parser.add_argument(
        "--buckets", type=_parse_count, help="of a new index; allow about 1 GB for each"
    )
    parser.add_argument(
        "--cores", type=_parse_count, help="run on this machine, with this many cores"
    )


def _add_model_options(parser: ArgumentParser) -> None:
    model_group = parser.add_mutually_exclusive_group()
    model_group.add_argument(
        "--token-vectors", type=_to_hadoop_path, help="Parquet table of token, vector"
    )
    model_group.add_argument(
        "--onnx", metavar="FOLDER", help="holds model.onnx and tokenizer.json"
    )
    model_group.add_argument(
        "--server", nargs=2, metavar=("URL", "MODEL"), help="an embedding server"
    )


def _add_document_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--documents", type=_to_hadoop_path, required=True, help="a folder or a file"
    )
    parser.add_argument("--chunk-size", type=int, default=Splitter.size)
    parser.add_argument("--chunk-overlap", type=int, default=Splitter.overlap)
    pdf_group = parser.add_mutually_exclusive_group()
    pdf_group.add_argument(
        "--tagged-only", action="store_true", help="reject PDF files without tags"
    )
    pdf_group.add_argument(
        "--glyphs",
        type=_to_hadoop_path,
        help="Parquet table of the scans' glyph, pixels",
    )
    pdf_group.add_argument(
        "--any-pdf", action="store_true", help="parse PDF files with docling"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail if a file yields no chunk"
    )
    parser.add_argument(
        "--name-by-path", action="store_true", help="put whole paths in ids"
    )


def _add_time_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--time", type=datetime.fromisoformat, help="of the run (default: now)"
    )


def _add_question_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--questions", type=_to_hadoop_path, required=True, help="one on each line"
    )
    parser.add_argument(
        "--hits", type=_parse_count, default=DEFAULT_TOP_K, help="for each question"
    )
    parser.add_argument(
        "--single-file", action="store_true", help="one file for each export"
    )
