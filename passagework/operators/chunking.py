"""Split text items into indexed chunks with ids and metadata."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagework.functions.paths import base_name, stem
from passagework.functions.splitting import Splitter
from passagework.functions.text import strip
from passagework.operators.extraction import DEFAULT_PARSERS, Parser, parse_files
from passagework.sources.scratch import Scratch

# Only items with exactly this label are indexed.
BODY_LABEL = "text"

ITEMS_PER_BLOCK = 1024


def chunk_id(source: Column, chunk_index: Column) -> Column:
    """Build a chunk id, such as ``report.pdf_chunk_7``."""
    return F.concat(source, F.lit("_chunk_"), chunk_index.cast("string"))


def select_body_text(items: DataFrame) -> DataFrame:
    """Return the non-blank body items, stripped and deduplicated."""
    return _filter_body_items(items).distinct()


def find_paths_without_body(items: DataFrame) -> DataFrame:
    """Return the ``path`` of each document that produces no chunks."""
    has_body_text = F.col("label").eqNullSafe(BODY_LABEL) & (strip("text") != "")
    body_counts = items.groupBy("path").agg(F.count_if(has_body_text).alias("usable"))
    return body_counts.filter(F.col("usable") == 0).select("path")


def split_items(items: DataFrame, splitter: Splitter = Splitter()) -> DataFrame:
    """Split body items into one ``(path, item_index, position, chunk)`` row per chunk."""
    chunks = F.posexplode(splitter.chunks(F.col("text"))).alias("position", "chunk")
    return select_body_text(items).select("path", "item_index", chunks)


def chunk_items(
    items: DataFrame,
    splitter: Splitter = Splitter(),
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return ``(path, title, chunk_index, chunk)`` rows, indexed from 0 within each document.

    Chunks are indexed within blocks of consecutive items, then offset by a running sum of the
    block sizes, so no task has to hold an entire document.
    """
    blocks = _chunk_item_blocks(items, splitter, items_per_block)
    sizes = blocks.select("path", "block", F.size("chunks").alias("size"))
    offset = F.sum("size").over(Window.partitionBy("path").orderBy("block")) - F.col(
        "size"
    )
    offsets = sizes.select("path", "block", offset.alias("offset")).filter(
        F.col("offset") > 0
    )
    chunks = blocks.join(offsets, ["path", "block"], "left").select(
        "path", "offset", F.posexplode("chunks").alias("place", "titled")
    )
    chunk_index = (F.coalesce("offset", F.lit(0)) + F.col("place")).cast("int")
    return chunks.select(
        "path", "titled.title", chunk_index.alias("chunk_index"), "titled.chunk"
    )


def _chunk_item_blocks(
    items: DataFrame, splitter: Splitter, items_per_block: int
) -> DataFrame:
    """Return one row per ``path`` and ``block``, with its ordered ``chunks`` and their titles.

    Each block is collected as a set of at most ``items_per_block`` items, so rows are
    deduplicated before the shuffle and the text is shuffled only once.
    """

    def add_title_to_chunks(item: Column) -> Column:
        title = item.title.alias("title")
        return F.transform(
            item.chunks, lambda chunk: F.struct(title, chunk.alias("chunk"))
        )

    item = F.struct(
        "item_index", "title", splitter.chunks(F.col("text")).alias("chunks")
    )
    return (
        _filter_body_items(items)
        .withColumn("block", F.floor(F.col("item_index") / items_per_block))
        # The join would otherwise add this filter to only one side, preventing shuffle reuse.
        .filter(F.col("path").isNotNull() & F.col("block").isNotNull())
        .withColumn("item", item)
        .groupBy("path", "block")
        .agg(
            F.flatten(
                F.transform(F.sort_array(F.collect_set("item")), add_title_to_chunks)
            ).alias("chunks")
        )
    )


def extract_body_text(
    files: DataFrame, parsers: Mapping[str, Parser] = DEFAULT_PARSERS
) -> DataFrame:
    """Replace each file's ``content`` with its ``title``, ``body`` texts and a ``reason``.

    ``reason`` explains why a file produces no chunks: "unsupported", "unreadable" or "no_chunks".
    It is null for all other files.
    """
    return extract_body_text_from_parsed(parse_files(files, parsers))


def extract_body_text_from_parsed(parsed_files: DataFrame) -> DataFrame:
    """Like ``extract_body_text``, for files already parsed into ``items`` and ``failure``."""
    body = F.filter("items", lambda item: item.label == BODY_LABEL)["text"]
    has_text = F.exists("body", lambda text: strip(text) != "")
    return (
        parsed_files.withColumns({"title": stem("path"), "body": F.array_compact(body)})
        .withColumn("reason", F.coalesce("failure", F.when(~has_text, "no_chunks")))
        .drop("items", "failure")
    )


def chunk_documents(
    documents: DataFrame,
    splitter: Splitter = Splitter(),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Split and explode each document's ``body`` array into ``chunk_index`` and ``chunk`` rows.

    Each document is a single row, so indexing needs no shuffle. A document without chunks keeps
    one row with both columns null. If a ``scratch`` directory is given, the split documents are
    staged there so the result can be read repeatedly without recomputing the split.
    """
    split_documents = documents.withColumn(
        "body", splitter.chunks_of_all(F.col("body"))
    )
    if scratch:
        split_documents = scratch.stage(split_documents)
    chunks = F.posexplode_outer("body").alias("chunk_index", "chunk")
    return split_documents.select(*split_documents.drop("body").columns, chunks)


def add_chunk_metadata(chunks: DataFrame, source: Column | None = None) -> DataFrame:
    """Replace each chunk's ``title`` and ``chunk_index`` with its ``id`` and ``metadata``.

    ``source`` identifies the document in both. It defaults to the file name, so documents with
    the same name in different directories overwrite each other. Pass the ``path`` column to
    avoid these collisions.
    """
    source = base_name("path") if source is None else source
    metadata = F.struct(
        source.alias("source"),
        "chunk_index",
        "title",
        F.length("chunk").alias("chunk_size"),
    )
    new_columns = {"id": chunk_id(source, F.col("chunk_index")), "metadata": metadata}
    return chunks.withColumns(new_columns).drop("title", "chunk_index")


def _filter_body_items(items: DataFrame) -> DataFrame:
    body_items = items.filter(F.col("label") == BODY_LABEL)
    stripped = body_items.select(
        "path", "item_index", "title", strip("text").alias("text")
    )
    return stripped.filter(F.col("text") != "")
