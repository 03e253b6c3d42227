"""Extract ordered, labelled text items from binary document content."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from passagework.formats import pdf, plain, web
from passagework.functions.paths import stem
from passagework.functions.slicing import (
    bounded_slices,
    release_memory,
    use_small_batches,
)

# Parses a document's bytes into (label, text) pairs, raising an exception on failure.
Parser = Callable[[bytes], Iterable[tuple]]

# Parsers keyed by lower-case file extension.
DEFAULT_PARSERS: Mapping[str, Parser] = {"pdf": pdf.read_items, "txt": plain.read_items}

_ITEM_SCHEMA = "label string, text string"


def parse_files(
    files: DataFrame,
    parsers: Mapping[str, Parser] = DEFAULT_PARSERS,
    item_schema: str = _ITEM_SCHEMA,
) -> DataFrame:
    """Replace each file's ``content`` with an ``items`` array and a ``failure`` reason.

    ``failure`` is "unsupported" if no parser matches the extension of ``path``, "unreadable" if
    the content is null or the parser raises an exception, and null otherwise. A failed file has
    null items and does not affect other files.
    """
    file_type = F.coalesce(
        *(
            F.when(F.col("path").rlike(rf"(?i)\.\Q{extension}\E\z"), extension)
            for extension in parsers
        )
    )
    failure = F.when(file_type.isNull(), "unsupported").when(
        F.col("items").isNull(), "unreadable"
    )
    return _parse_documents(files, file_type, parsers, item_schema).withColumn(
        "failure", failure
    )


def extract_file_items(
    files: DataFrame, parsers: Mapping[str, Parser] = DEFAULT_PARSERS
) -> DataFrame:
    """Return one ``(path, title, item_index, label, text)`` row per item of each readable file."""
    parsed_files = parse_files(files.select("path", "content"), parsers)
    return _explode_items(
        parsed_files.select("path", stem("path").alias("title"), "items")
    )


def extract_html_items(pages: DataFrame) -> DataFrame:
    """Return one ``(page_id, item_index, label, text)`` row per item in each page's ``html``."""
    contents = pages.select("page_id", F.col("html").cast("binary").alias("content"))
    return _explode_items(
        _parse_documents(
            contents, F.lit("html"), {"html": web.read_items}, _ITEM_SCHEMA
        )
    )


def pages_to_document_items(pages: DataFrame) -> DataFrame:
    """Convert pages to document items, with ``page_ID.html`` paths since URLs may not be unique."""
    title = F.format_string("page_%d", "page_id")
    path = F.concat(title, F.lit(".html")).alias("path")
    return extract_html_items(pages).select(
        path, title.alias("title"), "item_index", "label", "text"
    )


def _explode_items(documents: DataFrame) -> DataFrame:
    key_columns = documents.drop("items").columns
    items = documents.select(
        *key_columns, F.posexplode("items").alias("item_index", "item")
    )
    return items.select(*key_columns, F.col("item_index").cast("bigint"), "item.*")


def _parse_documents(
    documents: DataFrame,
    file_type: Column,
    parsers: Mapping[str, Parser],
    item_schema: str,
) -> DataFrame:
    items_type = ArrayType(StructType.fromDDL(item_schema))
    arrow_type = to_arrow_type(items_type)
    passthrough_schema = documents.drop("content").schema

    def parse_content(
        parser_key: str | None, content: bytes | None
    ) -> list[tuple] | None:
        if parser_key is None or content is None:
            return None
        try:
            return list(parsers[parser_key](content))
        except (ImportError, MemoryError):
            # These are executor failures and must not mark the document as unreadable.
            raise
        except Exception:
            return None

    def parse_batch(files: pa.RecordBatch) -> pa.RecordBatch:
        contents = (content.as_py() for content in files["content"])
        items = pa.array(
            map(parse_content, files["_kind"].to_pylist(), contents), arrow_type
        )
        return files.select(passthrough_schema.names).append_column("items", items)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Slice to limit memory: as Python objects, items are many times larger than the files.
            yield from (
                parse_batch(batch[row_slice])
                for row_slice in bounded_slices(batch["content"])
            )
            release_memory()

    use_small_batches(documents.sparkSession)
    supported_content = F.when(file_type.isNotNull(), F.col("content"))
    schema = StructType([*passthrough_schema, StructField("items", items_type)])
    return documents.withColumns(
        {"_kind": file_type, "content": supported_content}
    ).mapInArrow(parse_partition, schema)
