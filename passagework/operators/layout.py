"""Extract items by page layout analysis, for documents without structure tags.

Readers only report lines and their positions. Window functions over a page's lines detect columns,
reading order and paragraphs, and windows over a document's paragraphs label them. A scanned page
produces a "picture" item unless the reader extracts its lines with OCR.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagework.formats.pdf_lines import LINE_SCHEMA, Line, read_lines
from passagework.formats.scans import Typeface
from passagework.functions.paths import stem
from passagework.operators.extraction import Parser, parse_files
from passagework.sources.scratch import Scratch, stage

# Functions that parse a document's bytes into lines, keyed by file extension.
DEFAULT_READERS: Mapping[str, Parser] = {"pdf": read_lines}

# Capped because the typeface is serialized with every task.
MAX_GLYPHS = 4096

# Target partition size. Each of about a dozen sorts buffers all the lines in its task.
BYTES_PER_TASK = 16 << 20
_MIN_BYTES_PER_TASK = 1 << 20
# Per-line overhead, excluding the text.
_BYTES_PER_LINE = 200

# Maximum distances of running headers and footers from the page edges.
_HEADER_POINTS, _FOOTER_POINTS = 48, 60
# Page regions, in reading order.
_HEADER, _FIRST_COLUMN, _SECOND_COLUMN, _FOOTER = range(4)
# A second column starts right of centre, or where this many lines align this far from the margin.
_COLUMN_LINES = 3
_COLUMN_POINTS = 150
# A vertical gap larger than this multiple of the font size starts a new paragraph.
_PARAGRAPH_GAP = 1.7
# A font larger or smaller than the body font by this factor indicates a heading or a footnote.
_FONT_SIZE_RATIO = 1.08

# Regexes that identify item labels by text prefix or content.
_PATTERNS = {
    "list_item": r"^\s*([-•*·▪]|(\d{1,3}|[a-z])\))\s",
    "caption": r"(?i)^\s*(fig(\.|ure|ura)|tab(\.|le|la))\s*\d",
    "footnote": r"^\s*\[\d+\]\s",
    "formula": r"^\s*\S{1,12} = .{1,80}\z",
}
_PAGE_NUMBER_PATTERN = (
    r"(?i)^[\s\p{P}]*(page|página)?\s*\d+(\s*(/|of|de)\s*\d+)?[\s\p{P}]*\z"
)


def build_ocr_readers(glyphs: DataFrame, cell_width: int = 6) -> Mapping[str, Parser]:
    """Build readers that also run OCR on scans, using a typeface of ``(glyph, pixels)`` rows."""
    rows = sorted(glyphs.select("glyph", "pixels").take(MAX_GLYPHS + 1))
    if len(rows) > MAX_GLYPHS:
        raise ValueError(f"a typeface may have at most {MAX_GLYPHS} glyphs")
    if not rows:
        return DEFAULT_READERS
    characters, pixels = zip(*rows)
    typeface = Typeface(
        characters, np.array(pixels, np.uint8).reshape(len(rows), -1, cell_width)
    )
    return {"pdf": partial(read_lines, typeface=typeface)}


def parse_layout_items(
    files: DataFrame,
    readers: Mapping[str, Parser] = DEFAULT_READERS,
    use_tags: bool = True,
) -> DataFrame:
    """Return ``(path, title, item_index, label, text, page, reason)`` per paragraph or picture.

    If a file has tags, they determine the paragraphs and their labels, unless ``use_tags`` is
    false. ``reason`` explains missing text: a picture has "no_text", and a file without items
    has one row with "unsupported", "unreadable" or "no_text".
    """
    parsed_files = parse_files(files.select("path", "content"), readers, LINE_SCHEMA)
    return _build_items(stage(parsed_files), use_tags)


def parse_with_layout_fallback(
    files: DataFrame,
    parsers: Mapping[str, Parser],
    readers: Mapping[str, Parser],
    scratch: Scratch,
) -> DataFrame:
    """Like ``parse_files``, but fall back to layout analysis when a parser finds no items.

    File content is read once and never shuffled. Files that need no fallback are not shuffled.
    """

    def parse_items_or_lines(extension: str, content: bytes) -> list[Line]:
        items = [
            Line(None, 0, 0, 0, text, tag=label)
            for label, text in parsers[extension](content)
        ]
        return (
            list(readers[extension](content))
            if extension in readers and not items
            else items
        )

    def make_item(label: Column, text: Column) -> Column:
        return F.struct(label.alias("label"), text.alias("text"))

    combined_parsers = {
        extension: partial(parse_items_or_lines, extension) for extension in parsers
    }
    parsed_files = scratch.stage(parse_files(files, combined_parsers, LINE_SCHEMA))
    has_lines = F.get("items", 0)["page"].isNotNull()
    tagged_items = F.transform(
        "items", lambda line: make_item(line["tag"], line["text"])
    )
    indexed_item = F.struct(
        "item_index", make_item(F.col("label"), F.col("text")).alias("item")
    )
    by_file = _build_items(parsed_files.filter(has_lines), use_tags=True).groupBy(
        "path"
    )
    layout_items = by_file.agg(
        F.sort_array(F.collect_list(indexed_item))["item"].alias("items")
    )
    fallback_files = (
        parsed_files.filter(has_lines).drop("items").join(layout_items, "path")
    )
    return (
        parsed_files.filter(~has_lines)
        .withColumn("items", tagged_items)
        .unionByName(fallback_files)
    )


def _estimate_num_partitions(parsed_files: DataFrame) -> int:
    """Estimate a partition count that scales with the line data to keep partition size bounded."""
    line_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_LINE
    lines = parsed_files.select(F.explode_outer("items.text").alias("text"))
    total_bytes = lines.agg(F.sum(line_bytes)).first()[0] or 0
    parallelism = parsed_files.sparkSession.sparkContext.defaultParallelism
    return max(
        total_bytes // BYTES_PER_TASK + 1,
        min(parallelism, total_bytes // _MIN_BYTES_PER_TASK),
    )


def _build_items(parsed_files: DataFrame, use_tags: bool) -> DataFrame:
    """Build items from parsed files. The input is read twice, so it should be staged."""
    lines = parsed_files.select(
        "path", "failure", F.posexplode_outer("items").alias("drawn", "line")
    )
    # Each document was one row, so it fits in a task. All windows below reuse this shuffle.
    lines = lines.repartition(_estimate_num_partitions(parsed_files), "path").select(
        "path", "failure", "drawn", "line.*"
    )
    if not use_tags:
        lines = lines.withColumns(
            {"block": F.lit(None), "tag": F.lit(None).cast("string")}
        )

    paragraphs = _paragraphs(_with_page_columns(lines))
    item_index = (
        F.row_number().over(Window.partitionBy("path").orderBy("page", "paragraph")) - 1
    )
    is_item = F.col("page").isNotNull()
    return _with_context(paragraphs).select(
        "path",
        stem("path").alias("title"),
        F.when(is_item, item_index).cast("bigint").alias("item_index"),
        F.when(is_item, _classify_paragraph()).alias("label"),
        F.when(is_item, F.col("text")).alias("text"),
        "page",
        F.coalesce("failure", F.when(F.col("lines") == 0, "no_text")).alias("reason"),
    )


def _with_page_columns(lines: DataFrame) -> DataFrame:
    """Add ``column``, the page region that contains each line."""
    x = F.col("x")
    y = F.col("y")
    page_window = Window.partitionBy("path", "page")
    is_untagged_text = F.col("text").isNotNull() & F.col("block").isNull()
    mid_y = y + F.col("size") / 2
    top_margin = F.when(
        is_untagged_text & (mid_y >= F.col("page_height") - _HEADER_POINTS), _HEADER
    )
    margin = top_margin.when(is_untagged_text & (mid_y <= _FOOTER_POINTS), _FOOTER)
    # If the body extends into a margin without a gap, that margin has no header or footer.
    body_y = F.when(margin.isNull() & is_untagged_text, y)
    gap = F.greatest(
        y - F.max(body_y).over(page_window), F.min(body_y).over(page_window) - y
    )
    with_margins = lines.withColumns(
        {"margin": margin, "apart": gap > _PARAGRAPH_GAP * F.col("size")}
    )
    all_separated = F.min("apart").over(Window.partitionBy("path", "page", "margin"))
    is_separated = F.coalesce(all_separated, F.lit(True))

    aligned_count = F.count("text").over(
        Window.partitionBy("path", "page", F.round("x"))
    )
    is_offset_column = (x - F.min("x").over(page_window) >= _COLUMN_POINTS) & (
        aligned_count >= _COLUMN_LINES
    )
    starts_second_column = F.col("margin").isNull() & (
        is_offset_column | (x > F.col("page_width") / 2)
    )
    with_edges = with_margins.withColumn(
        "edge", F.when(starts_second_column, F.floor("x"))
    )
    column = F.when(x >= F.min("edge").over(page_window), _SECOND_COLUMN).otherwise(
        _FIRST_COLUMN
    )
    return with_edges.withColumn(
        "column", F.coalesce(F.when(is_separated, F.col("margin")), column)
    )


def _paragraphs(lines: DataFrame) -> DataFrame:
    reading_order = Window.partitionBy("path", "page").orderBy(
        "column", F.desc("y"), "x", "drawn"
    )
    style = F.struct(
        "column", "block", F.when(F.col("block").isNull(), F.round("size", 1))
    )
    gap = F.lag("y").over(reading_order) - F.col("y")
    starts_paragraph = (
        ~style.eqNullSafe(F.lag(style).over(reading_order))
        | (F.col("block").isNull() & (gap > _PARAGRAPH_GAP * F.col("size")))
        | F.col("text").isNull()
    )
    ordered_texts = F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
    return (
        lines.withColumns(
            {"opens": starts_paragraph, "place": F.row_number().over(reading_order)}
        )
        .withColumn("paragraph", F.count_if("opens").over(reading_order))
        .groupBy("path", "page", "paragraph")
        .agg(
            F.array_join(ordered_texts, " ").alias("text"),
            F.count("text").alias("lines"),
            F.round(F.max("size"), 1).alias("size"),
            *(
                F.max(name).alias(name)
                for name in ("tag", "column", "scanned", "failure")
            ),
        )
    )


def _with_context(paragraphs: DataFrame) -> DataFrame:
    """Add candidate labels based on position and text patterns, and document-level font sizes."""
    text = F.col("text")
    size = F.col("size")
    document_window = Window.partitionBy("path")
    last_paragraph = F.max("paragraph").over(Window.partitionBy("path", "page"))
    edge = F.when(F.col("paragraph") == 1, _HEADER).when(
        F.col("paragraph") == last_paragraph, _FOOTER
    )
    same_text_window = Window.partitionBy(
        "path", "edge", F.regexp_replace("text", r"\d+", "")
    )
    is_repeated = (F.col("lines") == 1) & (F.count("*").over(same_text_window) > 1)
    region = F.coalesce(F.when(is_repeated, F.col("edge")), "column")
    is_page_number = F.col("edge").isNotNull() & text.rlike(_PAGE_NUMBER_PATTERN)
    position_label = (
        F.when(F.col("lines") == 0, "picture")
        .when(
            (region == _FOOTER) | (is_page_number & (F.col("column") != _HEADER)),
            "page_footer",
        )
        .when(region == _HEADER, "page_header")
    )
    pattern_label = F.coalesce(
        *(F.when(text.rlike(pattern), label) for label, pattern in _PATTERNS.items())
    )
    with_labels = paragraphs.withColumn("edge", edge).withColumns(
        {"by_place": position_label, "by_wording": pattern_label}
    )

    in_text_flow = F.col("by_place").isNull()
    is_first = in_text_flow & (
        F.count_if(in_text_flow).over(document_window.orderBy("page", "paragraph")) == 1
    )
    is_caption_or_footnote = (
        F.col("by_wording").isin("caption", "footnote").eqNullSafe(True)
    )
    is_body = in_text_flow & ~F.col("is_first") & ~is_caption_or_footnote
    chars_per_font_size = F.sum(F.when(is_body, F.length("text"))).over(
        Window.partitionBy("path", "size")
    )
    with_font_stats = with_labels.withColumn("is_first", is_first).withColumn(
        "in_size", chars_per_font_size
    )
    return with_font_stats.withColumns(
        {
            "body_size": F.max(F.struct("in_size", "size")).over(document_window)[
                "size"
            ],
            "largest_size": F.max(size).over(document_window),
        }
    )


def _classify_paragraph() -> Column:
    text = F.col("text")
    size = F.col("size")
    body_size = F.col("body_size")
    tag = F.col("tag")
    # Scanned headings are all caps. Typeset headings use a larger font or, if the document has
    # none, are single lines without trailing punctuation.
    is_heading = (
        F.when(F.col("scanned"), text.rlike(r"\p{Lu}") & ~text.rlike(r"\p{Ll}"))
        .when(
            F.col("largest_size") > body_size * _FONT_SIZE_RATIO,
            size > body_size * _FONT_SIZE_RATIO,
        )
        .otherwise((F.col("lines") == 1) & text.rlike(r"[\p{L}\d]\z"))
    )
    return F.coalesce(
        F.when((F.col("lines") > 0) & (tag != "other"), tag),
        "by_place",
        tag,
        F.when(F.col("is_first") & (is_heading | F.col("scanned")), "title"),
        "by_wording",
        F.when(size * _FONT_SIZE_RATIO < body_size, "footnote"),
        F.when(is_heading, "section_header").otherwise("text"),
    )
