"""Tests for untagged and scanned PDFs. The small files, including corrupt ones, are synthetic."""

import re
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from passagework.formats import pdf, pdf_lines
from passagework.functions.splitting import Splitter
from passagework.operators.layout import (
    parse_layout_items,
    parse_with_layout_fallback,
    build_ocr_readers,
)
from passagework.plans.ingest import load_files
from passagework.queries import runs
from passagework.sources.scratch import Scratch
from passagework.sources.tables import read_table
from tests.support import (
    NOON,
    assert_same_rows,
    make_tracked_text_factory,
    collect_dicts,
    make_dummy_files,
    create_df,
    make_pdf,
    table,
    tagged,
    collect_sorted_tuples,
)

FILES_SCHEMA = "path string, content binary"


@pytest.fixture
def readers(spark, sample_dir):
    return build_ocr_readers(read_table(spark, sample_dir, "scan_glyphs"))


@pytest.fixture
def scan(sample_dir):
    """Render ``(row, column, text)`` lines as a noisy scanned page on an offset character grid."""
    glyphs = table(sample_dir, "scan_glyphs")
    glyph_bitmaps = {row["glyph"]: np.reshape(row["pixels"], (12, 6)) for row in glyphs}

    def render_page(offset: int, *lines: tuple[int, int, str]) -> bytes:
        bitmap = np.random.default_rng(offset).random((842, 595)) < 0.0005
        for row, column, text in lines:
            top = 12 * row + offset
            left = 6 * column + offset // 2
            line_bitmap = np.hstack([glyph_bitmaps[glyph] for glyph in text]) > 0
            bitmap[top : top + 12, left : left + 6 * len(text)] ^= line_bitmap
        pixels = np.packbits(~bitmap, axis=1).tobytes().hex().encode()
        return (
            b"q 595 0 0 842 0 0 cm\nBI /W 595 /H 842 /BPC 1 /CS /G /F /AHx ID %b> EI Q"
            % pixels
        )

    return render_page


def test_scanned_pdf_items_are_labelled_in_reading_order(readers, scan):
    page1 = scan(
        5,
        (1, 8, "Running head"),
        (6, 8, "A title that is long enough to reach well into the second column"),
        (8, 8, "FIRST PART"),
        (10, 8, "The left column is"),
        (11, 8, "read first, señor."),
        (8, 52, "Then this one"),
        (67, 47, "1"),
    )
    page2 = scan(
        11, (6, 8, "a) a point"), (8, 8, "Fig. 3: a drawing."), (10, 8, "[3] A note.")
    )
    items_df = parse_layout_items(
        create_df(FILES_SCHEMA, [("a.pdf", make_pdf(page1, page2, scan(0)))]), readers
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(items_df, "item_index", "label", "text")
    ] == [
        ("page_header", "Running head"),
        ("title", "A title that is long enough to reach well into the second column"),
        ("section_header", "FIRST PART"),
        ("text", "The left column is read first, señor."),
        ("text", "Then this one"),
        ("page_footer", "1"),
        ("list_item", "a) a point"),
        ("caption", "Fig. 3: a drawing."),
        ("footnote", "[3] A note."),
        ("picture", ""),
    ]


def test_every_file_is_ingested_or_rejected(spark, collection, settings, readers, scan):
    line_template = b"BT /F1 10 Tf 50 700 Td %b Tj ET"
    contents = {
        "tagged.pdf": make_pdf(tagged("P", b"Tagged.")),
        "untagged.pdf": make_pdf(line_template % b"(Typeset.)"),
        "scan.pdf": make_pdf(scan(3, (6, 8, "Title"), (8, 8, "Scanned."))),
        "blank.pdf": make_pdf(scan(0)),
        "coded.pdf": make_pdf(line_template % b"<002B0048>"),
        "font.pdf": make_pdf(line_template % b"(+H)").replace(
            b"%%EOF", b"<< /Subtype /Type0 >>\n%%EOF"
        ),
        "cut.pdf": make_pdf(line_template % b"(Lost.)")[:-9],
        "other.doc": b"text",
    }
    files_df = create_df(FILES_SCHEMA, list(contents.items()))
    load_files(
        files_df,
        collection,
        replace(settings, line_readers=readers),
        Scratch(spark),
        NOON,
    )
    assert collect_sorted_tuples(collection.log.read(), "chunk") == [
        ("Scanned.",),
        ("Tagged.",),
        ("Typeset.",),
    ]
    expected_failures = [
        (f"{name}.pdf", "unreadable") for name in ("coded", "cut", "font")
    ]
    expected_failures.append(("other.doc", "unsupported"))
    rejected_rows = collect_sorted_tuples(
        collection.rejected_files.read(), "path", "reason"
    )
    assert rejected_rows == [("blank.pdf", "no_chunks"), *expected_failures]
    errors_df = parse_layout_items(files_df, readers).filter("reason IS NOT NULL")
    assert collect_sorted_tuples(errors_df, "path", "reason") == [
        ("blank.pdf", "no_text"),
        *expected_failures,
    ]


def test_metadata_stream_is_not_parsed_as_page():
    content = make_pdf(b"<x> BI Do </x>", b"BT /F1 9 Tf 5 7 Td (a) Tj ET")
    content = content.replace(b"<< /Length", b"<< /Type /Metadata /Length", 1)
    assert [(line.page, line.text) for line in pdf_lines.read_lines(content)] == [
        (0, "a")
    ]


def extract_expected_paragraphs(content: bytes) -> list[str]:
    """Extract an archive file's body paragraphs using its generator's exact layout metrics."""
    blocks = []
    for stream in pdf.iter_content_streams(content):
        matches = re.findall(rb"(?m)^BT /F1 (\d+) Tf (\d+) (\d+) Td (.*) ET$", stream)
        lines = sorted(
            (int(x) > 297, -int(y), int(size), text_ops)
            for size, x, y, text_ops in matches
        )
        expected_next_line = None
        for is_right_column, neg_y, size, text_ops in (
            line for line in lines if 60 < -line[1] < 794
        ):
            if (is_right_column, neg_y, size) != expected_next_line:
                blocks.append((size, []))
            blocks[-1][1].append(pdf.extract_text(text_ops))
            expected_next_line = is_right_column, neg_y + size + 2, size
    texts = (" ".join(lines) for size, lines in blocks if 2 * size == blocks[0][0])
    return [text for text in texts if not re.match(r"([-•]|\d+\)|[a-z]\)) ", text)]


def test_archive_is_ingested_alongside_other_files(spark, sample_dir):
    archive = {row["path"]: row["content"] for row in table(sample_dir, "layout_files")}
    rows = collect_dicts(runs.ingest_untagged_files(spark, sample_dir))
    chunks_by_path = defaultdict(list)
    non_archive_rows = [row for row in rows if row["path"] not in archive]
    assert_same_rows(non_archive_rows, runs.ingest_files(spark, sample_dir))
    for row in sorted(rows, key=lambda row: row["chunk_index"]):
        assert row["chunk_index"] == len(chunks_by_path[row["path"]])
        chunks_by_path[row["path"]].append(row["chunk"])

    vocabulary, ocr_words = {
        row["token"] for row in table(sample_dir, "token_vectors")
    }, []
    for path, content in archive.items():
        if not (content or b"").rstrip().endswith(b"%%EOF"):
            assert not chunks_by_path[path]
        elif b" ID " in next(pdf.iter_content_streams(content))[:99]:
            ocr_words += re.findall(r"[^\W\d]+", " ".join(chunks_by_path[path]).lower())
        else:
            paragraphs = extract_expected_paragraphs(content)
            assert chunks_by_path[path] == [
                chunk for text in paragraphs for chunk in Splitter().split(text)
            ]
    assert (
        len(ocr_words) > 500
        and np.mean([word in vocabulary for word in ocr_words]) > 0.9
    )


def test_layout_fallback_limits_files_held_in_memory(spark):
    make_text = make_tracked_text_factory()
    files_df = make_dummy_files(spark, 400, 10_000)
    line_readers = {"pdf": lambda _: [pdf_lines.Line(1, 50, 400, 9, make_text())]}
    with Scratch(spark) as scratch:
        parsed = collect_dicts(
            parse_with_layout_fallback(
                files_df, {"pdf": lambda _: []}, line_readers, scratch
            )
        )
    in_memory_counts = [int(item["text"]) for file in parsed for item in file["items"]]
    assert len(in_memory_counts) == 400 and max(in_memory_counts) < 60
