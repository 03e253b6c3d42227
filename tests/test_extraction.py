"""Test document parsing on Spark. The inline documents, including corrupt ones, are synthetic."""

import html
import re

import pytest
from pyspark.sql import functions as F

from passagework.formats.pdf_lines import Line
from passagework.operators.extraction import extract_file_items
from passagework.operators.layout import parse_layout_items
from passagework.plans.ingest import RejectedDocumentsError, check_files
from passagework.queries import documents
from passagework.sources.files import read_folder, write_folder
from passagework.sources.stored import StoredTable
from passagework.sources.tables import read_table
from tests import plain_reading
from tests.support import (
    assert_same_rows,
    make_tracked_text_factory,
    make_dummy_files,
    create_df,
    make_pdf,
    table,
    tagged,
    collect_sorted_tuples,
)

FILES_SCHEMA = "path string, content binary"


def test_extracted_items_match_reference(spark, data_dir):
    assert_same_rows(
        documents.extract_items(spark, data_dir), plain_reading.items(data_dir)
    )


def test_rejected_files_match_reference(spark, data_dir):
    rejects = documents.rejected_files(spark, data_dir)
    assert dict(collect_sorted_tuples(rejects)) == plain_reading.get_rejected_files(
        data_dir
    )


def test_extracted_page_items_match_reference(spark, data_dir):
    labels = dict(
        title="title",
        h1="section_header",
        li="list_item",
        p="text",
        footer="page_footer",
    )
    tags = "|".join(labels)
    item_pattern = re.compile(
        rf"(?s)<({tags})>(.*?)(?=</\1>|<(?:{tags})>|</article>|</body>|\Z)"
    )
    expected = []
    for page in table(data_dir, "pages"):
        visible_html = re.sub(
            r"(?s)<!--.*?-->|<(script|style)>.*?</\1>", "", page["html"] or ""
        )
        for item_index, (tag, inner_html) in enumerate(
            item_pattern.findall(visible_html)
        ):
            text = html.unescape(
                re.sub(r"</?\w[^>]*>", "", inner_html.replace("<br>", "\n"))
            )
            expected.append((page["page_id"], item_index, labels[tag], text))
    assert collect_sorted_tuples(
        documents.extract_page_items(spark, data_dir)
    ) == sorted(expected)


def test_custom_parser_errors_are_isolated_per_file(spark):
    def parse_csv(content):
        return [("text", str(int(cell))) for cell in content.split(b",")]

    files = create_df(
        FILES_SCHEMA,
        [("d/a.v2.CSV", b"1,2"), ("b.csv", b"x"), ("c.txt", b"3"), ("csv", b"4")],
    )
    assert collect_sorted_tuples(
        extract_file_items(files.coalesce(1), {"csv": parse_csv})
    ) == [
        ("d/a.v2.CSV", "a.v2", 0, "text", "1"),
        ("d/a.v2.CSV", "a.v2", 1, "text", "2"),
    ]


def test_parser_import_error_propagates(spark):
    def raise_import_error(content):
        raise ImportError("no such library")

    with pytest.raises(Exception, match="no such library"):
        extract_file_items(
            create_df(FILES_SCHEMA, [("a.pdf", b"")]), {"pdf": raise_import_error}
        ).collect()


def test_strict_check_writes_rejects_and_raises(spark, tmp_path):
    rejects = StoredTable(spark, str(tmp_path))
    with pytest.raises(RejectedDocumentsError, match="b.txt"):
        check_files(
            create_df(FILES_SCHEMA, [("a.txt", b"text"), ("b.txt", b" ")]),
            rejects,
            strict=True,
        )
    assert collect_sorted_tuples(rejects.read()) == [("b.txt", "no_chunks")]


def test_folder_io_round_trips_and_validates_paths(spark, tmp_path):
    folder = str(tmp_path / "in [1]")
    with pytest.raises(FileNotFoundError):
        read_folder(spark, folder)
    assert (
        write_folder(
            create_df(FILES_SCHEMA, [("x=1/a.TXT", b"a"), ("b.txt", None)]), folder
        )
        == 1
    )
    assert collect_sorted_tuples(read_folder(spark, folder), "path", "content") == [
        (f"file:{folder}/x=1/a.TXT", b"a")
    ]
    with pytest.raises(FileExistsError):
        write_folder(create_df(FILES_SCHEMA, []), folder)
    with pytest.raises(Exception, match="leads out of the folder"):
        write_folder(
            create_df(FILES_SCHEMA, [("../a.txt", b"a")]), str(tmp_path / "other")
        )


def untagged(x: int, y: int, font_size: int, *lines: str) -> bytes:
    text_ops = " T* ".join(f"({line}) Tj" for line in lines)
    return f"BT /F1 {font_size} Tf {font_size * 1.2} TL {x} {y} Td {text_ops} ET\n".encode()


def test_layout_orders_and_labels_an_untagged_file(spark):
    def make_page(page_number: int, *blocks: bytes) -> bytes:
        header_and_footer = untagged(
            50, 820, 10, f"Annual notes {page_number}"
        ) + untagged(320, 30, 10, str(page_number))
        return b"".join(reversed(blocks)) + header_and_footer

    two_column_page = make_page(
        2,
        untagged(50, 760, 14, "First part."),
        untagged(50, 730, 10, "The left column is", "read first of all."),
        untagged(
            320,
            760,
            10,
            "The right column",
            "comes after it,",
            "though it starts higher.",
        ),
    )
    mixed_page = make_page(
        3,
        untagged(50, 760, 10, "- a point"),
        b"q 200 0 0 100 50 600 cm /Im1 Do Q\n",
        untagged(50, 590, 10, "Figure 2: a drawing."),
        untagged(50, 80, 7, "Small print."),
    )
    files = create_df(
        FILES_SCHEMA,
        [
            (
                "a.pdf",
                make_pdf(untagged(50, 700, 20, "Notes"), two_column_page, mixed_page),
            )
        ],
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            parse_layout_items(files), "item_index", "label", "text"
        )
    ] == [
        ("title", "Notes"),
        ("page_header", "Annual notes 2"),
        ("section_header", "First part."),
        ("text", "The left column is read first of all."),
        ("text", "The right column comes after it, though it starts higher."),
        ("page_footer", "2"),
        ("page_header", "Annual notes 3"),
        ("list_item", "- a point"),
        ("picture", ""),
        ("caption", "Figure 2: a drawing."),
        ("footnote", "Small print."),
        ("page_footer", "3"),
    ]


def test_layout_supports_custom_ocr_reader(spark):
    def mock_ocr(content):
        return [Line(0, 50, 688, 10, "a scan."), Line(0, 50, 700, 10, "Words from")]

    items = parse_layout_items(
        create_df(FILES_SCHEMA, [("a.tiff", b"pixels")]), {"tiff": mock_ocr}
    )
    assert collect_sorted_tuples(items, "label", "text") == [
        ("text", "Words from a scan.")
    ]


def test_inferred_layout_matches_pdf_tags(spark, sample_dir):
    files = read_table(spark, sample_dir, "source_files").filter(
        F.col("path").rlike("(?i)pdf$")
    )
    columns = "path", "item_index", "text", "label"
    expected = collect_sorted_tuples(extract_file_items(files), *columns)
    tagged_items = documents.extract_layout_items(spark, sample_dir).join(
        files, "path", "left_semi"
    )
    for items, min_accuracy in (
        (tagged_items, 1),
        (parse_layout_items(files, use_tags=False), 0.9),
    ):
        actual = collect_sorted_tuples(items.filter("reason IS NULL"), *columns)
        assert [row[:3] for row in actual] == [row[:3] for row in expected]
        num_correct = sum(
            (a[3] == "text") == (b[3] == "text") for a, b in zip(actual, expected)
        )
        assert num_correct >= min_accuracy * len(expected)


def test_layout_does_not_merge_tagged_blocks(spark):
    files = create_df(
        FILES_SCHEMA,
        [("a.pdf", make_pdf(tagged("P", b"Short") + tagged("LI", b"Point.")))],
    )
    assert collect_sorted_tuples(parse_layout_items(files), "item_index", "label") == [
        (0, "text"),
        (1, "list_item"),
    ]


def test_extraction_memory_is_bounded(spark):
    make_text = make_tracked_text_factory()
    items = extract_file_items(
        make_dummy_files(spark, 400, 10_000), {"pdf": lambda _: [("text", make_text())]}
    )
    paths, in_memory_counts = zip(*collect_sorted_tuples(items, "path", "text"))
    assert list(paths) == sorted(f"{i}.pdf" for i in range(400))
    assert max(map(int, in_memory_counts)) < 60
