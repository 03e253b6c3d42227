"""Test the single-document parsers. All documents, including corrupt ones, are synthetic."""

import sys
import zlib
from unittest.mock import MagicMock

import pytest

from passagework.formats import pdf, pdf_lines, plain, web
from passagework.formats.any_pdf import LayoutModelParser
from tests.support import make_pdf, tagged


@pytest.mark.parametrize("compress", [False, True])
def test_pdf_blocks_become_labelled_items_in_page_order(compress):
    first_page = (
        tagged("Title", b"Name")
        + tagged("P", b"one ", b"", b"two")
        + tagged("Artifact", b"1")
    )
    content = make_pdf(
        first_page, tagged("H1", b"Part") + tagged("P"), compress=compress
    )
    assert pdf.read_items(content) == [
        ("title", "Name"),
        ("text", "one   two"),
        ("other", "1"),
        ("section_header", "Part"),
        ("text", ""),
    ]


@pytest.mark.parametrize(
    ("written", "text"),
    [
        (rb"a\(b\) \\ \n\t\q", "a(b) \\ \n\tq"),
        (rb"(nested (twice)) 1\) %", "(nested (twice)) 1) %"),
        (rb"a\361o \200 \0610 \7", "año € 10 \a"),
        (b"a\xf1o \x96 \x81", "año – \x81"),
        (b"broken \\\nline", "broken line"),
        (rb"ends in \\", "ends in \\"),
        (
            b"EMC /LI BMC (x) Tj >> stream\nendstream",
            "EMC /LI BMC (x) Tj >> stream\nendstream",
        ),
    ],
)
def test_pdf_strings_are_unescaped(written, text):
    content = make_pdf(tagged("P", written), tagged("LI", b"next"))
    assert pdf.read_items(content) == [("text", text), ("list_item", "next")]
    assert [line.text for line in pdf_lines.read_lines(content)] == [text, "next"]


def test_parses_kerned_and_hexadecimal_pdf_text():
    page = b"/P <</MCID 0>> BDC BT [(Ke) -20 (rn)] TJ % (remark\n<48 656> Tj (next) ' ET EMC"
    assert pdf.read_items(make_pdf(page)) == [("text", "Kern He` next")]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"<html>Not found</html>",
        make_pdf(tagged("P", b"cut off"))[:-4],
        make_pdf(zlib.compress(tagged("P", b"short"))[:-6]).replace(
            b">>", b"/FlateDecode >>", 1
        ),
    ],
)
def test_corrupt_pdf_files_raise(content):
    with pytest.raises((ValueError, zlib.error)):
        pdf.read_items(content)


def test_pdf_lines_apply_translation_and_scaling():
    page = (
        b"q 2 0 0 2 10 0 cm BT /F1 5 Tf 20 300 Td (a) Tj 0 -6 TD (b) Tj T* (c) Tj ET Q "
        b"BT /F2 1 Tf 12 0 0 12 70 90 Tm (d) Tj ET q 100 0 0 50 5 7 cm /Im1 Do Q"
    )
    assert [line[1:5] for line in pdf_lines.read_lines(make_pdf(page))] == [
        (50, 600, 10, "a"),
        (50, 588, 10, "b"),
        (50, 576, 10, "c"),
        (70, 90, 12, "d"),
        (5, 57, 0, None),
    ]


def test_layout_parser_caches_converter_and_reports_load_failure(monkeypatch):
    mock_docling = MagicMock()
    item = MagicMock(text="Words", label=MagicMock(value="text"))
    mock_docling.DocumentConverter.return_value.convert.return_value.document.texts = [
        item
    ]
    for module_name in ("docling.datamodel.base_models", "docling.document_converter"):
        monkeypatch.setitem(sys.modules, module_name, mock_docling)
    parser = LayoutModelParser()
    assert parser(b"one") == parser(b"two") == [("text", "Words")]
    assert mock_docling.DocumentConverter.call_count == 1
    mock_docling.DocumentConverter.side_effect = OSError("no models")
    with pytest.raises(ImportError, match="need docling"):
        LayoutModelParser()(b"three")


def test_text_files_are_split_on_line_feeds_only():
    items = plain.read_items("uno\r\n\n dos\u2028tres\n".encode())
    assert items == [("text", "uno\r"), ("text", " dos\u2028tres")]


@pytest.mark.parametrize(
    ("html", "items"),
    [
        (
            "<TITLE>a &amp; b</Title>out<h1>c</h1>",
            [("title", "a & b"), ("section_header", "c")],
        ),
        ("<p><b>a<br/>b<p> c </b></article>d", [("text", "a\nb"), ("text", " c ")]),
        (
            '<p>a<script>"</p><li>"</script><!-- <p> -->b<style>p{}</style></p>',
            [("text", "ab")],
        ),
        (
            '<li title="a>b">c</p>d</li><footer>&#169;',
            [("list_item", "cd"), ("page_footer", "©")],
        ),
        ("<p>a<![odd]>b <3 &c<!-- cut off <p>d", [("text", "ab <3 &c")]),
        ("<p>a &b", [("text", "a &b")]),
        ("<pre>a</pre><link><p></p><p>b</body>c", [("text", ""), ("text", "b")]),
    ],
)
def test_parses_html_into_items(html, items):
    assert web.read_items(html.encode()) == items
