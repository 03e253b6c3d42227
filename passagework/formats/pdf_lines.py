"""Extract text lines and their page coordinates from simple PDFs, tagged or untagged."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import regex

from passagework.formats import pdf
from passagework.formats.scans import Typeface

_SHOW_TEXT = (b"Tj", b"TJ", b"'", b'"')
# Captures an instruction's raw operands and operator. An inline image counts as one operator.
_INSTRUCTION = regex.compile(
    rb"(?s)((?:[\s\d.+\-\[\]]++|%(literal)b|%(name)b|<<|>>|<[^>]*+>|%(comment)b|true|false)*+)"
    rb"(BI\s.*?[\s>]EI\b|[A-Za-z][A-Za-z*]*+|.|\Z)" % pdf.SYNTAX
)
_NAME = regex.compile(pdf.SYNTAX[b"name"])
_NUMBER = regex.compile(rb"(?<![^\s\]])[-+]?(?:\d+\.?\d*|\.\d+)")
_PAGE_SIZE = regex.compile(rb"/MediaBox\s*\[\s*0\s+0\s+(\d+\.?\d*)\s+(\d+\.?\d*)")
# Captures the width, height and data of a hex-encoded 1-bit inline image.
_BITMAP = regex.compile(
    rb"BI(?=[^>]*?/W (\d+))(?=[^>]*?/H (\d+))(?=[^>]*?/BPC 1\s)(?=[^>]*?/F /AHx)"
    rb"[^>]*?\sID\s([^>]*)>"
)


class Line(NamedTuple):
    """A text run, positioned in points from the page's lower-left corner. Images have no text.

    Lines in the same marked-content block share a ``block`` number and a ``tag`` label.
    """

    page: int
    x: float
    y: float
    size: float
    text: str | None
    block: int | None = None
    tag: str | None = None
    scanned: bool = False
    page_width: float = 595.0
    page_height: float = 842.0


LINE_SCHEMA = (
    "page int, x double, y double, size double, text string, block int, tag string, "
    "scanned boolean, page_width double, page_height double"
)


class _Frame(NamedTuple):
    """A coordinate transform with translation and scale. Rotation and skew are ignored."""

    x: float = 0.0
    y: float = 0.0
    across: float = 1.0
    up: float = 1.0

    def then(
        self, x: float, y: float, scale_x: float = 1.0, scale_y: float = 1.0
    ) -> "_Frame":
        origin = self.x + x * self.across, self.y + y * self.up
        return _Frame(*origin, self.across * scale_x, self.up * scale_y)


def read_lines(content: bytes, typeface: Typeface | None = None) -> Iterator[Line]:
    """Yield the text lines and images of all pages in drawing order.

    If ``typeface`` is given, a 1-bit image that contains text is replaced by its OCR lines.
    """
    media_box = _PAGE_SIZE.search(content)
    page_size = (
        {"page_width": float(media_box[1]), "page_height": float(media_box[2])}
        if media_box
        else {}
    )
    for page, stream in enumerate(pdf.iter_content_streams(content)):
        for line in _parse_page_lines(page, stream, typeface):
            yield line._replace(**page_size)


def _ocr_lines(
    page: int, image: bytes, transform: _Frame, typeface: Typeface | None
) -> list[Line]:
    if not typeface or not (bitmap := _BITMAP.match(image)):
        return []
    width = int(bitmap[1])
    height = int(bitmap[2])
    cell_height = typeface.pixels.shape[1]
    packed = np.frombuffer(bytes.fromhex(bitmap[3].decode()), np.uint8).reshape(
        height, -1
    )
    lines = []
    for column, row, text in typeface.read(np.unpackbits(~packed, axis=1, count=width)):
        position = transform.then(column / width, 1 - (row + cell_height) / height)
        lines.append(
            Line(
                page,
                position.x,
                position.y,
                abs(transform.up) * cell_height / height,
                text,
                scanned=True,
            )
        )
    return lines


def _parse_page_lines(
    page: int, stream: bytes, typeface: Typeface | None
) -> Iterator[Line]:
    transform_stack = [_Frame()]
    text_matrix = _Frame()
    font_size = leading = 0.0
    block = tag = None
    for index, (operands, _, operator) in enumerate(_INSTRUCTION.findall(stream)):
        if operator in (b"T*", b"'", b'"'):
            text_matrix = text_matrix.then(0, -leading)
        if operator in _SHOW_TEXT:
            position = transform_stack[-1].then(*text_matrix)
            text = pdf.extract_text(operands + operator)
            yield Line(
                page,
                position.x,
                position.y,
                abs(font_size * position.up),
                text,
                block,
                tag,
            )
            continue
        match operator[:2], [float(value) for value in _NUMBER.findall(operands)]:
            case b"BT", _:
                text_matrix = _Frame()
            case b"Tf", [new_font_size]:
                font_size = new_font_size
            case b"TL", [new_leading]:
                leading = new_leading
            case b"Td", [x, y]:
                text_matrix = text_matrix.then(x, y)
            case b"TD", [x, y]:
                text_matrix, leading = text_matrix.then(x, y), -y
            case b"Tm", [scale_x, _, _, scale_y, x, y]:
                text_matrix = _Frame(x, y, scale_x, scale_y)
            case b"cm", [scale_x, _, _, scale_y, x, y]:
                transform_stack[-1] = transform_stack[-1].then(x, y, scale_x, scale_y)
            case b"q", _:
                transform_stack.append(transform_stack[-1])
            case b"Q", _ if len(transform_stack) > 1:
                transform_stack.pop()
            case b"BM" | b"BD", _ if name := _NAME.search(operands):
                block, tag = index, pdf.get_tag_label(name[0])
            case b"EM", _:
                block = tag = None
            case b"BI" | b"Do", _:
                top_left = transform_stack[-1].then(0, 1)
                image_line = Line(page, top_left.x, top_left.y, 0.0, None)
                yield from _ocr_lines(
                    page, operator, transform_stack[-1], typeface
                ) or [image_line]
