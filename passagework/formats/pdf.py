"""Parse simple PDFs: uncompressed or Flate content streams in page order, with Windows-1252 text.

Files that encode text as glyph IDs are rejected. For those, and for object streams or
encryption, pass a parser that wraps a full PDF library to the extraction operators instead.
"""

import codecs
import zlib
from collections.abc import Iterator

import regex

# Maps marked-content tags to labels. Any other tag is labelled "other".
_TAG_LABELS = {
    b"/P": "text",
    b"/Title": "title",
    b"/H1": "section_header",
    b"/LI": "list_item",
    b"/Caption": "caption",
    b"/Note": "footnote",
    b"/Formula": "formula",
}
# Backslash escapes in string literals; any other escaped character maps to itself.
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}
# The five bytes that Windows-1252 leaves undefined map to the code point of the same value.
_WINDOWS_1252 = "".join(
    bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(256)
)

# Regex fragments for string literals (whose parentheses may nest), names and comments.
SYNTAX = {
    b"literal": rb"(?P<literal>\((?:[^()\\]++|\\.|(?&literal))*+\))",
    b"name": rb"/[^\s()<>\[\]{}/%]*+",
    b"comment": rb"%[^\r\n]*+",
}
_STREAM = regex.compile(rb">>\s*stream\r?\n")
_LENGTH = regex.compile(rb"/Length\s+(\d+)(\s+\d+\s+R)?")
# Keys that identify metadata, images, fonts, colour profiles and other non-page streams.
_NON_PAGE_STREAM = regex.compile(rb"/(?:Type|Subtype|Length1|N|FunctionType)\b")
_COMPOSITE_FONT = regex.compile(rb"/Subtype\s*/Type0\b|/Identity-[HV]\b")
_ESCAPE = regex.compile(rb"(?s)\\(?:([0-7]{1,3})|\r\n?|\n|(.))")
_BLOCK = regex.compile(
    rb"(?s)(%(name)b)\s*(?:BMC|(?:<<[^>]*>>|%(name)b)\s*BDC)"
    rb"((?:[^(E%%/]++|%(literal)b|%(comment)b|%(name)b|E(?!MC))*+)" % SYNTAX
)
_STRING = regex.compile(
    rb"(?s)(?:%(literal)b|<([\s0-9A-Fa-f]*)>)[\s\d.+\-\]]*+(T[jJ]|['\"])?|%(comment)b"
    % SYNTAX
)


def read_items(content: bytes) -> list[tuple[str, str]]:
    """Return one ``(label, text)`` item per marked-content block, with strings joined by spaces."""
    return [
        (get_tag_label(tag), extract_text(instructions))
        for stream in iter_content_streams(content)
        for tag, instructions, _ in _BLOCK.findall(stream)
    ]


def iter_content_streams(content: bytes) -> Iterator[bytes]:
    """Yield decompressed page streams. Raise on a truncated, corrupt or glyph-encoded file."""
    if not (content.startswith(b"%PDF-") and content.rstrip().endswith(b"%%EOF")):
        raise ValueError("not a complete PDF file")
    end = 0
    while stream_match := _STREAM.search(content, end):
        _reject_composite_fonts(content[end : stream_match.start()])
        header = content[end : stream_match.start()].rpartition(b" obj")[2]
        length_match = _LENGTH.search(header)
        start = stream_match.end()
        has_direct_length = length_match and not length_match[2]
        end = (
            start + int(length_match[1])
            if has_direct_length
            else content.index(b"endstream", start)
        )
        if not _NON_PAGE_STREAM.search(header):
            data = content[start:end]
            yield zlib.decompress(data) if b"/FlateDecode" in header else data
    _reject_composite_fonts(content[end:])


def _reject_composite_fonts(objects: bytes) -> None:
    if _COMPOSITE_FONT.search(objects):
        raise ValueError("the text is written in a font's glyph numbers")


def get_tag_label(tag: bytes) -> str:
    """Return the label for a marked-content tag."""
    return _TAG_LABELS.get(tag, "other")


def extract_text(instructions: bytes) -> str:
    """Decode the text of each text-showing operator and join the results with spaces."""
    segments, buffer = [], b""
    for literal, hex_string, operator in _STRING.findall(instructions):
        if hex_string:
            digits = "".join(hex_string.decode().split())
            codes = bytes.fromhex(digits + "0" * (len(digits) % 2))
            if len(codes) % 2 == 0 and 0 in codes[::2]:
                raise ValueError("the text is written in two-byte glyph numbers")
            buffer += codes
        else:
            buffer += _ESCAPE.sub(_unescape, literal[1:-1])
        if operator:
            segments.append(buffer)
            buffer = b""
    return codecs.charmap_decode(b" ".join(segments), "strict", _WINDOWS_1252)[0]


def _unescape(match: "regex.Match") -> bytes:
    octal, character = match.groups(b"")
    return (
        bytes([int(octal, 8) & 0xFF]) if octal else _ESCAPES.get(character, character)
    )
