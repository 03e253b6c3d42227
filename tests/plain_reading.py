"""Reference parser that derives items and rejected files from source_files without the library."""

import re
import zlib

from tests.support import table

_LABELS_BY_TAG = dict(
    P="text",
    Title="title",
    H1="section_header",
    LI="list_item",
    Caption="caption",
    Note="footnote",
    Formula="formula",
)


def items(data_dir: str) -> list[dict]:
    rows = []
    for path, parsed in _parse_source_files(data_dir).items():
        title = path.split("/")[-1].rsplit(".", 1)[0]
        for item_index, (label, text) in enumerate(
            [] if isinstance(parsed, str) else parsed
        ):
            rows.append(
                dict(
                    path=path,
                    title=title,
                    item_index=item_index,
                    label=label,
                    text=text,
                )
            )
    return rows


def get_rejected_files(data_dir: str) -> dict[str, str]:
    text_items = (row for row in items(data_dir) if row["label"] == "text")
    paths_with_text = {row["path"] for row in text_items if row["text"].strip()}
    return {
        path: parsed if isinstance(parsed, str) else "no_chunks"
        for path, parsed in _parse_source_files(data_dir).items()
        if path not in paths_with_text
    }


def _parse_source_files(data_dir: str) -> dict[str, list | str]:
    files = table(data_dir, "source_files")
    return {file["path"]: _parse_file(file["path"], file["content"]) for file in files}


def _parse_file(path: str, content: bytes | None) -> list | str:
    if not path.lower().endswith((".pdf", ".txt")):
        return "unsupported"
    try:
        if content is not None and path.lower().endswith(".txt"):
            return [("text", line) for line in re.findall("[^\n]+", content.decode())]
        if content is not None and re.fullmatch(rb"(?s)%PDF-.*%%EOF\s*", content):
            return _extract_pdf_items(content)
    except (UnicodeDecodeError, zlib.error):
        pass
    return "unreadable"


def _extract_pdf_items(content: bytes) -> list[tuple[str, str]]:
    pdf_items = []
    for stream_header in re.finditer(
        rb"/Length (\d+)( /Filter /FlateDecode)? >>\nstream\n", content
    ):
        page = content[stream_header.end() :][: int(stream_header[1])]
        page = zlib.decompress(page) if stream_header[2] else page
        for tag, block in re.findall(rb"(?s)/(\w+) BMC\n(.*?)ET\nEMC", page):
            escaped = b" ".join(re.findall(rb"(?s)\n\((.*?)\) Tj", block))
            escaped = re.sub(rb"\\([()])|(\\\\)", rb"\1\2", escaped)
            text = escaped.decode("unicode_escape").encode("latin-1").decode("cp1252")
            pdf_items.append((_LABELS_BY_TAG.get(tag.decode(), "other"), text))
    return pdf_items
