"""Parse HTML pages."""

import re
from html.parser import HTMLParser

# Maps each tag that starts an item to the item's label.
_TAG_LABELS = {
    "title": "title",
    "h1": "section_header",
    "li": "list_item",
    "p": "text",
    "footer": "page_footer",
}
_CONTAINER_TAGS = ("article", "body")
_HIDDEN_TAGS = ("script", "style")


def read_items(content: bytes) -> list[tuple[str, str]]:
    """Return the ``(label, text)`` items of a UTF-8 HTML page in document order.

    Unclosed tags are common, so an item also ends where the next one starts, or where
    the article or body ends. Comments, scripts, styles and text outside items are ignored.
    """
    reader = _ItemReader()
    reader.feed(content.decode("utf-8"))
    # The unparsed remainder may be a truncated comment or tag, which must not be flushed as text.
    if not re.match("<[!/a-zA-Z]", reader.rawdata):
        reader.close()
    return [(_TAG_LABELS[tag], "".join(fragments)) for tag, fragments in reader.items]


class _ItemReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.items: list[tuple[str, list[str]]] = []
        self._open_tag: str | None = None
        self._hidden = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _TAG_LABELS:
            self.items.append((tag, []))
            self._open_tag = tag
        elif tag in _HIDDEN_TAGS:
            self._hidden = True
        elif tag == "br":
            self.handle_data("\n")

    def handle_endtag(self, tag: str) -> None:
        if tag == self._open_tag or tag in _CONTAINER_TAGS:
            self._open_tag = None
        elif tag in _HIDDEN_TAGS:
            self._hidden = False

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` sections as browsers do. The base class raises on unknown ones."""
        return self.parse_bogus_comment(start, report)

    def handle_data(self, data: str) -> None:
        if self._open_tag and not self._hidden:
            self.items[-1][1].append(data)
