"""Parse HTML into a balanced tree of block tags and text, used to align page templates."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape

from passagework.llm.furniture import (
    BOILERPLATE_TAGS,
    tokenize_attribute,
    has_boilerplate_name,
)

TEXT = "#text"

# Standard HTML elements, grouped by how they affect text flow.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
REPEATING_TAGS = frozenset("p li dt dd tr option".split())
_DOCUMENT_TAGS = frozenset("html head body".split())
_CONTAINER_TAGS = frozenset("article div main page section".split())
_PHRASING_TAGS = frozenset(
    "audio button canvas iframe label math noscript object picture select svg video".split()
)
# Elements with optional end tags: start tag -> (tags it implicitly closes, scope boundary tags).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (?:(script|style|textarea|title)(?![\w-]){_TAG_REST}(?<!/)>.*?(?:</\1\s*>|\Z))
        | (/?)([a-z][^\s/>]*+)({_TAG_REST})(?:>|\Z)
        | !--(?:-?>|.*?(?:-->|\Z))
        | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|hidden|style", re.IGNORECASE)
# A numeric character reference far outside the Unicode range, too long for Python to convert.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Bound the depth of a shape. Deeper elements still separate blocks, but are flattened unless they
# mark boilerplate or article content and are within the nesting limit for their kind.
_DEEPEST, _NESTED_OF_A_KIND = 64, 3
_SEMANTIC_TAGS = BOILERPLATE_TAGS | frozenset("article form h1 h2 h3 main p".split())

Shape = tuple[str, tuple["Shape", ...]]


@dataclass
class Page:
    """A parsed page, with its ordered text blocks stored separately from its tag tree (``shape``).

    A shape is a label, such as ``div.post.body``, and its child shapes. Elements without text are
    omitted, and consecutive paragraphs, items or rows with the same shape are collapsed into one.
    Each text leaf is a slot, and ``slots`` lists the block indices of each slot in document order.
    """

    shape: Shape
    slots: list[list[int]]
    blocks: list[str]
    link_lengths: list[int]


@dataclass(slots=True)
class _OpenElement:
    tag: str
    label: str
    children: list[Shape] = field(default_factory=list)
    slots: list[list[int]] = field(default_factory=list)
    inner_twins: int = 0
    deep_kind: str | None = None
    flattened: bool = False

    def add(self, shape: Shape, slots: list[list[int]], may_repeat: bool) -> None:
        if may_repeat and self.children and self.children[-1] == shape:
            for existing_slot, new_slot in zip(self.slots[-len(slots) :], slots):
                existing_slot += new_slot
        else:
            self.children.append(shape)
            self.slots += slots


class _PageReader:
    def __init__(self):
        self.open = [_OpenElement("page", "page")]
        self.depths = defaultdict(list)
        self.deep_kinds = Counter()
        self.blocks, self.link_lengths = [], []
        self.parts = []
        self.linked = 0
        self.in_link = False

    def text(self, text: str) -> None:
        self.parts.append(
            unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)) if "&" in text else text
        )
        if self.in_link:
            self.linked += len(self.parts[-1].strip())

    def end_block(self) -> None:
        if self.parts:
            if block := " ".join("".join(self.parts).split()):
                self.open[-1].add((TEXT, ()), [[len(self.blocks)]], True)
                self.blocks.append(block)
                self.link_lengths.append(min(self.linked, len(block)))
            self.parts, self.linked = [], 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = "href" in attributes.lower()
        current = self.open[-1]
        names = (
            _extract_element_names(attributes)
            if _RELEVANT_ATTRIBUTE.search(attributes)
            else []
        )
        if tag in INLINE_TAGS:
            if tag == current.tag:
                current.inner_twins += 1
                return
            if tag in VOID or not ("hidden" in names or self.starts_furniture(names)):
                return
        self.end_block()
        if tag in VOID or tag in _DOCUMENT_TAGS or attributes.endswith("/"):
            return
        if current.tag == "p" and tag not in _PHRASING_TAGS and tag not in INLINE_TAGS:
            self.close_to(len(self.open) - 1)
        if tag in _IMPLICIT_CLOSE_RULES:
            self.close_nearest(*_IMPLICIT_CLOSE_RULES[tag])
        element = _OpenElement(tag, ".".join([tag, *names]))
        if len(self.open) >= _DEEPEST:
            kind, parent = _kind(tag, names), self.open[-1]
            if kind and self.deep_kinds[kind] < _NESTED_OF_A_KIND:
                element.deep_kind = kind
                self.deep_kinds[kind] += 1
            else:
                element = _OpenElement(
                    tag, tag, parent.children, parent.slots, flattened=True
                )
        self.depths[tag].append(len(self.open))
        self.open.append(element)

    def starts_furniture(self, names: list[str]) -> bool:
        """Check if an inline element starts boilerplate: between blocks, not in prose or code."""
        in_container = self.open[-1].tag in _CONTAINER_TAGS
        return (
            in_container
            and has_boilerplate_name(names)
            and all(map(str.isspace, reversed(self.parts)))
        )

    def end_tag(self, tag: str) -> None:
        current = self.open[-1]
        if tag == "a":
            self.in_link = False
        if tag == current.tag and current.inner_twins:
            current.inner_twins -= 1
        elif tag == current.tag:
            self.close_to(len(self.open) - 1)
        else:
            self.close_nearest({tag}, ())
        if tag not in INLINE_TAGS:
            self.end_block()

    def close_nearest(self, tags, boundary_tags) -> None:
        if (depth := self.innermost(tags)) and depth > self.innermost(boundary_tags):
            self.close_to(depth)

    def innermost(self, tags) -> int:
        return max(
            (self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0
        )

    def close_to(self, depth: int) -> None:
        self.end_block()
        while len(self.open) > max(depth, 1):
            element = self.open.pop()
            self.depths[element.tag].pop()
            if element.deep_kind:
                self.deep_kinds[element.deep_kind] -= 1
            if element.children and not element.flattened:
                shape = element.label, tuple(element.children)
                self.open[-1].add(shape, element.slots, element.tag in REPEATING_TAGS)


def _kind(tag: str, names: list[str]) -> str | None:
    """Return the element's semantic category, or None for a generic container."""
    if "hidden" in names:
        return "hidden"
    if tag in _SEMANTIC_TAGS:
        return tag
    return "furniture" if has_boilerplate_name(names) else None


def _extract_element_names(attributes: str) -> list[str]:
    """Return the element's class, id and role tokens, plus ``hidden`` if it is not displayed."""
    names = set()
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            names.update(
                token for token in tokenize_attribute(value) if token != "hidden"
            )
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            names.add("hidden")
    return sorted(names)


def read_page(html: str | None) -> Page:
    """Parse any text as HTML, dropping scripts, styles and comments and closing unclosed tags."""
    reader = _PageReader()
    position = 0
    html = (html or "").removeprefix("\ufeff")
    for markup in _MARKUP.finditer(html):
        start, end = markup.span()
        if start > position:
            reader.text(html[position:start])
        position = end
        _, closing, tag, attributes = markup.groups()
        if closing:
            reader.end_tag(tag.lower())
        elif tag:
            reader.start_tag(tag.lower(), attributes)
    reader.text(html[position:])
    reader.close_to(1)
    (root,) = reader.open
    return Page(
        (root.label, tuple(root.children)),
        root.slots,
        reader.blocks,
        reader.link_lengths,
    )
