"""Infer a union-free regular expression from pages that share a template (Crescenzi et al., 2001).

Wrapper induction starts with the first page as the wrapper. Each later page is aligned with it, and
every mismatch generalizes the wrapper: differing text becomes a slot, extra elements that match
their neighbours become a repeated group, and any other extra elements become optional.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass, field

from passagework.llm.page_streams import REPEATING_TAGS, TEXT, Shape

# Lookahead for the next alignment match and maximum width of a repeated group, both in parts.
_LOOKAHEAD, _WIDEST_GROUP = 24, 4
_GENERIC_TAGS = frozenset("div section span table tbody tr td ul ol center".split())


@dataclass
class Evidence:
    """Statistics for one text position across pages. The text varies if the min and max hash differ."""

    pages: int
    characters: int
    link_characters: int
    least_hash: int
    greatest_hash: int

    def __add__(self, other: "Evidence") -> "Evidence":
        return Evidence(
            self.pages + other.pages,
            self.characters + other.characters,
            self.link_characters + other.link_characters,
            min(self.least_hash, other.least_hash),
            max(self.greatest_hash, other.greatest_hash),
        )

    @property
    def varies(self) -> bool:
        return self.least_hash != self.greatest_hash

    @property
    def mostly_links(self) -> bool:
        return 3 * self.link_characters > 2 * self.characters


@dataclass(eq=False)
class Node:
    """An element node with a sequence of child parts, or a text node with its ``Evidence``."""

    label: str
    parts: list["Part"] = field(default_factory=list)
    evidence: Evidence | None = None
    outline: frozenset[str] = frozenset()
    merged_into: "Node | None" = None

    @classmethod
    def of(
        cls, shape: Shape, evidence: Iterator[Evidence], text_nodes: list["Node"]
    ) -> "Node":
        """Build the expression matching just ``shape``, appending its text nodes to ``text_nodes``."""
        label, children = shape
        if label == TEXT:
            node_evidence = next(evidence)
            outline = frozenset(["#link" if node_evidence.mostly_links else TEXT])
            text_nodes.append(cls(label, evidence=node_evidence, outline=outline))
            return text_nodes[-1]
        child_nodes = [cls.of(child, evidence, text_nodes) for child in children]
        parts = [
            Part({node.label: node}, repeated=get_tag(node.label) in REPEATING_TAGS)
            for node in child_nodes
        ]
        outline = frozenset().union(
            *(node.outline | ({node.label} - {TEXT}) for node in child_nodes)
        )
        return cls(label, parts, outline=outline)

    @classmethod
    def from_plain(cls, serialized: list) -> "Node":
        label, serialized_parts, evidence, outline = serialized
        parts = [
            Part(
                {node.label: node for node in map(cls.from_plain, members)},
                optional,
                repeated,
            )
            for members, optional, repeated in serialized_parts
        ]
        return cls(label, parts, evidence and Evidence(*evidence), frozenset(outline))

    def to_plain(self) -> list:
        """Serialize the expression and its evidence to JSON-compatible nested lists."""
        parts = [
            [
                [node.to_plain() for node in part.members.values()],
                part.optional,
                part.repeated,
            ]
            for part in self.parts
        ]
        return [
            self.label,
            parts,
            self.evidence and astuple(self.evidence),
            sorted(self.outline),
        ]

    def texts(self) -> Iterator["Node"]:
        if self.evidence:
            yield self
        for part in self.parts:
            for node in part.members.values():
                yield from node.texts()

    def in_wrapper(self) -> "Node":
        """Return the wrapper node that this node was ultimately merged into."""
        node = self
        while node.merged_into:
            node.merged_into = node.merged_into.merged_into or node.merged_into
            node = node.merged_into
        return node

    def resembles(self, other: "Node") -> bool:
        """Check if same-label nodes match. Generic tags like a bare ``div`` need similar content too."""
        overlap = len(self.outline & other.outline)
        if self.label not in _GENERIC_TAGS or self.outline == other.outline:
            return True
        return overlap > 1 and 2 * overlap > min(len(self.outline), len(other.outline))

    def absorb(self, other: "Node") -> None:
        """Merge ``other`` into this expression, generalizing it to match both."""
        other.merged_into = self
        self.outline |= other.outline
        if self.evidence:
            self.evidence += other.evidence
        else:
            self.parts = _collapse_tandem_repeats(_align(self.parts, other.parts))

    def __str__(self) -> str:
        if self.evidence:
            return "#slot" if self.evidence.varies else "#fixed"
        return f"<{self.label}>{''.join(map(str, self.parts))}</>"


@dataclass(eq=False)
class Part:
    """A single node, or a repeated group of individually optional nodes with distinct labels."""

    members: dict[str, Node]
    optional: bool = False
    repeated: bool = False

    def resembles(self, other: "Part") -> bool:
        shared_labels = self.members.keys() & other.members.keys()
        return any(
            self.members[label].resembles(other.members[label])
            for label in shared_labels
        )

    def absorb(self, other: "Part") -> None:
        for label, node in other.members.items():
            if self.members.setdefault(label, node) is not node:
                self.members[label].absorb(node)
        self.optional |= other.optional
        self.repeated |= other.repeated

    def __str__(self) -> str:
        template = "({})?" if len(self.members) > 1 else "{}"
        inner = "".join(template.format(node) for node in self.members.values())
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def get_tag(label: str) -> str:
    return label.partition(".")[0]


def _align(wrapper: list[Part], sample: list[Part]) -> list[Part]:
    """Align two sequences, skipping the fewest parts at each mismatch and marking them optional."""
    aligned, i, j = [], 0, 0
    while i < len(wrapper) or j < len(sample):
        wrapper_window = wrapper[i : i + _LOOKAHEAD]
        sample_window = sample[j : j + _LOOKAHEAD]
        match = _nearest_match(wrapper_window, sample_window)
        fallback_skips = (1, 0) if len(wrapper) - i > len(sample) - j else (0, 1)
        wrapper_skip, sample_skip = match or fallback_skips
        for part in (*wrapper_window[:wrapper_skip], *sample_window[:sample_skip]):
            part.optional = True
            aligned.append(part)
        i, j = i + wrapper_skip, j + sample_skip
        if match:
            wrapper[i].absorb(sample[j])
            aligned.append(wrapper[i])
            i, j = i + 1, j + 1
    return aligned


def _nearest_match(wrapper: list[Part], sample: list[Part]) -> tuple[int, int] | None:
    for total_skip in range(len(wrapper) + len(sample) - 1):
        for wrapper_skip in range(
            max(0, total_skip - len(sample) + 1), min(total_skip + 1, len(wrapper))
        ):
            if wrapper[wrapper_skip].resembles(sample[total_skip - wrapper_skip]):
                return wrapper_skip, total_skip - wrapper_skip
    return None


def _collapse_tandem_repeats(parts: list[Part]) -> list[Part]:
    """Collapse each tandem repeat (a run of parts occurring twice in a row) into a repeated group.

    At least one half must contain only optional or repeated parts. This keeps two similar elements
    that appear on every page, such as an advert and a footer, separate.
    """
    collapsed: list[Part] = []
    for part in parts:
        collapsed.append(part)
        while width := _trailing_repeat_length(collapsed):
            group, *others = repeat = collapsed[-2 * width :]
            optional = all(repeat_part.optional for repeat_part in repeat)
            for other in others:
                group.absorb(other)
            group.optional, group.repeated = optional, True
            del collapsed[-len(others) :]
    return collapsed


def _trailing_repeat_length(parts: list[Part]) -> int:
    for width in range(1, min(_WIDEST_GROUP, len(parts) // 2) + 1):
        halves = parts[-2 * width : -width], parts[-width:]
        can_collapse = any(
            all(part.optional or part.repeated for part in half) for half in halves
        )
        if can_collapse and all(part.resembles(other) for part, other in zip(*halves)):
            return width
    return 0
