"""Classify a wrapper's slots as article text or boilerplate using host-level statistics."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

from passagework.llm.furniture import BOILERPLATE_TAGS, has_boilerplate_name
from passagework.llm.page_streams import TEXT, Shape
from passagework.llm.wrappers import Evidence, Node, get_tag

_PROSE_TAGS = frozenset(
    [
        TEXT,
        *"blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split(),
    ]
)
_HEADLINE_TAGS = frozenset("h1 h2 h3".split())
_TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
# A header inside an element with one of these tags or names belongs to the article, not the site.
_ARTICLE_TAGS = {"article", "main"}
_ARTICLE_NAMES = {"article", "entry", "post", "story"}

_MIN_PAGES_FOR_STATIC_TEXT = 3
# Fractions of the surrounding text that an element needs to qualify as the article container.
_SHARE_WITH_HEADLINE = 0.125
_MOST = 0.6
_NEARLY_ALL = 0.98


@dataclass
class _Region:
    """An element of one page shape, with wrapper-level statistics for its text slots."""

    tag: str
    names: list[str]
    children: list["_Region"]
    slot: tuple[int, Evidence] | None = None

    @classmethod
    def of(
        cls,
        shape: Shape,
        slots: Iterator[tuple[int, Evidence]],
        in_article: bool = False,
    ) -> "_Region":
        tag, *names = shape[0].split(".")
        in_article = (
            in_article or tag in _ARTICLE_TAGS or not _ARTICLE_NAMES.isdisjoint(names)
        )
        children = [cls.of(child, slots, in_article) for child in shape[1]]
        region = cls(tag, names, children, next(slots) if tag == TEXT else None)
        # An article's header is boilerplate, but its headline must be kept.
        return (
            next(region.headlines(), region)
            if in_article and region.is_header()
            else region
        )

    @cached_property
    def slots(self) -> list[tuple[int, Evidence]]:
        return (
            [self.slot]
            if self.slot
            else [slot for child in self.children for slot in child.slots]
        )

    @cached_property
    def tags(self) -> set[str]:
        return {self.tag}.union(*(child.tags for child in self.children))

    @cached_property
    def mass(self) -> float:
        """Mean non-link characters per page, with static text down-weighted by its page count."""
        return sum(
            (stats.characters - stats.link_characters)
            / stats.pages ** (1 if stats.varies else 2)
            for _, stats in self.slots
        )

    @cached_property
    def has_own_text(self) -> bool:
        """Whether any slot varies across pages or was observed on only one page."""
        return any(stats.varies or stats.pages == 1 for _, stats in self.slots)

    def is_header(self) -> bool:
        has_marker = self.tag == "header" or (
            "header" in self.names and "p" not in self.tags
        )
        return has_marker and not has_boilerplate_name(set(self.names) - {"header"})

    def headlines(self) -> Iterator["_Region"]:
        if self.tag == "h1":
            yield self
        elif "h1" in self.tags:
            for child in self.children:
                yield from child.headlines()

    def starts_with_headline(self) -> bool:
        first = self.children[:1]
        return self.tag in _HEADLINE_TAGS or any(
            child.starts_with_headline() for child in first
        )

    def without(self, should_remove: Callable[["_Region"], bool]) -> "_Region":
        pruned = (child.without(should_remove) for child in self.children)
        children = [
            child for child in pruned if child.slots and not should_remove(child)
        ]
        return _Region(self.tag, self.names, children, self.slot)


def find_listing_slots(wrapper: Node) -> set[Node]:
    """Return the slots in repeated containers without a headline, such as user comments.

    Returns an empty set if these containers hold most of the host's text, since they then form the
    article. Unnamed, paragraph-only containers directly under ``article`` are also article content.
    """
    char_counts = {True: {}, False: {}}

    def visit(node: Node, in_listing: bool) -> None:
        if stats := node.evidence:
            char_counts[in_listing][node] = (
                stats.characters - stats.link_characters
            ) * stats.varies
        for part in node.parts:
            tags = set(map(get_tag, part.members))
            inner_tags = {
                get_tag(label)
                for member in part.members.values()
                for label in member.outline
            }
            is_candidate = tags.isdisjoint(
                _PROSE_TAGS | _TABLE_TAGS
            ) and inner_tags.isdisjoint(_HEADLINE_TAGS)
            is_article_section = get_tag(
                node.label
            ) == "article" and part.members.keys() <= {"div", "section"}
            for member in part.members.values():
                tag, *names = member.label.split(".")
                is_body = is_article_section and all(
                    child.members.keys() == {"p"} for child in member.parts
                )
                if tag not in BOILERPLATE_TAGS and not has_boilerplate_name(names):
                    visit(
                        member,
                        in_listing or (part.repeated and is_candidate and not is_body),
                    )

    visit(wrapper, False)
    listing_chars, other_chars = (
        sum(char_counts[flag].values()) for flag in (True, False)
    )
    return (
        set(char_counts[True])
        if listing_chars < _MOST * (listing_chars + other_chars)
        else set()
    )


def classify_article_slots(
    shape: Shape, text_nodes: list[Node], listing_slots: set[Node]
) -> list[bool]:
    """Return whether each slot of a shape, given as its wrapper node, belongs to the article.

    ``listing_slots`` and elements marked up as boilerplate are removed first. The article is the
    smallest remaining element that contains most of the text that varies across pages. Within it,
    only link blocks and blocks of static text are excluded. If it has no headline, the nearest
    preceding one is added.
    """
    page = _Region.of(shape, enumerate(node.evidence for node in text_nodes))
    page = page.without(
        lambda region: bool(region.slot) and text_nodes[region.slot[0]] in listing_slots
    )
    content = page.without(lambda region: _is_boilerplate(region, page.mass))
    article = _with_headline(_find_main_container(content), content)
    page_count = max(
        (stats.pages for _, stats in article.slots if stats.varies), default=0
    )
    article_slots = dict(
        article.without(
            lambda region: _is_embedded_boilerplate(region, page_count)
        ).slots
    )
    return [slot in article_slots for slot in range(len(text_nodes))]


def _is_boilerplate(region: _Region, page_weight: float) -> bool:
    if region.tag in BOILERPLATE_TAGS or "hidden" in region.names:
        return True
    if region.tag != "form" and not has_boilerplate_name(region.names):
        return False
    # Some sites wrap everything in a form, or in an element with a name like "sidebar-left".
    share_without_headline = _MOST if "article" in region.tags else _NEARLY_ALL
    threshold = page_weight * (
        _SHARE_WITH_HEADLINE if "h1" in region.tags else share_without_headline
    )
    has_main_text = (
        "p" in region.tags and len(region.slots) > 1 and region.mass > threshold
    )
    return not (
        "main" in region.tags or {"article", "h1"} <= region.tags or has_main_text
    )


def _find_main_container(region: _Region) -> _Region:
    containers = [child for child in region.children if child.tag not in _PROSE_TAGS]
    if region.tag == "article" or not containers:
        return region
    semantic_match = _find_unique_with_tags(
        containers, "main"
    ) or _find_unique_with_tags(containers, "article", "h1")
    if semantic_match:
        return _find_main_container(*semantic_match)
    threshold = region.mass * _SHARE_WITH_HEADLINE
    with_headline = [
        child
        for child in _find_unique_with_tags(containers, "h1", "p")
        if child.mass >= threshold
    ]
    if candidates := _find_unique_with_tags(containers, "article") + with_headline:
        first = max(candidates, key=lambda child: child.mass)
        rest = [child for child in containers if _is_continuation(child, first)]
        return (
            _Region(region.tag, region.names, [first, *rest])
            if rest
            else _find_main_container(first)
        )
    largest = max(containers, key=lambda child: child.mass)
    prose_children = [
        child for child in region.children if child.tag in _PROSE_TAGS - {TEXT}
    ]
    has_direct_prose = any(child.has_own_text for child in prose_children)
    shapes = [(child.tag, child.names, child.tags) for child in containers]
    is_repeated = shapes.count((largest.tag, largest.names, largest.tags)) > 1
    if has_direct_prose or (is_repeated and "p" in largest.tags):
        return region
    return (
        _find_main_container(largest) if largest.mass >= region.mass * _MOST else region
    )


def _find_unique_with_tags(containers: list[_Region], *tags: str) -> list[_Region]:
    """Return the only container with all ``tags`` in a list, or [] if there is no unique match."""
    matches = [container for container in containers if container.tags.issuperset(tags)]
    return matches if len(matches) == 1 else []


def _is_continuation(region: _Region, first: _Region) -> bool:
    """Check whether ``region`` continues the article from ``first``, a matching container."""
    is_distinctive = first.tag == "section" or bool(first.names)
    same_label = is_distinctive and (region.tag, region.names) == (
        first.tag,
        first.names,
    )
    both_have_prose = all(
        any(child.tag == "p" for child in parent.children) for parent in (region, first)
    )
    return (
        same_label
        and both_have_prose
        and region.has_own_text
        and region.slots[0][0] > first.slots[0][0]
    )


def _with_headline(article: _Region, content: _Region) -> _Region:
    if not article.slots or "h1" in article.tags or article.starts_with_headline():
        return article
    preceding = [
        h1 for h1 in content.headlines() if h1.slots[0][0] < article.slots[0][0]
    ]
    headlines = [headline for headline in preceding[-1:] if headline.has_own_text]
    return _Region(
        article.tag, article.names, [*headlines, *article.children], article.slot
    )


def _is_embedded_boilerplate(region: _Region, article_pages: int) -> bool:
    if "h1" in region.tags:
        return False
    slot_stats = [stats for _, stats in region.slots]
    if region.tag in _PROSE_TAGS | _TABLE_TAGS and not region.names:
        only_links = all(
            stats.characters == stats.link_characters for stats in slot_stats
        )
        return region.tag in ("ul", "ol") and only_links
    min_pages = min(_MIN_PAGES_FOR_STATIC_TEXT, article_pages)
    is_static = all(
        not stats.varies and stats.pages >= min_pages for stats in slot_stats
    )
    return all(stats.mostly_links for stats in slot_stats) or (
        is_static and article_pages > 0
    )
