"""Detect web page boilerplate, such as menus, adverts and comments, from HTML markup."""

import re
from collections.abc import Iterable

# Tags that are never article content, and class, id and role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header iframe label menu nav noscript object select "
    "svg template video".split()
)
_BOILERPLATE_WORDS = (
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer gdpr header masthead "
    "menu modal nav navigation newsletter notice pager pagination popup promo related replies "
    "reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Common prefixes and suffixes of those keywords, as in "topnav" or "commentlist".
_BEFORE = "main side site sub top".split()
_AFTER = "area bar block box list slot wrap".split()
_BOILERPLATE_NAMES = frozenset(
    prefix + word + suffix
    for prefix in ("", *_BEFORE)
    for word in _BOILERPLATE_WORDS
    for suffix in ("", *_AFTER)
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" describe what an element has or lacks, not what it is.
_MODIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_A-Z]\S*")


def tokenize_attribute(value: str) -> list[str]:
    """Split a class, id or role attribute into lowercase tokens, ignoring modifiers."""
    return [
        word.lower() for word in _NAME_WORD.findall(_MODIFIER_PATTERN.sub("", value))
    ]


def has_boilerplate_name(names: Iterable[str]) -> bool:
    return not _BOILERPLATE_NAMES.isdisjoint(names)
