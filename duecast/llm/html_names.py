"""Heuristics for detecting boilerplate from an element's class, id and role attributes."""

import re
from collections.abc import Iterable

NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Keywords that mark reader comments and other non-article content.
COMMENT_KEYWORDS = frozenset("comment comments replies".split())
BOILERPLATE_KEYWORDS = COMMENT_KEYWORDS | frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie"
    " cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo related share sidebar signup social sponsor sponsored subscribe widget".split()
)
# Neutral keywords that only describe an element's position, owner or structure.
LAYOUT_KEYWORDS = frozenset(
    "area article articles author bar block body bottom box button buttons col column container content entry form"
    " global icon icons inline inner item items left link links list main media message meta mobile outer page panel"
    " post posts primary reader right row secondary section side site slot sticky stories text thread title tools top"
    " unit user wrap wrapper zone".split()
)
# Prefixes of names that describe an element's state or topic, such as has-sidebar and category-social.
MODIFIER_KEYWORDS = frozenset("category has is no tag topic with without".split())
# Scale factors applied to an element's importance based on its names.
UNSUSPECTED = 1.0
DOUBTFUL = 0.75
DECLARED = 0.1
EXCLUDED = 0.0


def tokenize_names(names: Iterable[str]) -> list[list[str]]:
    """Split each name into lowercase words, dropping digits."""
    return [
        words
        for name in names
        if (words := [part.lower() for part in NAME_PART_PATTERN.findall(name)])
    ]


def name_scale(words: list[str]) -> float:
    """Return a name's scale factor: share-buttons is clearly boilerplate, while market-share could be a topic."""
    if BOILERPLATE_KEYWORDS.isdisjoint(words) or words[0] in MODIFIER_KEYWORDS:
        return UNSUSPECTED
    if any(
        word not in BOILERPLATE_KEYWORDS and word not in LAYOUT_KEYWORDS
        for word in words
    ):
        return DOUBTFUL
    return DECLARED if COMMENT_KEYWORDS.isdisjoint(words) else EXCLUDED
