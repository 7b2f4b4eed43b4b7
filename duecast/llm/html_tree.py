"""Parse HTML into a tree of block elements and their text, tolerating malformed markup."""

import marshal
import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from duecast.llm.html_names import (
    DECLARED,
    EXCLUDED,
    UNSUSPECTED,
    name_scale,
    tokenize_names,
)

MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
    |[!?][^>]*+>?
    |(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>=]++|=)*+)>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dd dl dt li ol p pre tr ul".split())
LANDMARK_TAGS = frozenset("aside dialog footer header menu nav".split())
CONTAINER_TAGS = frozenset(
    "address article caption center details div fieldset figcaption figure form hgroup main section summary"
    " table tbody td tfoot th thead".split()
)
BLOCK_TAGS = PROSE_TAGS | LANDMARK_TAGS | CONTAINER_TAGS
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
NON_NODE_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


def hash_text_feature(data: bytes) -> int:
    return xxh3_64_intdigest(data) >> 1


@dataclass(eq=False, slots=True)
class Element:
    """A block element. Elements at the same path across a site's pages share a ``node`` id.

    ``scale`` is the importance multiplier derived from its tag, class, id and role.
    """

    parent: "Element | None"
    tag: str
    node: int
    is_plain: bool = True
    scale: float = UNSUSPECTED
    chars: int = 0
    link_chars: int = 0
    child_styles: dict[str, int] = field(default_factory=dict)

    def add_child(self, tag: str, names: list[str], scale: float) -> "Element":
        """Create a child element. Same-style containers get distinct nodes by position; same-style prose shares one."""
        style = " ".join([tag, *names])
        ordinal = self.child_styles[style] = (
            1 if tag in PROSE_TAGS else self.child_styles.get(style, 0) + 1
        )
        node = xxh3_64_intdigest(f"{style} {ordinal}".encode(), self.node) >> 1
        return Element(self, tag, node, not names, scale)


@dataclass(frozen=True)
class Page:
    """A parsed page: ``elements`` in document order, root first, and ``blocks`` as (element, text) pairs."""

    elements: list[Element]
    blocks: list[tuple[Element, str]]

    @classmethod
    def parse(cls, html: str, site: int) -> "Page":
        parser = _Parser(html, site)
        return cls(parser.elements, parser.blocks)

    @property
    def template(self) -> int:
        """The template id, shared by all pages with the same set of nodes."""
        return sum({element.node for element in self.elements}) % 2**63

    def to_bytes(self) -> bytes:
        """Serialize the page, without markup or scripts, to pass it between job steps."""
        indices = {element: i for i, element in enumerate(self.elements)}
        rows = [
            (
                indices.get(elem.parent),
                elem.tag,
                elem.node,
                elem.is_plain,
                elem.scale,
                elem.chars,
                elem.link_chars,
            )
            for elem in self.elements
        ]
        return marshal.dumps(
            (rows, [(indices[element], text) for element, text in self.blocks])
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Page":
        rows, blocks = marshal.loads(data)
        elements = []
        for parent_index, *values in rows:
            elements.append(
                Element(
                    None if parent_index is None else elements[parent_index], *values
                )
            )
        return cls(elements, [(elements[i], text) for i, text in blocks])


class _OpenTag(NamedTuple):
    """A parser stack entry: an open tag, its innermost block ``element`` and the flags that apply to its text."""

    tag: str
    element: Element
    is_shown: bool = True
    is_link: bool = False
    is_furniture: bool = False


class _Parser:
    def __init__(self, html: str, site: int):
        self.elements = [Element(None, "html", site % 2**63)]
        self.blocks: list[tuple[Element, str]] = []
        self._open = [_OpenTag("", self.elements[0])]
        self._depths = Counter()
        self._pieces: list[str] = []
        self._chars = 0
        self._link_chars = 0
        self._furniture_chars = 0
        parts = MARKUP_PATTERN.split(html)
        self._add_text(parts[0].removeprefix("\ufeff"))
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in NON_NODE_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        names, scale, is_shown, is_link = (
            _parse_tag_attributes(tag, attributes)
            if attributes
            else ([], UNSUSPECTED, True, False)
        )
        if tag in BLOCK_TAGS:
            while (
                innermost := self._open[-1].element.tag
            ) == "p" or innermost in IMPLIED_END_TAGS.get(tag, ()):
                self._end(innermost)
            self._end_block()
            # Per the HTML spec, a nested article is a comment on the outer article or related content.
            if tag == "form" or (tag == "article" and self._depths[tag]):
                scale = min(scale, DECLARED)
            element = self._open[-1].element.add_child(
                tag, names, EXCLUDED if tag in LANDMARK_TAGS else scale
            )
            self.elements.append(element)
        elif attributes.endswith("/") and tag != "a":
            return
        else:
            element = self._open[-1].element
            is_shown = is_shown and tag not in NON_TEXT_TAGS
        parent = self._open[-1]
        is_boilerplate = (
            tag not in BLOCK_TAGS
            and not self._depths["pre"]
            and (parent.is_furniture or scale <= DECLARED)
        )
        self._open.append(
            _OpenTag(
                tag,
                element,
                is_shown and parent.is_shown,
                is_link or parent.is_link,
                is_boilerplate,
            )
        )
        self._depths[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the tag and any tags still open inside it. An inline end tag never closes a block."""
        if tag in BLOCK_TAGS and self._depths[tag]:
            self._end_block()
        while self._depths[tag] and (
            tag in BLOCK_TAGS or self._open[-1].tag not in BLOCK_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._depths[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _add_text(self, text: str) -> None:
        open_tag = self._open[-1]
        if open_tag.is_shown:
            self._pieces.append(unescape(text))
            chars = len(self._pieces[-1].strip())
            self._chars += chars
            self._link_chars += chars * open_tag.is_link
            self._furniture_chars += chars * open_tag.is_furniture

    def _end_block(self) -> None:
        """Flush buffered text. Drop inline boilerplate only if it spans the whole block, to keep sentences intact."""
        if self._chars > self._furniture_chars:
            element = self._open[-1].element
            element.chars += self._chars
            element.link_chars += self._link_chars
            self.blocks.append((element, " ".join("".join(self._pieces).split())))
        self._pieces, self._chars, self._link_chars, self._furniture_chars = [], 0, 0, 0


def _parse_tag_attributes(
    tag: str, attributes: str
) -> tuple[list[str], float, bool, bool]:
    """Return a tag's class, id and role words, their scale factor, whether it is visible and whether it is a link.

    Heading ids are ignored because they just repeat the heading text.
    """
    values = {
        name.lower(): value for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    name_attributes = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    )
    names = tokenize_names(
        " ".join(values.get(attribute, "") for attribute in name_attributes).split()
    )
    is_shown = "hidden" not in values and not HIDDEN_STYLE_PATTERN.search(
        values.get("style", "")
    )
    scale = min(map(name_scale, names), default=UNSUSPECTED)
    return (
        sorted({word for words in names for word in words}),
        scale,
        is_shown,
        tag == "a" and "href" in values,
    )
