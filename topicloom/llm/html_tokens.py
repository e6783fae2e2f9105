"""Parse raw HTML into a well-nested tree of block elements and text blocks, tolerating unclosed tags.

Inline markup is flattened into the surrounding text. A tag's *symbol* is its name plus its class or id, digits removed.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"
HEADINGS = frozenset(f"h{level}" for level in range(1, 7))

# Elements that never contain a page's main content.
_BOILERPLATE_BLOCK_TAGS = frozenset("nav aside footer form menu dialog".split())
_BOILERPLATE_INLINE_TAGS = frozenset(
    "button select label svg canvas video audio object template".split()
)
_BLOCK_TAGS = (
    frozenset(
        "address article blockquote caption center dd details div dl dt fieldset figcaption figure".split()
    )
    | frozenset(
        "header hgroup li main ol p pre section summary table td th tr ul".split()
    )
    | HEADINGS
    | _BOILERPLATE_BLOCK_TAGS
)
_NON_NESTING_TAGS = frozenset(
    "html head body area base col embed img input link meta source track wbr".split()
)
# For each start tag: the open elements it implicitly closes, and the ancestors that stop the search.
_CELL_CLOSE_RULE = ({"td", "th"}, {"tr", "table"})
_DEFINITION_CLOSE_RULE = ({"dt", "dd"}, {"dl"})
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
}
_IMPLICIT_CLOSE_RULES |= {
    "td": _CELL_CLOSE_RULE,
    "th": _CELL_CLOSE_RULE,
    "dt": _DEFINITION_CLOSE_RULE,
    "dd": _DEFINITION_CLOSE_RULE,
}
_MAX_DEPTH = 100

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_LABEL = re.compile(
    r"(?<![a-z])(ads?|advert\w*|sponsor\w*|promo|banner|masthead|nav|navbar|navigation|menu|breadcrumbs?|pagination"
    r"|sidebar|complementary|widget|related|share|social|newsletter|subscribe|cookies?|consent|notice|alert|popup"
    r"|modal|comments?|replies|footer|contentinfo|copyright)(?![a-z])"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_STRIP_DIGITS = str.maketrans("", "", "0123456789")


@dataclass(slots=True)
class Block:
    """The text between two block tags. ``prose`` is the number of characters outside links."""

    text: str
    prose: int

    @property
    def is_links(self) -> bool:
        return 2 * self.prose < len(self.text)


@dataclass(slots=True)
class Element:
    """A block element. ``furniture`` flags boilerplate; ``children`` holds elements and ``Page.blocks`` indices."""

    tag: str
    symbol: str
    furniture: bool = False
    children: list["Element | int"] = field(default_factory=list)


def _classify_tag(tag: str, raw_attrs: str) -> tuple[str, bool]:
    """Return the tag's symbol and whether its name or attributes mark it as boilerplate."""
    is_boilerplate_tag = (
        tag in _BOILERPLATE_BLOCK_TAGS or tag in _BOILERPLATE_INLINE_TAGS
    )
    if not raw_attrs:
        return tag, is_boilerplate_tag
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs.lower())
    }
    labels = [attrs[name] for name in ("class", "id", "role") if name in attrs]
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
    # Heading ids are generated from the heading text, so they do not indicate the element's role.
    has_boilerplate_label = (
        labels and tag not in HEADINGS and _BOILERPLATE_LABEL.search(" ".join(labels))
    )
    symbol = ".".join([tag, *" ".join(labels).translate(_STRIP_DIGITS).split()[:1]])
    return symbol, bool(is_boilerplate_tag or is_hidden or has_boilerplate_label)


class Page:
    """A parsed page with its ``root`` element and its non-empty text ``blocks`` in document order."""

    def __init__(self, html: str):
        self.root, self.blocks = Element("", ""), []
        self._open = [self.root]
        self._pieces = []
        self._linked = 0
        self._in_link = False
        # Open inline elements whose text is skipped, and the depth of the block that ends them if left unclosed.
        self._muted: list[str] = []
        self._muted_depth = 0
        parts = _MARKUP.split(html)
        self._text(parts[0])
        for closing_slash, tag, raw_attrs, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
            if text:
                self._text(text)
        self._close_block()

    def _text(self, text: str) -> None:
        if not self._muted:
            text = (
                unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._linked += self._in_link and len(text)

    def _close_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._open[-1].children.append(len(self.blocks))
            self.blocks.append(Block(text, max(len(text) - self._linked, 0)))
        self._pieces, self._linked = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, raw_attrs)
        elif tag == "br":
            self._text(" ")
        elif tag == "hr":
            self._close_block()
        elif tag not in _NON_NESTING_TAGS:
            self._in_link |= tag == "a"
            if (
                tag in self._muted[-1:] or _classify_tag(tag, raw_attrs)[1]
            ) and not raw_attrs.endswith("/"):
                self._muted_depth = (
                    self._muted_depth if self._muted else len(self._open)
                )
                self._muted.append(tag)

    def _start_block(self, tag: str, raw_attrs: str) -> None:
        self._close_block()
        if self._open[-1].tag == "p" or self._open[-1].tag in HEADINGS:
            self._close(len(self._open) - 1)
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close_nearest(*_IMPLICIT_CLOSE_RULES[tag])
        element = Element(tag, *_classify_tag(tag, raw_attrs))
        # As in browsers, elements nested beyond the depth limit become siblings.
        self._close(_MAX_DEPTH)
        self._open[-1].children.append(element)
        self._open.append(element)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close_block()
            self._close_nearest((tag,), ())
        elif tag in self._muted[-_MAX_DEPTH:]:
            while self._muted.pop() != tag:
                pass
        self._in_link &= tag != "a"

    def _close_nearest(self, tags: Collection[str], stop_tags: Collection[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag in tags:
                self._close(depth)
            if tag in tags or tag in stop_tags:
                return

    def _close(self, depth: int) -> None:
        del self._open[depth:]
        if self._muted and depth < self._muted_depth:
            self._muted.clear()
