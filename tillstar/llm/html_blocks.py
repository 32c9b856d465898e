"""Parse an HTML page into text blocks and classify them by their markup."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags and ARIA roles, grouped by how they affect text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = HEADINGS | set(
    "blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    """address article aside body caption center details dialog div fieldset footer form header hr
    main menu nav section summary table tbody td tfoot th thead tr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe label menu nav noscript object select svg
    template video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    **dict.fromkeys(HEADINGS, HEADINGS | {"p"}),
}
# Words in class names and ids that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing sidebar social sponsor sponsored
    subscribe topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Prefixes of modifier classes, such as "has-sidebar", which do not identify the element's role.
_QUALIFIERS = frozenset("category has no tag with without".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |(script|style|textarea|title)(?=[\s/>]).*?(?:</\1\b[^>]*>?|\Z)
        |[!?][^>]*>?
        |(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_LINE_BREAK = "\N{LINE SEPARATOR}"
_EMPTY_LINE = re.compile(rf"{_LINE_BREAK}\s*{_LINE_BREAK}")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the blocks from ``first`` (inclusive) to ``beyond`` (exclusive).

    ``kind`` is ``furniture`` (boilerplate), ``suspect`` (boilerplate judging only by its name),
    ``header``, ``title`` (an article header), ``article``, ``main`` or empty. ``path`` is a hash of
    the tags and classes from the root down. ``block`` is the nearest block-level element, including
    this one, and ``holder`` is the nearest container: a block-level element that is not a prose
    element such as a paragraph or list.
    """

    tag: str
    kind: str
    parent: Element | None
    path: int
    has_class: bool
    first: int
    beyond: int = 0
    in_link: bool = False
    block: Element | None = None
    holder: Element | None = None


class Block(NamedTuple):
    """The text between two block boundaries and its enclosing block-level element."""

    text: str
    element: Element
    is_link: bool


class Page:
    """A parsed page: its non-empty ``blocks`` and block-level ``elements`` in document order."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self._top = root = Element("", "", None, 0, False, 0)
        root.block = root.holder = root
        self.elements = [root]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

        parts = _MARKUP.split(html)
        for text, tag, attributes in zip(
            parts[0::4], [*parts[2::4], None], [*parts[3::4], None]
        ):
            if text and (self._top is self._top.block or not self._top.kind):
                self._pieces.append(_decode_entities(text) if "&" in text else text)
                self._linked += self._top.in_link and len(self._pieces[-1].strip())
            if tag and tag[0] == "/":
                self._end(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._close(root)

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            while tag in _CLOSED_BY.get(self._top.block.tag, ()):
                self._close(self._top.block)
        if tag == "br":
            self._pieces.append(_LINE_BREAK)
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head")
            or not is_block
            and attributes.endswith("/")
        ):
            return
        parent = self._top
        kind, classes = _classify_element(tag, attributes)
        in_inline_boilerplate = parent.kind and parent is not parent.block
        if not is_block:
            kind = (
                "furniture"
                if in_inline_boilerplate or kind in ("furniture", "suspect")
                else ""
            )
        elif in_inline_boilerplate:
            kind = "suspect"
        path = zlib.crc32(f"{tag}.{classes}".encode(), parent.block.path)
        self._top = element = Element(
            tag, kind, parent, path, bool(classes), len(self.blocks)
        )
        element.in_link = parent.in_link or tag == "a"
        element.block = element if is_block else parent.block
        element.holder = (
            element if is_block and tag not in _PROSE_TAGS else parent.holder
        )
        self._open_tags[tag] += 1
        if is_block:
            self.elements.append(element)

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            element = self._top
            while element.tag != tag and (
                tag in _BLOCK_TAGS or element is not element.block
            ):
                element = element.parent
            if element.tag == tag:
                self._close(element)
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def _close(self, element: Element) -> None:
        while self._top is not element.parent:
            if self._top is self._top.block:
                self._end_block()
            self._top.beyond = len(self.blocks)
            self._open_tags[self._top.tag] -= 1
            self._top = self._top.parent

    def _end_block(self) -> None:
        """Flush buffered text. One line break is whitespace; two in a row start a new block."""
        if self._pieces:
            raw_text = "".join(self._pieces).strip()
            for part in (
                _EMPTY_LINE.split(raw_text) if _LINE_BREAK in raw_text else [raw_text]
            ):
                if text := " ".join(part.split()):
                    self.blocks.append(
                        Block(text, self._top.block, 2 * self._linked > len(raw_text))
                    )
            self._pieces, self._linked = [], 0


def _classify_element(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's kind, inferred from its markup, and its class names without digits."""
    lowered = attributes.lower()
    attrs = {}
    if any(map(lowered.__contains__, ("class", "id", "role", "style", "itemprop"))):
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
    words = set()
    for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split():
        parts = [word.lower() for word in _NAME_WORD.findall(name)]
        if parts and parts[0] not in _QUALIFIERS:
            words.update(parts)
    role = attrs.get("role", "").lower()
    is_hidden = (
        "hidden" in attrs or "style" in attrs and _HIDDEN_STYLE.search(attrs["style"])
    )

    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or is_hidden:
        kind = "furniture"
    elif tag == "main" or role == "main":
        kind = "main"
    elif (
        tag == "form"
        or words & _BOILERPLATE_WORDS
        and tag != "body"
        and tag not in HEADINGS
    ):
        kind = "suspect"
    elif tag == "header" or "header" in words and tag == "div":
        kind = "title" if words & _ARTICLE_WORDS else "header"
    elif "article" in (tag, role) or attrs.get("itemprop") == "articleBody":
        kind = "article"
    else:
        kind = ""
    return kind, (
        " ".join(_NAME_WORD.findall(attrs["class"])) if "class" in attrs else ""
    )


def _decode_entities(text: str) -> str:
    """Decode HTML entities, treating numeric references too long for Python to parse as invalid."""
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)
