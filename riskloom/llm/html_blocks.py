"""Parse HTML into an element tree and blocks of visible text. Runs in linear time and tolerates malformed markup."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# These elements contain raw text rather than markup, so the parser skips to their end tag.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the elements it implicitly closes, innermost first. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*+>?
           | (?P<slash>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
         )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Element:
    """A node in the element tree.

    ``names`` concatenates the id, class, role and itemprop attributes. ``holder`` is the nearest block-level element,
    which may be the element itself.
    """

    tag: str
    parent: "Element | None" = None
    holder: "Element | None" = None
    depth: int = 0
    names: str = ""
    is_hidden: bool = False
    is_link: bool = False
    role: str = ""

    @property
    def container(self) -> "Element | None":
        """The nearest block-level ancestor, excluding this element."""
        return self.parent and self.parent.holder


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries. ``distance`` is the number of tree edges from the previous block."""

    text: str
    element: Element
    link_share: float
    distance: int

    @property
    def plain_length(self) -> float:
        return len(self.text) * (1 - self.link_share)


@dataclass(slots=True)
class Page:
    """A parsed page, with elements in document order (parents before children) and blocks in reading order."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(source: str) -> Page:
    """Parse HTML into a ``Page``, decoding character references and collapsing whitespace.

    Two consecutive ``<br>`` tags end a block.
    """
    builder, position = _PageBuilder(), 0
    while match := _MARKUP_PATTERN.search(source, position):
        if match.start() > position:
            builder.add_text(source[position : match.start()])
        slash, tag, attributes = match.groups()
        tag, position = (tag or "").lower(), match.end()
        if slash:
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            if not attributes.endswith("/"):
                end_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                    source, position
                )
                position = end_match.start() if end_match else len(source)
        elif tag:
            builder.open(tag, attributes)
    builder.add_text(source[position:])
    builder.end_block()
    return builder.page


class _PageBuilder:
    def __init__(self):
        self._current = Element("html")
        self._current.holder = self._current
        self._open: dict[str, list[Element]] = defaultdict(list)
        self.page = Page([self._current], [])
        self._pieces: list[str] = []
        self._owner: Element | None = None
        self._chars = self._link_chars = self._shallowest = 0
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        element = self._current
        if element.is_hidden:
            return
        self._pieces.append(text := _decode_references(raw_text))
        if n_chars := len(text.strip()):
            self._owner = element if self._owner in (None, element) else element.holder
            self._chars += n_chars
            self._link_chars += n_chars * element.is_link
            self._after_break = False

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._current.holder.tag == implied_tag:
                    self._pop_through(self._current.holder)
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or attributes[-2:].lstrip("\"' ") == "/":
            return

        parent = self._current
        element = Element(
            tag,
            parent,
            parent.holder,
            parent.depth,
            "",
            parent.is_hidden,
            parent.is_link,
        )
        element.is_hidden |= tag in _IGNORED_TAGS
        if tag in BLOCK_TAGS:
            element.holder, element.depth = element, parent.depth + 1
        if attributes:
            attrs = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            element.names = " ".join(
                attrs[name]
                for name in ("id", "class", "role", "itemprop")
                if name in attrs
            )
            element.role = attrs.get("role", "")
            element.is_link |= tag == "a" and "href" in attrs
            element.is_hidden |= "hidden" in attrs or bool(
                _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "").lower())
            )
        self.page.elements.append(element)
        self._open[tag].append(element)
        self._current = element

    def close(self, tag: str) -> None:
        """Close the matching open element, if any. An inline end tag cannot close any block other than ``<p>``."""
        if tag in BLOCK_TAGS:
            self.end_block()
        if self._open[tag]:
            element = self._open[tag][-1]
            block_element = self._current.holder
            if tag in BLOCK_TAGS or element.depth >= block_element.depth - (
                block_element.tag == "p"
            ):
                self._pop_through(element)

    def end_block(self) -> None:
        if self._owner is not None:
            blocks = self.page.blocks
            depth = self._owner.depth
            distance = (
                blocks[-1].element.depth + depth - 2 * self._shallowest if blocks else 0
            )
            text = " ".join("".join(self._pieces).split())
            blocks.append(
                Block(text, self._owner, self._link_chars / self._chars, distance)
            )
            self._owner, self._chars, self._link_chars, self._shallowest = (
                None,
                0,
                0,
                depth,
            )
        self._pieces.clear()

    def _pop_through(self, element: Element) -> None:
        while self._current is not element.parent:
            if self._current.holder is self._current:
                self.end_block()
            self._open[self._current.tag].pop()
            self._current = self._current.parent
        self._shallowest = min(self._shallowest, self._current.depth)


def _decode_references(raw_text: str) -> str:
    try:
        return html.unescape(raw_text)
    except ValueError:
        # References with thousands of digits exceed Python's int conversion limit and are invalid code points anyway.
        return html.unescape(re.sub(r"&#[0-9]{20,};?", "�", raw_text))
