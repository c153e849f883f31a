"""Parse possibly malformed HTML into text blocks that reference their enclosing elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level tags: prose tags structure the text, container tags group sections of the page.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre table tbody tfoot thead tr "
    "ul".split()
)
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header main menu nav "
    "section summary td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_IGNORED_TAGS = _VOID_TAGS | {"html", "head", "body"}
_NON_PROSE_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tag names and class, id or role keywords that identify page headers and boilerplate.
_HEADER_KEYWORDS = frozenset("banner header masthead".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert aside breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer footer "
    "form gdpr menu modal nav navbar navigation newsletter notice notices pager pagination popup "
    "promo related replies reply search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | [!?][^>]*>?
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
        | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

CONTENT, HEADER, FURNITURE = range(3)


@dataclass(eq=False)
class Element:
    """A block element. `role` is inferred from its own markup; `flow` is its nearest container."""

    tag: str
    parent: "Element | None" = None
    role: int = CONTENT
    flow: "Element" = field(init=False)

    def __post_init__(self):
        self.flow = self.parent.flow if self.tag in _PROSE_TAGS else self


@dataclass(frozen=True, eq=False)
class Block:
    """Text between block tags or line breaks, unescaped, with whitespace collapsed and trimmed."""

    text: str
    element: Element
    is_mostly_links: bool


class Outline:
    """A parsed page: its block-level `elements` and non-empty text `blocks`, in document order."""

    def __init__(self, markup: str):
        self._current = Element("body")
        self.elements, self.blocks = [self._current], []
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars, self._in_link = 0, False
        # Set while skipping a non-prose inline element: (tag, nesting depth, enclosing block).
        self._muted: tuple[str, int, Element] | None = None
        position = 0
        for match in _MARKUP.finditer(markup):
            self._add_text(markup[position : match.start()])
            position = match.end()
            _, is_end_tag, tag, attributes = match.groups()
            if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
                if tag in ("br", "hr"):
                    self._end_block()
                elif is_end_tag:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
        self._add_text(markup[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._muted:
            self._parts.append(html.unescape(text))
            self._link_chars += self._in_link and len(self._parts[-1].strip())

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(text, self._current, 2 * self._link_chars > len(text))
            )
        self._parts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            self._current = Element(tag, self._current, _infer_role(tag, attributes))
            self.elements.append(self._current)
            self._open[tag] += 1
        elif self._muted:
            self._nest_muted(tag, +1)
        elif tag in _NON_PROSE_TAGS or (
            attributes and _infer_role(tag, attributes) == FURNITURE
        ):
            # Keep text inside <pre>: syntax highlighters also use the "comment" class.
            if not (attributes.endswith("/") or self._open["pre"]):
                self._muted = tag, 1, self._current
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            depth = self._open[tag]
            while depth and self._open[tag] == depth:
                self._leave()
        elif self._muted:
            self._nest_muted(tag, -1)
        elif tag == "a":
            self._in_link = False

    def _nest_muted(self, tag: str, delta: int) -> None:
        skipped_tag, depth, element = self._muted
        if tag == skipped_tag:
            self._muted = (tag, depth + delta, element) if depth + delta else None

    def _leave(self) -> None:
        if self._muted and self._muted[2] is self._current:
            self._muted = None
        self._open[self._current.tag] -= 1
        self._current, self._in_link = self._current.parent, False


def _infer_role(tag: str, attributes: str) -> int:
    keywords = {tag}
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            return FURNITURE
        # Ignore heading ids: they are generated from the heading text and can contain any word.
        if name in ("class", "role") or (name == "id" and tag not in HEADING_TAGS):
            keywords.update(part.lower() for part in _NAME_PART.findall(value))
    if keywords & _BOILERPLATE_KEYWORDS:
        return FURNITURE
    return HEADER if keywords & _HEADER_KEYWORDS else CONTENT
