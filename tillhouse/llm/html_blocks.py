"""Parse an HTML page into text blocks annotated with their markup context.

The parser is single-pass and tolerates malformed HTML: as in a browser, an unclosed comment,
script or tag extends to the end of the page, and an unmatched end tag is ignored.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
      | <[!?][^>]*+>?
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_NAME_ATTRIBUTES = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|[^\s>]+)""", re.I
)
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"""(?:^|["'])\s+hidden(?![\w-])|display\s*:\s*none""", re.I)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by role.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset("p blockquote pre li dt dd".split())
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside body caption center details dialog div dl fieldset figcaption figure
    footer form header hr main menu nav ol section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("li dt dd td th".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer label menu nav object select svg template video".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright disclaimer discussion foot
    footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply respond share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)


@dataclass(eq=False)
class Element:
    """An HTML element. Its subtree spans ``number`` to ``last`` and has ``size`` characters."""

    tag: str
    attributes: str
    number: int
    parent: "Element | None"
    last: int = 0
    size: int = 0
    has_headline: bool = False
    # The page region and nearest content element, set by this element or inherited.
    zone: str = "page"
    content: "Element | None" = None

    def encloses(self, other: "Element") -> bool:
        return self.number <= other.number <= self.last

    def is_twin_of(self, other: "Element") -> bool:
        """Return whether both are sibling sections, or siblings with equal tags and attributes."""
        is_similar = self.tag == "section" or self.attributes == other.attributes != ""
        return is_similar and self.tag == other.tag and self.parent is other.parent


@dataclass
class Block:
    """The text between two block boundaries. Boilerplate keeps its position but has no text."""

    text: str
    link_density: float
    element: Element
    # The innermost element that contains more text than this block.
    container: Element
    # True if the block is an h1 or matches most of the page title.
    is_headline: bool


def parse_blocks(page: str) -> list[Block]:
    """Return the blocks in document order, with entities decoded and whitespace normalized."""
    parser, position, title = _BlockParser(), 0, ""
    for match in _MARKUP.finditer(page):
        parser.add_text(page[position : match.start()])
        position = match.end()
        raw_tag, slash, tag, attributes = match.groups()
        if raw_tag and raw_tag.lower() == "title":
            title = title or _decode_entities(
                match[0].partition(">")[2].rpartition("</")[0]
            )
        elif slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(page[position:])
    return parser.finish(" ".join(title.split()))


class _BlockParser:
    def __init__(self):
        root = Element("", "", 0, None)
        self._elements = [root]
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._blocks, self._pieces = [], []
        self._after_break = False

    def add_text(self, text: str) -> None:
        if not text:
            return
        text = _decode_entities(text)
        size = len(text.strip())
        self._after_break &= not size
        self._open[-1].size += size
        self._pieces.append((text, size, self._open[-1], self._open_tags["a"] > 0))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._open_blocks[-1].tag == "p":
                self.end("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._open_blocks[-1].tag == tag:
                self.end(tag)
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self.add_text(" ")
            self._after_break = True
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        element = Element(tag, attributes, len(self._elements), self._open[-1])
        element.has_headline = tag in ("h1", "main")
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close().tag != tag:
                pass

    def finish(self, title: str) -> list[Block]:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        root = self._elements[0]
        root.last = len(self._elements)
        for element in self._elements[1:]:
            _resolve_element_context(element, root.size)
        return [
            _build_block(element, fragments, title)
            for element, fragments in self._blocks
        ]

    def _close(self) -> Element:
        element = self._open.pop()
        if element is self._open_blocks[-1]:
            self._end_block()
            self._open_blocks.pop()
        self._open_tags[element.tag] -= 1
        element.last = len(self._elements) - 1
        element.parent.size += element.size
        element.parent.has_headline |= element.has_headline
        return element

    def _end_block(self) -> None:
        if any(size for _, size, _, _ in self._pieces):
            self._blocks.append((self._open_blocks[-1], self._pieces))
        self._pieces = []


def _decode_entities(text: str) -> str:
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _infer_role(tag: str, attributes: str) -> str | None:
    if tag in ("html", "body"):
        return None
    if tag in _BOILERPLATE_TAGS or _HIDDEN.search(attributes):
        return "furniture"
    if tag not in _BLOCK_TAGS:
        return None
    names = {
        part.lower()
        for part in _NAME_PARTS.findall(" ".join(_NAME_ATTRIBUTES.findall(attributes)))
    }
    if tag == "form" or (tag not in ("main", "h1") and names & _BOILERPLATE_NAMES):
        return "likely furniture"
    if tag == "header" or ("header" in names and tag not in HEADINGS):
        return "header"
    return (
        "content"
        if tag in ("article", "main") or {"article", "body"} <= names
        else None
    )


def _resolve_element_context(element: Element, page_size: int) -> None:
    """Set an element's ``zone`` and ``content`` from its role and its parent's context."""
    parent_content = element.parent.content
    role = _infer_role(element.tag, element.attributes)
    element.zone, element.content = element.parent.zone, parent_content
    # A form or "with-sidebar" element with the headline and most of the text is a layout wrapper.
    if (
        role == "likely furniture"
        and element.has_headline
        and 2 * element.size > page_size
    ):
        role = "content" if element.tag == "article" else None
    is_comment = (
        element.tag == "article"
        and parent_content is not None
        and parent_content.tag == "article"
    )
    if role in ("furniture", "likely furniture") or (
        is_comment and not element.has_headline
    ):
        element.zone = "furniture"
    elif role == "content":
        element.content = element
    elif role == "header" and element.zone == "page":
        element.zone = "header"
    elif (
        element.zone == "header"
        and parent_content is not None
        and element.tag in HEADINGS
    ):
        element.zone = "page"


def _build_block(element: Element, fragments: list[tuple], title: str) -> Block:
    total_size = sum(size for _, size, _, _ in fragments)
    container = element
    while container.size <= total_size and container.parent is not None:
        container = container.parent
    content_fragments = [
        (text, size, is_link)
        for text, size, parent, is_link in fragments
        if parent.zone == "page"
    ]
    text = " ".join("".join(text for text, _, _ in content_fragments).split())
    link_size = sum(size for _, size, is_link in content_fragments if is_link)
    is_headline = element.tag == "h1" or (2 * len(text) > len(title) and text in title)
    return Block(text, link_size / max(len(text), 1), element, container, is_headline)
