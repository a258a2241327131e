"""Parse an HTML page into leaf blocks: runs of visible text between block-level tags."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories from the HTML standard that are relevant to text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTROL_TAGS = frozenset("button label option select textarea".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTROL_TAGS
    | frozenset(
        "address article aside blockquote caption center dd details dialog dir div dl dt fieldset "
        "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search "
        "section summary table tbody td tfoot th thead tr ul".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio canvas datalist iframe noframes noscript object script style svg template title "
    "video".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
    "p": BLOCK_TAGS - CONTROL_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}


@dataclass(eq=False)
class Element:
    """A DOM node; ``container`` is its nearest block-level ancestor, or itself if block-level."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    is_hidden: bool = False
    is_link: bool = False
    container: Element | None = None


@dataclass
class Block:
    """A run of whitespace-normalized text; ``element`` is the innermost node enclosing all of it."""

    text: str
    link_share: float
    element: Element


@dataclass
class Page:
    """A parsed page: its title, elements (parents before children) and blocks in reading order."""

    title: str
    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Split a page into blocks, tolerating missing and unmatched tags as a browser does.

    Character references are decoded. One ``<br>`` is whitespace, and two in a row end a block.
    """
    parser = _BlockParser()
    # HTMLParser rejects most markup starting with "<!["; browsers skip it up to the next ">".
    parser.feed(html.replace("<![", "<!_["))
    # Any input still buffered is either plain text or a truncated tag; only flush plain text.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.current = Element("body", {}, None)
        self.current.container = self.current
        self.page = Page("", [self.current], [])
        self.open_tags: Counter[str] = Counter()
        self.runs: list[str] = []
        self.holder: Element | None = None
        self.link_chars = 0
        self.after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS or "-" in tag
        if not self.current.is_hidden and (
            is_block or (tag == "br" and self.after_break)
        ):
            self.end_block()
        while tag in IMPLICITLY_CLOSED_BY.get(self.current.container.tag, ()):
            self.close_through(self.current.container)
        if tag == "br":
            self.runs.append(" ")
            self.after_break = True
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent, attributes = self.current, dict(attrs)
        is_hidden = parent.is_hidden or tag in INVISIBLE_TAGS or _is_hidden(attributes)
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self.current = Element(tag, attributes, parent, is_hidden, is_link)
        self.current.container = (
            self.current if is_block or tag in INVISIBLE_TAGS else parent.container
        )
        self.page.elements.append(self.current)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag]:
            if tag == "p" and not self.current.is_hidden:
                self.end_block()
            return
        is_inline = not (tag in BLOCK_TAGS or tag in INVISIBLE_TAGS or "-" in tag)
        element = self.current
        while element.tag != tag:
            if is_inline and element.container is element:
                return
            element = element.parent
        if not is_inline and not element.is_hidden:
            self.end_block()
        self.close_through(element)

    def handle_data(self, data: str) -> None:
        if self.current.is_hidden:
            if self.current.tag == "title" and not self.page.title:
                self.page.title = " ".join(data.split())
            return
        self.runs.append(data)
        if data.strip():
            is_single_element = self.holder is None or self.holder is self.current
            self.holder = self.current if is_single_element else self.current.container
            self.link_chars += len(data) * self.current.is_link
            self.after_break = False

    def close_through(self, element: Element) -> None:
        while self.current is not element.parent:
            self.open_tags[self.current.tag] -= 1
            self.current = self.current.parent

    def end_block(self) -> None:
        if self.holder:
            text = " ".join("".join(self.runs).split())
            self.page.blocks.append(
                Block(text, min(1.0, self.link_chars / len(text)), self.holder)
            )
        self.runs, self.holder, self.link_chars = [], None, 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
