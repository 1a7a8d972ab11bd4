"""Parse a web page into a sequence of leaf blocks: runs of text between block-level tags."""

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags that delimit blocks, tags without an end tag, and tags whose content is not rendered as text.
BLOCK_TAGS = """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul
""".split()
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = set("""
    audio button canvas datalist iframe noscript object script select style svg template textarea
    title video
    """.split())
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_BLOCK_TAGS = set(BLOCK_TAGS)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """An HTML element. `parent` indexes `Page.elements`; `names` are its classes, id and roles."""

    tag: str
    parent: int
    names: tuple[str, ...] = ()


@dataclass(slots=True)
class Block:
    """A text block with its containing element's index and its count of link text characters."""

    text: str
    element: int
    link_chars: int


@dataclass(slots=True)
class Page:
    """A page's elements and blocks in document order. The root is first and is its own parent."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str | None) -> Page:
    """Extract the visible text blocks from `html`, tolerating malformed markup.

    Character references are decoded and whitespace is collapsed.
    """
    parser = _BlockReader()
    # Browsers treat `<![...>` as a comment, but the standard library parser can fail on it.
    parser.feed((html or "").removeprefix("\ufeff").replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.page


def name_words(name: str) -> list[str]:
    """Split a name such as `cookieBanner` or `site-footer` into lowercase words."""
    return [word.lower() for word in _NAME_WORD.findall(name)]


def _extract_names(tag: str, attributes: dict[str, str | None]) -> tuple[str, ...]:
    if not attributes or tag in ("html", "body"):
        return ()
    values = (attributes.get(key) or "" for key in ("class", "id", "role", "itemprop"))
    return tuple(" ".join(values).split())


class _BlockReader(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page([Element("body", 0)], [])
        self.stack = [0]
        self.open_tags = {}
        self.unshown_from = None
        self.pieces = []
        self.link_chars = 0
        self.holder = None
        self.holder_depth = 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self.end_implied(tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.end_element("a")
        if tag in VOID_TAGS or tag == "head":
            return
        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
            attributes.get("style") or ""
        )
        if self.unshown_from is None and (tag in HIDDEN_TAGS or is_hidden):
            self.unshown_from = len(self.stack)
        self.page.elements.append(
            Element(tag, self.stack[-1], _extract_names(tag, attributes))
        )
        self.stack.append(len(self.page.elements) - 1)
        self.open_tags[tag] = self.open_tags.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self.end_element(tag)

    def handle_data(self, data: str) -> None:
        if self.unshown_from is not None:
            return
        self.pieces.append(data)
        if data and not data.isspace():
            self.link_chars += len(data) if self.open_tags.get("a") else 0
            if self.holder is None:
                self.holder_depth = len(self.stack)
            self.holder = self.stack[self.holder_depth - 1]

    def end_implied(self, tag: str) -> None:
        if self.unshown_from is None or self.tag_at(self.unshown_from) == "p":
            self.end_element("p")
        while self.tag_at(-1) in IMPLICITLY_CLOSED_BY.get(tag, ()):
            self.end_element(self.tag_at(-1))

    def tag_at(self, depth: int) -> str:
        return self.page.elements[self.stack[depth]].tag

    def end_element(self, tag: str) -> None:
        """Close the innermost open `tag`, if any, and all elements nested inside it."""
        target_count = self.open_tags.get(tag, 0) - 1
        while self.open_tags.get(tag, 0) > target_count >= 0:
            self.open_tags[self.page.elements[self.stack.pop()].tag] -= 1
        self.holder_depth = min(self.holder_depth, len(self.stack))
        if self.unshown_from is not None and len(self.stack) <= self.unshown_from:
            self.unshown_from = None

    def end_block(self) -> None:
        if self.holder is not None:
            text = " ".join("".join(self.pieces).split())
            self.page.blocks.append(
                Block(text, self.holder, min(self.link_chars, len(text)))
            )
        self.pieces, self.link_chars, self.holder = [], 0, None
