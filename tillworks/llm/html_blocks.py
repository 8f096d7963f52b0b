"""Parse a web page into a stream of tag and word tokens, and group the words into text blocks."""

import json
import re
import zlib
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from operator import attrgetter

import pyarrow as pa

# HTML tag categories: void (no content), inline, hidden (not rendered as text) and boilerplate.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
HIDDEN_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Elements whose end tag may be omitted before one of these siblings.
SIBLING_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
# ARIA roles and class or id keywords that commonly mark boilerplate rather than main content.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Fast path: most tags are simple enough to skip the parser's slow error recovery. Raw text tags need the full parser.
SIMPLE_START_TAG = re.compile(r'<([a-z][a-z0-9]*)((?: [a-z-]+="[^"&<>]*")*)>')
SIMPLE_END_TAG = re.compile(r"</([a-z][a-z0-9]*)>")
SIMPLE_ATTRIBUTE = re.compile(r' ([a-z-]+)="([^"]*)"')
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the range of page blocks it contains, from ``first`` to ``end`` (exclusive).

    Elements have the same ``path`` if they and their ancestors have the same tags and classes.
    """

    tag: str
    first: int
    path: int = 0
    end: int = 0
    hidden: bool = False
    link: bool = False
    furniture: bool = False
    article: bool = False

    @property
    def blocks(self) -> slice:
        return slice(self.first, self.end)


@dataclass(slots=True)
class Block:
    """Text between two block-level tags, spanning the page's tokens from ``start`` to ``end`` (exclusive)."""

    text: str
    start: int
    end: int
    link_chars: int


def _has_boilerplate_name(attributes: dict[str, str]) -> bool:
    names = " ".join(
        [attributes[name] for name in ("class", "id", "role") if name in attributes]
    )
    return not BOILERPLATE_WORDS.isdisjoint(map(str.lower, NAME_PART.findall(names)))


def _decompress(packed: bytes) -> bytes:
    return pa.decompress(packed[4:], int.from_bytes(packed[:4]), "zstd", asbytes=True)


class Page(HTMLParser):
    """A parsed HTML page with its text ``blocks`` and block-level ``elements``. Tolerates malformed HTML.

    ``stream`` holds the page's ``n_tokens`` tag and word tokens, separated by spaces.
    """

    def __init__(self, html: str):
        super().__init__()
        self.n_tokens = 0
        self.blocks: list[Block] = []
        self.elements = [Element("", 0)]
        self._open = list(self.elements)
        self._open_tags = defaultdict(int, {"": 1})
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._link_chars = 0
        # Browsers treat marked sections as comments, whereas HTMLParser raises on most of them.
        self.feed(html.replace("<![", "<!-["))
        # A truncated page may end inside a tag or comment, which must not be flushed as text.
        if not self.rawdata.startswith("<"):
            self.close()
        self._close("")

    @property
    def stream(self) -> bytes:
        return " ".join(self._lines).encode()

    def pack(self) -> bytes:
        """Serialize the page to a compressed format that ``unpack`` loads much faster than reparsing the HTML.

        The first line is the layout as JSON, and each remaining line is a tag or the text of a block.
        """
        blocks = list(zip(*map(attrgetter("start", "end", "link_chars"), self.blocks)))
        elements = list(zip(*map(attrgetter(*Element.__slots__), self.elements)))
        payload = "\n".join(
            [json.dumps([blocks, elements], separators=(",", ":")), *self._lines]
        ).encode()
        return len(payload).to_bytes(4) + pa.Codec("zstd", 3).compress(
            payload, asbytes=True
        )

    @classmethod
    def unpack(cls, packed: bytes) -> "Page":
        page = cls.__new__(cls)
        layout, *page._lines = _decompress(packed).decode().split("\n")
        blocks, elements = json.loads(layout)
        page.blocks = list(
            map(Block, [line for line in page._lines if line[0] != "\t"], *blocks)
        )
        page.elements = list(map(Element, *elements))
        page.n_tokens = len(page._lines) + sum(
            block.end - block.start - 1 for block in page.blocks
        )
        return page

    @staticmethod
    def unpack_stream(packed: bytes) -> bytes:
        return _decompress(packed).partition(b"\n")[2].replace(b"\n", b" ")

    def parse_starttag(self, pos: int) -> int:
        match = SIMPLE_START_TAG.match(self.rawdata, pos)
        if not match or match[1] in RAW_TEXT_TAGS:
            return super().parse_starttag(pos)
        self.handle_starttag(
            match[1], SIMPLE_ATTRIBUTE.findall(match[2]) if match[2] else []
        )
        return match.end()

    def parse_endtag(self, pos: int) -> int:
        match = SIMPLE_END_TAG.match(self.rawdata, pos)
        if not match or match[1] in RAW_TEXT_TAGS:
            return super().parse_endtag(pos)
        self.handle_endtag(match[1])
        return match.end()

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is not used here."""
        return end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs} if attrs else {}
        is_hidden = (
            self._open[-1].hidden or tag in HIDDEN_TAGS or "hidden" in attributes
        )
        is_hidden = (
            is_hidden
            or "style" in attributes
            and bool(INVISIBLE_STYLE.search(attributes["style"]))
        )
        is_block_boundary = tag not in INLINE_TAGS and not is_hidden
        markup = f"<{tag} {attributes.get('class', '')}>"
        if is_block_boundary:
            if self._open_tags["p"] and tag != "br":
                self._close("p")
            if self._open[-1].tag in SIBLING_TAGS.get(tag, ()):
                self._close(self._open[-1].tag)
            self._end_block(markup)
        if tag in VOID_TAGS:
            return
        parent = self._open[-1]
        path_hash = zlib.crc32(markup.encode(), parent.path)
        element = Element(
            tag,
            len(self.blocks),
            path_hash,
            0,
            is_hidden,
            "href" in attributes or parent.link,
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block_boundary:
            is_boilerplate = (
                tag in BOILERPLATE_TAGS
                or bool(attrs)
                and _has_boilerplate_name(attributes)
            )
            element.furniture = is_boilerplate and tag not in ("html", "body")
            element.article = (
                tag in ("article", "main") or attributes.get("role") == "main"
            )
            self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag and self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].link else 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag not in INLINE_TAGS and not element.hidden:
                self._end_block(f"</{element.tag} >")
            element.end = len(self.blocks)
            if element.tag == tag:
                return

    def _end_block(self, markup: str) -> None:
        """Flush the current block and emit a tag token, prefixed with a tab so it cannot collide with a word."""
        if self._parts:
            if words := "".join(self._parts).split():
                self._lines.append(" ".join(words))
                self.blocks.append(
                    Block(
                        self._lines[-1],
                        self.n_tokens,
                        self.n_tokens + len(words),
                        self._link_chars,
                    )
                )
                self.n_tokens += len(words)
            self._parts, self._link_chars = [], 0
        self._lines.append(
            "\t" + markup.replace("%", "%%").replace(" ", "%s").replace("\n", "%n")
        )
        self.n_tokens += 1
