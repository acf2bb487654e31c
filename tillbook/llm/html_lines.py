"""Parse HTML into lines, one per text block, using the standard library's event-based parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe label noscript object script select style svg template
    textarea title video""".split()
)

# Tags and class, id or role keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)
# Class names with these prefixes describe an element's state or topic rather than its role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning lines `first_line` (inclusive) to `end_line` (exclusive)."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    first_line: int = 0
    end_line: int = 0
    block: "Element | None" = None
    marked_as_furniture: bool = False
    hidden: bool = False
    linked: bool = False


@dataclass(slots=True)
class Line:
    """A block's text, with its link character count and tag count."""

    block: Element
    text: str
    link_characters: int
    tags: int


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and block elements, with parents ordered before their children."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._current = Element("")
        self._current.block = self._current
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_characters = self._tags = 0
        self.lines: list[Line] = []
        self.blocks = [self._current]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            tags_to_close = ("p", *HEADINGS, *_CLOSED_BY_SIBLING.get(tag, ()))
            while (
                self._current.block.tag in tags_to_close
                and self._current.tag not in NON_TEXT_TAGS
            ):
                self._close(self._current.block.tag)
        self._tags += 1
        if tag == "br":
            self._pieces.append(" ")
        if tag not in VOID:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._tags += 1
            self._close(tag)
        elif tag == "p":
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._current.hidden:
            self._pieces.append(data)
            if self._current.linked:
                self._link_characters += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...` as a comment, as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._current.parent:
            self._close(self._current.tag)
        self._end_line()
        self._current.end_line = len(self.lines)

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._current
        element = self._current = Element(
            tag, parent, attributes.get("class", ""), len(self.lines)
        )
        element.marked_as_furniture = self._is_marked_as_furniture(tag, attributes)
        element.linked = parent.linked or (tag == "a" and "href" in attributes)
        element.hidden = (
            parent.hidden
            or tag in NON_TEXT_TAGS
            or "hidden" in attributes
            or (
                "style" in attributes
                and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
            )
            or (element.marked_as_furniture and tag not in BLOCK_TAGS)
        )
        element.block = element if tag in BLOCK_TAGS else parent.block
        if tag in BLOCK_TAGS:
            self.blocks.append(element)
        self._open[tag] += 1

    def _is_marked_as_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        # On these tags and inside code blocks, names describe the content (e.g. a highlighted code
        # comment) and don't indicate boilerplate.
        if (
            tag in ("html", "body", "main", *HEADINGS)
            or self._open["pre"]
            or self._open["code"]
        ):
            return False
        words = {
            word.lower()
            for attribute in attributes.keys() & ("class", "id", "role")
            for name in attributes[attribute].split()
            if not name.startswith(_MODIFIER_PREFIXES)
            for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
        }
        in_article = self._open["article"] or self._open["main"]
        if (tag == "header" or "header" in words) and not in_article:
            return words.isdisjoint(("article", "entry", "post"))
        return tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._current
            if element.block is element:
                self._end_line()
            element.end_line, self._current = len(self.lines), element.parent
            self._open[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(self._current.block, text, self._link_characters, self._tags)
            )
            self._tags = 0
        self._pieces, self._link_characters = [], 0
