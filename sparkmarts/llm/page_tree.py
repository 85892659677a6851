"""Lenient HTML parser that converts a page, even a malformed one, into elements and text blocks."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags grouped by their role in text layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """article aside blockquote center details dialog div dl fieldset figure footer form header hgroup hr main menu nav
    ol section table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_IMPLIED_TAGS = frozenset(("html", "head", "body"))
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search for them).
_AUTO_CLOSE_RULES = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class Element:
    """An HTML element. Elements are indexed in document order (root is 0), so a ``parent`` precedes its children."""

    tag: str
    parent: int
    attributes: dict[str, str]


@dataclass(frozen=True)
class TextRun:
    """A run of ``text`` directly inside an ``element``. Runs with the same ``block`` number form one paragraph."""

    text: str
    element: int
    block: int
    is_link: bool


def parse_page(html: str) -> tuple[list[Element], list[TextRun]]:
    """Parse a page into its elements and visible text runs, decoding character references."""
    parser = _PageParser()
    # Truncate long numeric references to avoid Python's int conversion limit. Eight digits exceed any code point.
    parser.feed(
        re.sub(r"&#([0-9]{9,})", lambda match: "&#0" + match[1].lstrip("0")[:8], html)
    )
    parser.close()
    return parser.elements, parser.runs


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", 0, {})]
        self.runs = []
        self._open, self._depths = [0], {}
        self._unseen = [False]
        self._block = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end({"p"})
            self._block += 1
        if tag in _AUTO_CLOSE_RULES:
            self._end(*_AUTO_CLOSE_RULES[tag])
        if tag == "br":
            # A single <br> counts as whitespace; two in a row end the paragraph.
            self._block += self._after_break
            self.handle_data(" ")
            self._after_break = True
        elif tag == "body":
            self._end({"title"})
        elif tag not in _VOID_TAGS and tag not in _IMPLIED_TAGS:
            attributes = {name: value or "" for name, value in attrs}
            self._unseen.append(
                self._unseen[self._open[-1]]
                or tag in _NON_TEXT_TAGS
                or _is_hidden(attributes)
            )
            self.elements.append(Element(tag, self._open[-1], attributes))
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(len(self.elements) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end(HEADING_TAGS if tag in HEADING_TAGS else {tag})
            self._block += 1
        else:
            # As in browsers, a misnested formatting end tag does not close block elements opened inside it.
            self._end(
                {tag},
                () if tag == "a" or tag in _NON_TEXT_TAGS or "-" in tag else BLOCK_TAGS,
            )

    def handle_data(self, data: str) -> None:
        if not self._unseen[self._open[-1]]:
            self.runs.append(
                TextRun(data, self._open[-1], self._block, "a" in self._depths)
            )
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unrecognized marked sections."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        """Discard a tag or comment truncated at the end of the input; the base class would emit it as text."""
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()

    def _end(self, tags: Collection[str], boundary_tags: Collection[str] = ()) -> None:
        """Close the innermost open element in ``tags`` and its descendants, unless a boundary tag is open inside it."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            while len(self._open) > depth:
                tag = self.elements[self._open.pop()].tag
                self._depths[tag].pop()
                if not self._depths[tag]:
                    del self._depths[tag]

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
    )
