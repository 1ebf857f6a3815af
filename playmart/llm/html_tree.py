"""Parse HTML into elements and text runs, tolerating malformed or deeply nested markup."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style textarea title".split()
)
_STRUCTURAL_TAGS = frozenset(["html", "head", "body"])

# A start tag closes an open element in the first list, unless one in the second lies between them.
_IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol", "menu"]),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(["dt", "dd"], (["dt", "dd"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(frozen=True)
class Element:
    """``parent`` and ``block`` (nearest block ancestor or self) index into ``Page.elements``."""

    tag: str
    markup: str
    parent: int
    block: int

    def attributes(self) -> dict[str, str]:
        matches = reversed(_ATTRIBUTE.findall(self.markup))
        return {name.lower(): "".join(value) for name, *value in matches}


class Page:
    """A parsed page: ``elements`` in document order, root first, and text ``runs``.

    Each run is (block number, element index, text). A text block ends wherever a block element
    starts or ends, and at two consecutive line breaks. Character references are decoded; comments,
    scripts and styles are stripped.
    """

    def __init__(self, source: str):
        self.elements = [Element("body", "", 0, 0)]
        self.runs: list[tuple[int, int, str]] = []
        self._open, self._depths = [0], defaultdict(list)
        self._block_no, self._line_is_blank = 0, False
        position = 0
        while match := _MARKUP.search(source, position):
            self._text(source[position : match.start()])
            position, (closing_slash, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if not tag or tag in _STRUCTURAL_TAGS:
                continue
            if closing_slash:
                self._end(tag)
            elif tag not in _NON_RENDERED_END_PATTERNS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = (
                    _NON_RENDERED_END_PATTERNS[tag].search(source, position).end()
                )
        self._text(source[position:])

    def _text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
        if text:
            self.runs.append((self._block_no, self._open[-1], text))
            self._line_is_blank &= text.isspace()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._text(" ")
            self._block_no += self._line_is_blank
            self._line_is_blank = True
        if tag in BLOCK_TAGS:
            self._block_no += 1
            self._close(self._depth_of("p"))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth_of, tags), default=0)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            self._close(close_depth if close_depth > scope_depth else 0)
        if tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            index, parent = len(self.elements), self._open[-1]
            block = index if tag in BLOCK_TAGS else self.elements[parent].block
            self.elements.append(Element(tag, attributes, parent, block))
            self._depths[tag].append(len(self._open))
            self._open.append(index)

    def _end(self, tag: str) -> None:
        self._close(
            max(map(self._depth_of, HEADING_TAGS if tag in HEADING_TAGS else [tag]))
        )

    def _depth_of(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if none is open."""
        return self._depths[tag][-1] if self._depths[tag] else 0

    def _close(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            tag = self.elements[self._open.pop()].tag
            self._depths[tag].pop()
            self._block_no += tag in BLOCK_TAGS
