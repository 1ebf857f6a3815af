"""Main content extraction from web pages by scoring the DOM tree.

Elements whose markup identifies them as boilerplate are removed first. Each remaining paragraph is
scored by length and comma count, and its score propagates to its ancestors with decreasing weight.
Container scores are discounted by link density. The highest-scoring container is kept, along with
any siblings that belong to the same article.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame

from playmart.llm.batches import map_text_batches, named
from playmart.llm.html_tree import HEADING_TAGS, Element, Page

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    consent cookie cookies copyright foot footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary th".split()
)
_TEXT_STRUCTURE_TAGS = frozenset(
    "blockquote dl figure ol tbody td tfoot thead tr ul".split()
)
_LANDMARK_TAGS = frozenset(["article", "h1", "main"])

# Element labels, based only on the element's own tag and attributes.
_PLAIN, _CONTENT, _HEADER, _MIXED, _SUSPECT, _FURNITURE = range(6)

FULL_PARAGRAPH_CHARS = 25
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_BONUS = 1.5
HEADLINE_BONUS = 3
OUTSIDE_ARTICLE_WEIGHT = 0.1
SIBLING_SCORE_RATIO = 0.2
MAX_LINK_DENSITY = 2 / 3


@dataclass(frozen=True)
class _Block:
    element: int
    text: str
    link_chars: int


def extract_main_text(
    pages: DataFrame,
    *,
    keep: Sequence[str] = ("page_id", "url"),
    html_column: str = "html",
) -> DataFrame:
    """Return the ``keep`` columns, the article ``text`` and its ``n_chars`` for each row.

    Whitespace is collapsed within each block, and blocks are joined in document order, separated by
    a blank line. Pages are not truncated. Null, empty and boilerplate-only pages produce empty
    text, and ties go to the first container. Duplicate rows are each processed, and other columns
    are ignored. No shuffle is required.
    """

    def extract_batch(html_batch):
        texts = [extract_article_text(html or "") for html in html_batch.to_pylist()]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    inputs = pages.select(*map(named, keep), named(html_column).cast("string"))
    return map_text_batches(
        inputs, lambda: extract_batch, "text string, n_chars bigint"
    )


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(html)
    labels = [_classify_element(element) for element in page.elements]
    blocks = _extract_blocks(page, _flag_boilerplate(page, labels))
    keep_mask = _ScoredTree(page.elements, labels, blocks).kept_elements()
    return "\n\n".join(block.text for block in blocks if keep_mask[block.element])


def _classify_element(element: Element) -> int:
    if element.tag in _BOILERPLATE_TAGS:
        return _FURNITURE
    words = {element.tag}
    if element.markup:
        attrs = defaultdict(str, element.attributes())
        is_hidden = "hidden" in attrs or attrs["aria-hidden"] == "true"
        if (
            is_hidden
            or attrs["role"] in _BOILERPLATE_ROLES
            or _HIDDEN_STYLE.search(attrs["style"])
        ):
            return _FURNITURE
        if element.tag not in HEADING_TAGS:
            attr_text = " ".join(
                attrs[name] for name in ("class", "id", "role", "itemprop")
            )
            words.update(word.lower() for word in _NAME_WORD.findall(attr_text))
    if words & _COMMENT_WORDS or element.tag == "form":
        return _SUSPECT
    if words & _BOILERPLATE_WORDS:
        return _MIXED if words & _CONTENT_WORDS else _SUSPECT
    return (
        _HEADER if "header" in words else _CONTENT if words & _CONTENT_WORDS else _PLAIN
    )


def _flag_boilerplate(page: Page, labels: list[int]) -> list[bool]:
    """Return a mask of the elements to exclude as boilerplate.

    Suspected boilerplate is exempt if it wraps more than half of the page's text and either
    contains an ``<h1>`` or ``<main>``, or also matches a content keyword. Headings in an article's
    header are kept.
    """
    elements = page.elements
    chars = [0] * len(elements)
    landmarks = [element.tag in ("h1", "main") for element in elements]
    for _, element, text in page.runs:
        chars[element] += len(text.strip())
    chars = _subtree_sums(elements, chars)
    landmarks = _subtree_sums(elements, landmarks)

    states = [_PLAIN] * len(elements)
    in_article = [False] * len(elements)
    for i, element in enumerate(elements):
        parent_state = states[element.parent]
        in_article[i] = in_article[element.parent] or element.tag == "article"
        if parent_state == _FURNITURE or labels[i] == _FURNITURE:
            states[i] = _FURNITURE
        elif labels[i] in (_HEADER, _MIXED, _SUSPECT):
            has_content_hint = landmarks[i] or labels[i] == _MIXED
            is_wrapper = (
                has_content_hint and 2 * chars[i] > chars[0] and element.tag != "header"
            )
            is_article_header = labels[i] == _HEADER and in_article[i]
            states[i] = (
                parent_state
                if is_wrapper
                else _HEADER if is_article_header else _FURNITURE
            )
        elif element.tag not in HEADING_TAGS:
            states[i] = parent_state
    return [state != _PLAIN for state in states]


def _extract_blocks(page: Page, is_boilerplate: list[bool]) -> list[_Block]:
    in_link = [False] * len(page.elements)
    for i, element in enumerate(page.elements):
        is_link = element.tag == "a" and "href" in element.markup.lower()
        in_link[i] = is_link or in_link[element.parent]
    blocks = []
    for _, runs in groupby(
        (run for run in page.runs if not is_boilerplate[run[1]]), lambda run: run[0]
    ):
        runs = list(runs)
        if text := " ".join("".join(run[2] for run in runs).split()):
            link_text = " ".join(
                "".join(run[2] for run in runs if in_link[run[1]]).split()
            )
            blocks.append(_Block(page.elements[runs[0][1]].block, text, len(link_text)))
    return blocks


def _subtree_sums(elements: list[Element], values: list) -> list:
    """Sum ``values`` over each element and its descendants."""
    totals = list(values)
    for i in range(len(elements) - 1, 0, -1):
        totals[elements[i].parent] += totals[i]
    return totals


class _ScoredTree:
    """A DOM tree with paragraph scores propagated to ancestor elements."""

    def __init__(
        self, elements: list[Element], labels: list[int], blocks: list[_Block]
    ):
        self._elements = elements
        chars, link_chars, points = ([0.0] * len(elements) for _ in range(3))
        h1_counts = [0] * len(elements)
        for block in blocks:
            chars[block.element] += len(block.text)
            link_chars[block.element] += block.link_chars
            h1_counts[block.element] += elements[block.element].tag == "h1"
        self._chars = _subtree_sums(elements, chars)
        self._link_chars = _subtree_sums(elements, link_chars)

        h1_parents = {
            elements[i].parent for i, count in enumerate(h1_counts) if count
        } - {0}

        # Index of each element's closest <article> (itself or an ancestor), or 0 if there is none.
        self._articles, h1_counts = [0] * len(elements), _subtree_sums(
            elements, h1_counts
        )
        for i, element in enumerate(elements):
            self._articles[i] = (
                i if element.tag == "article" else self._articles[element.parent]
            )
        has_titled_article = any(
            article and h1_counts[article] for article in self._articles
        )

        self._scores = defaultdict(float)
        for block in blocks:
            n_chars = len(block.text)
            container = block.element
            score = 1 + block.text.count(",") + min(n_chars / 100, 3)
            score *= min(n_chars / FULL_PARAGRAPH_CHARS, 1)
            score *= 1 - block.link_chars / n_chars
            if has_titled_article and not self._articles[container]:
                score *= OUTSIDE_ARTICLE_WEIGHT
            points[container] += score
            if elements[container].tag in _PARAGRAPH_TAGS:
                container = elements[container].parent
            for weight in ANCESTOR_WEIGHTS:
                bonus = CONTENT_BONUS if labels[container] == _CONTENT else 1
                bonus *= (
                    HEADLINE_BONUS if container in h1_parents and weight == 1 else 1
                )
                self._scores[container] += (
                    score * weight * bonus * self._unlinked(container)
                )
                if not container:
                    break
                container = elements[container].parent
        self._points = _subtree_sums(elements, points)

    def kept_elements(self) -> list[bool]:
        """Return a mask of the best container, its related siblings and their descendants.

        Nested lists and containers with high link density are excluded.
        """
        keep_mask = [False] * len(self._elements)
        if any(self._scores.values()):
            best = self._whole_text(
                max(self._scores, key=lambda i: (self._scores[i], -i))
            )
            parent = self._elements[best].parent
            classes = self._classes(best)
            for i, element in enumerate(self._elements):
                is_sibling = best and i and element.parent == parent
                in_content = (
                    self._continues(i, best, classes)
                    if is_sibling
                    else keep_mask[element.parent]
                )
                keep_mask[i] = i == best or (in_content and not self._is_link_box(i))
        return keep_mask

    def _whole_text(self, best: int) -> int:
        """Walk up from a list, table, wrapper or article fragment to the full text's container."""
        while best and not self._articles[best]:
            element = self._elements[best]
            has_all_parent_text = self._chars[element.parent] == self._chars[best]
            is_layout_cell = (
                element.tag == "td" and 2 * self._points[best] > self._points[0]
            )
            if not has_all_parent_text and (
                element.tag not in _TEXT_STRUCTURE_TAGS or is_layout_cell
            ):
                break
            best = element.parent
        return self._articles[best] or best

    def _continues(self, sibling: int, best: int, best_classes: str | None) -> bool:
        """Return whether a sibling of the best container belongs to the same article."""
        tag = self._elements[sibling].tag
        best_tag = self._elements[best].tag
        meets_threshold = (
            self._scores[sibling] >= SIBLING_SCORE_RATIO * self._scores[best]
        )
        if best_tag in _LANDMARK_TAGS:
            return tag == "h1" or (tag == best_tag and meets_threshold)
        if tag in _PARAGRAPH_TAGS or tag in _TEXT_STRUCTURE_TAGS - {"td"}:
            return self._unlinked(sibling) > MAX_LINK_DENSITY
        same_tag_and_class = tag == best_tag and self._classes(sibling) == best_classes
        return meets_threshold or (
            same_tag_and_class and (tag == "section" or bool(best_classes))
        )

    def _is_link_box(self, index: int) -> bool:
        is_container = self._elements[index].tag in (
            "div",
            "ol",
            "section",
            "table",
            "ul",
        )
        return (
            is_container
            and self._link_chars[index] > MAX_LINK_DENSITY * self._chars[index]
        )

    def _unlinked(self, index: int) -> float:
        return (
            1 - self._link_chars[index] / self._chars[index]
            if self._chars[index]
            else 0.0
        )

    def _classes(self, index: int) -> str | None:
        return self._elements[index].attributes().get("class")
