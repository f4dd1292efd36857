"""Extract the main content of a web page using the text and punctuation ratios of its tag paths.

Unlike menus and notices, an article's paragraphs share a root-to-leaf tag path that is rich in text
and punctuation, both in total and per node. For each page, these features are aggregated by path
and fused into one score. Scores are smoothed over the tree so that headings and lists benefit from
the surrounding paragraphs. Paths that reach a given fraction of the best score are kept as content.
No shuffle is required.

Boilerplate hints and page structure only weight a path's score. If the best path is inside an
element with boilerplate hints, those hints are treated as a false positive and ignored for all
matching elements on the page.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersieve.llm.html_blocks import (
    ADVERT_WORDS,
    COMMENT_WORDS,
    HEADING_TAGS,
    Block,
    Element,
    normalize_heading,
    parse_page,
)
from ledgersieve.llm.tasks import decode_utf8, encode_utf8, with_arrow_columns

Weights = dict[Element, float]

# Sentence and clause punctuation in Latin, East Asian, Arabic and Indic scripts.
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")
# Tags that are always part of a larger text, and containers with no semantic meaning.
_CONTENT_TAGS = frozenset("blockquote dd dl figure li ol p pre ul".split())
_GENERIC_CONTAINER_TAGS = frozenset("center div section".split())
# Score multiplier for paths far from the headline or outside the marked article, and the distance
# from the headline, in characters, at which a score is halved.
_OUT_OF_PLACE_WEIGHT = 0.2
_HALVING_DISTANCE = 200
# Score multipliers for definite boilerplate, possible boilerplate, and possible boilerplate that
# wraps marked content or a headline.
_FURNITURE, _DOUBTFUL, _WRAPPER = 1e-6, 0.2, 0.7
# Matches the author or timestamp line of a user comment.
_COMMENT_BYLINE = re.compile(
    r"\b(ago|commented|posted|replied|reply|says|wrote)\W*(\Z|(at|by|on)\b)",
    re.IGNORECASE,
)
# Maximum number of lines, such as author and date, allowed on either side of a headline.
_CONTEXT_LINES = 2


def extract_text(
    pages: DataFrame, threshold: float = 0.5, html: str = "html"
) -> DataFrame:
    """Add ``text``, the main content of each full page, and ``n_chars``, its length in code points.

    The text contains the article's blocks in document order, including the headline, separated by
    blank lines. Character references are decoded and whitespace within a block is collapsed. The
    text is empty if the page is null, empty or all boilerplate. Malformed HTML is parsed on a
    best-effort basis. Paths with equal scores are kept or dropped together, and duplicate rows are
    preserved.

    Args:
        pages: DataFrame with an HTML column. No other column is read.
        threshold: Minimum score needed to keep a path, as a fraction of the best path's score.
        html: Name of the HTML column.
    """
    return with_arrow_columns(
        pages,
        "text string, n_chars long",
        partial(_texts, threshold),
        encode_utf8(html),
    )


def extract_main_text(html: str, threshold: float = 0.5) -> str:
    """Return the main content of a single page."""
    elements, blocks, title = parse_page(html)
    if not blocks:
        return ""
    weights = _compute_boilerplate_weights(elements, blocks)
    page = _PageStructure(elements, blocks, title, weights)
    best_path = page.best_path()
    if best_path is None:
        return ""
    if any(weight > _FURNITURE for weight in weights.values()):
        false_positives = {
            (element.label, *sorted(element.hints))
            for element in _iter_self_and_ancestors(best_path.leaf)
        }
        boilerplate = (
            e for e in weights if (e.label, *sorted(e.hints)) not in false_positives
        )
        page = _PageStructure(
            elements, blocks, title, dict.fromkeys(boilerplate, _FURNITURE)
        )
        best_path = page.best_path()
    raw_scores = page.weighted_scores()
    scores = page.smoothed(raw_scores, best_path)
    min_score = threshold * raw_scores[best_path]
    return "\n\n".join(
        block.text
        for block, path in zip(blocks, page.paths)
        if scores[path] >= min_score
    )


class _TagPathStats:
    """Aggregated statistics for the blocks on one tag path.

    Path segments are identified by tag and classes. Down to ``holder``, the innermost element with
    multiple blocks, they are also identified by position, so that layout columns with the same tag
    and classes are aggregated separately.
    """

    def __init__(self, container: Element, leaf: Element, first: int):
        self.holder = container
        self.leaf = leaf
        self.first = first
        self.last = first
        self.nodes = self.length = self.unlinked = self.marks = 0

    def add(self, position: int, block: Block) -> None:
        self.last = position
        self.nodes += 1
        self.length += len(block.text)
        self.unlinked += len(block.text) - block.linked
        self.marks += len(_PUNCTUATION.findall(block.text))

    def fused(self) -> float:
        """Return a weighted product of the text and punctuation totals and per-node ratios."""
        totals = self.unlinked * (1 + self.marks)
        ratios = self.unlinked / self.nodes * (1 + self.marks / self.nodes)
        return totals**0.5 * ratios**0.25 * self.unlinked / self.length


class _PageStructure:
    """Maps each block to its tag path and scores the paths using the page structure."""

    def __init__(
        self, elements: list[Element], blocks: list[Block], title: str, weights: Weights
    ):
        self._elements = elements
        self._blocks = blocks
        self._root = elements[0]
        self._twins = defaultdict(list)
        for element in elements:
            self._twins[element.parent, element.label].append(element)
        self._uses = Counter(element.label for element in elements)
        self._in_article = self._within(
            element for element in elements if element.is_article
        )
        self._weights = {None: 1.0}
        for element in elements:
            self._weights[element] = min(
                self._weights[element.parent], weights.get(element, 1.0)
            )
        self._furniture = self._within(e for e in weights if weights[e] == _FURNITURE)
        content = [element for element in elements if element not in self._furniture]
        self._records = self._within(self._record_roots())
        self._marked = self._within(
            e for e in content if e.marked and e not in self._records
        )
        self._headlines = self._headlines_among(content, title)
        lengths = (
            0 if b.element in self._furniture else len(b.text) - b.linked
            for b in blocks
        )
        self._text_before = [0, *accumulate(lengths)]
        self.paths = self._paths()

    def weighted_scores(self) -> dict[_TagPathStats, float]:
        return {
            path: path.fused() * self._prior(path) for path in dict.fromkeys(self.paths)
        }

    def best_path(self) -> _TagPathStats | None:
        """Return the path most likely to be body text, if any. Headings are heavily penalized."""
        scores = {
            path: score * (_DOUBTFUL**2 if path.leaf.tag in HEADING_TAGS else 1)
            for path, score in self.weighted_scores().items()
            if score and path.leaf not in self._furniture
        }
        return max(scores, key=scores.get, default=None)

    def _prior(self, path: _TagPathStats) -> float:
        """Return a 0-1 prior that the path is article content, based on its hints and position."""
        prior = self._weights[path.leaf]
        prior *= (
            _OUT_OF_PLACE_WEIGHT
            if self._marked and path.leaf not in self._marked
            else 1.0
        )
        prior *= _OUT_OF_PLACE_WEIGHT if path.leaf in self._records else 1.0
        if not self._headlines:
            return prior
        headline = self._headline_before(path)
        if headline is None:
            return prior * _OUT_OF_PLACE_WEIGHT
        distance = max(
            self._text_before[path.first] - self._text_before[headline.last], 0
        )
        return prior * max(
            _HALVING_DISTANCE / (_HALVING_DISTANCE + distance), _OUT_OF_PLACE_WEIGHT
        )

    def smoothed(
        self, raw_scores: dict[_TagPathStats, float], best_path: _TagPathStats
    ) -> dict[_TagPathStats, float]:
        """Smooth scores by propagating the maximum among elements in the same body of text."""
        headline = self._headline_before(best_path)
        ancestors = self._up_to_headline(best_path.holder, headline)
        article_root = ancestors[-1] if ancestors else None
        if article_root is not None and article_root.parent not in self._in_article:
            # One element contains both the headline and the body, so penalize paths outside it.
            raw_scores = {
                path: (
                    score
                    if article_root.first <= path.first < article_root.last
                    else score * _OUT_OF_PLACE_WEIGHT
                )
                for path, score in raw_scores.items()
            }
        element_scores = dict.fromkeys(self._elements, 0.0)
        inner_ancestors = set(ancestors[:-1])
        for path, score in raw_scores.items():
            if path.holder is not self._root or path.leaf.parent in (self._root, None):
                element_scores[path.holder] = max(element_scores[path.holder], score)
        for element in reversed(self._elements[1:]):
            if element in inner_ancestors or self._is_part(element):
                element_scores[element.parent] = max(
                    element_scores[element.parent], element_scores[element]
                )
        for element in self._elements[1:]:
            if self._continues_parent(element, best_path):
                element_scores[element] = max(
                    element_scores[element], element_scores[element.parent]
                )
        if ancestors or headline and self._leads_into(headline, best_path.holder):
            element_scores[headline] = raw_scores[best_path]

        scores = {}
        for path, score in raw_scores.items():
            # Headings often link to themselves. Other link-heavy text is treated as navigation.
            in_body = path.holder is best_path.holder or self._is_part(path.holder)
            is_subheading = path.leaf.tag in HEADING_TAGS and in_body
            non_link_ratio = (
                1
                if is_subheading or path.leaf is headline
                else path.unlinked / path.length
            )
            scores[path] = max(score, element_scores[path.leaf] * non_link_ratio)
        return scores

    def _paths(self) -> list[_TagPathStats]:
        containers = {self._root: self._root}
        path_keys = {self._root: self._root}
        canonical_elements = {}
        for element in self._elements[1:]:
            if element.last - element.first > 1 or element.marked:
                containers[element] = path_keys[element] = element
            else:
                containers[element] = containers[element.parent]
                signature = (
                    path_keys[element.parent],
                    element.label,
                    element in self._furniture,
                )
                path_keys[element] = canonical_elements.setdefault(signature, element)
        paths = {}
        for position, block in enumerate(self._blocks):
            path_key = path_keys[block.element]
            if path_key not in paths:
                paths[path_key] = _TagPathStats(
                    containers[block.element], block.element, position
                )
            paths[path_key].add(position, block)
        return [paths[path_keys[block.element]] for block in self._blocks]

    def _within(self, roots: Iterable[Element]) -> set[Element]:
        """Return the given elements and all their descendants."""
        subtree_elements = set(roots)
        if subtree_elements:
            for element in self._elements:
                if element.parent in subtree_elements:
                    subtree_elements.add(element)
        return subtree_elements

    def _record_roots(self) -> Iterator[Element]:
        """Yield the root elements of repeated records, such as user comments and teasers.

        Records are siblings with the same label that either follow a comments heading or each have
        a byline or link.
        """
        for siblings in self._twins.values():
            if len(siblings) > 1 and siblings[0].tag in (
                "article",
                "div",
                "li",
                "section",
            ):
                if self._follows_comment_title(siblings[0]) or all(
                    map(self._is_record, siblings)
                ):
                    parent = siblings[0].parent
                    record_block_count = sum(
                        sibling.last - sibling.first for sibling in siblings
                    )
                    is_record_list = (
                        parent.last - parent.first <= record_block_count + 1
                    )
                    yield from (
                        [parent]
                        if is_record_list and parent is not self._root
                        else siblings
                    )

    def _follows_comment_title(self, element: Element) -> bool:
        if element.first == 0 or element.last - element.first < 2:
            return False
        title = self._blocks[element.first - 1]
        words = (
            re.findall("[a-z]+", title.text.lower())
            if title.element.tag in HEADING_TAGS
            else ()
        )
        return title.element.tag != "h1" and not COMMENT_WORDS.isdisjoint(words[-1:])

    def _is_record(self, element: Element) -> bool:
        """Return whether an element looks like a user comment or teaser.

        Stronger evidence is required when its position suggests it is part of the article body.
        """
        first = self._blocks[element.first]
        last = self._blocks[element.last - 1]
        if first is last or first.element.tag == "h1":
            return False
        non_sentences = [
            block for block in (first, last) if block.text[-1] not in ".!?。"
        ]
        if any(_COMMENT_BYLINE.search(block.text) for block in non_sentences):
            return True
        container = element.parent.parent if element.tag == "li" else element.parent
        in_article = element.parent in self._in_article
        in_body = in_article or any(
            self._twins.get((container, tag)) for tag in ("h1", "p")
        )
        if in_body and element.tag in ("li", "section"):
            return False
        if in_article:
            return 2 * first.linked > len(first.text)
        has_caption = any(
            block.element.tag in ("div", "footer", "header", "p")
            for block in non_sentences
        )
        return has_caption or any(
            2 * block.linked > len(block.text) for block in (first, last)
        )

    def _headlines_among(self, content: list[Element], title: str) -> list[Element]:
        """Return the heading that covers most of the page title, falling back to every ``h1``."""
        headings = {
            self._blocks[e.first].text: e
            for e in reversed(content)
            if e.tag in HEADING_TAGS
        }
        title_matches = [
            text for text in headings if 2 * len(text) > len(title) and text in title
        ]
        if title_matches:
            return [headings[max(title_matches, key=len)]]
        return [element for element in content if element.tag == "h1"]

    def _headline_before(self, path: _TagPathStats) -> Element | None:
        index = bisect_right(
            self._headlines, path.last, key=lambda headline: headline.first
        )
        return self._headlines[index - 1] if index else None

    def _leads_into(self, headline: Element, element: Element) -> bool:
        blocks_between = self._blocks[headline.last : element.first]
        return (
            len(blocks_between) <= _CONTEXT_LINES
            and not self._blocks[headline.first].linked
        )

    def _up_to_headline(
        self, element: Element, headline: Element | None
    ) -> list[Element]:
        """Return the element and its ancestors up to the one that starts with the headline.

        The list is empty if there is no such element or it spans the whole page.
        """
        if headline is None:
            return []
        ancestors = [element]
        while element.first > headline.first:
            ancestors.append(element := element.parent)
        spans_page = element.last - element.first == len(self._blocks)
        return (
            []
            if spans_page or headline.first - element.first > _CONTEXT_LINES
            else ancestors
        )

    def _is_part(self, element: Element) -> bool:
        """Return whether an element is part of a larger body of text."""
        siblings = self._twins[element.parent, element.label]
        has_exclusive_class = element.label != element.tag and self._uses[
            element.label
        ] == len(siblings)
        is_section_like = element.tag == "section" or has_exclusive_class
        return element not in self._records and (
            element.tag in _CONTENT_TAGS
            or element.parent in self._in_article
            and not element.is_article
            or is_section_like
            and len(siblings) > 1
            and not element.marked
        )

    def _continues_parent(self, element: Element, best_path: _TagPathStats) -> bool:
        """Return whether an element belongs to the same body of text as its parent."""
        parent = element.parent
        if element.first <= best_path.first < element.last:
            return True
        if element in self._furniture or element.tag == "article":
            return False
        if element in self._records and best_path.leaf not in self._records:
            return False
        if element.tag not in _GENERIC_CONTAINER_TAGS:
            return True
        siblings = self._twins[parent, element.label]
        if (
            self._is_part(element)
            and siblings[0].first <= best_path.first < siblings[-1].last
        ):
            return True
        if parent.last - parent.first == len(self._blocks) and not parent.marked:
            return False
        is_leaf = (
            element.last - element.first == 1
            and self._blocks[element.first].element is element
        )
        return not is_leaf or element.tag == best_path.leaf.tag


def _compute_boilerplate_weights(
    elements: list[Element], blocks: list[Block]
) -> Weights:
    """Return a score multiplier for each element whose tag or attributes suggest boilerplate."""
    root = elements[0]
    anchored_sections = set(_iter_anchored_sections(elements, blocks))
    marked_content = _find_marked_content(elements)
    article_counts = _sum_subtree_counts(elements, lambda e: e.is_article)
    main_or_h1_counts = _sum_subtree_counts(
        elements, lambda e: e.tag == "h1" or e.marked and not e.is_article
    )
    text_offsets = [0, *accumulate(len(block.text) - block.linked for block in blocks)]

    def wraps_main_content(element: Element) -> bool:
        is_page_header = not element.hints.isdisjoint({"banner", "header", "masthead"})
        return (
            article_counts[element] == article_counts[root] > 0
            or element.last - element.first == len(blocks) > 2
            or (main_or_h1_counts[element] > 0 and not is_page_header)
        )

    def is_layout_wrapper(element: Element) -> bool:
        """Treat a sidebar-named element with most of the text as a wrapper, not a sidebar."""
        text_fraction = (text_offsets[element.last] - text_offsets[element.first]) / (
            text_offsets[-1] or 1
        )
        return text_fraction > 0.5 and element.hints <= {"side", "sidebar", "widget"}

    def compute_weight(element: Element) -> float:
        if wraps_main_content(element):
            return _DOUBTFUL if element.is_plain_furniture else _WRAPPER
        if (
            marked_content
            and element not in marked_content
            and not article_counts[element]
        ):
            return _FURNITURE
        is_definite_boilerplate = element.is_plain_furniture and not is_layout_wrapper(
            element
        )
        return _FURNITURE if is_definite_boilerplate else _DOUBTFUL

    def is_title(element: Element) -> bool:
        in_article = any(
            ancestor.is_article
            for ancestor in islice(_iter_self_and_ancestors(element.parent), 3)
        )
        return element.tag == "h1" or (element.hints == {"header"} and in_article)

    return {
        e: compute_weight(e)
        for e in elements
        if e.hints and e not in anchored_sections and not is_title(e)
    }


def _sum_subtree_counts(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> Counter:
    """Count the elements that match ``predicate`` in each element's subtree, including itself."""
    totals = Counter()
    for element in reversed(elements):
        totals[element] += predicate(element)
        totals[element.parent] += totals[element]
    return totals


def _find_marked_content(elements: list[Element]) -> set[Element]:
    """Return the subtrees of marked elements that have no boilerplate hints on or above them."""
    hint_free, marked_content = {None}, set()
    for element in elements:
        if element.parent in hint_free and not element.hints:
            hint_free.add(element)
        if element.parent in marked_content or element.marked and element in hint_free:
            marked_content.add(element)
    return marked_content


def _iter_anchored_sections(
    elements: list[Element], blocks: list[Block]
) -> Iterator[Element]:
    """Yield headings and sections whose id, such as ``side-effects``, is a slug of their title.

    A heading must be followed by a paragraph, and a section must have a sibling whose id is also a
    title slug.
    """
    headings = (element for element in elements if element.tag in HEADING_TAGS)
    titles = {
        heading.first: normalize_heading(blocks[heading.first].text)
        for heading in headings
    }
    anchored_elements = [
        element
        for element in elements
        if element.anchor and element.anchor == titles.get(element.first)
    ]
    section_parents = {
        e.parent for e in anchored_elements if e.tag == "section" and not e.hints
    }
    for element in anchored_elements:
        if element.tag in HEADING_TAGS and element.last < len(blocks):
            next_element = blocks[element.last].element
            if (
                next_element.tag == "p"
                and next_element.parent is element.parent
                and not next_element.hints
            ):
                yield element
        elif element.tag == "section" and element.parent in section_parents:
            if element.hints.isdisjoint(ADVERT_WORDS | COMMENT_WORDS):
                yield element


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield an element and its ancestors, innermost first."""
    while element is not None:
        yield element
        element = element.parent


def _texts(threshold: float, pages: pa.Array) -> list[list]:
    texts = [extract_main_text(html, threshold) for html in decode_utf8(pages)]
    return [texts, list(map(len, texts))]
