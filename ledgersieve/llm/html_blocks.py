"""Parse an HTML page into text blocks, each attached to a tree of block-level elements.

Parsing is single-pass and non-recursive. Missing end tags are inferred and unmatched end tags are
ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = HEADING_TAGS | _name_set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul"
)
_RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_NON_RENDERED_TAGS = _name_set(
    "audio button canvas datalist label object select svg template video"
)
_IGNORED_TAGS = _name_set(
    "area base body col embed frame head html img input link meta param source track wbr"
)
_FORMATTING_TAGS = _name_set("b big code em font i s strike strong tt u")
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
    "tbody": _name_set("caption td th tr tbody thead"),
    "tfoot": _name_set("td th tr tbody thead"),
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

# Tags and class/id/role keywords that indicate boilerplate.
BOILERPLATE_TAGS = _name_set("aside dialog footer header menu nav search")
ADVERT_WORDS = _name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored"
)
COMMENT_WORDS = _name_set("comment commentlist comments disqus replies reply respond")
_BOILERPLATE_WORDS = (ADVERT_WORDS | COMMENT_WORDS) | _name_set(
    "alert alertdialog aside banner breadcrumb breadcrumbs byline complementary consent "
    "contentinfo cookie cookies copyright dialog discussion foot footer gdpr header login masthead "
    "menu menubar modal nav navbar navigation newsletter notice pager pagination popup recommended "
    "related share sharing side sidebar signup social subscribe toolbar topbar widget"
)
# Boilerplate keywords that can also describe a topic, as in "side-effects". They only count when
# the name contains no other topic word.
_AMBIGUOUS_WORDS = _name_set("alert discussion foot side social")
# A name made of two or more of these words, such as "entry-content", indicates the main content.
_CONTENT_WORDS = _name_set("article body content entry main post story text")
# Words that describe an element's position or presentation rather than its purpose.
_LAYOUT_WORDS = _name_set(
    "area bar block bottom box btn button buttons col column container form global icon icons "
    "inline inner item items js label left link links list main outer page panel primary reader "
    "right secondary section site slot top unit user wrap wrapper"
)
# Classes with these prefixes describe a layout or a topic, not the element's own purpose.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) >?
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_START_OR_END_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
# A trailing slash in an unquoted attribute value is part of the value, so it does not self-close.
_SELF_CLOSING = re.compile(r"""(?:\A|["'\s])[^=\s"']*+(?<=/)\Z""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+(?![a-z])")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """A block-level element spanning the page's blocks in the range ``[first, last)``.

    Attributes:
        label: The element's tag path segment, made of its tag and sorted classes.
        hints: Boilerplate keywords found in its tag, classes, id and role.
        is_plain_furniture: Whether its tag or an entire name clearly indicates boilerplate, as
            ``ad-slot`` does. A name such as ``ad-free`` is only a weak hint.
        anchor: The normalized id, or empty if the tag, classes or role indicate boilerplate.
        marked: Whether semantic markup identifies it as an article or the page's main content.
    """

    def __init__(
        self, parent: Element | None, tag: str, attributes: dict[str, str], first: int
    ):
        self.parent = parent
        self.tag = tag
        self.first = first
        self.last = first
        self.label = ".".join([tag, *sorted(attributes.get("class", "").split())])
        self.hints = _find_boilerplate_hints(attributes, ("class", "role"))
        if tag in BOILERPLATE_TAGS:
            self.hints.add(tag)
        elif tag == "form" or attributes.get("role") in ("form", "search"):
            self.hints.add("form")
        self.is_plain_furniture = bool(
            tag in BOILERPLATE_TAGS
            or "form" in self.hints
            or _find_boilerplate_hints(attributes, only_plain=True)
        )
        self.anchor = "" if self.hints else normalize_heading(attributes.get("id", ""))
        self.hints |= _find_boilerplate_hints(attributes, ("id",))
        self.is_article = (
            tag == "article" or attributes.get("itemprop") == "articleBody"
        )
        self.marked = (
            self.is_article or tag == "main" or attributes.get("role") == "main"
        )


class Block:
    """A run of text between block-level tags. ``linked`` counts the characters inside links."""

    def __init__(self, element: Element, text: str, link_chars: int):
        self.element = element
        self.text = text
        self.linked = min(link_chars, len(text))


def parse_page(html: str) -> tuple[list[Element], list[Block], str]:
    """Return the non-empty elements (parents first), blocks in document order, and page title."""
    parser, pos, title = _PageParser(), 0, ""
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            parser.text(html[pos : markup.start()])
        pos = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if tag == "br":
            parser.line_break()
        elif closing:
            parser.close(tag)
        elif tag == "hr":
            parser.end_block()
        elif attributes.endswith("/") and _is_self_closing(tag, attributes, html, pos):
            continue
        elif tag in _RAW_TEXT_TAGS:
            pos = _END_TAG_PATTERNS[tag].search(html, pos).start()
            if tag == "title" and not title:
                title = " ".join(_decoded(html[markup.end() : pos]).split())
        else:
            parser.open(tag, _parse_attributes(attributes) if attributes else {})
    parser.text(html[pos:])
    return *parser.finish(), title


def normalize_heading(text: str) -> str:
    """Lowercase the text and keep only letters, so a heading matches an id generated from it."""
    return "".join(filter(str.isalpha, text.lower()))


class _PageParser:
    def __init__(self):
        self._elements = [Element(None, "body", {}, 0)]
        self._blocks = []
        # Stack of open tags, as (tag, enclosing block element, in_link, is_excluded).
        self._open = [("body", self._elements[0], False, False)]
        self._open_in = defaultdict(list)
        self._pieces = []
        self._linked = 0
        self._after_break = False

    def text(self, raw: str) -> None:
        _, _, in_link, is_excluded = self._open[-1]
        if is_excluded:
            return
        text = _decoded(raw)
        self._pieces.append(text)
        self._linked += len(" ".join(text.split())) if in_link else 0
        self._after_break = self._after_break and text.isspace()

    def line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as the end of a block."""
        if self._after_break:
            self.end_block()
        self._pieces.append(" ")
        self._after_break = True

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._blocks.append(Block(self._open[-1][1], text, self._linked))
            self._pieces, self._linked, self._after_break = [], 0, False

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(open_tag)
        elif tag == "a":
            self.close(tag)
        _, element, in_link, is_excluded = self._open[-1]
        is_excluded = is_excluded or tag in _NON_RENDERED_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            element = Element(element, tag, attributes, len(self._blocks))
            self._elements.append(element)
        elif element.tag not in HEADING_TAGS and self._is_furniture(attributes):
            is_excluded = True
        self._open.append(
            (tag, element, in_link or tag == "a" and "href" in attributes, is_excluded)
        )
        self._open_in[tag].append(element)

    def close(self, tag: str) -> None:
        containers = self._open_in[tag]
        # A formatting end tag does not close block elements that were opened inside it.
        if containers and (
            tag not in _FORMATTING_TAGS or containers[-1] is self._open[-1][1]
        ):
            while self._close_innermost() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def finish(self) -> tuple[list[Element], list[Block]]:
        self.end_block()
        while len(self._open) > 1:
            self._close_innermost()
        self._elements[0].last = len(self._blocks)
        return [
            element for element in self._elements if element.last > element.first
        ], self._blocks

    def _is_furniture(self, attributes: dict[str, str]) -> bool:
        """Return whether an inline element is boilerplate.

        Inside ``<pre>`` or in the middle of a sentence, only adverts count as boilerplate.
        """
        if not (hints := _find_boilerplate_hints(attributes, only_plain=True)):
            return False
        in_sentence = "".join(self._pieces[-2:]).rstrip(", \t\r\n")[-1:].isalnum()
        return bool(hints & ADVERT_WORDS) or not (in_sentence or self._open_in["pre"])

    def _close_innermost(self) -> str:
        tag, element, _, _ = self._open[-1]
        if tag in _BLOCK_TAGS:
            self.end_block()
            element.last = len(self._blocks)
        self._open.pop()
        self._open_in[tag].pop()
        return tag


def _is_self_closing(tag: str, attributes: str, html: str, pos: int) -> bool:
    """Return whether a start tag ending in a slash is an XHTML-style empty element."""
    if tag in _BLOCK_TAGS or tag == "a" or not _SELF_CLOSING.search(attributes):
        return False
    return (
        tag not in _RAW_TEXT_TAGS
        or not _START_OR_END_TAG_PATTERNS[tag].search(html, pos)[1]
    )


def _decoded(raw: str) -> str:
    # Truncate numeric character references because Python refuses to parse integers with thousands
    # of digits. Eight digits already exceed the Unicode range.
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw)) if "&" in raw else raw


def _parse_attributes(source: str) -> dict[str, str]:
    return {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)}


def _find_boilerplate_hints(
    attributes: dict[str, str],
    keys: tuple[str, ...] = ("class", "id", "role"),
    only_plain: bool = False,
) -> set[str]:
    """Return the boilerplate keywords found in the given attributes.

    A hint is strong if its name consists solely of boilerplate and layout words. Weak hints are
    dropped if ``only_plain`` is set or the element also has a content name like ``entry-content``.
    """
    strong_hints, weak_hints = set(), set()
    for name in (
        name for key in keys if key in attributes for name in attributes[key].split()
    ):
        if name.startswith(_MODIFIER_PREFIXES):
            continue
        words = {
            word.lower().rstrip("0123456789") for word in _NAME_WORD.findall(name)
        } - {""}
        only_plain = only_plain or len(words) > 1 and words <= _CONTENT_WORDS
        if words - _BOILERPLATE_WORDS <= _LAYOUT_WORDS:
            strong_hints |= words & _BOILERPLATE_WORDS
        else:
            weak_hints |= (words & _BOILERPLATE_WORDS) - _AMBIGUOUS_WORDS
    return strong_hints if only_plain else strong_hints | weak_hints


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )
