"""Split a web page into blocks of visible text and classify them by their markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

# Elements that do not start a new block of text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "script small span strike strong style sub sup time tt u var wbr".split()
)
# Elements that have no content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose end tag may be omitted before a sibling with the same tag.
_OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())
# Elements whose content is never rendered as text.
_INVISIBLE_TAGS = frozenset(
    "audio button canvas dialog iframe noscript object script select style svg template textarea title video".split()
)
# Elements, roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside footer menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Prefixes of class names that describe an element's state or topic, not its purpose.
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "without-", "category-", "tag-")

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Page zones, ordered from least to most likely to contain the article.
_HIDDEN, _SURROUNDING, _FORM, _UNDECLARED, _MAIN, _ARTICLE = range(6)


def extract_candidate_blocks(html: str) -> tuple[list[str], bool]:
    """Return a page's candidate article blocks and whether they are marked up as an article or main content.

    Hidden text and boilerplate elements are excluded. Blocks that are mostly link text are also excluded, unless the
    page has an ``article`` element. Character references are decoded and whitespace is collapsed.

    Names such as ``content-sidebar-wrap`` or ``comments-open`` can cause a whole page to be classified as boilerplate.
    If no blocks remain, the page is reparsed, ignoring the classes and ids of the article heading's ancestors.
    """
    parser = _BlockParser(html)
    if not parser.blocks and parser.around_heading:
        parser = _BlockParser(html, unnamed=parser.around_heading)
    best_zone = max((zone for zone, _, _ in parser.blocks), default=_UNDECLARED)
    candidates = [
        text
        for block_zone, text, link_chars in parser.blocks
        if block_zone == best_zone
        and (best_zone == _ARTICLE or 2 * link_chars <= len(text))
    ]
    return candidates, best_zone > _UNDECLARED


class _BlockParser(HTMLParser):
    """Parser that collects (zone, text, link text length) per block, tolerating missing and unmatched end tags.

    Elements are numbered in document order. ``around_heading`` holds the ancestors of the first ``h1`` inside an
    ``article``. The class and id attributes of the elements in ``unnamed`` are ignored.
    """

    def __init__(self, html: str, unnamed: frozenset[int] = frozenset()) -> None:
        super().__init__()
        self.blocks: list[tuple[int, str, int]] = []
        self.around_heading: frozenset[int] = frozenset()
        self._unnamed, self._elements = unnamed, 0
        self._open = [("", _UNDECLARED, 0)]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked, self._zone = 0, _UNDECLARED
        # Some HTMLParser versions raise on unknown marked sections, so rewrite marked sections as bogus comments.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS:
            self._close_element("p")
        if tag in _OPTIONAL_END_TAGS and self._open[-1][0] == tag:
            self._close_element(tag)
        if tag == "h1" and self._open_counts.get("article") and not self.around_heading:
            self.around_heading = frozenset(
                element_idx for _, _, element_idx in self._open
            )
        self._elements += 1
        if self._elements in self._unnamed:
            attrs = [
                (name, value) for name, value in attrs if name not in ("class", "id")
            ]
        self._open.append(
            (tag, _classify_zone(tag, attrs, self._open[-1][1]), self._elements)
        )
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
        self._close_element(tag)

    def handle_data(self, data: str) -> None:
        zone = self._open[-1][1]
        if zone >= _UNDECLARED:
            self._zone = zone
            self._pieces.append(data)
            if self._open_counts.get("a"):
                self._linked += len(data.strip())

    def _close_element(self, tag: str) -> None:
        closed_tag = None if self._open_counts.get(tag) else tag
        while closed_tag != tag:
            closed_tag, _, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append((self._zone, text, self._linked))
            self._pieces, self._linked = [], 0


def _classify_zone(
    tag: str, attrs: list[tuple[str, str | None]], parent_zone: int
) -> int:
    if parent_zone == _HIDDEN or tag in _INVISIBLE_TAGS:
        return _HIDDEN
    if tag in ("html", "body"):
        return parent_zone
    keywords: list[str] = []
    for name, value in attrs:
        if name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            return _HIDDEN
        if (name, value) in (("role", "main"), ("itemprop", "articleBody")):
            tag = "main"
        elif value and name in ("class", "id", "role"):
            semantic_names = (
                word
                for word in value.split()
                if not word.startswith(_MODIFIER_PREFIXES)
            )
            keywords += map(
                str.lower, _NAME_WORD_PATTERN.findall(" ".join(semantic_names))
            )
    if tag == "main":
        return max(parent_zone, _MAIN)
    if (
        parent_zone == _SURROUNDING
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_NAMES.isdisjoint(keywords)
    ):
        return _SURROUNDING
    if parent_zone < _MAIN and (tag == "header" or "header" in keywords):
        return _SURROUNDING
    if tag == "form":
        return _FORM
    return _ARTICLE if tag == "article" else parent_zone
