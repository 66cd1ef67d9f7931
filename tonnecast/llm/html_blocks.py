"""Segment HTML into flat text blocks, with word count, link density and markup features for each block."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>? | <(/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Python refuses to parse integers with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_CHAR_REF_RE = re.compile("&#0*([0-9]{8})[0-9]*")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tag categories: elements whose content is not rendered as text, void elements and inline elements.
_SKIPPED_TAGS = frozenset(
    "script style title textarea noscript template iframe svg select".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp small span "
    "strike strong sub sup time tt u var".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("li dt dd tr td th option a".split())
_HEADING_RANKS = {"h1": 3, "h2": 2, "h3": 1, "h4": 1, "h5": 1, "h6": 1}
_PROSE_TAGS = frozenset("p pre blockquote li dt dd td th figcaption".split())
_LIST_AND_TABLE_TAGS = frozenset("ul ol dl table thead tbody tfoot tr".split())

# Boilerplate tags, keywords that mark boilerplate in class names and IDs, and generic layout words to ignore.
_BOILERPLATE_TAGS = frozenset(
    "nav aside header footer menu dialog button label".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header masthead banner "
    "footer foot contentinfo copyright sidebar side aside rail widget complementary related recommended "
    "teaser cookie cookies consent gdpr notice alert dialog modal popup newsletter subscribe signup login search "
    "share sharing social byline comment comments reply replies respond disqus kommentar kommentare commentaire "
    "commentaires comentario comentarios werbung anzeige publicite publicidad".split()
)
_LAYOUT_WORDS = frozenset(
    "site page main global top bottom left right inner outer wrap wrapper container box bar block area section list "
    "item slot unit panel links buttons form thread user reader".split()
)

# Word count and link density features for a block, its neighbours and its containers. *family* covers the blocks
# directly in the same container, *region* all blocks nested in it, and *outer* the next enclosing container.
# A *share* is a fraction of the page's unlinked words; a *weight* is relative to the largest family's unlinked words.
COUNT_FEATURES = tuple(
    "words links words_before links_before words_after links_after "
    "words_two_before links_two_before words_two_after links_two_after "
    "family_words family_links family_words_per_block family_weight outer_family_weight "
    "region_share region_links share_before_region region_opening_words "
    "outer_share outer_links share_before_outer outer_opening_words".split()
)

# Features derived from tags and attributes. ``named_share`` is 2 outside any element with a boilerplate name. Inside
# one, it is that element's share if it contains an h1 or h2, as a misnamed article wrapper would, and 0 otherwise.
MARKUP_FEATURES = (
    "heading",
    "is_prose",
    "in_side_tag",
    "named_share",
    "in_article",
    "article_share",
)


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element with its inherited state and its range of blocks, from ``first`` to ``end`` (exclusive)."""

    tag: str
    parent: "_Element | None" = None
    linked: bool = False
    hidden: bool = False
    in_side_tag: bool = False
    in_main: bool = False
    in_article: bool = False
    named: "_Element | None" = None
    first: int = 0
    end: int = 0
    holder: "_Element | None" = None

    @property
    def is_block(self) -> bool:
        return self.named is self or self.tag not in _INLINE_TAGS


def _is_boilerplate_name(name: str, is_inline: bool) -> bool:
    """Check whether all non-layout words in a name mark boilerplate, as in "cookie-banner" but not "binary-search"."""
    words = set(map(str.lower, _NAME_PART_RE.findall(name))) - _LAYOUT_WORDS
    return bool(words) and words <= (_ADVERT_WORDS if is_inline else _BOILERPLATE_WORDS)


def _build_element(tag: str, raw_attrs: str, parent: _Element) -> _Element:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(raw_attrs)
    }
    element = _Element(
        tag,
        parent,
        linked=parent.linked or (tag == "a" and "href" in attrs),
        hidden=parent.hidden
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_RE.search(attrs.get("style", ""))),
        # A header inside the main content belongs to the article, so it is not site boilerplate.
        in_side_tag=parent.in_side_tag
        or (tag in _BOILERPLATE_TAGS and not (tag == "header" and parent.in_main)),
        in_main=parent.in_main or tag in ("main", "article"),
        in_article=parent.in_article or tag == "article",
    )
    names = " ".join(
        attrs.get(attr_name, "") for attr_name in ("class", "id", "role")
    ).split()
    is_inline = tag in _INLINE_TAGS or tag in _HEADING_RANKS
    element.named = (
        element
        if tag == "form" or any(_is_boilerplate_name(name, is_inline) for name in names)
        else parent.named
    )
    return element


def _iter_tag_events(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is closing, tag name, raw attributes) for each tag, skipping non-rendered content."""
    offset = 0
    while match := _MARKUP_RE.search(html, offset):
        text = html[offset : match.start()]
        tag = (match[2] or "").lower()
        offset = match.end()
        if tag in _SKIPPED_TAGS and not match[1] and not match[3].endswith("/"):
            closing_match = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(
                html, offset
            )
            offset = closing_match.end() if closing_match else len(html)
        yield text, bool(match[1]), "" if tag in _SKIPPED_TAGS else tag, match[3]
    yield html[offset:], False, "hr", ""


class _ParsedPage:
    """The elements and text blocks of a page. Tolerates unclosed and unmatched tags, as a browser does."""

    def __init__(self, html: str):
        self.elements = [_Element("")]
        self.blocks: list[tuple[str, int, float, _Element]] = []
        self._open, self._open_blocks, self._n_open = (
            self.elements[:],
            self.elements[:],
            Counter(),
        )
        self._parts, self._linked_chars = [], 0
        for text, is_closing, tag, raw_attrs in _iter_tag_events(html):
            if text and not self._open[-1].hidden:
                self._parts.append(
                    text := unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text))
                )
                if self._open[-1].linked:
                    self._linked_chars += sum(map(len, text.split()))
            if tag == "br":
                self._parts.append(" ")
            elif tag == "hr" or (is_closing and tag and tag not in _INLINE_TAGS):
                self._end_block()
            if is_closing:
                self._close(tag)
            elif tag and tag not in _VOID_TAGS:
                self._start(tag, raw_attrs)
        for element in self._open:
            element.end = len(self.blocks)

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            link_density = self._linked_chars / (len(text) - len(words) + 1)
            self.blocks.append((text, len(words), link_density, self._open_blocks[-1]))
        self._parts, self._linked_chars = [], 0

    def _close(self, tag: str) -> None:
        n_open_before = self._n_open[tag]
        while n_open_before and self._n_open[tag] == n_open_before:
            element = self._open.pop()
            self._n_open[element.tag] -= 1
            if element.is_block:
                self._end_block()
                self._open_blocks.pop()
            element.end = len(self.blocks)

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag not in _INLINE_TAGS and self._open_blocks[-1].tag == "p":
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (
            self._open[-1].tag,
            self._open_blocks[-1].tag,
        ):
            self._close(tag)
        element = _build_element(tag, raw_attrs, self._open[-1])
        if element.is_block:
            self._end_block()
            self._open_blocks.append(element)
        element.first = len(self.blocks)
        self.elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1


def extract_text_blocks(html: str) -> list[tuple]:
    """Return one tuple per block in document order: its text, ``COUNT_FEATURES`` and ``MARKUP_FEATURES``.

    A block is the text between two block-level tags, and its own counts are the first features. Character
    references are decoded and whitespace is collapsed. Scripts, styles and hidden elements are skipped.
    """
    page = _ParsedPage(html)
    root = page.elements[0].holder = page.elements[0]
    for element in page.elements[1:]:
        # Lists, tables and wrappers around a single block or all of the parent's blocks inherit the parent's container.
        outer = element.parent.holder
        is_container = (
            1 < element.end - element.first < outer.end - outer.first
            and element.tag not in _LIST_AND_TABLE_TAGS
        )
        element.holder = element if is_container else outer

    cum_words = [0, *accumulate(n_words for _, n_words, _, _ in page.blocks)]
    cum_unlinked = [
        0,
        *accumulate(n_words * (1 - density) for _, n_words, density, _ in page.blocks),
    ]
    cum_titles = [
        0,
        *accumulate(element.tag in ("h1", "h2") for *_, element in page.blocks),
    ]
    family_words = Counter()
    family_unlinked = Counter()
    family_size = Counter()
    for _, n_words, density, element in page.blocks:
        family_words[element.holder] += n_words
        family_unlinked[element.holder] += n_words * (1 - density)
        family_size[element.holder] += 1
    n_unlinked = cum_unlinked[-1] or 1
    max_family_unlinked = max(family_unlinked.values(), default=0) or 1
    article_share = (
        sum(
            n * (1 - density)
            for _, n, density, element in page.blocks
            if element.in_article
        )
        / n_unlinked
    )

    def get_share(element: _Element) -> float:
        return (cum_unlinked[element.end] - cum_unlinked[element.first]) / n_unlinked

    def get_region_features(region: _Element) -> tuple:
        link_density = 1 - n_unlinked * get_share(region) / (
            cum_words[region.end] - cum_words[region.first]
        )
        return (
            get_share(region),
            link_density,
            cum_unlinked[region.first] / n_unlinked,
            page.blocks[region.first][1],
        )

    def get_container_features(container: _Element) -> tuple:
        outer = container.parent.holder if container.parent else root
        n_words = family_words[container]
        family_features = (
            n_words,
            1 - family_unlinked[container] / n_words,
            n_words / family_size[container],
        )
        weights = (
            family_unlinked[container] / max_family_unlinked,
            family_unlinked[outer] / max_family_unlinked,
        )
        return (
            *family_features,
            *weights,
            *get_region_features(container),
            *get_region_features(outer),
        )

    container_features = {
        container: get_container_features(container) for container in family_words
    }
    block_stats = [*(block[1:3] for block in page.blocks), (0, 0), (0, 0)]
    records = []
    for i, (text, _, _, element) in enumerate(page.blocks):
        counts = (
            block_stats[i]
            + block_stats[i - 1]
            + block_stats[i + 1]
            + block_stats[i - 2]
            + block_stats[i + 2]
        )
        tag_features = _HEADING_RANKS.get(element.tag, 0), element.tag in _PROSE_TAGS
        wrapper = element.named
        named_share = (
            get_share(wrapper) * (cum_titles[wrapper.end] > cum_titles[wrapper.first])
            if wrapper
            else 2
        )
        context_features = (
            element.in_side_tag,
            named_share,
            element.in_article,
            article_share,
        )
        records.append(
            (
                text,
                *counts,
                *container_features[element.holder],
                *tag_features,
                *context_features,
            )
        )
    return records
