"""Parse a web page's visible text into blocks and classify them using the markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# Block kinds inferred from markup. LOOSE_TITLE is a page title outside any marked article; FURNITURE is boilerplate.
UNMARKED, ARTICLE, LOOSE_TITLE, FURNITURE = range(4)
# Block layouts: text in a prose element, directly in a container, or in a table cell. FOREIGN is links or another story.
PROSE, BARE, CELL, FOREIGN = range(4)

# HTML elements grouped by how they are rendered.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd details dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary th".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles and class or id keywords that commonly identify page sections.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies search share sharing sidebar social sponsor sponsored subscribe widget""".split()
)
_ARTICLE_NAME = re.compile(
    r"(article|content|entry|main|post|story)([-_]*(body|content|text))?"
)
_STORY_NAMES = frozenset("article entry post story".split())
_MODIFIER_NAME = re.compile(r"(category|has|no|tag|with|without)[-_]")

_TRUNCATED_MARKUP = re.compile("<[A-Za-z/!?]")
# Python refuses to parse integers with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A block of visible text. ``closeness`` is the depth of its lowest common ancestor with the page title."""

    text: str
    element: str
    kind: int
    closeness: int
    layout: int


def parse_blocks(html: str | None) -> list[Block]:
    """Return blocks in document order, with character references decoded and whitespace collapsed. Accepts any string."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", (html or "").removeprefix("\ufeff")))
    if not _TRUNCATED_MARKUP.match(parser.rawdata):
        parser.close()
    parser.end_block()
    if not parser.blocks:
        return []
    texts, elements, mostly_links, ancestor_depths = zip(*parser.blocks)
    kinds = list(map(_Element.kind, elements, mostly_links))
    closeness, title_story = [0] * len(texts), None
    title_indices = (
        i
        for i, kind in enumerate(kinds)
        if elements[i].block_tag == "h1" and kind != FURNITURE
    )
    if (title_index := next(title_indices, None)) is not None:
        closeness = _compute_title_closeness(
            ancestor_depths,
            title_index,
            elements[title_index].article_depth or max(ancestor_depths),
        )
        title_story = elements[title_index].story
        if kinds[title_index] == UNMARKED:
            kinds = _apply_title_fallback(kinds, texts, title_index)
    layouts = [
        element.layout(is_link_block, title_story)
        for element, is_link_block in zip(elements, mostly_links)
    ]
    return list(
        map(
            Block,
            texts,
            (element.name for element in elements),
            kinds,
            closeness,
            layouts,
        )
    )


def _compute_title_closeness(
    ancestor_depths: Sequence[int], title_index: int, max_depth: int
) -> list[int]:
    """Return the depth of each block's lowest common ancestor with the title, capped at ``max_depth``.

    ``ancestor_depths`` holds the depth of each block's lowest common ancestor with the previous block.
    """
    before, after = (
        accumulate(side, min, initial=max_depth)
        for side in (
            ancestor_depths[title_index:0:-1],
            ancestor_depths[title_index + 1 :],
        )
    )
    return [*before][:0:-1] + [*after]


def _apply_title_fallback(
    kinds: list[int], texts: Sequence[str], title_index: int
) -> list[int]:
    """Label the title ``LOOSE_TITLE``, and unmark article blocks if they hold less text than unmarked blocks.

    Article markup that covers neither the title nor most of the text marks something else, such as teasers.
    """
    article_chars, unmarked_chars = (
        sum(len(text) for text, block_kind in zip(texts, kinds) if block_kind == kind)
        for kind in (ARTICLE, UNMARKED)
    )
    kinds = [
        UNMARKED if kind == ARTICLE and article_chars < unmarked_chars else kind
        for kind in kinds
    ]
    kinds[title_index] = LOOSE_TITLE
    return kinds


@dataclass
class _Element:
    """An open HTML element. ``furniture`` is its nearest ancestor-or-self marked as boilerplate.

    ``article_depth`` is the depth of the nearest ancestor-or-self marked as an article or main content.
    ``story`` is the outermost ancestor-or-self marked as a self-contained article.
    """

    tag: str
    name: str = ""
    block_tag: str = ""
    unseen: bool = False
    in_link: bool = False
    article_depth: int = 0
    furniture: _Element | None = None
    story: _Element | None = None
    wraps_article: bool = False

    def kind(self, mostly_links: bool) -> int:
        if self.furniture and not self.furniture.wraps_article:
            return FURNITURE
        return (
            ARTICLE if self.article_depth else FURNITURE if mostly_links else UNMARKED
        )

    def layout(self, mostly_links: bool, title_story: _Element | None) -> int:
        is_prose = self.block_tag in _PROSE_TAGS
        if (
            mostly_links
            or self.story is not title_story
            and (self.story or not is_prose)
        ):
            return FOREIGN
        return PROSE if is_prose else CELL if self.block_tag == "td" else BARE


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[tuple[str, _Element, bool, int]] = []
        self._stack = [_Element("")]
        self._open = Counter()
        self._fork, self._has_title = 0, False
        self._pieces, self._linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(
                enclosing_tag := self._stack[-1].block_tag, ()
            ):
                self.handle_endtag(enclosing_tag)
            if not self._stack[-1].unseen:
                self.end_block()
        if tag not in _VOID_TAGS:
            self._stack.append(
                self._element(
                    tag, {name: (value or "").lower() for name, value in attrs}
                )
            )
            self._open[tag] += 1
        if (
            tag == "main"
            or tag == "h1"
            and self._stack[-1].article_depth
            and not self._has_title
        ):
            self._has_title |= tag == "h1"
            for element in reversed(self._stack):
                if element.wraps_article or element.tag in _BOILERPLATE_TAGS - {"form"}:
                    break
                element.wraps_article = True

    def handle_endtag(self, tag):
        while self._open[tag]:
            element = self._stack[-1]
            if element.tag in _BLOCK_TAGS and not element.unseen:
                self.end_block()
            self._open[self._stack.pop().tag] -= 1
            self._fork = min(self._fork, len(self._stack))
            if element.tag == tag:
                break

    def handle_data(self, data):
        if not (element := self._stack[-1]).unseen:
            self._pieces.append(data)
            self._linked += element.in_link and len(data.strip())

    def parse_marked_section(self, start, report=True):
        # Treat ``<![...>`` as a comment, as browsers do. Some versions of the base class raise an error instead.
        return self.parse_bogus_comment(start)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                (text, self._stack[-1], 2 * self._linked > len(text), self._fork)
            )
            self._fork = len(self._stack)
        self._pieces, self._linked = [], 0

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._stack[-1]
        names = [
            name
            for key in ("class", "id", "role", "itemprop")
            for name in attributes.get(key, "").split()
        ]
        words = {
            word
            for name in names
            if not _MODIFIER_NAME.match(name)
            for word in re.findall("[a-z]+", name)
        }
        is_page_header = (tag == "header" or "header" in words) and not self._open[
            "article"
        ]
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or is_page_header
            or not words.isdisjoint(_BOILERPLATE_NAMES)
        )
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        skip_text = parent.unseen or is_hidden or tag in _NON_CONTENT_TAGS
        is_article = any(map(_ARTICLE_NAME.fullmatch, [tag, *names]))
        article_depth = len(self._stack) + 1 if is_article else parent.article_depth
        block_tag = (
            tag if tag in _BLOCK_TAGS or tag in _NON_CONTENT_TAGS else parent.block_tag
        )
        in_link = parent.in_link or "href" in attributes
        element = _Element(
            tag,
            parent.name,
            block_tag,
            skip_text,
            in_link,
            article_depth,
            parent.furniture,
            parent.story,
        )
        if tag in ("html", "body"):
            element.article_depth = 0
        elif tag in _BLOCK_TAGS:
            element.name = f"{tag}.{attributes.get('class', '')}"
            element.furniture = element if is_boilerplate else parent.furniture
            element.story = parent.story or (
                None if _STORY_NAMES.isdisjoint([tag, *names]) else element
            )
        elif is_boilerplate and not self._open["code"] and not self._open["pre"]:
            element.unseen = True
        return element
