"""Segment an HTML page into text blocks, recording each block's DOM context and link text length."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import count

NO_STORY, _NAMED_STORY = 0, -1
_UNMARKED, _MAIN, _ARTICLE = range(3)

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas video audio select textarea button".split()
)
_CONTAINER_TAGS = frozenset("body main article div td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("nav menu aside footer header dialog form".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "html body main article section div p pre blockquote address center hr ul ol li dl dt dd table caption thead "
        "tbody tfoot tr td th figure figcaption fieldset legend details summary hgroup".split()
    )
)
_CELLS, _TERMS = {"td", "th", "tr"}, {"dt", "dd"}
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "tr": {"tr"},
    "td": _CELLS,
    "th": _CELLS,
    "dt": _TERMS,
    "dd": _TERMS,
}

# Tokens in a class, id or role that indicate boilerplate, and full values that indicate article content.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination header masthead footer contentinfo sidebar complementary widget related share "
    "social cookie cookies consent gdpr notice popup modal newsletter subscribe signup login search comment comments "
    "reply replies discussion".split()
)
_BOILERPLATE_STEM = re.compile(r"comment(?!ar|at|ed)|sidebar|footer|breadcrumb")
_ARTICLE_NAME = re.compile(r"(article|post|entry|story)([-_]?(body|content|text))?")
_WRAPPER_NAME = re.compile(r"(has|with|without|no|tag|category)[-_]")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class Element:
    """An HTML element. Its ``rank`` is highest inside a marked article, then inside the main region.

    ``block_tag`` is the tag of the nearest block-level element. ``n_furniture_marks`` counts the ancestors, including
    the element itself, that are marked as boilerplate, such as menus or adverts. ``container`` identifies the nearest
    element that groups paragraphs, and ``story`` the nearest ``<article>``. Articles marked only by a class or id
    all share one ``story`` value.
    """

    tag: str
    is_unseen: bool = False
    block_tag: str = ""
    n_furniture_marks: int = 0
    is_link: bool = False
    rank: int = _UNMARKED
    container: int = 0
    story: int = NO_STORY


@dataclass(slots=True)
class Block:
    """Text between block-level tags. ``junction`` is the depth of its lowest common ancestor with the previous block."""

    text: str
    n_link_chars: int
    element: Element
    depth: int
    junction: int

    @property
    def in_article(self) -> bool:
        """Whether the page marks the block as part of an article."""
        return self.element.rank == _ARTICLE

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.element.block_tag in _HEADING_TAGS

    @property
    def is_title(self) -> bool:
        """Whether the block is an ``<h1>`` heading."""
        return self.element.block_tag == "h1"


class _Segmenter(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element("")]
        self._n_open = Counter()
        self._numbers = count(1)
        self._parts = []
        self._n_link_chars = 0
        self._holder = None
        self._depth = 0
        self._junction = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self.end_block()
            if self._n_open["p"] and tag != "br":
                self._close("p")
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
                self._close(self._open[-1].tag)
        if tag == "a" and self._open[-1].tag == "a":
            self._close("a")
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._open.append(
                _create_child(self._open[-1], tag, dict(attrs), next(self._numbers))
            )
            self._n_open[tag] += 1
            self._depth += tag in _BLOCK_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._n_open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_unseen:
            return
        self._parts.append(data)
        if data.strip():
            self._holder = self._holder or element
            self._n_link_chars += element.is_link and len(" ".join(data.split()))
            self._after_break = False

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._holder:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                Block(
                    text, self._n_link_chars, self._holder, self._depth, self._junction
                )
            )
            self._junction = self._depth
        self._parts, self._n_link_chars, self._holder = [], 0, None

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            self._depth -= closed_tag in _BLOCK_TAGS
        self._junction = min(self._junction, self._depth)


def split_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed.

    A single ``<br>`` becomes a space and two in a row end a block. A truncated trailing tag or comment is dropped.
    """
    segmenter = _Segmenter()
    segmenter.feed(html)
    is_truncated = re.match(r"<[A-Za-z/!?]", segmenter.rawdata)
    if not is_truncated:
        segmenter.close()
    segmenter.end_block()
    return segmenter.blocks


def _create_child(
    parent: Element, tag: str, attributes: dict[str, str | None], element_id: int
) -> Element:
    """Create an element from its tag, its attributes and the state inherited from its parent."""
    names = _semantic_names(parent, tag, attributes) if attributes else []
    tokens = {part.lower() for name in names for part in _NAME_PART.findall(name)}
    boilerplate_markers = {
        token
        for token in tokens
        if token in _BOILERPLATE_NAMES or _BOILERPLATE_STEM.search(token)
    } | ({tag} & _BOILERPLATE_TAGS)
    if parent.rank or any(map(_ARTICLE_NAME.fullmatch, tokens)):
        boilerplate_markers.discard(
            "header"
        )  # An article's header contains its title, so it is not boilerplate.
    is_main = tag == "main" or attributes.get("role") == "main"
    is_article = tag == "article" or any(
        _ARTICLE_NAME.fullmatch(name.lower()) for name in names
    )
    return Element(
        tag,
        is_unseen=parent.is_unseen
        or tag in _INVISIBLE_TAGS
        or _is_hidden(attributes)
        or bool(boilerplate_markers)
        and tag not in _BLOCK_TAGS,
        block_tag=tag if tag in _BLOCK_TAGS else parent.block_tag,
        n_furniture_marks=(
            0 if is_main else parent.n_furniture_marks + bool(boilerplate_markers)
        ),
        is_link=parent.is_link or tag == "a" and "href" in attributes,
        rank=max(
            parent.rank, _ARTICLE if is_article else _MAIN if is_main else _UNMARKED
        ),
        container=element_id if tag in _CONTAINER_TAGS else parent.container,
        story=(
            element_id
            if tag == "article"
            else parent.story or (_NAMED_STORY if is_article else NO_STORY)
        ),
    )


def _semantic_names(
    parent: Element, tag: str, attributes: dict[str, str | None]
) -> list[str]:
    """Return the classes, ids, roles and labels that describe an element's purpose."""
    if tag in ("html", "body") or parent.block_tag == "pre":
        return []  # These attributes only control page layout or syntax highlighting.
    values = [attributes.get(key) for key in ("class", "role", "itemprop")]
    # Skip heading ids, long ids and multi-word labels, which repeat the text rather than describe a purpose.
    if not _HEADING_TAGS.intersection((tag, parent.block_tag)):
        for key, max_parts in (("id", 3), ("aria-label", 1)):
            if len(_NAME_PART.findall(attributes.get(key) or "")) <= max_parts:
                values.append(attributes.get(key))
    return [
        name
        for name in " ".join(filter(None, values)).split()
        if not _WRAPPER_NAME.match(name)
    ]


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    has_hidden_style = bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
