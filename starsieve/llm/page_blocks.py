"""Segment a web page into text blocks annotated with features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Elements grouped by their effect on the text, following the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
CLOSED_BY_SIBLING = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and ARIA roles that explicitly mark boilerplate.
FURNITURE = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog navigation search".split()
)

# Keywords in class names and ids. Strong ones indicate boilerplate in any class name. Weak ones can
# also be topics, so they count only if the rest of the name is just layout and content words.
COMMENT_WORDS = frozenset("comment comments replies".split())
STRONG_BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ads advert advertisement adverts breadcrumb breadcrumbs byline consent footer masthead nav"
    " navbar newsletter pagination popup promo sidebar sponsored".split()
)
WEAK_BOILERPLATE_WORDS = frozenset(
    "ad alert banner cookie cookies copyright dialog disclaimer foot header menu modal navigation"
    " notice related reply search share side social sponsor subscribe toolbar".split()
)
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons col column container global info inner item left"
    " links list page panel posts primary right secondary section site slot top unit widget wrap"
    " wrapper".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())

# Deeper nesting adds no information, and would take quadratic time on a page of unclosed menus.
MAX_BOILERPLATE_DEPTH = 8

# Classes like "has-sidebar" or "tag-search" describe an element's context or topic, not its type.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")
_NAME_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ContentZone(IntEnum):
    """How strongly the markup indicates that a region is the main content."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


class BoilerplateElement(NamedTuple):
    """A likely boilerplate element, such as a menu. It may actually wrap the whole page."""

    number: int
    may_wrap: bool
    may_hold_title: bool


@dataclass
class Block:
    """A paragraph-like text block. ``furniture`` holds the boilerplate elements enclosing all of it."""

    text: str
    tag: str
    link_density: float
    zone: ContentZone
    furniture: frozenset[BoilerplateElement]


class _OpenElement(NamedTuple):
    """An open element and the state its children inherit."""

    tag: str = ""
    block_tag: str = ""
    zone: ContentZone = ContentZone.UNMARKED
    furniture: frozenset[BoilerplateElement] = frozenset()
    is_link: bool = False
    is_unseen: bool = False


class _Segmenter(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._places = [_OpenElement()]
        self._open = Counter()
        self._n_furniture = 0
        self._parts: list[str] = []
        self._first_place: _OpenElement | None = None
        self._furniture: frozenset[BoilerplateElement] = frozenset()
        self._link_length = 0
        self._after_line_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS and not self._places[-1].is_unseen:
            self._end_block()
        if tag in BLOCK_TAGS:
            while self._places[-1].block_tag in ("p", *CLOSED_BY_SIBLING.get(tag, ())):
                self.handle_endtag(self._places[-1].block_tag)
        if tag == "br":
            if self._after_line_break:
                self._end_block()
            self._parts.append(" ")
            self._after_line_break = True
        if tag not in VOID_TAGS:
            self._places.append(self._enter(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            closed = self._places.pop()
            self._open[closed.tag] -= 1
            if closed.tag in BLOCK_TAGS and not closed.is_unseen:
                self._end_block()
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._places[-1]
        if element.is_unseen:
            return
        self._parts.append(data)
        if data.strip():
            if not self._first_place:
                self._first_place, self._furniture = element, element.furniture
            self._furniture &= element.furniture
            self._after_line_break = False
            self._link_length += len(" ".join(data.split())) if element.is_link else 0

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if element := self._first_place:
            text = " ".join("".join(self._parts).split())
            density = self._link_length / len(text)
            self.blocks.append(
                Block(text, element.block_tag, density, element.zone, self._furniture)
            )
        self._parts, self._first_place, self._link_length = [], None, 0

    def _enter(self, tag: str, attributes: dict) -> _OpenElement:
        _, block_tag, zone, boilerplate, is_link, is_hidden = self._places[-1]
        classes, ids = (
            _tokenize_classes_and_ids(tag, attributes) if attributes else ([], [])
        )
        explicit_markers = ({tag} & FURNITURE) | (
            {attributes.get("role")} & BOILERPLATE_ROLES
        )
        markers = explicit_markers | _get_boilerplate_words(classes, ids)
        if markers and block_tag != "pre" and len(boilerplate) < MAX_BOILERPLATE_DEPTH:
            self._n_furniture += 1
            may_wrap = (
                explicit_markers <= {"form", "header"} and not markers & COMMENT_WORDS
            )
            may_hold_title = markers == {"header"} and zone > ContentZone.UNMARKED
            boilerplate |= {
                BoilerplateElement(self._n_furniture, may_wrap, may_hold_title)
            }
        if tag == "article":
            zone = ContentZone.ARTICLE
        elif (
            tag == "main"
            or not markers
            and any(name & CONTENT_WORDS for name in classes + ids)
        ):
            zone = max(zone, ContentZone.MAIN)
        if tag in HEADINGS:
            boilerplate = frozenset(
                elem for elem in boilerplate if not elem.may_hold_title
            )

        is_hidden |= tag in NON_TEXT_TAGS or _is_hidden(attributes)
        is_link |= tag == "a" and "href" in attributes
        block_tag = tag if tag in BLOCK_TAGS else block_tag
        return _OpenElement(tag, block_tag, zone, boilerplate, is_link, is_hidden)


def _tokenize_classes_and_ids(
    tag: str, attributes: dict
) -> tuple[list[set[str]], list[set[str]]]:
    """Return the word sets for an element's class, itemprop and role names, and for its id.

    Heading and section ids usually just repeat a title, so they are ignored, except for section
    ids that contain comment or content keywords.
    """

    def tokenize_attributes(*keys: str) -> list[set[str]]:
        names = _MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(attributes.get(key) or "" for key in keys)
        )
        return [
            set(map(str.lower, _NAME_WORD_PATTERN.findall(name)))
            for name in names.split()
        ]

    if tag in ("html", "body"):
        return [], []
    ids = [] if tag in HEADINGS else tokenize_attributes("id")
    if tag == "section":
        ids = [name for name in ids if name & (COMMENT_WORDS | CONTENT_WORDS)]
    return tokenize_attributes("class", "itemprop", "role"), ids


def _get_boilerplate_words(classes: list[set[str]], ids: list[set[str]]) -> set[str]:
    stripped_names = (name - LAYOUT_WORDS - CONTENT_WORDS for name in classes + ids)
    full_matches = (
        name
        for name in stripped_names
        if not name - STRONG_BOILERPLATE_WORDS - WEAK_BOILERPLATE_WORDS
    )
    return set().union(
        *full_matches, *(name & STRONG_BOILERPLATE_WORDS for name in classes)
    )


def _is_hidden(attributes: dict) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE_PATTERN.search(style))


def extract_blocks(html: str) -> list[Block]:
    """Return the visible, non-blank text blocks in document order, with whitespace collapsed.

    Block elements and double line breaks end a block. Unclosed and unmatched tags are tolerated.
    """
    # Truncate long numeric character references: Python refuses to parse integers with thousands
    # of digits, and no code point has more than seven.
    html = re.sub(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*", r"&#\1", html)
    segmenter = _Segmenter()
    # As in a browser, "<![" opens a comment, and end of input closes a truncated tag or comment.
    segmenter.feed(html.replace("<![", "<! [") + "<!---->")
    segmenter.close()
    return segmenter.blocks
