"""Split a page into blocks of visible text within a tree of block-level elements.

Real pages contain unclosed and unmatched tags, so the parser accepts any input and runs in linear time.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from html import unescape

_TOKEN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits; eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags grouped by their parsing and rendering behaviour.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul
    """.split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"}) | dict.fromkeys(
    HEADINGS, HEADINGS
)

# Tags, and keywords in class names, ids and roles, that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts promo promoted sponsor sponsored".split()
)
_BOILERPLATE_WORDS = frozenset(
    """alert alertdialog banner breadcrumb breadcrumbs byline comment commentlist comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr login masthead menu
    menubar modal nav navbar navigation newsletter notice pager pagination paywall popup recommended related replies
    reply respond search share sharing side sidebar signup social subscribe tags toolbar topbar trending widget
    """.split()
)
_CONTENT_WORDS = frozenset(
    "article articlebody content entry main post prose story".split()
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not indicate an element's role.
_QUALIFIERS = frozenset("category has is no tag topic with without".split())


class ElementRole(Enum):
    """The role of an element, inferred from its tag and attributes."""

    NONE = auto()
    CONTENT = auto()
    HEADER = auto()
    ADVERT = auto()
    FURNITURE = auto()
    LINK = auto()
    HIDDEN = auto()


BOILERPLATE_ROLES = (ElementRole.HEADER, ElementRole.ADVERT, ElementRole.FURNITURE)

# If a name matches keywords of several roles, the first role listed takes precedence.
_KEYWORDS_BY_ROLE = {
    ElementRole.ADVERT: _ADVERT_WORDS,
    ElementRole.FURNITURE: _BOILERPLATE_WORDS,
    ElementRole.HEADER: {"header"},
    ElementRole.CONTENT: _CONTENT_WORDS,
}


@dataclass(slots=True)
class Element:
    """A block-level element. ``parent`` is an index into ``Page.elements``, lower than the element's own index."""

    tag: str
    mark: ElementRole
    parent: int
    classes: str = ""


@dataclass(slots=True)
class Block:
    """A span of text directly inside one ``element``, with its link density."""

    text: str
    element: int
    link_share: float


@dataclass
class Page:
    """A page's elements and blocks in document order. The first element is the root."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("body", ElementRole.NONE, 0)]
    )
    blocks: list[Block] = field(default_factory=list)


@lru_cache(maxsize=4096)
def _role_from_names(names: str) -> ElementRole:
    parts = (
        [part.lower() for part in _NAME_PART.findall(name)] for name in names.split()
    )
    words = {word for name in parts if _QUALIFIERS.isdisjoint(name) for word in name}
    return next(
        (role for role, keywords in _KEYWORDS_BY_ROLE.items() if words & keywords),
        ElementRole.NONE,
    )


def _is_block(tag: str) -> bool:
    """Return whether a tag is block-level. Custom tags qualify if their name implies a role, e.g. "site-footer"."""
    return tag in _BLOCK_TAGS or (
        "-" in tag and _role_from_names(tag) is not ElementRole.NONE
    )


def _element_names(tag: str, attributes: dict[str, str]) -> str:
    """Return the names used to classify an element. Heading ids and multi-word labels are skipped as free text."""
    if tag in HEADINGS:
        return attributes.get("class", "")
    label = attributes.get("aria-label", "")
    names = [attributes.get(name, "") for name in ("class", "id", "role", "itemprop")]
    return " ".join(
        [*names, label if label.isalpha() else "", tag if "-" in tag else ""]
    )


def _classify_element(tag: str, attributes: dict[str, str]) -> ElementRole:
    if (
        tag in _INVISIBLE_TAGS
        or "hidden" in attributes
        or _NOT_DISPLAYED.search(attributes.get("style", ""))
    ):
        return ElementRole.HIDDEN
    name_role = (
        _role_from_names(_element_names(tag, attributes))
        if attributes or "-" in tag
        else ElementRole.NONE
    )
    # An inline advert has no block of its own to filter out, so treat it as hidden.
    if name_role is ElementRole.ADVERT and not _is_block(tag):
        return ElementRole.HIDDEN
    if tag == "a" and "href" in attributes:
        return ElementRole.LINK
    if tag in BOILERPLATE_TAGS:
        return ElementRole.HEADER if tag == "header" else ElementRole.FURNITURE
    return (
        ElementRole.CONTENT
        if name_role is ElementRole.NONE and tag in ("article", "main")
        else name_role
    )


class _PageBuilder:
    """Builds a page from its tags and text, in document order."""

    def __init__(self):
        self.page = Page()
        # Stack of open tags: (tag name, index of the element holding its text, is link, is hidden).
        self._open = [("", 0, False, False)]
        self._times_open = Counter()
        self._parts = []
        self._linked_length = 0
        self._after_break = False

    def text(self, text: str) -> None:
        _, _, is_link, is_hidden = self._open[-1]
        if not is_hidden:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            self._parts.append(text)
            self._linked_length += len(text.strip()) if is_link else 0
            self._after_break = self._after_break and text.isspace()

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.page.blocks.append(
                    Block(
                        text,
                        self._open[-1][1],
                        min(self._linked_length / len(text), 1.0),
                    )
                )
            self._parts, self._linked_length, self._after_break = [], 0, False

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _VOID_TAGS:
            self._void(tag)
        elif tag in _BLOCK_TAGS or not (
            attribute_text.endswith(('"/', "'/", " /")) or attribute_text == "/"
        ):
            attributes = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(attribute_text)
            }
            self._open_tag(
                tag, _classify_element(tag, attributes), attributes.get("class", "")
            )

    def end(self, tag: str) -> None:
        if self._times_open[tag]:
            while self._close() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self.end_block()

    def _void(self, tag: str) -> None:
        """Handle a void tag. An ``hr`` or two consecutive ``br`` tags end a block; a single ``br`` is whitespace."""
        if self._open[-1][3]:
            return
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

    def _open_tag(self, tag: str, role: ElementRole, classes: str) -> None:
        elements = self.page.elements
        if tag == "a":
            self.end("a")
        while tag in _CLOSED_BY.get(
            innermost_tag := elements[self._open[-1][1]].tag, ()
        ):
            self.end(innermost_tag)
        _, element_index, is_link, is_hidden = self._open[-1]
        if is_block := _is_block(tag):
            self.end_block()
            elements.append(Element(tag, role, element_index, classes))
            element_index = len(elements) - 1
        # Inline boilerplate, such as a social sharing span, counts towards its block's link density.
        is_link = (
            is_link
            or role is ElementRole.LINK
            or (role is ElementRole.FURNITURE and not is_block)
        )
        self._open.append(
            (tag, element_index, is_link, is_hidden or role is ElementRole.HIDDEN)
        )
        self._times_open[tag] += 1

    def _close(self) -> str:
        tag = self._open[-1][0]
        if _is_block(tag):
            self.end_block()
        self._open.pop()
        self._times_open[tag] -= 1
        return tag


def parse_page(html: str) -> Page:
    """Parse HTML into blocks of visible text, decoding character references and collapsing whitespace."""
    builder = _PageBuilder()
    position = int(html.startswith("\ufeff"))
    while token := _TOKEN.search(html, position):
        if token.start() > position:
            builder.text(html[position : token.start()])
        position = token.end()
        closing_slash, tag, attribute_text = token.groups("")
        tag = tag.lower()
        if tag in ("", "html", "head", "body"):
            continue
        if closing_slash:
            builder.end(tag)
        elif tag not in _RAW_TEXT_END:
            builder.start(tag, attribute_text)
        elif not attribute_text.endswith("/"):
            position = _RAW_TEXT_END[tag].search(html, position).end()
    builder.text(html[position:])
    builder.end_block()
    return builder.page
