"""Classify each block of a page as main content, boilerplate or neither."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from bidlens.llm.html_blocks import (
    BOILERPLATE_ROLES,
    BOILERPLATE_TAGS,
    HEADINGS,
    ElementRole,
    Page,
)

# Headings in English, German, French and Spanish that mark the end of an article.
_END_OF_ARTICLE_HEADING = re.compile(
    r"""(?:[0-9]+\s)?(?:(?:reader\s|user\s)?comments?|responses|replies|leave\sa\s(?:comment|reply)|share\sthis
    |related(?:\s(?:articles|posts|stories))?|you\s(?:may|might)\salso\slike|most\s(?:read|popular)
    |kommentare|ähnliche\sartikel|commentaires|à\slire\saussi|comentarios|artículos\srelacionados)
    \s?(?:\([0-9]+\)|:)?""",
    re.IGNORECASE | re.VERBOSE,
)

# Standalone labels that appear above an advert.
_ADVERT_LABELS = frozenset(
    ["advertisement", "anzeige", "publicidad", "publicité", "sponsored", "werbung"]
)

_PARAGRAPH_TAGS = HEADINGS | {"p", "pre", "blockquote", "li", "dd", "dt"}

# A form or a named container with at least this share of a page's text is a page wrapper, not boilerplate.
WRAPPER_SHARE = 0.8

# Score multiplier for text in the same container as the page title.
TITLE_BOOST = 3

# Maximum length of the byline (name and date) above a comment.
SIGNATURE_LENGTH = 60

# Maximum number of blocks, such as a date and a lead, between a headline and the article body.
MAX_HEADLINE_DISTANCE = 4


@dataclass(frozen=True)
class Layout:
    """Per-block layout flags, and whether the main region is declared in the markup or inferred from the text.

    ``in_furniture`` flags boilerplate. ``is_stray`` flags text placed directly in a container on a page that
    keeps its body text in paragraphs.
    """

    in_furniture: list[bool]
    in_region: list[bool]
    in_article: list[bool]
    in_thread: list[bool]
    is_stray: list[bool]
    region_is_marked: bool


def _subtree_totals(page: Page, values: Iterable[float]) -> list[float]:
    """Sum per-element values over each element's subtree."""
    totals = list(values)
    for position in range(len(totals) - 1, 0, -1):
        totals[page.elements[position].parent] += totals[position]
    return totals


def _propagate_flags_down(page: Page, initial_flags: Iterable[bool]) -> list[bool]:
    """Propagate each element's flag to its descendants."""
    flags = list(initial_flags)
    for position, element in enumerate(page.elements):
        flags[position] = flags[position] or flags[element.parent]
    return flags


def _boilerplate_elements(page: Page, h1_counts: list[float]) -> list[bool]:
    """Flag boilerplate elements, except wrappers such as "sidebar-layout" and unclosed tags around the article.

    If there is no heading outside the marked elements, text in other boilerplate does not count against a wrapper.
    """
    elements = page.elements
    direct_lengths = [0.0] * len(page.elements)
    for block in page.blocks:
        direct_lengths[block.element] += len(block.text) * (1 - block.link_share)
    subtree_lengths = _subtree_totals(page, direct_lengths)
    paragraph_counts = _subtree_totals(
        page, (element.tag == "p" for element in elements)
    )
    article_counts = _subtree_totals(
        page,
        (
            e.tag == "main" or (e.tag == "article" and n > 0)
            for e, n in zip(elements, h1_counts)
        ),
    )
    marked = [element.mark in BOILERPLATE_ROLES for element in elements]
    unmarked = [
        position
        for position, is_inside in enumerate(_propagate_flags_down(page, marked))
        if not is_inside
    ]
    unmarked_length = sum(direct_lengths[position] for position in unmarked)
    lacks_heading = all(elements[position].tag not in HEADINGS for position in unmarked)

    def is_wrapper(position: int, tag: str) -> bool:
        may_wrap = tag == "form" or (
            tag not in BOILERPLATE_TAGS and h1_counts[position] > 0
        )
        total_length = (
            subtree_lengths[position] + unmarked_length
            if lacks_heading and h1_counts[position]
            else subtree_lengths[0]
        )
        has_most_text = (
            paragraph_counts[position] > 1
            and subtree_lengths[position] >= WRAPPER_SHARE * total_length
        )
        return article_counts[position] > 0 or (
            may_wrap and has_most_text and not article_counts[0]
        )

    return [
        marked[position] and not is_wrapper(position, element.tag)
        for position, element in enumerate(elements)
    ]


def _article_headers(
    page: Page, in_boilerplate: list[bool], in_article: list[bool]
) -> list[bool]:
    """Flag the headers of an article or, if the page has no other title, of any element marked as content."""
    has_title = any(
        e.tag == "h1" and not is_boilerplate
        for e, is_boilerplate in zip(page.elements, in_boilerplate)
    )
    in_content = (
        in_article
        if has_title
        else _propagate_flags_down(
            page, (e.mark is ElementRole.CONTENT for e in page.elements)
        )
    )
    return [
        element.mark is ElementRole.HEADER and is_content
        for element, is_content in zip(page.elements, in_content)
    ]


def _boilerplate_blocks(
    page: Page, h1_counts: list[float], in_article: list[bool]
) -> list[bool]:
    """Flag blocks in boilerplate or after an end-of-article heading, except the headline in an article's header."""
    marked = _boilerplate_elements(page, h1_counts)
    text_flags = _propagate_flags_down(page, marked)
    article_headers = _article_headers(page, text_flags, in_article)
    heading_flags = _propagate_flags_down(
        page,
        (flag and not is_header for flag, is_header in zip(marked, article_headers)),
    )
    sizes = _subtree_totals(page, [1] * len(page.elements))

    flags, after_article = [], range(0)
    for block in page.blocks:
        element = page.elements[block.element]
        is_heading = element.tag in HEADINGS
        if (
            is_heading
            and element.tag != "h1"
            and _END_OF_ARTICLE_HEADING.fullmatch(block.text)
        ):
            after_article = range(
                block.element,
                max(after_article.stop, element.parent + sizes[element.parent]),
            )
        elif element.tag == "h1":
            after_article = range(0)
        is_marked = (heading_flags if is_heading else text_flags)[block.element]
        flags.append(
            is_marked
            or block.element in after_article
            or block.text[:20].lower() in _ADVERT_LABELS
        )
    return flags


def _find_main_region(
    page: Page, h1_counts: list[float], in_boilerplate: list[bool]
) -> int:
    """Return the index of the element most likely to be the article.

    Prefer the titled article with the most text. Otherwise take the container with the most body text,
    within ``main`` if present, and expand to the nearest enclosing element marked as content.
    """
    elements = page.elements
    direct_lengths = [0.0] * len(elements)
    scores = [0.0] * len(elements)
    for block, is_boilerplate in zip(page.blocks, in_boilerplate):
        element = elements[block.element]
        length = 0 if is_boilerplate else len(block.text) * (1 - block.link_share)
        direct_lengths[block.element] += length
        if element.tag not in HEADINGS:
            container = (
                element.parent if element.tag in _PARAGRAPH_TAGS else block.element
            )
            scores[container] += length
            scores[elements[container].parent] += length / 2 if container else 0
    subtree_lengths = _subtree_totals(page, direct_lengths)

    non_empty = [
        position for position in range(len(elements)) if subtree_lengths[position]
    ]
    if articles := [
        position
        for position in non_empty
        if elements[position].tag == "article" and h1_counts[position]
    ]:
        return max(articles, key=subtree_lengths.__getitem__)
    in_main = _propagate_flags_down(
        page, (element.tag == "main" for element in elements)
    )
    title_parents = {element.parent for element in elements if element.tag == "h1"}
    top_candidate = max(
        [position for position in non_empty if in_main[position]] or non_empty or [0],
        key=lambda position: scores[position]
        * (
            TITLE_BOOST
            if position in title_parents
            or elements[position].mark is ElementRole.CONTENT
            else 1
        ),
    )
    region = top_candidate
    while region and elements[region].mark is not ElementRole.CONTENT:
        region = elements[region].parent
    return region or top_candidate


def _in_comment_threads(page: Page) -> list[bool]:
    """Flag elements in comment threads: similar siblings that each start with a short line, such as a byline."""
    direct_counts = [0] * len(page.elements)
    first_block = {}
    for block in page.blocks:
        direct_counts[block.element] += 1
        position = block.element
        while position not in first_block:
            first_block[position], position = block, page.elements[position].parent
    block_counts = _subtree_totals(page, direct_counts)

    def is_post(position: int) -> bool:
        first = first_block[position]
        has_byline = len(first.text) <= SIGNATURE_LENGTH and not first.text.endswith(
            (".", "!", "?")
        )
        return has_byline and page.elements[first.element].tag not in ("h1", "h2", "h3")

    sibling_keys = [
        (
            (e.parent, e.classes)
            if e.tag in ("div", "article")
            and block_counts[position] > 1
            and is_post(position)
            else None
        )
        for position, e in enumerate(page.elements)
    ]
    post_counts = Counter(filter(None, sibling_keys))
    return _propagate_flags_down(page, (post_counts[key] > 1 for key in sibling_keys))


def _with_similar_siblings(page: Page, region: int) -> list[bool]:
    """Flag the region and its matching siblings, for articles split across sections or same-class containers."""
    target = page.elements[region]
    may_be_split = bool(target.classes) or target.tag == "section"
    return [
        position == region or (may_be_split and element == target)
        for position, element in enumerate(page.elements)
    ]


def _with_headline(
    page: Page, in_body: list[bool], in_boilerplate: list[bool]
) -> list[bool]:
    """Extend a body that starts without a heading to include the title just above it and any lead in between."""
    tags = [page.elements[block.element].tag for block in page.blocks]
    body_start = next(
        (i for i, is_body in enumerate(in_body) if is_body and not in_boilerplate[i]), 0
    )
    preceding = [
        i
        for i in range(max(body_start - MAX_HEADLINE_DISTANCE - 1, 0), body_start)
        if not in_boilerplate[i]
    ]
    titles = [i for i in preceding if tags[i] == "h1"]
    if not titles or tags[body_start] in HEADINGS:
        return in_body
    intro_blocks = {
        titles[-1],
        *(i for i in preceding if i > titles[-1] and tags[i] in HEADINGS | {"p"}),
    }
    return [is_body or i in intro_blocks for i, is_body in enumerate(in_body)]


def find_layout(page: Page) -> Layout:
    """Compute the layout flags for each block of a page."""
    h1_counts = _subtree_totals(
        page, (element.tag == "h1" for element in page.elements)
    )
    in_article = _propagate_flags_down(
        page, (element.tag == "article" for element in page.elements)
    )
    in_boilerplate = _boilerplate_blocks(page, h1_counts, in_article)
    region = _find_main_region(page, h1_counts, in_boilerplate)
    in_region = _propagate_flags_down(page, _with_similar_siblings(page, region))
    in_thread = _in_comment_threads(page)
    is_bare = [
        page.elements[block.element].tag in ("body", "div") for block in page.blocks
    ]
    lengths = Counter()
    for block, bare, is_boilerplate in zip(page.blocks, is_bare, in_boilerplate):
        if in_region[block.element] and not is_boilerplate:
            lengths["bare" if bare else "paragraphs"] += len(block.text)
    uses_paragraphs = lengths["paragraphs"] > lengths["bare"]
    return Layout(
        in_boilerplate,
        _with_headline(
            page, [in_region[block.element] for block in page.blocks], in_boilerplate
        ),
        [in_article[block.element] for block in page.blocks],
        [in_thread[block.element] and not in_thread[region] for block in page.blocks],
        [bare and uses_paragraphs for bare in is_bare],
        page.elements[region].mark is not ElementRole.NONE,
    )
