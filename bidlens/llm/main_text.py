"""Extract the main text of web pages by minimum-cut labelling.

A logistic classifier scores each block with the log-odds that it is content, which become the capacity of its
edge from the source or to the sink. Consecutive blocks, and similar siblings in the tree, are connected by
edges that penalise differing labels. Maximum flow then finds the minimum-cost labelling of the whole
page, so a short line inside the article is kept and a well-formed sentence among the menus is dropped.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from operator import mul
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from bidlens.llm.batches import make_text_udf
from bidlens.llm.html_blocks import HEADINGS, Page, parse_page
from bidlens.llm.min_cut import source_side
from bidlens.llm.page_layout import find_layout
from bidlens.llm.tables import clean_text

BLOCK_SEPARATOR = "\n\n"

# Scale factor for converting log-odds to integer capacities.
_CAPACITY_SCALE = 100

# Cap on the tree distance between two blocks. Siblings are at distance 2.
_MAX_TREE_DISTANCE = 8

_PROSE_TAGS = HEADINGS | {"p", "pre", "blockquote"}
_SENTENCE_ENDS = tuple('.!?…。"”»')

# Phrases that, in a short block, are typical of notices and adverts.
_NOTICE_PHRASES = (
    "©",
    "advertisement",
    "all rights reserved",
    "cookie",
    "log in",
    "newsletter",
    "privacy policy",
    "read more",
    "sign in",
    "sign up",
    "sponsored",
    "subscribe",
    "terms of",
)
_MAX_NOTICE_LENGTH = 200


class BlockFeatures(NamedTuple):
    """The feature vector of a block. Also used to hold the classifier's per-feature weights."""

    constant: float
    log_length: float
    link_share: float
    ends_sentence: float
    is_prose: float
    is_title: float
    is_notice: float
    in_furniture: float
    in_article: float
    in_thread: float
    is_stray: float
    # Region features: 1 inside the main region, -1 outside, and 0 if the page's region is of the other kind.
    marked_region: float
    inferred_region: float


# Prior weights, which ``main_text_training`` uses as its starting point.
DEFAULT_WEIGHTS = BlockFeatures(
    constant=-1.2,
    log_length=0.5,
    link_share=-5.5,
    ends_sentence=0.6,
    is_prose=0.7,
    is_title=2.0,
    is_notice=-2.5,
    in_furniture=-14.0,
    in_article=2.0,
    in_thread=-4.5,
    is_stray=-2.5,
    marked_region=2.8,
    inferred_region=1.8,
)


def block_features(page: Page) -> list[BlockFeatures]:
    """Compute the features of each block in a page."""
    layout, features = find_layout(page), []
    for index, block in enumerate(page.blocks):
        tag = page.elements[block.element].tag
        region_sign = 1 if layout.in_region[index] else -1
        short_text = block.text.lower() if len(block.text) <= _MAX_NOTICE_LENGTH else ""
        features.append(
            BlockFeatures(
                constant=1,
                log_length=math.log1p(len(block.text) / 20),
                link_share=block.link_share,
                ends_sentence=block.text.endswith(_SENTENCE_ENDS),
                is_prose=tag in _PROSE_TAGS,
                is_title=tag == "h1",
                is_notice=any(map(short_text.__contains__, _NOTICE_PHRASES)),
                in_furniture=layout.in_furniture[index],
                in_article=layout.in_article[index],
                in_thread=layout.in_thread[index],
                is_stray=layout.is_stray[index],
                marked_region=region_sign * layout.region_is_marked,
                inferred_region=region_sign * (not layout.region_is_marked),
            )
        )
    return features


def _tree_distance(page: Page, first: int, second: int) -> int:
    distance = 0
    while first != second and distance < _MAX_TREE_DISTANCE:
        first, second, distance = (
            min(first, second),
            page.elements[max(first, second)].parent,
            distance + 1,
        )
    return distance


def smoothness_edges(page: Page) -> Iterator[tuple[int, int, float]]:
    """Yield edges between blocks that should share a label, each with a strength of at most 1.

    Edges between consecutive blocks are weighted by proximity in the tree. Siblings with the same tag are also
    connected across intervening blocks, such as an advert between two paragraphs.
    """
    for index, (block, next_block) in enumerate(pairwise(page.blocks)):
        yield index, index + 1, 1 / max(
            _tree_distance(page, block.element, next_block.element) - 1, 1
        )
    last_index_by_key = {}
    for index, block in enumerate(page.blocks):
        element = page.elements[block.element]
        sibling_key = element.parent, element.tag, element.mark
        if last_index_by_key.get(sibling_key, index) < index - 1:
            yield last_index_by_key[sibling_key], index, 0.5
        last_index_by_key[sibling_key] = index


def extract_page_text(
    html: str, weights: BlockFeatures = DEFAULT_WEIGHTS, smoothness: float = 1.0
) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    costs = [
        round(_CAPACITY_SCALE * sum(map(mul, features, weights)))
        for features in block_features(page)
    ]
    edges = [
        (a, b, round(_CAPACITY_SCALE * smoothness * strength))
        for a, b, strength in smoothness_edges(page)
    ]
    labels = source_side(costs, edges)
    return BLOCK_SEPARATOR.join(
        block.text for block, is_content in zip(page.blocks, labels) if is_content
    )


def extract_main_text(
    pages: DataFrame, weights: BlockFeatures = DEFAULT_WEIGHTS, smoothness: float = 1.0
) -> DataFrame:
    """Add a ``text`` column with the article extracted from each full ``html`` page, without a shuffle.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, markup and reader comments
    are removed. Character references are decoded, whitespace within a block is collapsed, and the blocks
    are joined in document order by a blank line. A page that is null, empty or has no article gives an
    empty string, and a block is dropped if both labels have equal cost. ``smoothness`` is the penalty, in
    log-odds, for giving two adjacent paragraphs different labels.

    Long pages are not truncated, and duplicate rows get the same text. Other columns are preserved, including
    nulls, but an existing ``text`` column is overwritten. Empty input gives empty output.
    """

    def extract_batch(htmls: list[str]) -> pa.Array:
        return pa.array(
            [extract_page_text(html, weights, smoothness) for html in htmls],
            pa.string(),
        )

    return pages.withColumn(
        "text", make_text_udf(extract_batch, "string")(clean_text("html"))
    )
