"""Train the ``main_text`` block classifier on ground-truth text or on weak labels derived from markup.

Many pages use semantic markup, such as ``article`` and ``nav`` elements or descriptive class names, which
provides labels for their blocks. Each such page is added a second time with that markup stripped, so the
classifier also learns to recognise articles on pages without semantic markup.

Tasks compute block features for a bounded sample of pages and Spark aggregates identical examples into counts,
so the regression input does not grow with corpus size or page length.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bidlens.llm.batches import slice_texts
from bidlens.llm.html_blocks import (
    BOILERPLATE_TAGS,
    Element,
    ElementRole,
    Page,
    parse_page,
)
from bidlens.llm.logistic import fit_logistic
from bidlens.llm.main_text import (
    BLOCK_SEPARATOR,
    DEFAULT_WEIGHTS,
    BlockFeatures,
    block_features,
)
from bidlens.llm.shipping import ship_code
from bidlens.llm.tables import hashed_sample, clean_text

MAX_PAGES = 2_000

# Strength of regularisation towards the default weights. Markup labels are noisier than ground truth, and pages
# sharing a template are redundant, so for markup training the strength scales with the number of examples.
PULL, PULL_PER_MARKUP_EXAMPLE = 1.0, 0.05

_SEMANTIC_TAGS = BOILERPLATE_TAGS | {"article", "main"}

Example = tuple[BlockFeatures, bool]


def _strip_semantic_markup(page: Page) -> Page:
    """Return a copy of the page with semantic tags replaced by ``div`` and all element roles cleared."""

    def strip_element(element: Element) -> Element:
        if element.tag in _SEMANTIC_TAGS:
            return Element(
                "div",
                ElementRole.NONE,
                element.parent,
                f"{element.tag} {element.classes}",
            )
        return Element(element.tag, ElementRole.NONE, element.parent, element.classes)

    return Page(list(map(strip_element, page.elements)), page.blocks)


def _markup_label(block: BlockFeatures) -> bool | None:
    """Return whether the markup labels a block as content, or None if it is ambiguous."""
    if block.in_furniture:
        return False
    if block.marked_region < 0:
        return None if block.is_title else False
    return (
        None
        if block.in_thread
        or block.is_stray
        or block.is_notice
        or block.link_share > 0.5
        else True
    )


def markup_examples(html: str) -> Iterator[Example]:
    """Yield labelled blocks, with and without semantic markup, if the page explicitly marks its main region."""
    page = parse_page(html)
    features = block_features(page)
    if features and features[0].marked_region:
        for block, stripped_block in zip(
            features, block_features(_strip_semantic_markup(page)), strict=True
        ):
            if (label := _markup_label(block)) is not None:
                yield from ((block, label), (stripped_block, label))


def _text_examples(html: str, text: str) -> Iterator[Example]:
    page = parse_page(html)
    content_texts = set(text.split(BLOCK_SEPARATOR))
    return zip(
        block_features(page),
        (block.text in content_texts for block in page.blocks),
        strict=True,
    )


def _fit(
    sample: DataFrame,
    examples_fn: Callable[..., Iterator[Example]],
    pull_per_example: float,
) -> BlockFeatures:
    """Fit weights on the examples from each row, rounded to one decimal place and deduplicated per page."""

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk].to_pylist()
            for batch in batches
            for chunk in slice_texts(batch["html"])
        ):
            examples = []
            for row in rows:
                examples += {
                    tuple(round(float(x), 1) for x in (*block, label))
                    for block, label in examples_fn(**row)
                }
            yield pa.record_batch(
                {"example": pa.array(examples, pa.list_(pa.float64()))}
            )

    ship_code()
    count_rows = sorted(
        sample.mapInArrow(extract_examples, "example array<double>")
        .groupBy("example")
        .count()
        .collect()
    )
    matrix = np.array([row.example for row in count_rows]).reshape(
        -1, len(DEFAULT_WEIGHTS) + 1
    )
    counts = np.array([row["count"] for row in count_rows], float)
    reg_param = PULL + pull_per_example * counts.sum()
    return BlockFeatures(
        *fit_logistic(
            matrix[:, :-1], matrix[:, -1], np.array(DEFAULT_WEIGHTS), reg_param, counts
        ).tolist()
    )


def fit_block_weights(
    labelled_pages: DataFrame, max_pages: int = MAX_PAGES
) -> BlockFeatures:
    """Train on up to ``max_pages`` rows of ``html`` and ground-truth ``text``, starting from ``DEFAULT_WEIGHTS``.

    Nulls are treated as empty strings and rows are deduplicated. If there are no blocks, the defaults are returned.
    """
    pages = labelled_pages.select(
        clean_text("html").alias("html"), clean_text().alias("text")
    )
    return _fit(hashed_sample(pages, max_pages), _text_examples, pull_per_example=0)


def fit_block_weights_on_markup(
    pages: DataFrame, max_pages: int = MAX_PAGES
) -> BlockFeatures:
    """Train on the ``markup_examples`` of up to ``max_pages`` values of ``html``, starting from ``DEFAULT_WEIGHTS``.

    Pages are deduplicated. If no sampled page explicitly marks its main region, the defaults are returned.
    """
    sample = hashed_sample(pages.select(clean_text("html").alias("html")), max_pages)
    return _fit(sample, markup_examples, PULL_PER_MARKUP_EXAMPLE)
