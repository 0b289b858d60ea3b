"""Tests for main text extraction. All pages are synthetic."""

import html
import random
import re
import time
from itertools import product
from operator import mul

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidlens.llm.html_blocks import parse_page
from bidlens.llm.main_text import (
    DEFAULT_WEIGHTS,
    block_features,
    extract_main_text,
    extract_page_text,
)
from bidlens.llm.main_text_training import (
    fit_block_weights,
    fit_block_weights_on_markup,
)
from bidlens.llm.min_cut import source_side
from bidlens.llm.queries import main_texts, read_table
from tests.llm.support import (
    generate_text,
    create_pages_df,
    get_physical_plan,
    with_extra_columns,
)
from tests.support import assert_rows_equal, create_df

FIRST, SECOND, CHATTER = (generate_text(seed, 45) + "." for seed in range(3))
PARAGRAPHS = f"<p>{FIRST}</p><p>Short</p><p>{SECOND}</p>"
BODY = f"<h1>Title</h1>{PARAGRAPHS}"
ARTICLE = f"Title\n\n{FIRST}\n\nShort\n\n{SECOND}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(6))
    + "</ul>"
)
COMMENTS = f"<div><b>Reader</b><p>{CHATTER}</p></div>" * 6

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{LINKS}</header><main><article>{BODY}</article></main>"
    f"<aside><p>{CHATTER}</p></aside><footer><p>{CHATTER}</p></footer>",
    "named": f'<div class="cookie-notice"><p>{CHATTER}</p></div><div id="mainMenu">{LINKS}</div>'
    f'<div class="post has-comments">{BODY}</div><div id="comments">{COMMENTS}</div>',
    "unnamed": f"<div>{LINKS}</div><div>We use cookies on this site.</div><div>{BODY}</div>"
    f"<div><h3>6 Comments</h3>{COMMENTS}</div><div>© Site. All rights reserved.</div>",
    "unnamed comments": f"<div>{LINKS}</div><div>{BODY}</div><div>{COMMENTS}</div>",
    "flat": f"<div>{LINKS}</div><div>Welcome to our site, dear visitor.</div>{BODY}<div>Advertisement</div>"
    f"{COMMENTS}<div>Made by Site, a company.</div>",
    "in parts": f'<div class="x1">{LINKS}</div><div><div class="x2"><h1>Title</h1><p>{FIRST}</p><p>Short</p></div>'
    f'<div class="x3">Buy it now.</div><div class="x2"><p>{SECOND}</p></div></div>',
    "line breaks": f"<div>{LINKS}</div><div><h1>Title</h1>{FIRST}<br><br>Short<br><br>{SECOND}</div><div>Site</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{LINKS}<tr><td>Made by Site</table>",
    "furniture inside": f"<article><header><h1>Title</h1><p>By a writer</p></header><p>{FIRST}</p>"
    f'<div class="ad"><p>{CHATTER}</p></div><p>Short</p><aside>{CHATTER}</aside><p>{SECOND}</p>{LINKS}'
    f'<form><p>{CHATTER}</p><input></form><section class="comments"><article>{COMMENTS}</article></section></article>',
    "framed by a form": f'<form><div class="menu">{LINKS}</div><div>{BODY}</div><div id="footer">Site</div></form>',
    "framed by a layout": f'<div class="content-sidebar-wrap"><article>{BODY}</article><div>{CHATTER}</div></div>',
    "teasers": f'<div>{BODY}</div><div><article><a href="/">Another story to read</a></article></div>',
    "unclosed": f"<nav>{LINKS}<article><h1>Title<p><b>{FIRST}<p>Short</i></span><p>{SECOND}",
    "invisible": f'<title>Tab</title><script>a="</p><p>x"</script><style>p{{}}</style><article>{BODY}<!-- <p>x</p> -->'
    '<p hidden>x</p><div style="display: none"><p>x</p></div><noscript>x</noscript><svg><text>x</text></svg></article>',
    "title above the body": f'<div>{LINKS}</div><h1>Title</h1><div class="entry-content">{PARAGRAPHS}</div>',
    "title above the article": f"<nav>{LINKS}</nav><main><h1>Title</h1><article>{PARAGRAPHS}</article></main>",
    "title in the main header": f"<header><h1>Site</h1></header><main><header><h1>Title</h1></header>{PARAGRAPHS}",
    "title in a named header": f'<article><div class="entry-header"><h1>Title</h1></div><div>{PARAGRAPHS}</div>',
    "title in a post": f'<div class="post"><div class="post-header"><h1>Title</h1></div>'
    f'<div class="post-body">{PARAGRAPHS}</div></div>',
    "site name above the title": f'<div id="main"><div id="header"><h1>Site</h1></div>'
    f'<div class="post"><h2>Title</h2>{PARAGRAPHS}</div></div>',
    "lead above the body": f'<div><h1>Title</h1><p>{FIRST}</p><div class="share">Share</div>'
    f"<main><p>Short</p><p>{SECOND}</p></main></div>",
    "inline adverts": f'<article><h1>Title</h1><p>{FIRST}<span class="ad">Buy now</span></p><p>Short</p>'
    f'<ins class="adsbygoogle">Buy it.</ins><div aria-label="Advertisement"><p>{CHATTER}</p></div><p>{SECOND}</p>',
    "custom elements": f"<cookie-banner><p>{CHATTER}</p></cookie-banner><x-page>{BODY}</x-page>"
    f"<site-footer><p>{CHATTER}</p></site-footer>",
    "framed above comments": f'<form><div class="layout sidebar-right"><div class="content">{BODY}</div>'
    f'<div class="sidebar"><p>{CHATTER}</p></div></div></form><div id="comments">{COMMENTS}</div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE
    )


def test_parser_decodes_entities_and_collapses_whitespace():
    page = (
        '<P title="a>b"> one\n&amp;lt; t<i>w</i>o&nbsp;&#233;<br>1 < 2 <BR> <br/>next<hr>&#'
        + "9" * 5000
        + ";"
    )
    assert [block.text for block in parse_page(page).blocks] == [
        "one &lt; two é 1 < 2",
        "next",
        "�",
    ]


def test_preserves_article_lists_tables_and_quotes():
    page = f"<article><p>{FIRST}</p><h2 id=search-methods>Part</h2>"
    page += "<ul><li>a<li>b</ul><table><tr><td>1<td>2</table><blockquote>q"
    assert extract_page_text(page).split("\n\n") == [
        FIRST,
        "Part",
        "a",
        "b",
        "1",
        "2",
        "q",
    ]


def test_smoothing_keeps_block_rejected_by_classifier():
    page = f'<article><p>{FIRST}</p><p><a href="/">the source</a></p><p>{SECOND}</p></article>'
    assert "the source" in extract_page_text(
        page
    ) and "the source" not in extract_page_text(page, smoothness=0)


def test_min_cut_finds_minimum_cost_labelling():
    rng = random.Random(1)
    for _ in range(300):
        node_count = rng.randint(2, 8)
        node_scores = [rng.randint(-9, 9) for _ in range(node_count)]
        edges = [
            (*rng.sample(range(node_count), 2), rng.randint(0, 6))
            for _ in range(rng.randint(0, 14))
        ]

        def compute_cost(labels):
            unary_cost = sum(
                abs(score)
                for score, label in zip(node_scores, labels)
                if label != (score > 0)
            )
            return unary_cost + sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            ), sum(labels)

        assert tuple(source_side(node_scores, edges)) == min(
            product([False, True], repeat=node_count), key=compute_cost
        )


MARKUP_FRAGMENTS = '<p> </p> <a href=x> </a> <li> <td> <h1> </div> <div <!-- & " > x <br> <script>'.split()
ADVERSARIAL_HTML = [
    "<div>x",
    "<",
    "<a b='",
    "</p>",
    "<p><b>x",
    "<li><a href=x>x</a><li>words here.",
    "<h2>Comments",
]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    text = extract_page_text(" ".join(fragments))
    assert text == text.strip()


@pytest.mark.parametrize("unit", ADVERSARIAL_HTML)
def test_processes_adversarial_html_in_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(unit * 20_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    cases = [(1, "u", None, ""), (2, None, "", ""), (3, "u", f"<nav>{LINKS}</nav>", "")]
    cases += [(4, "u", "Only text.", "Only text.")]
    cases += [(None, "u", BODY, ARTICLE)] * 2 + [
        (5, "u", f"<p>{FIRST}" * 5000, "\n\n".join([FIRST] * 5000))
    ]
    extracted_df = extract_main_text(
        with_extra_columns(
            create_pages_df(spark, [case[:3] for case in cases]), "text", "blocks"
        )
    )
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert_rows_equal(extracted_df, [(*case, "blocks", "a.b") for case in cases])
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


def test_fitted_weights_generalize_to_held_out_pages(spark):
    texts = [generate_text(seed, 40) + "." for seed in range(40)]
    examples = [
        (f"<nav>{LINKS}</nav><article><h1>Title</h1><p>{text}</p></article>", text)
        for text in texts
    ]
    weights = fit_block_weights(
        create_df(spark, "html string, text string", examples[:30])
    )
    assert all(
        extract_page_text(page, weights) == text != extract_page_text(page)
        for page, text in examples[30:]
    )


def test_markup_training_generalizes_to_pages_without_semantic_classes(spark):
    def build_page(seed, body_class, notice_class):
        text = generate_text(seed, 60) + "."
        return (
            f'<div class="{body_class}"><h1>Title</h1><p>{text}</p><address class="{notice_class}">Call us</address></div>',
            text,
        )

    weights = fit_block_weights_on_markup(
        create_pages_df(
            spark, [(n, "u", build_page(n, "post", "notice")[0]) for n in range(30)]
        )
    )
    for page, text in (build_page(seed, "x1", "x2") for seed in range(30, 40)):
        *_, default_score = (
            sum(map(mul, features, DEFAULT_WEIGHTS))
            for features in block_features(parse_page(page))
        )
        *_, fitted_score = (
            sum(map(mul, features, weights))
            for features in block_features(parse_page(page))
        )
        assert default_score > 0 > fitted_score
        assert extract_page_text(page, weights, smoothness=0) == f"Title\n\n{text}"


def test_training_on_one_layout_does_not_regress_other_layouts(spark, medium_dir):
    weights = fit_block_weights_on_markup(
        read_table(spark, medium_dir, "pages"), max_pages=200
    )
    assert weights != DEFAULT_WEIGHTS
    assert [
        layout
        for layout, page in LAYOUTS.items()
        if extract_page_text(page, weights) != ARTICLE
    ] == []


def test_training_ignores_duplicates_and_pages_without_semantic_markup(spark):
    def fit(pages):
        return fit_block_weights_on_markup(
            with_extra_columns(
                create_pages_df(spark, [(None, None, page) for page in pages]),
                "example",
            )
        )

    assert fit([]) == fit([None, "", BODY]) == DEFAULT_WEIGHTS
    assert (
        fit([LAYOUTS["named"]] * 9 + [None, BODY])
        == fit([LAYOUTS["named"]])
        != DEFAULT_WEIGHTS
    )


def test_query_extracts_article_from_every_page(spark, medium_dir):
    expected = []
    for page in read_table(spark, medium_dir, "pages").collect():
        blocks = re.split(
            "<(?:p|h1)>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(main_texts(spark, medium_dir), expected)
