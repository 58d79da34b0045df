"""Tests for HTML main text extraction. Pages are synthetic, and some are deliberately malformed."""

import random
from functools import partial
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.html_blocks import parse_page
from riskloom.llm.html_extraction import (
    PRIOR_WEIGHTS,
    BlockLabeller,
    extract_main_text,
    fit_block_labeller,
)
from riskloom.llm.min_cut import min_cut_source_side
from riskloom.llm.queries import main_texts
from riskloom.llm.tables import read_corpus_table
from riskloom.sizing import create_small_dataframe
from tests.llm.corpus import get_physical_plan, make_text, with_extra_columns

LINES = [
    "The headline",
    make_text(1, 60) + ".",
    "Yes.",
    "A section",
    "first item",
    "second item",
    make_text(2, 40) + ".",
]
HEADLINE = f"<h1>{LINES[0]}</h1>"
BODY = "<p>{}<p>{}</p><h2>{}</h2><ul><li>{}<li>{}</ul><p>{}</p>".format(*LINES[1:])
LINKS = "<ul>" + "".join(f"<li><a href='/{n}'>Link {n}</a>" for n in range(5)) + "</ul>"
UNRELATED_PARAGRAPH = f"<p>{make_text(3, 25)}.</p>"
COMMENT = f"<div><b>Ann</b>{UNRELATED_PARAGRAPH}</div>"
BODY_WITH_SUBHEADING = f"<h2>{LINES[0]}</h2>{BODY}"
HTML_FRAGMENTS = "<p> </p> <b> </b> <li> <td> <tr> </html> <h1> <article> <nav> </nav> < ' a Comments &#".split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{HEADLINE}</header>{BODY}"
    f"<footer>{UNRELATED_PARAGRAPH}</footer></article><section id=comments><article>{UNRELATED_PARAGRAPH * 9}</article></section></main>"
    f"<aside>{UNRELATED_PARAGRAPH}</aside>",
    "named": f"<body class=sidebar><div class=cookieNotice>{UNRELATED_PARAGRAPH}</div><div class='page has-sidebar'><div id=content>"
    f"<div class=entry-header>{HEADLINE}</div><div class=ad-slot>{UNRELATED_PARAGRAPH}</div>{BODY}</div>"
    f"<div class=comment-list>{UNRELATED_PARAGRAPH * 9}</div></div><div id=footer>{UNRELATED_PARAGRAPH}</div>",
    "nameless": f"<div class=x1>{LINKS}</div><div class=x2>{UNRELATED_PARAGRAPH}</div><div class=x3>{HEADLINE}{BODY}</div>"
    f"<div class=x4><div><b>Ann</b>{UNRELATED_PARAGRAPH}</div><div><b>Bo</b>{UNRELATED_PARAGRAPH}</div></div><div>&copy; 2020 Site</div>",
    "table": f"<table><tr><td colspan=2>Site<tr><td>{LINKS}<td>{HEADLINE}{BODY}<tr><td>All rights reserved.</table>",
    "form around all": f"<form><div class=menu>{LINKS}</div><div>{HEADLINE}{BODY}</div></form>",
    "furniture inside": f"<article>{HEADLINE}<div class=share>Share this</div>{BODY}{LINKS}<form>{UNRELATED_PARAGRAPH}</form>"
    f"<p hidden>x</p><p style='DISPLAY: none'>y</p><button>More</button></article><article>{UNRELATED_PARAGRAPH}</article>",
    "headline apart": f"<nav>{LINKS}</nav>{HEADLINE}<article>{BODY}</article><div>{UNRELATED_PARAGRAPH}</div>",
    "main with a tail": f"<div role=main><div>{HEADLINE}{BODY}</div><div><h3>Elsewhere</h3>{LINKS}</div></div>",
    "bare divs": f"<div>{LINKS}</div><div>{HEADLINE}{''.join(f'<div>{line}</div>' for line in LINES[1:])}</div>"
    "<div>Imprint</div>",
    "sections": f"<div>{LINKS}</div><div>{HEADLINE}<section>{BODY.replace('<h2>', '</section><section><h2>')}</section>"
    f"</div><div>{UNRELATED_PARAGRAPH}</div>",
    "long nameless comments": f"<div>{HEADLINE}{BODY}</div><div>{f'<div><b>Ann</b>{UNRELATED_PARAGRAPH}</div>' * 20}</div>",
    "titled comments": f"<article><header><h2>{LINES[0]}</h2></header>{BODY}<div><h3>2 Comments</h3>{UNRELATED_PARAGRAPH * 2}</div>",
    "titled teaser": f"<aside><article><h1>Elsewhere</h1>{UNRELATED_PARAGRAPH}</article></aside><article>{HEADLINE}{BODY}</article>",
    "site name first": f"<title>{LINES[0]} - Site</title><div><h1><a href=/>Site</a></h1>{LINKS}</div>"
    f"<div>{BODY_WITH_SUBHEADING}</div><div>{UNRELATED_PARAGRAPH}</div>",
    "site name without a link": f"<div><h1>Site</h1></div>{LINKS}<div>{HEADLINE}{BODY}</div><div>{UNRELATED_PARAGRAPH}</div>",
    "comments without a box": f"<article>{HEADLINE}{BODY}<h3>3 Comments</h3>{COMMENT * 3}</article>",
    "comments as articles": f"<article>{HEADLINE}{BODY}<section>{f'<article>{UNRELATED_PARAGRAPH}</article>' * 2}</section>",
    "comments as paragraphs": f"<div>{HEADLINE}{BODY}</div><div>{UNRELATED_PARAGRAPH * 40}</div>",
    "body in parts": f"<div>{HEADLINE}<div class=t>{BODY.replace('<h2>', '</div><p class=ad>Buy<div class=t><h2>')}"
    f"</div></div><div>{UNRELATED_PARAGRAPH}</div>",
    "boxed paragraphs": f"<div>{HEADLINE}{''.join(f'<div><div><p>{line}</div></div>' for line in LINES[1:])}</div>"
    "<div>Imprint</div>",
    "named post beside more text": f"<div class=post-content>{BODY_WITH_SUBHEADING}</div><div>{UNRELATED_PARAGRAPH * 9}</div>",
    "roles for tags": f"<div role=main>{BODY_WITH_SUBHEADING}</div><div>{UNRELATED_PARAGRAPH * 9}</div>",
    "wrapper named after its sidebar": f"<div class=content-sidebar-wrap><div>{BODY_WITH_SUBHEADING}</div>"
    f"<div class=sidebar>{UNRELATED_PARAGRAPH}</div></div>",
    "header of a post": f"<div class=post><header>{HEADLINE}</header><div>{BODY}</div></div><footer>{UNRELATED_PARAGRAPH}</footer>",
    "notices beside the text": f"<div>We use cookies. <a href=/>OK</a></div>{HEADLINE}{BODY}<div>&copy; Site</div>",
    "line breaks only": f"<table><tr><td>{LINKS}<td>{HEADLINE}{'<br><br>'.join(LINES[1:])}<td>{UNRELATED_PARAGRAPH}</table>",
    "names in one word": f"<div>{HEADLINE}{BODY}<div id=commentlist>{UNRELATED_PARAGRAPH}</div><div id=pagefooter>{UNRELATED_PARAGRAPH}</div>",
}


@pytest.fixture(scope="module")
def fitted(spark, small_data):
    return fit_block_labeller(read_corpus_table(spark, small_data, "pages"))


def make_pages(spark, rows):
    return with_extra_columns(
        create_small_dataframe(spark, rows, "page_id bigint, html string"),
        "text",
        "n_chars",
        "shape",
    )


def merit(preferences, edges, chosen):
    cut_weight = sum(weight for u, v, weight in edges if (u in chosen) != (v in chosen))
    return sum(preferences[node] for node in chosen) - cut_weight


def test_min_cut_returns_smallest_optimal_source_set():
    rng = random.Random(11)
    for _ in range(300):
        nodes = range(rng.randint(0, 7))
        preferences = [rng.randint(-6, 6) for _ in nodes]
        edges = [
            (*pair, rng.randint(0, 4))
            for pair in combinations(nodes, 2)
            if rng.random() < 0.5
        ]
        subsets = (
            set(subset)
            for size in range(len(nodes) + 1)
            for subset in combinations(nodes, size)
        )
        assert min_cut_source_side(preferences, edges) == max(
            subsets, key=partial(merit, preferences, edges)
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, fitted):
    assert BlockLabeller().main_text(LAYOUTS[layout]).split("\n") == LINES
    assert (
        fitted.weights != PRIOR_WEIGHTS
        and fitted.main_text(LAYOUTS[layout]).split("\n") == LINES
    )


def test_extraction_resumes_at_next_heading_after_comments():
    page = f"<article>{HEADLINE}{BODY.replace('<h2>', f'<h3>Comments</h3>{COMMENT}<h4>Bo</h4>{UNRELATED_PARAGRAPH}<h2>')}</article>"
    assert BlockLabeller().main_text(page).split("\n") == LINES


def test_smoothness_keeps_ambiguous_block_between_content_blocks():
    page = f"<div>{UNRELATED_PARAGRAPH}<p><a href=/>Source</a></p>{UNRELATED_PARAGRAPH}</div>"
    assert "Source" in BlockLabeller().main_text(
        page
    ) and "Source" not in BlockLabeller(smoothness=0).main_text(page)


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<P>a &amp;lt; <b>b</B>c\n\t&#x41;&eacute; <br> d", ["a &lt; bc Aé d"]),
        ("a<br> <br>b<hr>c</p>d", ["a", "b", "c", "d"]),
        (
            "<script>'</p><p>x'</script ><style>p{}</style><!-- <p>x --><title>x</title>a",
            ["a"],
        ),
        (
            "<p title='>' data=\"<p>\">1 < 2 > 0 <svg/>a<svg><text>x</text></svg>",
            ["1 < 2 > 0 a"],
        ),
        ("<b><div>a</b>b</div>c<script>cut off", ["ab", "c"]),
    ],
)
def test_parses_blocks_from_malformed_html(source, blocks):
    assert [block.text for block in parse_page(source).blocks] == blocks


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_extraction_handles_arbitrary_tag_soup(fragments):
    assert "<p>" not in BlockLabeller().main_text("".join(fragments))


@pytest.mark.parametrize(
    "piece", ["<div>a", "<b>a<p>", "<a b='", "<!--", "</i>", "<h1>a", "<article>a", "1"]
)
def test_deeply_nested_or_unclosed_markup_takes_linear_time(piece):
    assert (
        BlockLabeller()
        .main_text(f"<article>{HEADLINE}{UNRELATED_PARAGRAPH}&#" + piece * 20_000)
        .startswith(LINES[0])
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav><footer>{UNRELATED_PARAGRAPH}</footer>"),
        (None, "<article>é😀</article>"),
    ]
    pages_df = make_pages(
        spark, rows + [(4, f"<article>{UNRELATED_PARAGRAPH * 5000}</article>")] * 2
    )
    extracted_df = extract_main_text(pages_df, fit_block_labeller(pages_df))
    long_text = "\n".join([UNRELATED_PARAGRAPH[3:-4]] * 5000)
    expected = [("", 0)] * 3 + [("é😀", 2)] + [(long_text, len(long_text))] * 2
    assert sorted(extracted_df.select("text", "n_chars").collect()) == sorted(expected)
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert (
        extract_main_text(
            make_pages(spark, []), fit_block_labeller(make_pages(spark, []))
        ).collect()
        == []
    )


def test_query_returns_article_blocks_for_each_page(spark, small_data):
    actual = dict(main_texts(spark, small_data).select("page_id", "text").collect())
    for page in read_corpus_table(spark, small_data, "pages").collect():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        assert (
            actual[page.page_id]
            == "\n".join(block.text for block in parse_page(article).blocks)
            != ""
        )
