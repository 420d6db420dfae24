"""All HTML pages defined inline in this module are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acctrisk.llm.html_blocks import Page
from acctrisk.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
    build_page_graph,
)
from acctrisk.llm.min_cut import min_cut_labels
from acctrisk.llm.queries import page_texts, read_table
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, data_dir, collect_rows, table

BLOCKS = [
    "A title",
    f"{generate_text(1, 60)}.",
    "Short",
    f"{generate_text(2, 40)} see this {generate_text(3, 9)}.",
    "First",
    "Second",
    "End.",
]
ARTICLE = "<h1>{}</h1><p>{}<h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><p>{}</p>".format(
    *BLOCKS
)
ARTICLE = ARTICLE.replace("see this", '<a href="/x">see this</a>')
MENU = "<ul>" + "<li><a href=/>Home</a></li>" * 5 + "</ul>"
COMMENT_PARAGRAPH = f"<p>{generate_text(4, 30)}.</p>"
COMMENT_THREAD = f"<div><b>Kim</b>{COMMENT_PARAGRAPH * 2}</div>" * 3
ARTICLE_WITHOUT_H1 = ARTICLE.replace("h1>", "h2>")
HTML_FRAGMENTS = '<p> </p> <li> <td> <tr> <a> </a> <h1> <main> </div> <svg> <br> <!-- < & x "'.split()
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{COMMENT_PARAGRAPH}</header><nav>{MENU}</nav><main><article>{ARTICLE}<footer>{COMMENT_PARAGRAPH}</footer>"
    f"</article><section id=comments><article>{COMMENT_PARAGRAPH * 9}</article></section></main><aside>{COMMENT_PARAGRAPH}</aside>",
    "classes": f'<div class="cookieNotice">{COMMENT_PARAGRAPH}</div><div class="page has-sidebar"><div class="post-body">'
    + ARTICLE.replace(
        "<h2>",
        f'<div class="ad-slot">{COMMENT_PARAGRAPH}</div><form><label>Mail</label>{COMMENT_PARAGRAPH}</form><h2>',
    )
    + f'</div><div class="sidebar">{COMMENT_PARAGRAPH}</div></div>',
    "nameless": f"<div>{MENU}</div><div><div>{ARTICLE}</div><div><h3>More</h3>{MENU}</div></div>"
    f"<div><div><a href=/u>Kim</a>{COMMENT_PARAGRAPH}</div><div><a href=/u>Lee</a>{COMMENT_PARAGRAPH}</div></div><div>© Example.</div>",
    "title apart": f"<div>{MENU}</div>{ARTICLE.replace('</h1>', '</h1><div>')}</div><div>All rights reserved.</div>",
    "site name as title": f"<div><h1>Site</h1></div><div>{ARTICLE.replace('h1>', 'h2>')}</div><div>No cookies.</div>",
    "misleading class": f'<article class="tag-social">{ARTICLE}{MENU}</article><div>{f"<div>{COMMENT_PARAGRAPH}</div>" * 20}</div>',
    "unclosed menu": f"<nav>{MENU}<article>{ARTICLE}</article><footer>{COMMENT_PARAGRAPH}</footer>",
    "table": f"<form><table><tr><td>{MENU}<td>{ARTICLE}<tr><td><a href=/>About</a> | <a href=/>Help</a></table></form>",
    "sections": f"<div>{COMMENT_PARAGRAPH}</div><div>"
    + ARTICLE.replace("</h1>", "</h1><section>").replace(
        "<ul>", "</section><section><ul>"
    )
    + f"</section><div>{COMMENT_THREAD}</div></div><div>{COMMENT_PARAGRAPH}</div>",
    "divs as paragraphs": f"<div>{MENU}</div><div><h1>{BLOCKS[0]}</h1>"
    + "".join(f"<div>{block}</div>" for block in BLOCKS[1:])
    + f"</div><div>{COMMENT_PARAGRAPH}</div>",
    "body split by an advert": f"<div>{MENU}</div><div>"
    + ARTICLE.replace("</h1>", "</h1><div class=x>").replace(
        "<ul>", f"</div><div>{COMMENT_PARAGRAPH}</div><div class=x><ul>"
    )
    + "</div></div>",
    "nameless thread in main": f"<main><div>{COMMENT_PARAGRAPH}</div><article>{ARTICLE}</article><section>{COMMENT_THREAD}</section></main>",
    "teasers": f"<div id=content><article>{ARTICLE}</article>{f'<article><h3>Also</h3>{COMMENT_PARAGRAPH}</article>' * 4}</div>",
    "headed thread in the article": f"<article>{ARTICLE}<section><h2>3 Comments</h2>{COMMENT_THREAD}</section></article>",
    "one long comment": f"<div>{ARTICLE}</div><div><h3>Reader comments (1)</h3><div>{COMMENT_PARAGRAPH * 40}</div></div>",
    "compound names": f"<main><div class=cookiebar>{COMMENT_PARAGRAPH}</div>{ARTICLE}<div id=usercomments>{COMMENT_PARAGRAPH}</div>"
    f"<div role=alert>{COMMENT_PARAGRAPH}</div><div class=pagefooter>{COMMENT_PARAGRAPH}</div></main>",
    "lead apart": f"<nav>{MENU}</nav><article><header>"
    + ARTICLE.replace("<h2>", "</header><div class='entry-content commentary'><h2>")
    + "</div></article>",
    "wrapper with a sidebar": f'<div class="page has-sidebar"><article>{ARTICLE_WITHOUT_H1}</article><aside>{COMMENT_PARAGRAPH}</aside></div>',
    "wrapper named sidebar": f'<div class="sidebar-layout"><article>{ARTICLE_WITHOUT_H1}</article><aside>{COMMENT_PARAGRAPH}</aside></div>',
    "page in a form": f"<form><nav>{MENU}</nav><article>{ARTICLE_WITHOUT_H1}</article></form><div>All rights reserved.</div>",
    "divs in a form": f"<form><div>{MENU}</div><div>{ARTICLE_WITHOUT_H1}</div><div class=footer>{COMMENT_PARAGRAPH}</div></form>",
    "topic as class": f'<main><article class="post tag-social-media">{ARTICLE_WITHOUT_H1}</article></main>',
    "body with adverts": "<article>"
    + ARTICLE.replace("</h1>", '</h1><div class="article-body has-ads">'),
    "German comments": f"<article>{ARTICLE}<div class=kommentare><h3>Kommentare</h3>{COMMENT_PARAGRAPH}</div></article>",
    "nameless thread in the article": f"<article>{ARTICLE}<div><h3>留言</h3>{COMMENT_THREAD}</div></article>",
    "comment as the only article": f"<div>{ARTICLE_WITHOUT_H1}</div><div id=comments><article>{COMMENT_PARAGRAPH * 20}</article></div>",
    "title far above": ARTICLE.replace(
        "</h1>", f"</h1><div class=share>{MENU}</div><div>"
    )
    + "</div>",
}


@pytest.fixture(scope="module")
def fitted(spark):
    return fit_block_classifier(read_table(spark, data_dir("sf0.01"), "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, fitted):
    assert fitted != PRIOR_WEIGHTS
    for weights in (fitted, PRIOR_WEIGHTS):
        assert (
            extract_page_text(LAYOUTS[layout], np.array(list(weights.values()))).split(
                "\n\n"
            )
            == BLOCKS
        )


@pytest.mark.parametrize(
    "section",
    ["<h2>Comments</h2>{0}<h2>Strings</h2>{0}", "<div><h2>Syntax</h2>{0}{0}</div>"],
)
def test_keeps_title_and_sections_regardless_of_heading_text(section, fitted):
    page = f"<div><h1>A manual</h1>{section.format(COMMENT_PARAGRAPH)}</div>"
    assert extract_page_text(page, np.array(list(fitted.values()))).split("\n\n") == [
        block.text for block in Page(page).blocks
    ]


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    "headings",
    [("Related work", "Binary search", "Discussion"), ("Before", "Method", "After")],
)
def test_keeps_prose_sections_with_boilerplate_like_ids(wrapper, headings, fitted):
    ids_and_headings = zip(("related-work", "binary-search", "discussion"), headings)
    sections = "".join(
        f"<section id={section_id}><h2>{heading}</h2>{COMMENT_PARAGRAPH}</section>"
        for section_id, heading in ids_and_headings
    )
    body = f"<{wrapper}><h1>A paper</h1>{COMMENT_PARAGRAPH}{sections}"
    page = f"{body}<div id=share><p>Tell a friend.</p></div><section id=related><h2>Also</h2>{MENU}</section>"
    assert extract_page_text(page, np.array(list(fitted.values()))).split("\n\n") == [
        block.text for block in Page(body).blocks
    ]


@pytest.mark.parametrize("n_words", [3, 10, 30, 40, 300])
def test_extracts_article_of_any_length_from_sidebar_wrapper(n_words, fitted):
    page = f'<div class="page has-sidebar"><h1>A title</h1><p>{generate_text(5, n_words)}.</p></div>'
    assert (
        extract_page_text(page, np.array(list(fitted.values())))
        == f"A title\n\n{generate_text(5, n_words)}."
    )


def test_small_sample_pages_match_brute_force_labelling(spark, fitted):
    texts = dict(
        collect_rows(page_texts(spark, data_dir("sf0.01")).select("page_id", "text"))
    )
    n_checked = 0
    for page_id, _, source in collect_rows(
        read_table(spark, data_dir("sf0.01"), "pages")
    ):
        gains, undirected_edges, directed_edges = build_page_graph(
            page := Page(source), np.array(list(fitted.values()))
        )
        if len(gains) <= 18:
            labels = (
                np.arange(2 ** len(gains)) >> np.arange(len(gains))[:, None] & 1
            ).astype(np.int16)
            scores = np.array(gains) @ labels - labels.sum(axis=0) / 100
            scores -= sum(
                weight * (labels[a] != labels[b]) for a, b, weight in undirected_edges
            )
            scores -= sum(
                weight * (labels[a] > labels[b]) for a, b, weight in directed_edges
            )
            content_blocks = (
                block.text
                for block, label in zip(page.blocks, labels[:, scores.argmax()])
                if label
            )
            assert texts[page_id] == "\n\n".join(content_blocks)
            n_checked += 1
    assert n_checked >= 10


def test_extracts_exact_article_text_from_sample_pages(spark):
    def get_expected_text(page: str) -> str:
        fragments = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", fragment)).split())
            for fragment in fragments
        )
        return "\n\n".join(filter(None, blocks))

    pages = collect_rows(read_table(spark, data_dir("sf0.01"), "pages"))
    assert_rows_equal(
        page_texts(spark, data_dir("sf0.01")),
        [
            (i, url, get_expected_text(p), len(get_expected_text(p)))
            for i, url, p in pages
        ],
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<P>a&amp;b &lt;i&gt;&nbsp;&#x1F600;\n\t<b>c</b><i>d</i> 1 < 2</P>",
            ["a&b <i> 😀 cd 1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p><p>y"</script><style>p{}</style><!-- <p>c --><p title="a>b">d',
            ["d"],
        ),
        ("<p><b>a<br>b<br> <br>c<p>d</b>e</div>f", ["a b", "c", "de", "f"]),
        (
            '<p hidden>a<p>b<span style="display: none">c</span><svg/>d<button><div>e</button>f',
            ["bdf"],
        ),
        ("<p>a<script>never closed", ["a"]),
        (
            "<p>a&#" + "9" * 5000 + ';<a href="never closed',
            ["a\N{REPLACEMENT CHARACTER}"],
        ),
        ("<p>&#" + "0" * 5000 + "65;&#0000000000;", ["A\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=[
        "references",
        "raw text",
        "line breaks",
        "hidden",
        "open script",
        "open tag",
        "padded reference",
    ],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert [block.text for block in Page(page).blocks] == blocks


def test_handles_edge_case_rows_and_long_or_deeply_nested_pages(spark):
    sentences = [f"Sentence number {i} of the text." for i in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><footer>{COMMENT_PARAGRAPH}</footer>", ""),
        ("No markup.", "No markup."),
    ]
    cases += [
        (f"<header><h1>Site</h1><p>All the news.</p></header><nav>{MENU}</nav>", "")
    ]
    cases += [
        ("<p>" + "<p>".join(sentences), "\n\n".join(sentences)),
        ("<div><b>" * 20_000 + "Deep." + "</i>" * 20_000, "Deep."),
    ]
    cases += [("<ul><li>Item." * 20_000, "\n\n".join(["Item."] * 20_000))]
    rows = [(i, f"url{i}", *case) for i, case in enumerate(cases)] + [
        (None, None, "<p>Twice.", "Twice.")
    ] * 2
    pages_df = with_conflicting_columns(
        table(spark, "page_id long, url string, html string", [row[:3] for row in rows])
    )
    assert_rows_equal(
        extract_main_text(pages_df),
        [(page_id, url, text, len(text)) for page_id, url, _, text in rows],
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_accepts_malformed_html(fragments):
    assert isinstance(
        extract_page_text("".join(fragments), np.array(list(PRIOR_WEIGHTS.values()))),
        str,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=15
    ),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=6
    ),
)
def test_min_cut_matches_brute_force_optimum(gains, undirected_edges, directed_edges):
    def score_labels(labels):
        cut_weights = [w for a, b, w in undirected_edges if labels[a] != labels[b]] + [
            w for a, b, w in directed_edges if labels[a] > labels[b]
        ]
        return np.dot(gains, labels) - sum(cut_weights), -sum(labels)

    assert score_labels(min_cut_labels(gains, undirected_edges, directed_edges)) == max(
        map(score_labels, product((False, True), repeat=7))
    )
