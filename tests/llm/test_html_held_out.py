"""Test main-text extraction on synthetic pages modelled on common site builders.

The rules were tuned on ``KNOWN_LAYOUTS``. ``HELD_OUT_LAYOUTS`` were written afterwards; do not tune the rules on them,
or their metrics will no longer estimate performance on unseen pages. In each template, the placeholders T, P and S are
an article heading, paragraph and short line; t, p and s are their boilerplate equivalents, and L is a list of links.
"""

import re
from itertools import count

import pytest

from acctrisk.llm.html_extraction import extract_main_text, fit_block_classifier
from acctrisk.llm.queries import read_table
from tests.llm.support import generate_text
from tests.support import data_dir, table

KNOWN_LAYOUTS = {
    "blog theme": """<div id=page class=site><header id=masthead><p class=site-title>{s}</p>{L}</header>
    <div id=primary class=content-area><main><article class="post-7 post hentry category-advertising">
    <header class=entry-header><h1>{T}</h1></header><div class=entry-content><p>{P}<h2>{T}</h2><p>{P}<p>{P}
    <div class="sharedaddy sd-sharing-enabled"><h3>{t}</h3>{L}</div></div><footer class=entry-footer>{s}</footer>
    </article><div id=comments class=comments-area><h2>{t}</h2><ol><li><article class=comment-body><p>{p}</article>
    </ol></div></main></div><div id=secondary class=widget-area><section class=widget><h2>{t}</h2><p>{p}</section></div>
    </div>""",
    "hosted blog": """<div class=header-outer><h1>{t}</h1><p>{s}</div><div class="widget Blog"><div class=date-posts>
    <div class="post hentry"><h3 class=post-title>{T}</h3><div class=post-body>{P}<br><br>{P}<br><br>{P}</div>
    <div class=post-footer>{s}</div></div><div class=comments><h4>{t}</h4><p>{p}</div></div></div>
    <div class=column-right><div class="widget Profile"><h2>{t}</h2><p>{p}</div></div>""",
    "wiki": """<div id=siteNotice><p>{p}</div><div id=content><h1>{T}</h1><div id=bodyContent><div class=parser-output>
    <p>{P}<div id=toc role=navigation><h2>{t}</h2>{L}</div><h2><span id=Social_life>{T}</span></h2><p>{P}<p>{P}
    <ul><li>{S}<li>{S}</ul></div><div id=catlinks>{L}</div></div></div><div id=panel>{L}</div><ul id=footer><li>{p}""",
    "manual": """<div class=wy-grid-for-nav><nav>{L}</nav><section class=wy-nav-content-wrap><div class=wy-nav-content>
    <div role=navigation>{L}</div><div role=main class=document><section id=usage><h1>{T}</h1><p>{P}
    <section id=login-flow><h2>{T}</h2><p>{P}<pre>{S}</pre></section><section id=side-effects><h2>{T}</h2><p>{P}
    </section></section></div><footer><p>{s}</footer></div></section></div>""",
    "newspaper": """<div id=consent-layer><h2>{t}</h2><p>{p}<p>{p}</div><header>{L}</header><main><article>
    <h1>{T}</h1><p class=standfirst>{P}<div class=story-text><p>{P}<div class=dfp-ad><span>{s}</span></div><p>{P}
    <aside><h3>{t}</h3>{L}</aside><blockquote>{S}</blockquote><p>{P}</div><div class=newsletter-box><p>{p}</div>
    </article><section class=most-read><h2>{t}</h2>{L}</section></main>""",
    "utility classes": """<div class="flex items-center">{L}</div><div class="mx-auto grid"><div class="col-span-2">
    <h1 class=text-3xl>{T}</h1><div class="prose mt-4"><p>{P}<h2>{T}</h2><p>{P}<ol><li>{S}<li>{S}</ol></div></div>
    <div class="col-span-1"><h3>{t}</h3><p>{p}{L}</div></div><div class="border-t text-sm">{s}</div>""",
    "hashed classes": """<div id=root><div class=css-1q2w>{L}</div><div class=css-9z8y><div class=css-3e4r><h1>{T}</h1>
    </div><div class=css-5t6y><p>{P}<p>{P}<h3>{T}</h3><p>{P}</div></div><div class=css-7u8i>{L}<p>{s}</div></div>""",
    "server form": """<form id=aspnetForm><table><tr><td colspan=2>{L}<tr><td class=leftMenu>{L}<td id=ctl00_Body>
    <h2>{T}</h2><p>{P}<p>{P}<p>{S}<tr><td colspan=2 class=copyright>{s}</table></form>""",
    "journal": """<header>{L}</header><div class=with-sidebar><article><h1>{T}</h1><section class=abstract><h2>{T}</h2>
    <p>{P}</section><section id=sec-related><h2>{T}</h2><p>{P}<p>{P}</section><section class=discussion><h2>{T}</h2>
    <p>{P}<p>{P}<p>{P}</section></article><div class=sidebar><h3>{t}</h3><p>{p}</div></div>""",
    "recipe": """<nav>{L}</nav><div class="recipe tag-cookies"><h1>{T}</h1><p>{P}<div class=ingredients><h2>{T}</h2>
    <ul><li>{S}<li>{S}<li>{S}</ul></div><div class=steps><h2>{T}</h2><ol><li>{P}<li>{P}</ol></div></div>
    <div class=reviews><h2>{t}</h2><div><b>{t}</b><p>{p}</div><div><b>{t}</b><p>{p}</div></div>""",
    "French site": """<div id=entete>{L}</div><div id=contenu><h1>{T}</h1><div class=chapo><p>{P}</div><div class=texte>
    <p>{P}<p>{P}</div><div id=commentaires><p>{p}<p>{p}</div></div><div id=pied>{s}{L}</div>""",
    "German site": """<div id=kopf>{L}</div><div id=inhalt><h2>{T}</h2><p>{P}<div class=werbung><p>{p}</div><p>{P}
    <p>{P}</div><div id=rechts><h3>{t}</h3><p>{p}</div><div id=fuss><p>{s}</div>""",
    "page builder": """<header>{L}</header><div class=builder><section class=builder-section><div class=builder-widget>
    <h1>{T}</h1></div><div class="builder-widget builder-widget-text"><p>{P}<p>{P}<p>{P}</div></section></div>
    <footer><div class=builder-widget><p>{p}</div></footer>""",
    "plain page": """{L}<hr><h1>{T}</h1><p>{P}<p>{P}<h2>{T}</h2><dl><dt>{S}<dd>{P}</dl><hr>{L}""",
    "short notice": """<div class=topbar>{s}</div><div class="layout no-sidebar"><article><h2>{T}</h2><p>{P}</article>
    </div><div class=cookie-law><p>{p}<p>{p}</div>""",
    "letter by mail": """<div class=main-menu>{L}</div><article class="newsletter-post post"><h1>{T}</h1>
    <div class="body markup"><p>{P}<div class=subscription-widget><p>{p}<form>{s}</form></div><p>{P}<p>{P}</div>
    </article><div id=discussion><h4>{t}</h4><div class=comment-list><p>{p}<p>{p}</div></div>""",
}
HELD_OUT_LAYOUTS = {
    "portal regions": """<div class=dialog-off-canvas-main-canvas><header role=banner>{L}</header><main role=main>
    <div class="region region-content"><div class=block-page-title><h1>{T}</h1></div><article class=node>
    <div class=field--name-body><p>{P}<p>{P}<h2>{T}</h2><p>{P}</div></article></div>
    <aside class=layout-sidebar-first><p>{p}</aside></main><footer role=contentinfo><p>{s}</footer></div>""",
    "grid starter": """<nav class="navbar navbar-dark">{L}</nav><div class=container><div class=row><div class=col-lg-8>
    <h1 class=mt-4>{T}</h1><hr><p class=lead>{P}<p>{P}<blockquote><p>{S}</blockquote><p>{P}<div class="card my-4">
    <h5 class=card-header>{t}</h5><form>{s}</form></div></div><div class=col-md-4><div class=card><h5>{t}</h5>
    <div class=card-body>{p}</div></div></div></div></div><footer class=py-5><p>{s}</footer>""",
    "public service": """<div class=gov-cookie-banner><h2>{t}</h2><p>{p}</div><header>{L}</header>
    <div class=gov-breadcrumbs>{L}</div><main id=content><div class=gov-grid-row><div class=two-thirds><h1>{T}</h1>
    <div class=speak><p>{P}<h2 id=search-the-register>{T}</h2><p>{P}<ul><li>{S}<li>{S}</ul></div></div>
    <div class=one-third><h2>{t}</h2>{L}</div></div></main><div class=feedback><h2>{t}</h2><p>{s}</div>""",
    "magazine cards": """<header class=site-head>{L}</header><main><article class="post featured"><header>
    <h1>{T}</h1><p class=excerpt>{P}</header><section class=canvas><p>{P}<figure><figcaption>{S}</figcaption></figure>
    <p>{P}</section></article></main><div class=read-more-wrap><article class=post-card><h2>{t}</h2><p>{p}</article>
    <article class=post-card><h2>{t}</h2><p>{p}</article></div>""",
    "readme": """<div class=AppHeader>{L}</div><main><div class=Layout><div class=Layout-main><div class=files>{L}</div>
    <article class="markdown-body entry-content"><h1>{T}</h1><p>{P}<pre>{S}</pre><h2>{T}</h2><table><tr><td>{S}<td>{S}
    </table><p>{P}</article></div><div class=Layout-sidebar><h2>{t}</h2><p>{p}</div></div></main>""",
    "press release": """<div id=wrap><div id=top><h1>{t}</h1>{L}</div><div id=left>{L}</div><div id=middle><h2>{T}</h2>
    <h3>{T}</h3><p>{P}<p>{P}<p>{P}</div><div id=right><h3>{t}</h3>{L}<p>{s}</div><div id=bottom>{s}</div></div>""",
    "Spanish daily": """<div class=cabecera>{L}</div><div class=noticia><h1 class=titular>{T}</h1><div class=cuerpo>
    <p>{P}<div class=publicidad>{s}</div><p>{P}<p>{P}</div><div class=relacionadas><h3>{t}</h3>{L}</div></div>
    <div class=comentarios><div class=comentario><p>{p}</div></div><div class=pie>{s}</div>""",
    "Polish portal": """<div id=naglowek>{L}</div><article><h1>{T}</h1><p class=lead>{P}<p>{P}<p>{P}
    <section class=komentarze><h2>{t}</h2><p>{p}<p>{p}</section></article><div id=stopka><p>{s}</div>""",
    "block names": """<div class="page page--with-sidebar"><div class=page__header>{L}</div><div class=story>
    <div class=story__head><h1>{T}</h1></div><div class=story__body><p>{P}<div class=story__promo><p>{p}</div><p>{P}
    <p>{P}</div><div class=story__share>{L}</div></div><div class=page__rail><p>{p}</div></div>""",
    "help centre": """<header>{L}<form role=search>{s}</form></header><main><div class=article-container>
    <section class=article-sidebar>{L}</section><article><header><h1>{T}</h1></header><div class=article-body><p>{P}
    <div class="alert alert-info"><p>{P}</div><ol><li>{S}<li>{S}</ol><p>{P}</div><footer><p>{s}</footer>
    <section class=article-relatives><h2>{t}</h2>{L}</section></article></div></main>""",
    "old tables": """<center><table><tr><td><font size=5>{t}</font><tr><td><table><tr><td width=120>{L}<td>
    <b>{T}</b><br><br>{P}<br><br>{P}<br><br>{P}</table><tr><td><font size=1>{s}</font></table></center>""",
    "live report": """<nav>{L}</nav><main><h1>{T}</h1><div class=summary><p>{P}</div><div class=updates>
    <article><h2>{T}</h2><p>{P}</article><article><h2>{T}</h2><p>{P}</article><article><h2>{T}</h2><p>{P}</article>
    </div></main><footer>{L}</footer>""",
    "privacy page": """<div class=navigation>{L}</div><div class=legal><h1>{T}</h1><p>{P}<h2 id=cookies>{T}</h2><p>{P}
    <h2 id=advertising>{T}</h2><p>{P}<h2 id=sharing>{T}</h2><p>{P}</div><div class=site-footer><p>{s}</div>""",
    "author box": """<header>{L}</header><div class=content-sidebar-wrap><main class=content><article class=entry>
    <h1>{T}</h1><div class=entry-content><p>{P}<p>{P}</div></article><section class=author-box><h4>{t}</h4><p>{p}
    </section><div id=respond><h3>{t}</h3><form><p>{s}</form></div></main><aside><p>{p}</aside></div>""",
}


@pytest.fixture(scope="module")
def weights(spark):
    return fit_block_classifier(read_table(spark, data_dir("sf0.01"), "pages"))


def filled(page: str) -> tuple[str, set[str]]:
    """Fill the template's placeholders with synthetic text and return the HTML and its expected article blocks."""
    seeds, article_blocks = count(len(page)), set()

    def fill_placeholder(match: re.Match) -> str:
        kind, seed = match[1], next(seeds)
        if kind == "L":
            return "<ul>" + f"<li><a href=/>{generate_text(seed, 2)}</a>" * 4 + "</ul>"
        text = {
            "t": generate_text(seed, 3),
            "s": generate_text(seed, 5),
            "p": f"{generate_text(seed, 20 + seed * 17 % 50)}.",
        }[kind.lower()]
        article_blocks.update([text] * kind.isupper())
        return text

    return re.sub(r"\{(\w)\}", fill_placeholder, page), article_blocks


def get_extracted_and_expected_blocks(
    spark, layouts: dict, weights: dict
) -> tuple[list[set], list[set]]:
    sources, expected_blocks = zip(*map(filled, layouts.values()))
    pages_df = table(
        spark,
        "page_id long, url string, html string",
        list(zip(count(), layouts, sources)),
    )
    extracted_rows = extract_main_text(pages_df, weights).orderBy("page_id").collect()
    return [set(row.text.split("\n\n")) for row in extracted_rows], list(
        expected_blocks
    )


def test_extracts_all_article_blocks_from_known_layouts(spark, weights):
    extracted_blocks, expected_blocks = get_extracted_and_expected_blocks(
        spark, KNOWN_LAYOUTS, weights
    )
    assert all(map(set.issuperset, extracted_blocks, expected_blocks))
    # Known false positive: only a German class name distinguishes this page's advert from an article paragraph.
    assert [
        name
        for name, actual, expected in zip(
            KNOWN_LAYOUTS, extracted_blocks, expected_blocks
        )
        if actual != expected
    ] == ["German site"]


def test_character_level_precision_and_recall_on_held_out_layouts(spark, weights):
    extracted_blocks, expected_blocks = get_extracted_and_expected_blocks(
        spark, HELD_OUT_LAYOUTS, weights
    )
    correct_chars, extracted_chars, expected_chars = (
        sum(len(block) for page in pages for block in page)
        for pages in (
            map(set.intersection, extracted_blocks, expected_blocks),
            extracted_blocks,
            expected_blocks,
        )
    )
    assert (
        correct_chars / extracted_chars > 0.9 and correct_chars / expected_chars > 0.9
    )
