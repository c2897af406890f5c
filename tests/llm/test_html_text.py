"""Main text of web pages: odd markup, places of blocks, and whole tables."""

import pytest

from immolake.llm import html_text
from immolake.llm.labelled_pages import LABELLED_PAGES


@pytest.fixture(scope="module")
def tree(spark):
    return html_text.fit(spark)


def test_tree_fits_its_table(tree):
    for page in LABELLED_PAGES:
        blocks = html_text.page_blocks(page)
        kept = [html_text.is_article(f, tree) for f in html_text.block_features(blocks)]
        assert kept == [b.text.startswith("+") for b in blocks]


@pytest.mark.parametrize("html, text", [
    (None, ""),
    ("", ""),
    ("<article></article>", ""),
    ("<article><p>a &amp; b&nbsp;&#99;\n\t d</p></article>", "a & b c d"),
    ("<article><p>one<br>two<b>three</b><p>four</article>", "one twothree\nfour"),
    ("<body class='with-sidebar'><div class='wrap sidebar'><article><header><h1>T</h1></header>x", "T\nx"),
    ("<article>x<section id=comments><article><p>mine</p></article></section></article>", "x"),
    ("<article>x<script>if (a < b) '<p>no</p>'</script><style>p{}</style><!-- <p>no</p> --></article>", "x"),
    ("<nav><article>teaser</article></nav></div><article>x</article></article><footer>y</footer>", "x"),
])
def test_page(tree, html, text):
    assert html_text.article_text(html, tree) == text


@pytest.mark.parametrize("html, text", [
    ("<article><p class=ad>Buy now<p>The real article<p>goes on</article>", "The real article\ngoes on"),
    ("<article><ul><li class=promo>Buy<li>one<ul><li>two</ul><li>three</ul>end</article>", "one\ntwo\nthree\nend"),
    ("<article><table><tr><td class=ad>Buy<td>one<tr><td>two</table>end</article>", "one\ntwo\nend"),
    ("<article><p class=ad>Buy<table><tr><td><p>x</table>end</article>", "x\nend"),
    ("<div class='layout with-sidebar'><article>x</article><div class=sidebar>y</div></div>", "x"),
    ("<div class='elementor-widget elementor-widget-theme-post-content'><p>x</div><div class=widget>y</div>", "x"),
    ("<article>a<button>Menu<p>b</article>", "a\nb"),
    ("<article>a<select><option>one<option>two<p>b</article>", "a\nb"),
    ("<article>Let <math><mi>x</mi></math> be</article>", "Let x be"),
])
def test_markup_as_browsers_read_it(tree, html, text):
    assert html_text.article_text(html, tree) == text


def test_scripts_without_spaces(tree):
    # A made-up paragraph without spaces between its words.
    body = "\u6e56\u8fb9\u7684\u5c0f\u8def\u4ece\u78e8\u574a\u540e\u9762\u5f00\u59cb\u6cbf\u7740\u5cb8\u8fb9\u8d70\u5927\u7ea6\u4e03\u516c\u91cc\u5927\u90e8\u5206\u5728\u6811\u836b\u4e0b"
    assert html_text.article_text(f"<div><a href=/>\u9996\u9875</a></div><div>{body}</div><div>{body}</div><div><a href=/n>\u4e0b\u9875</a></div>", tree) == f"{body}\n{body}"


def test_many_stray_end_tags(tree):
    html = "<article>" + "<div>a" * 50_000 + "</p></li></td>" * 50_000
    assert len(html_text.article_text(html, tree)) == 99_999


def test_unnamed_containers(tree):
    body = "Words that tell the reader something about the subject of this page and go on for a while."
    page = f"<div><a href=/>Home</a></div><div><a href=/a>All offers</a></div><div>{body}</div><div>{body}</div><div><a href=/b>Next page</a></div>"
    assert html_text.article_text(page, tree) == f"{body}\n{body}"


def test_pages_inside_a_form(tree):
    body = "Words that tell the reader something about the subject of this page and go on for a while."
    menu, foot = "<nav><a href=/>Home</a></nav>", f"<footer>{body}</footer>"
    assert html_text.article_text(f"<body><form id=f>{menu}<article><p>{body}<p>x</article>{foot}</form>", tree) == f"{body}\nx"
    assert html_text.article_text(f"<form><div><a href=/>Home</a></div><div>{body}</div><div>{body}</div></form>", tree) == f"{body}\n{body}"
    assert html_text.article_text(f"<article>{body}</article><form><p>{body}</p></form>", tree) == body
    assert html_text.article_text(f"<form><main>{body}<form><p>{body}</p></form></main></form>", tree) == body


def test_tables(spark):
    pages = spark.createDataFrame([(1, "<article>x</article>", "old"), (1, "<article>x</article>", "old"), (None, None, None)],
                                  "page_id long, html string, text string")
    rows = html_text.extract_text(pages).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, "x"), (1, "x"), (None, "")]
    assert html_text.extract_text(pages.limit(0)).collect() == []


def test_long_page(tree):
    assert len(html_text.article_text("<article>" + "<p>word" * 200_000, tree).split("\n")) == 200_000
