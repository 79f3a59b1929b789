"""Main text of pages: stored pages against their marked article, and made-up page layouts."""

import html
import os
import re

import pytest

from landfall.llm.page_text import article_text, learn_weights, page_articles


@pytest.fixture(scope="module")
def source():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def weights(spark, source):
    return learn_weights(spark.read.parquet(f"{source}/pages.parquet"))


def test_stored_pages_give_their_article(spark, source):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{source}/pages.parquet").collect()}
    rows = page_articles(spark, source).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*)</article>", pages[r["page_id"]] or "<article></article>", re.S)[1]
        blocks = [" ".join(html.unescape(b.replace("<b>", "")).split()) for b in re.split(r"</?p>|<br>|</?h1>", article)]
        assert r["text"] == "\n".join(filter(None, blocks)) and r["n_chars"] == len(r["text"])


BODY = "<h1>A title</h1><p>Some  words &amp; more\n words.</p><p>Ly.</p><ul><li>first<li>second</ul><p>The <a href='x'>linked</a> <b>end</b>.</p>"
TEXT = "A title\nSome words & more words.\nLy.\nfirst\nsecond\nThe linked end."
MENU = "<nav><ul><li><a href=/>Home</a><li><a href=/a>Away</a></ul></nav>"


@pytest.mark.parametrize("known", [True, False])
@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>T</title></head><body>{MENU}<article>{BODY}</article><footer>&copy; us</footer>",
        f"<body><header><h1>Site</h1><p>We write a lot of words here.</p></header><div id=content>{BODY}</div><aside><p>More to read</p></aside>",
        f"<main>{BODY}<form><p>Write to us with this form today</p></form></main><script>if (a < b) document.write('<p>no</p>')</script>",
        f"<div class='main-menu'><p>Home of words</p></div>{BODY}<section class=\"comments\"><p>I liked all of this very much.</p></section>",
        f"<article><div class=notice>We use cookies, do you mind?</div>{BODY}<!-- <p>gone</p> --></article><div class='ad'>Buy <p>two</p></div>",
        f"<style>p {{}}</style><div><div>{BODY}</div></div><ul><li><a href=/1>Older things</a><li><a href=/2>Newer things</a></ul>",
    ],
)
def test_page_layouts(weights, page, known):
    assert article_text(page, weights if known else {}) == TEXT


@pytest.mark.parametrize("known", [True, False])
@pytest.mark.parametrize(
    "page",
    [
        f"<body><form id=aspnetForm action='/'>{MENU}<div id=content>{BODY}</div><footer>&copy; us</footer></form>",
        f"<body><div class='site has-sidebar'>{MENU}<article>{BODY}</article><div class='sidebar'><p>More to read</p></div></div>",
        f"<body><div class='no-sidebar'>{BODY}</div>",
        f"<body><div class='sidebar'><main>{BODY}</main></div><div><a href='/'>All the other pages of this site that we have</a></div>",
        f"<article>{BODY}</article><section class=comments>{'<article class=comment><p>I liked it very much.</p></article>' * 50}</section>",
        f"<article>{BODY.replace('<ul>', '<div class=ad>Buy two</div><ul>')}</article>",
    ],
)
def test_wrappers_do_not_hide_the_text(weights, page, known):
    assert article_text(page, weights if known else {}) == TEXT


@pytest.mark.parametrize("known", [True, False])
def test_parts_named_like_furniture_stay(weights, known):
    known = weights if known else {}
    parts = "<section id='discussion'><h2>Discussion</h2><p>We talk about it.</p></section><h2 id='related-work'>Related work</h2><p>Others did too.</p>"
    assert article_text(f"<article>{BODY}{parts}</article>", known) == f"{TEXT}\nDiscussion\nWe talk about it.\nRelated work\nOthers did too."
    titled = f"<div class=post><header class='entry-header'><h1>The title above</h1></header>{BODY}</div>"
    assert article_text(titled, known) == f"The title above\n{TEXT}"


@pytest.mark.parametrize("known", [True, False])
@pytest.mark.parametrize(
    "part",
    [
        "<form class=signup><p>Get our letter</p><input name=a> Enter your email</form>", "<div class=notice><p>Mind this.</p></div>",
        "<div class=sidebar><h3>Top stories</h3><p>One more</p></div>", "<div class=ads>Buy two</div>",
        "<section class=comments><h2>Comments</h2><p>I liked it.</p></section>",
    ],
)
def test_furniture_inside_the_text_is_left_out(weights, part, known):
    page = f"The Daily Site<article>{BODY}{part}{BODY}</article>All rights reserved 2020"
    assert article_text(page, weights if known else {}) == f"{TEXT}\n{TEXT}"


@pytest.mark.parametrize("known", [True, False])
@pytest.mark.parametrize("start", ["<body>", "<div>", "<header><p>Site</p></header>", ""])
def test_head_without_closing_tag(weights, start, known):
    page = f"<html><head><meta charset=utf-8><title>T</title><link href=x>\n{start}{BODY}"
    assert article_text(page, weights if known else {}) == TEXT


def test_odd_pages(weights):
    assert article_text(None, weights) == article_text("", weights) == article_text("<p></p><!-- open", weights) == ""
    assert article_text("only  plain text", weights) == "only plain text"
    assert article_text("a < b & c", {}) == "a < b & c"
    assert article_text("<p title='x>y' class=>kept", {}) == "kept"
    assert article_text("<p>w</p>" * 50_000, weights) == "\n".join("w" * 50_000)
    assert article_text("<b>" * 50_000 + "deep", weights) == "deep"
    assert article_text("<" * 100_000, {}) == "<" * 100_000
