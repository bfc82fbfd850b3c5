"""Main text of made-up pages whose article is known."""

from __future__ import annotations

import random
from html import escape

import pytest

from tickerflow.llm.main_text import extract_main_text, main_text

ARTICLE = ["A title", "First, a paragraph with some words, and commas.", "Tom & <Jerry> said “é”.", "Short."]
FURNITURE = [
    "<nav><ul><li><a href='/a'>Home</a><li><a href='/b'>News, sport, weather</a></ul></nav>",
    "<header><h2>The site</h2></header>",
    "<div class='site-header'><p>The site, since 1999, for everyone who likes long lines of text.</p></div>",
    "<div id=cookieNotice><p>We use cookies, and more cookies, for this, that and other things.</p></div>",
    "<aside><p>Read this, that, and those other stories, all of which are long enough.</p></aside>",
    "<div class=ad>Buy this, now!</div>",
    "<form><p>Your name, please</p><input name=a><button>Send</button></form>",
    "<script>var t = '</p><p>a, b, c, d, e';</script><style>p{margin:0}</style><!-- <p>no, no, no</p> -->",
    "<section class='comments'><article class=comment><p>I, for one, think that this is wrong, very wrong.</p></article></section>",
    "<footer>&copy; 2015, all rights reserved</footer>",
]


def page(article, before, after, wrapper="article"):
    title, *paragraphs = (escape(p) for p in article)
    body = f"<h1>{title}</h1>" + "".join(f"\n<p>{p.replace(' ', ' <b> ', 1)}" for p in paragraphs)
    return f"<!DOCTYPE html><html><head><title>No</title></head><body>{before}<{wrapper}>{body}</{wrapper}>{after}</body></html>"


@pytest.mark.parametrize("wrapper", ["article", "main", "div", "section"])
def test_article_without_furniture(wrapper):
    rng = random.Random(7)
    for _ in range(20):
        parts = rng.sample(FURNITURE, len(FURNITURE))
        cut = rng.randrange(len(parts))
        assert main_text(page(ARTICLE, "".join(parts[:cut]), "".join(parts[cut:]), wrapper)) == "\n\n".join(ARTICLE)


def test_container_is_found_by_points_alone():
    links = "".join(f"<a href='/{i}'>Another story, number {i}, with a long title</a> " for i in range(20))
    text = ["One, two, three and four, " * 6 + "end."] * 3
    html = f"<body><div>{links}</div><div><div>{''.join(f'<p>{t}</p>' for t in text)}</div><div><p>{text[0]}</div></div><div>Bye</div>"
    assert main_text(html) == "\n\n".join([*text, text[0]])


def test_white_space_references_and_broken_markup():
    assert main_text("<p>a\n\t b&nbsp;c<br>d&#33;&amp;lt; <i>e</i>f") == "a b c d!&lt; ef"
    assert main_text("<article><p>one</b></span></td><p>two</div></article></article><footer>no") == "one\n\ntwo"
    assert main_text("<div class=widget><p>All there is.</div>") == "All there is."
    assert main_text("a < b") == "a < b"
    assert main_text("<ul><li>x<li>y</ul>") == "x\n\ny"


def test_every_row_comes_back(spark):
    long = " ".join(["word,"] * 200_000)
    rows = [(1, "u", "<p>a</p>", "x"), (1, "u", "<p>a</p>", "x"), (None, None, None, "x"), (2, "", "", "x"), (3, "v", f"<p>{long}", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((tuple(r) for r in extract_main_text(pages).collect()), key=str)
    assert got == sorted([(1, "u", "a", 1)] * 2 + [(None, None, "", 0), (2, "", "", 0), (3, "v", long, len(long))], key=str)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_deep_nesting_takes_no_longer_per_tag():
    assert main_text("<div>" * 50_000 + "deep") == "deep"
