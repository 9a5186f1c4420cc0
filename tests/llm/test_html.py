"""Main text of invented pages, and the cut against an enumeration of all labellings."""

from __future__ import annotations

import random
from itertools import product

import pytest

from moodscope.llm.html import extracted_pages, minimum_cut, page_blocks

ARTICLE = ["A day at the lake", "We left at dawn & walked for hours, until the path ended.", "Short.", "Then it rained; nobody had a coat, and so we went home early."]


def page(i, wrap="article", extra=""):
    return f"""<!DOCTYPE html><html><head><title>Site {i}</title><script>if (a<b) {{ x = "<p>no</p>" }}</script></head><body class="single">
<header><a href="/">Home</a></header><nav><ul><li><a href=1>News</a><li><a href=2>Sport &amp; more</a></ul></nav>
<div class="cookie-notice">We use cookies. Accept all of them, please, to go on reading this site.</div>
<div id="sidebar"><h3>Popular</h3><ul><li><a href=3>Ten things you won't believe</a></li></ul></div>
<{wrap}><h1>{ARTICLE[0]}</h1><p>We left at&nbsp;dawn &amp; <b>walked</b>
 for hours,<br>until the path ended.<p>Short.</p><aside>Advert: buy a tent today, for it rains often.</aside>
<div class="ad-box">Buy coats here, all sizes.</div><p>Then it rained; nobody had a <a href=4>coat</a>, and so we went home early.{extra}</{wrap.split()[0]}>
<section class="comments"><h2>Comments</h2><article class="comment"><p>I was there too, and it was lovely weather that day.</p></article></section>
<form><label>Mail</label><input name=m><button>Subscribe</button></form><footer>&copy; 2020 Site. All rights reserved.</footer></body></html>"""


def test_main_text(spark):
    rows = [(i, f"u{i}", page(i), 1) for i in range(30)]
    rows += [(100, "u", page(1, 'div class="post-content"'), 1), (101, None, None, 1), (102, "", "", 1), (103, "u", "<<>< a <b", 1)]
    rows += [(104, "u", page(2, extra="<p>And more was said, on and on." * 5000), 1), (0, "u0", page(0), 1), (None, "u", "<nav>x</nav>", 1)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = extracted_pages(table).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    texts = {r.page_id: r.text for r in found}
    for i in (*range(30), 100):
        assert texts[i].split("\n\n") == ARTICLE
    assert texts[101] == texts[102] == texts[None] == ""
    assert texts[104].split("\n\n") == ARTICLE + ["And more was said, on and on."] * 5000
    assert extracted_pages(table.limit(0)).count() == 0


# Made-up containers whose names hold words that also mark the parts around an article.
CONTAINERS = [
    f"{tag} {name}"
    for tag in ("div", "section")
    for name in (
        'class="page-widget widget-text"', 'class="social-history"', 'class="has-sidebar content"', 'class="comments-enabled"',
        'id="search-result"', 'class="menu-page"', 'class="form-letters"', 'class="header-below"', 'class="related-to-lakes"',
        'class="no-sidebar"', 'class="promo-free"', 'class="widget"', 'role="main" class="with-navigation"', 'class="cookie-recipes"',
        'class="col-8"', "",
    )
]


def test_articles_in_misleading_containers(spark):
    """Articles with paragraphs of usual length, whatever their container is called."""

    def longer(text):
        for end in ("the path ended", "we went home early"):
            text = text.replace(end, end + " while the wind blew over the hills" * 8)
        return text

    rows = [(1000 + i, "u", longer(page(i))) for i in range(30)]
    rows += [(i, "u", longer(page(i, container))) for i, container in enumerate(CONTAINERS)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extracted_pages(table).collect()}
    assert len(CONTAINERS) >= 30
    wrong = {c: texts[i][:200] for i, c in enumerate(CONTAINERS) if texts[i].split("\n\n") != [longer(t) for t in ARTICLE]}
    assert not wrong


def test_headlines_and_formulas_inside_an_article(spark):
    html = page(1).replace("<h1>", '<header class="entry-header"><h1>').replace("</h1>", "</h1></header>").replace("<h1>", "<h1>", 1)
    html = html.replace("Short.", "Short <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math>.")
    table = spark.createDataFrame([(1, "u", html), *((i, "u", page(i)) for i in range(2, 20))], "page_id long, url string, html string")
    text = extracted_pages(table).where("page_id = 1").first().text
    assert text.split("\n\n") == [ARTICLE[0], ARTICLE[1], "Short x=1.", ARTICLE[3]]


@pytest.mark.parametrize("html", ["<p>a<p>b</p></p>c", "a</div></p><li>b<li>c", "<table><tr><td>a<td>b<tr><td>c</table>", "<!-- x --><b>a</b><!p>\n\n<hr>b<h2>c"])
def test_blocks_of_careless_markup(html):
    assert [b.text for b in page_blocks(html)] == ["a", "b", "c"]


def test_cut_is_minimal():
    rng = random.Random(2)
    for _ in range(200):
        n = rng.randint(1, 7)
        odds = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(side):
            terminal = sum(abs(o) for o, s in zip(odds, side, strict=True) if (o > 0) != s)
            return terminal + sum(c for a, b, c in edges if side[a] != side[b])

        assert cost(minimum_cut(odds, edges)) == pytest.approx(min(map(cost, product((False, True), repeat=n))))
