"""Main text of pages."""

import pytest

from metricforge.llm.html_extract import extract_pages, main_text

# Made-up pages.
LONG = "It was one of the first days of the year, and they had been out in the cold for more than an hour when the bus came."
MORE = "Das war nicht der erste Tag, an dem sie auf den Bus warten mussten, und es sollte auch nicht der letzte in diesem Jahr sein."

PAGE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style><script>var t = "</p><p>{LONG}</p>";</script></head>
<body class="no-sidebar"><header><h1>My site</h1></header><nav><ul><li><a href="/a">All of the news</a></li></ul></nav>
<div class="ad">Buy one of these now.</div><div id="cookie-banner"><p>{LONG}</p></div>
<main><article class="post category-search"><header><h1>The &amp; title&nbsp;&#8211; 1 &lt; 2</h1></header><p>By Ann.
<p>{LONG}<br>Next   line.<div class="relatedPosts"><p>{MORE}</p></div><h2>Part</h2><p><b>Bold</b> and <a href="x">a link</a>.</p><!-- <p>{LONG}</p> -->
<ul><li>One<li>Two</ul><form><label>{LONG}</label><input></form><p>{MORE}</p><p>End.</p></article></main>
<section id="comments"><article class="comment"><p>{LONG}</p></article></section><aside><p>{MORE}</p></aside><footer>&copy; me</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert main_text(PAGE).split("\n") == ["The & title – 1 < 2", "By Ann.", f"{LONG} Next line.", "Part", "Bold and a link.", "One", "Two", MORE, "End."]


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("  ", ""), ("just text", "just text"), ("<p>a</p><p>b", "a\nb"), ("<p>a<script>x", "a"), ("<p>a<!-- b", "a"),
    ("a < b", "a < b"), ("</p></div>a</b>", "a"), ("<nav>x</nav>", ""),
    ("<div class=ad>Short.</div><article><h1>T</h1><p>A.</p></article><p>c</p>", "T\nA."),  # nothing long on the page
    (f"<div class='with-sidebar'><p>{LONG}</p><p>x</p></div>", f"{LONG}\nx"),               # a name that marks everything is wrong
    (f"<nav><a>m</a></nav><p>x</p><p>{LONG}</p><div class=ad>y</div><p>z</p><footer>f</footer>", f"x\n{LONG}\nz"),
    (f"<ul><li><a href=1>{LONG}</a></ul><article><p>{MORE}</article>", MORE),
])
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_every_row_gets_its_text(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, None), (None, "v", "<p>é" * 3, ""), (3, "w", "<div>" * 20_000 + "deep" + "<b" * 50_000, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(((r.page_id or 0, r.url, r.text, r.n_chars) for r in extract_pages(pages).collect()), key=lambda r: r[0])
    assert got == [(0, "v", "é\né\né", 5), (1, "u", main_text(PAGE), len(main_text(PAGE))), (1, "u", main_text(PAGE), len(main_text(PAGE))),
                   (2, None, "", 0), (3, "w", "deep", 4)]
    assert extract_pages(pages.limit(0)).count() == 0
