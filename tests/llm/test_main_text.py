import html
import re
import time

from tests.conftest import sf_dir
from tidewatch.llm.main_text import extract_main_text, main_text, main_text_query

LONG = "A sentence of the article that is long enough to stand out from the menus around it, twice over."


def test_boilerplate_goes_and_short_blocks_stay():
    page = f"""<html><head><title>T</title><style>p {{}}</style></head><body><header><h1>Site</h1></header>
      <nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice"><p>{LONG}</p></div>
      <div id="content"><h2>Head &amp; line</h2><p>{LONG}<p>Short.<script>var a = "<p>no</p>";</script>
      <div class="ad"><div>Buy</div>now</div><p>a&nbsp;b<br>c\n d <b>e</b>f</p><form><p>Name</p></form></div>
      <aside>Side</aside><section id="comments"><p>{LONG} {LONG}</p></section><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == f"Head & line\n\n{LONG}\n\nShort.\n\na b c d ef"


def test_article_elements_win_over_their_surroundings():
    page = f"<body><div>Latest</div><article><header><h1>Title</h1></header><p>{LONG}</p></article><div>More</div>"
    assert main_text(page) == f"Title\n\n{LONG}"
    assert main_text("<article><p>Tiny.</p></article>") == "Tiny."


def test_dropped_elements_end_without_their_end_tag():
    assert main_text(f"<html><head><title>T</title><meta charset=x><body><p>{LONG}") == LONG
    assert main_text(f"<head><title>T</title><p>{LONG}") == main_text(f"<head><title>T</title>{LONG}") == LONG
    assert main_text(f'<ul><li class="menu"><ul><li>a<li>b</ul>c<li class="menu">d</ul><p>{LONG}') == LONG
    assert main_text(f'<div><p class="share">Share<p>{LONG}</div><p class="share">Share<div>{LONG}</div>') == f"{LONG}\n\n{LONG}"
    assert main_text(f'<div><span class="ad">Buy</div><table><tr><td class="menu">a<td>{LONG}</table>') == LONG


def test_names_and_teasers_do_not_cost_the_article():
    for name in ("content has-sidebar", "post no-comments", "elementor-widget-text-editor", "sidebar-container"):
        assert main_text(f'<nav>Menu</nav><div class="{name}"><p>{LONG}</p><div class="ad">Buy</div></div>') == LONG
    for name in ("nav-item", "sidebar left", "comments-area", "cookie_notice"):
        assert main_text(f'<div class="{name}"><p>{LONG}</p></div><div><p>{LONG} {LONG}</p></div>') == f"{LONG} {LONG}"
    cards = f"<article><p>{LONG}</p></article>" * 3
    assert f"{LONG} {LONG} {LONG}" in main_text(f"<div><p>{LONG} {LONG} {LONG}</p></div><section>{cards}</section>")


def test_adverts_and_comments_longer_than_the_article_go():
    for name in ("ad", "comments", "sidebar"):
        long_aside = f'<div class="{name}">' + f"<p>{LONG}</p>" * 9 + "</div>"
        assert main_text(f"{long_aside}<article><p>Short.</p></article>{long_aside}") == "Short."
        assert main_text(f"<div><p>{LONG}</p></div>{long_aside}") == LONG
    assert main_text(f'<div class="comments"><article><p>{LONG}</p></article></div><div><p>{LONG} {LONG}</p></div>') == f"{LONG} {LONG}"
    assert main_text(f'<div class="sidebar-container"><article><p>{LONG}</p></article></div><div><p>{LONG}</p></div>') == LONG


def test_broken_markup_is_survived_in_linear_time():
    for broken in ("<![foo[x]]>", "<![CDATA[x]]>", "<!x y>", "<?php x ?>", "<![if !IE]>", "</>", "<!-->", "<!>"):
        assert LONG in main_text(f"{broken}<p>{LONG}</p>{broken}")
    start = time.process_time()
    for piece in ("<a ", "<!-- ", "</", "<![", "<div>", '<div class="ad">', "<p>x", "</div>", "<li>"):
        main_text(piece * 20_000)
    assert time.process_time() - start < 20


def test_odd_pages(spark):
    assert main_text(None) == main_text("") == main_text("<p> </p>") == main_text("<nav>a</nav>") == ""
    assert main_text("plain text &lt; markup") == "plain text < markup"
    assert main_text("<p>unclosed <b>" + "w " * 100_000).count("w") == 100_000
    assert main_text("<!-- <p>no</p> --><p>yes") == "yes"
    pages = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "<p>a", None)], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_main_text(pages).collect()), key=str) == [(1, ""), (1, ""), (None, "a")]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_pages_match_their_article_element(spark):
    """The pages of the test tables hold one article element each."""
    base = sf_dir("sf0.01")
    want = {}
    for r in spark.read.parquet(f"{base}/pages.parquet").collect():
        article = re.search(r"<article>(.*?)</article>", r["html"], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]+>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        want[r["page_id"]] = "\n\n".join(b for b in blocks if b)
    got = main_text_query(spark, base).collect()
    assert {r["page_id"]: r["text"] for r in got} == want
    assert all(r["n_chars"] == len(r["text"]) for r in got)
