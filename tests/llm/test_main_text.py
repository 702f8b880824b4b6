"""Main text of pages made up for the test, with the article known."""

import time

import pytest

from mercurio.llm.main_text import extract_main_text, main_text

LONG = "A sentence of the article that is long enough to be told from a menu. " * 3


def page(article: str, before: str = "", after: str = "") -> str:
    return (f"<!DOCTYPE html><html><head><title>T</title><style>p{{x:1}}</style><script>var a='</p><p>no';</script></head>"
            f"<body><nav><ul><li><a href=/a>Home</a><li><a href=/b>More</a></ul></nav>{before}{article}{after}"
            f"<footer>&copy; site</footer></body></html>")


@pytest.mark.parametrize("html, text", [
    (page(f"<article><h1>Title &amp; more</h1><p>{LONG}</p><p>Short.</p><p>a\n  <b>b</b>&nbsp;c</p></article>"),
     f"Title & more\n{LONG.strip()}\nShort.\na b c"),
    (page(f"<article><h1>T</h1><p><b>One.<br><p>Two.</p><p>{LONG}</p></article>", '<div class="ad">Buy now, it is cheap.</div>'),
     f"T\nOne.\nTwo.\n{LONG.strip()}"),
    (page(f"<div id=content><h2>H</h2><p>{LONG}<p>{LONG}</div>", '<div class="cookie-notice">We use cookies.</div>',
          f'<div class="comments"><p>{LONG}</p></div><aside><p>{LONG}</p></aside><form><p>{LONG}</p></form>'),
     f"H\n{LONG.strip()}\n{LONG.strip()}"),
    (page("<article><p>Tiny.</p></article>"), "Tiny."),
    (page(f"<article><h1>T</h1><p>Lead.</p><div><p>{LONG}</p><p>{LONG}</p></div><p>End.</p></article>", "<div><a href=/c>Other</a></div>"),
     f"T\nLead.\n{LONG.strip()}\n{LONG.strip()}\nEnd."),
    (page(f"<div><h1>T</h1><p>Lead.</p><ul><li>{LONG}<li>{LONG}</ul></div>", "<div><a href=/c>Other</a></div>"),
     f"T\nLead.\n{LONG.strip()}\n{LONG.strip()}"),
    (page(f'<div class="with-sidebar"><article><p>{LONG}</p></article><div class="sidebar"><p>Other.</p></div></div>'), LONG.strip()),
    (page(f'<div id="no-sidebar"><div><h1>T</h1><p>{LONG}</p></div><div class="comments"><p>Nice.</p></div></div>'), f"T\n{LONG.strip()}"),
    (page(f"<article><p>{LONG}</p></article>", after=f'<div class="comments">{f"<article><p>{LONG}</p></article>" * 5}</div>'), LONG.strip()),
    (f"<html><head><title>T</title><meta charset=utf-8><body><div><h1>T</h1><p>{LONG}</p></div>", f"T\n{LONG.strip()}"),
    (page(f'<article><header><h1>T</h1></header><p>{LONG}</p><h2 id="social-impact">Social impact</h2><p>{LONG}</p>'
          f'<section id="search-algorithms"><h2>Search algorithms</h2><p>{LONG}</p></section><div id="share"><p>Share</p></div></article>'),
     f"T\n{LONG.strip()}\nSocial impact\n{LONG.strip()}\nSearch algorithms\n{LONG.strip()}"),
    (f"<body><article><header><h1>T</h1><p>{LONG}</p></article><nav>Menu</nav><div class=comments>Nice.</div>", f"T\n{LONG.strip()}"),
    (None, ""), ("", ""), ("<p>", ""), ("plain text", "plain text"), (page(""), ""),
])
def test_article_is_whole_and_alone(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("tag", ["<div>", "<div class=ad>", "<b>", "<section id=search>x"])
def test_deep_pages_take_linear_time(tag):
    started = time.process_time()
    main_text(tag * 1_000 + f"<p>{LONG}</p>")
    short = time.process_time() - started
    main_text(tag * 20_000 + f"<p>{LONG}</p>")
    assert time.process_time() - started - short < 80 * short + 0.5


def test_table_keeps_every_page(spark):
    rows = [("t", None, 1, "u"), ("t", page(f"<p>{LONG}</p>" * 2000), 2, None), ("t", "<p>a</p>", 3, "u"), ("t", "<p>a</p>", 3, "u")]
    df = spark.createDataFrame(rows, "text string, html string, page_id long, url string")
    got = extract_main_text(df).orderBy("page_id").collect()
    assert [(r.page_id, r.text[:3]) for r in got] == [(1, ""), (2, "A s"), (3, "a"), (3, "a")]
    assert got[1].text.count("\n") == 1999
    assert extract_main_text(df.limit(0)).collect() == []
