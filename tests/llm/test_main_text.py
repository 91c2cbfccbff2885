"""Main text of web pages. All pages are made up for the test."""

import time

import pytest

from tillcast.llm.main_text import extract_main_text, main_text

LONG, OTHER = "word " * 39 + "word", "text " * 49 + "text"
AROUND = '<body><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice"><p>{0}</p></div>{1}' \
         '<div class="ad">{0}</div><div id="comments"><article>{0}</article></div><footer>{0}</footer>'


@pytest.mark.parametrize("page, text", [
    (AROUND.format(OTHER, "<article><h1>A &amp; B</h1><p>Be.</p></article>"), "A & B\nBe."),
    (AROUND.format(OTHER, f'<div class="post"><h1>Title</h1><p>{LONG}<p>Be.<p>{OTHER}<p>End.</div>'),
     f"Title\n{LONG}\nBe.\n{OTHER}\nEnd."),
    ("<main><article><header><h1>T</h1></header><p>a <span class=ad>buy</span> b<aside>x</aside><p><a href=q>Source</a>"
     "<form>mail<input></form></article></main>", "T\na b\nSource"),
    ("<form><div><article><p>in a form</article></div></form>", "in a form"),
    ('<div class="ad">no end <article><p>one<p>two</article>', "one\ntwo"),
    ('<script>if (a<b) "</p>"</script><title>t</title><p>Hello&nbsp;&#8364;\n wor<b>ld</b><br>next <!-- <p> --> 3 < 4</p>',
     "Hello € world next 3 < 4"),
    ("""<p>a "b> c</p><a title="x>y" href='>'>link</a> and 5 cut &am""", 'a "b> c\nlink and 5 cut &am'),
    ("<nav><a href=/>Home</a></nav>", ""), ("", ""), (None, ""), ("plain\n text", "plain text"),
])
def test_pages(page, text):
    assert main_text(page) == text


def test_hostile_pages_take_linear_time():
    """Unclosed tags, quotes and comments in great numbers."""
    begun = time.monotonic()
    for part in ["<", "<a '", '<a "', "<!--", "<script>", "<div><p>x", "<b>", "<i></b><p>y</p>", "<a =   "]:
        main_text(part * 30_001)
    assert time.monotonic() - begun < 30


def test_whole_tables(spark):
    rows = [(1, "u", f"<article><p>{LONG}</article>", "x"), (1, "u", f"<article><p>{LONG}</article>", "x"),
            (2, None, None, None), (3, "u", "<article>" + f"<p>{OTHER}</p>" * 20_000 + "</article>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((r["page_id"], r["n_chars"]) for r in found.collect()) == [(1, 199), (1, 199), (2, 0), (3, 250 * 20_000 - 1)]
    assert extract_main_text(pages.limit(0)).count() == 0
