"""Main text of invented pages: layouts that mislead, odd markup, and time that grows with length only."""

import re
import time

import pytest

from laneqc.llm import web

TREE = web.trained()
LONG = "Rain fell on the hills all night and by morning the river had come up to the lowest step of the old mill."
SHORT = "They left before the evening bells rang out again."
NAV = '<nav><ul><li><a href="/a">Home</a><li><a href="/b">All news</a></ul></nav>'
LINKS = '<div><a href="/a">Home</a></div><div><a href="/b">All news</a></div>'
BODY = f"<h1>The mill</h1><p>{LONG}</p><p>{SHORT}</p>"
TEXT = f"The mill\n\n{LONG}\n\n{SHORT}"


@pytest.mark.parametrize(("html", "text"), [
    (f"<article><p>{SHORT}</p></article>", SHORT),
    (f"{NAV}<article>{BODY}</article>", TEXT),
    (f"{BODY}<footer><a href='/c'>Contact us</a></footer>", TEXT),
    (f'{LINKS}{BODY}<div class="site-footer"><p>{LONG}</p></div>', TEXT),
    (f'<div class="layout has-sidebar">{NAV}<div>{BODY}</div><div class="sidebar"><p>{LONG}</p></div></div>', TEXT),
    (f'<div class="sidebar-left">{LINKS}{BODY}<div class="comments"><p>{LONG * 9}</p></div></div>', TEXT),
    (f'<div class="post share-enabled">{BODY}</div>', TEXT),
    (f'<form action="/">{NAV}{BODY}<input type="text"><button>Send it to us now</button></form>', TEXT),
    (f'<form id="page"><div class="cookie-notice"><p>{SHORT}</p></div><article>{BODY}</article></form>', TEXT),
    (f'<article>{BODY}</article><section id="comments"><article><h1>Me too</h1><p>{LONG * 5}</p></article></section>', TEXT),
    (f"<article>{BODY}<aside><p>{LONG}</p></aside></article>", TEXT),
    (f'<article>{BODY}</article><div class="ad-slot"><p>{LONG}</p></div><form><p>{LONG}</p></form>', TEXT),
    (f'<p><a href="/x">Unclosed link<p>{LONG}</p>', LONG),
    (f"<title>A page<b></title><svg><path d='M0'/><text>{LONG}</text></svg><p>{LONG}</p><!-- {SHORT} --!><script>'<p>'</script>", LONG),
    (f"<p title='a > b' data-x=\"<p>\">{LONG}</p><p>1 < 2 &amp; 3&nbsp;>&#32;2 in all of the cases we have seen</p", f"{LONG}\n\n1 < 2 & 3 > 2 in all of the cases we have seen"),
    (NAV, ""), (LINKS, ""), ("", ""), ("<", "<"), ("<!--", ""), ("<p>" * 5, ""),
])
def test_main_text_of_pages(html, text):
    assert web.main_text(html, TREE) == text


def test_menu_links_before_the_text_are_left_out():
    assert web.main_text(f"{LINKS}{BODY}", TREE) == TEXT


def test_articles_lose_and_gain_nothing():
    """However long its blocks are, an article's text is the plain text of its element."""
    words = LONG.split()
    for n in (1, 2, 3, 5, 8, 13, 21):
        parts = [" ".join(words[:k]) for k in (n, 1, 21, n, 2)]
        article = "".join(f"<p>{p}</p>" for p in parts)
        html = f"<body>{NAV}<div class='ad'>{LONG}</div><article>{article}</article><footer>{LONG}</footer></body>"
        assert web.main_text(html, TREE) == "\n\n".join(re.findall("<p>(.*?)</p>", article))


@pytest.mark.parametrize("piece", ["<a ", "<a href='", "<!--", "<div class=ad>", "<b>", "</p>", "<script>", "<svg><a>", "< ", "<p", "=\"'", "<a x=", "<ul><li>", "<title"])
def test_a_megabyte_of_open_markup_is_read_at_once(piece):
    web.main_text(piece * (100_000 // len(piece)), TREE)
    start = time.process_time()
    web.main_text(piece * (1_000_000 // len(piece)), TREE)
    assert time.process_time() - start < 5  # quadratic time would take minutes
