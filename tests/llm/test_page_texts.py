"""Page texts on layouts that are easily misread.  All pages are made up for the tests."""

from __future__ import annotations

import random

import pytest

from zonecast.llm import html_text

DRAW = random.Random(9)


def prose(n: int) -> str:
    return " ".join("".join(DRAW.choices("abcdefg", k=DRAW.randint(2, 6))) for _ in range(n))


@pytest.fixture()
def texts(spark):
    def extract(pages: list[tuple]) -> dict:
        rows = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' AS host", "1 AS low")
        return {r.page_id: r.text for r in html_text.extract_text(rows).collect()}

    return extract


@pytest.mark.parametrize("html,expected", [
    ('<body class="single comments-open"><article><p>one</p></article></body>', "one"),
    ('<body class="no-sidebar"><p>one</p><p>two</p></body>', "one\n\ntwo"),
    ('<header>site</header><form action="/"><h1>title</h1><p>a longer text</p></form>', "title\n\na longer text"),
    ("<p>some text here</p><form><p>send</p></form>", "some text here"),
    ('<article><p>one <svg class="i"/> two</p><title-card>three</title-card><p>four</p></article>', "one two\n\nthree\n\nfour"),
    ("<article><svg><text>drawn</text></svg><p>one</p></article>", "one"),
    ("", ""), (None, ""), ("<nav>menu</nav>", ""),
])
def test_single_pages(texts, html, expected):
    assert texts([(1, "http://a.example/1", html)]) == {1: expected}


def page(*blocks: str) -> str:
    return "<div>" + "".join(f"<p>{b}</p>" for b in blocks) + "</div>"


def test_text_that_stands_on_every_page_of_a_host_goes(texts):
    articles = {i: [prose(20) for _ in range(1 + i % 4)] for i in range(200)}
    pages = [(i, f"http://a.example/{i}", page(*blocks, "Read more on our site.")) for i, blocks in articles.items()]
    # Elsewhere the same line is part of an article, once.
    pages.append((1000, "http://b.example/", page(prose(9), "Read more on our site.")))
    found = texts(pages)
    assert found.pop(1000).endswith("\n\nRead more on our site.")
    assert found == {i: "\n\n".join(blocks) for i, blocks in articles.items()}


def test_copies_of_a_page_keep_their_text(texts):
    blocks = [prose(20) for _ in range(4)]
    pages = [(i, "http://a.example/", page(*blocks[:3], blocks[3] if i % 2 else prose(5))) for i in range(30)]
    assert all(text.startswith("\n\n".join(blocks[:3])) for text in texts(pages).values())


def test_places_that_only_some_pages_have_become_optional():
    one = [("a^", 1, 1, 1), ("b^", 5, 5, 1), ("c^", 7, 7, 1)]
    other = [("a^", 1, 1, 1), ("c^", 3, 3, 1), ("d^", 2, 2, 1)]
    assert html_text.align(one, other) == [("a^", 1, 1, 2), ("b^", 5, 5, 1), ("c^", 3, 7, 2), ("d^", 2, 2, 1)]


def test_no_pages(texts):
    assert texts([]) == {}


def block(name: int, text: str) -> str:
    """A block whose class no other number has; digits would be ignored."""
    return f'<div class="own-{str(name).translate(str.maketrans("0123456789", "qrstuvwxyz"))}">{text}</div>'


def test_rare_fixed_text_is_found_on_a_host_with_very_many_places(texts):
    articles = {i: [prose(3) for _ in range(300)] for i in range(40)}
    fixed = '<div class="end">Read more on our site.</div>'
    pages = [
        (i, f"http://a.example/{i}", "".join(block(1000 * i + n, b) for n, b in enumerate(blocks)) + (fixed if i % 5 == 0 else ""))
        for i, blocks in articles.items()
    ]
    assert texts(pages) == {i: "\n\n".join(blocks) for i, blocks in articles.items()}


def test_a_host_may_have_very_many_fixed_texts(texts):
    articles = {i: prose(1500) for i in range(12)}
    fixed = "".join(block(n, "abc") for n in range(1200))
    pages = [(i, f"http://a.example/{i}", f"<p>{article}</p>{fixed}") for i, article in articles.items()]
    assert texts(pages) == articles
