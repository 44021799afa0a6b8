"""Main texts of made-up pages: density chooses the text, and class names on wrappers don't hide it."""

from __future__ import annotations

import pytest

from tripline.llm import html_text

PARAGRAPHS = [f"Paragraph {i} of an article that goes on for a good while, with enough words to be dense." for i in range(5)]
ARTICLE = "<h1>News of the day</h1>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
TEXT = " ".join(["News of the day", *PARAGRAPHS])
MENU = "<div class=x1><ul>" + "".join(f"<li><a href=/{i}>Place {i}</a>" for i in range(30)) + "</ul></div>"


@pytest.mark.parametrize("names", ["site has-sidebar", "no-sidebar", "page-with-header", "widget"])
def test_a_wrapper_named_like_boilerplate_keeps_its_article(names):
    page = (
        f"<body><div class='{names}'><nav><a href=x>Home</a></nav><div class=post>{ARTICLE}</div>"
        "<div class=sidebar><p>See also our other pages</p></div></div><footer>Imprint</footer></body>"
    )
    assert html_text.extract(page) == TEXT


def test_a_form_around_the_page_keeps_its_article_and_other_forms_go():
    assert html_text.extract(f"<body><form id=f1><header>Shop</header><div>{ARTICLE}</div></form></body>") == TEXT
    assert html_text.extract(f"<body><div>{ARTICLE}<form><p>Your name, please</p></form></div></body>") == TEXT


def test_comments_and_notices_stay_out_though_longer_than_the_article():
    comments = "<div id=comments><h3>Comments</h3>" + "<div class=comment><p>A reader's long, long and rambling opinion on it.</p></div>" * 40
    page = f"<body><div class=cookie-notice><p>We use cookies for many things.</p></div><div>{ARTICLE}</div>{comments}</div></body>"
    assert html_text.extract(page) == TEXT


def test_density_parts_the_text_from_unnamed_menus(monkeypatch):
    page = f"<body>{MENU}<div class=x2>{ARTICLE}</div>{MENU}</body>"
    assert html_text.extract(page) == TEXT
    monkeypatch.setattr(html_text._Page, "_density", lambda self, at: 0.0)
    assert html_text.extract(page) != TEXT


def test_odd_pages(spark):
    rows = [None, "", " \n ", "no markup at all", "<p>", "<div>" * 3000 + "deep", "<script>x</script>", "</p></div>&amp;&nbsp;&#x41;", f"<body>{ARTICLE}"]
    pages = spark.createDataFrame([(i, "u", h, "t", 1) for i, h in enumerate(rows * 2)], "page_id bigint, url string, html string, text string, out int")
    got = html_text.main_texts(pages)
    assert got.columns == ["page_id", "url", "text"]
    want = ["", "", "", "no markup at all", "", "deep", "", "& A", TEXT] * 2
    assert [r.text for r in got.orderBy("page_id").collect()] == want
    assert html_text.main_texts(pages.limit(0)).count() == 0
