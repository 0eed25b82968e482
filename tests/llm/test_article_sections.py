"""Which sections of an article stay; the pages are made up for the test."""

import pytest

from tripline.llm.main_text import extract_text, main_text

PROSE = "This paragraph has some words, commas, and more words, so that it reads like prose of an article."
FIRST = f"<p>First. {PROSE}</p><p>Second. {PROSE}</p>"


@pytest.mark.parametrize("part,text", [
    (f"<section id='notice-period'><h2>Notice period</h2><p>{PROSE}</p></section>", f"Notice period\n{PROSE}"),
    ("<h2 id='related-work'>Related work</h2>", "Related work"),
    ("<h2 id='social-history'>Social history</h2>", "Social history"),
])
def test_titles_in_ids_drop_nothing(part, text):
    assert text in main_text(f"<body><article>{FIRST}{part}<p>{PROSE}</p></article></body>")


@pytest.mark.parametrize("part", [
    f"<div id='comments'><h2>Comments</h2><p>Gone. {PROSE}</p></div>",
    f"<section id='reader-comments'><p>Gone. {PROSE}</p></section>",
    f"<div class='newsletter'><p>Gone. {PROSE}</p></div>",
    f"<div id='promo-box'><p>Gone. {PROSE}</p></div>",
    "<section id='related-stories'><h2>Gone</h2><ul><li><a href=x>Gone one, a story of some length</a></li></ul></section>",
    f"<aside><h2 id='related-work'>Gone</h2><p>{PROSE}</p></aside>",
    "<nav><h2>Gone</h2></nav>",
])
def test_foreign_parts_still_go(part):
    text = main_text(f"<body><article>{FIRST}{part}<p>Last. {PROSE}</p></article></body>")
    assert "Gone" not in text and text.startswith("First.") and "Last." in text


def test_title_beside_the_article():
    page = f"<body><header><h1>Site</h1></header><main><div><h1>The <i>title</i></h1></div><article>{FIRST}</article></main></body>"
    assert main_text(page).startswith("The title\nFirst.")
    own = page.replace("<article>", "<article><h1>Own title</h1>")
    assert main_text(own).startswith("Own title\nFirst.")
    assert main_text(f"<body><header><h1>Site</h1></header><article>{FIRST}</article></body>").startswith("First.")


def test_introduction_in_a_header_and_teasers_go():
    page = f"<body><article><header><h1>Title</h1><p>An introduction, by somebody.</p></header>{FIRST * 4}</article><article><p>A teaser.</p></article></body>"
    assert main_text(page).split("\n")[:2] == ["Title", f"First. {PROSE}"] and "teaser" not in main_text(page)


def test_null_repeated_and_no_pages(spark):
    schema = "page_id long, html string, text string"
    rows = [(1, f"<p>{PROSE}", "x"), (1, f"<p>{PROSE}", "x"), (None, None, None), (2, "", "")]
    got = extract_text(spark.createDataFrame(rows, schema))
    assert got.columns == ["page_id", "text", "n_chars"]
    assert sorted((r.page_id or 0, r.text) for r in got.collect()) == [(0, ""), (1, PROSE), (1, PROSE), (2, "")]
    assert extract_text(spark.createDataFrame([], schema)).count() == 0
