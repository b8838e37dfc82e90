"""Tests for main text extraction, using synthetic pages that include malformed HTML."""

import html
import re

import pytest

from aidlake.llm import jobs
from aidlake.llm.main_text import extract_main_text, extract_page_text
from tests.llm.support import make_corpus_df, generate_text, read_stored_rows
from tests.support.compare import assert_same_rows

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<p>Short.</p>\n<p>{SECOND}</p><p>End.</p>"
EXPECTED_TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}\nEnd."
MENU_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9))
BOILERPLATE_TEXT = generate_text(3, 200)

PAGES = {
    "no hints at all": f"""<div>Site name</div><div><ul>{MENU_HTML}</ul></div><div>{ARTICLE_HTML}</div>
        <div>{generate_text(4, 20)}</div><div>All rights reserved</div>""",
    "a div for each paragraph": "<div>Site</div><div><div>{}</div></div><div>Bye</div>".format(
        EXPECTED_TEXT.replace("\n", "</div><div>")
    ),
    "the title apart": "<p>Site<div>"
    + ARTICLE_HTML.replace("</h1>", "</h1><div>")
    + "</div></div><p>Bye",
    "sections": "<section>{}</section><p>Bye".format(
        ARTICLE_HTML.replace("\n", "</section><section>")
    ),
    "teasers and nested articles": f"""<article>{generate_text(5, 20)}</article>
        <article>{ARTICLE_HTML}<article>{BOILERPLATE_TEXT}</article></article>""",
    "unmarked comments": f"<div>{ARTICLE_HTML}</div>"
    + f"<div class=x><p>{generate_text(6, 30)}</div>" * 9,
    "table layout": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>Buy now</table>",
    "long comments": f'<div>{ARTICLE_HTML}</div><div id="comments"><div><p>{BOILERPLATE_TEXT}</div>{BOILERPLATE_TEXT}</div>',
    "furniture within the article": f"""<header>{BOILERPLATE_TEXT}</header><article>{ARTICLE_HTML}
        <aside>{BOILERPLATE_TEXT}</aside><form>Your name <input></form><div hidden>x</div></article>""",
    "an advert in between": ARTICLE_HTML.replace(
        "\n", '<div class="inline-ad"><div>Buy</div></div>'
    ),
    "scripts and comments": f"""<head><title>T</title><style>p>a{{}}</style></head>
        <script>a = "</p><p>{BOILERPLATE_TEXT}"</script><!-- <p>{BOILERPLATE_TEXT} -->{ARTICLE_HTML}<script>open""",
    "a form around the page": f'<body class="has-sidebar ads"><form><div>{ARTICLE_HTML}</div></form>',
    "a frame named after its sidebar": f"""<div class="site sidebar-right"><div>{ARTICLE_HTML}</div>
        <div class="sidebar-right">{BOILERPLATE_TEXT}</div></div><p>Bye""",
    "a frame named after its header": f'<div class="header-fixed"><article>{ARTICLE_HTML}</article></div>',
    "an article named after its buttons": f'<article class="share-enabled">{ARTICLE_HTML}</article>',
    "a sidebar with a title": f'<div id="sidebar-left"><h1>More</h1>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}',
    "only teasers are articles": f"<div>{ARTICLE_HTML}</div><article><h2>Next</h2>{generate_text(5, 20)}",
    "the site's name as the title": f"<h1>Site</h1><p>Our motto<article>{ARTICLE_HTML}</article>".replace(
        "<h1>Title</h1>", "<h2>Title</h2>"
    ),
    "a header of the entry": ARTICLE_HTML.replace(
        "<h1>", '<header class="entry-header"><h1>'
    ).replace("</h1>", "</h1></header>"),
    "stray tags": f'</div></p><DIV title="a > b">{ARTICLE_HTML}</b></span></DIV><img src=x',
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_text(name):
    assert extract_page_text(PAGES[name]) == EXPECTED_TEXT


def test_extracts_full_article_around_embedded_menu():
    page = f"<p>Site<div><p>{FIRST}<ul>{MENU_HTML}</ul><table><td>A cell</table><p>End.</div><p>Bye"
    assert extract_page_text(page) == f"{FIRST}\nA cell\nEnd."


@pytest.mark.parametrize("block", ["<p>", ""])
def test_keeps_short_sections_adjacent_to_long_body(block):
    lead = generate_text(7, 70)
    body = generate_text(8, 430)
    end = generate_text(9, 30)
    page = f"""<div>Site name</div><div><ul>{MENU_HTML}</ul></div><div><h1>Title</h1>
        <div class="lead">{block}{lead}</div><div class="text"><p>{body}</div>
        <div class="ending">{block}{end}</div></div>
        <div><ul>{MENU_HTML}</ul></div><div><p>{generate_text(4, 20)}</div>"""
    assert extract_page_text(page) == f"Title\n{lead}\n{body}\n{end}"


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p> a&nbsp;\n<b>b</b>c &lt;p&gt; &amp;amp; &#x1F331; 1 < 2 <a href=x>é</a><br>d &#1"
    assert extract_page_text(page + "9" * 5000) == "a bc <p> &amp; 🌱 1 < 2 é\nd �"


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_text(n, 30) for n in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav>", ""),
        (
            f'<div class="header-fixed"><h1>Site</h1></div><div id="sidebar-left">{BOILERPLATE_TEXT}',
            "",
        ),
        ("plain 🌱", "plain 🌱"),
        ("plain 🌱", "plain 🌱"),
        ("<div>" * 50_000 + "deep" + '<a b="' * 50_000, "deep"),
        ("<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    rows = [(None, None, page) for page, _ in cases]
    result_df = extract_main_text(
        make_corpus_df(spark, rows, "page_id long, url string, html string")
    )
    assert_same_rows(result_df, [(None, None, text, len(text)) for _, text in cases])


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in read_stored_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>.*</article>", page, re.DOTALL)[0]
        )
        text = "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.page_texts(spark, sample_dir), expected)
