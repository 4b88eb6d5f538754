"""Tests for HTML main text extraction. All pages are synthetic, some deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.html_text import BlockRules, label_blocks
from tests.compare import assert_rows, create_df
from tests.llm.corpus import generate_prose, read_rows

A, B, OTHER = (generate_prose(seed, sentences=5) for seed in "abc")
MEDIUM_TEXT = generate_prose("d", sentences=2)
LINKS = (
    "<ul><li><a href=/>Home</a><li><a href=/b>All the other pages of this site</a></ul>"
)
KEYWORDS = generate_prose("e", sentences=30, words=1)
FRAGMENTS = "< > </ <! <![ -- <p <li <main> <br> <script> = ' & &#x 9 a".split()


def _extract_main_text_lines(page):
    return BlockRules().main_text(page.encode()).splitlines()


def test_extracts_full_article_text(spark, corpus_dir):
    expected = []
    for page in read_rows(corpus_dir, "pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        blocks = [
            re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
        ]
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.main_texts(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            f"{LINKS}<p>Log in<h2>T</h2><p>{A}<p>Short.<p>{B}<p>Top{LINKS}",
            ["T", A, "Short.", B],
        ),
        (f"<p>{A}<p>{MEDIUM_TEXT}{LINKS}<p>{MEDIUM_TEXT}{LINKS}", [A, MEDIUM_TEXT]),
        (f"<p>{A}<p>Tags<p>{KEYWORDS}<p>More<p>{B}", [A, B]),
        (f"<p>{A}<h3>See also</h3>{LINKS}<p><a href=x>{B}</a>", [A]),
        (f"<table><tr><td>{LINKS}<td>{A}<br><br>{B}</table>", [A, B]),
        (f"<article><p>{A}<h3>See also</h3>{LINKS}</article><p>{B}", [A]),
        (f"<main><p>Hi.</main>{LINKS}", ["Hi."]),
        (f"<main><p>{B}<article><h1>T</h1><p>Hi.</article><p>Top</main>", ["T", "Hi."]),
        (
            f"<p>Log in<div class='x entry-content'><p>Hi.<p>{A}<p>Bye.</div>{B}",
            ["Hi.", A, "Bye."],
        ),
        (f"<p>{A}<div class=comment><div class=content>{B}</div></div>", [A]),
        (
            f"<body class=with-sidebar><form><h1>T</h1><p>{A}<div id=ad>{B}</div></form>",
            ["T", A],
        ),
        (f"<div id=comments><h3>Comments</h3><p>{A}</div>", []),
        (
            f"<article class='post tag-social has-comments'><p>{A}</article><h3>More</h3>",
            [A],
        ),
    ],
)
def test_classifies_blocks_using_neighbours_for_short_blocks(page, expected):
    assert _extract_main_text_lines(page) == expected


@pytest.mark.parametrize(
    "template",
    [
        "<nav>{}</nav>",
        "<aside><p>{}</aside>",
        "<footer>{}</footer>",
        "<form><p>{}<input></form>",
        "<div class='cookieNotice'>{}</div>",
        "<p class=ad>{}",
        "<section id=comments><h3>Replies</h3><article><p>{}</article></section>",
        "<div role=navigation>{}</div>",
        "<div style='display: none'>{}</div>",
        "<script>var end = '</p></article>{}';</script>",
        "<style>{}</style>",
        "<!-- <p>{} -->",
    ],
)
def test_removes_boilerplate_around_and_inside_article(template):
    noise = template.format(OTHER)
    article = (
        f"<header><h1>Title</h1></header>{noise}<p>One.</p>{noise}<p>{A}</p>{noise}"
    )
    page = f"<title>x</title><header>{OTHER}</header>{noise}<article>{article}</article>{noise}"
    assert _extract_main_text_lines(page) == ["Title", "One.", A]
    assert _extract_main_text_lines(f"{noise}<div>{A}</div>{noise}") == [A]


def test_label_blocks_exposes_both_classification_passes(spark):
    page = f"<a href=/>Home</a><p>{A}<p>Short.<p>{MEDIUM_TEXT}<p>Top"
    pages = create_df(
        spark, "page_id int, html string, position int", [(7, page, 0), (8, None, 0)]
    )
    assert_rows(
        label_blocks(pages),
        [
            (7, 0, "Home", "bad", False),
            (7, 1, A, "good", True),
            (7, 2, "Short.", "short", True),
            (7, 3, MEDIUM_TEXT, "likely", True),
            (7, 4, "Top", "short", False),
        ],
    )


def test_decodes_entities_once_and_normalizes_whitespace():
    page = "<article>\n caf&eacute;&nbsp;&#x26;\t<b>bo</b>ld &amp;lt; 1 < 2<br>on <a href=x>it</a>"
    assert _extract_main_text_lines(page) == ["café & bold &lt; 1 < 2 on it"]


def test_parses_long_deeply_nested_page_without_truncation():
    assert (
        _extract_main_text_lines(
            "<div><b>" * 20_000 + f"<p>{A}</i>" * 5000 + "<a href='"
        )
        == [A] * 5000
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_markup_does_not_raise(fragments):
    lines = _extract_main_text_lines("<article>" + "".join(fragments))
    assert all(line == " ".join(line.split()) != "" for line in lines)


def test_handles_overlong_numeric_character_references():
    assert _extract_main_text_lines(f"<article>a&#{'9' * 5000};b&#{'0' * 5000}65;") == [
        "a\ufffdbA"
    ]
