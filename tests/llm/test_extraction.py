"""Test main-text extraction on synthetic pages with known article text."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkmarts.llm import queries
from sparkmarts.llm.extraction import article_text
from tests.comparing import rows
from tests.llm.corpora import read_rows

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town, with its mills and yards, was under water."
SECOND = "Nobody was hurt, the mayor said, though the bridge will stay closed until the engineers have seen it."
STORY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND}</p>"
STORY_TEXT = f"Flood\n{FIRST_PARAGRAPH}\n{SECOND}"
BOILERPLATE_HTML = (
    "<p>Well, well, well, I never, ever, thought so, and I have lived here, on and off, for many years.</p>"
    * 6
)
READER_COMMENT_HTML = "<div><div>A reader wrote</div><p>We saw it from the hill, and it was quite a sight to see.</div>"
LINKS_HTML = (
    "<ul>"
    + "<li><a href='/'>Another story that you might like to read, or not</a></li>" * 8
    + "</ul>"
)
HTML_FRAGMENTS = [
    " ",
    *"< > </ <! <![ <? --> & &#x ; p a li td div main svg script br = ' , é 9".split(),
]

LAYOUTS = {
    "bare": STORY,
    "semantic": f"<header>Site</header><nav>{LINKS_HTML}</nav><article>{STORY}</article><aside>{BOILERPLATE_HTML}</aside><footer>c",
    "named boxes": f"<div id='topMenu'>Home</div><div class='post'>{STORY}</div><div class='left-sidebar'>{BOILERPLATE_HTML}",
    "nameless boxes": f"<div>{LINKS_HTML}</div><div><div>{STORY}</div></div><div>© 2020 Made Up</div>",
    "nameless comments": f"<main><div class=a1>{STORY}</div><div class=b2>{READER_COMMENT_HTML * 5}</div></main><div>{BOILERPLATE_HTML}",
    "nameless sidebar": f"<div><div class=c3><h3>About</h3><p>{SECOND}</div><div class=a1>{STORY}</div></div>",
    "nested comments": f"<article>{STORY}<article>{BOILERPLATE_HTML}</article></article>",
    "own header": f"<article><header><h1 id='menu-of-woes'>Flood</h1>By me</header><p>{FIRST_PARAGRAPH}<p class=c3ad9>{SECOND}",
    "unclosed menu": f"<nav><a href=/>Home</a><article>{STORY}</article>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{STORY}<tr><td>© 2020 Made Up</table>",
    "longer comments": f"<div>{STORY}</div><section id='comments'><article>{BOILERPLATE_HTML}</article></section>",
    "furniture inside": f"""<article><div class='share'>Share</div><h1>Flood</h1><p>{FIRST_PARAGRAPH}<span class='ad'>Buy</span>
        <div role='alert'>Cookies</div><form><p>Sign up<input></form>{LINKS_HTML}<p hidden>x</p><p>{SECOND}</article>""",
    "wrapped in a form": f"<form><div class='page sidebar-right'><div>{STORY}</div><aside>Ads</aside></div></form>",
    "described by classes": f"<body class='nav'><div class='has-sidebar tag-social'>{STORY}</div><nav>{LINKS_HTML}</nav>",
    "split into cousins": f"<div><h1>Flood</h1><div><div><p>{FIRST_PARAGRAPH}</div></div><div><div><p>{SECOND}</div></div></div>",
    "sections": f"<article><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</section><section><p>{SECOND}</section></article><p>Ad",
    "line breaks": f"<div>Flood<br><br>{FIRST_PARAGRAPH.replace(' and by', '<br>and by')}<br/> <br>{SECOND}</div>{LINKS_HTML}",
    "scripts": f"<title>T</title><style>p{{}}</style><script>a='<p>x</p>'</script><!-- <p>y --><![if x]>{STORY}<a hr",
    "unclosed": f"<head><nav><a href=/>Home</nav><article><h1>Flood</h2><p><b>{FIRST_PARAGRAPH}<br><p><i>{SECOND}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert article_text(LAYOUTS[layout]) == STORY_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><article><p>{SECOND}</p></article>",
        f"<p>Ad<h2>Flood</h2><p>{FIRST_PARAGRAPH}<div><div role=article><section><p>{SECOND}</section></div></div><p>Ad{LINKS_HTML}",
        f"<div class=top><h1>Flood</h1><p>{FIRST_PARAGRAPH}</div><article><p>{SECOND}</article><div>© 2020 Made Up</div>",
        f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</article><article><p>{SECOND}</article><article>{LINKS_HTML}</article>",
        f"<div><article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</article></div><div><article><div><p>{SECOND}</div></article></div>",
        f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</article><p>{SECOND}</p><h2>More</h2><div>{READER_COMMENT_HTML}</div>",
    ],
    ids=[
        "title and lead",
        "wrapped",
        "boxed lead",
        "second article",
        "wrapped articles",
        "closing paragraph",
    ],
)
def test_includes_content_adjacent_to_article_element(page):
    assert article_text(page) == STORY_TEXT


def test_preserves_all_article_content():
    blocks = "<p>Hi.<p>Hi.<ul><li>a<li>b</ul><pre> x\n  y </pre><p><a href=/>A link</a><table><tr><td>1<td>2</table>"
    inline_markup = (
        "<p>&lt;A&gt; &amp;amp; un<em>broken</em>&#33;&nbsp;&eacute;\t\n</p>"
    )
    assert (
        article_text(f"<div>{blocks}{inline_markup}</div>")
        == "Hi.\nHi.\na\nb\nx y\nA link\n1\n2\n<A> &amp; unbroken! é"
    )


def test_decodes_very_long_numeric_character_references():
    assert (
        article_text(f"&#{'0' * 5000}65;&#{'9' * 5000};")
        == "A\N{REPLACEMENT CHARACTER}"
    )


def test_boilerplate_only_page_returns_empty_text():
    assert (
        article_text(
            f"{LINKS_HTML}<div class='ad'>Buy, buy, buy</div><article> </article><footer>c</footer>"
        )
        == ""
    )


def test_long_page_is_not_truncated():
    assert article_text(f"<p><b>{FIRST_PARAGRAPH}" * 20_000) == "\n".join(
        [FIRST_PARAGRAPH] * 20_000
    )
    assert (
        article_text(f"<p class={'1' * 200_000}x>{FIRST_PARAGRAPH}") == FIRST_PARAGRAPH
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_returns_trimmed_lines(fragments):
    text = article_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_sample_page_text_matches_article_element(spark, sample_data):
    expected = []
    for page_id, url, page in read_rows(sample_data, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(rows(queries.page_texts(spark, sample_data))) == sorted(expected)


def test_handles_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    texts = rows(queries.page_texts(spark, odd_corpus).drop("url"))
    assert texts == [
        (1, "One, two.", 9),
        (1, "One, two.", 9),
        (2, "", 0),
        (None, "", 0),
        (3, "deep", 4),
    ]
    assert queries.page_texts(spark, empty_corpus).isEmpty()
