"""Test main text extraction on synthetic pages with known article text, with and without semantic markup."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import queries
from postlens.llm.html_blocks import split_blocks
from postlens.llm.main_text import BlockRules, Label, extract_main_text
from tests.llm.support import read_table_rows
from tests.support import assert_rows_equal

PARAGRAPH = (
    "The council met on Tuesday to talk about the new bridge, and it was not long before the members found that they "
    "could not agree on where it should stand or on who would have to pay for it."
)
SECOND_PARAGRAPH = PARAGRAPH.replace("council", "committee")
COMMENT_TEXT = PARAGRAPH.replace("The council", "I think that my neighbours")
LINKS = "".join(
    f'<li><a href="/{name}">{name} of the week</a>'
    for name in ("News", "Sport", "Weather")
)
BODY = f"<h1>A bridge too far</h1><p>{PARAGRAPH}<h2>Costs</h2><p>Nobody knows.<p>{SECOND_PARAGRAPH}<p>More on Friday.</p>"
ARTICLE = f"A bridge too far\n{PARAGRAPH}\nCosts\nNobody knows.\n{SECOND_PARAGRAPH}\nMore on Friday."

LAYOUTS = {
    "semantic tags": f"""<header><h1>Daily Example</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{BODY}
        <footer>Filed under bridges</footer></article><section><article class="comment"><p>{COMMENT_TEXT}</article></section>
        </main><aside><p>{COMMENT_TEXT}</aside><footer><p>{COMMENT_TEXT}</footer>""",
    "class names": f"""<body class="sidebar-left"><div class="cookieNotice">{COMMENT_TEXT}</div><div class="has-sidebar">
        <div class="post-content">{BODY.replace("<h2>", '<div class="ad_slot">Buy now</div><h2>')}</div>
        <div id="comments"><p>{COMMENT_TEXT}</div><div class="sidebar">{COMMENT_TEXT}</div></div><form><p>{COMMENT_TEXT}</form>""",
    "no hints": f"""<div><ul>{LINKS}</ul></div><div>Special offer</div><div>{BODY}</div><div>Page 1 of 1</div>
        <div><h3>2 comments</h3><div><p>{COMMENT_TEXT}</div></div><div>&copy; Daily Example. {COMMENT_TEXT}</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td>{BODY}<td>Advertisement<tr><td>Imprint</table>""",
    "misleading wrapper": f"""<div class="page sidebar-right"><article>{BODY}<aside>{COMMENT_TEXT}</aside></article>
        <div>{COMMENT_TEXT}</div></div>""",
    "one form around all": f"""<form><ul>{LINKS}</ul><main>{BODY}</main><p>{COMMENT_TEXT}<button>Send</button></form>""",
    "teasers as articles": f'<div>{BODY}</div><article><h3><a href="/x">Next</a></h3><p>A short teaser.</article>',
    "only comments as articles": f"<div>{BODY}</div><div><article><b>Ann</b><p>{COMMENT_TEXT}</article></div>",
    "comments inside the article": f"<article>{BODY}<section><article><b>Ann</b><p>{COMMENT_TEXT}</article></section>",
    "long comments beside the article": f"<main><article>{BODY}</article><article><p>{COMMENT_TEXT * 5}</article></main>",
    "comments without hints": f"<div>{BODY}</div><div>"
    + f"<div>Ann wrote:<p>{COMMENT_TEXT}</div>" * 3,
    "sidebar without hints": f"<div>{BODY}</div><div><ul>{LINKS}</ul><h3>About us</h3><p>{COMMENT_TEXT}</div>",
    "sections around an advert": f"""<div><section>{BODY.replace("<h2>", "</section><aside>Buy</aside><section><h2>")}
        </section></div>""",
    "body in two elements": f"<div>{BODY.replace('<h2>', '</div><div><h2>')}</div><ul>{LINKS}</ul>",
    "names in one word": f'<div>{BODY}<ol class="commentlist"><li>{COMMENT_TEXT}</ol><p id="pagefooter">{COMMENT_TEXT}</div>',
    "id of a heading": "<article>"
    + BODY.replace("<h2>Costs", '<h2 id="social"><span id="Share">Costs</span>'),
    "id of a section": "<article>"
    + BODY.replace("<h2>", '<section id="related-costs-of-the-bridge"><h2>'),
    "header of the main region": "<main><header>"
    + BODY.replace("</h1>", "</h1></header>"),
    "header of the post": '<div><div class="post-header">'
    + BODY.replace("</h1>", "</h1></div>"),
    "title above the marked body": "<div>"
    + BODY.replace("</h1>", '</h1><div class="article-body">'),
    "site name above the menu": f"<h1>Daily Example</h1><ul>{LINKS}</ul><article>{BODY.replace('h1>', 'h2>')}",
    "linked title": "<article>" + BODY.replace("<h1>", '<h1><a href="/bridge">'),
    "labels for screen readers": f'<article>{BODY}<p aria-hidden="true">{COMMENT_TEXT}<p aria-label="Advertisement">{COMMENT_TEXT}',
    "fallback for a video": f"<article>{BODY}<video>Your browser cannot play this.</video>",
    "link left open": f'<a href="/">Home<a href="/more">More</a><div>{BODY}</div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    head = f'<head><title>{COMMENT_TEXT}</title><style>p {{}}</style><script>a = "<p>{COMMENT_TEXT}</p>"</script></head>'
    assert (
        extract_main_text(
            f"<!DOCTYPE html><html>{head}<!-- <p>{COMMENT_TEXT} -->{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "markup, label",
    [
        (PARAGRAPH, Label.GOOD),
        (PARAGRAPH[:100], Label.NEAR_GOOD),
        ("Read on", Label.SHORT),
        (f'<a href="/">{PARAGRAPH[:90]}</a>{PARAGRAPH[90:]}', Label.BAD),
        ("cheap flights hotels cars " * 9, Label.BAD),
    ],
)
def test_first_pass_classifies_by_length_link_density_and_stop_words(markup, label):
    assert [BlockRules().judge(block) for block in split_blocks(markup)] == [label]


def test_short_blocks_inherit_label_from_nearest_classified_neighbours():
    link = '<a href="/">Home</a>'
    blocks = [
        link,
        "one",
        link,
        "two",
        PARAGRAPH,
        "three",
        "four",
        SECOND_PARAGRAPH,
        "five",
        link,
        "six",
    ]
    assert (
        extract_main_text("".join(f"<p>{block}" for block in blocks))
        == f"{PARAGRAPH}\nthree\nfour\n{SECOND_PARAGRAPH}"
    )


def test_extracts_short_or_keyword_only_article_without_semantic_markup():
    for body in ("In brief.", "cheap flights hotels cars " * 9 + "now"):
        assert (
            extract_main_text(
                f"<ul>{LINKS}</ul><div><h1>Title</h1><p>{body}</div><div>Imprint</div>"
            )
            == f"Title\n{body}"
        )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;b&nbsp;&#233;&#x1F600; &amp;lt;\n\t<b>in</b>line <span hidden>no</span>x<br>y<br> <br>z"
    assert extract_main_text(page) == "a&b é😀 &lt; inline x y\nz"


@pytest.mark.parametrize(
    "ending, rest",
    [("<a hre", ""), ("<!-- cut", ""), ("<script>cut", ""), (" &amp", " &")],
)
def test_handles_truncated_page(ending, rest):
    assert extract_main_text(f"<p>{PARAGRAPH}{ending}") == PARAGRAPH + rest


def test_pages_without_main_text_return_empty_string():
    assert {
        extract_main_text(page)
        for page in ("", " ", "<html></html>", f"<ul>{LINKS}</ul>", "<![odd[ x ]]>")
    } == {""}


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_main_text(
        "<div><b>" * 20_000 + f"<p>{PARAGRAPH}</i>" * 20_000
    ) == "\n".join([PARAGRAPH] * 20_000)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? -- & # ; = \" ' p li td br article script a x 9".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_yields_non_empty_normalised_lines(parts):
    lines = extract_main_text("<article>" + "".join(parts)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_page_texts_report_matches_reference(spark, small_data):
    def extract_reference_article(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    texts = [
        (page["page_id"], page["url"], extract_reference_article(page["html"]))
        for page in read_table_rows(small_data, "pages")
    ]
    assert_rows_equal(
        queries.page_texts(spark, small_data), [(*row, len(row[2])) for row in texts]
    )
