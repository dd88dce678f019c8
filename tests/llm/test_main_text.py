import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberwatch.llm.main_text import extract_main_text, main_text
from emberwatch.llm.queries import page_texts
from tests.compare import assert_same_rows
from tests.llm.texts import prose, table

FIRST, SECOND, THIRD, NOISE = (" ".join(prose(seed, 50).split()) for seed in range(4))
MENU_HTML = (
    "<ul>"
    + '<li><a href="/x">A section of the site, with a long name.</a>' * 12
    + "</ul>"
)
BODY_HTML = f"<p>{FIRST}</p><h2>Part</h2><p>Yes.</p><ul><li>one<li>two</ul><p>{SECOND}<p>{THIRD}"
COMMENTS_HTML = f"<div class=c5><b>Reader</b><p>{NOISE}</div>" * 8
ARTICLE_TEXT = "\n\n".join(
    ["Title", FIRST, "Part", "Yes.", "one", "two", SECOND, THIRD]
)

LAYOUTS = {
    "named by tags": f"<header><h1>Site</h1>{MENU_HTML}</header><main><article><header><h1>Title</h1>"
    f"<p>By someone</p></header>{BODY_HTML}<footer>Filed.</footer></article></main>"
    f"<aside><p>{NOISE}</aside><form><p>Sign up, please.<button>Go</button></form>",
    "named by classes": f'<div id="cookieNotice">{NOISE}</div><div class="page has-sidebar">'
    f'<div class="post"><h1>Title</h1><div class="body">{BODY_HTML}<div class="ad-box">{NOISE}</div>'
    f'</div></div><div id="comments">{f"<div><p>{NOISE * 3}</div>" * 9}</div></div>',
    "meaningless classes": f'<div class="c1">{MENU_HTML}</div><div class="c2"><div class="c3">'
    f'<h1>Title</h1>{BODY_HTML}</div><div class="c4">{COMMENTS_HTML}</div></div><div id=c6><p>{NOISE}</div>',
    "a class for each part": f"<div class=a><h1>Site</h1>{MENU_HTML}</div><div class=b><h2>Title</h2>"
    f"<div class=c>{BODY_HTML.replace(f'<p>{THIRD}', f'</div><div class=d><p>{THIRD}')}</div></div>"
    f"<div class=e><p>{NOISE}<p>{NOISE}</div>",
    "remarks inside": f"<main><h1>Title</h1><article>{BODY_HTML}<div class=c4>{COMMENTS_HTML}</div></article>",
    "no classes": f"<div>{MENU_HTML}</div><div><h1>Title</h1>{BODY_HTML}</div>"
    "<div><p>All rights reserved.<p>Imprint.</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td><h1>Title</h1>{BODY_HTML}<tr><td><p>Terms.<p>More.</table>",
    "inside a form": f"<form><nav>{MENU_HTML}</nav><div class=story><h1>Title</h1>{BODY_HTML}</div></form>",
    "cut short": f'<article><h1>Title</h1>{BODY_HTML}<a href="/unfinished',
    "header outside an article": f"<main><header><h1>Title</h1></header>{BODY_HTML}</main>",
    "misleading classes": f"<h1>Title</h1><div class='text ad-free comments-open'>{BODY_HTML}</div>",
    "unclosed link": f"<ul><li><a href=/>Home</ul><div><h1>Title</h1>{BODY_HTML}</div>",
    "lead": f"<div class=a><h1>Title</h1>{BODY_HTML.replace('<h2>', '<div class=b><h2>')}</div></div>"
    f"<div class=c><p>{NOISE}</div>",
    "sections with ids": f"<div class=a><h1>Title</h1><section id=one><p>{FIRST}</section>"
    "<section id=two><h2>Part</h2><p>Yes.<ul><li>one<li>two</ul></section>"
    f"<section id=three><p>{SECOND}<p>{THIRD}</section></div><div class=c><p>{NOISE}</div>",
}

# HTML inserted between two article paragraphs, mapped to the text blocks expected from it.
INSERTS = {
    f"<p><a href=/x>{THIRD}</a></p>": [THIRD],
    "<div class=q><table><tr><td>a<td>1</table></div>": ["a", "1"],
    "<div class=q><pre><span class=comment># one</span> x</pre></div>": ["# one x"],
    "<table><tr><th>Comments<td>none</table>": ["Comments", "none"],
    "<section><h2>Related work</h2></section>": ["Related work"],
    f"<section><h3>4 Comments</h3><ol>{f'<li>Reader says:<p>{NOISE}' * 4}</ol></section>": [],
    "".join(
        f"<div id=k{i} class=q><b>Reader</b><p>{NOISE}</div>" for i in range(4)
    ): [],
    f"<div class=q><span>Advertisement</span><p>{NOISE}</div>": [],
    "<span class=byline>By <span>someone</span> else</span>": [],
    f"<div class=q><h3>More from us</h3>{MENU_HTML}</div>": [],
    "<div class=q><p>Get our letter, every week.</p><input type=email></div>": [],
}

FRAGMENTS = (
    "a article div h1 h2 header input li main p section span table td title".split()
)
FRAGMENTS = [
    fmt.format(tag) for tag in FRAGMENTS for fmt in ("<{}>", "</{}>", "<{} class=ad>")
]
FRAGMENTS += [
    "<a href=x>",
    "<br>",
    "<b hidden>",
    "Comments",
    "Some words.",
    " ",
    "&nbsp;",
] * 3


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<!DOCTYPE html><head><title>Title - S</title><script>a = "</p>";</script></head><body>'
    assert main_text(head + LAYOUTS[layout]) == ARTICLE_TEXT
    if "<h1>Title" in LAYOUTS[layout]:
        assert main_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize("box", ["article", "div class=a"])
@pytest.mark.parametrize("insert", INSERTS, ids=range(len(INSERTS)))
def test_keeps_article_content_and_removes_embedded_boilerplate(box, insert):
    markup = f"<{box}><h1>Title</h1><p id=p1>{FIRST}</p>{insert}<p id=p2>{SECOND}</p>"
    assert main_text(markup).split("\n\n") == ["Title", FIRST, *INSERTS[insert], SECOND]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_malformed_html_yields_trimmed_blocks_without_markup(markup):
    text = main_text(markup)
    assert "<" not in text
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_extracts_paragraphs_from_divs_with_distinct_classes():
    paragraphs = [FIRST * 3, "Yes.", SECOND]
    body = "".join(f"<div class=p{i}>{text}</div>" for i, text in enumerate(paragraphs))
    markup = f"<div class=a>{NOISE}</div><div class=b>{body}</div><div class=c>{MENU_HTML}</div>"
    assert main_text(markup) == "\n\n".join(paragraphs)


def test_decodes_entities_and_normalizes_whitespace():
    markup = (
        "<p title='a > b'> A&amp;B&#233; <b>bo</b>ld,\n\t 1 < 2<br>same<!-- <p>no --> block."
        '<span hidden>No.</span><p>See <a href="/x">this</a> too.<br><br>Next &amp;lt;'
    )
    assert (
        main_text(markup)
        == "A&Bé bold, 1 < 2 same block.\n\nSee this too.\n\nNext &lt;"
    )


def test_handles_edge_case_pages(spark):
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (
            2,
            "u",
            f"<nav>{MENU_HTML}</nav><article></article><footer>{NOISE}</footer>",
            "",
        ),
        (3, "u", "Bare text.", "Bare text."),
        (3, "u", "Bare text.", "Bare text."),
        (4, "u", f"<p>{FIRST}</p>" * 5000, "\n\n".join([FIRST] * 5000)),
        (5, "u", "<div>" * 20_000 + "Deep." + "</span>" * 20_000, "Deep."),
        (6, "u", "<p>&#" + "9" * 5000 + ";", "�"),
    ]
    schema = "page_id bigint, url string, html string"
    pages = table(spark, [case[:3] for case in cases], schema)
    assert_same_rows(extract_main_text(pages), [(*case[:2], case[3]) for case in cases])
    assert extract_main_text(table(spark, [], schema)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_folder):
    expected = []
    for page in pq.read_table(f"{sample_folder}/pages.parquet").to_pylist():
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, sample_folder), expected)
