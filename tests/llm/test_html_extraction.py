"""HTML extraction tests using synthetic pages, some of them deliberately malformed."""

import html
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from boreline.llm import queries
from boreline.llm.html_extraction import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from tests.llm.support import index_by_id, generate_text, table, no_deadline

BLOCKS = [generate_text(seed, 60) for seed in range(4)]
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS)
NAV_LINKS = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(8))
HTML_FRAGMENTS = "<p> </p> <div> </div> <a\nhref=x> </a> <li> <td> <nav> <svg> </svg> <b> </b> x".split(
    " "
)


def test_extracts_exact_article_text_from_corpus_pages(spark, data_root):
    rows_by_id = index_by_id(
        queries.page_texts(spark, str(data_root / "sf0.01")), "page_id"
    )
    for page in queries.read_corpus(spark, data_root / "sf0.01", "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("<(?:p|h1)>", article)
        ]
        text = "\n\n".join(" ".join(block) for block in blocks if block)
        assert tuple(rows_by_id[page.page_id]) == (
            page.page_id,
            page.url,
            text,
            len(text),
        )


def test_text_density_finds_article_without_semantic_markup():
    page = f"""<div><div>Site name</div><ul>{NAV_LINKS}</ul></div>
        <div><div>{PARAGRAPHS}</div><div><div>Buy now</div><ul>{NAV_LINKS}</ul><div>Weather: fine</div></div></div>
        <div>Copyright <a href="/terms">Terms</a> <a href="/privacy">Privacy</a></div>"""
    assert extract_page_text(page) == "\n\n".join(BLOCKS)


def test_keeps_second_subtree_above_density_threshold():
    page = f"<ul>{NAV_LINKS}</ul><div>{PARAGRAPHS}</div><div><ul>{NAV_LINKS}</ul></div><div>{PARAGRAPHS}<p>The end.</div>"
    assert extract_page_text(page) == "\n\n".join([*BLOCKS, *BLOCKS, "The end."])


def test_keeps_sparse_article_sections_and_drops_dense_blocks_outside_article():
    page = f"<div><h1>Title</h1><section>{PARAGRAPHS}</section><section><p>Note.</p></section></div><div>End</div>"
    assert extract_page_text(page) == "\n\n".join(["Title", *BLOCKS, "Note."])
    assert extract_page_text(
        f"<article>{PARAGRAPHS * 2}</article><div>{PARAGRAPHS}</div>"
    ) == "\n\n".join(BLOCKS * 2)


def test_handles_table_layouts_and_form_wrapped_pages():
    assert extract_page_text(
        f"<table><tr><td><ul>{NAV_LINKS}</ul><td>{PARAGRAPHS}<tr><td>Imprint</table>"
    ) == "\n\n".join(BLOCKS)
    form_page = (
        f'<form><div class="page has-sidebar"><h1>Title</h1>{PARAGRAPHS}</div></form>'
    )
    assert extract_page_text(form_page) == "\n\n".join(["Title", *BLOCKS])


def test_removes_boilerplate_even_when_longer_than_article():
    page = f"""<title>Tab</title><header><h1>Site</h1></header><div class="cookieNotice">{BLOCKS[0]}</div>
        <main><article><header><h1>Title</h1></header><section><p>Short <a href=/x>linked</a> text.</p></section>
        <div class="ad">Buy</div><form><label>Mail</label></form><ul>{NAV_LINKS}</ul><ol><li>One<li>Two</ol>
        <p hidden>Unseen</p><footer>Tags</footer></article>
        <section id="comments"><article>{PARAGRAPHS}</article></section></main><aside>{PARAGRAPHS}</aside>"""
    assert extract_page_text(page) == "Title\n\nShort linked text.\n\nOne\n\nTwo"


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="sidebar-layout"><div><h1>Title</h1>{text}</div><div id="comments">{talk}</div></div>',
        '<article class="post tag-social comments-open"><h1>Title</h1>{text}</article><div id="comments">{talk}</div>',
        '<article class="category-ads withSidebar"><h2>Title</h2>{text}</article><footer>End</footer>',
        "<form><nav>Home</nav><div><h2>Title</h2>{text}</div></form>",
        "<div><h1>Title</h1>{text}</div><form>{talk}</form>",
        "<header><h1>Site</h1></header><main><div><header><h1>Title</h1></header>{text}</div></main>",
        '<div class="header"><h1>Site</h1></div><div><div class="entry-header"><h1>Title</h1></div><div>{text}</div>',
        '<div class="post"><header><h1>Title</h1></header>{text}</div>',
        "<div><h1>Title</h1>{text}</div><div><h3>3 Comments</h3>{talk}</div>",
        "<article><h1>Title</h1>{text}<section><h2>2 comments</h2><article>{talk}</article></section></article>",
        "<div>{talk}</div><article><h1>Title</h1>{text}</article>",
        "<div>{talk}</div><main><h1>Title</h1>{text}</main><div>{talk}</div>",
        "<div><article><h1><a href=/next>Teaser</a></h1></article></div><div><h1>Title</h1>{text}</div>",
    ],
)
def test_extracts_same_article_across_layouts(layout):
    comments_html = "".join(
        f"<p>{generate_text(seed, 60)}</p>" for seed in range(10, 22)
    )
    assert extract_page_text(
        layout.format(text=PARAGRAPHS, talk=comments_html)
    ) == "\n\n".join(["Title", *BLOCKS])


def test_decodes_very_long_character_references():
    assert (
        extract_page_text(f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};")
        == "\ufffd A \ufffd"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain &amp; simple", "plain & simple"),
        (
            "<P>a\n\t b&nbsp;&#233;&lt;i&gt;<BR>c<p>un<b>bro</b>ken",
            "a b é<i> c\n\nunbroken",
        ),
        (
            '<script>let end = "</p><p>no";</script><!-- <p>no --><style>p{}</style><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<b><p>one</b> two</p></div></p><p>three<svg><text>no</text></svg><svg/> four",
            "one two\n\nthree four",
        ),
        ("<nav>menu</nav><footer>end</footer>", ""),
        ("<p>cut off <a href=", "cut off"),
    ],
)
def test_strips_markup_and_normalizes_whitespace(page, text):
    assert extract_page_text(page) == text


def test_link_text_lowers_density():
    plain, mixed, linked = (
        composite_density(300, 3, link_chars, 3, 0.2) for link_chars in (0, 100, 299)
    )
    assert plain > mixed > linked >= 0


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>x", "<li><ul>", "<a ", "<!--", "<p a='", "</i>", "<"]
)
def test_pathological_pages_take_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(unit * 30_000 + "text")
    assert time.process_time() - start_time < 20


@no_deadline
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_tag_nesting(fragments):
    assert set(extract_page_text("".join(fragments))) <= set("x\n")


def test_handles_null_duplicate_and_very_long_pages(spark):
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", "<p>🙂</p>")] * 2,
        (3, "u", PARAGRAPHS * 500),
    ]
    result = extract_main_text(
        table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    ).collect()
    assert sorted(row.n_chars for row in result) == [
        0,
        0,
        1,
        1,
        len("\n\n".join(BLOCKS * 500)),
    ]
