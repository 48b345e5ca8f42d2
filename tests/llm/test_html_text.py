"""Tests that HTML extraction returns the full article without boilerplate across layouts. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanloom.llm.html_text import extract_main_text, extract_page_text
from loanloom.llm.queries import page_texts
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    generate_text,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_data_dir,
    frame,
    get_physical_plan,
    collect_rows,
)

BLOCKS = [
    "A headline",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 45),
    generate_text(3, 70),
]
PARTS = {
    "story": "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p><p>{}</p>".format(*BLOCKS),
    "links": "<ul>"
    + "".join(
        f'<li><a href="/{index}">{generate_text(index, 6)}</a>' for index in range(30)
    )
    + "</ul>",
    "note": generate_text("note", 15),
    "essay": generate_text("essay", 900),
    "talk": "".join(
        f"<div><b>Reader {index}</b><p>{generate_text(-index, 40)}</p></div>"
        for index in range(25)
    ),
}
LAYOUTS = {
    "landmarks": "<header><h1>Site</h1></header><nav>{links}</nav><main><article>{story}<aside>{essay}</aside>"
    "<footer>{note}</footer></article><section>{talk}</section></main><footer>{essay}</footer>",
    "named boxes": '<div id="cookieNotice">{note}</div><div class="page has-sidebar"><div class="post">{story}'
    '<div class="ad-slot">{note}</div><div id=comments><p>{essay}</div></div><div class="sidebar">{essay}</div></div>',
    "nameless boxes": "<div>{links}</div><div><div>{story}</div><div><p>{note}</p>{links}</div><div>{talk}</div></div>",
    "tables": "<table><tr><td>{links}<td>{0}<br>{1}<br><br>{2}<br>{3}<br>{4}<td>{note}<tr><td>{note}</table>",
    "sections": "<div>{note}</div><div><h1>{0}</h1><section><p>{1}<p>{2}</section>"
    "<section><p>{3}<p>{4}</section></div>",
    "divs for paragraphs": "<div><div>{0}</div><div>{1}</div><div>{2}</div><div>{3}</div><div>{4}</div></div>{links}",
    "headline apart": "<article><header><h1><a href=/>{0}</a></h1></header><div><p>{1}<ul><li>{2}</ul>"
    "<blockquote>{3}</blockquote><p>{4}</div>{links}<form><p>{note}<button>Send</button></form></article>",
    "headline above the body": "<div>{links}</div><div><h1>{0}</h1><div><p>{1}<p>{2}<p>{3}<p>{4}</div></div><p>{note}",
    "wrapped in a form": "<form><div>{links}</div><div>{story}<p hidden>{note}"
    "<p style='display: none'>{note}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(
            f"<html><body>{LAYOUTS[layout].format(*BLOCKS, **PARTS)}"
        ).split("\n")
        == BLOCKS
    )


@pytest.mark.parametrize("sizes", [(6, 3), (1, 8), (2, 6, 1)])
@pytest.mark.parametrize("box", ["<div>{}</div>", "<div><div>{}</div></div>"])
def test_extracts_full_article_split_across_unlabeled_divs(sizes, box):
    sections = [
        [generate_text(f"{section} {index}", 50) for index in range(size)]
        for section, size in enumerate(sizes)
    ]
    article = "".join(
        box.format("".join(f"<p>{text}</p>" for text in section))
        for section in sections
    )
    boilerplate = (
        "<div id=comments><p>{essay}</p></div><div><p>{note}</p>{links}</div>".format(
            **PARTS
        )
    )
    assert extract_page_text(f"<body>{article}{boilerplate}").split("\n") == [
        text for section in sections for text in section
    ]


@pytest.mark.parametrize("rest", ["<h2>{0}</h2><p>{1}<p>{2}", "{0}<br>{1}<br>{2}"])
def test_preserves_short_blocks_in_smaller_article_section(rest):
    first_section = [generate_text(index, 50) for index in range(10, 16)]
    separator = "<p>" if "<p>" in rest else "<br>"
    page = f"<body><div>{separator}{separator.join(first_section)}</div><div>{rest.format(*BLOCKS)}</div>"
    assert extract_page_text(page).split("\n") == first_section + BLOCKS[:3]


def test_strips_markup_decodes_entities_and_collapses_whitespace():
    page = """<!DOCTYPE html><title>No</title><STYLE>p{}</STYLE><article><script>t = "</p>no"</script>
        <P title="a > b">Fish&nbsp;&amp;\n\t<b>ch<!-- <p>no -->ips</b>: 1 < 2 &lt;p&gt; &#233;&#x1F600;&amp;amp;
        <svg><text>no</text></svg><p><i>left open<p>last"""
    assert (
        extract_page_text(page) == "Fish & chips: 1 < 2 <p> é😀&amp;\nleft open\nlast"
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<b>",
        "</p>",
        "<a href='",
        "<",
        "<!--",
        "<b><div></b>",
        "<li><a href=x>",
        "&#9",
    ],
)
def test_parses_deep_nesting_and_malformed_tags_in_linear_time(piece):
    assert (
        extract_page_text(
            f"<article><p>Text.</p></article>{piece * 30_000}{'9' * 5_000}"
        )
        is not None
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall(
                r"<[^>]*>|[^<]+", "".join(LAYOUTS.values()) + "<b></b><svg><a></a>"
            )
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) and "<" not in line
        for line in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 300_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>Only a menu.</nav>", ""),
        ("bare", "bare"),
        ("bare", "bare"),
    ]
    cases.append((f"<p>{long_text}", long_text))
    pages_df = frame(
        spark,
        [(None, None, page) for page, _ in cases],
        "page_id bigint, url string, html string",
    )
    extracted_df = extract_main_text(
        add_conflicting_columns(pages_df).withColumn("TEXT", F.lit(1))
    )
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert_same_rows(
        extracted_df,
        [(None, None, page, *CONFLICTING_COLUMNS, text) for page, text in cases],
    )
    assert collect_rows(extract_main_text(pages_df.limit(0))) == []


def test_page_texts_report_matches_reference(spark):
    expected = []
    for page_id, url, page in (
        connect_duckdb(get_data_dir("sf0.1"))
        .execute("select page_id, url, html from pages")
        .fetchall()
    ):
        blocks = re.split("<[^>]*>", page.split("<article>")[1].split("</article>")[0])
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, get_data_dir("sf0.1")), expected)
