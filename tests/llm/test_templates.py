"""Tests for boilerplate removal. All sites and pages in this file are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from filingdesk.llm.markup import Page
from filingdesk.llm.queries import page_texts
from filingdesk.llm.templates import (
    TemplateSpec,
    extract_main_text,
    find_templates,
    extract_main_blocks,
)
from tests.llm.corpus import PAGE_SCHEMA, prose, table, with_conflicting_columns
from tests.support import collect_records, values

QUOTE = "A sentence that many articles quote."


def extract_blocks(markup):
    return extract_main_blocks(Page(markup), {})[0]


def article(number):
    return [f"Story {number}", prose(number, 30), *[QUOTE] * (number % 2)]


def unmarked(number, host="news.example", story=None):
    """Build a page row with no semantic markup to identify the article content."""
    title, *paragraphs = article(number if story is None else story)
    markup = (
        f'<div class="c{number}"><div>The Daily   Example</div><div>Home Sport</div></div>'
        f"<div><h2>{title}</h2>{''.join(f'<p>{text}</p>' for text in paragraphs)}"
        f"<p>Tell a friend.</p></div><table><tr><td>Offer {number % 3}<td>Buy now</table>"
    )
    return number, f"https://{host}/{number}", markup


def collect_text_lines(df):
    return [text.split("\n") for _, text in values(df, "page_id", "text")]


def test_removes_repeated_subtrees_and_keeps_quoted_sentences(spark):
    extracted = extract_main_text(table(spark, map(unmarked, range(12)), PAGE_SCHEMA))
    assert collect_text_lines(extracted) == [article(number) for number in range(12)]
    assert all(n_chars > 50 for (n_chars,) in values(extracted, "template_chars"))


def test_templates_are_scoped_by_host_and_reusable_on_new_pages(spark):
    templates = find_templates(table(spark, map(unmarked, range(12)), PAGE_SCHEMA))
    new_pages = table(spark, [unmarked(20), unmarked(21, "other.example")], PAGE_SCHEMA)
    same_host_lines, other_host_lines = collect_text_lines(
        extract_main_text(new_pages, templates=templates)
    )
    assert same_host_lines == article(20) and "Home Sport" in other_host_lines


def test_duplicate_articles_are_not_detected_as_templates(spark):
    stories = [*range(12), *[0] * 30]
    rows = [unmarked(number, story=story) for number, story in enumerate(stories)]
    assert collect_text_lines(
        extract_main_text(table(spark, rows, PAGE_SCHEMA))
    ) == list(map(article, stories))


def test_template_thresholds_are_inclusive(spark):
    prefixes = ["<div>three</div><div>two</div>"] * 2 + ["<div>three</div>"] + [""] * 3
    rows = [
        (n, "http://a.example/", f"{prefix}<p>{prose(n, 9)}")
        for n, prefix in enumerate(prefixes)
    ]
    extracted = extract_main_text(table(spark, rows, PAGE_SCHEMA), TemplateSpec(3, 0.5))
    assert collect_text_lines(extracted)[0] == ["two", prose(0, 9)]


def test_removes_rotating_boilerplate_from_large_host(spark):
    def make_page(n):
        markup = (
            f"<div>Menu {n % 60}</div><div><h2>Story {n}</h2><p>{prose(n, 30)}</p>"
            f"<div>Offer {n % 120}</div></div><p>Imprint {n % 6}</p>"
        )
        return n, f"https://large.example/{n}", markup

    extracted = extract_main_text(table(spark, map(make_page, range(600)), PAGE_SCHEMA))
    assert collect_text_lines(extracted) == [
        [f"Story {n}", prose(n, 30)] for n in range(600)
    ]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_page_count_alone_does_not_remove_body_of_retitled_duplicates(spark, tag):
    bodies = [prose(max(n, 5), 30) for n in range(60)]
    render_page = (
        "<{0}><h1>Title {1}</h1><div><p>{2}</div><div>Offer {3}</div></{0}>".format
    )
    rows = [
        (n, "http://a.example/", render_page(tag, n, body, n % 10))
        for n, body in enumerate(bodies)
    ]
    expected = [[f"Title {n}", body] for n, body in enumerate(bodies)]
    assert (
        collect_text_lines(extract_main_text(table(spark, rows, PAGE_SCHEMA)))
        == expected
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_page_count_alone_does_not_remove_quotation_from_article(tag):
    page = Page(f"<{tag}><h1>Title</h1><p>{prose(1, 30)}<p>{QUOTE}</{tag}>")
    quote_digest = page.elements[-1].digest
    assert extract_main_blocks(page, {quote_digest: False})[0] == [
        "Title",
        prose(1, 30),
        QUOTE,
    ]
    assert extract_main_blocks(page, {quote_digest: True})[0] == ["Title", prose(1, 30)]


def test_detects_boilerplate_from_markup_without_templates():
    markup = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style>
        <script>var end = "</p><p>code";</script></head><body class="has-ads sidebar">
        <header>Site</header><nav><a href="/">Home</a></nav><div id="cookieNotice">Accept</div>
        <div class="page sidebar-right"><main><article class="post tag-social">
        <header><h1 id="related-work">Fish &amp; chips</h1></header>
        <p>One  <b>bo</b>ld\n&lt;i&gt; &#233;&#x1F600; <a href="/x" title="a>b">link</a>.<!-- no -->
        <p><b>Two<br>lines <span class="ad">Buy</span><span hidden>gone</span>
        <ul><li>first<li>second</ul><ul><li><a href="/a">More stories</a></ul>
        <aside>Aside</aside><form>Search <button>Go</button></form>
        <section class="comments"><article><p>First!</article></section>
        <footer>Byline</footer></article></main></div><div>Stray</div><footer>Imprint"""
    expected = [
        "Fish & chips",
        "One bold <i> é😀 link.",
        "Two",
        "lines",
        "first",
        "second",
    ]
    assert extract_blocks(markup) == expected


@pytest.mark.parametrize("n_first", [300, 400, 450, 600, 950])
def test_keeps_all_article_sections_without_main_tag(n_first):
    first = "a" * n_first
    second = "b" * (1000 - n_first)
    markup = f"<section><h1>T</h1><p>{first}</section><section><h2>U</h2><p>{second}</section>"
    assert (
        extract_blocks(markup)
        == extract_blocks(f"<main>{markup}</main><p>Stray")
        == ["T", first, "U", second]
    )


def test_container_is_not_classified_as_comment_by_size_or_position():
    body, short_text = prose(1), prose(2, 30)
    nested = f"<div><h1>Title</h1><p>{body}</div><div><div><p>{short_text}</div></div>"
    assert (
        extract_blocks(nested)
        == extract_blocks(f"<main>{nested}")
        == ["Title", body, short_text]
    )
    with_lead = f"<div><div><h1>Title</h1><p>{short_text}</div><div><p>{body}</div></div><p>Last"
    assert extract_blocks(with_lead) == ["Title", short_text, body, "Last"]


@pytest.mark.parametrize(
    "label", ["Comments", "2 replies", "Kommentare (2)", "Leave a reply:"]
)
def test_removes_comment_section_identified_by_heading(label):
    comments = f"<div><h2>{label}</h2><div><p>First!</div><div><p>Second.</div></div>"
    markup = f"<div><h1>Title</h1><p>Body.</div>{comments}<p>Last"
    assert (
        extract_blocks(markup)
        == extract_blocks(f"<main>{markup}")
        == ["Title", "Body.", "Last"]
    )


@pytest.mark.parametrize(
    "markup",
    [
        "<h1>Syntax</h1><p>Lead.<section><h2>Comments</h2><p>They start with a hash.</section>",
        "<h1>Syntax</h1><p>Lead.<div><h2>Comments</h2><div>Hash.<h2>Strings</h2>Quote.</div></div>",
        "<h1>Title</h1><div><h4>3 comments</h4><p>Body.</div>",
    ],
)
def test_keeps_article_content_that_mentions_comments(markup):
    assert extract_blocks(markup) == [
        text for text in re.split("<[^>]*>", markup) if text
    ]


def test_handles_plain_text_and_malformed_html():
    assert extract_blocks("1 < 2 &amp;amp; 3") == ["1 < 2 &amp; 3"]
    assert extract_blocks("</div>a</P>b<p class='x") == ["a", "b"]
    assert (
        extract_blocks("a<script>never closed")
        == extract_blocks("a<!-- never closed")
        == ["a"]
    )
    assert extract_blocks("<form><h1>Title</h1><p>All in a form.</form>") == [
        "Title",
        "All in a form.",
    ]


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' a&;!-", "<p>", "</p>", "<nav>", "<article>", "<li"])
    )
)
def test_blocks_are_non_empty_and_whitespace_normalized(parts):
    assert all(
        block and block == " ".join(block.split())
        for block in extract_blocks("".join(parts))
    )


@pytest.mark.parametrize(
    "unit", ["<div>a", "<p><b>a", "</p>", "<a ", '<a b="', "<!", "<", "<nav>a", "<h1>a"]
)
def test_pathological_html_is_processed_in_linear_time(unit):
    start = time.process_time()
    extract_blocks(unit * 30_000)
    assert time.process_time() - start < 5


def test_handles_edge_case_rows_and_rejects_invalid_spec(spark):
    long_text = prose(1, 60_000)
    rows = [
        (None, None, None),
        (1, "http://a.example/", ""),
        (2, None, f"<p>{long_text}"),
    ]
    rows += [(3, "http://a.example/", "<div>same</div>")] * 4
    extracted = extract_main_text(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA))
    )
    assert values(extracted, "page_id", "url", "text") == [
        (*row[:2], text) for row, text in zip(rows, ["", "", long_text, *["same"] * 4])
    ]
    assert collect_records(extract_main_text(table(spark, [], PAGE_SCHEMA))) == []
    with pytest.raises(ValueError):
        TemplateSpec(min_pages=1)


def test_extracts_exact_article_text_from_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.1")

    def extract_article_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1].replace(
            "<b>", ""
        )
        parts = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(part for part in parts if part)

    pages = values(spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id", "html")
    expected = [
        (page_id, extract_article_text(markup), len(extract_article_text(markup)))
        for page_id, markup in pages
    ]
    assert values(page_texts(spark, data_dir), "page_id", "text", "n_chars") == expected
