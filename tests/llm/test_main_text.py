"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re
from dataclasses import astuple
from html.parser import HTMLParser

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, read, with_conflicting_columns
from tests.support import physical_plan, rows
from tests.support import settings as spark_settings
from tillworks.llm import main_text, queries
from tillworks.llm.html_blocks import Page
from tillworks.llm.suffix_array import count_sharing_streams, suffix_array

DETERMINISTIC_SETTINGS = settings(deadline=None, database=None, derandomize=True)
FRAGMENTS = "<p> </p> <article> </div> <a href=x> <h1> <![ <!-- < > & &#x0; <li> word </ <nav>".split()
TAGS = [
    '<div class="a b" id="">',
    '<p class="x\ny">',
    '<a href="?a&amp;b">',
    '<b hidden="">',
    "<P>",
    "<br/>",
    "</b>",
]
TAGS += [
    "<script>",
    "</script>",
    "<title>",
    "</title>",
    '<div style="display: none">',
    '<td role="main">',
]


@DETERMINISTIC_SETTINGS
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffixes_are_sorted(tokens):
    assert suffix_array(np.array(tokens, np.int64)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


def test_suffixes_of_very_large_tokens_are_sorted():
    assert suffix_array(np.array([1 << 62, 1, 1 << 62, 0])).tolist() == [3, 1, 2, 0]


@DETERMINISTIC_SETTINGS
@given(st.lists(st.text("ab", max_size=15), min_size=1, max_size=5), st.integers(1, 4))
def test_repeats_are_counted_once_per_stream(texts, length):
    streams = [text + str(i) for i, text in enumerate(texts)]
    expected = [
        max(
            [
                1,
                *(
                    sum(stream[start : start + length] in other for other in texts)
                    for start in starts
                ),
            ]
        )
        for stream in streams
        for pos in range(len(stream))
        for starts in [
            range(max(pos - length + 1, 0), min(pos + 1, len(stream) - length + 1))
        ]
    ]
    stream_ids = np.repeat(np.arange(len(streams)), list(map(len, streams)))
    assert (
        count_sharing_streams(
            np.array(list(map(ord, "".join(streams)))), stream_ids, length
        ).tolist()
        == expected
    )


def extract_texts(*html_pages):
    return [
        text
        for text, _ in main_text.extract_host_texts(
            list(html_pages), main_text.Repeats()
        )
    ]


def article(number):
    return [
        generate_text((number, "title"), 5),
        generate_text((number, 1), 40),
        generate_text((number, 2), 30),
    ]


def unmarked_page(number):
    """Build a page whose markup does not distinguish boilerplate from article content."""
    title, first, second = article(number)
    return (
        "<div>Home News Sport Weather and everything else</div><div>We use biscuits to improve this site</div>"
        f"<div>{title}</div><div>{first}</div><div>Tell a friend about this story</div><div>{second}</div>"
        f"<div>Copyright by the Daily Example, all rights reserved since the year {number}</div>"
    )


def pages(spark, records):
    return spark.createDataFrame(records, "page_id bigint, url string, html string")


@pytest.mark.parametrize("cohort_bytes", [2 << 20, 40_000])
def test_removes_unmarked_boilerplate_repeated_within_host(spark, cohort_bytes):
    records = [
        (number, f"https://Daily.example:443/{number}", unmarked_page(number))
        for number in range(200)
    ]
    other_host_record = (200, "http://other.example/?daily.example", unmarked_page(200))
    texts = dict(
        rows(
            main_text.extract_main_text(
                pages(spark, [*records, other_host_record]), cohort_bytes=cohort_bytes
            ),
            "page_id",
            "text",
        )
    )
    assert "We use biscuits" in texts.pop(200)
    assert texts == {number: "\n".join(article(number)) for number in range(200)}


@pytest.mark.parametrize("cohort_bytes", [1_000, 30_000])
def test_splitting_host_into_cohorts_does_not_change_result(spark, cohort_bytes):
    def build_page_with_comments(number):
        title, first, second = article(number)
        comments = "".join(
            f"<div class='c'><p>{generate_text((number, 'remark', n), 30)}</p></div>"
            for n in range(number % 5)
        )
        return f"<div class='w'><div class='a'><h1>{title}</h1><p>{first}<p>{second}</div><div>{comments}</div></div>"

    def build_page_near_thresholds(number):
        inside, outside = (
            "".join(f"<p>{generate_text(n, 12)}" for n in page_counts if number < n)
            for page_counts in [(99, 100), (2, 3)]
        )
        return (
            f"<article><p>{generate_text((number, 'own'))}{inside}</article>{outside}"
        )

    pages_by_host = {
        "copies": [unmarked_page(number) for number in [0] * 12 + [1, 2, 3, 4]],
        "comments": list(map(build_page_with_comments, range(10))),
        "limits": list(map(build_page_near_thresholds, range(150))),
    }
    records = [
        (number, f"//{host}", page)
        for host, host_pages in pages_by_host.items()
        for number, page in enumerate(host_pages)
    ]
    result = main_text.extract_main_text(
        pages(spark, records), cohort_bytes=cohort_bytes
    ).orderBy("page_id")
    actual = rows(result, "url", "text", "n_template_blocks")
    for host, host_pages in pages_by_host.items():
        assert [
            row[1:] for row in actual if row[0] == f"//{host}"
        ] == main_text.extract_host_texts(host_pages, main_text.Repeats())
    assert [
        sum(snippet in row[1] for row in actual)
        for snippet in ("biscuits", generate_text(100, 12), generate_text(99, 12))
    ] == [0, 0, 99]


def test_pages_are_parsed_once_and_shuffled_once(spark, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)
    original_parse = main_text._parse

    def parse_spy(html_pages):
        parse_count.add(len(html_pages))
        return original_parse(html_pages)

    monkeypatch.setattr(main_text, "_parse", parse_spy)
    records = [
        (number, f"//{number % 2}.example", unmarked_page(number))
        for number in range(200)
    ]
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = main_text.extract_main_text(pages(spark, records), cohort_bytes=40_000)
        texts = {row.page_id: row.text for row in result.collect()}
    assert texts == {number: "\n".join(article(number)) for number in range(200)}
    assert parse_count.value == 200
    plan = physical_plan(result).partition("== Initial Plan ==")[0]
    assert "page:binary" not in plan and plan.count("ArrowEvalPython") == 1
    assert len(re.findall(r"- Exchange hashpartitioning\(host#\w+, cohort#", plan)) == 1


def test_duplicate_pages_are_not_treated_as_boilerplate():
    numbers = [0, 0, 0, 0, 0, 0, 1, 2, 3, 4]
    assert extract_texts(*map(unmarked_page, numbers)) == [
        "\n".join(article(number)) for number in numbers
    ]


def test_removes_unmarked_comments_even_when_longer_than_article():
    def build_page_with_comments(number):
        title, first, second = article(number)
        comments = "".join(
            f"<div class='c'><p>{generate_text((number, 'remark', n), 30)}</p></div>"
            for n in range(number % 5)
        )
        return f"<div class='w'><div class='a'><h1>{title}</h1><p>{first}<p>{second}</div><div>{comments}</div></div>"

    assert extract_texts(*map(build_page_with_comments, range(10))) == [
        "\n".join(article(number)) for number in range(10)
    ]


def test_single_page_is_extracted_using_markup():
    page = """<!DOCTYPE html><title>Tab</title><style>p{}</style><script>let s = "</p>x";</script>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
        <div class="layout with-sidebar"><main><article><header><h1>Fish &amp; chips</h1></header>
        <p>One  <b>bo</b>ld\n word &lt;here&gt; &#233;<p>See <a href="/x">this</a> too.<!-- note -->
        <div class="adSlot">Buy now</div><p hidden>Unseen</p><ul><li>First<li>Second</ul>
        <form><label>Mail</label></form><section id="comments"><p>A long and unique remark by one of the
        readers, who has far more to say than the author of the article had.</p></section></article>
        <div>Next story</div></main><aside>More</aside></div><footer>Legal</footer>"""
    assert extract_texts(page) == [
        "Fish & chips\nOne bold word <here> é\nSee this too.\nFirst\nSecond"
    ]


def test_truncated_page_keeps_its_text():
    assert extract_texts("<article><p>Kept</p><p>so far <a hre") == ["Kept\nso far"]
    assert extract_texts("Only text &amp") == ["Only text &"]


@DETERMINISTIC_SETTINGS
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    (text,) = extract_texts(" ".join(fragments))
    assert all(line == " ".join(line.split()) for line in text.split("\n"))


class PageWithoutFastPath(Page):
    parse_starttag, parse_endtag = HTMLParser.parse_starttag, HTMLParser.parse_endtag


@DETERMINISTIC_SETTINGS
@given(st.lists(st.sampled_from(FRAGMENTS + TAGS)))
def test_tag_fast_path_and_serialization_preserve_page(fragments):
    def get_contents(page):
        return (
            page.stream,
            page.n_tokens,
            page.blocks,
            list(map(astuple, page.elements)),
        )

    page = Page("".join(fragments))
    assert (
        get_contents(page)
        == get_contents(Page.unpack(page.pack()))
        == get_contents(PageWithoutFastPath("".join(fragments)))
    )
    assert (
        Page.unpack_stream(page.pack()) == page.stream
        and len(page.stream.split(b" ")) == page.n_tokens
    )


def test_sample_articles_are_extracted_exactly(spark, sample_dir):
    def extract_article_text(page):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*?)(</article>|$)", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read(sample_dir, "pages")
    }
    actual = rows(queries.page_texts(spark, sample_dir), "page_id", "text", "n_chars")
    assert sorted(actual) == [
        (page_id, text, len(text)) for page_id, text in sorted(expected.items())
    ]


def test_returns_text_for_every_edge_case_row(spark):
    long_text = generate_text("long", 100_000)
    duplicate_record = (5, "not a url", "<p>🙂 twice</p>")
    records = [
        (1, None, None),
        (2, "", ""),
        (None, None, "<p>Kept</p>"),
        duplicate_record,
        duplicate_record,
    ]
    records += [
        (6, "//deep.example", "<div>" * 20_000 + long_text),
        (7, "//menu.example", "<nav>Home</nav>"),
    ]
    actual = rows(
        main_text.extract_main_text(with_conflicting_columns(pages(spark, records))),
        "page_id",
        "text",
        "n_chars",
    )
    expected = [
        (1, ""),
        (2, ""),
        (5, "🙂 twice"),
        (5, "🙂 twice"),
        (6, long_text),
        (7, ""),
        (None, "Kept"),
    ]
    assert sorted(actual, key=str) == [
        (page_id, text, len(text)) for page_id, text in expected
    ]
    assert main_text.extract_main_text(pages(spark, [])).isEmpty()
