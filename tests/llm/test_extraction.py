"""Tests for main-text extraction. All pages, sites and reader comments are synthetic test data."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from linkloom.llm.alignment import find_lcs_positions
from linkloom.llm.extraction import Site, extract_main_text, outline
from tests.support import assert_rows_equal, create_df

STORY_HTML = (
    "<h1>Head</h1><p>First paragraph of the story.</p><p>Second <a href=x>one</a>.</p>"
)
TEXT = "Head First paragraph of the story. Second one."
COMMENT_HTML = "<p>A reader's comment, which goes on for much longer than the story that it is about.</p>"


def pages(spark, rows):
    return create_df(
        spark, "page_id bigint, url string, html string", *rows
    ).selectExpr("*", "1 text", "1 key", "1 host")


def make_non_semantic_page(section, *content_lines):
    """Build a page of plain ``<div>`` elements, with no semantic markup to separate content from boilerplate."""
    return "".join(
        f"<div>{line}</div>"
        for line in [
            "Welcome",
            f"{section} desk",
            content_lines[0],
            "Join!",
            *content_lines[1:],
            "Bye",
        ]
    )


@given(
    st.lists(st.integers(0, 6), max_size=25), st.lists(st.integers(0, 8), max_size=25)
)
def test_alignment_is_longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for item in left:
        prev_row, row = row, [0]
        for j, candidate in enumerate(right):
            row.append(
                prev_row[j] + 1 if item == candidate else max(prev_row[j + 1], row[-1])
            )
    positions = find_lcs_positions(left, right)
    remaining = iter(right)
    assert len(positions) == row[-1] and positions == sorted(set(positions))
    assert all(left[position] in remaining for position in positions)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p> a&amp;amp;b\n&#233;&nbsp;&lt;p&gt; <b>c</b>d<br>e<p>1 < 2",
            "a&amp;b é <p> cd e 1 < 2",
        ),
        (
            '<title>x</title><style>x</style><SCRIPT>"</p>"</SCRIPT><!-- <p>x --><p title="a>b">y</div></p>',
            "y",
        ),
        (
            "<p>a<span hidden>x</span><svg><text>x</text></svg><button>x</button></p><p style='display: none'>x",
            "a",
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a b c d e"),
        ("&#" + "9" * 5000 + ";<!--", "\N{REPLACEMENT CHARACTER}"),
        (
            f"<main>{STORY_HTML}<section><h2>2 Comments</h2>{COMMENT_HTML * 2}</section></main>",
            TEXT,
        ),
        (
            f"<header><h1>Site</h1></header><nav>x</nav>{STORY_HTML}<aside>x</aside><form>x</form><footer>x</footer>",
            TEXT,
        ),
        (
            f"<div class=cookieBar>x</div><div>{STORY_HTML}<div class='ad top'>x</div></div><ol id=comments>{COMMENT_HTML}",
            TEXT,
        ),
        (
            f"<body class=has-sidebar><form><div class=no-ads>{STORY_HTML}</div></form><div role=banner>x</div>",
            TEXT,
        ),
        (
            f"<p>x</p><article>{STORY_HTML}<article>{COMMENT_HTML}</article></article><article>{COMMENT_HTML}</article>",
            TEXT,
        ),
        (
            f"<article>{STORY_HTML.replace('<h1>Head</h1>', '<header><h1>Head</h1></header>')}<footer>x</footer>",
            TEXT,
        ),
        (
            f"<div>{STORY_HTML}<ul><li><a href=x>More</a></ul></div><div>{COMMENT_HTML}</div>",
            TEXT,
        ),
        (
            f"<div>{STORY_HTML}</div><article><p>A short comment on it.</p></article>",
            TEXT,
        ),
        (
            STORY_HTML.replace("</h1>", "</h1><div itemprop=articleBody>")
            + "</div><p>x</p>",
            TEXT,
        ),
        (
            f"<div class=with-sidebar>{STORY_HTML.replace('h1', 'h2')}<div class=sidebar>x</div></div>",
            TEXT,
        ),
        (
            "<div>" * 50_000
            + "deep"
            + "<b>" * 50_000
            + "</i>" * 50_000
            + "<a b='" * 50_000,
            "deep",
        ),
    ],
    ids=range(16),
)
def test_outline_extracts_main_text_from_markup_alone(html, expected):
    assert outline(html)["lines"].replace("\n", " ") == expected


@pytest.mark.parametrize("n_ranges", [1, 37])
def test_removes_lines_shared_with_nearest_page_regardless_of_partitioning(
    spark, n_ranges
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", n_ranges)
    sections = [f"section{i:02}" for i in range(30)] * 2
    rows = [
        (
            n,
            f"https://Site.example/{section}/{n}?ref=1",
            make_non_semantic_page(section, f"Own {n}", f"{n}."),
        )
        for n, section in enumerate(sections)
    ]
    result_df = extract_main_text(pages(session, rows))
    assert result_df.select(spark_partition_id()).distinct().count() > n_ranges / 2
    expected = [
        (page_id, f"Own {page_id} {page_id}.", (page_id + 30) % 60, 4)
        for page_id in range(60)
    ]
    assert_rows_equal(
        result_df.select("page_id", "text", "partner_id", "n_shared_lines"), expected
    )


def test_preserves_article_text_despite_duplicates_and_shared_paragraphs(spark):
    semantic_pages = [
        f"<article>{story}<div>Share!</div></article>"
        for story in (STORY_HTML, STORY_HTML, STORY_HTML.replace("Head", "Next"))
    ]
    non_semantic_pages = [
        make_non_semantic_page("news", content) for content in ("Same", "Same", "New")
    ]
    rows = [
        (n, f"http://site{n // 3}.example/{n}", html)
        for n, html in enumerate(semantic_pages + non_semantic_pages)
    ]
    expected = [TEXT, TEXT, TEXT.replace("Head", "Next"), "Same", "Same", "New"]
    assert_rows_equal(
        extract_main_text(pages(spark, rows)).select("page_id", "text"),
        enumerate(expected),
    )


@pytest.mark.parametrize("n_ranges", [1, 13])
def test_finds_partner_for_every_page_when_many_share_content_or_path(spark, n_ranges):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", n_ranges)
    cases = [(f"{host}.example/z", ["New"]) for host in ("copies", "fetches")]
    for n in range(20):
        cases.append((f"copies.example/{n}", ["Same"]))
        cases.append(("fetches.example/story", ["Same", f"Advert {n}"]))
        cases.append((f"queries.example/index.php?id={n}", [f"Own {n}"]))
    rows = [
        (n, f"http://{url}", make_non_semantic_page("news", *content_lines))
        for n, (url, content_lines) in enumerate(cases)
    ]
    result_df = extract_main_text(pages(session, rows)).select(
        "page_id", "text", "n_shared_lines"
    )
    assert_rows_equal(
        result_df,
        [(n, " ".join(content_lines), 4) for n, (_, content_lines) in enumerate(cases)],
    )


def test_finds_partner_across_multiple_partitions_of_superset_pages(spark):
    rng = random.Random(0)
    page_contents = [
        ["Same"],
        *(["Same", f"Reply {n}"] for n in range(60)),
        ["New"],
        *(["Same", f"{n}."] for n in range(20)),
    ]
    rows = [
        (n, f"http://a.example/{n:03}", make_non_semantic_page("news", *content_lines))
        for n, content_lines in enumerate(page_contents)
    ]
    for n in range(100, 250):
        content_lines = rng.sample("abcdefghi", rng.choice([1, 7, 8]))
        rows.append(
            (
                n,
                f"http://b.example/{rng.randrange(99)}",
                make_non_semantic_page("news", *content_lines),
            )
        )
    results = []
    for n_partitions in (1, 11):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        results.append(sorted(extract_main_text(pages(session, rows)).collect()))
    assert (results[0][0].text, results[0][0].partner_id) == ("Same", 61)
    assert results[0] == results[1]


@given(
    st.lists(
        st.frozensets(st.sampled_from("abcde"), min_size=1),
        min_size=1,
        max_size=31,
        unique=True,
    )
)
def test_neighbors_are_nearest_non_superset_pages(line_sets):
    site = Site("a.example")
    for n, lines in enumerate(line_sets):
        site.pages.append(
            outline("<div>".join(lines))
            | {"key": f"{n:02}", "address": f"{n:02}", "page_id": n}
        )
    for n, page in enumerate(site.pages):
        non_superset_ids = [
            page_id
            for page_id, lines in enumerate(line_sets)
            if not line_sets[n] <= lines
        ]
        expected = [page_id for page_id in non_superset_ids if page_id < n][-3:] + [
            page_id for page_id in non_superset_ids if page_id > n
        ][:3]
        neighbors = site.nearest_first(
            page, set(np.frombuffer(page["hashes"], np.int64).tolist())
        )
        assert sorted(neighbor["page_id"] for neighbor in neighbors) == expected


def test_removes_site_wide_boilerplate_paragraph(spark):
    rows = [
        (
            n,
            f"http://a.example/{n}",
            f"<article><h1>Story {n}</h1><p>Subscribe today.</article>",
        )
        for n in range(5)
    ]
    assert_rows_equal(
        extract_main_text(pages(spark, rows)).select("text"),
        [[f"Story {n}"] for n in range(5)],
    )


def test_returns_one_row_per_edge_case_input(spark):
    long_html = "".join(f"<p>line {i}" for i in range(40_000))
    cases = [
        (1, None, "<p>é🙂", "é🙂"),
        (1, None, "<p>é🙂", "é🙂"),
        (None, "not a url", None, ""),
        (2, "http://a.example", "", ""),
        (3, "http://b.example/1", long_html + "<p>one", "one"),
        (4, "http://b.example/2", "<p>two" + long_html, "two"),
    ]
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases])).select(
        "page_id", "url", "text", "n_chars"
    )
    assert_rows_equal(
        result_df, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )
    assert extract_main_text(pages(spark, [])).collect() == []
