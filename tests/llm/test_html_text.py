"""Test article extraction on synthetic and sample HTML pages."""

from __future__ import annotations

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.made_up_corpus import collect_by_id, generate_text
from tillstar.llm import queries
from tillstar.llm.html_article import extract_article_blocks
from tillstar.llm.html_blocks import Page
from tillstar.llm.html_text import (
    extract_main_text,
    assign_shards,
    find_repeated_windows,
)
from tillstar.llm.urls import extract_host, extract_section
from tillstar.operators.frames import create_small_dataframe

COLUMNS = "page_id long, url string, html string, text string, host string"

# One layout per site. {fixed} is site-wide boilerplate; {other} is page-specific non-article text.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{fixed}</header><nav>{menu}</nav><main><article><header>
        {title}</header>{body}<footer>{other}</footer><section id="comments"><p>{other}</section>
        </article><article><p>{other} {other} {other}</article></main><aside>{other}</aside>""",
    "named": """<div class="page has-sidebar"><div id="topNav">{menu}</div><div class=cookie-notice>
        {fixed}</div><div class="post">{title}{body}<div class="ad">{other}</div></div>
        <div class="comment-list"><p>{other}</p></div><form><p>{other}<input></form></div>""",
    "nameless": """<div class="a">{menu}</div><div class="b"><p>{fixed}</p></div><div class="c">
        {title}<div class="d">{body}<div class="e">Advertisement</div><p class="f">{fixed}</p></div>
        </div><div class="g"><div class="h"><p>{other}</p></div><div class="h"><p>{other}</p></div>
        <div class="h"><p>{other}</p></div></div><div class="i">{fixed}</div>""",
    "flat": "{menu}<p>{fixed}</p>{title}{body}<p>All rights reserved.</p>",
    "table": """<form><table><tr><td>{menu}<td>{title}{body}<td>{menu}
        <tr><td>Printed on demand</table></form>""",
}


def site(layout: str, num_pages: int, first_id: int = 0) -> list[tuple]:
    """Generate (page_id, url, html, expected_text) rows for a site with the given layout."""
    menu = (
        "<ul>"
        + "".join(f'<li><a href="/{n}">{generate_text(2, n)}</a>' for n in range(5))
        + "</ul>"
    )
    rows = []
    for page_id in range(first_id, first_id + num_pages):
        title, *body = (
            generate_text(size, 10 * page_id + i)
            for i, size in enumerate((5, 40, 3, 25))
        )
        html = LAYOUTS[layout].format(
            menu=menu,
            fixed=generate_text(120, 10**6),
            other=generate_text(30, 10 * page_id + 9),
            title=f"<h1>{title}</h1>",
            body="".join(f"<p>{paragraph}</p>" for paragraph in body),
        )
        rows.append(
            (
                page_id,
                f"https://{layout}.test/{page_id}",
                html,
                "\n\n".join([title, *body]),
            )
        )
    return rows


def texts(spark, rows, **options) -> dict[int, str]:
    rows_by_id = collect_by_id(
        extract_main_text(create_small_dataframe(spark, rows, COLUMNS), **options),
        "page_id",
    )
    return {page_id: row.text for page_id, row in rows_by_id.items()}


def extract_single_page(html: str) -> list[str]:
    page = Page(html)
    repeated_flags = [False] * len(page.blocks)
    return [
        block.text
        for block in extract_article_blocks(page, repeated_flags, repeated_flags, 1)
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("a &amp;lt; b&#33; &#x263A;&nbsp;\n c", ["a &lt; b! ☺ c"]),
        (
            "<p>un<b>bro</B>ken<P>one<br>line<br> <br/>next",
            ["unbroken", "one line", "next"],
        ),
        (
            '<script>"</p>"</script><p title="a > b">1 < 2<!-- <p>x --><style>p{}',
            ["1 < 2"],
        ),
        (
            "<title>t</title><p>a <span class='ad'>x <b>y</b></span>b<p hidden>c",
            ["a b"],
        ),
        (
            "<article><h1>T</h1><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>",
            [*"Tabcd"],
        ),
        ("<p>cut off <a href='x", ["cut off"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("<nav>only a menu</nav>", []),
    ],
    ids=lambda value: value[:20] if isinstance(value, str) else "",
)
def test_parses_html_into_text_blocks(html, blocks):
    assert extract_single_page(html) == blocks


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.builds(
            str.format,
            st.sampled_from(["<{}>", "</{}>", "<{} class=ad>", "<{}/>", "{} ", "<{}"]),
            st.sampled_from(
                "a b article main header h1 p div li td form nav br body".split()
            ),
        )
    )
)
def test_malformed_html_yields_nonempty_trimmed_blocks(fragments):
    assert all(
        block and block == block.strip()
        for block in extract_single_page("".join(fragments))
    )


def test_extracts_articles_from_all_layouts(spark, spread_out):
    rows = [
        row
        for index, layout in enumerate(LAYOUTS)
        for row in site(layout, 6, 100 * index)
    ]
    assert texts(spark, rows) == {row[0]: row[3] for row in rows}


def test_boilerplate_is_detected_per_host(spark):
    rows = site("flat", 4)
    other_host_page = (9, "https://elsewhere.test/", rows[0][2])
    extracted = texts(spark, [*rows, other_host_page])
    assert extracted[0] == rows[0][3] and extracted[9].endswith("All rights reserved.")


def test_preserves_duplicate_pages_and_shared_paragraphs(spark):
    rows = site("nameless", 8)
    rows += [(10 + i, *rows[0][1:]) for i in range(3)]
    rows += [
        (20 + i, "https://mirror.test/", *site("named", 1)[0][2:]) for i in range(3)
    ]
    assert texts(spark, rows) == {row[0]: row[3] for row in rows}


def test_host_window_counts_are_independent_of_sharding(spark):
    def build_notices(page_id: int) -> str:
        periods = (period for period in range(1, 9) if page_id % period == 0)
        return "".join(f"<div>{generate_text(9, period)}</div>" for period in periods)

    pages = [
        (n, "big.test", build_notices(n) + f"<p>{generate_text(20, 100 + n)}")
        for n in range(300)
    ]
    pages_df = create_small_dataframe(
        spark, pages, "page_id long, host string, text string"
    )

    def collect_window_counts(shard_bytes: int) -> set[tuple[int, int]]:
        rows = find_repeated_windows(
            assign_shards(pages_df, shard_bytes)[0], 8, 2
        ).collect()
        return {pair for row in rows for pair in zip(row.windows, row.pages)}

    single_shard_counts = collect_window_counts(1 << 22)
    assert single_shard_counts == collect_window_counts(1)
    assert {num_pages for _, num_pages in single_shard_counts} >= {
        300,
        150,
        100,
        75,
        60,
        50,
        43,
        38,
    }
    assert min(num_pages for _, num_pages in single_shard_counts) == 2


def make_multi_template_pages() -> list[tuple]:
    """Generate one host with eight non-semantic templates, each used by under 20% of its pages."""
    rows = site("flat", 6, 900)
    for index, num_pages in enumerate((2, 6, 30, 30, 30, 30, 30)):
        for page_id, url, html, text in site("nameless", num_pages, 100 * index):
            html = html.replace('class="', f'class="{"x" * index}')
            html = html.replace(
                generate_text(120, 10**6), generate_text(120, 10**6 + 1 + index)
            )
            rows.append((page_id, url, html, text))
    return [
        (page_id, f"https://portal.test/{page_id}", *rest) for page_id, _, *rest in rows
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 22, 1 << 13])
def test_detects_all_templates_on_large_host(spark, shard_bytes):
    rows = make_multi_template_pages()
    assert texts(spark, rows, shard_bytes=shard_bytes) == {
        row[0]: row[3] for row in rows
    }


def test_preserves_duplicate_articles_and_shared_paragraphs_on_large_host(spark):
    rows, shared_paragraph = make_multi_template_pages(), generate_text(30, 10**7)
    page_id, url, html, text = rows[-1]
    html_with_new_comments = html.replace(
        generate_text(30, 10 * page_id + 9), generate_text(30, 10**8)
    )
    rows += [(1000, url, html_with_new_comments, text), (1001, *rows[-2][1:])]
    for index in range(20, 25):
        page_id, url, html, text = rows[index]
        last_paragraph = text.rpartition("\n")[2]
        rows[index] = (
            page_id,
            url,
            html.replace(last_paragraph, f"{last_paragraph}<p>{shared_paragraph}"),
            f"{text}\n\n{shared_paragraph}",
        )
    assert texts(spark, rows) == {row[0]: row[3] for row in rows}


def test_handles_edge_case_pages(spark):
    long_text = generate_text(100_000, 1)
    rows = [
        (1, None, "<p>no url"),
        (2, "not a url", "<p>no url"),
        (3, "https://a.test/", None),
        (4, "https://a.test/", ""),
        (5, "https://b.test/", f"<p>{long_text}"),
        (5, "https://b.test/", f"<p>{long_text}"),
        (6, "https://b.test/", "x"),
        (None, "https://b.test/", "no id"),
    ]
    assert texts(spark, rows) == {
        1: "no url",
        2: "no url",
        3: "",
        4: "",
        5: long_text,
        6: "x",
    }
    assert texts(spark, []) == {}


def test_sample_pages_match_reference(spark, sample):
    def expected_article(html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    pages = queries.table(spark, sample, "pages").collect()
    expected = {
        (p.page_id, p.url, expected_article(p.html), len(expected_article(p.html)))
        for p in pages
    }
    assert {
        row[:4] for row in queries.page_articles(spark, sample).collect()
    } == expected


def test_extracts_host_and_section_from_urls(spark):
    urls = ["HTTPS://me@Shop.test:80/toys/1?a=/b/", "//a.test/top", "a.test/x/", None]
    urls_df = create_small_dataframe(spark, zip(urls), "url string")
    url_parts = urls_df.select(
        extract_host(col("url")), extract_section(col("url"))
    ).collect()
    assert url_parts == [
        ("shop.test", "toys"),
        ("a.test", ""),
        (None, ""),
        (None, None),
    ]
