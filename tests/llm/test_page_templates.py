"""Tests that known articles are extracted exactly from synthetic sites."""

import html
import re
from collections import Counter

import pytest

from taskloom.llm import jobs
from taskloom.llm.html_outline import PageOutline
from taskloom.llm.page_slots import (
    ContentSlots,
    get_class_token_orders,
    build_class_hierarchy,
)
from taskloom.llm.page_templates import infer_templates, extract_articles
from taskloom.sources.tables import create_small_table
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import get_sample_data_dir, read_sample_table


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, "page_id BIGINT, url STRING, html STRING")
    ).repartition(3)


def line(seed: int, n_words: int) -> str:
    return " ".join(generate_prose(seed, n_words).split())


def make_non_semantic_page(page_id: int) -> tuple[str, str]:
    """Return (HTML, article text) for a page with unlabeled boilerplate. On page 0 the replies are longer than the article."""
    blocks = [
        line(page_id, 5),
        *(
            line(100 * page_id + k, 60 if page_id else 4)
            for k in range(1, 2 + page_id % 4)
        ),
    ]
    ad_html = (
        "<div class='k7'>Spring sale: three issues for the price of two.</div>"
        * (page_id % 2)
    )
    replies_html = "".join(
        f"<div class='k5'><p>{line(5000 + 9 * page_id + k, 15)}</p></div>"
        for k in range(2)
    )
    return (
        f"<html><body><div class='k1'>The Invented Gazette, since 1901</div><div class='k2'><div class='k3'>"
        f"<h1>{blocks[0]}</h1>{ad_html}{''.join(f'<p>{block}' for block in blocks[1:])}<p>Thanks for reading!</p></div>"
        f"<div class='kx'>{replies_html}</div></div><div class='ky'>{line(9000 + page_id, 9)}</div></body></html>"
    ), "\n\n".join(blocks)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("plain &amp;amp; 1 < 2 &#x1F600;", ["plain &amp; 1 < 2 😀"]),
        ("<P title='a>b'>one\n <B>t</B>wo<br>three", ["one two three"]),
        ("<p>four<script>'</p>'</script><!-- <p>x -->!", ["four!"]),
        (
            "<nav>menu</nav><div class='ad top'>buy</div><article></article><footer>end</footer>",
            [],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1>by me</header><p>Text",
            ["Title", "Text"],
        ),
        (
            "<article><p>Text <span class=ad>buy</span>on</p><section id=comments><p>First post, long",
            ["Text on"],
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><ul><li>a<li>b</ul><aside>c</aside></div>",
            ["Title", "a", "b"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/x>News</a></div><p>Text</div></b><p hidden>no<p>cut <a",
            ["Text", "cut"],
        ),
        ("<div>" * 20_000 + "deep" + "<" * 20_000, ["deep" + "<" * 20_000]),
    ],
    ids=range(9),
)
def test_extraction_falls_back_to_markup_without_template(page, blocks):
    assert ContentSlots(PageOutline(page), ()).article({}) == blocks


def test_token_classes_require_consistent_order_and_nesting():
    class_by_token = dict(zip("aAbBcCdD", (0, 0, 1, 1, 2, 2, 3, 3)))
    token_orders = get_class_token_orders("abBbcBCdDDdA", class_by_token)
    assert token_orders == {0: ["a", "A"], 1: ["b", "B"], 2: ["c", "C"], 3: None}
    assert build_class_hierarchy("abBbcBCdDDdA", token_orders) == {0: None, 1: 0}


def test_template_removes_boilerplate_from_non_semantic_markup(spark):
    pages = [make_non_semantic_page(n) for n in range(12)]
    pages_df = make_pages_df(
        spark,
        [
            (n, f"https://Gazette.example:8080/{n}", page)
            for n, (page, _) in enumerate(pages)
        ],
    )
    assert [row.text for row in sorted(extract_articles(pages_df).collect())] == [
        article for _, article in pages
    ]
    assert "Thanks for reading!" in ContentSlots(PageOutline(pages[1][0]), ()).article(
        {}
    )
    ((host, template),) = infer_templates(pages_df).collect()
    assert host == "gazette.example" and any(part.parent_id == 0 for part in template)


@pytest.mark.parametrize("copies", [10, 500])
def test_duplicated_page_with_unique_markup_keeps_article(spark, copies):
    def make_page(
        page_id: int, seed: int, start_tag: str, footer_html: str
    ) -> tuple[str, str]:
        blocks = [line(seed, 5), line(100 + seed, 60), line(200 + seed, 60)]
        return (
            f"<html><body><div class='k1'>The Invented Gazette</div><aside>{line(300 + page_id, 6)}</aside>"
            f"{start_tag}<h1>{blocks[0]}</h1><p>{blocks[1]}<p>{blocks[2]}{footer_html}</article></body></html>"
        ), "\n\n".join(blocks)

    pages = [
        make_page(n, n, "<article>", "<div class='k9'>Thanks for reading!</div>")
        for n in range(20)
    ]
    pages += [
        make_page(20 + n, 20, "<article id='annual-report'>", "") for n in range(copies)
    ]
    pages_df = make_pages_df(
        spark,
        [
            (n, f"https://gazette.example/{n}", markup)
            for n, (markup, _) in enumerate(pages)
        ],
    )
    assert [row.text for row in sorted(extract_articles(pages_df).collect())] == [
        article for _, article in pages
    ]


def test_extract_articles_handles_edge_case_pages(spark):
    long_page_blocks = [line(n, 30) for n in range(3000)]
    cases = [
        ((1, None, "<p>no address</p>"), "no address"),
        ((None, "nonsense", None), ""),
        ((2, "http://a.example/", ""), ""),
        (
            (3, "http://a.example/long", "<p>".join(long_page_blocks)),
            "\n\n".join(long_page_blocks),
        ),
        *[
            (
                (4, "http://copies.example/", "<h1>Same</h1><p>in every row"),
                "Same\n\nin every row",
            )
        ]
        * 5,
    ]
    extracted = extract_articles(
        make_pages_df(spark, [row for row, _ in cases])
    ).collect()
    assert Counter(map(tuple, extracted)) == Counter(
        (*row[:2], text) for row, text in cases
    )
    assert extract_articles(make_pages_df(spark, [])).count() == 0


def test_job_extracts_article_element_from_every_sample_page(spark):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_sample_table("pages", "sf0.01").to_pylist()
    }
    assert {
        row.page_id: row.text
        for row in jobs.page_articles(spark, get_sample_data_dir("sf0.01")).collect()
    } == expected
