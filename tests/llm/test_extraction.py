"""Tests for main text extraction on synthetic websites."""

import html
import re

import pytest
from pyspark.sql.functions import col, lit, size

from lakegauge.llm.extraction import extract_main_text
from lakegauge.llm.markup import TextBlock, parse_page
from lakegauge.llm.page_templates import infer_templates, extract_host
from lakegauge.llm.queries import page_texts
from lakegauge.sources.tables import load_table
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows


def make_sentence(seed: int, n_words: int = 30) -> str:
    return prose(seed, n_words, line_words=n_words)


def render_paragraphs(texts: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


def make_article(page_id: int) -> list[str]:
    """Return a title and paragraphs. Article 0 is shorter than the surrounding ads and comments."""
    body = (
        [make_sentence(100 * page_id + i, 60) for i in range(2 + page_id % 4)]
        if page_id
        else ["Brief."]
    )
    return [make_sentence(-page_id - 1, 4), *body]


def make_non_semantic_page(page_id: int, blocks: list[str]) -> str:
    """Build a page with no semantic tags or class names to identify its sections."""
    comments = "".join(
        f'<div class="k"><h5>reader {page_id}{i}</h5><p>{make_sentence(7000 + 10 * page_id + i)}</p></div>'
        for i in range(page_id % 3 + 1)
    )
    return f"""<body><div><div><a href="/">Home</a> <a href="/{page_id}">More {page_id}</a></div><p>Our motto</p></div>
        <div class="q"><p>{make_sentence(5000 + page_id, 15)}</p></div>
        <div><h1>{blocks[0]}</h1><div class="z">{render_paragraphs(blocks[1:])}<p>Tell your friends about us.</p>
            <div class="y"><h4>Our partners</h4><p>{make_sentence(6000 + page_id, 8)}</p></div>{comments}</div></div>
        <div><p>{make_sentence(1, 200)}</p></div></body>"""


def make_semantic_page(blocks: list[str]) -> str:
    noise = make_sentence(2, 300)
    return f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>"</p>"</script></head>
        <body class="nav-open"><header><h1>Site</h1></header><nav>{noise}</nav><div id="cookie-bar">{noise}</div>
        <div class="has-sidebar"><article><header><h1>{blocks[0]}</h1></header><!-- <p>hidden</p> -->
        {render_paragraphs(blocks[1:2])}<div class="ad">{noise}</div><p hidden>{noise}</p>{render_paragraphs(blocks[2:])}
        <form><p>Sign up</p></form><section class="comments"><article><p>{noise}</p></article></section></article>
        <aside>{noise}</aside></div><footer>{noise}</footer></body></html>"""


def make_pages(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "url string, html string, expected string")


def assert_extracted(pages_df) -> None:
    rows = extract_main_text(pages_df).collect()
    assert len(rows) == pages_df.count()
    assert [row.text for row in rows] == [row.expected for row in rows]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n d<br>e<p>f</p>g", ["a bc d e", "f", "g"]),
        (
            "<P title='x>y'>&lt;p&gt; &amp;amp; &#233;&eacute; 1 < 2</P>",
            ["<p> &amp; éé 1 < 2"],
        ),
        (
            "<ul><li>a<li>b</ul></div><table><tr><td>c<td>d<tr><td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "a<span class='ad'>b<span>c</span>d</span>e<button>f</button><svg/>g",
            ["aeg"],
        ),
        ("<pre><span class='comment'># kept</span></pre>", ["# kept"]),
        ("a<br>b<br> <br/>c", ["a b", "c"]),
        ("a&#" + "9" * 5000 + ";b", ["a\ufffdb"]),
        ("a<script>never closed <p>b", ["a"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("a" + "<b " * 50_000, ["a"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert [
        node.text for node in parse_page(page) if isinstance(node, TextBlock)
    ] == blocks


@pytest.mark.usefixtures("at_scale")
def test_template_locates_article_in_non_semantic_html(spark):
    articles = [
        make_article(page_id) + ["A line in many articles."] * (page_id % 2)
        for page_id in range(12)
    ]
    rows = [
        (
            f"https://a.example/{page_id}",
            make_non_semantic_page(page_id, blocks),
            "\n\n".join(blocks),
        )
        for page_id, blocks in enumerate(articles)
    ]
    assert_extracted(make_pages(spark, rows))
    no_host_df = extract_main_text(make_pages(spark, [(None, *rows[0][1:])]))
    assert no_host_df.filter("text = expected").isEmpty()


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    duplicate_article = make_article(3)
    articles_by_host = {
        "copies": [duplicate_article] * 5,
        "near-copies": [
            [*duplicate_article, make_sentence(seed, 80)] for seed in range(5)
        ],
        "mostly-copies": [duplicate_article] * 6 + [make_article(1), make_article(2)],
    }
    rows = [
        (
            f"http://{host}/{page_id}",
            make_semantic_page(blocks) + f"<!-- {page_id} -->",
            "\n\n".join(blocks),
        )
        for host, articles in articles_by_host.items()
        for page_id, blocks in enumerate(articles)
    ]
    assert_extracted(make_pages(spark, rows))


def test_template_requires_frequent_and_consistently_ordered_text(spark):
    def make_page(page_id: int, fixed_texts: list[str]) -> str:
        return f"<div class='x'>{render_paragraphs([*make_article(page_id), *fixed_texts])}</div>"

    rows = [
        *(
            (f"//ordered/{page_id}", make_page(page_id, ["one", "two"]), "")
            for page_id in range(4)
        ),
        *(
            (
                f"//unordered/{page_id}",
                make_page(page_id, ["one", "two"][:: (-1) ** page_id]),
                "",
            )
            for page_id in range(4)
        ),
        *(
            (f"//repeated/{page_id}", make_page(page_id % 2, ["one"]), "")
            for page_id in range(6)
        ),
    ]
    templates_df = infer_templates(make_pages(spark, rows))
    assert_rows(
        templates_df.select("host", size("fixed_texts")),
        [("ordered", 2), ("unordered", 0)],
    )


def test_handles_edge_case_pages_and_missing_templates(spark):
    long_article = [make_sentence(seed, 200) for seed in range(1500)]
    article = make_article(1)
    rows = [
        ("http://one.example/", None, ""),
        ("http://one.example/", "", ""),
        (None, None, ""),
        ("not a url", "just &quot;text&quot;", 'just "text"'),
        ("http://empty.example/", make_semantic_page([""]), ""),
        (
            "http://long.example/",
            make_semantic_page(long_article),
            "\n\n".join(long_article),
        ),
        *[(None, make_semantic_page(article), "\n\n".join(article))] * 2,
    ]
    pages_df = with_clashing_columns(make_pages(spark, rows)).withColumn("TEXT", lit(0))
    result_df = extract_main_text(pages_df)
    assert_rows(result_df.select("url", "text"), [(url, text) for url, _, text in rows])
    assert_clashing_columns_preserved(result_df)


def test_extracts_full_article_across_layouts(spark):
    body = make_sentence(0)
    layouts = {
        f"<form><div id='header'><h1>Site</h1></div><div class='text-sidebar'><h1>T</h1><p>{body}": [
            "T",
            body,
        ],
        f"<table><tr><td><a>menu</a><td><h2>T</h2><p>{body}<table><tr><td>cell</table><td>side": [
            "T",
            body,
            "cell",
        ],
        f"<main><h1>T</h1><p>lead<section><p>{body}</section><section><h2>end</h2>": [
            "T",
            "lead",
            body,
            "end",
        ],
        f"<div class='a'><h2>T</h2><div class='b'><p>{body}</div><p>unrelated</div>": [
            "T",
            body,
        ],
        f"<div><div class='p'>{body}</div><h2>T</h2><div class='p'>more</div><ul><li>item": [
            body,
            "T",
            "more",
            "item",
        ],
    }
    assert_extracted(
        make_pages(
            spark,
            [(None, page, "\n\n".join(blocks)) for page, blocks in layouts.items()],
        )
    )


def test_extract_host_ignores_scheme_case_user_and_port(spark):
    urls = ["HTTPS://me@A.example:80/x?y", "a.example/@b", "//a.example#c", None]
    hosts_df = spark.createDataFrame([(url,) for url in urls], "url string").select(
        extract_host(col("url"))
    )
    assert hosts_df.collect() == [("a.example",)] * 3 + [("",)]


def test_page_texts_extracts_article_from_every_page(spark, medium_dir):
    def extract_article_text(page: str) -> str:
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    expected = [
        (*row[:2], extract_article_text(row.html))
        for row in load_table(spark, medium_dir, "pages").collect()
    ]
    assert_rows(
        page_texts(spark, medium_dir), [(*row, len(row[2])) for row in expected]
    )
