"""Test article extraction on synthetic HTML pages."""

import html
import re
from collections import Counter

import pytest

from tests.llm.brute_force import split_words
from tests.llm.corpus import collect_by_id, generate_prose, with_conflicting_columns
from tidelex.llm import queries
from tidelex.llm.page_trees import parse_page
from tidelex.llm.wrappers import (
    Slot,
    extract_articles,
    extract_host_articles,
    match_trees,
)


def generate_article(seed: int) -> list[str]:
    return [
        generate_prose(seed, 6),
        *(generate_prose(1000 * seed + n, 40) for n in range(1, 3 + seed % 3)),
    ]


def unmarked_page(seed: int) -> str:
    """Build a page with no markup hints that distinguish boilerplate from content."""
    title, *paragraphs = generate_article(seed)
    banner = "<div><p>We use biscuits on this site.</p></div>" if seed % 2 else ""
    return (
        f"<body>{banner}<div><div>The Daily Example</div><div>Since 1900</div></div>"
        f"<div><div><h1>{title}</h1><div>Print this page</div><p>{'<p>'.join(paragraphs)}"
        f"<p>Thank you for reading.</p></div><div><h3>Elsewhere</h3>{generate_prose(-seed, 12)}</div></div>"
        "<div>Example Press, 1 Example Street</div></body>"
    )


def test_tree_matching_preserves_order_and_hierarchy():
    def parse_outline(markup: str) -> Slot:
        return Slot.outline(0, [parse_page(markup)])

    left = parse_outline("<div><h1></h1><p></p></div><ul><li></li></ul><table></table>")
    right = parse_outline("<table></table><div><p></p><h1></h1></div><ul><p></p></ul>")
    size, pairs = match_trees(left, right)
    assert size == 4
    assert [
        (left_index, right_index, len(child_pairs))
        for left_index, right_index, child_pairs in pairs
    ] == [(0, 1, 1), (1, 2, 0)]


def test_boilerplate_is_inferred_from_other_pages():
    seeds = range(1, 9)
    pages = list(map(unmarked_page, seeds))
    assert extract_host_articles(pages) == [
        "\n".join(generate_article(seed)) for seed in seeds
    ]
    assert "Print this page" in extract_host_articles(pages[:1])[0]


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="c1">{menu}</div><div class="c2"><h1>{title}</h1>{body}</div><div class="c3">'
        "{chatter}</div>",
        '<p>{menu}</p><div class="post-{seed}"><h1>{title}</h1><div class="col-8">{body}</div>'
        '<div class="col-4">{aside}</div></div>',
        "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{aside}<tr><td>{aside}</table>",
        "<article><h1>{title}</h1>{body}<div><h3>{seed} comments</h3>{chatter}</div></article>",
    ],
)
def test_variable_text_outside_article_is_excluded(layout):
    pages = [
        layout.format(
            seed=seed,
            title=generate_article(seed)[0],
            body="".join(
                f"<p>{paragraph}</p>" for paragraph in generate_article(seed)[1:]
            ),
            menu=" | ".join(f'<a href="/">section {seed + n}</a>' for n in range(5)),
            aside=generate_prose(-seed - 100, 15),
            chatter="".join(
                f"<div><p>{generate_prose(77 * seed + n, 50)}</p></div>"
                for n in range(3)
            ),
        )
        for seed in range(1, 7)
    ]
    assert extract_host_articles(pages) == [
        "\n".join(generate_article(seed)) for seed in range(1, 7)
    ]


def test_duplicates_and_common_lines_are_not_treated_as_boilerplate():
    articles = [generate_article(1)] * 6 + [[*generate_article(1), "One more line."]]
    articles += [
        [*generate_article(seed), "Filed late."][: -1 if seed % 2 else None]
        for seed in range(2, 14)
    ]
    pages = [
        f"<article><h1>{article[0]}</h1><p>{'<p>'.join(article[1:])}</article>"
        for article in articles
    ]
    for count in (2, 7, len(pages)):
        assert extract_host_articles(pages[:count]) == list(
            map("\n".join, articles[:count])
        )


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;amp; b&nbsp;c &#233;\n\t <b>d</b>e<br>f", "a &amp; b\xa0c é de\nf"),
        (
            '<p>a<script>x = "</p><p>no";</script> b<!-- <p>no --></p><style>p{}</style>',
            "a b",
        ),
        (
            "<title>no</title><nav>no</nav><header><h1>no</h1></header>yes<footer>no",
            "yes",
        ),
        (
            "<article><header><h1>a</h1></header><p>b<aside>no</aside><form>no</form>c",
            "a\nb\nc",
        ),
        (
            '<p>a <span class="ad">no</span>b<div id="cookieNotice">no</div><p hidden>no',
            "a b",
        ),
        (
            '<main><p>a</main><div class="comments"><article><p>no no no no</article></div>',
            "a",
        ),
        (
            '<form><div class="with-sidebar"><h1>a</h1><p>b<aside>no</aside></div></form>',
            "a\nb",
        ),
        (
            "<p>a <a href=x>link</a><ul><li><a href=y>no</a></ul><ul><li>b<li>c",
            "a link\nb\nc",
        ),
        (
            "<div><section><p>a a a a a a a a</section><section><p>b</section>",
            "a a a a a a a a\nb",
        ),
        ("<table><tr><td>a<td>b<tr><td>c<td>d</table>", "a\nb\nc\nd"),
        ("a < b <![odd]]></div></p>c", "a < b\nc"),
    ],
)
def test_single_page_extraction_uses_markup_heuristics(page, text):
    assert extract_host_articles([page]) == [text]


def test_deeply_nested_and_long_pages_are_not_truncated():
    deep_page = "<div>x" * 3000
    long_page = "<h2>x</h2><p>x</p><div>x</div>" * 1000
    assert (
        extract_host_articles([deep_page, deep_page, long_page])
        == ["\n".join("x" * 3000)] * 3
    )


def test_extracts_article_blocks_from_sample_data(spark, medium_data):
    actual = collect_by_id(queries.article_texts(spark, medium_data))
    pages = spark.read.parquet(f"{medium_data}/pages.parquet").collect()
    assert len(actual) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(split_words(html.unescape(part)))
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert actual[page.page_id] == (page.page_id, page.url, text, len(text))


def test_handles_large_host_and_edge_case_rows(spark):
    rows = [
        (n, f"https://www.Example.org:8/{n}", unmarked_page(n)) for n in range(1, 200)
    ]
    edge_case_rows = [
        (None, None, "<p>a"),
        (0, "::", None),
        (0, "", ""),
        *[(500, "x.org", "<p>b")] * 2,
    ]
    pages_df = spark.createDataFrame(
        rows + edge_case_rows, "page_id long, url string, html string"
    )
    actual = (
        extract_articles(with_conflicting_columns(pages_df))
        .select("page_id", "text")
        .collect()
    )
    expected = [(n, "\n".join(generate_article(n))) for n in range(1, 200)]
    assert Counter(actual) == Counter(
        [*expected, (None, "a"), *[(0, ""), (500, "b")] * 2]
    )


def article_page(seed: int) -> str:
    title, *paragraphs = generate_article(seed)
    return f"<article><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</article>"


def extract_host(spark, pages: list[str]) -> list[str]:
    rows = [(n, f"https://example.org/{n}", page) for n, page in enumerate(pages)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [row.text for row in sorted(extract_articles(pages_df).collect())]


def test_learns_rare_layout_and_preserves_duplicate_pages_on_large_host(spark):
    duplicate_page = f"<main><h1>{generate_article(0)[0]}</h1><p>{'<p>'.join(generate_article(0)[1:])}</main>"
    pages = [*map(unmarked_page, range(1, 101)), *map(article_page, range(101, 3201))]
    seeds = [*range(1, 3201), *[0] * 100]
    assert extract_host(spark, pages + [duplicate_page] * 100) == [
        "\n".join(generate_article(n)) for n in seeds
    ]


def test_outlines_from_same_host_share_one_wrapper(spark):
    def make_unique_div(seed: int) -> str:
        class_name = "".join(chr(ord("q") + int(digit)) for digit in str(seed))
        return f'<div class="{class_name}">Box</div>'

    layouts = [unmarked_page, *[article_page] * 32]
    pages = [
        layouts[seed % 33](seed) + make_unique_div(seed) for seed in range(1, 1200)
    ]
    expected = ["\n".join(generate_article(seed)) for seed in range(1, 1200)]
    assert extract_host(spark, pages) == extract_host_articles(pages) == expected
