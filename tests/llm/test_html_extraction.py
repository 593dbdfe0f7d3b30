import html
import random
import re

import pytest
from pyspark.sql import functions as F

from modelkiln.llm import html_extraction, queries
from modelkiln.llm.html_blocks import Page
from modelkiln.llm.html_extraction import (
    BoilerplateConfig,
    extract_main_text,
    count_pages_sharing_windows,
)
from tests.llm.corpus import random_text
from tests.support import assert_rows_equal, read_input


def extract_pages(spark, pages, config=BoilerplateConfig()):
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    df = df.withColumns({name: F.lit(name) for name in ("host", "part", "text")})
    return extract_main_text(df, config).select("page_id", "text")


def make_unlabelled_page(paragraphs, ad_seed):
    """Build a synthetic page with no semantic markup identifying the article."""
    article = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div>{random_text(-1, 12)}</div><div>{random_text(100 + ad_seed, 9)}</div>"
        f"<div>{article}<p>{random_text(-2, 10)}</p></div><div>{random_text(-3, 20)} {paragraphs[0][:5]}</div>"
    )


@pytest.mark.parametrize("min_tokens", [1, 3, 8])
def test_shared_window_counts_match_brute_force(min_tokens):
    rng = random.Random(min_tokens)
    streams = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(12)]
    for stream, actual in zip(
        streams, count_pages_sharing_windows(list(map(list, streams)), min_tokens)
    ):
        expected = [1] * len(stream)
        for start in range(len(stream) - min_tokens + 1):
            n_pages = sum(
                stream[start : start + min_tokens] in other for other in streams
            )
            for position in range(start, start + min_tokens):
                expected[position] = max(expected[position], n_pages)
        assert actual.tolist() == expected


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<P>a&amp;b &lt;i&gt;\n c&nbsp;d<br>e<b>f</b>g<p>next",
            ["a&b <i> c d efg", "next"],
        ),
        (
            '<script>"</p>"</script><!-- <p>no --><p title="a>b">1 < 2</p><style>p{}',
            ["1 < 2"],
        ),
        (
            "<ul><li class=ad>no<li>item</ul><p hidden>no<p>yes <button>no</button>",
            ["item", "yes"],
        ),
        (
            "<header>site</header><article><header><h1>title</h1></header></article>",
            ["title"],
        ),
        (
            '<div class="has-sidebar">in<div id="userComments"><article>no</div>out',
            ["in", "out"],
        ),
        ("<nav><b>menu</nav></div></b>text<a href='cut", ["text"]),
        ("<form><main>wrapped</main>field</form>", ["wrapped"]),
        ('<div class="ad no-print">no</div><div class="no-ads">yes</div>', ["yes"]),
        ('<article class="post tag-cookies category-social">yes</article>', ["yes"]),
        (
            "<p hidden class=x>no<main hidden>no</main><p style='DISPLAY : none'>no<p>yes",
            ["yes"],
        ),
        ('<p title="a class=ad hidden= display:none" data-id=ad>yes', ["yes"]),
        (
            "<article><h2 class=comments-header>no</h2><h2 class=header>yes</h2>",
            ["yes"],
        ),
        ("<p>an <svg/>icon<svg id='i'/> here", ["an icon here"]),
        (
            "<form><nav>no</nav><h1>title</h1>story<div class=ad>no</div></form>",
            ["title", "story"],
        ),
        (
            "<div class=content-sidebar-wrap><article><h1>title</article><aside>no</div>",
            ["title"],
        ),
        ("<div class=related><article><h1>teaser</article></div><p>story", ["story"]),
        (
            "<div class=masthead><h1>site</h1></div><aside><article><h1>teaser</aside>",
            [],
        ),
        ("<form hidden><h1>no</h1></form>", []),
    ],
)
def test_parses_content_blocks_outside_boilerplate(source, expected):
    assert [
        block.text for block in Page(source).blocks if not block.in_furniture
    ] == expected


def test_query_returns_article_text(spark, small):
    def extract_article(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("<p>", article_html)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        return page["page_id"], page["url"], text, len(text)

    assert_rows_equal(
        queries.page_texts(spark, small),
        map(extract_article, read_input(small, "pages")),
    )


@pytest.mark.parametrize(
    "rule", [BoilerplateConfig(), BoilerplateConfig(array_bytes=10_000)]
)
def test_detects_unlabelled_boilerplate_by_repetition(spark, rule):
    articles = [
        [random_text(2 * n + 1000, 30), random_text(2 * n + 1001, 3)] for n in range(60)
    ]
    articles[1].append(articles[2][0])
    articles[3] = articles[4]
    pages = [
        (
            n,
            f"https://{'News' if n % 2 else 'news'}.example:80/{n}",
            make_unlabelled_page(article, n // 2),
        )
        for n, article in enumerate(articles)
    ]
    expected = [(n, "\n\n".join(article)) for n, article in enumerate(articles)]
    assert_rows_equal(extract_pages(spark, pages, rule), expected)


@pytest.mark.parametrize("array_bytes", [2**21, 6000, 500])
def test_removes_notice_with_varying_word_regardless_of_host_partitioning(
    spark, array_bytes
):
    pages, expected = [], []
    for page_id in range(90):
        n = page_id % 60
        article = random_text(n, 60)
        unique_text = random_text(100 + n, 12)
        notice = (
            f"<div>{random_text(-1, 12)} day{n} {random_text(-2, 12)}</div>"
            if n % 20 == 0
            else ""
        )
        # Text on 47 of 60 pages is just below the template threshold; 48 just meets it.
        common = random_text(-3, 15) * (n < 47)
        template = f"{random_text(-4, 15)} {n}" * (n < 48)
        source = f"{notice}<div><p>{article}<p>{common}<p>{template}</div><div>{unique_text}</div>"
        pages.append((page_id, "http://a.example", source))
        expected.append(
            (page_id, "\n\n".join(filter(None, [article, common, unique_text])))
        )
    assert_rows_equal(
        extract_pages(spark, pages, BoilerplateConfig(array_bytes=array_bytes)),
        expected,
    )


@pytest.mark.parametrize("array_bytes", [2**21, 100])
def test_pages_with_identical_text_are_filtered_by_their_own_markup(spark, array_bytes):
    sources = ["<p class=ad>one<p>two", "<p>one<p class=ad>two"]
    pages = [(n, "http://a.example", source) for n, source in enumerate(sources)]
    texts_df = extract_pages(spark, pages, BoilerplateConfig(array_bytes=array_bytes))
    assert_rows_equal(texts_df, [(0, "two"), (1, "one")])


def test_excludes_unique_text_outside_headline_and_article(spark):
    # Synthetic reader comments, with no repetition or CSS class to mark them as boilerplate.
    comments = "".join(
        f"<div class=c7><b>reader</b><p>{random_text(n, 9)}</div>" for n in range(20)
    )
    article = random_text(-1, 40)
    layouts = [
        f"<div><div class=post-header><h1>Title</div><div>{article}</div><p>end</div>{comments}",
        f"<main><article><section><h1>Title<p>{article}</section><p>end</article>{comments}",
        f"<table><tr><td>unique teaser<td><h1>Title</h1>{article}<p>end</table>",
    ]
    pages = [(n, None, layout) for n, layout in enumerate(layouts)]
    assert_rows_equal(
        extract_pages(spark, pages),
        [(n, f"Title\n\n{article}\n\nend") for n in range(3)],
    )


def test_duplicate_articles_are_not_treated_as_templates(spark):
    article = random_text(1, 80)
    pages = [
        (n, "http://a.example", f"<article><p>{article}<p>{n}</article>")
        for n in range(9)
    ]
    pages += [
        (n, "http://b.example", f"<div>{article}</div><div>end</div>")
        for n in range(10, 50)
    ]
    expected = [(n, f"{article}\n\n{n if n < 10 else 'end'}") for n, *_ in pages]
    assert_rows_equal(
        extract_pages(spark, pages, BoilerplateConfig(array_bytes=10_000)), expected
    )


def test_handles_edge_case_pages(spark):
    long_text = random_text(0, 200_000)
    pages = [
        (1, None, None),
        (2, "", ""),
        (None, "no url", "plain"),
        (None, "no url", "plain"),
    ]
    pages += [
        (3, "http://a.example", "<nav>menu</nav>"),
        (3, None, "<div><b>" * 20_000 + long_text),
    ]
    expected = [
        (1, ""),
        (2, ""),
        (None, "plain"),
        (None, "plain"),
        (3, ""),
        (3, long_text),
    ]
    assert_rows_equal(extract_pages(spark, pages), expected)
    assert extract_pages(spark, []).isEmpty()


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_pages_of_partitioned_host_are_parsed_once(
    spark, monkeypatch, max_broadcast_rows
):
    n_parsed = spark.sparkContext.accumulator(0)

    def parse_and_count(source):
        n_parsed.add(1)
        return Page(source)

    monkeypatch.setattr(html_extraction, "Page", parse_and_count)
    monkeypatch.setattr(
        html_extraction, "MAX_BROADCAST_ROWS", max_broadcast_rows, raising=False
    )
    articles = [random_text(n % 12, 40) for n in range(20)]
    pages = [
        (n, "http://a.example", make_unlabelled_page([article], 0))
        for n, article in enumerate(articles)
    ]
    assert_rows_equal(
        extract_pages(spark, pages, BoilerplateConfig(array_bytes=4000)),
        enumerate(articles),
    )
    assert n_parsed.value == len(pages)
