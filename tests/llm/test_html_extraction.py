"""Tests for HTML main-text extraction. All pages are synthetic."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import documents, generate_text, collect_row_counts
from tillhouse.llm.html_blocks import split_blocks
from tillhouse.llm.html_extraction import (
    TemplateThresholds,
    extract_main_text,
    extract_host_texts,
)


def extract_texts(*pages):
    return extract_host_texts([split_blocks(page) for page in pages])


def make_non_semantic_page(site, article):
    """Build a page with no semantic markup to distinguish the template from the article."""
    return f"<div>{generate_text(-site, 25)}</div><div>Print</div><div>{article}</div><div>© {site}</div>"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<h1>A &amp;\n b&#33;</h1><p>&lt;c&gt;", "A & b!\n\n<c>"),
        ("<p>a<b>b</b>&nbsp;c<br>d<p>e", "ab c d\n\ne"),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>c -->a < b',
            "a < b",
        ),
        (
            "<header>h</header><nav><ul><li>m</nav><p>a</p><aside>s</aside><footer>f",
            "a",
        ),
        (
            "<article><header><h1>t</h1></header>a<footer>f</footer></article>rest",
            "t\n\na",
        ),
        (
            '<p>a<div class="ad-slot">x</div><div id=comments><article>c</article></div>',
            "a",
        ),
        (
            '<div class="cookieBanner">x</div><p hidden>y<p style="display: none">z<p>a',
            "a",
        ),
        (
            '<body class="nav-open"><div class="has-sidebar shadow"><p title="1>0">a',
            "a",
        ),
        (
            '<div class="sidebar-left"><h1>t</h1><p>text<div class="ad">x</div></div>',
            "t\n\ntext",
        ),
        (
            '<div class="post-header"><h1><a>t</a></h1></div><div id="content">a</div>z',
            "t\n\na",
        ),
        ("<p>a<div><h3>2 Comments</h3><p>first<p>second</div><p>b", "a\n\nb"),
        ("<form><p>Sign up<input></form><p>a", "a"),
        ("<form><p>Sign in</p><main><p>a</p><form>Reply</form></main></form>", "a"),
        (
            '<div><a href="/">Home</a> <a>News</a></div><p>see <a>it</a> here',
            "see it here",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>",
            "a\n\nb\n\nc\n\nd\n\ne",
        ),
        ("<p>a <svg/>b</div></span> c<script>never closed", "a b\n\nc"),
        ('<article><h2 id="related-work">t</h2><p>a</article>', "t\n\na"),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_texts(html) == [text]


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &!-x\xa0", "<p", "</", "<a>", "<nav>", "<script"])
    )
)
def test_handles_malformed_html(parts):
    (text,) = extract_texts("".join(parts))
    assert text == text.strip()


def test_overlong_character_references_are_decoded():
    assert extract_texts(f"&#{'0' * 9000}65;&#{'9' * 9000};") == [
        "A\N{REPLACEMENT CHARACTER}"
    ]


def test_detects_non_semantic_template_from_repeated_blocks():
    articles = [generate_text(n, 60) for n in range(10, 14)]
    assert (
        extract_texts(*(make_non_semantic_page(1, article) for article in articles))
        == articles
    )
    assert "Print" in extract_texts(make_non_semantic_page(1, articles[0]))[0]


def test_removes_article_blocks_only_if_shared_by_nearly_all_pages():
    notice = generate_text(1, 20)
    quote = generate_text(2, 20)
    articles = [[generate_text(n, 50), *[quote] * (n < 14)] for n in range(10, 20)]
    pages = [
        f"<article><p>{'<p>'.join(blocks)}<p>{notice} {n}"
        for n, blocks in enumerate(articles)
    ]
    assert extract_texts(*pages) == ["\n\n".join(blocks) for blocks in articles]


def test_preserves_within_page_repeats_and_duplicate_articles():
    paragraph = generate_text(1, 20)
    assert extract_texts(f"<p>{paragraph}<p>{paragraph}", "<p>b") == [
        f"{paragraph}\n\n{paragraph}",
        "b",
    ]
    duplicates = [
        f"<div>Visitor {n}</div><article>{paragraph}</article>" for n in range(9)
    ]
    assert extract_texts(*duplicates) == [paragraph] * 9


def test_detects_templates_per_host_with_large_host_split_into_cohorts(
    spark, as_if_large
):
    texts = {n: generate_text(100 + n, 40) for n in range(200)}
    rows = [
        (n, make_non_semantic_page(1, text), f"https://Big.example/{n}")
        for n, text in texts.items()
    ]
    texts |= {
        300: generate_text(-1, 25),
        301: "",
        302: "",
        None: generate_text(5, 50_000),
    }
    rows += [
        (300, texts[300], "http://other.example:80?x"),
        (301, None, None),
        (302, "", "not a url"),
        *[(None, "<div>" * 5000 + texts[None], None)] * 2,
    ]
    pages_df = documents(spark, rows, "url string")
    pages_df = pages_df.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "site": "host"}
    )
    result_df = extract_main_text(pages_df, cohort_bytes=60_000)
    assert collect_row_counts(result_df, "*") == Counter(
        (n, url, texts[n]) for n, _, url in rows
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def make_single_host_df(spark, pages):
    rows = [(n, f"https://big.example/{n}", html) for n, html in enumerate(pages)]
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(3)


@pytest.mark.parametrize("cohort_bytes", [1, 8_000, 1 << 20])
def test_counts_repeated_text_per_host_regardless_of_cohort_size(
    spark, as_if_large, cohort_bytes
):
    common, rare, notice, quote = (generate_text(-n, 20) for n in range(1, 5))
    pages, texts = [], []
    for n in range(100):
        body = generate_text(100 + n, 40)
        rare_blocks = [rare] * (n >= 76)
        pages.append("<p>".join([*[common] * (n < 30), body, *rare_blocks]))
        texts.append("\n\n".join([body, *rare_blocks]))
    pages_df = make_single_host_df(spark, [*pages, *[pages[-1]] * 5])
    result_df = extract_main_text(pages_df, cohort_bytes=cohort_bytes)
    assert collect_row_counts(result_df, "page_id", "text") == Counter(
        enumerate([*texts, *[texts[-1]] * 5])
    )

    articles = [[generate_text(100 + n, 40), *[quote] * (n < 16)] for n in range(20)]
    pages = [
        "<p>".join(["<main>", *[notice] * (n < 17), *blocks])
        for n, blocks in enumerate(articles)
    ]
    pages += [f"<div>Visitor {n}</div>{pages[0]}" for n in range(5)]
    texts = ["\n\n".join(blocks) for blocks in [*articles, *[articles[0]] * 5]]
    result_df = extract_main_text(
        make_single_host_df(spark, pages), cohort_bytes=cohort_bytes
    )
    assert collect_row_counts(result_df, "page_id", "text") == Counter(enumerate(texts))


def test_removes_template_at_page_count_threshold_despite_low_page_ratio(spark):
    page_threshold = TemplateThresholds().many_pages
    texts = [generate_text(100 + n, 30) for n in range(5 * page_threshold)]
    pages = [
        make_non_semantic_page(1, text) if n < page_threshold else text
        for n, text in enumerate(texts)
    ]
    pages, texts = [*pages, "<main>brief"], [*texts, "brief"]
    assert extract_texts(*pages) == texts
    result_df = extract_main_text(make_single_host_df(spark, pages), cohort_bytes=1)
    assert collect_row_counts(result_df, "page_id", "text") == Counter(enumerate(texts))
