"""Tests for extracting the main text from web pages. All pages are synthetic."""

from __future__ import annotations

import html
import random
import re
from collections import defaultdict
from functools import cache
from itertools import combinations, pairwise
from os.path import commonprefix
from urllib.parse import urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowgauge.llm.alignment import find_lcs_positions
from rowgauge.llm.html_extraction import extract_main_text, select_main_lines, outline
from rowgauge.llm.html_lines import extract_visible_lines
from rowgauge.llm.queries import page_texts
from rowgauge.queries.data import read_table
from tests.llm.corpora import make_df, sort_rows, prose, with_clashing_columns


def run_extraction(spark, rows):
    pages = with_clashing_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    return sort_rows(extract_main_text(pages).select("page_id", "text").collect())


def make_non_semantic_page(section, *paragraphs):
    """Build a page with no semantic tags to distinguish the template from the article."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div>Home</div><div>All about {section}</div><div>{body}</div><div><p>Call the {section} desk</p></div>"


@settings(max_examples=300)
@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 5), max_size=25)
)
def test_alignment_finds_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    positions = find_lcs_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[position] in right_iter for position in positions)


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        (
            "<p>a <b>bo</b>ld\n\t&amp;lt;&nbsp;&#233;<br>b<p>c",
            ["a bold &lt; é", "b", "c"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no -->yes',
            ["yes"],
        ),
        ('<a title="a>b">1 < 2 > 0</a> &lt;p&gt;<p class=', ["1 < 2 > 0 <p>"]),
        (
            "<header>h</header><nav><li>n</nav><p>text</i></p><aside>a</aside><footer>f",
            ["text"],
        ),
        (
            '<p>text<span class="top-ad">buy</span> on</p><div id=comments><article><p>me</article></div>',
            ["text on"],
        ),
        (
            '<form><label>Mail<input><button>Go</button></form><p hidden>no<p class="read">yes',
            ["yes"],
        ),
        (
            '<form id="page"><main><header><h1>Title</h1></header><p>text</main></form>',
            ["Title", "text"],
        ),
        (
            '<div class="has-ads"><div><a>Up</a> | <a>Next</a></div><p>a<p><a>source</a><p>b',
            ["a", "source", "b"],
        ),
        (
            "<h1>Title</h1><div>Offer</div><article><p>The whole story</article><p>Me too",
            ["Title", "The whole story"],
        ),
        (
            "<div>The story, in a plain box</div><article><p>Teaser</article>",
            ["The story, in a plain box", "Teaser"],
        ),
        (
            "<ul><li class=ad>buy<li>one<li>two</ul><svg><text>no</text></svg><script>open",
            ["one", "two"],
        ),
    ],
)
def test_extracts_standalone_page_using_markup_only(markup, lines):
    assert select_main_lines(extract_visible_lines(markup), []) == lines


@pytest.mark.parametrize("unit", ["<div>", "<a ", '<a b="', "</b>", "<!", "&"])
def test_parses_pathological_markup_in_linear_time(unit):
    assert extract_visible_lines(f"<p>text</p>{unit * 100_000}")[0].text == "text"


def test_preserves_shared_paragraphs_within_article():
    page, other = (
        f"<article><p>Licence</p><p>{prose(n)}</p><div>Print this</div></article>"
        for n in (1, 2)
    )
    assert select_main_lines(
        extract_visible_lines(page), [outline(extract_visible_lines(other))]
    ) == ["Licence", prose(1)]
    page, other = (
        make_non_semantic_page("x", prose(n), "A saying", prose(n + 2)) for n in (1, 2)
    )
    assert select_main_lines(
        extract_visible_lines(page), [outline(extract_visible_lines(other))]
    ) == [prose(1), "A saying", prose(3)]


def test_removes_section_specific_templates(spark, as_if_large):
    sections = ["news", "shop", "sport"]
    rows = [
        (
            n,
            f"https://a.example/{sections[n % 3]}/{n}",
            make_non_semantic_page(sections[n % 3], prose(n)),
        )
        for n in range(90)
    ]
    assert run_extraction(spark, rows) == sort_rows((n, prose(n)) for n in range(90))


def test_handles_duplicates_standalone_pages_and_edge_case_rows(spark):
    page = make_non_semantic_page("x", prose(1))
    other = make_non_semantic_page("x", prose(2))
    many_lines = [f"line {n}" for n in range(30_000)]
    full_text = f"Home\nAll about x\n{prose(1)}\nCall the x desk"
    cases = [
        (1, "http://a.example/story", page, prose(1)),
        (1, "http://a.example/story", page, prose(1)),
        (None, "https://A.example:8443/story/?ref=feed#top", page, prose(1)),
        (2, "http://a.example/story-print", page, prose(1)),
        (3, "http://a.example/about", other, prose(2)),
        (
            4,
            "http://a.example/tale",
            make_non_semantic_page("x", *many_lines),
            "\n".join(many_lines),
        ),
        (5, "http://lone.example/story", page, full_text),
        (6, None, page, full_text),
        (7, "http://b.example/1", None, ""),
        (8, "http://b.example/2", "", ""),
        (9, "http://a.example/about-us", None, ""),
    ]
    assert run_extraction(spark, [case[:3] for case in cases]) == sort_rows(
        (case[0], case[3]) for case in cases
    )
    assert run_extraction(spark, []) == []


@pytest.mark.parametrize(
    "markup",
    [
        '<article class="post comments-open">{}{}</article>',
        '<div class="content-sidebar-wrap"><article>{}{}</article><div class="sidebar"><p>Popular</div></div>',
        '<div class="sidebar-wrapper"><article>{}{}</article></div>',
        '<form id="aspnetForm"><article>{}{}<form><p>Subscribe</form></article></form>',
        '<form id="aspnetForm"><div>{}{}</div></form>',
        '<article><h2 id="related-work">{}</h2><section id="social-history">{}</section></article>',
        '<div><h2 id="comments">{}</h2><section id="social-history">{}</section></div>',
        '<article>{}{}<ol class="comment-list"><li><article><p>'
        + "Me too. " * 300
        + "</article></ol></article>",
    ],
    ids=range(8),
)
def test_preserves_article_despite_boilerplate_like_wrapper_or_section_names(markup):
    page, other = (
        extract_visible_lines(markup.format(f"{prose(n, 5)}<br>", f"<p>{prose(n)}</p>"))
        for n in (1, 2)
    )
    assert (
        select_main_lines(page, [])
        == select_main_lines(page, [outline(other)])
        == [prose(1, 5), prose(1)]
    )


def test_pairs_pages_by_longest_url_prefix_within_host(spark, as_if_large):
    rng = random.Random(3)
    paths = ["".join(rng.choices("x/y", k=rng.randrange(7))) for _ in range(90)]
    urls = sorted({f"{rng.choice('aab')}.example/{path}z" for path in paths})
    # Each pair of pages shares one unique line, so the removed line identifies the paired page.
    url_pairs = list(combinations(urls, 2))
    html_by_url = {
        url: "".join(f"<div>{a} {b}</div>" for a, b in url_pairs if url in (a, b))
        for url in urls
    }
    for page_id, text in run_extraction(
        spark, [(n, f"http://{url}", html_by_url[url]) for n, url in enumerate(urls)]
    ):
        url, other_urls = urls[page_id], set(urls) - {urls[page_id]}
        (paired_url,) = other_urls - set(text.split())
        assert len(commonprefix([url, paired_url])) == max(
            len(commonprefix([url, other])) for other in other_urls
        )


def expected_articles(pages):
    expected = []
    for page_id, url, markup in pages:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    return sort_rows(expected)


def test_query_returns_exact_article_text(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert sort_rows(page_texts(spark, data_dir).collect()) == expected_articles(
        read_table(spark, data_dir, "pages").collect()
    )


def test_query_extracts_articles_by_diffing_pages_without_semantic_tags(
    spark, data_root, tmp_path
):
    def obfuscate_template(url, markup):
        before, after = (
            f"<div><p>{prose(part + url.split('/')[2].lower(), 60)}</p></div>"
            for part in "ab"
        )
        padded = markup.replace("<article>", f"{before}<article>").replace(
            "</article>", f"</article>{after}"
        )
        return re.sub(r'(</?)(?:nav|article|footer|div class="ad")>', r"\1div>", padded)

    pages = read_table(spark, str(data_root / "sf0.1"), "pages").collect()
    rows = [
        (page_id, url, obfuscate_template(url, markup))
        for page_id, url, markup in pages
    ]
    make_df(spark, "page_id long, url string, html string", rows).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    mismatches = set(expected_articles(pages)).difference(
        sort_rows(page_texts(spark, str(tmp_path)).collect())
    )

    # Mismatches are allowed only where adjacent pages share a sentence, which is indistinguishable from the template.
    lines_by_url = defaultdict(set)
    for _, url, markup in pages:
        lines_by_url[urlsplit(url)[1:3]].update(outline(extract_visible_lines(markup)))
    overlapping = {
        url_key
        for pair in pairwise(sorted(lines_by_url))
        if lines_by_url[pair[0]] & lines_by_url[pair[1]]
        for url_key in pair
    }
    assert {urlsplit(url)[1:3] for _, url, *_ in mismatches} <= overlapping
    assert len(mismatches) < 0.05 * len(pages)
