"""Tests for removing boilerplate lines shared across many sites."""

from __future__ import annotations

from rowgauge.llm.line_dedup import find_boilerplate_lines, remove_boilerplate_lines
from rowgauge.llm.queries import documents_without_boilerplate
from rowgauge.llm.queries_sql import DOCUMENTS_WITHOUT_BOILERPLATE
from tests.comparing import assert_matches_sql
from tests.llm.corpora import documents, sort_rows, with_clashing_columns


def collect_results(df):
    return sort_rows(df.select("doc_id", "text", "n_lines", "n_removed").collect())


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark, as_if_large):
    cases = [
        ((1, "Cookies\nOurs\n\nfirst", "a"), (1, "Ours\n\nfirst", 4, 1)),
        ((2, "Ours\n Cookies\r\n\nOurs\nCookies", "b"), (2, "Ours\n\nOurs", 5, 2)),
        ((2, "Ours\n", "a"), (2, "Ours\n", 2, 0)),
        ((None, "Cookies", None), (None, "", 1, 1)),
        ((None, "Cookies", None), (None, "", 1, 1)),
        ((4, None, "c"), (4, None, 0, 0)),
        ((5, "", "d"), (5, "", 0, 0)),
        ((6, "cookies\n", "e"), (6, "cookies\n", 2, 0)),
    ]
    docs = with_clashing_columns(documents(spark, [row for row, _ in cases]))
    cleaned = remove_boilerplate_lines(docs, min_sites=3)
    assert cleaned.columns == [*docs.columns, "n_lines"]
    assert collect_results(cleaned) == sort_rows(expected for _, expected in cases)
    assert remove_boilerplate_lines(docs.limit(0)).collect() == []


def test_keep_first_preserves_duplicate_line_in_first_document(spark):
    docs = documents(spark, [(3, "news", "a"), (2, "news", "b"), (None, "news", "c")])
    cleaned = remove_boilerplate_lines(docs, min_sites=3, keep_first=True)
    assert collect_results(cleaned) == [
        (2, "news", 1, 0),
        (3, "", 1, 1),
        (None, "", 1, 1),
    ]


def test_low_precision_sketches_find_exact_boilerplate_set(spark):
    site_counts = [*range(390, 411), 20, 2000]
    rows = [
        (site, "\n".join(f"on {n}" for n in site_counts if site < n), str(site))
        for site in range(2000)
    ]
    boilerplate = find_boilerplate_lines(
        documents(spark, rows).repartition(5), min_sites=400, precision=7
    ).collect()
    assert {row.occurrences: row.exact for row in boilerplate} == dict.fromkeys(
        range(400, 411), True
    ) | {2000: False}
    assert len(boilerplate) == 12
    assert all(row.sites == row.occurrences for row in boilerplate if row.exact)


def test_cleans_long_document_without_truncation(spark):
    unique_lines = [f"line {index}" for index in range(50_000)]
    docs = documents(
        spark, [(1, "\nAdvert\n".join(unique_lines), "a"), (2, "Advert", "b")]
    )
    assert collect_results(remove_boilerplate_lines(docs, min_sites=2))[0] == (
        1,
        "\n".join(unique_lines),
        99_999,
        49_999,
    )


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        documents_without_boilerplate(spark, str(data_dir)),
        DOCUMENTS_WITHOUT_BOILERPLATE,
        data_dir,
    )
