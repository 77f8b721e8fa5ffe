"""Edge case tests for fuzzy matching, outliers and breakdowns. All rows are synthetic."""

from __future__ import annotations

from datetime import date

from rowgauge.operators import breakdowns, categories, matching
from rowgauge.operators.export_quality import detect_file_regressions, file_scorecards
from rowgauge.operators.outliers import find_peer_outliers
from rowgauge.presets.deals import DEAL_SCHEMA
from rowgauge.sources.exports import Exports
from tests.rows import HEADER, deals, export, record, table, collect_sorted


def test_near_duplicates_require_same_date_and_cluster_transitively(spark):
    df = deals(
        spark,
        {"company_name": "abcdef"},
        {"company_name": "ABCDXY ", "date_sourced": " 2024-3-1"},
        {"company_name": "abzzxy"},
        {"company_name": "abcdef"},
        {"company_name": "abcdef", "date_sourced": "2024-03-02"},
        *[{"company_name": None}] * 2,
    )
    assert sorted(
        matching.find_near_duplicate_pairs(df, "company_name", "date_sourced").collect()
    ) == [
        (date(2024, 3, 1), "abcdef", "abcdxy", 2, 2, 1),
        (date(2024, 3, 1), "abcdxy", "abzzxy", 2, 1, 1),
    ]
    clusters_df = matching.cluster_near_duplicates(
        df, "row_id", "company_name", "date_sourced"
    )
    expected = [
        *((row_id, 1, 4) for row_id in range(1, 5)),
        *((row_id, row_id, 1) for row_id in range(5, 8)),
    ]
    assert (
        collect_sorted(clusters_df, "row_id", "cluster_row_id", "cluster_records")
        == expected
    )


def test_placeholder_names_and_emails_do_not_link_entities(spark, as_if_large):
    addresses = {
        "a": "12",
        "b": "23",
        "c": "3",
        "p": "9",
        "q": "9",
        "r": "9",
        "busy": "145",
        "z": "5",
    }
    rows = [
        (name, f"{user}@mail.example")
        for name, users in addresses.items()
        for user in users
    ]
    entities = matching.cluster_entities(
        table(spark, "name string, mail string", rows), "name", "mail", max_partners=2
    )
    linked = [
        row
        for row in collect_sorted(entities, "name", "entity_key", "entity_names")
        if row[2] > 1
    ]
    assert linked == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)]
    assert entities.count() == len(addresses)


def test_outliers_exclude_boundary_values_and_small_groups(spark):
    amounts = [-21.0, -20.0, *[10.0] * 8, *[20.0] * 8, 50.0, 51.0]
    rows = [("full", amount) for amount in [*amounts, None]] + [
        ("small", amount) for amount in amounts[1:]
    ]
    outliers_df = find_peer_outliers(
        table(spark, "peers string, size double", rows), ["peers"], ["size"]
    )
    assert sorted(outliers_df.collect()) == [
        ("full", "size", -21.0, 10.0, 20.0, "LOW"),
        ("full", "size", 51.0, 10.0, 20.0, "HIGH"),
    ]


def test_monthly_trend_uses_calendar_months_across_gaps(spark):
    scores = [
        ("2023-12-31", 70.0),
        ("2024-1-1", 80.0),
        ("2024-01-31", 90.0),
        ("2024-03-01", 100.0),
        ("TBD", 60.0),
    ]
    trend_df = breakdowns.monthly_trend(
        table(spark, "day string, quality_score double", scores), "day"
    )
    assert sorted(trend_df.collect()) == [
        ("2023-12", 1, 1, 70.0, None, 70.0),
        ("2024-01", 2, 0, 85.0, 70.0, 80.0),
        ("2024-03", 1, 0, 100.0, None, 90.0),
        ("unknown", 1, 1, 60.0, None, None),
    ]


def test_band_transitions_count_improved_degraded_and_removed_records(spark, rules):
    df = deals(
        spark,
        {"industry": "hc", "source": "broker"},
        {},
        {"company_name": "Other", "industry": " "},
    )
    expected = [
        ("75-90", "90+", 1, 1, 0),
        ("90+", "75-90", 1, 0, 1),
        ("90+", "removed", 1, 0, 0),
    ]
    assert sorted(breakdowns.count_band_transitions(df, rules).collect()) == expected


def test_alias_suggestions_require_close_match_and_minimum_length(spark, rules):
    df = deals(
        spark,
        *(
            {"industry": text}
            for text in ["Healthcrae", " HEALTHCRAE", "hx", "hc", "tesla x"]
        ),
    )
    assert sorted(categories.suggest_aliases(df, rules).collect()) == [
        ("industry", "healthcrae", 2, 2, "Healthcare"),
        ("industry", "hx", 1, 1, None),
        ("industry", "tesla x", 1, 4, None),
    ]


def test_export_is_not_penalized_for_missing_columns(spark, rules):
    blank_source_rows = export(
        1, HEADER, *(record(company_name=str(i), source="") for i in range(20))
    )
    two_column_rows = export(2, "deal_id,industry", *["D-1,Education"] * 20)
    exports = Exports(
        table(spark, "export_lines", blank_source_rows + two_column_rows), DEAL_SCHEMA
    )
    assert sorted(file_scorecards(exports, rules).collect()) == [
        (1, 20, 91.9, 92.9, 80.0, 100.0, 100.0),
        (2, 20, None, 100.0, 100.0, None, None),
    ]
    regressions_df = detect_file_regressions(exports, deals(spark, *[{}] * 50), rules)
    assert collect_sorted(regressions_df, "file_id", "dimension", "rule") == [
        (1, "completeness", "source")
    ]
