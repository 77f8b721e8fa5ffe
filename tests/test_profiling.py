"""Tests for table profiling and record scoring using handcrafted rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timezone
from math import nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowgauge.operators import listings, profiling, reports, scoring
from rowgauge.operators.cleaning import remediate
from rowgauge.rules import DuplicateKey, InlineLookup, InRange, NotFuture, RuleSet
from tests.rows import deals, table, collect_sorted

_MISSING_VALUE_FIELDS = (
    "focus_area",
    "revenue_usd",
    "ebitda_usd",
    "deal_size_usd",
    "contact_email",
)


def _make_deals_with_defects(
    spark,
    rules,
    n_rows,
    null_counts,
    typo_counts,
    n_bad_emails,
    n_future_dates,
    n_out_of_range,
    n_duplicates,
):
    """Build deals with exact defect counts. Nulls and duplicates go in the first rows, other defects in the last."""
    overrides = [
        {"company_name": f"Company {i // 2 if i < n_duplicates else i}"}
        for i in range(n_rows)
    ]
    for name, count in zip(_MISSING_VALUE_FIELDS, null_counts, strict=True):
        for override in overrides[:count]:
            override[name] = None
    defects = [
        (name, "misspelt", count)
        for name, count in zip(rules.category_fields, typo_counts, strict=True)
    ]
    defects += [
        ("contact_email", "a at b", n_bad_emails),
        ("stage_date", "2027-01-01", n_future_dates),
    ]
    for name, value, count in [*defects, ("revenue_usd", 9e8, n_out_of_range)]:
        for override in overrides[n_rows - count :]:
            override[name] = value
    return deals(spark, *overrides)


def test_known_defect_counts_produce_expected_scores(spark, rules):
    raw_df = _make_deals_with_defects(
        spark, rules, 525, (77, 47, 77, 79, 100), (125, 33, 85, 88, 77), 29, 24, 10, 50
    )
    cleaned_df = _make_deals_with_defects(
        spark, rules, 500, (74, 45, 74, 78, 98), (0,) * 5, 29, 21, 10, 0
    )
    comparison_df = reports.compare_scorecards(
        profiling.scorecard(raw_df, rules), profiling.scorecard(cleaned_df, rules)
    )
    assert comparison_df.collect() == [
        ("Composite", 91.6, 97.7, 6.1, True),
        ("Completeness", 94.8, 94.7, -0.1, False),
        ("Consistency", 84.2, 100.0, 15.8, True),
        ("Accuracy", 97.3, 97.3, 0.0, True),
        ("Uniqueness", 90.5, 100.0, 9.5, True),
    ]


def test_record_score_per_defect_before_and_after_cleaning(spark, rules):
    cases = [
        ({}, 100.0, 100.0),
        ({"industry": None}, 89.6, 89.6),
        ({"industry": "  "}, 92.5, 89.6),
        ({"industry": " Healthcare "}, 100.0, 100.0),
        ({"industry": "HC"}, 92.5, 100.0),
        ({"industry": "bio-tech"}, 92.5, 92.5),
        ({"focus_area": "ANIMAL HEALTH"}, 100.0, 100.0),
        ({"contact_email": "a b@c.example"}, 85.0, 85.0),
        ({"contact_email": None}, 97.1, 97.1),
        ({"date_reviewed": "2024-02-29"}, 85.0, 85.0),
        ({"stage_date": "2026-04-10"}, 100.0, 100.0),
        ({"date_sourced": "2024-02-30"}, 100.0, 97.1),
        ({"revenue_usd": nan}, 97.1, 97.1),
        ({"revenue_usd": 0.0, "ebitda_usd": -5.0}, 100.0, 100.0),
    ]
    raw_df = deals(
        spark, *({"company_name": str(i), **case[0]} for i, case in enumerate(cases))
    )
    for phase, df in enumerate([raw_df, remediate(raw_df, rules)], 1):
        scores = collect_sorted(
            scoring.score_records(df, rules), "row_id", "quality_score"
        )
        assert [score for _, score in scores] == [case[phase] for case in cases]


def test_skips_rules_with_missing_columns(spark, rules):
    df = deals(spark, {}, {"industry": "HC", "deal_id": None}).select(
        "row_id", "deal_id", "industry"
    )
    assert profiling.scorecard(df, rules).collect() == [
        (2, None, 75.0, 50.0, None, None)
    ]
    assert collect_sorted(scoring.score_records(df, rules), "quality_score") == [
        50.0,
        100.0,
    ]
    report = reports.profile_report(df.drop("industry"), rules).first()
    assert (list(report.completeness), report.consistency, report.uniqueness) == (
        ["deal_id"],
        {},
        None,
    )


def test_table_date_checks_require_all_three_date_columns(spark, rules):
    checks_df = profiling.accuracy(deals(spark, {}).drop("stage_date"), rules)
    assert collect_sorted(checks_df, "check_name") == [
        "ebitda_vs_revenue",
        "email_format",
        "revenue_range",
    ]


def test_all_null_column_scores_zero(spark, rules):
    df = deals(spark, {"industry": None, "contact_email": None})
    assert ("industry", 0, 0, 0.0) in profiling.consistency(df, rules).collect()
    assert ("email_format", 0, 0, 0.0) in profiling.accuracy(df, rules).collect()


def test_scorecard_handles_empty_table(spark, rules):
    assert profiling.scorecard(deals(spark), rules).collect() == [
        (0, None, None, 0.0, 0.0, 100.0)
    ]


def test_profile_counts_all_duplicates_and_sql_summary_excludes_first_occurrence(
    spark, rules
):
    df = deals(spark, *({"company_name": name} for name in ["Acme", " ACME ", "acme"]))
    assert profiling.uniqueness(df, rules).collect() == [(3, 3, 0, 0.0)]
    assert (
        listings.summary(df, rules, ["company_name"], "industry").first().uniqueness_pct
        == 33.3
    )


def test_cross_group_duplicates_count_only_when_enabled(spark, rules):
    df = deals(
        spark,
        {"deal_owner": "A"},
        {"deal_owner": "B"},
        {"deal_owner": "B", "company_name": "Other"},
    )
    within_df, across_df = (
        profiling.scorecard(df, rules, ["deal_owner"], across_groups=flag)
        for flag in (False, True)
    )
    assert collect_sorted(within_df, "deal_owner", "uniqueness") == [
        ("A", 100.0),
        ("B", 100.0),
    ]
    assert collect_sorted(across_df, "deal_owner", "uniqueness") == [
        ("A", 0.0),
        ("B", 50.0),
    ]


def test_report_lists_rules_and_examples_in_order(spark, rules):
    industries = ["z", " Healthcare", "", "z", "b", "a ", "c", "d", "y"]
    df = deals(
        spark,
        *(
            {"industry": industry, "company_name": "CAB"[i % 3]}
            for i, industry in enumerate(industries)
        ),
    )
    profiled_at = datetime(2026, 4, 9, 9, 30, tzinfo=timezone.utc)
    report = reports.profile_report(df, rules, profiled_at).first()
    assert (report.summary.total_records, report.summary.total_columns) == (9, 21)
    assert report.summary.profiled_at.astimezone(timezone.utc) == profiled_at
    assert report.consistency["industry"] == (
        1,
        8,
        8,
        3,
        11.1,
        ["z", "", "b", "a ", "c"],
    )
    assert report.consistency["source"] == (9, 0, None, None, 100.0, [])
    assert report.uniqueness == (9, 9, 0, 0.0, ["c", "a", "b"])


@pytest.mark.parametrize(
    "scores",
    [
        [100.0],
        [49.9, 50.0, 74.9, 75.0, 90.0, 100.0],
        [score / 10 for score in range(173, 972)],
    ],
)
def test_summary_and_histogram_match_numpy(spark, scores):
    counts_df = scoring.score_counts(
        table(spark, "quality_score double", [(score,) for score in scores])
    )
    bin_counts, edges = np.histogram(scores, 20)
    assert sorted(scoring.score_histogram(counts_df).collect()) == list(
        zip(range(20), edges, edges[1:], bin_counts)
    )
    band_counts = np.histogram(scores, [0, 50, 75, 90, 101])[0]
    mean, median = (
        np.round(statistic(scores), 1) for statistic in (np.mean, np.median)
    )
    assert scoring.summarize_scores(counts_df).collect() == [
        (len(scores), mean, median, min(scores), max(scores), *band_counts)
    ]


def test_rule_set_supports_arbitrary_column_names_and_types(spark):
    df = table(
        spark,
        "`n.o` int, `the name` string, `k`` ` int, `a.b` decimal(5, 1), seen date",
        [
            (1, " A", 1, None, date(2030, 1, 1)),
            (2, "a", 1, 7, None),
            (3, "b", 9, 1, date(2020, 1, 1)),
        ],
    )
    custom_rules = RuleSet(
        position=("n.o",),
        duplicate_key=DuplicateKey(normalized=("the name",)),
        critical_fields=("the name", "a.b"),
        category_fields=("k` ",),
        allowed=InlineLookup.of_keys({"k` ": ["1", "2"]}),
        checks={
            "small": InRange("a.b", high=5),
            "past": NotFuture(("seen",), date(2025, 1, 1)),
        },
    )
    assert profiling.scorecard(df, custom_rules).collect() == [
        (3, 66.7, 83.4, 66.7, 66.7, 33.3)
    ]
    assert sorted(row[0] for row in remediate(df, custom_rules).collect()) == [1, 3]
    accuracy_only_df = profiling.scorecard(
        df, replace(custom_rules, table_weights={"accuracy": 1.0})
    )
    assert accuracy_only_df.select(
        F.col("composite_score") == F.col("accuracy")
    ).first()[0]
