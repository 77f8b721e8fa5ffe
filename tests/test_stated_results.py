"""Test named queries on small synthetic datasets against hand-computed expected results."""

from __future__ import annotations

from datetime import timedelta
from math import nan

import pyarrow.parquet as pq
import pytest

from rowgauge.presets.deals import DEAL_FIELDS
from rowgauge.queries.catalog import named_queries
from tests.comparing import assert_same_rows
from tests.rows import HEADER, NEW_YEAR, arrow_table, deal, export

ALLOWED_VALUES = [
    ("industry", "Healthcare", None),
    ("industry", "Education", None),
    ("focus_area", "Animal Health", "Healthcare"),
    ("deal_type", "Platform", None),
    ("deal_stage", "Offer", None),
    ("source", "Referral", None),
]
ALIASES = [
    ("industry", "hc", "Healthcare"),
    ("industry", "healthcare", "Healthcare"),
    ("source", "web", "Online"),
]


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a query runner that takes per-row overrides of the default valid deal, plus any extra tables."""

    def run_query(query_name, *deal_overrides, **tables):
        data_dir = tmp_path_factory.mktemp("stated")
        deal_rows = [
            deal(row_id, **overrides)
            for row_id, overrides in enumerate(deal_overrides, 1)
        ]
        for name, rows in {
            "crm_deals": deal_rows,
            "allowed_values": ALLOWED_VALUES,
            "value_aliases": ALIASES,
            **tables,
        }.items():
            pq.write_table(arrow_table(name, rows), data_dir / f"{name}.parquet")
        return named_queries()[query_name](spark, str(data_dir)).collect()

    return run_query


def make_field_records(field, *values):
    return [{field: value} for value in values]


def test_email_flags(run):
    rows = run(
        "flag_emails",
        *make_field_records(
            "contact_email", " A@B.EXAMPLE ", "a@b.c", "é@b.example", " ", None
        ),
    )
    assert [row[2:] for row in sorted(rows)] == [
        (True, False),
        *[(False, True)] * 2,
        *[(False, False)] * 2,
    ]


def test_malformed_email_rows_uses_lenient_pattern(run):
    addresses = (
        "a@@c.example",
        "a b@c.example",
        "",
        None,
        " ",
        "a at b.example",
        "a@b.c",
    )
    rows = run("malformed_email_rows", *make_field_records("contact_email", *addresses))
    assert_same_rows(
        rows,
        [
            (5, "D-1", "Acme", " "),
            (6, "D-1", "Acme", "a at b.example"),
            (7, "D-1", "Acme", "a@b.c"),
        ],
    )


def test_date_sequence_compares_parsed_dates(run):
    review_dates = "2024-9-5", "2024-10-1", " 2024-09-05", None
    rows = run(
        "date_sequence_rows",
        *({"date_sourced": "2024-10-01", "date_reviewed": day} for day in review_dates),
    )
    assert rows == [(1, "D-1", "Acme", "2024-10-01", "2024-9-5")]


def test_revenue_bounds_are_inclusive(run):
    rows = run(
        "revenue_out_of_range_rows",
        *make_field_records(
            "revenue_usd", 1e6, 2e8, 999_999.0, 200_000_001.0, 0.0, nan, None
        ),
    )
    assert [(row.row_id, row.revenue_usd) for row in sorted(rows)] == [
        (3, 999_999),
        (4, 200_000_001),
        (5, 0),
    ]


def test_negative_margins_round_away_from_zero(run):
    amounts = [(16.0, -1.0), (0.0, -1.0), (-4.0, -1.0), (5.0, 0.0), (5.0, nan)]
    rows = run(
        "negative_ebitda_rows",
        *(
            {"revenue_usd": revenue, "ebitda_usd": ebitda}
            for revenue, ebitda in amounts
        ),
    )
    assert [(row.row_id, row.ebitda_margin_pct) for row in sorted(rows)] == [
        (1, -6.3),
        (2, None),
        (3, 25.0),
    ]


def test_missing_value_check_trims_only_spaces_and_rounds_half_up(run):
    rows = run(
        "missing_value_check",
        *make_field_records("industry", None, "", "  ", "\t"),
        {"revenue_usd": nan},
        *[{}] * 11,
    )
    complete = [
        (name, 16, 0, 100.0)
        for name in (
            "deal_id",
            "company_name",
            "focus_area",
            "ebitda_usd",
            "contact_email",
        )
    ]
    assert_same_rows(
        rows, [("industry", 16, 3, 81.3), ("revenue_usd", 16, 1, 93.8), *complete]
    )


def test_nonstandard_values_are_not_normalized_and_ties_share_a_rank(run):
    rows = run(
        "nonstandard_values",
        *make_field_records("industry", "hc", "hc", "", "", " Healthcare", None),
        {"focus_area": "?"},
    )
    assert_same_rows(
        rows,
        [
            ("industry", "hc", 2, 1),
            ("industry", "", 2, 1),
            ("industry", " Healthcare", 1, 3),
        ],
    )


def test_null_counts_include_only_null_and_nan(run):
    rows = run(
        "null_counts",
        {"city": None, "notes": ""},
        {"city": None, "ebitda_usd": nan},
        {"state": "N/A"},
    )
    assert_same_rows(rows, [("city", 2, 66.7), ("ebitda_usd", 1, 33.3)])


def test_status_thresholds_are_inclusive_at_90_and_75(run):
    blank_counts = {"industry": 2, "deal_type": 3, "source": 5, "deal_stage": 6}
    overrides = [
        {name: " " for name, count in blank_counts.items() if index < count}
        for index in range(20)
    ]
    worst = [
        (70.0, "Deal Stage", 1, "Critical"),
        (75.0, "Source", 2, "Needs Attention"),
        (85.0, "Deal Type", 3, "Needs Attention"),
        (90.0, "Industry", 4, "Good"),
    ]
    ranked = sorted(row[4:] for row in run("field_completeness", *overrides))
    assert ranked[:6] == [
        *worst,
        (100.0, "Company Name", 5, "Good"),
        (100.0, "Contact Email", 6, "Good"),
    ]
    statuses = [(rate, label, status) for rate, label, _, status in worst] + [
        (100.0, "Focus Area", "Good")
    ]
    assert (
        sorted(row[3:] for row in run("category_consistency", *overrides)) == statuses
    )


def test_sql_check_counts_match_view_row_counts(spark, run):
    invalid = {
        "industry": "hc",
        "stage_date": "2026-04-10",
        "ebitda_usd": -1.0,
        "contact_email": "none",
    }
    other = {
        "company_name": "Other",
        "industry": "x",
        "source": "",
        "date_reviewed": "2020-1-1",
        "ebitda_usd": -2.0,
    }
    counts = dict(
        run(
            "run_sql_checks",
            invalid,
            invalid | {"deal_id": "D-2"},
            {"company_name": " ACME"},
            other,
        )
    )
    assert counts == {
        **{"1a": 7, "2a": 2, "2b": 0, "2c": 0, "2d": 1, "4a": 1, "5": 1},
        **{"3a": 2, "3b": 1, "3c": 0, "3d": 3, "3e": 2},
    }
    views = [view.name for view in spark.catalog.listTables(pattern="check_*")]
    assert len(views) == 13 and all(
        spark.table(view).count() == counts[view.split("_")[1]] for view in views
    )
    assert spark.table("check_4a_duplicate_group_pages").collect() == [
        ("acme", "2024-03-01", 3, 1, "D-1,D-1,D-2")
    ]


def test_cell_change_history_lists_each_cleaning_step(run):
    original = {"industry": " hc", "city": "", "stage_date": "TBD"}
    duplicate = {"state": " ", "stage_date": "?"}
    rows = run("cell_change_history", original, duplicate)
    expected = [
        (1, "whitespace_trim", "industry", " hc", "hc", True),
        (1, "standardization", "industry", "hc", "Healthcare", True),
        (1, "date_parse", "stage_date", "TBD", None, True),
        (2, "whitespace_trim", "state", " ", None, False),
    ]
    assert_same_rows(rows, expected)


def test_review_queue_has_one_row_per_issue_after_deduplication(run):
    invalid = {
        "date_sourced": "2027-1-1",
        "contact_email": "x",
        "source": "web",
        "deal_owner": " ",
        "ebitda_usd": -1.0,
    }
    rows = run(
        "manual_review_queue",
        invalid,
        invalid,
        {},
        {"company_name": "Small", "revenue_usd": 5.0},
    )
    expected = [
        (1, "FUTURE_DATE", "date_sourced"),
        (1, "INVALID_EMAIL", "contact_email"),
        (1, "INVALID_SEQUENCE", "date_reviewed"),
        (1, "MISSING_CRITICAL", "deal_owner"),
        (1, "NEGATIVE_EBITDA", "ebitda_usd"),
        (1, "UNKNOWN_CATEGORY", "source"),
        (4, "REVENUE_OUTLIER", "revenue_usd"),
    ]
    assert sorted(row[:3] for row in rows) == expected


def test_alias_usage_counts_matches_changes_and_owners(run):
    rows = run(
        "alias_usage",
        {},
        *make_field_records("industry", "HEALTHCARE", " HC"),
        {"industry": "hc", "deal_owner": "B"},
    )
    assert [row[1:2] + row[3:] for row in sorted(rows)] == [
        ("hc", 2, 2, 2, True),
        ("healthcare", 2, 1, 1, True),
        ("web", 0, 0, 0, False),
    ]


def test_timeliness_accepts_blank_dates(run):
    overrides = make_field_records(
        "stage_date", " ", "TBD", "2024-03-05", "2026-04-09", "2026-04-10"
    )
    assert run("timeliness_summary", *overrides, {"date_sourced": "2099-12-31"}) == [
        (6, 1, 2, 2, 2, 33.3)
    ]


def test_export_types_are_inferred_from_well_formed_records(run):
    lines = export(1, "a,b,c,d", '1,2,"3.5",x', "-4,N/A,1e3,5", "too,few") + export(
        2, "a"
    )
    expected = [
        (1, 1, "a", "bigint", 2, 0, 0),
        (1, 2, "b", "double", 2, 1, 0),
        (1, 3, "c", "double", 2, 0, 0),
        (1, 4, "d", "string", 2, 0, 1),
        (2, 1, "a", "string", 0, 0, 0),
    ]
    assert_same_rows(run("infer_export_types", export_lines=lines), expected)


def test_header_drift(run):
    renamed_header = HEADER.replace("source,", "Source,").replace("city", "town")
    lines = (
        export(1, HEADER, "x")
        + export(2, renamed_header)
        + export(3, ",".join(reversed(DEAL_FIELDS)))
    )
    expected = [
        (1, 1, "", "", False, True, True),
        (2, 0, "source,city", "Source,town", False, True, False),
        (3, 0, "", "", True, True, True),
    ]
    assert_same_rows(run("export_header_drift", export_lines=lines), expected)


def test_detects_resent_files_regardless_of_record_order(run):
    files = [("h", "a", "b"), ("h", "b", "a"), ("h", "a", "a"), ("h",), ("h",)]
    lines = [
        line
        for file_id, texts in enumerate(files, 1)
        for line in export(file_id, *texts)
    ]
    assert run("resent_export_files", export_lines=lines) == [(2, 1, 2)]


def test_id_collisions_are_classified_as_repeated_or_reissued(run):
    other_deal = {"deal_id": "B", "company_name": "X"}
    rows = run(
        "deal_id_collisions",
        *make_field_records("deal_id", "A", " A", "a", " ", None, "B"),
        other_deal,
    )
    assert_same_rows(
        rows, [("A", 2, 1, "REPEATED", 1, 2), ("B", 2, 2, "REISSUED", 6, 7)]
    )


def test_field_losses_count_each_duplicate_group_once(run):
    duplicates = (
        {"city": " ", "industry": "hc"},
        {"city": "A", "state": "st"},
        {"city": "B", "notes": None},
    )
    rows = run(
        "duplicate_field_losses", *duplicates, {"company_name": "Alone", "city": None}
    )
    unaffected_fields = [
        (name, 1, 0, 0) for name in DEAL_FIELDS if name not in ("city", "state")
    ]
    assert_same_rows(rows, [("city", 1, 1, 1), ("state", 1, 1, 0), *unaffected_fields])


def test_quality_rollup_includes_all_grouping_sets(run):
    # The three deals score 100, 92.5 and 77.5.
    rows = run(
        "quality_rollup",
        {},
        {"industry": "hc"},
        {"company_name": "B", "source": "web", "contact_email": "x"},
    )
    expected = [
        ("both", "Healthcare", "Referral", 2, 1, 96.25, 96.25),
        ("both", "Healthcare", "Online", 1, 1, 77.5, 77.5),
        ("source", "", "Referral", 2, 1, 96.25, 96.25),
        ("source", "", "Online", 1, 1, 77.5, 77.5),
        ("industry", "Healthcare", "", 3, 2, 90.0, 92.5),
        ("total", "", "", 3, 2, 90.0, 92.5),
    ]
    assert_same_rows(rows, expected)


def test_returns_ten_lowest_scoring_records_per_owner(run):
    valid_deals = make_field_records("company_name", *"abcdefghijk")
    rows = run(
        "worst_records_per_owner",
        *valid_deals,
        {"contact_email": "x"},
        {"company_name": "z", "deal_owner": " "},
    )
    expected = [
        ("", 1, 13, 97.1),
        ("Owner", 1, 12, 85.0),
        *(("Owner", n + 1, n, 100.0) for n in range(1, 10)),
    ]
    assert sorted(row[:3] + row[5:] for row in rows) == expected


def test_missing_field_patterns(run):
    rows = run(
        "missing_field_patterns",
        {},
        {"city": None},
        {"source": " ", "industry": None},
        {"ebitda_usd": nan},
    )
    assert_same_rows(
        rows,
        [
            ("", 0, 0, 2, 50.0),
            ("industry,source", 2, 1, 1, 25.0),
            ("ebitda_usd", 1, 0, 1, 25.0),
        ],
    )


def test_format_patterns_use_first_value_as_example(run):
    rows = run(
        "value_format_patterns",
        *make_field_records("stage_date", "2025-3-5", "2024-1-2", " Tbd", "", None),
    )
    expected = [
        ("", 1, 25.0, ""),
        (" Aaa", 1, 25.0, " Tbd"),
        ("9999-9-9", 2, 50.0, "2025-3-5"),
    ]
    assert sorted(row[1:] for row in rows if row.field == "stage_date") == expected


def test_focus_area_mismatch_requires_different_known_industry(run):
    rows = run(
        "focus_area_mismatches",
        *make_field_records("industry", "hc", " education", "Mining", None),
    )
    assert rows == [(2, "D-1", "Education", "Animal Health", "Healthcare")]


def test_stage_totals_before_and_after_cleaning(run):
    nonstandard = {"company_name": "B", "deal_stage": "offer ", "deal_size_usd": 5.0}
    rows = run(
        "stage_totals_before_after",
        {},
        {},
        nonstandard,
        {"deal_stage": None, "deal_size_usd": nan},
    )
    assert_same_rows(
        rows, [("Offer", 2, 2, 40_000_000.0, 20_000_005.0), ("(other)", 2, 0, 5.0, 0.0)]
    )


def test_rule_pass_rates_before_and_after_cleaning(run):
    rows = run(
        "rule_pass_rates_before_after", {"industry": "hc", "contact_email": "x"}, {}
    )
    expected = [
        ("accuracy", "email_format", 50.0, 0.0, -50.0),
        ("consistency", "industry", 50.0, 100.0, 50.0),
        ("uniqueness", "", 0.0, 100.0, 100.0),
    ]
    assert len(rows) == 25 and sorted(row for row in rows if row.delta) == expected


def test_review_fix_impact_reports_score_deltas(run):
    rows = run(
        "review_fix_impact",
        {"industry": "?"},
        review_fixes=[(1, 1, "industry", "Education", NEW_YEAR)],
    )
    unchanged = [
        (metric, 100.0, 100.0, 0.0, True)
        for metric in ("Completeness", "Accuracy", "Uniqueness")
    ]
    improved = [
        ("Composite", 94.0, 100.0, 6.0, True),
        ("Consistency", 80.0, 100.0, 20.0, True),
    ]
    assert_same_rows(rows, improved + unchanged)


def test_detects_conflicting_verdicts_regardless_of_pair_order(run):
    next_day = NEW_YEAR + timedelta(days=1)
    pairs = [
        (1, 1, 2, False, next_day),
        (2, 2, 1, True, NEW_YEAR),
        (3, 1, 2, True, NEW_YEAR),
    ]
    pairs += [(4, 3, 4, True, next_day), (5, 4, 3, None, None)]
    assert run("conflicting_pair_verdicts", reviewed_pairs=pairs) == [
        (1, 2, 2, 1, False)
    ]
