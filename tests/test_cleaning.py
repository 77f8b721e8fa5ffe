"""Tests for cleaning, its audit log and deduplication. All rows and their defects are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowgauge.functions.fields import MissingColumnsError
from rowgauge.operators import categories, cleaning, duplicates
from rowgauge.operators.profiling import scorecard
from rowgauge.operators.repairs import suggest_repairs
from rowgauge.plans.sql_checks import DealChecks
from rowgauge.presets import event_rules
from rowgauge.queries.data import ALIASES, ALLOWED, read_deals, read_rules
from rowgauge.rules import InlineLookup, TableLookup
from tests.comparing import assert_same_rows
from tests.plans import get_plan
from tests.rows import deals, table, collect_sorted

_DIRTY_DEAL = st.fixed_dictionaries(
    {
        "company_name": st.sampled_from([None, "", " ", "Acme", " ACME\t", "Other"]),
        "date_sourced": st.sampled_from(
            [None, "", "2024-03-01", " 2024-03-01", "2024-3-1", "TBD"]
        ),
        "industry": st.sampled_from([None, "\xa0", "hc", "Healthcare", " bio-TECH"]),
    }
)


def test_remediate_flags_and_preserves_suspect_values(spark, rules):
    cases = [
        ({"stage_date": "2026-04-09", "revenue_usd": 1e6}, "", ""),
        ({"stage_date": "2023-01-01", "revenue_usd": 2e8, "ebitda_usd": 0.0}, "", ""),
        (
            {"stage_date": " 2026-4-10 ", "revenue_usd": None, "ebitda_usd": -1.0},
            "FUTURE_DATE",
            "NEGATIVE_EBITDA",
        ),
        (
            {"date_reviewed": "2024-02-29", "stage_date": "2026-04-10"},
            "INVALID_SEQUENCE",
            "",
        ),
        (
            {"revenue_usd": 0.0, "ebitda_usd": -5.0},
            "",
            "REVENUE_OUTLIER|NEGATIVE_EBITDA",
        ),
    ]
    df = deals(
        spark, *({"company_name": str(i), **case[0]} for i, case in enumerate(cases))
    )
    cleaned = cleaning.remediate(df, rules).orderBy("row_id").collect()
    assert [(row.date_flag, row.financial_flag) for row in cleaned] == [
        case[1:] for case in cases
    ]
    assert (cleaned[2].stage_date, cleaned[2].ebitda_usd) == (date(2026, 4, 10), -1.0)


@given(st.lists(_DIRTY_DEAL, min_size=40, max_size=40))
def test_normalize_and_deduplicate_is_idempotent_and_order_independent(
    spark, rules, row_overrides
):
    industry_rules = replace(rules, category_fields=("industry",))
    df = deals(spark, *row_overrides).select("row_id", *row_overrides[0])
    deduped_df = duplicates.deduplicate(
        cleaning.normalize_text_fields(df, industry_rules), industry_rules
    )
    rerun_df = duplicates.deduplicate(
        cleaning.normalize_text_fields(deduped_df, industry_rules), industry_rules
    )
    shuffled_df = duplicates.deduplicate(
        cleaning.normalize_text_fields(df.repartition(5), industry_rules),
        industry_rules,
    )
    first_id_by_key = {}
    for row_id, overrides in enumerate(row_overrides, 1):
        company, date_sourced = (
            (overrides[name] or "").strip() for name in ("company_name", "date_sourced")
        )
        first_id_by_key.setdefault((company.lower(), date_sourced), row_id)
    deduped_rows = deduped_df.collect()
    assert sorted(row.row_id for row in deduped_rows) == list(first_id_by_key.values())
    assert_same_rows(rerun_df.collect(), deduped_rows)
    assert_same_rows(shuffled_df.collect(), deduped_rows)


def test_repairs_are_suggested_only_when_result_is_valid(spark, rules):
    dates = [
        "3/5/2024",
        " 20240305",
        "2024-03-05 09:30",
        "13/05/2024",
        "2024",
        "2024-3-5",
    ]
    emails = ["a at b.example", "<a@@b,example>", "ask broker", "a@b.example"]
    df = deals(
        spark,
        *({"stage_date": value} for value in dates),
        *({"contact_email": email} for email in emails),
    )
    repairs = collect_sorted(suggest_repairs(df, rules), "row_id", "new_value")
    assert repairs == [
        *((row_id, "2024-03-05") for row_id in (1, 2, 3)),
        (7, "a@b.example"),
        (8, "a@b.example"),
    ]


def test_content_based_ordering_uses_cleaned_values(spark):
    schema = "event_id int, ts date, user_id int, event_type string, value double, props string"
    events_df = table(
        spark,
        schema,
        [
            (1, None, 7, event_type, 5.0, None)
            for event_type in ["purchase", "view", None]
        ],
    )
    cleaned_df = cleaning.remediate(events_df, event_rules(date(2024, 1, 1)))
    assert collect_sorted(cleaned_df, "event_type") == ["Page View"]


def test_remediate_reports_all_missing_required_columns(spark, rules):
    with pytest.raises(MissingColumnsError, match="industry, contact_email"):
        cleaning.remediate(
            deals(spark, {}).drop("industry", "contact_email", "notes"), rules
        )


def test_remediate_allows_missing_amount_columns(spark, rules):
    cleaned_df = cleaning.remediate(
        deals(spark, {}).drop("revenue_usd", "ebitda_usd"), rules
    )
    assert collect_sorted(cleaned_df, "financial_flag") == [""]


def test_field_with_empty_lookups_is_title_cased_and_invalid(spark, rules):
    empty_lookup_rules = replace(
        rules, aliases=InlineLookup({}), allowed=InlineLookup({})
    )
    df = deals(spark, {"industry": "HC"})
    assert collect_sorted(
        cleaning.normalize_text_fields(df, empty_lookup_rules), "industry"
    ) == ["Hc"]
    assert scorecard(df, empty_lookup_rules).first().consistency == 0.0
    assert ("industry", "hc", 1, None, None) in categories.suggest_aliases(
        df, empty_lookup_rules
    ).collect()


def test_builtin_and_stored_lookups_give_same_results(spark, rules, data_root):
    folder = str(data_root / "sf0.001")
    df = read_deals(spark, folder)
    stored_rules = read_rules(spark, folder, ALLOWED, ALIASES)
    assert_same_rows(
        *(
            cleaning.remediate_and_score(df, rule_set).collect()
            for rule_set in (rules, stored_rules)
        )
    )


@pytest.mark.parametrize("large", [False, True])
def test_lookup_over_inline_limit_gives_same_results(request, spark, rules, large):
    if large:
        request.getfixturevalue("as_if_large")
    inline_rules = replace(
        rules, category_fields=("industry", "source"), record_categories=("industry",)
    )
    join_rules = replace(
        inline_rules,
        **{
            name: TableLookup(getattr(inline_rules, name).table(spark), 3)
            for name in ("allowed", "aliases")
        },
    )
    industries = ["hc", None, " ", "Education ", "bio-tech"] * 4
    df = deals(
        spark,
        *(
            {"company_name": str(i), "industry": industry}
            for i, industry in enumerate(industries)
        ),
    )
    assert_same_rows(
        *(
            cleaning.remediate_and_score(df, rule_set).collect()
            for rule_set in (join_rules, inline_rules)
        )
    )


@pytest.mark.parametrize("max_inline", [1, 10])
def test_lookup_with_duplicate_key_is_rejected(spark, max_inline):
    lookup_df = table(
        spark,
        "f string, k string, v string",
        [("industry", "hc", "A"), ("industry", "hc", "B")],
    )
    with pytest.raises(ValueError, match="'hc' more than once"):
        cleaning.standardize(
            deals(spark, {}), TableLookup(lookup_df, max_inline), ["industry"]
        )


def test_null_and_empty_names_share_dedup_key_but_not_sql_group(spark, rules):
    df = deals(
        spark,
        {"company_name": None, "date_sourced": None},
        {"company_name": "", "date_sourced": None},
    )
    assert collect_sorted(duplicates.find_duplicate_rows(df, rules), "group_size") == [
        2,
        2,
    ]
    assert DealChecks(df, rules).duplicate_groups().collect() == []


def test_all_duplicates_of_skewed_key_are_listed_without_broadcasts(
    spark, rules, as_if_large
):
    ids = [f"D-{i * 7919 % 1_000}" for i in range(900)]
    df = deals(
        spark,
        *({"deal_id": deal_id} for deal_id in ids),
        *({"company_name": name} for name in ids[:100]),
    )
    flags = collect_sorted(
        duplicates.flag_duplicates(df, rules),
        "row_id",
        "first_position",
        "is_duplicate",
    )
    assert flags == [
        (row_id, 1 if row_id <= 900 else row_id, 1 < row_id <= 900)
        for row_id in range(1, 1_001)
    ]
    checks = DealChecks(df, rules)
    assert checks.duplicate_groups().collect() == [
        ("acme", "2024-03-01", 900, ",".join(sorted(ids)))
    ]
    pages = collect_sorted(
        checks.duplicate_group_pages(page_size=400), "page_no", "deal_ids"
    )
    assert pages == [
        (page + 1, ",".join(sorted(ids)[page * 400 :][:400])) for page in range(3)
    ]


def test_merge_fills_nulls_from_earliest_populated_duplicate(spark, rules):
    df = deals(
        spark,
        {"city": None, "state": None, "notes": "kept"},
        {"city": None, "state": "B"},
        {"city": "C"},
    )
    merged_df = duplicates.merge_duplicates(df, rules)
    actual = collect_sorted(
        merged_df, "row_id", "city", "state", "notes", "records", "fields_filled"
    )
    assert actual == [(1, "C", "B", "kept", 3, 2)]


def test_title_case_is_precomputed_for_known_values_without_changing_results(spark):
    texts = ["o'vel b2b-labs", "R&D  and_more", "3RD party", "ǆungla ßtraße"]
    df = table(
        spark, "kind string", zip([*texts, " r&d  AND_more ", "other", " ", None])
    )
    no_aliases = InlineLookup({})
    known_values = InlineLookup.of_keys({"kind": texts})
    precomputed_df = cleaning.standardize(df, no_aliases, ["kind"], known_values)
    assert_same_rows(
        precomputed_df.collect(),
        cleaning.standardize(df, no_aliases, ["kind"]).collect(),
    )
    range_df = spark.range(1).selectExpr("string(id) AS kind")
    assert "O'Vel B2B-Labs" in get_plan(
        cleaning.standardize(range_df, no_aliases, ["kind"], known_values)
    )
