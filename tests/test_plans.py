"""Tests for the physical plan properties that keep operators efficient on very large tables."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from rowgauge.operators import cleaning, duplicates, profiling, scoring
from rowgauge.plans.sql_checks import DealChecks
from rowgauge.queries.data import read_deals, read_exports
from tests.plans import get_plan


def _count_operators(df: DataFrame) -> Counter:
    operator_counts = Counter(re.findall(r"^\(\d+\) (\w+)", get_plan(df), re.MULTILINE))
    assert not [
        name
        for name in operator_counts
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", name)
    ]
    return operator_counts


def _count_shuffled_columns(df: DataFrame) -> list[int]:
    return [
        int(count)
        for count in re.findall(r"\) Exchange\nInput \[(\d+)\]", get_plan(df))
    ]


@pytest.fixture(scope="module")
def stored(spark, data_root):
    return read_deals(spark, str(data_root / "sf0.001"))


def test_row_level_steps_are_projections_over_scan(stored, rules):
    assert set(
        _count_operators(
            scoring.score_records(cleaning.clean_rows(stored, rules), rules)
        )
    ) == {
        "Scan",
        "ColumnarToRow",
        "Project",
    }


def test_uniqueness_reads_and_shuffles_only_key_columns(stored, rules):
    summary_df = profiling.uniqueness(stored, rules)
    assert "ReadSchema: struct<company_name:string,date_sourced:string>" in get_plan(
        summary_df
    )
    assert _count_shuffled_columns(summary_df)[0] == 3


def test_cleaning_deduplicates_within_partitions_before_single_shuffle(stored, rules):
    cleaned_df = cleaning.remediate(stored, rules)
    assert _count_operators(cleaned_df)["Exchange"] == 1
    assert re.search(
        r"row_number\(\), 1, Partial.*\) Exchange", get_plan(cleaned_df), re.DOTALL
    )


def test_scores_after_cleaning_shuffle_only_key_position_and_score(stored, rules):
    assert _count_shuffled_columns(
        cleaning.remediate_and_score(stored, rules).select("quality_score")
    ) == [4]


def test_amount_filters_are_pushed_down(stored, rules):
    checks = DealChecks(stored, rules)
    assert re.search(
        r"PushedFilters: .*LessThan\(revenue_usd,1000000.0\)",
        get_plan(checks.revenue_out_of_range()),
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(ebitda_usd,0.0\)",
        get_plan(checks.negative_ebitda()),
    )


def test_check_counts_use_two_scans_excluding_duplicate_key_scan(stored, rules):
    assert (
        get_plan(DealChecks(stored, rules).result_sizes()).count(") Scan parquet") == 2
    )


def test_duplicate_groups_are_filtered_before_sorting(stored, rules):
    plan = get_plan(DealChecks(stored, rules).duplicate_groups())
    assert plan.index(") BroadcastHashJoin") < plan.index("rangepartitioning")


def test_exports_are_parsed_once_without_shuffle(spark, data_root):
    loaded_df = read_exports(spark, str(data_root / "sf0.001")).loaded()
    assert _count_operators(loaded_df)["Exchange"] == 0
    assert get_plan(loaded_df).count("regexp_extract_all") == 1


def test_flag_duplicates_uses_salted_join_and_no_window_on_large_tables(
    stored, rules, as_if_large
):
    flagged_df = duplicates.flag_duplicates(stored, rules)
    assert "Window" not in _count_operators(flagged_df)
    assert re.search(r"Left keys .*_salt", get_plan(flagged_df))
