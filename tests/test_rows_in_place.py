"""Tests that jobs affecting few rows avoid a full-table shuffle, even when the key set is too large to broadcast."""

from __future__ import annotations

import pytest

from rowgauge.operators import cleaning, duplicates
from rowgauge.plans.change_feed import MergedTable
from tests.comparing import assert_same_rows
from tests.plans import count_shuffled_rows
from tests.rows import deals, table, update, collect_sorted

_COMPANIES = [
    *(f"Firm {number}" for number in range(2_700)),
    *(f" FIRM {number}" for number in range(298)),
    None,
    " ",
]


@pytest.fixture
def stored(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "2k")
    return deals(
        spark,
        *(
            {"deal_id": f"D-{row_id}", "company_name": name}
            for row_id, name in enumerate(_COMPANIES, 1)
        ),
    )


def test_cleaning_stored_table_shuffles_mostly_duplicate_rows(stored, rules):
    cleaned_df = cleaning.remediate(stored, rules, stored=True)
    assert count_shuffled_rows(cleaned_df) < 800
    assert_same_rows(cleaned_df.collect(), cleaning.remediate(stored, rules).collect())


def test_reading_merged_table_shuffles_mostly_updated_rows(spark, stored, output):
    target = MergedTable(output, "deal_id")
    target.start(stored)
    target.apply(
        table(
            spark,
            "deal_updates",
            [update(n, n, deal_id=f"D-{n % 200 + 1}") for n in range(400)],
        )
    )
    current_df = target.read()
    assert count_shuffled_rows(current_df) < 600
    expected = [("table", row_id) for row_id in range(201, 3_001)] + [
        ("update", n) for n in range(200, 400)
    ]
    assert collect_sorted(current_df, "origin", "origin_id") == expected
    assert all(
        path.endswith(".zstd.parquet") for path in output.read("base").inputFiles()
    )


def test_finding_duplicates_shuffles_mostly_duplicate_rows(stored, rules):
    duplicates_df = duplicates.find_duplicate_rows(stored, rules)
    assert count_shuffled_rows(duplicates_df) < 1_100
    assert collect_sorted(duplicates_df, "row_id", "group_size") == [
        (row_id, 2) for row_id in [*range(1, 299), *range(2_701, 3_001)]
    ]
    flagged_df = duplicates.flag_duplicates(stored, rules).filter("is_duplicate")
    assert collect_sorted(flagged_df, "row_id") == [*range(2_701, 2_999), 3_000]
