"""Tests that models are accurate on held-out data, avoid label leakage and handle empty training sets."""

from __future__ import annotations

import random
from collections import Counter
from math import inf
from statistics import median

import pytest
from pyspark.sql import functions as F

from rowgauge.learning import anomalies, duplicate_matcher, ebitda, focus_area
from rowgauge.presets.deals import DEAL_FIELDS
from rowgauge.queries.data import read_deals, read_table
from rowgauge.queries.estimates import TEST_DEALS_FROM, TEST_VERDICTS_FROM
from tests.plans import count_shuffled_rows
from tests.rows import NEW_YEAR, deals, table, collect_sorted

HELD_OUT = {"date_sourced": "2025-07-01"}
EMPTY_DEAL = dict.fromkeys(DEAL_FIELDS)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def test_matcher_is_accurate_symmetric_and_ignores_test_labels(spark, folder, output):
    deals_df = read_deals(spark, folder)
    pairs_df = read_table(spark, folder, "reviewed_pairs")
    scored = (
        duplicate_matcher.run_matcher(deals_df, pairs_df, TEST_VERDICTS_FROM, output)
        .orderBy("pair_id")
        .collect()
    )
    confusion = Counter(
        (row.is_match, row.predicted_match) for row in scored if row.split == "test"
    )
    f1 = (
        2
        * confusion[True, True]
        / (2 * confusion[True, True] + confusion[True, False] + confusion[False, True])
    )
    assert confusion.total() >= 200 and f1 >= 0.9
    assert output.read("evaluation").first().f1 == pytest.approx(f1)

    is_test = F.col("reviewed_at") >= F.lit(TEST_VERDICTS_FROM)
    swapped_df = pairs_df.withColumns(
        {
            "left_row_id": pairs_df.right_row_id,
            "right_row_id": pairs_df.left_row_id,
            "is_match": pairs_df.is_match != is_test,
        }
    )
    rescored = (
        duplicate_matcher.score_pairs(deals_df, swapped_df, TEST_VERDICTS_FROM)
        .orderBy("pair_id")
        .collect()
    )
    assert [row.match_probability for row in rescored] == pytest.approx(
        [row.match_probability for row in scored]
    )


def test_matcher_falls_back_to_field_agreement_without_enough_labels(spark):
    deals_df = deals(spark, {"revenue_usd": inf}, {"revenue_usd": inf}, EMPTY_DEAL)
    pair_rows = [
        (1, 1, 2, None, None),
        (2, 1, 3, False, NEW_YEAR),
        (3, 1, 99, True, NEW_YEAR),
    ]
    pairs_df = table(spark, "reviewed_pairs", pair_rows)
    scored_df = duplicate_matcher.score_pairs(deals_df, pairs_df, TEST_VERDICTS_FROM)
    assert collect_sorted(scored_df, "pair_id", "split", "match_probability") == [
        (1, "open", 1.0),
        (2, "train", 0.0),
    ]


def test_matcher_prefilters_deals_without_shuffle(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    original_spill = duplicate_matcher.spill
    spilled_dfs = []
    monkeypatch.setattr(
        duplicate_matcher,
        "spill",
        lambda df: spilled_dfs.append(df) or original_spill(df),
    )
    deals_df = deals(spark, *({"company_name": f"Firm {i}"} for i in range(2_000)))
    pairs_df = table(
        spark, "reviewed_pairs", [(i, i, i + 100, None, None) for i in range(101)]
    )
    assert collect_sorted(
        duplicate_matcher.score_pairs(deals_df, pairs_df, TEST_VERDICTS_FROM), "pair_id"
    ) == list(range(1, 101))
    assert count_shuffled_rows(spilled_dfs[0]) == 0
    assert 200 <= spilled_dfs[0].count() < 350


def test_focus_area_model_beats_majority_class_baseline(spark, rules, folder, output):
    rows = focus_area.run_focus_area_imputation(
        read_deals(spark, folder), rules, TEST_DEALS_FROM, output
    ).collect()
    [(majority_class, _)] = Counter(
        row.known_focus_area for row in rows if row.split == "train"
    ).most_common(1)
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = sum(
        row.predicted_focus_area == row.known_focus_area for row in test_rows
    ) / len(test_rows)
    assert (
        accuracy
        >= sum(row.known_focus_area == majority_class for row in test_rows)
        / len(test_rows)
        + 0.3
    )
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert output.read("evaluation").collect() == [
        (len(test_rows), pytest.approx(accuracy))
    ]
    assert collect_sorted(output.read("proposals"), "row_id") == sorted(
        row.row_id for row in rows if row.split == "open"
    )


def test_focus_area_model_predicts_only_training_labels(spark, rules):
    deals_df = deals(
        spark,
        {},
        {**HELD_OUT, "focus_area": "bh"},
        {"focus_area": "unheard of"},
        EMPTY_DEAL,
    )
    predictions = (
        focus_area.predict_focus_areas(deals_df, rules, TEST_DEALS_FROM)
        .orderBy("row_id")
        .collect()
    )
    assert [row.split for row in predictions] == ["train", "test", "open", "open"]
    assert {row.predicted_focus_area for row in predictions} == {"Animal Health"}
    untrained_df = focus_area.predict_focus_areas(
        deals(spark, HELD_OUT), rules, TEST_DEALS_FROM
    )
    assert untrained_df.collect() == [(1, "test", "Animal Health", None, None)]


def test_ebitda_model_beats_global_median_margin_baseline(spark, rules, folder, output):
    deals_df = read_deals(spark, folder)
    predictions_df = ebitda.run_ebitda_imputation(
        deals_df, rules, TEST_DEALS_FROM, output
    )
    rows = predictions_df.join(
        deals_df.select("row_id", "revenue_usd"), "row_id"
    ).collect()
    global_margin = median(
        row.ebitda_usd / row.revenue_usd for row in rows if row.split == "train"
    )
    test_rows = [row for row in rows if row.split == "test"]
    error = median(abs(row.predicted_ebitda_usd - row.ebitda_usd) for row in test_rows)
    assert error <= 0.75 * median(
        abs(global_margin * row.revenue_usd - row.ebitda_usd) for row in test_rows
    )
    assert output.read("evaluation").first().median_absolute_error == pytest.approx(
        error, rel=0.02
    )
    assert output.read("estimates").count() == sum(row.split == "open" for row in rows)


def test_margin_uses_most_specific_group_with_enough_training_rows(spark, rules):
    education = {"industry": "Education", "focus_area": "Corporate Training"}
    train_rows = [{}] * 5 + [{**education, "ebitda_usd": 3e6}] * 6
    cases = [
        {"ebitda_usd": None},
        {"focus_area": None, "ebitda_usd": 9e7},
        {**EMPTY_DEAL, "revenue_usd": 2e7},
        {**HELD_OUT, **education, "ebitda_usd": 9e6},
        {"revenue_usd": 5.0},
    ]
    predictions_df = ebitda.predict_ebitda(
        deals(spark, *train_rows, *cases), rules, TEST_DEALS_FROM
    ).orderBy("row_id")
    actual = [
        (row.split, row.predicted_ebitda_usd)
        for row in predictions_df.collect()[len(train_rows) :]
    ]
    assert actual == [("open", 1e6), ("open", 1e6), ("open", 6e6), ("test", 3e6)]
    assert ebitda.predict_ebitda(
        deals(spark, HELD_OUT), rules, TEST_DEALS_FROM
    ).collect() == [(1, "test", 1e6, None)]


def test_unseen_combinations_of_common_values_rank_as_top_anomalies(spark, rules):
    rng = random.Random(5)
    healthcare = {
        "industry": "Healthcare",
        "focus_area": "Animal Health",
        "ebitda_usd": 1e6,
    }
    education = {
        "industry": "Education",
        "focus_area": "Corporate Training",
        "ebitda_usd": 4e6,
    }
    inliers = [
        {
            **rng.choice([healthcare, education]),
            "deal_type": rng.choice(["Platform", "Add-On"]),
        }
        for _ in range(300)
    ]
    outliers = [{**healthcare, "ebitda_usd": 4e6}, {**education, "industry": "hc"}]
    edge_cases = [
        {**healthcare, "ebitda_usd": 4e6, "contact_email": "breaks a rule"},
        {**healthcare, "source": "Conference"},
        EMPTY_DEAL,
    ]
    ranked = (
        anomalies.rank_anomalies(deals(spark, *outliers, *edge_cases, *inliers), rules)
        .orderBy("row_id")
        .collect()
    )
    assert [row.row_id for row in ranked] == [1, 2]
    assert (
        "margin from 40%" in ranked[0].reason
        and "industry Healthcare" in ranked[1].reason
    )
