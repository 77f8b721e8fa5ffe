"""Tests that sketch and sample estimates stay within their stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from rowgauge.operators import estimates
from rowgauge.queries import data_sql as sql
from rowgauge.queries import estimates as queries
from rowgauge.queries import profiling_sql, scores_sql
from tests.comparing import open_tables
from tests.rows import table


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def exact(folder):
    with open_tables(folder) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


def test_distinct_estimates_are_within_five_percent(spark, folder, exact):
    cells = sql.cells("crm_deals", sql.TEXT_FIELDS)
    counts = exact(
        f"SELECT field, count(value), count(DISTINCT value) FROM {cells} GROUP BY field"
    )
    for actual, (field, non_null_count, distinct_count) in zip(
        sorted(queries.approx_distinct_values(spark, folder).collect()),
        sorted(counts),
        strict=True,
    ):
        assert actual[:2] == (field, non_null_count)
        assert abs(actual.distinct_estimate - distinct_count) <= max(
            0.05 * distinct_count, 2
        )


def test_approx_distinct_counts_empty_strings_and_ignores_nulls(spark):
    df = table(
        spark, "empty string, nothing string", [("", None), ("", None), (None, None)]
    )
    assert estimates.approx_distinct(df, df.columns).collect() == [
        ("empty", 2, 1),
        ("nothing", 0, 0),
    ]


def test_quantile_estimates_are_input_values_within_rank_tolerance(
    spark, folder, exact
):
    amounts = sql.cells(
        sql.tidied(sql.DEALS), sql.AMOUNT_FIELDS, "coalesce(industry, '') AS industry"
    )
    rows = exact(
        f"SELECT industry, field, list(value ORDER BY value) FROM {amounts} WHERE value NOTNULL GROUP BY ALL"
    )
    groups = {(industry, field): values for industry, field, values in rows}
    actual = queries.approx_amount_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*group, p) for group in groups for p in queries.PERCENTILES
    )
    for industry, field, percentile, count, estimate in actual:
        values = groups[industry, field]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        target_rank = count * percentile / 100
        assert count == len(values) and min_rank <= max_rank
        assert max(min_rank - target_rank, target_rank - max_rank) <= 0.001 * count + 1


def test_frequent_values_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1_000
    value = (
        F.when(bucket < 5, " TBD")
        .when(bucket < 10, "tbd")
        .when(bucket < 14, "rare")
        .when(bucket < 300, " ")
    )
    df = spark.range(100_000).select(
        value.otherwise(F.col("id").cast("string")).alias("name")
    )
    ((field, frequent_value, estimate),) = estimates.approx_frequent_values(
        df, ["name"]
    ).collect()
    assert (field, frequent_value) == ("name", "tbd")
    assert abs(estimate - 1_000) <= 500


def test_frequent_values_include_deal_placeholders(spark, folder, exact):
    cells = sql.cells("crm_deals", queries.VARYING_FIELDS)
    rows = exact(
        f"SELECT field, {sql.normalize_key('value')} AS form, count(*) FROM {cells} WHERE form <> '' GROUP BY ALL"
    )
    counts, [(total,)] = {row[:2]: row[2] for row in rows}, exact(
        "SELECT count(*) FROM crm_deals"
    )
    actual = {
        row[:2]: row[2]
        for row in queries.approx_frequent_values(spark, folder).collect()
    }
    assert (
        {key for key, count in counts.items() if count >= 0.01 * total}
        <= set(actual)
        != set()
    )
    assert all(
        abs(estimate - counts[key]) <= 0.005 * total <= counts[key]
        for key, estimate in actual.items()
    )


def test_sampled_rates_are_within_margin_of_error(spark, folder, exact):
    exact_counts = exact(
        f"""
        SELECT 'completeness', field, populated, total FROM ({profiling_sql.FIELD_COMPLETENESS})
        UNION ALL SELECT 'consistency', field, valid, valid + invalid FROM ({profiling_sql.CATEGORY_CONSISTENCY})"""
    )
    sampled = queries.sampled_quality_estimate(spark, folder).collect()
    for actual, (dimension, field, passed, total) in zip(
        sorted(sampled), sorted(exact_counts), strict=True
    ):
        assert actual[:2] == (dimension, field)
        assert abs(actual.sample_size - total / 10) <= 2 * math.sqrt(total)
        assert (
            abs(actual.estimate_pct - passed / total * 100)
            <= actual.margin_pct
            == 300 / math.sqrt(actual.sample_size)
        )


def test_stratified_sample_is_uniform_within_each_band(spark, folder, exact):
    bands = exact(f"""
        SELECT {sql.band("quality_score")}, list(row_id ORDER BY row_id)
        FROM ({scores_sql.RECORD_SCORES}) GROUP BY ALL""")
    sample = queries.stratified_review_sample(spark, folder).collect()
    for band, row_ids in bands:
        sampled_ids = [
            row.row_id
            for row in sample
            if (row.band, row.band_records) == (band, len(row_ids))
        ]
        assert (
            len(set(sampled_ids) & set(row_ids))
            == len(sampled_ids)
            == min(100, len(row_ids))
        )
        assert (
            len(sampled_ids) < 100
            or 25
            <= sum(row_id < row_ids[len(row_ids) // 2] for row_id in sampled_ids)
            <= 75
        )
