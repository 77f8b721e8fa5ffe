"""Queries for individual profile report sections and additional column-level statistics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rowgauge.functions.text import null_to_empty
from rowgauge.operators import categories, column_profiles, profiling, reports
from rowgauge.operators.cleaning import standardize
from rowgauge.operators.duplicates import get_duplicate_examples, find_duplicate_keys
from rowgauge.operators.outliers import find_peer_outliers
from rowgauge.presets import order_line_rules
from rowgauge.presets.deals import AMOUNT_FIELDS, DATE_FIELDS, DEAL_FIELDS
from rowgauge.queries.data import (
    ALIASES,
    ALLOWED,
    AUDIT_DATE,
    read_deals,
    read_rules,
    read_table,
)

ORDER_LINE_AUDIT_DATE = date(2001, 1, 1)


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the critical and important fields by completeness, lowest first."""
    completeness_df = profiling.completeness(
        read_deals(spark, data_dir), read_rules(spark, data_dir)
    )
    return reports.completeness_ranking(completeness_df)


def category_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that match each category field's allowed list and assign a status per field."""
    consistency_df = profiling.consistency(
        read_deals(spark, data_dir), read_rules(spark, data_dir, ALLOWED)
    )
    return reports.consistency_breakdown(consistency_df)


def accuracy_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes and failures for the five accuracy rules on emails, dates and amounts."""
    return profiling.accuracy(read_deals(spark, data_dir), read_rules(spark, data_dir))


def uniqueness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of deals that are unique by company and sourcing date."""
    return profiling.uniqueness(
        read_deals(spark, data_dir), read_rules(spark, data_dir)
    )


def lineitem_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four-dimension scorecard for the ``lineitem`` table using the order line rules."""
    return profiling.scorecard(
        read_table(spark, data_dir, "lineitem"), order_line_rules(ORDER_LINE_AUDIT_DATE)
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per deal field, omitting fields that have none."""
    return column_profiles.null_counts(read_deals(spark, data_dir), DEAL_FIELDS)


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category field's distinct count with its number of allowed values."""
    rules = read_rules(spark, data_dir, ALLOWED)
    counts_df = categories.value_counts(read_deals(spark, data_dir), rules)
    return categories.cardinality(counts_df, rules, rules.category_fields)


def invalid_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five distinct invalid values for each category field."""
    rules = read_rules(spark, data_dir, ALLOWED)
    counts_df = categories.value_counts(read_deals(spark, data_dir), rules)
    return categories.invalid_examples(counts_df, rules).withColumnRenamed(
        "first_position", "first_row_id"
    )


def duplicate_company_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten companies that have duplicate deals."""
    rules = read_rules(spark, data_dir)
    examples_df = get_duplicate_examples(
        find_duplicate_keys(read_deals(spark, data_dir), rules), rules
    )
    return examples_df.toDF("rank_no", "company", "first_row_id")


def timeliness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of deals whose three dates are parseable, in chronological order and not in the future."""
    return column_profiles.profile_timeliness(
        read_deals(spark, data_dir), DATE_FIELDS, AUDIT_DATE
    )


def missing_field_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which scored fields tend to be missing together."""
    return column_profiles.profile_missing_patterns(
        read_deals(spark, data_dir), read_rules(spark, data_dir)
    )


def value_format_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of IDs, dates, phone numbers and states to reveal issues that no rule covers yet."""
    columns = ["deal_id", *DATE_FIELDS, "contact_phone", "state"]
    return column_profiles.profile_format_patterns(
        read_deals(spark, data_dir), read_rules(spark, data_dir), columns
    )


def focus_area_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deals whose focus area belongs to a different industry than the one recorded."""
    deals_df = read_deals(spark, data_dir).select(
        "row_id", "deal_id", "industry", "focus_area"
    )
    mismatches_df = categories.find_parent_mismatches(
        deals_df,
        read_rules(spark, data_dir, ALLOWED, ALIASES),
        "industry",
        "focus_area",
    )
    return mismatches_df.withColumnRenamed("expected_parent", "expected_industry")


def peer_group_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier amounts within each focus area, where fixed bounds are too coarse."""
    deals_df = standardize(
        read_deals(spark, data_dir),
        read_rules(spark, data_dir, ALIASES).aliases,
        ["focus_area"],
    )
    peers_df = deals_df.select(
        "row_id", null_to_empty("focus_area").alias("focus_area"), *AMOUNT_FIELDS
    )
    outliers_df = find_peer_outliers(peers_df, ["focus_area"], AMOUNT_FIELDS)
    return outliers_df.select(
        "row_id", "field", "focus_area", "amount", "q1", "q3", "side"
    )
