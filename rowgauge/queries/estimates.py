"""Queries based on sketches, sampling and ML models. These have error tolerances instead of SQL equivalents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rowgauge.functions.text import null_to_empty
from rowgauge.learning.anomalies import rank_anomalies
from rowgauge.learning.duplicate_matcher import run_matcher
from rowgauge.learning.ebitda import run_ebitda_imputation
from rowgauge.learning.focus_area import run_focus_area_imputation
from rowgauge.operators import estimates
from rowgauge.operators.cleaning import standardize
from rowgauge.operators.review import band_sample
from rowgauge.operators.scoring import score_records
from rowgauge.presets.deals import AMOUNT_FIELDS, TEXT_FIELDS
from rowgauge.queries.data import (
    ALIASES,
    ALLOWED,
    create_output,
    read_deals,
    read_rules,
    read_table,
)

SEED = 42
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
VARYING_FIELDS = (
    "deal_id",
    "company_name",
    "date_sourced",
    "primary_contact",
    "contact_email",
    "contact_phone",
)

# Train/test cutoffs: review verdicts and deals on or after these dates are held out for model evaluation.
TEST_VERDICTS_FROM = date(2026, 3, 15)
TEST_DEALS_FROM = date(2025, 7, 1)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each text field."""
    return estimates.approx_distinct(read_deals(spark, data_dir), TEXT_FIELDS)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the three amount fields by industry, to help assess the fixed outlier bounds."""
    deals_df = standardize(
        read_deals(spark, data_dir),
        read_rules(spark, data_dir, ALIASES).aliases,
        ["industry"],
    )
    deals_df = deals_df.withColumn("industry", null_to_empty("industry"))
    return estimates.approx_quantiles(
        deals_df, ["industry"], AMOUNT_FIELDS, PERCENTILES
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely placeholders: values with at least 1% frequency in fields expected to have high cardinality."""
    return estimates.approx_frequent_values(read_deals(spark, data_dir), VARYING_FIELDS)


def sampled_quality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate completeness and consistency from a 10% random sample of deals, with a margin of error."""
    return estimates.estimate_quality_from_sample(
        read_deals(spark, data_dir), read_rules(spark, data_dir, ALLOWED), 0.1, SEED
    )


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 100 deals per quality band for manual spot checks."""
    rules = read_rules(spark, data_dir, ALLOWED)
    return band_sample(
        score_records(read_deals(spark, data_dir), rules), rules, 100, SEED
    )


def learn_duplicate_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duplicate matcher on reviewed pairs and predict each candidate pair's match probability."""
    pairs_df = read_table(spark, data_dir, "reviewed_pairs")
    output = create_output(spark, "matcher")
    return run_matcher(
        read_deals(spark, data_dir), pairs_df, TEST_VERDICTS_FROM, output
    ).drop("is_match")


def impute_focus_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each deal's focus area with a model trained on other deals' names, notes and industries."""
    rules = read_rules(spark, data_dir, ALLOWED, ALIASES)
    output = create_output(spark, "focus-areas")
    return run_focus_area_imputation(
        read_deals(spark, data_dir), rules, TEST_DEALS_FROM, output
    )


def impute_ebitda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate EBITDA for each deal with plausible revenue, using the margins of similar businesses."""
    rules = read_rules(spark, data_dir, ALIASES)
    output = create_output(spark, "ebitda")
    return run_ebitda_imputation(
        read_deals(spark, data_dir), rules, TEST_DEALS_FROM, output
    )


def learn_record_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank multivariate anomalies among deals that pass every fixed rule, with a reason for each."""
    return rank_anomalies(
        read_deals(spark, data_dir), read_rules(spark, data_dir, ALLOWED, ALIASES)
    )
