"""Queries for record scores, score distributions before and after cleaning, and quality breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgauge.functions.numbers import round_tenths
from rowgauge.operators import breakdowns, scoring
from rowgauge.operators.cleaning import remediate, remediate_and_score
from rowgauge.operators.profiling import (
    compare_pass_rates,
    scorecard,
    compute_rule_counts,
)
from rowgauge.operators.reports import compare_scorecards
from rowgauge.operators.review import apply_fixes
from rowgauge.plans.audit import CLEANED, RAW
from rowgauge.queries.data import ALIASES, ALLOWED, read_deals, read_rules, read_table
from rowgauge.scale.scratch import spill


def record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's quality score (0 to 100) and its three component scores."""
    scored_df = scoring.score_records(
        read_deals(spark, data_dir), read_rules(spark, data_dir, ALLOWED)
    )
    return scored_df.select("row_id", "deal_id", *scoring.SCORE_COLUMNS)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median, min, max and band counts of record scores before and after cleaning."""
    return scoring.summarize_scores(_counts_per_phase(spark, data_dir), ["phase"])


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20-bin histograms of record scores before and after cleaning."""
    return scoring.score_histogram(_counts_per_phase(spark, data_dir), ["phase"])


def score_band_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count score band transitions caused by cleaning, including deals that score lower or are removed."""
    return breakdowns.count_band_transitions(
        read_deals(spark, data_dir), read_rules(spark, data_dir, ALLOWED, ALIASES)
    )


def rule_pass_rates_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rule's pass rate before and after cleaning to explain changes in dimension scores."""
    deals_df = read_deals(spark, data_dir)
    rules = read_rules(spark, data_dir, ALLOWED, ALIASES)
    cleaned_df = spill(remediate(deals_df, rules).select(*rules.judged_fields))
    rates_df = compare_pass_rates(
        {
            "pct_before": compute_rule_counts(deals_df, rules),
            "pct_after": compute_rule_counts(cleaned_df, rules),
        }
    )
    delta = round_tenths(F.col("pct_after") - F.col("pct_before"))
    return rates_df.withColumnRenamed("item", "rule").withColumn("delta", delta)


def review_fix_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scorecard before and after applying manual review corrections."""
    deals_df = read_deals(spark, data_dir)
    rules = read_rules(spark, data_dir, ALLOWED)
    corrected_df = spill(
        apply_fixes(deals_df, read_table(spark, data_dir, "review_fixes")).select(
            *rules.judged_fields
        )
    )
    return compare_scorecards(
        scorecard(deals_df, rules), scorecard(corrected_df, rules)
    )


def scorecard_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full scorecard and rank for each deal owner."""
    return breakdowns.owner_scorecards(
        read_deals(spark, data_dir), read_rules(spark, data_dir, ALLOWED), "deal_owner"
    )


def monthly_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record scores by month sourced to show trends in data entry quality."""
    scored_df = scoring.score_records(
        read_deals(spark, data_dir), read_rules(spark, data_dir, ALLOWED)
    )
    return breakdowns.monthly_trend(scored_df, "date_sourced")


def quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record scores by industry and source, with subtotals and a grand total."""
    rules = read_rules(spark, data_dir, ALLOWED, ALIASES)
    rollup_df = breakdowns.category_rollup(
        read_deals(spark, data_dir), rules, "industry", "source", "company_name"
    )
    return rollup_df.withColumnRenamed("entities", "companies")


def worst_records_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's ten lowest-scoring deals after cleaning."""
    rules = read_rules(spark, data_dir, ALLOWED, ALIASES)
    return breakdowns.get_lowest_scoring_records(
        read_deals(spark, data_dir), rules, "deal_owner", ["deal_id", "company_name"]
    )


def stage_totals_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deal count and value per stage before and after cleaning to show the impact on reporting."""
    rules = read_rules(spark, data_dir, ALLOWED, ALIASES)
    totals_df = breakdowns.totals_before_after(
        read_deals(spark, data_dir), rules, "deal_stage", "deal_size_usd"
    )
    return totals_df.toDF(
        "stage", "deals_before", "deals_after", "size_before", "size_after"
    )


def _counts_per_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    deals_df = read_deals(spark, data_dir)
    rules = read_rules(spark, data_dir, ALLOWED, ALIASES)
    return scoring.score_counts_by_phase(
        {
            RAW: scoring.score_records(deals_df, rules),
            CLEANED: remediate_and_score(deals_df, rules),
        }
    )
