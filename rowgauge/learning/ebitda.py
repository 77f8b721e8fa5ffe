"""EBITDA imputation: revenue times the median margin of the most specific peer group."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.fields import Fields, explode_rows
from rowgauge.learning.splits import OPEN, TEST, TRAIN, in_split, split_by_sourcing_date
from rowgauge.operators.cleaning import standardize
from rowgauge.presets.deals import EBITDA_WITHIN_REVENUE, REVENUE_RANGE
from rowgauge.rules import RuleSet
from rowgauge.scale.joins import skew_join
from rowgauge.scale.quantiles import summarize_counts
from rowgauge.scale.scratch import materialize
from rowgauge.sources.output import JSON, OutputFolder

# A focus area or industry with fewer known margins than this falls back to the next broader peer group.
MIN_PEERS = 5

_PEER_LEVELS = ("focus_area", "industry")
_OVERALL = "overall"

# Margins lie within +/-100% and are quantized to this many bins per sign, bounding each median's histogram size.
_MARGIN_STEPS = 1_000


def run_ebitda_imputation(
    deals: DataFrame, rules: RuleSet, test_from: date, output: OutputFolder
) -> DataFrame:
    """Run :func:`predict_ebitda`, write its ``evaluation`` and the ``estimates`` for deals with missing
    or invalid EBITDA, and return all predictions.
    """
    predictions = predict_ebitda(deals, rules, test_from)
    with output.commit() as commit:
        commit.replace("evaluation", evaluate(predictions), JSON)
        commit.replace(
            "estimates",
            predictions.filter(in_split(OPEN)).select("row_id", "predicted_ebitda_usd"),
        )
    return predictions


def predict_ebitda(deals: DataFrame, rules: RuleSet, test_from: date) -> DataFrame:
    """Compute ``predicted_ebitda_usd`` for every deal whose revenue is in the valid range.

    Uses the median margin of deals sourced before ``test_from`` in the same focus area, falling back to
    the industry median and then the overall median. Medians are robust to sign and unit errors.
    """
    fields = Fields(deals)
    valid_revenue_df = deals.filter(
        fields["revenue_usd"].between(REVENUE_RANGE.low, REVENUE_RANGE.high)
    )
    df = materialize(
        standardize(valid_revenue_df, rules.aliases, _PEER_LEVELS).select(
            "row_id",
            split_by_sourcing_date(~EBITDA_WITHIN_REVENUE.fails(fields), test_from),
            *fields.values(["revenue_usd", "ebitda_usd", *_PEER_LEVELS]),
        )
    )
    margins = materialize(_median_margins(df.filter(in_split(TRAIN))))
    for level in _PEER_LEVELS:
        level_margins = margins.filter(
            (F.col("level") == level) & (F.col("records") >= MIN_PEERS)
        )
        df = skew_join(
            df,
            level_margins.select("peers", "median").toDF(level, f"{level}_margin"),
            [level],
        )
    overall_margin = (
        margins.filter(F.col("level") == _OVERALL).agg(F.max("median")).scalar()
    )
    margin = F.coalesce(*(f"{level}_margin" for level in _PEER_LEVELS), overall_margin)
    return df.select(
        "row_id",
        "split",
        "ebitda_usd",
        (margin * F.col("revenue_usd")).alias("predicted_ebitda_usd"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean and approximate median absolute error on the test split."""
    abs_error = F.abs(F.col("predicted_ebitda_usd") - F.col("ebitda_usd"))
    return predictions.filter(in_split(TEST)).agg(
        F.count("*").alias("test_rows"),
        F.percentile_approx(abs_error, 0.5).alias("median_absolute_error"),
        F.avg(abs_error).alias("mean_absolute_error"),
    )


def _median_margins(train_df: DataFrame) -> DataFrame:
    margin = (
        F.rint(F.col("ebitda_usd") / F.col("revenue_usd") * _MARGIN_STEPS)
        / _MARGIN_STEPS
    )
    peer_groups = [
        *((F.lit(level), F.col(level)) for level in _PEER_LEVELS),
        (F.lit(_OVERALL), F.lit("")),
    ]
    histogram = (
        train_df.select(
            explode_rows(peer_groups, "level", "peers"), margin.alias("margin")
        )
        .filter(F.isnotnull("peers"))
        .groupBy("level", "peers", "margin")
        .agg(F.count("*").alias("records"))
    )
    return summarize_counts(histogram, ["level", "peers"], "margin")
