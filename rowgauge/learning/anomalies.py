"""Detect deals that pass all validation rules but contain values that rarely co-occur.

Each deal is represented by low-cardinality categorical features. For each feature pair, the model compares observed
co-occurrence counts with those expected under independence. A combination far rarer than expected is anomalous,
such as a 40% margin in a focus area that typically earns 9%. A value is not anomalous just because it is rare.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgauge.functions.fields import Fields, explode_rows, evaluate_once
from rowgauge.functions.numbers import count_true
from rowgauge.operators.cleaning import clean_rows
from rowgauge.rules import RuleSet
from rowgauge.scale.joins import skew_join
from rowgauge.scale.ordering import with_descending_rank
from rowgauge.scale.scratch import materialize

# A combination is anomalous if it is at least this many times rarer than expected.
MIN_RARITY = 3.0


def rank_anomalies(
    deals_df: DataFrame, rules: RuleSet, min_rarity: float = MIN_RARITY
) -> DataFrame:
    """Return the output of :func:`score_anomalies` with a ``rank_no`` column, where 1 is the most anomalous."""
    return with_descending_rank(
        materialize(score_anomalies(deals_df, rules, min_rarity)), [], "anomaly_score"
    )


def score_anomalies(
    deals_df: DataFrame, rules: RuleSet, min_rarity: float = MIN_RARITY
) -> DataFrame:
    """Return the ``anomaly_score`` and top ``reason`` for each valid deal with an anomalous combination.

    The score is the sum of the smoothed log ratios of expected to observed counts over the deal's anomalous
    combinations. A combination is anomalous if its ratio is at least ``min_rarity``; lower it to flag more deals.
    """
    features = _categorical_features()
    features_df = materialize(_filter_valid_deals(deals_df, rules, features))
    pairs = dict(enumerate(combinations(features, 2)))
    rare_combinations_df = materialize(
        _score_rare_combinations(
            features_df.select(_explode_feature_pairs(pairs)), min_rarity
        )
    )
    anomalous_pair_ids = rare_combinations_df.agg(F.collect_set("pair")).first()[0] or [
        0
    ]
    pair_values_df = features_df.select(
        "row_id",
        "deal_id",
        _explode_feature_pairs(
            {pair_id: pairs[pair_id] for pair_id in sorted(anomalous_pair_ids)}
        ),
    )
    return (
        skew_join(
            pair_values_df,
            rare_combinations_df.withColumn(
                "reason", _format_reason(list(pairs.values()))
            ),
            ["pair", "a", "b"],
            "inner",
        )
        .groupBy("row_id", "deal_id")
        .agg(
            (F.sum("hundredths") / 100).alias("anomaly_score"),
            F.max(F.struct("hundredths", "reason"))["reason"].alias("reason"),
        )
    )


def _categorical_features() -> dict[str, Column]:
    """Return the feature expressions. All are low-cardinality, so the model does not grow with the table."""
    margin = F.floor(F.try_divide("ebitda_usd", "revenue_usd") * 20) * 5
    return {
        **{
            name: F.col(name)
            for name in ("industry", "focus_area", "deal_type", "deal_stage", "source")
        },
        "intermediary": F.when(F.isnull("intermediary"), "none").otherwise("named"),
        "revenue": _log2_bucket(F.col("revenue_usd") / 1e6, "M"),
        "deal size": _log2_bucket(F.col("deal_size_usd") / 1e6, "M"),
        "margin": F.concat(F.lit("from "), margin.cast("string"), F.lit("%")),
        "time to review": _log2_bucket(
            F.datediff("date_reviewed", "date_sourced"), " days"
        ),
        "time to stage": _log2_bucket(
            F.datediff("stage_date", "date_reviewed"), " days"
        ),
    }


def _log2_bucket(value: Column, unit: str) -> Column:
    lower_bound = (
        F.pow(F.lit(2), F.floor(F.log2(F.least(value, F.lit(2**20)))))
        .cast("long")
        .cast("string")
    )
    return F.when(value < 1, f"under 1{unit}").when(
        value >= 1, F.concat(F.lit("from "), lower_bound, F.lit(unit))
    )


def _filter_valid_deals(
    deals_df: DataFrame, rules: RuleSet, features: dict[str, Column]
) -> DataFrame:
    cleaned_df = clean_rows(deals_df, rules)
    fields = Fields(cleaned_df)
    cleaned_df, allowed_by_field = rules.allowed.contains(
        cleaned_df, {name: fields[name] for name in rules.category_fields}
    )
    violations = [
        *(check.fails(fields) for check in rules.checks.values()),
        *(fields[flag] != "" for flag in rules.flags),
        *(fields.is_null(name) for name in rules.critical_fields),
        *(
            F.isnotnull(fields[name]) & ~is_allowed
            for name, is_allowed in allowed_by_field.items()
        ),
    ]
    feature_cols = [feature.alias(name) for name, feature in features.items()]
    checked_df = cleaned_df.withColumn("_faults", evaluate_once(count_true(violations)))
    return checked_df.filter(F.col("_faults") == 0).select(
        "row_id", "deal_id", *feature_cols
    )


def _explode_feature_pairs(pairs: dict[int, tuple[str, str]]) -> Column:
    return explode_rows(
        ((F.lit(pair_id), F.col(a), F.col(b)) for pair_id, (a, b) in pairs.items()),
        "pair",
        "a",
        "b",
    )


def _score_rare_combinations(pair_values_df: DataFrame, min_rarity: float) -> DataFrame:
    def sum_counts(*partition_cols: str) -> Column:
        return F.sum("count").over(Window.partitionBy("pair", *partition_cols))

    counts_df = (
        pair_values_df.dropna()
        .groupBy("pair", "a", "b")
        .count()
        .withColumn("expected", sum_counts("a") / sum_counts() * sum_counts("b"))
    )
    log_rarity = F.log(F.col("expected") / (F.col("count") + 1))
    return counts_df.filter(log_rarity >= math.log(min_rarity)).withColumn(
        "hundredths", F.floor(log_rarity * 100)
    )


def _format_reason(pairs: Sequence[tuple[str, str]]) -> Column:
    feature_a, feature_b = (
        F.get(F.lit(list(names)), "pair") for names in zip(*pairs, strict=True)
    )
    template = "%s %s with %s %s: seen %d, expected %.0f"
    return F.format_string(
        template, feature_a, "a", feature_b, "b", "count", "expected"
    )
