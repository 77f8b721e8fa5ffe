"""Data quality metrics per export file, using only the rules whose columns appear in the file's header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.numbers import percent
from rowgauge.operators import profiling
from rowgauge.rules import RuleSet
from rowgauge.sources.exports import Exports, has_columns


def file_scorecards(exports: Exports, rules: RuleSet) -> DataFrame:
    """Compute a scorecard for each export file. Duplicates are counted only within a file."""
    rule_counts = _filter_applicable_rules(
        profiling.compute_rule_counts(exports.loaded(), rules, ["file_id"]),
        exports,
        rules,
    )
    return profiling.build_scorecard_from_counts(rule_counts, rules, ["file_id"])


def detect_file_regressions(
    exports: Exports, baseline: DataFrame, rules: RuleSet, min_z: float = 3.0
) -> DataFrame:
    """Find row-level rules whose failure rate is significantly higher in an export file than in ``baseline``.

    ``z_score`` comes from a two-proportion z-test, so smaller files need a larger difference to be flagged.
    """
    file_counts = _filter_applicable_rules(
        profiling.compute_row_rule_counts(exports.loaded(), rules, ["file_id"]),
        exports,
        rules,
    )
    baseline_counts = profiling.compute_row_rule_counts(baseline, rules).toDF(
        "dimension", "item", "usually_failed", "usually_counted"
    )
    failed, total, baseline_failed, baseline_total = map(
        F.col, ["failed", "counted", *baseline_counts.columns[2:]]
    )
    pooled_rate = F.try_divide(failed + baseline_failed, total + baseline_total)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (F.try_divide(F.lit(1), total) + F.try_divide(F.lit(1), baseline_total))
    )
    rate_diff = F.try_divide(failed, total) - F.try_divide(
        baseline_failed, baseline_total
    )
    return (
        # The baseline counts have one row per rule, so they can be broadcast.
        file_counts.join(F.broadcast(baseline_counts), ["dimension", "item"])
        .select(
            "file_id",
            "dimension",
            F.col("item").alias("rule"),
            total.alias("records"),
            percent(failed, total).alias("failed_pct"),
            percent(baseline_failed, baseline_total).alias("usual_failed_pct"),
            F.try_divide(rate_diff, F.sqrt(variance)).alias("z_score"),
        )
        .filter(F.col("z_score") >= min_z)
    )


def _filter_applicable_rules(
    rule_counts: DataFrame, exports: Exports, rules: RuleSet
) -> DataFrame:
    """Keep each file's counts only for rules whose required columns appear in its header."""
    rule_key = F.struct("dimension", "item")
    required_columns = [
        F.when(
            rule_key == F.struct(F.lit(dimension), F.lit(item)), F.lit(list(columns))
        )
        for (dimension, item), columns in profiling.get_rule_columns(rules).items()
    ]
    return rule_counts.join(exports.headers, "file_id").filter(
        has_columns(F.col("names"), F.coalesce(*required_columns))
    )
