"""Compute per-record quality scores and their distribution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.numbers import count_true, to_tenths, round_tenths
from rowgauge.operators.profiling import (
    ACCURACY,
    COMPLETENESS,
    CONSISTENCY,
    is_standard,
)
from rowgauge.rules import RuleSet
from rowgauge.scale.joins import union_all
from rowgauge.scale.quantiles import summarize_counts

SCORE_COLUMN = "quality_score"
SCORE_COLUMNS = (COMPLETENESS, CONSISTENCY, ACCURACY, SCORE_COLUMN)

# Maps each quality band's lower bound to its label and the name of its count column in the summary.
BANDS = {
    0: ("<50", "below_50"),
    50: ("50-75", "from_50_to_75"),
    75: ("75-90", "from_75_to_90"),
    90: ("90+", "from_90"),
}
LOW_SCORE_THRESHOLD = 75


def score_records(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add the :data:`SCORE_COLUMNS`: three unrounded percentages and their rounded weighted sum.

    Rows are scored independently, so streaming DataFrames are supported. Unlike in the table profile, blank
    strings count as populated and null categories fail. A dimension with no rules scores 100.
    """
    fields = rules.fields_of(df)
    passthrough_columns = fields.values(
        name for name in df.columns if name not in SCORE_COLUMNS
    )
    df, validity_flags = is_standard(df, rules, rules.record_categories)
    failure_flags = {
        COMPLETENESS: [
            fields.is_null(name) for name in fields.present(rules.scored_fields)
        ],
        CONSISTENCY: [~is_valid for is_valid in validity_flags.values()],
        ACCURACY: [
            check.fails(fields)
            for check in rules.record_checks
            if fields.has_all(check.columns)
        ],
    }
    dimension_scores = df.select(
        *passthrough_columns,
        *(_percent_passing(flags).alias(name) for name, flags in failure_flags.items()),
    )
    weighted_sum = reduce(
        add, (F.col(name) * weight for name, weight in rules.record_weights.items())
    )
    return dimension_scores.withColumn(SCORE_COLUMN, round_tenths(weighted_sum))


def band_index(score: Column) -> Column:
    """Return the index of a score's band, where 0 is the lowest band."""
    return count_true(score >= lower_bound for lower_bound in list(BANDS)[1:])


def band_label(index: Column) -> Column:
    """Return the label for a :func:`band_index`."""
    return F.get(F.lit([label for label, _ in BANDS.values()]), index)


def score_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``records`` by group and score, returning at most 1,001 rows per group regardless of table size."""
    return scored.groupBy(*by, SCORE_COLUMN).agg(F.count("*").alias("records"))


def score_counts_by_phase(scored_by_phase: Mapping[str, DataFrame]) -> DataFrame:
    """Return :func:`score_counts` for several scored tables, grouped by ``phase``."""
    labelled = (
        scored.select(F.lit(phase).alias("phase"), SCORE_COLUMN)
        for phase, scored in scored_by_phase.items()
    )
    return score_counts(union_all(labelled), ["phase"])


def mean_score() -> Column:
    """Build an aggregate expression for the unrounded mean score over :func:`score_counts`."""
    return (
        F.sum(to_tenths(F.col(SCORE_COLUMN)) * F.col("records")) / F.sum("records") / 10
    )


def summarize_scores(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean, exact median, min, max and band counts per group from :func:`score_counts`."""
    band = band_index(F.col(SCORE_COLUMN))
    band_counts = {
        name: F.zeroifnull(F.sum(F.when(band == index, F.col("records")))).alias(name)
        for index, (_, name) in enumerate(BANDS.values())
    }
    mean = (
        F.rint(
            F.sum(to_tenths(F.col(SCORE_COLUMN)) * F.col("records")) / F.sum("records")
        )
        / 10
    )
    min_max = F.min(SCORE_COLUMN).alias("min_score"), F.max(SCORE_COLUMN).alias(
        "max_score"
    )
    summary = summarize_counts(
        counts,
        by,
        SCORE_COLUMN,
        mean.alias("mean_score"),
        *min_max,
        *band_counts.values(),
    )
    return summary.select(
        *by,
        F.zeroifnull("records").alias("records"),
        "mean_score",
        round_tenths(F.col("median")).alias("median_score"),
        "min_score",
        "max_score",
        *band_counts,
    )


def score_histogram(
    counts: DataFrame, by: Sequence[str] = (), num_bins: int = 20
) -> DataFrame:
    """Build an equal-width histogram over each group's score range, including empty bins.

    Bins include ``lo`` and exclude ``hi``, except the last, which includes both. A group with only one
    distinct score gets a range of width 1 centered on that score.
    """
    min_score = F.min(SCORE_COLUMN)
    max_score = F.max(SCORE_COLUMN)
    padding = F.when(min_score == max_score, 0.5).otherwise(0.0)
    ranges = counts.groupBy(*by).agg(
        (min_score - padding).alias("start"),
        (max_score + padding).alias("end"),
        F.collect_list(F.struct(SCORE_COLUMN, "records")).alias("counts"),
    )
    bin_index = F.col("bin_no")
    start = F.col("start")
    end = F.col("end")
    is_last = bin_index == num_bins - 1
    width = (end - start) / num_bins
    lo = bin_index * width + start
    hi = F.when(is_last, end).otherwise((bin_index + 1) * width + start)
    counts_in_bin = F.filter(
        "counts",
        lambda entry: (entry[SCORE_COLUMN] >= lo)
        & (is_last | (entry[SCORE_COLUMN] < hi)),
    )
    record_count = F.aggregate(
        counts_in_bin, F.lit(0).cast("long"), lambda acc, entry: acc + entry["records"]
    )
    return (
        ranges.filter(start.isNotNull())
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1))))
        .select(
            *by, "bin_no", lo.alias("lo"), hi.alias("hi"), record_count.alias("records")
        )
    )


def _percent_passing(failure_flags: Sequence[Column]) -> Column:
    return (
        (len(failure_flags) - count_true(failure_flags)) / len(failure_flags) * 100
        if failure_flags
        else F.lit(100.0)
    )
