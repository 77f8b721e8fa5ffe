"""Data quality breakdowns by owner, month and category, and comparisons before and after cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.fields import Fields, explode_rows, column
from rowgauge.functions.numbers import to_tenths
from rowgauge.functions.text import normalize_key, null_to_empty, strip
from rowgauge.operators import profiling
from rowgauge.operators.cleaning import (
    clean_rows,
    remediate,
    remediate_and_score,
    standardize,
)
from rowgauge.operators.reports import TARGET_SCORE
from rowgauge.operators.scoring import (
    BANDS,
    LOW_SCORE_THRESHOLD,
    SCORE_COLUMN,
    band_label,
    band_index,
    mean_score,
    score_records,
)
from rowgauge.rules import RuleSet
from rowgauge.scale.joins import union_all
from rowgauge.scale.ordering import top_n_per_group, with_descending_rank
from rowgauge.scale.quantiles import summarize_counts
from rowgauge.scale.scratch import materialize

OTHER_CATEGORY = "(other)"
UNKNOWN_MONTH = "unknown"
REMOVED_BAND = "removed"


def owner_scorecards(
    df: DataFrame, rules: RuleSet, owner_col: str, target: float = TARGET_SCORE
) -> DataFrame:
    """Return a ranked scorecard per trimmed ``owner_col`` value. Duplicates across owners count against each owner."""
    with_owner = df.withColumn(
        "_owner", null_to_empty(strip(Fields(df).text(owner_col)))
    )
    scorecards = materialize(
        profiling.scorecard(with_owner, rules, ["_owner"], across_groups=True)
    )
    ranked = with_descending_rank(
        scorecards.withColumnRenamed("_owner", "owner"), [], "composite_score"
    )
    return ranked.withColumn("meets_target", F.col("composite_score") >= target)


def monthly_trend(
    scored: DataFrame, date_col: str, trailing_months: int = 3
) -> DataFrame:
    """Aggregate record scores by calendar ``month``, with the previous month's mean and a ``trailing_months`` mean.

    Rows without a parseable date are grouped under "unknown", which has no previous or trailing mean.
    """
    score = F.col(SCORE_COLUMN)
    month = F.col("start")
    lag = F.col("age")
    totals = scored.groupBy(
        F.trunc(Fields(scored).day(date_col), "month").alias("start")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(score < LOW_SCORE_THRESHOLD).alias("low"),
        F.sum(to_tenths(score)).alias("tenths"),
    )

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)))

    def mean_if(condition: Column) -> Column:
        return sum_if("tenths", condition) / sum_if("rows", condition) / 10

    # Explode each month's totals into the following months to avoid sorting by month.
    max_lag = F.when(month.isNull(), 0).otherwise(max(trailing_months - 1, 1))
    label = F.coalesce(
        F.date_format(F.add_months(month, lag), "yyyy-MM"), F.lit(UNKNOWN_MONTH)
    )
    return (
        totals.withColumn("age", F.explode(F.sequence(F.lit(0), max_lag)))
        .groupBy(label.alias("month"))
        .agg(
            sum_if("rows", lag == 0).alias("records"),
            sum_if("low", lag == 0).alias("low_records"),
            mean_if(lag == 0).alias("mean_score"),
            mean_if(lag == 1).alias("previous_mean"),
            mean_if(month.isNotNull() & (lag < trailing_months)).alias("trailing_mean"),
        )
        .filter(F.isnotnull("records"))
    )


def category_rollup(
    df: DataFrame, rules: RuleSet, first_col: str, second_col: str, entity_col: str
) -> DataFrame:
    """Aggregate record scores over a cube of two standardized categories, with ``grain`` naming the grouping set.

    ``entities`` counts the distinct non-empty normalized values of ``entity_col``. Null categories and
    categories outside the grouping set are returned as ''.
    """
    group_cols = ["grain", first_col, second_col]
    empty = F.lit("")
    a = null_to_empty(column(first_col))
    b = null_to_empty(column(second_col))
    grouping_sets = {
        "both": (a, b),
        first_col: (a, empty),
        second_col: (empty, b),
        "total": (empty, empty),
    }
    grains = [(F.lit(grain), *values) for grain, values in grouping_sets.items()]
    scored = standardize(
        score_records(df, rules), rules.aliases, [first_col, second_col]
    )

    # Pre-aggregate both measures at the finest grain before exploding them to the coarser grains.
    scores = (
        scored.groupBy(first_col, second_col, SCORE_COLUMN)
        .count()
        .select(explode_rows(grains, *group_cols), SCORE_COLUMN, "count")
    )
    counts = scores.groupBy(*group_cols, SCORE_COLUMN).agg(
        F.sum("count").alias("records")
    )
    entity_keys = scored.select(
        first_col,
        second_col,
        normalize_key(Fields(scored).text(entity_col)).alias("name"),
    ).distinct()
    entity_counts = (
        entity_keys.select(explode_rows(grains, *group_cols), "name")
        .groupBy(*group_cols)
        .agg(F.count_distinct(F.nullif("name", empty)).alias("entities"))
    )
    return (
        summarize_counts(
            counts, group_cols, SCORE_COLUMN, mean_score().alias("mean_score")
        )
        .join(entity_counts, group_cols)
        .select(
            *group_cols,
            "records",
            "entities",
            "mean_score",
            F.col("median").alias("median_score"),
        )
    )


def get_lowest_scoring_records(
    df: DataFrame,
    rules: RuleSet,
    owner_col: str,
    display_cols: Sequence[str],
    limit: int = 10,
) -> DataFrame:
    """Return each owner's lowest-scoring rows after cleaning, breaking ties by earliest row position."""
    scored = remediate_and_score(df, rules).select(
        null_to_empty(column(owner_col)).alias("owner"),
        *rules.position,
        *display_cols,
        SCORE_COLUMN,
    )
    ranked = top_n_per_group(scored, ["owner"], [SCORE_COLUMN, *rules.position], limit)
    return ranked.select(
        "owner", "rank_no", *rules.position, *display_cols, SCORE_COLUMN
    )


def count_band_transitions(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Count rows by score band before and after cleaning, including rows removed as duplicates.

    ``improved`` and ``worsened`` also count score changes within a band.
    """
    scored = score_records(df, rules).withColumnRenamed(SCORE_COLUMN, "_before")
    rescored = score_records(clean_rows(scored, rules), rules).withColumn(
        "_band", band_index(F.col("_before"))
    )
    bands = range(len(BANDS))
    scores_by_key = rescored.groupBy(*rules.duplicate_key.names).agg(
        F.min_by("_before", rules.row_position()).alias("before"),
        F.min_by(SCORE_COLUMN, rules.row_position()).alias("after"),
        F.array(*(F.count_if(F.col("_band") == band) for band in bands)).alias(
            "per_band"
        ),
    )
    before, after = F.col("before"), F.col("after")
    retained_band = band_index(before)
    transitions = [
        (
            retained_band,
            band_label(band_index(after)),
            F.lit(1).cast("long"),
            after - before,
        )
    ]
    for band in bands:
        removed_count = F.col("per_band")[band] - (retained_band == band).cast("long")
        transitions.append(
            (F.lit(band), F.lit(REMOVED_BAND), removed_count, F.lit(0.0))
        )
    return (
        scores_by_key.select(
            explode_rows(transitions, "band", "band_after", "records", "gain")
        )
        .filter(F.col("records") > 0)
        .groupBy(band_label(F.col("band")).alias("band_before"), "band_after")
        .agg(
            F.sum("records").alias("records"),
            F.count_if(F.col("gain") > 0).alias("improved"),
            F.count_if(F.col("gain") < 0).alias("worsened"),
        )
    )


def totals_before_after(
    df: DataFrame, rules: RuleSet, category_col: str, amount_col: str
) -> DataFrame:
    """Return the row count and sum of ``amount_col`` per allowed ``category_col`` value, before and
    after cleaning. Nulls and values that do not exactly match an allowed value are grouped under "(other)".
    """
    phases = {"before": df, "after": remediate(df, rules)}
    projection = column(category_col).alias("category"), Fields(df).value(
        amount_col
    ).alias("amount")
    combined = union_all(
        phase_df.select(F.lit(phase).alias("phase"), *projection)
        for phase, phase_df in phases.items()
    )
    combined, is_allowed = rules.allowed.contains(
        combined, {category_col: F.col("category")}
    )
    category_label = F.when(is_allowed[category_col], F.col("category")).otherwise(
        OTHER_CATEGORY
    )
    in_phase = {phase: F.col("phase") == phase for phase in phases}
    return combined.groupBy(category_label.alias("category")).agg(
        *(F.count_if(in_phase[phase]).alias(f"records_{phase}") for phase in phases),
        *(
            F.zeroifnull(F.sum(F.when(in_phase[phase], F.col("amount")))).alias(
                f"amount_{phase}"
            )
            for phase in phases
        ),
    )
