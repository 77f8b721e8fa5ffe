"""Completeness, consistency, accuracy and uniqueness metrics for a table or its groups.

All metrics are built on *rule counts*: one (``dimension``, ``item``, ``failed``, ``counted``) row per rule
and group. Row-level rules are evaluated in a single scan. Their counts are additive across batches
and samples, and every score is derived from rule counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.fields import Fields, explode_rows
from rowgauge.functions.numbers import to_tenths, percent, round_tenths
from rowgauge.functions.text import strip
from rowgauge.operators.duplicates import with_duplicate_key
from rowgauge.rules import RuleSet
from rowgauge.rules.checks import filter_applicable_checks
from rowgauge.scale.joins import union_all

COMPLETENESS = "completeness"
CONSISTENCY = "consistency"
ACCURACY = "accuracy"
UNIQUENESS = "uniqueness"
DIMENSIONS = (COMPLETENESS, CONSISTENCY, ACCURACY, UNIQUENESS)
SCORES = ("composite_score", *DIMENSIONS)

# Pseudo-dimension that holds a group's row count.
SIZE = "size"

# Default pass rates for rules that evaluated no rows. Completeness is undefined in that case.
_EMPTY_PASS_RATES = {
    COMPLETENESS: None,
    CONSISTENCY: 0.0,
    ACCURACY: 0.0,
    UNIQUENESS: 100.0,
}

# Output column names for each dimension's evaluated, passed and failed row counts.
_COUNT_NAMES = {
    COMPLETENESS: {"counted": "total", "passed": "populated", "failed": "missing"},
    CONSISTENCY: {"passed": "valid", "failed": "invalid"},
    ACCURACY: {"passed": "valid", "failed": "invalid"},
    UNIQUENESS: {
        "counted": "total_records",
        "failed": "duplicate_records",
        "passed": "unique_records",
    },
}


def completeness(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Count the values that are not null, NaN or blank for each scored ``field``."""
    return _dimension_table(df, rules, COMPLETENESS, "field")


def consistency(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Count the non-null values that are allowed after stripping whitespace, for each category ``field``."""
    return _dimension_table(df, rules, CONSISTENCY, "field")


def accuracy(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Count the applicable rows that pass each check, by ``check_name``."""
    return _dimension_table(df, rules, ACCURACY, "check_name")


def uniqueness(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return one row of unique and duplicate record counts. A duplicated key's first row also counts as a duplicate."""
    return compute_uniqueness_counts(df, rules).select(*figures(UNIQUENESS))


def scorecard(
    df: DataFrame,
    rules: RuleSet,
    by: Sequence[str] = (),
    *,
    across_groups: bool = False,
) -> DataFrame:
    """Compute ``total_records``, the four dimension scores and their weighted ``composite_score`` per group.

    Rules whose columns are missing are skipped. A dimension with no remaining rules is null, as is the
    composite score. With ``across_groups``, duplicates are also detected across groups.
    """
    return build_scorecard_from_counts(
        compute_rule_counts(df, rules, by, across_groups=across_groups), rules, by
    )


def compute_rule_counts(
    df: DataFrame,
    rules: RuleSet,
    by: Sequence[str] = (),
    *,
    across_groups: bool = False,
) -> DataFrame:
    """Compute counts for every rule whose required columns are present in ``df``."""
    rule_counts = compute_row_rule_counts(df, rules, by)
    if Fields(df).has_all(rules.duplicate_key.fields):
        rule_counts = rule_counts.unionByName(
            compute_uniqueness_counts(df, rules, by, across_groups=across_groups)
        )
    return rule_counts


def compute_row_rule_counts(
    df: DataFrame,
    rules: RuleSet,
    by: Sequence[str] = (),
    dimensions: Sequence[str] = (COMPLETENESS, CONSISTENCY, ACCURACY),
) -> DataFrame:
    """Compute the :data:`SIZE` count and the row-level rule counts in a single scan."""
    fields = rules.fields_of(df)
    row_count = F.count("*")
    metrics = [(SIZE, "", F.lit(0).cast("long"), row_count)]
    if COMPLETENESS in dimensions:
        for name in fields.present(rules.scored_fields):
            metrics.append(
                (COMPLETENESS, name, F.count_if(fields.is_blank(name)), row_count)
            )
    if CONSISTENCY in dimensions:
        df, allowed_flags = is_standard(df, rules, rules.category_fields)
        for name, is_allowed in allowed_flags.items():
            non_null_count = F.count(fields.text(name))
            metrics.append(
                (
                    CONSISTENCY,
                    name,
                    non_null_count - F.count_if(is_allowed),
                    non_null_count,
                )
            )
    if ACCURACY in dimensions:
        for name, check in filter_applicable_checks(rules.checks, fields).items():
            metrics.append(
                (
                    ACCURACY,
                    name,
                    F.count_if(check.fails(fields)),
                    F.count_if(check.applies(fields)),
                )
            )
    metric_rows = (
        (F.lit(dimension), F.lit(item), failed, counted)
        for dimension, item, failed, counted in metrics
    )
    return df.groupBy(*by).agg(
        explode_rows(metric_rows, "dimension", "item", "failed", "counted")
    )


def build_zero_counts(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the :func:`compute_row_rule_counts` result for an empty ``df``. Adding it keeps every rule in summed counts."""
    fields, zero = Fields(df), F.lit(0).cast("long")
    rule_keys = [
        key
        for key, names in get_rule_columns(rules).items()
        if key[0] != UNIQUENESS and fields.has_all(names)
    ]
    labels = explode_rows((map(F.lit, key) for key in rule_keys), "dimension", "item")
    return df.sparkSession.range(0, 1, numPartitions=1).select(
        labels, zero.alias("failed"), zero.alias("counted")
    )


def compute_uniqueness_counts(
    df: DataFrame,
    rules: RuleSet,
    by: Sequence[str] = (),
    *,
    across_groups: bool = False,
) -> DataFrame:
    """Compute uniqueness counts for each group. Only keys and their counts are shuffled."""
    keyed = with_duplicate_key(df, rules)
    key_cols = rules.duplicate_key.names
    occurrences = F.col("_copies")
    if by and across_groups:
        # Count every row as a duplicate, then subtract one from the group of each globally unique key.
        key_counts = keyed.groupBy(*key_cols).agg(
            F.count("*").alias("_copies"), *(F.first(name).alias(name) for name in by)
        )
        initial_counts = df.select(
            *by, F.lit(1).alias("failed"), F.lit(1).alias("counted")
        )
        partial_counts = union_all(
            [
                initial_counts,
                key_counts.filter(occurrences == 1).select(
                    *by, F.lit(-1).alias("failed")
                ),
            ]
        )
    else:
        key_counts = keyed.groupBy(*by, *key_cols).agg(F.count("*").alias("_copies"))
        partial_counts = key_counts.select(
            *by,
            F.when(occurrences > 1, occurrences).alias("failed"),
            occurrences.alias("counted"),
        )
    return partial_counts.groupBy(*by).agg(
        *uniqueness_count_columns(F.sum("failed"), F.sum("counted"))
    )


def uniqueness_count_columns(
    duplicate_count: Column, row_count: Column
) -> list[Column]:
    """Build the rule count columns for the uniqueness dimension from the given counts."""
    return [
        F.lit(UNIQUENESS).alias("dimension"),
        F.lit("").alias("item"),
        F.zeroifnull(duplicate_count).alias("failed"),
        F.zeroifnull(row_count).alias("counted"),
    ]


def get_rule_columns(rules: RuleSet) -> dict[tuple[str, str], tuple[str, ...]]:
    """Return the input columns required by each rule, keyed by (dimension, item)."""
    return {
        (SIZE, ""): (),
        **{(COMPLETENESS, name): (name,) for name in rules.scored_fields},
        **{(CONSISTENCY, name): (name,) for name in rules.category_fields},
        **{(ACCURACY, name): check.columns for name, check in rules.checks.items()},
        (UNIQUENESS, ""): rules.duplicate_key.fields,
    }


def build_scorecard_from_counts(
    rule_counts: DataFrame, rules: RuleSet, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``rule_counts`` into a scorecard."""
    return rule_counts.groupBy(*by).agg(total_records(), *scores(rules))


def total_records() -> Column:
    """Return the aggregate expression that extracts the total row count from rule counts."""
    return F.max(F.when(F.col("dimension") == SIZE, F.col("counted"))).alias(
        "total_records"
    )


def scores(rules: RuleSet) -> list[Column]:
    """Return the aggregate expressions that compute :data:`SCORES` from rule counts.

    A dimension's score is the mean of its rounded pass rates, computed in whole tenths to keep it exact.
    """
    means = {
        name: F.rint(
            F.avg(F.when(F.col("dimension") == name, to_tenths(_pass_rate(name))))
        )
        / 10
        for name in DIMENSIONS
    }
    composite = reduce(
        add, (means[name] * weight for name, weight in rules.table_weights.items())
    )
    return [
        round_tenths(composite).alias("composite_score"),
        *(mean.alias(name) for name, mean in means.items()),
    ]


def figures(dimension: str) -> list[Column]:
    """Return a rule's counts and rounded pass rate, aliased to the dimension's output column names."""
    counts = {
        "counted": F.col("counted"),
        "failed": F.col("failed"),
        "passed": F.col("counted") - F.col("failed"),
    }
    count_cols = [
        counts[kind].alias(name) for kind, name in _COUNT_NAMES[dimension].items()
    ]
    return [*count_cols, round_tenths(_pass_rate(dimension)).alias(f"{dimension}_pct")]


def compare_pass_rates(counts_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return rounded pass rates per ``dimension`` and ``item``, with one column for each table."""
    rate = F.coalesce(
        *(
            F.when(F.col("dimension") == name, round_tenths(_pass_rate(name)))
            for name in DIMENSIONS
        )
    )
    rates = union_all(
        counts.select("dimension", "item", rate.alias(name))
        for name, counts in counts_by_table.items()
    )
    rates_by_rule = rates.filter(F.col("dimension") != SIZE).groupBy(
        "dimension", "item"
    )
    return rates_by_rule.agg(*(F.max(name).alias(name) for name in counts_by_table))


def is_standard(
    df: DataFrame, rules: RuleSet, names: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Check whether the stripped value is allowed, for each named category field present in ``df``."""
    fields = Fields(df)
    return rules.allowed.contains(
        df, {name: strip(fields.text(name)) for name in fields.present(names)}
    )


def _pass_rate(dimension: str) -> Column:
    rate = percent(F.col("counted") - F.col("failed"), "counted")
    return F.coalesce(rate, F.lit(_EMPTY_PASS_RATES[dimension]))


def _dimension_table(
    df: DataFrame, rules: RuleSet, dimension: str, item_alias: str
) -> DataFrame:
    rule_counts = compute_row_rule_counts(df, rules, dimensions=[dimension]).filter(
        F.col("dimension") == dimension
    )
    return rule_counts.select(F.col("item").alias(item_alias), *figures(dimension))
