"""Build the nested profile report and the tables used to compare or chart saved reports."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, NumericType

from rowgauge.functions.fields import Fields, explode_rows
from rowgauge.functions.numbers import round_tenths
from rowgauge.functions.text import format_field_label
from rowgauge.operators import categories, profiling
from rowgauge.operators.audit_trail import STANDARDIZE_STEP
from rowgauge.operators.duplicates import get_duplicate_examples, find_duplicate_keys
from rowgauge.operators.profiling import (
    ACCURACY,
    COMPLETENESS,
    CONSISTENCY,
    SCORES,
    UNIQUENESS,
)
from rowgauge.operators.scoring import SCORE_COLUMN, score_records
from rowgauge.rules import RuleSet
from rowgauge.scale.background import BackgroundTasks
from rowgauge.scale.joins import union_all
from rowgauge.scale.ordering import with_row_number
from rowgauge.scale.scratch import materialize

TARGET_SCORE = 95

# Minimum pass rate for each field status. Anything lower is critical.
STATUS_THRESHOLDS = {"Good": 90, "Needs Attention": 75}
LOWEST_STATUS = "Critical"


def profile_report(
    df: DataFrame, rules: RuleSet, profiled_at: datetime | None = None
) -> DataFrame:
    """Return the full profile as one nested row matching :data:`~rowgauge.sources.json_files.REPORT_SCHEMA`.

    Runs three concurrent, column-pruned scans: one for row-level rules, one for category values
    and one for duplicate keys. If the table has no position columns, examples are listed in
    Spark's read order.
    """
    with BackgroundTasks(df.sparkSession) as background:
        counts_future = background.submit(
            lambda: materialize(profiling.compute_row_rule_counts(df, rules))
        )
        return _build_report(df, rules, counts_future.result, profiled_at)


def profile_with_score_counts(
    df: DataFrame, rules: RuleSet
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`profile_report` and the number of ``records`` per score, using the same three scans.

    Row-level rule counts are aggregated by score (at most 1,001 distinct values) and then summed.
    """
    with BackgroundTasks(df.sparkSession) as background:
        scored = score_records(df, rules)
        counts_future = background.submit(
            lambda: materialize(
                profiling.compute_row_rule_counts(scored, rules, [SCORE_COLUMN])
            )
        )
        report = _build_report(
            df,
            rules,
            lambda: union_all(
                [counts_future.result(), profiling.build_zero_counts(df, rules)]
            ),
            None,
        )
    record_counts = counts_future.result().filter(F.col("dimension") == profiling.SIZE)
    return report, record_counts.select(SCORE_COLUMN, F.col("counted").alias("records"))


def extract_scorecard(report: DataFrame) -> DataFrame:
    """Return a report's record count and five scores."""
    return report.select("summary.total_records", "scorecard.*")


def extract_section(report: DataFrame, section: str) -> DataFrame:
    """Flatten the completeness, consistency or accuracy section to one row per ``field``."""
    return report.select(F.explode(section).alias("field", "figures")).select(
        "field", "figures.*"
    )


def extract_metrics(report: DataFrame) -> DataFrame:
    """Flatten a report's numeric metrics into (``section``, ``item``, ``metric``, ``value``) rows."""

    def build_metrics_by_item(section: str) -> Column:
        section_type = report.schema[section].dataType
        items = (
            F.col(section)
            if isinstance(section_type, MapType)
            else F.create_map(F.lit(""), section)
        )
        item_schema = (
            section_type.valueType
            if isinstance(section_type, MapType)
            else section_type
        )
        metrics = [
            field.name
            for field in item_schema
            if isinstance(field.dataType, NumericType)
        ]

        def to_metric_map(_: Column, item: Column) -> Column:
            return F.map_from_arrays(
                F.lit(metrics),
                F.array(*(item[name].cast("double") for name in metrics)),
            )

        return F.transform_values(items, to_metric_map)

    sections = explode_rows(
        ((F.lit(name), build_metrics_by_item(name)) for name in report.columns),
        "section",
        "items",
    )
    return (
        report.select(sections)
        .select("section", F.explode("items").alias("item", "numbers"))
        .select("section", "item", F.explode("numbers").alias("metric", "value"))
        .filter(F.isnotnull("value"))
    )


def completeness_ranking(completeness: DataFrame) -> DataFrame:
    """Add ``label``, ``rank_no`` (least complete first) and ``status`` to a per-field completeness table."""
    ranked = with_row_number(
        completeness.withColumn("label", format_field_label("field")),
        ["completeness_pct", "label"],
    )
    return ranked.select("*", _status_from_rate(F.col("completeness_pct")))


def consistency_breakdown(consistency: DataFrame) -> DataFrame:
    """Add each field's ``label`` and ``status`` to a consistency table."""
    return consistency.select(
        "*",
        format_field_label("field").alias("label"),
        _status_from_rate(F.col("consistency_pct")),
    )


def compare_scorecards(
    before: DataFrame, after: DataFrame, target: float = TARGET_SCORE
) -> DataFrame:
    """Compare two single-row scorecards, returning each score's delta and whether it now meets ``target``."""
    rows = (
        (
            F.lit(name.removesuffix("_score").title()),
            F.col("before")[name],
            F.col("after")[name],
        )
        for name in SCORES
    )
    score_after = F.col("score_after")
    return (
        _combine_as_structs(before=before, after=after)
        .select(explode_rows(rows, "metric", "score_before", "score_after"))
        .withColumn("delta", round_tenths(score_after - F.col("score_before")))
        .withColumn("meets_target", score_after >= target)
    )


def remediation_impact(
    before: DataFrame, after: DataFrame, audit_log: DataFrame
) -> DataFrame:
    """Summarize the impact of cleaning in one row, using the before and after scorecards and the audit log."""
    corrections = audit_log.filter(F.col("step").endswith(STANDARDIZE_STEP)).agg(
        F.count_if(F.col("records_changed") > 0)
        .cast("int")
        .alias("fields_standardized"),
        F.zeroifnull(F.sum("records_changed")).alias("values_corrected"),
    )

    def compute_delta(metric: str) -> Column:
        return F.col("after")[metric] - F.col("before")[metric]

    return _combine_as_structs(
        before=before, after=after, corrections=corrections
    ).select(
        F.col("before.total_records").alias("records_in"),
        F.col("after.total_records").alias("records_out"),
        (-compute_delta("total_records")).alias("duplicates_removed"),
        round_tenths(compute_delta("composite_score")).alias("composite_gain"),
        round_tenths(compute_delta(CONSISTENCY)).alias("consistency_gain"),
        "corrections.*",
    )


def _build_report(
    df: DataFrame,
    rules: RuleSet,
    wait_for_counts: Callable[[], DataFrame],
    profiled_at: datetime | None,
) -> DataFrame:
    rule_findings = _collect_rule_findings(df, rules, wait_for_counts)
    examples = F.coalesce("examples", F.array())
    valid_count, invalid_count, pass_rate = profiling.figures(CONSISTENCY)
    consistency = [
        valid_count,
        invalid_count,
        "unique_values",
        "expected_unique",
        pass_rate,
        examples.alias("invalid_examples"),
    ]
    uniqueness = F.struct(
        *profiling.figures(UNIQUENESS), examples.alias("duplicate_companies")
    )
    return rule_findings.agg(
        F.struct(
            profiling.total_records(),
            F.lit(len(rules.content_columns(df.columns))).alias("total_columns"),
            F.lit(profiled_at or datetime.now().astimezone()).alias("profiled_at"),
        ).alias("summary"),
        F.struct(*profiling.scores(rules)).alias("scorecard"),
        _aggregate_section(
            COMPLETENESS, rules.scored_fields, profiling.figures(COMPLETENESS)
        ),
        _aggregate_section(CONSISTENCY, rules.category_fields, consistency),
        _aggregate_section(ACCURACY, tuple(rules.checks), profiling.figures(ACCURACY)),
        F.max(F.when(F.col("dimension") == UNIQUENESS, uniqueness)).alias(UNIQUENESS),
    )


def _collect_rule_findings(
    df: DataFrame, rules: RuleSet, wait_for_counts: Callable[[], DataFrame]
) -> DataFrame:
    """Return one row per rule with its counts and, where applicable, its cardinality and ``examples``."""
    df = df.withColumns(
        {
            name: F.monotonically_increasing_id()
            for name in rules.position
            if name not in df.columns
        }
    )
    has_key = Fields(df).has_all(rules.duplicate_key.fields)
    with BackgroundTasks(df.sparkSession) as background:
        spellings_future = background.submit(_spelling_findings, df, rules)
        duplicates_future = (
            background.submit(materialize, find_duplicate_keys(df, rules))
            if has_key
            else None
        )
        rule_counts = wait_for_counts()
    findings = [rule_counts, spellings_future.result()]
    if duplicates_future is not None:
        findings.append(
            _duplicate_findings(duplicates_future.result(), rule_counts, rules)
        )
    # Each metric comes from one of the unioned DataFrames and is null in the others.
    sums = (
        F.sum(name).alias(name)
        for name in ("failed", "counted", "unique_values", "expected_unique")
    )
    return (
        union_all(findings)
        .groupBy("dimension", "item")
        .agg(*sums, F.max("examples").alias("examples"))
    )


def _spelling_findings(df: DataFrame, rules: RuleSet) -> DataFrame:
    counts = materialize(categories.value_counts(df, rules))
    examples = (
        categories.invalid_examples(counts, rules)
        .groupBy("field")
        .agg(_ranked_examples("value"))
    )
    cardinality = categories.cardinality(
        counts, rules, Fields(df).present(rules.spelling_count_fields)
    )
    findings = union_all([cardinality, examples])
    return findings.withColumnRenamed("field", "item").withColumn(
        "dimension", F.lit(CONSISTENCY)
    )


def _duplicate_findings(
    duplicate_keys: DataFrame, rule_counts: DataFrame, rules: RuleSet
) -> DataFrame:
    findings = [
        duplicate_keys.agg(F.zeroifnull(F.sum("group_size")).alias("failed")),
        rule_counts.filter(F.col("dimension") == profiling.SIZE).select("counted"),
        get_duplicate_examples(duplicate_keys, rules).agg(_ranked_examples("example")),
    ]
    return union_all(findings).withColumns(
        {"dimension": F.lit(UNIQUENESS), "item": F.lit("")}
    )


def _ranked_examples(value_column: str) -> Column:
    ranked = F.sort_array(
        F.collect_list(
            F.struct("rank_no", F.col(value_column).cast("string").alias("example"))
        )
    )
    return ranked["example"].alias("examples")


def _aggregate_section(
    dimension: str, rule_names: tuple[str, ...], metrics: list[Column | str]
) -> Column:
    """Build an aggregate expression that maps each rule in a dimension to its metrics, in ``rule_names`` order."""
    sort_index = F.array_position(
        F.lit(list(rule_names)).cast("array<string>"), F.col("item")
    )
    entry = F.struct(
        sort_index.alias("place"), F.struct("item", F.struct(*metrics)).alias("entry")
    )
    entries = F.sort_array(
        F.collect_list(F.when(F.col("dimension") == dimension, entry))
    )
    return F.map_from_entries(entries["entry"]).alias(dimension)


def _status_from_rate(pass_rate: Column) -> Column:
    status_cases = (
        F.when(pass_rate >= threshold, status)
        for status, threshold in STATUS_THRESHOLDS.items()
    )
    return F.coalesce(*status_cases, F.lit(LOWEST_STATUS)).alias("status")


def _combine_as_structs(**dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row with a struct column per input."""
    unioned = union_all(
        df.select(F.struct("*").alias(name)) for name, df in dfs.items()
    )
    return unioned.agg(*(F.first(name, ignorenulls=True).alias(name) for name in dfs))
