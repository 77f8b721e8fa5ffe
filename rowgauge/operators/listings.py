"""Checks with plain SQL semantics, for analysts who compare results with their own database.

These intentionally differ from the profiling operators: only spaces are trimmed, categories are compared
as stored, rounding is half-up, and only duplicates after the first occurrence count against uniqueness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.dates import DateLayout
from rowgauge.functions.fields import Fields, explode_rows
from rowgauge.functions.numbers import count_true, percent, percent_half_up
from rowgauge.rules import Check, InRange, RuleSet
from rowgauge.scale.joins import union_all

# Permissive email pattern equivalent to LIKE '%_@_%.__%', written to avoid backtracking.
_LOOSE_EMAIL_PATTERN = r"(?s)\A.[^@]*+@.[^.]*+\..."


def find_failing_rows(
    df: DataFrame,
    check: Check,
    output_cols: Sequence[str],
    layout: DateLayout | None = None,
) -> DataFrame:
    """Return ``output_cols`` for the rows that fail ``check``. Dates are parsed as ISO or with ``layout``."""
    fields = Fields(df, layout)
    return df.filter(check.fails(fields)).select(fields.values(output_cols))


def find_negative_margin_rows(
    df: DataFrame, value_field: str, base_field: str, output_cols: Sequence[str]
) -> DataFrame:
    """Return rows with a negative ``value_field``, with ``margin_pct`` relative to ``base_field`` unless that is 0 or null."""
    rows = find_failing_rows(
        df, InRange(value_field, low=0), [*output_cols, base_field, value_field]
    )
    return rows.withColumn("margin_pct", F.round(percent(value_field, base_field), 1))


def malformed_email_rows(
    df: DataFrame, email_field: str, output_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose email address is flagged by :func:`is_malformed_email`."""
    email = Fields(df)[email_field]
    return df.filter(is_malformed_email(email)).select(*output_cols, email)


def is_malformed_email(email: Column) -> Column:
    """Return true for a non-empty email address that does not match the basic ``local@domain.tld`` format."""
    return (email != "") & ~email.rlike(_LOOSE_EMAIL_PATTERN)


def missing_values(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count the null, NaN, empty or space-only values in each named ``field``."""
    fields, total = Fields(df), F.col("total_records")
    rows = (
        (
            F.lit(name),
            F.count("*"),
            F.count("*") - F.count_if(_is_populated(fields, name)),
        )
        for name in names
    )
    counts = df.select(explode_rows(rows, "field", "total_records", "missing"))
    return counts.withColumn(
        "completeness_pct", percent_half_up(total - F.col("missing"), total)
    )


def build_simple_duplicate_key(df: DataFrame, rules: RuleSet) -> list[Column]:
    """Build the duplicate key columns, trimming only spaces and treating null as distinct from ''."""
    fields, key = Fields(df), rules.duplicate_key
    return [
        *(F.lower(F.trim(fields.text(name))) for name in key.normalized),
        *map(fields.value, key.exact),
    ]


def summary(
    df: DataFrame, rules: RuleSet, required_fields: Sequence[str], category_field: str
) -> DataFrame:
    """Return one row with the completeness of ``required_fields``, the consistency of ``category_field``
    and uniqueness (distinct keys as a percentage of rows). Any non-null date counts as populated.
    """
    fields = Fields(df)
    key_counts = (
        df.select(build_simple_duplicate_key(df, rules))
        .distinct()
        .agg(F.count("*").alias("keys"))
    )
    df, is_allowed = rules.allowed.contains(
        df, {category_field: fields[category_field]}
    )
    populated_flags = (
        (
            ~fields.is_null(name)
            if name in rules.date_fields
            else _is_populated(fields, name)
        )
        for name in required_fields
    )
    value_counts = df.agg(
        F.count("*").alias("rows"),
        F.sum(count_true(populated_flags)).alias("filled"),
        F.count_if(is_allowed[category_field]).alias("allowed"),
        F.count(fields[category_field]).alias("given"),
    )
    row_count = F.max("rows")
    return union_all([value_counts, key_counts]).agg(
        row_count.alias("total_records"),
        percent_half_up(F.max("filled"), row_count * len(required_fields)).alias(
            "critical_field_completeness_pct"
        ),
        percent_half_up(F.max("allowed"), F.max("given")).alias(
            f"{category_field}_consistency_pct"
        ),
        percent_half_up(F.max("keys"), row_count).alias("uniqueness_pct"),
    )


def _is_populated(fields: Fields, name: str) -> Column:
    return F.trim(fields[name]) != "" if fields.is_text(name) else ~fields.is_null(name)
