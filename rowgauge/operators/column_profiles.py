"""Exact column-level profiles: null counts, missing-value patterns, format patterns and date timeliness."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.fields import Fields, unpivot_fields, explode_rows
from rowgauge.functions.numbers import percent, round_tenths
from rowgauge.functions.text import to_character_mask
from rowgauge.rules import NotFuture, RuleSet
from rowgauge.scale.joins import skew_join
from rowgauge.scale.scratch import materialize


def null_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the null/NaN count and percentage for each named ``field`` that has any. Blank strings are not counted."""
    fields = Fields(df)
    rows = ((F.lit(name), F.count_if(fields.is_null(name))) for name in names)
    return (
        df.select(F.count("*").alias("total"), explode_rows(rows, "field", "missing"))
        .filter(F.col("missing") > 0)
        .select(
            "field",
            "missing",
            round_tenths(percent("missing", "total")).alias("missing_pct"),
        )
    )


def profile_missing_patterns(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Count rows for each observed combination of blank scored fields, identified by its sorted field names."""
    fields = Fields(df)
    blank_markers = [
        F.when(fields.is_blank(name), name)
        for name in sorted(fields.present(rules.scored_fields))
    ]
    counts = materialize(
        df.groupBy(F.concat_ws(",", *blank_markers).alias("pattern")).agg(
            F.count("*").alias("records")
        )
    )
    total = counts.agg(F.sum("records")).scalar()
    missing_fields = F.array_remove(F.split("pattern", ","), "")
    critical_fields = F.lit(list(rules.critical_fields)).cast("array<string>")
    return counts.select(
        "pattern",
        F.size(missing_fields).alias("missing_fields"),
        F.size(F.array_intersect(missing_fields, critical_fields)).alias(
            "missing_critical"
        ),
        "records",
        percent("records", total).alias("records_pct"),
    )


def profile_format_patterns(
    df: DataFrame, rules: RuleSet, names: Sequence[str]
) -> DataFrame:
    """Return the row count and first example per field and character mask (``shape``), such as "9999-9-9".

    Selecting the example in the same aggregation would make Spark sort every value. The aggregation
    therefore keeps only the first row position, and a second pass looks up the examples.
    """
    fields = Fields(df)
    unpivoted = df.select(
        rules.row_position().alias("position"),
        unpivot_fields({name: fields.text(name) for name in names}),
    )
    pattern_counts = materialize(
        unpivoted.filter(F.isnotnull("value"))
        .groupBy("field", to_character_mask("value").alias("shape"))
        .agg(F.count("*").alias("records"), F.min("position").alias("position"))
    )
    # One row per named field, so it can be broadcast.
    totals = pattern_counts.groupBy("field").agg(F.sum("records").alias("total"))
    return (
        skew_join(
            unpivoted, pattern_counts, ["position", "field"], "inner", skewed=False
        )
        .filter(to_character_mask("value") == F.col("shape"))
        .groupBy("field", "shape", "records")
        .agg(F.min("value").alias("example"))
        .join(F.broadcast(totals), "field")
        .select(
            "field",
            "shape",
            "records",
            percent("records", "total").alias("records_pct"),
            "example",
        )
    )


def profile_timeliness(
    df: DataFrame, date_fields: Sequence[str], audit_date: date
) -> DataFrame:
    """Return one row counting records with unparseable, out-of-order or future dates, and ``timely`` records
    with none of these violations. ``date_fields`` gives the expected chronological order. Blank dates pass.
    """
    fields = Fields(df)
    dates = {name: fields.day(name) for name in date_fields}
    always_false = F.lit(False)
    violations = {
        "unreadable": reduce(
            or_,
            (F.isnull(dates[name]) & ~fields.is_blank(name) for name in date_fields),
        ),
        "out_of_order": reduce(
            or_,
            (
                dates[later] < dates[earlier]
                for earlier, later in combinations(date_fields, 2)
            ),
            always_false,
        ),
        "future": NotFuture(tuple(date_fields), audit_date).fails(fields),
    }
    flags = df.select([condition.alias(name) for name, condition in violations.items()])
    counts = flags.agg(
        F.count("*").alias("total_records"),
        *(F.count_if(name).alias(name) for name in violations),
        (F.count("*") - F.count_if(reduce(or_, map(F.col, violations)))).alias(
            "timely"
        ),
    )
    return counts.withColumn(
        "timeliness_pct", round_tenths(percent("timely", "total_records"))
    )
