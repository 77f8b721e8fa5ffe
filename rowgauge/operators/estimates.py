"""Approximate profiles with known error bounds, for tables where exact results would shuffle too much data.

The sketches scan every row once and shuffle a few kilobytes per task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.fields import Fields, explode_rows
from rowgauge.functions.numbers import percent, deterministic_uniform
from rowgauge.functions.text import normalize_key
from rowgauge.operators.profiling import (
    COMPLETENESS,
    CONSISTENCY,
    SIZE,
    compute_row_rule_counts,
)
from rowgauge.rules import RuleSet

# 2^14 registers give a standard error of about 0.8%.
_LOG_REGISTERS = 14


def approx_distinct(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the exact ``non_null`` count and a HyperLogLog ``distinct_estimate`` for each field."""
    fields, rows = Fields(df), []
    for name in names:
        value = fields.value(name)
        # Hash the values first, because the sketch ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(value), F.xxhash64(value)), _LOG_REGISTERS
        )
        rows.append(
            (
                F.lit(name),
                F.count(value),
                F.least(F.hll_sketch_estimate(sketch), F.count(value)),
            )
        )
    return df.select(explode_rows(rows, "field", "non_null", "distinct_estimate"))


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    names: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles per group and field, with a relative rank error of at most ``rank_error``."""
    fields = Fields(df)
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    accuracy = math.ceil(4 / rank_error)
    values = {name: fields.value(name).cast("double") for name in names}
    rows = (
        (
            F.lit(name),
            F.count(value),
            F.percentile_approx(value, probabilities, accuracy),
        )
        for name, value in values.items()
    )
    return (
        df.groupBy(*by)
        .agg(explode_rows(rows, "field", "value_count", "estimates"))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .select(
            *by,
            "field",
            F.get(F.lit(list(percentiles)), "index").alias("percentile"),
            "value_count",
            "estimate",
        )
    )


def approx_frequent_values(
    df: DataFrame, names: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find each field's frequent normalized, non-blank values using a frequent-items sketch.

    Returns every value with a relative frequency of at least ``min_support``, and none below half of that.
    """
    fields, threshold = Fields(df), min_support * 0.75
    # The sketch's error is below 3.5 / max_items_tracked of all rows, here under a tenth of min_support.
    top_k = F.lit(math.ceil(2 / min_support))
    max_items_tracked = F.lit(math.ceil(40 / min_support))
    rows = (
        (
            F.lit(name),
            F.call_function(
                "approx_top_k",
                normalize_key(fields.text(name)),
                top_k,
                max_items_tracked,
            ),
        )
        for name in names
    )
    return (
        df.select(F.count("*").alias("total"), explode_rows(rows, "field", "commonest"))
        .select(
            "total", "field", F.inline("commonest").alias("value", "records_estimate")
        )
        .filter(
            (F.col("value") != "")
            & (F.col("records_estimate") >= F.col("total") * threshold)
        )
        .drop("total")
    )


def estimate_quality_from_sample(
    df: DataFrame, rules: RuleSet, fraction: float, seed: int
) -> DataFrame:
    """Estimate completeness and consistency per field from a random sample.

    The margin of error, in percentage points, is six standard errors at the worst-case rate of 50%.
    """
    sample = df.filter(deterministic_uniform(rules.row_position(), seed) < fraction)
    sample_size = F.col("counted")
    return (
        compute_row_rule_counts(sample, rules, dimensions=[COMPLETENESS, CONSISTENCY])
        .filter(F.col("dimension") != SIZE)
        .select(
            "dimension",
            F.col("item").alias("field"),
            sample_size.alias("sample_size"),
            percent(sample_size - F.col("failed"), sample_size).alias("estimate_pct"),
            F.try_divide(F.lit(300), F.sqrt(sample_size)).alias("margin_pct"),
        )
    )
