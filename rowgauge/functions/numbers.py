"""Numeric parsing, percentages and the two rounding modes used in reports."""

from __future__ import annotations

import sys
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]{1,18}+ *+\z"


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double; return null for "$1,200", "12.5M" or "1e999"."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_NUMBER_PATTERN), F.when(F.abs(number) <= sys.float_info.max, number)
    )


def is_integer(text: Column) -> Column:
    """Return true if the text is guaranteed to fit a bigint: at most 18 digits, with no decimal point or exponent."""
    return text.rlike(_INTEGER_PATTERN)


def format_plain_decimal(number: Column) -> Column:
    """Format a double so it round-trips exactly, avoiding scientific notation for magnitudes from 0.0001 to 1e25."""
    magnitude = F.abs(number)
    text = number.cast("string")

    def format_fixed_point(scale: int) -> Column:
        return F.regexp_replace(
            text.cast(f"decimal(38, {scale})").cast("string"), r"(?<=[0-9])0+\z", ""
        )

    return (
        F.when((magnitude >= 1e-4) & (magnitude < 1e-3), format_fixed_point(22))
        .when((magnitude < 1e7) | (magnitude > 1e25), text)
        .when(
            (magnitude < 1e16) & (number == F.rint(number)),
            F.concat(number.cast("long").cast("string"), F.lit(".0")),
        )
        .otherwise(format_fixed_point(12))
    )


def percent(count: Column | str, total: Column | str) -> Column:
    """Return ``count / total * 100`` without rounding, or null if the total is zero."""
    return F.try_divide(count, total) * 100


def to_tenths(value: Column) -> Column:
    """Convert to a whole number of tenths using half-even rounding, so that sums are exact."""
    return F.rint(value * 10)


def round_tenths(value: Column) -> Column:
    """Round to one decimal place by scaling and then rounding half-even. All scores use this convention."""
    return to_tenths(value) / 10


def percent_half_up(count: Column, total: Column) -> Column:
    """Return the exact ratio of two counts as a percentage, rounded half-up to one decimal place."""
    return F.call_function("div", count * 2000 + total, F.nullifzero(total * 2)) / 10


def deterministic_uniform(key: Column | str, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``key`` and ``seed``.

    Unlike ``rand``, the result is stable across task retries and file layout changes.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / 2**53


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row, treating null as false."""
    return reduce(
        add, (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )
