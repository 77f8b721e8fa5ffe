"""Time-based train/test splits, so that models are evaluated on records newer than their training data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowgauge.functions.dates import parse_date
from rowgauge.functions.text import strip

TRAIN, TEST, OPEN = "train", "test", "open"


def split_by_day(is_labelled: Column, day: Column, test_from: date) -> Column:
    """Build the ``split`` column: open if unlabelled, test on or after ``test_from``, and train otherwise."""
    labelled_split = F.when(day >= F.lit(test_from), TEST).otherwise(TRAIN)
    return F.when(is_labelled, labelled_split).otherwise(OPEN).alias("split")


def split_by_sourcing_date(is_labelled: Column, test_from: date) -> Column:
    """Apply :func:`split_by_day` to a deal's sourcing date."""
    return split_by_day(is_labelled, parse_date(strip("date_sourced")), test_from)


def in_split(split: str) -> Column:
    """Return a predicate matching the rows in the given split."""
    return F.col("split") == split
