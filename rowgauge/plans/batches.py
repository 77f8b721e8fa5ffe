"""Split a backlog into batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_batch_ranges(
    pending: DataFrame, column_name: str, num_batches: int
) -> list[tuple[int, int]]:
    """Split an integer column into at most ``num_batches`` ascending, inclusive ranges with similar row counts."""
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    min_value, max_value, quantiles = pending.agg(
        F.min(column_name),
        F.max(column_name),
        F.percentile_approx(column_name, fractions),
    ).first()
    if min_value is None:
        return []
    upper_bounds = sorted(
        {quantile for quantile in quantiles[:-1] if min_value <= quantile < max_value}
        | {max_value}
    )
    return list(
        zip(
            [min_value, *(bound + 1 for bound in upper_bounds[:-1])],
            upper_bounds,
            strict=True,
        )
    )
