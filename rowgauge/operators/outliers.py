"""Outlier detection within peer groups using the interquartile range (IQR)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.fields import Fields, unpivot_fields, column
from rowgauge.scale.joins import skew_join
from rowgauge.scale.quantiles import exact_quantiles
from rowgauge.scale.scratch import materialize


def find_peer_outliers(
    df: DataFrame,
    by: Sequence[str],
    amount_fields: Sequence[str],
    iqr_multiplier: float = 3.0,
    min_group_size: int = 20,
) -> DataFrame:
    """Return one row per amount more than ``iqr_multiplier`` IQRs below its group's Q1 or above its Q3.

    The result has the other columns of ``df``, then ``field``, ``amount``, the exact ``q1`` and ``q3``,
    and ``side`` (LOW or HIGH). Groups with fewer than ``min_group_size`` values are skipped.
    """
    fields, group_cols = Fields(df), [*by, "field"]
    other_cols = [column(name) for name in df.columns if name not in amount_fields]
    unpivoted = df.select(
        *other_cols,
        unpivot_fields(
            {name: fields.value(name).cast("double") for name in amount_fields}
        ),
    )
    quartiles = exact_quantiles(
        unpivoted, group_cols, "value", {"q1": 0.25, "q3": 0.75}
    ).filter(F.col("records") >= min_group_size)
    amount = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = F.when(q1 == q3, 0.0).otherwise(iqr_multiplier * (q3 - q1))
    side = F.when(amount < q1 - margin, "LOW").when(amount > q3 + margin, "HIGH")
    return (
        skew_join(
            unpivoted,
            materialize(quartiles.withColumnRenamed("records", "_peers")),
            group_cols,
            "inner",
            row_count="_peers",
        )
        .filter(side.isNotNull())
        .select(
            *other_cols, "field", amount.alias("amount"), q1, q3, side.alias("side")
        )
    )
