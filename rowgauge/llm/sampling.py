"""Deterministic, bounded-size sampling for fitting models and indexes."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame


def bounded_sample(
    df: DataFrame, value_col: Column, hash_col: Column, sample_size: int, row_count: int
) -> pa.ChunkedArray:
    """Collect ``value_col`` for at most ``sample_size`` rows with the lowest distinct 64-bit hashes in ``hash_col``.

    ``row_count`` is the size of ``df``. It lets each task filter out most rows before evaluating ``value_col``.
    """
    fraction = (sample_size + 4 * math.sqrt(sample_size)) / max(row_count, 1)
    sampled_df = df.filter(hash_col / 2.0**64 + 0.5 <= fraction).select(
        hash_col.alias("draw"), value_col.alias("value")
    )
    return (
        sampled_df.dropDuplicates(["draw"])
        .orderBy("draw")
        .limit(sample_size)
        .toArrow()["value"]
    )
