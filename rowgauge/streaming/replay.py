"""Replay a stored table through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowgauge.plans.batches import compute_batch_ranges
from rowgauge.scale.scratch import new_scratch_dir
from rowgauge.sources.storage import Folder


def replay(
    spark: SparkSession, path: str, schema: StructType | str, num_batches: int
) -> DataFrame:
    """Stream a Parquet table in approximately ``num_batches`` micro-batches, with no ordering guarantee.

    The table is read in place if it has enough files. Otherwise, a repartitioned copy is written first.
    """
    if Folder(spark, path).file_count() <= num_batches:
        path = _write_batch_files(spark.read.schema(schema).parquet(path), num_batches)
    files_per_trigger = max(Folder(spark, path).file_count() // num_batches, 1)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


def replay_in_order(
    df: DataFrame, order_col: str, num_batches: int
) -> Iterator[DataFrame]:
    """Write ``df`` in ascending ranges of ``order_col``, yielding the same stream after each range.

    Let the job process all available data after each yield. Micro-batches then contain complete
    ranges, regardless of how many files each range spans.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_dir(spark, "inbox")
    for lower, upper in compute_batch_ranges(
        df.select(order_col).distinct(), order_col, num_batches
    ) or [(0, 0)]:
        df.filter(F.col(order_col).between(lower, upper)).write.mode("append").parquet(
            staging_dir
        )
        yield spark.readStream.schema(df.schema).parquet(staging_dir)


def _write_batch_files(df: DataFrame, num_batches: int) -> str:
    """Write ``df`` to a new scratch directory, with ``num_batches`` files per input partition."""
    staging_dir = new_scratch_dir(df.sparkSession, "inbox")
    df.repartition(num_batches * max(df.rdd.getNumPartitions(), 1)).write.parquet(
        staging_dir
    )
    return staging_dir
