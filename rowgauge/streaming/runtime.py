"""Shared streaming utilities for exactly-once publishing and deduplication of redelivered records."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowgauge.scale.joins import get_shuffle_partitions
from rowgauge.session import lent_settings
from rowgauge.sources.output import Commit, OutputFolder

_QUERY_START_LOCK = threading.Lock()
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(
    writer: DataStreamWriter,
    spark: SparkSession,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``output_dir``.

    The query processes all available data and stops, unless ``every`` sets a trigger interval such as
    "1 minute". Unless overridden in the session, state is stored in RocksDB, because keys that never
    expire would exhaust the heap, and uses one partition per core. The partition count is fixed on
    the first run.
    """
    defaults = {
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config at startup, so the defaults only need to be set temporarily.
    with _QUERY_START_LOCK, lent_settings(spark, defaults):
        return writer.option("checkpointLocation", f"{output_dir}/_checkpoint").start()


def publish_batches(
    stream: DataFrame,
    output: OutputFolder,
    write_batch: Callable[[DataFrame, Commit], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Commit each micro-batch to ``output`` exactly once, using ``write_batch`` to write it."""

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch {batch_id}"
        if tag in map(output.tag, output.tables()):
            # Already committed before the job stopped. Spark must still process the batch to rebuild its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with output.commit(tag) as commit:
            write_batch(batch_df, commit)

    return start(
        stream.writeStream.outputMode(output_mode).foreachBatch(publish),
        output.spark,
        output.root,
        every,
    )


def deduplicate_by_id(stream: DataFrame, id_col: str) -> DataFrame:
    """Keep the first record received for each ID.

    Streaming deduplication has no map-side aggregation, so a heavily duplicated ID would skew one task.
    A salted first pass spreads the duplicates across tasks and keeps at most one per input partition.
    """
    salt = F.pmod(
        F.spark_partition_id(), F.lit(get_shuffle_partitions(stream.sparkSession))
    )
    return (
        stream.withColumn("_lane", salt)
        .dropDuplicates([id_col, "_lane"])
        .drop("_lane")
        .dropDuplicates([id_col])
    )
