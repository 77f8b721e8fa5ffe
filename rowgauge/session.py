"""Spark session configuration tuned for rowgauge jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that affect only performance and can be changed at runtime.
TUNING_CONFIG = {
    # Whole-stage codegen fuses many rules into one method, and the JVM won't JIT-compile methods over 8,000 bytes.
    # With this limit, Spark falls back to per-operator codegen for such stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Above this many groups, a task aggregating sketches or lists falls back from hash to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

_STARTUP_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Rules compile to hundreds of expressions, and capturing the Python call site of each is slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An audit runs the same plans before and after cleaning, so their compiled code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Let Spark delete its checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("rowgauge").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_defaults(spark, TUNING_CONFIG)
    return spark


@contextmanager
def lent_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session, and unset them on exit."""
    applied_keys = _apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply any ``settings`` not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
