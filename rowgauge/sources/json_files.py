"""Read and write the JSON documents shared between jobs: the profile report and the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowgauge.sources.storage import literal

REPORT_SCHEMA = """
    summary struct<total_records: bigint, total_columns: int, profiled_at: timestamp>,
    scorecard struct<
        composite_score: double, completeness: double, consistency: double, accuracy: double, uniqueness: double>,
    completeness map<string, struct<total: bigint, populated: bigint, missing: bigint, completeness_pct: double>>,
    consistency map<string, struct<
        valid: bigint, invalid: bigint, unique_values: bigint, expected_unique: bigint,
        consistency_pct: double, invalid_examples: array<string>>>,
    accuracy map<string, struct<valid: bigint, invalid: bigint, accuracy_pct: double>>,
    uniqueness struct<
        total_records: bigint, duplicate_records: bigint, unique_records: bigint,
        uniqueness_pct: double, duplicate_companies: array<string>>
"""

AUDIT_LOG_SCHEMA = "step_no int, step string, field string, records_changed bigint, records_flagged bigint"


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines to a new directory, preserving row order and omitting null fields."""
    df.write.option("ignoreNullFields", True).json(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved profile report as a single nested row. The file may be pretty-printed."""
    return (
        spark.read.schema(REPORT_SCHEMA)
        .options(multiLine=True, mode="FAILFAST")
        .json(literal(path))
    )


def read_audit_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved audit log, with one row per step."""
    return (
        spark.read.schema(AUDIT_LOG_SCHEMA)
        .option("mode", "FAILFAST")
        .json(literal(path))
    )
