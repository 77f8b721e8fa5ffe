"""Helpers for reading the named queries' Parquet tables and managing their output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rowgauge.presets.deals import DEAL_SCHEMA, TABLE_SCHEMAS, deal_rules
from rowgauge.rules import RuleSet
from rowgauge.scale.scratch import new_scratch_dir
from rowgauge.sources.exports import Exports
from rowgauge.sources.fixed_paths import FixedOutput
from rowgauge.sources.output import OutputFolder

# Used instead of the current date so that query results are reproducible.
AUDIT_DATE = date(2026, 4, 9)

# Number of input batches processed by the incremental and streaming queries.
NUM_BATCHES = 3

ALLOWED = "allowed_values"
ALIASES = "value_aliases"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``, applying its declared schema if it is a CRM table."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[table_name])
        if table_name in TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, table_name))


def read_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``crm_deals`` table."""
    return read_table(spark, data_dir, "crm_deals")


def read_exports(spark: SparkSession, data_dir: str) -> Exports:
    """Read the deal CSV exports awaiting ingestion."""
    return Exports(read_table(spark, data_dir, "export_lines"), DEAL_SCHEMA)


def read_rules(spark: SparkSession, data_dir: str, *lookups: str) -> RuleSet:
    """Build the deal rules with the requested lookup tables (:data:`ALLOWED`, :data:`ALIASES`) from ``data_dir``."""
    return deal_rules(
        AUDIT_DATE, **{name: read_table(spark, data_dir, name) for name in lookups}
    )


def create_output(spark: SparkSession, label: str) -> OutputFolder:
    """Create a new output folder on the cluster's shared storage."""
    return OutputFolder(spark, new_scratch_dir(spark, label))


def create_fixed_output(spark: SparkSession, label: str) -> FixedOutput:
    """Create an output folder like :func:`create_output`, but with results stored at fixed paths."""
    return FixedOutput(spark, new_scratch_dir(spark, label))


def read_published_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a published CSV table using only its path, as an external consumer would."""
    return spark.read.csv(path, header=True, multiLine=True, escape='"')
