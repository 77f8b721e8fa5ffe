"""Queries on CSV exports and job output files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowgauge.operators.export_quality import detect_file_regressions, file_scorecards
from rowgauge.operators.reports import profile_report, extract_metrics
from rowgauge.operators.scoring import score_records
from rowgauge.queries.data import ALLOWED, read_deals, read_exports, read_rules
from rowgauge.scale.scratch import new_scratch_dir
from rowgauge.sources.csv_files import read_csv, write_csv
from rowgauge.sources.json_files import read_report, write_json


def rejected_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed CSV records with a rejection reason so that the sender can fix them."""
    return read_exports(spark, data_dir).rejected()


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types to reveal non-numeric values in numeric columns."""
    return read_exports(spark, data_dir).inferred_types()


def export_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's header drift from the deal schema and which jobs can still run on it."""
    rules = read_rules(spark, data_dir)
    required_columns = {
        "can_profile": rules.duplicate_key.fields,
        "can_remediate": rules.cleaning_fields,
    }
    return read_exports(spark, data_dir).header_drift(required_columns)


def scorecard_per_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a scorecard for each export, skipping rules whose required columns are missing."""
    return file_scorecards(
        read_exports(spark, data_dir), read_rules(spark, data_dir, ALLOWED)
    )


def export_quality_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that an export fails significantly more often than the stored deals, as a pre-load check."""
    rules = read_rules(spark, data_dir, ALLOWED)
    return detect_file_regressions(
        read_exports(spark, data_dir), read_deals(spark, data_dir), rules
    )


def resent_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports resent under a new file ID, which would create duplicate deals if loaded."""
    return read_exports(spark, data_dir).resent()


def scored_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored deals to CSV files with headers and read them back."""
    scored_df = score_records(
        read_deals(spark, data_dir), read_rules(spark, data_dir, ALLOWED)
    )
    path = new_scratch_dir(spark, "scored-csv")
    write_csv(scored_df, path)
    return read_csv(spark, path, scored_df.schema)


def profile_report_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deal profile report to JSON, read it back and extract all numeric metrics."""
    path = new_scratch_dir(spark, "report")
    write_json(
        profile_report(
            read_deals(spark, data_dir), read_rules(spark, data_dir, ALLOWED)
        ),
        path,
    )
    return extract_metrics(read_report(spark, path))
