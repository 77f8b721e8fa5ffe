"""Queries that run the SQL checks as a suite or individually."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rowgauge.plans.sql_checks import DealChecks, publish_checks
from rowgauge.presets.deals import STORED_DEAL_SCHEMA
from rowgauge.queries.data import ALLOWED, read_deals, read_rules, table_path
from rowgauge.sources.storage import Folder


def run_sql_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the deals as a catalog table, publish the twelve checks as views, and count their rows.

    The table is external and its name is derived from its location, so no data is copied and reruns reuse it.
    """
    location = Folder(spark, table_path(data_dir, "crm_deals")).location()
    table_name = f"crm_deals_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex[:12]}"
    if spark.catalog.tableExists(table_name):
        spark.catalog.refreshTable(table_name)
    else:
        spark.catalog.createTable(table_name, location, "parquet", STORED_DEAL_SCHEMA)
    return publish_checks(spark, table_name, read_rules(spark, data_dir, ALLOWED)).drop(
        "view_name"
    )


def missing_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each of the seven key fields."""
    return _load_deal_checks(spark, data_dir).missing_values()


def nonstandard_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-standard values in four category fields, with their counts."""
    return _load_deal_checks(spark, data_dir, ALLOWED).nonstandard_values()


def future_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals with a date after the audit date."""
    return _load_deal_checks(spark, data_dir).future_dates()


def date_sequence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals whose review date precedes their sourcing date."""
    return _load_deal_checks(spark, data_dir).reversed_dates()


def revenue_out_of_range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals with revenue outside the expected range."""
    return _load_deal_checks(spark, data_dir).revenue_out_of_range()


def negative_ebitda_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals with negative EBITDA, including their EBITDA margin."""
    return _load_deal_checks(spark, data_dir).negative_ebitda()


def malformed_email_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals whose email fails a basic format check."""
    return _load_deal_checks(spark, data_dir).malformed_emails()


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per duplicate group (same company and sourcing date), with all its deal IDs."""
    return _load_deal_checks(spark, data_dir).duplicate_groups()


def duplicate_group_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate groups with paginated IDs, for groups too large to fit in one row."""
    return _load_deal_checks(spark, data_dir).duplicate_group_pages()


def summary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of critical field completeness, industry consistency and uniqueness."""
    return _load_deal_checks(spark, data_dir, ALLOWED).summary()


def _load_deal_checks(spark: SparkSession, data_dir: str, *lookups: str) -> DealChecks:
    return DealChecks(
        read_deals(spark, data_dir), read_rules(spark, data_dir, *lookups)
    )
