"""Queries for individual cleaning steps, audit trails and alias table maintenance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgauge.functions.fields import Fields
from rowgauge.functions.text import is_blank, normalize_key, title_case
from rowgauge.operators import audit_trail, categories, cleaning, reports
from rowgauge.operators.duplicates import keep_first_with_counts
from rowgauge.operators.profiling import scorecard
from rowgauge.operators.repairs import suggest_repairs
from rowgauge.operators.review import review_queue
from rowgauge.presets import event_rules
from rowgauge.queries.data import (
    ALIASES,
    ALLOWED,
    create_output,
    read_deals,
    read_rules,
    read_table,
)
from rowgauge.scale.scratch import spill
from rowgauge.sources.output import JSON

EVENT_AUDIT_DATE = date(2024, 1, 28)


def trim_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim all deal text fields and convert blank strings to null."""
    return cleaning.trim_text(read_deals(spark, data_dir))


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the five category fields of each deal."""
    rules = read_rules(spark, data_dir, ALIASES)
    deals = read_deals(spark, data_dir).select("row_id", *rules.category_fields)
    return cleaning.standardize(deals, rules.aliases, rules.category_fields)


def normalize_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a blank flag, normalized match key and display name for each company name."""
    name_col = F.col("company_name")
    return (
        read_deals(spark, data_dir)
        .select(
            "row_id",
            is_blank(name_col).alias("is_blank"),
            normalize_key(name_col).alias("company_key"),
        )
        .withColumn(
            "display_name", F.when(~F.col("is_blank"), title_case("company_key"))
        )
    )


def flag_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each contact email is valid and whether it needs review, without modifying the address."""
    return cleaning.flag_emails(
        read_deals(spark, data_dir).select("row_id", "contact_email"), "contact_email"
    )


def parse_and_flag_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each deal's three date fields and flag out-of-order or future dates."""
    rules = read_rules(spark, data_dir)
    trimmed_df = cleaning.trim_text(
        read_deals(spark, data_dir).select("row_id", *rules.date_fields)
    )
    return cleaning.add_flags(
        cleaning.parse_dates(trimmed_df, rules.date_fields),
        {"date_flag": rules.flags["date_flag"]},
    )


def flag_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's revenue and EBITDA, flagging out-of-range revenue and negative EBITDA."""
    deals = read_deals(spark, data_dir)
    flag = read_rules(spark, data_dir).flags["financial_flag"]
    amounts = deals.select(
        Fields(deals).values(["row_id", "revenue_usd", "ebitda_usd"])
    )
    return cleaning.add_flags(amounts, {"financial_flag": flag})


def remediation_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON audit log of what each cleaning step changes or flags, and read it back."""
    log = audit_trail.audit_log(
        read_deals(spark, data_dir), read_rules(spark, data_dir, ALIASES)
    )
    return create_output(spark, "audit-log").publish("audit_log", log, JSON)


def cell_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the old and new value of every cell changed by cleaning."""
    history = audit_trail.change_history(
        read_deals(spark, data_dir), read_rules(spark, data_dir, ALIASES)
    )
    return create_output(spark, "history").publish("change_history", history)


def remediation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row cleaning summary: rows removed, values corrected and score improvements."""
    rules = read_rules(spark, data_dir, ALLOWED, ALIASES)
    deals = read_deals(spark, data_dir).select(*rules.position, *rules.judged_fields)
    cleaned_df = spill(cleaning.remediate(deals, rules).select(deals.columns))
    log = audit_trail.input_log(
        deals.select(*rules.position, *rules.cleaning_fields), rules
    )
    return reports.remediation_impact(
        scorecard(deals, rules), scorecard(cleaned_df, rules), log
    )


def manual_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the issues that need manual review after cleaning, each with its deal and owner."""
    rules = read_rules(spark, data_dir, ALLOWED, ALIASES)
    cleaned_df = cleaning.remediate(read_deals(spark, data_dir), rules)
    queue = review_queue(cleaned_df, rules, ["deal_id", "company_name", "deal_owner"])
    return create_output(spark, "review").publish("review_queue", queue)


def suggest_category_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a standard value for each category value that cleaning cannot resolve."""
    return categories.suggest_aliases(
        read_deals(spark, data_dir), read_rules(spark, data_dir, ALLOWED, ALIASES)
    )


def suggest_cell_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for non-standard date formats and email typos to reduce manual review."""
    return suggest_repairs(read_deals(spark, data_dir), read_rules(spark, data_dir))


def alias_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each alias is used and whether it maps to an allowed value."""
    rules = read_rules(spark, data_dir, ALLOWED, ALIASES)
    usage = categories.alias_usage(read_deals(spark, data_dir), rules, "deal_owner")
    return usage.withColumnRenamed("field", "field_name")


def remediate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the event log using the event rules, write it with its audit log, and return the cleaned events."""
    events = read_table(spark, data_dir, "events")
    rules = event_rules(EVENT_AUDIT_DATE)
    deduplicated_df = keep_first_with_counts(
        cleaning.clean_rows(events, rules), rules
    ).drop(*rules.duplicate_key.names)
    with create_output(spark, "events").commit() as commit:
        cleaned_df = commit.replace("cleaned", deduplicated_df).result()
        log = audit_trail.finish_log(
            audit_trail.input_log(events, rules), cleaned_df, rules
        )
        commit.replace("audit_log", log, JSON)
    event_day = F.col("ts").cast("date").alias("event_day")
    return cleaned_df.select(
        "event_id",
        event_day,
        "user_id",
        "event_type",
        "value",
        "props",
        "copies_dropped",
        *rules.flags,
    )
