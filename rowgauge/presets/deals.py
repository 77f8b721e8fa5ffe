"""Schemas and rules for deal records in an investment firm's CRM."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rowgauge.functions.text import EMAIL_PATTERN
from rowgauge.rules import (
    DuplicateKey,
    Flag,
    InlineLookup,
    InOrder,
    InRange,
    Lookup,
    Matches,
    NotFuture,
    RuleSet,
    TableLookup,
    WithinMagnitude,
)

DATE_FIELDS = ("date_sourced", "date_reviewed", "stage_date")
AMOUNT_FIELDS = ("revenue_usd", "ebitda_usd", "deal_size_usd")
DEAL_FIELDS = (
    "deal_id",
    "company_name",
    "industry",
    "focus_area",
    "deal_type",
    "source",
    "intermediary",
    "deal_stage",
    "deal_owner",
    *DATE_FIELDS,
    *AMOUNT_FIELDS,
    "primary_contact",
    "contact_email",
    "contact_phone",
    "city",
    "state",
    "notes",
)
TEXT_FIELDS = tuple(name for name in DEAL_FIELDS if name not in AMOUNT_FIELDS)

# Fields included in the completeness score: critical fields are required, important fields are recommended.
CRITICAL_FIELDS = (
    "deal_id",
    "company_name",
    "industry",
    "deal_type",
    "deal_stage",
    "deal_owner",
    "date_sourced",
)
IMPORTANT_FIELDS = (
    "focus_area",
    "source",
    *AMOUNT_FIELDS,
    "primary_contact",
    "contact_email",
)

# Schemas for exported deals, stored deals (with their row position) and change feed records.
DEAL_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name in AMOUNT_FIELDS else StringType())
        for name in DEAL_FIELDS
    ]
)
STORED_DEAL_SCHEMA = StructType([StructField("row_id", LongType()), *DEAL_SCHEMA])
DEAL_UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("synced_at", TimestampNTZType()),
        StructField("is_deleted", BooleanType()),
        *DEAL_SCHEMA,
    ]
)

# CRM table schemas, keyed by table name.
TABLE_SCHEMAS: dict[str, StructType | str] = {
    "crm_deals": STORED_DEAL_SCHEMA,
    "deal_updates": DEAL_UPDATE_SCHEMA,
    "export_lines": "file_id bigint, line_no bigint, record_text string",
    "review_fixes": "fix_id bigint, row_id bigint, field_name string, new_value string, fixed_at timestamp_ntz",
    "reviewed_pairs": (
        "pair_id bigint, left_row_id bigint, right_row_id bigint, is_match boolean, reviewed_at timestamp_ntz"
    ),
    "allowed_values": "field_name string, allowed_value string, parent_industry string",
    "value_aliases": "field_name string, dirty string, clean string",
}

# Standard values for each category field, mapped to their known aliases.
STANDARD_VALUES: dict[str, dict[str, tuple[str, ...]]] = {
    "industry": {
        "Healthcare": ("hc", "health care"),
        "Education": ("ed", "edu"),
        "Technology-Enabled Services": (
            "tes",
            "tech enabled services",
            "tech-enabled services",
            "technology enabled services",
        ),
    },
    "focus_area": {
        "Provider Services": ("prov services", "provider srvcs", "provider svcs"),
        "Pharma Services": ("pharma svcs", "pharmaceutical services"),
        "Chronic Care Solutions": ("ccs", "chronic care"),
        "Behavioral Health": ("behav health", "bh"),
        "Healthy Living & Wellness": (),
        "Animal Health": (),
        "Home Healthcare": (),
        "Physician Practice Enablement": (),
        "Higher Education Outsourcing": (),
        "Skills Gap Training": (),
        "Corporate Training": (),
        "Tutoring & Test Prep": (),
        "Compliance Services": (),
        "Logistics Management": (),
        "Specialty Healthcare Logistics": (),
        "Residential Services": (),
        "Property Services": ("prop services", "property svcs"),
    },
    "deal_type": {
        "Platform": ("plat",),
        "Add-On": ("add on", "addon"),
    },
    "deal_stage": {
        "Reviewed": ("rev",),
        "Indication": ("indicated", "ioi"),
        "Offer": ("letter of intent", "loi"),
        "Closed - Won": ("acquired", "closed won", "won"),
        "Closed - Lost": ("closed lost", "lost"),
        "Passed": ("declined", "pass"),
    },
    "source": {
        "Intermediary": ("broker", "investment banker"),
        "Proprietary": ("internal", "prop"),
        "Conference": ("event", "trade show"),
        "Direct Outreach": ("cold outreach", "direct"),
        "Referral": ("network", "referred"),
    },
}

EMAIL_FORMAT = Matches("contact_email", EMAIL_PATTERN)
REVIEWED_AFTER_SOURCED = InOrder("date_sourced", "date_reviewed")
REVENUE_RANGE = InRange("revenue_usd", 1_000_000, 200_000_000)
EBITDA_NOT_NEGATIVE = InRange("ebitda_usd", low=0)
EBITDA_WITHIN_REVENUE = WithinMagnitude("ebitda_usd", "revenue_usd")


def deal_rules(
    audit_date: date | None = None,
    allowed_values: DataFrame | None = None,
    value_aliases: DataFrame | None = None,
) -> RuleSet:
    """Build the rule set for deals.

    Args:
        audit_date: Cutoff after which a date counts as a future date. Defaults to today.
        allowed_values: Lookup table of standard values (field_name, allowed_value, parent_industry).
        value_aliases: Lookup table of aliases (field_name, dirty, clean).

    Each lookup falls back to :data:`STANDARD_VALUES` if its table is omitted.
    """
    not_future = NotFuture(DATE_FIELDS, audit_date or date.today())
    return RuleSet(
        position=("row_id",),
        duplicate_key=DuplicateKey(
            normalized=("company_name",), exact=("date_sourced",)
        ),
        critical_fields=CRITICAL_FIELDS,
        important_fields=IMPORTANT_FIELDS,
        category_fields=tuple(STANDARD_VALUES),
        allowed=_build_allowed_lookup(allowed_values),
        aliases=_aliases(value_aliases),
        checks={
            "email_format": EMAIL_FORMAT,
            "date_sequence_sourced_reviewed": InOrder(
                "date_sourced", "date_reviewed", only_with=("stage_date",)
            ),
            "no_future_dates": not_future,
            "ebitda_vs_revenue": EBITDA_WITHIN_REVENUE,
            "revenue_range": REVENUE_RANGE,
        },
        record_categories=("industry", "deal_type", "deal_stage", "source"),
        record_checks=(EMAIL_FORMAT, REVIEWED_AFTER_SOURCED),
        spelling_count_fields=("industry", "focus_area"),
        date_fields=DATE_FIELDS,
        email_fields=("contact_email",),
        flags={
            "date_flag": Flag(
                {"INVALID_SEQUENCE": REVIEWED_AFTER_SOURCED, "FUTURE_DATE": not_future},
                log_step="date_validation_flag",
                log_field="dates",
                first_only=True,
            ),
            "financial_flag": Flag(
                {
                    "REVENUE_OUTLIER": REVENUE_RANGE,
                    "NEGATIVE_EBITDA": EBITDA_NOT_NEGATIVE,
                },
                log_step="financial_outlier_flag",
                log_field="financials",
            ),
        },
    )


def _build_allowed_lookup(lookup_df: DataFrame | None) -> Lookup:
    if lookup_df is None:
        return InlineLookup.of_keys(STANDARD_VALUES)
    return TableLookup(
        lookup_df.select("field_name", "allowed_value", "parent_industry")
    )


def _aliases(lookup_df: DataFrame | None) -> Lookup:
    if lookup_df is None:
        return InlineLookup(
            {
                field: {
                    alias: value
                    for value, aliases in values.items()
                    for alias in (value.lower(), *aliases)
                }
                for field, values in STANDARD_VALUES.items()
            }
        )
    return TableLookup(lookup_df.select("field_name", "dirty", "clean"))
