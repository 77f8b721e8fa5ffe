"""Cleaning rules for an event log."""

from __future__ import annotations

from datetime import date

from rowgauge.rules import DuplicateKey, Flag, InlineLookup, InRange, NotFuture, RuleSet


def event_rules(audit_date: date) -> RuleSet:
    """Build rules that deduplicate by event ID, standardize event types, and flag future dates and outliers.

    The log has no row position column, so duplicates are ordered by their column values.
    """
    return RuleSet(
        position=("ts", "user_id", "event_type", "value", "props"),
        duplicate_key=DuplicateKey(exact=("event_id",)),
        category_fields=("event_type",),
        aliases=InlineLookup(
            {"event_type": {"signup": "Sign-Up", "view": "Page View"}}
        ),
        flags={
            "date_flag": Flag(
                {"FUTURE_DATE": NotFuture(("ts",), audit_date)},
                "date_validation_flag",
                "ts",
            ),
            "value_flag": Flag(
                {"VALUE_OUTLIER": InRange("value", 1, 200)},
                "value_outlier_flag",
                "value",
            ),
        },
    )
