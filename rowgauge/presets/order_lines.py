"""Profiling rules for a table of order lines."""

from __future__ import annotations

from datetime import date

from rowgauge.rules import DuplicateKey, InlineLookup, InRange, NotFuture, RuleSet


def order_line_rules(audit_date: date) -> RuleSet:
    """Build rules that check completeness, allowed codes, value ranges, ship dates and key uniqueness."""
    key_columns = ("l_orderkey", "l_linenumber")
    allowed_codes = {"l_returnflag": ("A", "N", "R"), "l_linestatus": ("F", "O")}
    checks = {
        "quantity_range": InRange("l_quantity", 1, 50),
        "price_range": InRange("l_extendedprice", 1_000, 100_000),
        "no_future_shipment": NotFuture(("l_shipdate",), audit_date),
    }
    return RuleSet(
        position=key_columns,
        duplicate_key=DuplicateKey(exact=key_columns),
        critical_fields=(
            *key_columns,
            "l_partkey",
            "l_suppkey",
            "l_quantity",
            "l_extendedprice",
        ),
        important_fields=("l_discount", "l_tax", *allowed_codes, "l_shipdate"),
        category_fields=tuple(allowed_codes),
        allowed=InlineLookup.of_keys(allowed_codes),
        checks=checks,
        record_categories=tuple(allowed_codes),
        record_checks=tuple(checks.values()),
    )
