"""Declarative data quality rules that compile to Spark expressions."""

from rowgauge.rules.checks import (
    Check,
    Flag,
    InOrder,
    InRange,
    Matches,
    NotFuture,
    WithinMagnitude,
)
from rowgauge.rules.lookups import InlineLookup, Lookup, TableLookup
from rowgauge.rules.ruleset import DuplicateKey, RuleSet

__all__ = [
    "Check",
    "DuplicateKey",
    "Flag",
    "InOrder",
    "InRange",
    "InlineLookup",
    "Lookup",
    "Matches",
    "NotFuture",
    "RuleSet",
    "TableLookup",
    "WithinMagnitude",
]
