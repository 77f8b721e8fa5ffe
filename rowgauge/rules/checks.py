"""Row-level validation checks and the flag columns that report their failures."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowgauge.functions.fields import Fields
from rowgauge.functions.text import is_full_match


class Check(ABC):
    """Base class for row-level validation rules. Subclass it to add custom checks.

    A row fails only when :meth:`fails` evaluates to true, so null inputs pass.
    """

    @property
    @abstractmethod
    def columns(self) -> tuple[str, ...]:
        """Required columns; the check is skipped if any is missing. Failures are attributed to the first."""

    @abstractmethod
    def fails(self, fields: Fields) -> Column:
        """Return a predicate that is true for rows that violate the rule, and false or null otherwise."""

    def applies(self, fields: Fields) -> Column:
        """Return a predicate for the rows that count towards the check's pass rate."""
        return F.lit(True)

    def faults(self, fields: Fields) -> dict[str, Column]:
        """Return a failure predicate for each field that may need manual correction."""
        return {self.columns[0]: self.fails(fields)}


@dataclass(frozen=True)
class Matches(Check):
    """Check that the entire string matches a regular expression. Nulls and empty strings are skipped."""

    field: str
    pattern: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.field,)

    def applies(self, fields: Fields) -> Column:
        return fields.text(self.field) != ""

    def fails(self, fields: Fields) -> Column:
        return self.applies(fields) & ~is_full_match(
            fields.text(self.field), self.pattern
        )


@dataclass(frozen=True)
class InOrder(Check):
    """Check that the ``later`` date is on or after the ``earlier`` date.

    ``only_with`` lists additional columns that must exist for the check to run.
    """

    earlier: str
    later: str
    only_with: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.later, self.earlier, *self.only_with)

    def fails(self, fields: Fields) -> Column:
        return fields.day(self.later) < fields.day(self.earlier)


@dataclass(frozen=True)
class NotFuture(Check):
    """Check that none of the dates is after the audit date."""

    dates: tuple[str, ...]
    audit_date: date

    @property
    def columns(self) -> tuple[str, ...]:
        return self.dates

    def fails(self, fields: Fields) -> Column:
        return reduce(or_, self.faults(fields).values())

    def faults(self, fields: Fields) -> dict[str, Column]:
        audit_date = F.lit(self.audit_date)
        return {name: fields.day(name) > audit_date for name in self.dates}


@dataclass(frozen=True)
class InRange(Check):
    """Check that a number is within inclusive bounds. A bound of None leaves that side unbounded."""

    field: str
    low: float | None = None
    high: float | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.field,)

    def fails(self, fields: Fields) -> Column:
        # Compare the raw column to allow predicate pushdown to the Parquet scan.
        value = fields[self.field]
        out_of_range = F.lit(False)
        if self.low is not None:
            out_of_range |= value < self.low
        if self.high is not None:
            out_of_range |= value > self.high
        return (
            out_of_range & ~F.isnan(value)
            if fields.is_float(self.field)
            else out_of_range
        )


@dataclass(frozen=True)
class WithinMagnitude(Check):
    """Check that the absolute value of ``part`` does not exceed ``whole``."""

    part: str
    whole: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.part, self.whole)

    def fails(self, fields: Fields) -> Column:
        return F.abs(fields.value(self.part)) > fields.value(self.whole)


@dataclass(frozen=True)
class Flag:
    """A string column listing a row's failed checks, or '' if all checks pass.

    Labels are joined in order with '|'. With ``first_only``, only the first failure is reported.
    ``log_step`` and ``log_field`` identify the flag's entry in the audit log.
    """

    labels: Mapping[str, Check]
    log_step: str
    log_field: str
    first_only: bool = False

    def checks(self, fields: Fields) -> dict[str, Check]:
        """Return the checks whose required columns exist in the table, keyed by label."""
        return filter_applicable_checks(self.labels, fields)

    def text(self, fields: Fields) -> Column:
        """Return the flag column expression, which is never null."""
        failed_labels = [
            F.when(check.fails(fields), label)
            for label, check in self.checks(fields).items()
        ]
        return (
            F.coalesce(*failed_labels, F.lit(""))
            if self.first_only
            else F.concat_ws("|", *failed_labels)
        )


def filter_applicable_checks(
    checks: Mapping[str, Check], fields: Fields
) -> dict[str, Check]:
    """Return the checks whose required columns exist in the table."""
    return {
        name: check for name, check in checks.items() if fields.has_all(check.columns)
    }
