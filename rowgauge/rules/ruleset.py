"""Per-table data quality configuration used by the operators."""

from __future__ import annotations

import hashlib
from collections.abc import Container, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.dates import DateLayout
from rowgauge.functions.fields import Fields, column
from rowgauge.functions.text import EMAIL_PATTERN, normalize_key
from rowgauge.rules.checks import Check, Flag, Matches
from rowgauge.rules.lookups import InlineLookup, Lookup

# Dimension weights for the table-level composite score and the record-level score.
TABLE_WEIGHTS = {
    "completeness": 0.30,
    "consistency": 0.30,
    "accuracy": 0.25,
    "uniqueness": 0.15,
}
RECORD_WEIGHTS = {"completeness": 0.40, "consistency": 0.30, "accuracy": 0.30}


@dataclass(frozen=True)
class DuplicateKey:
    """The fields that make up the deduplication key.

    ``normalized`` fields are trimmed and lowercased before comparison, with null treated as ''.
    ``exact`` fields are compared as is, using null-safe equality.
    """

    normalized: tuple[str, ...] = ()
    exact: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.fields:
            raise ValueError("a duplicate key needs at least one field")

    @property
    def fields(self) -> tuple[str, ...]:
        """The input columns of the key."""
        return self.normalized + self.exact

    @property
    def names(self) -> list[str]:
        """The names of the helper columns that hold the key components."""
        return [f"_key_{index}" for index in range(len(self.fields))]

    def parts(
        self, fields: Fields, date_fields: Container[str] = ()
    ) -> dict[str, Column]:
        """Map :attr:`names` to key expressions. Exact fields in ``date_fields`` are converted to ISO format first."""
        normalized = [normalize_key(fields.text(name)) for name in self.normalized]
        exact = [
            fields.iso_value(name) if name in date_fields else fields.value(name)
            for name in self.exact
        ]
        return dict(zip(self.names, normalized + exact, strict=True))


@dataclass(frozen=True, kw_only=True)
class RuleSet:
    """Rules for profiling and cleaning a table.

    Attributes:
        position: Ordering columns that determine which duplicate comes first.
            Rows with the same position and deduplication key must be identical.
        duplicate_key: Key used to identify duplicate records.
        critical_fields: Fields that must never be empty.
        important_fields: Fields that should be populated. Weighted the same as critical fields in scores.
        category_fields: Categorical fields that have canonical values.
        allowed: Lookup keyed by canonical value. An entry's value, if any, is its parent category.
        aliases: Lookup from lowercase aliases to canonical values.
        checks: Table-level accuracy checks, keyed by name.
        record_categories: Category fields included in the record-level score.
        record_checks: Checks included in the record-level score.
        spelling_count_fields: Category fields whose distinct spelling counts appear in the report.
        date_fields: String columns parsed as dates during cleaning.
        date_layout: Source date format, if not YYYY-MM-DD. All rules treat dates in this format as
            their ISO equivalents, and ISO dates are still accepted.
        email_fields: Email columns. Cleaning counts malformed addresses but keeps them.
        verbatim_fields: Columns excluded from all cleaning, including trimming, such as the source file name.
        flags: Columns added during cleaning to flag suspect values.
        table_weights: Dimension weights for the composite score, summed in this order.
        record_weights: Dimension weights for the record-level score, summed in this order.
    """

    position: tuple[str, ...]
    duplicate_key: DuplicateKey
    critical_fields: tuple[str, ...] = ()
    important_fields: tuple[str, ...] = ()
    category_fields: tuple[str, ...] = ()
    allowed: Lookup = field(default_factory=lambda: InlineLookup({}))
    aliases: Lookup = field(default_factory=lambda: InlineLookup({}))
    checks: Mapping[str, Check] = field(default_factory=dict)
    record_categories: tuple[str, ...] = ()
    record_checks: tuple[Check, ...] = ()
    spelling_count_fields: tuple[str, ...] = ()
    date_fields: tuple[str, ...] = ()
    date_layout: DateLayout | None = None
    email_fields: tuple[str, ...] = ()
    verbatim_fields: tuple[str, ...] = ()
    flags: Mapping[str, Flag] = field(default_factory=dict)
    table_weights: Mapping[str, float] = field(default_factory=TABLE_WEIGHTS.copy)
    record_weights: Mapping[str, float] = field(default_factory=RECORD_WEIGHTS.copy)

    @property
    def scored_fields(self) -> tuple[str, ...]:
        """The fields that count towards completeness."""
        return self.critical_fields + self.important_fields

    @property
    def email_checks(self) -> dict[str, Check]:
        """The format check for each email field."""
        return {name: Matches(name, EMAIL_PATTERN) for name in self.email_fields}

    @property
    def cleaning_fields(self) -> tuple[str, ...]:
        """The fields required for cleaning."""
        required_fields = (
            self.duplicate_key.fields
            + self.category_fields
            + self.email_fields
            + self.date_fields
        )
        return tuple(dict.fromkeys(required_fields))

    @property
    def judged_fields(self) -> tuple[str, ...]:
        """All fields referenced by at least one rule."""
        flag_checks = [
            check for flag in self.flags.values() for check in flag.labels.values()
        ]
        checked_fields = [
            name
            for check in [*self.checks.values(), *self.record_checks, *flag_checks]
            for name in check.columns
        ]
        return tuple(
            dict.fromkeys([*self.scored_fields, *self.cleaning_fields, *checked_fields])
        )

    def fields_of(self, df: DataFrame) -> Fields:
        """Return a column accessor for ``df`` that uses this rule set's date format."""
        return Fields(df, self.date_layout)

    def digest(self) -> str:
        """Return a hash of all rules and lookup entries. Checks are identified by their ``repr``."""
        config_values = [
            value.digest() if isinstance(value, Lookup) else value
            for value in vars(self).values()
        ]
        return hashlib.sha256(repr(config_values).encode()).hexdigest()

    def content_columns(self, columns: Iterable[str]) -> list[str]:
        """Return the data columns, excluding those used only for ordering."""
        return [
            name
            for name in columns
            if name not in self.position or name in self.judged_fields
        ]

    def row_position(self) -> Column:
        """Return the row's sort key: the position column, or a struct if there are several."""
        position_cols = [column(name) for name in self.position]
        return position_cols[0] if len(position_cols) == 1 else F.struct(*position_cols)
