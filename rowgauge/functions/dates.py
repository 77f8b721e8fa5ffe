"""Strict parsing of date strings."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowgauge.functions.text import WHITE_SPACE

# Regex for each date layout token, in ISO order.
_DATE_PART_PATTERNS = {
    "YYYY": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{1,2}",
    "DD": "[0-9]{1,2}",
}
_PADDING_PATTERN = f"[{WHITE_SPACE}]*+"
_LAYOUT_NAME_PATTERN = re.compile(r"([A-Z]+)([-/. ])([A-Z]+)\2([A-Z]+)")


@dataclass(frozen=True)
class DateLayout:
    """A date format such as "MM/DD/YYYY" or "DD.MM.YYYY". Month and day may have one or two digits."""

    name: str

    def __post_init__(self) -> None:
        match = _LAYOUT_NAME_PATTERN.fullmatch(self.name)
        if not match or set(match.group(1, 3, 4)) != _DATE_PART_PATTERNS.keys():
            raise ValueError(
                f"{self.name!r} is no date layout: join YYYY, MM and DD by '-', '/', '.' or a space"
            )

    def read(self, text: Column, *, padded: bool = False) -> Column:
        """Parse the entire text as a date in this layout; null if invalid. ``padded`` allows surrounding whitespace."""
        first_part, separator, *other_parts = _LAYOUT_NAME_PATTERN.fullmatch(
            self.name
        ).groups()
        part_order = [first_part, *other_parts]
        pattern = f"[{separator}]".join(
            f"({_DATE_PART_PATTERNS[part]})" for part in part_order
        )
        # Once the format is validated, splitting on the separator is cheaper than a second regex.
        prefixes = (
            F.substring_index(text, separator, part_order.index(part) + 1)
            for part in _DATE_PART_PATTERNS
        )
        reordered = F.concat_ws(
            "-", *(F.substring_index(prefix, separator, -1) for prefix in prefixes)
        )
        # A plain cast would also accept surrounding whitespace, a year alone or a trailing time.
        iso_text = F.when(
            text.rlike(rf"\A{pattern}\z"), text if self == ISO else reordered
        )
        if padded:
            padded_pattern = rf"\A{_PADDING_PATTERN}{pattern}{_PADDING_PATTERN}\z"
            group_refs = (
                f"${part_order.index(part) + 1}" for part in _DATE_PART_PATTERNS
            )
            iso_text = iso_text.when(
                text.rlike(padded_pattern),
                F.regexp_replace(text, padded_pattern, "-".join(group_refs)),
            )
        return iso_text.try_cast("date")

    def read_or_iso(self, text: Column) -> Column:
        """Parse the trimmed text in this layout, falling back to ISO. ISO dates are never trimmed."""
        return (
            ISO.read(text)
            if self == ISO
            else F.coalesce(self.read(text, padded=True), ISO.read(text))
        )

    def to_iso(self, text: Column) -> Column:
        """Reformat the text as YYYY-MM-DD if it parses after trimming, else leave it unchanged. No-op for ``ISO``."""
        return (
            text
            if self == ISO
            else F.coalesce(self.read(text, padded=True).cast("string"), text)
        )


ISO, MONTH_FIRST, DAY_FIRST = USUAL_LAYOUTS = tuple(
    map(DateLayout, ["YYYY-MM-DD", "MM/DD/YYYY", "DD/MM/YYYY"])
)


def date_layout(name: str) -> DateLayout:
    """Parse a case-insensitive layout name such as "DD.MM.YYYY", "day.month.year" or "ISO"."""
    normalized_name = (
        name.upper().replace("YEAR", "YYYY").replace("MONTH", "MM").replace("DAY", "DD")
    )
    return ISO if normalized_name == "ISO" else DateLayout(normalized_name)


def parse_date(text: Column) -> Column:
    """Parse an ISO-style date such as "2024-03-05" or "2024-3-5"; return null for any other text."""
    return ISO.read(text)
