"""Type-aware column access, so the same rule works on both raw and cleaned rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from rowgauge.functions.dates import ISO, DateLayout
from rowgauge.functions.text import is_blank


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col(quoted(name))


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def explode_rows(rows: Iterable[Iterable[Column]], *names: str) -> Column:
    """Return a Spark generator that expands each input row into ``rows``, with the given column names."""
    row_values = [list(row) for row in rows]
    return F.stack(
        F.lit(len(row_values)), *(value for row in row_values for value in row)
    ).alias(*names)


def unpivot_fields(values: Mapping[str, Column]) -> Column:
    """Unpivot the entries into (field, value) rows, so many columns can be processed in one pass."""
    if not values:
        return F.explode(F.create_map().cast("map<string, string>")).alias(
            "field", "value"
        )
    return explode_rows(
        ((F.lit(name), value) for name, value in values.items()), "field", "value"
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so Spark does not inline it into each filter on it."""
    return F.explode(F.array(value))


def content_digest(df: DataFrame) -> str:
    """Compute an order-independent digest of a DataFrame's rows."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*map(column, df.columns)).cast("decimal(20, 0)"))
    ).first()
    return f"{row_count}:{hash_sum}"


def rows_digest(*cols: Column | str) -> Column:
    """Aggregate a group's rows into an order-independent, 32-character hex digest. The rows must be distinct."""
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), *cols)) for seed in range(2))
    return F.lower(
        F.concat(*(F.lpad(F.hex(hash_value), 16, "0") for hash_value in hashes))
    )


class Fields:
    """Type-aware accessor for a DataFrame's columns. Dates may be in ISO format or in ``date_layout``."""

    def __init__(self, df: DataFrame, date_layout: DateLayout | None = None) -> None:
        self._date_layout = date_layout or ISO
        self._types = {field.name: field.dataType for field in df.schema}
        self._columns: dict[str, Column] = {}

    def __getitem__(self, name: str) -> Column:
        """Return the column without any conversion."""
        if name not in self._columns:
            self.require([name])
            self._columns[name] = column(name)
        return self._columns[name]

    def present(self, names: Iterable[str]) -> list[str]:
        """Return the names that exist in the schema."""
        return [name for name in names if name in self._types]

    def has_all(self, names: Iterable[str]) -> bool:
        """Return whether all the names exist in the schema."""
        return all(name in self._types for name in names)

    def require(self, names: Iterable[str]) -> None:
        """Raise :class:`MissingColumnsError` listing all missing columns, if there are any."""
        missing_columns = [
            name for name in dict.fromkeys(names) if name not in self._types
        ]
        if missing_columns:
            raise MissingColumnsError(
                f"the input lacks required columns: {', '.join(missing_columns)}"
            )

    def is_text(self, name: str) -> bool:
        """Return whether the column has a string type."""
        return isinstance(self._types.get(name), StringType)

    def is_float(self, name: str) -> bool:
        """Return whether the column has a floating-point type and so can contain NaN."""
        return isinstance(self._types.get(name), (DoubleType, FloatType))

    def value(self, name: str) -> Column:
        """Return the column with NaN replaced by null. Spark would otherwise order NaN above every number."""
        raw_col = self[name]
        return F.when(~F.isnan(raw_col), raw_col) if self.is_float(name) else raw_col

    def values(self, names: Iterable[str]) -> list[Column]:
        """Return :meth:`value` for each name, preserving column names for use in ``select``."""
        return [
            self.value(name).alias(name) if self.is_float(name) else self[name]
            for name in names
        ]

    def text(self, name: str) -> Column:
        """Return the column as a string."""
        return self[name] if self.is_text(name) else self.value(name).cast("string")

    def day(self, name: str) -> Column:
        """Return the column as a date, with null for unparseable strings."""
        return (
            self._date_layout.read_or_iso(self[name])
            if self.is_text(name)
            else self[name].cast("date")
        )

    def iso_value(self, name: str) -> Column:
        """Return a date column's :meth:`value`, reformatting strings that match the date layout as YYYY-MM-DD."""
        return (
            self._date_layout.to_iso(self[name])
            if self.is_text(name)
            else self.value(name)
        )

    def is_null(self, name: str) -> Column:
        """Return true for null or NaN."""
        return F.isnull(self.value(name))

    def is_blank(self, name: str) -> Column:
        """Return true for null, NaN, or an empty or whitespace-only string."""
        return is_blank(self[name]) if self.is_text(name) else self.is_null(name)
