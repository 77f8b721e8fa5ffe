"""Per-field lookup tables for canonical category values and their aliases."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgauge.functions.fields import content_digest
from rowgauge.scale.joins import skew_join

# Map literal lookups are linear scans, so a join is faster for larger tables.
MAX_INLINE_ENTRIES = 500

LookupResult = tuple[DataFrame, dict[str, Column]]


class DuplicateKeyError(ValueError):
    """Raised when a lookup table contains a duplicate key for a field."""


class Lookup(ABC):
    """A collection of (field, key, value) entries, with keys unique within each field.

    :meth:`get` and :meth:`contains` take one key expression per field. They return a DataFrame and
    one result expression per field to evaluate on it. The DataFrame has the rows and columns of
    ``df`` and may include helper columns that the caller should drop.
    """

    @abstractmethod
    def get(self, df: DataFrame, keys: Mapping[str, Column]) -> LookupResult:
        """Look up each key's value, returning null for unmatched keys."""

    @abstractmethod
    def contains(self, df: DataFrame, keys: Mapping[str, Column]) -> LookupResult:
        """Check whether each key exists in the lookup. The result is never null."""

    @abstractmethod
    def table(self, spark: SparkSession) -> DataFrame:
        """Return all entries as a DataFrame of (``field``, ``key``, ``value``)."""

    def is_inline(self) -> bool:
        """Return whether the lookup compiles to expressions that need no join."""
        return True

    def inline_keys(self, field: str) -> list[str]:
        """Return a field's keys if they can be inlined as literals, otherwise an empty list."""
        return []

    @abstractmethod
    def digest(self) -> str:
        """Return a fingerprint that changes whenever an entry changes."""


@dataclass(frozen=True)
class InlineLookup(Lookup):
    """A small lookup inlined as literals in the query plan to avoid a join."""

    entries: Mapping[str, Mapping[str, str | None]]

    @classmethod
    def of_keys(cls, keys: Mapping[str, Iterable[str]]) -> InlineLookup:
        """Create a key-only lookup, for example from lists of allowed values."""
        return cls({field: dict.fromkeys(values) for field, values in keys.items()})

    def get(self, df: DataFrame, keys: Mapping[str, Column]) -> LookupResult:
        value_exprs = {}
        for field, key in keys.items():
            literals = [
                F.lit(text)
                for entry in self.entries.get(field, {}).items()
                for text in entry
            ]
            value_exprs[field] = F.try_element_at(
                F.create_map(*literals).cast("map<string, string>"), key
            )
        return df, value_exprs

    def contains(self, df: DataFrame, keys: Mapping[str, Column]) -> LookupResult:
        default = F.lit(False)
        return df, {
            field: F.coalesce(key.isin(list(self.entries.get(field, {}))), default)
            for field, key in keys.items()
        }

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (field, key, value)
            for field, entries in self.entries.items()
            for key, value in entries.items()
        ]
        return spark.createDataFrame(rows, "field string, key string, value string")

    def inline_keys(self, field: str) -> list[str]:
        return list(self.entries.get(field, {}))

    def digest(self) -> str:
        return repr(
            sorted(
                (field, sorted(entries.items()))
                for field, entries in self.entries.items()
            )
        )


class TableLookup(Lookup):
    """A lookup backed by a DataFrame with three columns: field, key and value.

    The table is read lazily on first use. Tables with at most ``max_inline`` entries are inlined as
    literals; larger tables are joined and have no size limit.
    """

    def __init__(
        self, entries_df: DataFrame, max_inline: int = MAX_INLINE_ENTRIES
    ) -> None:
        self._entries = entries_df.toDF("field", "key", "value").dropna(
            subset=["field", "key"]
        )
        self._max_inline = max_inline

    def get(self, df: DataFrame, keys: Mapping[str, Column]) -> LookupResult:
        if self._inline is not None:
            return self._inline.get(df, keys)
        df, entry_cols = self._join(df, keys)
        return df, {field: entry["value"] for field, entry in entry_cols.items()}

    def contains(self, df: DataFrame, keys: Mapping[str, Column]) -> LookupResult:
        if self._inline is not None:
            return self._inline.contains(df, keys)
        df, entry_cols = self._join(df, keys)
        return df, {field: entry.isNotNull() for field, entry in entry_cols.items()}

    def table(self, spark: SparkSession) -> DataFrame:
        return self._entries

    def is_inline(self) -> bool:
        return self._inline is not None

    def inline_keys(self, field: str) -> list[str]:
        try:
            return [] if self._inline is None else self._inline.inline_keys(field)
        except DuplicateKeyError:
            # Duplicate keys should only fail jobs that perform lookups against this table.
            return []

    def digest(self) -> str:
        return (
            content_digest(self._entries)
            if self._inline is None
            else self._inline.digest()
        )

    @cached_property
    def _inline(self) -> InlineLookup | None:
        rows = self._entries.limit(self._max_inline + 1).collect()
        if len(rows) > self._max_inline:
            duplicate = (
                self._entries.groupBy("field", "key")
                .count()
                .filter(F.col("count") > 1)
                .first()
            )
            if duplicate:
                raise _duplicate_key_error(duplicate.field, duplicate.key)
            return None
        entries: dict[str, dict[str, str | None]] = {}
        for field, key, value in rows:
            if key in entries.setdefault(field, {}):
                raise _duplicate_key_error(field, key)
            entries[field][key] = value
        return InlineLookup(entries)

    def _join(self, df: DataFrame, keys: Mapping[str, Column]) -> LookupResult:
        entry_cols = {}
        for field, key in keys.items():
            col_name = f"_entry_{uuid.uuid4().hex[:8]}"
            entries_df = self._entries.filter(F.col("field") == field)
            entries_df = entries_df.select(
                F.col("key").alias("_sought"), F.struct("value").alias(col_name)
            )
            df = skew_join(df.withColumn("_sought", key), entries_df, ["_sought"]).drop(
                "_sought"
            )
            entry_cols[field] = F.col(col_name)
        return df, entry_cols


def _duplicate_key_error(field: str, key: str) -> DuplicateKeyError:
    return DuplicateKeyError(
        f"the lookup table lists {key!r} more than once for {field}"
    )
