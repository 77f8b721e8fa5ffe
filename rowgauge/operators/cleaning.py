"""Data cleaning steps, applied in a fixed order.

Only deduplication shuffles. Every other step is a projection and supports streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.dates import DateLayout
from rowgauge.functions.fields import Fields
from rowgauge.functions.text import (
    EMAIL_PATTERN,
    is_full_match,
    null_to_empty,
    strip,
    strip_to_null,
    title_case,
)
from rowgauge.operators.duplicates import (
    keep_first,
    keep_first_stored,
    with_duplicate_key,
)
from rowgauge.operators.scoring import score_records
from rowgauge.rules import Flag, InlineLookup, Lookup, RuleSet


def trim_text(df: DataFrame) -> DataFrame:
    """Trim every string column, converting empty strings and NaN values to null."""
    return df.select(
        [
            expr.alias(name)
            for name, expr in build_trim_exprs(Fields(df), df.columns).items()
        ]
    )


def build_trim_exprs(fields: Fields, columns: Sequence[str]) -> dict[str, Column]:
    """Return the :func:`trim_text` expression for each of the given columns."""
    return {
        name: (
            strip_to_null(fields[name]) if fields.is_text(name) else fields.value(name)
        )
        for name in columns
    }


def standardize(
    df: DataFrame,
    aliases: Lookup,
    columns: Sequence[str],
    common_values: Lookup | None = None,
) -> DataFrame:
    """Standardize the given columns using :func:`build_standardization_exprs`."""
    joined_df, exprs = build_standardization_exprs(df, aliases, columns, common_values)
    return joined_df.withColumns(exprs).drop(
        *set(joined_df.columns).difference(df.columns)
    )


def build_standardization_exprs(
    df: DataFrame,
    aliases: Lookup,
    columns: Sequence[str],
    common_values: Lookup | None = None,
) -> tuple[DataFrame, dict[str, Column]]:
    """Return a DataFrame and the per-column standardization expressions to evaluate on it.

    Values are trimmed, lowercased and mapped to their canonical form through ``aliases``. Blanks become null, and
    unmatched values fall back to title case. Title casing is slow, so it is precomputed for ``common_values`` when the
    plan is built. This optimization does not affect the result.
    """
    fields = Fields(df)
    lookup_keys = {name: F.lower(strip_to_null(fields.text(name))) for name in columns}
    df, canonical_exprs = aliases.get(df, lookup_keys)
    title_maps = (
        {
            name: _build_ascii_title_map(common_values.inline_keys(name))
            for name in columns
        }
        if common_values
        else {}
    )
    df, title_exprs = InlineLookup(title_maps).get(df, lookup_keys)
    return df, {
        name: F.coalesce(canonical_exprs[name], title_exprs[name], title_case(key))
        for name, key in lookup_keys.items()
    }


def flag_emails(df: DataFrame, column: str) -> DataFrame:
    """Add ``email_valid`` and ``needs_review`` columns. Non-blank, invalid addresses need review."""
    address = null_to_empty(strip(Fields(df).text(column)))
    validated_df = df.withColumn("email_valid", is_full_match(address, EMAIL_PATTERN))
    return validated_df.withColumn(
        "needs_review", ~F.col("email_valid") & (address != "")
    )


def parse_dates(
    df: DataFrame, columns: Sequence[str], layout: DateLayout | None = None
) -> DataFrame:
    """Parse the given columns as dates. Strings that are not valid dates in ISO format or ``layout`` become null."""
    fields = Fields(df, layout)
    return df.withColumns({name: fields.day(name) for name in columns})


def add_flags(df: DataFrame, flags: Mapping[str, Flag]) -> DataFrame:
    """Add one string column per flag, leaving the flagged values unchanged."""
    fields = Fields(df)
    return df.withColumns({name: flag.text(fields) for name, flag in flags.items()})


def normalize_text_fields(
    df: DataFrame, rules: RuleSet, columns: Sequence[str] | None = None
) -> DataFrame:
    """Trim text and standardize categories in the given columns (all by default), skipping verbatim fields."""
    columns = [
        name
        for name in (df.columns if columns is None else columns)
        if name not in rules.verbatim_fields
    ]
    category_columns = [name for name in rules.category_fields if name in columns]
    trim_exprs = build_trim_exprs(
        Fields(df), [name for name in columns if name not in category_columns]
    )
    return standardize(df, rules.aliases, category_columns, rules.allowed).withColumns(
        trim_exprs
    )


def clean_rows(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Apply every cleaning step except deduplication, and add the duplicate key to each row.

    The key is computed before dates are parsed, so different unparseable dates remain distinct.
    """
    Fields(df).require(rules.cleaning_fields)
    return add_flags(
        parse_dates(
            with_duplicate_key(normalize_text_fields(df, rules), rules),
            rules.date_fields,
            rules.date_layout,
        ),
        rules.flags,
    )


def remediate(
    df: DataFrame, rules: RuleSet, *, keep_key: bool = False, stored: bool = False
) -> DataFrame:
    """Trim, standardize, keep the first row per duplicate key, parse dates and add flags.

    Only the key and ordering columns are normalized before deduplication, to avoid wasted work on dropped rows.
    A ``stored`` table is scanned three times instead of once, which avoids sorting and shuffling most of its rows.
    """
    Fields(df).require(rules.position + rules.cleaning_fields)
    dedup_columns = rules.duplicate_key.fields + rules.position
    keep = keep_first_stored if stored else keep_first
    deduplicated_df = keep(
        with_duplicate_key(normalize_text_fields(df, rules, dedup_columns), rules),
        rules,
        keep_key=keep_key,
    )
    normalized_df = normalize_text_fields(
        deduplicated_df,
        rules,
        [name for name in df.columns if name not in dedup_columns],
    )
    return add_flags(
        parse_dates(normalized_df, rules.date_fields, rules.date_layout), rules.flags
    )


def remediate_and_score(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the same rows as :func:`remediate`, with their scores.

    Scoring runs before the shuffle, so a caller that selects only scores shuffles only scores.
    """
    return keep_first(score_records(clean_rows(df, rules), rules), rules)


def _build_ascii_title_map(values: Sequence[str]) -> dict[str, str]:
    """Map lowercased values to title case. Skip non-ASCII values, where Python and Spark casing may differ."""
    return {value.lower(): value.title() for value in values if value.isascii()}
