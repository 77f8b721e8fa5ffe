"""Suggest repairs for dates that cleaning would discard and email addresses that it can only flag."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.dates import parse_date
from rowgauge.functions.fields import Fields, unpivot_fields, column
from rowgauge.functions.text import EMAIL_PATTERN, is_full_match, strip_to_null
from rowgauge.rules import RuleSet

# Regex patterns and replacements for common formatting errors. Dates with slashes are parsed month first.
DATE_REWRITES = {
    r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z": "$3-$1-$2",
    r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z": "$1-$2-$3",
    r"[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?\z": "",
}
EMAIL_REWRITES = {
    r"\A<|>\z": "",
    r" at |\(at\)|@@": "@",
    r",([a-zA-Z]+)\z": ".$1",
}


def suggest_repairs(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return one row per unparseable date or invalid email that is valid after fixing common formatting errors.

    ``old_value`` is the stripped input and ``new_value`` is the suggested repair, for manual review.
    """
    fields = Fields(df)
    date_fields = [name for name in rules.date_fields if fields.is_text(name)]
    stripped_values = {
        name: strip_to_null(fields.text(name))
        for name in [*date_fields, *fields.present(rules.email_fields)]
    }
    invalid_values = {
        name: F.when(
            (
                F.isnull(parse_date(text))
                if name in date_fields
                else ~is_full_match(text, EMAIL_PATTERN)
            ),
            text,
        )
        for name, text in stripped_values.items()
    }
    repaired_date = parse_date(_apply_rewrites(F.col("value"), DATE_REWRITES)).cast(
        "string"
    )
    repaired_email = _apply_rewrites(F.col("value"), EMAIL_REWRITES)
    suggestion = F.when(F.col("field").isin(date_fields), repaired_date).when(
        is_full_match(repaired_email, EMAIL_PATTERN), repaired_email
    )
    return (
        df.select(*map(column, rules.position), unpivot_fields(invalid_values))
        .withColumn("new_value", suggestion)
        .filter(F.isnotnull("new_value"))
        .withColumnRenamed("value", "old_value")
    )


def _apply_rewrites(text: Column, rewrites: Mapping[str, str]) -> Column:
    for pattern, replacement in rewrites.items():
        text = F.regexp_replace(text, pattern, replacement)
    return text
