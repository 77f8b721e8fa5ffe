"""Profile the values of category fields and measure how well the alias table covers them.

All fields are counted in a single pass, and more expensive operations run once per distinct value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.fields import Fields, unpivot_fields, column, evaluate_once
from rowgauge.functions.text import strip, strip_to_null, title_case
from rowgauge.operators.cleaning import standardize
from rowgauge.rules import Lookup, RuleSet
from rowgauge.scale.joins import skew_join, union_all
from rowgauge.scale.ordering import top_n_per_group, with_descending_rank
from rowgauge.scale.scratch import materialize


def value_counts(
    df: DataFrame, rules: RuleSet, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``records`` count and ``first_position`` for each category ``field`` and non-null raw ``value``."""
    fields = Fields(df)
    values = {
        name: fields.text(name)
        for name in fields.present(
            rules.category_fields if columns is None else columns
        )
    }
    return (
        df.select(rules.row_position().alias("position"), unpivot_fields(values))
        .filter(F.isnotnull("value"))
        .groupBy("field", "value")
        .agg(F.count("*").alias("records"), F.min("position").alias("first_position"))
    )


def cardinality(counts: DataFrame, rules: RuleSet, columns: Sequence[str]) -> DataFrame:
    """Compare each column's number of distinct values in :func:`value_counts` with its number of allowed values."""
    spark = counts.sparkSession
    dfs = [
        spark.range(1).select(
            F.explode(F.lit(list(columns)).cast("array<string>")).alias("field")
        ),
        counts.select("field", F.lit(1).alias("found")),
        rules.allowed.table(spark).select("field", F.lit(1).alias("expected")),
    ]
    return (
        union_all(dfs)
        .filter(F.col("field").isin(list(columns)))
        .groupBy("field")
        .agg(
            F.count("found").alias("unique_values"),
            F.count("expected").alias("expected_unique"),
        )
    )


def invalid_examples(counts: DataFrame, rules: RuleSet, limit: int = 5) -> DataFrame:
    """Return the earliest ``limit`` values per field in :func:`value_counts` that are not allowed after trimming."""
    invalid = _anti_join_lookup(counts, strip("value"), rules.allowed)
    examples = top_n_per_group(invalid, ["field"], ["first_position", "value"], limit)
    return examples.select("field", "rank_no", "value", "first_position")


def nonstandard_values(
    df: DataFrame, rules: RuleSet, columns: Sequence[str], *, lazily: bool = False
) -> DataFrame:
    """Rank the output of :func:`count_nonstandard_values` by frequency within each field. Use ``lazily`` for views."""
    counts = count_nonstandard_values(df, rules, columns)
    return with_descending_rank(
        counts if lazily else materialize(counts),
        ["field"],
        "record_count",
        lazily=lazily,
    )


def count_nonstandard_values(
    df: DataFrame, rules: RuleSet, columns: Sequence[str]
) -> DataFrame:
    """Return each non-null raw value that is not an allowed value, with its ``field`` and ``record_count``."""
    fields = Fields(df)
    df, is_allowed = rules.allowed.contains(
        df, {name: fields.text(name) for name in columns}
    )
    return (
        df.select(
            unpivot_fields(
                {name: F.when(~is_allowed[name], fields.text(name)) for name in columns}
            )
        )
        .filter(F.isnotnull("value"))
        .groupBy("field", "value")
        .agg(F.count("*").alias("record_count"))
    )


def suggest_aliases(df: DataFrame, rules: RuleSet, max_distance: int = 2) -> DataFrame:
    """Suggest the closest known value for each spelling that cleaning cannot map to an allowed value.

    ``distance`` is the minimum Levenshtein distance to an allowed value or alias of the field. The match's canonical
    value is the ``suggestion`` if that distance is at most ``max_distance`` and under half the spelling's length.
    Spellings are compared only with their field's allowed values and aliases, never with each other.
    """
    spark = df.sparkSession
    spellings = materialize(
        value_counts(df, rules)
        .groupBy("field", F.lower(strip("value")).alias("spelling"))
        .agg(F.sum("records").alias("records"))
    ).filter(F.col("spelling") != "")
    aliases = rules.aliases.table(spark)
    resolved = skew_join(
        spellings, aliases.toDF("field", "spelling", "clean"), ["field", "spelling"]
    )
    unresolved = _anti_join_lookup(
        resolved, F.coalesce("clean", title_case("spelling")), rules.allowed
    )
    allowed_values = rules.allowed.table(spark).select(
        "field", F.lower("key").alias("key"), F.col("key").alias("value")
    )
    candidate = F.when(
        F.isnotnull("key"),
        F.struct(F.levenshtein("spelling", "key").alias("distance"), "value"),
    )
    distance = F.col("nearest.distance")
    is_close = (distance <= max_distance) & (distance * 2 < F.length("spelling"))
    return (
        skew_join(unresolved, allowed_values.unionByName(aliases), ["field"])
        .groupBy("field", "spelling", "records")
        .agg(F.min(candidate).alias("nearest"))
        .select(
            "field",
            "spelling",
            "records",
            distance,
            F.when(is_close, F.col("nearest.value")).alias("suggestion"),
        )
    )


def alias_usage(df: DataFrame, rules: RuleSet, owner_col: str) -> DataFrame:
    """Report each alias's matched and changed row counts, the distinct ``owners`` of the changed rows,
    and whether it maps to an allowed value. Unused aliases are included.
    """
    spark, fields = df.sparkSession, Fields(df)
    aliases = rules.aliases.table(spark).toDF("field", "dirty", "clean")
    counts_by_owner = (
        df.select(
            strip_to_null(fields.text(owner_col)).alias("owner"),
            unpivot_fields(
                {name: strip(fields.text(name)) for name in rules.category_fields}
            ),
        )
        .filter(F.col("value") != "")
        .groupBy("field", "value", "owner")
        .count()
        .withColumn("dirty", F.lower("value"))
    )
    is_changed = F.col("value") != F.col("clean")
    agg_exprs = {
        "records_matched": F.sum("count"),
        "records_changed": F.sum(F.when(is_changed, F.col("count"))),
        "owners": F.count_distinct(F.when(is_changed, F.col("owner"))),
    }
    usage = skew_join(counts_by_owner, aliases, ["field", "dirty"], "inner").groupBy(
        "field", "dirty"
    )
    usage = usage.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    targets = rules.allowed.table(spark).select(
        "field", F.col("key").alias("clean"), F.lit(True).alias("listed")
    )
    return (
        aliases.join(usage, ["field", "dirty"], "left")
        .join(targets, ["field", "clean"], "left")
        .select(
            *aliases.columns,
            *(F.zeroifnull(name).alias(name) for name in agg_exprs),
            F.isnotnull("listed").alias("target_allowed"),
        )
    )


def find_parent_mismatches(
    df: DataFrame, rules: RuleSet, parent_col: str, child_col: str
) -> DataFrame:
    """Return rows where ``parent_col`` is not the expected parent of ``child_col`` after standardization.

    Only rows where both values are allowed are checked. They are returned standardized, with ``expected_parent``.
    """
    standardized = standardize(df, rules.aliases, [parent_col, child_col])
    standardized, is_allowed = rules.allowed.contains(
        standardized, {parent_col: column(parent_col)}
    )
    standardized, expected = rules.allowed.get(
        standardized, {child_col: column(child_col)}
    )
    corrected_parent = F.when(
        is_allowed[parent_col], F.nullif(expected[child_col], column(parent_col))
    )
    validated = standardized.select(
        *map(column, df.columns),
        evaluate_once(corrected_parent).alias("expected_parent"),
    )
    return validated.filter(F.isnotnull("expected_parent"))


def _anti_join_lookup(df: DataFrame, join_key: Column, lookup: Lookup) -> DataFrame:
    lookup_keys = lookup.table(df.sparkSession).select("field", "key")
    return skew_join(
        df.withColumn("key", join_key), lookup_keys, ["field", "key"], "left_anti"
    ).drop("key")
