"""Find, list, remove and merge rows that share a duplicate key.

Keys can be heavily skewed: a placeholder name may account for a third of a table. Every operator
here therefore reduces each key's rows before the shuffle or distributes them across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.fields import Fields, explode_rows, column
from rowgauge.functions.numbers import count_true
from rowgauge.functions.text import strip
from rowgauge.rules import RuleSet
from rowgauge.scale.joins import (
    skew_join,
    sparse_skew_join,
    hash_key,
    split_by_key_hash,
)
from rowgauge.scale.ordering import (
    RANGE_PARTITION_COLUMN,
    top_n,
    top_n_per_group,
    with_range_partition_id,
    with_running_total,
)
from rowgauge.scale.scratch import materialize


def with_duplicate_key(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add the duplicate key columns, named by ``rules.duplicate_key.names``."""
    return df.withColumns(
        rules.duplicate_key.parts(rules.fields_of(df), rules.date_fields)
    )


def keep_first(
    keyed: DataFrame, rules: RuleSet, *, keep_key: bool = False
) -> DataFrame:
    """Return the first row for each key added by :func:`with_duplicate_key`."""
    key_cols = rules.duplicate_key.names
    order_by = [column(name).asc_nulls_last() for name in rules.position]
    deduplicated = top_n_per_group(keyed, key_cols, order_by, 1, "_occurrence").drop(
        "_occurrence"
    )
    return deduplicated if keep_key else deduplicated.drop(*key_cols)


def keep_first_stored(
    keyed: DataFrame, rules: RuleSet, *, keep_key: bool = False
) -> DataFrame:
    """Like :func:`keep_first`, for input that is cheap to rescan. Rows with a unique key hash are not shuffled."""
    key_cols = rules.duplicate_key.names
    hash_counts = keyed.groupBy(hash_key(keyed, key_cols).alias("hash")).count()
    unique_rows, candidates = split_by_key_hash(
        keyed,
        key_cols,
        materialize(hash_counts.filter(F.col("count") > 1).select("hash")),
    )
    deduplicated = unique_rows.unionByName(keep_first(candidates, rules, keep_key=True))
    return deduplicated if keep_key else deduplicated.drop(*key_cols)


def deduplicate(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the first row for each key, without merging in values from later duplicates."""
    return keep_first(
        with_duplicate_key(df.select(Fields(df).values(df.columns)), rules), rules
    )


def keep_first_with_counts(keyed: DataFrame, rules: RuleSet) -> DataFrame:
    """Like :func:`keep_first`, but include the key columns and ``copies_dropped``. Supports streaming input."""
    key_cols = rules.duplicate_key.names
    row = F.struct(*(column(name) for name in keyed.columns if name not in key_cols))
    nulls_last_order = F.struct(
        *(
            part
            for name in rules.position
            for part in (F.isnull(column(name)), column(name))
        )
    )
    return (
        keyed.groupBy(*key_cols)
        .agg(
            F.min_by(row, nulls_last_order).alias("first"),
            (F.count("*") - 1).alias("copies_dropped"),
        )
        .select("first.*", "copies_dropped", *key_cols)
    )


def find_duplicate_keys(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return each key that occurs more than once, with its ``group_size`` and ``first_position``."""
    return (
        with_duplicate_key(df, rules)
        .groupBy(*rules.duplicate_key.names)
        .agg(
            F.count("*").alias("group_size"),
            F.min(rules.row_position()).alias("first_position"),
        )
        .filter(F.col("group_size") > 1)
    )


def find_duplicate_rows(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return every row whose key is duplicated, including the first occurrence, with its ``group_size``."""
    return _join_duplicate_keys(df, rules, "inner").select(
        *Fields(df).values(df.columns), "group_size"
    )


def flag_duplicates(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add each key's ``first_position`` and an ``is_duplicate`` flag that is true for all later rows."""
    first_position = F.coalesce("first_position", rules.row_position())
    return _join_duplicate_keys(df, rules, "left").select(
        *map(column, df.columns),
        first_position.alias("first_position"),
        (first_position != rules.row_position()).alias("is_duplicate"),
    )


def get_duplicate_examples(
    duplicate_keys: DataFrame, rules: RuleSet, limit: int = 10
) -> DataFrame:
    """Return the first ``limit`` distinct values of the leading key column from :func:`find_duplicate_keys` output."""
    leading_key = F.col(rules.duplicate_key.names[0]).alias("example")
    examples = duplicate_keys.groupBy(leading_key).agg(
        F.min("first_position").alias("first_position")
    )
    return top_n(examples, ["first_position"], limit).select(
        "rank_no", "example", "first_position"
    )


def merge_duplicates(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Build one golden record per key, taking each field's first non-null value by row position.

    ``records`` counts the key's rows, and ``fields_filled`` counts nulls in its first row filled from later rows.
    """
    fields = Fields(df)
    position = rules.row_position()
    values = {name: fields.value(name) for name in df.columns}
    is_not_null = {name: F.isnotnull(value) for name, value in values.items()}
    merged = (
        with_duplicate_key(df, rules)
        .groupBy(*rules.duplicate_key.names)
        .agg(
            *(
                F.min_by(value, F.when(is_not_null[name], position)).alias(name)
                for name, value in values.items()
            ),
            F.count("*").alias("records"),
            F.min_by(count_true(is_not_null.values()), position).alias(
                "_known_at_first"
            ),
        )
    )
    filled_count = count_true(is_not_null.values()) - F.col("_known_at_first")
    return merged.select(
        *(fields[name] for name in values),
        "records",
        filled_count.alias("fields_filled"),
    )


def count_field_losses(df: DataFrame, rules: RuleSet) -> DataFrame:
    """For each field, count the duplicate groups with conflicting values and the groups where keeping
    only the first row would discard all non-null values.
    """
    fields = Fields(df)
    position = rules.row_position()
    names = rules.content_columns(df.columns)
    flag_exprs = []
    for index, name in enumerate(names):
        value = fields.value(name)
        min_value = F.min(value)
        flag_exprs.append((min_value != F.max(value)).alias(f"conflict_{index}"))
        flag_exprs.append(
            (F.min_by(F.isnull(value), position) & F.isnotnull(min_value)).alias(
                f"loss_{index}"
            )
        )
    groups = (
        _join_duplicate_keys(df, rules, "left_semi")
        .groupBy(*rules.duplicate_key.names)
        .agg(*flag_exprs)
    )
    rows = (
        (
            F.lit(name),
            F.count("*"),
            F.count_if(f"conflict_{index}"),
            F.count_if(f"loss_{index}"),
        )
        for index, name in enumerate(names)
    )
    return groups.select(
        explode_rows(
            rows, "field", "duplicate_groups", "groups_conflicting", "groups_losing"
        )
    )


def find_id_collisions(df: DataFrame, rules: RuleSet, id_field: str) -> DataFrame:
    """Find stripped IDs used by multiple rows: REPEATED if the rows share one duplicate key, otherwise REISSUED."""
    position = rules.row_position()
    id_key_counts = (
        with_duplicate_key(df, rules)
        .groupBy(
            strip(Fields(df).text(id_field)).alias("_id"), *rules.duplicate_key.names
        )
        .agg(
            F.count("*").alias("records"),
            F.min(position).alias("first"),
            F.max(position).alias("last"),
        )
    )
    return (
        id_key_counts.filter(F.col("_id") != "")
        .groupBy(F.col("_id").alias(id_field))
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("distinct_keys"),
            F.when(F.count("*") == 1, "REPEATED").otherwise("REISSUED").alias("kind"),
            F.min("first").alias("first_position"),
            F.max("last").alias("last_position"),
        )
        .filter(F.col("records") > 1)
    )


def find_duplicate_groups(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group of two or more rows with its ``occurrence_count``. The result is materialized eagerly."""
    return materialize(
        df.groupBy(*by)
        .agg(F.count("*").alias("occurrence_count"))
        .filter(F.col("occurrence_count") > 1)
    )


def get_group_members(
    df: DataFrame, duplicate_groups: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the rows of each group from :func:`find_duplicate_groups`, with the group's ``occurrence_count``."""
    # The partition ID distinguishes identical rows, so the skew join can distribute those too.
    rows = df.withColumn("_partition", F.spark_partition_id())
    return skew_join(rows, duplicate_groups, by, "inner", row_count="occurrence_count")


def list_groups(members: DataFrame, by: Sequence[str], id_field: str) -> DataFrame:
    """Return each group from :func:`get_group_members` with its ``occurrence_count`` and sorted, comma-separated ``ids``.

    IDs are sorted and concatenated in evenly sized range partitions, so a group's final task only
    concatenates the partial lists. The result is still a single value, which Spark limits to 2 GB.
    Use :func:`list_groups_paginated` if a group may approach that limit.
    """
    partial_lists = (
        with_range_partition_id(members.select(*by, id_field), by, [id_field])
        .groupBy(*by, RANGE_PARTITION_COLUMN)
        .agg(F.count("*").alias("records"), _concat_sorted_ids(id_field).alias("ids"))
    )
    sorted_lists = F.sort_array(
        F.collect_list(F.struct(RANGE_PARTITION_COLUMN, "ids"))
    )["ids"]
    return partial_lists.groupBy(*by).agg(
        F.sum("records").alias("occurrence_count"),
        F.when(F.count("ids") > 0, F.array_join(sorted_lists, ",")).alias("ids"),
    )


def list_groups_paginated(
    members: DataFrame,
    by: Sequence[str],
    id_field: str,
    page_size: int,
    *,
    in_order: bool = True,
) -> DataFrame:
    """Like :func:`list_groups`, but return one row per ``page_no`` of ``page_size`` members. Null IDs sort first.

    With ``in_order=False``, rows are hash-bucketed into pages of approximately that size. This avoids
    a global sort and is evaluated lazily.
    """
    if in_order:
        members = with_running_total(materialize(members), by, [id_field], F.lit(1))
        page = F.floor(F.col("total_before") / page_size)
    else:
        page = F.pmod(
            F.xxhash64(*members.columns), F.ceil(F.col("occurrence_count") / page_size)
        )
    return members.groupBy(*by, "occurrence_count", (page + 1).alias("page_no")).agg(
        _concat_sorted_ids(id_field).alias("ids")
    )


def _join_duplicate_keys(df: DataFrame, rules: RuleSet, how: str) -> DataFrame:
    duplicate_keys = materialize(find_duplicate_keys(df, rules))
    return sparse_skew_join(
        with_duplicate_key(df, rules),
        duplicate_keys,
        rules.duplicate_key.names,
        how,
        row_count="group_size",
    )


def _concat_sorted_ids(id_field: str) -> Column:
    return F.when(
        F.count(id_field) > 0, F.array_join(F.sort_array(F.collect_list(id_field)), ",")
    )
