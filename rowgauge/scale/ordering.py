"""Order-dependent operations on groups that may be too large for a single task.

A window function sorts each entire group in one task. These functions avoid that either by keeping
only the top rows per group, a limit Spark also applies before the shuffle, or by range partitioning
the rows and passing one summary row from each partition to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgauge.scale.joins import skew_join
from rowgauge.scale.scratch import materialize

RANGE_PARTITION_COLUMN = "_slice"

Aggregate = Callable[[str], Column]


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans this with a map-side group limit, so each task shuffles at most ``n`` rows
    per group. This applies for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Keep the first row per key, shuffling only rows with duplicate keys. Suited to wide rows with few duplicates.

    Duplicate keys are found by scanning ``df``, or ``keys_df`` if a stored table already holds every row's key.
    """
    duplicate_keys_df = materialize(
        (df if keys_df is None else keys_df)
        .groupBy(*key_cols)
        .count()
        .filter(F.col("count") > 1)
    )
    if duplicate_keys_df.isEmpty():
        return df
    unique_df, duplicates_df = (
        skew_join(df, duplicate_keys_df, key_cols, how, row_count="count")
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(
        top_n_per_group(duplicates_df, key_cols, order_by, 1, "_copy").drop("_copy")
    )


def top_n(
    df: DataFrame, order_by: Sequence[str], n: int, rank_col: str = "rank_no"
) -> DataFrame:
    """Return the first ``n`` rows sorted ascending by ``order_by``, numbered from 1 in ``rank_col``."""
    return with_row_number(df.orderBy(*order_by).limit(n), order_by, rank_col)


def with_row_number(
    small_df: DataFrame, order_by: Sequence[str], rank_col: str = "rank_no"
) -> DataFrame:
    """Sort the rows and number them from 1. The input must be of bounded size, such as one row per rule."""
    sortable_row = F.struct(
        F.struct(*order_by).alias("order"), F.struct(*small_df.columns).alias("row")
    )
    sorted_df = small_df.select(
        F.posexplode(F.sort_array(F.collect_list(sortable_row)))
    )
    return sorted_df.select("col.row.*", (F.col("pos") + 1).alias(rank_col))


def with_descending_rank(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    rank_col: str = "rank_no",
    *,
    lazily: bool = False,
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a greater ``value_col``.

    Only distinct values are sorted, so this suits low-cardinality columns such as rounded scores
    or frequencies (n rows have fewer than sqrt(2n) distinct frequencies). ``df`` is read twice, so
    materialize it first. With ``lazily=True``, no action is triggered and skew in the most common
    values is left to adaptive query execution.
    """
    join_key = F.struct(*group_by, value_col)
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy(F.desc(value_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (F.zeroifnull(F.sum("count").over(preceding_window)) + 1).cast("int")
    ranks_df = (
        df.groupBy(*group_by, value_col)
        .count()
        .select(join_key.alias("_level"), rank.alias(rank_col), "count")
    )
    keyed_df = df.withColumn("_level", join_key)
    ranks_df = ranks_df.withColumnRenamed("count", "_rows")
    if lazily:
        return keyed_df.join(ranks_df, "_level", "left").drop("_level", "_rows")
    return skew_join(
        keyed_df, materialize(ranks_df), ["_level"], row_count="_rows"
    ).drop("_level", "_rows")


def with_range_partition_id(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range partition the rows evenly and add :data:`RANGE_PARTITION_COLUMN`, which is non-decreasing in sort order.

    Partition boundaries come from sampling, so materialize the result before reusing it.
    """
    # Break ties on the original partition ID so that even rows with equal sort keys can be split up.
    partitioned_df = df.withColumn(
        RANGE_PARTITION_COLUMN, F.spark_partition_id()
    ).repartitionByRange(*group_by, *order_by, RANGE_PARTITION_COLUMN)
    return partitioned_df.withColumn(RANGE_PARTITION_COLUMN, F.spark_partition_id())


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    agg_func: Aggregate = F.sum,
) -> DataFrame:
    """Add ``total_before``, the sum of ``weight`` over the group's preceding rows, and ``group_total``.

    Weights must be non-negative integers. Pass ``F.max`` as ``agg_func`` for a running maximum instead.
    """
    partitioned_df = materialize(
        with_range_partition_id(
            df.withColumn("_weight", F.zeroifnull(weight.cast("long"))),
            group_by,
            order_by,
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*group_by)
    boundary_df = (
        partitioned_df.groupBy(*group_by, RANGE_PARTITION_COLUMN)
        .agg(agg_func("_weight").alias("_subtotal"))
        .select(
            *group_by,
            RANGE_PARTITION_COLUMN,
            F.zeroifnull(
                agg_func("_subtotal").over(
                    group_window.orderBy(RANGE_PARTITION_COLUMN).rowsBetween(
                        *preceding_frame
                    )
                )
            ).alias("_weight"),
            agg_func("_subtotal").over(group_window).alias("_carried"),
        )
    )
    running_window = (
        Window.partitionBy(*group_by, RANGE_PARTITION_COLUMN)
        .orderBy(F.asc_nulls_last("_carried"), *order_by)
        .rowsBetween(*preceding_frame)
    )
    return (
        _with_boundary_rows(partitioned_df, boundary_df)
        .withColumn("total_before", agg_func("_weight").over(running_window))
        .withColumn("group_total", F.max("_carried").over(running_window))
        .filter(F.isnull("_carried"))
        .drop(RANGE_PARTITION_COLUMN, "_weight", "_carried")
    )


def with_block_offsets(df: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Add ``_block_start``, the number of rows in all preceding blocks. Only the per-block counts are sorted."""
    offsets_df = with_running_total(
        df.groupBy(*block_cols).agg(F.count("*").alias("_rows")),
        [],
        block_cols,
        F.col("_rows"),
    )
    offsets_df = materialize(
        offsets_df.select(
            *block_cols, "_rows", F.col("total_before").alias("_block_start")
        )
    )
    return skew_join(df, offsets_df, block_cols, "inner", row_count="_rows").drop(
        "_rows"
    )


def fill_sequence_numbers(
    df: DataFrame, sequence_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``sequence_col``, continuing from its maximum by ascending ``order_by``. Only those rows are shuffled."""
    max_sequence = df.agg(F.zeroifnull(F.max(sequence_col))).first()[0]
    ranked_df = with_running_total(
        df.filter(F.isnull(sequence_col)), [], order_by, F.lit(1)
    )
    filled_df = ranked_df.withColumn(
        sequence_col, F.col("total_before") + max_sequence + 1
    ).drop("total_before", "group_total")
    return df.filter(F.isnotnull(sequence_col)).unionByName(filled_df)


def with_previous_row(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, the group's preceding row as a struct (null for the first row). ``order_by`` must have no ties."""
    row_struct = F.struct(*(name for name in df.columns if name not in group_by))
    partitioned_df = materialize(with_range_partition_id(df, group_by, order_by))
    next_partition_id = F.lead(RANGE_PARTITION_COLUMN).over(
        Window.partitionBy(*group_by).orderBy(RANGE_PARTITION_COLUMN)
    )
    boundary_df = (
        partitioned_df.groupBy(*group_by, RANGE_PARTITION_COLUMN)
        .agg(F.max_by(row_struct, F.struct(*order_by)).alias("last"))
        .select(
            *group_by,
            "last.*",
            next_partition_id.alias(RANGE_PARTITION_COLUMN),
            F.lit(True).alias("_carried"),
        )
        .filter(F.isnotnull(RANGE_PARTITION_COLUMN))
    )
    return (
        _with_boundary_rows(partitioned_df, boundary_df)
        .withColumn(
            "previous",
            F.lag(row_struct).over(
                Window.partitionBy(*group_by, RANGE_PARTITION_COLUMN).orderBy(*order_by)
            ),
        )
        .filter(F.isnull("_carried"))
        .drop(RANGE_PARTITION_COLUMN, "_carried")
    )


def _with_boundary_rows(partitioned_df: DataFrame, boundary_df: DataFrame) -> DataFrame:
    """Colocate each range partition with its boundary rows. Repartition by ID, as hash collisions would cause skew."""
    num_partitions = max(partitioned_df.rdd.getNumPartitions(), 1)
    return partitioned_df.unionByName(
        boundary_df, allowMissingColumns=True
    ).repartitionById(num_partitions, RANGE_PARTITION_COLUMN)
