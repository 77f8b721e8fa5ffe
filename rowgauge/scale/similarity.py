"""Exact similarity self-joins that avoid all-pairs comparison within a group.

Both joins have three stages, none of which produces false negatives:

1. Blocking: each string is assigned to a few blocks, on the index or the probe side, so that every
   similar pair shares at least one block. An oversized block, for example from thousands of names
   ending in ", inc.", is split again by the same rule.
2. Filtering: candidate pairs are compared by parity bitmap, which prunes nearly all false
   positives in a few instructions (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
3. Verification: the exact distance or similarity is computed only for the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.fields import explode_rows, column, evaluate_once
from rowgauge.functions.numbers import deterministic_uniform
from rowgauge.functions.text import trigrams
from rowgauge.scale.joins import skew_join, get_shuffle_partitions, union_all
from rowgauge.scale.scratch import materialize, spill
from rowgauge.scale.trigram_blocks import (
    MEMBERS,
    RARITY_BUCKETS,
    find_candidate_pairs,
    split_blocks,
    trigram_counts,
)

# Splitting a block is worthwhile once its size exceeds roughly this value times the split's fan-out.
BLOCK_SIZE = 1_000

# Maximum number of strings from one trigram block per task. The task splits them further in memory.
TRIGRAM_BLOCK_SIZE = 100_000

_COUNTED_PER_BLOCK = 64
_MOST_COUNTED = 1 / 4
_CHARACTERS_PER_BUNDLE = 2**19
_BUNDLES_PER_TASK = 32


def edit_distance_pairs(
    df: DataFrame,
    text: str,
    within: Sequence[str],
    max_distance: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find all row pairs that match on ``within`` and whose ``text`` values are 1 to ``max_distance`` edits apart.

    ``text`` must be unique within each group. The result has the two rows as structs ``a`` and ``b``,
    with ``a`` holding the string that sorts first, and their Levenshtein ``distance``.

    If the shorter string is split into ``max_distance + 1`` segments, at least one appears unchanged in
    the other at a nearby position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
    """
    char_codes = F.transform(F.array_remove(F.split(column(text), ""), ""), F.ascii)
    records_df = _with_stable_id(
        _repartition_evenly(df).select(
            F.struct("*").alias("entry"), _parity_bitmap(char_codes).alias("bits")
        )
    )
    entry = F.col("entry")
    roles = [
        (False, 0),
        *((True, length_diff) for length_diff in range(max_distance + 1)),
    ]
    unsplit_df = (
        records_df.select(
            "*",
            entry[text].alias("rest"),
            explode_rows((map(F.lit, role) for role in roles), "probe", "extra"),
        )
        .withColumn("length", F.length("rest") - F.col("extra"))
        .filter(F.col("length") >= 0)
        .withColumn("block", F.xxhash64("length", *(entry[name] for name in within)))
        .drop("entry")
    )

    def split(members_df: DataFrame) -> DataFrame:
        return _split_by_segment(members_df, max_distance)

    candidates_df = _join_within_blocks(split(unsplit_df), split, block_size).filter(
        (
            F.bit_count(F.col("indexed.bits").bitwiseXOR(F.col("probe.bits")))
            <= 2 * max_distance - F.col("probe.extra")
        )
        & ((F.col("probe.extra") > 0) | (F.col("indexed.id") < F.col("probe.id")))
    )
    x, y = F.col("x"), F.col("y")
    pairs_df = _join_pair_payloads(candidates_df, records_df.select("id", "entry"))
    for name in within:
        pairs_df = pairs_df.filter(x[name].eqNullSafe(y[name]))
    return pairs_df.select(
        F.when(x[text] < y[text], x).otherwise(y).alias("a"),
        F.when(x[text] < y[text], y).otherwise(x).alias("b"),
        evaluate_once(F.levenshtein(x[text], y[text], max_distance)).alias("distance"),
    ).filter(F.col("distance") > 0)


def trigram_pairs(
    texts: DataFrame, threshold: float, block_size: int = TRIGRAM_BLOCK_SIZE
) -> DataFrame:
    """Return (``a``, ``b``, ``similarity``), with ``a < b``, for pairs of distinct values in a single-column
    table whose trigram sets have a Jaccard similarity of at least ``threshold``.

    Uses prefix filtering: with trigrams sorted rarest first, similar strings share one in their prefixes (Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008), so each string is shuffled once per prefix
    trigram. There are few rare trigrams, so their blocks grow with the table. Blocks are therefore split recursively
    by the next shared trigram. This happens in task memory, so the many intermediate rows are never written to disk.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    distinct_df = spill(_repartition_evenly(texts.toDF("text").distinct())).filter(
        F.length("text") >= 3
    )
    a, b = trigrams("a"), trigrams("b")
    similarity = evaluate_once(
        F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))
    )
    pairs_df = _meetings(distinct_df, threshold, block_size).filter(
        F.col("x") != F.col("y")
    )
    candidates_df = _repartition_evenly(
        pairs_df.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    ).distinct()
    return candidates_df.withColumn("similarity", similarity).filter(
        F.col("similarity") >= threshold
    )


def _meetings(texts: DataFrame, threshold: float, block_size: int) -> DataFrame:
    """Return candidate pairs (``x``, ``y``) that share a trigram block and pass the bitmap filter."""
    grades = _estimate_frequency_grades(texts)

    def split(members_df: DataFrame) -> DataFrame:
        return members_df.mapInArrow(partial(split_blocks, grades, threshold), MEMBERS)

    initial_cols = {
        "block": F.lit(0).cast("long"),
        "passed": F.lit(0),
        "skipped": F.lit(0),
        "indexed": F.lit(True),
    }
    members_df = _limit_block_size(
        split(texts.withColumns(initial_cols)), split, block_size
    )
    # Most blocks are small, so batch them into bundles. Bundles and tasks grow in number with the input, not in size.
    estimated_chars = texts.agg(
        F.sum(F.length("text") * (F.length("text") * (1 - threshold) + 1))
    ).first()[0]
    num_bundles = int(
        estimated_chars or 0
    ) // _CHARACTERS_PER_BUNDLE + get_shuffle_partitions(texts.sparkSession)
    num_partitions = max(
        num_bundles // _BUNDLES_PER_TASK, get_shuffle_partitions(texts.sparkSession)
    )
    bundled_df = members_df.withColumn(
        "bundle", F.pmod("block", F.lit(num_bundles))
    ).repartition(num_partitions, "bundle")
    return bundled_df.groupBy("bundle").applyInArrow(
        lambda blocks: find_candidate_pairs(grades, threshold, blocks),
        "x string, y string",
    )


def _join_within_blocks(
    members_df: DataFrame, split: Callable[[DataFrame], DataFrame], block_size: int
) -> DataFrame:
    """Join indexed rows to probe rows on the block key, after splitting skewed blocks.

    Splitting stops once the remaining skewed blocks need no more comparisons than the last split's input would
    in blocks of ``block_size``. The work is then linear in the row count, without further passes over the data.
    """
    final_dfs, pair_budget = [], 0
    while True:
        skewed_df = materialize(_find_skewed_blocks(members_df, block_size))
        splittable_size = F.when(F.col("splits"), F.col("crowd"))
        num_blocks, num_rows, num_pairs = skewed_df.agg(
            F.count("*"),
            F.sum(splittable_size),
            F.zeroifnull(F.sum(splittable_size * splittable_size)),
        ).first()
        if not num_blocks:
            final_dfs.append(members_df)
            break
        flagged_df = skew_join(members_df, skewed_df, ["block"], row_count="crowd")
        if num_pairs <= pair_budget:
            final_dfs.append(_salt_skewed_blocks(flagged_df, block_size))
            break
        final_dfs.append(
            _salt_skewed_blocks(
                flagged_df.filter(~F.col("splits").eqNullSafe(True)), block_size
            )
        )
        pair_budget = num_rows * block_size
        members_df = split(spill(flagged_df.filter("splits").drop("crowd", "splits")))
    indexed_df, probe_df = (
        union_all(final_dfs).filter(F.col("probe") == is_probe).drop("probe")
        for is_probe in (False, True)
    )
    # Spark's size estimate ignores the row fan-out, so force a sort-merge join to prevent a broadcast.
    return (
        indexed_df.alias("indexed").hint("merge").join(probe_df.alias("probe"), "block")
    )


def _find_skewed_blocks(members_df: DataFrame, block_size: int) -> DataFrame:
    """Return each skewed ``block`` with its estimated size (``crowd``) and whether it can be split (``splits``).

    ``fan_out`` is the number of rows that a split would produce per member. It is 0 for a block that
    cannot be split because its members' remaining strings are too short.
    """
    sample_fraction = min(_COUNTED_PER_BLOCK / block_size, _MOST_COUNTED)
    estimated_size = F.count("*") / sample_fraction
    fan_out = F.avg("fan_out")
    return (
        _sample_for_frequencies(members_df, sample_fraction)
        .groupBy("block")
        .agg(
            F.when(
                estimated_size > F.greatest(fan_out, F.lit(1)) * block_size,
                estimated_size,
            ).alias("crowd"),
            (fan_out > 0).alias("splits"),
        )
        .filter(F.isnotnull("crowd"))
    )


def _salt_skewed_blocks(members_df: DataFrame, block_size: int) -> DataFrame:
    """Salt the remaining skewed blocks, giving each probe row one salt and replicating indexed rows to all salts."""
    max_salts = F.lit(get_shuffle_partitions(members_df.sparkSession))
    num_salts = F.least(F.ceil(F.coalesce("crowd", F.lit(1)) / block_size), max_salts)
    probe_salt = F.array(F.pmod(F.xxhash64("id"), num_salts))
    all_salts = F.sequence(F.lit(0).cast("long"), num_salts - 1)
    salted_df = members_df.withColumn(
        "part", F.explode(F.when(F.col("probe"), probe_salt).otherwise(all_salts))
    )
    return salted_df.withColumn("block", F.xxhash64("block", "part"))


def _join_pair_payloads(candidates_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Deduplicate candidate pairs and join their payloads from ``records_df`` (id, payload) as ``x`` and ``y``."""
    pair_ids_df = candidates_df.select(
        F.col("indexed.id").alias("id_x"), F.col("probe.id").alias("id_y")
    ).distinct()
    return pair_ids_df.join(records_df.toDF("id_x", "x"), "id_x").join(
        records_df.toDF("id_y", "y"), "id_y"
    )


def _sample_for_frequencies(rows: DataFrame, fraction: float) -> DataFrame:
    """Sample rows to estimate frequencies. The estimates affect only performance, never the result."""
    return rows.filter(deterministic_uniform("id", seed=0) < fraction)


def _repartition_evenly(df: DataFrame) -> DataFrame:
    """Spread distinct rows across all shuffle partitions, for data that is small now but about to be exploded."""
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), *map(column, df.columns)
    )


def _with_stable_id(df: DataFrame) -> DataFrame:
    """Add an ``id`` column and materialize the result so that the IDs are stable."""
    return materialize(df.withColumn("id", F.monotonically_increasing_id()))


def _parity_bitmap(numbers: Column) -> Column:
    """Build a 64-bit bitmap by toggling one bit per number, so each differing element changes at most one bit."""
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")

    def toggle_bit(bitmap: Column, number: Column) -> Column:
        return bitmap.bitwiseXOR(
            F.call_function("shiftleft", one, F.pmod(number, F.lit(64)).cast("int"))
        )

    return F.aggregate(numbers, zero, toggle_bit)


def _split_by_segment(members_df: DataFrame, max_distance: int) -> DataFrame:
    """Move one segment of ``rest`` into the block key, emitting a row for each segment and shift that could match.

    ``length`` is the length of ``rest`` on the indexed side; on the probe side it is longer by ``extra``.
    The remainders of two matching strings are still within ``max_distance``, so the split can be repeated.
    """
    num_segments = max_distance + 1
    segment_shifts = [
        (F.lit(index), F.lit(shift))
        for index in range(num_segments)
        for shift in range(-index, index + 1)
    ]
    index = F.col("segment")
    shift = F.col("shift")
    length = F.col("length")
    length_diff = F.col("extra")
    start = F.floor(length * index / num_segments).cast("int") + shift
    end = F.floor(length * (index + 1) / num_segments).cast("int") + shift
    is_valid_shift = F.when(
        F.col("probe"), F.abs(shift - length_diff) <= max_distance - index
    ).otherwise(shift == 0)
    remaining_length = length - (end - start)
    return (
        members_df.select("*", explode_rows(segment_shifts, "segment", "shift"))
        .filter(is_valid_shift & (start >= 0) & (end <= length + length_diff))
        .withColumns(
            {
                "block": F.xxhash64(
                    "block", index, F.substring("rest", start + 1, end - start)
                ),
                "rest": F.concat(F.left("rest", start), F.substr("rest", end + 1)),
                "length": remaining_length,
                "fan_out": F.when(
                    remaining_length >= num_segments, num_segments
                ).otherwise(0),
            }
        )
        .drop("segment", "shift")
    )


def _estimate_frequency_grades(texts: DataFrame) -> np.ndarray:
    """Estimate log-scaled trigram frequencies. Counting per hash bucket keeps the array size fixed for any alphabet."""
    counts_df = (
        texts.mapInArrow(trigram_counts, "bucket long, count long")
        .groupBy("bucket")
        .sum("count")
    )
    grades = np.zeros(RARITY_BUCKETS, np.uint16)
    for bucket, count in counts_df.collect():
        grades[bucket] = np.log2(count + 1) * 8
    return grades


def _limit_block_size(
    members_df: DataFrame, split: Callable[[DataFrame], DataFrame], block_size: int
) -> DataFrame:
    """Split trigram blocks that are too large for one task, then tile any that are still oversized."""
    oversized_df = _find_oversized_blocks(members_df, block_size)
    if oversized_df.isEmpty():
        return members_df
    within_limit_df, over_limit_df = (
        skew_join(members_df, oversized_df, ["block"], how, row_count="crowd")
        for how in ("anti", "semi")
    )
    split_df = split(over_limit_df)
    flagged_df = skew_join(
        split_df,
        _find_oversized_blocks(split_df, block_size),
        ["block"],
        row_count="crowd",
    )
    return within_limit_df.unionByName(_assign_tiles(flagged_df))


def _find_oversized_blocks(members_df: DataFrame, block_size: int) -> DataFrame:
    """Return each oversized ``block`` with its estimated size (``crowd``) and tile grid shape (``rows``, ``columns``)."""
    sample_fraction = min(_COUNTED_PER_BLOCK / block_size, 1)
    estimated_size = F.count("*") / sample_fraction
    indexed_count = F.greatest(F.count_if("indexed"), F.lit(1)) / sample_fraction
    grid_shape = F.ceil(indexed_count / block_size).alias("rows"), F.ceil(
        estimated_size / block_size
    ).alias("columns")
    sizes_df = (
        _sample_for_frequencies(
            members_df.withColumnRenamed("text", "id"), sample_fraction
        )
        .groupBy("block")
        .agg(estimated_size.alias("crowd"), *grid_shape)
    )
    return materialize(sizes_df.filter(F.col("columns") > 1))


def _assign_tiles(members_df: DataFrame) -> DataFrame:
    """Replicate each member to one column of the tile grid, and indexed members also to one row, so no pair is missed."""

    def build_tiles(fixed_axis: str, replicated_axis: str, is_indexed: bool) -> Column:
        def build_tile(position: Column) -> Column:
            coords = {
                fixed_axis: F.pmod(F.xxhash64("text"), F.col(fixed_axis)),
                replicated_axis: position,
            }
            block_key = F.xxhash64("block", coords["rows"], coords["columns"])
            return F.struct(
                block_key.alias("block"), F.lit(is_indexed).alias("indexed")
            )

        return F.transform(
            F.sequence(F.lit(0).cast("long"), F.col(replicated_axis) - 1), build_tile
        )

    column_tiles = build_tiles("columns", "rows", False)
    row_tiles = build_tiles("rows", "columns", True)
    untiled = F.array(F.struct("block", "indexed"))
    tiles = (
        F.when(F.isnull("crowd"), untiled)
        .when(F.col("indexed"), F.concat(column_tiles, row_tiles))
        .otherwise(column_tiles)
    )
    return members_df.select("text", "passed", "skipped", F.inline(tiles))
