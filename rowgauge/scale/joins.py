"""Skew-aware joins to lookup tables that avoid sending a hot key to a single task."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from rowgauge.functions.fields import column
from rowgauge.scale.scratch import materialize

_WORD_BYTES = 8
_SHARES_PER_PARTITION = 4
_KEYS_PER_BITMAP_WORD = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    row_count: str | None = None,
    skewed: bool = True,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has few rows per key, using null-safe equality.

    The size of ``lookup_df`` is measured first, so pass a stored or materialized table. If it fits within
    ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast and ``df`` is not shuffled.
    Otherwise, both sides are shuffled and each hot key is salted across as many tasks as it needs.
    ``row_count`` names a column of ``lookup_df`` holding each key's row count in ``df``, which avoids
    a scan to detect hot keys. Set ``skewed=False`` when no key can have many rows.
    """
    if fits_broadcast(lookup_df):
        return _join(df, F.broadcast(lookup_df), keys, how)
    return _shuffle_join(df, lookup_df, keys, how, row_count, skewed)


def sparse_skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    row_count: str | None = None,
    skewed: bool = True,
) -> DataFrame:
    """Run a :func:`skew_join` optimized for a wide ``df`` that is cheap to scan twice and has few matching rows.

    If ``lookup_df`` is too large to broadcast, only the candidate rows from :func:`split_by_key_hash` are shuffled.
    """
    if fits_broadcast(lookup_df):
        return _join(df, F.broadcast(lookup_df), keys, how)
    unmatched_df, candidates_df = split_by_key_hash(
        df, keys, lookup_df.select(hash_key(df, keys))
    )
    joined_df = _shuffle_join(candidates_df, lookup_df, keys, how, row_count, skewed)
    return (
        union_all([joined_df, unmatched_df])
        if how in ("left", "left_anti")
        else joined_df
    )


def anti_join(df: DataFrame, excluded_keys_df: DataFrame) -> DataFrame:
    """Return the rows of a wide ``df`` whose key is not in ``excluded_keys_df``, a stored table of key columns only."""
    return sparse_skew_join(df, excluded_keys_df, excluded_keys_df.columns, "left_anti")


def split_by_key_hash(
    df: DataFrame, keys: Sequence[str], hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and possible matches using a Bloom filter.

    ``hashes_df`` is a stored single-column table of :func:`hash_key` values. ``df`` is not shuffled, and rows with
    the same key end up in the same output. The filter is sized to fit the broadcast threshold, and each hash sets
    two bits of one word. If the filter would be saturated, every row is returned as a possible match.
    """
    num_words = _get_broadcast_threshold(df.sparkSession) // (3 * _WORD_BYTES)
    if num_words < 1 or hashes_df.count() >= num_words * _KEYS_PER_BITMAP_WORD:
        return df.limit(0), df

    def get_word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
        )
        first_bit, second_bit = (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        )
        return F.pmod(
            F.shiftright(key_hash, 12), F.lit(num_words)
        ), first_bit.bitwiseOR(second_bit)

    word_index, mask = get_word_index_and_mask(F.col("_hash"))
    bloom_df = materialize(
        hashes_df.toDF("_hash")
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    word_index, mask = get_word_index_and_mask(hash_key(df, keys))
    may_match = (word_index == F.col("_word")) & (
        F.bitwise_not("_bits").bitwiseAND(mask) == 0
    )
    return df.join(F.broadcast(bloom_df), may_match, "left_anti"), df.join(
        F.broadcast(bloom_df), may_match, "left_semi"
    )


def hash_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns after casting them to their data types in ``df``."""
    return F.xxhash64(*(column(key).try_cast(df.schema[key].dataType) for key in keys))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the session's broadcast threshold."""
    threshold = _get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    row_bytes = sum(map(_estimate_field_bytes, df.schema), F.lit(_WORD_BYTES))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _shuffle_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    row_count: str | None,
    skewed: bool,
) -> DataFrame:
    if df.isStreaming or not skewed:
        return _join(df, lookup_df, keys, how)
    key_hash = hash_key(df, keys)
    if row_count:
        counts_df = lookup_df.select(
            key_hash.alias("_hot"), F.col(row_count).alias("count")
        )
    else:
        counts_df = df.groupBy(key_hash.alias("_hot")).count()
    hot_keys_df = F.broadcast(materialize(_find_hot_keys(counts_df)))
    num_salts = F.coalesce("_parts", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        flagged_df = input_df.join(hot_keys_df, key_hash == F.col("_hot"), "left")
        return flagged_df.withColumn("_salt", salt).drop("_hot", "_parts")

    # Derive the salt from the row's content so that partitioning is deterministic across task retries.
    salted_df = add_salt(
        df, F.pmod(F.xxhash64(*map(_to_hashable, df.schema)), num_salts)
    )
    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return _join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(counts_df: DataFrame) -> DataFrame:
    """Return the keys that exceed the target bucket size, and their salt counts. There are fewer than ``num_buckets``."""
    num_buckets = get_shuffle_partitions(counts_df.sparkSession) * _SHARES_PER_PARTITION
    bucket_size = counts_df.agg(
        F.greatest(F.sum("count") / num_buckets, F.lit(1))
    ).scalar()
    loads_df = counts_df.select("_hot", (F.col("count") / bucket_size).alias("load"))
    return (
        loads_df.filter(F.col("load") > 1)
        .groupBy("_hot")
        .agg(F.ceil(F.sum("load")).alias("_parts"))
    )


def _join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_their_key_{i}" for i, key in enumerate(keys)}
    conditions = [
        F.equal_null(column(key), F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _to_hashable(field: StructField) -> Column:
    """Return the column, serialized to JSON if it contains a type that Spark cannot hash."""
    is_unhashable = re.search(r"\bmap<|\bvariant\b", field.dataType.simpleString())
    return F.to_json(column(field.name)) if is_unhashable else column(field.name)


def _estimate_field_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, (StringType, BinaryType)):
        content_bytes = F.octet_length(column(field.name))
    elif isinstance(field.dataType, AtomicType):
        return _WORD_BYTES
    else:
        # Two characters of JSON, such as "1,", can take up a full 8-byte word in memory.
        content_bytes = F.octet_length(F.to_json(column(field.name))) * (
            _WORD_BYTES // 2
        )
    return F.zeroifnull(content_bytes).cast("long") + _WORD_BYTES


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
