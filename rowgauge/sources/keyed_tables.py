"""State tables for incremental jobs: published tables that support batch lookups by key.

Stored rows are bucketed by key hash. A lookup broadcasts the batch or shuffles it to match the buckets, so stored
rows are never counted, and a segment is only shuffled when the batch is too large for its buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.fields import column
from rowgauge.scale.joins import fits_broadcast, union_all
from rowgauge.scale.ordering import top_n_per_group
from rowgauge.scale.scratch import materialize
from rowgauge.sources.catalog import read_bucketed, write_bucketed
from rowgauge.sources.output import Commit, OutputFolder, Segment

ROWS_PER_BUCKET = 1_000_000

_HASH, _VERSION = "_key_hash", "_version"


class KeyedLog:
    """A published append-only table of narrow rows, with any number of rows per key."""

    def __init__(self, output: OutputFolder, name: str, key: Sequence[str]) -> None:
        self._output = output
        self._name = name
        self._key = list(key)

    def exists(self) -> bool:
        """Return whether any batch has been published."""
        return self._output.has(self._name)

    def add(self, commit: Commit, rows: DataFrame) -> None:
        """Append rows as part of ``commit``."""
        commit.append(self._name, rows.withColumn(_HASH, self._hash()), _store)

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Inner join the stored rows to ``wanted`` by key. ``wanted`` must be materialized, with one row per key."""
        key_struct = F.struct(*self._key)
        lookup_key = F.col("_wanted")
        wanted = wanted.withColumns(
            {"_wanted_hash": self._hash(), "_wanted": key_struct}
        ).drop(*self._key)
        # Express key equality as a range so that the hash is the only equi-join key and the join can use the bucketing.
        join_condition = (F.col(_HASH) == F.col("_wanted_hash")) & key_struct.between(
            lookup_key, lookup_key
        )
        if fits_broadcast(wanted):
            join_sides = [(self._output.read(self._name), F.broadcast(wanted))]
        else:
            count = wanted.count()
            join_sides = [
                self._sides(segment, wanted, count)
                for segment in self._output.pieces(self._name)
            ]
        return union_all(
            stored_df.join(batch_df, join_condition)
            for stored_df, batch_df in join_sides
        ).drop(_HASH, "_wanted_hash", "_wanted")

    def _sides(
        self, segment: Segment, wanted: DataFrame, count: int
    ) -> tuple[DataFrame, DataFrame]:
        """Choose a join strategy for one segment and ``count`` lookup keys, and return both sides of the join."""
        stored_df = self._output.read(self._name, [segment])
        num_buckets = segment.layout.get("buckets", 0)
        if "hot_keys" in segment.layout:
            return stored_df, F.broadcast(
                wanted.filter(F.col("_wanted_hash").isin(segment.layout["hot_keys"]))
            )
        if count >= num_buckets * ROWS_PER_BUCKET:
            # The batch is too large for so few buckets. Shuffling this segment costs less than shuffling the batch.
            return stored_df, wanted
        (path,) = self._output.paths(self._name, [segment])
        return read_bucketed(
            self._output.spark, path, stored_df.schema, _HASH, num_buckets
        ), wanted.hint("shuffle_hash")

    def _hash(self) -> Column:
        return F.xxhash64(*(column(name).cast("string") for name in self._key))


class KeyedTable(KeyedLog):
    """A :class:`KeyedLog` with upsert semantics: a key's latest row replaces earlier ones. Batch keys must be unique."""

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        key: Sequence[str],
        *,
        bucketed: bool = True,
    ) -> None:
        """Initialize the table. ``bucketed`` can be disabled if the table is only read with full scans."""
        super().__init__(output, name, key)
        self._store = _store if bucketed else None

    def add(self, commit: Commit, rows: DataFrame) -> None:
        versioned_df = rows.withColumns(
            {_HASH: self._hash(), _VERSION: F.lit(self._output.commits())}
        )
        commit.append(self._name, versioned_df, self._store, self._latest)

    def lookup(self, wanted: DataFrame) -> DataFrame:
        return self._latest(super().lookup(wanted)).drop(_VERSION)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._output.read(self._name)).drop(_HASH, _VERSION)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return top_n_per_group(rows, self._key, [F.desc(_VERSION)], 1, "_age").drop(
            "_age"
        )


def _store(rows: DataFrame, path: str) -> dict[str, dict]:
    """Write evenly sized buckets, storing hot keys separately. There are always fewer hot keys than buckets."""
    rows = materialize(rows)
    num_buckets = max(math.ceil(rows.count() / ROWS_PER_BUCKET), 1)
    hot_key_counts = (
        rows.groupBy(_HASH).count().filter(F.col("count") > ROWS_PER_BUCKET)
    )
    hot_keys = [key for key, _ in hot_key_counts.collect()] if num_buckets > 1 else []
    layouts = {path: {"buckets": num_buckets}}
    is_hot = F.col(_HASH).isin(hot_keys)
    write_bucketed(rows.filter(~is_hot), path, _HASH, num_buckets)
    if hot_keys:
        rows.filter(is_hot).write.parquet(f"{path}-hot")
        layouts[f"{path}-hot"] = {"hot_keys": hot_keys}
    return layouts
