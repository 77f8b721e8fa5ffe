"""Merge a change feed into a table, handling late, out-of-order and duplicate updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.fields import Fields, column
from rowgauge.functions.text import is_blank, strip
from rowgauge.plans.batches import compute_batch_ranges
from rowgauge.scale.joins import anti_join
from rowgauge.scale.ordering import fill_sequence_numbers, top_n_per_group
from rowgauge.scale.scratch import materialize, spill
from rowgauge.sources.keyed_tables import KeyedLog
from rowgauge.sources.output import Commit, OutputFolder

BASE = "base"
CHANGES = "changes"
QUARANTINE = "quarantine"
DONE_DAYS = "done_days"


class MergedTable:
    """A merge-on-read table: base rows with ``row_id`` plus their updates, keyed on the trimmed ``id_field``.

    Each update has ``update_id``, ``changed_at``, ``synced_at`` and ``is_deleted``, followed by the full record.
    Applying a batch writes only that batch's latest update per id, regardless of table size.
    Reads select the latest update across all batches, so reordering or replaying batches has no effect.
    Deletes are retained as tombstones and take precedence over older updates that arrive late.
    """

    def __init__(self, output: OutputFolder, id_field: str) -> None:
        self._output = output
        self._id_field = id_field
        self._set_aside = KeyedLog(output, "quarantined_ids", ["update_id"])

    def start(self, df: DataFrame) -> None:
        """Write ``df`` as the base table, unless it already exists."""
        if not self._output.has(BASE):
            with self._output.commit() as commit:
                commit.replace(BASE, df)

    def apply(self, feed: DataFrame, batches: int = 1) -> None:
        """Apply the feed in ``synced_at`` order, committing each batch atomically.

        Days that were already applied with the same content are skipped.
        """
        checksum = F.sum(F.xxhash64("update_id").cast("decimal(20, 0)"))
        epoch_day = F.unix_date(F.col("synced_at").cast("date"))
        days = feed.groupBy(epoch_day.alias("day")).agg(
            F.count("*").alias("updates"), checksum.alias("checksum")
        )
        if self._output.has(DONE_DAYS):
            days = days.join(self._output.read(DONE_DAYS), days.columns, "left_anti")
        days = materialize(days)
        for first_day, last_day in compute_batch_ranges(days, "day", batches):
            synced_at = F.col("synced_at")
            with self._output.commit() as commit:
                self._write_batch(
                    commit,
                    feed.filter(
                        (synced_at >= _date_from_epoch_day(first_day))
                        & (synced_at < _date_from_epoch_day(last_day + 1))
                    ),
                )
                commit.append(
                    DONE_DAYS, days.filter(F.col("day").between(first_day, last_day))
                )

    def read(self) -> DataFrame:
        """Return the current records with their ``origin`` ("table" or "update") and source id (``origin_id``)."""
        base = self._output.read(BASE)
        data_columns = Fields(base).values(
            name for name in base.columns if name != "row_id"
        )

        def select_with_origin(df: DataFrame, origin: str, id_column: str) -> DataFrame:
            return df.select(
                F.lit(origin).alias("origin"),
                F.col(id_column).alias("origin_id"),
                *data_columns,
            )

        if not self._output.has(CHANGES):
            return select_with_origin(base, "table", "row_id")
        upserts = self._latest_changes().filter(~F.col("is_deleted"))
        return select_with_origin(self._untouched(), "table", "row_id").unionByName(
            select_with_origin(upserts, "update", "update_id")
        )

    def snapshot(self) -> DataFrame:
        """Return :meth:`read` as audit input. Unchanged rows keep their ``row_id``; updates are numbered after them."""
        base_row_id = F.when(F.col("origin") == "table", F.col("origin_id"))
        return fill_sequence_numbers(
            self.read().select(base_row_id.alias("row_id"), "*"),
            "row_id",
            ["origin_id"],
        )

    def quarantined(self) -> DataFrame:
        """Return the deduplicated updates that were quarantined for having a blank id."""
        return self._output.read(QUARANTINE)

    def compact(self) -> None:
        """Rewrite the table without superseded rows and updates to speed up reads."""
        if self._output.has(CHANGES):
            with self._output.commit() as commit:
                commit.replace(CHANGES, _latest(self._output.read(CHANGES)))
                commit.replace(BASE, self._untouched())

    def _write_batch(self, commit: Commit, updates: DataFrame) -> None:
        has_blank_id = is_blank(column(self._id_field))
        commit.append(CHANGES, _latest(self._with_id(updates.filter(~has_blank_id))))
        rejected = (
            updates.filter(has_blank_id)
            .dropDuplicates(["update_id"])
            .withColumn("reason", F.lit("BLANK_ID"))
        )
        if self._set_aside.exists():
            rejected = materialize(rejected)
            rejected = rejected.join(
                self._set_aside.lookup(rejected.select("update_id")),
                "update_id",
                "left_anti",
            )
        self._set_aside.add(
            commit, commit.append(QUARANTINE, rejected).result().select("update_id")
        )

    def _latest_changes(self) -> DataFrame:
        changes = self._output.read(CHANGES)
        return changes if self._has_one_change_per_id() else _latest(changes)

    def _has_one_change_per_id(self) -> bool:
        """Return whether the change log consists of a single segment and is therefore already deduplicated.

        Older segments are only merged when a new one is added, so a single segment is one batch or a compaction.
        """
        return len(self._output.pieces(CHANGES)) == 1

    def _untouched(self) -> DataFrame:
        ids = self._output.read(CHANGES).select("_id")
        changed_ids = ids if self._has_one_change_per_id() else spill(ids.distinct())
        return anti_join(self._with_id(self._output.read(BASE)), changed_ids).drop(
            "_id"
        )

    def _with_id(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_id", strip(column(self._id_field)))


def _latest(updates: DataFrame) -> DataFrame:
    return top_n_per_group(
        updates, ["_id"], [F.desc("changed_at"), F.desc("update_id")], 1, "_age"
    ).drop("_age")


def _date_from_epoch_day(epoch_day: int) -> Column:
    return F.date_from_unix_date(F.lit(epoch_day))
