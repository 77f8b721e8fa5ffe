"""Incrementally append new export files to a cleaned table without reprocessing existing rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.fields import Fields
from rowgauge.operators.cleaning import clean_rows, remediate
from rowgauge.operators.duplicates import keep_first
from rowgauge.plans.batches import compute_batch_ranges
from rowgauge.rules import RuleSet
from rowgauge.scale.ordering import fill_sequence_numbers
from rowgauge.scale.scratch import materialize
from rowgauge.sources.csv_records import POSITION_COLUMNS
from rowgauge.sources.exports import Exports
from rowgauge.sources.keyed_tables import KeyedLog
from rowgauge.sources.output import Commit, OutputFolder

ROWS = "rows"
KEYS = "keys"
DONE_FILES = "done_files"

# Source of an inserted row. Includes the batch because a file name, and hence its file id, can recur in later batches.
LINEAGE_COLUMNS = ("batch_no", *POSITION_COLUMNS)


class IncrementalTable:
    """A cleaned table in ``output`` that tracks which export files have been processed.

    Deduplication keys are stored in a separate narrow table because they cannot be recomputed once cleaning
    sets unparseable dates to null. Each batch's rows, keys and file list are committed atomically.
    """

    def __init__(self, output: OutputFolder, rules: RuleSet) -> None:
        self._output = output
        self._rules = rules
        self._key = rules.duplicate_key.names
        self._known = KeyedLog(output, KEYS, self._key)

    def start(self, df: DataFrame) -> None:
        """Initialize the table with the cleaned rows of ``df``, unless it already exists."""
        if not self._output.has(ROWS):
            cleaned = remediate(df, self._rules, keep_key=True)
            with self._output.commit() as commit:
                self._add(
                    commit,
                    cleaned.withColumns(
                        dict.fromkeys(LINEAGE_COLUMNS, F.lit(None).cast("long"))
                    ),
                )

    def insert(self, exports: Exports, batches: int = 1) -> None:
        """Clean unprocessed files in ascending ``file_id`` order and append the rows with new keys.

        A file is skipped only if one with the same name and content was already processed, so a new export that
        reuses a name is read, as is a file that has been appended to.
        """
        pending = exports.with_digests()
        if self._output.has(DONE_FILES):
            # Files recorded without a name or digest are reprocessed, which does not insert duplicates.
            processed_files = pending.limit(0).unionByName(
                self._output.read(DONE_FILES), allowMissingColumns=True
            )
            pending = pending.join(
                processed_files, ["file_name", "digest"], "left_anti"
            ).select(pending.columns)
        pending = materialize(pending)
        rules = replace(self._rules, position=POSITION_COLUMNS)
        for first_id, last_id in compute_batch_ranges(pending, "file_id", batches):
            in_batch = F.col("file_id").between(first_id, last_id)
            batch_no = F.lit(self._output.commits()).cast("long")
            batch_files = pending.filter(in_batch)
            batch_rows = clean_rows(
                exports.only(batch_files).loaded().filter(in_batch), rules
            ).withColumn("batch_no", batch_no)
            with self._output.commit() as commit:
                commit.append(DONE_FILES, batch_files.withColumn("batch_no", batch_no))
                self._add(
                    commit, self._unseen(keep_first(batch_rows, rules, keep_key=True))
                )

    def read(self) -> DataFrame:
        """Return all rows with their :data:`LINEAGE_COLUMNS`, which are null for rows from the initial load."""
        return self._output.read(ROWS).drop(*self._key)

    def snapshot(self) -> DataFrame:
        """Return :meth:`read` as audit input, numbering inserted rows after the initial load in arrival order."""
        (position_column,) = self._rules.position
        df = self.read()
        return fill_sequence_numbers(
            df, position_column, Fields(df).present(LINEAGE_COLUMNS)
        )

    def _add(self, commit: Commit, df: DataFrame) -> None:
        self._known.add(commit, commit.append(ROWS, df).result().select(*self._key))

    def _unseen(self, candidates: DataFrame) -> DataFrame:
        candidates = materialize(candidates)
        key = F.struct(*self._key)
        existing_keys = self._known.lookup(candidates.select(*self._key)).select(
            key.alias("_known")
        )
        new_rows = candidates.join(existing_keys, key == F.col("_known"), "left_anti")
        return (
            self._output.read(ROWS)
            .limit(0)
            .unionByName(new_rows, allowMissingColumns=True)
        )
