"""Maintain a history of cumulative scorecards, updated incrementally as export files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowgauge.operators import profiling
from rowgauge.operators.duplicates import with_duplicate_key
from rowgauge.presets.deals import DEAL_SCHEMA
from rowgauge.rules import RuleSet
from rowgauge.scale.background import BackgroundTasks
from rowgauge.scale.joins import union_all
from rowgauge.scale.ordering import top_n_per_group
from rowgauge.scale.scratch import materialize
from rowgauge.sources.exports import Exports
from rowgauge.sources.keyed_tables import KeyedLog
from rowgauge.sources.output import Commit, OutputFolder
from rowgauge.streaming.runtime import publish_batches

HISTORY = "scorecard_history"
TALLIES = "running_tallies"
SIGHTINGS = "key_sightings"
QUARANTINE = "quarantine"


def start_running_scorecard(
    lines: DataFrame,
    rules: RuleSet,
    output: OutputFolder,
    every: str | None = None,
    schema: StructType = DEAL_SCHEMA,
) -> StreamingQuery:
    """Start a query that appends one scorecard per export file, covering that file and all earlier ones.

    Files must arrive complete and in ascending ``file_id`` order. Earlier files are not reread: the job
    stores the running totals and the file IDs of each duplicate key's first two occurrences.
    """
    occurrence_log = KeyedLog(output, SIGHTINGS, rules.duplicate_key.names)

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        exports = Exports(batch_df, schema)
        commit.append(QUARANTINE, exports.rejected())
        records = materialize(exports.loaded().select("file_id", *rules.judged_fields))
        with BackgroundTasks(output.spark) as background:
            occurrences = background.submit(
                lambda: materialize(
                    _find_new_occurrences(records, rules, occurrence_log)
                )
            )
            rule_counts = materialize(
                profiling.compute_row_rule_counts(records, rules, ["file_id"])
            )
        occurrence_log.add(commit, occurrences.result())
        deltas = _compute_file_deltas(rule_counts, occurrences.result())
        min_file_id, max_file_id = rule_counts.agg(
            F.min("file_id"), F.max("file_id")
        ).first()
        if min_file_id is not None and output.has(TALLIES):
            deltas = union_all([_read_previous_totals(output, min_file_id), deltas])
        totals = materialize(_compute_running_totals(deltas))
        if max_file_id is not None:
            commit.replace(TALLIES, totals.filter(F.col("file_id") == max_file_id))
        commit.append(
            HISTORY,
            profiling.build_scorecard_from_counts(
                totals.filter(F.col("file_id") >= min_file_id), rules, ["file_id"]
            ),
        )

    return publish_batches(lines, output, write_batch, every=every)


def scorecard_history(output: OutputFolder) -> DataFrame:
    """Return the scorecards published so far by :func:`start_running_scorecard`."""
    return output.read(HISTORY)


def _find_new_occurrences(
    records: DataFrame, rules: RuleSet, occurrence_log: KeyedLog
) -> DataFrame:
    """Return the key and file ID of each record that is its key's first or second occurrence overall.

    The ``sighting`` column holds the occurrence number.
    """
    key_cols = rules.duplicate_key.names
    incoming = with_duplicate_key(records, rules).select(*key_cols, "file_id")
    occurrences = top_n_per_group(incoming, key_cols, ["file_id"], 2, "sighting")
    if not occurrence_log.exists():
        return occurrences
    occurrences = materialize(occurrences)
    existing = occurrence_log.lookup(
        occurrences.filter(F.col("sighting") == 1).select(key_cols)
    )
    combined = union_all(
        [
            existing,
            occurrences.select(*key_cols, "file_id", F.lit(True).alias("is_new")),
        ]
    )
    return (
        top_n_per_group(combined, key_cols, ["file_id"], 2, "sighting")
        .filter("is_new")
        .drop("is_new")
    )


def _compute_file_deltas(rule_counts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Compute each file's contribution to the running totals.

    Every record initially counts as a duplicate. A key's first occurrence subtracts one because it is
    still unique. Its second occurrence adds one back because the first record is now a duplicate too.
    """
    row_counts = rule_counts.filter(F.col("dimension") == profiling.SIZE)
    corrections = F.when(F.col("sighting") == 1, -1).otherwise(1)
    return union_all(
        [
            rule_counts,
            row_counts.select(
                "file_id",
                *profiling.uniqueness_count_columns(F.col("counted"), F.col("counted")),
            ),
            occurrences.select(
                "file_id", *profiling.uniqueness_count_columns(corrections, F.lit(0))
            ),
        ]
    )


def _compute_running_totals(deltas: DataFrame) -> DataFrame:
    """Compute cumulative counts by file. Each window partition holds one row per file of a single batch."""
    cumulative_window = Window.partitionBy("dimension", "item").orderBy("file_id")
    counts = (
        F.sum(F.sum(name)).over(cumulative_window).alias(name)
        for name in ("failed", "counted")
    )
    return deltas.groupBy("file_id", "dimension", "item").agg(*counts)


def _read_previous_totals(output: OutputFolder, next_file_id: int) -> DataFrame:
    previous_totals = output.read(TALLIES)
    last_file_id = previous_totals.first()["file_id"]
    if next_file_id <= last_file_id:
        raise ValueError(
            f"export file {next_file_id} arrived after file {last_file_id}; files must come whole and in order"
        )
    return previous_totals
