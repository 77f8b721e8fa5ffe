"""Streaming jobs that clean and deduplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowgauge.operators.cleaning import clean_rows
from rowgauge.operators.duplicates import keep_first_with_counts, with_duplicate_key
from rowgauge.operators.scoring import score_records
from rowgauge.rules import RuleSet
from rowgauge.sources.keyed_tables import KeyedTable
from rowgauge.sources.output import OutputFolder
from rowgauge.streaming.runtime import deduplicate_by_id, publish_batches, start


def start_clean_and_score(
    updates: DataFrame, rules: RuleSet, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Deduplicate, clean, flag and score the edits in a change feed, then append them. Deletions are skipped."""
    edits_df = deduplicate_by_id(
        updates.filter(~F.col("is_deleted")).drop("is_deleted"), "update_id"
    )
    scored_df = score_records(clean_rows(edits_df, rules), rules).drop(
        *rules.duplicate_key.names
    )
    writer = scored_df.writeStream.format("parquet").option("path", _edits_path(output))
    return start(writer, output.spark, output.root, every)


def cleaned_edits(output: OutputFolder) -> DataFrame:
    """Read the rows that :func:`start_clean_and_score` has written so far."""
    return output.spark.read.parquet(_edits_path(output))


def start_first_occurrences(
    records: DataFrame, rules: RuleSet, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of the first row per duplicate key, even if that row arrives after its duplicates."""
    key_cols = rules.duplicate_key.names
    changes_df = (
        keep_first_with_counts(with_duplicate_key(records, rules), rules)
        .withColumn("_key", F.struct(*key_cols))
        .drop(*key_cols)
    )
    table = _survivors_table(output)
    return publish_batches(
        changes_df,
        output,
        lambda batch_df, commit: table.add(commit, batch_df),
        "update",
        every,
    )


def first_occurrences(output: OutputFolder) -> DataFrame:
    """Read the current deduplicated rows from :func:`start_first_occurrences`, with their ``copies_dropped`` counts."""
    return _survivors_table(output).read().drop("_key")


def _edits_path(output: OutputFolder) -> str:
    return f"{output.root}/cleaned_edits"


def _survivors_table(output: OutputFolder) -> KeyedTable:
    return KeyedTable(output, "survivors", ["_key"], bucketed=False)
