"""Streaming queries. Each replays a stored table in micro-batches and returns the job's final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowgauge.presets.deals import DEAL_FIELDS, DEAL_UPDATE_SCHEMA, STORED_DEAL_SCHEMA
from rowgauge.queries.data import (
    ALIASES,
    ALLOWED,
    NUM_BATCHES,
    create_output,
    read_rules,
    read_table,
    table_path,
)
from rowgauge.streaming import cleaning, monitors, scorecard
from rowgauge.streaming.replay import replay, replay_in_order


def stream_clean_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, flag and score each incoming deal edit, writing it exactly once."""
    rules = read_rules(spark, data_dir, ALLOWED, ALIASES)
    output = create_output(spark, "cleaned-edits")
    cleaning.start_clean_and_score(
        _replay_updates(spark, data_dir), rules, output
    ).awaitTermination()
    return cleaning.cleaned_edits(output).select(
        "update_id", *DEAL_FIELDS, *rules.flags, "quality_score"
    )


def stream_first_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain a deduplicated deal table from a stream of records."""
    rules = read_rules(spark, data_dir)
    output = create_output(spark, "first-occurrences")
    schema = StructType(
        [
            STORED_DEAL_SCHEMA[name]
            for name in ("row_id", "deal_id", *rules.duplicate_key.fields)
        ]
    )
    deals_df = replay(spark, table_path(data_dir, "crm_deals"), schema, NUM_BATCHES)
    cleaning.start_first_occurrences(deals_df, rules, output).awaitTermination()
    return cleaning.first_occurrences(output)


def stream_current_owner_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the quality of each owner's current deals from a stream of edits, reassignments and deletes."""
    rules = read_rules(spark, data_dir, ALLOWED)
    output = create_output(spark, "owner-quality")
    monitors.start_owner_quality(
        _replay_updates(spark, data_dir), rules, output
    ).awaitTermination()
    return monitors.owner_quality(output)


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deal edit quality by event date, including late-arriving edits."""
    rules = read_rules(spark, data_dir, ALLOWED)
    output = create_output(spark, "daily-quality")
    monitors.start_daily_quality(
        _replay_updates(spark, data_dir), rules, output
    ).awaitTermination()
    return monitors.daily_quality(output)


def stream_score_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each edit that moves a deal into a lower quality band."""
    rules = read_rules(spark, data_dir, ALLOWED)
    output = create_output(spark, "score-drops")
    monitors.start_score_drops(
        _replay_updates(spark, data_dir), rules, output
    ).awaitTermination()
    return monitors.score_drops(output)


def stream_running_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative scorecard after each export file is ingested."""
    rules = read_rules(spark, data_dir, ALLOWED)
    output = create_output(spark, "running-scorecard")
    for lines_df in replay_in_order(
        read_table(spark, data_dir, "export_lines"), "file_id", NUM_BATCHES
    ):
        scorecard.start_running_scorecard(lines_df, rules, output).awaitTermination()
    return scorecard.scorecard_history(output)


def _replay_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(
        spark, table_path(data_dir, "deal_updates"), DEAL_UPDATE_SCHEMA, NUM_BATCHES
    )
