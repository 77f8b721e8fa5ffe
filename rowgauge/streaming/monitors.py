"""Monitors for the deal change feed: quality metrics per day and per owner, and alerts on score drops.

Scores are summed as integer tenths, so results do not depend on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowgauge.functions.fields import Fields
from rowgauge.functions.numbers import count_true, to_tenths
from rowgauge.functions.text import is_blank, null_to_empty, strip
from rowgauge.operators.profiling import is_standard
from rowgauge.operators.scoring import (
    LOW_SCORE_THRESHOLD,
    SCORE_COLUMN,
    band_index,
    score_records,
)
from rowgauge.rules import RuleSet
from rowgauge.scale.joins import union_all
from rowgauge.scale.ordering import with_previous_row
from rowgauge.scale.scratch import materialize
from rowgauge.sources.keyed_tables import KeyedLog, KeyedTable
from rowgauge.sources.output import Commit, OutputFolder
from rowgauge.streaming.runtime import deduplicate_by_id, publish_batches

LATE_AFTER_HOURS = 24

DAYS = "daily_quality"
OWNERS = "owner_quality"
EDITS = "edits"


def start_daily_quality(
    updates: DataFrame, rules: RuleSet, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain quality metrics per edit date. A late-arriving edit updates the row for the day it was made."""
    scored_df = score_records(updates.filter(~F.col("is_deleted")), rules)
    fields = Fields(scored_df)
    scored_df, standard_checks = is_standard(scored_df, rules, rules.category_fields)
    flags = {
        "late_updates": F.col("synced_at")
        > F.col("changed_at") + F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS)),
        "incomplete": count_true(map(fields.is_blank, rules.critical_fields)) > 0,
        "nonstandard": count_true(
            F.isnotnull(fields[name]) & ~is_allowed
            for name, is_allowed in standard_checks.items()
        )
        > 0,
    }
    edit_date = F.col("changed_at").cast("date").alias("changed_on")
    edits_df = scored_df.select(
        "update_id",
        edit_date,
        SCORE_COLUMN,
        *(flag.alias(name) for name, flag in flags.items()),
    )
    daily_df = (
        deduplicate_by_id(edits_df, "update_id")
        .groupBy("changed_on")
        .agg(
            F.count("*").alias("updates"),
            *(F.count_if(name).alias(name) for name in flags),
            (F.avg(to_tenths(F.col(SCORE_COLUMN))) / 10).alias("mean_score"),
        )
    )
    return publish_batches(
        daily_df,
        output,
        lambda batch_df, commit: commit.replace(DAYS, batch_df),
        "complete",
        every,
    )


def daily_quality(output: OutputFolder) -> DataFrame:
    """Read the current output of :func:`start_daily_quality`."""
    return output.read(DAYS)


def start_owner_quality(
    updates: DataFrame, rules: RuleSet, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain quality metrics per owner, based on the latest version of each deal.

    A newer version is added to its owner's totals, and the version it replaces is retracted from the previous owner's.
    """
    deals_table = KeyedTable(output, "current_deals", ["deal_id"])
    version = F.struct(
        "changed_at",
        "update_id",
        "is_deleted",
        null_to_empty(strip("deal_owner")).alias("owner"),
        SCORE_COLUMN,
    )

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        changes_df = materialize(
            batch_df.groupBy("deal_id").agg(F.max("version").alias("version"))
        )
        partial_totals = []
        if deals_table.exists():
            stored_df = deals_table.lookup(
                changes_df.select("deal_id")
            ).withColumnRenamed("version", "replaced")
            joined_df = changes_df.join(stored_df, "deal_id", "left")
            changes_df = materialize(
                joined_df.filter(
                    F.isnull("replaced") | (F.col("version") > F.col("replaced"))
                )
            )
            partial_totals = [
                output.read(OWNERS),
                _owner_deltas(changes_df.select("replaced.*"), -1),
            ]
        deals_table.add(commit, changes_df.select("deal_id", "version"))
        commit.replace(
            OWNERS,
            _owner_totals(
                union_all(
                    [*partial_totals, _owner_deltas(changes_df.select("version.*"), 1)]
                )
            ),
        )

    versions_df = _score_deal_updates(updates, rules).select(
        "deal_id", version.alias("version")
    )
    return publish_batches(versions_df, output, write_batch, every=every)


def owner_quality(output: OutputFolder) -> DataFrame:
    """Read the current output of :func:`start_owner_quality`."""
    return output.read(OWNERS).drop("tenths")


def start_score_drops(
    updates: DataFrame, rules: RuleSet, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of edits that move a deal into a lower score band than the previous edit.

    A late-arriving edit is placed in the deal's history by event time, which can raise or retract the alert on
    the next edit.
    """
    edit_log = KeyedLog(output, EDITS, ["deal_id"])

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        edits_df = batch_df.distinct().withColumn("is_new", F.lit(True))
        if edit_log.exists():
            edits_df = _union_adjacent_edits(materialize(edits_df), edit_log)
        ordered_df = with_previous_row(
            edits_df, ["deal_id"], ["changed_at", "update_id"]
        )
        edit_log.add(commit, ordered_df.filter("is_new").select(batch_df.columns))
        is_drop = band_index(F.col(SCORE_COLUMN)) < band_index(
            F.col("previous")[SCORE_COLUMN]
        )
        # Record a new edit only if it is a drop. Re-evaluate a stored edit if its predecessor is new.
        alerts_df = ordered_df.filter(
            F.when(F.col("is_new"), is_drop).otherwise(F.col("previous.is_new"))
        ).select(
            "update_id",
            "deal_id",
            F.col("previous.update_id").alias("previous_update_id"),
            F.col("previous")[SCORE_COLUMN].alias("score_before"),
            F.col(SCORE_COLUMN).alias("score_after"),
            is_drop.alias("is_drop"),
        )
        _alerts_table(output).add(commit, alerts_df)

    edits_df = _score_deal_updates(updates.filter(~F.col("is_deleted")), rules)
    return publish_batches(
        edits_df.select("deal_id", "changed_at", "update_id", SCORE_COLUMN),
        output,
        write_batch,
        every=every,
    )


def score_drops(output: OutputFolder) -> DataFrame:
    """Read the active alerts from :func:`start_score_drops`."""
    return _alerts_table(output).read().filter("is_drop").drop("is_drop")


def _alerts_table(output: OutputFolder) -> KeyedTable:
    return KeyedTable(output, "alerts", ["update_id"], bucketed=False)


def _union_adjacent_edits(incoming_df: DataFrame, edit_log: KeyedLog) -> DataFrame:
    """Union incoming edits with stored edits that may be adjacent to them. Replayed edits are not marked as new.

    Only the last stored edit before a deal's earliest incoming edit matters, so little data is
    shuffled regardless of how long the deal's history is.
    """
    earliest_df = incoming_df.groupBy("deal_id").agg(F.min("changed_at").alias("since"))
    history_df = edit_log.lookup(materialize(earliest_df)).withColumn(
        "is_new", F.lit(False)
    )
    group_key = F.when(F.col("changed_at") < F.col("since"), None).otherwise(
        F.col("update_id")
    )
    return (
        union_all([history_df, incoming_df])
        .groupBy("deal_id", group_key)
        .agg(
            F.max(F.struct("changed_at", "update_id", SCORE_COLUMN)).alias("edit"),
            F.every("is_new").alias("is_new"),
        )
        .select("deal_id", "edit.*", "is_new")
    )


def _score_deal_updates(updates: DataFrame, rules: RuleSet) -> DataFrame:
    return score_records(updates.filter(~is_blank("deal_id")), rules).withColumn(
        "deal_id", strip("deal_id")
    )


def _owner_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
    """Return each version's contribution to its owner's totals. A ``sign`` of -1 retracts it."""
    score = F.col(SCORE_COLUMN)
    return versions_df.filter(~F.col("is_deleted")).select(
        "owner",
        F.lit(sign).alias("deals"),
        F.when(score < LOW_SCORE_THRESHOLD, sign).otherwise(0).alias("low_deals"),
        (to_tenths(score).cast("long") * sign).alias("tenths"),
    )


def _owner_totals(partial_totals_df: DataFrame) -> DataFrame:
    totals_df = partial_totals_df.groupBy("owner").agg(
        *(F.sum(name).alias(name) for name in ("deals", "low_deals", "tenths"))
    )
    return totals_df.filter(F.col("deals") > 0).withColumn(
        "mean_score", F.try_divide("tenths", "deals") / 10
    )
