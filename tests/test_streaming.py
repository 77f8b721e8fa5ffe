"""Test streaming jobs with late and duplicate rows, restarts and mid-batch failures."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rowgauge.presets.deals import TABLE_SCHEMAS
from rowgauge.rules import TableLookup
from rowgauge.streaming import cleaning, monitors, runtime, scorecard
from rowgauge.streaming.replay import replay
from tests.rows import (
    HEADER,
    arrow_table,
    deal,
    export,
    record,
    table,
    update,
    collect_sorted,
)
from tests.stopping import stopping_at_commit

# Overrides that lower a valid deal's quality score by 15 and 30 points, respectively.
INVALID_EMAIL_FIELDS = {"contact_email": "none"}
LOW_QUALITY_FIELDS = {"contact_email": "none", "date_reviewed": "2020-01-01"}


class StreamingJobRunner:
    """Run a streaming job on an input directory, restarting it after each new file."""

    def __init__(self, start, kind, rules, output):
        self._start = start
        self._kind = kind
        self._rules = rules
        self._output = output
        self._inbox = Path(output.root).with_name("inbox")
        self._inbox.mkdir()

    def deliver(self, *rows):
        pq.write_table(
            arrow_table(self._kind, rows),
            self._inbox / f"{len(list(self._inbox.iterdir()))}.parquet",
        )
        self.run()

    def run(self):
        stream_df = self._output.spark.readStream.schema(
            TABLE_SCHEMAS[self._kind]
        ).parquet(str(self._inbox))
        self._start(stream_df, self._rules, self._output).awaitTermination()


def test_updates_are_written_exactly_once_on_batch_retry(rules, output):
    job = StreamingJobRunner(
        cleaning.start_clean_and_score, "deal_updates", rules, output
    )
    job.deliver(
        update(1, 0, industry=" hc"),
        update(1, 0, industry=" hc"),
        update(2, 0, is_deleted=True),
    )
    job.deliver(update(1, 0, industry=" hc"), update(3, -900, **INVALID_EMAIL_FIELDS))
    for commit_marker in Path(output.root, "_checkpoint", "commits").glob("*1*"):
        commit_marker.unlink()
    job.run()
    written_rows = collect_sorted(
        cleaning.cleaned_edits(output), "update_id", "industry", "quality_score"
    )
    assert written_rows == [(1, "Healthcare", 100.0), (3, "Healthcare", 85.0)]


def test_processing_time_job_stays_active_and_joins_large_alias_table(
    spark, rules, output, tmp_path
):
    join_rules = replace(
        rules, aliases=TableLookup(rules.aliases.table(spark), max_inline=3)
    )
    (tmp_path / "inbox").mkdir()
    stream_df = spark.readStream.schema(TABLE_SCHEMAS["deal_updates"]).parquet(
        str(tmp_path / "inbox")
    )
    query = cleaning.start_clean_and_score(
        stream_df, join_rules, output, every="200 milliseconds"
    )
    try:
        table(spark, "deal_updates", [update(1, 0, source="broker")]).write.parquet(
            str(tmp_path / "inbox"), "append"
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted(cleaning.cleaned_edits(output), "update_id", "source") == [
        (1, "Intermediary")
    ]


@pytest.mark.parametrize("published", [False, True])
def test_deduplication_keeps_lowest_row_id_without_double_counting(
    rules, output, published
):
    job = StreamingJobRunner(
        cleaning.start_first_occurrences, "crm_deals", rules, output
    )
    job.deliver(deal(5), deal(6, date_sourced=None))
    with stopping_at_commit(1, published=published):
        job.deliver(deal(2, company_name="ACME "), deal(7, date_sourced=None))
    job.run()
    job.deliver(deal(9))
    deduplicated_rows = collect_sorted(
        cleaning.first_occurrences(output), "row_id", "company_name", "copies_dropped"
    )
    assert deduplicated_rows == [(2, "ACME ", 2), (6, "Acme", 1)]


def test_late_update_corrects_metrics_for_its_event_date(rules, output):
    job = StreamingJobRunner(
        monitors.start_daily_quality, "deal_updates", rules, output
    )
    job.deliver(update(1, 0.5, 1.5), update(2, 40))
    with stopping_at_commit(1):
        job.deliver(update(3, 0.1, 41, **INVALID_EMAIL_FIELDS), update(1, 0.5, 1.5))
    assert collect_sorted(monitors.daily_quality(output), "updates") == [1, 1]
    job.run()
    metrics = collect_sorted(
        monitors.daily_quality(output),
        "changed_on",
        "updates",
        "late_updates",
        "mean_score",
    )
    assert metrics == [(date(2026, 1, 1), 2, 1, 92.5), (date(2026, 2, 10), 1, 0, 100.0)]


def test_owner_quality_retracts_reassigned_and_deleted_deals(
    rules, output, as_if_large
):
    job = StreamingJobRunner(
        monitors.start_owner_quality, "deal_updates", rules, output
    )
    job.deliver(
        update(1, 1, deal_id="A", deal_owner="X", **LOW_QUALITY_FIELDS),
        update(2, 1, deal_id="B", deal_owner="X"),
    )
    assert monitors.owner_quality(output).collect() == [("X", 2, 1, 85.0)]
    with stopping_at_commit(1, published=True):
        job.deliver(
            update(3, 5, deal_id=" A", deal_owner="Y ", **INVALID_EMAIL_FIELDS),
            update(4, 5, deal_id="B", is_deleted=True),
        )
    job.run()
    job.deliver(
        update(5, 2, 9, deal_id="B", deal_owner="X"),
        update(3, 5, deal_id=" A", deal_owner="Y ", **INVALID_EMAIL_FIELDS),
    )
    assert monitors.owner_quality(output).collect() == [("Y", 1, 0, 85.0)]


def test_late_update_emits_new_alert_and_retracts_stale_alert(
    rules, output, as_if_large
):
    job = StreamingJobRunner(monitors.start_score_drops, "deal_updates", rules, output)
    job.deliver(update(1, 1), update(2, 3, **INVALID_EMAIL_FIELDS))
    assert monitors.score_drops(output).collect() == [(2, "D-1", 1, 100.0, 85.0)]
    with stopping_at_commit(1):
        job.deliver(
            update(3, 2, 9, **LOW_QUALITY_FIELDS), update(2, 3, **INVALID_EMAIL_FIELDS)
        )
    job.run()
    assert monitors.score_drops(output).collect() == [(3, "D-1", 1, 100.0, 70.0)]
    job.deliver(update(4, 20, **LOW_QUALITY_FIELDS))
    assert collect_sorted(
        monitors.score_drops(output), "update_id", "previous_update_id"
    ) == [(3, 1), (4, 2)]


def test_scorecard_counts_duplicates_across_files_and_preserves_history(
    rules, output, as_if_large
):
    job = StreamingJobRunner(
        scorecard.start_running_scorecard, "export_lines", rules, output
    )
    job.deliver(*export(1, HEADER, "short"))
    with stopping_at_commit(1, published=True):
        job.deliver(*export(2, HEADER, record(), record(company_name="Other")))
    job.run()
    job.deliver(
        *export(3, HEADER, record(), record(company_name="Third")),
        *export(5, HEADER, record()),
    )
    expected = [(2, 2, 100.0), (3, 4, 50.0), (5, 5, 40.0)]
    assert (
        collect_sorted(
            scorecard.scorecard_history(output),
            "file_id",
            "total_records",
            "uniqueness",
        )
        == expected
    )
    assert collect_sorted(output.read("quarantine"), "file_id", "reason") == [
        (1, "TOO_FEW_CELLS")
    ]
    with pytest.raises(Exception, match="export file 4 arrived after file 5"):
        job.deliver(*export(4, HEADER, record()))


@pytest.mark.parametrize(
    ("rows", "files", "batches"), [(90, 1, 3), (90, 6, 3), (0, 1, 1)]
)
def test_replay_emits_each_row_exactly_once_across_micro_batches(
    spark, output, tmp_path, rows, files, batches
):
    spark.range(0, rows, numPartitions=files).write.parquet(str(tmp_path / "stored"))
    stream_df = replay(spark, str(tmp_path / "stored"), "id long", 3)
    runtime.publish_batches(
        stream_df, output, lambda df, commit: commit.append("ids", df)
    ).awaitTermination()
    assert collect_sorted(output.read("ids"), "id") == list(range(rows))
    assert len(output.paths("ids")) == batches
