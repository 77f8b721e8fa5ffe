"""Tests for the keyed tables that incremental jobs use to look up earlier batches: results, plans and compaction."""

from __future__ import annotations

import re

import pytest

from rowgauge.scale.scratch import materialize
from rowgauge.sources import keyed_tables
from rowgauge.sources.keyed_tables import KeyedLog, KeyedTable
from rowgauge.sources.output import MERGED_TOGETHER
from tests.comparing import assert_same_rows
from tests.plans import get_plan
from tests.rows import table, collect_sorted

SCHEMA = "key int, value int"
STORED_ROWS = [
    (None, 0),
    *((key, key) for key in range(1, 200)),
    *((-1, value) for value in range(100)),
]


@pytest.fixture
def log(spark, output, as_if_large, monkeypatch):
    """Return a log of two batches, each sized for six buckets, with one hot key holding a third of the rows."""
    monkeypatch.setattr(keyed_tables, "ROWS_PER_BUCKET", 50)
    log = KeyedLog(output, "log", ["key"])
    for _ in range(2):
        with output.commit() as commit:
            log.add(commit, table(spark, SCHEMA, STORED_ROWS))
    return log


@pytest.mark.parametrize("keys", [[None, -1, 7, 500], range(-1, 1_000, 2)])
def test_lookup_returns_all_matches_for_small_and_large_batches(spark, log, keys):
    matched_df = log.lookup(
        table(spark, "key int, note string", [(key, "asked") for key in keys])
    )
    assert_same_rows(
        matched_df.collect(),
        [(*row, "asked") for row in STORED_ROWS * 2 if row[0] in keys],
    )


def test_lookup_without_broadcast_does_not_shuffle_or_aggregate_stored_rows(
    spark, output, log
):
    plan = get_plan(
        log.lookup(
            materialize(table(spark, "key int", [(key,) for key in range(-1, 150)]))
        )
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs and not any(
        "value" in columns or "_key_hash" in columns for columns in shuffle_inputs
    )
    assert plan.count("Bucketed: true") == 2 and not re.search("Aggregate|Sort", plan)
    assert [
        output.read("log", [segment]).count() for segment in output.pieces("log")
    ] == [200, 100, 200, 100]
    assert not spark.catalog.listTables(pattern="rowgauge_*")


def test_compaction_preserves_rows(spark, output, monkeypatch):
    monkeypatch.setattr("rowgauge.sources.output.MERGED_TOGETHER", 2)
    keyed_table = KeyedTable(output, "latest", ["key"])
    for value, keys in enumerate([[1, 2, None], [2, 3], [3, None], [3]]):
        batch_df = table(spark, SCHEMA, [(key, value) for key in keys]).coalesce(1)
        with output.commit() as commit:
            keyed_table.add(commit, batch_df)
            commit.append("all", batch_df)
    assert collect_sorted(keyed_table.read(), "key", "value") == [
        (None, 2),
        (1, 0),
        (2, 1),
        (3, 3),
    ]
    assert collect_sorted(output.read("all"), "value") == [0, 0, 0, 1, 1, 2, 2, 3]
    assert len(output.paths("latest")) == len(output.paths("all")) == 2


def test_small_appends_do_not_rewrite_large_segment(spark, output):
    output.publish("ids", spark.range(0, 50_000, numPartitions=1))
    (large_segment_path,) = output.paths("ids")
    for i in range(20):
        with output.commit() as commit:
            commit.append("ids", spark.range(i, i + 1, numPartitions=1))
        assert (
            large_segment_path in output.paths("ids")
            and len(output.paths("ids")) <= 2 + MERGED_TOGETHER
        )
    assert output.read("ids").count() == 50_020
