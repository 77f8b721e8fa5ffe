"""Tests that outputs published at fixed paths are readable without Spark."""

from __future__ import annotations

from pathlib import Path

import pytest

from rowgauge.cli import main
from rowgauge.sources.output import CSV, JSON
from tests.published import read_csv_dir, read_json_dir
from tests.rows import make_csv, write_files


def _publish(output, *ids):
    df = output.spark.range(10).filter(f"id IN {(*ids, -1)}")
    with output.commit() as commit:
        commit.replace("rows", df, CSV)
        commit.replace("report", df, JSON)
        commit.append("history", df)


def _read_published_ids(output):
    rows = read_csv_dir(output.fixed_path("rows"))
    report = read_json_dir(output.fixed_path("report"))
    return sorted(int(row["id"]) for row in rows), sorted(row["id"] for row in report)


def test_commands_maintain_fixed_paths_and_views_once_enabled(spark, tmp_path):
    source = write_files(tmp_path / "in", {"deals.csv": make_csv({}, {})})
    root = str(tmp_path / "out")
    main(["publish", source, root, "--fixed-paths"])
    main(["compare", root, "--database", "fixed_audit"])
    assert [
        row["row_id"] for row in read_csv_dir(Path(root, "latest/cleaned_csv"))
    ] == ["1"]
    assert (
        len(read_csv_dir(Path(root, "latest/comparison")))
        == spark.table("fixed_audit.comparison").count()
        == 5
    )
