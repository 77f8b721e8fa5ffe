"""Tests for content-based format detection and reading all Parquet files in a directory. All data is synthetic."""

from __future__ import annotations

import gzip
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowgauge.sources.inputs import open_input
from rowgauge.sources.parquet_files import (
    is_parquet_dataset,
    list_parquet,
    read_parquet,
)
from rowgauge.sources.storage import Folder
from tests.plans import get_plan
from tests.rows import collect_sorted, write_files


def parquet(*numbers: int) -> bytes:
    pq.write_table(pa.table({"n": numbers}), buffer := io.BytesIO())
    return buffer.getvalue()


@pytest.mark.parametrize(
    "name",
    ["000000_0", "deals.csv", "_late.parquet", ".dot", "d[1].parquet", "10:30.parquet"],
)
def test_reads_only_requested_parquet_file_regardless_of_name(spark, tmp_path, name):
    write_files(tmp_path, {"d1.parquet": parquet(0), name: parquet(7, 5)})
    assert collect_sorted(open_input(spark, str(tmp_path / name)), "row_id", "n") == [
        (1, 7),
        (2, 5),
    ]


@pytest.mark.parametrize(
    ("files", "is_parquet"),
    [
        ({"text.parquet": "n\n1\n2\n3\n4\n5\n6\n"}, False),
        ({"limits.csv": "PAR1,PAR2\n1,2\n"}, False),
        ({"short": "PAR1"}, False),
        ({"_late.csv": "company_name\nAcme\n", "_SUCCESS": ""}, False),
        ({"cut.parquet": parquet(1)[:-9]}, True),
        (
            {
                "_committed": "a note of the writer",
                "empty": "",
                "2026/000000_0": parquet(1),
            },
            True,
        ),
    ],
)
def test_detects_format_from_content(spark, tmp_path, files, is_parquet):
    assert is_parquet_dataset(Folder(spark, write_files(tmp_path, files))) == is_parquet


@pytest.mark.parametrize(
    "names",
    [
        ["a.parquet", "east/2026/b.parquet", "z.parquet"],
        [
            ".dot.parquet",
            "B.parquet",
            "_late.parquet",
            "a+b %20 [1].parquet",
            "east/_c",
            *(f"z{n}" for n in range(9)),
        ],
    ],
)
def test_reads_each_file_once_in_name_order(spark, tmp_path, names):
    data_dir = write_files(
        tmp_path, {name: parquet(2 * i + 1, 2 * i + 2) for i, name in enumerate(names)}
    )
    assert collect_sorted(open_input(spark, data_dir), "row_id", "n") == [
        (n, n) for n in range(1, 2 * len(names) + 1)
    ]


@pytest.mark.parametrize(
    ("other", "office"),
    [
        ("office=west/b", "west"),
        ("office=west/_late", "west"),
        ("old/office=west/b", "west"),
        ("top.parquet", None),
    ],
)
def test_partition_discovery_and_filter_pushdown_work_in_any_layout(
    spark, tmp_path, other, office
):
    df = read_parquet(
        spark,
        write_files(
            tmp_path, {"office=a%2Fb/a.parquet": parquet(1), other: parquet(2)}
        ),
    )
    assert collect_sorted(df, *df.columns) == [(1, "a/b"), (2, office)]
    plan = get_plan(df.filter("n > 1 AND office = 'west'"))
    assert "GreaterThan(n,1)" in plan and "PartitionFilters: [isnotnull(office" in plan


@pytest.mark.parametrize("name", ["b.parquet", "b/_late.parquet"])
def test_merges_schemas_across_files(spark, tmp_path, name):
    pq.write_table(pa.table({"owner": ["Kim"], "n": [2]}), buffer := io.BytesIO())
    data_dir = write_files(tmp_path, {"a.parquet": parquet(1), name: buffer.getvalue()})
    assert collect_sorted(open_input(spark, data_dir), "row_id", "n", "owner") == [
        (1, 1, None),
        (2, 2, "Kim"),
    ]


def test_skips_and_logs_metadata_and_temporary_files(spark, tmp_path, caplog):
    skipped = dict.fromkeys(
        ["_metadata", "_log/10.parquet", ".staging/a.parquet", "b.parquet._COPYING_"],
        parquet(0),
    )
    data_dir = write_files(
        tmp_path,
        {"_kind=a/a.parquet": parquet(1), "_committed": "a note of the writer"}
        | skipped,
    )
    assert read_parquet(spark, data_dir).collect() == [(1, "a")]
    assert all(name in caplog.text for name in [*skipped, "_committed"])


def test_reads_only_files_committed_to_streaming_sink_log(spark, tmp_path):
    stream_df = spark.readStream.schema("n long").parquet(
        write_files(tmp_path / "in", {"a.parquet": parquet(1)})
    )
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "state")
    )
    writer.start(str(tmp_path / "out")).awaitTermination()
    sink_dir = write_files(
        tmp_path / "out", {"part-of-a-failed-task.parquet": parquet(1)}
    )
    assert open_input(spark, sink_dir, position=None).collect() == [(1,)]
    committed, skipped = list_parquet(spark, sink_dir)
    assert len(committed) == 1 and "part-of-a-failed-task.parquet" in [
        file.name for file in skipped
    ]


def test_file_name_with_two_dots_is_not_parsed_as_table_name(spark, tmp_path):
    write_files(tmp_path, {"deals.csv.gz": gzip.compress(b"n\n7\n")})
    assert open_input(spark, str(tmp_path / "deals.csv.gz")).collect() == [(1, 7)]
    with pytest.raises(FileNotFoundError):
        open_input(spark, "no_such_deals.csv.gz")
