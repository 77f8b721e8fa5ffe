"""Tests for literal path handling and content-based file digests. All data is synthetic."""

from __future__ import annotations

import bz2
import gzip
import random
from itertools import product

import pytest

from rowgauge.cli import main
from rowgauge.plans.appending import DONE_FILES, IncrementalTable
from rowgauge.plans.loading import run_csv_load
from rowgauge.presets.deals import DEAL_SCHEMA
from rowgauge.sources.csv_files import load_csv
from rowgauge.sources.exports import Exports
from rowgauge.sources.inputs import open_exports, open_input
from rowgauge.sources.output import CSV, JSON, PARQUET, OutputFolder
from rowgauge.sources.storage import Folder
from rowgauge.sources.text_files import IncompleteReadError, TextFiles
from tests.rows import (
    HEADER,
    make_csv,
    deals,
    export,
    record,
    table,
    collect_sorted,
    write_files,
)

SPECIAL_FILE_NAMES = [
    *(
        "deals[1].csv",
        "deals1.csv",
        "deals?.csv",
        "deals*.csv",
        "deals{1,2}.csv",
        "deals\\1.csv",
    ),
    *(
        "_late.csv",
        ".dot.csv",
        "_metadata.csv",
        "_kind=a.csv",
        "_old/deals.csv",
        "east/2026/deals.csv",
    ),
    *(
        "10:30.csv",
        "_10:30 [a].csv",
        "a+b %20 100%.csv",
        "_${user.name} #é👍.csv",
        " two\nlines ",
    ),
]


def _read_contents(source: TextFiles) -> dict[str, list[str]]:
    contents = {name: [] for name in collect_sorted(source.files, "file_name")}
    for name, line_no, line in collect_sorted(
        source.lines.join(source.files, "file_id"), "file_name", "line_no", "value"
    ):
        contents[name].append(line)
        assert line_no == len(contents[name])
    return contents


def test_reads_each_file_once_and_preserves_its_name(spark, tmp_path, as_if_large):
    lines = {
        name: ["header", f"file {number}"]
        for number, name in enumerate(SPECIAL_FILE_NAMES)
    }
    files = {name: "\n".join(content) for name, content in lines.items()}
    compressed = {
        "_a.csv.gz": gzip.compress(b"a\nb"),
        "b.csv.bz2": bz2.compress(b"c\n"),
        "none.gz": gzip.compress(b""),
    }
    write_files(tmp_path / "inx", {"look-alike.csv": "never read"})
    folder = write_files(
        tmp_path / "in[x]", files | compressed | {"empty.csv": "", "_empty.csv": ""}
    )
    decompressed = {
        "_a.csv.gz": ["a", "b"],
        "b.csv.bz2": ["c"],
        "none.gz": [],
        "empty.csv": [],
        "_empty.csv": [],
    }
    assert _read_contents(TextFiles(spark, folder)) == lines | decompressed


@pytest.mark.parametrize(
    "name",
    [
        "deals[1].csv",
        "deals*.csv",
        "deals\\1.csv",
        "_late.csv",
        "1:2[a].csv",
        "_SUCCESS",
    ],
)
def test_open_input_reads_only_the_literal_path(spark, tmp_path, name):
    write_files(
        tmp_path,
        dict.fromkeys(SPECIAL_FILE_NAMES, "which\nanother") | {name: "which\nthis one"},
    )
    assert open_input(spark, str(tmp_path / name)).collect() == [(1, "this one")]


def test_missing_path_raises_even_if_glob_match_exists(spark, output, tmp_path):
    write_files(tmp_path, {"deals1.csv": make_csv({})})
    with pytest.raises(FileNotFoundError):
        run_csv_load(str(tmp_path / "deals[1].csv"), DEAL_SCHEMA, output)


def test_parquet_inputs_and_output_folders_are_not_treated_as_globs(spark, tmp_path):
    for number, name in enumerate(["t[1]", "t1"]):
        spark.range(number, number + 1).write.parquet(str(tmp_path / name))
    input_df = open_input(spark, str(tmp_path / "t[1]"), position=None)
    for file_format in (PARQUET, CSV, JSON):
        assert OutputFolder(spark, str(tmp_path / "out[1]")).publish(
            "ids", input_df, file_format
        ).collect() == [(0,)]


def test_hidden_file_is_split_across_partitions(spark, configure, tmp_path):
    lines = [f"line {number}" for number in range(5_000)]
    configure("spark.sql.files.maxPartitionBytes", "4000")
    source = TextFiles(spark, write_files(tmp_path, {"_large.csv": "\n".join(lines)}))
    assert _read_contents(source) == {"_large.csv": lines}
    assert source.lines.select("offset").distinct().count() > 10


def test_reads_many_hidden_files_with_parallel_listing(spark, tmp_path):
    files = {f"_{number}.csv": f"n\n{number}" for number in range(80)}
    assert collect_sorted(load_csv(spark, write_files(tmp_path, files)), "n") == list(
        range(80)
    )


def test_metadata_and_incomplete_files_are_reported_as_skipped(spark, tmp_path, caplog):
    skipped_files = {
        ".DS_Store": "junk",
        "_SUCCESS": "",
        "_temporary/0/part.csv": "n\n2",
        "b.csv._COPYING_": "n\n3",
    }
    source = TextFiles(spark, write_files(tmp_path, {"a.csv": "n\n1"} | skipped_files))
    assert (list(source.ids), [file.name for file in source.skipped]) == (
        ["a.csv"],
        list(skipped_files),
    )
    assert "b.csv._COPYING_" in caplog.text and "_SUCCESS" not in caplog.text


@pytest.mark.parametrize(
    ("name", "later"), [("a.csv", "n\n1\n2"), ("_a.csv", "n\n1\n2"), ("a.csv", "")]
)
def test_file_modified_after_listing_raises(spark, tmp_path, monkeypatch, name, later):
    listing = list(
        Folder(spark, write_files(tmp_path, {name: "n\n1", "b.csv": "n"})).walk()
    )
    monkeypatch.setattr(Folder, "walk", lambda _: listing)
    write_files(tmp_path, {name: later})
    with pytest.raises(IncompleteReadError, match=name):
        TextFiles(spark, str(tmp_path))


def test_file_added_after_listing_is_not_read(spark, tmp_path, monkeypatch):
    listing = list(Folder(spark, write_files(tmp_path, {"a.csv": "n"})).walk())
    monkeypatch.setattr(Folder, "walk", lambda _: listing)
    source = TextFiles(spark, write_files(tmp_path, {"b.csv": "half a li"}))
    assert collect_sorted(source.lines, "value") == ["n"]


def test_partition_discovery_includes_hidden_files(spark, tmp_path):
    files = {
        "office=a%2Fb/year=2025/_1.csv": "n\n1",
        "office=__HIVE_DEFAULT_PARTITION__/n=9/2.csv": "n\n2",
    }
    loaded_df = load_csv(
        spark, write_files(tmp_path, files | {"top.csv": "n\n3"}), position=None
    )
    assert collect_sorted(loaded_df, *loaded_df.columns) == [
        (1, "a/b", 2025),
        (2, None, None),
        (3, None, None),
    ]


def test_digests_match_iff_files_are_byte_identical(spark, tmp_path):
    fragments = [b"", b"a", b"\n", b"\r\n", b"\xef\xbb\xbf", b"\xff", b"\xfe"]
    files = {
        f"{'_' * (n % 9 == 0)}{n}.csv": b"".join(parts)
        for n, parts in enumerate(product(fragments, repeat=3))
    }
    digests = dict(
        collect_sorted(
            TextFiles(spark, write_files(tmp_path, files)).with_digests(),
            "file_name",
            "digest",
        )
    )
    pairs = {(content, digests[name]) for name, content in files.items()}
    assert (
        len(pairs)
        == len(set(files.values()))
        == len(set(digests.values()))
        < len(files)
    )


def test_digest_depends_on_line_order_but_not_partitioning(spark, configure, tmp_path):
    lines = [f"line {number % 900}" for number in range(1_800)]
    shuffled = random.Random(1).sample(lines, len(lines))
    folder = write_files(
        tmp_path, {"a.csv": "\n".join(lines), "b.csv": "\n".join(shuffled)}
    )
    baseline = collect_sorted(TextFiles(spark, folder).with_digests(), "digest")
    configure("spark.sql.files.maxPartitionBytes", "1500")
    assert (
        collect_sorted(TextFiles(spark, folder).with_digests(), "digest") == baseline
        and len(set(baseline)) == 2
    )


def test_appends_new_export_with_reused_name_and_skips_replay(spark, output, tmp_path):
    table_path = str(tmp_path / "stored")
    export_path = tmp_path / "deals_raw.csv"
    deals(spark, {}).write.parquet(table_path)

    def append_export(*companies: str) -> None:
        export_path.write_text(
            make_csv(*({"company_name": name} for name in companies))
        )
        main(["append", table_path, str(export_path), output.root, "--snapshot"])

    append_export("Acme", "Mon")
    append_export("Tue", "Acme")
    paths_before_replay = output.paths("rows")
    append_export("Acme", "Mon")
    assert output.paths("rows") == paths_before_replay
    assert collect_sorted(output.read("current"), "row_id", "company_name") == [
        (1, "Acme"),
        (2, "Mon"),
        (3, "Tue"),
    ]
    assert collect_sorted(output.read(DONE_FILES), "file_name") == ["deals_raw.csv"] * 2


def test_reprocesses_file_that_grew_or_has_no_recorded_digest(spark, rules, output):
    incremental_table = IncrementalTable(output, rules)
    incremental_table.start(deals(spark, {}))
    with output.commit() as commit:
        commit.append(DONE_FILES, table(spark, "file_id long", [(1,)]))
    for companies in (["B"], ["B", "C"]):
        lines = export(1, HEADER, *(record(company_name=name) for name in companies))
        incremental_table.insert(
            Exports(table(spark, "export_lines", lines), DEAL_SCHEMA)
        )
    assert collect_sorted(incremental_table.read(), "company_name") == [
        "Acme",
        "B",
        "C",
    ]


def test_exports_without_unique_number_sort_first_by_name(spark, tmp_path):
    names = [
        "a/7.csv",
        "b/7.csv",
        "mon/deals.csv",
        "tue/deals.csv",
        "z 3.csv",
        "_y 20.csv",
    ]
    exports = open_exports(
        spark, write_files(tmp_path, dict.fromkeys(names, "x")), DEAL_SCHEMA
    )
    assert collect_sorted(exports.files, "file_id", "file_name") == list(
        zip([-4, -3, -2, -1, 3, 20], names)
    )
