"""Test CSV and JSON I/O, input loading and output publishing. Malformed inputs are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date
from itertools import accumulate
from math import inf, nan
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowgauge.functions.csv_cells import MISSING_TOKENS
from rowgauge.operators.reports import profile_report
from rowgauge.presets.deals import DEAL_SCHEMA
from rowgauge.sources.csv_files import MalformedCsvError, load_csv, read_csv, write_csv
from rowgauge.sources.inputs import open_exports, open_input
from rowgauge.sources.json_files import read_report, write_json
from rowgauge.sources.output import CSV, JSON, PARQUET, OutputFolder
from rowgauge.sources.storage import Folder
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.rows import deals, table, collect_sorted


def _read_part_files(folder: str | Path) -> str:
    return "".join(
        path.read_text(encoding="utf-8") for path in sorted(Path(folder).glob("part-*"))
    )


def _landed(spark, folder):
    return open_exports(spark, str(folder), DEAL_SCHEMA).lines


@given(
    st.lists(
        st.text('a ,"\\\n\r\t#\x00é👍\ufeff', max_size=5), min_size=300, max_size=300
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    texts = [*texts, "x" * 100_000, '""', " N/A", *MISSING_TOKENS, None]
    df = table(
        spark,
        "first string, id int, last string",
        [(text, n, text) for n, text in enumerate(texts)],
    )
    path = str(tmp_path_factory.mktemp("csv") / "rows")
    write_csv(df, path)
    expected = [None if text in MISSING_TOKENS else text for text in texts]
    assert_same_rows(
        read_csv(spark, path, df.schema).collect(),
        [(text, n, text) for n, text in enumerate(expected)],
    )


def test_csv_round_trip_preserves_doubles(spark, tmp_path):
    amounts = [
        0.1 + 0.2,
        1e22,
        5e-324,
        -1.7976931348623157e308,
        100 / 14,
        inf,
        -inf,
        None,
    ]
    df = table(spark, "id int, amount double", enumerate([*amounts, nan]))
    write_csv(df, str(tmp_path / "rows"))
    assert sorted(read_csv(spark, str(tmp_path / "rows"), df.schema).collect()) == list(
        enumerate([*amounts, None])
    )


def test_write_csv_uses_header_iso_dates_doubled_quotes_and_empty_nulls(
    spark, tmp_path
):
    df = table(
        spark,
        "name string, day date, amount double",
        [(' say "hi", ', date(2024, 3, 5), None)],
    )
    write_csv(df.coalesce(1), str(tmp_path / "rows"))
    assert (
        _read_part_files(tmp_path / "rows")
        == 'name,day,amount\n" say ""hi"", ",2024-03-05,\n'
    )


def test_write_csv_uses_lossless_decimal_notation(spark, tmp_path):
    rng = random.Random(9)
    expected = [
        "45123000.0",
        "-10000000.5",
        "1200000000000000000000.0",
        "123456789.10000001",
        "0.25",
    ]
    amounts = [
        *map(float, expected),
        *(rng.uniform(-1, 1) * 10.0 ** rng.randrange(30) for _ in range(2_000)),
    ]
    df = table(spark, "amount double", [(amount,) for amount in amounts]).coalesce(1)
    write_csv(df, str(tmp_path / "rows"))
    assert _read_part_files(tmp_path / "rows").split()[1:6] == expected
    assert collect_sorted(
        read_csv(spark, str(tmp_path / "rows"), df.schema), "amount"
    ) == sorted(amounts)


def test_write_csv_uses_shortest_round_trip_representation(spark, tmp_path):
    rng = random.Random(3)
    amounts = [
        0.0,
        0.0001,
        -0.00025,
        0.001,
        1e16 - 2,
        *(2.0**power for power in range(-13, 54)),
    ]
    amounts += [
        float(f"{rng.uniform(1, 9):.{rng.randrange(17)}f}e{rng.randrange(-4, 16)}")
        for _ in range(20_000)
    ]
    write_csv(
        table(spark, "amount double", [(amount,) for amount in amounts]).coalesce(1),
        str(tmp_path / "rows"),
    )
    written = _read_part_files(tmp_path / "rows").split()[1:]
    assert [(float(text), len(text)) for text in written] == [
        (amount, len(repr(amount))) for amount in amounts
    ]
    assert written[:4] == ["0.0", "0.0001", "-0.00025", "0.001"] and "E" not in "".join(
        written
    )


def test_load_csv_infers_schema_from_all_values(spark, tmp_path):
    lines = [
        "name,count,gappy,mixed,none,code",
        "  padded ,1,N/A,1,,007",
        '"a\nb",-2,3,TBD,null,008',
    ]
    content = "\r\n".join([*lines, ' N/A ,3,4,2,"",009', ""])
    (tmp_path / "in.csv").write_text("\ufeff" + content, encoding="utf-8", newline="")
    loaded_df = load_csv(spark, str(tmp_path / "in.csv"), "code string, absent double")
    assert loaded_df.schema.simpleString() == (
        "struct<row_id:bigint,name:string,count:bigint,gappy:double,mixed:string,none:double,code:string>"
    )
    assert sorted(loaded_df.collect()) == [
        (1, "  padded ", 1, None, "1", None, "007"),
        (2, "a\nb", -2, 3.0, "TBD", None, "008"),
        (3, " N/A ", 3, 4.0, "2", None, "009"),
    ]


def test_row_ids_follow_file_order_across_files_and_splits(spark, configure, tmp_path):
    for name, numbers in {
        "a": range(1, 11),
        "b": range(11, 3_001),
        "c": range(0),
        "d": range(3_001, 3_501),
    }.items():
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{line}\n" for line in ["number", *numbers])
        )
    configure("spark.sql.files.maxPartitionBytes", "2000")
    loaded_df = load_csv(spark, str(tmp_path))
    assert sorted(loaded_df.collect()) == [
        (number, number) for number in range(1, 3_501)
    ]


def test_files_with_different_headers_are_unioned_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x,X,y,\n1,2,3,4,5\n")
    loaded_df = load_csv(spark, str(tmp_path), "x int")
    assert loaded_df.columns == ["row_id", "x", "y", "X2", "y3", "_c4"]
    assert sorted(loaded_df.collect()) == [
        (1, 1, 2, None, None, None),
        (2, 2, 1, 3, 4, 5),
    ]
    (tmp_path / "c.csv").write_text('"x\n1\n')
    with pytest.raises(MalformedCsvError, match="no readable header"):
        load_csv(spark, str(tmp_path / "c.csv"))


def test_ingestion_reassembles_multiline_records_across_splits(
    spark, configure, as_if_large, tmp_path
):
    rng, expected = random.Random(6), []
    cells = [
        "",
        "a",
        'b"',
        '""',
        '"c,d"',
        '"\n"',
        '"e\n\n""f"",\ng"',
        '"\n,"',
        '",""\r\n"""',
    ]
    for file_id, line_ending in [(7, "\n"), (20260409, "\r\n")]:
        records = [",".join(rng.choices(cells, k=3)) for _ in range(500)]
        (tmp_path / f"deals {file_id}.csv").write_text(
            line_ending.join(records), newline=""
        )
        start_lines = accumulate(
            (record.count("\n") + 1 for record in records), initial=1
        )
        expected += [
            (file_id, start_line, record)
            for start_line, record in zip(start_lines, records)
        ]
    configure("spark.sql.files.maxPartitionBytes", "1500")
    assert_same_rows(_landed(spark, tmp_path).collect(), expected)


def test_ingestion_preserves_records_adjacent_to_unclosed_quote(spark, tmp_path):
    lines = ["x,y", '1,"cut', "2,b", '3,"c"', '4,"cut', "5,e"]
    (tmp_path / "2026-04-09.csv").write_text("\n".join(lines))
    ingested_df = _landed(spark, tmp_path)
    assert sorted(ingested_df.collect()) == [
        (20260409, *line) for line in enumerate(lines, 1)
    ]
    (tmp_path / "copy of 2026-04-09.csv").write_text("x,y")
    assert collect_sorted(
        _landed(spark, tmp_path).groupBy("file_id").count(), "count"
    ) == [1, 6]


def test_ingestion_matches_sequential_parser_on_valid_and_malformed_quotes(
    spark, configure, tmp_path
):
    rng = random.Random(8)
    lines = ["".join(rng.choices('",a', k=rng.randrange(6))) for _ in range(1_500)]
    (tmp_path / "1.csv").write_text("".join(f"{line}\n" for line in lines))
    configure("spark.sql.files.maxPartitionBytes", "300")
    ingested_df = _landed(spark, tmp_path).drop("file_id")
    assert sorted(ingested_df.collect()) == brute_force.parse_csv_records(lines)


def test_long_multiline_field_after_truncated_record_loads_intact_in_parallel(
    spark, configure, tmp_path
):
    note = "\n".join(f"D-{number},looks like a deal" for number in range(20_000))
    (tmp_path / "in.csv").write_text(
        f'deal_id,notes\nD-1,"cut\nD-2,"{note}"\n\nD-3,a,b\nD-4,last\n'
    )
    configure("spark.sql.files.maxPartitionBytes", "40000")
    quarantined_dfs = []
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("long note", "")
    loaded_df = load_csv(
        spark, str(tmp_path / "in.csv"), quarantine=quarantined_dfs.append
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(loaded_df.collect()) == [(2, "D-2", note), (5, "D-4", "last")]
    expected = [
        (2, "BAD_QUOTING", 'D-1,"cut'),
        (20_003, "TOO_FEW_CELLS", ""),
        (20_004, "TOO_MANY_CELLS", "D-3,a,b"),
    ]
    assert (
        collect_sorted(*quarantined_dfs, "line_no", "reason", "record_text") == expected
    )
    (read_stage_id,) = tracker.getJobInfo(
        min(tracker.getJobIdsForGroup("long note"))
    ).stageIds
    assert tracker.getStageInfo(read_stage_id).numTasks > 10


def test_malformed_records_raise_without_quarantine(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'id,name,revenue\nD-1,Acme, Inc.,5000000\nD-3,"cut,1\nD-4,b,2\n'
    )
    with pytest.raises(
        MalformedCsvError,
        match="2 records are malformed, first TOO_MANY_CELLS in line 2",
    ):
        load_csv(spark, str(tmp_path))
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(
            spark,
            str(tmp_path),
            table(spark, "id string, name string, revenue double", []).schema,
        ).collect()


def test_unnumbered_export_has_stable_file_id_and_sorts_first(spark, tmp_path):
    (tmp_path / "all_deals_raw.csv").write_text("x")
    (unnumbered_file_id,) = collect_sorted(_landed(spark, tmp_path), "file_id")
    (tmp_path / "0.csv").write_text("x")
    assert collect_sorted(_landed(spark, tmp_path), "file_id") == [
        unnumbered_file_id,
        0,
    ]


def test_open_input_assigns_missing_row_ids_in_storage_order(spark, tmp_path):
    df = table(
        spark, "name string, kind string", [("z", "a"), ("y", "a"), ("x", "b")]
    ).coalesce(1)
    df.createOrReplaceTempView("unnumbered_rows")
    df.write.partitionBy("kind").parquet(str(tmp_path / "parquet"))
    df.write.partitionBy("kind").csv(str(tmp_path / "csv"), header=True)
    for source in ["unnumbered_rows", str(tmp_path / "parquet"), str(tmp_path / "csv")]:
        assert sorted(open_input(spark, source).collect()) == [
            (1, "z", "a"),
            (2, "y", "a"),
            (3, "x", "b"),
        ]


def test_open_input_supports_table_parquet_and_csv(spark, tmp_path):
    df = table(spark, "row_id long, kind string", [(5, "a"), (9, "b")])
    df.createOrReplaceTempView("some_rows")
    df.write.partitionBy("kind").parquet(str(tmp_path / "parted"))
    write_csv(df, str(tmp_path / "csv"))
    for source in ["some_rows", str(tmp_path / "parted"), str(tmp_path / "csv")]:
        assert sorted(open_input(spark, source).collect()) == [(5, "a"), (9, "b")]
    with pytest.raises(FileNotFoundError):
        open_input(spark, str(tmp_path / "nothing"))


def test_report_round_trips_through_compact_and_indented_json(spark, rules, tmp_path):
    report_df = profile_report(deals(spark, {}, {"industry": 'h"c\n'}), rules)
    write_json(report_df, str(tmp_path / "report"))
    document = json.loads(_read_part_files(tmp_path / "report"))
    assert list(document) == [
        "summary",
        "scorecard",
        "completeness",
        "consistency",
        "accuracy",
        "uniqueness",
    ]
    assert tuple(document["completeness"]) == rules.scored_fields
    assert "unique_values" not in document["consistency"]["source"]
    (tmp_path / "indented.json").write_text(json.dumps(document, indent=2))
    for name in ["report", "indented.json"]:
        assert (
            read_report(spark, str(tmp_path / name)).drop("summary").collect()
            == report_df.drop("summary").collect()
        )


def test_table_contains_latest_overwrite_and_subsequent_appends(spark, output):
    for write_mode, numbers in [("append", [1]), ("replace", [2]), ("append", [3, 4])]:
        with output.commit(f"{numbers}") as commit:
            getattr(commit, write_mode)(
                "numbers", table(spark, "n int", [(n,) for n in numbers])
            )
    reopened = OutputFolder(spark, output.root)
    assert collect_sorted(reopened.read("numbers"), "n") == [2, 3, 4]
    assert (reopened.tables(), reopened.tag("numbers")) == (["numbers"], "[3, 4]")
    assert collect_sorted(spark.read.parquet(*reopened.superseded()), "n") == [1]


def test_output_folder_reads_only_latest_commit(spark, output, monkeypatch):
    output.publish("numbers", spark.range(2))
    original_read, files_read = Folder.read, []
    monkeypatch.setattr(
        Folder,
        "read",
        lambda folder, name: files_read.append(name) or original_read(folder, name),
    )
    for version in range(1, 20):
        with output.commit():
            pass
        files_read.clear()
        assert OutputFolder(spark, output.root).tables() == ["numbers"]
        assert files_read == [f"{version:010d}.json"]


@pytest.mark.parametrize("file_format", [PARQUET, CSV, JSON])
def test_catalog_table_reflects_latest_run(spark, tmp_path, file_format):
    schema = "id long, note string, amount double, day date"
    table_name = f"latest_{file_format}"
    for run_number in (1, 2):
        rows = [
            (run_number, ' a "b",\nc\\', 45_123_000.5, date(2024, 3, 5)),
            (9, None, None, None),
        ]
        output = OutputFolder(spark, str(tmp_path / "it's out"), "default")
        output.publish(table_name, table(spark, schema, rows), file_format)
        assert sorted(spark.newSession().table(table_name).collect()) == rows


def test_failed_write_aborts_entire_commit(spark, output):
    with output.commit() as commit:
        commit.replace("good", spark.range(1))
    with pytest.raises(Exception, match="made-up failure"), output.commit() as commit:
        commit.replace("good", spark.range(5)).result()
        commit.replace(
            "bad",
            spark.range(1).selectExpr("string(raise_error('made-up failure')) AS text"),
            CSV,
        )
    assert (output.tables(), output.read("good").count()) == (["good"], 1)
    with pytest.raises(FileNotFoundError):
        output.read("bad")
