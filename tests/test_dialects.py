"""Tests for folders with mixed delimiters, encodings and decimal separators. All files are synthetic."""

from __future__ import annotations

import random

import pytest
from rowgauge.presets.deals import DEAL_SCHEMA, TABLE_SCHEMAS
from rowgauge.sources.csv_files import load_csv
from rowgauge.sources.dialects import DEFAULT_DIALECTS, DialectError, Dialects
from rowgauge.sources.export_files import ExportFiles
from rowgauge.sources.text_files import TextFiles
from rowgauge.streaming.inbox import Inbox
from tests import brute_force
from tests.rows import collect_sorted, write_files

SPREADSHEET_DIALECTS = Dialects(",;\t|", "cp1252", decimal_comma=True)

OFFICE_EXPORTS = {
    "berlin.csv": 'deal_id;company_name;revenue_usd\r\nD-1;Müller, Söhne €;1.234,5\r\nD-2;"A;\nB";7'.encode(
        "cp1252"
    ),
    "boston.csv": 'deal_id,company_name,revenue_usd\nD-3,"Café; Bar, Inc",1.234\n',
    "tokyo.csv": 'revenue_usd\tdeal_id\tcompany_name\n"2,5"\tD-4\t東京 5" disks, Ltd\n'.encode(
        "utf-8-sig"
    ),
    "empty.csv": "",
}


def test_mixed_quotes_and_delimiters_match_reference_parser(spark, configure, tmp_path):
    rng, files, expected = random.Random(3), {}, {}
    for file_id, (delimiter, encoding) in enumerate(
        [(";", "cp1251"), ("\t", "utf-8"), (",", "cp1251")]
    ):
        body = (
            "".join(rng.choices(f'"",;Ж{delimiter}', k=rng.randrange(7)))
            for _ in range(500)
        )
        lines = [f'"a,b,c;d;e"{delimiter}f', *body]
        files[f"{file_id}.csv"] = "".join(f"{line}\n" for line in lines).encode(
            encoding
        )
        for line_no, text in brute_force.parse_csv_records(lines, delimiter):
            expected[file_id, line_no] = brute_force.parse_csv_cells(text, delimiter)
    configure("spark.sql.files.maxPartitionBytes", "1000")
    records = (
        Dialects(",;\t", "cp1251")
        .records(TextFiles(spark, write_files(tmp_path, files)).lines)
        .collect()
    )
    assert len(records) == len(expected)
    assert {
        (file_id, line_no): brute_force.parse_csv_cells(text)
        for file_id, line_no, text in records
    } == expected


def test_malformed_records_are_quarantined_without_affecting_valid_records(
    spark, tmp_path
):
    header = "deal_id;company_name\n"
    files = {
        "1.csv": f"{header}D-1;Café\nD-2;Öl\n".encode() + b"D-3;Caf\xc3\n",
        "2.csv": header.encode() + b'D-4;Caf\xe9\nD-5;\x81\nD-6;"cut\nD-7\n',
        "3.csv": f"{header}D-8;Café".encode("utf-16"),
    }
    exports = ExportFiles(
        spark, write_files(tmp_path, files), DEAL_SCHEMA, SPREADSHEET_DIALECTS
    )
    assert collect_sorted(exports.loaded(), "deal_id", "company_name") == [
        ("D-1", "Café"),
        ("D-2", "Öl"),
        ("D-4", "Café"),
    ]
    assert collect_sorted(exports.rejected(), "file_id", "line_no", "reason") == [
        (1, 4, "BAD_ENCODING"),
        (2, 3, "BAD_ENCODING"),
        (2, 4, "BAD_QUOTING"),
        (2, 5, "TOO_FEW_CELLS"),
        (3, 2, "BAD_ENCODING"),
    ]


def test_decimal_commas_are_converted_only_in_numeric_cells(spark, tmp_path):
    conversions = {
        "-0,5": "-0.5",
        "12.345.678": "12345678",
        "1,5E+07": "1.5E+07",
        " 3,25 ": " 3.25 ",
    }
    cases = conversions | {
        cell: cell for cell in ("09.04.2026", "0.125", "1,2,3", "12.5", "No. 1,5")
    }
    path = write_files(
        tmp_path, {"a.csv": "\nn;cell\n" + "".join(f"1;{cell}\n" for cell in cases)}
    )
    loaded_df = load_csv(
        spark, path, "n int, cell string", dialects=SPREADSHEET_DIALECTS
    )
    assert collect_sorted(loaded_df, "row_id", "cell") == list(
        enumerate(cases.values(), 1)
    )


def test_inbox_streams_converted_records(spark, tmp_path):
    path = write_files(
        tmp_path / "inbox", {"a.csv": "x;y\né, ü;1,5\n".encode("cp1252")}
    )
    seen = []

    def start_query(stream):
        writer = stream.writeStream.foreachBatch(
            lambda df, _: seen.extend(collect_sorted(df, "line_no", "record_text"))
        )
        return (
            writer.option("checkpointLocation", str(tmp_path / "state"))
            .trigger(availableNow=True)
            .start()
        )

    Inbox(
        spark,
        path,
        TABLE_SCHEMAS["export_lines"],
        str(tmp_path / "home"),
        SPREADSHEET_DIALECTS,
    ).feed(start_query)
    assert seen == [(1, "x,y"), (2, '"é, ü",1.5')]


def test_empty_files_produce_no_records(spark, tmp_path):
    assert SPREADSHEET_DIALECTS.records(
        TextFiles(spark, write_files(tmp_path, {"a.csv": ""})).lines
    ).isEmpty()


def test_unconfigured_delimiters_log_warning(spark, tmp_path, caplog):
    DEFAULT_DIALECTS.records(
        TextFiles(spark, write_files(tmp_path, OFFICE_EXPORTS)).lines
    )
    assert "2 of the files seem to use" in caplog.text


@pytest.mark.parametrize(
    "code_page", ["utf-8", "utf-16", "shift_jis", "cp037", "hex", "no-such-page"]
)
def test_code_page_must_be_single_byte_and_ascii_compatible(code_page):
    with pytest.raises(DialectError, match=code_page):
        Dialects(code_page=code_page)


@pytest.mark.parametrize(
    "options",
    [*({"delimiters": chars} for chars in ("", '"', "tab")), {"decimal_comma": True}],
)
def test_invalid_delimiters_are_rejected(options):
    with pytest.raises(DialectError):
        Dialects(**options)
