"""Tests that invalid UTF-8 records are quarantined rather than loaded with data loss. All files are synthetic."""

from __future__ import annotations

import random

import duckdb
import pytest

from rowgauge.plans.loading import run_csv_load
from rowgauge.presets.deals import DEAL_SCHEMA
from rowgauge.sources.csv_files import MalformedCsvError, load_csv
from rowgauge.sources.export_files import ExportFiles
from tests.rows import collect_sorted, write_files

EXPORT = 'deal_id,company_name\r\nD-1,Plain\r\nD-2,Café\r\nD-3,"Müller\nAG"\r\nD-4,Last'


def test_non_utf8_records_are_quarantined_without_loading_spurious_deals(
    spark, output, tmp_path
):
    files = {
        f"{encoding}.csv": EXPORT.encode(encoding)
        for encoding in ("utf-8-sig", "cp1252", "utf-16")
    }
    records_df = run_csv_load(
        write_files(tmp_path / "inbox", files), DEAL_SCHEMA, output
    )
    loaded = collect_sorted(
        records_df.filter("status = 'LOADED'"), "file_name", "deal_id", "company_name"
    )
    assert loaded == [
        ("cp1252.csv", "D-1", "Plain"),
        ("cp1252.csv", "D-4", "Last"),
        ("utf-8-sig.csv", "D-1", "Plain"),
        ("utf-8-sig.csv", "D-2", "Café"),
        ("utf-8-sig.csv", "D-3", "Müller\nAG"),
        ("utf-8-sig.csv", "D-4", "Last"),
    ]
    quarantine = duckdb.read_parquet(
        f"{output.paths('quarantine')[0].removeprefix('file:')}/*.parquet"
    )
    rejected = sorted(
        quarantine.select(
            "reason, file_name, first_line, last_line, record_text"
        ).fetchall()
    )
    assert rejected[:2] == [
        ("BAD_ENCODING", "cp1252.csv", 3, 3, "D-2,Caf�"),
        ("BAD_ENCODING", "cp1252.csv", 4, 5, 'D-3,"M�ller\nAG"'),
    ]
    assert [row[:3] for row in rejected[2:]] == [
        ("BAD_ENCODING", "utf-16.csv", line) for line in range(2, 7)
    ]


def test_encoding_validation_matches_strict_utf8_decoder(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        b"x",
        b"\xe9",
        b"\xc3",
        b"\xa9",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b"\xf0\x9f",
        *map(str.encode, "é👍�"),
    ]
    names = {
        line: b"".join(rng.choices(fragments, k=rng.randint(1, 3)))
        for line in range(2, 600)
    }
    lines = [
        rng.choice([b"%s\n", b"%s\r\n", b'"%s"\r\n']) % name for name in names.values()
    ]
    exports = ExportFiles(
        spark,
        write_files(tmp_path, {"a.csv": b"".join([b"company_name\n", *lines])}),
        DEAL_SCHEMA,
    )
    valid = {
        line: name.decode()
        for line, name in names.items()
        if name.decode(errors="ignore").encode() == name
    }
    assert dict(collect_sorted(exports.loaded(), "line_no", "company_name")) == valid
    rejected = dict(collect_sorted(exports.rejected(), "line_no", "reason"))
    assert rejected == dict.fromkeys(names.keys() - valid.keys(), "BAD_ENCODING")


@pytest.mark.parametrize(
    ("encoding", "message"),
    [("cp1252", "BAD_ENCODING"), ("utf-16", "no readable header")],
)
def test_non_utf8_input_raises_without_quarantine(spark, tmp_path, encoding, message):
    with pytest.raises(MalformedCsvError, match=message):
        load_csv(spark, write_files(tmp_path, {"a.csv": EXPORT.encode(encoding)}))
