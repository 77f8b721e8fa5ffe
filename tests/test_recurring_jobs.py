"""Tests for recurring jobs that write to the same output location. All deals and malformed records are synthetic."""

from __future__ import annotations

from rowgauge.cli import main
from rowgauge.plans.appending import IncrementalTable
from rowgauge.plans.loading import LOCATION_COLUMNS, run_csv_load
from rowgauge.presets.deals import DEAL_SCHEMA
from rowgauge.queries.data import AUDIT_DATE
from rowgauge.sources.inputs import open_exports
from tests.rows import HEADER, deals, record, table, update, collect_sorted


def test_load_accounts_for_every_line_regardless_of_file_name(spark, output, tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    csv_name = "a+b 100% 7.csv"
    txt_name = "west 7.txt"
    (input_dir / csv_name).write_bytes(
        '\ufeff"deal_id",notes\r\nD-1,"cut\r\nD-2,"call,\nask Jo"\r\n\r\nD-3,N/A\r\n'.encode()
    )
    (input_dir / "empty.csv").write_text("")
    (input_dir / txt_name).write_text("notes,deal_id\nlast,D-4\na,b,c")
    main(["load", str(input_dir / txt_name), output.root])
    assert collect_sorted(output.read("loaded"), "file_name") == [txt_name]

    assert collect_sorted(
        run_csv_load(str(input_dir), DEAL_SCHEMA, output),
        *LOCATION_COLUMNS,
        "status",
        "deal_id",
        "notes",
    ) == [
        (csv_name, 2, 2, "BAD_QUOTING", None, None),
        (csv_name, 3, 4, "LOADED", "D-2", "call,\nask Jo"),
        (csv_name, 5, 5, "TOO_FEW_CELLS", None, None),
        (csv_name, 6, 6, "LOADED", "D-3", None),
        (txt_name, 2, 2, "LOADED", "D-4", "last"),
        (txt_name, 3, 3, "TOO_MANY_CELLS", None, None),
    ]
    row_ids = dict(collect_sorted(output.read("loaded"), "deal_id", "row_id"))
    assert (
        output.read("loaded").count() == len(set(row_ids.values())) == 3
        and row_ids["D-2"] < row_ids["D-3"]
    )
    rejected = collect_sorted(
        output.read("quarantine"), "file_name", "first_line", "record_text"
    )
    assert rejected == [
        (csv_name, 2, 'D-1,"cut'),
        (csv_name, 5, ""),
        (txt_name, 3, "a,b,c"),
    ]


def test_append_distinguishes_files_with_same_numeric_suffix(
    spark, rules, output, tmp_path
):
    target = IncrementalTable(output, rules)
    target.start(deals(spark, {}))
    for office in ("East", "West"):
        path = tmp_path / f"{office}-1.csv"
        path.write_text("\n".join([HEADER, record(company_name=office)]))
        target.insert(open_exports(spark, str(path), DEAL_SCHEMA))
    assert collect_sorted(target.read(), "company_name") == ["Acme", "East", "West"]
