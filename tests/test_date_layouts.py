"""Tests for date layouts configured in the rules or inferred from the data. All deals are synthetic."""

from __future__ import annotations

import random
import re
from dataclasses import replace
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from rowgauge.cli import main
from rowgauge.functions.dates import (
    DAY_FIRST,
    ISO,
    MONTH_FIRST,
    USUAL_LAYOUTS,
    DateLayout,
    date_layout,
)
from rowgauge.functions.text import WHITE_SPACE
from rowgauge.operators.cleaning import remediate
from rowgauge.operators.date_layouts import infer_date_formats, with_iso_dates
from rowgauge.operators.profiling import scorecard
from rowgauge.operators.scoring import score_records
from rowgauge.presets.deals import DATE_FIELDS
from rowgauge.queries.data import AUDIT_DATE
from rowgauge.scale.scratch import materialize
from tests.plans import get_plan
from tests.published import read_csv_dir, read_json_dir
from tests.rows import make_csv, deals, evaluate, table, collect_sorted, write_files


def reference_parse_date(text, layout):
    separator = re.search(r"\W", layout.name)[0]
    tokens = layout.name.split(separator)
    parts = (text or "").split(separator)
    fields = dict(zip(tokens, parts))
    if len(parts) != 3 or not re.fullmatch(
        "[0-9]{4} [0-9]{1,2} [0-9]{1,2}", "{YYYY} {MM} {DD}".format(**fields)
    ):
        return None
    try:
        return date(*(int(fields[token]) for token in ("YYYY", "MM", "DD")))
    except ValueError:
        return None


def make_dated_deal(company, *dates):
    return {"company_name": company, **dict(zip(DATE_FIELDS, dates, strict=True))}


@pytest.mark.parametrize(
    "layout",
    [*USUAL_LAYOUTS, DateLayout("DD.MM.YYYY"), DateLayout("YYYY/MM/DD")],
    ids=str,
)
def test_layout_parses_only_valid_dates_in_its_format(spark, layout):
    parts = [
        "2",
        "02",
        "12",
        "13",
        "29",
        "31",
        "0",
        "002",
        "24",
        "0000",
        "0001",
        "1582",
        "1900",
        "2024",
        "٢",
    ]
    texts = [
        separator.join(triple)
        for separator in "/-.x"
        for triple in product(parts, repeat=3)
    ]
    texts += [None, "", "TBD", " 2/2/2024", "2/2/2024\n", "2/2/2024 10:00", "2/2-2024"]
    assert evaluate(spark, layout.read(F.col("x")), texts) == [
        reference_parse_date(text, layout) for text in texts
    ]


def test_padded_dates_are_parsed_without_trim_in_plan(spark):
    expr = MONTH_FIRST.read_or_iso(F.col("x"))
    valid = [
        "03/05/2024",
        "2024-03-05",
        *(f"{space}3/5/2024{space} " for space in WHITE_SPACE),
    ]
    invalid = [
        " 2024-03-05",
        "\u200b3/5/2024",
        "3/ 5/2024",
        " 2/30/2024",
        " 1/1/0000",
        "",
        None,
    ]
    assert evaluate(spark, expr, valid + invalid) == [date(2024, 3, 5)] * len(valid) + [
        None
    ] * len(invalid)
    assert "trim" not in get_plan(
        spark.range(1).selectExpr("string(id) AS x").select(expr)
    )


def test_date_layout_resolves_common_names_and_rejects_invalid_ones():
    assert list(map(date_layout, ["iso", "mm/dd/yyyy", "day/month/year"])) == [
        ISO,
        MONTH_FIRST,
        DAY_FIRST,
    ]
    for name in ["", "MM/DD/YY", "MM/MM/YYYY", "DD/MM-YYYY"]:
        with pytest.raises(ValueError, match="no date layout"):
            date_layout(name)


def test_layout_inference_and_conversion_match_reference_per_group_and_field(
    spark, as_if_large
):
    rng = random.Random(4)
    values = [
        "2024-3-5",
        " 2024-03-25",
        "03/05/2024",
        "3/25/2024\t",
        "25/03/2024",
        "31/02/2024",
        "TBD",
        " ",
        None,
    ]
    groups = [None, *[0] * 400, *range(1, 300)]
    rows = [
        (row_id, rng.choice(groups), *rng.choices(values, k=2))
        for row_id in range(2_000)
    ]
    expected_report = []
    expected_rows = [list(row) for row in rows]
    for group, (column_index, field) in product(
        {row[1] for row in rows}, [(2, "a"), (3, "b")]
    ):
        texts = {
            row[0]: (row[column_index] or "").strip() for row in rows if row[1] == group
        }
        counts = [
            sum(bool(reference_parse_date(text, layout)) for text in texts.values())
            for layout in USUAL_LAYOUTS
        ]
        best_layout = USUAL_LAYOUTS[counts.index(max(counts))]
        non_blank = [text for text in texts.values() if text]
        invalid = [
            text
            for text in non_blank
            if not (
                reference_parse_date(text, best_layout)
                or reference_parse_date(text, ISO)
            )
        ]
        expected_report.append(
            (
                group,
                field,
                best_layout.name,
                len(non_blank),
                len(invalid),
                0 < sorted(counts)[1] == max(counts),
            )
        )
        for row_id, text in texts.items():
            if best_layout != ISO and (
                parsed_date := reference_parse_date(text, best_layout)
            ):
                expected_rows[row_id][column_index] = parsed_date.isoformat()

    df = table(spark, "n int, sender int, a string, b string", rows)
    layouts_df = materialize(infer_date_formats(df, ["a", "b"], ["sender"]))
    assert sorted(map(tuple, layouts_df.collect()), key=repr) == sorted(
        expected_report, key=repr
    )
    assert (
        sorted(map(list, with_iso_dates(df, layouts_df, ["sender"]).collect()))
        == expected_rows
    )


def test_regional_command_cleans_exports_with_mixed_date_layouts(spark, tmp_path):
    exports = {
        "1.csv": make_csv(
            make_dated_deal("A", "2024-03-05", "", ""),
            make_dated_deal("Stray", "03/05/2024", "", ""),
        )
        + "damaged\n",
        "2.csv": make_csv(
            make_dated_deal("A", "03/05/2024", "", ""),
            make_dated_deal("B", "12/25/2024", "01/02/2025", "TBD"),
        ),
        "3.csv": make_csv(
            make_dated_deal("B", "25/12/2024", "", ""),
            make_dated_deal("A", " 03/05/2024", "13/04/2024", ""),
        ),
        "4.csv": make_csv(),
    }
    inbox = write_files(tmp_path / "inbox", exports)
    latest_dir = tmp_path / "out" / "latest"
    main(["regional", inbox, str(latest_dir.parent), "--fixed-paths"])

    def read_output(name, *columns):
        return sorted(
            tuple(row[column] for column in columns)
            for row in read_csv_dir(latest_dir / name)
        )

    assert read_output(
        "cleaned_csv",
        "file_id",
        "company_name",
        "date_sourced",
        "date_reviewed",
        "date_flag",
    ) == [
        ("1", "A", "2024-03-05", "", ""),
        ("1", "Stray", "", "", ""),
        ("2", "B", "2024-12-25", "2025-01-02", ""),
        ("3", "A", "2024-05-03", "2024-04-13", "INVALID_SEQUENCE"),
    ]
    report = read_output(
        "date_layouts", "file_name", "field", "layout", "unreadable", "ambiguous"
    )
    assert len(report) == 12 and [
        row for row in report if row[2:] != (ISO.name, "0", "false")
    ] == [
        ("1.csv", "date_sourced", ISO.name, "1", "true"),
        ("2.csv", "date_reviewed", MONTH_FIRST.name, "0", "true"),
        ("2.csv", "date_sourced", MONTH_FIRST.name, "0", "false"),
        ("2.csv", "stage_date", ISO.name, "1", "false"),
        ("3.csv", "date_reviewed", DAY_FIRST.name, "0", "false"),
        ("3.csv", "date_sourced", DAY_FIRST.name, "0", "false"),
    ]
    assert {
        entry["step"]: entry.get("records_flagged")
        for entry in read_json_dir(latest_dir / "audit_log")
    }.items() >= {
        ("duplicate_flagging", 2),
        ("date_validation_flag", 1),
    }
    assert collect_sorted(
        spark.read.parquet(f"{latest_dir.parent}/quarantine/*"), "file_id", "line_no"
    ) == [(1, 4)]

    main(
        [
            "regional",
            f"{inbox}/2.csv",
            str(latest_dir.parent),
            "--date-layout",
            "DD/MM/YYYY",
        ]
    )
    assert read_output("cleaned_csv", "date_sourced", "date_reviewed") == [
        ("", "2025-02-01"),
        ("2024-05-03", ""),
    ]
    assert read_output("date_layouts", "layout", "unreadable") == [
        (DAY_FIRST.name, count) for count in "011"
    ]
