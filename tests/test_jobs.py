"""Tests for batch job outputs and for rerun, interruption and resume behavior."""

from __future__ import annotations

import csv
import json
from datetime import timedelta
from pathlib import Path

import pytest

from rowgauge.cli import main
from rowgauge.plans.appending import IncrementalTable
from rowgauge.plans.change_feed import MergedTable
from rowgauge.presets.deals import DEAL_SCHEMA, deal_rules
from rowgauge.rules import TableLookup
from rowgauge.sources.exports import Exports
from rowgauge.sources.output import OutputFolder
from tests.rows import (
    HEADER,
    NEW_YEAR,
    deal,
    deals,
    export,
    record,
    table,
    update,
    collect_sorted,
)
from tests.stopping import stopping_at_commit


def _make_exports(spark, *files):
    return Exports(
        table(spark, "export_lines", [line for lines in files for line in lines]),
        DEAL_SCHEMA,
    )


def _read_output_lines(output, name):
    return [
        line
        for part in sorted(Path(*output.paths(name)).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def test_cli_processes_csv_end_to_end(spark, output, tmp_path, capsys):
    source = tmp_path / "deals.csv"
    rows = [
        record(industry="hc", date_reviewed="2024-3-9", city="N/A"),
        record(company_name=" ACME"),
    ]
    source.write_text(
        "\n".join(
            [HEADER, *rows, record(company_name="Other", stage_date="2025-01-02")]
        )
    )
    date_args = ["--audit-date", "2025-01-01"]
    main(["profile", str(source), output.root, *date_args])
    main(["remediate", str(source), output.root, "--reprofile", *date_args])
    main(["compare", output.root])

    cleaned = {
        row["row_id"]: row
        for row in csv.DictReader(_read_output_lines(output, "cleaned_csv"))
    }
    assert [cleaned["1"][name] for name in ("industry", "date_reviewed", "city")] == [
        "Healthcare",
        "2024-03-09",
        "",
    ]
    assert (cleaned.get("2"), cleaned["3"]["date_flag"]) == (None, "FUTURE_DATE")
    audit_log = [json.loads(line) for line in _read_output_lines(output, "audit_log")]
    assert [entry["step_no"] for entry in audit_log] == list(range(1, 11))
    assert audit_log[0] == {
        "step_no": 1,
        "step": "whitespace_trim",
        "field": "company_name",
        "records_changed": 1,
    }
    assert collect_sorted(output.read("scored_raw"), "quality_score") == [
        92.5,
        100.0,
        100.0,
    ]
    assert output.read("score_summary_raw").collect() == [
        ("raw", 3, 97.5, 100.0, 92.5, 100.0, 0, 0, 0, 3)
    ]
    assert ("Uniqueness", 33.3, 100.0, 66.7, True) in output.read(
        "comparison"
    ).collect()
    assert output.read("impact").collect() == [(3, 2, 1, 11.2, 6.7, 1, 1)]
    counts = [
        output.read(name).count()
        for name in ("completeness_ranking", "consistency_breakdown", "score_histogram")
    ]
    assert counts == [14, 5, 40]

    capsys.readouterr()
    main(
        [
            "checks",
            str(source),
            "--sql",
            "SELECT company_name FROM check_3a_future_dates",
            *date_args,
        ]
    )
    main(["show", output.root])
    stdout = capsys.readouterr().out
    assert (
        "|Other" in stdout
        and "Acme" not in stdout
        and output.paths("impact")[0] in stdout
    )


def test_cli_reports_missing_columns(spark, output, capsys):
    deals(spark, {}).drop("source").createOrReplaceTempView("sourceless_deals")
    with pytest.raises(SystemExit):
        main(["remediate", "sourceless_deals", output.root])
    assert "lacks required columns: source" in capsys.readouterr().err
    assert output.tables() == []


def test_cli_reports_malformed_records(spark, output, tmp_path, capsys):
    # The first two records are intentionally malformed.
    rows = [
        record(company_name="Acme, Inc."),
        record(company_name='"cut'),
        record(),
        record(),
    ]
    (tmp_path / "deals.csv").write_text("\n".join([HEADER, *rows]))
    main(["profile", str(tmp_path / "deals.csv"), output.root])
    assert "2 malformed records" in capsys.readouterr().err
    assert collect_sorted(output.read("rejected_input"), "line_no", "reason") == [
        (2, "TOO_MANY_CELLS"),
        (3, "BAD_QUOTING"),
    ]
    assert collect_sorted(output.read("scored_raw"), "row_id") == [3, 4]


def test_cli_incremental_commands_write_current_snapshot(spark, tmp_path):
    base_path, feed_path, export_path = (
        str(tmp_path / name) for name in ("stored", "feed", "export-1.csv")
    )
    deals(spark, {}).write.parquet(base_path)
    table(spark, "deal_updates", [update(1, 0, company_name="Renamed")]).write.parquet(
        feed_path
    )
    Path(export_path).write_text(
        "\n".join([HEADER, record(), record(company_name="New")])
    )
    cases = [
        (["append", base_path, export_path], [], ["Acme", "New"]),
        (["merge", base_path, feed_path], ["--compact"], ["Renamed"]),
        (["watch", "clean-and-score", feed_path], [], ["Renamed"]),
    ]
    for command, options, expected_companies in cases:
        output_dir = str(tmp_path / command[0])
        main([*command, output_dir, "--snapshot", *options])
        assert (
            collect_sorted(
                OutputFolder(spark, output_dir).read("current"), "company_name"
            )
            == expected_companies
        )


@pytest.mark.parametrize("command", ["append", "merge"])
def test_snapshot_is_valid_audit_input(spark, output, tmp_path, command):
    base_path = str(tmp_path / "stored")
    input_paths = {"append": tmp_path / "export.csv", "merge": tmp_path / "feed"}
    table(spark, "crm_deals", [deal(7)]).write.parquet(base_path)
    input_paths["append"].write_text(
        "\n".join([HEADER, record(company_name="B"), record(company_name="C")])
    )
    updates = [
        update(7, 0, deal_id="D-2", company_name="B"),
        update(9, 0, deal_id="D-3", company_name="C"),
    ]
    table(spark, "deal_updates", updates).write.parquet(str(input_paths["merge"]))
    main([command, base_path, str(input_paths[command]), output.root, "--snapshot"])
    for job, table_name in [("profile", "scored_raw"), ("remediate", "cleaned")]:
        main([job, *output.paths("current"), output.root])
        assert collect_sorted(output.read(table_name), "row_id", "company_name") == [
            (7, "Acme"),
            (8, "B"),
            (9, "C"),
        ]


def test_audit_reruns_when_aliases_change(spark, output, tmp_path):
    export_path = tmp_path / "deals.csv"
    aliases_path = tmp_path / "aliases.csv"
    export_path.write_text("\n".join([HEADER, record(industry="medical")]))
    for alias, expected_industry in [("hc", "Medical"), ("medical", "Healthcare")]:
        aliases_path.write_text(
            f"field_name,dirty,clean\nindustry,{alias},Healthcare\n"
        )
        main(
            [
                "audit",
                str(export_path),
                output.root,
                "--value-aliases",
                str(aliases_path),
            ]
        )
        assert collect_sorted(output.read("cleaned"), "industry") == [expected_industry]


def test_rule_digest_depends_on_content(spark):
    day = NEW_YEAR.date()
    assert (
        deal_rules(day).digest()
        == deal_rules(day).digest()
        != deal_rules(day + timedelta(days=1)).digest()
    )
    lookup_dfs = [
        table(
            spark, "f string, k string, v string", [("f", "a", "A"), ("f", "b", value)]
        )
        for value in "BBC"
    ]
    digest, same_digest, changed_digest = (
        TableLookup(df, max_inline=1).digest() for df in lookup_dfs
    )
    assert digest == same_digest != changed_digest


def test_append_inserts_new_deals_once_across_restarts_and_replays(
    spark, rules, output, as_if_large
):
    invalid_date = {"company_name": "Vague", "date_sourced": "TBD"}
    blank_key = {"company_name": None, "date_sourced": " "}
    base_df = deals(spark, {}, invalid_date, blank_key)
    exports = _make_exports(
        spark,
        export(
            1,
            HEADER,
            record(company_name=" ACME "),
            record(company_name="New"),
            record(company_name="new"),
        ),
        export(
            2,
            HEADER,
            record(company_name="NEW"),
            record(company_name="Vague", date_sourced="TBD"),
        ),
        export(
            3,
            HEADER,
            record(company_name="Vague", date_sourced="soon"),
            record(company_name="", date_sourced=""),
        ),
    )
    target = IncrementalTable(output, rules)
    target.start(base_df)
    with stopping_at_commit(2):
        target.insert(exports, batches=3)
    assert collect_sorted(
        target.read().dropna(subset="file_id"), "file_id", "line_no"
    ) == [(1, 3)]

    for _ in range(2):
        target.start(base_df)
        target.insert(exports)
    assert collect_sorted(
        target.read().dropna(subset="file_id"), "file_id", "line_no"
    ) == [(1, 3), (3, 2)]
    assert collect_sorted(target.read().dropna(subset="row_id"), "row_id") == [1, 2, 3]
    assert collect_sorted(output.read("done_files"), "file_id") == [1, 2, 3]


_UPDATE_FEED = [
    update(1, 1, deal_id=" A"),
    update(2, 5, deal_id="B", is_deleted=True),
    update(3, 6, deal_id="\t"),
    update(4, 2, 20, deal_id="B"),
    update(5, 1, 21, deal_id="A"),
    update(6, 30, deal_id="N"),
    update(6, 30, deal_id="N"),
]
_EXPECTED_MERGED = [("table", 4), ("table", 5), ("update", 5), ("update", 6)]


def _merged_table(spark, output):
    target = MergedTable(output, "deal_id")
    target.start(
        deals(spark, *({"deal_id": deal_id} for deal_id in ["A", "A ", "B", "b", None]))
    )
    return target


def test_interrupted_merge_keeps_last_commit_and_resumes(spark, output):
    target = _merged_table(spark, output)
    updates_df = table(spark, "deal_updates", _UPDATE_FEED)
    with stopping_at_commit(2):
        target.apply(updates_df, batches=3)
    assert collect_sorted(target.read(), "origin", "origin_id") == [
        ("table", 4),
        ("table", 5),
        ("update", 1),
    ]
    target.apply(updates_df)
    paths_before_replay = output.paths("changes")
    target.apply(updates_df)
    assert output.paths("changes") == paths_before_replay
    assert collect_sorted(target.read(), "origin", "origin_id") == _EXPECTED_MERGED
    assert collect_sorted(target.quarantined(), "update_id") == [3]


def test_merge_result_is_independent_of_update_order_and_compaction(spark, output):
    target = _merged_table(spark, output)
    for batch_indices in [(5, 4, 1), (3, 2, 0), (2, 6)]:
        target.apply(
            table(spark, "deal_updates", [_UPDATE_FEED[i] for i in batch_indices])
        )
        target.compact()
    assert collect_sorted(target.read(), "origin", "origin_id") == _EXPECTED_MERGED
    assert collect_sorted(target.quarantined(), "update_id") == [3]


def test_quarantine_has_no_duplicates_after_new_same_day_updates(spark, output):
    target = _merged_table(spark, output)
    invalid_update = update(1, 0, deal_id=" ")
    for updates in (
        [invalid_update, invalid_update],
        [invalid_update, invalid_update, update(2, 0.5, deal_id=None)],
    ):
        target.apply(table(spark, "deal_updates", updates))
    assert collect_sorted(
        spark.read.parquet(*output.paths("quarantine")), "update_id"
    ) == [1, 2]
