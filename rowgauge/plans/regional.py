"""Clean exports from regional offices that use different date formats."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from rowgauge.functions.dates import USUAL_LAYOUTS
from rowgauge.operators.date_layouts import infer_date_formats, with_iso_dates
from rowgauge.plans.audit import write_remediation
from rowgauge.rules import RuleSet
from rowgauge.scale.joins import union_all
from rowgauge.scale.scratch import materialize
from rowgauge.sources.csv_records import POSITION_COLUMNS
from rowgauge.sources.exports import Exports
from rowgauge.sources.output import CSV, OutputFolder


def run_regional_remediation(
    exports: Exports, rules: RuleSet, output: OutputFolder
) -> DataFrame:
    """Clean all exports together, parsing each file's dates in its own format, and return the cleaned rows.

    Dates are normalized to ISO format first, so cleaning preserves them and a deal reported by two offices is
    deduplicated. If the rules specify a ``date_layout``, it overrides the inferred format for every file.

    A single commit publishes ``date_layouts`` (see :func:`build_date_format_report`), the ``loaded`` records with
    their raw dates, the ``quarantine``, and the standard ``cleaned``, ``cleaned_csv`` and ``audit_log`` outputs.
    """
    with exports.parsed_once(), output.commit() as commit:
        commit.replace("quarantine", exports.rejected())
        loaded = commit.replace("loaded", exports.loaded()).result()
        date_formats = materialize(
            build_date_format_report(loaded, exports.files, rules)
        )
        commit.replace("date_layouts", date_formats, CSV)
        normalized = with_iso_dates(loaded, date_formats, ["file_id"])
        return write_remediation(
            commit,
            normalized,
            replace(rules, position=POSITION_COLUMNS, date_layout=None),
        )


def build_date_format_report(
    loaded: DataFrame, files: DataFrame, rules: RuleSet
) -> DataFrame:
    """Report the ``layout``, ``dates`` and ``unreadable`` counts, and any ambiguity per file and date ``field``.

    Files with no loaded records are included.
    """
    candidate_formats = [rules.date_layout] if rules.date_layout else USUAL_LAYOUTS
    inferred_formats = infer_date_formats(
        union_all([loaded, files.select("file_id")]),
        rules.date_fields,
        ["file_id"],
        candidate_formats,
    )
    return files.join(inferred_formats, "file_id")
