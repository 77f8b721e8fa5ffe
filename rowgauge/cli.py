"""Command-line interface. Run ``python -m rowgauge COMMAND ...`` or pass the same arguments via ``spark-submit``."""

from __future__ import annotations

import argparse
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rowgauge.functions.dates import date_layout
from rowgauge.functions.fields import MissingColumnsError
from rowgauge.plans import audit
from rowgauge.plans.aliases import run_alias_adoption
from rowgauge.plans.appending import IncrementalTable
from rowgauge.plans.change_feed import MergedTable
from rowgauge.plans.corrections import run_corrections
from rowgauge.plans.drop_folder import (
    FILE_KEY_COLUMNS,
    DeliveryConflictError,
    run_drop_folder_audit,
)
from rowgauge.plans.loading import run_csv_load
from rowgauge.plans.regional import run_regional_remediation
from rowgauge.plans.sql_checks import IDS_PER_PAGE, publish_checks
from rowgauge.presets.deals import DEAL_SCHEMA, TABLE_SCHEMAS
from rowgauge.queries.catalog import named_queries
from rowgauge.rules import RuleSet
from rowgauge.session import get_session
from rowgauge.sources.csv_files import MalformedCsvError
from rowgauge.sources.dialects import DialectError, Dialects
from rowgauge.sources.exports import Exports
from rowgauge.sources.fixed_paths import FixedOutput, open_output
from rowgauge.sources.inputs import open_exports, open_input
from rowgauge.sources.output import OutputFolder
from rowgauge.sources.text_files import IncompleteReadError
from rowgauge.streaming import cleaning, monitors, scorecard
from rowgauge.streaming.inbox import Inbox

# Job name -> (input schema name, start function, result reader).
_STREAMING_JOBS = {
    "clean-and-score": (
        "deal_updates",
        cleaning.start_clean_and_score,
        cleaning.cleaned_edits,
    ),
    "first-occurrences": (
        "crm_deals",
        cleaning.start_first_occurrences,
        cleaning.first_occurrences,
    ),
    "daily-quality": (
        "deal_updates",
        monitors.start_daily_quality,
        monitors.daily_quality,
    ),
    "owner-quality": (
        "deal_updates",
        monitors.start_owner_quality,
        monitors.owner_quality,
    ),
    "score-drops": ("deal_updates", monitors.start_score_drops, monitors.score_drops),
    "running-scorecard": (
        "export_lines",
        scorecard.start_running_scorecard,
        scorecard.scorecard_history,
    ),
}

_ARGUMENTS = {
    "input": {"help": "a catalog table, or a Parquet or headed CSV file or folder"},
    "exports": {
        "help": "a folder of CSV files, or a table of their records: file_id, line_no, record_text"
    },
    "files": {"help": "a headed CSV file, or a folder of them"},
    "delivery": {
        "type": int,
        "help": "the number of this delivery; later ones have higher numbers",
    },
    "updates": {"help": "a table of change-feed rows"},
    "fixes": {
        "help": "a table of corrections: fix_id, row_id, field_name, new_value, fixed_at"
    },
    "output": {"help": "the folder in which results are published"},
    "job": {"choices": list(_STREAMING_JOBS)},
    "inbox": {
        "help": "the folder in which Parquet files arrive, or for the running scorecard CSV exports"
    },
    "table": {
        "nargs": "?",
        "help": "a published table; without it, all are listed with their folders",
    },
    "name": {
        "nargs": "?",
        "choices": list(named_queries()),
        "metavar": "name",
        "help": "without it, all are listed",
    },
    "data_dir": {"nargs": "?", "default": ".", "help": "a folder of Parquet tables"},
    "--audit-date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "YYYY-MM-DD; today by default",
    },
    "--rules": {
        "default": "rowgauge.presets:deal_rules",
        "help": "module:function that takes the audit date",
    },
    "--allowed-values": {
        "help": "a table of standard values: field_name, allowed_value, parent_industry"
    },
    "--value-aliases": {"help": "a table of aliases: field_name, dirty, clean"},
    "--date-layout": {
        "type": date_layout,
        "help": "how the input writes dates, such as MM/DD/YYYY or DD.MM.YYYY",
    },
    "--delimiters": {
        "default": ",",
        "help": r"the delimiters that CSV files may have, such as ',;\t'",
    },
    "--code-page": {
        "help": "the encoding of CSV files that are no UTF-8, such as cp1252"
    },
    "--decimal-comma": {
        "action": "store_true",
        "help": "files with another delimiter write 1234.5 as 1.234,5",
    },
    "--reprofile": {"action": "store_true", "help": "also profile the cleaned rows"},
    "--batches": {
        "type": int,
        "default": 1,
        "help": "the number of batches to publish the backlog in",
    },
    "--snapshot": {
        "action": "store_true",
        "help": "also publish the whole result as the plain table 'current'",
    },
    "--compact": {
        "action": "store_true",
        "help": "afterwards rewrite the table without its outdated rows",
    },
    "--page-size": {
        "type": int,
        "default": IDS_PER_PAGE,
        "help": "the ids per row in the paged view of duplicates",
    },
    "--sql": {
        "help": "a query on the published views, such as 'SELECT * FROM check_3a_future_dates'"
    },
    "--every": {"help": "keep running with this trigger interval, such as '1 minute'"},
    "--database": {
        "help": "a catalog database in which to keep a view of each published table"
    },
    "--fixed-paths": {
        "action": "store_true",
        "help": "keep each CSV and JSON result at OUTPUT/latest/NAME",
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "the number of result rows to print",
    },
}
_RULE_OPTIONS = (
    "--audit-date",
    "--rules",
    "--allowed-values",
    "--value-aliases",
    "--date-layout",
)
_OUTPUT_OPTIONS = ("--database", "--fixed-paths")
_CSV_OPTIONS = ("--delimiters", "--code-page", "--decimal-comma")
_SOURCE_ARGUMENTS = {"input", "exports", "files", "inbox"}
_REJECTED_INPUT_TABLE = "rejected_input"
_INPUT_ERRORS = (
    MissingColumnsError,
    MalformedCsvError,
    DialectError,
    FileNotFoundError,
    IncompleteReadError,
    DeliveryConflictError,
)


class CommandContext:
    """Lazily resolves a command's arguments into input tables, rules and an output folder."""

    def __init__(self, options: argparse.Namespace) -> None:
        self.options = options

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session, started on first use."""
        return get_session()

    @cached_property
    def dialects(self) -> Dialects:
        """The accepted CSV dialects."""
        delimiters = self.options.delimiters.replace(r"\t", "\t")
        return Dialects(delimiters, self.options.code_page, self.options.decimal_comma)

    def table(self, source: str, schema_name: str) -> DataFrame:
        """Read a secondary input. For CSV, ``schema_name`` selects the schema and malformed records raise an error."""
        return open_input(
            self.spark,
            source,
            TABLE_SCHEMAS[schema_name],
            position=None,
            dialects=self.dialects,
        )

    @cached_property
    def input(self) -> DataFrame:
        """The main input, with a ``row_id`` column."""
        source = self.options.input
        schema = TABLE_SCHEMAS["crm_deals"]
        return open_input(
            self.spark,
            source,
            schema,
            quarantine=self.quarantine,
            dialects=self.dialects,
        )

    def quarantine(self, rejected_df: DataFrame) -> None:
        """Register malformed CSV records as a temp view and, if there is an output folder, publish them as a table."""
        rejected_df.createOrReplaceTempView(_REJECTED_INPUT_TABLE)
        count = rejected_df.count()
        if "output" in self.options and (
            count or self.output.has(_REJECTED_INPUT_TABLE)
        ):
            self.output.publish(_REJECTED_INPUT_TABLE, rejected_df)
        if count:
            print(
                f"rowgauge: {count} malformed records were not loaded; see the table {_REJECTED_INPUT_TABLE}",
                file=sys.stderr,
            )

    @cached_property
    def exports(self) -> Exports:
        """The deal exports."""
        return open_exports(
            self.spark, self.options.exports, DEAL_SCHEMA, self.dialects
        )

    @cached_property
    def output(self) -> OutputFolder:
        """The output folder."""
        output_options = {
            "fixed_paths": self.options.fixed_paths,
            "read_only": self.options.action is _show,
        }
        return open_output(
            self.spark, self.options.output, self.options.database, **output_options
        )

    @cached_property
    def rules(self) -> RuleSet:
        """The rule set, with any lookup tables and date layout specified on the command line."""
        sources = {
            name: getattr(self.options, name)
            for name in ("allowed_values", "value_aliases")
        }
        lookups = {
            name: self.table(source, name) for name, source in sources.items() if source
        }
        rules = pkgutil.resolve_name(self.options.rules)(
            self.options.audit_date, **lookups
        )
        return replace(rules, date_layout=self.options.date_layout or rules.date_layout)

    def current(
        self,
        read: Callable[[], DataFrame],
        snapshot: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        """Read an incremental table, publishing a full snapshot for other tools if ``--snapshot`` is set."""
        return (
            self.output.publish("current", (snapshot or read)())
            if self.options.snapshot
            else read()
        )


def _profile(run: CommandContext) -> DataFrame:
    """Measure a table, and save its report and record scores."""
    scorecard_df = audit.run_profile(run.input, run.rules, run.output)
    run.output.read(f"score_summary_{audit.RAW}").show()
    return scorecard_df


def _remediate(run: CommandContext) -> DataFrame:
    """Clean a table, and save it with its audit log."""
    audit.run_remediation(
        run.input, run.rules, run.output, reprofile=run.options.reprofile
    )
    return (
        audit.saved_scorecard(run.output, audit.CLEANED)
        if run.options.reprofile
        else run.output.read("audit_log")
    )


def _compare(run: CommandContext) -> DataFrame:
    """Compare the saved results of "profile" and "remediate --reprofile"."""
    return audit.run_comparison(run.output)


def _publish(run: CommandContext) -> DataFrame:
    """Profile a table, clean it and profile it again, and publish all results together."""
    return audit.run_table_audit(run.input, run.rules, run.output)


def _refresh(run: CommandContext) -> DataFrame:
    """Apply a change feed to the deal table, and audit the current deals."""
    updates_df = run.table(run.options.updates, "deal_updates")
    return audit.run_current_audit(
        run.input, updates_df, "deal_id", run.rules, run.output, run.options.batches
    )


def _apply_aliases(run: CommandContext) -> DataFrame:
    """Adopt the suggested aliases, and bring the cleaned table and its report up to date."""
    run_alias_adoption(run.input, run.rules, run.output)
    return run.output.read("alias_impact")


def _load(run: CommandContext) -> DataFrame:
    """Load CSV files into a numbered table, noting each record's file and lines."""
    return (
        run_csv_load(run.options.files, DEAL_SCHEMA, run.output, run.dialects)
        .groupBy("status")
        .count()
    )


def _run_checks(run: CommandContext) -> DataFrame:
    """Run the twelve SQL checks."""
    run.input.createOrReplaceTempView("checked_deals")
    counts_df = publish_checks(
        run.spark, "checked_deals", run.rules, run.options.page_size
    )
    return (
        run.spark.sql(run.options.sql)
        if run.options.sql
        else counts_df.orderBy("check_id")
    )


def _ingest(run: CommandContext) -> DataFrame:
    """Load CSV exports into a typed table, and quarantine broken records."""
    audit.run_ingestion(run.exports, run.output)
    return run.output.read("quarantine").groupBy("reason").count()


def _audit(run: CommandContext) -> DataFrame:
    """Run or resume the whole audit on CSV exports."""
    return audit.run_full_audit(run.exports, run.rules, run.output)


def _receive_delivery(run: CommandContext) -> DataFrame:
    """Take in a delivery to a drop folder, and audit all deliveries so far at fixed paths."""
    output = FixedOutput(run.spark, run.options.output, run.options.database)
    files = run.options.files
    delivery = run.options.delivery
    file_status_df = run_drop_folder_audit(
        files, delivery, DEAL_SCHEMA, run.rules, output, run.dialects
    )
    return file_status_df.orderBy(*FILE_KEY_COLUMNS, ascending=[False, True])


def _clean_regional_exports(run: CommandContext) -> DataFrame:
    """Clean CSV exports that write dates in different layouts, finding each layout from the values."""
    run_regional_remediation(run.exports, run.rules, run.output)
    return run.output.read("date_layouts").orderBy(
        "ambiguous", "unreadable", ascending=False
    )


def _append(run: CommandContext) -> DataFrame:
    """Add the unseen records of new exports to the cleaned table."""
    table = IncrementalTable(run.output, run.rules)
    table.start(run.input)
    table.insert(run.exports, run.options.batches)
    return run.current(table.read, table.snapshot).groupBy().count()


def _merge(run: CommandContext) -> DataFrame:
    """Apply a change feed to the deal table."""
    table = MergedTable(run.output, "deal_id")
    table.start(run.input)
    table.apply(run.table(run.options.updates, "deal_updates"), run.options.batches)
    if run.options.compact:
        table.compact()
    return run.current(table.read, table.snapshot).groupBy("origin").count()


def _apply_corrections(run: CommandContext) -> DataFrame:
    """Merge the corrections from manual review into a table."""
    run_corrections(run.input, run.table(run.options.fixes, "review_fixes"), run.output)
    return run.output.read("fix_trail").groupBy("field_name").count()


def _run_stream(run: CommandContext) -> DataFrame:
    """Run or resume a streaming job on the files in a folder."""
    schema_name, start_query, read_result = _STREAMING_JOBS[run.options.job]
    inbox = Inbox(
        run.spark,
        run.options.inbox,
        TABLE_SCHEMAS[schema_name],
        run.output.root,
        run.dialects,
    )
    trigger_interval = run.options.every
    inbox.feed(
        lambda stream_df: start_query(
            stream_df, run.rules, run.output, trigger_interval
        ),
        trigger_interval,
    )
    inbox.account().orderBy("file_id", ascending=False).select(
        "file_id", "file_name", "status"
    ).show(truncate=False)
    return run.current(lambda: read_result(run.output))


def _show(run: CommandContext) -> DataFrame | None:
    """Print a published table, or list all of them."""
    if run.options.table:
        return run.output.read(run.options.table)
    for table in run.output.tables():
        print(table, *run.output.paths(table))
    return None


def _query(run: CommandContext) -> DataFrame | None:
    """Run a named query on a folder of tables, or list all of them."""
    if run.options.name:
        return named_queries()[run.options.name](run.spark, run.options.data_dir)
    for name, query in named_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")
    return None


_COMMANDS: dict[
    str, tuple[Callable[[CommandContext], DataFrame | None], Sequence[str]]
] = {
    "profile": (_profile, ["input", "output", *_RULE_OPTIONS]),
    "remediate": (_remediate, ["input", "output", "--reprofile", *_RULE_OPTIONS]),
    "compare": (_compare, ["output"]),
    "publish": (_publish, ["input", "output", *_RULE_OPTIONS]),
    "refresh": (_refresh, ["input", "updates", "output", "--batches", *_RULE_OPTIONS]),
    "adopt-aliases": (_apply_aliases, ["input", "output", *_RULE_OPTIONS]),
    "load": (_load, ["files", "output"]),
    "checks": (_run_checks, ["input", "--sql", "--page-size", *_RULE_OPTIONS]),
    "ingest": (_ingest, ["exports", "output"]),
    "audit": (_audit, ["exports", "output", *_RULE_OPTIONS]),
    "receive": (_receive_delivery, ["files", "delivery", "output", *_RULE_OPTIONS]),
    "regional": (_clean_regional_exports, ["exports", "output", *_RULE_OPTIONS]),
    "append": (
        _append,
        ["input", "exports", "output", "--batches", "--snapshot", *_RULE_OPTIONS],
    ),
    "merge": (
        _merge,
        ["input", "updates", "output", "--batches", "--compact", "--snapshot"],
    ),
    "fix": (_apply_corrections, ["input", "fixes", "output"]),
    "watch": (
        _run_stream,
        ["job", "inbox", "output", "--every", "--snapshot", *_RULE_OPTIONS],
    ),
    "show": (_show, ["output", "table"]),
    "query": (_query, ["name", "data_dir"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result."""
    parser = argparse.ArgumentParser(
        prog="rowgauge", description="Profile, score, clean and monitor large tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (action, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        csv_options = _CSV_OPTIONS if _SOURCE_ARGUMENTS.intersection(arg_names) else ()
        output_options = _OUTPUT_OPTIONS if "output" in arg_names else ()
        for arg_name in [*arg_names, *csv_options, *output_options, "--rows"]:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    options = parser.parse_args(argv)
    try:
        result = options.action(CommandContext(options))
    except _INPUT_ERRORS as error:
        parser.exit(1, f"rowgauge: {error}\n")
    if result is not None:
        result.show(options.rows, truncate=False)
