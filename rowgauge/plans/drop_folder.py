"""Audit all deliveries to a drop folder, where file names may be reused and files may be resent.

File names are not reliable identifiers, so files are deduplicated by content digest and parsed and stored only once.
The file summary (``account``) records the outcome for every file in every delivery.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowgauge.functions.fields import column
from rowgauge.plans.audit import CLEANED, RAW, run_tag, write_profile, write_remediation
from rowgauge.rules import RuleSet
from rowgauge.scale.background import BackgroundTasks
from rowgauge.scale.joins import skew_join, union_all
from rowgauge.scale.ordering import top_n_per_group
from rowgauge.scale.scratch import materialize
from rowgauge.sources.csv_records import REJECTION_COLUMNS
from rowgauge.sources.dialects import DEFAULT_DIALECTS, Dialects
from rowgauge.sources.exports import Exports
from rowgauge.sources.fixed_paths import FixedOutput
from rowgauge.sources.output import CSV, Commit
from rowgauge.sources.text_files import TextFiles

FILE_KEY_COLUMNS = ("delivery", "file_name")
LOCATION_COLUMNS = (*FILE_KEY_COLUMNS, "line_no")
NEW, REPLAY, SKIPPED = "NEW", "REPLAY", "SKIPPED"

ACCOUNT, QUARANTINE = "account", "quarantine"

# State tables: all received files with their digests, and the valid and rejected records for each digest.
RECEIVED = "received_files"
RECORDS = "received_records"
REJECTS = "received_rejects"


class DeliveryConflictError(ValueError):
    """Raised when a delivery is resent with different content for a previously received file name."""


def run_drop_folder_audit(
    path: str,
    delivery: int,
    schema: StructType,
    rules: RuleSet,
    output: FixedOutput,
    dialects: Dialects = DEFAULT_DIALECTS,
) -> DataFrame:
    """Ingest one delivery (a CSV file or folder), audit all deliveries so far, and return the file summary.

    Runs are idempotent, and retrying an interrupted run completes it. See :class:`DropFolder`.
    """
    folder = DropFolder(output, schema, rules)
    folder.receive(path, delivery, dialects)
    return folder.audit()


class DropFolder:
    """The deliveries stored in ``output``, with records ordered by delivery, file name and line number.

    Ingestion cost scales with delivery size, while an audit reads all stored records. After an outage, ingest the
    backlog in any order and audit once: the result depends on delivery numbers, not arrival order.
    """

    def __init__(self, output: FixedOutput, schema: StructType, rules: RuleSet) -> None:
        self._output = output
        self._schema = schema
        self._rules = replace(
            rules,
            position=LOCATION_COLUMNS,
            verbatim_fields=(*rules.verbatim_fields, "file_name"),
        )

    def receive(
        self, path: str, delivery: int, dialects: Dialects = DEFAULT_DIALECTS
    ) -> None:
        """Register every file at ``path`` and store the records of those with new content, in a single commit.

        A delivery may be resent with additional files. If a previously received file has changed, nothing is
        stored and :class:`DeliveryConflictError` is raised: that file belongs in a new delivery. Identical content
        is parsed only once, using the ``dialects`` of the first run that ingests it.
        """
        source = TextFiles(self._output.spark, path)
        skipped_files = self._output.spark.createDataFrame(
            [(file.name,) for file in source.skipped], "file_name string"
        )
        all_files = (
            union_all([source.with_digests(), skipped_files])
            if source.skipped
            else source.with_digests()
        )
        incoming_files = materialize(
            all_files.select(
                F.lit(delivery).alias("delivery"), "file_name", "digest", "file_id"
            )
        )
        new_files = incoming_files.dropna(subset="digest")
        if self._output.has(RECEIVED):
            incoming_files = self._not_received(incoming_files)
            if incoming_files.isEmpty():
                return
            new_files = new_files.join(
                self._output.read(RECEIVED).dropna(subset="loaded"),
                "digest",
                "left_anti",
            )
        files_to_load = materialize(
            top_n_per_group(new_files, ["digest"], ["file_name"], 1).select(
                "file_id", *FILE_KEY_COLUMNS
            )
        )
        with self._output.commit() as commit:
            counts = self._store(
                commit,
                Exports(dialects.records(source.lines), self._schema).only(
                    files_to_load
                ),
                files_to_load,
            )
            commit.append(
                RECEIVED,
                incoming_files.drop("file_id").join(
                    counts, list(FILE_KEY_COLUMNS), "left"
                ),
            )

    def audit(self) -> DataFrame:
        """Profile, clean and reprofile all stored records unless already up to date, and return the file summary.

        The summary has one row per ``delivery`` and ``file_name``. Its ``status`` is REPLAY if an earlier file has
        identical content, SKIPPED for non-data files such as incomplete uploads, and NEW otherwise. Only NEW files
        have ``loaded`` and ``rejected`` records, and ``kept`` counts the records remaining after cleaning.

        Outputs are written to fixed paths: ``account`` (the file summary), ``quarantine``, ``cleaned_csv``,
        ``scored_raw`` and ``scored_cleaned`` as CSV, and ``audit_log``, ``report_raw``, ``report_cleaned`` and both
        score summaries as JSON. Records include their delivery, file name and line number.
        """
        received = self._output.read(RECEIVED)
        tag = run_tag(received, self._rules)
        if self._output.tag(ACCOUNT) != tag:
            digest_summary = materialize(_summarize_by_digest(received))
            records, rejects = (
                _attribute_to_first_files(self._output.read(name), digest_summary)
                for name in (RECORDS, REJECTS)
            )
            with self._output.commit(tag) as commit, BackgroundTasks(
                self._output.spark
            ) as background:
                background.submit(write_profile, commit, records, self._rules, RAW)
                commit.replace(QUARANTINE, rejects, CSV)
                cleaned = write_remediation(commit, records, self._rules)
                commit.replace(
                    ACCOUNT, _build_file_summary(received, digest_summary, cleaned), CSV
                )
                write_profile(commit, cleaned, self._rules, CLEANED)
        return self._output.read(ACCOUNT)

    def _not_received(self, incoming_files: DataFrame) -> DataFrame:
        existing_files = self._output.read(RECEIVED).select(
            *FILE_KEY_COLUMNS, F.struct("digest").alias("before")
        )
        joined = materialize(
            incoming_files.join(existing_files, list(FILE_KEY_COLUMNS), "left")
        )
        if (
            conflict := joined.filter(F.col("digest") != F.col("before.digest"))
            .orderBy(*FILE_KEY_COLUMNS)
            .first()
        ):
            file_label = f"{conflict.file_name} of delivery {conflict.delivery}"
            raise DeliveryConflictError(
                f"{file_label} was received with other content; give this delivery a new number"
            )
        return joined.filter(F.isnull("before")).drop("before")

    def _store(self, commit: Commit, exports: Exports, files: DataFrame) -> DataFrame:
        """Append the records of ``files`` to the commit and return per-file ``loaded`` and ``rejected`` counts."""

        def add_location(records: DataFrame, column_names: list[str]) -> DataFrame:
            return skew_join(records, files, ["file_id"], "inner").select(
                *LOCATION_COLUMNS, *map(column, column_names)
            )

        with exports.parsed_once():
            loaded_future = commit.append(
                RECORDS, add_location(exports.loaded(), self._schema.names)
            )
            rejected_future = commit.append(
                REJECTS, add_location(exports.rejected(), list(REJECTION_COLUMNS))
            )
            futures = {"loaded": loaded_future, "rejected": rejected_future}
            status_flags = [
                future.result().select(*FILE_KEY_COLUMNS, F.lit(True).alias(name))
                for name, future in futures.items()
            ]
        return (
            union_all([files, *status_flags])
            .groupBy(*FILE_KEY_COLUMNS)
            .agg(*(F.count(name).alias(name) for name in futures))
        )


def _summarize_by_digest(received: DataFrame) -> DataFrame:
    """Return each digest's ``first`` file, the file its records were ``stored`` under, and its record counts."""
    file_key = F.struct(*FILE_KEY_COLUMNS)
    return (
        received.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min(file_key).alias("first"),
            F.max_by(file_key, "loaded").alias("stored"),
            *(F.max(name).alias(name) for name in ("loaded", "rejected")),
        )
    )


def _attribute_to_first_files(
    records: DataFrame, digest_summary: DataFrame
) -> DataFrame:
    """Attribute stored records to the first file with the same digest. A no-op unless that file arrived late."""
    reassignments = digest_summary.filter(F.col("first") != F.col("stored")).select(
        "stored.*", F.col("first").alias("_first")
    )
    if reassignments.isEmpty():
        return records
    resolved_keys = {
        name: F.coalesce(F.col("_first")[name], name) for name in FILE_KEY_COLUMNS
    }
    return (
        skew_join(records, reassignments, FILE_KEY_COLUMNS)
        .withColumns(resolved_keys)
        .drop("_first")
    )


def _build_file_summary(
    received: DataFrame, digest_summary: DataFrame, cleaned: DataFrame
) -> DataFrame:
    status = (
        F.when(F.isnull("digest"), SKIPPED)
        .when(F.isnull("loaded"), REPLAY)
        .otherwise(NEW)
    )
    counts = (F.zeroifnull(name).alias(name) for name in ("loaded", "rejected", "kept"))
    return (
        received.select(*FILE_KEY_COLUMNS, "digest")
        .join(
            digest_summary.select("first.*", "loaded", "rejected"),
            list(FILE_KEY_COLUMNS),
            "left",
        )
        .join(
            cleaned.groupBy(*FILE_KEY_COLUMNS).agg(F.count("*").alias("kept")),
            list(FILE_KEY_COLUMNS),
            "left",
        )
        .select(*FILE_KEY_COLUMNS, status.alias("status"), *counts)
    )
