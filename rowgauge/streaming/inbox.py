"""Streaming ingestion from a directory where files may have arbitrary names, reuse names or be delivered twice.

Spark's file source tracks files by path. It silently ignores a new file with an old name, reprocesses a renamed one,
and skips hidden files and files more than a week older than the newest. The job therefore watches a landing
directory instead of the inbox, and incoming files are deduplicated by content as they are copied there.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowgauge.functions.fields import column, rows_digest
from rowgauge.scale.joins import skew_join
from rowgauge.scale.scratch import materialize
from rowgauge.sources.csv_files import MalformedCsvError
from rowgauge.sources.csv_records import POSITION_COLUMNS
from rowgauge.sources.dialects import DEFAULT_DIALECTS, Dialects
from rowgauge.sources.listing import list_files, warn_skipped_files
from rowgauge.sources.parquet_files import (
    is_parquet_dataset,
    list_parquet,
    read_parquet_files,
)
from rowgauge.sources.storage import Folder, StoredFile, literal
from rowgauge.sources.text_files import IncompleteReadError, TextFiles

NEW, REPLAY = "NEW", "REPLAY"

_FILE_LOG_SCHEMA = "file_id long, file_name string, size long, modified long, digest string, status string"
_LISTING_SCHEMA = "file_name string, file string, size long, modified long"
_FILE_STATE_COLUMNS = ["file_name", "size", "modified"]
_SOURCE_FILE_COLUMN = "_arrived_in"

_log = logging.getLogger(__name__)


class Inbox:
    """Exposes files arriving anywhere under ``path`` as a stream with ``schema``, deduplicated by file content.

    Files are Parquet, or CSV if ``schema`` is the export record schema; CSV files get increasing IDs by arrival and
    name. CSV files are duplicates if their bytes match, and Parquet files if they have the same rows in the same order.
    A file is reread only if its size or modification time changes, and may be removed once ingested. It must appear
    atomically, e.g. by a rename: a file that grows later is treated as a new file. Zero-byte files are skipped.

    Ingested rows and the file log are stored under ``job_dir``. A single rename publishes both, so an interrupted
    run neither loses nor duplicates data. Use a file system with atomic directory renames, such as HDFS.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        job_dir: str,
        dialects: Dialects = DEFAULT_DIALECTS,
    ) -> None:
        self._spark = spark
        self._path = path
        self._dialects = dialects
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._drafts = f"{job_dir}/_inbox/drafts"
        self._landed = f"{job_dir}/_inbox/landed"
        self._reported: set[str] = set()

    def feed(
        self,
        start_query: Callable[[DataFrame], StreamingQuery],
        every: str | None = None,
    ) -> None:
        """Ingest the available files, call ``start_query`` on the stream, and wait for the query to terminate.

        If ``every`` is set, e.g. "1 minute", the inbox is polled at that interval and a file that changes during
        a read is retried on the next poll. Otherwise such a file raises :class:`IncompleteReadError`.
        """
        if not every:
            self.take_in()
            start_query(self.stream()).awaitTermination()
            return
        poll_seconds = (
            self._spark.range(1)
            .select(F.expr(f"INTERVAL {every}"))
            .first()[0]
            .total_seconds()
        )
        query = start_query(self.stream())
        try:
            self._take_in_or_wait()
            while not query.awaitTermination(max(poll_seconds, 1)):
                self._take_in_or_wait()
        finally:
            query.stop()

    def stream(self) -> DataFrame:
        """Stream all current and future rows in the landing directory. Rows ingested together share a micro-batch."""
        if not (landing_folder := Folder(self._spark, self._landed)).exists():
            landing_folder.create("_watched", self._path)
        return self._spark.readStream.schema(self._schema).parquet(
            literal(self._landed), recursiveFileLookup=True
        )

    def account(self) -> DataFrame:
        """Read the file log: one row per file version, with its ``digest`` and ``status`` (NEW, or REPLAY if duplicate)."""
        latest = sorted(Folder(self._spark, self._landed).names())[-1:]
        paths = (literal(f"{self._landed}/{name}/_account/files") for name in latest)
        return self._spark.read.schema(_FILE_LOG_SCHEMA).parquet(*paths)

    def take_in(self) -> int:
        """Ingest new or modified files, skipping duplicate content. Return the file count, including duplicates."""
        target_dir = (
            f"{self._landed}/{len(list(Folder(self._spark, self._landed).names())):012}"
        )
        file_log_df = self.account()
        folder = Folder(self._spark, self._path)
        is_parquet = folder.exists() and is_parquet_dataset(folder)
        if not (files := self._arrivals(file_log_df, is_parquet)):
            return 0
        if is_parquet_dataset(folder) != is_parquet:
            raise IncompleteReadError(
                f"the first files arrived in {self._path} while it was listed"
            )
        records_df, digests_df = (
            self._parquet_rows(files) if is_parquet else self._csv_records(files)
        )
        listing_df = self._spark.createDataFrame(
            [(n, *file) for n, file in files.items()],
            f"file_id long, {_LISTING_SCHEMA}",
        )
        incoming_df = materialize(
            _with_status(
                materialize(listing_df.join(digests_df, "file_id", "left")), file_log_df
            )
        )

        staging_dir = f"{self._drafts}/{uuid.uuid4().hex}"
        new_ids_df = incoming_df.filter(F.col("status") == NEW).select(
            F.col("file_id").alias(_SOURCE_FILE_COLUMN)
        )
        skew_join(records_df, new_ids_df, [_SOURCE_FILE_COLUMN], "left_semi").drop(
            _SOURCE_FILE_COLUMN
        ).write.parquet(f"{staging_dir}/rows")
        file_log_df.unionByName(incoming_df.select(file_log_df.columns)).write.parquet(
            f"{staging_dir}/_account/files"
        )
        for file in files.values():
            if not folder.still_has(file):
                raise IncompleteReadError(
                    f"{file.uri} changed while it was read; is it still being written?"
                )
        Folder(self._spark, staging_dir).move_to(target_dir)
        return len(files)

    def _take_in_or_wait(self) -> None:
        try:
            self.take_in()
        except IncompleteReadError as error:
            _log.warning("Trying again later: %s", error)

    def _arrivals(
        self, file_log_df: DataFrame, is_parquet: bool
    ) -> dict[int, StoredFile]:
        """Return the data files that are new or modified relative to the file log, keyed by the next available IDs."""
        folder = Folder(self._spark, self._path)
        listed, skipped = (
            list_parquet(self._spark, self._path) if is_parquet else list_files(folder)
        )
        warn_skipped_files(
            folder, (file for file in skipped if file.name not in self._reported)
        )
        self._reported = {file.name for file in skipped if file.size}
        listing_df = self._spark.createDataFrame(
            [tuple(file) for file in listed if file.size], _LISTING_SCHEMA
        )
        new_files = sorted(
            listing_df.join(file_log_df, _FILE_STATE_COLUMNS, "left_anti")
            .select(listing_df.columns)
            .collect()
        )
        return (
            dict(
                enumerate(
                    (StoredFile(*row) for row in new_files), file_log_df.count() + 1
                )
            )
            if new_files
            else {}
        )

    def _parquet_rows(
        self, files: dict[int, StoredFile]
    ) -> tuple[DataFrame, DataFrame]:
        df = read_parquet_files(self._spark, files, self._schema, _SOURCE_FILE_COLUMN)
        columns = list(map(column, self._schema.names))
        # Hashing ignores nulls, so without null flags a value could shift to the next column and keep the same digest.
        digest = rows_digest("_metadata.row_index", *columns, *map(F.isnull, columns))
        return df, df.groupBy(F.col(_SOURCE_FILE_COLUMN).alias("file_id")).agg(
            digest.alias("digest")
        )

    def _csv_records(self, files: dict[int, StoredFile]) -> tuple[DataFrame, DataFrame]:
        if self._schema.names != [*POSITION_COLUMNS, "record_text"]:
            raise MalformedCsvError(
                f"this job takes Parquet files, and {self._path} holds others"
            )
        source = TextFiles(
            self._spark, self._path, lambda _: files.keys(), only=files.values()
        )
        records_df = self._dialects.records(source.lines).withColumn(
            _SOURCE_FILE_COLUMN, F.col("file_id")
        )
        return records_df, source.with_digests().select("file_id", "digest")


def _with_status(incoming_df: DataFrame, file_log_df: DataFrame) -> DataFrame:
    """Mark the first file per digest as NEW and the rest as REPLAY. Files with no rows and thus no digest are NEW."""
    all_files_df = file_log_df.select("file_id", "digest").union(
        incoming_df.select("file_id", "digest")
    )
    first_ids_df = materialize(
        all_files_df.dropna().groupBy("digest").agg(F.min("file_id").alias("first"))
    )
    status = F.when(F.col("first") < F.col("file_id"), REPLAY).otherwise(NEW)
    return skew_join(incoming_df, first_ids_df, ["digest"]).withColumn("status", status)
