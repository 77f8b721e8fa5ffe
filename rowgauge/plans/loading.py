"""Load CSV files into one table, accounting for every input line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowgauge.functions.fields import column
from rowgauge.scale.joins import skew_join, union_all
from rowgauge.scale.ordering import with_running_total
from rowgauge.scale.scratch import materialize
from rowgauge.sources.csv_records import REJECTION_COLUMNS
from rowgauge.sources.dialects import DEFAULT_DIALECTS, Dialects
from rowgauge.sources.export_files import ExportFiles
from rowgauge.sources.output import OutputFolder

LOCATION_COLUMNS = ("file_name", "first_line", "last_line")


def run_csv_load(
    path: str,
    schema: StructType,
    output: OutputFolder,
    dialects: Dialects = DEFAULT_DIALECTS,
) -> DataFrame:
    """Load a CSV file or folder and return each record's :data:`LOCATION_COLUMNS`, ``status`` and fields.

    Publishes valid records as ``loaded`` and rejected records, with their reason and raw text, as ``quarantine``.
    In the result, rejected records have null fields and the rejection reason as their status. ``loaded`` can be
    profiled and cleaned directly: its ``row_id`` is a global line number across all files, which preserves input
    order without sorting the records.
    """
    exports = ExportFiles(output.spark, path, schema, dialects)
    fields = [column(name) for name in schema.names]
    line_counts = (
        exports.lines.groupBy("file_id")
        .agg(F.max("line_no").alias("lines"))
        .join(exports.files, "file_id")
    )
    file_offsets = with_running_total(line_counts, [], ["file_id"], F.col("lines"))
    file_offsets = materialize(
        file_offsets.select("file_id", "file_name", "total_before")
    )

    def add_location(records: DataFrame) -> DataFrame:
        return skew_join(records, file_offsets, ["file_id"], "inner").withColumnRenamed(
            "line_no", "first_line"
        )

    row_id = (F.col("total_before") + F.col("first_line")).alias("row_id")
    with exports.parsed_once(), output.commit() as commit:
        loaded_future = commit.replace(
            "loaded",
            add_location(exports.loaded(last_line=True)).select(
                row_id, *LOCATION_COLUMNS, *fields
            ),
        )
        rejected_future = commit.replace(
            "quarantine",
            add_location(exports.rejected(last_line=True)).select(
                *LOCATION_COLUMNS, *REJECTION_COLUMNS
            ),
        )
    return union_all(
        [
            loaded_future.result().select(
                *LOCATION_COLUMNS, F.lit("LOADED").alias("status"), *fields
            ),
            rejected_future.result().select(
                *LOCATION_COLUMNS, F.col("reason").alias("status")
            ),
        ]
    )
