"""Read a job's input from a catalog table, Parquet or CSV."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowgauge.functions.fields import column
from rowgauge.scale.ordering import with_block_offsets
from rowgauge.scale.scratch import spill
from rowgauge.sources.csv_files import load_csv
from rowgauge.sources.dialects import DEFAULT_DIALECTS, Dialects
from rowgauge.sources.export_files import ExportFiles
from rowgauge.sources.exports import Exports
from rowgauge.sources.parquet_files import is_parquet_dataset, read_parquet
from rowgauge.sources.storage import Folder

_TABLE_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*){0,2}(?<!\.csv)(?<!\.parquet)")


def open_input(
    spark: SparkSession,
    source: str,
    types: StructType | str | None = None,
    *,
    position: str | None = "row_id",
    quarantine: Callable[[DataFrame], object] | None = None,
    dialects: Dialects = DEFAULT_DIALECTS,
) -> DataFrame:
    """Read a catalog table, a Parquet file or directory, or CSV with headers. File format is detected from content.

    If the ``position`` column is absent, it is added with row numbers ordered by file name and position in the
    file. The other options apply to CSV only; see :func:`~rowgauge.sources.csv_files.load_csv`.
    """
    stored_df = _open_stored(spark, source)
    if stored_df is None:
        return load_csv(
            spark,
            source,
            types,
            position=position,
            quarantine=quarantine,
            dialects=dialects,
        )
    return (
        stored_df
        if position is None or position in stored_df.columns
        else _with_position_column(stored_df, position)
    )


def open_exports(
    spark: SparkSession,
    source: str,
    schema: StructType,
    dialects: Dialects = DEFAULT_DIALECTS,
) -> Exports:
    """Read raw export records from a catalog table or Parquet, or ingest them from a directory of CSV files."""
    stored_df = _open_stored(spark, source)
    return (
        ExportFiles(spark, source, schema, dialects)
        if stored_df is None
        else Exports(stored_df, schema)
    )


def _open_stored(spark: SparkSession, source: str) -> DataFrame | None:
    if _is_table(spark, source):
        return spark.table(source)
    if not (root := Folder(spark, source)).exists():
        raise FileNotFoundError(
            f"{source} is neither a catalog table nor a file or folder"
        )
    return read_parquet(spark, source) if is_parquet_dataset(root) else None


def _is_table(spark: SparkSession, source: str) -> bool:
    try:
        return bool(_TABLE_NAME.fullmatch(source)) and spark.catalog.tableExists(source)
    except AnalysisException as error:
        # A file name such as "deals.csv.gz" parses as a table identifier in a nonexistent catalog.
        if error.getCondition() != "REQUIRES_SINGLE_PART_NAMESPACE":
            raise
        return False


def _with_position_column(df: DataFrame, position: str) -> DataFrame:
    metadata_cols = {
        "_file": F.col("_metadata.file_path"),
        "_index": F.col("_metadata.row_index"),
    }
    try:
        indexed_df = df.withColumns(metadata_cols)
    except AnalysisException:
        # Only Parquet exposes a row index. A view has no defined row order until it is written to disk.
        indexed_df = spill(df).withColumns(metadata_cols)
    row_number = F.col("_block_start") + F.col("_index") + 1
    return with_block_offsets(indexed_df, ["_file"]).select(
        row_number.alias(position), *map(column, df.columns)
    )
