"""Detect Parquet files by content and read all of them under a path, regardless of file name."""

from __future__ import annotations

import re
from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from rowgauge.sources.listing import (
    NULL_PARTITION,
    is_hidden,
    list_files,
    mount,
    find_unreachable_files,
    warn_skipped_files,
)
from rowgauge.sources.storage import Folder, StoredFile, literal

# Magic bytes at both ends of plaintext and encrypted files. The minimum size covers both plus the footer length field.
_MAGIC_BYTES = (b"PAR1", b"PARE")
_MIN_FILE_BYTES = 12

# Parquet files that are not table data: footer summaries, and logs and temporary files in hidden directories.
_METADATA_PATH_PATTERN = re.compile(
    r"(?:\A|/)(?:(?:_metadata|_common_metadata)\Z|(?:\.[^/]*|_[^/=]*)/)"
)
_FILE_NO = "_file_no"


def is_parquet_dataset(folder: Folder) -> bool:
    """Return whether the path is a Parquet file or directory, based on the first non-empty visible file if there is one."""
    hidden_files = []
    for file in folder.walk():
        if is_hidden(file):
            hidden_files.append(file)
        elif file.size:
            return _is_parquet(folder, file)
    return any(_is_parquet(folder, file) for file in hidden_files)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory recursively, as a single scan whose file paths sort in file name order.

    A partition directory such as ``office=east`` adds a column, which is null for files outside such directories.
    ``_late.parquet`` is read like any other file. Hidden directories, footer summaries and hidden non-Parquet files are
    skipped with a warning. For streaming output, the sink's metadata log determines which files are read. Schemas are
    merged across files, with nulls for missing columns. Conflicting column types raise an error.
    """
    reader = spark.read.option("mergeSchema", True)
    if _is_stream_output(Folder(spark, path)):
        return reader.parquet(literal(path))
    files, skipped = list_parquet(spark, path)
    warn_skipped_files(Folder(spark, path), skipped)
    partition_cols = list(
        dict.fromkeys(name for file in files for name in _parse_partition_values(file))
    )
    # In a partitioned dataset, Spark skips or rejects any file that does not match the partition layout exactly.
    has_uniform_layout = not partition_cols or all(
        _matches_partition_layout(file, partition_cols) for file in files
    )
    if (
        has_uniform_layout
        and not find_unreachable_files(path, files)
        and not any(":" in file.name for file in files)
    ):
        return reader.parquet(literal(path), recursiveFileLookup=not partition_cols)
    return _read_mounted(reader, dict(enumerate(files)), partition_cols).drop(_FILE_NO)


def list_parquet(
    spark: SparkSession, path: str
) -> tuple[list[StoredFile], list[StoredFile]]:
    """Return the data files that :func:`read_parquet` reads and the files it skips."""
    listed, skipped = list_files(folder := Folder(spark, path))
    if _is_stream_output(folder):
        committed_paths = {
            urlsplit(uri).path for uri in spark.read.parquet(literal(path)).inputFiles()
        }
        data_files = {
            file for file in listed if urlsplit(file.uri).path in committed_paths
        }
    else:
        candidates = (
            file
            for file in listed
            if file.size and not _METADATA_PATH_PATTERN.search(file.name)
        )
        data_files = {
            file
            for file in candidates
            if not is_hidden(file) or _is_parquet(folder, file)
        }
    return sorted(data_files), [
        *skipped,
        *(file for file in listed if file not in data_files),
    ]


def read_parquet_files(
    spark: SparkSession,
    files: Mapping[int, StoredFile],
    schema: StructType,
    id_col: str,
) -> DataFrame:
    """Read only the given files with ``schema``, adding each file's key as the column ``id_col``."""
    df = _read_mounted(spark.read.schema(schema), files, [])
    return df.withColumn(id_col, df[_FILE_NO].cast("long")).drop(_FILE_NO)


def _read_mounted(
    reader: DataFrameReader, files: Mapping[int, StoredFile], partition_cols: list[str]
) -> DataFrame:
    aliases = {
        file: _build_alias_path(file_no, file, partition_cols)
        for file_no, file in files.items()
    }
    root, options = mount(aliases)
    paths = (root + literal(alias) for alias in aliases.values())
    return reader.options(**options, basePath=f"{root}/table").parquet(*paths)


def _is_stream_output(folder: Folder) -> bool:
    return folder.is_folder() and folder.has("_spark_metadata")


def _is_parquet(folder: Folder, file: StoredFile) -> bool:
    """Check the magic bytes. A truncated ``.parquet`` file still passes, so that reading it fails with a clear error."""
    if file.size < _MIN_FILE_BYTES:
        return False
    head, tail = folder.ends_of(file, len(_MAGIC_BYTES[0]))
    return head in _MAGIC_BYTES and (tail == head or file.name.endswith(".parquet"))


def _parse_partition_values(file: StoredFile) -> dict[str, str]:
    return dict(
        dir_name.split("=", 1)
        for dir_name in file.name.split("/")[:-1]
        if "=" in dir_name
    )


def _matches_partition_layout(file: StoredFile, partition_cols: list[str]) -> bool:
    return list(_parse_partition_values(file)) == partition_cols and file.name.count(
        "/"
    ) == len(partition_cols)


def _build_alias_path(file_no: int, file: StoredFile, partition_cols: list[str]) -> str:
    """Build a Spark-readable path that preserves the file's sort order and has one directory per partition column."""
    values = {_FILE_NO: f"{file_no:09}"} | {
        name: _parse_partition_values(file).get(name, NULL_PARTITION)
        for name in partition_cols
    }
    return "/".join(["/table", *map("=".join, values.items()), "part"])
