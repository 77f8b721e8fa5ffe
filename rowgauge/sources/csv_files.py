"""Read and write CSV files with headers, preserving whitespace, quotes and embedded newlines."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Container, Sequence
from urllib import parse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from rowgauge.functions.csv_cells import MISSING_TOKENS, is_missing_token, unquote
from rowgauge.functions.dates import parse_date
from rowgauge.functions.fields import Fields, column
from rowgauge.functions.numbers import is_integer, parse_number, format_plain_decimal
from rowgauge.scale.joins import skew_join
from rowgauge.scale.ordering import with_block_offsets
from rowgauge.scale.scratch import materialize, spill
from rowgauge.sources.csv_records import (
    POSITION_COLUMNS,
    REJECTION_COLUMNS,
    get_data_records,
    extract_headers,
    with_cells,
)
from rowgauge.sources.dialects import DEFAULT_DIALECTS, Dialects
from rowgauge.sources.listing import NULL_PARTITION
from rowgauge.sources.storage import literal
from rowgauge.sources.text_files import TextFiles

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_LINES_PER_BLOCK = 20_000

# Matches a Hive-style partition directory (column=value).
_PARTITION_DIR_PATTERN = re.compile(r"(?<![^/])([^/=]+)=([^/]*)/")


class MalformedCsvError(ValueError):
    """Raised when CSV files cannot be loaded into one table without data loss."""


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with headers to a new directory, using ISO dates, plain decimals and empty cells for null and NaN."""
    formatted_doubles = {
        name: format_plain_decimal(column(name))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    formatted_df = df.select(Fields(df).values(df.columns)).withColumns(
        formatted_doubles
    )
    formatted_df.write.options(**CSV_OPTIONS, emptyValue="", lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    *,
    missing: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Read the output of :func:`write_csv`, with one task per file. Use :func:`load_csv` for any other CSV.

    The read fails if a header or a record's cell count does not match ``schema``. Cells that equal a
    ``missing`` token or cannot be cast to their type become null.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).schema(string_schema)
    raw_df = reader.csv(
        [
            literal(input_path)
            for input_path in ([path] if isinstance(path, str) else path)
        ]
    )
    return raw_df.select(
        [_cast_column(field.name, field.dataType, missing) for field in schema]
    )


def load_csv(
    spark: SparkSession,
    path: str,
    types: StructType | str | None = None,
    *,
    position: str | None = "row_id",
    missing: tuple[str, ...] = MISSING_TOKENS,
    quarantine: Callable[[DataFrame], object] | None = None,
    dialects: Dialects = DEFAULT_DIALECTS,
) -> DataFrame:
    """Load a CSV file, or all files under a directory, into a DataFrame suitable for repeated use.

    Files need a header but may have any name, size and columns. Cells are mapped to columns by exact header name,
    and columns absent from a file are null. Columns listed in ``types`` use the declared type; the rest are inferred
    as bigint, double or string from all their values. Unless the files already have a ``position`` column, one is
    added with 1-based record numbers, ordered by file name and line number. Partition directories such as
    ``office=east`` become columns. Each file's dialect is detected from the candidates in ``dialects``.

    Records with invalid UTF-8, malformed quoting or the wrong cell count are passed to ``quarantine`` as a DataFrame
    with their ``file``, ``line_no``, ``reason`` and text; an empty line counts as a single-cell record. Without a
    quarantine, empty lines are skipped and other malformed records raise :class:`MalformedCsvError`.
    """
    types = StructType.fromDDL(types) if isinstance(types, str) else types
    declared_types = {field.name: field.dataType for field in types or []}
    source = TextFiles(spark, path)
    records = dialects.records(source.lines)
    records = records if quarantine else records.filter(F.col("record_text") != "")
    names, layouts = _merge_headers(extract_headers(records), declared_types)
    if not names:
        raise MalformedCsvError(f"{path} has no readable header")
    data_records = get_data_records(records, layouts)
    generated_cols = (
        {position: F.col("record_no")} if position and position not in names else {}
    )
    validated_df = with_cells(
        _with_record_numbers(data_records) if generated_cols else data_records
    )

    is_valid = F.isnull("reason")
    raw_cells = (F.get("cells", F.get("places", index)) for index in range(len(names)))
    unquoted_cells = (
        F.when(is_valid, unquote(cell)).alias(f"cell_{index}")
        for index, cell in enumerate(raw_cells)
    )
    pruned_df = validated_df.withColumn(
        "record_text", F.when(~is_valid, F.col("record_text"))
    )
    parsed_df = spill(
        pruned_df.select(
            *POSITION_COLUMNS,
            *REJECTION_COLUMNS,
            *generated_cols.values(),
            *unquoted_cells,
        )
    )
    (quarantine or _raise_if_malformed)(
        parsed_df.filter(~is_valid)
        .join(source.files, "file_id")
        .select("file", "line_no", *REJECTION_COLUMNS)
    )

    valid_df, partition_cols = _with_partition_columns(
        parsed_df.filter(is_valid), source, [*generated_cols, *names]
    )
    source_cols = {
        name: F.col(f"cell_{index}") for index, name in enumerate(names)
    } | partition_cols
    cells = valid_df.select(
        *(value.alias(name) for name, value in (generated_cols | source_cols).items())
    )
    column_types = (
        _infer_types(
            cells, [name for name in source_cols if name not in declared_types], missing
        )
        | declared_types
    )
    return cells.withColumns(
        {name: _cast_column(name, column_types[name], missing) for name in source_cols}
    )


def infer_type_name(
    cells: Column, missing: Column, numbers: Column, whole_numbers: Column
) -> Column:
    """Infer a column's type name from its cell counts. Integer columns with missing values become double."""
    return (
        F.when((cells == 0) | (missing + numbers < cells), "string")
        .when(whole_numbers == cells, "bigint")
        .otherwise("double")
    )


def cell_counts(
    value: Column, missing: tuple[str, ...] = MISSING_TOKENS
) -> dict[str, Column]:
    """Build the aggregates that :func:`infer_type_name` needs for one column of cell values."""
    is_missing = value.isNull() | is_missing_token(value, missing)
    return {
        "cells": F.count("*"),
        "missing": F.count_if(is_missing),
        "numbers": F.count(F.when(~is_missing, parse_number(value))),
        "whole_numbers": F.count_if(~is_missing & is_integer(value)),
    }


def _with_partition_columns(
    df: DataFrame, source: TextFiles, existing_names: list[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``df`` joined to its partition values, and expressions for partition columns not in ``existing_names``."""

    def parse_partition_spec(path: str) -> dict[str, str | None]:
        pairs = (
            map(parse.unquote, pair) for pair in _PARTITION_DIR_PATTERN.findall(path)
        )
        return {
            name: None if value == NULL_PARTITION else value
            for name, value in pairs
            if name not in existing_names
        }

    file_specs = [
        (file_id, spec)
        for path, file_id in source.ids.items()
        if (spec := parse_partition_spec(path))
    ]
    if not file_specs:
        return df, {}
    partitions_df = materialize(
        df.sparkSession.createDataFrame(
            file_specs, "file_id long, named map<string, string>"
        )
    )
    return skew_join(df, partitions_df, ["file_id"]), {
        name: F.col("named")[name] for _, spec in file_specs for name in spec
    }


def _merge_headers(
    headers: DataFrame, declared_names: Container[str]
) -> tuple[list[str], DataFrame]:
    """Return all column names in order of first appearance, and the headers with each column's index in ``places``.

    A name is suffixed with its 0-based index if it is empty, is duplicated within its header, or is undeclared and
    differs from another only by case.
    """

    def build_column_key(name: Column, index: Column) -> Column:
        prior_occurrences = F.filter(
            F.slice("names", 1, index), lambda other: other == name
        )
        return F.struct(name.alias("name"), F.size(prior_occurrences).alias("repeat"))

    headers = headers.withColumn("columns", F.transform("names", build_column_key))
    cells = headers.select("file_id", F.posexplode("columns"))
    first_occurrences = cells.groupBy("col").agg(
        F.min(F.struct("file_id", "pos")).alias("first")
    )
    column_keys = [
        key for _, key in sorted(first_occurrences.select("first", "col").collect())
    ]
    name_counts = Counter(name.lower() for name, repeat in column_keys if not repeat)
    names = [
        (
            name
            if name
            and not repeat
            and (name in declared_names or name_counts[name.lower()] == 1)
            else f"{name or '_c'}{index}"
        )
        for index, (name, repeat) in enumerate(column_keys)
    ]
    key_structs = (
        F.struct(F.lit(name).alias("name"), F.lit(repeat).alias("repeat"))
        for name, repeat in column_keys
    )
    indices = F.array(
        *(F.array_position("columns", key).cast("int") - 1 for key in key_structs)
    )
    return names, headers.withColumn("places", indices).drop("columns")


def _with_record_numbers(records: DataFrame) -> DataFrame:
    block_keys = ["file_id", "block"]
    blocks = with_block_offsets(
        records.withColumn("block", F.floor(F.col("line_no") / _LINES_PER_BLOCK)),
        block_keys,
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy("line_no")
    )
    return blocks.withColumn("record_no", F.col("_block_start") + block_row_number)


def _raise_if_malformed(rejected: DataFrame) -> None:
    first = rejected.orderBy("file", "line_no").first()
    if first:
        location = f"line {first.line_no} of {first.file}"
        raise MalformedCsvError(
            f"{rejected.count()} records are malformed, first {first.reason} in {location}"
        )


def _infer_types(
    cells: DataFrame, names: Sequence[str], missing: tuple[str, ...]
) -> dict[str, DataType]:
    if not names:
        return {}
    type_names = cells.agg(
        *(infer_type_name(**cell_counts(column(name), missing)) for name in names)
    ).first()
    types_by_name = {
        dtype.simpleString(): dtype
        for dtype in (StringType(), LongType(), DoubleType())
    }
    return {
        name: types_by_name[type_name]
        for name, type_name in zip(names, type_names, strict=True)
    }


def _cast_column(name: str, dtype: DataType, missing: tuple[str, ...]) -> Column:
    cell = column(name)
    if isinstance(dtype, StringType):
        value = cell
    elif isinstance(dtype, DoubleType):
        value = F.when(
            cell.isin("Infinity", "-Infinity"), cell.try_cast(dtype)
        ).otherwise(parse_number(cell))
    elif isinstance(dtype, DateType):
        value = parse_date(cell)
    else:
        value = cell.try_cast(dtype)
    return F.when(~is_missing_token(cell, missing), value).alias(name)
