"""Spark catalog helpers: stable view names over changing directories, and bucketed reads and writes."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowgauge.functions.fields import quoted
from rowgauge.sources.csv_files import CSV_OPTIONS
from rowgauge.sources.storage import Folder


def ensure_database(spark: SparkSession, name: str, path: str) -> None:
    """Create a catalog database located at ``path`` if it does not already exist."""
    if not spark.catalog.databaseExists(name):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_text(Folder(spark, path).location())}"
        )


def create_or_replace_views(
    spark: SparkSession,
    database: str,
    name: str,
    file_format: str,
    schema: StructType,
    paths: Sequence[str],
) -> None:
    """Create or replace a persistent view over Parquet, CSV or JSON directories. Fails if a table has that name.

    For CSV, a second view, ``<name>_text``, exposes the raw string values.
    """

    def create_view(
        view_name: str, columns: Iterable[str], source_format: str, options: str = ""
    ) -> None:
        locations = (quoted(Folder(spark, path).location()) for path in paths)
        select_list = ", ".join(columns)
        query = " UNION ALL ".join(
            f"SELECT {select_list} FROM {source_format}.{location} {options}"
            for location in locations
        )
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{quoted(view_name)} AS {query}")

    if file_format == "json":
        create_view(
            name, [f"inline(array(from_json(value, {_text(schema.toDDL())})))"], "text"
        )
    elif file_format == "csv":
        cast_exprs = (
            f"try_cast({quoted(f.name)} AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in schema
        )
        csv_options = ", ".join(
            f"{_text(key)} = {_text(value)}"
            for key, value in (CSV_OPTIONS | {"multiLine": True}).items()
        )
        create_view(name, cast_exprs, "csv", f"WITH ({csv_options})")
        create_view(
            f"{name}_text", map(quoted, schema.names), "csv", f"WITH ({csv_options})"
        )
    else:
        create_view(name, map(quoted, schema.names), "parquet")


def write_bucketed(df: DataFrame, path: str, bucket_col: str, num_buckets: int) -> None:
    """Write ``df`` to a new Parquet directory, bucketed by ``bucket_col`` with one file per bucket."""
    spark = df.sparkSession
    with _temp_table_name(spark) as table:
        writer = df.repartition(num_buckets, bucket_col).write.bucketBy(
            num_buckets, bucket_col
        )
        writer.saveAsTable(table, "parquet", path=Folder(spark, path).location())


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bucket_col: str,
    num_buckets: int,
) -> DataFrame:
    """Read the output of :func:`write_bucketed` so that Spark can join on ``bucket_col`` without shuffling it."""
    table_clauses = f"CLUSTERED BY ({quoted(bucket_col)}) INTO {num_buckets} BUCKETS LOCATION {_text(Folder(spark, path).location())}"
    with _temp_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {table_clauses}"
        )
        return spark.table(table)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, as bucketing requires a table. Dropping it on exit keeps the data files."""
    name = f"rowgauge_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _text(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
