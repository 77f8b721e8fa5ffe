"""Helpers for comparing Spark results with equivalent DuckDB queries."""

from __future__ import annotations

import importlib
import math
from collections.abc import Iterable
from importlib.util import find_spec
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from rowgauge.queries.catalog import Query

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def get_reference_sql(query: Query) -> str | None:
    """Return a query's SQL from its companion module, or None for approximate queries, which have none."""
    module = f"{query.__module__}_sql"
    return (
        getattr(importlib.import_module(module), query.__name__.upper())
        if find_spec(module)
        else None
    )


def open_tables(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``result`` has the same column names, types and rows as ``sql``, ignoring row order."""
    with open_tables(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating only floating-point error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_same_value, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11)
    return got == wanted
