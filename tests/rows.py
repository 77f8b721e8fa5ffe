"""Helpers for building small test tables. All names, addresses and numbers are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowgauge.presets.deals import DEAL_FIELDS, TABLE_SCHEMAS

VALID_DEAL = {
    "deal_id": "D-1",
    "company_name": "Acme",
    "industry": "Healthcare",
    "focus_area": "Animal Health",
    "deal_type": "Platform",
    "source": "Referral",
    "intermediary": "Firm",
    "deal_stage": "Offer",
    "deal_owner": "Owner",
    "date_sourced": "2024-03-01",
    "date_reviewed": "2024-03-10",
    "stage_date": "2024-04-01",
    "revenue_usd": 10_000_000.0,
    "ebitda_usd": 1_000_000.0,
    "deal_size_usd": 20_000_000.0,
    "primary_contact": "Contact",
    "contact_email": "contact@acme.example",
    "contact_phone": "555-0100",
    "city": "City",
    "state": "ST",
    "notes": "Notes",
}
HEADER = ",".join(DEAL_FIELDS)
NEW_YEAR = datetime(2026, 1, 1)


def deal(row_id: int, **overrides: object) -> dict:
    """Build a deal row from valid defaults and the given overrides."""
    return {"row_id": row_id, **VALID_DEAL, **overrides}


def update(
    update_id: int,
    changed_day: float,
    synced_day: float | None = None,
    **overrides: object,
) -> dict:
    """Build a change feed row. Both timestamps are given as days since :data:`NEW_YEAR`."""
    return {
        "update_id": update_id,
        "changed_at": NEW_YEAR + timedelta(days=changed_day),
        "synced_at": NEW_YEAR
        + timedelta(days=changed_day if synced_day is None else synced_day),
        "is_deleted": False,
        **VALID_DEAL,
        **overrides,
    }


def record(**overrides: str) -> str:
    """Build a deal as a CSV record matching :data:`HEADER`. Overrides are written verbatim, without escaping."""
    return ",".join(str(cell) for cell in {**VALID_DEAL, **overrides}.values())


def make_csv(*row_overrides: dict) -> str:
    """Build CSV text with a header and one :func:`record` per dict of overrides."""
    return "".join(
        f"{line}\n"
        for line in [HEADER, *(record(**overrides) for overrides in row_overrides)]
    )


def write_files(folder: Path, contents: dict[str, str | bytes]) -> str:
    """Write files at paths relative to ``folder`` and return the folder path."""
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def export(file_id: int, *lines: str, first_line: int = 1) -> list[dict]:
    """Build the numbered rows of one export file."""
    numbered_lines = enumerate(lines, first_line)
    return [
        {"file_id": file_id, "line_no": line_no, "record_text": text}
        for line_no, text in numbered_lines
    ]


def arrow_table(schema: StructType | str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a StructType, a DDL string or the name of a CRM table."""
    schema = TABLE_SCHEMAS.get(schema, schema) if isinstance(schema, str) else schema
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from the rows using :func:`arrow_table`."""
    return spark.createDataFrame(arrow_table(schema, rows))


def deals(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a DataFrame with one deal per dict of overrides and row IDs starting at 1."""
    return table(
        spark,
        "crm_deals",
        [deal(row_id, **fields) for row_id, fields in enumerate(overrides, 1)],
    )


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate the expression with each value as column ``x`` and return the results in input order."""
    rows = (
        table(spark, f"place int, x {data_type}", enumerate(values))
        .select("place", expression)
        .collect()
    )
    return [result for _, result in sorted(rows)]


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect the columns in sorted order, as scalars for a single column and tuples otherwise."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
