"""Cell-level CSV parsing.

``from_csv`` requires a fixed schema and silently repairs malformed quoting. Export schemas vary
and malformed records must be reported, so records are split with a regular expression instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that spreadsheet and DataFrame tools write for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_UNCLOSED_CELL_PATTERN = r'"(?:[^"]++|"")*+'
_COMPLETE_CELL_PATTERN = rf'{_UNCLOSED_CELL_PATTERN}"(?=,)|(?!")[^,]*+'

# Match the next complete cell and its comma, or capture a lone quote as a sentinel for a malformed remainder.
_NEXT_CELL_PATTERN = rf'(?s)\G({_COMPLETE_CELL_PATTERN}|")(?:,|.+)'


def split_cells(record: Column) -> Column:
    """Split a record into raw cells, preserving quotes. See :func:`has_malformed_quoting`."""
    quoted_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_NEXT_CELL_PATTERN), 1
    )
    return F.when(record.contains('"'), quoted_cells).otherwise(F.split(record, ","))


def has_malformed_quoting(cells: Column) -> Column:
    """Return true if a quoted cell is unterminated or has characters after its closing quote."""
    return F.array_contains(cells, '"')


def ends_inside_quotes(text: Column) -> Column:
    """Return true if the text is a valid record prefix that ends inside a quoted cell."""
    return text.rlike(
        rf"\A(?:(?:{_COMPLETE_CELL_PATTERN}),)*+{_UNCLOSED_CELL_PATTERN}\z"
    )


def is_complete_record(text: Column) -> Column:
    """Return true if the text is a complete record with valid quoting."""
    return F.concat(text, F.lit(",")).rlike(rf"\A(?:(?:{_COMPLETE_CELL_PATTERN}),)*+\z")


def unquote(cell: Column) -> Column:
    """Remove the enclosing quotes from a :func:`split_cells` cell and unescape its doubled quotes."""
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def is_missing_token(
    content: Column, tokens: tuple[str, ...] = MISSING_TOKENS
) -> Column:
    """Return true if the untrimmed content is a missing-value token."""
    return content.isin(*tokens)
