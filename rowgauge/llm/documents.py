"""Helpers for keying documents and joining results back to the input rows.

A document table has an integer ``doc_id`` and a ``text`` column. Ids may be null or duplicated, so a document is
identified by both. Operators work on narrow tables with this composite key and join back to the wide rows once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_COLUMNS = ["key_id", "key_text"]

# Sentinel for null ids, so that they sort last.
MAX_ID = 2**63 - 1

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select :data:`KEY_COLUMNS` and the given columns. The key is never null and sorts by ``doc_id``."""
    key_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return docs.select(
        key_id.alias("key_id"), F.xxhash64("text").alias("key_text"), *columns
    )


def pack_rows(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Like :func:`select_with_key`, but also nest the input row in a ``row`` struct to avoid column name collisions."""
    return select_with_key(docs, F.struct("*").alias("row"), *columns)


def unpack_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the ``results`` columns, replacing input columns with the same names."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns | {name: column.alias(name) for name, column in results.items()}
        ).values()
    )


def text_or_empty(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(_WORD_PATTERN))).cast("long")
