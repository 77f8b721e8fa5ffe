"""Synthetic text and DataFrames for testing the corpus operators."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ka lo mi ren tu sha ve nor il ad que stri".split()
_STOP_WORDS = "the of and a to in is it".split()

# Internal and output column names used by the operators.
CLASHING_NAMES = (
    "row key_id key_text key_rest size target taken weight epoch score predicted line parts cuts site n_removed "
    "fingerprint first bytes start result pii contaminated part count page host path rank_no _salt _slice "
    "word run n length block vector width cell rank anchor_id content offset"
).split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words, with different text for each seed."""
    rng = random.Random(seed)
    tokens, is_sentence_start = [], True
    for _ in range(words):
        is_stop_word = rng.random() < 0.35
        word = (
            rng.choice(_STOP_WORDS)
            if is_stop_word
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        punctuation = rng.choices(["", ",", "."], [17, 1, 2])[0]
        tokens.append((word.capitalize() if is_sentence_start else word) + punctuation)
        is_sentence_start = punctuation == "."
    return " ".join(tokens)


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and optional source."""
    return make_df(spark, "doc_id long, text string, source string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own, plus a map column with a dotted name."""
    extra_cols = {
        name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns
    }
    return df.withColumns(extra_cols | {"a.b": F.create_map(F.lit("extra"), F.lit(1))})


def sort_rows(rows: list) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order for comparison."""
    return sorted(map(tuple, rows), key=repr)
