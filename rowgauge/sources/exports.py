"""Parse and validate raw CSV exports stored as one row per record, where each file has its own header."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rowgauge.functions.csv_cells import is_missing_token, unquote
from rowgauge.functions.fields import rows_digest
from rowgauge.functions.numbers import parse_number
from rowgauge.scale.joins import skew_join
from rowgauge.scale.scratch import materialize
from rowgauge.sources.csv_files import cell_counts, infer_type_name
from rowgauge.sources.csv_records import (
    POSITION_COLUMNS,
    REJECTION_COLUMNS,
    get_data_records,
    extract_headers,
    with_cells,
)

_SPAN_COLUMNS = (*POSITION_COLUMNS, "last_line")


class Exports:
    """Raw CSV records (``file_id``, ``line_no``, ``record_text``) parsed against a declared schema.

    The record with the lowest ``line_no`` in each file is its header. Every other record is validated
    independently within its partition, so a file of any size can be parsed in parallel.
    """

    def __init__(self, lines: DataFrame, schema: StructType) -> None:
        self.lines = lines
        self.schema = schema

    @property
    def files(self) -> DataFrame:
        """Each ``file_id`` and its ``file_name``. Raw records have no file name, so the ID is used instead."""
        return self.headers.select("file_id", _file_id_as_name())

    def with_digests(self) -> DataFrame:
        """Return :attr:`files` with a content ``digest`` for each file."""
        digest = rows_digest("line_no", "record_text").alias("digest")
        return self.lines.groupBy("file_id").agg(_file_id_as_name(), digest)

    @cached_property
    def headers(self) -> DataFrame:
        """The ``header_line`` and column ``names`` per ``file_id``. ``names`` is empty if the header is unreadable."""
        return extract_headers(self.lines)

    def only(self, files: DataFrame) -> Exports:
        """Filter to the exports whose ``file_id`` is in ``files``. Records from other files are not parsed."""
        subset = Exports(self.lines, self.schema)
        subset.headers = materialize(self.headers.join(files, "file_id", "left_semi"))
        return subset

    def loaded(self, *, last_line: bool = False) -> DataFrame:
        """Return valid records as typed rows, prefixed with ``file_id``, ``line_no`` and optionally ``last_line``.

        Cells are mapped to fields by exact header name. Absent fields, missing-value tokens and cells that
        cannot be cast to their type become null.
        """
        typed_cols = (
            _cast_field(F.get("values", index), field)
            for index, field in enumerate(self.schema)
        )
        return self._outcomes.filter(F.isnull("reason")).select(
            *(_SPAN_COLUMNS if last_line else POSITION_COLUMNS), *typed_cols
        )

    def rejected(self, *, last_line: bool = False) -> DataFrame:
        """Return malformed records with their rejection reason and text, which is unchanged if it is valid UTF-8."""
        return self._outcomes.filter(F.isnotnull("reason")).select(
            *(_SPAN_COLUMNS if last_line else POSITION_COLUMNS), *REJECTION_COLUMNS
        )

    @contextmanager
    def parsed_once(self) -> Iterator[None]:
        """Persist the parsed records within the context so that :meth:`loaded` and :meth:`rejected` share one pass."""
        self._outcomes.persist(StorageLevel.DISK_ONLY)
        try:
            yield
        finally:
            self._outcomes.unpersist()

    def inferred_types(self) -> DataFrame:
        """Infer each file's column types from all its valid records, and include the supporting counts."""
        count_exprs = cell_counts(F.col("content"))
        column_stats = (
            self._records.filter(F.isnull("reason"))
            .select("file_id", F.posexplode("cells").alias("index", "cell"))
            .withColumn("content", unquote(F.col("cell")))
            .groupBy("file_id", "index")
            .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        )
        counts = {name: F.zeroifnull(name) for name in count_exprs}
        columns = self.headers.select(
            "file_id", F.posexplode("names").alias("index", "column_name")
        )
        return columns.join(column_stats, ["file_id", "index"], "left").select(
            "file_id",
            (F.col("index") + 1).alias("column_no"),
            "column_name",
            infer_type_name(**counts).alias("inferred_type"),
            counts["cells"].alias("records"),
            counts["missing"].alias("missing"),
            (counts["cells"] - counts["missing"] - counts["numbers"]).alias(
                "non_numeric"
            ),
        )

    def header_drift(self, required_fields: dict[str, tuple[str, ...]]) -> DataFrame:
        """Report each file's number of ``records`` and the schema drift in its header.

        Each entry in ``required_fields`` adds a boolean column indicating whether the header has all those fields.
        """
        declared_names = F.lit(self.schema.names)
        names = F.col("names")
        unknown_names = F.filter(
            names, lambda name: ~F.array_contains(declared_names, name)
        )
        record_counts = self.lines.groupBy("file_id").agg(
            (F.count("*") - 1).alias("records")
        )
        return self.headers.join(record_counts, "file_id").select(
            "file_id",
            "records",
            F.array_join(F.array_except(declared_names, names), ",").alias(
                "missing_fields"
            ),
            F.array_join(unknown_names, ",").alias("unknown_columns"),
            (
                F.array_intersect(names, declared_names)
                != F.array_intersect(declared_names, names)
            ).alias("reordered"),
            *(
                has_columns(names, F.lit(list(fields))).alias(name)
                for name, fields in required_fields.items()
            ),
        )

    def resent(self) -> DataFrame:
        """Find files that duplicate an earlier file (``first_file_id``), ignoring line order.

        Files are compared by a 128-bit sum of their line hashes. Files with no records are excluded.
        """
        hash_sums = (
            F.sum(F.xxhash64(F.lit(seed), "record_text").cast("decimal(20, 0)"))
            for seed in range(2)
        )
        digests = self.lines.groupBy("file_id").agg(
            (F.count("*") - 1).alias("records"), F.array(*hash_sums).alias("digest")
        )
        files = materialize(digests.filter(F.col("records") > 0))
        first_files = files.groupBy("records", "digest").agg(
            F.min("file_id").alias("first_file_id")
        )
        matched_df = skew_join(files, first_files, ["records", "digest"], "inner")
        return matched_df.filter(F.col("file_id") > F.col("first_file_id")).select(
            "file_id", "first_file_id", "records"
        )

    @cached_property
    def _records(self) -> DataFrame:
        """All data records with their ``cells``, header layout and rejection ``reason``, if any."""
        indices = F.transform(
            F.lit(self.schema.names),
            lambda name: F.array_position("names", name).cast("int") - 1,
        )
        return with_cells(
            get_data_records(self.lines, self.headers.withColumn("places", indices))
        )

    @cached_property
    def _outcomes(self) -> DataFrame:
        """Parse results: ``values`` in schema order for valid records, and the record text for rejected ones."""
        unquoted_cells = F.transform(
            F.transform("places", lambda index: F.get("cells", index)), unquote
        )
        values = F.transform(
            unquoted_cells, lambda cell: F.when(~is_missing_token(cell), cell)
        )
        is_valid = F.isnull("reason")
        text = F.col("record_text")
        last_line = (
            F.col("line_no")
            + F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("\n")))
        )
        pruned_df = self._records.withColumns(
            {"last_line": last_line, "record_text": F.when(~is_valid, text)}
        )
        return pruned_df.select(
            *_SPAN_COLUMNS, *REJECTION_COLUMNS, F.when(is_valid, values).alias("values")
        )


def has_columns(names: Column, required_names: Column) -> Column:
    """Check whether a header's ``names`` include every element of the ``required_names`` array."""
    return F.size(F.array_except(required_names, names)) == 0


def _file_id_as_name() -> Column:
    return F.col("file_id").cast("string").alias("file_name")


def _cast_field(text: Column, field: StructField) -> Column:
    value = (
        parse_number(text)
        if isinstance(field.dataType, DoubleType)
        else text.try_cast(field.dataType)
    )
    return value.alias(field.name)
