"""Detect and normalize CSV files with different delimiters, encodings and decimal separators.

A German-locale spreadsheet saves ``Müller AG;1.234,5`` in Windows-1252, while a US one saves ``Müller AG,1234.5``
in UTF-8. Each file's dialect is detected from its content, and its records are normalized to comma-separated UTF-8,
so downstream steps do not need to handle dialects. Lines are converted within their partitions, by multiple tasks per file.
"""

from __future__ import annotations

import codecs
import logging
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.csv_cells import has_malformed_quoting, split_cells
from rowgauge.functions.fields import evaluate_once
from rowgauge.scale.joins import skew_join
from rowgauge.scale.scratch import materialize, spill
from rowgauge.sources.csv_records import POSITION_COLUMNS, lines_to_records

UTF8 = "utf-8"

# Maps every byte to the code point with the same value.
_SINGLE_BYTE_ENCODING = "ISO-8859-1"
_REPLACEMENT_CHAR = "�"
_POSSIBLE_DELIMITERS = set(f"{string.punctuation}\t") - {'"'}
_DECIMAL_COMMA_PATTERN = r'\A("?) *[-+]?(?:[1-9][0-9]{0,2}(?:\.[0-9]{3})++|[0-9]+)(?:,[0-9]+)?(?:[eE][-+]?[0-9]+)? *\1\z'

_log = logging.getLogger(__name__)


class DialectError(ValueError):
    """Raised when a delimiter or code page is not supported."""


@dataclass(frozen=True)
class Dialects:
    """The CSV dialects accepted for an input. Defaults to comma-separated UTF-8 only.

    Attributes:
        delimiters: Candidate delimiters. Each file uses the one that occurs most often outside quotes in its first
            non-empty line. Ties go to the one listed first.
        code_page: A single-byte fallback encoding, such as ``cp1252``. Used if most of a file's non-ASCII lines are
            invalid UTF-8, so one corrupt line does not garble the rest. Never applied to UTF-16 files.
        decimal_comma: Whether to convert numbers such as ``1.234,5`` to ``1234.5``. Applies to every column of
            files that are not comma-delimited.
    """

    delimiters: str = ","
    code_page: str | None = None
    decimal_comma: bool = False

    def __post_init__(self) -> None:
        if not self.delimiters or not set(self.delimiters) <= _POSSIBLE_DELIMITERS:
            raise DialectError(
                f"delimiters must be tabs or punctuation other than quotes, not {self.delimiters!r}"
            )
        if self.decimal_comma and set(self.delimiters) == {","}:
            raise DialectError("decimal commas need another delimiter than the comma")
        if self.code_page:
            _build_decoding_table(self.code_page)

    def records(self, lines: DataFrame) -> DataFrame:
        """Like :func:`~rowgauge.sources.csv_records.lines_to_records`, but normalize records to comma-separated UTF-8.

        Malformed records are not repaired, so they still reach the quarantine. Undecodable records keep their bytes.
        Records with malformed quoting cannot be split into cells, so their delimiters and commas remain swapped.
        """
        self._warn_of_other_delimiters(lines)
        if self == DEFAULT_DIALECTS:
            return lines_to_records(lines)
        file_dialects = self.found_in(lines)
        swapped_lines = skew_join(
            lines, file_dialects, ["file_id"], "inner"
        ).withColumn("value", _swap_delimiter(_decode_bytewise(F.col("value"))))
        records = skew_join(
            lines_to_records(swapped_lines.select(lines.columns)),
            file_dialects,
            ["file_id"],
            "inner",
        )

        text, cells = F.col("record_text"), F.col("cells")
        cells_to_normalize = F.when(F.col("delimiter") != ",", split_cells(text))
        normalized_text = F.when(
            ~has_malformed_quoting(cells),
            F.array_join(F.transform(cells, self._plain_cell), ","),
        )
        return spill(
            records.withColumn("cells", evaluate_once(cells_to_normalize))
            .withColumn("record_text", F.coalesce(normalized_text, text))
            .select(*POSITION_COLUMNS, self._decoded(text).alias("record_text"))
        )

    def found_in(self, lines: DataFrame) -> DataFrame:
        """Detect the ``delimiter`` and ``encoding`` of each ``file_id``. Only counts and headers are shuffled."""
        line = F.col("value")
        non_utf8_vote = (
            F.when(~F.is_valid_utf8(line), 1)
            .when(F.octet_length(line) > F.length(line), -1)
            .otherwise(0)
        )
        header_line = F.coalesce(
            F.min(F.when(~line.isin("", "\r"), F.col("line_no"))), F.min("line_no")
        )
        file_stats = materialize(
            lines.groupBy("file_id").agg(
                header_line.alias("line_no"), F.sum(non_utf8_vote).alias("against_utf8")
            )
        )
        max_header_line = file_stats.agg(F.max("line_no")).first()[0]
        headers = lines.filter(F.col("line_no") <= max_header_line).join(
            file_stats, list(POSITION_COLUMNS)
        )

        text_outside_quotes = F.regexp_replace(_decode_bytewise(line), r'"[^"]*+"?', "")
        stripped_lengths = F.array(
            *(
                F.length(F.replace(text_outside_quotes, F.lit(candidate)))
                for candidate in self.delimiters
            )
        )
        best_position = F.array_position(
            stripped_lengths, F.array_min(stripped_lengths)
        ).cast("int")
        code_page = F.when(
            (F.col("against_utf8") > 0) & ~line.contains("\0"), F.lit(self.code_page)
        )
        delimiter = F.substring(F.lit(self.delimiters), best_position, 1)
        encoding = F.coalesce(code_page, F.lit(UTF8))
        return materialize(
            headers.select(
                "file_id", delimiter.alias("delimiter"), encoding.alias("encoding")
            )
        )

    def _warn_of_other_delimiters(self, lines: DataFrame) -> None:
        header = F.make_valid_utf8("value")
        is_single_column = F.translate(header, self.delimiters, "") == header
        if count := lines.filter(
            (F.col("line_no") == 1) & is_single_column & header.rlike(r"[;|\t]")
        ).count():
            _log.warning(
                "%d of the files seem to use ';', '|' or tabs, and are read as one column each",
                count,
            )

    def _plain_cell(self, swapped_cell: Column) -> Column:
        cell = _swap_delimiter(swapped_cell)
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return (
            F.when(
                F.lit(self.decimal_comma) & cell.rlike(_DECIMAL_COMMA_PATTERN),
                F.translate(cell, ",.", "."),
            )
            .when(
                swapped_cell.contains(F.col("delimiter"))
                & ~swapped_cell.startswith('"'),
                quoted,
            )
            .otherwise(cell)
        )

    def _decoded(self, latin1_text: Column) -> Column:
        raw_text = F.encode(latin1_text, _SINGLE_BYTE_ENCODING).cast("string")
        if not self.code_page:
            return raw_text
        non_ascii_chars = bytes(range(128, 256)).decode(_SINGLE_BYTE_ENCODING)
        text = F.translate(
            latin1_text, non_ascii_chars, _build_decoding_table(self.code_page)[128:]
        )
        return F.when(
            (F.col("encoding") != UTF8) & ~text.contains(_REPLACEMENT_CHAR), text
        ).otherwise(raw_text)


DEFAULT_DIALECTS = Dialects()


def _build_decoding_table(code_page: str) -> str:
    """Return the character for each of the 256 byte values, using U+FFFD for bytes undefined in the code page."""
    try:
        decoder = codecs.getincrementaldecoder(code_page)
        extends_ascii = (
            bytes(range(128)).decode(code_page) == bytes(range(128)).decode()
        )
        characters = "".join(
            decoder("replace").decode(bytes([byte])) for byte in range(256)
        )
    except (LookupError, UnicodeError) as error:
        raise DialectError(f"{code_page} is no known code page") from error
    if len(characters) != 256 or not extends_ascii:
        raise DialectError(
            f"{code_page} does not extend ASCII with one byte per character, as cp1252 does"
        )
    return characters


def _decode_bytewise(text: Column) -> Column:
    """Decode each byte as one character, so that string functions do not replace invalid UTF-8 bytes."""
    return F.decode(text.cast("binary"), _SINGLE_BYTE_ENCODING)


def _swap_delimiter(text: Column) -> Column:
    """Swap commas with the row's ``delimiter``. Applying this twice restores the original text."""
    delimiter, comma = F.col("delimiter"), F.lit(",")
    return F.call_function(
        "translate", text, F.concat(delimiter, comma), F.concat(comma, delimiter)
    )
