"""Split CSV files into records using multiple tasks per file, without dropping, merging or adding records.

Spark's built-in reader uses a single task per file in multiline mode, and an unclosed quote consumes the
records that follow it. This module instead reads files as splittable lines and then reassembles the few
records that span multiple lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgauge.functions.csv_cells import (
    ends_inside_quotes,
    has_malformed_quoting,
    is_complete_record,
    split_cells,
    unquote,
)
from rowgauge.functions.fields import evaluate_once
from rowgauge.scale.joins import skew_join
from rowgauge.scale.ordering import Aggregate, with_running_total
from rowgauge.scale.scratch import materialize, spill

POSITION_COLUMNS = ("file_id", "line_no")
REJECTION_COLUMNS = ("reason", "cells_expected", "cells_found", "record_text")


def lines_to_records(lines: DataFrame) -> DataFrame:
    """Convert :class:`~rowgauge.sources.text_files.TextFiles` lines to (``file_id``, ``line_no``, ``record_text``).

    ``line_no`` is the record's first line. Quoting alone determines where a record ends, with no length limit.
    If a quote is never closed properly, the malformed record contains only the line that opened it, and parsing
    restarts on the next line.
    """
    return _merge_multiline_records(lines).select(
        *POSITION_COLUMNS, _strip_carriage_return(F.col("value")).alias("record_text")
    )


def extract_headers(records: DataFrame) -> DataFrame:
    """Return ``header_line``, ``is_utf8`` and the column ``names`` from the first record of each ``file_id``.

    ``names`` is empty if the header has invalid UTF-8 or malformed quoting.
    """
    header_lines = records.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    # Filtering on the highest header line number lets the scan skip nearly all the text.
    max_header_line = header_lines.agg(F.max("line_no")).first()[0]
    header = F.min_by("record_text", "line_no")
    cells = split_cells(F.regexp_replace(header, "\\A\ufeff", ""))
    is_valid = F.col("is_utf8") & ~has_malformed_quoting(F.col("cells"))
    names = F.when(is_valid, F.transform("cells", unquote)).otherwise(F.array())
    return materialize(
        records.filter(F.col("line_no") <= max_header_line)
        .groupBy("file_id")
        .agg(
            F.min("line_no").alias("header_line"),
            F.is_valid_utf8(header).alias("is_utf8"),
            cells.alias("cells"),
        )
        .select("file_id", "header_line", "is_utf8", names.alias("names"))
    )


def get_data_records(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-header records, with ``cells_expected`` and any extra columns from ``headers``."""
    layouts = headers.withColumn("cells_expected", F.size("names")).drop("names")
    return skew_join(records, layouts, ["file_id"], "inner").filter(
        F.col("line_no") > F.col("header_line")
    )


def with_cells(records: DataFrame) -> DataFrame:
    """Add ``cells`` and the :data:`REJECTION_COLUMNS` to the output of :func:`get_data_records`.

    ``reason`` is null for valid records, and BAD_ENCODING if the record or its header is not valid UTF-8. Invalid
    bytes are replaced with U+FFFD so that any tool can read the quarantined records.
    """
    text, actual_count, expected_count = map(
        F.col, ("record_text", "cells_found", "cells_expected")
    )
    reason = (
        F.when(~(F.col("is_utf8") & F.is_valid_utf8(text)), "BAD_ENCODING")
        .when(actual_count.isNull(), "BAD_QUOTING")
        .when(actual_count < expected_count, "TOO_FEW_CELLS")
        .when(actual_count > expected_count, "TOO_MANY_CELLS")
    )
    return (
        records.withColumn("cells", evaluate_once(split_cells(text)))
        .withColumn(
            "cells_found",
            F.when(~has_malformed_quoting(F.col("cells")), F.size("cells")),
        )
        .withColumns({"reason": reason, "record_text": F.make_valid_utf8(text)})
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record into one row, leaving other lines unchanged."""
    transitions = materialize(_find_quote_transitions(lines))
    if transitions.filter("opens").isEmpty():
        return lines
    tagged_lines = skew_join(
        lines,
        materialize(_find_multiline_spans(transitions)),
        POSITION_COLUMNS,
        skewed=False,
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"]
    multiline_records = (
        tagged_lines.filter(F.isnotnull("start"))
        .groupBy("file_id", "start")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    return spill(
        tagged_lines.filter(F.isnull("start"))
        .select(*POSITION_COLUMNS, "value")
        .union(multiline_records)
    )


def _find_quote_transitions(lines: DataFrame) -> DataFrame:
    """Find the lines where a multiline record may start, end or become malformed.

    ``opens`` means that the line leaves a quote open when parsed as the start of a record. When parsed from inside
    a quote, a line either ``stays`` inside quotes, ``closes`` the record, or does neither, making it malformed.
    """
    line = F.col("value")
    continuation = F.concat(F.lit('"'), _strip_carriage_return(line))
    quote_flags = F.struct(
        ends_inside_quotes(line).alias("opens"),
        ends_inside_quotes(continuation).alias("stays"),
        is_complete_record(continuation).alias("closes"),
    )
    quoted_lines = lines.filter(line.contains('"')).select(
        *POSITION_COLUMNS, "offset", F.inline(F.array(quote_flags))
    )
    may_be_open = F.lag("opens", default=True).over(
        Window.partitionBy("file_id", "offset").orderBy("line_no")
    )
    candidates = quoted_lines.filter(F.col("opens") | ~F.col("stays")).withColumn(
        "may_be_open", may_be_open
    )
    return candidates.filter(F.col("opens") | F.col("may_be_open")).drop(
        "offset", "may_be_open"
    )


def _find_multiline_spans(transitions: DataFrame) -> DataFrame:
    """Return every line of each well-formed multiline record, with the record's ``start`` line.

    A line that both opens and closes *toggles* the quote state. Any other line *resets* it: the line ends inside
    quotes if and only if it opens, because a line that makes a record malformed is reparsed as a new record. The
    state at the start of a line is therefore the state after the last reset, inverted once per toggle since then.
    """
    line_no, opens, closes, toggle_count = map(
        F.col, ("line_no", "opens", "closes", "flips")
    )

    def with_running_agg(
        df: DataFrame, name: str, value: Column, aggregate: Aggregate = F.max
    ) -> DataFrame:
        totals = with_running_total(df, ["file_id"], ["line_no"], value, aggregate)
        return totals.withColumnRenamed("total_before", name).drop("group_total")

    df = with_running_agg(transitions, "flips", opens & closes, F.sum)
    # Pack the line number into the high bits so that max picks the latest reset; the low bit encodes its quote state.
    df = with_running_agg(
        df,
        "settled",
        F.when(~(opens & closes), line_no * 2 + (opens.cast("int") + toggle_count) % 2),
    )
    is_continuation = ((F.col("settled") + toggle_count) % 2 == 1) & (
        F.col("stays") | closes
    )
    end_lines = with_running_agg(df, "start", F.when(~is_continuation, line_no)).filter(
        is_continuation & closes
    )
    return end_lines.select(
        "file_id", F.explode(F.sequence("start", "line_no")).alias("line_no"), "start"
    )


def _strip_carriage_return(text: Column) -> Column:
    """Strip a trailing CR at the byte level, since in invalid UTF-8 it may count as part of the preceding character."""
    stripped = F.left(text.cast("binary"), F.octet_length(text) - 1).cast("string")
    return F.when(text.endswith("\r"), stripped).otherwise(text)
