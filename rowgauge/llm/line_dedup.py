"""Remove boilerplate lines that occur on many distinct sites. Uses only built-in Spark functions.

A line repeated within a single site is not treated as boilerplate; a line on many sites is typically a cookie
notice or a licence. Distinct sites are estimated with one HyperLogLog sketch per line hash, whose size is bounded
regardless of line frequency. Only lines whose estimate is within the threshold's error margin are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.fields import column, evaluate_once
from rowgauge.llm.documents import KEY_COLUMNS, select_with_key, pack_rows, unpack_rows
from rowgauge.scale.joins import skew_join
from rowgauge.scale.scratch import spill

_PADDING = " \t\x0b\x0c\r"
_STANDARD_ERRORS = 6


def remove_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = 5,
    *,
    site: str = "source",
    keep_first: bool = False,
    precision: int = 12,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from ``text``, keeping all rows.

    Text is split on line feeds, and lines are compared by a 64-bit hash after trimming ASCII whitespace.
    Blank lines are always kept. With ``keep_first``, the smallest ``doc_id`` containing a line keeps it, so one
    copy of a text duplicated across many sites is retained. Sketches have ``2 ** precision`` registers.

    Adds ``n_lines`` (before removal) and ``n_removed``, replacing any input columns with those names. A null text
    stays null and, like an empty one, has zero lines. A text whose lines are all removed becomes empty. Null sites
    count as one site, null ids sort last, duplicate rows get the same result, and empty input gives empty output.
    Long texts and lines are not truncated.
    """
    lines = spill(_explode_line_hashes(docs, site))
    boilerplate = spill(
        _find_frequent_lines(lines, min_sites, precision).select(
            "line", "occurrences", "first_id"
        )
    )
    matches = skew_join(
        lines.drop("site"), boilerplate, ["line"], "inner", row_count="occurrences"
    )
    if keep_first:
        matches = matches.filter(F.col("key_id") != F.col("first_id"))
    removals = spill(
        matches.groupBy(*KEY_COLUMNS).agg(F.collect_set("line_no").alias("cuts"))
    )

    text = F.col("row.text")
    text_lines = F.col("parts")
    rows = (
        pack_rows(docs)
        .join(removals, KEY_COLUMNS, "left")
        .select("row", "cuts", evaluate_once(_split_lines(text)).alias("parts"))
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(text_lines) - 1), "cuts"
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: text_lines[line_no]), "\n"
    )
    return unpack_rows(
        rows,
        text=F.when(F.isnull("cuts"), text).otherwise(cleaned_text),
        n_lines=F.when(text != "", F.size(text_lines)).otherwise(0).cast("long"),
        n_removed=F.zeroifnull(F.array_size("cuts")).cast("long"),
    )


def find_boilerplate_lines(
    docs: DataFrame, min_sites: int = 5, *, site: str = "source", precision: int = 12
) -> DataFrame:
    """Return the lines that :func:`remove_boilerplate_lines` removes, with one row per :func:`line_hash`.

    The columns are ``line``, ``occurrences``, ``first_id``, ``sites`` and ``exact`` (false if ``sites`` is estimated).
    """
    return _find_frequent_lines(
        spill(_explode_line_hashes(docs, site)), min_sites, precision
    )


def line_hash(line: Column) -> Column:
    """Return the 64-bit hash of the trimmed line, or null if the line is blank."""
    trimmed = F.btrim(line, F.lit(_PADDING))
    return F.when(line.rlike(f"[^{_PADDING}]"), F.xxhash64(trimmed))


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _explode_line_hashes(docs: DataFrame, site: str) -> DataFrame:
    keyed_docs = select_with_key(docs, F.xxhash64(column(site)).alias("site"), "text")
    lines = keyed_docs.select(
        *KEY_COLUMNS,
        "site",
        F.posexplode(_split_lines("text")).alias("line_no", "content"),
    )
    return lines.select(
        *KEY_COLUMNS,
        "site",
        "line_no",
        evaluate_once(line_hash(F.col("content"))).alias("line"),
    ).dropna()


def _find_frequent_lines(lines: DataFrame, min_sites: int, precision: int) -> DataFrame:
    error_margin = 1 + _STANDARD_ERRORS * 1.04 / math.sqrt(2**precision) * min_sites
    line_stats = lines.groupBy("line").agg(
        F.count("*").alias("occurrences"),
        F.min("key_id").alias("first_id"),
        F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias("sites"),
    )
    site_count = F.col("sites")
    candidates = spill(
        line_stats.filter(
            (F.col("occurrences") >= min_sites)
            & (site_count >= min_sites - error_margin)
        )
    )
    above_margin = site_count > min_sites + error_margin
    borderline = skew_join(
        lines,
        candidates.filter(~above_margin).drop("sites"),
        ["line"],
        "inner",
        row_count="occurrences",
    )
    exact_counts = borderline.groupBy("line", "occurrences", "first_id").agg(
        F.count_distinct("site").alias("sites")
    )
    confirmed = exact_counts.filter(site_count >= min_sites).withColumn(
        "exact", F.lit(True)
    )
    return confirmed.unionByName(
        candidates.filter(above_margin).withColumn("exact", F.lit(False))
    )
