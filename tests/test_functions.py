"""Tests that compare column expressions with their Python equivalents on synthetic values."""

from __future__ import annotations

import itertools
import re
from datetime import date
from fractions import Fraction

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowgauge.functions import text
from rowgauge.functions.csv_cells import has_malformed_quoting, split_cells, unquote
from rowgauge.functions.dates import parse_date
from rowgauge.functions.numbers import (
    is_integer,
    parse_number,
    percent,
    percent_half_up,
    round_tenths,
)
from tests import brute_force
from tests.rows import evaluate

_ALPHABET = "aZ9 -'!~\x7f\t\n\x1c\x85\xa0 \u3000\u200b\ufefféÉßǆгГ教\u0301👍𐐨"


def _all_texts(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for size in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=size)
    ]


def test_strip_removes_exactly_the_29_whitespace_characters(spark):
    padded = [f"{chr(code_point)}x{chr(code_point)}" for code_point in range(0x3100)]
    assert len(text.WHITE_SPACE) == 29
    assert evaluate(spark, text.strip("x"), padded) == [
        value.strip() for value in padded
    ]


@given(st.lists(st.text(_ALPHABET, max_size=6), min_size=200, max_size=200))
def test_text_normalization_matches_python(spark, values):
    expr = F.struct(
        text.strip_to_null("x"),
        text.is_blank("x"),
        text.normalize_key("x"),
        text.title_case("x"),
    )
    expected = [
        (value.strip() or None, not value.strip(), value.strip().lower(), value.title())
        for value in values
    ]
    assert evaluate(spark, expr, [*values, None]) == [*expected, (None, True, "", None)]


def test_title_case_treats_uncased_characters_as_word_boundaries(spark):
    values = [
        "bio-tech",
        "o'vel b2b-labs",
        "ANIMAL  HEALTH",
        " a a a-a ",
        "教育ab",
        "ŉx",
    ]
    expected = [
        "Bio-Tech",
        "O'Vel B2B-Labs",
        "Animal  Health",
        " A A A-A ",
        "教育Ab",
        "ʼNx",
    ]
    assert evaluate(spark, text.title_case("x"), values) == expected


def test_character_mask_replaces_only_ascii_letters_and_digits(spark):
    assert evaluate(
        spark, text.to_character_mask("x"), ["2024-3-5", " TbD", "é٣", ""]
    ) == ["9999-9-9", " AaA", "é٣", ""]


def test_trigrams_are_distinct_code_point_sequences(spark):
    assert evaluate(spark, text.trigrams("x"), ["aaaa", "a👍\nb", "ab"]) == [
        ["aaa"],
        ["a👍\n", "👍\nb"],
        [],
    ]


def test_parse_date_accepts_only_valid_year_month_day_dates(spark):
    valid = {
        "2024-03-05": date(2024, 3, 5),
        "2024-3-5": date(2024, 3, 5),
        "2024-02-29": date(2024, 2, 29),
    }
    padded = [" 2024-03-05", "2024-03-05\n", "2024-03-05 10:00"]
    invalid = ["2023-02-29", "2024", "2024-03", "03/05/2024", *padded, None]
    results = evaluate(spark, parse_date(F.col("x")), [*valid, *invalid])
    assert results == [*valid.values(), *[None] * len(invalid)]


def test_parse_number_accepts_only_finite_decimal_notation(spark):
    valid = {"1": 1.0, " -1.5 ": -1.5, "+.5": 0.5, "5.": 5.0, "1E3": 1000.0}
    invalid = [
        "$1,200",
        "12.5M",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "\t1",
        "1\n",
        ".",
        "",
        None,
    ]
    results = evaluate(spark, parse_number(F.col("x")), [*valid, *invalid])
    assert results == [*valid.values(), *[None] * len(invalid)]


def test_parse_number_matches_reference_grammar_on_all_short_strings(spark):
    grammar = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
    values = _all_texts("1.e- ", 5)
    expected = [float(value) if grammar.fullmatch(value) else None for value in values]
    assert evaluate(spark, parse_number(F.col("x")), values) == expected


def test_is_integer_accepts_at_most_18_digits(spark):
    assert evaluate(
        spark, is_integer(F.col("x")), ["-" + "9" * 18, "9" * 19, "1.0"]
    ) == [True, False, False]


def test_scores_round_like_numpy_and_checks_round_half_up(spark):
    pairs = [
        [part, total] for total in (16, 80, 525, 2000) for part in range(total + 1)
    ]
    part, total = F.col("x")[0], F.col("x")[1]
    expr = F.struct(round_tenths(percent(part, total)), percent_half_up(part, total))
    expected = [
        (np.round(a / b * 100, 1), int(Fraction(1000 * a, b) + Fraction(1, 2)) / 10)
        for a, b in pairs
    ]
    results = evaluate(spark, expr, [*pairs, [0, 0]], "array<bigint>")
    assert results == [*expected, (None, None)]
    assert results[13] == (81.2, 81.3)


def test_split_cells_matches_reference_parser(spark):
    records = [
        *_all_texts('a",\n', 7),
        '"' + 'x""' * 50_000 + '",' + "y" * 50_000,
        "," * 20_000 + '""',
    ]
    cells = split_cells(F.col("x"))
    unquoted_cells = F.when(~has_malformed_quoting(cells), F.transform(cells, unquote))
    assert evaluate(spark, unquoted_cells, records) == [
        brute_force.parse_csv_cells(record) for record in records
    ]
