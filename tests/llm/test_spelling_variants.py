"""Tests for spelling variants, checked against brute-force edit enumeration. Words and misspellings are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowgauge.llm.queries import spelling_variants
from rowgauge.llm.spelling_variants import (
    _assign_blocks,
    group_spelling_variants,
    find_single_edit_pairs,
    extract_words,
)
from tests.brute_force import edit_distance
from tests.llm.corpora import documents, make_df, sort_rows, with_clashing_columns

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_words(text):
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(LOWER))


def reference_groups(words):
    counts = {
        word: n for word, n in Counter(words).items() if n >= 5 and len(word) >= 6
    }
    letters = ["", *set("".join(counts))]
    neighbours = {}
    corrections = {}
    for word, n in counts.items():
        edits = product(range(len(word) + 1), letters, (0, 1))
        neighbours[word] = counts.keys() & {
            word[:pos] + letter + word[pos + n_deleted :]
            for pos, letter, n_deleted in edits
        } - {word}
        candidates = [other for other in neighbours[word] if counts[other] >= 5 * n]
        corrections[word] = min(
            candidates, key=lambda other: (-counts[other], other), default=None
        )

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return sort_rows(
        (
            w,
            corrections[w],
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections[w]),
        )
        for w, n in counts.items()
    )


def make_vocabulary(spark, words):
    return make_df(spark, "word string, n long", [(word, 1) for word in words])


@pytest.mark.parametrize("block_size", [4, 10_000])
def test_finds_each_single_edit_pair_once_regardless_of_block_size(spark, block_size):
    rng = random.Random(2)
    words = {"".join(rng.choices("aab😀", k=rng.randint(0, 7))) for _ in range(900)}
    words |= {f"b{chr(0x4E00 + n)}b" for n in range(150)} | {"ab\0", "ab\0\0"}
    expected = [
        pair for pair in combinations(sorted(words), 2) if edit_distance(*pair) == 1
    ]
    results = (
        find_single_edit_pairs(make_vocabulary(spark, words), block_size)
        .select("left", "right")
        .collect()
    )
    assert sorted(tuple(sorted(pair)) for pair in results) == expected


def test_block_size_is_bounded_for_words_with_long_common_prefix(spark, as_if_large):
    words = [
        "internation" + "".join(suffix) for suffix in product("abcdefgh", repeat=4)
    ]
    block_sizes = (
        _assign_blocks(make_vocabulary(spark, words), 100).groupBy("block").count()
    )
    max_block_size, total_rows = block_sizes.agg(F.max("count"), F.sum("count")).first()
    assert max_block_size <= 100 and total_rows <= 10 * len(words)


def test_resolves_corrections_and_roots_with_ties_and_edge_case_rows(spark):
    long_word = "ab" * 100_000
    counts = {
        "Spelling": 3125,
        "speling": 625,
        "spelin": 125,
        "spelim": 25,
        "SPELAM": 5,
        "spelum": 4,
        "spell": 99,
    }
    counts |= {
        "caféine": 25,
        "cafzine": 25,
        "cafÉine": 5,
        "cafeine": 6,
        "a×b÷cd": 5,
        long_word: 25,
        f"b{long_word}": 5,
    }
    rows = (
        [(None, f"{word}'1ĀĀ\n" * n) for word, n in counts.items()]
        + [(1, "repeated")] * 5
        + [(1, None), (2, "")]
    )
    results = group_spelling_variants(
        extract_words(with_clashing_columns(documents(spark, rows)))
    ).collect()
    by_word = {row.word: tuple(row)[1:] for row in results}
    assert (by_word.pop(long_word), by_word.pop(f"b{long_word}")) == (
        (None, long_word, 25, 1, None),
        (long_word, long_word, 5, 1, 25),
    )
    short_words = (
        word
        for _, text in rows
        for word in reference_words(text)
        if long_word not in word
    )
    assert sort_rows(
        (word, *rest) for word, rest in by_word.items()
    ) == reference_groups(short_words)
    assert by_word["spelam"] == ("spelim", "spelling", 5, 1, 25)
    assert (by_word["cafÉine"][0], by_word["cafeine"][0]) == ("cafzine", None)


def test_empty_or_null_input_returns_no_rows(spark):
    assert group_spelling_variants(extract_words(documents(spark, []))).collect() == []
    assert (
        group_spelling_variants(
            with_clashing_columns(make_df(spark, "word string", [(None,)] * 9))
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    texts = pq.read_table(data_dir / "documents.parquet")["text"].to_pylist()
    expected = reference_groups(
        word for text in texts for word in reference_words(text)
    )
    assert sort_rows(spelling_variants(spark, str(data_dir)).collect()) == expected
