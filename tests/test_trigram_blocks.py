"""Tests for the cost of the trigram join, using names generated from random syllables."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from rowgauge.scale import trigram_blocks
from rowgauge.scale.similarity import trigram_pairs
from tests import brute_force
from tests.plans import count_shuffled_rows
from tests.rows import table

_SYLLABLES = [
    "".join(parts)
    for parts in product(
        ["b", "dr", "k", "l", "sv", "th"], "aeiou", ["", "l", "n", "r"]
    )
]


def _generate_names(count: int, syllables: list[str] = _SYLLABLES) -> list[str]:
    rng = random.Random(1)
    suffixes = ["", " works", " ventures, inc.", " union llc"]
    return sorted(
        {
            "".join(rng.choices(syllables, k=4)) + rng.choice(suffixes)
            for _ in range(count)
        }
    )


def _build_blocks(texts: list[str], threshold: float) -> tuple[np.ndarray, pa.Table]:
    initial_state = {"block": 0, "passed": 0, "skipped": 0, "indexed": True}
    batches = pa.Table.from_pylist(
        [{"text": text, **initial_state} for text in texts]
    ).to_batches(500)
    frequencies = np.zeros(trigram_blocks.RARITY_BUCKETS, np.int64)
    for counts in trigram_blocks.trigram_counts(batches):
        np.add.at(frequencies, counts["bucket"].to_numpy(), counts["count"].to_numpy())
    return frequencies, pa.Table.from_batches(
        trigram_blocks.split_blocks(frequencies, threshold, batches)
    )


def _count_comparisons(texts: list[str]) -> int:
    frequencies, blocks = _build_blocks(texts, 0.75)
    trigram_sets = trigram_blocks.TrigramSets(blocks["text"], frequencies, 0.75)
    return sum(
        len(x) for x, _ in trigram_blocks.iter_comparison_indices(trigram_sets, blocks)
    )


def test_shuffled_rows_per_name_are_bounded(spark):
    names = _generate_names(5_000)
    assert count_shuffled_rows(
        trigram_pairs(table(spark, "name string", zip(names)), 0.75)
    ) < 8 * len(names)


def test_comparison_count_scales_near_linearly():
    assert _count_comparisons(_generate_names(100_000)) < 20 * _count_comparisons(
        _generate_names(10_000)
    )


def test_block_splitting_is_bounded_for_long_near_duplicates():
    prefix = "".join(random.Random(2).choices("abcdefghij", k=120))
    near_duplicates = [f"{prefix}{number}" for number in range(600)]
    assert _count_comparisons(near_duplicates) < 60 * len(near_duplicates) ** 2


@pytest.mark.parametrize("threshold", [0.3, 0.75, 1.0])
def test_repeated_block_splitting_preserves_all_matches(monkeypatch, threshold):
    monkeypatch.setattr(trigram_blocks, "_SPLIT_COST", 0.1)
    monkeypatch.setattr(trigram_blocks, "_AT_ONCE", 500)
    names = [*_generate_names(500, ["a", "b", "ab", "é👍", "\n"]), "aaa", "aba"]
    frequencies, blocks = _build_blocks(names, threshold)
    candidates = {
        frozenset(pair.values())
        for pair in trigram_blocks.find_candidate_pairs(
            frequencies, threshold, blocks
        ).to_pylist()
    }
    expected = {
        frozenset(pair)
        for pair in combinations(names, 2)
        if brute_force.trigram_similarity(*pair) >= threshold
    }
    assert expected and expected <= candidates
