"""Tests for SimHash fingerprints, exact pair search and near-duplicate groups, checked against brute force."""

from __future__ import annotations

import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from rowgauge.llm.queries import simhash_groups
from rowgauge.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from rowgauge.llm.vantage_tree import VantageTree
from tests.llm.corpora import (
    documents,
    make_df,
    sort_rows,
    prose,
    with_clashing_columns,
)


def reference_fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows, max_distance=2):
    """Return (id, unsigned fingerprint, minimum id in its connected component) per row by comparing all pairs."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    component_ids = [doc_id for doc_id, _ in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return [
        (doc_id, value, component_id)
        for (doc_id, _), value, component_id in zip(rows, fingerprints, component_ids)
    ]


@pytest.mark.parametrize(("distance", "shard_size"), [(2, 40), (3, 2**15), (0, 500)])
def test_finds_each_pair_within_hamming_distance_once(spark, distance, shard_size):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(300)]
    # Skew the data by clustering a third of the points around one centre.
    points = {
        centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(56, 64)
        for centre in centres * 3 + [0] * 450
    }
    signed = sorted(point - 2**64 * (point >> 63) for point in points)
    expected = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    pairs_df = find_hamming_pairs(
        make_df(spark, "value long", [(point,) for point in signed]),
        distance,
        shard_size=shard_size,
    )
    assert sorted(map(tuple, pairs_df.collect())) == expected


def test_vantage_tree_is_balanced_and_prunes_most_leaves():
    points = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    tree = VantageTree(points, depth=10)
    assert np.bincount(tree.home(points)).max() < 3 * len(points) / tree.leaves
    assert len(tree.within_reach(points[:1000], 2)[1]) / 1000 < 0.05 * tree.leaves


def test_groups_are_transitive_across_shards(spark, as_if_large):
    words = prose(1, 1000).split()
    rows = [
        (90 - offset, " ".join(words[offset : 900 + offset])) for offset in range(80)
    ]
    rows += [
        (100, None),
        (101, ""),
        (102, " \t\n"),
        (103, "One"),
        (104, "oNE\n"),
        (105, "É a"),
        (106, "é a"),
    ]
    rows += [
        (107, "a b c d"),
        (108, "long text goes on " * 20_000),
        (108, "long text goes on " * 20_000),
    ]
    results = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, rows)), shard_size=4
    ).collect()
    assert sort_rows(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in results
    ) == sort_rows(reference_groups(rows))


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text_a = prose(1)
    text_b = prose(2)
    text_c = prose(3)
    rows = [
        (5, text_a, "b"),
        (5, text_a, "a"),
        (None, text_a, "c"),
        (9, text_a.upper(), "d"),
        (5, text_b, None),
        (None, text_c, "e"),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, rows[-1]]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(row[:3] for row in deduplicated_df.collect()) == sort_rows(
        [rows[1], rows[4], rows[5]]
    )
    assert (
        sort_rows(find_near_duplicate_groups(docs).select("component_id").collect())
        == [(5,)] * 5 + [(None,)] * 2
    )
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_query_matches_brute_force(spark, data_root):
    rows = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    groups = reference_groups([(row["doc_id"], row["text"]) for row in rows])
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in groups
    ]
    assert sort_rows(
        simhash_groups(spark, str(data_root / "sf0.001")).collect()
    ) == sort_rows(expected)
