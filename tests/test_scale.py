"""Test skew-safe operations against brute-force results on synthetic data with a hot key."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowgauge.operators.matching import find_similar_names
from rowgauge.queries.data import read_deals
from rowgauge.scale import ordering, similarity
from rowgauge.scale.background import BackgroundTasks
from rowgauge.scale.components import connected_components
from rowgauge.scale.joins import skew_join, fits_broadcast, anti_join
from rowgauge.scale.scratch import get_checkpoint_dir, spill
from rowgauge.scale.similarity import edit_distance_pairs, trigram_pairs
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.rows import table


def _generate_skewed_rows(count: int = 600) -> list[tuple]:
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None] * 3 + ["a", "b"]
    return [
        (rng.choice(groups), position, rng.randrange(1, 40))
        for position in range(count)
    ] + [("lone", count, 7)]


def _group_rows(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for group, *values in rows:
        groups[group].append(values)
    return groups


def _generate_typo_variants(
    rng: random.Random, stems: list[str], alphabet: str, variants_per_stem: int
) -> list[str]:
    texts = set(stems)
    for stem in stems * variants_per_stem:
        for _ in range(rng.randrange(1, 4)):
            position = rng.randrange(len(stem) + 1)
            stem = (
                stem[:position]
                + rng.choice(["", *alphabet])
                + stem[position + rng.randrange(2) :]
            )
        texts.add(stem)
    return sorted(texts)


@pytest.fixture(scope="module")
def skewed(spark):
    return table(spark, "g string, place int, amount int", _generate_skewed_rows())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_null_safe_join(spark, skewed, as_if_large, how):
    lookup = {"hot": 1, None: 2, "a": 3, "unused": 4}
    joined_df = skew_join(
        skewed, table(spark, "g string, fact int", lookup.items()), ["g"], how
    )
    expected = {
        "left": [(*row, lookup.get(row[0])) for row in _generate_skewed_rows()],
        "inner": [
            (*row, lookup[row[0]])
            for row in _generate_skewed_rows()
            if row[0] in lookup
        ],
        "left_semi": [row for row in _generate_skewed_rows() if row[0] in lookup],
        "left_anti": [row for row in _generate_skewed_rows() if row[0] not in lookup],
    }
    assert_same_rows(joined_df.collect(), expected[how])


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(8_000).withColumn(
        "key", F.when(F.col("id") < 6_000, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(8_000).select(F.col("id").cast("int").alias("key"))
    joined_df = skew_join(skewed_df, lookup_df, ["key"], "inner")
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 8_000
    assert max(partition_sizes.values()) < 2_400


def test_fits_broadcast_respects_size_threshold(spark):
    long_text = F.repeat(F.lit("x"), 1_000_000)
    assert fits_broadcast(spark.range(5).select(long_text.alias("text")))
    assert not fits_broadcast(spark.range(20).select(long_text.alias("text")))
    assert not fits_broadcast(spark.range(20).select(F.array(long_text).alias("texts")))


def test_running_total_spans_range_partitions(skewed, as_if_large):
    expected = []
    for group, rows in _group_rows(_generate_skewed_rows()).items():
        totals = [0, *accumulate(amount for _, amount in rows)]
        expected += [
            (group, *row, preceding_total, totals[-1])
            for row, preceding_total in zip(rows, totals)
        ]
    assert_same_rows(
        ordering.with_running_total(
            skewed, ["g"], ["place"], F.col("amount")
        ).collect(),
        expected,
    )


def test_previous_row_spans_range_partitions(skewed, as_if_large):
    expected = [
        (group, row[0], previous[0])
        for group, rows in _group_rows(_generate_skewed_rows()).items()
        for row, previous in zip(rows, [[None], *rows])
    ]
    result_df = ordering.with_previous_row(skewed, ["g"], ["place"]).select(
        "g", "place", "previous.place"
    )
    assert_same_rows(result_df.collect(), expected)


def test_hot_key_is_split_across_range_partitions(skewed, as_if_large):
    rows = (
        ordering.with_range_partition_id(skewed, ["g"], ["place"])
        .select("g", ordering.RANGE_PARTITION_COLUMN)
        .collect()
    )
    assert len({partition_id for group, partition_id in rows if group == "hot"}) >= 4


@pytest.mark.parametrize(
    ("threshold", "uses_bitmap"), [("10m", False), ("2k", True), ("-1", False)]
)
def test_anti_join_removes_matching_keys_with_each_strategy(
    spark, configure, threshold, uses_bitmap
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    keys = [None, *range(3_000), *[7] * 1_000]
    unmatched_df = anti_join(
        table(spark, "k long", zip(keys)),
        table(spark, "k int", zip([None, *range(0, 3_000, 7)])),
    )
    assert sorted(row.k for row in unmatched_df.collect()) == [
        key for key in range(3_000) if key % 7
    ]
    assert ("_bits" in unmatched_df._jdf.queryExecution().toString()) == uses_bitmap


def test_deduplicate_keeps_one_row_per_key(spark):
    df = table(
        spark, "k int, v int", [(1, 5), (2, 9), (2, 3), (2, 3), (None, 2), (None, 1)]
    )
    assert_same_rows(
        ordering.deduplicate_by_key(df, ["k"], ["v"]).collect(),
        [(1, 5), (2, 3), (None, 1)],
    )


def test_ties_share_a_rank(skewed):
    groups = _group_rows(_generate_skewed_rows())
    expected = [
        (*row, 1 + sum(amount > row[2] for _, amount in groups[row[0]]))
        for row in _generate_skewed_rows()
    ]
    assert_same_rows(
        ordering.with_descending_rank(skewed, ["g"], "amount").collect(), expected
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(2)
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1_000, leaf) for leaf in range(1_001, 1_400)]
    random_edges = [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(150)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *random_edges[:5],
        (5_000, 5_000),
    ]
    components = defaultdict(list)
    for node, component in connected_components(
        table(spark, "a long, b long", edges)
    ).collect():
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, brute_force.components(edges))
    )
    assert all(component in nodes for component, nodes in components.items())


def test_empty_graph_has_no_components(spark):
    assert connected_components(table(spark, "a string, b string", [])).collect() == []


@pytest.mark.parametrize(("max_distance", "block_size"), [(2, 1_000), (2, 8), (1, 8)])
def test_edit_distance_join_finds_all_pairs_regardless_of_block_size(
    spark, max_distance, block_size
):
    stems = ["", "a", "ab", "abba", "a👍b co, inc.", "bab co, inc.", "aaaaaaaa"]
    texts = _generate_typo_variants(random.Random(3), stems, "abé👍\n", 45)
    rows = [(1, text) for text in texts] + [(None, text) for text in texts[::9]]
    expected = [
        (day, a, b, distance)
        for (day, a), (other_day, b) in combinations(rows, 2)
        if day == other_day
        and (distance := brute_force.edit_distance(a, b)) <= max_distance
    ]
    names_df = table(spark, "day int, name string", rows)
    pairs_df = edit_distance_pairs(names_df, "name", ["day"], max_distance, block_size)
    assert_same_rows(
        pairs_df.select("a.day", "a.name", "b.name", "distance").collect(), expected
    )


@pytest.mark.parametrize(
    ("threshold", "block_size"), [(0.75, 1_000), (0.75, 12), (0.5, 20)]
)
def test_trigram_join_finds_all_pairs_regardless_of_block_size(
    spark, threshold, block_size
):
    rng = random.Random(4)
    stems = [
        "",
        "ab",
        "aaa",
        "abab",
        *("".join(rng.choices("abc👍 ", k=size)) for size in (6, 9, 17, 18, 33, 90)),
    ]
    texts = _generate_typo_variants(rng, stems, "abc", 30)
    expected = [
        (a, b, score)
        for a, b in combinations(texts, 2)
        if (score := brute_force.trigram_similarity(a, b)) >= threshold
    ]
    names_df = table(
        spark, "name string", [(text,) for text in [*texts, *texts[:20], None]]
    )
    assert_same_rows(trigram_pairs(names_df, threshold, block_size).collect(), expected)


def test_trigram_join_is_exact_for_names_with_long_common_suffix(spark):
    rng = random.Random(5)
    stems = {
        "".join(rng.choices("abcdefgh", k=rng.randrange(3, 12))) for _ in range(500)
    }
    texts = sorted(f"{stem} worldwide holdings, inc." for stem in stems)
    expected = [
        (a, b, score)
        for a, b in combinations(texts, 2)
        if (score := brute_force.trigram_similarity(a, b)) >= 0.75
    ]
    assert_same_rows(
        trigram_pairs(
            table(spark, "name string", [(text,) for text in texts]), 0.75
        ).collect(),
        expected,
    )


def test_candidate_pairs_grow_less_than_20x_for_10x_input(
    spark, data_root, monkeypatch
):
    original_fn, captured = similarity._meetings, []
    monkeypatch.setattr(
        similarity,
        "_meetings",
        lambda *args: captured.append(original_fn(*args)) or captured[-1],
    )
    for scale in ("sf0.01", "sf0.1"):
        find_similar_names(read_deals(spark, str(data_root / scale)), "company_name")
    small_count, large_count = (candidates_df.count() for candidates_df in captured)
    assert large_count < 20 * small_count


def test_spill_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in spill(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_background_task_error_propagates_on_context_exit(spark):
    with pytest.raises(ZeroDivisionError), BackgroundTasks(spark) as background:
        background.submit(divmod, 1, 0)


def test_connected_components_handles_high_degree_node_without_broadcast(
    spark, as_if_large
):
    edges = [(0, leaf) for leaf in range(1, 600)] + [(1_000, 1_001)]
    components_df = connected_components(table(spark, "a long, b long", edges))
    assert sorted(
        row["count"] for row in components_df.groupBy("component").count().collect()
    ) == [2, 600]
