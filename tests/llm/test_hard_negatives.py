"""Tests for hard-negative mining against brute-force scoring of all anchor-row pairs. All vectors are synthetic."""

from __future__ import annotations

import math
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowgauge.llm import multi_index
from rowgauge.llm.hard_negatives import mine_hard_negatives
from rowgauge.llm.multi_index import build_multi_index
from rowgauge.llm.queries import hard_negatives
from rowgauge.llm.queries_sql import HARD_NEGATIVES
from tests.comparing import assert_matches_sql
from tests.llm.corpora import make_df, with_clashing_columns


def embeddings(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<double>, label int", rows)
    )


def run_mining(spark, rows, anchor_stride, **options):
    triplets = mine_hard_negatives(
        embeddings(spark, rows), F.col("vec_id") % anchor_stride == 0, **options
    )
    return sorted(map(tuple, triplets.collect()))


def brute_force(rows, anchor_stride):
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triplets = []
    for anchor_id, query, anchor_label in (
        row for row in quantized if row[0] % anchor_stride == 0
    ):
        ranked = sorted(
            (-math.sumprod(query, vector), vec_id, label)
            for vec_id, vector, label in quantized
        )
        positives = [
            (vec_id, -score)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for pos_id, pos_score in positives[:5]:
            in_range = [
                (vec_id, score)
                for vec_id, score in negatives
                if 30 * pos_score <= 100 * score <= 90 * pos_score
            ]
            triplets += [
                (anchor_id, pos_id, rank, neg_id, pos_score, score)
                for rank, (neg_id, score) in enumerate(in_range[:10], 1)
            ]
    return sorted(triplets)


def make_clustered_vectors(num_vectors, num_clusters, dim, noise_std):
    rng = np.random.default_rng(5)
    cluster_ids = rng.integers(num_clusters, size=num_vectors)
    centroids = rng.normal(size=(num_clusters, dim))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[cluster_ids] + noise_std * rng.normal(size=(num_vectors, dim)),
        cluster_ids,
    )


def test_matches_brute_force_with_many_rounds_and_skewed_cells_and_pages(
    spark, as_if_large, monkeypatch
):
    vectors, cluster_ids = make_clustered_vectors(1500, 12, 9, 0.1)
    vectors[::3] = vectors[0]
    labels = np.where(
        np.arange(1500) % 50 < 2, 100 + np.arange(1500) // 100, cluster_ids % 5
    )
    rows = [
        (n - 700, vector, label)
        for n, (vector, label) in enumerate(zip(vectors.tolist(), labels.tolist()))
    ]
    monkeypatch.setattr(multi_index, "_VISITORS_PER_TASK", 16)
    assert run_mining(spark, rows, 25, cell_rows=8, page_rows=32) == brute_force(
        rows, 25
    )


def test_handles_ties_score_boundaries_and_invalid_rows(spark):
    levels = [
        (level, label)
        for label in (0, 1)
        for level in [10, 10, 9, 9, 3, 2, 0, 0, -1, -4, *[5] * 12 * label]
    ]
    rows = [(n, [level / 256], label) for n, (level, label) in enumerate(levels)] + [
        (50, [-0.001], 0),
        (52, [1.0], 7),
    ]
    rows += [
        (60, [2.0**22 + 1 / 256], 8),
        (61, [2.0**22 - 1 / 256], 8),
        (63, [2.0**21 + 3 / 256], 9),
    ]
    invalid_rows = [
        (None, [0.02], 0),
        (70, None, 0),
        (72, [0.02], None),
        (74, [0.02, 0.02], 1),
        (76, [], 1),
    ]
    invalid_rows += [
        (80 + 2 * n, [value], 1) for n, value in enumerate([None, nan, inf, -inf, 1e30])
    ]
    expected = brute_force(rows, 2)
    assert {
        (100, 90),
        (100, 30),
        (0, 0),
        (2**60 - 1, (2**30 + 1) * (2**29 + 3)),
    } <= {row[4:] for row in expected}
    assert (
        run_mining(spark, [*rows, *invalid_rows, rows[0], rows[3], (1, [9.0], 5)], 2)
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert run_mining(spark, [], 1) == []


def test_score_bounds_hold_for_all_rows_and_prune_most_clustered_vectors(spark):
    vectors = np.floor(256 * make_clustered_vectors(6000, 40, 16, 0.02)[0]).astype(int)
    df = make_df(
        spark, "vec_id long, vector array<long>", list(enumerate(vectors.tolist()))
    )
    index = build_multi_index(
        df.withColumn("label", F.lit(0)), cell_rows=1, page_rows=100
    )
    indexed_rows = index.rows.orderBy("vec_id").toArrow()
    cells = indexed_rows["cell"].to_numpy()
    pages = indexed_rows["page"].to_numpy()
    assert len(cells) == 6000 and np.bincount(pages).max() < 150
    for query in vectors[:20]:
        upper_bounds, lower_bounds, cell_order = map(
            np.array, zip(*index.grid.walk(query))
        )
        assert (
            sorted(cell_order) == list(range(len(index.grid.sizes)))
            and (np.diff(upper_bounds) <= 0).all()
        )
        scores = vectors @ query
        cell_ranks = cell_order.argsort()[cells]
        assert (lower_bounds[cell_ranks] <= scores).all() and (
            scores <= upper_bounds[cell_ranks]
        ).all()
        cells_by_page = index.grid.route(
            query, np.sort(scores)[-10], scores.max(), range(6000)
        )
        assert (
            sum(cell in cells_by_page.get(page, ()) for cell, page in zip(cells, pages))
            < 6000 / 5
        )


def test_rejects_inverted_score_range(spark):
    with pytest.raises(ValueError, match="percents"):
        run_mining(spark, [], 1, percents=(90, 30))


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.1"
    assert_matches_sql(hard_negatives(spark, str(data_dir)), HARD_NEGATIVES, data_dir)
