"""Tests for the vector index, checked against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from rowgauge.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_centroids,
)
from rowgauge.llm.neighbours import build_index, load_index
from rowgauge.llm.queries import nearest_neighbours
from tests.llm.corpora import make_df, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(40, 12))[rng.integers(40, size=count)] + rng.normal(
        scale=0.3, size=(count, 12)
    )


def validate_and_compute_recall(results, vectors, query_ids):
    """Assert that ranks and distances are correct, then return recall@10. Ids are row indices into ``vectors``."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (row.score, row.vec_id),
        )
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], rel=1e-12
        )
        nearest = [
            vec_id
            for vec_id in distances.argsort(kind="stable")[:11]
            if vec_id != query_id
        ][:10]
        hits += len({row.vec_id for row in rows}.intersection(nearest))
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_query_recall_is_at_least_90_percent(spark, data_root, scale):
    table = pq.read_table(data_root / scale / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    results = nearest_neighbours(spark, str(data_root / scale)).collect()
    assert (
        validate_and_compute_recall(results, vectors, range(0, len(vectors), 100))
        >= 0.9
    )


def test_splits_duplicate_vectors_into_pages_and_breaks_ties_by_lowest_id(
    spark, as_if_large
):
    vectors = make_clustered_vectors(6000)
    vectors[::3] = vectors[0]
    vectors_df = with_clashing_columns(
        make_df(spark, SCHEMA, list(enumerate(vectors.tolist())))
    )
    index = build_index(vectors_df, list_size=64, page_size=200)
    queries = vectors_df.filter("vec_id % 50 = 0")
    assert index.pages.max() >= 10
    assert index.postings.filter("replica = 0").count() == 6000 < index.postings.count()
    result_df = index.search(queries)
    recall = validate_and_compute_recall(
        result_df.collect(), vectors, range(0, 6000, 50)
    )
    assert recall >= 0.95
    assert index.recall(result_df, queries) == pytest.approx(recall)


def test_clustered_search_costs_under_quarter_of_brute_force_and_reads_only_probed_lists(
    spark,
):
    vectors = make_clustered_vectors(8000)
    vectors_df = make_df(spark, SCHEMA, list(enumerate(vectors.tolist())))
    index = build_index(vectors_df, list_size=50)
    queries = vectors_df.filter("vec_id % 100 = 0")
    assert 8000 < index.postings.count() < 1.5 * 8000
    assert index.distances(queries) < 80 * 8000 / 4
    result_df = index.search(queries)
    assert (
        validate_and_compute_recall(result_df.collect(), vectors, range(0, 8000, 100))
        >= 0.9
    )
    assert "In(list_no" in result_df._jdf.queryExecution().executedPlan().toString()


def test_reloaded_index_returns_same_results(spark, tmp_path):
    vectors_df = make_df(
        spark, SCHEMA, list(enumerate(make_clustered_vectors(600).tolist()))
    )
    index = build_index(vectors_df, list_size=40)
    index.save(str(tmp_path / "index"))
    loaded = load_index(spark, str(tmp_path / "index"))
    assert loaded.ratio == index.ratio > 1
    assert sorted(loaded.search(vectors_df, ratio=1.1).collect()) == sorted(
        index.search(vectors_df, ratio=1.1).collect()
    )


def test_posting_lists_are_balanced_and_graph_selects_few_lists():
    vectors = make_clustered_vectors(20_000)
    centroids = fit_balanced_centroids(vectors[:10_000], 300)
    nearest = find_nearest_centroids(vectors, centroids, 1)[0][:, 0]
    sizes = np.bincount(nearest, minlength=300)
    assert sizes.max() < 4 * sizes.mean()
    graph = CentroidGraph(centroids, sizes)
    selected = [graph.select(vector, 1.3, 11) for vector in vectors[:500]]
    assert (
        np.mean([expected in lists for expected, lists in zip(nearest, selected)])
        > 0.99
    )
    assert np.mean([len(lists) for lists in selected]) < 10


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (2, [1.0, 3.0]),
        (3, [5.0, 0.0]),
        (None, [1.0, 0.1]),
        (4, None),
    ]
    rows += [
        (5, [0.0, 0.0]),
        (6, [1.0, None]),
        (7, [1.0, math.nan]),
        (8, [-math.inf, 1.0]),
        (9, []),
        (10, [1.0]),
    ]
    vectors_df = make_df(spark, SCHEMA, rows)
    results = build_index(vectors_df, list_size=1).search(vectors_df).collect()
    assert sorted(results) == [
        (1, 1, 2, 3),
        (1, 2, 3, 4),
        (2, 1, 1, 3),
        (2, 2, 3, 5),
        (3, 1, 1, 4),
        (3, 2, 2, 5),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    vectors_df = make_df(spark, SCHEMA, [(1, [1.0])])
    index = build_index(vectors_df)
    assert (
        index.search(vectors_df).collect()
        == index.search(vectors_df.limit(0)).collect()
        == []
    )
    assert build_index(vectors_df.limit(0)).search(vectors_df).collect() == []
