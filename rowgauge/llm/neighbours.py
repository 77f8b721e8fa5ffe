"""Approximate nearest neighbours with balanced posting lists (SPANN; Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are replicated to adjacent
lists. A query looks up centroids in a small in-memory graph and probes only the lists whose centroid is almost
as close as the nearest. Long lists are split into pages, and a query scans every page of the lists it probes.

Vector tables have the columns ``vec_id`` and ``embedding``; other columns are ignored. A row is skipped if its
id is null, or if its vector is null, is zero, has a null or non-finite component, or differs in dimension
from most indexed vectors. Rows with the same id are deduplicated, keeping the smallest distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgauge.llm.batches import as_matrix, rank_in_run, iter_build_and_probe_batches
from rowgauge.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_centroids,
    squared_distances,
)
from rowgauge.llm.sampling import bounded_sample
from rowgauge.scale.ordering import top_n_per_group
from rowgauge.scale.scratch import spill

PAGE_SIZE = 2**14

_SAMPLES_PER_LIST = 32
_DISTANCE_BATCH_SIZE = 2**21
_RERANK_BATCH_SIZE = 2**13
_HIT_BUFFER_SIZE = 2**20
_HITS_SCHEMA = "query_id long, vec_id long, score double"

Vectors = tuple[np.ndarray, np.ndarray]
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class VectorIndex:
    """An index of stored ``postings``, with a centroid ``graph``, ``pages`` per list and a default search ``ratio``."""

    postings: DataFrame
    graph: CentroidGraph
    pages: np.ndarray
    ratio: float

    @property
    def width(self) -> int:
        """The dimension of the indexed vectors."""
        return self.graph.centroids.shape[1]

    @property
    def vectors(self) -> DataFrame:
        """The indexed rows, excluding replicas."""
        return self.postings.filter(F.col("replica") == 0).select("vec_id", "embedding")

    def save(self, path: str) -> None:
        """Write the index to a new directory that :func:`load_index` can read."""
        centroids = pa.table(
            {
                "list_no": np.arange(len(self.pages)),
                "centroid": self.graph.centroids.tolist(),
            }
        )
        # Sort by list so that searches can skip the row groups of lists they do not probe.
        self.postings.orderBy("list_no", "vec_id").write.parquet(f"{path}/postings")
        centroids_df = self.postings.sparkSession.createDataFrame(centroids).withColumn(
            "ratio", F.lit(self.ratio)
        )
        centroids_df.write.parquet(f"{path}/centroids")

    def search(
        self, queries: DataFrame, k: int = 10, ratio: float | None = None
    ) -> DataFrame:
        """Find up to ``k`` approximate nearest neighbours of each query, excluding its own id.

        Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the double-precision Euclidean distance of
        the original vectors. Ties are broken by ascending id. Empty ``queries`` or an empty index give no rows.

        A list is probed if its centroid is within ``ratio`` times the nearest one's distance. The default ratio suits
        ``k=10`` and in-distribution queries; otherwise see :meth:`calibrate`. Only probed lists are shuffled.
        """
        routes = spill(self._routes(queries, k, ratio))
        width = self.width
        # Safe to collect: the sample size bounds the number of lists.
        probed_lists = (
            routes.select(F.explode("lists")).distinct().toArrow()[0].to_numpy()
        )
        page_offsets = self.pages.cumsum() - self.pages
        page_ranges = pa.table(
            {
                "list_no": probed_lists,
                "first_page": page_offsets[probed_lists],
                "pages": self.pages[probed_lists],
            }
        )
        layout = F.broadcast(queries.sparkSession.createDataFrame(page_ranges))
        first_page = F.col("first_page")

        def search_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[Hits]:
            for build_batch, probe_batch in iter_build_and_probe_batches(
                batches, "page", "visiting"
            ):
                if build_batch:
                    page_vectors = _extract_vectors(build_batch, width)
                else:
                    yield from _exact_knn(
                        _extract_vectors(probe_batch, width), page_vectors, k
                    )

        def assign_pages(rows: DataFrame, is_probe: bool, page: Column) -> DataFrame:
            routing_columns = F.lit(is_probe).alias("visiting"), page.alias("page")
            return rows.join(layout, "list_no").select(
                "vec_id", "embedding", *routing_columns
            )

        posting_page = first_page + F.pmod(
            F.xxhash64("vec_id", "embedding"), F.col("pages")
        )
        all_pages = F.explode(F.sequence(first_page, first_page + F.col("pages") - 1))
        build_side = assign_pages(
            self.postings.filter(F.col("list_no").isin(probed_lists.tolist())),
            False,
            posting_page,
        )
        probe_side = assign_pages(
            routes.withColumn("list_no", F.explode("lists")), True, all_pages
        )
        ordered = (
            build_side.union(probe_side)
            .repartition("page")
            .sortWithinPartitions("page", "visiting")
        )
        return _rank_hits(
            ordered.mapInArrow(
                lambda batches: _partial_top_k(search_pages(batches), k), _HITS_SCHEMA
            ),
            k,
        )

    def distances(
        self, queries: DataFrame, k: int = 10, ratio: float | None = None
    ) -> int:
        """Return the cost of a search as the total number of postings scanned across all queries."""
        probe_counts = (
            self._routes(queries, k, ratio)
            .select(F.explode("lists").alias("list_no"))
            .groupBy("list_no")
            .count()
        )
        return (
            self.postings.join(F.broadcast(probe_counts), "list_no")
            .agg(F.zeroifnull(F.sum("count")))
            .first()[0]
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.99,
        sample_size: int = 200,
    ) -> float:
        """Return the smallest ratio at which ``sample_size`` sampled queries reach ``recall`` against brute force."""
        (ids, vectors), ground_truth = self._exact_sample(queries, k, sample_size)
        neighbour_postings = self.postings.join(F.broadcast(ground_truth), "vec_id")
        neighbour_lists = (
            neighbour_postings.groupBy("query_id", "vec_id")
            .agg(F.collect_set("list_no"))
            .collect()
        )
        distances = {
            id_: np.linalg.norm(self.graph.centroids - vector, axis=1)
            for id_, vector in zip(ids, vectors)
        }
        required_ratios = [
            distances[query_id][lists].min() / nearest
            for query_id, _, lists in neighbour_lists
            if (nearest := distances[query_id].min())
        ]
        return float(np.quantile(required_ratios or [1], recall, method="higher")) * (
            1 + 1e-12
        )

    def recall(
        self,
        results: DataFrame,
        queries: DataFrame,
        k: int = 10,
        sample_size: int = 1000,
    ) -> float:
        """Return recall@k: the fraction of the true neighbours of ``sample_size`` queries present in ``results``."""
        ground_truth = spill(self._exact_sample(queries, k, sample_size, seed=1)[1])
        num_expected = ground_truth.count()
        return (
            results.join(
                F.broadcast(ground_truth), ["query_id", "vec_id"], "left_semi"
            ).count()
            / num_expected
            if num_expected
            else 1.0
        )

    def _routes(self, queries: DataFrame, k: int, ratio: float | None) -> DataFrame:
        """Return the valid queries, each with the non-empty posting ``lists`` to probe."""
        graph, pages, width, ratio = (
            self.graph,
            self.pages,
            self.width,
            ratio or self.ratio,
        )

        def select_lists(vectors: pa.Array) -> pa.Array:
            selected = (
                graph.select(query, ratio, k + 1) for query in as_matrix(vectors, width)
            )
            return pa.array(
                [lists[pages[lists] > 0] for lists in selected], pa.list_(pa.int64())
            )

        queries = _filter_valid_vectors(queries).filter(F.size("embedding") == width)
        return queries.withColumn(
            "lists", F.arrow_udf(select_lists, "array<long>")("embedding")
        )

    def _exact_sample(
        self, queries: DataFrame, k: int, sample_size: int, seed: int = 0
    ) -> tuple[Vectors, DataFrame]:
        """Return up to ``sample_size`` queries and the exact ``k`` nearest neighbours of each, using one full scan."""
        width = self.width
        queries = _filter_valid_vectors(queries).filter(F.size("embedding") == width)
        rows = bounded_sample(
            queries,
            F.struct("*"),
            F.xxhash64(F.lit(seed), "vec_id"),
            sample_size,
            queries.count(),
        )
        sampled_queries = _extract_vectors(
            pa.RecordBatch.from_struct_array(rows.combine_chunks()), width
        )

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _partial_top_k(
                (
                    hits
                    for batch in batches
                    for hits in _exact_knn(
                        sampled_queries, _extract_vectors(batch, width), k
                    )
                ),
                k,
            )

        return sampled_queries, _rank_hits(
            self.vectors.mapInArrow(scan, _HITS_SCHEMA), k
        )


def build_index(
    vectors: DataFrame,
    *,
    list_size: int = 128,
    replicas: int = 4,
    boundary_ratio: float = 1.1,
    page_size: int = PAGE_SIZE,
    sample_size: int = 200_000,
) -> VectorIndex:
    """Build an index over all valid vectors.

    Fits one centroid per ``list_size`` vectors, using 32 samples per centroid and at most ``sample_size`` in total;
    beyond that the lists grow. A vector is assigned to up to ``replicas`` lists whose centroids are within
    ``boundary_ratio`` times the distance to its nearest. The relative-neighbourhood rule prunes a list if an already
    selected centroid is closer to its centroid than the vector is, since queries tend to probe both lists together.

    A task holds one page at a time: about twice the mean list size, capped at roughly ``page_size`` vectors. The
    search ratio is calibrated once, at build time, on indexed vectors.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    width_counts = valid_vectors.groupBy(F.size("embedding").alias("width")).count()
    width, num_vectors = width_counts.orderBy(F.desc("count"), "width").first() or (
        1,
        0,
    )
    valid_vectors = valid_vectors.filter(F.size("embedding") == width)

    num_lists = max(
        min(math.ceil(num_vectors / list_size), sample_size // _SAMPLES_PER_LIST), 1
    )
    sample_key = F.xxhash64("vec_id", "embedding")
    sample = as_matrix(
        bounded_sample(
            valid_vectors,
            F.col("embedding"),
            sample_key,
            num_lists * _SAMPLES_PER_LIST,
            num_vectors,
        ),
        width,
    )
    centroids = (
        fit_balanced_centroids(sample, num_lists)
        if len(sample)
        else np.zeros((1, width))
    )

    assign_lists = F.arrow_udf(
        lambda batch: _assign_posting_lists(batch, centroids, replicas, boundary_ratio),
        "array<long>",
    )
    postings = spill(
        valid_vectors.select(
            "*", F.posexplode(assign_lists("embedding")).alias("replica", "list_no")
        )
    )
    index = _assemble_index(postings, centroids, page_size, 1.0)
    return replace(index, ratio=index.calibrate(index.vectors))


def load_index(
    spark: SparkSession, path: str, page_size: int = PAGE_SIZE
) -> VectorIndex:
    """Load an index written by :meth:`VectorIndex.save`."""
    centroid_table = (
        spark.read.parquet(f"{path}/centroids").toArrow().sort_by("list_no")
    )
    centroids = np.array(centroid_table["centroid"].to_pylist())
    ratio = centroid_table["ratio"][0].as_py()
    return _assemble_index(
        spark.read.parquet(f"{path}/postings"), centroids, page_size, ratio
    )


def _assemble_index(
    postings: DataFrame, centroids: np.ndarray, page_size: int, ratio: float
) -> VectorIndex:
    posting_counts, primary_counts = np.zeros((2, len(centroids)), np.int64)
    for list_no, *counts in (
        postings.groupBy("list_no")
        .agg(F.count("*"), F.count_if(F.col("replica") == 0))
        .collect()
    ):
        posting_counts[list_no], primary_counts[list_no] = counts
    rows_per_page = min(2 * int(posting_counts.mean()) + 1, page_size)
    return VectorIndex(
        postings,
        CentroidGraph(centroids, primary_counts),
        -(-posting_counts // rows_per_page),
        ratio,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.isnotnull("vec_id") & is_finite & is_nonzero
    )


def _assign_posting_lists(
    vectors: pa.Array, centroids: np.ndarray, replicas: int, ratio: float
) -> pa.Array:
    list_nos, distances = find_nearest_centroids(
        as_matrix(vectors, centroids.shape[1]), centroids, replicas
    )
    is_selected = distances <= ratio * distances[:, :1]
    for nearer, farther in combinations(range(list_nos.shape[1]), 2):
        centroid_distances = np.linalg.norm(
            centroids[list_nos[:, nearer]] - centroids[list_nos[:, farther]], axis=1
        )
        is_selected[:, farther] &= ~is_selected[:, nearer] | (
            centroid_distances >= distances[:, farther]
        )
    return pa.ListArray.from_arrays(
        np.append(0, is_selected.sum(axis=1).cumsum()), list_nos[is_selected]
    )


def _extract_vectors(batch: pa.RecordBatch, width: int) -> Vectors:
    return batch["vec_id"].to_numpy(), as_matrix(batch["embedding"], width)


def _exact_knn(queries: Vectors, candidates: Vectors, k: int) -> Iterator[Hits]:
    """Yield each query's exact ``k`` nearest candidates. A matrix product is used only to shortlist for rescoring."""
    ids, vectors = candidates
    # Over-fetch, since the query's own row and duplicate ids do not count towards k.
    kth = min(k + len(ids) - len(np.unique(ids)), len(ids) - 1)
    batch_size = max(_DISTANCE_BATCH_SIZE // len(ids), 1)
    for start in range(0, len(queries[0]), batch_size):
        query_ids, query_vectors = (
            part[start : start + batch_size] for part in queries
        )
        sq_distances = squared_distances(query_vectors, vectors)
        tolerance = 1e-9 * sq_distances.max(axis=1, keepdims=True)
        within_cutoff = (
            sq_distances
            <= np.partition(sq_distances, kth, axis=1)[:, kth, None] + tolerance
        )
        shortlist = np.argwhere(within_cutoff & (query_ids[:, None] != ids))
        for offset in range(0, len(shortlist), _RERANK_BATCH_SIZE):
            row, column = shortlist[offset : offset + _RERANK_BATCH_SIZE].T
            yield query_ids[row], ids[column], np.sqrt(
                ((query_vectors[row] - vectors[column]) ** 2).sum(axis=1)
            )


def _partial_top_k(hits: Iterable[Hits], k: int) -> Iterator[pa.RecordBatch]:
    """Reduce hits before the shuffle, keeping the top ``k`` per query from each buffer of about a million."""
    buffer, count = [], 0
    for batch in hits:
        buffer.append(batch)
        count += len(batch[0])
        if count >= _HIT_BUFFER_SIZE:
            yield _top_k_per_query(buffer, k)
            buffer, count = [], 0
    if count:
        yield _top_k_per_query(buffer, k)


def _top_k_per_query(hits: list[Hits], k: int) -> pa.RecordBatch:
    table = pa.table(
        [np.concatenate(part) for part in zip(*hits)],
        names=["query_id", "vec_id", "score"],
    )
    table = table.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "min")]
    )
    table = table.rename_columns({"score_min": "score"})
    table = table.sort_by(
        [(name, "ascending") for name in ("query_id", "score", "vec_id")]
    )
    return pa.concat_batches(
        table.filter(rank_in_run(table["query_id"].to_numpy()) < k).to_batches()
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    deduplicated = hits.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = top_n_per_group(deduplicated, ["query_id"], ["score", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")
