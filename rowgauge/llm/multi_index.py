"""Exact inner-product search within score windows, on an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is assigned to the nearest codeword in its own codebook, and the pair identifies its cell. For a
query subvector ``q``, any point within radius ``r`` of codeword ``c`` scores from ``q.c - |q| r`` to ``q.c + |q| r``.
The two halves' bounds are additive, so a heap can yield cells by descending upper bound. A window is complete once
that bound falls below its threshold: its lower limit, or its lowest result score once it has enough results.

Traversal needs only the codebooks and cell sizes. Rows are stored in pages of roughly equal size, so large cells
span several pages. In each search round, anchors probe the pages of their next cells and raise their thresholds.
Each round may cover 16 times as many rows as all earlier ones, so few are needed. Only probed pages are shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowgauge.llm.batches import as_matrix, rank_in_run
from rowgauge.llm.centroids import fit_balanced_centroids, find_nearest_centroids
from rowgauge.llm.sampling import bounded_sample
from rowgauge.scale.joins import skew_join, union_all
from rowgauge.scale.ordering import top_n_per_group
from rowgauge.scale.scratch import spill

WINDOW = ["anchor_id", "window_id"]

_ROUND_GROWTH = 16
_SAMPLED_PER_WORD, _REFINEMENTS = 64, 8
# A page probed by more queries than the per-task limit is replicated across tasks.
_VISITORS_PER_TASK, _VISITORS_AT_ONCE = 4096, 256
# Tolerance that widens the bounds well beyond any floating-point rounding error.
_ROUNDING = 1e-9
_NO_SCORE = np.iinfo(np.int64).min
_HITS = pa.schema([(name, pa.int64()) for name in (*WINDOW, "vec_id", "score")])


@dataclass(frozen=True)
class Codebook:
    """The codewords for one half of the vectors, and each codeword's distance to its farthest assigned row."""

    words: np.ndarray
    radii: np.ndarray

    def bounds(self, subvector: np.ndarray) -> list[tuple[float, float, int]]:
        """Return each codeword's upper score bound, lower score bound and index, by descending upper bound."""
        padded_radii = self.radii + _ROUNDING * (
            self.radii + np.linalg.norm(self.words, axis=1)
        )
        scores = self.words @ subvector
        margins = np.linalg.norm(subvector) * padded_radii
        bounds = zip(
            (scores + margins).tolist(), (scores - margins).tolist(), range(len(scores))
        )
        return sorted(bounds, reverse=True)


class CellGrid:
    """The in-memory part of the index: two codebooks and the row range of each cell."""

    def __init__(
        self, codebooks: list[Codebook], sizes: np.ndarray, page_rows: int
    ) -> None:
        self.books = codebooks
        self.sizes = sizes
        self.page_rows = page_rows
        self.starts = sizes.cumsum() - sizes
        self.width = sum(codebook.words.shape[1] for codebook in codebooks)

    def walk(self, query: np.ndarray) -> Iterator[tuple[float, float, int]]:
        """Yield ``(upper, lower, cell)`` for every cell by descending upper bound (the multi-sequence algorithm)."""
        left, right = (
            codebook.bounds(subvector)
            for codebook, subvector in zip(self.books, _split_subvectors(query))
        )
        heap = [(-left[0][0] - right[0][0], 0, 0)]
        while heap:
            neg_upper, i, j = heapq.heappop(heap)
            yield -neg_upper, left[i][1] + right[j][1], left[i][2] * len(right) + right[
                j
            ][2]
            # Each cell is pushed from only one neighbour, so the heap never contains duplicates.
            if j + 1 < len(right):
                heapq.heappush(heap, (-left[i][0] - right[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (-left[i + 1][0] - right[0][0], i + 1, 0))

    def route(
        self, query: np.ndarray, min_score: int, max_score: int, stage: range
    ) -> dict[int | None, list[int]]:
        """Return, by page, the cells that can score in range and start within ``stage``, measured in rows traversed.

        The result includes a ``None`` key if the traversal must continue after this stage.
        """
        cells_by_page = defaultdict(list)
        rows_traversed = 0
        for upper, lower, cell in self.walk(query):
            if upper < min_score:
                break
            if not (size := self.sizes.item(cell)):
                continue
            if rows_traversed >= stage.stop:
                return cells_by_page | {None: []}
            if rows_traversed >= stage.start and lower <= max_score:
                start = self.starts.item(cell)
                for page in range(
                    start // self.page_rows, (start + size - 1) // self.page_rows + 1
                ):
                    cells_by_page[page].append(cell)
            rows_traversed += size
        return cells_by_page


@dataclass(frozen=True)
class MultiIndex:
    """A cell ``grid`` and the materialized ``rows``: ``vec_id``, ``label``, ``vector``, ``cell`` and ``page``."""

    grid: CellGrid
    rows: DataFrame

    def search(
        self, anchors: DataFrame, windows: DataFrame, k: int, *, same_label: bool
    ) -> DataFrame:
        """Return the top ``k`` rows within each score window, with ``vec_id``, ``score`` and 1-based ``rank``.

        ``anchors`` has ``anchor_id``, ``label`` and ``vector`` columns. ``windows`` has a few rows per anchor, each
        with a ``window_id``, the limits ``low`` and ``high``, and ``wanted``: ``k``, or fewer if it is known that no
        more rows are eligible. Eligible rows exclude the anchor and have its label if ``same_label`` is set, or a
        different label otherwise. Ties are broken by ascending ``vec_id``. The result is exact.
        """
        stage = range(2 * self.grid.page_rows)
        previous_hits = []
        active_windows = windows
        window_list = F.collect_list(F.struct("window_id", "low", "high")).alias(
            "windows"
        )
        while True:
            anchor_windows = active_windows.groupBy("anchor_id").agg(window_list)
            queries = anchors.select("anchor_id", "label", "vector").join(
                anchor_windows, "anchor_id"
            )
            probe_schema = f"{queries.schema.toDDL()}, page long, cells array<int>"
            probes = spill(
                queries.mapInArrow(
                    partial(_route_queries, self.grid, stage), probe_schema
                )
            )
            hits = union_all(
                [
                    *previous_hits,
                    self._hits(probes.where(F.isnotnull("page")), k, same_label),
                ]
            )
            top_hits = spill(
                top_n_per_group(hits, WINDOW, [F.desc("score"), "vec_id"], k, "rank")
            )
            anchors = probes.where(F.isnull("page"))
            if anchors.isEmpty():
                return top_hits
            with_kth_score = windows.join(
                top_hits.withColumnRenamed("rank", "wanted"),
                [*WINDOW, "wanted"],
                "left",
            )
            active_windows = with_kth_score.withColumn(
                "low", F.greatest("low", "score")
            )
            stage = range(stage.stop, stage.stop * _ROUND_GROWTH)
            previous_hits = [top_hits]

    def _hits(self, probes: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Cogroup and score each probed page with its queries, salting hot pages to keep both sides bounded."""
        probe_counts = spill(probes.groupBy("page").count())
        num_salts = F.ceil(F.col("count") / _VISITORS_PER_TASK)
        probe_side = skew_join(
            probes, probe_counts, ["page"], "inner", row_count="count"
        )
        probe_side = probe_side.withColumn(
            "lane", F.pmod(F.xxhash64("anchor_id"), num_salts)
        )
        index_side = skew_join(self.rows, probe_counts, ["page"], "inner", skewed=False)
        index_side = index_side.withColumn(
            "lane", F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
        )
        width = self.grid.width

        def score_page(rows: pa.Table, page_probes: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _top_k_in_page(rows, page_probes, width, k, same_label), _HITS
            )

        index_groups, probe_groups = (
            side.drop("count").groupBy("page", "lane")
            for side in (index_side, probe_side)
        )
        return index_groups.cogroup(probe_groups).applyInArrow(
            score_page, from_arrow_schema(_HITS)
        )


def build_multi_index(
    vectors: DataFrame,
    *,
    cell_rows: int = 32,
    page_rows: int = 2048,
    sample_size: int = 2**15,
) -> MultiIndex:
    """Index every row of a materialized table with a unique ``vec_id``, ``label`` and fixed-length integer ``vector``.

    The codebooks target ``cell_rows`` rows per cell. They are fitted on 64 rows per codeword, up to ``sample_size``
    in total, which also caps the grid at 512 by 512 cells by default. Radii and sizes are computed over all rows, so
    none of these options affects search results.
    """
    count, width = vectors.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("vector")))
    ).first()
    num_codewords = max(
        min(math.isqrt(count // cell_rows), sample_size // _SAMPLED_PER_WORD), 1
    )
    sampled_vectors = bounded_sample(
        vectors,
        F.col("vector"),
        F.xxhash64("vec_id"),
        num_codewords * _SAMPLED_PER_WORD,
        count,
    )
    sample = (
        as_matrix(sampled_vectors, width)
        if len(sampled_vectors)
        else np.zeros((1, width))
    )
    codewords = [
        _fit_codewords(subvectors, num_codewords)
        for subvectors in _split_subvectors(sample)
    ]
    shape = tuple(map(len, codewords))

    def assign_cells(values: pa.Array) -> pa.Array:
        codes, radii = zip(
            *map(
                _find_nearest_codewords,
                _split_subvectors(as_matrix(values, width)),
                codewords,
            )
        )
        cells = np.ravel_multi_index(codes, shape).astype(np.int32)
        return pa.StructArray.from_arrays([cells, *radii], ["cell", "left", "right"])

    assignment = F.arrow_udf(
        assign_cells, "struct<cell: int, left: double, right: double>"
    )("vector").alias("place")
    assigned = spill(
        vectors.select("*", assignment).select("vec_id", "label", "vector", "place.*")
    )
    cell_stats = (
        assigned.groupBy("cell")
        .agg(F.count("*"), F.max("left"), F.max("right"))
        .toArrow()
    )
    cells, *aggregates = (column.to_numpy() for column in cell_stats.columns)
    sizes, left, right = (
        np.bincount(cells, values, math.prod(shape)).reshape(shape)
        for values in aggregates
    )
    codebooks = list(map(Codebook, codewords, [left.max(axis=1), right.max(axis=0)]))
    grid = CellGrid(codebooks, sizes.ravel().astype(np.int64), page_rows)

    # Hash each row to an offset within its cell's range, which fills the pages evenly without a sort.
    cell_ranges = pa.table(
        {"cell": cells, "start": grid.starts[cells], "size": grid.sizes[cells]}
    )
    page = F.floor(
        (F.col("start") + F.pmod(F.xxhash64("vec_id"), "size")) / page_rows
    ).alias("page")
    rows = assigned.join(
        F.broadcast(vectors.sparkSession.createDataFrame(cell_ranges)), "cell"
    )
    return MultiIndex(grid, rows.select(*assigned.columns, page))


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _fit_codewords(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit codewords with k-means, initialized from balanced centroids. Empty clusters are dropped."""
    codewords = fit_balanced_centroids(sample, count)
    for _ in range(_REFINEMENTS):
        codes, _ = _find_nearest_codewords(sample, codewords)
        codewords = np.array(
            [sample[codes == code].mean(axis=0) for code in np.unique(codes)]
        )
    return codewords


def _find_nearest_codewords(
    halves: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    codes = find_nearest_centroids(halves, words, 1)[0][:, 0]
    return codes, np.linalg.norm(halves - words[codes], axis=1)


def _route_queries(
    grid: CellGrid, stage: range, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        routes = []
        for row, (query, windows) in enumerate(
            zip(as_matrix(batch["vector"], grid.width), batch["windows"])
        ):
            lows, highs = (
                windows.values.field(bound).to_pylist() for bound in ("low", "high")
            )
            routes += [
                (row, *route)
                for route in grid.route(query, min(lows), max(highs), stage).items()
            ]
            if routes and (len(routes) >= _VISITORS_PER_TASK or row + 1 == len(batch)):
                rows, pages, cells = map(list, zip(*routes))
                probes = batch.take(rows).append_column(
                    "page", pa.array(pages, pa.int64())
                )
                routes = []
                yield probes.append_column(
                    "cells", pa.array(cells, pa.list_(pa.int32()))
                )


def _top_k_in_page(
    rows: pa.Table, probes: pa.Table, width: int, k: int, same_label: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` rows of one page for each window of each query that probes it."""
    if not len(rows):
        return
    rows = rows.sort_by("cell")
    ids, labels, cells = (rows[name].to_numpy() for name in ("vec_id", "label", "cell"))
    vectors = _to_exact_matrix(rows["vector"], width)
    kth = max(len(rows) - k, 0)
    for batch in probes.to_batches(_VISITORS_AT_ONCE):
        anchor_ids, anchor_labels = (
            batch[name].to_numpy() for name in ("anchor_id", "label")
        )
        scores = _score_probed_cells(
            _to_exact_matrix(batch["vector"], width), batch["cells"], vectors, cells
        )
        scores[
            (anchor_ids[:, None] == ids)
            | ((anchor_labels[:, None] == labels) != same_label)
        ] = _NO_SCORE

        anchor_indices = pc.list_parent_indices(batch["windows"]).to_numpy()
        window_ids, lows, highs = (
            field.to_numpy() for field in batch["windows"].flatten().flatten()
        )
        scores = scores[anchor_indices]
        scores[scores > highs[:, None]] = _NO_SCORE
        thresholds = np.maximum(lows, np.partition(scores, kth, axis=1)[:, kth])
        window, row = (scores >= thresholds[:, None]).nonzero()
        order = np.lexsort((ids[row], -scores[window, row], window))[
            rank_in_run(window) < k
        ]
        window, row = window[order], row[order]
        yield pa.record_batch(
            [
                anchor_ids[anchor_indices[window]],
                window_ids[window],
                ids[row],
                scores[window, row],
            ],
            _HITS,
        )


def _score_probed_cells(
    queries: np.ndarray, query_cells: pa.Array, vectors: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Return a query-by-row score matrix, computed only for each query's probed cells. Rows must be sorted by cell."""
    scores = np.full((len(queries), len(vectors)), _NO_SCORE)
    probed_cells = query_cells.flatten().to_numpy()
    query_indices = pc.list_parent_indices(query_cells).to_numpy()
    unique_cells, starts = np.unique(cells, return_index=True)
    for cell, (start, end) in zip(unique_cells, pairwise([*starts, len(cells)])):
        probing_queries = query_indices[probed_cells == cell]
        scores[probing_queries, start:end] = _dot_products(
            queries[probing_queries], vectors[start:end]
        )
    return scores


def _to_exact_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer vectors to a matrix, using float64 for speed unless dot products could lose precision."""
    int_matrix = np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), width)
    float_matrix = int_matrix.astype(np.float64)
    return float_matrix if (float_matrix**2).sum(axis=1).max() < 2**52 else int_matrix


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left @ right.T
        if left.dtype == right.dtype
        else left.astype(np.int64) @ right.astype(np.int64).T
    )
