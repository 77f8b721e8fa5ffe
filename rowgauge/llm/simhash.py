"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and vantage-point trees.

Fingerprints are deduplicated before the search, so exact duplicates count as one point. The top levels of the tree
assign each fingerprint to a home shard, and it also probes the shards whose boundary is within the search radius.
Each shard builds the remaining levels over its own fingerprints. The search is exact: no matching pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.llm.batches import concat_ranges, iter_build_and_probe_batches
from rowgauge.llm.documents import (
    KEY_COLUMNS,
    MAX_ID,
    select_with_key,
    pack_rows,
    text_bytes,
    unpack_rows,
)
from rowgauge.llm.sampling import bounded_sample
from rowgauge.llm.vantage_tree import VantageTree, compute_tree_depth, hamming_distance
from rowgauge.scale.components import connected_components
from rowgauge.scale.joins import skew_join, anti_join
from rowgauge.scale.ordering import deduplicate_by_key
from rowgauge.scale.scratch import spill

HASH_SEED = 42

_SAMPLES_PER_SHARD = 64
_LEAF_SIZE = 16
_QUERY_BATCH_SIZE = 1024
_VOTE_BATCH_SIZE = 2**15
_EDGE_BATCH_SIZE = 2**20

EdgeBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of ``text``: a bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle is counted.
    A text shorter than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_simhash(text.as_py(), shingle_words) for text in texts),
            pa.int64(),
        )

    return F.arrow_udf(compute_fingerprints, "long")(text_bytes())


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, **shard_options: int
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints that differ in at most ``max_distance`` bits share an edge, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. ``shard_options`` are passed to :func:`find_hamming_pairs`.

    Long texts are not truncated. Null and blank texts are matched like any other. Rows with a null id still
    connect their neighbours; a group of only such rows has a null ``component_id``. Sharing an id does not connect
    two rows. Other columns are ignored, and empty input returns an empty result.
    """
    grouped = _with_group_min_key(docs, shingle_words, max_distance, shard_options)
    return grouped.select(
        "doc_id",
        "fingerprint",
        F.nullif("first.key_id", F.lit(MAX_ID)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, **shard_options: int
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each group from :func:`find_near_duplicate_groups`.

    Null ids sort last. Ties are broken deterministically by row content, and identical rows are reduced to one. Other
    columns pass through. Most text is not shuffled unless millions of documents are dropped.
    """
    grouped = _with_group_min_key(docs, shingle_words, max_distance, shard_options)
    keep_flags = spill(
        grouped.select(
            *KEY_COLUMNS, (F.struct(*KEY_COLUMNS) == F.col("first")).alias("stays")
        )
    )
    rows = deduplicate_by_key(
        pack_rows(docs),
        KEY_COLUMNS,
        [F.to_json(F.col("row").dropFields("text"))],
        keep_flags,
    )
    keys_to_drop = spill(
        keep_flags.filter(~F.col("stays")).select(*KEY_COLUMNS).distinct()
    )
    return unpack_rows(anti_join(rows, keys_to_drop))


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = 2,
    *,
    spanning: bool = False,
    shard_size: int = 2**15,
    sample_size: int = 2**21,
) -> DataFrame:
    """Return each pair (``left``, ``right``) within Hamming distance ``max_distance`` exactly once.

    ``fingerprints`` must be a materialized, single-column DataFrame of distinct longs. With ``spanning``, each task
    returns only enough edges to preserve the connectivity of its pairs.

    Shards hold about ``shard_size`` fingerprints. Their boundaries are fitted on 64 samples per shard, up to
    ``sample_size`` in total; beyond that the shards grow. Neither size affects which pairs are found.
    """
    points = fingerprints.toDF("point")
    count = points.count()
    depth = min(
        compute_tree_depth(count, shard_size),
        compute_tree_depth(sample_size, _SAMPLES_PER_SHARD),
    )
    num_samples = min(_SAMPLES_PER_SHARD * (2**depth - 1), sample_size)
    top_tree = VantageTree(
        bounded_sample(
            points, F.col("point"), F.xxhash64("point"), num_samples, count
        ).to_numpy(),
        depth,
    )
    assignments = points.mapInArrow(
        partial(_assign_shards, top_tree, max_distance),
        "shard long, visiting boolean, point long",
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = _search_shards(batches, max_distance)
        for left, right in _reduce_to_spanning_edges(edges) if spanning else edges:
            yield pa.record_batch(
                {"left": np.minimum(left, right), "right": np.maximum(left, right)}
            )

    shards = assignments.repartitionById(
        top_tree.leaves, F.col("shard").cast("int")
    ).sortWithinPartitions("shard", "visiting")
    return shards.mapInArrow(search_partition, "left long, right long")


def _with_group_min_key(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_options: dict
) -> DataFrame:
    """Return each row's key, id and fingerprint, with the minimum key of its group in ``first``."""
    fingerprints = spill(
        select_with_key(docs, "doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    distinct = spill(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*KEY_COLUMNS)).alias("first"), F.count("*").alias("n")
        )
    )
    edges = spill(
        find_hamming_pairs(
            distinct.select("fingerprint"), max_distance, spanning=True, **shard_options
        )
    )
    labels = connected_components(edges).toDF("fingerprint", "component")
    # Most documents are in singleton groups, which need no further processing.
    grouped = distinct.join(labels, "fingerprint", "left").filter(
        F.isnotnull("component") | (F.col("n") > 1)
    )
    members = spill(
        grouped.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = spill(
        members.groupBy("component").agg(
            F.min("first").alias("first"), F.count("*").alias("members")
        )
    )
    min_keys = skew_join(
        members.drop("first"), groups, ["component"], row_count="members"
    )
    joined = skew_join(
        fingerprints,
        spill(min_keys.select("fingerprint", "first", "n")),
        ["fingerprint"],
        row_count="n",
    )
    return joined.withColumn("first", F.coalesce("first", F.struct(*KEY_COLUMNS)))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), "little", signed=True)


def _assign_shards(
    top: VantageTree, reach: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points, shard = top.within_reach(batch["point"].to_numpy(), reach)
        home_shard = top.home(points)
        # Each pair of shards only needs probing in one direction. Alternate the direction to balance the load.
        emit_mask = (shard == home_shard) | (
            (shard > home_shard) == ((shard + home_shard) % 2 == 0)
        )
        yield pa.record_batch(
            {
                "shard": shard[emit_mask],
                "visiting": (shard != home_shard)[emit_mask],
                "point": points[emit_mask],
            }
        )


def _search_shards(batches: Iterable[pa.RecordBatch], reach: int) -> EdgeBatches:
    for build_batch, probe_batch in iter_build_and_probe_batches(
        batches, "shard", "visiting"
    ):
        queries = (build_batch or probe_batch)["point"].to_numpy()
        if build_batch:
            tree = VantageTree(queries, compute_tree_depth(len(queries), _LEAF_SIZE))
            home_leaf = tree.home(queries)
            members = queries[home_leaf.argsort()]
            sizes = np.bincount(home_leaf, minlength=tree.leaves)
            starts = sizes.cumsum() - sizes
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_points, leaf = tree.within_reach(
                queries[offset : offset + _QUERY_BATCH_SIZE], reach
            )
            left = query_points.repeat(sizes[leaf])
            right = members[concat_ranges(starts[leaf], sizes[leaf])]
            is_match = hamming_distance(left, right) <= reach
            if build_batch:
                is_match &= left < right
            yield left[is_match], right[is_match]


def _reduce_to_spanning_edges(edges: EdgeBatches) -> EdgeBatches:
    """Yield a reduced set of edges with the same connected components."""
    buffer, count = [], 0
    for pairs in edges:
        buffer.append(pairs)
        count += len(pairs[0])
        if count >= _EDGE_BATCH_SIZE:
            yield _build_star_edges(np.hstack(buffer))
            buffer, count = [], 0
    if count:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Connect each point in a (2, n) edge array directly to the smallest point in its connected component."""
    points, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(points))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
    is_non_root = root != np.arange(len(points))
    return points[is_non_root], points[root[is_non_root]]
