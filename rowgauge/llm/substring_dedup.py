"""Exact substring deduplication across a corpus using sharded suffix arrays.

A *window* is a substring of ``min_length`` bytes, and its *anchor* (minimizer) is the minimum hash of its k-grams.
A *chunk* is a run of consecutive windows with the same anchor. Equal windows have equal anchors, so sharding the
chunks by anchor puts all occurrences of a window in the same suffix array, wherever they appear in the corpus.
A chunk whose anchor occurs only once cannot contain duplicates and is skipped, so most text is never sorted.
Hashes are used only for routing; windows are compared by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgauge.llm.batches import flatten_binary, run_starts, slice_batches_by_size
from rowgauge.llm.documents import KEY_COLUMNS, MAX_ID, select_with_key, text_bytes
from rowgauge.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from rowgauge.scale.joins import skew_join, union_all
from rowgauge.scale.scratch import spill
from rowgauge.session import lent_settings

_ANCHOR_BYTES = 32
_MAX_CHUNK_LENGTH = 1024
_COUNT_SLICE_BYTES = 2**24
_HASH_BLOCK_SIZE = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_RUN_SCHEMA = "key_id long, key_text long, start int, windows int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 100,
    *,
    shard_bytes: int = 2**20,
    crowd: int = 2048,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then byte offset. Substrings are matched against the original input,
    may overlap and never cross documents. Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed``
    (maximal byte spans, end exclusive) and ``kept``, which is binary because a span may end inside a character.

    ``shard_bytes`` is the amount of text per suffix array, which needs about 60 times as much memory. A hot anchor,
    one with more than ``crowd`` chunks, is spread across shards. Neither option affects the result.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are ordered by hash.
    Duplicate rows count as one document and get the same result. Other columns are ignored, and empty input returns
    an empty result. Long texts are not truncated; their chunks are distributed across shards like any others.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    texts = select_with_key(docs, text_bytes().alias("bytes"))
    if texts.groupBy("key_id").count().filter(F.col("count") > 1).isEmpty():
        # The ids are unique, so replace the text hash with a copy of the id, which compresses to almost nothing.
        texts = texts.withColumn("key_text", F.col("key_id"))
    candidates = _find_candidate_chunks(texts, min_length, crowd)
    shards = _assign_routes(
        _with_chunk_bytes(candidates, texts, min_length), min_length, crowd
    ).repartition("route")
    ordered = shards.sortWithinPartitions("route", *KEY_COLUMNS, "start")
    runs = ordered.mapInArrow(
        partial(_find_first_occurrences, min_length, shard_bytes), _RUN_SCHEMA
    )

    first_occurrences = runs.groupBy(*KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "windows")).alias("firsts")
    )
    spans_udf = F.arrow_udf(
        lambda chunks, first_runs: _compute_duplicate_spans(
            chunks, first_runs, min_length
        ),
        _SPANS_TYPE,
    )
    spans = candidates.join(first_occurrences, KEY_COLUMNS, "left").select(
        *KEY_COLUMNS, spans_udf("pieces", "firsts").alias("spans")
    )
    removed = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    return texts.join(spans, KEY_COLUMNS, "left").select(
        F.nullif("key_id", F.lit(MAX_ID)).alias("doc_id"),
        F.octet_length("bytes").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        _remove_spans(F.col("bytes"), removed).alias("kept"),
    )


def _find_candidate_chunks(texts: DataFrame, length: int, crowd: int) -> DataFrame:
    """Collect each document's candidate chunk positions in ``pieces``, flagging hot anchors. No text is shuffled."""
    # Sort so that the slices are deterministic across task retries.
    chunks = texts.sortWithinPartitions(*KEY_COLUMNS).mapInArrow(
        partial(_chunk_texts, length), f"{_RUN_SCHEMA}, anchor long, tally int"
    )
    # One chunk per slice holds its anchor's count. The others are already known candidates, so they can be salted.
    is_known_candidate = F.col("tally") == 0
    anchor_window = Window.partitionBy(
        "anchor", F.when(is_known_candidate, F.hash(*KEY_COLUMNS, "start"))
    )
    counted = chunks.withColumn("pieces", F.sum("tally").over(anchor_window))
    # Without cleanup, this large shuffle's files would stay on the executors' disks alongside later shuffles.
    with lent_settings(
        texts.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        candidates = spill(
            counted.filter(is_known_candidate | (F.col("pieces") > 1)).drop("tally")
        )
    hot_anchors = spill(
        candidates.filter(F.col("pieces") > crowd).select("anchor", "pieces").distinct()
    )
    flagged = skew_join(
        candidates.drop("pieces"), hot_anchors, ["anchor"], row_count="pieces"
    )
    chunk = F.struct(
        "start", "windows", "anchor", F.isnotnull("pieces").alias("crowded")
    )
    return flagged.groupBy(*KEY_COLUMNS).agg(F.collect_set(chunk).alias("pieces"))


def _with_chunk_bytes(
    candidates: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    chunk_bytes = F.col("bytes").substr(
        F.col("start") + 1, F.col("windows") + (length - 1)
    )
    chunks = texts.join(candidates, KEY_COLUMNS).select(
        *KEY_COLUMNS, "bytes", F.inline("pieces")
    )
    return chunks.select(
        *KEY_COLUMNS, "start", "anchor", "crowded", chunk_bytes.alias("bytes")
    )


def _assign_routes(chunks: DataFrame, length: int, crowd: int) -> DataFrame:
    """Add a ``route`` partition key that is shared by equal windows and has at most ``crowd`` chunks per value.

    Chunks with a hot anchor are split again using anchors nearly as long as a window, which separates the different
    contexts of a common line. Routes that are still skewed are exploded into individually routed windows.
    """
    position_cols = [*KEY_COLUMNS, "start"]

    def deduplicate_chunks(df: DataFrame, route: Column) -> DataFrame:
        first_occurrences = df.groupBy("bytes", route.alias("route")).agg(
            F.min(F.struct(*position_cols)).alias("place")
        )
        return first_occurrences.select("place.*", "bytes", "route")

    regular_chunks = chunks.filter(~F.col("crowded")).select(
        *position_cols, "bytes", F.col("anchor").alias("route")
    )
    hot_chunks = deduplicate_chunks(chunks.filter("crowded"), F.col("anchor"))
    refined = deduplicate_chunks(
        hot_chunks.mapInArrow(partial(_refine_chunks, length), regular_chunks.schema),
        F.col("route"),
    )
    hot_routes = (
        refined.groupBy("route")
        .count()
        .filter(F.col("count") > crowd)
        .select(F.col("route").alias("taken"))
    )
    # A null-safe join key gives the join its own shuffles, so AQE can split skewed partitions.
    is_hot_route = F.equal_null("route", "taken")

    offsets = F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - length)).alias(
        "offset"
    )
    window = F.col("bytes").substr(F.col("offset") + 1, F.lit(length))
    windows = refined.join(hot_routes, is_hot_route, "left_semi").select("*", offsets)
    single_windows = windows.withColumns(
        {"start": F.col("start") + F.col("offset"), "bytes": window}
    )
    return union_all(
        [
            regular_chunks,
            refined.join(hot_routes, is_hot_route, "left_anti"),
            deduplicate_chunks(single_windows, F.xxhash64("bytes")),
        ]
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(data))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "").cast("binary")


def _chunk_texts(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into chunks. Each anchor's first chunk in a slice holds the anchor's count for that slice."""
    for batch in slice_batches_by_size(batches, "bytes", _COUNT_SLICE_BYTES):
        batch = batch.take(
            np.union1d(*(run_starts(batch[name].to_numpy()) for name in KEY_COLUMNS))
        )
        data, ends = flatten_binary(batch["bytes"])
        starts, window_counts, anchors, occurrences = _compute_chunks(
            data, ends, length, min(_ANCHOR_BYTES, (length + 1) // 2)
        )
        _, first_idx, anchor_idx = np.unique(
            anchors, return_index=True, return_inverse=True
        )
        anchor_counts = np.zeros(len(starts), np.int32)
        anchor_counts[first_idx] = np.bincount(anchor_idx, occurrences)
        yield pa.record_batch(
            _to_document_offsets(batch, ends, starts, window_counts)
            | {"anchor": anchors, "tally": anchor_counts}
        )


def _refine_chunks(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, ends = flatten_binary(batch["bytes"])
        starts, window_counts, anchors, _ = _compute_chunks(
            data, ends, length, length - length // 10
        )
        positions = _to_document_offsets(
            batch, ends, starts, window_counts, batch["start"].to_numpy()
        )
        chunk_bytes = [
            data[start:end].tobytes()
            for start, end in zip(
                starts, starts + positions.pop("windows") + length - 1
            )
        ]
        yield pa.record_batch(positions | {"bytes": chunk_bytes, "route": anchors})


def _compute_chunks(
    data: np.ndarray, ends: np.ndarray, length: int, anchor_bytes: int
) -> np.ndarray:
    """Return each chunk's start, window count, anchor and anchor count (2 if it recurs in the chunk, otherwise 1)."""
    boundaries = np.union1d(ends, ends - length + 1)
    blocks = (
        _compute_block_chunks(
            data[offset : offset + _HASH_BLOCK_SIZE + length - 1],
            offset,
            boundaries,
            length,
            anchor_bytes,
        )
        for offset in range(0, len(data) - length + 1, _HASH_BLOCK_SIZE)
    )
    chunks = np.hstack([np.zeros((4, 0), np.int64), *blocks])
    return chunks.compress(_window_start_mask(ends, length)[chunks[0]], axis=1)


def _compute_block_chunks(
    data: np.ndarray,
    offset: int,
    boundaries: np.ndarray,
    length: int,
    anchor_bytes: int,
) -> np.ndarray:
    hashes, width = data + _HASH_MULTIPLIER, 1
    while step := min(width, anchor_bytes - width):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        hashes = ((mixed >> np.uint64(29)) ^ mixed) + hashes[step:]
        width = width + step
    hashes *= _HASH_MULTIPLIER
    anchors = hashes
    while step := min(width - anchor_bytes + 1, length - width):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step

    is_start = np.append(True, anchors[1:] != anchors[:-1])
    is_start[
        boundaries[slice(*boundaries.searchsorted([offset, offset + len(anchors)]))]
        - offset
    ] = True
    is_repeat = np.append(False, hashes[: len(anchors) - 1] == anchors[1:]) & ~is_start
    split_points = np.arange(0, len(anchors), _MAX_CHUNK_LENGTH // 2)
    is_start[split_points[~np.logical_or.reduceat(is_start, split_points)]] = True
    starts = is_start.nonzero()[0]
    window_counts = np.diff(starts, append=len(anchors))
    has_repeat = np.logical_or.reduceat(is_repeat, starts)
    return np.array(
        [starts + offset, window_counts, anchors[starts].view(np.int64), has_repeat + 1]
    )


def _find_first_occurrences(
    length: int, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that have no earlier occurrence, using one suffix array per shard."""
    for shard in _rebatch_into_shards(batches, shard_bytes):
        shard = shard.sort_by([(name, "ascending") for name in (*KEY_COLUMNS, "start")])
        data, ends = flatten_binary(shard["bytes"])
        suffix_array = build_suffix_array(data)
        window_ids = (
            (compute_permuted_lcp(data, suffix_array) < length)
            .take(suffix_array)
            .cumsum(dtype=np.int32)
        )
        is_full_window = _window_start_mask(ends, length).take(suffix_array)
        first_offsets = np.sort(
            np.minimum.reduceat(
                suffix_array[is_full_window], run_starts(window_ids[is_full_window])
            )
        )
        # A run ends at a gap or at the end of its chunk.
        runs = run_starts(
            first_offsets
            - np.arange(len(first_offsets))
            + ends.searchsorted(first_offsets, "right")
        )
        window_counts = np.diff(runs, append=len(first_offsets))
        yield pa.record_batch(
            _to_document_offsets(
                shard,
                ends,
                first_offsets[runs],
                window_counts,
                shard["start"].to_numpy(),
            )
        )


def _rebatch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch chunks sorted by route and position into shards of about ``shard_bytes`` without splitting a route."""
    buffer, buffered_bytes = [], 0
    for batch in slice_batches_by_size(batches, "bytes", max(shard_bytes // 2, 1)):
        # Deduplicate before suffix sorting: a later copy of a chunk cannot contain a first occurrence.
        batch = batch.take(
            np.unique(batch["bytes"].dictionary_encode().indices, return_index=True)[1]
        )
        routes = batch["route"].to_numpy()
        if buffered_bytes >= shard_bytes and (
            split_idx := routes.searchsorted(buffer[-1]["route"][-1].as_py(), "right")
        ) < len(batch):
            yield pa.concat_batches([*buffer, batch[:split_idx]])
            buffer = []
            buffered_bytes = 0
            batch = batch[split_idx:]
        buffer.append(batch)
        buffered_bytes += pc.sum(pc.binary_length(batch["bytes"])).as_py()
    if buffer:
        yield pa.concat_batches(buffer)


def _window_start_mask(ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the offsets in concatenated values where a ``length``-byte window fits within one value."""
    sizes = np.diff(ends, prepend=0)
    tail_sizes = np.minimum(sizes, length - 1)
    return np.tile([True, False], len(ends)).repeat(
        np.column_stack([sizes - tail_sizes, tail_sizes]).ravel()
    )


def _to_document_offsets(
    rows: pa.RecordBatch,
    ends: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    base_offsets: np.ndarray | int = 0,
) -> dict:
    """Map runs of windows in the rows' concatenated bytes to document keys and offsets.

    ``base_offsets`` gives the start of each row within its document.
    """
    row_idx = ends.searchsorted(starts, "right")
    doc_offsets = starts + (base_offsets - np.append(0, ends[:-1]))[row_idx]
    keys = {name: rows[name].take(row_idx) for name in KEY_COLUMNS}
    return keys | {
        "start": doc_offsets.astype(np.int32),
        "windows": window_counts.astype(np.int32),
    }


def _compute_duplicate_spans(
    chunks: pa.ListArray, first_runs: pa.ListArray, length: int
) -> pa.ListArray:
    """Return each document's maximal spans covered by windows that are in ``chunks`` but not in ``first_runs``."""
    boundaries, weights = [], []
    for run_lists, weight in ((chunks, 1), (first_runs, -(2**32))):
        runs = run_lists.flatten()
        # Pack the document index into the high 32 bits of each position so one sweep handles all documents.
        starts = (pc.list_parent_indices(run_lists).to_numpy() << 32) + runs.field(
            "start"
        ).to_numpy()
        boundaries += starts, starts + runs.field("windows").to_numpy()
        weights.append(np.repeat([weight, -weight], len(starts)))
    boundaries, boundary_idx = np.unique(
        np.concatenate(boundaries), return_inverse=True
    )
    deltas = np.zeros(len(boundaries), np.int64)
    np.add.at(deltas, boundary_idx, np.concatenate(weights))
    duplicate_idx = (deltas.cumsum() > 0).nonzero()[0]
    starts = boundaries[duplicate_idx]
    ends = boundaries[duplicate_idx + 1] + (length - 1)
    is_span_start = starts > np.append(-1, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        (starts >> 32).searchsorted(np.arange(len(chunks) + 1)), spans
    )
