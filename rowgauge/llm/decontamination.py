"""Detect benchmark items in documents using size-partitioned MinHash containment search (Zhu et al., 2016).

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document even if the document
contains the item. Items are therefore partitioned by size, and for each partition a document is split into windows
of that size. If a document contains a fraction ``t`` of an item's ``q`` shingles, at any positions, a hash function
gives the item and some window of ``x`` shingles the same MinHash value with probability at least ``tq / (q + x)``.
This bound sets the number of hash functions per partition. Candidates are then verified on the exact shingle sets.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgauge.llm.batches import concat_ranges, slice_batches_by_size
from rowgauge.llm.documents import (
    KEY_COLUMNS,
    select_with_key,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from rowgauge.scale.joins import union_all
from rowgauge.scale.ordering import with_running_total
from rowgauge.scale.scratch import spill

# Scripts written without spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer, kana and the Han blocks.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U000323af"
_WORD_PATTERN = re.compile(rf"[^\W{_UNSPACED_SCRIPT_RANGES}]+|\w")
_MIN_WINDOW_SIZE = 8
_MATCHING_HASHES = 6
_TEXT_BATCH_BYTES = 2**19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATCHES_SCHEMA = (
    "key_id long, key_text long, doc_id long, item_id long, containment double"
)


@dataclass(frozen=True)
class ContainmentRule:
    """Matching rule: a document matches an item if it contains at least ``threshold`` of the item's distinct shingles.

    A shingle is ``shingle_words`` consecutive words. Words are lowercased runs of letters and digits, so matching
    ignores case and punctuation. In scripts without spaces, each character is a word. An item shorter than
    ``shingle_words`` is treated as a single shingle, so its words must appear consecutively. Texts are never truncated.

    A pair exactly at the threshold is missed with probability at most ``miss_rate``; there are no false positives.
    The benchmark is indexed in blocks of ``block_bytes`` of text, with one pass over the documents per block.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_bytes: int = 2**24

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")

    def hashes_needed(self, item_size: int, window_size: int) -> int:
        """Return the number of hash functions needed to keep the false negative rate within ``miss_rate``.

        A candidate requires six matching hashes, which a single common phrase rarely produces, however many items
        contain it. Single-shingle windows need only six functions, since that shingle is always the minimum.
        """
        if window_size == 1:
            return _MATCHING_HASHES
        match_prob = self.threshold * item_size / (item_size + window_size)

        def miss_probability(n: int) -> float:
            return sum(
                math.comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
                for k in range(_MATCHING_HASHES)
            )

        return next(
            n for n in count(_MATCHING_HASHES) if miss_probability(n) <= self.miss_rate
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return the distinct (``doc_id``, ``item_id``) pairs that satisfy the rule, with their exact ``containment``.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Texts that are null or have no words never
    match. Null ids are reported as null, and duplicate ids get their highest containment. Long texts are searched
    in full and other columns are ignored. The result is empty if either input is empty.
    """
    return (
        _find_matches(docs, benchmark, rule)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted matching ``item_ids`` and their highest ``containment`` (0 if none).

    Input columns with the same names are replaced. Each row is evaluated on its own text, regardless of its id.
    """
    matches_by_doc = _find_matches(docs, benchmark, rule).groupBy(*KEY_COLUMNS)
    summary = spill(
        matches_by_doc.agg(
            F.sort_array(F.collect_set("item_id")).alias("items"),
            F.max("containment").alias("top"),
        )
    )
    return unpack_rows(
        pack_rows(docs).join(summary, KEY_COLUMNS, "left"),
        contaminated=F.isnotnull("top"),
        item_ids=F.coalesce("items", F.array()),
        containment=F.zeroifnull("top"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the rows that :func:`mark_contaminated` would flag and return the rest unchanged."""
    return unpack_rows(
        pack_rows(docs).join(
            _find_matches(docs, benchmark, rule).select(*KEY_COLUMNS),
            KEY_COLUMNS,
            "left_anti",
        )
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    texts = select_with_key(
        docs, F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    indexes = (
        _ItemIndex(block.toArrow(), rule)
        for block in _split_into_blocks(benchmark, rule.block_bytes)
    )
    return union_all(
        spill(texts.mapInArrow(index.search, _MATCHES_SCHEMA)) for index in indexes
    )


def _split_into_blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split items into blocks of at most ``block_bytes``, excluding the last item, to bound the data sent to tasks."""
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).filter(F.col("text") != "")
    num_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes
    )
    if num_blocks <= 1:
        return [items]
    with_offsets = spill(
        with_running_total(items, [], items.columns, F.octet_length("text"))
    )
    return [
        with_offsets.filter(
            F.col("total_before").between(i * block_bytes, (i + 1) * block_bytes - 1)
        )
        for i in range(num_blocks)
    ]


class _SignaturePartition:
    """MinHash signatures of similarly sized items, stored as one sorted lookup table per hash function."""

    def __init__(self, item_indices: np.ndarray, signatures: np.ndarray) -> None:
        order = signatures.argsort(axis=1)
        self.functions = len(signatures)
        self._minima = np.take_along_axis(signatures, order, axis=1)
        self._items = item_indices.astype(np.int32)[order]
        # Prefilter with a sparse bitmap of all MinHash values so that most windows skip the binary search.
        self._mask = 2 ** min(signatures.size.bit_length() + 7, 24) - 1
        self._present = np.zeros(self._mask + 1, np.uint8)
        np.bitwise_or.at(
            self._present,
            signatures >> 3 & self._mask,
            1 << (signatures & 7).astype(np.uint8),
        )

    def candidates(
        self, signatures: np.ndarray, window_to_text: np.ndarray
    ) -> np.ndarray:
        """Return the (text, item) index pairs with enough matching hashes across all of the text's windows."""
        collisions = []
        for item_hashes, item_indices, window_hashes in zip(
            self._minima, self._items, signatures
        ):
            bitmap_hits = (
                self._present.take(window_hashes >> 3 & self._mask)
                >> (window_hashes.astype(np.uint8) & 7)
                & 1
            )
            hit_windows = bitmap_hits.view(bool).nonzero()[0]
            text_indices, hit_hashes = np.divmod(
                np.unique(
                    window_to_text[hit_windows] << 32 | window_hashes[hit_windows]
                ),
                2**32,
            )
            starts, ends = (
                item_hashes.searchsorted(hit_hashes.astype(np.uint32), side)
                for side in ("left", "right")
            )
            collisions.append(
                text_indices.repeat(ends - starts) << 32
                | item_indices[concat_ranges(starts, ends - starts)]
            )
        pairs, counts = np.unique(np.concatenate(collisions), return_counts=True)
        return np.column_stack(np.divmod(pairs[counts >= _MATCHING_HASHES], 2**32))


class _ItemIndex:
    """MinHash index over one block of benchmark items, partitioned by shingle length and power-of-two shingle count."""

    def __init__(self, items: pa.Table, rule: ContainmentRule) -> None:
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._texts = items["text"].to_pylist()
        self._lengths = [
            min(len(_tokenize(text)), rule.shingle_words) for text in self._texts
        ]
        item_sizes = np.array(
            [len(_shingles(*item)) for item in zip(self._texts, self._lengths)],
            np.int64,
        )
        items_by_partition = defaultdict(list)
        for item_idx in item_sizes.nonzero()[0]:
            window_size = (
                1
                if item_sizes[item_idx] == 1
                else max(
                    2 ** math.ceil(math.log2(item_sizes[item_idx])), _MIN_WINDOW_SIZE
                )
            )
            items_by_partition[self._lengths[item_idx], window_size].append(item_idx)
        self._partitions: dict[tuple[int, int], _SignaturePartition] = {}
        for (length, window_size), item_indices in items_by_partition.items():
            hashes, counts = _HashedTexts(
                [self._texts[i] for i in item_indices]
            ).shingles(length)
            permuted = _permute_hashes(
                hashes, rule.hashes_needed(item_sizes[item_indices].min(), window_size)
            )
            signatures = np.array(
                [
                    np.minimum.reduceat(values, counts.cumsum() - counts)
                    for values in permuted
                ]
            )
            self._partitions[length, window_size] = _SignaturePartition(
                np.array(item_indices), signatures
            )

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the verified matches for batches of keyed documents."""
        for batch in slice_batches_by_size(batches, "text", _TEXT_BATCH_BYTES):
            texts = batch["text"].to_pylist()
            if matches := list(self._verified(texts, self._candidates(texts))):
                row_indices, item_ids, containments = map(list, zip(*matches))
                keys = {
                    name: batch[name].take(row_indices)
                    for name in (*KEY_COLUMNS, "doc_id")
                }
                yield pa.record_batch(
                    keys
                    | {
                        "item_id": pa.array(item_ids, pa.int64()),
                        "containment": containments,
                    }
                )

    def _candidates(self, texts: list[str]) -> dict[int, list[int]]:
        hashed_texts = _HashedTexts(texts)
        shingles = {
            length: hashed_texts.shingles(length)
            for length in {length for length, _ in self._partitions}
        }
        candidates: dict[int, list[int]] = {}
        for (length, window_size), partition in self._partitions.items():
            hashes, counts = shingles[length]
            starts = counts.cumsum() - counts
            ends = counts.cumsum()
            window_counts = -(-counts // window_size)
            window_to_text = np.arange(len(texts)).repeat(window_counts)
            window_starts = starts[window_to_text] + window_size * concat_ranges(
                np.zeros_like(window_counts), window_counts
            )
            # One column per window. The last window of each text is padded with its last shingle.
            window_hashes = hashes[
                np.minimum(
                    window_starts + np.arange(window_size)[:, None],
                    ends[window_to_text] - 1,
                )
            ]
            signatures = np.array(
                [
                    values.min(axis=0)
                    for values in _permute_hashes(window_hashes, partition.functions)
                ]
            )
            for text_idx, item_idx in partition.candidates(
                signatures, window_to_text
            ).tolist():
                candidates.setdefault(text_idx, []).append(item_idx)
        return candidates

    def _verified(
        self, texts: list[str], candidates: dict[int, list[int]]
    ) -> Iterator[tuple[int, int, float]]:
        for text_idx, item_indices in candidates.items():
            doc_shingles = {
                length: _shingles(texts[text_idx], length)
                for length in {self._lengths[item_idx] for item_idx in item_indices}
            }
            for item_idx in item_indices:
                item_shingles = _shingles(
                    self._texts[item_idx], self._lengths[item_idx]
                )
                if (
                    containment := len(
                        item_shingles & doc_shingles[self._lengths[item_idx]]
                    )
                    / len(item_shingles)
                ) >= self._rule.threshold:
                    yield text_idx, self._ids[item_idx], containment


class _HashedTexts:
    """Concatenated word hashes of several texts, used to compute shingle hashes of any length."""

    def __init__(self, texts: list[str]) -> None:
        word_hashes = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, _tokenize(text)), np.uint64)
            for text in texts
        ]
        self._sizes = np.array([len(hashes) for hashes in word_hashes])
        self._hashes = np.concatenate(word_hashes)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 32-bit shingle hashes of all texts and the shingle count per text."""
        counts = np.maximum(self._sizes - length + 1, 0)
        combined = self._hashes
        for offset in range(1, length):
            combined = combined[:-1] * _HASH_MULTIPLIER + self._hashes[offset:]
        return (
            combined[concat_ranges(self._sizes.cumsum() - self._sizes, counts)]
            >> np.uint64(32)
        ).astype(np.uint32), counts


def _tokenize(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _shingles(text: str, length: int) -> set[tuple[str, ...]]:
    words = _tokenize(text)
    return set(zip(*(islice(words, start, None) for start in range(length))))


def _permute_hashes(hashes: np.ndarray, num_permutations: int) -> Iterator[np.ndarray]:
    """Yield the hashes under each of ``num_permutations`` deterministic permutations of the 32-bit integers."""
    for seed in range(num_permutations):
        yield hashes * np.uint32(xxhash.xxh32_intdigest(b"", seed) | 1)
