"""Executor-side blocking and candidate generation for the trigram similarity join.

Each string's trigrams are sorted rarest first. A block represents the first few trigrams that two strings share. Each
member tracks how many of its trigrams were consumed to reach the block (``passed``) and how many of those were not
shared (``skipped``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RARITY_BUCKETS = 2**16
MEMBERS = "text string, block long, passed int, skipped int, indexed boolean"

# Approximate cost, in comparisons, of each member produced by a split.
_SPLIT_COST = 8
# Maximum factor by which a chain of splits may increase the work. A split may add work that later splits recover.
_DETOUR = 4.0
_AT_ONCE = 2**19
_BITMAP_WORDS = 4
_ROUNDING_SLACK = 1e-9


class TrigramSets:
    """Trigram sets for a batch of strings, stored as integer ``tokens`` sorted rarest first within each string."""

    def __init__(self, texts: pa.Array, grades: np.ndarray, threshold: float) -> None:
        text_ids, trigram_ids, hashes = _extract_trigrams(texts)
        order = np.lexsort((hashes, grades[hashes % RARITY_BUCKETS]))
        packed = np.sort(text_ids << 32 | np.argsort(order)[trigram_ids])
        packed = packed[np.diff(packed, prepend=-1) > 0]
        # The last token is a sentinel meaning that two strings share no further trigrams.
        self.hashes = np.append(hashes[order], np.uint64(0))
        self.owners = packed >> 32
        self.tokens = np.append(packed & 0xFFFFFFFF, len(order))
        self.sizes = np.bincount(self.owners, minlength=len(texts))
        self.starts = np.cumsum(self.sizes) - self.sizes
        # Maximum unshared trigrams per string: for any match (slack), and for a match at least as large (index_slack).
        self.slack, self.index_slack = (
            self.sizes
            - np.maximum(
                np.ceil(self.sizes * overlap_ratio - _ROUNDING_SLACK), 1
            ).astype(np.int64)
            for overlap_ratio in (threshold, 2 * threshold / (1 + threshold))
        )

    def fan_out(self, members: np.ndarray) -> np.ndarray:
        """Return the number of child blocks that a split assigns each member (text ID, passed, skipped) to."""
        text_ids, passed, skipped = members
        return (
            np.minimum(self.slack[text_ids] - skipped, self.sizes[text_ids] - passed)
            + 1
        )

    def split(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand members by each token they could share next, returning source indices, tokens and updated members."""
        source_indices, skips = _expand_counts(self.fan_out(members))
        text_ids, passed, skipped = members.take(source_indices, axis=1)
        positions = passed + skips
        tokens = self.tokens[
            np.where(
                positions < self.sizes[text_ids], self.starts[text_ids] + positions, -1
            )
        ]
        return (
            source_indices,
            tokens,
            np.stack(
                [
                    text_ids,
                    np.minimum(positions + 1, self.sizes[text_ids]),
                    skipped + skips,
                ]
            ),
        )

    def bitmaps(self) -> np.ndarray:
        """Build a parity bitmap per string. Each trigram toggles one bit, so each difference changes at most one."""
        bit_positions = (self.hashes >> 56)[self.tokens[:-1]]
        words = np.zeros(len(self.sizes) * _BITMAP_WORDS, np.uint64)
        np.bitwise_xor.at(
            words,
            self.owners * _BITMAP_WORDS + (bit_positions >> 6).astype(np.int64),
            1 << (bit_positions & 63),
        )
        return words.reshape(-1, _BITMAP_WORDS)


def trigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the hash bucket and occurrence count of each distinct trigram in each batch."""
    for batch in batches:
        _, trigram_ids, hashes = _extract_trigrams(batch["text"])
        yield pa.record_batch(
            {
                "bucket": (hashes % RARITY_BUCKETS).astype(np.int64),
                "count": np.bincount(trigram_ids),
            }
        )


def split_blocks(
    grades: np.ndarray, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a :data:`MEMBERS` row for each trigram a member could share next, adding that trigram to its block key."""
    for batch in batches:
        trigram_sets = TrigramSets(batch["text"], grades, threshold)
        _, tokens, (text_ids, passed, skipped) = trigram_sets.split(
            _to_member_array(batch)
        )
        block_keys = (
            _mix64(batch["block"].to_numpy().view(np.uint64))[text_ids]
            + trigram_sets.hashes[tokens]
        )
        columns = (
            block_keys.view(np.int64),
            passed.astype(np.int32),
            skipped.astype(np.int32),
        )
        is_indexed = skipped <= trigram_sets.index_slack[text_ids]
        yield pa.record_batch(
            [batch["text"].take(text_ids), *columns, is_indexed],
            names=batch.schema.names,
        )


def find_candidate_pairs(
    grades: np.ndarray, threshold: float, blocks: pa.Table
) -> pa.Table:
    """Return string pairs (``x``, ``y``) that share a block and pass the bitmap filter. Blocks must be complete."""
    trigram_sets = TrigramSets(blocks["text"], grades, threshold)
    bitmaps = trigram_sets.bitmaps()
    folded_bitmaps = np.bitwise_xor.reduce(bitmaps, axis=1)
    tolerance = trigram_sets.sizes * (
        (1 - threshold) / (1 + threshold) + _ROUNDING_SLACK
    )
    pair_batches = [np.empty(0, np.int64)]
    for x, y in iter_comparison_indices(trigram_sets, blocks):
        within_tolerance = np.flatnonzero(
            np.bitwise_count(folded_bitmaps[x] ^ folded_bitmaps[y])
            <= tolerance[x] + tolerance[y]
        )
        x, y = x[within_tolerance], y[within_tolerance]
        within_tolerance = (
            np.bitwise_count(bitmaps[x] ^ bitmaps[y]).sum(axis=1)
            <= tolerance[x] + tolerance[y]
        )
        pair_batches.append(
            np.unique((np.minimum(x, y) << 32 | np.maximum(x, y))[within_tolerance])
        )
    pairs = np.unique(np.concatenate(pair_batches))
    texts = pa.table(
        {
            "x": blocks["text"].take(pairs >> 32),
            "y": blocks["text"].take(pairs & 0xFFFFFFFF),
        }
    )
    return pa.Table.from_batches(texts.to_batches(2**14), texts.schema)


def iter_comparison_indices(
    trigram_sets: TrigramSets, blocks: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of the :data:`MEMBERS` rows to compare, splitting each block while that is cost-effective."""
    index_slack = np.where(blocks["indexed"].to_numpy(), trigram_sets.index_slack, -1)
    num_tokens = len(trigram_sets.hashes)
    _, keys = np.unique(blocks["block"].to_numpy(), return_inverse=True)
    members, comparison_counts, _, sizes = _group_into_blocks(
        _to_member_array(blocks), keys, index_slack
    )
    stack = [(members, comparison_counts, sizes, np.full(len(sizes), _DETOUR))]
    while stack:
        members, comparison_counts, sizes, budget = stack.pop()
        block_ids = np.repeat(np.arange(len(sizes)), sizes)
        pair_counts = np.bincount(block_ids, comparison_counts)
        fan_out = np.bincount(block_ids, trigram_sets.fan_out(members))
        should_split = (pair_counts > fan_out * _SPLIT_COST) & (
            np.bincount(block_ids, members[1] < trigram_sets.sizes[members[0]]) > 0
        )
        for batch in _batch_by_weight(np.flatnonzero(should_split), fan_out):
            member_blocks, offsets = _expand_counts(sizes[batch])
            source_indices, tokens, child_members = trigram_sets.split(
                members.take(
                    np.searchsorted(block_ids, batch)[member_blocks] + offsets, axis=1
                )
            )
            child_members, child_comparisons, keys, child_sizes = _group_into_blocks(
                child_members,
                member_blocks[source_indices] * num_tokens + tokens,
                index_slack,
            )
            parents = keys // num_tokens
            cost = (
                np.bincount(
                    np.repeat(parents, child_sizes), child_comparisons, len(batch)
                )
                + fan_out[batch] * _SPLIT_COST
            )
            remaining_budget = np.minimum(
                budget[batch] * pair_counts[batch] / cost, _DETOUR
            )
            should_split[batch] = remaining_budget >= 1
            within_budget = remaining_budget[parents] >= 1
            child_indices = np.flatnonzero(np.repeat(within_budget, child_sizes))
            stack.append(
                (
                    child_members.take(child_indices, axis=1),
                    child_comparisons[child_indices],
                    child_sizes[within_budget],
                    remaining_budget[parents][within_budget],
                )
            )
        for batch in _batch_by_weight(
            np.flatnonzero(~should_split[block_ids] & (comparison_counts > 0)),
            comparison_counts,
        ):
            left_indices, pair_offsets = _expand_counts(comparison_counts[batch])
            left_indices = batch[left_indices]
            yield members[0][left_indices], members[0][left_indices + pair_offsets + 1]


def _group_into_blocks(
    members: np.ndarray, keys: np.ndarray, index_slack: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the members sorted by block, each member's comparison count, and the block keys and sizes.

    The smaller string of a matching pair is always within its ``index_slack``. Such members sort first, and only
    they are compared with the members that follow them in the block.
    """
    keys = keys * 2 + (members[2] > index_slack[members[0]])
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys >> 1, prepend=-1))
    sizes = np.diff(starts, append=len(keys))
    num_following = np.repeat(starts + sizes - 1, sizes) - np.arange(len(keys))
    return (
        members.take(order, axis=1),
        np.where(keys & 1, 0, num_following),
        keys[starts] >> 1,
        sizes,
    )


def _to_member_array(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack(
        [np.arange(len(rows)), rows["passed"].to_numpy(), rows["skipped"].to_numpy()]
    )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each trigram's text ID and dictionary index, plus collision-free hashes of the distinct trigrams."""
    strings = texts.to_pylist()
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    text_ids, offsets = _expand_counts(np.maximum(lengths - 2, 0))
    packed_trigrams = code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
    encoded = pa.array(
        packed_trigrams[(np.cumsum(lengths) - lengths)[text_ids] + offsets]
    ).dictionary_encode()
    return text_ids, encoded.indices.to_numpy(), _mix64(encoded.dictionary.to_numpy())


def _mix64(words: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer."""
    words = (words ^ words >> 30) * 0xBF58476D1CE4E5B9
    words = (words ^ words >> 27) * 0x94D049BB133111EB
    return words ^ words >> 31


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the zero-based offset of each repetition."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def _batch_by_weight(indices: np.ndarray, weights: np.ndarray) -> Iterator[np.ndarray]:
    """Split ``indices`` into batches of bounded total weight so that each batch's output fits in memory."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(weights[indices]) // _AT_ONCE)) + 1
    return filter(len, np.split(indices, boundaries))
