"""Suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and permuted LCP arrays
(Kärkkäinen, Manzini and Puglisi, 2009), for a single shard of about one megabyte.
"""

from __future__ import annotations

import numpy as np

from rowgauge.llm.batches import run_starts

_PENDING = -1
_MIN_BUCKET_SIZE = 8
_SHORTEST_LOOK, _LONGEST_LOOK = 2**10, 2**16


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order of the suffixes."""
    return _sort_suffixes(np.append(data.astype(np.uint16) + 1, np.uint16(0)))[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, by position, each suffix's longest common prefix (LCP) length with its ``suffix_array`` predecessor.

    If both suffixes are preceded by the same byte, the value is reducible: it is the previous position's minus one.
    Only the irreducible positions are compared directly.
    """
    size = len(data)
    positions = np.arange(size, dtype=np.int32)
    prev_suffix = np.full(size, size, np.int32)
    prev_suffix[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (prev_suffix[1:] == prev_suffix[:-1] + 1) & (
        data[:-1] == data.take(prev_suffix[:-1], mode="clip")
    )
    irreducible = (~is_reducible).nonzero()[0]
    match_end = np.zeros(size, np.int32)
    match_end[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, prev_suffix[irreducible]
    )
    return np.maximum.accumulate(match_end) - positions


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text that ends in a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = is_lms.nonzero()[0].astype(np.int32)
    order = _induced_sort(
        text, is_s_type, lms_positions[text[lms_positions].argsort(kind="stable")]
    )
    lms_order = (is_lms.cumsum(dtype=np.int32) - 1).take(
        order.compress(is_lms.take(order))
    )
    lms_ranks = _rank_lms_substrings(text, lms_positions, lms_order)
    if int(lms_ranks.max()) + 1 < len(lms_ranks):
        lms_order = _sort_suffixes(lms_ranks)
    return _induced_sort(text, is_s_type, lms_positions.take(lms_order))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next suffix). A run of equal symbols shares one type."""
    starts = run_starts(text)
    symbols = text[starts]
    return np.append(symbols[:-1] < symbols[1:], True).repeat(
        np.diff(starts, append=len(text))
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, given their sort order ``lms_order``."""
    starts = lms_positions.take(lms_order)
    lengths = np.diff(lms_positions, append=lms_positions[-1]).take(lms_order)
    differs = lengths[1:] != lengths[:-1]
    active, offset = (~differs).nonzero()[0], 0
    while len(active):
        mismatch = text[offset:].take(starts.take(active)) != text[offset:].take(
            starts[1:].take(active)
        )
        differs[active.compress(mismatch)] = True
        active = active.compress(~mismatch & (lengths.take(active) > offset))
        offset += 1
    ranks = np.zeros(len(lms_positions), np.min_scalar_type(differs.sum()))
    ranks[lms_order[1:]] = differs.cumsum()
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes at their bucket ends, then induce the L-type suffixes and, from those, the S-type."""
    sizes = np.bincount(text)
    ends = sizes.cumsum()
    s_type_sizes = np.bincount(text.compress(is_s_type), minlength=len(sizes))
    sub_bucket_sizes = np.column_stack([sizes - s_type_sizes, s_type_sizes]).ravel()
    slot_is_s_type = np.tile([False, True], len(sizes)).repeat(sub_bucket_sizes)
    # Suffix 0 has no predecessor, so it is a safe placeholder for the slots that the first pass must skip.
    slots = np.where(slot_is_s_type, np.int32(0), np.int32(_PENDING))
    symbols = text.take(lms_positions)
    slots[
        (ends - np.bincount(symbols, minlength=len(sizes)).cumsum()).take(symbols)
        + np.arange(len(lms_positions))
    ] = lms_positions
    _induce_pass(slots, np.roll(text * ~is_s_type, 1), ends - sizes)
    np.putmask(slots[1:], slot_is_s_type[1:], _PENDING)
    _induce_pass(slots[::-1], np.roll(text * is_s_type, 1), len(text) - ends)
    return slots


def _induce_pass(
    slots: np.ndarray, prev_symbols: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan the slots once, appending each suffix's predecessor to the bucket given by ``prev_symbols`` (0 to skip).

    All slots before the first pending one are final, so they are processed as one vectorized block. Deep in the
    recursion, buckets are small and the blocks too short to benefit, so a scalar loop is used instead.
    """
    if len(slots) < _MIN_BUCKET_SIZE * len(bucket_heads):
        slots, prev_symbols, bucket_heads = map(
            memoryview, (slots, prev_symbols, bucket_heads)
        )
        for suffix in slots:
            if bucket := prev_symbols[suffix]:
                slots[next_free := bucket_heads[bucket]] = suffix - 1
                bucket_heads[bucket] = next_free + 1
        return
    offset, lookahead = 0, _SHORTEST_LOOK
    while offset < len(slots):
        block = slots[offset : offset + lookahead]
        min_idx = block.argmin()
        if block[min_idx] == _PENDING:
            block = block[:min_idx]
        offset += len(block)
        lookahead = min(2 * len(block) + _SHORTEST_LOOK, _LONGEST_LOOK)
        symbols = prev_symbols.take(block)
        active = (symbols != 0).nonzero()[0]
        if len(active):
            active = active.take(symbols.take(active).argsort(kind="stable"))
            symbols = symbols.take(active)
            starts = run_starts(symbols)
            buckets = symbols.take(starts)
            counts = np.concatenate((starts[1:], (len(active),))) - starts
            next_free = bucket_heads.take(buckets)
            slots[(next_free - starts).repeat(counts) + np.arange(len(active))] = (
                block.take(active) - 1
            )
            bucket_heads.put(buckets, next_free + counts)


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing eight bytes at a time."""
    words = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active, offset = np.arange(len(left)), 0
    while len(active):
        diff_bits = words[offset:][left] ^ words[offset:][right]
        lengths[active] = (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        ) + np.int64(offset)
        offset += 8
        still_matching = (
            (diff_bits == 0) & (max_lengths.take(active) > offset)
        ).nonzero()[0]
        active = active.take(still_matching)
        left = left.take(still_matching)
        right = right.take(still_matching)
    return np.minimum(lengths, max_lengths)
