"""Linear-space sequence alignment by longest common subsequence, or LCS (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def find_lcs_positions(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the positions in ``left``, in ascending order, of a longest common subsequence with ``right``."""
    common = set(left).intersection(right)
    positions = [position for position, value in enumerate(left) if value in common]
    left, right = [left[position] for position in positions], [
        value for value in right if value in common
    ]
    return [positions[i] for i in _iter_lcs_positions(left, right, 0)]


def _iter_lcs_positions(
    left: list[int], right: list[int], offset: int
) -> Iterator[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    left_core = left[prefix_len : len(left) - suffix_len]
    right_core = right[prefix_len : len(right) - suffix_len]
    yield from range(offset, offset + prefix_len)
    if len(left_core) == 1 and left_core[0] in right_core:
        yield offset + prefix_len
    elif len(left_core) > 1 and right_core:
        mid = len(left_core) // 2
        split = (
            _lengths(left_core[:mid], right_core)
            + _lengths(left_core[mid:][::-1], right_core[::-1])[::-1]
        ).argmax()
        yield from _iter_lcs_positions(
            left_core[:mid], right_core[:split], offset + prefix_len
        )
        yield from _iter_lcs_positions(
            left_core[mid:], right_core[split:], offset + prefix_len + mid
        )
    yield from range(offset + len(left) - suffix_len, offset + len(left))


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def _lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    right_values = np.array(right)
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        np.maximum.accumulate(
            np.maximum(row[:-1] + (right_values == value), row[1:]), out=row[1:]
        )
    return row
