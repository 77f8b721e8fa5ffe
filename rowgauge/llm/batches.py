"""Small helpers for working on Arrow batches with NumPy inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which runs of equal values begin."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return begins.nonzero()[0]


def rank_in_run(values: np.ndarray) -> np.ndarray:
    """Each element's position within its run of equal values, from 0."""
    starts = run_starts(values)
    return np.arange(len(values)) - starts.repeat(np.diff(starts, append=len(values)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The whole numbers of several ranges, one range after the other."""
    return (starts - lengths.cumsum() + lengths).repeat(lengths) + np.arange(
        lengths.sum()
    )


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Binary values without nulls as one array of bytes, and the offset at which each value ends."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets[1:] - offsets[0],
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of ``width`` numbers as the rows of a matrix of doubles."""
    return np.asarray(pc.list_flatten(lists), np.float64).reshape(len(lists), width)


def slice_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose ``column`` holds at most ``size`` bytes beyond its longest value."""
    for batch in batches:
        ends = pc.binary_length(batch[column]).to_numpy().cumsum()
        for start, end in pairwise([*run_starts(ends // size), len(batch)]):
            yield batch[start:end]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], group: str
) -> Iterator[pa.RecordBatch]:
    """Rows that lie together by ``group``, in batches that never end within one. Groups must be of bounded size."""
    waiting = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*waiting, batch])
        last = run_starts(batch[group].to_numpy())[-1]
        waiting = [batch[last:]]
        if last:
            yield batch[:last]
    yield from waiting


def iter_build_and_probe_batches(
    batches: Iterable[pa.RecordBatch], group: str, visiting: str
) -> Iterator[tuple[pa.RecordBatch | None, pa.RecordBatch | None]]:
    """Walk rows sorted by ``group`` and the flag ``visiting``, holding only one group's residents at a time.

    Yields ``(residents, None)`` once per group and then ``(None, visitors)`` for each slice of its visitors,
    of which there may be any number. Visitors to a group without residents are skipped.
    """
    home, waiting = None, []
    for batch in batches:
        groups = batch[group].to_numpy()
        flags = np.asarray(batch[visiting])
        for start, end in pairwise(
            [*np.union1d(run_starts(groups), run_starts(flags)), len(batch)]
        ):
            if waiting and (flags[start] or groups[start] != home):
                yield pa.concat_batches(waiting), None
                waiting = []
            if not flags[start]:
                home = groups[start]
                waiting.append(batch[start:end])
            elif groups[start] == home:
                yield None, batch[start:end]
    if waiting:
        yield pa.concat_batches(waiting), None
