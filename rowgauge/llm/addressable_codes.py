"""Directly addressable codes: variable-length integers with random access (Brisaboa, Ladra and Navarro, 2013).

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of every value, level 1
the second chunk of those that need one, and so on. Each level has a continuation bitmap, and the rank of a value's bit
(the number of set bits before it) is its index in the next level. A rank directory answers rank queries with two
lookups and a popcount.

Layout, in little-endian 64-bit words: the number of levels; each level's chunk width and chunk count; then, per level,
the packed chunks and, except on the last level, the bitmap and its rank directory. The directory has one word per
256-bit block: the low half holds the rank at the block's start, and the other four bytes each word's relative rank.
"""

from __future__ import annotations

import numpy as np

_WORD_DTYPE = np.dtype("<u8")
_RANK_ENTRY_DTYPE = np.dtype([("before", "<u4"), ("within", "u1", 4)])
# Per-chunk overhead on every level but the last: the continuation bit plus its share of the rank directory.
_CONTINUATION_BITS = 1.25
# Must be a multiple of 8 so that each packed batch ends on a byte boundary.
_PACK_BATCH_SIZE = 2**16


def encode(values: np.ndarray, widths: list[int] | None = None) -> bytes:
    """Encode fewer than 2^32 uint32 values using the given chunk ``widths``, or the optimal ones by default."""
    remaining = values.astype("<u4")
    widths = widths or find_optimal_widths(values)
    if int(remaining.max(initial=0)).bit_length() > sum(widths):
        raise ValueError("the chunks are too narrow for the largest number")
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += width, len(remaining)
        sections.append(
            _pad_to_words(
                _pack_low_bits(remaining, width),
                _chunk_word_count(len(remaining), width),
            )
        )
        if level < len(widths):
            remaining = remaining >> width
            has_more = remaining > 0
            bitmap = _pad_to_words(
                np.packbits(has_more, bitorder="little"),
                4 * _rank_word_count(len(remaining)),
            )
            sections += bitmap, _build_rank_directory(bitmap)
            remaining = remaining.compress(has_more)
    return b"".join(
        section.tobytes() for section in [np.array(header, _WORD_DTYPE), *sections]
    )


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize the encoded size, by dynamic programming over bit lengths."""
    max_bits = int(values.max(initial=1)).bit_length()
    num_longer = [
        len(values),
        *(np.count_nonzero(values >= 2**bits) for bits in range(1, max_bits)),
    ]
    # Maps a bit offset to the cost and widths of the optimal encoding of all bits from that offset up.
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        best[low] = min(
            (
                num_longer[low] * (high - low + _CONTINUATION_BITS * (high < max_bits))
                + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best.items()
        )
    return best[0][1]


class AddressableCodeReader:
    """Zero-copy reader that decodes values on demand, so ``buffer`` can be a memory-mapped file."""

    def __init__(
        self, buffer: bytes | memoryview | np.ndarray, offset: int = 0
    ) -> None:
        words = np.frombuffer(
            buffer, _WORD_DTYPE, (len(buffer) - offset) // _WORD_DTYPE.itemsize, offset
        )
        cursor = 1 + 2 * int(words[0])
        header = words[1:cursor].reshape(-1, 2).tolist()
        self._levels = []
        for level_number, (width, count) in enumerate(header, 1):
            self._levels.append(
                level := _Level(
                    words[cursor:], width, count, is_last=level_number == len(header)
                )
            )
            cursor += level.words

    def __len__(self) -> int:
        return self._levels[0].count

    def take(self, positions: np.ndarray | list[int]) -> np.ndarray:
        """Decode the values at arbitrary positions. Each costs one chunk read and one rank query per level it spans."""
        indices = np.asarray(positions, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < len(self):
            raise IndexError(f"the code holds {len(self)} numbers")
        return self._from_level(0, indices, is_run=False)

    def run(self, start: int, end: int) -> np.ndarray:
        """Decode the values in ``[start, end)``. Their chunks are contiguous, so each level needs one rank query."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(f"the code holds {len(self)} numbers")
        return self._from_level(0, np.arange(start, end), is_run=True)

    def _from_level(
        self, level_index: int, indices: np.ndarray, is_run: bool
    ) -> np.ndarray:
        level = self._levels[level_index]
        values = level.chunks_at(indices)
        if level_index + 1 < len(self._levels):
            continued = level.continues_at(indices).nonzero()[0]
            ranks = level.ranks_at(indices[continued[:1] if is_run else continued])
            next_indices = ranks + np.arange(len(continued)) if is_run else ranks
            values[continued] |= (
                self._from_level(level_index + 1, next_indices, is_run) << level.width
            )
        return values


class _Level:
    def __init__(
        self, words: np.ndarray, width: int, count: int, is_last: bool
    ) -> None:
        num_rank_words = 0 if is_last else _rank_word_count(count)
        ends = np.cumsum(
            [_chunk_word_count(count, width), 4 * num_rank_words, num_rank_words]
        )
        if ends[-1] > len(words):
            raise ValueError("the code is cut off")
        chunks, self._bitmap, directory, _ = np.split(words, ends)
        self.width = width
        self.count = count
        self.words = int(ends[-1])
        self._ranks = directory.view(_RANK_ENTRY_DTYPE)
        # Overlapping view with a word at every byte offset, so one lookup reads a chunk at any alignment.
        self._at_byte = np.ndarray(chunks.nbytes - 7, _WORD_DTYPE, chunks, strides=(1,))

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_pos = indices * self.width
        return (self._at_byte[bit_pos >> 3] >> (bit_pos.astype(np.uint8) & 7)).astype(
            np.uint32
        ) & (2**self.width - 1)

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._bitmap.view(np.uint8)[indices >> 3] >> (indices.astype(np.uint8) & 7)
            & 1
        ).view(bool)

    def ranks_at(self, indices: np.ndarray) -> np.ndarray:
        word, block = indices >> 6, indices >> 8
        lower_bits = (
            self._bitmap[word] & (np.uint64(1) << (indices.astype(np.uint8) & 63)) - 1
        )
        word_rank = (
            self._ranks["before"][block].astype(np.int64)
            + self._ranks["within"][block, word & 3]
        )
        return word_rank + np.bitwise_count(lower_bits)


def _chunk_word_count(count: int, width: int) -> int:
    """Return the packed size in words, plus a padding word so a full word can be read from any chunk's first byte."""
    return -(-count * width // 64) + 1


def _rank_word_count(count: int) -> int:
    return -(-count // 256)


def _pack_low_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the lowest ``width`` bits of each value into a byte array."""
    batches = np.split(values, range(_PACK_BATCH_SIZE, len(values), _PACK_BATCH_SIZE))
    return np.concatenate([_pack_groups_of_eight(batch, width) for batch in batches])[
        : -(-len(values) * width // 8)
    ]


def _pack_groups_of_eight(values: np.ndarray, width: int) -> np.ndarray:
    """Pack each group of eight chunks into ``width`` bytes, vectorizing the eight shifts across all groups."""
    chunks = (
        (np.pad(values, (0, -len(values) % 8)) & (2**width - 1))
        .astype(_WORD_DTYPE)
        .reshape(-1, 8)
    )
    words = np.zeros((len(chunks), -(-width // 8)), _WORD_DTYPE)
    for i in range(8):
        word, shift = divmod(i * width, 64)
        words[:, word] |= chunks[:, i] << shift
        if shift + width > 64:
            words[:, word + 1] |= chunks[:, i] >> (64 - shift)
    return words.view(np.uint8)[:, :width].ravel()


def _pad_to_words(packed: np.ndarray, words: int) -> np.ndarray:
    return np.pad(packed, (0, words * _WORD_DTYPE.itemsize - len(packed))).view(
        _WORD_DTYPE
    )


def _build_rank_directory(bitmap: np.ndarray) -> np.ndarray:
    popcounts = np.bitwise_count(bitmap)
    word_ranks = (popcounts.cumsum() - popcounts).reshape(-1, 4)
    directory = np.zeros(len(word_ranks), _RANK_ENTRY_DTYPE)
    directory["before"], directory["within"] = (
        word_ranks[:, 0],
        word_ranks - word_ranks[:, :1],
    )
    return directory
