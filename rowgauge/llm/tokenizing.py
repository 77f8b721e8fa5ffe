"""Batch tokenization with the ``tokenizers`` library, with a cache to avoid re-encoding common words.

A byte-level tokenizer pre-tokenizes text into words and never merges across their boundaries. Texts can therefore be
split up front at a subset of those boundaries, and only pieces missing from the worker's cache go to the library.
This is several times faster and produces identical ids. Other tokenizer types receive the texts unsplit.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rowgauge.llm.batches import flatten_binary, concat_ranges

_PIECES_AT_ONCE = 256
_NO_IDS = np.zeros(0, np.uint32)
# The space symbol in byte-level vocabularies, and a pattern for added tokens that make word concatenation unsafe.
_SPACE, _WORDS = "Ġ", re.compile(r"[\w ]+")

# The cache has 2^21 slots, each holding one piece of up to 15 bytes and 8 token ids.
_SLOT_BITS, _SLOT_BYTES, _SLOT_IDS = 21, 15, 8
_MIXERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_LOW_BYTES = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)

# In UTF-8, the leading byte of a whitespace character is either at most 0x20 or one of these four.
_BEGINS_NO_SPACE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


class Encoder:
    """A tokenizer loaded from a JSON ``definition``, with a bounded cache. Truncation and padding are disabled.

    Special token text such as "<|endoftext|>" is encoded as that token by default. With ``literal_specials`` it is
    encoded as ordinary text, which prevents documents from injecting control tokens.
    """

    def __init__(self, definition: str, literal_specials: bool = False) -> None:
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = literal_specials
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._may_cut = is_byte_level and tokenizer.normalizer is None
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = tokenizer.get_vocab()
        self._may_join = (
            self._may_cut
            and _SPACE in vocabulary
            and not any(map(_WORDS.fullmatch, self._added))
        )
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.startswith(_SPACE)
            ]
        ] = True
        self._memory = _TokenCache(max(vocabulary.values()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's end offset. ``texts`` must not contain nulls."""
        data, ends = flatten_binary(texts)
        boundaries = self._cuts(texts, data, ends)
        keys = _keys(data, boundaries)
        counts, cached_ids = self._memory.recall(keys)

        misses = (counts == 0).nonzero()[0]
        pieces = pa.LargeStringArray.from_buffers(
            len(counts), pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        uncached_pieces = pieces.take(misses).dictionary_encode()
        new_ids, new_starts, new_counts = self._tokenized(uncached_pieces.dictionary)
        dict_indices = uncached_pieces.indices.to_numpy()
        counts[misses] = new_counts[dict_indices]
        uncached_ids = new_ids[concat_ranges(new_starts[dict_indices], counts[misses])]
        self._memory.store(keys[:, misses], counts[misses], uncached_ids)

        starts = np.append(0, counts.cumsum())
        ids = np.zeros(starts[-1], np.uint32)
        is_cached = np.ones(starts[-1], bool)
        is_cached[concat_ranges(starts[misses], counts[misses])] = False
        ids[is_cached], ids[~is_cached] = cached_ids, uncached_ids
        return ids, starts[boundaries.searchsorted(ends)]

    def _cuts(self, texts: pa.Array, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return byte offsets to split at: text boundaries, ASCII word endings, and before a word's leading space."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut and len(data):
            spaces = (data[:-1] == ord(" ")).nonzero()[0]
            is_boundary[spaces] = _BEGINS_NO_SPACE.take(data[spaces + 1])
            is_boundary[ends - 1] = False
            is_letter = (data | 0x20) - ord("a") < 26
            is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            # Added tokens match before pre-tokenization and may consume adjacent whitespace, so leave these unsplit.
            for row in self._with_added_tokens(texts):
                is_boundary[ends[row - 1] if row else 0 : ends[row]] = False
        is_boundary[0] = is_boundary[ends] = True
        return is_boundary.nonzero()[0]

    def _with_added_tokens(self, texts: pa.Array) -> list[int]:
        escaped_tokens = (
            "".join(rf"\x{{{ord(symbol):x}}}" for symbol in token)
            for token in self._added
        )
        pattern = "|".join(escaped_tokens)
        return (
            pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()
            if pattern
            else []
        )

    def _tokenized(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize ``pieces`` with the library and return the ids with each piece's start offset and token count."""
        # Call overhead costs as much as encoding a word, so concatenate words and split at space-prefixed tokens.
        is_word = (
            np.asarray(pc.match_substring_regex(pieces, r"\A \pL+\z")) & self._may_join
        )
        words, others = (
            pieces.filter(mask).to_numpy(zero_copy_only=False)
            for mask in (is_word, ~is_word)
        )
        word_ids = self._ids_of(map("".join, batched(words, _PIECES_AT_ONCE)))
        other_ids = self._ids_of(others)
        starts = np.cumsum([sum(map(len, word_ids)), *map(len, other_ids)])
        ids = np.concatenate([_NO_IDS, *word_ids, *other_ids])
        bounds = np.append(self._opens_word.take(ids[: starts[0]]).nonzero()[0], starts)
        piece_indices = (
            np.where(is_word, is_word.cumsum(), len(words) + (~is_word).cumsum()) - 1
        )
        return ids, bounds[piece_indices], np.diff(bounds)[piece_indices]

    def _ids_of(self, texts: Iterable[str]) -> list[np.ndarray]:
        batches = map(list, batched(texts, _PIECES_AT_ONCE))
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return [
            np.array(encoding.ids, np.uint32)
            for encoding in chain.from_iterable(encoded)
        ]


class _TokenCache:
    """Fixed-size, direct-mapped cache of token ids for short pieces. A collision evicts the existing entry."""

    def __init__(self, max_token_id: int) -> None:
        self._keys = np.zeros((2**_SLOT_BITS, 2), np.uint64)
        self._counts = np.zeros(2**_SLOT_BITS, np.uint8)
        self._ids = np.zeros(
            (2**_SLOT_BITS, _SLOT_IDS), np.min_scalar_type(max_token_id)
        )

    def recall(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's token count (0 on a cache miss) and the concatenated ids of the cache hits."""
        slots = _hash_to_slots(keys)
        cached_keys = self._keys.take(slots, axis=0)
        counts = (
            self._counts.take(slots)
            * ((cached_keys[:, 0] == keys[0]) & (cached_keys[:, 1] == keys[1]))
        ).astype(np.int64)
        return counts, self._ids.take(concat_ranges(slots * _SLOT_IDS, counts))

    def store(self, keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Cache the pieces that are within a slot's byte and token limits."""
        cacheable = ((keys[1] >> 56 <= _SLOT_BYTES) & (counts <= _SLOT_IDS)).nonzero()[
            0
        ]
        slots, first_indices = np.unique(
            _hash_to_slots(keys)[cacheable], return_index=True
        )
        selected = cacheable[first_indices]
        starts = counts.cumsum() - counts
        self._keys[slots], self._counts[slots] = keys[:, selected].T, counts[selected]
        self._ids.put(
            concat_ranges(slots * _SLOT_IDS, counts[selected]),
            ids[concat_ranges(starts[selected], counts[selected])],
        )


def _keys(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Pack each piece's first 15 bytes and a length byte into two uint64s. Keys of short pieces never collide."""
    uint64_view = np.ndarray(len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=(1,))
    starts = boundaries[:-1]
    sizes = np.minimum(np.diff(boundaries), _SLOT_BYTES + 1)
    low = uint64_view[starts] & _LOW_BYTES.take(np.minimum(sizes, 8))
    high = (
        uint64_view[starts + 8] & _LOW_BYTES.take((sizes - 8).clip(0, 7))
        | sizes.astype(np.uint64) << 56
    )
    return np.array([low, high])


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    mixed = keys[0] * _MIXERS[0] + keys[1]
    return ((mixed ^ mixed >> 32) * _MIXERS[1] >> 64 - _SLOT_BITS).astype(np.int64)
