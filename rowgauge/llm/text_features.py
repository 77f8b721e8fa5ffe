"""Feature extraction for the quality classifier: style metrics and a hashed bag of words.

Both are normalized by length, so they converge as a text grows and similar texts of any length get similar features.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# ASCII character classes whose relative frequencies are style metrics. All other bytes are treated as letters.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "'\"()-",
    "#$%&*+=@^~",
    "/<>[\\]_`{|}",
    "\n",
    " \t",
)
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in char_class for char_class in _CHARACTER_CLASSES]
        for byte in range(256)
    ],
    float,
)
_NUM_STYLE_METRICS = len(_CHARACTER_CLASSES) + 5
_SHORT_WORD_LENGTH = 3
WORD_BUCKETS = 2**14

# Below roughly this many words, sampling noise dominates the style metrics.
_MIN_RELIABLE_WORDS = 50
_MIN_DEVIATION = 0.01
_KNOTS = (3, 6, 12)

NUM_FEATURES = WORD_BUCKETS + 1 + 2 * len(_KNOTS) * _NUM_STYLE_METRICS
PROFILE_TYPE = pa.struct(
    {
        "words": pa.int64(),
        "style": pa.list_(pa.float64()),
        "buckets": pa.list_(pa.int16()),
        "amounts": pa.list_(pa.float32()),
    }
)


class TextProfile(NamedTuple):
    """A text's word count, style metrics, and signed square-root term frequencies summed per hash bucket."""

    words: int
    style: np.ndarray
    buckets: np.ndarray
    amounts: np.ndarray


def compute_text_profile(text: bytes) -> TextProfile:
    """Compute the word count, style metrics and hashed word features of the full text."""
    tokens = text.lower().split()
    if not (num_words := len(tokens)):
        return TextProfile(
            0,
            np.zeros(_NUM_STYLE_METRICS),
            np.zeros(0, np.int16),
            np.zeros(0, np.float32),
        )
    term_counts = Counter(tokens)
    counts = np.fromiter(term_counts.values(), np.int64)
    lengths = np.fromiter(map(len, term_counts), np.int64)
    style = [
        *np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _BYTE_CLASS_MATRIX
        / len(text),
        math.log(counts @ lengths / num_words),
        counts @ (lengths <= _SHORT_WORD_LENGTH) / num_words,
        sum(map(len, map(set, batched(tokens, _MIN_RELIABLE_WORDS)))) / num_words,
        (counts.max() - 1) / num_words,
        math.sqrt(counts @ (counts - 1)) / num_words,
    ]
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, term_counts), np.uint32).view(
        np.int32
    )
    buckets, bucket_idx = np.unique(
        (hashes % WORD_BUCKETS).astype(np.int16), return_inverse=True
    )
    bucket_values = np.bincount(
        bucket_idx, np.copysign(np.sqrt(counts / num_words), hashes)
    )
    return TextProfile(
        num_words, np.array(style), buckets, bucket_values.astype(np.float32)
    )


def estimate_style_baseline(
    *samples: Sequence[TextProfile],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each metric's median and scaled median absolute deviation from the sample where it varies least."""
    styles = [np.array([profile.style for profile in sample]) for sample in samples]
    medians = [np.median(style, axis=0) for style in styles]
    scales = np.array(
        [
            1.5 * np.median(np.abs(style - median), axis=0)
            for style, median in zip(styles, medians)
        ]
    )
    return np.choose(scales.argmin(axis=0), medians), np.maximum(
        scales.min(axis=0), _MIN_DEVIATION
    )


class FeatureMatrix:
    """A sparse matrix with one row per text and :data:`NUM_FEATURES` columns.

    The columns are the word buckets, an intercept, and piecewise-linear ramps that rise from 0 to 1 as a style metric
    deviates from its baseline.
    """

    def __init__(
        self, profiles: Sequence[TextProfile], centre: np.ndarray, scale: np.ndarray
    ) -> None:
        word_counts, styles, buckets, bucket_values = zip(*profiles)
        noise_factors = np.sqrt(1 + _MIN_RELIABLE_WORDS / np.maximum(word_counts, 1))
        z_scores = (styles - centre) / np.outer(noise_factors, scale)
        ramps = [
            np.clip(sign * z_scores / knot - 1, 0, 1)
            for sign in (-1, 1)
            for knot in _KNOTS
        ]
        dense = np.column_stack([np.ones(len(word_counts)), *ramps])
        rows, columns = dense.nonzero()
        word_rows = np.arange(len(word_counts)).repeat(
            [len(row_buckets) for row_buckets in buckets]
        )
        self._count = len(word_counts)
        self._rows = np.append(word_rows, rows).astype(
            np.min_scalar_type(len(word_counts))
        )
        self._columns = np.concatenate(
            [*buckets, WORD_BUCKETS + columns], dtype=np.int16
        )
        self._values = np.concatenate(
            [*bucket_values, dense[rows, columns]], dtype=np.float32
        )

    def __len__(self) -> int:
        return self._count

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self._rows, self._values * weights.take(self._columns))

    def mean(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the mean of the rows after multiplying each by its weight."""
        return np.bincount(
            self._columns, self._values * row_weights.take(self._rows), NUM_FEATURES
        ) / len(row_weights)
