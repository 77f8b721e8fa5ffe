"""Group rare spellings in a corpus under the frequent words that are one edit away.

One edit changes at most two of a word's letter counts, each by one, so the count vectors of matching words have a
squared distance of at most two. One matrix product computes that distance for a whole block, which holds the words
of one length and those one letter shorter. The few remaining candidate pairs are then verified letter by letter.

Oversized blocks are split without losing pairs: if the edit is in the first half of two words, they share the
second half, and vice versa. Each word is therefore assigned to two sub-blocks, keyed by the half that must match.
Splitting repeats until the blocks are small enough or only one possible edit position remains.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.fields import explode_rows
from rowgauge.llm.batches import run_starts, rebatch_by_group
from rowgauge.llm.documents import text_or_empty
from rowgauge.scale.joins import skew_join, union_all
from rowgauge.scale.scratch import spill

# Word characters: the ASCII letters and the letter rows of Latin-1.
_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

# Larger alphabets share count columns. Collisions can add candidate pairs but never lose a match.
_LETTER_COUNT_COLUMNS = 128
_ROWS_AT_ONCE, _LETTERS_AT_ONCE = 128, 2**22
_LETTER_SENTINEL = 2**32 - 1


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return one (``doc_id``, ``word``) row per maximal run of at least ``min_length`` letters, lowercasing A to Z.

    Long texts are not truncated, and null or empty texts produce no words. Duplicate rows produce duplicate words.
    Ids pass through unchanged, and other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{_LETTER_PATTERN}{{{max(min_length, 1)},}}+"), 0
    )
    token = F.col("run")
    # lower() is several times faster than translate(), but would also change accented capitals.
    is_ascii = F.octet_length(token) == F.length(token)
    word = F.when(is_ascii, F.lower(token)).otherwise(
        F.translate(token, string.ascii_uppercase, string.ascii_lowercase)
    )
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spelling_variants(
    words: DataFrame,
    *,
    min_length: int = 6,
    min_count: int = 5,
    dominance: int = 5,
    block_size: int = 1024,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's count, and ``n_near`` is the number of other such words that differ by one inserted, deleted
    or substituted code point. ``form`` is the preferred spelling: the most frequent of these neighbours, provided its
    count is at least ``dominance`` times ``n``. Ties go to the first in code-point order. ``form_n`` is the form's
    count. Both are null if no neighbour qualifies. ``root`` is found by following forms transitively, and is the word
    itself if it has no form. ``block_size`` does not affect the result.

    Null words and other columns are ignored, word length is unbounded, and empty input returns an empty result.
    """
    if dominance <= 1:
        raise ValueError("a form must be more frequent than its variants")
    counts = words.groupBy("word").agg(
        F.count_if(F.length("word") >= min_length).alias("n")
    )
    vocabulary = spill(counts.filter(F.col("n") >= max(min_count, 1)))

    directions = [
        ("left", "left_n", "right", "right_n"),
        ("right", "right_n", "left", "left_n"),
    ]
    directed_pairs = explode_rows(
        (map(F.col, direction) for direction in directions),
        "word",
        "n",
        "other",
        "other_n",
    )
    sort_key = F.struct((-F.col("other_n")).alias("negated"), "other")
    best_form = F.min(
        F.when(F.col("other_n") >= dominance * F.col("n"), sort_key)
    ).alias("best")
    forms = spill(
        union_all(
            [
                vocabulary,
                find_single_edit_pairs(vocabulary, block_size).select(directed_pairs),
            ]
        )
        .groupBy("word", "n")
        .agg(F.count("other").alias("n_near"), best_form)
        .select(
            "word",
            F.col("best.other").alias("form"),
            "n",
            "n_near",
            (-F.col("best.negated")).alias("form_n"),
        )
    )
    with_roots = forms.join(_resolve_transitive_roots(forms), "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_single_edit_pairs(vocabulary: DataFrame, block_size: int = 1024) -> DataFrame:
    """Return each pair of words at edit distance one exactly once.

    ``vocabulary`` must be a materialized DataFrame of distinct ``word`` values with their counts in ``n``.

    Returns ``left``, ``left_n``, ``right`` and ``right_n``; ``left`` is never the shorter word. A word has at most
    2 * length * alphabet size neighbours, so the number of pairs grows at most linearly with the vocabulary.
    """
    blocks = (
        _assign_blocks(vocabulary, block_size)
        .repartition("block")
        .sortWithinPartitions("length", "block")
    )
    return blocks.mapInArrow(
        _find_pairs_in_blocks, "left string, left_n long, right string, right_n long"
    )


def _assign_blocks(vocabulary: DataFrame, block_size: int) -> DataFrame:
    """Assign words to blocks. Each block covers the pairs whose first mismatch is in [``start``, ``end``)."""
    word_length, length, start, end = F.length("word"), *map(
        F.col, ("length", "start", "end")
    )
    block_key = F.xxhash64(
        length, start, end, F.left("word", start), F.right("word", length - end)
    )
    middle = ((start + end) / 2).cast("int")
    rows = vocabulary.select(
        "word", "n", F.explode(F.array(word_length, word_length + 1)).alias("length")
    )
    rows = rows.withColumns({"start": F.lit(0), "end": length})
    final_blocks = []
    while True:
        rows = rows.withColumn("block", block_key)
        oversized = spill(
            rows.filter(end - start > 1)
            .groupBy("block")
            .count()
            .filter(F.col("count") > block_size)
        )
        if oversized.isEmpty():
            return union_all([*final_blocks, rows])
        rows = spill(skew_join(rows, oversized, ["block"], row_count="count"))
        final_blocks.append(rows.filter(F.isnull("count")).drop("count"))
        halves = explode_rows([(start, middle), (middle, end)], "start", "end")
        rows = rows.filter(F.isnotnull("count")).select("word", "n", "length", halves)


def _find_pairs_in_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "block"):
        sizes = np.diff(run_starts(batch["block"].to_numpy()), append=len(batch))
        batch = batch.filter((sizes > 1).repeat(sizes))
        for start, end in pairwise(
            [*run_starts(batch["length"].to_numpy()), len(batch)]
        ):
            rows = batch[start:end]
            pairs = np.concatenate(
                [np.zeros((2, 0), np.int64), *_find_pair_indices(rows)], axis=1
            )
            columns = [
                rows[name].take(side) for side in pairs for name in ("word", "n")
            ]
            yield pa.record_batch(columns, ["left", "left_n", "right", "right_n"])


def _find_pair_indices(rows: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield row indices of single-edit pairs, longer word first. ``rows`` must hold complete blocks of one length."""
    length = rows["length"][0].as_py()
    blocks, starts, ends = (rows[name].to_numpy() for name in ("block", "start", "end"))
    is_short = pc.utf8_length(rows["word"]).to_numpy() < length
    letters = (
        np.array(rows["word"].to_pylist(), f"<U{length}")
        .view("<u4")
        .reshape(len(rows), length)
    )
    letters[is_short, -1] = _LETTER_SENTINEL
    for candidates in _find_candidate_pairs(_count_letters(letters), blocks):
        candidates = np.where(is_short[candidates[0]], candidates[::-1], candidates)
        candidates = candidates[:, ~is_short[candidates[0]]]
        for pairs in np.array_split(
            candidates, candidates.shape[1] * length // _LETTERS_AT_ONCE + 1, axis=1
        ):
            longer, other = pairs
            edit_pos = _find_edit_positions(
                letters[longer], letters[other], is_short[other]
            )
            yield pairs[:, (starts[longer] <= edit_pos) & (edit_pos < ends[longer])]


def _count_letters(letters: np.ndarray) -> np.ndarray:
    word_idx, char_idx = (letters != _LETTER_SENTINEL).nonzero()
    alphabet, letter_ids = np.unique(letters[word_idx, char_idx], return_inverse=True)
    num_columns = min(len(alphabet), _LETTER_COUNT_COLUMNS)
    counts = np.bincount(
        word_idx * num_columns + letter_ids % num_columns,
        minlength=len(letters) * num_columns,
    )
    return counts.reshape(len(letters), num_columns).astype(np.float64)


def _find_candidate_pairs(
    counts: np.ndarray, blocks: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield pairs of rows in the same block whose count vectors have a squared distance of at most two.

    Distances come from the Gram matrix, computed in tiles along the diagonal so many small blocks share one product.
    """
    squared_norms = (counts**2).sum(axis=1)
    block_ends = blocks.searchsorted(blocks, "right")
    for offset in range(0, len(counts), _ROWS_AT_ONCE):
        row_slice = slice(offset, offset + _ROWS_AT_ONCE)
        col_slice = slice(offset, block_ends[row_slice][-1])
        distances = (
            squared_norms[row_slice, None]
            + squared_norms[col_slice]
            - 2 * counts[row_slice] @ counts[col_slice].T
        )
        left, right = pairs = np.array((distances <= 2).nonzero()) + offset
        yield pairs[:, (left < right) & (right < block_ends[left])]


def _find_edit_positions(
    longer: np.ndarray, other: np.ndarray, is_short: np.ndarray
) -> np.ndarray:
    """Return the first mismatch position for each pair of words, or -1 if they are not exactly one edit apart."""
    mismatches = longer != other
    edit_pos = mismatches.argmax(axis=1)
    suffix_matches = (
        (longer[:, 1:] == other[:, :-1])
        | (np.arange(longer.shape[1] - 1) < edit_pos[:, None])
    ).all(axis=1)
    return np.where(
        np.where(is_short, suffix_matches, mismatches.sum(axis=1) == 1), edit_pos, -1
    )


def _resolve_transitive_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` whose form is itself a variant of another word.

    Counts grow geometrically along each chain, so few iterations are needed.
    """
    edges = forms.filter(F.isnotnull("form")).select(
        F.col("word").alias("root"), F.col("form").alias("onward")
    )
    unresolved = spill(skew_join(edges.toDF("word", "root"), edges, ["root"], "inner"))
    resolved = [unresolved.limit(0)]
    while not unresolved.isEmpty():
        next_hop = spill(
            skew_join(
                unresolved.select("word", F.col("onward").alias("root")),
                edges,
                ["root"],
            )
        )
        resolved.append(next_hop.filter(F.isnull("onward")))
        unresolved = next_hop.filter(F.isnotnull("onward"))
    return union_all(resolved).drop("onward")
