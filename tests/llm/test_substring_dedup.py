"""Tests for suffix arrays and substring deduplication, checked against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowgauge.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from rowgauge.llm.queries import repeated_substrings
from rowgauge.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import documents, sort_rows, prose, with_clashing_columns


def brute_force(rows, min_length):
    """Return (id, size, removed spans, kept bytes) per row by tracking every window seen. Ids must be distinct."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def collect_results(df):
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from(b"ab\x00\xff"), max_size=40) | st.binary(max_size=300),
    st.integers(1, 4),
)
def test_suffix_array_and_lcp_match_naive_sort(pattern, repeats):
    text = bytes(pattern) * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *suffix_array], suffix_array)
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


def test_suffix_array_handles_large_text_with_many_distinct_substrings():
    text = random.Random(0).randbytes(250_000)
    text += text[:500]
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8)).tolist()
    assert suffix_array == sorted(
        range(len(text)), key=lambda start: text[start : start + 600]
    )


@pytest.mark.parametrize(
    ("length", "options"),
    [(100, {}), (100, {"crowd": 2, "shard_bytes": 2000}), (7, {"crowd": 20}), (1, {})],
)
def test_deduplication_matches_brute_force_regardless_of_sharding(
    spark, as_if_large, length, options
):
    passage, footer = prose(1, 60), prose(2, 12)
    rows = [
        (n, f"{prose(100 + n, 30)} {passage if n % 3 else footer} {prose(200 + n, 25)}")
        for n in range(30)
    ]
    rows += [
        (-5, passage[40:250]),
        (31, None),
        (32, ""),
        (33, "spam " * 3000),
        (34, "é" * 400),
        (35, "a" * 100),
    ]
    rows += [
        (36, "a" * 101),
        (37, rows[3][1]),
        (38, prose(3, 14_000) + prose(3, 300)),
        (39, "è" + "é" * 60 + "ê"),
    ]
    docs = with_clashing_columns(documents(spark, rows).repartition(3))
    assert collect_results(
        remove_repeated_substrings(docs, length, **options)
    ) == sort_rows(brute_force(rows, length))


def test_matches_require_min_length_and_do_not_span_documents(spark):
    text = prose(4)[:300]
    rows = [
        (1, text[:150]),
        (2, text[150:]),
        (3, text[100:200]),
        (4, text[:99]),
        (5, text[:100]),
    ]
    removed = {
        row[0]: row[2]
        for row in collect_results(
            remove_repeated_substrings(documents(spark, rows).coalesce(1))
        )
    }
    assert removed == {1: [], 2: [], 3: [], 4: [], 5: [(0, 100)]}


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = prose(5)[:200]
    docs = documents(spark, [(None, text), (7, text), (7, text)])
    unchanged = (7, 200, [], text.encode())
    assert collect_results(remove_repeated_substrings(docs)) == [
        unchanged,
        unchanged,
        (None, 200, [(0, 200)], b""),
    ]
    assert remove_repeated_substrings(docs.limit(0)).collect() == []


def test_query_matches_brute_force(spark, data_root):
    rows = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force(
            [(row["doc_id"], row["text"]) for row in rows], 100
        )
    ]
    assert sort_rows(
        repeated_substrings(spark, str(data_root / "sf0.001")).collect()
    ) == sort_rows(expected)
