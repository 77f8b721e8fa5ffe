"""Tests for containment search against a brute-force comparison of all document-item pairs."""

from __future__ import annotations

import re
from functools import cache

import pyarrow.parquet as pq
import pytest

from rowgauge.llm.decontamination import (
    ContainmentRule,
    decontaminate,
    find_contamination,
    mark_contaminated,
)
from rowgauge.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    documents,
    make_df,
    sort_rows,
    prose,
    with_clashing_columns,
)


def benchmark(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def words(text):
    return re.findall(r"\w+", (text or "").lower())


@cache
def shingles(text, length):
    tokens = words(text)
    return {
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    }


def brute_force(docs, items):
    items_with_shingle_size = [
        (item_id, text, min(len(words(text)), 5))
        for item_id, text in items
        if words(text)
    ]
    containment_scores = [
        (
            doc_id,
            item_id,
            len(shingles(doc_text, n) & shingles(item_text, n))
            / len(shingles(item_text, n)),
        )
        for doc_id, doc_text in docs
        for item_id, item_text, n in items_with_shingle_size
    ]
    return [row for row in containment_scores if row[2] >= 0.8]


def test_short_and_unsegmented_items_match_substring_search(spark):
    # Synthetic questions and answers.
    items = [
        "Zyxwv",
        "Moby Dick",
        "wrote Moby Dick",
        "Who wrote Moby Dick",
        "谁写了白鲸记？请简要回答。",
        "白鲸",
        "だれが書いた",
    ]
    snippets = [
        *items,
        "Who wrote Moby",
        "Dick Moby",
        "据说谁写了白鲸记？请简要回答。这是问题",
        "黑鲸和白鸟",
    ]
    docs = [
        (n, f"{prose(n, 3000)} {snippet} {prose(-n, 50)}")
        for n, snippet in enumerate(snippets)
    ] + [(-1, "Zyxwv")]
    expected = [
        (doc_id, item_id, 1.0)
        for doc_id, text in docs
        for item_id, item in enumerate(items)
        if item in text
    ]
    matches = find_contamination(
        documents(spark, docs), benchmark(spark, list(enumerate(items)))
    )
    assert sorted(matches.collect()) == sorted(expected)


@pytest.mark.parametrize("block_bytes", [2**25, 2000])
def test_finds_items_of_any_length_at_or_above_threshold(spark, block_bytes):
    items = [(size, prose(size, size)) for size in (2, 5, 6, 14, 24, 54, 104, 504)] + [
        (0, None),
        (1, "?!"),
    ]
    docs = [(0, None), (1, ""), (2, items[0][1].upper())]
    for size, text in items[:-2]:
        tokens, cutoff = text.split(), 4 + (size - 4) * 4 // 5
        with_gap = [*tokens[: size // 2 + 4], prose(-size, 3000), *tokens[size // 2 :]]
        for variant in (
            tokens,
            tokens[:cutoff],
            tokens[: cutoff - 1],
            with_gap,
            [f"{token.upper()}!!\n" for token in tokens],
        ):
            docs.append(
                (len(docs), " ".join([prose(len(docs) + 1000, 400), *variant, "end"]))
            )
    docs.append((len(docs), f"{prose(999, 100_000)} {items[3][1]}"))
    expected = brute_force(docs, items)
    assert {0.8, 1.0} <= {containment for *_, containment in expected}
    matches = find_contamination(
        documents(spark, docs),
        benchmark(spark, items),
        ContainmentRule(block_bytes=block_bytes),
    )
    assert sort_rows(matches.collect()) == sort_rows(expected)


def test_phrase_shared_by_all_items_causes_no_false_positives_or_negatives(spark):
    phrase = "which of the following is"
    items = [(n, f"{phrase} {prose(n, 30)}") for n in range(3000)]
    docs = documents(
        spark, [(1, f"{phrase} " * 20_000), (2, f"{prose(-1)} {items[7][1]}")]
    )
    assert find_contamination(docs, benchmark(spark, items[2:])).collect() == [
        (2, 7, 1.0)
    ]


def test_evaluates_rows_with_duplicate_or_null_ids_independently(spark, as_if_large):
    leaked, clean = prose(1, 30), prose(2)
    docs = with_clashing_columns(
        documents(
            spark, [(1, leaked), (1, leaked), (1, clean), (None, leaked), (None, None)]
        )
    )
    items = with_clashing_columns(
        benchmark(spark, [(8, leaked), (7, leaked), (7, leaked), (None, leaked)])
    )
    marked = (
        mark_contaminated(docs, items)
        .select("doc_id", "contaminated", "item_ids", "containment")
        .collect()
    )
    hit, miss = (True, [7, 8], 1.0), (False, [], 0.0)
    assert sort_rows(marked) == sort_rows(
        [(1, *hit), (1, *hit), (1, *miss), (None, *hit), (None, *miss)]
    )
    decontaminated = decontaminate(docs, items)
    assert decontaminated.columns == docs.columns
    assert sort_rows(row[:2] for row in decontaminated.collect()) == [
        (1, clean),
        (None, None),
    ]


def test_empty_inputs_and_texts_without_tokens_have_no_matches(spark):
    docs = documents(spark, [(1, prose(1))])
    items = benchmark(spark, [(1, prose(1))])
    assert decontaminate(docs, items.limit(0)).count() == 1
    assert mark_contaminated(docs.limit(0), items).collect() == []
    assert (
        find_contamination(documents(spark, [(1, "..."), (2, None)]), items).collect()
        == []
    )


def test_query_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs, items = (
        [
            tuple(row.values())[:2]
            for row in pq.read_table(data_dir / f"{name}.parquet").to_pylist()
        ]
        for name in ("documents", "benchmark")
    )
    rows = benchmark_contamination(spark, str(data_dir)).collect()
    assert len(rows) == len(docs)
    matches = [
        (row.doc_id, item_id)
        for row in rows
        if row.contaminated
        for item_id in row.item_ids
    ]
    assert matches and sort_rows(matches) == sort_rows(
        row[:2] for row in brute_force(docs, items)
    )
