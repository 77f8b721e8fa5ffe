"""Tests for source mixing with weighted fair queueing."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from itertools import accumulate, cycle

import pytest

from rowgauge.llm.mixing import mix_sources, assign_cyclic_weights
from rowgauge.llm.queries import source_mix, plan_weighted_mix
from tests.llm.corpora import (
    documents,
    make_df,
    sort_rows,
    prose,
    with_clashing_columns,
)


def reference_targets(sizes):
    """Allocate 150% of the total size by weights 5, 2, 1, redistributing any excess over twice a source's size."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while True:
        unit_share = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source, weight in weights.items()
            if unit_share * weight > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: unit_share * weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_meets_targets(usage):
    sizes = Counter()
    sampled = Counter()
    max_doc_sizes = Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(sizes)
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
    assert all(
        abs(sampled[source] - target) <= max_doc_sizes[source]
        for source, target in targets.items()
    )
    assert abs(sampled.total() - 1.5 * sizes.total()) <= max(max_doc_sizes.values()) / 2


def test_query_meets_source_targets(spark, data_root):
    assert_meets_targets(source_mix(spark, str(data_root / "sf0.01")).collect())


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark, as_if_large):
    rows = [
        (n, prose(n, 5 + n % 9), ["hot", "hot", "Z", "é", None, "a"][n % 6])
        for n in range(300)
    ]
    rows += [
        rows[0],
        rows[0],
        (None, "x y", "a"),
        (1, None, "hot"),
        (2, " ", "void"),
        (3, "w " * 50_000, "long"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    usage = plan_weighted_mix(docs.repartition(7)).usage().collect()
    expected = [
        (doc_id, len((text or "").split()), source) for doc_id, text, source in rows
    ]
    assert sort_rows((row.doc_id, row.size, row.source) for row in usage) == sort_rows(
        expected
    )
    assert_meets_targets(usage)

    single_partition_mix = plan_weighted_mix(docs.coalesce(1))
    assert sort_rows(single_partition_mix.usage().collect()) == sort_rows(usage)
    mixed_df = single_partition_mix.documents()
    assert mixed_df.columns == [*docs.columns, "word_offset"]
    expected_copies = [
        (row.doc_id, row.source) for row in usage for _ in range(row.copies)
    ]
    assert sort_rows(mixed_df.select("doc_id", "source").collect()) == sort_rows(
        expected_copies
    )


def test_every_prefix_of_mix_has_target_proportions(spark):
    docs = documents(spark, [(n, prose(n, 10), "abcd"[n % 4]) for n in range(400)])
    weights = make_df(
        spark,
        "source string, weight double",
        [("a", 3.0), ("a", 1.0), ("b", 1.0), ("c", float("nan"))],
    )
    mixed = mix_sources(docs, weights, budget_share=0.5).documents().collect()
    assert [row.word_offset for row in mixed] == list(range(0, 2000, 10))
    assert {row.source for row in mixed} == {"a", "b"}
    cumulative_a_counts = accumulate(row.source == "a" for row in mixed)
    assert all(
        abs(count - 0.75 * length) <= 1
        for length, count in enumerate(cumulative_a_counts, start=1)
    )
    assert [row.epoch for row in mixed if row.source == "a"] == [0] * 100 + [1] * 50


def test_schedule_matches_reference_fair_queue(spark, as_if_large):
    rows = [(n, prose(n, 1 + n * 7 % 23), "aabcd"[n % 5]) for n in range(200)]
    mix = plan_weighted_mix(documents(spark, rows))
    queues = defaultdict(list)
    sizes = Counter()
    for row in mix.queues.orderBy("queued_at").collect():
        queues[row.source].append((row.doc_id, len(rows[row.doc_id][1].split())))
        sizes[row.source] += queues[row.source][-1][1]
    assert queues["a"] != sorted(queues["a"])

    targets = reference_targets(sizes)
    pending = {source: deque(queue * 2) for source, queue in queues.items()}
    words_by_source = Counter()
    words_by_doc = Counter()
    expected = []
    while heads := [
        (*pending[source][0], source)
        for source in pending
        if words_by_source[source] < targets[source]
    ]:
        doc_id, size, source = min(
            heads,
            key=lambda head: (
                (words_by_source[head[2]] + head[1]) / targets[head[2]],
                head[0],
            ),
        )
        if words_by_source.total() + size / 2 > 1.5 * sizes.total():
            break
        expected.append((words_by_source.total(), pending[source].popleft()[0]))
        words_by_source[source] += size
        words_by_doc[doc_id] += size
    assert mix.documents().select("word_offset", "doc_id").collect() == expected
    assert {
        row.doc_id: row.taken for row in mix.usage().collect() if row.taken
    } == words_by_doc


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a10", "a2", "￿", "\U0001f600", None]
    weights = assign_cyclic_weights(
        documents(spark, [(1, "", source) for source in sources * 2]), (5, 2, 1)
    )
    assert dict(weights.collect()) == dict(zip(sources, cycle([5, 2, 1])))


def test_empty_input_returns_no_rows(spark):
    mix = plan_weighted_mix(documents(spark, []))
    assert mix.usage().collect() == mix.documents().collect() == []
