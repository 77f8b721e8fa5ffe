"""Tests for each corpus pipeline stage, using synthetic documents with one injected defect each."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rowgauge.scale.scratch import spill
from tests.llm.corpora import documents, make_df, prose, with_clashing_columns

NOTICE = "We use cookies on this site."
TEST_ITEM = prose(7000, 30)
CLEAN_IDS = range(200)
JUNK = range(200, 240)
COPY = 300
LEAK = 301
EMPTY = 302
NULL = 303
LONG = 304
SYNDICATED = range(310, 316)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {n: f"{prose(n)}\n{NOTICE}" if n % 5 == 0 else prose(n) for n in CLEAN_IDS}
    texts |= {n: prose(n).upper().replace(" ", "!! ") for n in JUNK} | dict.fromkeys(
        SYNDICATED, prose(310)
    )
    texts |= {
        COPY: prose(1).replace(" ", "  ", 1),
        LEAK: f"{prose(LEAK)} {TEST_ITEM}",
        EMPTY: "",
        NULL: None,
    }
    texts |= {LONG: prose(LONG, 30_000)}
    rows = [(doc_id, text, f"site{doc_id % 6}") for doc_id, text in texts.items()]
    docs = documents(spark, [*rows, rows[2], (None, prose(400), None)])
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    labels = [(n, 1) for n in CLEAN_IDS[::2]] + [(None, 1), (3, None), (JUNK[0], 0)]
    with_clashing_columns(docs).write.parquet(str(corpus_dir / "documents.parquet"))
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    make_df(spark, "item_id long, text string", [(1, TEST_ITEM)]).write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_defect(spark, data_dir):
    docs = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        input_df, docs = docs, spill(stage(spark, docs, data_dir))
        assert docs.dtypes == source_df.dtypes
        removed_ids.append(
            sorted(
                row.doc_id
                for row in input_df.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .collect()
            )
        )
    assert removed_ids == [
        [*JUNK, EMPTY, NULL],
        list(SYNDICATED[1:]),
        [2, COPY],
        [LEAK],
    ]
    rows = docs.collect()
    assert [row.doc_id for row in rows if NOTICE in row.text] == [0]
    assert all(
        row.n_chars == len(row.text) and row.row == row.n_removed == "extra"
        for row in rows
    )


def test_full_pipeline_mixes_only_retained_documents(spark, data_dir):
    doc_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.run(spark, data_dir).select("doc_id").collect()
    )
    assert doc_counts.keys() <= {*CLEAN_IDS, LONG, SYNDICATED[0], None}
    assert len(doc_counts) > len(CLEAN_IDS) / 2 and max(doc_counts.values()) == 2


@pytest.mark.parametrize("stage", dict(corpus_pipeline.PIPELINE_STAGES).values())
def test_empty_input_returns_no_rows(spark, data_dir, stage):
    assert (
        stage(
            spark,
            spark.read.parquet(f"{data_dir}/documents.parquet").limit(0),
            data_dir,
        ).collect()
        == []
    )
