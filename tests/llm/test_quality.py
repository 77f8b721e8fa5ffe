"""Tests for the text quality classifier, trained with positive-unlabelled (PU) learning."""

from __future__ import annotations

import math
import zlib
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowgauge.llm.quality import (
    QualityModel,
    fit_quality_model,
    compute_risk_and_gradient,
)
from rowgauge.llm.queries import is_held_out, train_quality_classifier, quality_scores
from rowgauge.llm.text_features import (
    NUM_FEATURES,
    FeatureMatrix,
    compute_text_profile,
    estimate_style_baseline,
)
from rowgauge.queries.data import read_table
from tests.llm.corpora import documents, prose, with_clashing_columns


def junk(seed, words=120):
    """Generate low-quality text by applying one of three synthetic corruptions to prose."""
    text = prose(seed, words)
    return [
        text.upper(),
        text.replace(" ", " 00100 "),
        f"buy {text[:20]} " * (words // 4),
    ][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    positive_df = documents(
        spark, [(None, prose(seed)) for seed in range(300)] + [(1, None), (1, "")]
    )
    unlabelled = [
        (seed, prose(seed) if seed % 10 < 6 else junk(seed))
        for seed in range(1000, 2000)
    ]
    return fit_quality_model(
        positive_df,
        with_clashing_columns(
            documents(spark, unlabelled + [unlabelled[0]] * 500 + [(None, None)])
        ),
    )


def test_prior_estimate_ignores_duplicates(model):
    assert model.prior == pytest.approx(0.6, abs=0.04)


def test_classifies_unseen_texts_without_negative_examples(spark, model):
    docs = documents(
        spark,
        [(seed, junk(seed) if seed % 2 else prose(seed)) for seed in range(5000, 5200)],
    )
    assert sorted(row.doc_id for row in model.accepted(docs).collect()) == list(
        range(5000, 5200, 2)
    )


@pytest.mark.parametrize("overfitted", [False, True])
def test_risk_and_gradient_match_reference_formula(overfitted):
    samples = [
        [compute_text_profile(make_text(seed).encode()) for seed in range(20)]
        for make_text in (prose, junk)
    ]
    positive, unlabelled = (
        FeatureMatrix(sample, *estimate_style_baseline(*samples)) for sample in samples
    )

    def reference_risk_terms(weights):
        def loss(features, label):
            return mean(
                1 / (1 + math.exp(label * margin)) for margin in features.times(weights)
            )

        return 0.7 * loss(positive, 1), loss(unlabelled, -1) - 0.7 * loss(positive, -1)

    def reference_risk(weights):
        positive_risk, negative_risk = reference_risk_terms(weights)
        return positive_risk + max(negative_risk, 0)

    weights, *directions = np.random.default_rng(0).normal(
        scale=0.02, size=(4, NUM_FEATURES)
    )
    weights -= overfitted * (unlabelled.mean(np.ones(20)) - positive.mean(np.ones(20)))
    risk, gradient = compute_risk_and_gradient(weights, positive, unlabelled, 0.7)
    assert (
        reference_risk_terms(weights)[1] < 0
    ) == overfitted and risk == pytest.approx(reference_risk(weights))
    for direction in directions:
        slope = (
            reference_risk(weights + 1e-4 * direction)
            - reference_risk(weights - 1e-4 * direction)
        ) / 2e-4
        assert gradient @ direction == pytest.approx(slope, rel=1e-4)


def test_trains_on_all_unlabelled_texts_regardless_of_sample_size(spark):
    texts = [
        f"{prose(seed) if seed % 2 else junk(seed)} mark{seed}" for seed in range(400)
    ]
    positive_df = documents(spark, [(seed, prose(-seed)) for seed in range(1, 100)])
    unlabelled_df = documents(spark, list(enumerate(texts)))
    model = fit_quality_model(
        positive_df, unlabelled_df, prior=0.2, sample_size=30, shard_texts=50
    )
    assert all(
        model.weights[compute_text_profile(f"mark{seed}".encode()).buckets] != 0
        for seed in range(400)
    )


def test_json_round_trip_preserves_scores(spark, model):
    docs = documents(spark, [(1, junk(1)), (2, prose(2))])
    assert (
        QualityModel.from_json(model.to_json()).classify(docs).collect()
        == model.classify(docs).collect()
    )


def test_classifies_full_text_and_scores_empty_text_as_zero(spark, model):
    texts = [
        None,
        "",
        " \n",
        prose(1, 60_000),
        prose(1, 3000) + junk(3, 57_000),
        prose(2, 15),
    ]
    docs = with_clashing_columns(
        documents(spark, [(None, text) for text in texts]).coalesce(1)
    )
    scored_df = model.classify(docs)
    assert scored_df.columns == docs.columns
    rows = scored_df.collect()
    assert [row.predicted for row in rows] == [0, 0, 0, 1, 0, 1]
    assert [row.score for row in rows[:3]] == [0, 0, 0]


def test_untrained_model_accepts_all_non_empty_texts(spark):
    docs = documents(spark, [(1, junk(1)), (2, None)])
    untrained = fit_quality_model(docs.limit(0), docs)
    assert [row.doc_id for row in untrained.accepted(docs).collect()] == [1]
    assert (
        fit_quality_model(docs, docs.limit(0)).classify(docs.limit(0)).collect() == []
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_is_accurate_on_held_out_labels(spark, data_root, scale):
    data_dir = str(data_root / scale)
    rows = (
        quality_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.001"), name)
        for name in ("documents", "labels")
    )
    flipped = labels.withColumn(
        "quality",
        F.when(is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality")),
    )
    assert np.array_equal(
        train_quality_classifier(docs, labels).weights,
        train_quality_classifier(docs.repartition(3), flipped).weights,
    )
