"""Hard negative mining for training retrieval models.

A hard negative has a different label from its anchor but still scores highly. One that scores almost as high as a
positive is more likely mislabelled, so negatives are taken from a score window below each positive. Both searches
are exact and use the inverted multi-index in :mod:`rowgauge.llm.multi_index`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.llm.multi_index import build_multi_index
from rowgauge.scale.joins import skew_join
from rowgauge.scale.ordering import deduplicate_by_key
from rowgauge.scale.scratch import spill

# The inner product of two vectors with squared norms below this limit cannot overflow a long.
_MAX_SQUARED_NORM = 2.0**62


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    percents: tuple[int, int] = (30, 90),
    scale: int = 256,
    **index_options: int,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    ``embeddings`` must have an integer ``vec_id``, an ``embedding`` and an integer ``label``; ``is_anchor`` is a
    predicate on ``vec_id`` and ``label``. Each component x is quantized to floor(``scale`` * x), and a row's score is
    its integer inner product with the anchor. For each anchor, the top ``positives`` other rows with the same label
    are selected. For each positive, the top ``negatives`` rows with a different label are selected from those scoring
    between the two ``percents`` of its score, inclusive. Ties are broken by the smaller ``vec_id``, and if too few
    rows qualify, all are returned. A positive that scores below zero has an empty score window. ``index_options``
    are passed to :func:`~rowgauge.llm.multi_index.build_multi_index`.

    A row is dropped if its id, label or vector is null, a component is null or non-finite, its dimension differs from
    the most common one (the larger, on a tie), or its norm is so large that scores would overflow a long. Rows are
    deduplicated by id, keeping the smallest label and vector. Identical vectors with different ids all remain
    candidates. Other columns are ignored, and an empty input gives an empty result.
    """
    if not 0 <= percents[0] < percents[1]:
        raise ValueError("percents must rise, from 0 or more")
    index = build_multi_index(_quantize_embeddings(embeddings, scale), **index_options)
    anchors = spill(
        index.rows.filter(is_anchor).select(
            F.col("vec_id").alias("anchor_id"), "label", "vector"
        )
    )

    # Join the row count per label so that the search for a rare label can stop once all its rows are found.
    anchors_with_counts = skew_join(
        anchors, spill(index.rows.groupBy("label").count()), ["label"]
    ).filter(F.col("count") > 1)
    positive_window = _score_window_columns(
        F.lit(0),
        F.lit(0),
        F.lit(2**63 - 1),
        F.least(F.col("count") - 1, F.lit(positives)),
    )
    positive_matches = index.search(
        anchors, anchors_with_counts.select(positive_window), positives, same_label=True
    )

    # Cast to decimal so that multiplying even the largest score by 100 stays exact.
    low, high = (
        F.col("score").cast("decimal(19, 0)") * percent / 100 for percent in percents
    )
    negative_windows = positive_matches.select(
        _score_window_columns(
            F.col("vec_id"),
            F.ceil(low),
            F.least(F.floor(high), F.lit(2**63 - 1)),
            negatives,
        )
    )
    negative_matches = index.search(
        anchors,
        negative_windows.filter(F.col("low") <= F.col("high")),
        negatives,
        same_label=False,
    )

    positive_pairs = positive_matches.select(
        "anchor_id",
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )
    triplets = negative_matches.withColumnsRenamed(
        {"window_id": "positive_id", "vec_id": "negative_id", "score": "negative_score"}
    )
    return triplets.join(positive_pairs, ["anchor_id", "positive_id"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _score_window_columns(
    window_id: Column, low: Column, high: Column, top_k: Column | int
) -> list[Column | str]:
    columns = {"window_id": window_id, "low": low, "high": high, "wanted": F.lit(top_k)}
    return [
        "anchor_id",
        *(value.try_cast("long").alias(name) for name, value in columns.items()),
    ]


def _quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Drop invalid rows, quantize the vectors to integers, materialize them and deduplicate by ``vec_id``."""
    scaled_vector = F.transform(
        F.col("embedding").cast("array<double>"), lambda value: value * scale
    )
    non_null_rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        scaled_vector.alias("vector"),
    ).dropna()
    # This check also rejects vectors with a null, NaN or infinite component.
    has_valid_norm = (
        F.aggregate("vector", F.lit(0.0), lambda acc, value: acc + value * value)
        < _MAX_SQUARED_NORM
    )
    quantized = spill(
        non_null_rows.filter(has_valid_norm).withColumns(
            {"vector": F.transform("vector", _floor), "width": F.size("vector")}
        )
    )
    most_common_dim = (
        quantized.groupBy("width")
        .count()
        .agg(F.max_by("width", F.struct("count", "width")))
        .first()[0]
    )
    return deduplicate_by_key(
        quantized.filter(F.col("width") == most_common_dim).drop("width"),
        ["vec_id"],
        ["label", "vector"],
    )


def _floor(value: Column) -> Column:
    return F.floor(value)
