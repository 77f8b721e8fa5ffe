"""Duplicate deal classifier trained on reviewed candidate pairs."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.dates import parse_date
from rowgauge.functions.fields import Fields
from rowgauge.functions.numbers import count_true
from rowgauge.functions.text import strip, strip_to_null
from rowgauge.learning.splits import TEST, TRAIN, in_split, split_by_day
from rowgauge.presets.deals import AMOUNT_FIELDS, DATE_FIELDS, DEAL_FIELDS
from rowgauge.scale.joins import skew_join, hash_key, split_by_key_hash
from rowgauge.scale.scratch import spill
from rowgauge.sources.output import JSON, OutputFolder

# Decay scales: the difference in days, and the relative difference in amount, at which similarity falls to 1/e.
_DAY_SCALE = 7.0
_AMOUNT_SCALE = 0.05


def run_matcher(
    deals: DataFrame, pairs: DataFrame, test_from: date, output: OutputFolder
) -> DataFrame:
    """Run :func:`score_pairs`, write ``scored_pairs`` and ``evaluation``, and return the scored pairs."""
    scored = score_pairs(deals, pairs, test_from)
    with output.commit() as commit:
        commit.replace("evaluation", evaluate(scored), JSON)
        scored_write = commit.replace("scored_pairs", scored)
    return scored_write.result()


def score_pairs(deals: DataFrame, pairs: DataFrame, test_from: date) -> DataFrame:
    """Compute ``match_probability`` and ``predicted_match`` for each pair whose rows both exist.

    Fits a logistic regression on per-field comparisons of the pairs reviewed before ``test_from``.
    The features are symmetric in the two rows. If the training set does not contain both classes,
    the score falls back to the fraction of matching fields.
    """
    features_df = spill(_build_pair_features(deals, pairs, test_from)).withColumn(
        "features", array_to_vector("features")
    )
    train_df = features_df.filter(in_split(TRAIN)).withColumn(
        "label", F.col("is_match").cast("double")
    )
    probability = F.col("agreement")
    if train_df.agg(F.min("label") < F.max("label")).first()[0]:
        features_df = (
            LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4)
            .fit(train_df)
            .transform(features_df)
        )
        probability = vector_to_array("probability")[1]
    scored = features_df.select(
        "pair_id", "split", "is_match", probability.alias("match_probability")
    )
    return scored.withColumn("predicted_match", F.col("match_probability") >= 0.5)


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with precision, recall and F1 on the test split."""
    true_positives = F.count_if(F.col("is_match") & F.col("predicted_match"))
    actual_positives = F.count_if("is_match")
    predicted_positives = F.count_if("predicted_match")
    return scored.filter(in_split(TEST)).agg(
        F.count("*").alias("test_pairs"),
        F.try_divide(true_positives, predicted_positives).alias("precision"),
        F.try_divide(true_positives, actual_positives).alias("recall"),
        F.try_divide(true_positives * 2, actual_positives + predicted_positives).alias(
            "f1"
        ),
    )


def _build_pair_features(
    deals: DataFrame, pairs: DataFrame, test_from: date
) -> DataFrame:
    """Compute each pair's ``features`` and ``agreement``, the unweighted fraction of matching fields."""
    is_labelled = F.isnotnull("is_match") & F.isnotnull("reviewed_at")
    exploded_pairs = pairs.select(
        "pair_id",
        "is_match",
        split_by_day(is_labelled, F.col("reviewed_at").cast("date"), test_from),
        F.explode(F.array("left_row_id", "right_row_id")).alias("row_id"),
    )
    # Prefilter and project the deals before the shuffle. The join drops the filter's few false positives.
    _, candidate_deals = split_by_key_hash(
        deals, ["row_id"], exploded_pairs.select(hash_key(deals, ["row_id"]))
    )
    records = spill(
        candidate_deals.select(
            "row_id", _normalize_for_comparison(Fields(deals)).alias("record")
        )
    )
    paired_records = (
        skew_join(exploded_pairs, records, ["row_id"], "inner")
        .groupBy("pair_id", "split", "is_match")
        .agg(F.collect_list("record").alias("records"))
        .filter(F.size("records") == 2)
        .withColumns({"a": F.get("records", 0), "b": F.get("records", 1)})
    )
    a, b = ({name: F.col(f"{side}.{name}") for name in DEAL_FIELDS} for side in "ab")
    matches = [a[name] == b[name] for name in DEAL_FIELDS]
    mismatches = [~is_equal for is_equal in matches]
    similarities = [
        _name_similarity(a["company_name"], b["company_name"]),
        *(
            F.exp(-F.abs(F.datediff(a[name], b[name])) / _DAY_SCALE)
            for name in DATE_FIELDS
        ),
        *(_amount_similarity(a[name], b[name]) for name in AMOUNT_FIELDS),
    ]
    # A null counts as neither a match nor a mismatch.
    features = F.array(
        *(
            F.zeroifnull(feature.cast("double"))
            for feature in [*matches, *mismatches, *similarities]
        )
    )
    agreement = F.zeroifnull(
        F.try_divide(count_true(matches), count_true(matches + mismatches))
    )
    return paired_records.select(
        "pair_id",
        "split",
        "is_match",
        features.alias("features"),
        agreement.alias("agreement"),
    )


def _normalize_for_comparison(fields: Fields) -> Column:
    """Build a struct of normalized deal fields. Text that is only compared for equality is hashed."""
    columns = []
    for name in DEAL_FIELDS:
        if name in AMOUNT_FIELDS:
            column = fields.value(name)
        elif name in DATE_FIELDS:
            column = parse_date(strip(name))
        else:
            text = F.lower(strip_to_null(name))
            column = (
                text
                if name == "company_name"
                else F.when(text.isNotNull(), F.xxhash64(text))
            )
        columns.append(column.alias(name))
    return F.struct(*columns)


def _name_similarity(a: Column, b: Column) -> Column:
    return 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))


def _amount_similarity(a: Column, b: Column) -> Column:
    relative_diff = F.try_divide(F.abs(a - b), F.greatest(F.abs(a), F.abs(b)))
    return F.nanvl(F.exp(-relative_diff / _AMOUNT_SCALE), F.lit(0.0))
