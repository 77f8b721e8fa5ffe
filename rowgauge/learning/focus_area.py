"""Focus area imputation from a deal's company name, notes and industry."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.text import null_to_empty
from rowgauge.learning.splits import OPEN, TEST, TRAIN, in_split, split_by_sourcing_date
from rowgauge.operators.cleaning import standardize
from rowgauge.rules import RuleSet
from rowgauge.scale.scratch import spill
from rowgauge.sources.output import JSON, OutputFolder

# Feature hashing caps the model at this many weights per focus area, regardless of table size.
WORD_BUCKETS = 2**14


def run_focus_area_imputation(
    deals: DataFrame, rules: RuleSet, test_from: date, output: OutputFolder
) -> DataFrame:
    """Write and return the ``predictions`` of :func:`predict_focus_areas`. Also write their ``evaluation``
    and the ``proposals`` for deals with a missing or invalid focus area.
    """
    with output.commit() as commit:
        predictions = commit.replace(
            "predictions", predict_focus_areas(deals, rules, test_from)
        ).result()
        commit.replace("evaluation", evaluate(predictions), JSON)
        commit.replace(
            "proposals",
            predictions.filter(in_split(OPEN)).drop("split", "known_focus_area"),
        )
    return predictions


def predict_focus_areas(deals: DataFrame, rules: RuleSet, test_from: date) -> DataFrame:
    """Return each deal's ``known_focus_area`` (if an allowed value), ``predicted_focus_area`` and ``confidence``.

    Fits naive Bayes on deals sourced before ``test_from``. Without training data, prediction and confidence are null.
    """
    df = standardize(deals, rules.aliases, ["industry", "focus_area"])
    df, is_allowed = rules.allowed.contains(df, {"focus_area": F.col("focus_area")})
    known_area = F.when(is_allowed["focus_area"], F.col("focus_area")).alias(
        "known_focus_area"
    )
    industry_token = F.array(F.concat(F.lit("industry:"), null_to_empty("industry")))
    tokens = F.concat(
        _tokenize("company_name"), _tokenize("notes"), industry_token
    ).alias("words")
    df = spill(
        df.select(
            "row_id",
            split_by_sourcing_date(is_allowed["focus_area"], test_from),
            known_area,
            tokens,
        )
    )
    classes = _get_class_labels(df)
    if classes:
        hashing_tf = HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=WORD_BUCKETS,
            binary=True,
        )
        hashed = hashing_tf.transform(df)
        label = F.array_position(F.lit(classes), F.col("known_focus_area")) - 1.0
        df = (
            NaiveBayes(smoothing=0.3)
            .fit(hashed.filter(in_split(TRAIN)).withColumn("label", label))
            .transform(hashed)
        )
        predicted = F.get(F.lit(classes), F.col("prediction").cast("int"))
        confidence = F.least(F.array_max(vector_to_array("probability")), F.lit(1.0))
    else:
        predicted = F.lit(None).cast("string")
        confidence = F.lit(None).cast("double")
    return df.select(
        "row_id",
        "split",
        "known_focus_area",
        predicted.alias("predicted_focus_area"),
        confidence.alias("confidence"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy on the test split."""
    correct = F.count_if(F.col("predicted_focus_area") == F.col("known_focus_area"))
    total = F.count("*")
    return predictions.filter(in_split(TEST)).agg(
        total.alias("test_rows"), F.try_divide(correct, total).alias("accuracy")
    )


def _get_class_labels(df: DataFrame) -> list[str]:
    """Collect the sorted training labels. Their count is bounded by the allowed values, not the table size."""
    label_rows = (
        df.filter(in_split(TRAIN)).select("known_focus_area").distinct().collect()
    )
    return sorted(label for (label,) in label_rows)


def _tokenize(column: str) -> Column:
    return F.regexp_extract_all(F.lower(null_to_empty(column)), F.lit(r"\p{L}+"), 0)
