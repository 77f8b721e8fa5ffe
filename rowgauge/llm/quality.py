"""A quality classifier trained without negative examples, using positive-unlabelled learning (Kiryo et al., 2017).

Unlabelled web text is a mixture of a fraction ``prior`` of positive (good) text and a negative remainder. The loss on
negatives is therefore the loss on the unlabelled text minus ``prior`` times that on the positives. Training minimises
this unbiased risk and clamps the difference at zero, since only overfitting could make it negative.

Every distinct unlabelled text contributes to the risk. An initial fit provides a warm start; each corpus shard then
runs gradient descent independently, and the shard weights are averaged (Zinkevich et al., 2010).
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, cycle, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rowgauge.llm.documents import text_bytes
from rowgauge.llm.sampling import bounded_sample
from rowgauge.llm.text_features import (
    NUM_FEATURES,
    PROFILE_TYPE,
    WORD_BUCKETS,
    FeatureMatrix,
    TextProfile,
    compute_text_profile,
    estimate_style_baseline,
)
from rowgauge.scale.joins import get_shuffle_partitions

ACCEPT_THRESHOLD = 0.5

_BATCH = 512
_STEPS = 500
_STEP_SIZE = 1.0
_MOMENTUM = 0.9
# Some of the thousands of word features correlate with the label by chance, so they get stronger weight decay.
_WORD_DECAY, _STYLE_DECAY = 0.5, 0.05
_SCORE_BINS = 1000
_SHARD_EPOCHS = 8
# Shard weights are emitted as fixed-point integers in this unit, so their sum is independent of order.
_WEIGHT_UNIT = 2.0**-20

Scorer = Callable[[Sequence[TextProfile]], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A linear model over word features and the deviation of style features from the baseline ``centre``."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def from_json(cls, text: str) -> QualityModel:
        """Deserialise a model written by :meth:`to_json`."""
        fields = json.loads(text)
        return cls(
            prior=fields.pop("prior"),
            **{name: np.array(values) for name, values in fields.items()},
        )

    def to_json(self) -> str:
        """Serialise the model to JSON so that later crawls can be scored consistently."""
        return json.dumps(vars(self), default=np.ndarray.tolist)

    def score(self) -> Column:
        """Return the probability that ``text`` is good, based only on its full content. Blank text scores 0."""
        return _score_column(self.scores_of)

    def scores_of(self, profiles: Sequence[TextProfile]) -> np.ndarray:
        """Score precomputed text profiles."""
        margins = FeatureMatrix(profiles, self.centre, self.spread).times(self.weights)
        return _sigmoid(margins) * [profile.words > 0 for profile in profiles]

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the columns ``score`` and ``predicted`` (1 if the score is at least 0.5).

        Null text is treated as blank. Rows are scored independently, and empty input returns an empty DataFrame.
        """
        return docs.withColumn("score", self.score()).withColumn(
            "predicted", (F.col("score") >= ACCEPT_THRESHOLD).cast("int")
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that :meth:`classify` predicts to be good, leaving their columns unchanged."""
        return docs.where(self.score() >= ACCEPT_THRESHOLD)


def fit_quality_model(
    positive_df: DataFrame,
    unlabelled_df: DataFrame,
    *,
    prior: float | None = None,
    sample_size: int = 10_000,
    shard_texts: int = 4096,
) -> QualityModel:
    """Fit a model on the ``text`` of known good documents and an unlabelled corpus; other columns are ignored.

    Uses a deterministic sample of at most ``sample_size`` distinct positive texts. The initial fit samples unlabelled
    texts with the same limit, and training then continues on all of them, in shards of about ``shard_texts``.
    If ``prior``, the fraction of good text, is omitted, it is also estimated from the full corpus. The model does not
    depend on input partitioning.

    Long texts are not truncated, null and blank texts are ignored, and duplicates count once. If either table has
    fewer than two texts, returns a fallback model that accepts every text containing words.
    """
    positives = _sample_profiles(positive_df, sample_size)
    if not (
        initial_model := _fit_initial_model(
            positives, unlabelled_df, prior, sample_size
        )
    ):
        return QualityModel(
            *estimate_style_baseline([compute_text_profile(b"")]),
            np.zeros(NUM_FEATURES),
            1.0,
        )
    return replace(
        initial_model,
        weights=_average_shard_weights(
            initial_model,
            _build_minibatches(positives, initial_model),
            unlabelled_df,
            shard_texts,
        ),
    )


def minimise_risk(
    positives: Sequence[TextProfile], unlabelled: Sequence[TextProfile], prior: float
) -> QualityModel:
    """Fit a model by minimising the non-negative risk on in-memory profiles.

    The loss saturates far from the decision boundary, so a skewed prior would leave the model stuck predicting all
    positives. The prior is therefore annealed from 0.5 to its target during the first half of the steps.
    """
    untrained_model = QualityModel(
        *estimate_style_baseline(positives, unlabelled), np.zeros(NUM_FEATURES), prior
    )
    priors = np.interp(np.arange(_STEPS) / _STEPS, [0.1, 0.5], [0.5, prior])
    weights = _run_gradient_descent(
        untrained_model.weights,
        _build_minibatches(positives, untrained_model),
        _build_minibatches(unlabelled, untrained_model),
        priors,
    )
    return replace(untrained_model, weights=weights)


def compute_risk_and_gradient(
    weights: np.ndarray,
    positives: FeatureMatrix,
    unlabelled: FeatureMatrix,
    prior: float,
) -> tuple[float, np.ndarray]:
    """Return the non-negative risk under the sigmoid loss, and its gradient."""
    positive_scores = _sigmoid(positives.times(weights))
    unlabelled_scores = _sigmoid(unlabelled.times(weights))
    positive_score_gradient = prior * positives.mean(
        positive_scores * (1 - positive_scores)
    )
    positive_risk = prior * (1 - positive_scores.mean())
    negative_risk = unlabelled_scores.mean() - prior * positive_scores.mean()
    if negative_risk <= 0:
        return positive_risk, -positive_score_gradient
    return (
        positive_risk + negative_risk,
        unlabelled.mean(unlabelled_scores * (1 - unlabelled_scores))
        - 2 * positive_score_gradient,
    )


def estimate_best_bin_prior(
    positive_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> float:
    """Estimate the class prior from histograms of positive and unlabelled texts by ascending score (Garg et al., 2021).

    Above some score threshold all texts are positive, so the ratio of the two tail fractions equals the prior.
    Uses the threshold whose ratio has the lowest upper confidence bound.
    """
    positive_tail, unlabelled_tail = (
        counts[::-1].cumsum() / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    )
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * counts.sum()))
        for counts in (positive_counts, unlabelled_counts)
    )
    best_bin = np.argmax(positive_tail / (unlabelled_tail + error_bound))
    return min(float(unlabelled_tail[best_bin] / positive_tail[best_bin]), 1.0)


def _fit_initial_model(
    positives: Sequence[TextProfile],
    docs: DataFrame,
    prior: float | None,
    sample_size: int,
) -> QualityModel | None:
    unlabelled = _sample_profiles(docs, sample_size)
    if min(len(positives), len(unlabelled)) < 2:
        return None
    if prior is None:
        scorer = _build_cross_fitted_scorer(positives, unlabelled)
        positive_counts = sum(
            _score_histogram(scorer(batch)) for batch in batched(positives, _BATCH)
        )
        prior = estimate_best_bin_prior(
            positive_counts, _corpus_score_histogram(docs, _score_column(scorer))
        )
    return minimise_risk(positives, unlabelled, prior)


def _average_shard_weights(
    initial_model: QualityModel,
    positive_batches: list[FeatureMatrix],
    docs: DataFrame,
    shard_texts: int,
) -> np.ndarray:
    """Train on each shard of the deduplicated corpus and average the resulting weights, weighted by shard size."""

    def train_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"], batch["hash"], batch["profile"])
        )
        num_texts = 0
        weighted_sum = np.zeros(NUM_FEATURES, np.int64)
        for _, shard in groupby(rows, lambda row: row[0]):
            profiles = [
                _as_profile(next(duplicates)[2])
                for _, duplicates in groupby(shard, lambda row: row[1])
            ]
            unlabelled_batches = _build_minibatches(profiles, initial_model)
            priors = np.full(
                max(_SHARD_EPOCHS * len(unlabelled_batches), len(positive_batches)),
                initial_model.prior,
            )
            weights = _run_gradient_descent(
                initial_model.weights, positive_batches, unlabelled_batches, priors
            )
            num_texts = num_texts + len(profiles)
            weighted_sum = weighted_sum + np.rint(
                weights * len(profiles) / _WEIGHT_UNIT
            ).astype(np.int64)
        if num_texts:
            yield pa.record_batch(
                {
                    "feature": np.arange(NUM_FEATURES),
                    "total": weighted_sum,
                    "texts": np.full(NUM_FEATURES, num_texts),
                }
            )

    hashed_df = docs.select(
        F.xxhash64("text").alias("hash"), text_bytes().alias("text")
    )
    profiles_df = hashed_df.mapInArrow(
        _distinct_profiles,
        f"hash long, profile {from_arrow_type(PROFILE_TYPE).simpleString()}",
    )
    num_shards = math.ceil(docs.count() / shard_texts)
    sharded_df = profiles_df.withColumn(
        "shard", F.pmod("hash", F.lit(num_shards)).cast("int")
    )
    num_partitions = min(num_shards, get_shuffle_partitions(docs.sparkSession))
    sorted_df = sharded_df.repartitionById(
        num_partitions, "shard"
    ).sortWithinPartitions("shard", "hash")
    sums_by_feature = sorted_df.mapInArrow(
        train_shards, "feature long, total long, texts long"
    ).groupBy("feature")
    mean_weights_df = sums_by_feature.agg(
        (F.sum("total") * _WEIGHT_UNIT / F.sum("texts")).alias("weight")
    )
    return mean_weights_df.toArrow().sort_by("feature")["weight"].to_numpy()


def _run_gradient_descent(
    weights: np.ndarray,
    positive_batches: list[FeatureMatrix],
    unlabelled_batches: list[FeatureMatrix],
    priors: np.ndarray,
) -> np.ndarray:
    """Run minibatch gradient descent with momentum and a decaying step size, one step per entry of ``priors``."""
    decay = np.where(
        np.arange(NUM_FEATURES) < WORD_BUCKETS, _WORD_DECAY, _STYLE_DECAY
    ) / sum(map(len, positive_batches))
    velocity = np.zeros(NUM_FEATURES)
    for step, (positives, unlabelled, prior) in enumerate(
        zip(cycle(positive_batches), cycle(unlabelled_batches), priors)
    ):
        velocity = (
            _MOMENTUM * velocity
            - decay * weights
            - compute_risk_and_gradient(weights, positives, unlabelled, prior)[1]
        )
        weights = weights + _STEP_SIZE * (1 - step / len(priors)) * velocity
    return weights


def _build_minibatches(
    profiles: Sequence[TextProfile], model: QualityModel
) -> list[FeatureMatrix]:
    num_batches = math.ceil(len(profiles) / _BATCH)
    return [
        FeatureMatrix(profiles[start::num_batches], model.centre, model.spread)
        for start in range(num_batches)
    ]


def _distinct_profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield profiles of the texts that contain words, deduplicated by hash within the partition."""
    seen = set()
    for batch in batches:
        new_texts = {
            key: text
            for key, text in zip(batch["hash"].to_pylist(), batch["text"])
            if key not in seen
        }
        seen.update(new_texts)
        for keys in batched(new_texts, _BATCH):
            profiles_by_hash = {
                key: profile
                for key in keys
                if (profile := compute_text_profile(new_texts[key].as_py())).words
            }
            hashes = pa.array(list(profiles_by_hash), pa.int64())
            profiles = pa.array(list(profiles_by_hash.values()), PROFILE_TYPE)
            yield pa.record_batch({"hash": hashes, "profile": profiles})


def _as_profile(row: pa.StructScalar) -> TextProfile:
    return TextProfile(
        row[0].as_py(),
        *(np.asarray(row[name].values) for name in TextProfile._fields[1:]),
    )


def _build_cross_fitted_scorer(
    positives: Sequence[TextProfile], unlabelled: Sequence[TextProfile]
) -> Scorer:
    """Build a two-fold scorer that scores each text with the model trained on the other fold.

    Estimating the true prior only requires a ranking of the texts, which a model trained with any prior provides.
    """

    def get_fold(profile: TextProfile) -> int:
        return profile.buckets.sum() % 2

    def exclude_fold(fold: int, sample: Sequence[TextProfile]) -> Sequence[TextProfile]:
        return [profile for profile in sample if get_fold(profile) != fold] or sample

    models = [
        minimise_risk(
            exclude_fold(fold, positives), exclude_fold(fold, unlabelled), 0.5
        )
        for fold in (0, 1)
    ]
    return lambda profiles: np.choose(
        list(map(get_fold, profiles)), [model.scores_of(profiles) for model in models]
    )


def _score_column(scorer: Scorer) -> Column:
    def score_texts(texts: pa.Array) -> pa.Array:
        profiles = (compute_text_profile(text.as_py()) for text in texts)
        return pa.array(
            np.concatenate([scorer(batch) for batch in batched(profiles, _BATCH)])
        )

    return F.arrow_udf(score_texts, "double")(text_bytes())


def _sample_profiles(docs: DataFrame, sample_size: int) -> list[TextProfile]:
    def compute_profiles(texts: pa.Array) -> pa.Array:
        return pa.array(
            (compute_text_profile(text.as_py()) for text in texts), PROFILE_TYPE
        )

    profile_col = F.arrow_udf(compute_profiles, from_arrow_type(PROFILE_TYPE))(
        text_bytes()
    )
    rows = bounded_sample(
        docs, profile_col, F.xxhash64("text"), sample_size, docs.count()
    )
    return [profile for profile in map(_as_profile, rows) if profile.words]


def _score_histogram(scores: np.ndarray) -> np.ndarray:
    return np.bincount((scores * _SCORE_BINS).astype(int), minlength=_SCORE_BINS + 1)


def _corpus_score_histogram(docs: DataFrame, score_col: Column) -> np.ndarray:
    non_blank_df = docs.where(F.col("text").rlike(r"\S"))
    scored_df = non_blank_df.select(
        F.xxhash64("text"), F.floor(score_col * _SCORE_BINS).alias("bin")
    )
    bins, counts = zip(*scored_df.distinct().groupBy("bin").count().collect())
    return np.bincount(bins, counts, minlength=_SCORE_BINS + 1)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
