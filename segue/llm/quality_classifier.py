"""Text quality classifier trained with positive-unlabeled (PU) learning, which needs no negative examples.

1. Fit a logistic regression that separates trusted (positive) text from unlabeled text.
2. Estimate the *class prior*, the fraction of good text in the corpus. Assuming all top-scoring text is good, compare
   the fraction of each set that scores that high (best-bin estimation; Garg et al., 2021). This uses all documents.
3. Fit the classifier by minimizing the non-negative unbiased risk for that prior (Kiryo et al., 2017).

Training uses a bounded sample of feature rows. Scoring is a map-only operation that depends only on the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.llm.arrays import from_list_array, matrix_to_list_array
from segue.llm.fitting import minimize_adam, sigmoid, fit_standardizer, with_bias
from segue.llm.frames import document_key, hash_sample, text_udf, sanitize_text
from segue.llm.spans import split_words
from segue.llm.storable import Storable
from segue.llm.text_statistics import PassageStats
from segue.operators.joins import sized_join
from segue.workspace import materialize_with_metrics

DEFAULT_THRESHOLD = 0.3

_SCORE_BINS = 1000
_STEPS, _RATE = 500, 0.1


@dataclass(frozen=True)
class QualityModel(Storable):
    """Linear quality model with feature weights (bias last) and the estimated fraction of good documents."""

    weights: tuple[float, ...]
    prior: float

    def score(self, text: Column) -> Column:
        """Return a score from 0 to 1 indicating how likely the text is to be good."""
        return text_udf(
            lambda texts: pa.array(
                sigmoid(with_bias(_extract_features(texts)) @ self.weights)
            ),
            "double",
        )(text)


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, sample_rows: int = 50_000
) -> QualityModel:
    """Fit a model using ``docs`` as unlabeled examples and those whose ``doc_id`` is in ``trusted`` as positives.

    Weights are fitted on at most ``sample_rows`` rows from each set. Duplicate and unmatched ids in ``trusted`` are
    ignored. If there are no trusted documents, the model scores every text 0.5.
    """
    features_udf = text_udf(
        lambda texts: matrix_to_list_array(_extract_features(texts)), "array<double>"
    )
    examples = docs.select(
        "doc_id",
        F.xxhash64(document_key()).alias("draw"),
        features_udf(sanitize_text()).alias("features"),
    )
    labels = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    examples, counts = materialize_with_metrics(
        sized_join(examples, labels, "doc_id", "left"),
        all=F.count("*"),
        good=F.count("trusted"),
    )
    if not counts["good"]:
        return QualityModel((0.0,) * (PassageStats.N_FEATURES + 1), 0.5)

    positive = _sample_features(examples.filter("trusted"), counts["good"], sample_rows)
    unlabeled = _sample_features(examples, counts["all"], sample_rows)
    standardizer = fit_standardizer(unlabeled)
    positive = with_bias(positive) @ standardizer
    unlabeled = with_bias(unlabeled) @ standardizer
    logistic_weights = _fit_balanced_logistic(positive, unlabeled)
    prior = _estimate_prior(examples, standardizer @ logistic_weights)
    return QualityModel(
        tuple(
            (
                standardizer
                @ _fit_classifier(positive, unlabeled, prior, logistic_weights)
            ).tolist()
        ),
        prior,
    )


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0). Null texts are scored as empty strings."""
    scored = docs.withColumn("score", model.score(sanitize_text()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`classify_quality` predicts to be good, with their original columns."""
    return docs.filter(model.score(sanitize_text()) >= threshold)


def _extract_features(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    return PassageStats(words, words.hashes(), words.offsets).features()


def _sample_features(
    examples: DataFrame, total_rows: int, sample_rows: int
) -> np.ndarray:
    sample = (
        hash_sample(examples, F.col("draw"), (2 * sample_rows + 100) / total_rows)
        .orderBy("draw")
        .limit(sample_rows)
    )
    return from_list_array(sample.toArrow()["features"].combine_chunks())[0].reshape(
        -1, PassageStats.N_FEATURES
    )


def _fit_balanced_logistic(positive: np.ndarray, unlabeled: np.ndarray) -> np.ndarray:
    """Fit a logistic regression of positive versus unlabeled examples with balanced class weights."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_errors = sigmoid(-(positive @ weights))
        unlabeled_errors = sigmoid(unlabeled @ weights)
        return unlabeled_errors @ unlabeled / len(unlabeled) + (
            weights - positive_errors @ positive
        ) / len(positive)

    return minimize_adam(gradient, np.zeros(positive.shape[1]), _STEPS, _RATE)


def _estimate_prior(examples: DataFrame, weights: np.ndarray) -> float:
    """Estimate the class prior using best-bin estimation.

    The estimate is the fraction of all rows above a score threshold divided by the fraction of trusted rows above it,
    at the threshold that minimizes the ratio's upper confidence bound.
    """
    logit = sum(
        (
            F.col("features")[i] * weight
            for i, weight in enumerate(weights[:-1].tolist())
        ),
        float(weights[-1]),
    )
    score_bin = F.floor((1 + F.tanh(logit / 2)) * _SCORE_BINS / 2).alias("bin")
    bins = examples.groupBy(score_bin).agg(F.count("*"), F.count("trusted")).collect()
    _, cum_total, cum_positive = np.cumsum(sorted(bins, reverse=True), axis=0).T
    n_total = cum_total[-1]
    n_positive = cum_positive[-1]
    total_fraction = cum_total[cum_positive > 0] / n_total
    positive_fraction = cum_positive[cum_positive > 0] / n_positive
    margin = np.sqrt(2 / n_total) + np.sqrt(2 / n_positive)
    best_bin = np.argmin((total_fraction + margin) / positive_fraction)
    return float(min(total_fraction[best_bin] / positive_fraction[best_bin], 1))


def _fit_classifier(
    positive: np.ndarray,
    unlabeled: np.ndarray,
    prior: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimize ``prior * P(rejected) + max(0, U(accepted) - prior * P(accepted))`` under the sigmoid loss.

    The second term is the risk on the negative class. An estimate below zero indicates overfitting, in which case the
    update performs gradient ascent on that estimate instead.
    """

    def mean_score_and_grad(
        features: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = sigmoid(features @ weights)
        return scores.mean(), (scores * (1 - scores)) @ features / len(features)

    def gradient(weights: np.ndarray) -> np.ndarray:
        (p_score, p_grad), (u_score, u_grad) = mean_score_and_grad(
            positive, weights
        ), mean_score_and_grad(unlabeled, weights)
        negative_risk = u_score - prior * p_score
        negative_grad = u_grad - prior * p_grad
        l2_grad = 0.1 * np.append(weights[:-1], 0) / len(positive)
        return l2_grad + (
            negative_grad - prior * p_grad if negative_risk >= 0 else -negative_grad
        )

    return minimize_adam(gradient, initial_weights, _STEPS, _RATE)
