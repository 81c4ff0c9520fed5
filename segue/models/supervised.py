"""Supervised learning of signal weights and reranking from held-out tracks."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segue.plans.experiments import prepare
from segue.plans.recommender import Recommender
from segue.workspace import materialize

INTERCEPT = "intercept"
_MAX_LOG_ODDS = 30.0


def build_training_examples(
    recommender: Recommender, queries: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Build ``(pid, pos, track_uri, label)`` examples from the recommendations, with one feature per signal.

    Each feature is the signal's weight divided by its maximum within the list, or 0 if the signal is missing.
    The label is null for queries without ground truth.
    """
    candidates, ground_truth = prepare(recommender, queries, holdout)
    features = (
        f"coalesce(try_divide(double({signal}), max(double({signal})) OVER (PARTITION BY pid)), 0d) AS {signal}"
        for signal in recommender.settings.divisors
    )
    return materialize(
        ground_truth.label(
            recommender.best(candidates).selectExpr(
                "pid", "pos", "track_uri", *features
            )
        )
    )


def fit_logistic(
    examples: DataFrame, features: Sequence[str], l2_penalty: float = 1e-4
) -> dict[str, float]:
    """Fit a logistic regression and return its intercept and coefficients.

    Minimizes mean log loss plus ``l2_penalty`` times the sum of squared coefficients. Returns an empty dict
    unless both classes are present.
    """
    labeled = examples.filter("label IS NOT NULL")
    if not labeled.selectExpr("min(label) < max(label)").first()[0]:
        return {}
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labeled)
    model = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=1e-6, maxIter=200
    ).fit(assembled)
    return {
        INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients.toArray().tolist())),
    }


def fit_signal_coefficients(examples: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Return ``(feature, coefficient)`` rows measuring how each signal predicts a recommended track's relevance."""
    coefficients = fit_logistic(examples, signals)
    coefficient_map = F.create_map(
        *(F.lit(x) for pair in coefficients.items() for x in pair)
    ).cast("map<string, double>")
    return examples.sparkSession.range(1, numPartitions=1).select(
        F.explode(coefficient_map).alias("feature", "coefficient")
    )


def rerank(examples: DataFrame, signals: Sequence[str]) -> DataFrame:
    """``(pid, track_uri, pos, probability)``: each list in the order of the learned chance of a hit.

    Even pids are scored by a model trained on odd ones and the reverse, so a query's own labels never affect
    its list. A half with nothing to learn from leaves the other half's order as it was.
    """
    features = {"log_place": F.log("pos")}
    for signal in signals:
        features[f"{signal}_root"] = F.sqrt(signal)
        features[f"{signal}_in_list"] = F.max(signal).over(Window.partitionBy("pid"))
    featurized = materialize(
        examples.withColumns({**features, "half": F.pmod("pid", 2)})
    )

    fold_log_odds = []
    for fold in (0, 1):
        coefficients = fit_logistic(
            featurized.filter(F.col("half") != fold), list(features)
        )
        coefficients = coefficients or {INTERCEPT: -1.0, "log_place": -0.5}
        terms = (
            F.col(name) * coefficient
            for name, coefficient in coefficients.items()
            if name != INTERCEPT
        )
        fold_log_odds.append(sum(terms, F.lit(coefficients[INTERCEPT])))
    log_odds = F.when(F.col("half") == 0, fold_log_odds[0]).otherwise(fold_log_odds[1])
    clipped_log_odds = F.greatest(
        F.lit(-_MAX_LOG_ODDS), F.least(F.lit(_MAX_LOG_ODDS), log_odds)
    )
    rank = F.row_number().over(
        Window.partitionBy("pid").orderBy(F.desc("probability"), "track_uri")
    )
    scored = featurized.select(
        "pid", "track_uri", (1 / (1 + F.exp(-clipped_log_odds))).alias("probability")
    )
    return scored.select("pid", "track_uri", rank.alias("pos"), "probability")
