"""Predict an outcome from respondents' other answers using Spark ML ridge models.

The input has an ``outcome`` column (null where unknown) and a boolean ``is_test`` column. Models are trained
only on non-test rows with a known outcome. Predictors are categorical, with null as its own category.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavepool.runtime import checkpoint, checkpoint_with_aggregates

# Codes are hashed into this many features, so invalid and unseen codes need no special handling.
N_FEATURES = 1 << 14
# Regularization strength as an equivalent number of rows, so its influence shrinks as the data grows.
PRIOR_ROWS = 20.0
# Training runs until the loss or gradient converges to this tolerance, with no practical iteration limit.
TOLERANCE = 1e-4
_UNLIMITED_ITERATIONS = 2**31 - 1
# Predicted probabilities are rounded to this many decimals before being ranked for evaluation.
RANK_DECIMALS = 5


def predict_probability(df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Add a ``prediction`` column with the probability that the binary outcome is 1."""

    def sigmoid(score: Column) -> Column:
        return 1 / (1 + F.exp(-score))

    return _fit_and_predict(df, predictors, LogisticRegression(), sigmoid, 0.5)


def predict_number(
    df: DataFrame, predictors: Sequence[str], bounds: tuple[float, float]
) -> DataFrame:
    """Add a ``prediction`` column with the expected outcome, clipped to ``bounds``."""

    def clip(score: Column) -> Column:
        return F.least(F.greatest(score, F.lit(bounds[0])), F.lit(bounds[1]))

    estimator = LinearRegression(solver="l-bfgs")
    return _fit_and_predict(df, predictors, estimator, clip, sum(bounds) / 2)


def _fit_and_predict(
    df: DataFrame,
    predictors: Sequence[str],
    estimator: LinearRegression | LogisticRegression,
    score_to_prediction: Callable[[Column], Column],
    default_prediction: float,
) -> DataFrame:
    """Fit on the deduplicated training rows, weighted by count, and score every row.

    Predictors are categorical, so the number of distinct rows scanned per iteration plateaus as the
    input grows. Scoring sums the coefficients directly and needs no feature vectors.
    """
    df = checkpoint(df)
    codes = F.array(*(F.xxhash64(F.lit(name), name) for name in predictors))
    train_df = df.filter(~F.col("is_test") & F.col("outcome").isNotNull())
    weighted_df, (n, min_outcome, max_outcome) = checkpoint_with_aggregates(
        train_df.groupBy("outcome", *predictors).count(),
        F.sum("count"),
        F.min("outcome"),
        F.max("outcome"),
    )
    if min_outcome == max_outcome:
        return df.withColumns(
            {"prediction": F.lit(min_outcome if n else default_prediction)}
            | _build_convergence_columns([0.0])
        )
    hasher = HashingTF(numFeatures=N_FEATURES, inputCol="codes", outputCol="features")
    estimator.setParams(
        labelCol="outcome",
        weightCol="count",
        maxIter=_UNLIMITED_ITERATIONS,
        tol=TOLERANCE,
    )
    estimator.setRegParam(PRIOR_ROWS / n)
    model = estimator.fit(hasher.transform(weighted_df.withColumn("codes", codes)))
    coefficients = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )

    def add_coefficient(score: Column, code: Column) -> Column:
        # Spark SQL's ``hash`` is the same Murmur3 hash that HashingTF uses to index a term.
        return score + coefficients[F.pmod(F.hash(code), F.lit(N_FEATURES))]

    score = F.aggregate(codes, F.lit(model.intercept), add_coefficient)
    return df.withColumns(
        {"prediction": score_to_prediction(score)}
        | _build_convergence_columns(model.summary.objectiveHistory)
    )


def _build_convergence_columns(losses: list[float]) -> dict[str, Column]:
    """Build ``n_passes`` and ``converged``, which is true if the last relative loss change is within tolerance."""
    last_loss_change = max(losses[-2:]) - min(losses[-2:])
    return {
        "n_passes": F.lit(len(losses) - 1),
        "converged": F.lit(last_loss_change <= TOLERANCE * losses[0]),
    }


def _aggregate_convergence_columns() -> list[Column]:
    return [F.first(name).alias(name) for name in ("n_passes", "converged")]


def evaluate_probabilities(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC and the predicted and observed positive rates on the test rows.

    Rows are first binned by rounded probability, which bounds the size of the ranking window.
    """
    bins = (
        scored.filter("is_test")
        .groupBy(
            F.round("prediction", RANK_DECIMALS).alias("step"), "n_passes", "converged"
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("outcome").alias("yes"),
            F.sum("prediction").alias("total"),
        )
    )
    n_negative = F.col("n") - F.col("yes")
    ranked = bins.withColumn(
        "beaten", F.sum(n_negative).over(Window.orderBy("step")) - n_negative / 2
    )
    return ranked.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_test"),
        F.try_divide(
            F.sum(F.col("yes") * F.col("beaten")), F.sum("yes") * F.sum(n_negative)
        ).alias("auc"),
        (F.sum("total") / F.sum("n")).alias("predicted_share"),
        (F.sum("yes") / F.sum("n")).alias("observed_share"),
        *_aggregate_convergence_columns(),
    )


def compute_prediction_error(scored: DataFrame) -> DataFrame:
    """Compute the test RMSE of the model and of a baseline that predicts the training mean."""
    test_outcome = F.when(F.col("is_test"), F.col("outcome"))
    bias = F.avg(test_outcome) - F.avg(F.when(~F.col("is_test"), F.col("outcome")))
    return scored.agg(
        F.count(test_outcome).alias("n_test"),
        F.sqrt(F.avg(F.pow(test_outcome - F.col("prediction"), 2))).alias("rmse"),
        F.hypot(F.stddev_pop(test_outcome), bias).alias("baseline_rmse"),
        *_aggregate_convergence_columns(),
    )
