"""Lightweight Spark ML models that tolerate dirty, missing and unseen values.

Features are hashed, so there is no vocabulary to collect: strings are categorical, numbers are used
as is, and nulls are ignored. Training rows with identical features are pre-aggregated into weighted rows,
so the data is read once and the optimizer iterates over the distinct combinations only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from claimstar.session import run_concurrently
from claimstar.storage.scratch import materialize_with_aggregate, new_scratch_location

HASHED_FEATURES = 1 << 14
MAX_ITERATIONS = 60
TOLERANCE = 1e-4

# L2 regularization strength, as an equivalent number of training rows. Keeps rare categories' coefficients near zero.
PRIOR_WEIGHT = 4.0

# A standard deviation below this is floating-point error from summing equal values, not real variation.
_MIN_SPREAD = 1e-9


def band(column: str, bin_edges: Sequence[float]) -> Column:
    """Bucketize a numeric column into a category: the number of ascending ``bin_edges`` at or below the value."""
    return F.expr(
        f"string({' + '.join(f'int({column} >= {edge})' for edge in bin_edges)})"
    )


def with_probability(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, is_training: Column
) -> DataFrame:
    """Add ``score``, the probability that boolean ``label_col`` is true, by logistic regression on the training rows.

    If the training rows do not contain both classes, every score is 0.5.
    """
    df, (label_count, min_label, max_label) = _prepare_labels(
        df, F.col(label_col), is_training
    )
    if min_label == max_label:
        return df.withColumn("score", F.lit(0.5))
    training = df.filter("label IS NOT NULL").groupBy(*feature_cols, "label").count()
    # A newly fitted model references its session, which is not always serializable. A reloaded model does not.
    model_path = new_scratch_location(df.sparkSession, "model")
    LogisticRegression(**_regression_params(label_count)).fit(
        _hash_features(training, feature_cols)
    ).save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(
        _hash_features(df, feature_cols)
    )
    return scored.withColumn("score", vector_to_array("probability")[1])


def with_estimate(
    df: DataFrame, feature_cols: Sequence[str], target: Column, is_training: Column
) -> DataFrame:
    """Add an ``estimate`` of ``target`` by ridge regression on the labelled training rows, or 0 if there are none.

    Estimates are clamped to the target range seen in training, even for rows with outlier features.
    """
    df, (label_count, min_label, max_label) = _prepare_labels(df, target, is_training)
    if min_label == max_label:
        return df.withColumn("estimate", F.lit(min_label or 0.0))
    grouped = df.filter("label IS NOT NULL").groupBy(*feature_cols)
    training = grouped.agg(F.avg("label").alias("label"), F.count("*").alias("count"))
    model = LinearRegression(solver="l-bfgs", **_regression_params(label_count)).fit(
        _hash_features(training, feature_cols)
    )
    clamped = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    return model.transform(_hash_features(df, feature_cols)).withColumn(
        "estimate", clamped
    )


def with_segments(
    df: DataFrame,
    feature_cols: Sequence[str],
    num_segments: int,
    seed: int,
    num_runs: int = 3,
) -> DataFrame:
    """Add ``segment`` by k-means on the standardised features, keeping the lowest-cost model of ``num_runs`` runs."""
    moments = ", ".join(f"avg({name}), stddev_pop({name})" for name in feature_cols)
    df, summary = materialize_with_aggregate(df, "points", F.expr(f"struct({moments})"))
    scaled = [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(feature_cols, summary[::2], summary[1::2])
        if (stddev or 0) > _MIN_SPREAD
    ]
    if not scaled:
        return df.withColumn("segment", F.lit(0))
    points = df.withColumn("features", array_to_vector(F.array(*scaled)))
    estimators = [
        KMeans(k=num_segments, seed=seed + run, maxIter=100, predictionCol="segment")
        for run in range(num_runs)
    ]
    models = run_concurrently(
        df.sparkSession, lambda estimator: estimator.fit(points), estimators
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )


def _prepare_labels(
    df: DataFrame, label: Column, is_training: Column
) -> tuple[DataFrame, Row]:
    """Return ``df`` with a ``label`` column, and the count, minimum and maximum of the labels."""
    # Label only the training rows, so held-out rows cannot leak into the model.
    labelled = df.withColumn("label", F.when(is_training, label.cast("double")))
    return materialize_with_aggregate(
        labelled, "examples", F.expr("struct(count(label), min(label), max(label))")
    )


def _hash_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def _regression_params(num_training_rows: int) -> dict:
    return {
        "weightCol": "count",
        "regParam": PRIOR_WEIGHT / num_training_rows,
        "standardization": False,
        "maxIter": MAX_ITERATIONS,
        "tol": TOLERANCE,
    }
