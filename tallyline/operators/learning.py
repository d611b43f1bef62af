"""Models fitted with MLlib and applied as plain column expressions."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    exp,
    lit,
)

from tallyline.sources.scratch import cached


def fit_linear(df: DataFrame, features: Sequence[Column], label: Column) -> Column:
    """Fit a linear regression without intercept and return its prediction; 0 if there are no nonzero labels."""
    with cached(_to_training_data(df, features, label)) as train_df:
        min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
        if not min_label and not max_label:
            return lit(0.0)
        # Light L2 regularization handles collinear features. MLlib rejects it when the label is constant.
        reg_param = 1e-3 if max_label - min_label > 1e-6 * abs(max_label) else 0.0
        model = LinearRegression(
            solver="normal", fitIntercept=False, regParam=reg_param
        ).fit(train_df)
    return _weighted_sum(features, model.coefficients.toArray())


def fit_logistic(df: DataFrame, features: Sequence[Column], label: Column) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true.

    Falls back to the smoothed base rate if the label is constant.
    """
    with cached(_to_training_data(df, features, label)) as train_df:
        num_rows, num_positive = train_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if num_positive in (0, num_rows):
            return lit((num_positive + 1) / (num_rows + 2))
        model = LogisticRegression(regParam=1 / num_rows, maxIter=30, tol=1e-4).fit(
            train_df
        )
    return 1 / (
        1
        + exp(-_weighted_sum(features, model.coefficients.toArray()) - model.intercept)
    )


def fit_kmeans(
    points: DataFrame, features: Sequence[Column], k: int, restarts: int = 3
) -> Column:
    """Fit k-means and return the 0-based index of the nearest centroid, with centroids in ascending order.

    There are fewer than ``k`` clusters only if there are fewer distinct points. Each restart runs
    to convergence, and the lowest-cost model with no empty clusters is selected.
    """
    k = points.select(*features).distinct().limit(k).count()
    if k < 2:
        return lit(0)
    with cached(points.select(_feature_vector(features))) as train_df:
        models = fit_with_restarts(
            KMeans(k=k, initSteps=k, maxIter=300, tol=1e-6), train_df, restarts
        )
        models.sort(key=lambda model: model.summary.trainingCost)
        best_model = next(
            (model for model in models if all(model.summary.clusterSizes)), models[0]
        )
    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    distances = array(
        *(
            sum((x - c) * (x - c) for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def fit_with_restarts(
    estimator: Estimator, train_df: DataFrame, restarts: int
) -> list[Model]:
    """Fit one model per random seed in parallel, for estimators that can converge to a poor local optimum."""
    seeded = (estimator.copy({estimator.seed: seed}) for seed in range(restarts))
    with ThreadPoolExecutor(restarts) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(train_df.sparkSession)(est.fit), train_df
            )
            for est in seeded
        ]
    return [future.result() for future in futures]


def _feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(
        array(*(feature.cast("double") for feature in features))
    ).alias("features")


def _to_training_data(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    return df.select(_feature_vector(features), label.cast("double").alias("label"))


def _weighted_sum(features: Sequence[Column], weights: Sequence[float]) -> Column:
    return sum(
        feature.cast("double") * float(weight)
        for feature, weight in zip(features, weights)
    )
