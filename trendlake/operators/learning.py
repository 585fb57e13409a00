"""Fitting, saving and applying MLlib models."""

import logging
from datetime import datetime

from pyspark.ml import Predictor
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.prices import candle_range, all_positive, turnover
from trendlake.operators.candles import filter_traded_series
from trendlake.session import materialize
from trendlake.settings import Strategy

log = logging.getLogger(__name__)

SEGMENT_FEATURES = ("log_turnover", "log_range")
SEGMENT_MODEL_SCHEMA = "segment int, centre array<double>, scale array<double>"


def probabilities(
    examples: DataFrame,
    label_col: str,
    train_until: datetime,
    model_dir: str,
    penalty: float = 0.0,
) -> DataFrame:
    """Fit a logistic regression on examples settled before ``train_until`` and add a ``probability`` to later ones.

    If the training set is empty, every probability is 0.5.
    """
    # This solver uses Newton steps, so it converges in fewer passes and more precisely than a quasi-Newton solver.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=penalty, predictionCol="probability"
    )
    return _fit_and_score(
        estimator, examples, label_col, train_until, model_dir, untrained=0.5
    )


def fit_and_forecast(
    examples: DataFrame, label_col: str, train_until: datetime, model_dir: str
) -> DataFrame:
    """Fit a linear regression on examples settled before ``train_until`` and add a ``forecast`` to later ones.

    If the training set is empty, the forecast is null.
    """
    estimator = LinearRegression(solver="normal", predictionCol="forecast")
    return _fit_and_score(
        estimator, examples, label_col, train_until, model_dir, untrained=None
    )


def _fit_and_score(
    estimator: Predictor,
    examples: DataFrame,
    label_col: str,
    train_until: datetime,
    model_dir: str,
    untrained: float | None,
) -> DataFrame:
    """Fit and save a model, then reload it from ``model_dir`` and score the holdout examples."""
    examples = materialize(examples).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    train_df = examples.filter(F.col("settled_at") < train_until).withColumn(
        "label", F.col(label_col).cast("double")
    )
    holdout_df = examples.filter(F.col("known_at") >= train_until).drop(
        "known_at", "settled_at"
    )
    if train_df.isEmpty():
        log.warning(
            "no example was settled before %s, so no model is fitted", train_until
        )
        return holdout_df.withColumn(
            estimator.getPredictionCol(), F.lit(untrained).cast("double")
        ).drop("features")
    model = estimator.fit(train_df)
    model.save(model_dir)
    log.info("saved the model to %s", model_dir)
    return type(model).load(model_dir).transform(holdout_df).drop("features")


def build_market_profiles(candles: DataFrame, strategy: Strategy) -> DataFrame:
    """Return the log of mean turnover and of mean range for each quote with at least ``medium_rows`` valid candles."""
    return (
        filter_traded_series(candles, strategy)
        .filter(
            all_positive("low", "average", "volume") & (F.col("high") > F.col("low"))
        )
        .groupBy("quote")
        .agg(
            F.log(F.avg(turnover())).alias("log_turnover"),
            F.log(F.avg(candle_range())).alias("log_range"),
            F.count("*").alias("n_candles"),
        )
        .filter(F.col("n_candles") >= strategy.medium_rows)
        .drop("n_candles")
    )


def fit_segments(
    profiles: DataFrame, num_segments: int, restarts: int = 3
) -> DataFrame:
    """Fit k-means ``restarts`` times and return the best fit's ``centre`` and unit-variance ``scale`` per segment."""
    spark = profiles.sparkSession
    stddev_exprs = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        for name in SEGMENT_FEATURES
    )
    count, *stddevs = profiles.agg(F.count("*"), *stddev_exprs).first()
    if not count:
        return spark.createDataFrame([], SEGMENT_MODEL_SCHEMA)
    scale = [1 / stddev if stddev else 0.0 for stddev in stddevs]
    centroids = [[0.0] * len(scale)]
    if any(scale):
        features_df = profiles.select(
            array_to_vector(F.array(*_scale_features(scale))).alias("features")
        )
        models = (
            KMeans(k=num_segments, seed=seed, maxIter=100).fit(features_df)
            for seed in range(restarts)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    return spark.range(1).select(
        F.posexplode(F.lit(centroids)).alias("segment", "centre"),
        F.lit(scale).alias("scale"),
    )


def assign_segments(profiles: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add the ``segment`` with the nearest centroid. ``model_df`` has one row per segment."""
    distances = []
    for segment, centroid, scale in model_df.collect():
        squared_distance = sum(
            (feature - coord) ** 2
            for feature, coord in zip(_scale_features(scale), centroid)
        )
        distances.append(F.struct(squared_distance, F.lit(segment).alias("segment")))
    return profiles.withColumn(
        "segment",
        F.array_min(F.array(*distances))["segment"] if distances else F.lit(0),
    )


def _scale_features(scale: list[float]) -> list[Column]:
    return [F.col(name) * factor for name, factor in zip(SEGMENT_FEATURES, scale)]
