"""Cluster symbol-days into market regimes by return, range and taker buy share."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.operators.hours import HOURS_PER_DAY
from candleflow.operators.rollups import build_daily_bars
from candleflow.runtime import checkpoint
from candleflow.schema import SERIES_KEY

FEATURES = ("day_return", "day_range", "taker_share")
# K-means is not restarted once a fit leaves at most this fraction of the variance unexplained.
ACCEPTABLE_RESIDUAL = 0.6
# A standard deviation below this fraction of the feature's mean is only floating-point noise.
_NOISE_TOLERANCE = 1e-12


def compute_daily_features(hourly_bars: DataFrame) -> DataFrame:
    """Compute features for each series and day with all 24 bars and positive quote volume."""
    return (
        build_daily_bars(hourly_bars)
        .filter((F.col("hours") == HOURS_PER_DAY) & (F.col("quote_volume") > 0))
        .select(
            *SERIES_KEY,
            "day",
            F.log(F.col("close") / F.col("open")).alias("day_return"),
            F.log(F.col("high") / F.col("low")).alias("day_range"),
            (F.col("taker_buy_quote_asset_volume") / F.col("quote_volume")).alias(
                "taker_share"
            ),
        )
    )


def _standardise_features(daily_df: DataFrame) -> tuple[int, list[Column]]:
    """Return the row count and the non-constant features, scaled to mean 0 and variance 1."""
    moments = (F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    count, *stats = daily_df.agg(F.count("*"), *moments).first()
    return count, [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, stats)
        if count and stddev > _NOISE_TOLERANCE * abs(mean)
    ]


def with_regimes(
    daily_df: DataFrame, num_regimes: int = 4, max_attempts: int = 8
) -> DataFrame:
    """Add each day's ``regime`` by running k-means on the standardised features.

    K-means can converge to a poor local optimum, so it is restarted with new seeds until no
    cluster is empty and the residual is acceptable. If no attempt qualifies, the best one is used.
    """
    daily_df = checkpoint(daily_df)
    count, features = _standardise_features(daily_df)
    if not features:
        return daily_df.withColumn("regime", F.lit(0))
    features_df = daily_df.withColumn("features", array_to_vector(F.array(*features)))

    candidates = []
    for seed in range(max_attempts):
        kmeans = KMeans(
            k=num_regimes, seed=seed, maxIter=200, tol=5e-4, predictionCol="regime"
        )
        model = kmeans.fit(features_df)
        num_empty = min(num_regimes, count) - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        residual = model.summary.trainingCost / (count * len(features))
        candidates.append((num_empty, residual, seed, model))
        if not num_empty and residual <= ACCEPTABLE_RESIDUAL:
            break
    return min(candidates)[-1].transform(features_df).drop("features")
