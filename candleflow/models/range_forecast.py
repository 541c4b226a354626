"""Forecast the next day's mean hourly range from its trailing 1-, 6- and 24-hour means.

This is the heterogeneous autoregressive (HAR) model of Corsi, "A Simple Approximate Long-Memory
Model of Realized Volatility" (2009), fitted per market.
"""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.operators.hours import HOURS_PER_DAY
from candleflow.operators.timeline import HOURS
from candleflow.schema import BAR_KEY, TIME_COLUMN

PREDICTORS = {"range_1h": 1, "range_6h": 6, "range_24h": HOURS_PER_DAY}
MIN_TRAINING_BARS = 30
# Predictors are treated as collinear if their scaled covariance has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12


def build_range_examples(
    hourly_bars: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Compute predictors and, if known, the next day's ``actual`` for bars with a full past day.

    Given a ``start`` or an exclusive ``end``, only that period and one day on either side are read.
    """

    def is_in_period(margin: timedelta) -> Column:
        start_filter = F.col(TIME_COLUMN) >= start - margin if start else F.lit(True)
        return (
            start_filter & (F.col(TIME_COLUMN) < end + margin) if end else start_filter
        )

    hourly_bars = hourly_bars.filter(is_in_period(timedelta(days=1)))
    window = HOURS.window()
    log_range = F.col("log_range")
    rolling_means = {
        name: F.avg(log_range).over(window.rowsBetween(1 - lookback, 0))
        for name, lookback in PREDICTORS.items()
    }
    next_day_mean = F.avg(log_range).over(window.rowsBetween(1, HOURS_PER_DAY))
    return (
        HOURS.overlap(hourly_bars, before=HOURS_PER_DAY - 1, after=HOURS_PER_DAY)
        .withColumn("log_range", F.log(F.col("high") / F.col("low")))
        .withColumns(
            {
                **rolling_means,
                "actual": F.when(HOURS.is_unbroken(after=HOURS_PER_DAY), next_day_mean),
                "is_usable": HOURS.is_unbroken(before=HOURS_PER_DAY - 1),
            }
        )
        .filter(HOURS.is_home() & F.col("is_usable") & is_in_period(timedelta()))
        .select(*BAR_KEY, *PREDICTORS, "actual")
    )


def fit(examples: DataFrame) -> DataFrame:
    """Fit least-squares ``coefficients`` per market, intercept first.

    A single aggregation reduces each market to its sufficient statistics (means and covariances).
    The coefficients are null if there are too few bars or no unique solution.
    """
    columns = [*PREDICTORS, "actual"]

    @F.pandas_udf("array<double>")
    def solve(means: pd.Series, covariances: pd.Series) -> pd.Series:
        return pd.Series(
            list(map(_solve_least_squares, means, covariances)), dtype=object
        )

    covariances = (
        F.covar_pop(predictor, column) for predictor in PREDICTORS for column in columns
    )
    moments = (
        examples.dropna(subset="actual")
        .groupBy("market")
        .agg(
            F.count("*").alias("training_bars"),
            F.array(*map(F.avg, columns)).alias("means"),
            F.array(*covariances).alias("covariances"),
        )
    )
    has_enough_bars = F.col("training_bars") >= MIN_TRAINING_BARS
    return moments.select(
        "market",
        "training_bars",
        F.when(has_enough_bars, solve("means", "covariances")).alias("coefficients"),
    )


def _solve_least_squares(
    means: np.ndarray, covariances: np.ndarray
) -> list[float] | None:
    augmented = covariances.reshape(len(PREDICTORS), -1)
    cov_xx = augmented[:, :-1]
    cov_xy = augmented[:, -1]
    scales = np.sqrt(cov_xx.diagonal() + means[:-1] ** 2)
    if not (np.isfinite(augmented).all() and scales.all()):
        return None
    if (
        np.linalg.eigvalsh(cov_xx / np.outer(scales, scales))[0]
        < _SINGULARITY_TOLERANCE
    ):
        return None
    slopes = np.linalg.solve(cov_xx, cov_xy)
    return [means[-1] - slopes @ means[:-1], *slopes]


def forecast(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Return each bar's ``forecast`` and ``actual``. ``models`` must have one row per market."""
    coefficients = F.col("coefficients")
    terms = (
        coefficients[i] * F.col(name) for i, name in enumerate(PREDICTORS, start=1)
    )
    return examples.join(F.broadcast(models), "market", "left").select(
        *BAR_KEY, sum(terms, coefficients[0]).alias("forecast"), "actual"
    )
