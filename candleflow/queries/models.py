"""Queries that fit a model and return its predictions. Reusable models are saved."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.models import anomalies, range_forecast, regimes
from candleflow.models.label_classifier import (
    LabelClassifier,
    split_train_test,
    with_features,
)
from candleflow.queries import inputs
from candleflow.runtime import checkpoint, new_work_folder

# Time-based split: train only on hours before this cutoff and evaluate on later ones.
HOLDOUT_START = datetime(2025, 12, 30, tzinfo=timezone.utc)


def label_classifier(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict class probabilities of the stored 3% barrier label for training and holdout hours."""
    features = with_features(inputs.read_valid_history(spark, data_dir))
    examples = checkpoint(split_train_test(features, "stop_3_3", holdout_start))
    model = LabelClassifier.fit(examples.filter(F.col("split") == "train"))
    model.save(new_work_folder(spark, "label-classifier"))
    return model.score(examples)


def volatility_forecast(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Forecast the next day's hourly range for hours that do not overlap any training target."""
    hours = inputs.read_valid_history(spark, data_dir)
    model_dir = new_work_folder(spark, "range-models")
    train_df = range_forecast.build_range_examples(hours, end=holdout_start)
    range_forecast.fit(train_df).write.parquet(model_dir)
    holdout_df = range_forecast.build_range_examples(
        hours, start=holdout_start + timedelta(days=1)
    )
    return range_forecast.forecast(holdout_df, spark.read.parquet(model_dir))


def trading_day_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete symbol-day to the nearest of four regimes."""
    return regimes.with_regimes(
        regimes.compute_daily_features(inputs.read_valid_history(spark, data_dir))
    )


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each minute bar's anomaly score relative to its series, with the reason for it."""
    measures = checkpoint(
        anomalies.compute_bar_measures(inputs.minutes(spark, data_dir))
    )
    profile_dir = new_work_folder(spark, "minute-profiles")
    anomalies.fit_profiles(measures).write.parquet(profile_dir)
    return anomalies.score_bars(measures, spark.read.parquet(profile_dir))
