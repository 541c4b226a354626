"""Predict which barrier a new entry will cross first, using the preceding hourly bars."""

import json
import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.functions.barriers import (
    DEFAULT_HORIZON,
    LOSS_FIRST,
    NEITHER,
    PROFIT_FIRST,
    SAME_BAR,
)
from candleflow.operators.hours import HOURS_PER_DAY
from candleflow.operators.timeline import HOURS
from candleflow.schema import BAR_KEY, TIME_COLUMN
from candleflow.sources import files

PROBABILITY_COLUMNS = {
    LOSS_FIRST: "p_loss",
    NEITHER: "p_neither",
    PROFIT_FIRST: "p_profit",
    SAME_BAR: "p_same_bar",
}
LOOKBACK_HOURS = (1, 6, 24, 72)
# Weight of the class prior in every prediction; it keeps each probability above zero.
PRIOR_SHARE = 0.02
# Adjacent labels share most of their price path, so small samples need strong regularisation.
SHRINKAGE_ROWS = 100
# Hourly log ranges are normalised by this typical value, after adding the floor to avoid log(0).
_TYPICAL_RANGE = 0.01
_RANGE_FLOOR = 0.0005


def with_features(hourly_bars: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Add ``is_settled`` and ``features``, which uses only the hour of day and earlier bars."""
    window = HOURS.window()
    hour_angle = F.col(HOURS.slot) % HOURS_PER_DAY * (2 * math.pi / HOURS_PER_DAY)
    rolling_aggs = {}
    features = [F.sin(hour_angle), F.cos(hour_angle)]
    for lookback in LOOKBACK_HOURS:
        lookback_window = window.rangeBetween(-lookback, -1)
        bar_count, range_sum, return_sum, buy_volume, total_volume = (
            F.col(f"{name}_{lookback}")
            for name in ("bars", "spread", "drift", "bought", "traded")
        )
        rolling_aggs |= {
            f"bars_{lookback}": F.count("*").over(lookback_window),
            f"spread_{lookback}": F.sum("log_range").over(lookback_window),
            f"drift_{lookback}": F.sum("log_change").over(lookback_window),
            f"bought_{lookback}": F.sum("taker_buy_quote_asset_volume").over(
                lookback_window
            ),
            f"traded_{lookback}": F.sum("quote_volume").over(lookback_window),
        }
        mean_range = F.try_divide(range_sum, bar_count) + _RANGE_FLOOR
        log_range_ratio = F.log(mean_range / _TYPICAL_RANGE)
        features += [
            bar_count / lookback,
            log_range_ratio,
            F.abs(log_range_ratio),
            F.tanh(F.try_divide(return_sum, mean_range * F.sqrt(bar_count))),
            F.tanh(F.try_divide(buy_volume, total_volume) - 0.5),
        ]
    return (
        HOURS.overlap(hourly_bars, before=max(LOOKBACK_HOURS), after=horizon)
        .withColumns(
            {
                "log_range": F.abs(F.log("high") - F.log("low")),
                "log_change": F.log("close") - F.log("open"),
            }
        )
        .withColumns({**rolling_aggs, "is_settled": HOURS.is_unbroken(after=horizon)})
        .filter(HOURS.is_home())
        .select(
            *hourly_bars.columns,
            "is_settled",
            F.array(*map(F.zeroifnull, features)).alias("features"),
        )
    )


def split_train_test(
    features_df: DataFrame,
    label_col: str,
    test_start: datetime,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Assign the bars with a final label to the ``train`` or ``test`` split.

    Provisional labels are dropped. To prevent leakage, training bars whose horizon would extend
    into the test period are dropped too.
    """
    bar_time = F.col(TIME_COLUMN)
    split = F.when(bar_time >= test_start, "test").when(
        bar_time < test_start - timedelta(hours=horizon), "train"
    )
    return (
        features_df.filter(
            F.col("is_settled") & F.col(label_col).isin(*PROBABILITY_COLUMNS)
        )
        .select(
            *BAR_KEY, split.alias("split"), F.col(label_col).alias("label"), "features"
        )
        .dropna(subset="split")
    )


@dataclass(frozen=True)
class LabelClassifier:
    """A multinomial logistic regression blended with the class prior of its training data.

    ``weights`` holds the intercept and coefficients for each label. The fitted Spark model is not
    kept because it references the session, which cannot be serialised to tasks once it has
    observed metrics.
    """

    counts: dict[int, int]
    weights: list[list[float]]

    @classmethod
    def fit(cls, examples: DataFrame, max_iterations: int = 30) -> "LabelClassifier":
        """Fit on ``features`` and ``label``, using only label frequencies if under two classes."""
        counts = dict(sorted(examples.groupBy("label").count().collect()))
        if len(counts) < 2:
            return cls(counts, [])
        train_df = examples.select(
            array_to_vector("features").alias("vector"),
            (F.array_position(F.lit(list(counts)), F.col("label")) - 1).alias("label"),
        )
        estimator = LogisticRegression(
            featuresCol="vector",
            family="multinomial",
            regParam=SHRINKAGE_ROWS / sum(counts.values()),
            maxIter=max_iterations,
            tol=1e-4,
        )
        model = estimator.fit(train_df)
        class_params = zip(
            model.interceptVector.toArray(), model.coefficientMatrix.toArray().tolist()
        )
        return cls(
            counts, [[float(intercept), *coefs] for intercept, coefs in class_params]
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with one probability column per label."""
        passthrough_cols = [name for name in df.columns if name != "features"]
        if self.weights:
            features = F.col("features")
            margins = (
                sum(
                    (weight * features[i] for i, weight in enumerate(coefs)),
                    F.lit(intercept),
                )
                for intercept, *coefs in self.weights
            )
            odds = F.transform(
                "margins", lambda margin: F.exp(margin - F.array_max("margins"))
            )
            df = df.withColumn("margins", F.array(*margins)).withColumn("odds", odds)
        return df.select(
            *passthrough_cols,
            *(
                self._probability(label).alias(name)
                for label, name in PROBABILITY_COLUMNS.items()
            ),
        )

    def _probability(self, label: int) -> Column:
        prior = (self.counts.get(label, 0) + 1) / (
            sum(self.counts.values()) + len(PROBABILITY_COLUMNS)
        )
        if not self.counts:
            return F.lit(prior)
        model_probability = F.lit(float(label in self.counts))
        if self.weights and label in self.counts:
            odds = {
                class_label: F.col("odds")[i]
                for i, class_label in enumerate(self.counts)
            }
            model_probability = odds[label] / sum(odds.values())
        return PRIOR_SHARE * prior + (1 - PRIOR_SHARE) * model_probability

    def save(self, model_dir: str) -> None:
        """Write the model to a new directory."""
        payload = {"counts": list(self.counts.items()), "weights": self.weights}
        files.write_bytes(f"{model_dir}/model.json", json.dumps(payload).encode())

    @classmethod
    def load(cls, model_dir: str) -> "LabelClassifier":
        """Load a saved model for scoring new hourly bars."""
        payload = json.loads(files.read_bytes(f"{model_dir}/model.json"))
        return cls(dict(payload["counts"]), payload["weights"])
