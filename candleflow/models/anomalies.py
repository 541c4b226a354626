"""Anomaly detection for minute bars, to catch bad data before labelling.

Bars are scored against their series' profile: the median and upper spread of a few per-bar
measures. Quantiles are robust to the outliers being detected, and their sketches can be merged
across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.functions.bars import has_invalid_activity, has_invalid_price
from candleflow.operators.skew import join_lookup
from candleflow.operators.timeline import MINUTES, running_last
from candleflow.schema import BAR_KEY, SERIES_KEY, TIME_COLUMN

# Minimum spread for each measure, so that scoring is not oversensitive on low-variance series.
MEASURES = {
    "price_jump": 0.0005,
    "wide_range": 0.0005,
    "off_market_trades": 0.001,
    "volume_burst": 0.5,
    "large_trades": 0.5,
}
# The upper spread is the distance from the median to this quantile.
UPPER_QUANTILE = 0.95
# Bars that score at or above this threshold are flagged.
ANOMALY_THRESHOLD = 5.0
# Minimum score for a bar with invalid price or activity values.
INVALID_BAR_SCORE = 100.0
_SKETCH_ACCURACY = 1_000


def compute_bar_measures(minute_bars: DataFrame) -> DataFrame:
    """Compute the :data:`MEASURES` for each bar, with null where a measure is undefined.

    The jump from the previous close is divided by the square root of the elapsed minutes, so gaps
    are not mistaken for jumps. ``off_market_trades`` is how far the volume-weighted average price
    (VWAP) lies outside the bar's high-low range.
    """
    minute = F.col(MINUTES.slot)
    log_high = F.log("high")
    log_low = F.log("low")
    has_valid_close = F.col("close") > 0
    log_vwap = F.log(F.try_divide("quote_volume", "volume"))
    elapsed = minute - F.col("priced_minute")
    is_invalid = has_invalid_price() | has_invalid_activity()
    with_prev_close = MINUTES.carry(
        minute_bars,
        priced_minute=running_last(F.when(has_valid_close, minute)),
        log_close_before=running_last(F.log("close")),
    )
    return with_prev_close.select(
        *BAR_KEY,
        (F.abs(F.log("close") - F.col("log_close_before")) / F.sqrt(elapsed)).alias(
            "price_jump"
        ),
        F.abs(log_high - log_low).alias("wide_range"),
        F.greatest(log_vwap - log_high, log_low - log_vwap, F.lit(0.0)).alias(
            "off_market_trades"
        ),
        F.log("quote_volume").alias("volume_burst"),
        F.log(F.try_divide("quote_volume", "trade_num")).alias("large_trades"),
        F.coalesce(is_invalid, F.lit(False)).alias("is_impossible"),
    )


def fit_profiles(measures: DataFrame) -> DataFrame:
    """Compute ``<measure>_median`` and ``<measure>_spread`` for each series and measure."""
    agg_exprs = []
    for name, min_spread in MEASURES.items():
        quantiles = F.percentile_approx(name, [0.5, UPPER_QUANTILE], _SKETCH_ACCURACY)
        spread = F.greatest(quantiles[1] - quantiles[0], F.lit(min_spread))
        agg_exprs += [
            quantiles[0].alias(f"{name}_median"),
            spread.alias(f"{name}_spread"),
        ]
    return measures.groupBy(*SERIES_KEY).agg(*agg_exprs)


def score_bars(
    measures: DataFrame, profiles: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each bar's anomaly ``score``, its ``reason`` and an ``is_anomaly`` flag.

    The score is the number of spreads by which the bar's most extreme measure exceeds the median.
    """

    def build_score_struct(score: Column, reason: str) -> Column:
        return F.struct(score.alias("score"), F.lit(reason).alias("reason"))

    max_score = F.greatest(
        build_score_struct(F.lit(0.0), "within_normal"),
        build_score_struct(
            F.when(F.col("is_impossible"), INVALID_BAR_SCORE), "impossible_bar"
        ),
        *(
            build_score_struct(
                (F.col(name) - F.col(f"{name}_median")) / F.col(f"{name}_spread"), name
            )
            for name in MEASURES
        ),
    )
    return (
        join_lookup(measures, profiles, SERIES_KEY, "left", spread_by=[TIME_COLUMN])
        .select(*BAR_KEY, max_score.alias("worst"))
        .select(
            *BAR_KEY, "worst.*", (F.col("worst.score") >= threshold).alias("is_anomaly")
        )
    )
