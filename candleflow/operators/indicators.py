"""Per-series indicators: rolling features, moving averages, volatility, drawdown and slippage.

Functions that take ``hourly_df`` expect valid hourly bars.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.functions import clock
from candleflow.operators.hours import HOURS_PER_DAY
from candleflow.operators.skew import join_lookup, with_group_rank
from candleflow.operators.timeline import (
    HOURS,
    MINUTES,
    Timeline,
    running_max,
    running_last,
    preceding_frame,
)
from candleflow.runtime import checkpoint
from candleflow.schema import BAR_KEY, SERIES_KEY, TIME_COLUMN

BASIS_POINTS = 10_000
# Smoothing weights within a block stay below exp(_MAX_EXPONENT) to prevent overflow.
_MAX_EXPONENT = 150


def compute_rolling_features(hourly_df: DataFrame) -> DataFrame:
    """Compute return, volatility, range, liquidity and taker flow over complete 24-hour windows."""
    window = HOURS.window()
    window_24h = window.rowsBetween(1 - HOURS_PER_DAY, 0)
    close = F.col("close")
    log_return = F.log("growth_1h")
    turnover = F.sum("quote_volume").over(window_24h)
    feature_cols = {
        "volatility_24h": F.sqrt(F.sum(log_return * log_return).over(window_24h)),
        "range_24h": F.max("high").over(window_24h) / F.min("low").over(window_24h),
        "quote_volume_24h": turnover,
        "taker_share_24h": F.try_divide(
            F.sum("taker_buy_quote_asset_volume").over(window_24h), turnover
        ),
    }
    return (
        HOURS.overlap(hourly_df, before=HOURS_PER_DAY)
        .withColumns(
            {
                "growth_1h": close / F.lag(close).over(window),
                "growth_24h": close / F.lag(close, HOURS_PER_DAY).over(window),
                "is_complete": HOURS.is_unbroken(before=HOURS_PER_DAY),
            }
        )
        .withColumns(feature_cols)
        .filter(HOURS.is_home() & F.col("is_complete"))
        .select(*BAR_KEY, "growth_1h", "growth_24h", *feature_cols)
    )


def with_ema(
    rows: DataFrame, timeline: Timeline, **ema_specs: tuple[str, float]
) -> DataFrame:
    """Add exponential moving averages over entire series, each given as ``name=(column, alpha)``.

    With decay ``d = 1 - alpha``, row ``i`` of a block has the value
    ``d**i * (initial + sum(alpha * x[j] / d**j for j <= i))``, which is a running sum. A block's
    initial value is a fold over the preceding blocks' summaries, seeded with the first input value.
    """
    max_decay_rate = max(-math.log1p(-alpha) for _, alpha in ema_specs.values())
    block_size = max(1, min(timeline.block_size, int(_MAX_EXPONENT / max_decay_rate)))
    if block_size != timeline.block_size:
        rows = rows.drop(timeline.block)
        timeline = replace(timeline, block_size=block_size)
    window = timeline.window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_sums = {
        name: F.sum(alpha * F.col(input_col) / F.pow(1 - alpha, "place")).over(
            cumulative_window
        )
        for name, (input_col, alpha) in ema_specs.items()
    }
    running_sums_df = checkpoint(
        timeline.index(rows)
        .withColumn("place", F.row_number().over(window))
        .withColumns(running_sums)
    )

    def compute_ema(
        name: str, initial_value: Column, row_num: Column, running_sum: Column
    ) -> Column:
        return F.pow(1 - ema_specs[name][1], row_num) * (initial_value + running_sum)

    def compute_initial_value(name: str) -> Column:
        first_input = F.coalesce(F.get("earlier", 0)[f"first_{name}"], f"first_{name}")
        return F.aggregate(
            "earlier",
            first_input,
            lambda acc, block: compute_ema(name, acc, block["place"], block[name]),
        )

    summaries_df = running_sums_df.groupBy(*timeline.partition).agg(
        F.max("place").alias("place"),
        *(F.max_by(name, "place").alias(name) for name in ema_specs),
        *(
            F.min_by(input_col, "place").alias(f"first_{name}")
            for name, (input_col, _) in ema_specs.items()
        ),
    )
    summary = F.struct(*summaries_df.drop(*timeline.partition).columns)
    preceding_summaries = F.collect_list(summary).over(
        preceding_frame(timeline.block_window())
    )
    initial_values_df = summaries_df.withColumn("earlier", preceding_summaries).select(
        *timeline.partition,
        *(compute_initial_value(name).alias(f"opening_{name}") for name in ema_specs),
    )
    return (
        running_sums_df.join(initial_values_df, timeline.partition)
        .withColumns(
            {
                name: compute_ema(
                    name, F.col(f"opening_{name}"), F.col("place"), F.col(name)
                )
                for name in ema_specs
            }
        )
        .drop("place", *(f"opening_{name}" for name in ema_specs))
    )


def compute_smoothed_indicators(
    hourly_df: DataFrame, ema_spans: Sequence[int] = (24, 168), atr_span: int = 24
) -> DataFrame:
    """Compute EMAs of the close and the average true range (ATR), skipping missing hours."""
    high = F.col("high")
    low = F.col("low")
    prev_close = F.lag("close").over(HOURS.window())
    true_range = F.greatest(
        F.abs(high - low), F.abs(high - prev_close), F.abs(low - prev_close)
    )
    true_range_df = (
        HOURS.overlap_rows(hourly_df, before=1)
        .select(*HOURS.partition, HOURS.slot, "close", true_range.alias("true_range"))
        .filter(HOURS.is_home())
    )
    ema_specs = {f"ema_{span}": ("close", 2 / (span + 1)) for span in ema_spans}
    ema_specs[f"atr_{atr_span}"] = ("true_range", 1 / atr_span)
    return with_ema(true_range_df, HOURS, **ema_specs).select(
        *SERIES_KEY, HOURS.time().alias(TIME_COLUMN), *ema_specs
    )


def realized_volatility(minute_df: DataFrame) -> DataFrame:
    """Compute daily volatility of one-minute log returns. Expects one bar per series and minute.

    A missing minute has a zero or null return, so gaps are counted per day instead of being
    materialized as rows.
    """
    minute = F.col(MINUTES.slot)
    prev_close = F.col("previous_close")
    lagged_df = MINUTES.carry(
        minute_df,
        previous_minute=running_last(minute),
        previous_close=running_last(F.col("close")),
    )
    close = F.coalesce("close", prev_close)
    gap_start = F.coalesce(F.col("previous_minute") + 1, minute)
    day = F.col("day_no")
    minutes_per_day = clock.SECONDS_PER_DAY // clock.SECONDS_PER_MINUTE
    is_bar_day = day == F.floor(minute / minutes_per_day)
    filled_minutes = F.least(minute, (day + 1) * minutes_per_day) - F.greatest(
        gap_start, day * minutes_per_day
    )
    exploded_df = lagged_df.withColumn(
        "day_no",
        F.explode(
            F.sequence(
                F.floor(gap_start / minutes_per_day), F.floor(minute / minutes_per_day)
            )
        ),
    ).withColumns(
        {
            "filled": filled_minutes,
            "change": F.when(
                is_bar_day & (close > 0) & (prev_close > 0), F.log(close / prev_close)
            ),
        }
    )
    log_return = F.col("change")
    downside_return = F.when(log_return < 0, log_return)
    zero_return_count = F.when(prev_close > 0, F.col("filled")).otherwise(0)
    return exploded_df.groupBy(
        *SERIES_KEY, clock.epoch_day_to_date(day).alias("day")
    ).agg(
        (F.sum("filled") + F.count_if(is_bar_day)).alias("minutes"),
        F.sum("filled").alias("filled_minutes"),
        (F.count(log_return) + F.sum(zero_return_count)).alias("returns"),
        F.sqrt(F.zeroifnull(F.sum(log_return * log_return))).alias("volatility"),
        F.sqrt(F.zeroifnull(F.sum(downside_return * downside_return))).alias(
            "downside_volatility"
        ),
        F.zeroifnull(F.max(F.abs(log_return))).alias("largest_move"),
    )


def max_drawdown(hourly_df: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown, with its peak, trough and recovery times."""
    closes_df = hourly_df.select(*BAR_KEY, "close")
    close = F.col("close")
    bar_time = F.col(TIME_COLUMN)
    peak = F.greatest(close, "earlier_peak")
    trough = F.struct(
        (close / peak).alias("trough_ratio"),
        bar_time.alias("trough_time"),
        peak.alias("peak_close"),
    )
    troughs_df = (
        HOURS.carry(closes_df, earlier_peak=running_max(close))
        .groupBy(*SERIES_KEY)
        .agg(F.min(trough).alias("trough"))
        .select(*SERIES_KEY, "trough.*")
    )
    has_recovered = (bar_time > F.col("trough_time")) & (F.col("trough_ratio") < 1)
    return (
        join_lookup(closes_df, troughs_df, SERIES_KEY, spread_by=[TIME_COLUMN])
        .filter(close >= F.col("peak_close"))
        .groupBy(*troughs_df.columns)
        .agg(
            F.min(bar_time).alias("peak_time"),
            F.min(F.when(has_recovered, bar_time)).alias("recovery_time"),
        )
        .select(
            *SERIES_KEY,
            "peak_time",
            "peak_close",
            "trough_time",
            "trough_ratio",
            "recovery_time",
        )
    )


def compute_entry_slippage(hourly_df: DataFrame, percentile: int = 95) -> DataFrame:
    """Compute the mean and exact percentile of absolute slippage from the open, in basis points."""
    spans = ("1m", "5m")
    slippage_cols = {
        span: BASIS_POINTS
        * F.abs(F.col(f"avg_price_{span}") - F.col("open"))
        / F.col("open")
        for span in spans
    }
    slippage_df = (
        hourly_df.filter(F.col("volume") > 0)
        .withColumns(slippage_cols)
        .unpivot(list(BAR_KEY), list(spans), "span", "slippage")
    )
    ranked_df = with_group_rank(
        slippage_df, [*SERIES_KEY, "span"], ["slippage", TIME_COLUMN]
    )
    is_percentile = F.expr(f"place = ({percentile:d} * group_size + 99) DIV 100")

    def slippage_for(span: str) -> Column:
        return F.when(F.col("span") == span, F.col("slippage"))

    return ranked_df.groupBy(*SERIES_KEY).agg(
        F.max("group_size").alias("hours"),
        *(F.avg(slippage_for(span)).alias(f"mean_{span}") for span in spans),
        *(
            F.max(F.when(is_percentile, slippage_for(span))).alias(
                f"p{percentile}_{span}"
            )
            for span in spans
        ),
    )
