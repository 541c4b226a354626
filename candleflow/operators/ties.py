"""Use minute bars to determine which barrier was hit first when both were crossed in one hour."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.functions import clock
from candleflow.functions.barriers import (
    DEFAULT_GRID,
    SAME_BAR,
    BarrierGrid,
    barrier_label_sql,
)
from candleflow.operators.labels import (
    barrier_price,
    explode_pairs,
    build_row_paths,
    with_touches,
)
from candleflow.operators.minutes import (
    clean_minutes,
    delivery_priority,
    deduplicate_minutes_by_day,
    to_valid_bars,
)
from candleflow.operators.resample import hourly_bars
from candleflow.operators.skew import join_lookup
from candleflow.operators.timeline import HOURS, MINUTES
from candleflow.runtime import checkpoint
from candleflow.schema import BAR_KEY, SERIES_KEY, TIME_COLUMN

_MINUTES_PER_HOUR = 60
_TIE_HOUR_KEY = [*SERIES_KEY, "tie_hour"]


def resolve_ties(raw: DataFrame, grid: BarrierGrid = DEFAULT_GRID) -> DataFrame:
    """From raw rows, return each hour and barrier pair labelled "same bar", with crossing minutes.

    ``resolved`` is the label derived from those two minutes; it remains a tie if they are equal.
    """
    bars = hourly_bars(clean_minutes(raw))
    hours = checkpoint(bars.select(*BAR_KEY, "high", "low", "close", "avg_price_1m"))
    ties = checkpoint(_find_ties(hours, grid))
    tie_hours = ties.select(*_TIE_HOUR_KEY).distinct()
    minute_prices = _fill_tie_minute_prices(
        tie_hours, hours, _get_tie_minutes(tie_hours, raw)
    )

    def first_crossing_time(is_crossing: Callable[[Column], Column]) -> Column:
        return MINUTES.time(F.get(F.filter("prices", is_crossing), 0)[MINUTES.slot])

    return (
        ties.join(minute_prices, _TIE_HOUR_KEY)
        .select(
            *BAR_KEY,
            "profit",
            "loss",
            HOURS.time(F.col("tie_hour")).alias("tie_hour"),
            first_crossing_time(lambda bar: bar["high"] > F.col("profit_price")).alias(
                "profit_minute"
            ),
            first_crossing_time(lambda bar: bar["low"] < F.col("loss_price")).alias(
                "loss_minute"
            ),
        )
        .withColumn(
            "resolved", F.expr(barrier_label_sql("profit_minute", "loss_minute"))
        )
    )


def _find_ties(hours: DataFrame, grid: BarrierGrid) -> DataFrame:
    crosses_both_barriers = (F.col("path_high") > barrier_price(min(grid.profits))) & (
        F.col("path_low") < barrier_price(max(grid.losses))
    )
    paths = build_row_paths(hours, grid.horizon, has_holes=False)
    candidates = paths.filter((F.col("entry") > 0) & crosses_both_barriers)
    return (
        explode_pairs(with_touches(candidates, grid), grid)
        .filter(F.col("label") == SAME_BAR)
        .select(
            *BAR_KEY,
            "profit",
            "loss",
            barrier_price(F.col("profit")).alias("profit_price"),
            barrier_price(F.col("loss")).alias("loss_price"),
            (F.col(HOURS.slot) + F.col("touch_offset")).alias("tie_hour"),
        )
    )


def _get_tie_minutes(tie_hours: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the cleaned minute bars of the tie hours. Other rows are dropped before any shuffle."""
    bars = to_valid_bars(raw).withColumn(
        "tie_hour", clock.timestamp_to_slot(TIME_COLUMN, clock.SECONDS_PER_HOUR)
    )
    tie_bars = join_lookup(
        bars, tie_hours, _TIE_HOUR_KEY, "left_semi", spread_by=[TIME_COLUMN, "line_no"]
    )
    minutes = deduplicate_minutes_by_day(tie_bars, delivery_priority())
    return minutes.select(*_TIE_HOUR_KEY, MINUTES.slot, "high", "low", "close")


def _fill_tie_minute_prices(
    tie_hours: DataFrame, hours: DataFrame, minutes: DataFrame
) -> DataFrame:
    """Return the 60 gap-filled minute highs and lows of each tie hour; no other hour is filled."""
    minute = F.col(MINUTES.slot)
    previous_closes = HOURS.index(hours).select(
        *SERIES_KEY,
        (F.col(HOURS.slot) + 1).alias("tie_hour"),
        F.col("close").alias("previous_close"),
    )
    hour_start = F.col("tie_hour") * _MINUTES_PER_HOUR
    hour_window = Window.partitionBy(*_TIE_HOUR_KEY).orderBy(minute)
    filled_close = F.coalesce(
        F.last("close", ignorenulls=True).over(hour_window), "previous_close"
    )
    return (
        tie_hours.join(previous_closes, _TIE_HOUR_KEY, "left")
        .withColumn(
            MINUTES.slot,
            F.explode(F.sequence(hour_start, hour_start + _MINUTES_PER_HOUR - 1)),
        )
        .join(minutes, [*_TIE_HOUR_KEY, MINUTES.slot], "left")
        .withColumns({name: F.coalesce(name, filled_close) for name in ("high", "low")})
        .groupBy(*_TIE_HOUR_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct(minute, "high", "low"))).alias(
                "prices"
            )
        )
    )
