"""Roll up bars by timeframe, calendar period or turnover."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.functions import clock
from candleflow.operators.minutes import (
    VWAP_MINUTES,
    fill_missing_minutes,
    with_average_prices,
)
from candleflow.operators.resample import resample
from candleflow.operators.timeline import MINUTES, first_non_null, last_known, total
from candleflow.schema import (
    ACTIVITY_COLUMNS,
    AVG_PRICE_COLUMNS,
    PRICE_COLUMNS,
    SERIES_KEY,
    TIME_COLUMN,
)

# Quote volumes at or above this limit are invalid; it also keeps running totals within 64 bits.
TURNOVER_LIMIT = 1e12


class Timeframe(NamedTuple):
    """A bar length of ``width`` minutes, offset by ``shift`` minutes from multiples of the width."""

    width: int
    shift: int = 0


DEFAULT_TIMEFRAMES = (
    Timeframe(5),
    Timeframe(15),
    Timeframe(60, 30),
    Timeframe(240),
    Timeframe(1_440),
)


def bar_aggregates(order_by: str) -> list[Column]:
    """Return the aggregates that merge the OHLC and activity columns of consecutive bars."""
    return [
        first_non_null(F.col("open"), order_by).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_known(F.col("close"), order_by).alias("close"),
        *(F.sum(name).alias(name) for name in ACTIVITY_COLUMNS),
    ]


def resample_timeframes(
    minutes: DataFrame, timeframes: Sequence[Timeframe] = DEFAULT_TIMEFRAMES
) -> DataFrame:
    """Resample to several timeframes at once, rolling up from the widest bars that align with all."""
    base_width = math.gcd(
        MINUTES.block_size, *(value for tf in timeframes for value in tf)
    )
    if base_width >= VWAP_MINUTES:
        base_bars = resample(minutes, base_width)
    else:
        filled_minutes = with_average_prices(fill_missing_minutes(minutes))
        base_bars = filled_minutes.withColumn(
            "real_minutes", (~F.col("is_filled")).cast("bigint")
        )
    timeframe_array = F.array(
        *(F.struct(F.lit(tf.width), F.lit(tf.shift)) for tf in timeframes)
    )
    minute = F.col(MINUTES.slot)
    bar_start = minute - F.pmod(minute - F.col("shift_minutes"), "width_minutes")
    return (
        MINUTES.index(base_bars)
        .select("*", F.inline(timeframe_array).alias("width_minutes", "shift_minutes"))
        .groupBy(
            *SERIES_KEY,
            "width_minutes",
            "shift_minutes",
            MINUTES.time(bar_start).alias(TIME_COLUMN),
        )
        .agg(
            *bar_aggregates(MINUTES.slot),
            *(
                first_non_null(F.col(name), minute).alias(name)
                for name in AVG_PRICE_COLUMNS
            ),
            F.sum("real_minutes").alias("real_minutes"),
        )
    )


def build_daily_bars(hours: DataFrame) -> DataFrame:
    """Aggregate to one bar per series and UTC ``day``, with the hourly bar count in ``hours``."""
    return hours.groupBy(*SERIES_KEY, clock.utc_date(TIME_COLUMN).alias("day")).agg(
        *bar_aggregates(TIME_COLUMN), F.count("*").alias("hours")
    )


def build_calendar_bars(hours: DataFrame) -> DataFrame:
    """Build daily bars and roll them up into weekly (starting Monday) and monthly bars as well."""
    period_starts = F.create_map(
        F.lit("day"),
        "day",
        F.lit("week"),
        F.trunc("day", "week"),
        F.lit("month"),
        F.trunc("day", "month"),
    )
    return (
        build_daily_bars(hours)
        .select("*", F.explode(period_starts).alias("period", "period_start"))
        .groupBy(*SERIES_KEY, "period", "period_start")
        .agg(
            *bar_aggregates("day"),
            F.try_divide(F.sum("quote_volume"), F.sum("volume")).alias("vwap"),
            F.sum("hours").alias("hours"),
        )
    )


def turnover_bars(minutes: DataFrame, bar_size: int = 1_000_000) -> DataFrame:
    """Build one bar per ``bar_size`` of turnover. Minutes are not split, so ``bar_no`` can skip."""
    valid_minutes = (
        MINUTES.index(minutes)
        .filter(
            " AND ".join(f"{name} > 0" for name in (*PRICE_COLUMNS, "quote_volume"))
        )
        .filter(F.col("quote_volume") < TURNOVER_LIMIT)
        .withColumn("turnover", F.floor("quote_volume"))
    )
    return (
        MINUTES.carry(valid_minutes, earlier_turnover=total(F.col("turnover")))
        .groupBy(
            *SERIES_KEY, F.expr(f"earlier_turnover DIV {bar_size:d}").alias("bar_no")
        )
        .agg(
            MINUTES.time(F.min(MINUTES.slot)).alias("first_minute"),
            MINUTES.time(F.max(MINUTES.slot)).alias("last_minute"),
            F.min_by("open", MINUTES.slot).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", MINUTES.slot).alias("close"),
            F.sum("turnover").alias("turnover"),
            F.count("*").alias("minutes"),
        )
    )
