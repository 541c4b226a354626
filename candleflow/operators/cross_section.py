"""Cross-sectional metrics across symbols and markets. All functions expect valid hourly bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.functions import clock
from candleflow.operators.hours import HOURS_PER_DAY, with_growth
from candleflow.operators.skew import top_n_per_group, with_group_rank
from candleflow.operators.timeline import DAYS, HOURS, MARKET_HOURS, Timeline
from candleflow.schema import SERIES_KEY, TIME_COLUMN

INDEX_BASE = 100
_SYMBOL_HOURS = Timeline(("symbol",), "hour", clock.SECONDS_PER_HOUR)


def compute_spot_swap_basis(
    hourly_df: DataFrame, spot_market: str = "spot", swap_market: str = "swap"
) -> DataFrame:
    """Compute the perpetual/spot close ratio, its 24-hour mean and the perpetual's turnover share."""
    timeline = _SYMBOL_HOURS

    def market_value(market: str, col_name: str) -> Column:
        return F.max(F.when(F.col("market") == market, F.col(col_name)))

    aligned_df = (
        timeline.overlap(
            hourly_df.filter(F.col("market").isin(spot_market, swap_market)),
            before=HOURS_PER_DAY - 1,
        )
        .repartition(*timeline.partition)
        .groupBy(*timeline.partition, timeline.slot)
        .agg(
            (
                market_value(swap_market, "close") / market_value(spot_market, "close")
            ).alias("price_ratio"),
            F.try_divide(
                market_value(swap_market, "quote_volume"), F.sum("quote_volume")
            ).alias("swap_share"),
        )
        .filter(F.col("price_ratio").isNotNull())
    )
    window_24h = timeline.window().rangeBetween(1 - HOURS_PER_DAY, 0)
    rolling_cols = {
        "mean_ratio_24h": F.avg("price_ratio").over(window_24h),
        "hours_24h": F.count("*").over(window_24h),
    }
    return (
        aligned_df.withColumns(rolling_cols)
        .filter(timeline.is_home())
        .select(
            "symbol",
            timeline.time().alias(TIME_COLUMN),
            "price_ratio",
            *rolling_cols,
            "swap_share",
        )
    )


def rank_by_liquidity(hourly_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top symbols per market and day, ranked by turnover in the previous seven days."""
    window_days = 7
    turnover = F.col("quote_volume_7d")
    daily_df = hourly_df.groupBy(
        *SERIES_KEY,
        clock.timestamp_to_slot(TIME_COLUMN, clock.SECONDS_PER_DAY).alias(DAYS.slot),
    ).agg(F.sum("quote_volume").alias("quote_volume"))
    candidates_df = (
        DAYS.overlap(daily_df, before=window_days)
        .withColumn(
            "quote_volume_7d",
            F.sum("quote_volume").over(DAYS.window().rangeBetween(-window_days, -1)),
        )
        .filter(DAYS.is_home() & (turnover > 0))
        .select(
            *SERIES_KEY,
            clock.epoch_day_to_date(F.col(DAYS.slot)).alias("day"),
            turnover,
        )
    )
    group_keys = ["market", "day"]
    totals_df = candidates_df.groupBy(*group_keys).agg(
        F.sum(turnover).alias("market_turnover")
    )
    return (
        top_n_per_group(
            candidates_df, group_keys, [F.round(turnover).desc(), "symbol"], top_n
        )
        .join(totals_df, group_keys)
        .select(
            *group_keys,
            "symbol",
            "place",
            turnover,
            (turnover / F.col("market_turnover")).alias("share"),
        )
    )


def compute_market_index(hourly_df: DataFrame) -> DataFrame:
    """Compute an equal-weighted hourly index per market, with advance/decline counts."""
    close = F.col("close")
    prev_close = F.col("previous_close")
    breadth_df = (
        with_growth(hourly_df)
        .groupBy("market", MARKET_HOURS.slot)
        .agg(
            F.count("*").alias("members"),
            F.count_if(close > prev_close).alias("advancing"),
            F.count_if(close < prev_close).alias("declining"),
            F.avg("growth").alias("mean_growth"),
        )
    )
    return MARKET_HOURS.compound(breadth_df, total_growth="mean_growth").select(
        "market",
        MARKET_HOURS.time().alias(TIME_COLUMN),
        "members",
        "advancing",
        "declining",
        "mean_growth",
        (INDEX_BASE * F.col("total_growth")).alias("index_level"),
    )


def momentum_quintiles(hourly_df: DataFrame) -> DataFrame:
    """Compute the mean 24-hour forward return per market, hour and trailing-return quintile.

    The 24-hour signal ends at the last close before the entry hour, avoiding look-ahead bias.
    """

    def value_at_offset(col_name: str, offset: int) -> Column:
        return F.first(col_name).over(HOURS.window().rangeBetween(offset, offset))

    factor_cols = {
        "signal": value_at_offset("close", -1)
        / value_at_offset("close", -1 - HOURS_PER_DAY),
        "growth": value_at_offset("avg_price_1m", HOURS_PER_DAY)
        / F.col("avg_price_1m"),
    }
    eligible_df = (
        HOURS.overlap(hourly_df, before=HOURS_PER_DAY + 1, after=HOURS_PER_DAY)
        .withColumns(factor_cols)
        .filter(
            HOURS.is_home() & F.col("signal").isNotNull() & F.col("growth").isNotNull()
        )
        .select(*SERIES_KEY, TIME_COLUMN, *factor_cols)
    )
    quintile = F.expr("CAST(1 + 5 * (place - 1) DIV group_size AS INT)")
    return (
        with_group_rank(eligible_df, [TIME_COLUMN, "market"], ["signal", "symbol"])
        .groupBy("market", TIME_COLUMN, quintile.alias("quintile"))
        .agg(
            F.count("*").alias("members"),
            F.avg("signal").alias("mean_signal"),
            F.avg("growth").alias("mean_growth"),
        )
    )
