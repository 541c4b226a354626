"""Backfill planning: compute per-series watermarks and the archives needed to update them."""

import math
from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.functions import clock, names
from candleflow.functions.barriers import DEFAULT_HORIZON
from candleflow.operators.hours import HOURS_PER_DAY
from candleflow.schema import FILE, SERIES_KEY, TIME_COLUMN

# Default watermark for a series with no history, chosen so that the lookback starts on the first
# day of source data.
COLD_START_DATE = date(2017, 9, 3)


def lookback_days(horizon: int = DEFAULT_HORIZON) -> int:
    """Return the days to reprocess before the watermark to recompute all provisional labels."""
    return 1 + math.ceil(horizon / HOURS_PER_DAY)


def watermark_or_cold_start(last_hour: Column) -> Column:
    """Return the latest stored hour of a series, defaulting to ``COLD_START_DATE``."""
    return F.coalesce(last_hour, clock.utc_midnight(F.lit(COLD_START_DATE)))


def restart_day(last_hour: Column, horizon: int = DEFAULT_HORIZON) -> Column:
    """Return the UTC date from which a series is recomputed."""
    return F.date_sub(
        clock.utc_date(watermark_or_cold_start(last_hour)), lookback_days(horizon)
    )


def get_series_bounds(hourly_df: DataFrame) -> DataFrame:
    """Return ``first_hour``, ``last_hour`` and the ``stored_hours`` count for each series."""
    return hourly_df.groupBy(*SERIES_KEY).agg(
        F.min(TIME_COLUMN).alias("first_hour"),
        F.max(TIME_COLUMN).alias("last_hour"),
        F.count("*").alias("stored_hours"),
    )


def is_sentinel(sentinels: Mapping[str, str]) -> Column:
    """Return whether a row's dashed symbol is the sentinel symbol for its market."""
    conditions = (
        (F.col("market") == market) & (F.col("symbol") == symbol)
        for market, symbol in sentinels.items()
    )
    return reduce(or_, conditions, F.lit(False))


def get_sentinel_bounds(
    history_df: DataFrame, sentinels: Mapping[str, str]
) -> DataFrame:
    """Return :func:`get_series_bounds` for each market's sentinel symbol, if it has any rows."""
    return get_series_bounds(history_df.filter(is_sentinel(sentinels))).drop("symbol")


def watermarks(
    universe_df: DataFrame,
    history_df: DataFrame,
    settings_df: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    market_bounds_df: DataFrame | None = None,
) -> DataFrame:
    """Return each series in the universe with market settings, stored range and ``restart_day``.

    Watermarks are tracked per series so that new and lagging series catch up. If
    ``market_bounds_df`` from :func:`get_sentinel_bounds` is given, its bounds apply to every series
    in the market instead. It and ``settings_df`` have one row per market and are broadcast.
    """
    series_df = universe_df.join(F.broadcast(settings_df), "market")
    if market_bounds_df is None:
        bounds_df = get_series_bounds(history_df).withColumnRenamed(
            "symbol", "dashed_symbol"
        )
        joined_df = series_df.join(bounds_df, ["market", "dashed_symbol"], "left")
    else:
        joined_df = series_df.join(F.broadcast(market_bounds_df), "market", "left")
    watermark = watermark_or_cold_start(F.col("last_hour"))
    return joined_df.withColumns(
        {
            "stored_hours": F.zeroifnull("stored_hours"),
            "watermark": watermark,
            "restart_day": restart_day(F.col("last_hour"), horizon),
            "days_behind": F.datediff("as_of", clock.utc_date(watermark)),
        }
    )


def plan_periods(series_df: DataFrame) -> DataFrame:
    """Split each series' date range, ``restart_day`` through ``as_of``, into archive periods.

    A full month uses one ``monthly`` archive, unless that cannot have been published yet. Only the
    remaining months are exploded into days, which use ``daily`` archives.
    """
    start_date = F.col("restart_day")
    as_of = F.col("as_of")
    month = F.col("month")
    start_month = F.trunc(start_date, "month")
    current_month = F.trunc(as_of, "month")
    month_offsets = F.sequence(
        F.lit(0), F.months_between(current_month, start_month).cast("int")
    )
    first_unpublished_month = F.add_months(
        current_month, F.when(F.col("last_month_published"), 0).otherwise(-1)
    )
    is_monthly = (month >= start_date) & (month < first_unpublished_month)
    last_period_start = F.when(is_monthly, month).otherwise(
        F.least(F.last_day(month), as_of)
    )
    epoch_days = F.sequence(
        F.unix_date(F.greatest(month, start_date)), F.unix_date(last_period_start)
    )
    return (
        series_df.filter(start_date <= as_of)
        .withColumn("month", F.explode(month_offsets))
        .withColumn("month", F.add_months(start_month, month))
        .withColumn("granularity", F.when(is_monthly, "monthly").otherwise("daily"))
        .withColumn("period_start", F.explode(epoch_days))
        .withColumn("period_start", clock.epoch_day_to_date(F.col("period_start")))
    )


def build_archive_manifest(series_df: DataFrame, *extra_cols: str) -> DataFrame:
    """List the archives needed to update the :func:`watermarks` series, keeping ``extra_cols``."""
    file_name = names.archive_name(
        F.col("symbol"), F.col("granularity"), F.col("period_start")
    )
    return with_archive_urls(
        plan_periods(series_df).withColumn("file_name", file_name)
    ).select(
        *SERIES_KEY,
        "granularity",
        "period_start",
        "file_name",
        "url",
        "checksum_url",
        *extra_cols
    )


def with_archive_urls(archives_df: DataFrame) -> DataFrame:
    """Add each archive's ``url`` and ``checksum_url``, built from ``base_url`` and the file name."""
    url = names.archive_url(
        *map(F.col, ("base_url", "granularity", "symbol", "file_name"))
    )
    return archives_df.withColumns(
        {"url": url, "checksum_url": F.concat(url, F.lit(names.CHECKSUM_SUFFIX))}
    )


def exclude_series(df: DataFrame, completed_df: DataFrame) -> DataFrame:
    """Drop rows of ``df`` (undashed symbols) whose series is in ``completed_df`` (dashed symbols)."""
    completed_keys_df = completed_df.select(
        "market", F.col("symbol").alias("done_symbol")
    ).distinct()
    return (
        df.withColumn("done_symbol", names.dashed(F.col("symbol")))
        .join(completed_keys_df, ["market", "done_symbol"], "left_anti")
        .select(*df.columns)
    )


def find_pending_archives(
    manifest_df: DataFrame, verification_df: DataFrame
) -> DataFrame:
    """Return the manifest's archives that are missing or unverified, with the ``reason``."""
    return (
        manifest_df.join(verification_df.select(*FILE, "verdict"), list(FILE), "left")
        .select(
            *manifest_df.columns, F.coalesce("verdict", F.lit("absent")).alias("reason")
        )
        .filter(F.col("reason") != "match")
    )
