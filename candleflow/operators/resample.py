"""Resample sparse minute bars into gap-free bars with entry prices.

The result is equivalent to forward-filling every minute, adding its average prices, and aggregating
into bars that take the first non-null open and average prices. Materializing every minute would
greatly inflate a sparse series, so the same bars are computed in three steps:

1. aggregate the delivered minutes of each bar, flagging where missing ones affect the result;
2. fill the gaps between bars, forward-filling the previous close;
3. apply that close, which fully determines the values of a missing minute.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.functions import clock
from candleflow.operators.minutes import VWAP_MINUTES
from candleflow.operators.timeline import MINUTES, Timeline, preceding_frame
from candleflow.runtime import checkpoint
from candleflow.schema import ACTIVITY_COLUMNS, BAR_KEY, SERIES_KEY


def hourly_bars(minutes: DataFrame) -> DataFrame:
    """Resample deduplicated minute bars into gap-free hourly bars with entry prices."""
    return resample(minutes, 60).drop("real_minutes")


def resample(minutes: DataFrame, width: int = 60) -> DataFrame:
    """Return gap-free bars of ``width`` minutes, with entry prices and a ``real_minutes`` count."""
    if width < VWAP_MINUTES or MINUTES.block_size % width:
        raise ValueError(
            f"width must divide a day and be at least {VWAP_MINUTES} minutes"
        )
    timeline = Timeline(SERIES_KEY, "bar", width * clock.SECONDS_PER_MINUTE)
    partial_bars = checkpoint(
        _aggregate_delivered_minutes(MINUTES.index(minutes), width)
    )
    bars = timeline.fill(partial_bars, previous=["close"], upcoming=["opening"])
    return _apply_gap_fill(bars, width)


def _aggregate_delivered_minutes(minutes: DataFrame, width: int) -> DataFrame:
    """Aggregate each bar's delivered minutes, using only data from the same day.

    ``high_inherits`` and ``low_inherits`` flag bars in which a minute needs an earlier day's close.
    ``opening`` lists the volumes that the five-minute VWAP can depend on: the sum of the bar's
    first five minutes, and individual minutes until just after the day's first close.
    """
    day_window = MINUTES.window()
    lookahead = VWAP_MINUTES - 1
    lagged = minutes.withColumn(
        "close_at", F.expr("nvl2(close, minute, NULL)")
    ).withColumns(
        {
            "prior_minute": F.lag("minute").over(day_window),
            "prior_close": F.last("close", ignorenulls=True).over(
                preceding_frame(day_window)
            ),
            "first_close_at": F.min("close_at").over(preceding_frame(day_window)),
        }
    )
    follows_gap = f"(minute % {width} > 0 AND NOT prior_minute <=> minute - 1)"
    avg_price = "coalesce(try_divide(zeroifnull(quote_volume), volume), open, close)"
    # Column name -> (per-minute expression, aggregate expression that merges those values).
    agg_specs = {
        "open": ("coalesce(open, close)", "min_by(open, open_at)"),
        "open_at": ("nvl2(coalesce(open, close), minute, NULL)", "min(open_at)"),
        "avg_price_1m": (avg_price, "min_by(avg_price_1m, avg_price_1m_at)"),
        "avg_price_1m_at": (f"nvl2({avg_price}, minute, NULL)", "min(avg_price_1m_at)"),
        "close": ("close", "max_by(close, close_at)"),
        "close_at": ("close_at", "max(close_at)"),
        "first_minute": ("minute", "min(first_minute)"),
        "last_minute": ("minute", "max(last_minute)"),
        "real_minutes": ("1", "sum(real_minutes)"),
        **{name: (name, f"sum({name})") for name in ACTIVITY_COLUMNS},
    }
    for name, row_fn, agg_fn in (("high", "greatest", "max"), ("low", "least", "min")):
        price = f"coalesce({name}, close, prior_close)"
        needs_earlier_close = (
            f"prior_close IS NULL AND ({follows_gap} OR {price} IS NULL)"
        )
        agg_specs[name] = (
            f"{row_fn}({price}, IF({follows_gap}, prior_close, NULL))",
            f"{agg_fn}({name})",
        )
        agg_specs[f"{name}_inherits"] = needs_earlier_close, f"bool_or({name}_inherits)"
    volume_bucket = f"""
        CASE WHEN first_close_at IS NULL OR minute <= first_close_at + {lookahead} THEN minute
             WHEN minute % {width} <= {lookahead} THEN minute - minute % {width} + {lookahead} END"""
    volume_struct = (
        "nvl2(listed_at, struct(listed_at AS minute, volume, quote_volume), NULL)"
    )
    opening = f"struct(sort_array(collect_list({volume_struct})) AS volumes, max(last_minute) AS ends_at)"

    group_keys = [*MINUTES.partition, "bar"]
    aggregates = [
        F.expr(f"{agg_sql} AS {name}") for name, (_, agg_sql) in agg_specs.items()
    ]
    # collect_list disables Spark's fast hash aggregation, so pre-aggregate without it first.
    return (
        lagged.selectExpr(
            *MINUTES.partition,
            f"minute DIV {width} AS bar",
            f"{volume_bucket} AS listed_at",
            *(f"{row_sql} AS {name}" for name, (row_sql, _) in agg_specs.items()),
        )
        .groupBy(*group_keys, "listed_at")
        .agg(*aggregates)
        .groupBy(*group_keys)
        .agg(*aggregates, F.expr(opening).alias("opening"))
        .drop(MINUTES.block, "close_at")
    )


def _apply_gap_fill(bars: DataFrame, width: int) -> DataFrame:
    """Adjust each bar for its missing minutes, treating them as flat at the previous close."""
    bar_start = f"bar * {width}"
    close = "coalesce(close, previous_close)"
    ends_with_gap = (
        f"is_filled OR (bar < last_slot AND last_minute < {bar_start} + {width - 1})"
    )

    def first_price_sql(name: str) -> str:
        return f"IF({name}_at = {bar_start}, {name}, coalesce(previous_close, {name}))"

    def candidate_prices_sql(name: str) -> str:
        return f"{name}, IF({name}_inherits, previous_close, NULL), IF({ends_with_gap}, {close}, NULL)"

    return bars.selectExpr(
        *BAR_KEY,
        f"{first_price_sql('open')} AS open",
        f"greatest({candidate_prices_sql('high')}) AS high",
        f"least({candidate_prices_sql('low')}) AS low",
        f"{close} AS close",
        *(f"zeroifnull({name}) AS {name}" for name in ACTIVITY_COLUMNS),
        f"{first_price_sql('avg_price_1m')} AS avg_price_1m",
        f"coalesce({_opening_vwap(width)}, {first_price_sql('open')}) AS avg_price_5m",
        "zeroifnull(real_minutes) AS real_minutes",
    )


def _opening_vwap(width: int) -> str:
    """Return SQL for the first non-null five-minute VWAP up to the bar's first minute with an open.

    That is the bar's very first minute, except before a series' first close. Only then can the
    five-minute window extend into the next bar.
    """
    bar_start = f"bar * {width}"
    lookahead = VWAP_MINUTES - 1
    search_start = f"IF(bar = first_slot, first_minute, {bar_start})"
    search_end = f"nvl2(previous_close, {bar_start}, coalesce(open_at, {bar_start} + {width - 1}))"
    series_end = """
        CASE last_slot - bar WHEN 0 THEN last_minute WHEN 1 THEN upcoming_opening.ends_at END"""
    volumes = "coalesce(opening.volumes, array()) || coalesce(upcoming_opening.volumes, array())"

    def window_sum_sql(name: str) -> str:
        term = f"IF(part.minute >= m AND part.minute <= m + {lookahead}, zeroifnull(part.{name}), 0)"
        return f"aggregate({volumes}, 0D, (so_far, part) -> so_far + {term})"

    ratio = f"try_divide({window_sum_sql('quote_volume')}, {window_sum_sql('volume')})"
    vwap = f"IF(m + {lookahead} > {series_end}, NULL, {ratio})"
    first_vwap = f"get(array_compact(transform(sequence({search_start}, {search_end}), m -> {vwap})), 0)"
    # The search is interpreted and slow, so skip it when all five minutes are missing (no volume).
    opens_with_gap = f"previous_close IS NOT NULL AND (is_filled OR first_minute > {bar_start} + {lookahead})"
    return f"IF({opens_with_gap}, NULL, {first_vwap})"
