"""Validate, deduplicate and gap-fill raw minute rows into regular one-minute series."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.functions import clock, names
from candleflow.functions.bars import vwap
from candleflow.functions.numbers import finite_or_null
from candleflow.operators.skew import top_n_per_group
from candleflow.operators.timeline import MINUTES
from candleflow.schema import (
    ACTIVITY_COLUMNS,
    MINUTE_VALUE_COLUMNS,
    RAW_RENAMES,
    SERIES_KEY,
    TIME_COLUMN,
    value_type,
)

# Window length, in minutes, of the multi-minute VWAP entry price.
VWAP_MINUTES = 5
# Row count per series and day (1,440 minutes) above which rows are deduplicated before the shuffle.
SKEWED_DAY_LINES = 20_000
# Skew is estimated from a sample in which a day at the threshold has about this many rows.
_SKEW_SAMPLE_LINES = 200


def find_invalid_rows(raw: DataFrame, unit: str = "ms") -> DataFrame:
    """Return raw rows with a missing, implausible or unaligned timestamp, with the ``reason``."""
    epoch = F.col("open_time")
    reason = (
        F.when(epoch.isNull(), "no_time")
        .when(~clock.is_plausible_epoch(epoch, unit), "implausible_time")
        .when(~clock.is_whole_minute(epoch, unit), "off_minute")
    )
    return raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def normalise_values(raw: DataFrame) -> DataFrame:
    """Rename raw columns to the bar schema and replace non-finite numbers with null."""
    finite_values = {
        name: finite_or_null(name)
        for name in MINUTE_VALUE_COLUMNS
        if value_type(name) == "double"
    }
    return raw.withColumnsRenamed(RAW_RENAMES).withColumns(finite_values)


def to_canonical_bars(raw: DataFrame, time: Column) -> DataFrame:
    """Convert raw rows to bars with a dashed symbol and ``time`` as their start time."""
    return (
        normalise_values(raw)
        .withColumns({"symbol": names.dashed(F.col("symbol")), TIME_COLUMN: time})
        .drop("open_time", "close_time", "ignore", "landed_at")
    )


def to_valid_bars(raw: DataFrame, unit: str = "ms") -> DataFrame:
    """Convert minute-aligned raw rows to bars, without deduplicating."""
    epoch = F.col("open_time")
    aligned = raw.filter(clock.is_whole_minute(epoch, unit))
    return to_canonical_bars(aligned, clock.epoch_to_timestamp(epoch, unit))


def delivery_priority(
    suffix: str = names.CSV_SUFFIX, position: Sequence[str] = ("file_name", "line_no")
) -> list[Column]:
    """Return the deduplication sort keys: prefer daily files, then the later ``position``."""
    return [names.is_daily_file(F.col("file_name"), suffix), *map(F.col, position)]


def deduplicate_minutes(bars: DataFrame, priority: Sequence[Column]) -> DataFrame:
    """Keep the entire row with the highest ``priority`` for each series and minute.

    This takes one scan and one shuffle. Each task deduplicates its own rows before the shuffle,
    so duplicates cannot cause skew and no skew detection is needed.
    """
    sort_order = [column.desc() for column in priority]
    return top_n_per_group(
        MINUTES.index(bars), [MINUTES.slot, *SERIES_KEY], sort_order, 1
    ).drop("place")


def deduplicate_minutes_by_day(
    bars: DataFrame,
    priority: Sequence[Column],
    crowded_lines: int = SKEWED_DAY_LINES,
    is_crowded: bool | None = None,
) -> DataFrame:
    """Return the same rows as :func:`deduplicate_minutes`, for jobs that then process whole days.

    Normally this partitions by series and day, and downstream minute operators reuse the shuffle
    and sort. If duplicates skew any day, they are removed first, at the cost of a second shuffle.
    Detecting skew takes a pass over the keys, unless the caller provides ``is_crowded``.
    """
    bars = MINUTES.index(bars)
    if is_crowded is None:
        is_crowded = _has_crowded_day(bars, crowded_lines)
    if is_crowded:
        return deduplicate_minutes(bars, priority)
    sort_order = [column.desc() for column in priority]
    day_window = Window.partitionBy(*MINUTES.partition).orderBy(
        MINUTES.slot, *sort_order
    )
    is_duplicate = F.lag(MINUTES.slot).over(day_window).eqNullSafe(F.col(MINUTES.slot))
    return (
        bars.withColumn("is_repeat", is_duplicate)
        .filter(~F.col("is_repeat"))
        .drop("is_repeat")
    )


def _has_crowded_day(bars: DataFrame, crowded_lines: int) -> bool:
    fraction = min(1.0, _SKEW_SAMPLE_LINES / crowded_lines)
    daily_counts = bars.sample(fraction, seed=0).groupBy(*MINUTES.partition).count()
    return not daily_counts.filter(F.col("count") > crowded_lines * fraction).isEmpty()


def clean_minutes(raw: DataFrame, unit: str = "ms") -> DataFrame:
    """Validate and deduplicate raw rows into one bar per series and minute."""
    return deduplicate_minutes_by_day(to_valid_bars(raw, unit), delivery_priority())


def fill_missing_minutes(minutes: DataFrame, in_use: Sequence[str] = ()) -> DataFrame:
    """Fill gaps between each series' first and last minute, flagging added rows as ``is_filled``.

    A missing close is forward-filled, other missing prices default to the minute's close, and
    missing activity defaults to 0. An added minute is therefore a flat bar without trades. List
    all value columns used downstream in ``in_use`` so the whole job shares one scan and shuffle.
    """
    bars = MINUTES.index(minutes).select(
        *MINUTES.partition, MINUTES.slot, *MINUTE_VALUE_COLUMNS
    )
    close = F.coalesce("close", "previous_close")
    return (
        MINUTES.fill(bars, previous=["close"], in_use=in_use)
        .withColumns(
            {
                "close": close,
                **{name: F.coalesce(name, close) for name in ("open", "high", "low")},
                **{name: F.zeroifnull(name) for name in ACTIVITY_COLUMNS},
            }
        )
        .drop("first_slot", "last_slot")
    )


def with_average_prices(
    filled_minutes: DataFrame, length: int = VWAP_MINUTES
) -> DataFrame:
    """Add the VWAP of each minute and of the ``length``-minute window starting at that minute.

    Both fall back to the minute's open. The windowed VWAP also falls back at the end of a series,
    where its sums are null rather than partial.
    """
    window = MINUTES.window()
    forward_sums = {
        f"{name}_{length}m": reduce(
            add,
            (F.lead(name, offset).over(window) for offset in range(1, length)),
            F.col(name),
        )
        for name in ("quote_volume", "volume")
    }
    return (
        MINUTES.overlap(filled_minutes, after=length - 1)
        .withColumns(forward_sums)
        .filter(MINUTES.is_home())
        .withColumns(
            {
                "avg_price_1m": vwap("quote_volume", "volume"),
                f"avg_price_{length}m": vwap(*forward_sums),
            }
        )
    )
