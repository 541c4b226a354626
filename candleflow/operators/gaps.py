"""Missing data detection: gaps in minute bars, market outages and gaps in the hourly history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.operators.timeline import (
    HOURS,
    MARKET_MINUTES,
    MINUTES,
    running_last,
    running_last_by_row,
    total,
)
from candleflow.runtime import checkpoint
from candleflow.schema import SERIES_KEY


def _gap_columns(prev_minute: Column, next_minute: Column, name: str) -> list[Column]:
    """Return start, end and length columns for the gap strictly between two minute slots."""
    return [
        MINUTES.time(prev_minute + 1).alias(f"{name}_start"),
        MINUTES.time(next_minute - 1).alias(f"{name}_end"),
        (next_minute - prev_minute - 1).alias("minutes"),
    ]


def find_minute_gaps(minute_df: DataFrame) -> DataFrame:
    """Find each run of missing minutes, with its forward-fill price and the next open."""
    minute = F.col(MINUTES.slot)
    prev_minute = F.col("previous_minute")
    last_close = running_last_by_row(F.col("close"), "open")
    return (
        MINUTES.carry(
            minute_df, previous_minute=running_last(minute), fill_price=last_close
        )
        .filter(minute > prev_minute + 1)
        .select(
            *SERIES_KEY,
            *_gap_columns(prev_minute, minute, "gap"),
            "fill_price",
            F.col("open").alias("next_open"),
        )
    )


def market_outages(bars_df: DataFrame, min_live_series: int = 3) -> DataFrame:
    """Find intervals in which a market has no bars while at least ``min_live_series`` are live.

    A series is live from its first minute to its last. ``bars_df`` need not be deduplicated.
    """
    minute = F.col(MINUTES.slot)
    prev_minute = F.col("previous_minute")
    indexed_df = MINUTES.index(bars_df)
    live_deltas = F.stack(F.lit(2), "first", F.lit(1), "last", F.lit(-1))
    deltas_df = (
        indexed_df.groupBy(*SERIES_KEY)
        .agg(F.min(minute).alias("first"), F.max(minute).alias("last"))
        .select("market", live_deltas.alias(MINUTES.slot, "change"))
    )
    observed_minutes_df = checkpoint(
        indexed_df.select("market", minute, F.lit(0).alias("change"))
        .unionByName(deltas_df)
        .groupBy("market", minute)
        .agg(F.sum("change").alias("change"))
    )
    return (
        MARKET_MINUTES.carry(
            observed_minutes_df,
            previous_minute=running_last(minute),
            live_series=total(F.col("change")),
        )
        .filter((minute > prev_minute + 1) & (F.col("live_series") >= min_live_series))
        .select("market", *_gap_columns(prev_minute, minute, "outage"), "live_series")
    )


def history_holes(history_df: DataFrame, min_flat_hours: int = 6) -> DataFrame:
    """Find runs of ``missing`` hours, and ``flat`` (no-trade) runs that suggest a missing archive."""
    is_flat = (F.col("volume") == 0) & (F.col("trade_num") == 0)
    first_slot = F.col("first_slot")
    last_slot = F.col("last_slot")
    state = F.col("state")
    run_length = last_slot - first_slot + 1
    return (
        HOURS.runs(history_df, is_flat)
        .filter(state.isNull() | (state & (run_length >= min_flat_hours)))
        .select(
            *SERIES_KEY,
            HOURS.time(first_slot).alias("first_hour"),
            HOURS.time(last_slot).alias("last_hour"),
            F.when(state, "flat").otherwise("missing").alias("kind"),
            run_length.alias("hours"),
        )
    )


def silences(
    bars_df: DataFrame, min_minutes: int, known_gaps_df: DataFrame | None = None
) -> DataFrame:
    """Find each series' gaps of at least ``min_minutes``, bounded by ``last_seen`` and ``next_seen``.

    The unbounded gaps before the first and after the last minute are included, with one bound null.
    The result can therefore serve as incremental state: pass it back as ``known_gaps_df`` to merge
    in more bars, in any order.

    Uses a sweep line: each observed minute covers the next ``min_minutes``, and a gap is an
    interval with zero coverage.
    """
    minute = F.col(MINUTES.slot)
    delta = F.col("change")
    bounds_df = (
        MINUTES.index(bars_df)
        .groupBy(*SERIES_KEY, F.floor(minute / min_minutes))
        .agg(F.max(minute).alias("last_seen"), F.min(minute).alias("next_seen"))
        .select(*SERIES_KEY, "last_seen", "next_seen")
    )
    if known_gaps_df is not None:
        bounds_df = bounds_df.unionByName(known_gaps_df.select(*bounds_df.columns))
    coverage_deltas = F.stack(
        F.lit(2), "next_seen", F.lit(1), F.col("last_seen") + min_minutes, F.lit(-1)
    )
    deltas_df = checkpoint(
        bounds_df.select(*SERIES_KEY, coverage_deltas.alias(MINUTES.slot, "change"))
        .filter(minute.isNotNull())
        .groupBy(*SERIES_KEY, minute)
        .agg(F.sum(delta).alias("change"))
        .filter(delta != 0)
    )
    closed_gaps_df = (
        MINUTES.carry(deltas_df, covered_until=running_last(minute), depth=total(delta))
        .filter(F.col("depth") == 0)
        .select(*SERIES_KEY, "covered_until", minute.alias("next_seen"))
    )
    open_gaps_df = deltas_df.groupBy(*SERIES_KEY).agg(
        F.max(minute).alias("covered_until")
    )
    return closed_gaps_df.unionByName(open_gaps_df, allowMissingColumns=True).select(
        *SERIES_KEY,
        (F.col("covered_until") - min_minutes).alias("last_seen"),
        "next_seen",
    )


def build_gap_alerts(gaps_df: DataFrame) -> DataFrame:
    """Return the bounded gaps from :func:`silences`, with their first and last missing minute."""
    return gaps_df.dropna(subset=["last_seen", "next_seen"]).select(
        *SERIES_KEY, *_gap_columns(F.col("last_seen"), F.col("next_seen"), "gap")
    )
