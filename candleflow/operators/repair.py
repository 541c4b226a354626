"""Detect damaged hours within stored history and upsert rebuilt bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.functions import clock
from candleflow.functions.barriers import DEFAULT_GRID, BarrierGrid, parse_label_columns
from candleflow.operators.gaps import history_holes
from candleflow.operators.hours import HOURS_PER_DAY
from candleflow.operators.labels import PATH_INPUTS, with_grid_labels
from candleflow.operators.minutes import deduplicate_minutes_by_day
from candleflow.operators.resample import hourly_bars
from candleflow.operators.timeline import HOURS, running_last
from candleflow.runtime import checkpoint, scratch_table
from candleflow.schema import (
    BAR_KEY,
    HOURLY_COLUMNS,
    HOURLY_VALUE_COLUMNS,
    SERIES_KEY,
    TIME_COLUMN,
)

SERIES_DAY_KEY = (*SERIES_KEY, "day")


def find_damaged_days(history: DataFrame) -> DataFrame:
    """List the missing or suspiciously flat ``hours`` for each series and epoch ``day``."""
    first_slot, last_slot = (
        clock.timestamp_to_slot(name, clock.SECONDS_PER_HOUR)
        for name in ("first_hour", "last_hour")
    )
    day_start = F.col("day") * HOURS_PER_DAY
    days = F.sequence(
        F.floor(first_slot / HOURS_PER_DAY), F.floor(last_slot / HOURS_PER_DAY)
    )
    hours = F.sequence(
        F.greatest(first_slot, day_start),
        F.least(last_slot, day_start + HOURS_PER_DAY - 1),
    )
    return (
        history_holes(history)
        .withColumn("day", F.explode(days))
        .groupBy(*SERIES_DAY_KEY)
        .agg(F.flatten(F.collect_list(hours)).alias("hours"))
    )


def explode_damaged_hours(damaged_days: DataFrame) -> DataFrame:
    """Explode the output of :func:`find_damaged_days` into one row per hour."""
    hours = damaged_days.select(*SERIES_KEY, F.explode("hours").alias(HOURS.slot))
    return hours.select(*SERIES_KEY, HOURS.time().alias(TIME_COLUMN))


def resample_hourly_within_days(
    bars: DataFrame, priority: Sequence[Column]
) -> DataFrame:
    """Resample each ``day`` to hourly bars independently, so gaps are not filled across days."""
    # Append the day to the market key to isolate each day. Markets are folder names, so they
    # never contain a slash.
    keyed_by_day = bars.withColumn("market", F.concat_ws("/", "market", "day"))
    hours = hourly_bars(deduplicate_minutes_by_day(keyed_by_day, priority))
    return hours.withColumn("market", F.substring_index("market", "/", 1)).select(
        *HOURLY_COLUMNS
    )


def upsert_repaired_hours(
    stored: DataFrame, repaired: DataFrame, grid: BarrierGrid = DEFAULT_GRID
) -> DataFrame:
    """Upsert the ``repaired`` hours into ``stored``, permanently flagging them ``is_repaired``.

    ``stored`` must include ``grid.horizon`` rows before and after every repaired hour. Repaired
    hours and rows whose lookahead window includes one are flagged ``is_restated``: their ``grid``
    labels are recomputed and stale labels from other grids are nulled. Other rows are unchanged.
    """
    is_new = F.col("new").isNotNull()
    was_repaired = (
        F.col("is_repaired") if "is_repaired" in stored.columns else F.lit(False)
    )
    values = {name: F.nvl2("new", f"new.{name}", name) for name in HOURLY_VALUE_COLUMNS}
    flags = {"is_new": is_new, "is_repaired": is_new | was_repaired.eqNullSafe(True)}
    incoming = repaired.select(*BAR_KEY, F.struct(*HOURLY_VALUE_COLUMNS).alias("new"))
    merged = (
        stored.join(incoming, [*BAR_KEY], "full")
        .withColumns(values | flags)
        .drop("new")
    )
    merged = scratch_table(merged, "spliced")
    columns = [name for name in merged.columns if name != "is_new"]
    restated = _recompute_affected_labels(merged, grid)
    if "staged_at" in columns:
        # Inserted hours inherit the preceding batch's staged_at. A null sorts oldest, so the next
        # merge would drop them.
        merged = HOURS.carry(merged, batch_before=running_last(F.col("staged_at")))
        merged = merged.withColumn("staged_at", F.coalesce("staged_at", "batch_before"))

    stored_labels = parse_label_columns(columns)
    grid_labels = [pair.column for pair in grid.pairs]
    label_exprs = (
        f"IF(fresh IS NULL, {name if name in stored_labels else 'NULL'}, "
        f"{f'fresh.{name}' if name in grid_labels else 'NULL'}) AS {name}"
        for name in dict.fromkeys([*stored_labels, *grid_labels])
    )
    return merged.join(restated, [*BAR_KEY], "left").selectExpr(
        *(f"`{name}`" for name in columns if name not in stored_labels),
        *label_exprs,
        "fresh IS NOT NULL AS is_restated",
    )


def _recompute_affected_labels(merged: DataFrame, grid: BarrierGrid) -> DataFrame:
    """Recompute labels, as the struct ``fresh``, for rows with a new hour within their horizon."""
    is_affected = F.max("is_new").over(HOURS.window().rowsBetween(0, grid.horizon))
    flagged = checkpoint(
        HOURS.overlap_rows(
            merged.select(*BAR_KEY, *PATH_INPUTS, "is_new"), after=grid.horizon
        )
        .withColumn("sees_new", is_affected)
        .filter(HOURS.is_home())
        .select(*BAR_KEY, *PATH_INPUTS, "sees_new")
    )
    labels = F.struct(*(pair.column for pair in grid.pairs))
    return (
        with_grid_labels(flagged, grid)
        .filter("sees_new")
        .select(*BAR_KEY, labels.alias("fresh"))
    )
