"""Tables maintained incrementally from a stream of raw minute rows.

Corrections can arrive weeks late, so no watermark is used. State is kept in stored tables instead,
and each micro-batch reads and rewrites only the series and days that it can affect.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleflow.functions import clock
from candleflow.functions.bars import flat_bar
from candleflow.operators.gaps import silences
from candleflow.operators.hours import HOURS_PER_DAY
from candleflow.operators.minutes import (
    VWAP_MINUTES,
    deduplicate_minutes,
    delivery_priority,
    find_invalid_rows,
    to_valid_bars,
)
from candleflow.operators.resample import hourly_bars
from candleflow.operators.skew import join_lookup
from candleflow.operators.timeline import HOURS
from candleflow.runtime import checkpoint
from candleflow.schema import HOURLY_COLUMNS, MINUTE_COLUMNS, SERIES_KEY, TIME_COLUMN
from candleflow.sources.store import Store
from candleflow.streaming.runner import Schedule, append_batch

# Minimum gap length that triggers an alert.
ALERT_MINUTES = 30


def get_minute_store(spark: SparkSession, folder: str) -> Store:
    """Return a table with one bar per series and minute, partitioned by series and day."""
    return Store(spark, folder, chunk_days=1)


def get_gap_store(spark: SparkSession, folder: str) -> Store:
    """Return the table maintained by :func:`track_gaps`, partitioned by series."""
    return Store(spark, folder, time=None)


def _upsert(bars_df: DataFrame, store: Store) -> None:
    store = store.snapshot()
    combined_df = (
        bars_df.unionByName(store.read(store.parts_of(bars_df)))
        if store.exists()
        else bars_df
    )
    store.replace_parts(
        deduplicate_minutes(combined_df, delivery_priority()).select(*bars_df.columns)
    )


def upsert_minutes(
    raw_df: DataFrame, store: Store, rejects_table: str, config: Schedule
) -> StreamingQuery:
    """Upsert the highest-priority version of each minute; quarantine rows with invalid times."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(find_invalid_rows(batch_df), rejects_table, batch_id)
        _upsert(to_valid_bars(batch_df), store)

    return config.for_each_batch(raw_df, process_batch)


def maintain_hourly_bars(
    raw_df: DataFrame, minute_store: Store, hourly_store: Store, config: Schedule
) -> StreamingQuery:
    """Incrementally update gap-filled hourly bars so that they match a full rebuild.

    Series without new minutes are left untouched.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_bars_df = to_valid_bars(batch_df)
        _upsert(new_bars_df, minute_store)
        if (hourly_snapshot := hourly_store.snapshot()).exists():
            hourly_snapshot.replace_parts(
                _recompute_partitions(
                    new_bars_df, minute_store.snapshot(), hourly_snapshot
                )
            )
        else:
            hourly_snapshot.replace(hourly_bars(minute_store.read()))

    return config.for_each_batch(raw_df, process_batch)


def _get_affected_ranges(
    new_bars_df: DataFrame, minute_store: Store, hourly_store: Store
) -> DataFrame:
    """Return, per series, the hours from ``start`` to ``end`` that the new minutes can affect.

    The range starts at the first hour whose five-minute VWAP window can include either the earliest
    new minute or the previous end of the series, which may now move. It ends with the next day that
    has an observed close, if any. Minutes up to ``seen_until`` are enough to complete those hours
    or to confirm that the series ends there.
    """
    vwap_window_start = F.col(TIME_COLUMN) - F.expr(
        f"INTERVAL {VWAP_MINUTES - 1} MINUTES"
    )
    new_bounds_df = checkpoint(
        new_bars_df.groupBy(*SERIES_KEY).agg(
            HOURS.time(
                F.min(
                    clock.timestamp_to_slot(vwap_window_start, clock.SECONDS_PER_HOUR)
                )
            ).alias("first_new"),
            F.max(TIME_COLUMN).alias("last_new"),
        )
    )
    lookahead_ranges_df = new_bounds_df.withColumns(
        {"start": F.col("last_new"), "end": F.lit(None).cast("timestamp")}
    )
    chunk_window = Window.partitionBy(*SERIES_KEY).orderBy("chunk")
    later_chunk = F.when(F.col("first_time") > F.col("last_new"), F.col("chunk"))
    partition_end = HOURS.time(
        (F.min("closing") + 1) * minute_store.chunk_days * HOURS_PER_DAY - 1
    )
    series_ends_df = hourly_store.ends(new_bounds_df).withColumnRenamed(
        "last_time", "last_stored"
    )
    return checkpoint(
        minute_store.between(lookahead_ranges_df)
        .join(new_bounds_df, list(SERIES_KEY))
        .withColumn("seen_until", F.lead("last_time", 2).over(chunk_window))
        .withColumn("closing", F.when(F.col("last_close").isNotNull(), later_chunk))
        .groupBy(*SERIES_KEY, "first_new")
        .agg(
            partition_end.alias("end"),
            F.min_by("seen_until", "closing").alias("seen_until"),
        )
        .join(series_ends_df, list(SERIES_KEY), "left")
        .withColumn(
            "start",
            F.least("first_new", F.col("last_stored") - F.expr("INTERVAL 1 HOUR")),
        )
        .select(*SERIES_KEY, "start", "end", "seen_until")
    )


def _recompute_partitions(
    new_bars_df: DataFrame, minute_store: Store, hourly_store: Store
) -> DataFrame:
    """Return the hourly partitions affected by new minutes, with the affected hours recomputed.

    A flat bar in the hour before each range seeds the forward fill with the stored close.
    """
    ranges_df = _get_affected_ranges(new_bars_df, minute_store, hourly_store)
    time = F.col(TIME_COLUMN)
    start = F.col("start")
    one_hour = F.expr("INTERVAL 1 HOUR")
    is_affected = time.between(start, F.coalesce("end", time))

    def join_ranges(df: DataFrame) -> DataFrame:
        return join_lookup(df, ranges_df, SERIES_KEY, spread_by=[TIME_COLUMN])

    minutes_df = minute_store.read(
        minute_store.between(ranges_df.withColumn("end", F.col("seen_until")))
    )
    existing_df = hourly_store.read(
        hourly_store.between(ranges_df.withColumn("start", start - one_hour))
    )
    unchanged_df = join_ranges(existing_df).filter(~is_affected)
    seed_df = unchanged_df.filter(time == start - one_hour).select(
        *SERIES_KEY, TIME_COLUMN, *flat_bar(F.col("close"))
    )
    input_df = join_ranges(minutes_df).filter(time >= start).select(*MINUTE_COLUMNS)
    recomputed_df = join_ranges(hourly_bars(input_df.unionByName(seed_df))).filter(
        is_affected
    )
    return unchanged_df.unionByName(recomputed_df).select(*HOURLY_COLUMNS)


def track_gaps(
    raw_df: DataFrame, store: Store, config: Schedule, min_minutes: int = ALERT_MINUTES
) -> StreamingQuery:
    """Maintain the long gaps of each series. Late minutes can shorten, split or remove a gap.

    :func:`candleflow.operators.gaps.build_gap_alerts` derives the active alerts from this table,
    which stores only the gaps, not the individual minutes.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        bars_df = to_valid_bars(batch_df)
        snapshot = store.snapshot()
        existing_gaps_df = snapshot.read_series(bars_df) if snapshot.exists() else None
        snapshot.replace(silences(bars_df, min_minutes, existing_gaps_df))

    return config.for_each_batch(raw_df, process_batch)
