"""Stage two: resample minute data from zip archives or a table into labelled hourly bars."""

import math
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.functions import names
from candleflow.functions.barriers import DEFAULT_GRID, BarrierGrid
from candleflow.operators.backfill import exclude_series
from candleflow.operators.labels import with_grid_labels
from candleflow.operators.landing import with_symbol
from candleflow.operators.minutes import (
    clean_minutes,
    deduplicate_minutes_by_day,
    find_invalid_rows,
    to_valid_bars,
)
from candleflow.operators.resample import hourly_bars
from candleflow.operators.skew import top_n_per_group
from candleflow.plans.acquire import find_failed_series
from candleflow.plans.workspace import Workspace
from candleflow.runtime import checkpoint, save_with_metrics
from candleflow.schema import SERIES_KEY, TIME_COLUMN
from candleflow.sources.archives import ArchiveScan, archive_priority, list_archives
from candleflow.sources.audit import AuditLog

# Target compressed size, in bytes, of each bucket of archives transformed and staged together.
WAVE_BYTES = 1 << 40


def quarantine_invalid_rows(raw: DataFrame, audit: AuditLog, unit: str = "ms") -> None:
    """Append rows that cannot be assigned to a series and minute to ``unusable_minutes``."""
    audit.append("unusable_minutes", find_invalid_rows(raw, unit))


def validate_and_deduplicate_minutes(
    raw: DataFrame, audit: AuditLog, unit: str = "ms"
) -> DataFrame:
    """Quarantine invalid raw rows and deduplicate the rest to one bar per series and minute."""
    quarantine_invalid_rows(raw, audit, unit)
    return clean_minutes(raw, unit)


def scan_archives(
    archives: DataFrame, audit: AuditLog, unit: str = "ms"
) -> ArchiveScan:
    """Parse archives, and append invalid archives and lines to ``archive_rejects``."""
    scan = ArchiveScan(archives, unit)
    audit.append("archive_rejects", scan.rejects)
    return scan


def labelled_hours(
    minutes: DataFrame, grid: BarrierGrid = DEFAULT_GRID, labels: bool = True
) -> DataFrame:
    """Resample deduplicated minute bars to hourly, optionally adding a label column per pair."""
    hours = hourly_bars(minutes)
    return with_grid_labels(hours, grid, has_holes=False) if labels else hours


def stage(hours: DataFrame, workspace: Workspace) -> None:
    """Write hourly rows to staging as one batch per series, stamped with the current time."""
    workspace.staging.write(
        hours.withColumn("staged_at", F.lit(datetime.now(timezone.utc)))
    )


def stage_archives(
    archives: DataFrame,
    workspace: Workspace,
    resample_fn: Callable[[DataFrame], DataFrame],
    unit: str = "ms",
) -> DataFrame:
    """Apply ``resample_fn`` to the bars of valid series and stage them; return invalid archives.

    A large backfill is hash-partitioned by series into buckets of about ``WAVE_BYTES`` that are
    staged sequentially, so an interruption loses at most one bucket of work.
    """
    archives, metrics = save_with_metrics(
        archives, checkpoint, size=F.zeroifnull(F.sum("size_bytes"))
    )
    num_buckets = max(1, math.ceil(metrics["size"] / WAVE_BYTES))
    error_dfs = []
    for bucket in range(num_buckets):
        in_bucket = F.pmod(F.xxhash64(*SERIES_KEY), F.lit(num_buckets)) == bucket
        scan = scan_archives(archives.filter(in_bucket), workspace.audit, unit)
        raw_df = scan.rows_of_sound_series()
        workspace.audit.append(
            "unusable_archive_lines", find_invalid_rows(raw_df, unit)
        )
        stage(resample_fn(to_valid_bars(raw_df, unit)), workspace)
        error_dfs.append(scan.faults)
    return reduce(DataFrame.unionByName, error_dfs)


def transform(
    workspace: Workspace,
    markets: Sequence[str] | None = None,
    grid: BarrierGrid = DEFAULT_GRID,
    labels: bool = True,
    unit: str = "ms",
) -> DataFrame:
    """Stage hourly bars for every landed series that has not been staged yet.

    Returns each landed or staged series with its ``state``: ``kept`` if staged by an earlier run,
    ``made`` if staged by this run, or ``quarantined`` if an archive is invalid or failed in the
    acquire stage. Archives are never modified, and those of already staged series are not read.
    """

    def resample_to_hourly(bars_df: DataFrame) -> DataFrame:
        return labelled_hours(
            deduplicate_minutes_by_day(bars_df, archive_priority()), grid, labels
        )

    staged_series_df = workspace.staging.finished_series(markets)
    landed_df = with_symbol(list_archives(workspace.spark, workspace.landing, markets))
    archives = exclude_series(landed_df, staged_series_df)
    failed_series_df = find_failed_series(workspace, landed_df)
    usable_archives_df = archives.join(failed_series_df, list(SERIES_KEY), "left_anti")
    invalid_series_df = stage_archives(
        usable_archives_df, workspace, resample_to_hourly, unit
    ).select(*SERIES_KEY)
    quarantined_df = (
        invalid_series_df.union(failed_series_df)
        .distinct()
        .withColumn("state", F.lit("quarantined"))
    )
    return (
        archives.select(*SERIES_KEY)
        .distinct()
        .join(quarantined_df, list(SERIES_KEY), "left")
        .fillna({"state": "made"})
        .withColumn("symbol", names.dashed(F.col("symbol")))
        .unionByName(staged_series_df.withColumn("state", F.lit("kept")))
    )


def with_staged_stats(states_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Add the row count, time range and quote volume of each series' latest staged batch."""
    batch_stats_df = (
        workspace.staging.read(values=["quote_volume"])
        .groupBy(*SERIES_KEY, "staged_at")
        .agg(
            F.count("*").alias("hours"),
            F.min(TIME_COLUMN).alias("first_hour"),
            F.max(TIME_COLUMN).alias("last_hour"),
            F.sum("quote_volume").alias("quote_volume"),
        )
    )
    latest_stats_df = top_n_per_group(
        batch_stats_df, SERIES_KEY, [F.desc("staged_at")], 1
    ).drop("staged_at", "place")
    return states_df.join(latest_stats_df, list(SERIES_KEY), "left").fillna(
        {"hours": 0}
    )
