"""Backfill gaps in a stored history from the source archives."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleflow.functions import clock, names
from candleflow.functions.barriers import DEFAULT_GRID, BarrierGrid
from candleflow.functions.names import DEFAULT_FILTER, SymbolFilter
from candleflow.operators.backfill import with_archive_urls
from candleflow.operators.hours import exclude_leveraged_tokens
from candleflow.operators.minutes import to_valid_bars
from candleflow.operators.repair import (
    SERIES_DAY_KEY,
    find_damaged_days,
    explode_damaged_hours,
    resample_hourly_within_days,
    upsert_repaired_hours,
)
from candleflow.operators.skew import join_lookup
from candleflow.plans.acquire import acquire
from candleflow.plans.transform import scan_archives
from candleflow.plans.workspace import Workspace
from candleflow.runtime import checkpoint, save_with_metrics
from candleflow.schema import BAR_KEY, FILE, SERIES_KEY, TIME_COLUMN
from candleflow.sources.archives import archive_priority
from candleflow.sources.download import Fetcher
from candleflow.sources.listing import in_folder
from candleflow.sources.store import Store
from candleflow.sources.tables import filter_markets
from candleflow.sources.versions import retried


def repair_store(
    store: Store,
    fetcher: Fetcher,
    base_urls: Mapping[str, str],
    workspace: Workspace,
    markets: Sequence[str] | None = None,
    symbols: SymbolFilter = DEFAULT_FILTER,
    grid: BarrierGrid = DEFAULT_GRID,
    unit: str = "ms",
) -> DataFrame:
    """Rebuild missing and suspiciously flat hourly bars; return the hours that remain unrepaired.

    Each damaged day is read from its daily archive, falling back to the monthly archive if the
    daily one is unverified or invalid. No other archives are downloaded, and only changed parts are
    rewritten. The returned hours are also appended to ``unrepaired_hours``. The store is updated
    atomically at the end, and a restart reuses the same list of damaged hours, so it produces the
    same result.
    """
    history_df = exclude_leveraged_tokens(
        store.read(filter_markets(store.parts(), markets)), symbols
    )
    damaged_days_df = workspace.pinned(
        "damaged", markets, find_damaged_days(history_df)
    )
    base_url_map = F.create_map(
        *(F.lit(text) for entry in base_urls.items() for text in entry)
    )
    days_to_fetch_df = damaged_days_df.select(
        *SERIES_DAY_KEY,
        base_url_map.cast("MAP<STRING, STRING>")[F.col("market")].alias("base_url")
    )

    daily_bars_df, remaining_days_df = _fetch_days(
        days_to_fetch_df, "daily", fetcher, workspace, unit
    )
    monthly_bars_df, _ = _fetch_days(
        remaining_days_df, "monthly", fetcher, workspace, unit
    )
    rebuilt_df = resample_hourly_within_days(
        daily_bars_df.unionByName(monthly_bars_df), archive_priority()
    )
    repaired_df = rebuilt_df.join(
        explode_damaged_hours(damaged_days_df), [*BAR_KEY], "left_semi"
    )
    repaired_df, metrics = save_with_metrics(
        repaired_df, checkpoint, hours=F.count("*")
    )
    unrepaired_df = checkpoint(
        explode_damaged_hours(damaged_days_df).join(
            repaired_df, [*BAR_KEY], "left_anti"
        )
    )
    workspace.audit.append("unrepaired_hours", unrepaired_df)
    if metrics["hours"]:
        retried(lambda: upsert_repairs_into_store(repaired_df, store, grid))
    return unrepaired_df


def upsert_repairs_into_store(
    repaired_df: DataFrame, store: Store, grid: BarrierGrid = DEFAULT_GRID
) -> None:
    """Upsert repaired hours into a store and recompute the labels whose horizon includes them.

    Only the parts within the label horizon of those hours are read, regardless of series length.
    """
    store = store.snapshot()
    upserted_df = upsert_repaired_hours(
        store.read(store.surroundings(repaired_df, grid.horizon)), repaired_df, grid
    )
    is_part_changed = F.bool_or("is_restated").over(
        Window.partitionBy(*SERIES_KEY, "chunk")
    )
    flagged_df = upserted_df.withColumn("chunk", store.chunk()).withColumn(
        "is_restated", is_part_changed
    )
    store.replace_parts(
        checkpoint(flagged_df.filter("is_restated").drop("chunk", "is_restated"))
    )


def _fetch_days(
    days_df: DataFrame,
    granularity: str,
    fetcher: Fetcher,
    workspace: Workspace,
    unit: str,
) -> tuple[DataFrame, DataFrame]:
    """Return minute bars for days with a valid archive at this granularity, and the other days."""
    granularity_col = F.lit(granularity)
    symbol = names.remove_dashes(F.col("symbol"))
    day_files_df = days_df.withColumn(
        "file_name",
        names.archive_name(
            symbol, granularity_col, clock.epoch_day_to_date(F.col("day"))
        ),
    )
    archives_df = day_files_df.select(
        *FILE, "base_url", symbol.alias("symbol"), granularity_col.alias("granularity")
    )
    outcomes_df = acquire(with_archive_urls(archives_df.distinct()), fetcher, workspace)
    verified_df = outcomes_df.filter(F.col("verdict") == "match")
    scan = scan_archives(
        in_folder(verified_df, workspace.landing), workspace.audit, unit
    )
    valid_archives_df = checkpoint(
        verified_df.select(*FILE).join(scan.faults, [*FILE], "left_anti")
    )

    bars_df = to_valid_bars(scan.rows_of_sound_archives(), unit).drop("symbol")
    bars_df = bars_df.withColumn(
        "day", clock.timestamp_to_slot(TIME_COLUMN, clock.SECONDS_PER_DAY)
    )
    covered_days_df = day_files_df.join(valid_archives_df, [*FILE], "left_semi").drop(
        "base_url"
    )
    return (
        join_lookup(
            bars_df, covered_days_df, [*FILE, "day"], spread_by=["member", "line_no"]
        ),
        day_files_df.join(valid_archives_df, [*FILE], "left_anti").drop("file_name"),
    )
