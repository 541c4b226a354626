"""End-to-end incremental refresh of a stored history, from the source or from raw minute data.

New hourly bars are staged before the history is modified, and staged series are not recomputed. A
failed run therefore leaves the history intact, and a restarted run produces the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleflow.functions import clock, names
from candleflow.functions.barriers import DEFAULT_GRID, DEFAULT_HORIZON, BarrierGrid
from candleflow.functions.names import DEFAULT_FILTER, SymbolFilter
from candleflow.operators.backfill import (
    build_archive_manifest,
    is_sentinel,
    lookback_days,
    restart_day,
)
from candleflow.operators.hours import exclude_leveraged_tokens
from candleflow.operators.merge import (
    get_planned_restart_points,
    get_restart_points,
    build_seeded_minutes,
)
from candleflow.operators.minutes import delivery_priority, to_valid_bars
from candleflow.operators.skew import join_lookup
from candleflow.plans.acquire import ALL_SERIES, Selection, acquire, plan_series
from candleflow.plans.merge import merge_into_files, merge_into_store
from candleflow.plans.transform import (
    labelled_hours,
    quarantine_invalid_rows,
    stage,
    stage_archives,
)
from candleflow.plans.workspace import Workspace
from candleflow.runtime import checkpoint, checkpoint_and_coalesce
from candleflow.schema import BAR_KEY, SERIES_KEY, TIME_COLUMN
from candleflow.sources.archives import archive_priority
from candleflow.sources.banner_csv import (
    DEFAULT_BANNER,
    read_history_rows,
    list_history_files,
)
from candleflow.sources.download import FAILED, SUCCESS, Fetcher
from candleflow.sources.listing import in_folder
from candleflow.sources.store import Store
from candleflow.sources.tables import HOURLY_SCHEMA, empty_table


@dataclass(frozen=True)
class Upstream:
    """Upstream inputs for a run: saved catalog responses, per-market settings and a fetcher."""

    responses: DataFrame
    settings: DataFrame
    fetcher: Fetcher


@dataclass(frozen=True)
class Recipe:
    """Minute-to-hour transform settings: the barrier grid, whether to label, and the epoch unit."""

    grid: BarrierGrid = DEFAULT_GRID
    labels: bool = True
    unit: str = "ms"

    def tails(
        self, bars: DataFrame, priority: Sequence[Column], restart_points_df: DataFrame
    ) -> DataFrame:
        """Compute each series' hourly bars from its restart point onward."""
        minutes_df = build_seeded_minutes(
            bars, priority, restart_points_df, self.grid.horizon
        )
        return labelled_hours(minutes_df, self.grid, self.labels)


DEFAULT_TRANSFORM_CONFIG = Recipe()


def refresh_from_source(
    upstream: Upstream,
    store: Store,
    workspace: Workspace,
    selection: Selection = ALL_SERIES,
    recipe: Recipe = DEFAULT_TRANSFORM_CONFIG,
) -> DataFrame:
    """Run all stages for the selected markets; return the time range of each merged series.

    A series with a failed, unverified or invalid archive is skipped entirely, because gap filling
    would overwrite valid history with flat bars. The ``skipped_series`` audit table records why.
    """
    part_ends_df, closes_df = read_ends_and_closes(store, recipe.grid.horizon)
    _stage_from_source(upstream, part_ends_df, closes_df, workspace, selection, recipe)
    batches_df = workspace.staging.read(selection.markets)
    return merge_into_store(batches_df, store, workspace.audit, selection.symbols)


def refresh_files_from_source(
    upstream: Upstream,
    folder: str,
    workspace: Workspace,
    selection: Selection = ALL_SERIES,
    recipe: Recipe = DEFAULT_TRANSFORM_CONFIG,
    banner: str = DEFAULT_BANNER,
) -> DataFrame:
    """Like :func:`refresh_from_source`, for legacy history files; return per-file write results."""
    closes_df = read_file_closes(workspace.spark, folder, selection)
    _stage_from_source(upstream, closes_df, closes_df, workspace, selection, recipe)
    return merge_into_files(
        workspace, folder, selection.markets, selection.symbols, banner
    )


def refresh_from_minutes(
    raw: DataFrame,
    store: Store,
    workspace: Workspace,
    symbols: SymbolFilter = DEFAULT_FILTER,
    recipe: Recipe = DEFAULT_TRANSFORM_CONFIG,
) -> DataFrame:
    """Recompute each series' tail from a table of raw minute rows; return the merged series."""
    horizon = recipe.grid.horizon
    _, closes_df = read_ends_and_closes(store, horizon)
    restart_points_df = get_restart_points(closes_df, horizon)
    quarantine_invalid_rows(raw, workspace.audit, recipe.unit)
    bars = exclude_leveraged_tokens(to_valid_bars(raw, recipe.unit), symbols)
    staged_series_df = workspace.staging.finished_series()
    pending_df = join_lookup(
        bars,
        staged_series_df,
        SERIES_KEY,
        "left_anti",
        spread_by=[TIME_COLUMN, "line_no"],
    )
    stage(recipe.tails(pending_df, delivery_priority(), restart_points_df), workspace)
    return merge_into_store(workspace.staging.read(), store, workspace.audit, symbols)


def read_part_ends(store: Store) -> DataFrame:
    """Read each part's last hour and close from the manifest, which is sufficient for planning."""
    if not store.exists():
        return empty_table(store.spark, HOURLY_SCHEMA).select(*BAR_KEY, "close")
    return _select_last_bars(store.parts())


def read_ends_and_closes(
    store: Store, horizon: int = DEFAULT_HORIZON
) -> tuple[DataFrame, DataFrame]:
    """Read the part ends for planning and the closes for seeding in one pass over the manifest.

    Neither result grows with history length. Only the parts an update would recompute are read. An
    earlier part is represented by a single manifest row holding its last finite close.
    """
    if not (store := store.snapshot()).exists():
        return read_part_ends(store), read_part_ends(store)
    last_hour = F.max("last_time").over(Window.partitionBy(*SERIES_KEY))
    is_recent = F.col("last_time") >= clock.utc_midnight(
        restart_day(last_hour, horizon)
    )
    parts = store.last_parts(lookback_days(horizon)).withColumn("is_recent", is_recent)
    parts = checkpoint_and_coalesce(parts)
    recent_closes_df = store.read(parts.filter("is_recent")).select(*BAR_KEY, "close")
    return _select_last_bars(parts), recent_closes_df.union(
        _select_last_bars(parts.filter("NOT is_recent"))
    )


def _select_last_bars(parts: DataFrame) -> DataFrame:
    return parts.select(*SERIES_KEY, "last_time", "last_close").toDF(*BAR_KEY, "close")


def read_file_closes(
    spark: SparkSession, folder: str, selection: Selection = ALL_SERIES
) -> DataFrame:
    """Read close prices from legacy files. If sentinels are set, only their files are opened."""
    listing_df = list_history_files(spark, folder, selection.markets)
    if selection.sentinels is not None:
        listing_df = listing_df.filter(is_sentinel(selection.sentinels))
    return checkpoint(read_history_rows(listing_df).select(*BAR_KEY, "close"))


def _stage_from_source(
    upstream: Upstream,
    part_ends_df: DataFrame,
    closes_df: DataFrame,
    workspace: Workspace,
    selection: Selection,
    recipe: Recipe,
) -> None:
    horizon = recipe.grid.horizon
    planned_df = plan_series(
        upstream.responses,
        part_ends_df,
        upstream.settings,
        selection,
        horizon,
        workspace,
    )
    has_sentinels = selection.sentinels is not None
    restart_points_df = (
        get_planned_restart_points(planned_df)
        if has_sentinels
        else get_restart_points(closes_df, horizon)
    )
    outcomes_df = acquire(
        build_archive_manifest(planned_df),
        upstream.fetcher,
        workspace,
        selection.markets,
    )
    outcomes_df = outcomes_df.withColumn("download_fault", _download_failure_reason())
    is_usable = (F.col("status") == SUCCESS) & F.isnull("download_fault")
    usable_archives_df = in_folder(outcomes_df.filter(is_usable), workspace.landing)
    archive_errors_df = stage_archives(
        usable_archives_df,
        workspace,
        lambda bars: recipe.tails(bars, archive_priority(), restart_points_df),
        recipe.unit,
    )
    skipped_df = _get_skip_reasons(
        outcomes_df, archive_errors_df, workspace.staging.finished_series()
    )
    workspace.audit.append("skipped_series", skipped_df)


def _download_failure_reason() -> Column:
    """Return the reason the download of a row's series is incomplete, or null if it is complete.

    A series has few archives, so the window partitions stay small.
    """
    status = F.col("status")
    series_window = Window.partitionBy(*SERIES_KEY)
    checksum_error = F.nullif("verdict", F.lit("match"))
    archive_error = F.when(status == FAILED, "download_failed").otherwise(
        checksum_error
    )
    no_archives_error = F.when(
        ~F.bool_or(status == SUCCESS).over(series_window), "no_archives"
    )
    return F.coalesce(F.min(archive_error).over(series_window), no_archives_error)


def _get_skip_reasons(
    outcomes_df: DataFrame, archive_errors_df: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return the skip reason for each planned series that is not in ``staged``."""
    reason = F.coalesce(F.min("download_fault"), F.min("reason"), F.lit("no_minutes"))
    return (
        outcomes_df.unionByName(archive_errors_df, allowMissingColumns=True)
        .withColumn("symbol", names.dashed(F.col("symbol")))
        .unionByName(
            staged.withColumn("is_staged", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*SERIES_KEY)
        .agg(F.when(F.count("is_staged") == 0, reason).alias("reason"))
        .dropna(subset="reason")
    )
