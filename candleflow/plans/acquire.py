"""Stage one: plan the required archives, download them and verify their checksums."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.functions.barriers import DEFAULT_HORIZON
from candleflow.functions.names import DEFAULT_FILTER, CHECKSUM_SUFFIX, SymbolFilter
from candleflow.operators import backfill, catalog
from candleflow.operators.landing import verify_checksums
from candleflow.plans.workspace import Workspace
from candleflow.runtime import checkpoint
from candleflow.schema import FILE, SERIES_KEY
from candleflow.sources import files
from candleflow.sources.archives import (
    list_archives,
    list_sidecars,
    read_sidecars,
    verify_archives_by_name,
)
from candleflow.sources.download import FAILED, OUTCOME_COLUMNS, SUCCESS, Fetcher
from candleflow.sources.listing import look_up_files
from candleflow.sources.tables import filter_markets

_DOWNLOAD_EVENTS_TABLE = "download_events"


@dataclass(frozen=True)
class Selection:
    """Options that select the series a run processes.

    ``markets`` defaults to all markets that have settings. ``first_symbols`` limits the symbols per
    market for a trial run. ``sentinels`` maps each market to a dashed symbol whose history sets the
    watermark for the whole market; a market without one is backfilled from the beginning.
    """

    markets: Sequence[str] | None = None
    symbols: SymbolFilter = DEFAULT_FILTER
    first_symbols: int | None = None
    sentinels: Mapping[str, str] | None = None


ALL_SERIES = Selection()


def plan_series(
    responses_df: DataFrame,
    history_df: DataFrame,
    settings_df: DataFrame,
    selection: Selection = ALL_SERIES,
    horizon: int = DEFAULT_HORIZON,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Return the selected series from the latest catalog, each with its update start date.

    Sentinel watermarks are persisted in ``workspace``. Otherwise, a run interrupted after merging a
    sentinel would plan too few days for the remaining series on restart.
    """
    entries_df = catalog.parse_catalog_entries(
        filter_markets(responses_df, selection.markets)
    )
    universe_df = catalog.select_symbol_universe(
        catalog.get_latest_listings(entries_df), selection.symbols
    )
    if selection.first_symbols is not None:
        universe_df = catalog.first_symbols(universe_df, selection.first_symbols)
    history_df = filter_markets(history_df, selection.markets)
    bounds_df = None
    if selection.sentinels is not None:
        bounds_df = backfill.get_sentinel_bounds(history_df, selection.sentinels)
        bounds_df = (
            workspace.pinned("watermarks", selection.markets, bounds_df)
            if workspace
            else bounds_df
        )
    return backfill.watermarks(universe_df, history_df, settings_df, horizon, bounds_df)


def verify_landing(
    workspace: Workspace, markets: Sequence[str] | None = None
) -> DataFrame:
    """Return the checksum verification result for every archive in the landing folder."""
    archives_df = list_archives(workspace.spark, workspace.landing, markets)
    sidecars_df = list_sidecars(workspace.spark, workspace.landing, markets)
    return verify_checksums(files.with_digests(archives_df), read_sidecars(sidecars_df))


def get_unstaged_archives(manifest: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the planned archives of series that have not been staged yet."""
    return backfill.exclude_series(manifest, workspace.staging.finished_series())


def get_remaining_archives(manifest: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the archives an interrupted run still has to download, with the reason for each.

    Archives of staged series are not opened.
    """
    planned = checkpoint(get_unstaged_archives(manifest, workspace))
    return backfill.find_pending_archives(
        planned, verify_archives_by_name(planned, workspace.landing)
    )


def acquire(
    manifest: DataFrame,
    fetcher: Fetcher,
    workspace: Workspace,
    markets: Sequence[str] | None = None,
) -> DataFrame:
    """Download the planned archives for the selected markets and return the outcome of each.

    On restart, staged series are skipped, and verified archives are reported with 0 attempts
    instead of being downloaded again. Failed, retried and rechecked files are logged to the
    ``download_events`` audit table, and all landed files are recorded in the arrival log.
    """
    planned = get_unstaged_archives(filter_markets(manifest, markets), workspace)
    download_fn = (
        _resume_downloads
        if files.list_subfolders(workspace.landing)
        else _fetch_archives
    )
    outcomes_df = download_fn(planned, fetcher, workspace)
    archive_and_sidecar = F.array(
        "file_name", F.concat("file_name", F.lit(CHECKSUM_SUFFIX))
    )
    landed_df = outcomes_df.filter(F.col("verdict") == "match").withColumn(
        "file_name", F.explode(archive_and_sidecar)
    )
    workspace.arrivals.record(look_up_files(landed_df, workspace.landing))
    return outcomes_df


def _resume_downloads(
    planned: DataFrame, fetcher: Fetcher, workspace: Workspace
) -> DataFrame:
    planned = checkpoint(planned)
    checksum_results_df = checkpoint(
        verify_archives_by_name(planned, workspace.landing)
    )
    verified_df = planned.join(
        checksum_results_df.filter(F.col("verdict") == "match"), list(FILE)
    ).withColumns({"status": F.lit(SUCCESS), "attempts": F.lit(0), "checks": F.lit(1)})
    fetched_df = _fetch_archives(
        backfill.find_pending_archives(planned, checksum_results_df), fetcher, workspace
    )
    return fetched_df.unionByName(checkpoint(verified_df.select(*OUTCOME_COLUMNS)))


def find_failed_series(workspace: Workspace, landed_df: DataFrame) -> DataFrame:
    """Return series with an archive that failed to download or verify and has not landed since."""
    if not workspace.audit.has(_DOWNLOAD_EVENTS_TABLE):
        return landed_df.select(*SERIES_KEY).limit(0)
    return (
        workspace.audit.read(_DOWNLOAD_EVENTS_TABLE)
        .filter((F.col("status") == FAILED) | (F.col("verdict") != "match"))
        .join(landed_df, list(FILE), "left_anti")
        .select(*SERIES_KEY)
    )


def _fetch_archives(
    manifest: DataFrame, fetcher: Fetcher, workspace: Workspace
) -> DataFrame:
    outcomes_df = fetcher.land(manifest, workspace.landing, workspace.held)
    event_conditions = {
        "rechecked": F.col("checks") > 1,
        files.BAD_NAME: F.col("refusal").isNotNull(),
    }
    for prefix in ("", "sidecar_"):
        status = F.col(f"{prefix}status")
        event_conditions[f"{prefix}failed"] = status == FAILED
        event_conditions[f"{prefix}retried"] = (status == SUCCESS) & (
            F.col(f"{prefix}attempts") > 1
        )
    event_names = F.array(
        *(F.when(condition, name) for name, condition in event_conditions.items())
    )
    events_df = outcomes_df.withColumn("event", F.explode(F.array_compact(event_names)))
    workspace.audit.append(_DOWNLOAD_EVENTS_TABLE, events_df)
    return outcomes_df.select(*OUTCOME_COLUMNS)
