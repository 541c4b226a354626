"""Helpers that build job inputs (bars, directories and stores) from a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.operators.backfill import build_archive_manifest
from candleflow.operators.hours import sound_hours
from candleflow.operators.landing import get_completed_downloads
from candleflow.operators.minutes import clean_minutes
from candleflow.plans.acquire import ALL_SERIES, Selection, plan_series
from candleflow.plans.refresh import Upstream
from candleflow.plans.workspace import Workspace
from candleflow.schema import FILE
from candleflow.sources import files
from candleflow.sources.arrivals import ArrivalLog
from candleflow.sources.download import Fetcher, MirrorSource
from candleflow.sources.store import Store
from candleflow.sources.tables import read_table


def minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned minute bars, deduplicated by series and minute."""
    return clean_minutes(read_table(spark, data_dir, "minute_rows"))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored hourly bars."""
    return read_table(spark, data_dir, "hourly_history")


def read_valid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored hourly bars, excluding those with invalid values."""
    return sound_hours(read_history(spark, data_dir))


def load_sentinel_selection(spark: SparkSession, data_dir: str) -> Selection:
    """Select all series, planned from their market's sentinel. Expects one row per market."""
    return Selection(
        sentinels=dict(read_table(spark, data_dir, "market_sentinels").collect())
    )


def load_planned_series(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_SERIES
) -> DataFrame:
    """Return the selected series with their watermarks."""
    responses = read_table(spark, data_dir, "catalog_responses")
    settings = read_table(spark, data_dir, "market_settings")
    return plan_series(responses, read_history(spark, data_dir), settings, selection)


def load_manifest(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_SERIES
) -> DataFrame:
    """Return the manifest of archives required to bring the selected series up to date."""
    return build_archive_manifest(load_planned_series(spark, data_dir, selection))


def _read_sidecar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    checksum_files = read_table(spark, data_dir, "checksum_files")
    return checksum_files.select(
        *FILE, "landed_at", F.col("body").cast("binary").alias("content")
    )


def restore_archives(
    spark: SparkSession, data_dir: str, folder: str, sidecars: bool = False
) -> None:
    """Write the ``archive_files`` rows, and optionally sidecars, as files in a new ``folder``."""
    files_df = read_table(spark, data_dir, "archive_files")
    if sidecars:
        files_df = files_df.unionByName(_read_sidecar_files(spark, data_dir))
    files.write_files(files_df.drop("landed_at"), folder, in_place=True)


def restore_arrival_log(spark: SparkSession, data_dir: str) -> ArrivalLog:
    """Restore all landing files with their timestamps and return a log of completed downloads."""
    arrival_log = Workspace.create(spark, "reconcile").arrivals
    # Write the archives last so that they overwrite any sidecar with the same name.
    for files_df in (
        _read_sidecar_files(spark, data_dir),
        read_table(spark, data_dir, "archive_files"),
    ):
        files.write_files(files_df, arrival_log.landing)
    arrival_log.record(
        get_completed_downloads(read_table(spark, data_dir, "fetch_tries"))
    )
    return arrival_log


def landed(
    spark: SparkSession, data_dir: str, name: str, sidecars: bool = False
) -> Workspace:
    """Create a workspace and restore the input archives into its landing directory."""
    workspace = Workspace.create(spark, name)
    restore_archives(spark, data_dir, workspace.landing, sidecars)
    return workspace


def mirror(workspace: Workspace, data_dir: str) -> Fetcher:
    """Create a fetcher backed by a mirror of the data directory's archives and sidecars."""
    folder = workspace.path("mirror")
    restore_archives(workspace.spark, data_dir, folder, sidecars=True)
    return Fetcher(MirrorSource(folder), connections=1)


def build_upstream_source(workspace: Workspace, data_dir: str) -> Upstream:
    """Build an upstream source from the data directory's catalogs, settings and archives."""
    responses = read_table(workspace.spark, data_dir, "catalog_responses")
    settings = read_table(workspace.spark, data_dir, "market_settings")
    return Upstream(responses, settings, mirror(workspace, data_dir))


def restore_staging(workspace: Workspace, data_dir: str) -> None:
    """Write the data directory's completed batches to the workspace's staging directory."""
    workspace.staging.write(read_table(workspace.spark, data_dir, "staged_bars"))


def restore_history_files(
    workspace: Workspace, data_dir: str, table: str = "history_files"
) -> str:
    """Write the legacy history files in ``table`` to the workspace and return their directory."""
    folder = workspace.path("history_files")
    files.write_files(read_table(workspace.spark, data_dir, table), folder)
    return folder


def create_store(workspace: Workspace) -> Store:
    """Create an hourly bar store in the workspace."""
    return Store(workspace.spark, workspace.path("store"))


def create_loaded_store(workspace: Workspace, data_dir: str) -> Store:
    """Create a store in the workspace and load the data directory's history into it."""
    store = create_store(workspace)
    store.replace(read_history(workspace.spark, data_dir))
    return store
