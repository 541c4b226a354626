"""Queries that store, update, merge, import and export the hourly history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.operators import gaps
from candleflow.operators.hours import exclude_leveraged_tokens
from candleflow.operators.labels import concat_grid_labels
from candleflow.operators.merge import compute_restatements
from candleflow.plans.acquire import ALL_SERIES, Selection
from candleflow.plans.merge import (
    export_files,
    merge_sequentially,
    merge_into_files,
    merge_into_store,
    scan_history_files,
)
from candleflow.plans.refresh import (
    refresh_files_from_source,
    refresh_from_minutes,
    refresh_from_source,
)
from candleflow.plans.repair import repair_store
from candleflow.plans.workspace import Workspace
from candleflow.queries import inputs
from candleflow.schema import HOURLY_COLUMNS, SERIES_KEY, TIME_COLUMN
from candleflow.sources import banner_csv
from candleflow.sources.store import Store
from candleflow.sources.tables import read_table


def _select_refresh_output(stored: DataFrame) -> DataFrame:
    is_new = F.col("staged_at").isNotNull().alias("is_new")
    return stored.select(
        *HOURLY_COLUMNS, "stop_3_3", "stop_6_3", concat_grid_labels(), is_new
    )


def _read_history_file_rows(spark: SparkSession, folder: str, *maps: str) -> DataFrame:
    rows = banner_csv.read_history_files(spark, folder, joined=True)
    return rows.select(*HOURLY_COLUMNS, *maps)


def refresh_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all markets (plan, fetch, verify, transform, merge) and return the stored rows."""
    workspace = Workspace.create(spark, "refresh")
    store = inputs.create_loaded_store(workspace, data_dir)
    refresh_from_source(
        inputs.build_upstream_source(workspace, data_dir), store, workspace
    )
    return _select_refresh_output(store.read())


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each series' latest days from the raw minute rows and return the stored rows."""
    workspace = Workspace.create(spark, "incremental")
    store = inputs.create_loaded_store(workspace, data_dir)
    refresh_from_minutes(read_table(spark, data_dir, "minute_rows"), store, workspace)
    return _select_refresh_output(store.read())


def replace_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged batches into the store and return its rows, with both sides' label columns."""
    workspace = Workspace.create(spark, "merge")
    store = inputs.create_loaded_store(workspace, data_dir)
    merge_into_store(read_table(spark, data_dir, "staged_bars"), store, workspace.audit)
    return store.read()


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and return the hourly bars it would insert, delete, update or relabel."""
    batches = exclude_leveraged_tokens(read_table(spark, data_dir, "staged_bars"))
    return compute_restatements(
        inputs.read_history(spark, data_dir), batches, "stop_3_3"
    )


def history_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into a store with per-series reads and overwrites, and summarise it."""
    return _summarise_store(
        inputs.create_loaded_store(Workspace.create(spark, "store"), data_dir)
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged batches sequentially, compact the store and report disk usage.

    ``freed_rows`` counts the loaded and merged rows of a series that are no longer in any file.
    """
    store = inputs.create_loaded_store(Workspace.create(spark, "compact"), data_dir)
    batches = exclude_leveraged_tokens(read_table(spark, data_dir, "staged_bars"))
    merge_sequentially(batches, store)
    store.compact()
    input_rows = (
        inputs.read_history(spark, data_dir)
        .select(*SERIES_KEY)
        .union(batches.select(*SERIES_KEY))
    )
    return (
        _summarise_store(store)
        .join(store.disk_usage(), list(SERIES_KEY))
        .join(input_rows.groupBy(*SERIES_KEY).count(), list(SERIES_KEY))
        .select(
            *SERIES_KEY,
            *("stored_hours", "first_hour", "last_hour", "last_close"),
            (F.col("count") - F.col("disk_rows")).alias("freed_rows"),
            *("disk_rows", "data_files"),
        )
    )


def _summarise_store(store: Store) -> DataFrame:
    return (
        store.read()
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("stored_hours"),
            F.min(TIME_COLUMN).alias("first_hour"),
            F.max(TIME_COLUMN).alias("last_hour"),
            F.max_by("close", TIME_COLUMN).alias("last_close"),
            F.count_if(F.isnull("close")).alias("null_closes"),
            F.count("stop_3_3").alias("labelled_hours"),
        )
    )


def history_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges that need a backfill: missing hours or suspiciously long flat runs."""
    return gaps.history_holes(inputs.read_history(spark, data_dir))


def banner_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the legacy history files into a typed store, quarantining invalid files and lines."""
    workspace = Workspace.create(spark, "import")
    listing = banner_csv.list_history_files(
        spark, inputs.restore_history_files(workspace, data_dir)
    )
    rows = scan_history_files(listing, workspace.audit).rows
    store = inputs.create_store(workspace)
    store.replace(rows.select(*HOURLY_COLUMNS, banner_csv.joined_fields("labels")))
    return store.read()


def banner_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as one legacy file per series and return a summary row for each file."""
    workspace = Workspace.create(spark, "export")
    folder = workspace.path("history_files")
    return export_files(inputs.read_history(spark, data_dir), folder, workspace.audit)


def merge_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged CSV batches into the legacy history files and return the resulting rows."""
    workspace = Workspace.create(spark, "merge-files")
    folder = inputs.restore_history_files(workspace, data_dir)
    inputs.restore_staging(workspace, data_dir)
    merge_into_files(workspace, folder)
    return _read_history_file_rows(spark, folder, "labels")


def refresh_history_files(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_SERIES
) -> DataFrame:
    """Run an end-to-end refresh of the legacy history files and return the resulting rows.

    ``other_fields`` contains the non-empty values of user-added columns.
    """
    workspace = Workspace.create(spark, "refresh-files")
    folder = inputs.restore_history_files(workspace, data_dir, "live_history_files")
    refresh_files_from_source(
        inputs.build_upstream_source(workspace, data_dir), folder, workspace, selection
    )
    return _read_history_file_rows(spark, folder, "labels", "other_fields")


def sentinel_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh legacy files from one watermark per market; lagging series keep their rows and gap."""
    return refresh_history_files(
        spark, data_dir, inputs.load_sentinel_selection(spark, data_dir)
    )


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps in the store from the archives, recompute labels and return the stored rows."""
    workspace = Workspace.create(spark, "repair")
    store = inputs.create_loaded_store(workspace, data_dir)
    repair_store(store, inputs.mirror(workspace, data_dir), {}, workspace)
    rows = store.read()
    if "is_repaired" in rows.columns:
        labels = concat_grid_labels()
        is_repaired = F.col("is_repaired").eqNullSafe(True)
    else:
        labels = F.lit(None).cast("string").alias("grid_labels")
        is_repaired = F.lit(False)
    return rows.select(
        *HOURLY_COLUMNS,
        "stop_3_3",
        "stop_6_3",
        labels,
        is_repaired.alias("is_repaired"),
    )


def staged_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage completed batches as CSV with headers and read them back as the merge stage would."""
    workspace = Workspace.create(spark, "staging")
    inputs.restore_staging(workspace, data_dir)
    return workspace.staging.read()
