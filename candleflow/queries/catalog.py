"""Queries for the instrument catalog and backfill planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.operators import catalog
from candleflow.operators.backfill import build_archive_manifest, exclude_series
from candleflow.plans.workspace import Workspace
from candleflow.queries import inputs
from candleflow.schema import SERIES_KEY
from candleflow.sources.tables import read_table


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.parse_catalog_entries(
        read_table(spark, data_dir, "catalog_responses")
    )


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each saved catalog response into one row per instrument; log unreadable responses."""
    responses = read_table(spark, data_dir, "catalog_responses")
    audit = Workspace.create(spark, "catalog").audit
    audit.append("unreadable_responses", catalog.unreadable_responses(responses))
    return catalog.parse_catalog_entries(responses)


def symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols to maintain: USDT-quoted and non-leveraged, regardless of status."""
    return catalog.select_symbol_universe(
        catalog.get_latest_listings(_entries(spark, data_dir))
    )


def active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USDT symbols listed as trading in each market's latest catalog."""
    return catalog.filter_active_symbols(
        catalog.get_latest_listings(_entries(spark, data_dir))
    )


def first_n_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five symbols per market, for use in a trial run."""
    return catalog.first_symbols(symbol_universe(spark, data_dir)).select(
        *SERIES_KEY, "place"
    )


def pending_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols in the universe that an interrupted run has not staged yet."""
    staged = read_table(spark, data_dir, "staged_bars")
    return exclude_series(symbol_universe(spark, data_dir), staged).select(*SERIES_KEY)


def universe_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols that pass each filter in each catalog snapshot."""
    return catalog.compute_universe_counts(
        catalog.get_snapshot_listings(_entries(spark, data_dir))
    )


def listing_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's listed, halted and delisted intervals between catalog snapshots."""
    return catalog.build_status_intervals(
        catalog.get_snapshot_listings(_entries(spark, data_dir))
    )


def tradable_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored hour was known to be tradable at its start, without look-ahead."""
    intervals = listing_status_history(spark, data_dir)
    return catalog.with_listing_state(inputs.read_history(spark, data_dir), intervals)


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored range, watermark, restart day and lag of each selected series."""
    return inputs.load_planned_series(spark, data_dir).select(
        "market",
        F.col("dashed_symbol").alias("symbol"),
        "first_hour",
        "last_hour",
        "stored_hours",
        "watermark",
        "restart_day",
        "days_behind",
    )


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monthly and daily archives an update requires, sorted by market, symbol and URL."""
    return inputs.load_manifest(spark, data_dir).orderBy(*SERIES_KEY, "url")


def sentinel_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives to fetch when a sentinel symbol sets the watermark for its whole market."""
    series = inputs.load_planned_series(
        spark, data_dir, inputs.load_sentinel_selection(spark, data_dir)
    )
    return build_archive_manifest(series, "watermark").orderBy(*SERIES_KEY, "url")
