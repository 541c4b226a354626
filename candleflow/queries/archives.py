"""Queries that fetch, verify, unpack and transform archives, and audit those steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.operators import landing
from candleflow.operators.labels import concat_grid_labels
from candleflow.operators.minutes import to_valid_bars
from candleflow.plans.acquire import acquire, get_remaining_archives, verify_landing
from candleflow.plans.transform import with_staged_stats, scan_archives, transform
from candleflow.plans.workspace import Workspace
from candleflow.queries import inputs
from candleflow.runtime import checkpoint
from candleflow.schema import FILE, HOURLY_COLUMNS, SERIES_KEY
from candleflow.sources.archives import (
    read_archive_lines,
    list_archives,
    build_quarantine_report,
)
from candleflow.sources.tables import read_table


def acquire_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan, fetch and verify the required archives, using the data directory as the source."""
    workspace = Workspace.create(spark, "acquire")
    return acquire(
        inputs.load_manifest(spark, data_dir),
        inputs.mirror(workspace, data_dir),
        workspace,
    )


def resume_acquire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned archives that an interrupted run has neither verified nor staged."""
    workspace = inputs.landed(spark, data_dir, "resume-acquire", sidecars=True)
    inputs.restore_staging(workspace, data_dir)
    remaining = get_remaining_archives(inputs.load_manifest(spark, data_dir), workspace)
    return remaining.select(*SERIES_KEY, "file_name", "url", "reason")


def fetch_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's outcome, and write failed or retried downloads to the audit log."""
    outcomes = checkpoint(
        landing.fetch_outcomes(read_table(spark, data_dir, "fetch_tries"))
    )
    failed_or_retried = outcomes.filter(
        (F.col("status") == "failed") | F.col("retried")
    )
    Workspace.create(spark, "fetch-outcomes").audit.append(
        "troubled_downloads", failed_or_retried
    )
    return outcomes


def verification_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archives with repeated or failed checksum checks; list unresolved ones for refetch."""
    findings = checkpoint(
        landing.verification_audit(read_table(spark, data_dir, "checksum_checks"))
    )
    audit = Workspace.create(spark, "verification").audit
    audit.append("rechecked_archives", findings)
    audit.append("refetch_list", findings.filter("refetch").select(*FILE, "verdict"))
    return findings


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the archives in the landing directory per symbol."""
    workspace = inputs.landed(spark, data_dir, "inventory")
    return landing.build_archive_inventory(list_archives(spark, workspace.landing))


def reconcile_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the arrival log with the landing directory and return each file's prior status."""
    return inputs.restore_arrival_log(spark, data_dir).reconcile()


def archive_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with overlapping archives or none; missing days would be filled with flat bars."""
    return landing.find_coverage_gaps(read_table(spark, data_dir, "archive_files"))


def checksum_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each landed archive against its checksum sidecar; list unverified ones for refetch."""
    workspace = inputs.landed(spark, data_dir, "checksums", sidecars=True)
    results = checkpoint(verify_landing(workspace).drop("size_bytes"))
    unverified = results.filter(F.col("verdict") != "match")
    workspace.audit.append("refetch_list", unverified.select(*FILE, "verdict"))
    return results


def zip_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numbered text lines from all landed archives, and log unreadable archives."""
    workspace = inputs.landed(spark, data_dir, "unzip")
    lines = checkpoint(read_archive_lines(list_archives(spark, workspace.landing)))
    unreadable = lines.filter(F.col("reason") == "unreadable")
    workspace.audit.append("unreadable_archives", unreadable.select(*FILE))
    return lines.filter(F.col("reason").isNull()).drop("reason")


def candle_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the landed archives into a typed bar, quarantining invalid archives."""
    workspace = inputs.landed(spark, data_dir, "parse")
    scan = scan_archives(list_archives(spark, workspace.landing), workspace.audit)
    return scan.bars_of_sound_archives()


def symbol_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the invalid archives that block their series, and write the other series' bars."""
    workspace = inputs.landed(spark, data_dir, "quarantine")
    listing = list_archives(spark, workspace.landing)
    scan = scan_archives(listing, workspace.audit)
    to_valid_bars(scan.rows_of_sound_series()).write.parquet(
        workspace.path("passed_bars")
    )
    return build_quarantine_report(scan.faults, listing)


def transform_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform landed archives into labelled hourly bars, staged per series, and return them."""
    workspace = inputs.landed(spark, data_dir, "transform")
    transform(workspace)
    return workspace.staging.read().select(*HOURLY_COLUMNS, concat_grid_labels())


def resume_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted transform and return each series' status and staging statistics."""
    workspace = inputs.landed(spark, data_dir, "resume-transform")
    inputs.restore_staging(workspace, data_dir)
    return with_staged_stats(transform(workspace), workspace)
