"""Queries that run a stream until all available input is processed and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from candleflow.operators.gaps import build_gap_alerts
from candleflow.plans.workspace import Workspace
from candleflow.queries import inputs
from candleflow.schema import MINUTE_COLUMNS
from candleflow.sources.tables import stream_table
from candleflow.streaming import hours, landing, minutes
from candleflow.streaming.runner import Schedule, read_batches


def _drain_schedule(workspace: Workspace) -> Schedule:
    return Schedule(workspace.path("progress"))


def _run_append_stream(stream: DataFrame, name: str) -> DataFrame:
    workspace = Workspace.create(stream.sparkSession, name)
    _drain_schedule(workspace).append_to(
        stream, workspace.path("table")
    ).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(
        workspace.path("table")
    )


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each verified archive as it lands and return the resulting minute table."""
    workspace = inputs.landed(spark, data_dir, "stream-ingest", sidecars=True)
    table_path = workspace.path("minutes")
    rejects_path = workspace.path("rejects")
    workspace.arrivals.reconcile()
    query = landing.ingest_archives(
        workspace.arrivals, table_path, rejects_path, _drain_schedule(workspace)
    )
    query.awaitTermination()
    return read_batches(spark, table_path, landing.INGESTED_SCHEMA)


def stream_checksum_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each archive's checksum as soon as both the archive and its sidecar have arrived."""
    archives = stream_table(spark, data_dir, "archive_files")
    sidecars = stream_table(spark, data_dir, "checksum_files")
    return _run_append_stream(
        landing.join_checksums(archives, sidecars), "stream-checksums"
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts of download attempts by result, per market and ten-minute window."""
    workspace = Workspace.create(spark, "stream-health")
    store = landing.get_health_store(spark, workspace.path("windows"))
    attempts = stream_table(spark, data_dir, "fetch_tries")
    landing.track_fetch_health(
        attempts, store, _drain_schedule(workspace)
    ).awaitTermination()
    return store.read()


def stream_minute_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert minute bars by series and minute as corrections and duplicates arrive."""
    workspace = Workspace.create(spark, "stream-minutes")
    store = minutes.get_minute_store(spark, workspace.path("minutes"))
    raw = stream_table(spark, data_dir, "minute_rows")
    minutes.upsert_minutes(
        raw, store, workspace.path("rejects"), _drain_schedule(workspace)
    ).awaitTermination()
    return store.read().select(*MINUTE_COLUMNS, "file_name", "line_no")


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain gap-free hourly bars, recomputing those affected by late-arriving minutes."""
    workspace = Workspace.create(spark, "stream-hours")
    minute_store = minutes.get_minute_store(spark, workspace.path("minutes"))
    hourly_store = inputs.create_store(workspace)
    raw = stream_table(spark, data_dir, "minute_rows")
    minutes.maintain_hourly_bars(
        raw, minute_store, hourly_store, _drain_schedule(workspace)
    ).awaitTermination()
    return hourly_store.read()


def stream_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for gaps of at least 30 minutes that late-arriving bars have not closed."""
    workspace = Workspace.create(spark, "stream-alerts")
    store = minutes.get_gap_store(spark, workspace.path("silences"))
    raw = stream_table(spark, data_dir, "minute_rows")
    minutes.track_gaps(raw, store, _drain_schedule(workspace)).awaitTermination()
    return build_gap_alerts(store.read())


def stream_barrier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each hour's 5% barrier label once, when it becomes final."""
    history = stream_table(spark, data_dir, "hourly_history")
    return _run_append_stream(hours.stream_finalized_labels(history), "stream-labels")


def stream_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged batches, which may arrive split or out of order, and return the stored rows."""
    workspace = Workspace.create(spark, "stream-merge")
    store = inputs.create_loaded_store(workspace, data_dir)
    batches = stream_table(spark, data_dir, "staged_bars")
    hours.merge_batches(batches, store, _drain_schedule(workspace)).awaitTermination()
    return store.read()
