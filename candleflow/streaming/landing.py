"""Streaming jobs for the landing zone: verify and ingest archives, and monitor downloads."""

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleflow.functions import names
from candleflow.operators import landing
from candleflow.plans.transform import WAVE_BYTES
from candleflow.runtime import checkpoint, save_with_metrics, get_shared_folder
from candleflow.schema import FILE, MINUTE_VALUE_COLUMNS, TIME_COLUMN, value_type
from candleflow.sources import files
from candleflow.sources.archives import ArchiveScan
from candleflow.sources.arrivals import GONE, NEW, ArrivalLog
from candleflow.sources.listing import in_folder
from candleflow.sources.store import Store
from candleflow.streaming.arrivals import stream_log_entries
from candleflow.streaming.rejects import CLEARED, RejectsTable
from candleflow.streaming.runner import Schedule, append_batch, has_batch

INGESTED_SCHEMA = ", ".join(
    [
        "market STRING, file_name STRING, member STRING, line_no BIGINT, symbol STRING",
        f"{TIME_COLUMN} TIMESTAMP",
        *(f"{name} {value_type(name)}" for name in MINUTE_VALUE_COLUMNS),
    ]
)


def ingest_archives(
    arrival_log: ArrivalLog,
    minute_table: str,
    rejects_table: str,
    config: Schedule,
    wave_bytes: int = WAVE_BYTES,
) -> StreamingQuery:
    """Append the bars of each verified archive in the arrival log exactly once.

    The log reports a file name as new only once, so there is no need to list the landing folder or
    track processed files. Unverified and malformed archives go to ``rejects_table`` and are retried
    when they or their sidecars land again; :func:`get_unresolved_rejects` lists those still
    pending. An ingested archive is never read again, even if it is replaced.

    A whole backfill can reach the log in one append, so each micro-batch is processed in waves of
    about ``wave_bytes`` of archives. This limits both the work lost on an interruption and the
    scratch space needed to one wave.
    """

    def ingest_wave(wave_df: DataFrame, batch_id: int, wave: int) -> None:
        with files.temporary_folder(
            get_shared_folder(arrival_log.spark), "ingest-"
        ) as scratch_dir:
            scan = ArchiveScan(
                in_folder(wave_df, arrival_log.landing),
                verify=True,
                scratch=scratch_dir,
            )
            reason = F.coalesce("reason", F.when(F.col("was_rejected"), CLEARED)).alias(
                "reason"
            )
            status_df = wave_df.join(scan.faults, list(FILE), "left").select(
                *FILE, reason
            )
            append_batch(status_df.dropna(), rejects_table, batch_id, wave=wave)
            append_batch(
                scan.bars_of_sound_archives(), minute_table, batch_id, wave=wave
            )

    def ingest_batch(entries: DataFrame, batch_id: int) -> None:
        retryable_df = RejectsTable(entries.sparkSession, rejects_table).waiting_for(
            batch_id
        )
        metric_exprs = {"archives": F.count("*"), "size": F.sum("size_bytes")}
        pending_df, metrics = save_with_metrics(
            _select_archives_to_ingest(entries, retryable_df),
            checkpoint,
            **metric_exprs,
        )
        if not metrics["archives"]:
            return
        num_waves = _get_or_set_wave_count(
            config, batch_id, max(1, math.ceil(metrics["size"] / wave_bytes))
        )
        for wave in range(num_waves):
            if not has_batch(minute_table, batch_id, wave=wave):
                in_wave = F.pmod(F.xxhash64(*FILE), F.lit(num_waves)) == wave
                ingest_wave(pending_df.filter(in_wave), batch_id, wave)

    # Spark drains this source in a single batch. After an interruption, that run only replays the
    # unfinished batch, so a second run is needed to pick up newer entries.
    if not config.every and files.list_subfolders(config.progress_folder):
        config.for_each_batch(
            stream_log_entries(arrival_log), ingest_batch
        ).awaitTermination()
    return config.for_each_batch(stream_log_entries(arrival_log), ingest_batch)


def get_unresolved_rejects(spark: SparkSession, rejects_table: str) -> DataFrame:
    """Return rejected archives that have not been ingested since, with the latest reason."""
    return RejectsTable(spark, rejects_table).open()


def _get_or_set_wave_count(
    config: Schedule, batch_id: int, requested_count: int
) -> int:
    """Return a batch's wave count. Replays reuse the original count to avoid duplicate rows."""
    marker_path = f"{config.progress_folder}/waves.json"
    marker = json.loads(files.read_marker(marker_path) or "{}")
    if marker.get("batch_id") != batch_id:
        marker = {"batch_id": batch_id, "waves": requested_count}
        files.write_bytes(marker_path, json.dumps(marker).encode())
    return marker["waves"]


def _select_archives_to_ingest(
    entries: DataFrame, retryable_df: DataFrame
) -> DataFrame:
    """Return new archives, plus those in ``retryable_df`` that have a new version or sidecar."""
    file_name = F.col("file_name")
    is_sidecar = file_name.endswith(names.CHECKSUM_SUFFIX)
    archive_name = F.when(
        is_sidecar, names.strip_suffix(file_name, names.CHECKSUM_SUFFIX)
    ).otherwise(file_name)
    return (
        entries.filter(
            (F.col("event") != GONE) & archive_name.endswith(names.ARCHIVE_SUFFIX)
        )
        .groupBy("market", archive_name.alias("file_name"))
        .agg(
            F.bool_or(~is_sidecar & (F.col("event") == NEW)).alias("is_new"),
            F.zeroifnull(F.max("size_bytes")).alias("size_bytes"),
        )
        .join(retryable_df.withColumn("was_rejected", F.lit(True)), list(FILE), "left")
        .filter("is_new OR was_rejected")
    )


def join_checksums(archives: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Join the archive and sidecar streams, allowing either side to arrive arbitrarily late.

    Archives are hashed before the join, so the join state holds digests instead of file contents.
    """
    expected_digests_df = landing.parse_sidecar_digests(sidecars).withColumnRenamed(
        "landed_at", "listed_at"
    )
    return (
        landing.compute_archive_digests(
            archives.filter(F.col("file_name").endswith(names.ARCHIVE_SUFFIX))
        )
        .join(expected_digests_df, list(FILE))
        .select(
            *FILE,
            F.greatest("landed_at", "listed_at").alias("paired_at"),
            "digest",
            F.col("digest").eqNullSafe(F.col("listed_digest")).alias("verified"),
        )
    )


def get_health_store(spark: SparkSession, folder: str) -> Store:
    """Return the table maintained by :func:`track_fetch_health`, partitioned by market and day."""
    return Store(spark, folder, key=("market",), time="window_start", chunk_days=1)


def track_fetch_health(
    attempts_df: DataFrame, store: Store, config: Schedule
) -> StreamingQuery:
    """Maintain download attempt counts per market and ten-minute window.

    Late attempts are always counted. To bound the state instead, set a watermark on
    ``attempts_df``.
    """

    def upsert(updates_df: DataFrame, _batch_id: int) -> None:
        windows_df = checkpoint(updates_df)
        snapshot = store.snapshot()
        if snapshot.exists():
            existing_df = snapshot.read(snapshot.parts_of(windows_df))
            unchanged_df = existing_df.join(
                windows_df, ["market", "window_start"], "left_anti"
            )
            windows_df = windows_df.unionByName(unchanged_df)
        snapshot.replace_parts(windows_df)

    return config.for_each_batch(
        landing.compute_fetch_health(attempts_df), upsert, mode="update"
    )
