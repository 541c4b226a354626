"""Tests for the arrival log and the streaming archive ingestion that consumes it."""

import os
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from candleflow.cli import main
from candleflow.plans.acquire import acquire
from candleflow.schema import TIME_COLUMN
from candleflow.sources import arrivals, files
from candleflow.sources.download import Fetcher, MirrorSource
from candleflow.sources.versions import CommitLog
from candleflow.streaming import landing, rejects
from candleflow.streaming.arrivals import ArrivalLogStreamReader
from candleflow.streaming.runner import (
    Schedule,
    append_batch,
    get_batch_folder,
    read_batches,
)
from tests.builders import (
    make_archive,
    at,
    minute_row,
    write_archive,
    make_sidecar,
    snapshot,
    table,
)
from tests.compare import records
from tests.test_acquire import make_manifest


@pytest.fixture
def log(workspace):
    return workspace.arrivals


def write_landing_file(log, name, content=b"", market="spot", second=0):
    files.write_bytes(f"{log.landing}/{market}/{name}", content)
    os.utime(f"{log.landing}/{market}/{name}", (second, second))


def collect_events(log, *commit_range):
    return sorted(
        (row.file_name, row.event) for row in log.entries(*commit_range).collect()
    )


def make_archive_for_hour(hour):
    return make_archive([minute_row(at(hour))])


class IngestHarness:
    def __init__(self, workspace):
        self.spark = workspace.spark
        self.log = workspace.arrivals
        self.bars, self.rejects, checkpoint_dir = map(
            workspace.path, ("bars", "rejects", "progress")
        )
        self.schedule = Schedule(checkpoint_dir)

    def hours(self, reconcile=True, **options):
        """Ingest all pending log entries and return the hour offsets in the minute table."""
        if reconcile:
            self.log.reconcile()
        table_paths = self.bars, self.rejects
        landing.ingest_archives(
            self.log, *table_paths, self.schedule, **options
        ).awaitTermination()
        bars = records(
            read_batches(self.spark, self.bars, landing.INGESTED_SCHEMA), TIME_COLUMN
        )
        return [(row[TIME_COLUMN] - at()).total_seconds() / 3_600 for row in bars]

    def waiting(self):
        unresolved_rows = landing.get_unresolved_rejects(
            self.spark, self.rejects
        ).collect()
        return {row.file_name: row.reason for row in unresolved_rows}


def test_reconcile_logs_each_change_once_for_selected_markets_only(log, monkeypatch):
    monkeypatch.setattr(arrivals, "SUMMARY_EVERY", 2)
    for name in ("_kept", ".later", "resized.tmp", "removed"):
        write_landing_file(log, name, second=10)
    write_landing_file(log, "elsewhere", market="swap")
    log.reconcile()
    initial_events = collect_events(log)
    assert [event for _, event in initial_events] == ["new"] * 5

    write_landing_file(log, ".later", second=11)
    write_landing_file(log, "resized.tmp", b"more", second=5)
    for path in ("spot/removed", "swap/elsewhere"):
        Path(log.landing, path).unlink()
    landing_snapshot = snapshot(log.landing)
    changes = [(".later", "replaced"), ("removed", "gone")]
    for _ in range(2):
        report_df = log.reconcile(["spot", "unknown"])
        assert collect_events(log, 1) == [*changes, ("resized.tmp", "replaced")]
    assert sorted(row.state for row in report_df.collect()) == [
        "gone",
        "known",
        "known",
        "known",
    ]
    assert (log.position(), collect_events(log, 0, 1), snapshot(log.landing)) == (
        2,
        initial_events,
        landing_snapshot,
    )

    write_landing_file(log, "removed", second=10)
    log.reconcile()
    assert collect_events(log, 2) == [("elsewhere", "gone"), ("removed", "replaced")]
    active_entries = log.last_entries().filter("event != 'gone'").collect()
    assert {row.file_name for row in active_entries} == {
        path.name for path in snapshot(log.landing)
    }


def test_record_reads_only_affected_month_partitions(spark, log, monkeypatch):
    def record_files(*names, size_bytes=1):
        rows = [
            {
                "market": "spot",
                "file_name": name,
                "landed_at": at(),
                "size_bytes": size_bytes,
            }
            for name in names
        ]
        schema = (
            "market STRING, file_name STRING, landed_at TIMESTAMP, size_bytes BIGINT"
        )
        log.record(table(spark, schema, rows))

    monkeypatch.setattr(arrivals, "SUMMARY_EVERY", 2)
    day1_file, day2_file, day3_file = (f"A-1m-2024-01-0{day}.zip" for day in (1, 2, 3))
    record_files("A-1m-2023-12.zip", day1_file)
    record_files(day2_file, "notes")
    # Corrupt the December partition so that any read of it fails.
    [december_summary] = Path(log.folder).glob("summaries/*/month=2023-12/*.parquet")
    december_summary.write_bytes(b"not parquet")
    record_files()
    record_files(day1_file, "notes")
    record_files(day2_file, day3_file, size_bytes=2)
    assert (log.position(), collect_events(log, 2)) == (
        3,
        [(day2_file, "replaced"), (day3_file, "new")],
    )


def test_interrupted_and_concurrent_appends_do_not_lose_or_duplicate_entries(
    log, monkeypatch
):
    def raise_interrupted(*_args):
        raise InterruptedError

    def publish_after_concurrent_commit(commit_log, commit_id, content):
        monkeypatch.undo()
        log.reconcile(["spot"])
        commit_log.publish(commit_id, content)

    write_landing_file(log, "a")
    write_landing_file(log, "b", market="swap")
    monkeypatch.setattr(CommitLog, "publish", raise_interrupted)
    with pytest.raises(InterruptedError):
        log.reconcile()
    assert collect_events(log) == []
    monkeypatch.setattr(CommitLog, "publish", publish_after_concurrent_commit)
    log.reconcile()
    assert (collect_events(log, 0, 1), collect_events(log, 1)) == (
        [("a", "new")],
        [("b", "new")],
    )


def test_finds_latest_commit_from_any_earlier_commit(tmp_path):
    commit_log = CommitLog(str(tmp_path))
    for latest_id in range(20):
        assert {
            commit_log.last_from(start_id) for start_id in range(latest_id + 1)
        } == {latest_id}
        commit_log.publish(latest_id + 1, {})


def test_idle_trigger_makes_one_request_and_replay_reads_same_files(log, monkeypatch):
    def read_file_names(start, end):
        batches = (
            batch
            for partition in reader.partitions(start, end)
            for batch in reader.read(partition)
        )
        return [name for batch in batches for name in batch["file_name"].to_pylist()]

    reader = ArrivalLogStreamReader(log.folder, to_arrow_schema(log.entries().schema))
    offsets = [reader.initialOffset()]
    for name in "ab":
        write_landing_file(log, name)
        log.reconcile()
        offsets.append(reader.latestOffset())
    assert (read_file_names(*offsets[:2]), read_file_names(*offsets[1:])) == (
        ["a"],
        ["b"],
    )

    requested_uris = []
    original_resolve = files._resolve
    monkeypatch.setattr(
        files,
        "_resolve",
        lambda uri: requested_uris.append(uri) or original_resolve(uri),
    )
    assert reader.latestOffset() == offsets[-1]
    assert requested_uris == [f"{log.folder}/commits/0000000003.json"]


def test_each_archive_is_ingested_exactly_once(workspace):
    harness = IngestHarness(workspace)
    landing_dir = workspace.landing
    write_archive(landing_dir, "A.zip", make_archive_for_hour(24))
    assert harness.hours() == [24]
    write_archive(landing_dir, "A.zip", make_archive_for_hour(0), "swap")
    # Simulate a checksum mismatch, an invalid zip file and a partial download.
    write_archive(landing_dir, "B.zip", make_archive_for_hour(48), sidecar="0" * 64)
    write_archive(landing_dir, "C.zip", b"not a zip")
    Path(landing_dir, "spot", "D.zip.tmp").write_bytes(b"PK")
    assert harness.hours() == harness.hours() == [0, 24]
    assert harness.waiting() == {"B.zip": "mismatch", "C.zip": "unreadable"}

    # Spark's built-in file source would skip these files. Each is the only arrival after a restart.
    write_archive(landing_dir, "_X.zip", make_archive_for_hour(1))
    assert harness.hours() == [0, 1, 24]
    write_archive(landing_dir, ".X.zip", make_archive_for_hour(2))
    assert harness.hours() == [0, 1, 2, 24]
    write_archive(landing_dir, "EMPTY.zip", b"")
    assert harness.hours() == [0, 1, 2, 24]

    # Fixing a sidecar or archive triggers a retry, but ingested archives are not reprocessed.
    Path(landing_dir, "spot", "B.zip.CHECKSUM").write_text(
        make_sidecar("B.zip", make_archive_for_hour(48))
    )
    for name, hour in (("A.zip", 99), ("C.zip", 72), ("FLEETING.zip", 98)):
        write_archive(landing_dir, name, make_archive_for_hour(hour))
    workspace.arrivals.reconcile()
    Path(landing_dir, "spot", "FLEETING.zip").unlink()
    assert harness.hours(reconcile=False) == [0, 1, 2, 24, 48, 72]
    assert harness.waiting() == {"EMPTY.zip": "unreadable", "FLEETING.zip": "no_file"}


@pytest.mark.parametrize("last_written", ["rejects", "bars"])
def test_replay_leaves_no_duplicate_bars_or_stale_rejects(
    workspace, monkeypatch, last_written
):
    harness = IngestHarness(workspace)
    original_append = landing.append_batch

    def append_then_fail(df, folder, batch_id, wave):
        original_append(df, folder, batch_id, wave=wave)
        assert not folder.endswith(last_written), "made-up stop"

    write_archive(workspace.landing, "A.zip", make_archive_for_hour(1))
    write_landing_file(workspace.arrivals, "B.zip", make_archive_for_hour(2))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made-up stop"):
        patch.setattr(landing, "append_batch", append_then_fail)
        harness.hours()
    assert harness.waiting() == {"B.zip": "no_sidecar"}
    write_landing_file(
        workspace.arrivals,
        "B.zip.CHECKSUM",
        make_sidecar("B.zip", make_archive_for_hour(2)).encode(),
    )
    assert (harness.hours(), harness.waiting()) == ([1, 2], {})


def test_resumed_backlog_keeps_completed_waves_when_wave_size_changes(
    workspace, monkeypatch
):
    def append_then_fail(df, folder, batch_id, wave):
        append_batch(df, folder, batch_id, wave=wave)
        assert wave == 0, "made-up stop"

    harness = IngestHarness(workspace)
    for hour in range(8):
        write_archive(workspace.landing, f"A{hour}.zip", make_archive_for_hour(hour))
    write_landing_file(workspace.arrivals, "B.zip", make_archive_for_hour(8))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made-up stop"):
        patch.setattr(landing, "append_batch", append_then_fail)
        harness.hours(wave_bytes=5 * len(make_archive_for_hour(1)))
    completed_files = snapshot(get_batch_folder(harness.bars, 0))
    assert 0 < workspace.spark.read.parquet(harness.bars).count() < 8

    assert harness.hours(reconcile=False) == list(range(8))
    assert harness.waiting() == {"B.zip": "no_sidecar"}
    assert snapshot(get_batch_folder(harness.bars, 0, wave=0)) == completed_files


def test_rejects_table_skips_batches_before_latest_summary(
    spark, tmp_path, monkeypatch
):
    def get_pending_names(batch_id):
        return "".join(
            sorted(
                row.file_name for row in rejects_table.waiting_for(batch_id).collect()
            )
        )

    monkeypatch.setattr(rejects, "SUMMARY_EVERY", 2)
    rejects_table = rejects.RejectsTable(spark, str(tmp_path))
    cleared = rejects.CLEARED
    assert rejects_table.open().collect() == []
    batches = [
        (0, "", {"A": "no_sidecar", "B": "no_sidecar", "C": "unreadable"}),
        (1, "ABC", {"A": cleared, "B": "mismatch"}),
        (5, "BC", {"C": cleared, "D": "no_sidecar"}),
    ]
    for batch_id, expected_pending, reasons in batches:
        assert get_pending_names(batch_id) == expected_pending
        rows = [
            {"market": "spot", "file_name": name, "reason": reasons[name]}
            for name in reasons
        ]
        rejects_df = table(
            spark, "market STRING, file_name STRING, reason STRING", rows
        )
        append_batch(rejects_df, rejects_table.folder, batch_id, wave=0)

    # Corrupt the early batches so that any read of them fails.
    for path in tmp_path.glob("batch_id=[01]/*/*.parquet"):
        path.write_bytes(b"not parquet")
    assert (get_pending_names(5), get_pending_names(6)) == ("BCD", "BD")
    assert dict(rejects_table.open().drop("market").collect()) == {
        "B": "mismatch",
        "D": "no_sidecar",
    }


def test_downloads_are_logged_and_ingested_without_directory_listing(
    spark, workspace, tmp_path
):
    write_archive(tmp_path / "mirror", "A.zip", make_archive_for_hour(1))
    fetcher = Fetcher(MirrorSource(str(tmp_path / "mirror")))
    for _ in range(2):
        acquire(make_manifest(spark, "A", "absent"), fetcher, workspace)
    main(["ingest", "--workspace", workspace.root, "--minutes", str(tmp_path / "bars")])
    assert spark.read.parquet(str(tmp_path / "bars")).count() == 1
    main(["reconcile", "--workspace", workspace.root, "--markets", "spot"])
    assert collect_events(workspace.arrivals) == [
        ("A.zip", "new"),
        ("A.zip.CHECKSUM", "new"),
    ]
