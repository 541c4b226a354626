"""Tests for manifest segment pruning and retries after concurrent write conflicts."""

import random
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from candleflow.operators.merge import replace_tail, get_restart_points
from candleflow.operators.minutes import clean_minutes
from candleflow.operators.resample import hourly_bars
from candleflow.plans.merge import merge_into_store, merge_tails
from candleflow.plans.refresh import read_ends_and_closes
from candleflow.schema import TIME_COLUMN
from candleflow.sources import versions
from candleflow.sources.store import Store
from candleflow.sources.versions import ConcurrentWriteError, retried
from candleflow.streaming import hours, minutes
from tests.builders import make_arrow_table, at, make_hourly_row, minute_row, table
from tests.compare import assert_tables_equal, records
from tests.test_streaming import StreamHarness

DAYS = 100


def daily(spark, symbols, days):
    rows = [
        make_hourly_row(at(24 * day), 1.0, symbol) for symbol in symbols for day in days
    ]
    return table(spark, "hourly_history", rows)


def staged(symbol, days, version):
    return [
        make_hourly_row(at(24 * day), version, symbol, staged_at=at(version))
        for day in days
    ]


def batch(spark, symbol, days, version):
    return table(spark, "staged_bars", staged(symbol, days, version))


@contextmanager
def segments_read(monkeypatch):
    """Record the (folder, chunk) pair of every manifest segment requested."""
    accessed_segments = set()
    original_parts = Store.parts

    def spy_parts(store, chunks=None):
        requested_chunks = (
            store.chunks() if chunks is None else store.chunks().intersection(chunks)
        )
        accessed_segments.update((store.folder, chunk) for chunk in requested_chunks)
        return original_parts(store, chunks)

    with monkeypatch.context() as patch:
        patch.setattr(Store, "parts", spy_parts)
        yield accessed_segments


def inject_concurrent_write(monkeypatch, concurrent_write):
    """Run ``concurrent_write`` just before the next commit."""

    def publish_with_conflict(writer, version):
        monkeypatch.undo()
        concurrent_write()
        writer._publish(version)

    monkeypatch.setattr(Store, "_publish", publish_with_conflict)


@pytest.fixture
def store(spark, tmp_path):
    """Create a store with one manifest segment per day. Series C ends after ten days."""
    seeded_store = Store(spark, str(tmp_path / "store"), chunk_days=1)
    seeded_store.replace(
        daily(spark, "AB", range(DAYS)).union(daily(spark, "C", range(10)))
    )
    return seeded_store


def test_merge_reads_only_affected_segments_even_for_new_series(
    spark, store, monkeypatch
):
    merge_tails(batch(spark, "A", range(50, DAYS), 1), store)
    store.compact()
    rows = [
        row for symbol in "ACD" for row in staged(symbol, range(DAYS - 2, DAYS + 1), 2)
    ]
    with segments_read(monkeypatch) as accessed_segments:
        merge_tails(table(spark, "staged_bars", rows), store)
        merge_tails(table(spark, "staged_bars", []), store)
    assert len(accessed_segments) == 2
    counts = dict(store.read().groupBy("symbol").count().collect())
    assert counts == {"A": DAYS + 1, "B": DAYS, "C": 13, "D": 3}


def test_newer_batch_in_earlier_segment_supersedes_late_batch(
    spark, store, monkeypatch
):
    merge_tails(batch(spark, "A", [60], 5), store)
    store.compact()
    with segments_read(monkeypatch) as accessed_segments:
        merge_tails(batch(spark, "A", [DAYS - 1], 4), store)
    assert len(accessed_segments) == 2
    assert records(store.read().filter("symbol = 'A'"), TIME_COLUMN)[-1][
        TIME_COLUMN
    ] == at(24 * 60)


def test_out_of_order_partial_batches_match_single_merge(spark, store):
    rng = random.Random(5)
    history_df = store.read().checkpoint()
    rows = [
        row
        for symbol in ["A", "C", *(f"S{index}" for index in range(30))]
        for version in range(1, 5)
        for row in staged(
            symbol, rng.sample(range(20 * (4 - version), DAYS), 3), version
        )
    ]
    # The first merge has the earliest days and newest versions, so later merges must check earlier segments.
    for start_day, end_day in ((0, 25), (75, DAYS), (50, 75), (25, 50)):
        batch_rows = [
            row
            for row in rows
            if at(24 * start_day) <= row[TIME_COLUMN] < at(24 * end_day)
        ]
        merge_tails(table(spark, "staged_bars", batch_rows), store)
    assert_tables_equal(
        store.read(), replace_tail(history_df, table(spark, "staged_bars", rows))
    )


@pytest.mark.parametrize("symbols, segments", [("A", 2), ("ACD", DAYS)])
def test_series_end_lookup_scans_newest_segments_first(
    spark, store, monkeypatch, symbols, segments
):
    with segments_read(monkeypatch) as accessed_segments:
        rows = records(store.ends(daily(spark, symbols, [0, 1])), "symbol")
    expected = {"A": at(24 * (DAYS - 1)), "C": at(24 * 9)}
    assert {row["symbol"]: row["last_time"] for row in rows} == {
        symbol: end for symbol, end in expected.items() if symbol in symbols
    }
    assert len(accessed_segments) == segments


@pytest.mark.parametrize("chunk_days, horizon", [(1, 24), (3, 100)])
def test_planning_finds_all_restart_points_from_few_partitions_per_series(
    spark, tmp_path, chunk_days, horizon
):
    rows = [
        make_hourly_row(
            at(24 * day + 7),
            1.0,
            f"{end}-{null_days}",
            close=None if is_null else 1.0 + day,
        )
        for end in (1, DAYS - 2, DAYS - 1, DAYS)
        for null_days in (0, 2, 4, 7, 60, DAYS)
        for day, is_null in enumerate(day >= end - null_days for day in range(end))
    ]
    history_df = table(spark, "hourly_history", rows)
    store = Store(spark, str(tmp_path / "store"), chunk_days=chunk_days)
    store.replace(history_df)
    ends_df, closes_df = read_ends_and_closes(store, horizon)
    assert_tables_equal(
        get_restart_points(closes_df, horizon), get_restart_points(history_df, horizon)
    )
    assert_tables_equal(
        *(
            df.groupBy("symbol").agg(F.max(TIME_COLUMN).alias(TIME_COLUMN))
            for df in (ends_df, history_df)
        )
    )
    assert max(count for _, count in ends_df.groupBy("symbol").count().collect()) <= 10


def test_streaming_new_minutes_reads_only_newest_segments(spark, tmp_path, monkeypatch):
    harness = StreamHarness(spark, None, tmp_path)
    minute_store = minutes.get_minute_store(spark, harness.path("minutes"))
    hourly_store = Store(spark, harness.path("hours"), chunk_days=1)
    rows = [minute_row(at(24 * day + 5), 10.0 + day) for day in range(40)]

    def process_batch(batch_rows):
        stream_df = harness.deliver(
            "minute_rows", make_arrow_table("minute_rows", batch_rows)
        )
        minutes.maintain_hourly_bars(
            stream_df, minute_store, hourly_store, harness.schedule
        ).awaitTermination()

    process_batch(rows[:-1])
    with segments_read(monkeypatch) as accessed_segments:
        process_batch(rows[-1:])
    assert len(accessed_segments) == 4
    assert_tables_equal(
        hourly_store.read(),
        hourly_bars(clean_minutes(table(spark, "minute_rows", rows))),
    )


def test_merge_retries_on_conflict_and_preserves_both_updates(
    spark, store, workspace, monkeypatch
):
    inject_concurrent_write(
        monkeypatch, lambda: store.replace(daily(spark, "D", [DAYS - 1]))
    )
    merge_into_store(batch(spark, "C", [DAYS - 1], 1), store, workspace.audit)
    counts = dict(store.read().groupBy("symbol").count().collect())
    assert counts == {"A": DAYS, "B": DAYS, "C": 11, "D": 1}


def test_stream_recovers_when_compaction_removes_its_uncommitted_write(
    spark, store, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, None, tmp_path)
    stream_df = harness.deliver(
        "staged_bars", make_arrow_table("staged_bars", staged("C", [10, 11], 1))
    )
    inject_concurrent_write(monkeypatch, store.compact)
    hours.merge_batches(stream_df, store, harness.schedule).awaitTermination()
    assert store.read().filter("symbol = 'C'").count() == 12


def test_raises_after_max_commit_attempts(monkeypatch, caplog):
    def raise_conflict():
        raise ConcurrentWriteError("Overtaken")

    monkeypatch.setattr(versions, "PAUSE_SECONDS", 0)
    with pytest.raises(ConcurrentWriteError):
        retried(raise_conflict)
    assert caplog.text.count("Overtaken") == versions.MAX_COMMIT_ATTEMPTS - 1
