"""Tests for store compaction, disk usage, manifest segments and concurrent writers."""

import math
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from candleflow import runtime
from candleflow.cli import main
from candleflow.plans.merge import merge_tails
from candleflow.queries import history, sql
from candleflow.sources import files
from candleflow.sources import store as stores
from candleflow.sources.store import Store
from candleflow.sources.versions import ConcurrentWriteError
from tests.builders import at, make_hourly_row, snapshot, table
from tests.compare import to_normalized_arrow, assert_tables_equal, connect, run_sql


def bars(spark, symbols, hours=range(6), price=1.0):
    rows = [
        make_hourly_row(at(hour), 1.0, symbol, close=price)
        for symbol in symbols
        for hour in hours
    ]
    return table(spark, "hourly_history", rows)


def count_rows_on_disk(store, subdir="rows"):
    paths = Path(store.folder).glob(f"writes/*/{subdir}/**/*.parquet")
    return sum(pq.read_metadata(path).num_rows for path in paths)


def prices(store):
    return {row.symbol: row.close for row in store.read().collect()}


def stop(*_arguments):
    raise InterruptedError


@pytest.fixture
def store(spark, tmp_path):
    """Return a store with two data files: one with a third of its rows dead, one fully live."""
    seeded_store = Store(spark, str(tmp_path / "store"))
    seeded_store.replace(bars(spark, "ABC", price=math.inf))
    seeded_store.replace(bars(spark, "A", price=None))
    assert count_rows_on_disk(seeded_store) == 24
    return seeded_store


def test_compact_history_keeps_one_copy_of_each_live_row(spark, data_dir):
    actual = to_normalized_arrow(history.compact_history(spark, data_dir))
    assert min(actual["data_files"].to_pylist()) >= 1
    expected = run_sql(connect(data_dir), sql.load_statement("compacted_series"))
    assert_tables_equal(actual.drop_columns("data_files"), expected)


def test_disk_usage_stays_bounded_over_daily_merges_with_delistings(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    symbols = [f"S{i}" for i in range(32)]
    store.replace(bars(spark, symbols, range(0, 240, 6)))
    live_rows = 32 * 40
    for day in range(10, 40):
        active_symbols, hours = symbols[day - 9 :], range(
            24 * (day - 2), 24 * (day + 1), 6
        )
        rows = [
            make_hourly_row(at(hour), 2.0, symbol, staged_at=at(day))
            for symbol in active_symbols
            for hour in hours
        ]
        merge_tails(table(spark, "staged_bars", rows), store)
        live_rows += 4 * len(active_symbols)
        assert count_rows_on_disk(store) < 2 * live_rows
    assert store.compact().expired == []
    assert count_rows_on_disk(store) == store.read().distinct().count() == live_rows
    assert len(list(Path(store.folder, "versions").iterdir())) == 1


def test_compaction_rewrites_only_files_over_dead_row_threshold_and_is_idempotent(
    store,
):
    before, [fully_live_dir] = to_normalized_arrow(store.read()), Path(
        store.folder
    ).glob("writes/*2-*/rows")
    fully_live_files = snapshot(fully_live_dir)
    assert store.compact(dead_share=0.5) == (0, 0, [])
    assert store.compact() == (1, 12, [])
    assert (
        count_rows_on_disk(store) == 18 and snapshot(fully_live_dir) == fully_live_files
    )
    assert_tables_equal(store.read(), before)

    compacted_files = snapshot(store.folder)
    assert store.compact() == (0, 0, [])
    assert snapshot(store.folder) == compacted_files


def test_compaction_merges_small_files_across_writes(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "SMALL_WRITES", 2)
    store.replace(bars(spark, "D"))
    assert store.compact(dead_share=1) == (3, 24, [])
    assert store.compact() == (0, 0, [])
    assert len(list(Path(store.folder).glob("writes/*/rows/*.parquet"))) == 1


@pytest.mark.parametrize(
    "owner, step", [(Store, "_commit"), (files, "create_new"), (files, "remove_own")]
)
def test_interrupted_compaction_loses_no_data_and_completes_on_retry(
    store, monkeypatch, owner, step
):
    before = to_normalized_arrow(store.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, stop)
        store.compact()
    assert_tables_equal(store.read(), before)
    store.compact()
    assert count_rows_on_disk(store) == 18
    assert_tables_equal(store.read(), before)


def test_compaction_keeps_committed_steps_after_write_conflict(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path / "store"), chunk_days=1)
    original_move_out = Store._move_out
    for day in range(3):
        store.replace_parts(bars(spark, "AB", [24 * day, 24 * day + 1]), new_rows=4)
    store.replace_parts(bars(spark, "A", [0, 24, 48], price=2.0), new_rows=3)
    before = to_normalized_arrow(store.read())
    manifest_rows = count_rows_on_disk(store, "parts")

    def move_out_then_write_concurrently(writer, step, dead_rows):
        monkeypatch.undo()
        version = original_move_out(writer, step, dead_rows)
        assert (version.live_rows, version.dead_rows) == (9, 4)
        assert count_rows_on_disk(store, "parts") == manifest_rows + 2
        store.replace_parts(bars(spark, "C", [0]), new_rows=1)
        return version

    monkeypatch.setattr(Store, "_move_out", move_out_then_write_concurrently)
    with pytest.raises(ConcurrentWriteError):
        store.compact(step_rows=2)
    assert store.compact(step_rows=2) == (2, 4, [])
    assert count_rows_on_disk(store) == store.read().count() == 10
    assert_tables_equal(store.read().filter("symbol != 'C'"), before)


def test_second_concurrent_writer_fails_with_conflict(spark, store):
    first_writer = store.snapshot()
    second_writer = store.snapshot()
    first_writer.replace(bars(spark, "D", price=2.0))
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace(bars(spark, "B", price=3.0))
    with pytest.raises(ConcurrentWriteError):
        second_writer.compact()
    store.compact()
    assert prices(store) == {"A": None, "B": math.inf, "C": math.inf, "D": 2}
    assert count_rows_on_disk(store) == 24


def test_in_flight_write_survives_expiry_but_conflicts_with_compaction(
    spark, store, monkeypatch
):
    def write_during_maintenance(run_maintenance, symbol):
        def publish_after_maintenance(writer, version):
            monkeypatch.undo()
            run_maintenance()
            writer._publish(version)

        monkeypatch.setattr(Store, "_publish", publish_after_maintenance)
        store.replace(bars(spark, symbol))

    store.compact()
    write_during_maintenance(store.expire, "D")
    with pytest.raises(ConcurrentWriteError):
        write_during_maintenance(store.compact, "E")
    assert sorted(prices(store)) == list("ABCD") and count_rows_on_disk(store) == 24


def test_expired_files_from_previous_runs_are_reported_but_not_deleted(
    store, monkeypatch, capsys
):
    previous_files = snapshot(store.folder)
    expected = to_normalized_arrow(store.read())
    monkeypatch.setattr(files, "_made_here", {})
    main(["compact", "--store", store.folder])
    assert previous_files.items() <= snapshot(store.folder).items()

    expired_paths = [Path(line) for line in capsys.readouterr().out.splitlines()]
    for path in previous_files:
        if any(map(path.is_relative_to, expired_paths)):
            path.unlink()
    assert count_rows_on_disk(store) == 18
    assert_tables_equal(store.read(), expected)


def test_existing_reader_survives_compaction_within_retention_period(spark, store):
    pre_compaction_df = store.read()
    assert Store(spark, store.folder, retention=timedelta(hours=1)).compact() == (
        1,
        12,
        [],
    )
    assert_tables_equal(pre_compaction_df, store.read())


@pytest.mark.parametrize(
    "few_rows", [runtime.FEW_ROWS, -1], ids=["one task", "shuffled"]
)
def test_commit_writes_manifest_rows_only_for_affected_chunks(
    spark, tmp_path, monkeypatch, few_rows
):
    for module in (runtime, stores):
        monkeypatch.setattr(module, "FEW_ROWS", few_rows)
    store = Store(spark, str(tmp_path / "store"), chunk_days=1)
    store.replace(bars(spark, "AB", range(0, 24 * 500, 24)))
    rows = [make_hourly_row(at(24 * 497), 2.0, "A", staged_at=at())]
    merge_tails(table(spark, "staged_bars", rows), store)
    # The merge affects three daily chunks and deletes the last two days of series A.
    assert count_rows_on_disk(store, "parts") == 1_000 + 4
    assert dict(store.read().groupBy("close").count().collect()) == {1: 997, 2: 1}
