"""Check that streams converge to the batch result despite out-of-order rows, restarts and replays."""

import random

import pyarrow.parquet as pq
import pytest

from candleflow.operators.gaps import build_gap_alerts
from candleflow.operators.minutes import clean_minutes
from candleflow.operators.resample import hourly_bars
from candleflow.queries import sql
from candleflow.runtime import checkpoint
from candleflow.schema import MINUTE_COLUMNS, TIME_COLUMN
from candleflow.sources import files
from candleflow.sources.store import Store
from candleflow.sources.tables import read_table, stream_table
from candleflow.streaming import hours, landing, minutes
from candleflow.streaming.runner import Schedule
from tests.builders import (
    make_arrow_table,
    at,
    minute_row,
    corrupt_partitions,
    table,
    written_to,
)
from tests.compare import assert_tables_equal, connect, records, run_sql


class StreamHarness:
    """Feeds tables to a streaming query in slices, restarting the query for each slice."""

    def __init__(self, spark, source, work_dir):
        self.spark = spark
        self.source = source
        self.folder = work_dir
        self.schedule = Schedule(self.path("progress"))

    def path(self, name):
        return str(self.folder / name)

    def deliver(self, name, arrow_table):
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        with files.replacing(
            f"{table_dir}/{len(list(table_dir.iterdir()))}.parquet"
        ) as part_file:
            pq.write_table(arrow_table, part_file)
        return stream_table(self.spark, str(self.folder), name)

    def run(self, start_query, *table_names, cuts=((0, 0.4), (0.4, 0.97), (0.97, 1))):
        tables = {
            name: pq.read_table(f"{self.source}/{name}.parquet") for name in table_names
        }
        for low, high in cuts:
            slices = {
                name: rows[int(low * len(rows)) : int(high * len(rows))]
                for name, rows in tables.items()
            }
            streams = [self.deliver(name, rows) for name, rows in slices.items()]
            start_query(*streams).awaitTermination()

    def expected(self, name):
        return run_sql(connect(self.source), sql.load_statement(name))


# The slices overlap so that some rows are delivered twice.
OVERLAPPING_SPLITS = ((0, 0.4), (0.3, 0.97), (0.9, 1))


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a harness that replays the second micro-batch, simulating a crash before commit."""
    original_for_each_batch = Schedule.for_each_batch

    def for_each_batch_with_replay(config, stream, apply, **options):
        def apply_with_replay(batch_df, batch_id):
            batch_df = checkpoint(batch_df)
            for _ in range(2 if batch_id == 1 else 1):
                apply(batch_df, batch_id)

        return original_for_each_batch(config, stream, apply_with_replay, **options)

    monkeypatch.setattr(Schedule, "for_each_batch", for_each_batch_with_replay)
    return StreamHarness(spark, awkward_dir, tmp_path)


def test_minute_upsert(spark, feed):
    store = minutes.get_minute_store(spark, feed.path("minutes"))
    rejects_path = feed.path("rejects")
    feed.run(
        lambda raw_df: minutes.upsert_minutes(
            raw_df, store, rejects_path, feed.schedule
        ),
        "minute_rows",
    )
    assert_tables_equal(
        store.read().select(*MINUTE_COLUMNS, "file_name", "line_no"),
        feed.expected("dedup_minutes"),
    )
    usable_flags = feed.expected("finite_rows")["is_usable"].to_pylist()
    assert spark.read.parquet(rejects_path).count() == usable_flags.count(False)


def test_hourly_bars_are_restated_only_for_affected_series(spark, feed):
    minute_store = minutes.get_minute_store(spark, feed.path("minutes"))
    hourly_store = Store(spark, feed.path("hours"))

    def start_query(raw_df):
        return minutes.maintain_hourly_bars(
            raw_df, minute_store, hourly_store, feed.schedule
        )

    feed.run(start_query, "minute_rows", cuts=OVERLAPPING_SPLITS)
    assert_tables_equal(hourly_store.read(), feed.expected("hourly_bars"))
    with written_to(hourly_store) as written_rows:
        raw_df = feed.deliver(
            "minute_rows", make_arrow_table("minute_rows", [minute_row(at())])
        )
        start_query(raw_df).awaitTermination()
    assert {row["symbol"] for row in written_rows} == {"AAA-USDT"}


def test_late_minute_rewrites_only_its_day_without_reading_other_series(spark, feed):
    minute_store = minutes.get_minute_store(spark, feed.path("minutes"))
    hourly_store = Store(spark, feed.path("hours"))

    def ingest(symbol, *hour_offsets):
        rows = [minute_row(at(hour), symbol=symbol) for hour in hour_offsets]
        raw_df = feed.deliver("minute_rows", make_arrow_table("minute_rows", rows))
        minutes.maintain_hourly_bars(
            raw_df, minute_store, hourly_store, feed.schedule
        ).awaitTermination()

    ingest("AAAUSDT", 1, 25, 49)
    ingest("BBBUSDT", 1, 25, 49)
    for store in (minute_store, hourly_store):
        corrupt_partitions(store, "symbol = 'BBB-USDT'")
    with written_to(minute_store) as written_rows:
        ingest("AAAUSDT", 30)
    assert [row[TIME_COLUMN] for row in written_rows] == [at(25), at(30)]


def test_late_minutes_restate_hours_only_up_to_next_observed_close(spark, feed):
    minute_store = minutes.get_minute_store(spark, feed.path("minutes"))
    hourly_store = Store(spark, feed.path("hours"), chunk_days=2)
    rng = random.Random(3)

    def make_random_row(symbol_index, day):
        minute = rng.choice([0, 2, 700, 1_437, 1_439])
        overrides = {"close": None} if day < 8 and rng.random() < 0.4 else {}
        return minute_row(
            at(24 * day, minute),
            rng.randint(9, 99),
            f"S{symbol_index}USDT",
            **overrides,
        )

    def ingest(rows):
        raw_df = feed.deliver("minute_rows", make_arrow_table("minute_rows", rows))
        minutes.maintain_hourly_bars(
            raw_df, minute_store, hourly_store, feed.schedule
        ).awaitTermination()

    days_by_symbol = [
        [*rng.sample(range(1, 12), 7), 12, *range(13, 13 + n % 20)] for n in range(40)
    ]
    initial_rows = [
        make_random_row(n, day) for n in range(40) for day in days_by_symbol[n]
    ]
    late_rows = [
        make_random_row(n, rng.randrange(6)) | {"line_no": 9_999} for n in range(40)
    ]
    ingest(initial_rows)
    with written_to(hourly_store) as written_rows:
        ingest(late_rows)
    assert max(row[TIME_COLUMN] for row in written_rows) < at(24 * 14)
    assert_tables_equal(
        hourly_store.read(),
        hourly_bars(
            clean_minutes(table(spark, "minute_rows", initial_rows + late_rows))
        ),
    )


def test_avg_price_5m_is_restated_once_its_window_is_complete(spark, feed):
    minute_store = minutes.get_minute_store(spark, feed.path("minutes"))
    hourly_store = Store(spark, feed.path("hours"))

    def ingest_and_get_first_price(*rows):
        raw_df = feed.deliver(
            "minute_rows", make_arrow_table("minute_rows", list(rows))
        )
        minutes.maintain_hourly_bars(
            raw_df, minute_store, hourly_store, feed.schedule
        ).awaitTermination()
        return records(hourly_store.read(), TIME_COLUMN)[0]["avg_price_5m"]

    assert (
        ingest_and_get_first_price(minute_row(at(0, 58), 10.0), minute_row(at(1), 20.0))
        == 10
    )
    assert ingest_and_get_first_price(minute_row(at(5))) == 15


def test_gap_alerts_are_retracted_and_split(spark, feed):
    store = minutes.get_gap_store(spark, feed.path("silences"))
    feed.run(
        lambda raw_df: minutes.track_gaps(raw_df, store, feed.schedule),
        "minute_rows",
        cuts=OVERLAPPING_SPLITS,
    )
    assert_tables_equal(
        build_gap_alerts(store.read()), feed.expected("stream_gap_alerts")
    )


def test_history_merge(spark, feed):
    store = Store(spark, feed.path("store"))
    store.replace(read_table(spark, feed.source, "hourly_history"))
    feed.run(
        lambda staged_df: hours.merge_batches(staged_df, store, feed.schedule),
        "staged_bars",
        cuts=OVERLAPPING_SPLITS,
    )
    assert_tables_equal(store.read(), feed.expected("replace_tail"))


def test_labels_are_emitted_exactly_once(spark, feed):
    def start_query(history_df):
        return feed.schedule.append_to(
            hours.stream_finalized_labels(history_df), feed.path("labels")
        )

    feed.run(start_query, "hourly_history", cuts=(*OVERLAPPING_SPLITS, (0, 1)))
    assert_tables_equal(
        spark.read.parquet(feed.path("labels")), feed.expected("stream_barrier_labels")
    )


def test_archives_join_checksums_across_micro_batches(spark, feed):
    def start_query(archives_df, checksums_df):
        return feed.schedule.append_to(
            landing.join_checksums(archives_df, checksums_df), feed.path("pairs")
        )

    feed.run(start_query, "archive_files", "checksum_files")
    assert_tables_equal(
        spark.read.parquet(feed.path("pairs")), feed.expected("stream_checksum_verify")
    )


def test_fetch_health(spark, feed):
    store = landing.get_health_store(spark, feed.path("windows"))
    feed.run(
        lambda attempts_df: landing.track_fetch_health(
            attempts_df, store, feed.schedule
        ),
        "fetch_tries",
        cuts=OVERLAPPING_SPLITS,
    )
    assert_tables_equal(store.read(), feed.expected("stream_fetch_health"))


def test_running_stream_drops_attempts_older_than_watermark(spark, feed):
    def deliver_attempts(*hours_of_day):
        rows = [
            {"try_id": hour, "tried_at": at(hour), "market": "spot", "attempt": 1}
            for hour in hours_of_day
        ]
        return feed.deliver("fetch_tries", make_arrow_table("fetch_tries", rows))

    store = landing.get_health_store(spark, feed.path("windows"))
    attempts_df = deliver_attempts(9).withWatermark("tried_at", "2 hours")
    query = landing.track_fetch_health(
        attempts_df, store, Schedule(feed.path("progress"), "1 second")
    )
    try:
        query.processAllAvailable()
        deliver_attempts(1, 8, 9)
        query.processAllAvailable()
    finally:
        query.stop()
    windows = records(store.read(), "window_start")
    assert [(row["window_start"], row["tries"]) for row in windows] == [
        (at(8), 1),
        (at(9), 1),
    ]
