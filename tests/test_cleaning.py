"""Tests for deduplicating, gap-filling and resampling minute bars."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candleflow.operators import minutes, resample
from candleflow.operators.rollups import Timeframe, resample_timeframes
from candleflow.schema import (
    AVG_PRICE_COLUMNS,
    MINUTE_COLUMNS,
    PRICE_COLUMNS,
    TIME_COLUMN,
)
from candleflow.sources.tables import read_table
from tests.awkward import make_random_minute_row
from tests.builders import at, to_epoch_millis, minute_row, table
from tests.compare import assert_tables_equal, records

FIELDS = (*PRICE_COLUMNS, "volume", "quote_volume", "count")
SPARSE_SERIES = {
    at(0, 57): (10, 12, 9, 11, 2, 22, 3),
    at(0, 59): (11, 14, 11, 13, 4, 50, 5),
    at(1, 1): (15, 16, 14, 16, 2, 30, 2),
    at(1, 2): (16, 16, 16, 16, 0, 0, 0),
    at(3, 0): (20, 21, 19, 20, 4, 82, 4),
    at(3, 1): (20, 22, 20, 21, 1, 21, 3),
}


def run_clean_minutes(spark, rows):
    return minutes.clean_minutes(table(spark, "minute_rows", rows))


@pytest.fixture(scope="module")
def thin(spark):
    rows = [
        minute_row(time, **dict(zip(FIELDS, values)))
        for time, values in SPARSE_SERIES.items()
    ]
    return run_clean_minutes(spark, rows)


def test_hourly_bars_of_sparse_series_match_hand_computed_values(thin):
    columns = (
        *PRICE_COLUMNS,
        "volume",
        "quote_volume",
        "trade_num",
        *AVG_PRICE_COLUMNS,
    )
    actual = [
        tuple(row[column] for column in columns)
        for row in records(resample.hourly_bars(thin), TIME_COLUMN)
    ]
    assert actual == [
        (
            10,
            14,
            9,
            13,
            6,
            72,
            8,
            11,
            12.75,
        ),  # the five-minute average extends into the next hour
        (
            13,
            16,
            13,
            16,
            2,
            30,
            2,
            13,
            15,
        ),  # a gap-filled minute sets the open and the low
        (16, 16, 16, 16, 0, 0, 0, 16, 16),  # no source minutes in this hour
        (
            20,
            22,
            19,
            21,
            5,
            103,
            7,
            20.5,
            20,
        ),  # fewer than five minutes remain in the series
    ]


def test_gap_fill_spans_first_to_last_minute_and_preserves_volume(thin):
    filled_rows = records(minutes.fill_missing_minutes(thin), TIME_COLUMN)
    assert [row[TIME_COLUMN] for row in filled_rows] == [
        at(0, 57 + offset) for offset in range(125)
    ]
    assert sum(row["is_filled"] for row in filled_rows) == 119
    assert sum(row["volume"] for row in filled_rows) == 13


def test_deduplication_prefers_daily_file_then_latest_line(spark):
    rows = [
        minute_row(at(), 1.0, file_name="AAAUSDT-1m-2024-01.csv", line_no=99),
        minute_row(at(), 2.0, line_no=1),
        minute_row(at(), 3.0, line_no=2, close=None),
    ]
    [deduped_row] = records(run_clean_minutes(spark, rows))
    assert (deduped_row["open"], deduped_row["close"]) == (3.0, None)


def test_timestamp_validation_reports_reasons_and_respects_time_unit(spark):
    epoch_ms = to_epoch_millis(at())
    open_times = [epoch_ms, None, epoch_ms + 1, epoch_ms * 1000]
    raw_df = table(
        spark, "minute_rows", [minute_row(at(), open_time=time) for time in open_times]
    )
    reasons = {
        row["open_time"]: row["reason"]
        for row in records(minutes.find_invalid_rows(raw_df))
    }
    assert reasons == {
        None: "no_time",
        epoch_ms + 1: "off_minute",
        epoch_ms * 1000: "implausible_time",
    }
    assert [
        row[TIME_COLUMN] for row in records(minutes.to_valid_bars(raw_df, "us"))
    ] == [at()]


def test_deduplication_of_skewed_days_matches_default_plan(spark, awkward_dir):
    bars_df = minutes.to_valid_bars(read_table(spark, awkward_dir, "minute_rows"))
    skew_plan_df = minutes.deduplicate_minutes_by_day(
        bars_df, minutes.delivery_priority(), crowded_lines=5
    )
    assert_tables_equal(
        skew_plan_df,
        minutes.deduplicate_minutes_by_day(bars_df, minutes.delivery_priority()),
    )


def test_multi_year_gap_fill_is_distributed_across_partitions(spark):
    bars_df = run_clean_minutes(
        spark, [minute_row(at()), minute_row(at(hours=2 * 8_760))]
    )
    filled_df = minutes.fill_missing_minutes(bars_df).select(*MINUTE_COLUMNS)
    partition_sizes = [
        row["count"]
        for row in filled_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2 * 525_600 + 1
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_resample_rejects_width_that_does_not_evenly_divide_a_day(thin):
    with pytest.raises(ValueError):
        resample.resample(thin, 7)


@settings(max_examples=2, deadline=None, database=None, derandomize=True)
@given(st.integers())
def test_resampling_sparse_bars_matches_gap_filling_first(spark, seed):
    rng, rows = random.Random(seed), []
    for series_id in range(400):
        minute = -rng.randint(0, 70)
        missing_rate = rng.choice([0.1, 0.5, 0.85])
        for _ in range(rng.randint(1, 25)):
            rows.append(
                make_random_minute_row(
                    rng, at(minutes=minute), f"S{series_id}USDT", missing_rate
                )
            )
            minute += rng.choice([1, 1, 1, 2, 3, 4, 5, 57])
    bars_df = run_clean_minutes(spark, rows)
    timeframes = [Timeframe(60), Timeframe(120, 60)]
    # Including a one-minute timeframe forces all timeframes to be built from gap-filled minutes.
    expected_df = resample_timeframes(bars_df, [Timeframe(1), *timeframes]).filter(
        "width_minutes > 1"
    )
    assert_tables_equal(resample_timeframes(bars_df, timeframes), expected_df)
