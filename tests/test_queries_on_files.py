"""Check queries that read ZIP and GBK files against pure-Python reference readers."""

import copy
import math
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from candleflow.functions.barriers import DEFAULT_GRID, parse_label_columns
from candleflow.queries import sql
from candleflow.schema import CSV_COLUMNS, TIME_COLUMN
from tests import plain
from tests.background import started
from tests.builders import make_arrow_table, to_epoch_millis
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    connect,
    records,
    run_sql,
)

QUERY_NAMES = [
    "zip_explode",
    "candle_csv_scan",
    "symbol_quarantine",
    "stream_archive_ingest",
    "transform_archives",
    "resume_transform",
    "refresh_markets",
    "refresh_history_files",
    "sentinel_refresh",
    "repair_history",
    "banner_csv_import",
    "merge_history_files",
    "banner_csv_export",
]
LINE_SCHEMA = "market string, file_name string, member string, line_no bigint"
BAR_SCHEMA = """symbol string, candle_begin_time timestamp, open double, high double, low double,
    close double, volume double, quote_volume double, trade_num bigint,
    taker_buy_base_asset_volume double, taker_buy_quote_asset_volume double"""
HOURLY_BAR_SCHEMA = (
    f"market string, {BAR_SCHEMA}, avg_price_1m double, avg_price_5m double"
)


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    with started(spark, data_dir, QUERY_NAMES) as results:
        yield results


@pytest.fixture(scope="module")
def scanned(data_dir):
    return plain.archives(data_dir)


def run_reference_sql(data_dir, name, **replaced):
    """Run the named reference query, overriding the tables in ``replaced`` with the given rows."""
    connection = connect(data_dir)
    for table_name, rows in replaced.items():
        connection.execute(f"DROP VIEW {table_name}")
        connection.register(table_name, make_arrow_table(table_name, rows))
    return run_sql(connection, sql.load_statement(name))


def reference_records(data_dir, name, **replaced):
    return records(run_reference_sql(data_dir, name, **replaced))


def reference_records_for_archives(data_dir, name, archives, **replaced):
    """Run the named reference query with the archives' deduplicated rows as ``minute_rows``."""
    return run_reference_sql(
        data_dir, name, minute_rows=plain.deduplicate_minute_rows(archives), **replaced
    )


def file_of(row):
    return row["market"], row["file_name"]


def verified(data_dir, archives):
    verified_files = {
        file_of(row)
        for row in reference_records(data_dir, "checksum_verify")
        if row["verdict"] == "match"
    }
    return [archive for archive in archives if file_of(archive.file) in verified_files]


def filter_fully_verified_series(data_dir, archives, plan):
    """Return the planned archives, excluding series where any of them fails verification."""
    planned_files = set(map(file_of, plan))
    landed = [archive for archive in archives if file_of(archive.file) in planned_files]
    unverified_series = {
        archive.series for archive in set(landed) - set(verified(data_dir, landed))
    }
    return [archive for archive in landed if archive.series not in unverified_series]


def between(archive, start, end=None):
    """Return a copy of the archive with its rows filtered to ``[start, end)``."""
    time_range = range(to_epoch_millis(start), to_epoch_millis(end) if end else 2**62)
    filtered = copy.copy(archive)
    filtered.rows = [
        row for row in archive.rows if (row["open_time"] or 0) in time_range
    ]
    return filtered


def overwrite_series_tails(stored_rows, new_rows):
    """Return history file rows with each series overwritten from its earliest new row onward."""
    cutoffs = {
        series_of(row): row[TIME_COLUMN]
        for row in sorted(new_rows, key=lambda row: row[TIME_COLUMN])[::-1]
    }
    retained_rows = [
        row
        for row in stored_rows
        if series_of(row) not in cutoffs or row[TIME_COLUMN] < cutoffs[series_of(row)]
    ]
    return retained_rows + [to_file_row(row) | {"other_fields": ""} for row in new_rows]


def series_of(row):
    return row["market"], row["symbol"]


def to_file_row(row):
    """Convert a table row to the form it has after a round trip through a history file."""
    labels = {
        pair.header: row[name] for name, pair in parse_label_columns(list(row)).items()
    }
    if row.get("grid_labels"):
        labels |= dict(
            zip(
                (pair.header for pair in DEFAULT_GRID.pairs),
                row["grid_labels"].split(","),
            )
        )
    nulled_nans = {
        name: None
        for name, value in row.items()
        if isinstance(value, float) and math.isnan(value)
    }
    return row | nulled_nans | {"labels": plain.label_text(labels)}


def test_zip_explode(result_of, scanned):
    expected = [line for archive in scanned for line in archive.lines]
    assert_rows_equal(result_of("zip_explode"), f"{LINE_SCHEMA}, line string", expected)


def test_candle_csv_scan(result_of, scanned):
    expected = [bar for archive in scanned for bar in archive.bars()]
    assert_rows_equal(
        result_of("candle_csv_scan"), f"{LINE_SCHEMA}, {BAR_SCHEMA}", expected
    )


def test_symbol_quarantine(result_of, scanned):
    series_keys = [archive.series for archive in scanned]
    expected = [
        archive.file
        | {
            "symbol": archive.series[1],
            "reason": archive.fault,
            "held_archives": series_keys.count(archive.series),
        }
        for archive in scanned
        if archive.fault
    ]
    schema = "market string, file_name string, symbol string, reason string, held_archives bigint"
    assert_rows_equal(result_of("symbol_quarantine"), schema, expected)


def test_stream_archive_ingest(result_of, data_dir, scanned):
    expected = [
        bar for archive in verified(data_dir, scanned) for bar in archive.bars()
    ]
    assert_rows_equal(
        result_of("stream_archive_ingest"), f"{LINE_SCHEMA}, {BAR_SCHEMA}", expected
    )


def test_transform_archives(result_of, data_dir, scanned):
    expected = reference_records_for_archives(data_dir, "hourly_labelled", scanned)
    assert_tables_equal(result_of("transform_archives"), expected)


def test_resume_transform(result_of, data_dir, scanned):
    staged_rows = reference_records(data_dir, "staged_csv_roundtrip")
    computed_rows = records(
        reference_records_for_archives(data_dir, "hourly_bars", scanned)
    )
    expected = []
    for series in {archive.series for archive in scanned} | set(
        map(series_of, staged_rows)
    ):
        if series_rows := [row for row in staged_rows if series_of(row) == series]:
            latest_staged_at = max(row["staged_at"] for row in series_rows)
            state, bars = "kept", [
                row for row in series_rows if row["staged_at"] == latest_staged_at
            ]
        elif any(archive.fault for archive in scanned if archive.series == series):
            state, bars = "quarantined", []
        else:
            state, bars = "made", [
                row for row in computed_rows if series_of(row) == series
            ]
        expected.append(
            {
                "market": series[0],
                "symbol": series[1],
                "state": state,
                "hours": len(bars),
                "first_hour": min((row[TIME_COLUMN] for row in bars), default=None),
                "last_hour": max((row[TIME_COLUMN] for row in bars), default=None),
                "quote_volume": (
                    sum(row["quote_volume"] for row in bars) if bars else None
                ),
            }
        )
    schema = """market string, symbol string, state string, hours bigint, first_hour timestamp,
        last_hour timestamp, quote_volume double"""
    assert_rows_equal(result_of("resume_transform"), schema, expected)


def test_refresh_markets(result_of, data_dir, scanned):
    archives = filter_fully_verified_series(
        data_dir, scanned, reference_records(data_dir, "backfill_plan")
    )
    expected = reference_records_for_archives(data_dir, "incremental_refresh", archives)
    assert any(expected["is_new"].to_pylist())
    assert_tables_equal(result_of("refresh_markets"), expected)


def imported(data_dir, table_name="history_files"):
    return plain.parse_history_rows(
        pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    )


def assert_merged_files(actual, stored_rows, new_rows):
    expected = overwrite_series_tails(stored_rows, new_rows)
    merged_series = set(map(series_of, new_rows))
    assert any(
        row["other_fields"] and series_of(row) in merged_series for row in expected
    )
    assert_rows_equal(
        actual, f"{HOURLY_BAR_SCHEMA}, labels string, other_fields string", expected
    )


def test_refresh_history_files(result_of, data_dir, scanned):
    stored_rows = imported(data_dir, "live_history_files")
    archives = filter_fully_verified_series(
        data_dir,
        scanned,
        reference_records(data_dir, "backfill_plan", hourly_history=stored_rows),
    )
    refreshed = reference_records_for_archives(
        data_dir, "incremental_refresh", archives, hourly_history=stored_rows
    )
    new_rows = [row for row in records(refreshed) if row["is_new"]]
    assert_merged_files(result_of("refresh_history_files"), stored_rows, new_rows)


def test_sentinel_refresh(result_of, data_dir, scanned):
    stored_rows = imported(data_dir, "live_history_files")
    plan = reference_records(
        data_dir, "sentinel_backfill_plan", hourly_history=stored_rows
    )
    start_by_market = {
        row["market"]: row["watermark"].replace(hour=0) - timedelta(2) for row in plan
    }
    archives = [
        between(archive, start_by_market[archive.series[0]])
        for archive in filter_fully_verified_series(data_dir, scanned, plan)
    ]
    new_rows = records(
        reference_records_for_archives(data_dir, "hourly_labelled", archives)
    )
    assert_merged_files(result_of("sentinel_refresh"), stored_rows, new_rows)


def test_repair_history(result_of, data_dir, scanned):
    valid_archives = {
        file_of(archive.file): archive
        for archive in verified(data_dir, scanned)
        if not archive.fault
    }
    gap_hours_by_day = defaultdict(set)
    for gap in reference_records(data_dir, "history_holes"):
        if not any(
            keyword in gap["symbol"] for keyword in ("UP", "DOWN", "BEAR", "BULL")
        ):
            for hour in (
                gap["first_hour"] + timedelta(hours=n) for n in range(gap["hours"])
            ):
                gap_hours_by_day[*series_of(gap), hour.replace(hour=0)].add(hour)

    rows_by_key = {
        (*series_of(row), row[TIME_COLUMN]): row
        for row in reference_records(data_dir, "stored_hours")
    }
    gap_days, minute_rows = list(gap_hours_by_day), []
    for day_index, (market, symbol, day) in enumerate(gap_days):
        file_prefix = f"{symbol.replace('-USDT', 'USDT')}-1m-{day:%Y-%m}"
        if archive := valid_archives.get(
            (market, f"{file_prefix}-{day:%d}.zip")
        ) or valid_archives.get((market, f"{file_prefix}.zip")):
            day_rows = plain.deduplicate_minute_rows(
                [between(archive, day, day + timedelta(1))]
            )
            minute_rows += (row | {"symbol": str(day_index)} for row in day_rows)
    for row in reference_records(data_dir, "hourly_bars", minute_rows=minute_rows):
        market, symbol, day = gap_days[int(row["symbol"])]
        if row[TIME_COLUMN] in gap_hours_by_day[market, symbol, day]:
            rows_by_key[market, symbol, row[TIME_COLUMN]] = row | {
                "symbol": symbol,
                "is_repaired": True,
            }

    expected = [
        {"is_repaired": False} | rows_by_key[key] for key in sorted(rows_by_key)
    ]
    repaired_series = {series_of(row) for row in expected if row["is_repaired"]}
    assert repaired_series
    relabelled_rows = reference_records(
        data_dir,
        "relabel_history",
        hourly_history=[r for r in expected if series_of(r) in repaired_series],
    )
    labels = {
        (*series_of(row), row[TIME_COLUMN]): row["grid_labels"]
        for row in relabelled_rows
    }
    for index, row in enumerate(expected):
        if any(
            r["is_repaired"] and series_of(r) == series_of(row)
            for r in expected[index : index + 25]
        ):
            row.update(
                stop_3_3=None,
                stop_6_3=None,
                grid_labels=labels[*series_of(row), row[TIME_COLUMN]],
            )
    schema = f"{HOURLY_BAR_SCHEMA}, stop_3_3 int, stop_6_3 int, grid_labels string, is_repaired boolean"
    assert_rows_equal(result_of("repair_history"), schema, expected)


def test_banner_csv_import(result_of, data_dir):
    assert_rows_equal(
        result_of("banner_csv_import"),
        f"{HOURLY_BAR_SCHEMA}, labels string",
        imported(data_dir),
    )


def test_merge_history_files(result_of, data_dir):
    new_rows = [
        row for row in reference_records(data_dir, "replace_tail") if row["staged_at"]
    ]
    expected = overwrite_series_tails(imported(data_dir), new_rows)
    assert_rows_equal(
        result_of("merge_history_files"),
        f"{HOURLY_BAR_SCHEMA}, labels string",
        expected,
    )


def test_banner_csv_export(result_of, data_dir):
    expected = [
        {
            "market": row["market"],
            "file_name": row["symbol"] + ".csv",
            "banner": "小时行情",
            "header": ",".join(CSV_COLUMNS) + ",stop[0.03_-0.03],stop[0.06_-0.03]",
            "data_rows": row["stored_hours"],
            "first_time": str(row["first_hour"]),
            "last_time": str(row["last_hour"]),
        }
        for row in reference_records(data_dir, "history_store")
    ]
    schema = """market string, file_name string, banner string, header string, data_rows bigint,
        first_time string, last_time string"""
    assert_rows_equal(
        result_of("banner_csv_export").drop("size_bytes"), schema, expected
    )
