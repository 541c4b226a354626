"""Test the study and report queries on small inputs with hand-computed expected results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from candleflow.cli import get_all_queries
from tests.builders import make_arrow_table, at, make_hourly_row, minute_row
from tests.compare import records


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns the selected columns, sorted."""

    def run_query(query_name, columns, **tables):
        for table_name, rows in tables.items():
            pq.write_table(
                make_arrow_table(table_name, rows), tmp_path / f"{table_name}.parquet"
            )
        result_df = get_all_queries()[query_name](spark, str(tmp_path)).select(
            *columns.split()
        )
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value
                for value in row.values()
            )
            for row in records(result_df, *result_df.columns)
        ]

    return run_query


def make_flat_hours(count, overrides=None, symbol="AAA-USDT"):
    """Build hourly rows at a constant price of 100, with optional overrides keyed by hour."""
    return [
        make_hourly_row(at(n), symbol=symbol, **(overrides or {}).get(n, {}))
        for n in range(count)
    ]


def test_sequential_trades_do_not_overlap_and_compound_equity(run):
    bars = make_flat_hours(
        32, {2: {"high": 106.0}, 5: {"low": 94.0}, 30: {"avg_price_1m": 102.0}}
    )
    assert run(
        "sequential_trades", "entry_time exit_time label equity", hourly_history=bars
    ) == [
        (at(0), at(2), 1, 1.05),
        (at(3), at(5), -1, 0.9975),
        (at(6), at(30), 0, 1.01745),
    ]


def test_walk_forward_uses_best_barrier_pair_from_two_days_earlier(run):
    # All day 1 trades reach +9%, so 8% is the best take-profit. All day 3 trades reach -3%.
    bars = make_flat_hours(96, {23: {"high": 109.0}, 71: {"low": 97.0}})
    columns = "day profit loss past_trades past_growth trades mean_growth"
    assert run("walk_forward_barriers", columns, hourly_history=bars) == [
        (date(2024, 1, 3), 0.08, -0.02, 24, 1.08, 24, 0.98)
    ]


def test_label_ties_are_resolved_from_minute_bars(run):
    extremes = {
        0: {},
        10: {"low": 97.0},
        20: {"high": 103.0},
        30: {"high": 106.0, "low": 94.0},
    }
    rows = [
        minute_row(at(minutes=n), 100.0, **values) for n, values in extremes.items()
    ]
    assert run("resolve_label_ties", "profit loss resolved", minute_rows=rows) == [
        (0.02, -0.05, 1),
        (0.02, -0.02, -1),
        (0.05, -0.05, 2),
        (0.05, -0.02, -1),
    ]


def test_portfolio_reports_growth_with_and_without_barriers(run):
    bars = make_flat_hours(49, {48: {"avg_price_1m": 120.0}})
    bars += make_flat_hours(49, {48: {"avg_price_1m": 98.0}}, "BBB-USDT")
    columns = "day positions stop_growth hold_growth stop_equity"
    assert run("daily_stop_portfolio", columns, hourly_history=bars) == [
        (date(2024, 1, 2), 2, 1.015, 1.09, 1.015)
    ]


def test_momentum_quintiles_bucket_symbols_by_past_return(run):
    bars = [
        make_hourly_row(at(hour), price, f"S{n}-USDT")
        for n in range(6)
        for hour, price in (
            (0, 100.0),
            (24, 150.0 - 10 * n),
            (25, 100.0),
            (49, 100.0 + n),
        )
    ]
    columns = "quintile members mean_signal mean_growth"
    assert run("momentum_quintiles", columns, hourly_history=bars) == [
        (1, 2, 1.05, 1.045),
        (2, 1, 1.2, 1.03),
        (3, 1, 1.3, 1.02),
        (4, 1, 1.4, 1.01),
        (5, 1, 1.5, 1.0),
    ]


def test_max_drawdown_uses_earliest_peak_and_trough(run):
    closes = [100.0, 90.0, 120.0, 120.0, 60.0, 60.0, 119.0, 120.0, 80.0]
    bars = [
        make_hourly_row(at(n), close) for n, close in enumerate(closes)
    ] + make_flat_hours(3, {}, "B")
    columns = "symbol peak_time trough_time trough_ratio recovery_time"
    assert run("max_drawdown", columns, hourly_history=bars) == [
        ("AAA-USDT", at(2), at(4), 0.5, at(7)),
        ("B", at(0), at(0), 1.0, None),
    ]


def test_gap_is_an_outage_only_while_three_series_are_live(run):
    minutes_by_symbol = {"AUSDT": (0, 5, 10, 20), "BUSDT": (0, 6, 20), "CUSDT": (5, 11)}
    rows = [
        minute_row(at(minutes=n), symbol=symbol)
        for symbol in minutes_by_symbol
        for n in minutes_by_symbol[symbol]
    ]
    columns = "outage_start outage_end minutes live_series"
    assert run("market_outages", columns, minute_rows=rows) == [
        (at(0, 7), at(0, 9), 3, 3)
    ]


def make_log_entry(file_name, attempt, day=1, **values):
    entry_id = 10 * day + attempt
    key = {"run_date": date(2024, 1, day), "market": "spot", "file_name": file_name}
    return key | {"attempt": attempt, "try_id": entry_id, "check_id": entry_id} | values


def test_first_terminal_attempt_determines_download_status(run):
    attempts = [
        make_log_entry("at-once", 1, http_status=200),
        make_log_entry("at-once", 2, http_status=404),
        make_log_entry("broken", 1, http_status=200, error_text="cut off"),
        *[make_log_entry("broken", 2, http_status=200)] * 2,
        make_log_entry("gone", 1, http_status=404),
        make_log_entry("hopeless", 10, http_status=503),
        make_log_entry("interrupted", 3),
    ]
    assert run(
        "fetch_outcome_report",
        "file_name status attempts retried",
        fetch_tries=attempts,
    ) == [
        ("at-once", "success", 1, False),
        ("broken", "success", 2, True),
        ("hopeless", "failed", 10, False),
        ("interrupted", "stopped", 3, False),
    ]


def test_flags_refetch_only_when_latest_check_failed(run):
    matching, mismatched = (
        {"file_digest": "ab", "listed_digest": digest} for digest in ("ab", "AB")
    )
    checks = [
        *[make_log_entry("A-fine", 1, **matching)] * 2,
        make_log_entry("B-second", 1, **mismatched),
        make_log_entry("B-second", 2, **matching),
        make_log_entry("C-healed", 1, **mismatched),
        make_log_entry("C-healed", 1, day=2, **matching),
        make_log_entry("D-lonely", 1, file_digest="ab"),
        make_log_entry("E", 1),
    ]
    assert run(
        "verification_audit", "symbol retries verdict refetch", checksum_checks=checks
    ) == [
        ("B", 1, "match", False),
        ("C", 0, "mismatch", False),
        ("D", 0, "no_sidecar", True),
        ("E", 0, "no_file", True),
    ]
