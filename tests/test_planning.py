"""Tests for selecting the symbols and date ranges that an update covers."""

from collections import Counter
from datetime import date, datetime

import pytest

from candleflow.functions.names import SymbolFilter
from candleflow.operators import backfill
from candleflow.plans.acquire import Selection, plan_series
from tests.builders import catalog, make_hourly_row, settings, table
from tests.compare import records


def run_plan_series(
    spark, symbols, watermarks, selection=Selection(), horizon=24, **settings_kwargs
):
    history_rows = [
        make_hourly_row(watermark, symbol=symbol)
        for symbol, watermark in watermarks.items()
    ]
    history_df = table(spark, "hourly_history", history_rows)
    return plan_series(
        catalog(spark, symbols),
        history_df,
        settings(spark, **settings_kwargs),
        selection,
        horizon,
    )


@pytest.mark.parametrize(
    ("watermark", "as_of", "published", "monthly", "daily"),
    [
        (datetime(2024, 2, 1), date(2024, 4, 2), False, 1, 35),
        (datetime(2024, 2, 1, 23), date(2024, 4, 2), True, 2, 4),
        (datetime(2024, 2, 3), date(2024, 3, 31), True, 1, 31),
        (datetime(2023, 11, 3), date(2024, 1, 1), False, 1, 32),
        (datetime(2024, 5, 9), date(2024, 5, 6), True, 0, 0),
    ],
)
def test_complete_published_months_use_monthly_archives(
    spark, watermark, as_of, published, monthly, daily
):
    series_df = run_plan_series(
        spark, ["AAAUSDT"], {"AAA-USDT": watermark}, as_of=as_of, published=published
    )
    counts = Counter(
        row["granularity"]
        for row in records(backfill.build_archive_manifest(series_df))
    )
    assert (counts["monthly"], counts["daily"]) == (monthly, daily)


@pytest.mark.parametrize(
    ("sentinel", "new_start"),
    [(None, date(2017, 9, 1)), ({"spot": "AAA-USDT"}, date(2024, 1, 8))],
)
def test_new_symbol_is_fully_backfilled_unless_sentinel_provides_watermark(
    spark, sentinel, new_start
):
    watermarks = {"AAA-USDT": datetime(2024, 1, 10, 5)}
    series_df = run_plan_series(
        spark, ["AAAUSDT", "NEWUSDT"], watermarks, Selection(sentinels=sentinel)
    )
    restart_days = [row["restart_day"] for row in records(series_df, "symbol")]
    assert restart_days == [date(2024, 1, 8), new_start]


def test_longer_horizon_reprocesses_more_days(spark):
    series_df = run_plan_series(
        spark, ["AAAUSDT"], {"AAA-USDT": datetime(2024, 1, 10)}, horizon=72
    )
    assert records(series_df)[0]["restart_day"] == date(2024, 1, 6)


def test_selection_applies_allowlist_limit_and_market_filter(spark):
    catalog_symbols = [
        "ZZZUSDT",
        "JUPUSDT",
        "BTCUPUSDT",
        "ETHBTC",
        "USDTTRY",
        "BTCUSDT",
    ]
    selection = Selection(symbols=SymbolFilter(allowed=("JUPUSDT",)), first_symbols=2)
    selected_rows = records(
        run_plan_series(spark, catalog_symbols, {}, selection), "symbol"
    )
    assert [row["symbol"] for row in selected_rows] == ["BTCUSDT", "JUPUSDT"]
    assert run_plan_series(
        spark, catalog_symbols, {}, Selection(markets=["swap"])
    ).isEmpty()


def test_empty_catalog_produces_empty_plan(spark):
    assert run_plan_series(spark, [], {"AAA-USDT": datetime(2024, 1, 1)}).isEmpty()
