"""Tests for barrier crossing rules, the barrier grid and label naming."""

import pytest

from candleflow.functions.barriers import DEFAULT_GRID, BarrierGrid, BarrierPair
from candleflow.operators.labels import with_grid_labels
from candleflow.schema import TIME_COLUMN
from tests.builders import at, make_hourly_row, table
from tests.compare import records

# Each case: (bar count, per-row overrides of a flat price of 100, row 0's expected label at +-25%).
CASES = {
    "no crossing": (30, {}, 0),
    "profit first": (30, {3: {"high": 126}, 5: {"low": 74}}, 1),
    "loss first": (30, {3: {"low": 74}, 5: {"high": 126}}, -1),
    "same bar": (30, {3: {"high": 126, "low": 74}}, 2),
    "touching is not crossing": (30, {3: {"high": 125, "low": 75}}, 0),
    "the entry bar counts": (30, {0: {"high": 126}}, 1),
    "last bar of the path": (30, {23: {"high": 126}}, 1),
    "the horizon's high is ignored": (30, {24: {"high": 126}}, 0),
    "the horizon's entry price counts": (30, {24: {"avg_price_1m": 74}}, -1),
    "past the horizon": (30, {25: {"high": 126, "avg_price_1m": 126}}, 0),
    "a short tail is labelled": (3, {2: {"low": 74}}, -1),
    "a short tail ends in the last entry price": (3, {2: {"avg_price_1m": 126}}, 1),
    "NaN crosses nothing": (30, {2: {"high": float("nan")}}, 0),
    "a null keeps its place": (30, {1: {"high": None}, 2: {"high": 126, "low": 74}}, 2),
    "no entry price": (30, {0: {"avg_price_1m": None}, 1: {"high": 126}}, 0),
}


@pytest.fixture(scope="module")
def first_rows(spark):
    rows = [
        make_hourly_row(at(hour), symbol=name, **overrides.get(hour, {}))
        for name, (num_bars, overrides, _) in CASES.items()
        for hour in range(num_bars)
    ]
    rows.append(make_hourly_row(at(), symbol="unrounded", high=115))
    grid = BarrierGrid((0.15, 0.25), (-0.25,))
    labelled_rows = records(
        with_grid_labels(table(spark, "hourly_history", rows), grid)
    )
    return {row["symbol"]: row for row in labelled_rows if row[TIME_COLUMN] == at()}


@pytest.mark.parametrize("name", CASES)
def test_label_rule(first_rows, name):
    assert first_rows[name]["stop_25_25"] == CASES[name][-1]


def test_barriers_are_not_rounded(first_rows):
    assert 100 * (1 + 0.15) < 115
    assert first_rows["unrounded"]["stop_15_25"] == 1


def test_default_grid_orders_pairs_by_profit_then_loss():
    pairs = DEFAULT_GRID.pairs
    assert len(pairs) == 100
    assert [pair.header for pair in pairs[:2]] == [
        "stop[0.02_-0.02]",
        "stop[0.02_-0.05]",
    ]
    assert (pairs[-1].header, pairs[-1].column) == ("stop[100_-1]", "stop_10000_100")


def test_from_name_parses_column_and_header_names():
    for pair in [*DEFAULT_GRID.pairs, BarrierPair(0.025, -0.00001)]:
        assert (
            BarrierPair.from_name(pair.column)
            == BarrierPair.from_name(pair.header)
            == pair
        )
    assert BarrierPair.from_name("close") is None


@pytest.mark.parametrize(
    "arguments",
    [
        {"profits": ()},
        {"profits": (-0.1,)},
        {"losses": (0.1,)},
        {"profits": (1, 1.0)},
        {"horizon": 0},
    ],
)
def test_rejects_invalid_grid(arguments):
    with pytest.raises(ValueError):
        BarrierGrid(**arguments)
