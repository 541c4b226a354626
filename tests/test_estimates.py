"""Test sketches, similarity search and models against brute-force results or held-out data."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from candleflow.models import anomalies, range_forecast, regimes
from candleflow.models.label_classifier import (
    PROBABILITY_COLUMNS,
    LabelClassifier,
    with_features,
)
from candleflow.operators import peers
from candleflow.operators.minutes import clean_minutes
from candleflow.operators.similar_days import (
    SEARCH_RADIUS_FACTOR,
    _find_cells_within_radius,
    _squared_distances,
    find_similar_days,
)
from candleflow.queries import inputs, minutes, models, sql
from candleflow.schema import SERIES_KEY, TIME_COLUMN
from tests.builders import at, make_hourly_row, minute_row, table
from tests.compare import (
    to_normalized_arrow,
    assert_rows_equal,
    assert_tables_equal,
    connect,
    records,
    run_sql,
)

SERIES = list(SERIES)


def run_reference_sql(data_dir, name):
    return run_sql(connect(data_dir), sql.load_statement(name)).to_pandas()


def to_pandas(df):
    return to_normalized_arrow(df).to_pandas()


def test_approx_range_quantiles_are_within_rank_tolerance(spark, data_dir):
    bars_pdf = run_reference_sql(data_dir, "dedup_minutes").query(
        "high > 0 and low > 0"
    )
    groups = pd.concat([bars_pdf, bars_pdf.assign(symbol="")]).groupby(SERIES)
    estimates = minutes.approx_range_quantiles(spark, data_dir).collect()
    assert len(estimates) == 6 * len(groups)
    for row in estimates:
        group = groups.get_group((row.market, row.symbol))
        ratios = group.high / group.low
        min_rank = (ratios < row.estimate).sum() + 1
        max_rank = (ratios <= row.estimate).sum()
        tolerance = 0.001 * len(group) + 1
        assert (row.minutes, row.scope) == (
            len(group),
            "series" if row.symbol else "market",
        )
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= row.fraction * len(group)
            <= max_rank + tolerance
        )


def test_approx_coverage_is_close_to_exact_counts(spark, data_dir):
    valid_pdf = run_reference_sql(data_dir, "finite_rows").query("is_usable")
    day = pd.to_datetime(valid_pdf.open_time, unit="ms").dt.strftime("%Y-%m-%d")
    groups = pd.concat(
        valid_pdf.assign(period=period) for period in (day, day.str[:7], "all")
    )
    groups = groups.groupby(["market", "period"])
    estimates = minutes.approx_minute_coverage(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups.get_group((row.market, row.period))
        assert row.raw_rows == len(group)
        assert row.bars == pytest.approx(
            len(group.groupby(["symbol", "open_time"])), rel=0.05, abs=2
        )
        assert row.symbols == pytest.approx(group.symbol.nunique(), rel=0.05, abs=2)


def test_correlated_peers_are_independent_of_tile_size(spark, data_dir):
    tiled_df = peers.correlated_peers(
        inputs.read_valid_history(spark, data_dir), tile_series=2
    )
    assert_tables_equal(
        tiled_df, run_sql(connect(data_dir), sql.load_statement("correlated_peers"))
    )


def test_tiles_are_paired_only_in_shared_blocks_with_sufficient_overlap(spark):
    spans = [
        (1, 0, 0, 1_439),
        (1, 1, 1_440, 1_500),
        (2, 1, 1_440, 2_000),
        (3, 0, 100, 300),
    ]
    rows = [
        ("spot", tile, block, [first_hour, last_hour])
        for tile, block, first_hour, last_hour in spans
    ]
    tile_pairs_df = peers.plan_tile_pairs(
        spark.createDataFrame(rows, ["market", "tile", "hour_block", "hours"]), 96
    )
    actual = {
        (row.tile, row.hour_block): sorted(row.others)
        for row in tile_pairs_df.collect()
    }
    assert actual == {(1, 0): [1, 3], (1, 1): [1], (2, 1): [2], (3, 0): [1, 3]}


def test_long_edge_chain_forms_one_connected_component(spark):
    symbols = [f"S{i:03}" for i in random.Random(1).sample(range(200), 200)]
    edges = [("spot", *pair) for pair in zip(symbols, symbols[1:])] + [
        ("swap", "S007", "S005")
    ]
    components_df = peers.find_connected_components(
        spark.createDataFrame(edges, "market string, symbol string, peer string")
    )
    expected = [("spot", symbol, "S000") for symbol in sorted(symbols)[1:]] + [
        ("swap", "S007", "S005")
    ]
    assert sorted(map(tuple, components_df.collect())) == expected


@pytest.mark.parametrize("cell_days", [6, 2_000])
def test_similar_days_match_brute_force_nearest_neighbors(spark, data_dir, cell_days):
    hourly_pdf = run_reference_sql(data_dir, "sound_hours").sort_values(TIME_COLUMN)
    price_paths = {
        key: np.log(day.close.to_numpy() / day.open.iloc[0])
        for key, day in hourly_pdf.groupby([*SERIES, hourly_pdf[TIME_COLUMN].dt.date])
        if len(day) == 24
    }
    expected = []
    for (market, symbol), day in {
        key[:2]: key[2] for key in sorted(price_paths)
    }.items():
        candidates = (
            path
            for key, path in price_paths.items()
            if key[0] == market and key[2] < day
        )
        nearest_distances = sorted(
            np.linalg.norm(path - price_paths[market, symbol, day])
            for path in candidates
        )[:5]
        query_key = {"market": market, "symbol": symbol, "day": day}
        expected += [
            query_key | {"place": rank, "distance": distance}
            for rank, distance in enumerate(nearest_distances, 1)
        ]

    actual = to_normalized_arrow(
        find_similar_days(
            inputs.read_valid_history(spark, data_dir), cell_days=cell_days, reach=1
        )
    )
    schema = "market string, symbol string, place int, day date, distance double"
    assert_rows_equal(
        actual.drop_columns(["match_symbol", "match_day"]), schema, expected
    )
    assert (
        not actual.to_pandas().duplicated([*SERIES, "match_symbol", "match_day"]).any()
    )
    for row in actual.to_pandas().itertuples():
        difference = (
            price_paths[row.market, row.symbol, row.day]
            - price_paths[row.market, row.match_symbol, row.match_day]
        )
        assert row.match_day < row.day and row.distance == pytest.approx(
            np.linalg.norm(difference)
        )


def test_default_similarity_search_has_high_recall(spark, data_root):
    hourly_df = inputs.read_valid_history(spark, f"{data_root}/sf0.1")
    exact_pdf = to_pandas(find_similar_days(hourly_df, cell_days=10**9))
    approx_pdf = to_pandas(find_similar_days(hourly_df, cell_days=25))
    assert len(approx_pdf) == len(exact_pdf)
    joined_pdf = approx_pdf.join(
        exact_pdf.groupby(SERIES)["distance"].max().rename("bound"), on=SERIES
    )
    assert (joined_pdf["distance"] <= joined_pdf["bound"]).mean() > 0.95


def test_fraction_of_days_scanned_decreases_as_data_grows():
    def compute_scan_fraction(num_days):
        price_paths = (
            np.random.default_rng(0).normal(size=(num_days, 24)).cumsum(axis=1)
        )
        queries, pivots, price_paths = (
            price_paths[:100],
            price_paths[-num_days // 500 :],
            price_paths[100:],
        )
        query_cells, path_cells = (
            _squared_distances(vectors, pivots).argmin(axis=1)
            for vectors in (queries, price_paths)
        )
        same_cell_sq_distances = np.where(
            query_cells[:, None] == path_cells,
            _squared_distances(queries, price_paths),
            np.inf,
        )
        radius = SEARCH_RADIUS_FACTOR * np.sqrt(np.sort(same_cell_sq_distances)[:, 4])
        neighbor_cells = _find_cells_within_radius(queries, query_cells, radius, pivots)
        return np.mean(
            [
                np.isin(path_cells, [cell, *neighbors]).mean()
                for cell, neighbors in zip(query_cells, neighbor_cells)
            ]
        )

    small_data_fraction = compute_scan_fraction(5_000)
    large_data_fraction = compute_scan_fraction(100_000)
    assert large_data_fraction < small_data_fraction / 2 and large_data_fraction < 0.1


def test_classifier_beats_class_prior_baseline_on_held_out_data(spark, data_root):
    scored_pdf = to_pandas(models.label_classifier(spark, f"{data_root}/sf0.1"))
    probabilities = scored_pdf[list(PROBABILITY_COLUMNS.values())].to_numpy()
    assert (probabilities > 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    one_hot_labels = scored_pdf.label.to_numpy()[:, None] == list(PROBABILITY_COLUMNS)
    is_train = (scored_pdf.split == "train").to_numpy()
    class_priors = (one_hot_labels[is_train].sum(axis=0) + 1) / (is_train.sum() + 4)
    log_loss = -np.log(probabilities[one_hot_labels])
    baseline_loss = -np.log(one_hot_labels @ class_priors)
    assert log_loss[is_train].mean() < baseline_loss[is_train].mean()
    assert log_loss[~is_train].mean() < 0.97 * baseline_loss[~is_train].mean()

    trades_pdf = run_reference_sql(f"{data_root}/sf0.1", "barrier_trades").merge(
        run_reference_sql(f"{data_root}/sf0.1", "stored_hours")
    )
    labeled_times = trades_pdf.dropna(subset="stop_3_3")[TIME_COLUMN]
    assert is_train.sum() == (labeled_times < "2025-12-29").sum()
    assert (~is_train).sum() == (labeled_times >= "2025-12-30").sum()


def test_features_do_not_leak_current_or_future_bars(spark):
    rows = [
        make_hourly_row(
            at(hour),
            100.0 + hour,
            symbol,
            high=200.0 + (price_jump if hour >= 30 else 0),
        )
        for symbol, price_jump in (("CALM", 0), ("JOLTED", 500))
        for hour in range(40)
    ]
    features = [
        row["features"]
        for row in records(
            with_features(table(spark, "hourly_history", rows)), "symbol", TIME_COLUMN
        )
    ]
    assert features[:31] == features[40:71] and features[31] != features[71]


@pytest.mark.parametrize("labels", [[], [1, 1], [-1, 2, 2, -1]])
def test_classifier_save_load_round_trip_with_minimal_training_data(
    spark, tmp_path, labels
):
    schema = "features array<double>, label int"
    model = LabelClassifier.fit(
        spark.createDataFrame([([label / 2], label) for label in labels], schema), 3
    )
    model.save(str(tmp_path))
    test_df = spark.createDataFrame([([50.0], 0)], schema)
    [probabilities] = (
        LabelClassifier.load(str(tmp_path)).score(test_df).drop("label").collect()
    )
    assert probabilities == model.score(test_df).drop("label").first()
    assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(1)


def test_range_forecasts_match_numpy_least_squares(spark, data_dir):
    examples = []
    for (market, symbol), bars_pdf in (
        run_reference_sql(data_dir, "sound_hours")
        .set_index(TIME_COLUMN)
        .groupby(SERIES)
    ):
        log_range = np.log(bars_pdf.high / bars_pdf.low).sort_index().asfreq("h")
        features_pdf = pd.DataFrame(
            {window: log_range.rolling(window).mean() for window in (1, 6, 24)}
        )
        features_pdf = features_pdf.assign(
            actual=features_pdf[24].shift(-24),
            constant=1.0,
            market=market,
            symbol=symbol,
        )
        examples.append(features_pdf.dropna(subset=[24]).reset_index())
    expected = []
    for _, market in pd.concat(examples).groupby("market"):
        train_pdf = market[market[TIME_COLUMN] < "2025-12-30"].dropna()
        test_pdf = market[market[TIME_COLUMN] >= "2025-12-31"]
        coefficients, _, rank, _ = np.linalg.lstsq(
            train_pdf[["constant", 1, 6, 24]], train_pdf.actual
        )
        if len(train_pdf) < 30 or rank < 4:
            coefficients[:] = np.nan
        forecasts_pdf = test_pdf.assign(
            forecast=test_pdf[["constant", 1, 6, 24]] @ coefficients
        )
        expected += forecasts_pdf.replace({np.nan: None}).to_dict("records")
    schema = """market string, symbol string, candle_begin_time timestamp, forecast double, actual
        double"""
    assert_rows_equal(models.volatility_forecast(spark, data_dir), schema, expected)


def test_rank_deficient_or_undersampled_markets_have_no_coefficients(spark):
    rng = random.Random(2)
    highs_by_market = {
        "constant": [101.0] * 120,
        "periodic": [101.0, 103.0] * 60,
        "short": [rng.uniform(100, 103) for _ in range(76)],
        "varied": [rng.uniform(100, 103) for _ in range(77)],
    }
    rows = [
        make_hourly_row(at(hour), market=market, high=high)
        for market, highs in highs_by_market.items()
        for hour, high in enumerate(highs)
    ]
    coefficients_df = range_forecast.fit(
        range_forecast.build_range_examples(table(spark, "hourly_history", rows))
    )
    assert [row.market for row in coefficients_df.collect() if row.coefficients] == [
        "varied"
    ]


def test_regime_clusters_are_compact_and_converged(spark, data_dir):
    days_pdf = to_pandas(models.trading_day_regimes(spark, data_dir))
    features = days_pdf[list(regimes.FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(days_pdf.regime).mean()
    sq_distances = ((standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (sq_distances.argmin(axis=1) == days_pdf.regime).mean() >= 0.99
    assert (
        sq_distances[np.arange(len(days_pdf)), days_pdf.regime].sum()
        <= 0.65 * (standardized.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    "returns", [[], [0.1] * 3, [0.1, 0.2, 0.2], [0.0] * 50 + [1e-7, 2e-7, 9.0]]
)
def test_regime_count_is_limited_by_distinct_feature_vectors(spark, returns):
    rows = [dict(zip(regimes.FEATURES, (value, 0.3, 0.5))) for value in returns]
    days_df = table(
        spark, ", ".join(f"{column} DOUBLE" for column in regimes.FEATURES), rows
    )
    assert len({row.regime for row in regimes.with_regimes(days_df).collect()}) == len(
        set(returns)
    )


def test_flags_injected_anomalies_without_false_positives(spark):
    rng, rows = random.Random(4), {}
    for symbol, volatility in (("CALMUSDT", 0.001), ("WILDUSDT", 0.03)):
        price = 100.0
        for minute in range(600):
            price *= math.exp(rng.gauss(0, volatility))
            high, low = (
                price * (1 + sign * abs(rng.gauss(0, volatility))) for sign in (1, -1)
            )
            rows[symbol, minute] = minute_row(
                at(minutes=minute), price, symbol, high=high, low=low
            )
    # Inject synthetic anomalies. The 3% wick would be normal for the high-volatility symbol.
    rows["CALMUSDT", 100]["high"] *= 1.03
    rows["CALMUSDT", 200]["quote_volume"] *= 1.5
    rows["CALMUSDT", 300]["low"] = rows["CALMUSDT", 300]["high"] + 0.01
    for column in ("volume", "quote_volume", "count"):
        rows["CALMUSDT", 400][column] *= 1_000

    measures_df = anomalies.compute_bar_measures(
        clean_minutes(table(spark, "minute_rows", list(rows.values())))
    )
    scores = records(
        anomalies.score_bars(measures_df, anomalies.fit_profiles(measures_df)),
        TIME_COLUMN,
    )
    assert len(scores) == len(rows)
    assert [
        (row[TIME_COLUMN], row["reason"]) for row in scores if row["is_anomaly"]
    ] == [
        (at(minutes=100), "wide_range"),
        (at(minutes=200), "off_market_trades"),
        (at(minutes=300), "impossible_bar"),
        (at(minutes=400), "volume_burst"),
    ]


def test_every_cleaned_minute_has_a_finite_anomaly_score(spark, data_dir):
    scores = to_pandas(models.bar_anomaly_scores(spark, data_dir)).score
    assert len(scores) == len(run_reference_sql(data_dir, "dedup_minutes"))
    assert np.isfinite(scores).all() and scores.min() >= 0
