"""Queries that compute take-profit and stop-loss labels and backtest trades based on them."""

from pyspark.sql import DataFrame, SparkSession

from candleflow.functions.barriers import DEFAULT_GRID, BarrierGrid
from candleflow.operators import labels, trades
from candleflow.operators.cross_section import rank_by_liquidity
from candleflow.operators.hours import exclude_leveraged_tokens
from candleflow.operators.resample import hourly_bars
from candleflow.operators.ties import resolve_ties
from candleflow.plans.merge import relabel
from candleflow.plans.transform import validate_and_deduplicate_minutes, labelled_hours
from candleflow.plans.workspace import Workspace
from candleflow.queries import inputs
from candleflow.runtime import checkpoint
from candleflow.schema import BAR_KEY, HOURLY_COLUMNS
from candleflow.sources.tables import read_table


def hourly_labelled(
    spark: SparkSession, data_dir: str, grid: BarrierGrid = DEFAULT_GRID
) -> DataFrame:
    """Resample raw minute rows to hourly bars with a label for every barrier pair.

    Bars are stored per series with one column per label, and returned with the labels concatenated.
    """
    workspace = Workspace.create(spark, "hourly-labelled")
    minutes = validate_and_deduplicate_minutes(
        read_table(spark, data_dir, "minute_rows"), workspace.audit
    )
    store = inputs.create_store(workspace)
    store.replace(checkpoint(labelled_hours(minutes, grid)))
    return store.read().select(*HOURLY_COLUMNS, labels.concat_grid_labels(grid))


def barrier_labels_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample minute bars to hours and label them, with one row per hour and barrier pair."""
    return labels.build_long_labels(
        hourly_bars(inputs.minutes(spark, data_dir)), has_holes=False
    )


def resolve_label_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use minute bars to resolve labels whose barriers were both crossed in the same hour."""
    return resolve_ties(read_table(spark, data_dir, "minute_rows"))


def relabel_history(
    spark: SparkSession, data_dir: str, grid: BarrierGrid = DEFAULT_GRID
) -> DataFrame:
    """Store the full history with the labels for ``grid`` added, and return those labels."""
    store = inputs.create_store(Workspace.create(spark, "relabel"))
    relabel(inputs.read_history(spark, data_dir), store, grid)
    stored = labels.with_provisional_flag(store.read(), grid.horizon)
    return stored.select(*BAR_KEY, labels.concat_grid_labels(grid), "provisional")


def first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars from each stored hour to the first crossing of each barrier."""
    return labels.compute_first_touches(inputs.read_history(spark, data_dir))


def forward_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entry's maximum favourable and adverse excursion within 24 bars."""
    return labels.compute_forward_excursions(inputs.read_valid_history(spark, data_dir))


def label_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise 5% barrier outcomes per series for horizons from 6 hours to one week."""
    return labels.sweep_horizons(inputs.read_history(spark, data_dir))


def volatility_scaled_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute labels with the barrier width set to the series' volatility over the previous day."""
    return labels.compute_volatility_scaled_labels(
        inputs.read_valid_history(spark, data_dir)
    )


def barrier_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exit and growth of a trade opened every hour (5% barriers, 24-hour horizon)."""
    trades_df = trades.barrier_trades(inputs.read_valid_history(spark, data_dir))
    return trades_df.select(*BAR_KEY, "entry", "label", "exit_time", "growth")


def barrier_grid_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit counts and mean payoff for all barrier pairs, per series and month."""
    return trades.compute_grid_payoff(inputs.read_valid_history(spark, data_dir))


def walk_forward_barriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, select the previous week's best barrier pair and evaluate it out of sample."""
    return trades.run_walk_forward(inputs.read_valid_history(spark, data_dir))


def sequential_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 5% barrier trades with at most one open position per series."""
    return trades.compound_sequential_trades(
        trades.barrier_trades(inputs.read_valid_history(spark, data_dir))
    )


def daily_stop_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a daily portfolio of the most liquid symbols, with and without 5% barriers."""
    hours = exclude_leveraged_tokens(inputs.read_valid_history(spark, data_dir))
    return trades.compute_daily_portfolio(
        trades.barrier_trades(hours), rank_by_liquidity(hours)
    )
