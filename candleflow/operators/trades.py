"""Backtests of the barrier labels: single trades, grids, sequential trades and portfolios.

All functions expect valid hourly bars. A trade is counted only once its full price path is stored.
A tie counts as a loss, and fees are ignored.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.functions import clock
from candleflow.functions.barriers import (
    DEFAULT_GRID,
    FIVE_PERCENT_PAIR,
    DEFAULT_HORIZON,
    NEITHER,
    PROFIT_FIRST,
    BarrierGrid,
    BarrierPair,
    outcome_counts,
)
from candleflow.functions.numbers import round_for_comparison
from candleflow.operators.hours import HOURS_PER_DAY
from candleflow.operators.labels import (
    explode_pairs,
    build_complete_paths,
    with_label,
    with_touches,
)
from candleflow.operators.skew import top_n_per_group
from candleflow.operators.timeline import HOURS, MARKET_DAYS, preceding_frame
from candleflow.runtime import checkpoint
from candleflow.schema import SERIES_KEY, TIME_COLUMN


def _with_payoff(
    labelled_df: DataFrame, profit: Column | float, loss: Column | float, horizon: int
) -> DataFrame:
    label = F.col("label")
    hold_growth = F.col("horizon_price") / F.col("entry")
    growth = F.when(label == PROFIT_FIRST, 1 + profit).when(
        label == NEITHER, hold_growth
    )
    return labelled_df.withColumns(
        {
            "growth": growth.otherwise(1 + loss),
            "hold_growth": hold_growth,
            "held_hours": F.coalesce("touch_offset", F.lit(horizon)),
        }
    )


def barrier_trades(
    hours: DataFrame,
    pair: BarrierPair = FIVE_PERCENT_PAIR,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Simulate one trade per entry hour, with its ``label``, ``exit_time`` and ``growth``.

    ``hold_growth`` is the growth of the same position held to the horizon without barriers.
    """
    labelled_df = with_label(build_complete_paths(hours, horizon), *pair, horizon)
    exit_time = HOURS.time(F.col(HOURS.slot) + F.col("held_hours"))
    return _with_payoff(labelled_df, *pair, horizon).withColumn("exit_time", exit_time)


def _build_grid_trades(
    hours: DataFrame, grid: BarrierGrid, **period: Column
) -> DataFrame:
    """Build one trade per hour and pair. Callers aggregate immediately, so it is never shuffled."""
    touches_df = with_touches(
        build_complete_paths(hours, grid.horizon), grid
    ).withColumns(period)
    return _with_payoff(
        explode_pairs(touches_df, grid), F.col("profit"), F.col("loss"), grid.horizon
    )


def compute_grid_payoff(
    hours: DataFrame, grid: BarrierGrid = DEFAULT_GRID
) -> DataFrame:
    """Aggregate outcome counts, mean growth and mean holding time by series, month and pair."""
    return (
        _build_grid_trades(
            hours, grid, month=F.trunc(clock.utc_date(TIME_COLUMN), "month")
        )
        .groupBy(*SERIES_KEY, "month", "profit", "loss")
        .agg(
            F.count("*").alias("trades"),
            *outcome_counts(F.col("label")),
            F.avg("growth").alias("mean_growth"),
            F.avg("held_hours").alias("mean_hours"),
        )
    )


def run_walk_forward(
    hours: DataFrame, grid: BarrierGrid = DEFAULT_GRID, training_days: int = 7
) -> DataFrame:
    """Per market and day, select the best pair in the training window and evaluate it on that day.

    An embargo ensures that all training trades have closed before the evaluation day begins.
    Ties are broken by the smaller profit, then by the loss closer to zero.
    """
    embargo_days = 1 + math.ceil(grid.horizon / HOURS_PER_DAY)
    lookback_days = embargo_days + training_days - 1
    day_col = MARKET_DAYS.slot
    daily_df = (
        _build_grid_trades(
            hours,
            grid,
            **{day_col: clock.timestamp_to_slot(TIME_COLUMN, clock.SECONDS_PER_DAY)},
        )
        .groupBy("market", day_col, "profit", "loss")
        .agg(F.count("*").alias("trades"), F.sum("growth").alias("summed_growth"))
    )
    training_window = (
        Window.partitionBy(*MARKET_DAYS.partition, "profit", "loss")
        .orderBy(day_col)
        .rangeBetween(-lookback_days, -embargo_days)
    )
    scored_df = (
        MARKET_DAYS.overlap(daily_df, before=lookback_days)
        .withColumns(
            {
                "past_trades": F.sum("trades").over(training_window),
                "past_growth": F.sum("summed_growth").over(training_window)
                / F.sum("trades").over(training_window),
            }
        )
        .filter(MARKET_DAYS.is_home() & F.col("past_trades").isNotNull())
    )
    rank_order = [round_for_comparison("past_growth").desc(), "profit", F.desc("loss")]
    return top_n_per_group(scored_df, ["market", day_col], rank_order, 1).select(
        "market",
        clock.epoch_day_to_date(F.col(day_col)).alias("day"),
        "profit",
        "loss",
        "past_trades",
        "past_growth",
        "trades",
        (F.col("summed_growth") / F.col("trades")).alias("mean_growth"),
    )


def compound_sequential_trades(
    trades_df: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Compound non-overlapping trades per series, each opening after the previous one closes.

    Trade selection is sequential, but a block has only ``horizon + 1`` possible entry offsets,
    depending on how far the preceding trade extends into it. Each block precomputes a summary for
    every offset, a prefix scan over the summaries finds the actual offsets, and the blocks then
    select their trades in parallel.
    """
    hour = F.col(HOURS.slot)
    trade = F.struct(
        hour, (hour + F.col("held_hours") + 1).alias("free_from"), "label", "growth"
    )
    blocks_df = checkpoint(
        trades_df.groupBy(*HOURS.partition)
        .agg(F.sort_array(F.collect_list(trade)).alias("trades"))
        .withColumn("start", F.col(HOURS.block) * HOURS.block_size)
    )

    def append_if_no_overlap(acc: Column, trade: Column) -> Column:
        last_trade = F.try_element_at(acc, F.lit(-1))
        can_open = trade[HOURS.slot] >= F.coalesce(
            last_trade["free_from"], "opening.free_from", "start"
        )
        return F.when(can_open, F.concat(acc, F.array(trade))).otherwise(acc)

    selected_trades = F.aggregate(
        "trades", F.slice("trades", 1, 0), append_if_no_overlap
    )
    window = HOURS.window()
    return (
        blocks_df.join(_compute_opening_accounts(blocks_df, horizon), HOURS.partition)
        .select(*HOURS.partition, "opening", F.inline(selected_trades))
        .select(
            *SERIES_KEY,
            (F.col("opening.count") + F.row_number().over(window)).alias("trade_no"),
            HOURS.time().alias("entry_time"),
            HOURS.time(F.col("free_from") - 1).alias("exit_time"),
            "label",
            "growth",
            (F.col("opening.equity") * F.product("growth").over(window)).alias(
                "equity"
            ),
        )
    )


def _account_state(free_from: Column, trade_count: Column, equity: Column) -> Column:
    """Build an account state struct: next hour available for trading, trade count and equity."""
    return F.struct(
        free_from.cast("bigint").alias("free_from"),
        trade_count.cast("bigint").alias("count"),
        equity.alias("equity"),
    )


def _apply_trade(account: Column, trade: Column) -> Column:
    updated_account = _account_state(
        trade["free_from"], account["count"] + 1, account["equity"] * trade["growth"]
    )
    return F.when(trade[HOURS.slot] >= account["free_from"], updated_account).otherwise(
        account
    )


def _apply_block(account: Column, block: Column) -> Column:
    entry_offset = F.greatest(account["free_from"] - block["start"], F.lit(0)).cast(
        "int"
    )
    result = block["results"][entry_offset]
    return _account_state(
        result["free_from"],
        account["count"] + result["count"],
        account["equity"] * result["equity"],
    )


def _compute_opening_accounts(blocks_df: DataFrame, horizon: int) -> DataFrame:
    """Compute the account state at the start of each block, as the ``opening`` column."""

    def init_account(free_from: Column) -> Column:
        return _account_state(free_from, F.lit(0), F.lit(1.0))

    results_by_offset = F.transform(
        F.sequence("start", F.col("start") + horizon),
        lambda free_from: F.aggregate("trades", init_account(free_from), _apply_trade),
    )
    preceding_blocks = F.collect_list(F.struct("start", "results")).over(
        preceding_frame(HOURS.block_window())
    )
    opening_state = F.aggregate(
        preceding_blocks, init_account(F.lit(None)), _apply_block
    )
    return blocks_df.withColumn("results", results_by_offset).select(
        *HOURS.partition, opening_state.alias("opening")
    )


def compute_daily_portfolio(trades_df: DataFrame, ranking_df: DataFrame) -> DataFrame:
    """Backtest an equal-weight portfolio of each day's ranked symbols, with and without barriers.

    Positions open at midnight UTC.
    """
    day_col = MARKET_DAYS.slot
    holdings_df = ranking_df.select(
        *SERIES_KEY, clock.utc_midnight("day").alias(TIME_COLUMN)
    )
    daily_df = (
        trades_df.filter(F.col(HOURS.slot) % HOURS_PER_DAY == 0)
        .select(*SERIES_KEY, TIME_COLUMN, "growth", "hold_growth")
        .join(holdings_df, [*SERIES_KEY, TIME_COLUMN])
        .groupBy(
            "market",
            clock.timestamp_to_slot(TIME_COLUMN, clock.SECONDS_PER_DAY).alias(day_col),
        )
        .agg(
            F.count("*").alias("positions"),
            F.avg("growth").alias("stop_growth"),
            F.avg("hold_growth").alias("hold_growth"),
        )
    )
    compounded_df = MARKET_DAYS.compound(
        daily_df, stop_equity="stop_growth", hold_equity="hold_growth"
    )
    return compounded_df.select(
        "market",
        clock.epoch_day_to_date(F.col(day_col)).alias("day"),
        "positions",
        "stop_growth",
        "hold_growth",
        "stop_equity",
        "hold_equity",
    )
