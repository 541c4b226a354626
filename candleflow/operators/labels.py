"""Triple-barrier labels: whether a position opened in a bar hits take-profit or stop-loss first.

The entry price is the bar's ``avg_price_1m``. Offsets 0 to ``horizon - 1`` check the highs and lows
of the entry bar and subsequent bars; offset ``horizon`` checks the entry price of the bar at that
offset. Crossings use strict inequalities. Each barrier is searched once and a pair's label only
compares two offsets, so a 10 x 10 grid needs 20 searches.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.functions.barriers import (
    DEFAULT_GRID,
    FIVE_PERCENT_PAIR,
    DEFAULT_HORIZON,
    NEITHER,
    BarrierGrid,
    BarrierPair,
    barrier_label_sql,
    first_above,
    first_below,
    double_array_literal,
    outcome_counts,
    touch_column,
)
from candleflow.functions.numbers import finite_or_null
from candleflow.operators.skew import join_lookup, top_n_per_group
from candleflow.operators.timeline import HOURS, unbounded_frame
from candleflow.schema import BAR_KEY, SERIES_KEY, TIME_COLUMN

PATH_INPUTS = ("high", "low", "avg_price_1m")
DEFAULT_HORIZONS = (6, 12, 24, 72, 168)


def _is_path_truncated(horizon: int) -> Column:
    return F.lead(HOURS.slot, horizon).over(HOURS.window()).isNull()


def _horizon_price(horizon: int) -> Column:
    entry_price = finite_or_null("avg_price_1m")
    window = HOURS.window()
    return F.when(
        _is_path_truncated(horizon), F.last(entry_price).over(unbounded_frame(window))
    ).otherwise(F.lead(entry_price, horizon).over(window))


def with_path_extremes(paths_df: DataFrame) -> DataFrame:
    """Add ``path_high`` and ``path_low``, the maximum of ``highs`` and the minimum of ``lows``."""
    return paths_df.withColumns(
        {"path_high": F.array_max("highs"), "path_low": F.array_min("lows")}
    )


def with_paths(overlapped_df: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Add each bar's forward price path. The input's blocks must overlap by ``horizon`` rows.

    A path consists of ``entry``, the ``highs`` and ``lows`` arrays, their extremes and
    ``horizon_price``. Near the end of a series it is ``provisional``: truncated, and ending at the
    last bar's entry price. Missing highs and lows become -inf and +inf, which preserves array
    offsets without crossing any barrier.
    """
    forward_window = HOURS.window().rowsBetween(0, horizon - 1)
    paths_df = overlapped_df.withColumns(
        {
            "entry": finite_or_null("avg_price_1m"),
            "highs": F.collect_list(
                F.coalesce(finite_or_null("high"), F.lit(-math.inf))
            ).over(forward_window),
            "lows": F.collect_list(
                F.coalesce(finite_or_null("low"), F.lit(math.inf))
            ).over(forward_window),
            "horizon_price": _horizon_price(horizon),
            "provisional": _is_path_truncated(horizon),
        }
    )
    return with_path_extremes(paths_df.filter(HOURS.is_home()))


def build_row_paths(
    hourly_df: DataFrame, horizon: int = DEFAULT_HORIZON, has_holes: bool = True
) -> DataFrame:
    """Build row-based paths, skipping gaps. Gap-free series can use a cheaper query plan."""
    if has_holes:
        return with_paths(HOURS.overlap_rows(hourly_df, after=horizon), horizon)
    return with_paths(HOURS.spread(HOURS.overlap(hourly_df, after=horizon)), horizon)


def build_complete_paths(
    hourly_df: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Build paths only for bars followed by ``horizon`` consecutive hourly bars."""
    overlapped_df = HOURS.spread(HOURS.overlap(hourly_df, after=horizon))
    flagged_df = overlapped_df.withColumn(
        "is_settled", HOURS.is_unbroken(after=horizon)
    )
    return with_paths(flagged_df, horizon).filter("is_settled").drop("is_settled")


def barrier_price(fraction: Column | float) -> Column:
    """Return the unrounded price at a relative distance of ``fraction`` from the entry price."""
    return F.col("entry") * (1 + fraction)


def with_touches(paths_df: DataFrame, grid: BarrierGrid = DEFAULT_GRID) -> DataFrame:
    """Add ``profit_touches`` and ``loss_touches``, the first-crossing offset of each grid barrier."""

    # Build one expression per barrier: Spark compiles these, but interprets higher-order lambdas.
    def find_touch_offsets(search_fn: Callable, barriers: Sequence[float]) -> Column:
        return F.array(
            *(
                search_fn(barrier_price(float(fraction)), grid.horizon)
                for fraction in barriers
            )
        )

    return paths_df.withColumns(
        {
            "profit_touches": find_touch_offsets(first_above, grid.profits),
            "loss_touches": find_touch_offsets(first_below, grid.losses),
        }
    )


def with_label(
    paths_df: DataFrame,
    profit: Column | float,
    loss: Column | float,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Add ``label`` and ``touch_offset``, the offset of the first crossing, for one barrier pair."""
    touches_df = paths_df.withColumns(
        {
            "profit_touch": first_above(barrier_price(profit), horizon),
            "loss_touch": first_below(barrier_price(loss), horizon),
        }
    )
    return _with_label_from_touches(touches_df)


def _with_label_from_touches(touched: DataFrame) -> DataFrame:
    touch_cols = "profit_touch", "loss_touch"
    return touched.withColumns(
        {
            "label": F.expr(barrier_label_sql(*touch_cols)),
            "touch_offset": F.least(*touch_cols),
        }
    )


def _touch_columns(grid: BarrierGrid) -> list[str]:
    return [
        f"{array_col}[{index}] AS {touch_column(fraction)}"
        for array_col, barriers in (
            ("profit_touches", grid.profits),
            ("loss_touches", grid.losses),
        )
        for index, fraction in enumerate(barriers)
    ]


def explode_pairs(touched: DataFrame, grid: BarrierGrid = DEFAULT_GRID) -> DataFrame:
    """Explode to one row per bar and barrier pair.

    Adds ``pair_no``, ``profit``, ``loss``, ``label`` and ``touch_offset``.
    """
    profit_idx = F.col("profit_no")
    loss_idx = F.col("loss_no")
    # The arrays are never empty, but a non-outer explode makes Spark recompute them to check.
    pairs_df = (
        touched.select(
            "*", F.posexplode_outer("profit_touches").alias("profit_no", "profit_touch")
        )
        .select("*", F.posexplode_outer("loss_touches").alias("loss_no", "loss_touch"))
        .withColumns(
            {
                "pair_no": profit_idx * len(grid.losses) + loss_idx,
                "profit": double_array_literal(grid.profits)[profit_idx],
                "loss": double_array_literal(grid.losses)[loss_idx],
            }
        )
    )
    return _with_label_from_touches(pairs_df)


def with_grid_labels(
    hourly_df: DataFrame, grid: BarrierGrid = DEFAULT_GRID, has_holes: bool = True
) -> DataFrame:
    """Add or replace one label column per barrier pair in the grid."""
    label_exprs = {
        pair.column: barrier_label_sql(*map(touch_column, pair)) for pair in grid.pairs
    }
    passthrough_cols = [
        f"`{name}`"
        for name in hourly_df.columns
        if name not in (*label_exprs, "provisional")
    ]
    paths_df = build_row_paths(
        hourly_df.selectExpr(*passthrough_cols), grid.horizon, has_holes
    )
    return (
        with_touches(paths_df, grid)
        .selectExpr(*passthrough_cols, *_touch_columns(grid))
        .selectExpr(
            *passthrough_cols,
            *(f"{expr} AS {name}" for name, expr in label_exprs.items()),
        )
    )


def with_provisional_flag(
    hourly_df: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Add ``provisional``, true if fewer than ``horizon`` rows follow and labels may still change.

    The cutoff moves with every update, so the flag is computed at read time and never stored.
    """
    latest_rows_df = top_n_per_group(
        hourly_df.select(*BAR_KEY), SERIES_KEY, [F.desc(TIME_COLUMN)], horizon
    )
    cutoffs_df = latest_rows_df.groupBy(*SERIES_KEY).agg(
        F.min(TIME_COLUMN).alias("provisional")
    )
    joined_df = join_lookup(hourly_df, cutoffs_df, SERIES_KEY, spread_by=[TIME_COLUMN])
    return joined_df.withColumn(
        "provisional", F.col(TIME_COLUMN) >= F.col("provisional")
    )


def concat_grid_labels(grid: BarrierGrid = DEFAULT_GRID) -> Column:
    """Return ``grid_labels``: a row's comma-separated labels, or null if it has none for this grid."""
    label_cols = [pair.column for pair in grid.pairs]
    concat_expr = f"concat_ws(',', {', '.join(label_cols)})"
    return F.expr(f"IF({label_cols[0]} IS NULL, NULL, {concat_expr})").alias(
        "grid_labels"
    )


def build_long_labels(
    hourly_df: DataFrame, grid: BarrierGrid = DEFAULT_GRID, has_holes: bool = True
) -> DataFrame:
    """Build the labels in long format, with each pair's name and barrier prices."""
    label_names = F.split(F.lit(",".join(pair.header for pair in grid.pairs)), ",")
    touches_df = with_touches(build_row_paths(hourly_df, grid.horizon, has_holes), grid)
    return explode_pairs(touches_df, grid).select(
        *BAR_KEY,
        label_names[F.col("pair_no")].alias("label_name"),
        "profit",
        "loss",
        "entry",
        barrier_price(F.col("profit")).alias("profit_price"),
        barrier_price(F.col("loss")).alias("loss_price"),
        "label",
    )


def compute_first_touches(
    hourly_df: DataFrame, grid: BarrierGrid = DEFAULT_GRID
) -> DataFrame:
    """Count bars until each barrier is first crossed, as ``up_<percent>`` and ``down_<percent>``."""
    touches_df = with_touches(build_row_paths(hourly_df, grid.horizon), grid)
    return touches_df.selectExpr(*BAR_KEY, *_touch_columns(grid))


def compute_forward_excursions(
    hourly_df: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Compute each path's maximum favorable and adverse excursions (MFE and MAE).

    Each is reported as a ratio to the entry price, with the offset at which it first occurs.
    """
    horizon_price = F.col("horizon_price")

    def build_excursion_cols(
        prefix: str, prices_col: str, extreme_col: str, extreme_fn: Callable
    ) -> list[Column]:
        price = extreme_fn(extreme_col, horizon_price)
        extreme_offset = (F.array_position(prices_col, F.col(extreme_col)) - 1).cast(
            "int"
        )
        return [
            (price / F.col("entry")).alias(f"{prefix}_ratio"),
            F.when(price == F.col(extreme_col), extreme_offset)
            .otherwise(horizon)
            .alias(f"{prefix}_offset"),
        ]

    return build_row_paths(hourly_df, horizon).select(
        *BAR_KEY,
        horizon_price,
        *build_excursion_cols("best", "highs", "path_high", F.greatest),
        *build_excursion_cols("worst", "lows", "path_low", F.least),
        "provisional",
    )


def sweep_horizons(
    hourly_df: DataFrame,
    pair: BarrierPair = FIVE_PERCENT_PAIR,
    horizons: Sequence[int] = DEFAULT_HORIZONS,
) -> DataFrame:
    """Count labels per series and horizon, using a single search over the longest path.

    ``undecided`` counts the bars labeled 0 whose path is still incomplete.
    """
    max_horizon = max(horizons)
    horizon_structs = F.array(
        *(
            F.struct(
                F.lit(horizon).alias("horizon"),
                _horizon_price(horizon).alias("limit_price"),
                _is_path_truncated(horizon).alias("is_open"),
            )
            for horizon in horizons
        )
    )
    overlapped_df = HOURS.overlap_rows(hourly_df, after=max_horizon)
    paths_df = with_paths(
        overlapped_df.withColumn("limits", horizon_structs), max_horizon
    )
    horizon = F.col("horizon")
    horizon_price = F.col("limit_price")

    def touch_within_horizon(touch_col: str, crosses_at_horizon: Column) -> Column:
        return F.when(F.col(touch_col) < horizon, F.col(touch_col)).when(
            crosses_at_horizon, horizon
        )

    touch_cols = {
        "profit_touch": touch_within_horizon(
            "profit_touch", horizon_price > barrier_price(pair.profit)
        ),
        "loss_touch": touch_within_horizon(
            "loss_touch", horizon_price < barrier_price(pair.loss)
        ),
    }
    return (
        with_label(paths_df, *pair, max_horizon)
        .select(*SERIES_KEY, "entry", *touch_cols, F.inline_outer("limits"))
        .withColumns(touch_cols)
        .transform(_with_label_from_touches)
        .groupBy(*SERIES_KEY, horizon)
        .agg(
            *outcome_counts(F.col("label")),
            F.count_if((F.col("label") == NEITHER) & F.col("is_open")).alias(
                "undecided"
            ),
        )
    )


def compute_volatility_scaled_labels(
    hourly_df: DataFrame, lookback: int = 24, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Label bars that have complete lookback and forward windows, with barriers at +/- ``width``.

    ``width`` is the realized volatility of the ``lookback`` returns that ended before the bar.
    """
    window = HOURS.window()
    lookback_window = window.rowsBetween(-lookback, -1)
    log_return = F.log(F.col("close") / F.lag("close").over(window))
    volatility_df = (
        HOURS.overlap(hourly_df, before=lookback + 1, after=horizon)
        .withColumns(
            {
                "squared_change": log_return * log_return,
                "is_complete": HOURS.is_unbroken(lookback + 1, horizon),
            }
        )
        .withColumn("width", F.sqrt(F.sum("squared_change").over(lookback_window)))
    )
    width = F.col("width")
    paths_df = with_paths(volatility_df, horizon).filter(
        F.col("is_complete") & (width > 0)
    )
    labeled_df = with_label(paths_df, width, -width, horizon)
    return labeled_df.select(*BAR_KEY, width, "label", "touch_offset")
