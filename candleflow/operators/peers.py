"""Find each symbol's most correlated peers and cluster symbols by connected components."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleflow.functions.numbers import COMPARISON_DECIMALS, round_for_comparison
from candleflow.operators.hours import with_growth
from candleflow.operators.skew import join_lookup, top_n_per_group, with_group_rank
from candleflow.operators.timeline import HOURS
from candleflow.runtime import checkpoint, task_count
from candleflow.schema import SERIES_KEY

# Approximate limits on the series and returns per tile; whichever is reached first applies.
TILE_SERIES = 512
TILE_RETURNS = 4_000_000
# Below this fraction of the sum of squares, a one-pass variance suffers catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-4


def correlated_peers(
    hours: DataFrame,
    num_peers: int = 5,
    min_hours: int = 96,
    tile_series: int = TILE_SERIES,
) -> DataFrame:
    """Find each series' top peers in the same market by correlation of hourly log returns.

    Correlations are exact and use only the hours common to both series. To avoid materialising a
    row per pair, series with similar time ranges are grouped into tiles of bounded size. Each task
    multiplies two tiles as matrices and emits only the top ``num_peers`` per series. Tiles are
    paired only if they can overlap by ``min_hours``, and only on the time blocks they share.
    """
    tiled = checkpoint(_with_tiles(_build_segments(hours), min_hours, tile_series))
    tile_pairs = plan_tile_pairs(tiled, min_hours)
    tile_pair_key = ["market", "first_tile", "second_tile"]
    candidates = (
        join_lookup(
            tiled, tile_pairs, ["market", "tile", HOURS.block], spread_by=["symbol"]
        )
        .withColumn("other", F.explode("others"))
        .drop("others")
        .withColumn("first_tile", F.least("tile", "other"))
        .withColumn("second_tile", F.greatest("tile", "other"))
        .repartition(task_count(hours.sparkSession), *tile_pair_key)
        .groupBy(*tile_pair_key)
        .applyInPandas(
            lambda key, pdf: _find_top_peers_for_tile_pair(
                key, pdf, num_peers, min_hours
            ),
            "market string, symbol string, peer string, hours bigint, correlation double",
        )
    )
    sort_order = [round_for_comparison("correlation").desc(), "peer"]
    return top_n_per_group(candidates, SERIES_KEY, sort_order, num_peers).select(
        *SERIES_KEY, "peer", "place", "hours", "correlation"
    )


def _build_segments(hours: DataFrame) -> DataFrame:
    """Collect ``hours`` and log ``returns`` into arrays per series and time block."""
    point = F.struct(HOURS.slot, F.log("growth").alias("change"))
    return checkpoint(
        with_growth(hours)
        .groupBy(*HOURS.partition)
        .agg(F.collect_list(point).alias("points"))
        .selectExpr(
            *HOURS.partition,
            f"points.{HOURS.slot} AS hours",
            "points.change AS returns",
        )
    )


def _with_tiles(segments: DataFrame, min_hours: int, tile_series: int) -> DataFrame:
    """Assign a ``tile`` to each segment, dropping series with fewer than ``min_hours`` returns.

    Series are bucketed by length in powers of two, then tiled in order of their first hour.
    """
    series_stats = (
        segments.groupBy(*SERIES_KEY)
        .agg(
            F.sum(F.size("hours")).alias("length"),
            F.min(F.array_min("hours")).alias("start"),
        )
        .filter(F.col("length") >= min_hours)
        .withColumn("scale", F.ceil(F.log2("length")))
    )
    series_per_tile = F.least(
        F.lit(tile_series), F.ceil(TILE_RETURNS / F.pow(2, "scale"))
    )
    tile_id = F.shiftleft("scale", 32) + F.floor((F.col("place") - 1) / series_per_tile)
    tiles = with_group_rank(series_stats, ["market", "scale"], ["start", "symbol"])
    tiles = tiles.select(*SERIES_KEY, tile_id.alias("tile"))
    return join_lookup(segments, tiles, SERIES_KEY, spread_by=[HOURS.block])


def plan_tile_pairs(tiled: DataFrame, min_hours: int) -> DataFrame:
    """For each tile and block, list the tiles to pair it with (``others``), including itself."""
    block_key = ["market", HOURS.block]
    tile_ranges = tiled.groupBy(*block_key, "tile").agg(
        F.min(F.array_min("hours")).alias("first"),
        F.max(F.array_max("hours")).alias("last"),
    )
    overlap_hours = (
        F.least("last", "other_last") - F.greatest("first", "other_first") + 1
    )
    return (
        tile_ranges.join(
            tile_ranges.toDF(*block_key, "other", "other_first", "other_last"),
            block_key,
        )
        .filter(overlap_hours > 0)
        .withColumn(
            "shared",
            F.sum(overlap_hours).over(Window.partitionBy("market", "tile", "other")),
        )
        .filter(F.col("shared") >= min_hours)
        .groupBy(*block_key, "tile")
        .agg(F.collect_list("other").alias("others"))
    )


def _find_top_peers_for_tile_pair(
    key: tuple, segments: pd.DataFrame, num_peers: int, min_hours: int
) -> pd.DataFrame:
    """For each series in a tile pair, return its most correlated peers in the other tile."""
    market, first_tile, second_tile = key
    (left, left_symbols), (right, right_symbols) = (
        _index_segments(segments[segments["tile"] == tile])
        for tile in (first_tile, second_tile)
    )
    shape = len(left_symbols), len(right_symbols)
    common_hours, correlation = _compute_correlations(left, right, shape, min_hours)
    if first_tile == second_tile:
        correlation = (correlation + correlation.T) / 2
        np.fill_diagonal(correlation, np.nan)
    directions = [(left_symbols, right_symbols, common_hours, correlation)]
    if first_tile != second_tile:
        directions.append((right_symbols, left_symbols, common_hours.T, correlation.T))

    results = []
    for symbols, peer_symbols, counts, values in directions:
        top_indices = np.argsort(
            -values.round(COMPARISON_DECIMALS), axis=1, kind="stable"
        )[:, :num_peers]
        row = np.repeat(np.arange(len(symbols)), top_indices.shape[1])
        column = top_indices.ravel()
        top_peers = {
            "symbol": symbols[row],
            "peer": peer_symbols[column],
            "hours": counts[row, column].astype(np.int64),
            "correlation": values[row, column],
        }
        results.append(pd.DataFrame(top_peers).dropna())
    return pd.concat(results).assign(market=market)


def _index_segments(segments: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """Return a tile's segments with their matrix ``row`` index, and the symbols in row order."""
    symbols, rows = np.unique(segments["symbol"].to_numpy(), return_inverse=True)
    return segments.assign(row=rows), symbols


def _flatten_segments(segments: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(segments["hours"].to_list()), np.concatenate(
        segments["returns"].to_list()
    )


def _to_matrices(segments: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Convert one block's segments to a 0/1 mask of observed hours and a matrix of returns."""
    hours, returns = _flatten_segments(segments)
    rows = np.repeat(np.arange(len(segments)), segments["hours"].map(len))
    indices = rows, hours % HOURS.block_size
    mask, values = np.zeros((2, len(segments), HOURS.block_size))
    mask[indices], values[indices] = 1.0, returns
    return mask, values


def _compute_correlations(
    left: pd.DataFrame, right: pd.DataFrame, shape: tuple[int, int], min_hours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute common hour counts and Pearson correlations of two tiles; NaN if not comparable."""
    count, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums = np.zeros((6, *shape))
    right_blocks = dict(list(right.groupby(HOURS.block)))
    for block, left_block in left.groupby(HOURS.block):
        if (right_block := right_blocks.get(block)) is None:
            continue
        (has_x, x), (has_y, y) = _to_matrices(left_block), _to_matrices(right_block)
        common_mask = has_x.any(axis=0) & has_y.any(axis=0)
        has_x, x, has_y, y = (matrix[:, common_mask] for matrix in (has_x, x, has_y, y))
        factors = (
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        )
        indices = np.ix_(left_block["row"], right_block["row"])
        for total, (left_factor, right_factor) in zip(sums, factors):
            total[indices] += left_factor @ right_factor.T

    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_xx - sum_x**2 / count
        sq_dev_y = sum_yy - sum_y**2 / count
        correlation = (sum_xy - sum_x * sum_y / count) / np.sqrt(sq_dev_x * sq_dev_y)
    eligible = (count >= min_hours) & (sum_xx > 0) & (sum_yy > 0)
    unstable = (sq_dev_x <= _CANCELLATION_TOLERANCE * sum_xx) | (
        sq_dev_y <= _CANCELLATION_TOLERANCE * sum_yy
    )
    correlation[~eligible] = np.nan
    rows, columns = np.nonzero(eligible & unstable)
    correlation[rows, columns] = _compute_shifted_correlations(
        left, right_blocks, rows, columns
    )
    return count, correlation.clip(-1, 1)


def _compute_shifted_correlations(
    left: pd.DataFrame,
    right_blocks: dict[int, pd.DataFrame],
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Compute numerically stable correlations for pairs with a near-constant series.

    Each pair's returns are shifted by their values at the first common hour to avoid catastrophic
    cancellation. A series that is constant over the common hours becomes exactly zero, giving NaN.
    """
    count, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums = np.zeros((6, len(rows)))
    shifts = np.zeros((2, len(rows)))
    for block, left_block in left.groupby(HOURS.block) if len(rows) else ():
        if (right_block := right_blocks.get(block)) is None:
            continue
        (has_x, all_x), (has_y, all_y) = _to_matrices(left_block), _to_matrices(
            right_block
        )
        x_index = pd.Index(left_block["row"]).get_indexer(rows)
        y_index = pd.Index(right_block["row"]).get_indexer(columns)
        block_pairs = np.flatnonzero((x_index >= 0) & (y_index >= 0))
        for pairs in np.array_split(block_pairs, len(block_pairs) // TILE_SERIES + 1):
            common_mask = has_x[x_index[pairs]] * has_y[y_index[pairs]]
            returns = np.stack([all_x[x_index[pairs]], all_y[y_index[pairs]]])
            first_returns = returns[
                :, np.arange(len(pairs)), common_mask.argmax(axis=1)
            ]
            shifts[:, pairs] = np.where(
                count[pairs] > 0, shifts[:, pairs], first_returns
            )
            x, y = (returns - shifts[:, pairs, None]) * common_mask
            sums[:, pairs] += [
                terms.sum(axis=1) for terms in (common_mask, x, y, x * x, y * y, x * y)
            ]
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_product = (sum_xx - sum_x**2 / count) * (sum_yy - sum_y**2 / count)
        return (sum_xy - sum_x * sum_y / count) / np.sqrt(sq_dev_product)


def cluster_peers(
    series: DataFrame, peers: DataFrame, min_correlation: float = 0.5
) -> DataFrame:
    """Cluster series linked by strongly correlated ``peers``; the smallest symbol is the ID."""
    strong_edges = peers.filter(round_for_comparison("correlation") >= min_correlation)
    members = checkpoint(
        series.select(*SERIES_KEY)
        .distinct()
        .join(find_connected_components(strong_edges), list(SERIES_KEY), "left")
        .select(*SERIES_KEY, F.coalesce("parent", "symbol").alias("cluster_id"))
    )
    cluster_key = ["market", "cluster_id"]
    sizes = members.groupBy(*cluster_key).agg(F.count("*").alias("cluster_size"))
    return join_lookup(members, sizes, cluster_key, spread_by=["symbol"]).select(
        *SERIES_KEY, "cluster_id", "cluster_size"
    )


def find_connected_components(peer_edges: DataFrame) -> DataFrame:
    """Label each node of the ``symbol``-``peer`` graph with its component's minimum as ``parent``.

    Roots are omitted. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, and even a
    long chain converges in a logarithmic number of iterations.
    """
    edges = checkpoint(
        peer_edges.select(
            "market",
            F.greatest("symbol", "peer").alias("symbol"),
            F.least("symbol", "peer").alias("parent"),
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy(*SERIES_KEY).agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(edges).withColumnRenamed("symbol", "parent")
    return edges.join(grandparents, ["market", "parent"], "left").select(
        *SERIES_KEY, F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    child = F.when(F.col("parent") == F.col("least"), F.col("symbol")).otherwise(
        F.col("parent")
    )
    return (
        edges.join(_get_min_parents(edges), list(SERIES_KEY))
        .select("market", child.alias("symbol"), F.col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every symbol that has a parent appears in exactly one edge."""
    endpoints = F.stack(F.lit(2), "symbol", F.lit(True), "parent", F.lit(False))
    return (
        edges.select("market", endpoints.alias("symbol", "is_child"))
        .groupBy(*SERIES_KEY)
        .agg((F.bool_or("is_child") & (F.count("*") > 1)).alias("is_unsettled"))
        .filter("is_unsettled")
        .isEmpty()
    )
