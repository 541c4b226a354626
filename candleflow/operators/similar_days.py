"""Approximate nearest-neighbour search over daily price paths.

Days are partitioned into Voronoi cells around sampled pivot paths. Each probe (query day) first
searches its own cell, which gives an upper bound on its match distances, and then the cells whose
boundary lies within a fraction of that bound. A probe with too few matches in its own cell has no
bound, so it searches all other cells.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.functions import clock
from candleflow.operators.hours import HOURS_PER_DAY
from candleflow.operators.skew import top_n_per_group
from candleflow.runtime import checkpoint, task_count
from candleflow.schema import SERIES_KEY, TIME_COLUMN

# Target days per shard of an oversized cell, and per cell until the cell count reaches its cap.
DAYS_PER_CELL = 2_000
# Fraction of the distance bound within which other cells are searched; 1 gives exact results. In 24
# dimensions a match rarely lies directly across a boundary, so far lower values keep recall high.
SEARCH_RADIUS_FACTOR = 0.4
# Number of path-to-pivot distances computed per batch.
_DISTANCE_BATCH_SIZE = 4_000_000
_CELL_KEY = ["market", "cell"]
_MATCH_ORDER = ["distance", "match_symbol", "match_day"]


def build_daily_paths(hours: DataFrame) -> DataFrame:
    """Return the log returns from the day's open for each series and epoch ``day`` with 24 bars."""
    complete_days = (
        hours.groupBy(
            *SERIES_KEY,
            clock.timestamp_to_slot(TIME_COLUMN, clock.SECONDS_PER_DAY).alias("day"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct(TIME_COLUMN, "open", "close"))).alias(
                "bars"
            )
        )
        .filter(F.size("bars") == HOURS_PER_DAY)
    )
    path = F.transform(
        "bars", lambda bar: F.log(bar["close"] / F.col("bars")[0]["open"])
    )
    return complete_days.select(*SERIES_KEY, "day", path.alias("path"))


def find_similar_days(
    hours: DataFrame,
    k: int = 5,
    cell_days: int = DAYS_PER_CELL,
    reach: float = SEARCH_RADIUS_FACTOR,
) -> DataFrame:
    """Find the ``k`` nearest earlier days in the same market for each series' latest complete day.

    The index size is unbounded and eventually grows with the square root of the number of days:
    for a billion days, every task receives 24 MB of pivots.
    """
    days = checkpoint(build_daily_paths(hours))
    num_days = max(days.count(), 1)
    num_cells = math.ceil(min(num_days / cell_days, 4 * math.sqrt(num_days)))
    sampled = (
        days.orderBy(F.xxhash64(*SERIES_KEY, "day")).select("path").take(num_cells)
    )
    pivots = np.unique(
        np.reshape([row.path for row in sampled], (-1, HOURS_PER_DAY)), axis=0
    )

    def iter_batches(
        paths: pd.Series, *columns: pd.Series
    ) -> Iterator[tuple[np.ndarray, ...]]:
        num_batches = min(
            len(paths), len(paths) * num_cells // _DISTANCE_BATCH_SIZE + 1
        )
        arrays = np.stack(paths), *(column.to_numpy() for column in columns)
        return zip(*(np.array_split(values, num_batches) for values in arrays))

    @F.pandas_udf("bigint")
    def assign_cell(paths: pd.Series) -> pd.Series:
        nearest = (
            _squared_distances(*batch, pivots).argmin(axis=1)
            for batch in iter_batches(paths)
        )
        return pd.Series(np.concatenate(list(nearest)))

    @F.pandas_udf("array<bigint>")
    def find_nearby_cells(
        paths: pd.Series, assigned_cells: pd.Series, radius: pd.Series
    ) -> pd.Series:
        batches = iter_batches(paths, assigned_cells, radius * reach)
        return pd.Series(
            [
                cells
                for batch in batches
                for cells in _find_cells_within_radius(*batch, pivots)
            ]
        )

    days = checkpoint(days.withColumn("cell", assign_cell("path")))
    probes = checkpoint(
        top_n_per_group(days, SERIES_KEY, [F.desc("day")], 1).drop("place")
    )
    # Keep only the earliest k of identical paths, such as flat days. A probe that can match a later
    # duplicate can also match these.
    candidates = checkpoint(
        top_n_per_group(days, ["market", "path"], ["day", "symbol"], k).drop("place")
    )

    matches = _search_cells(probes, candidates, k, cell_days)
    if len(pivots) > 1:
        matches = checkpoint(matches)
        bounds = matches.filter(F.col("place") == k).select(*SERIES_KEY, "distance")
        radius = F.coalesce("distance", F.lit(math.inf))
        probe_cells = checkpoint(
            probes.join(bounds, list(SERIES_KEY), "left").select(
                *SERIES_KEY,
                "day",
                "path",
                find_nearby_cells("path", "cell", radius).alias("cell"),
            )
        )
        nearby_matches = _search_cells(
            probe_cells.withColumn("cell", F.explode("cell")), candidates, k, cell_days
        )
        matches = top_n_per_group(
            matches.unionByName(nearby_matches), SERIES_KEY, _MATCH_ORDER, k
        )
    return matches.select(
        *SERIES_KEY,
        "place",
        clock.epoch_day_to_date(F.col("day")).alias("day"),
        "match_symbol",
        clock.epoch_day_to_date(F.col("match_day")).alias("match_day"),
        "distance",
    )


def _search_cells(
    probes: DataFrame, candidates: DataFrame, k: int, rows_per_shard: int
) -> DataFrame:
    """Return each probe's ``k`` nearest earlier candidates from the cells it is assigned to.

    Oversized cells are sharded on both sides. The table of shard counts is broadcast; it has
    at most one row per market and pivot.
    """

    def count_shards(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*_CELL_KEY).agg(
            F.ceil(F.count("*") / rows_per_shard).alias(name)
        )

    shard_counts = F.broadcast(
        checkpoint(
            count_shards(probes, "probe_shard").join(
                count_shards(candidates, "day_shard"), _CELL_KEY
            )
        )
    )
    shard_key = [*_CELL_KEY, "probe_shard", "day_shard"]

    def shard_and_replicate(
        df: DataFrame, hash_col: str, replicate_col: str
    ) -> DataFrame:
        return (
            df.join(shard_counts, _CELL_KEY)
            .withColumn(hash_col, F.pmod(F.xxhash64("symbol", "day"), hash_col))
            .withColumn(
                replicate_col, F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1))
            )
        )

    sharded_candidates = shard_and_replicate(candidates, "day_shard", "probe_shard")
    shard_matches = (
        shard_and_replicate(probes, "probe_shard", "day_shard")
        .withColumn("is_probe", F.lit(True))
        .unionByName(sharded_candidates.withColumn("is_probe", F.lit(False)))
        .repartition(task_count(probes.sparkSession), *shard_key)
        .groupBy(*shard_key)
        .applyInPandas(
            lambda pdf: _find_nearest_in_shard(pdf, k),
            "market string, symbol string, day bigint, "
            "match_symbol string, match_day bigint, distance double",
        )
    )
    return top_n_per_group(shard_matches, SERIES_KEY, _MATCH_ORDER, k)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return sq_distances.clip(min=0)


def _find_cells_within_radius(
    paths: np.ndarray,
    assigned_cells: np.ndarray,
    radius: np.ndarray,
    pivots: np.ndarray,
) -> list[np.ndarray]:
    """For each path, return the other cells whose bisector with its cell is within ``radius``."""
    row_idx = np.arange(len(paths))
    sq_distances = _squared_distances(paths, pivots)
    sq_distance_diffs = sq_distances - sq_distances[row_idx, assigned_cells][:, None]
    pivot_distances = np.sqrt(_squared_distances(pivots[assigned_cells], pivots))
    with np.errstate(invalid="ignore"):
        within_radius = ~(sq_distance_diffs > 2 * pivot_distances * radius[:, None])
    within_radius[row_idx, assigned_cells] = False
    return [np.flatnonzero(mask) for mask in within_radius]


def _find_nearest_in_shard(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    paths = np.stack(pdf["path"])
    days = pdf["day"].to_numpy()
    symbols = pdf["symbol"].to_numpy()
    probes = np.flatnonzero(pdf["is_probe"])
    candidates = np.flatnonzero(~pdf["is_probe"])
    sq_distances = _squared_distances(paths[probes], paths[candidates])
    sq_distances[days[candidates] >= days[probes, None]] = np.inf
    num_matches = min(k, len(candidates))
    match_idx = candidates[
        np.argpartition(sq_distances, max(num_matches - 1, 0), axis=1)[
            :, :num_matches
        ].ravel()
    ]
    probe_idx = np.repeat(probes, num_matches)
    matches = pd.DataFrame(
        {
            "market": pdf["market"].iloc[0],
            "symbol": symbols[probe_idx],
            "day": days[probe_idx],
            "match_symbol": symbols[match_idx],
            "match_day": days[match_idx],
            "distance": np.linalg.norm(paths[probe_idx] - paths[match_idx], axis=1),
        }
    )
    return matches[matches["match_day"] < matches["day"]]
