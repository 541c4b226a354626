"""Streaming jobs for hourly bars: merge batches into the store and emit finalized labels."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candleflow.functions.barriers import (
    FIVE_PERCENT_PAIR,
    DEFAULT_HORIZON,
    BarrierPair,
)
from candleflow.functions.names import DEFAULT_FILTER, SymbolFilter
from candleflow.operators.hours import sound_hours
from candleflow.operators.labels import PATH_INPUTS, with_label, with_path_extremes
from candleflow.operators.timeline import HOURS
from candleflow.plans.merge import merge_tails
from candleflow.schema import SERIES_KEY, TIME_COLUMN
from candleflow.sources.store import Store
from candleflow.streaming.runner import Schedule

_PATH_SCHEMA = (
    "market STRING, symbol STRING, hour BIGINT, entry DOUBLE, "
    "highs ARRAY<DOUBLE>, lows ARRAY<DOUBLE>, horizon_price DOUBLE"
)
_STATE_SCHEMA = "seen BINARY, waiting_prices BINARY"


def merge_batches(
    staged_df: DataFrame,
    store: Store,
    config: Schedule,
    symbol_filter: SymbolFilter = DEFAULT_FILTER,
) -> StreamingQuery:
    """Merge staged rows into the store, tolerating partial, out-of-order and duplicate batches."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_tails(batch_df.distinct(), store, symbol_filter)

    return config.for_each_batch(staged_df, process_batch)


def stream_finalized_labels(
    history_df: DataFrame,
    barriers: BarrierPair = FIVE_PERCENT_PAIR,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Return a stream that emits each hour's label once, when its price path is complete."""
    paths_df = (
        HOURS.overlap(sound_hours(history_df), after=horizon)
        .select(*HOURS.partition, HOURS.slot, *PATH_INPUTS)
        .groupBy(*SERIES_KEY, HOURS.block)
        .applyInPandasWithState(
            partial(_emit_completed_paths, horizon=horizon),
            _PATH_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    labelled_df = with_label(with_path_extremes(paths_df), *barriers, horizon)
    return labelled_df.select(
        *SERIES_KEY, HOURS.time().alias(TIME_COLUMN), F.col("entry"), "label"
    )


def _find_complete_and_pending(
    seen: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of a block's entries with a complete path and of bars on incomplete paths."""
    kernel = np.ones(horizon + 1)
    complete = np.convolve(seen, kernel, "valid") == len(kernel)
    return complete, seen & (np.convolve(~complete, kernel, "full") > 0)


def _emit_completed_paths(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState, *, horizon: int
) -> Iterator[pd.DataFrame]:
    """Update the state of one series block with new bars and emit the newly completed paths.

    The state holds a bitmap of the hours seen, which makes replays idempotent, and the prices of
    only those bars that are on an incomplete path.
    """
    market, symbol, block = key
    first_hour = block * HOURS.block_size
    num_hours = HOURS.block_size + horizon
    bitmap, pending_prices = (
        state.get if state.exists else (bytes(num_hours // 8 + 1), b"")
    )
    seen = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=num_hours).astype(bool)
    already_emitted, pending = _find_complete_and_pending(seen, horizon)
    prices = np.zeros((num_hours, len(PATH_INPUTS)))
    prices[pending] = np.frombuffer(pending_prices).reshape(-1, len(PATH_INPUTS))

    for bars_pdf in arrivals:
        offsets = bars_pdf[HOURS.slot].to_numpy() - first_hour
        prices[offsets] = np.column_stack([bars_pdf[name] for name in PATH_INPUTS])
        seen[offsets] = True
    complete, pending = _find_complete_and_pending(seen, horizon)
    state.update((np.packbits(seen).tobytes(), prices[pending].tobytes()))

    entry_offsets = np.flatnonzero(complete & ~already_emitted)
    if len(entry_offsets):
        highs, lows, entry_prices = prices.T
        path_offsets = entry_offsets[:, None] + np.arange(horizon)
        yield pd.DataFrame(
            {
                "market": market,
                "symbol": symbol,
                HOURS.slot: first_hour + entry_offsets,
                "entry": entry_prices[entry_offsets],
                "highs": list(highs[path_offsets]),
                "lows": list(lows[path_offsets]),
                "horizon_price": entry_prices[entry_offsets + horizon],
            }
        )
