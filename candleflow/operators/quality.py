"""Data quality checks and profiling of raw minute rows before downstream use."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.functions import clock
from candleflow.functions.bars import has_invalid_activity, has_invalid_price
from candleflow.operators.minutes import (
    to_canonical_bars,
    normalise_values,
    delivery_priority,
    to_valid_bars,
)
from candleflow.operators.skew import join_lookup
from candleflow.operators.timeline import MINUTES
from candleflow.schema import (
    BAR_KEY,
    FILE,
    MINUTE_VALUE_COLUMNS,
    SERIES_KEY,
    TIME_COLUMN,
)

LINE_KEY = (*FILE, "line_no")
DEFAULT_FRACTIONS = (0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000
# HyperLogLog sketches use 2**14 registers, for a standard error of about 0.8%.
SKETCH_BITS = 14
_MINUTE_MS = 60_000


def compute_file_quality(raw: DataFrame) -> DataFrame:
    """Count distinct lines, duplicates and candle validation failures per source file.

    Each line sets one bit in a 64-line bitmask. Duplicates set the same bit, so they are counted
    once without shuffling individual lines.
    """
    open_time = F.col("open_time")
    is_aligned = F.coalesce(clock.is_whole_minute(open_time), F.lit(False))
    violations = {
        "bad_time": ~is_aligned,
        "bad_length": F.when(
            is_aligned, F.col("close_time") != open_time + _MINUTE_MS - 1
        ),
        "missing_value": reduce(or_, map(F.isnull, MINUTE_VALUE_COLUMNS)),
        "bad_price": has_invalid_price(),
        "bad_activity": has_invalid_activity(),
    }
    line_bit = F.expr("shiftleft(1L, int(line_no & 63))")
    masks = {
        "lines": line_bit,
        **{
            name: F.when(condition, line_bit).otherwise(0)
            for name, condition in violations.items()
        },
    }
    counts = {name: F.sum(F.bit_count(name)) for name in masks}
    return (
        normalise_values(raw)
        .groupBy(*FILE, F.shiftright("line_no", 6))
        .agg(
            F.count("*").alias("rows"),
            *(F.bit_or(mask).alias(name) for name, mask in masks.items()),
        )
        .groupBy(*FILE)
        .agg(
            counts["lines"].alias("lines"),
            (F.sum("rows") - counts["lines"]).alias("repeats"),
            *(counts[name].alias(name) for name in violations),
        )
    )


def repair_epoch_units(raw: DataFrame) -> DataFrame:
    """Return corrected bars for rows whose epoch is only plausible in microseconds or seconds."""
    epoch, units = F.col("open_time"), ("us", "s")
    inferred_unit = F.coalesce(
        *(F.when(clock.is_plausible_epoch(epoch, name), name) for name in units)
    )
    timestamp = F.coalesce(
        *(
            F.when(F.col("unit") == name, clock.epoch_to_timestamp(epoch, name))
            for name in units
        )
    )
    wrong_unit_rows = raw.filter(
        reduce(or_, (clock.is_plausible_epoch(epoch, name) for name in units))
    )
    return (
        to_canonical_bars(wrong_unit_rows.withColumn("unit", inferred_unit), timestamp)
        .select(*LINE_KEY, "symbol", "unit", TIME_COLUMN, *MINUTE_VALUE_COLUMNS)
        .distinct()
    )


def find_duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Find duplicate minutes with conflicting values and the line that deduplication keeps.

    Duplicates are first identified by counting keys; only those rows are compared in full.
    """
    bars = to_valid_bars(raw)
    duplicate_keys = (
        bars.groupBy(*BAR_KEY).count().filter(F.col("count") > 1).drop("count")
    )
    ranked_line = F.struct(*delivery_priority(), "close")
    versions = (
        join_lookup(
            bars,
            duplicate_keys,
            BAR_KEY,
            "left_semi",
            spread_by=["file_name", "line_no"],
        )
        .distinct()
        .groupBy(*BAR_KEY, *MINUTE_VALUE_COLUMNS)
        .agg(F.count("*").alias("source_lines"), F.max(ranked_line).alias("best"))
    )
    selected_line = F.max("best")
    return (
        versions.groupBy(*BAR_KEY)
        .agg(
            F.sum("source_lines").alias("source_lines"),
            F.count("*").alias("versions"),
            selected_line["file_name"].alias("kept_file"),
            selected_line["line_no"].alias("kept_line"),
            selected_line["close"].alias("kept_close"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .filter(F.col("versions") > 1)
    )


def find_price_spikes(
    minutes: DataFrame,
    neighbours: int = 5,
    min_ratio: float = 0.9,
    max_ratio: float = 1.1,
) -> DataFrame:
    """Find outlier closes relative to a centred rolling median (``neighbours`` rows per side)."""
    priced_bars = MINUTES.index(minutes).filter(F.col("close") > 0)
    closes = priced_bars.select(*MINUTES.partition, MINUTES.slot, "close")
    window_closes = F.collect_list("close").over(
        MINUTES.window().rowsBetween(-neighbours, neighbours)
    )
    return (
        MINUTES.overlap_rows(closes, neighbours, neighbours)
        .withColumn("nearby", window_closes)
        .filter(MINUTES.is_home() & (F.size("nearby") == 2 * neighbours + 1))
        .select(
            *SERIES_KEY,
            MINUTES.time().alias(TIME_COLUMN),
            "close",
            F.get(F.sort_array("nearby"), neighbours).alias("local_median"),
        )
        .withColumn("ratio", F.col("close") / F.col("local_median"))
        .filter(~F.col("ratio").between(min_ratio, max_ratio))
    )


def estimate_range_quantiles(
    minutes: DataFrame, fractions: Sequence[float] = DEFAULT_FRACTIONS
) -> DataFrame:
    """Estimate quantiles of the high/low ratio per series and per market (empty symbol)."""
    quantile_levels = F.array(*map(F.lit, fractions))
    return (
        minutes.filter((F.col("high") > 0) & (F.col("low") > 0))
        .select(*SERIES_KEY, (F.col("high") / F.col("low")).alias("range"))
        .groupingSets([SERIES_KEY, ["market"]], *SERIES_KEY)
        .agg(
            F.when(F.grouping("symbol") == 1, "market")
            .otherwise("series")
            .alias("scope"),
            F.count("*").alias("minutes"),
            F.percentile_approx("range", quantile_levels, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select(
            "*",
            F.inline(F.arrays_zip(quantile_levels, "estimates")).alias(
                "fraction", "estimate"
            ),
        )
        .fillna({"symbol": ""})
        .select("market", "scope", "symbol", "fraction", "minutes", "estimate")
    )


def estimate_delivery_coverage(raw: DataFrame) -> DataFrame:
    """Count rows and estimate distinct bars and symbols per market by day, month and ``all``.

    HyperLogLog sketches are built once per day and merged for the longer periods.
    """
    sketch_keys = {
        "bars": F.xxhash64("symbol", "open_time"),
        "symbols": F.xxhash64("symbol"),
    }
    epoch = F.col("open_time")
    daily_sketches = (
        raw.filter(clock.is_whole_minute(epoch))
        .groupBy("market", clock.utc_date(clock.epoch_to_timestamp(epoch)).alias("day"))
        .agg(
            F.count("*").alias("raw_rows"),
            *(
                F.hll_sketch_agg(key, SKETCH_BITS).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
    )
    day = F.col("day").cast("string")
    periods = F.array(day, F.substring_index(day, "-", 2), F.lit("all"))
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("market", "period")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_keys
            ),
        )
    )
