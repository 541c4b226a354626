"""Queries that clean, resample and validate raw minute rows."""

from pyspark.sql import DataFrame, SparkSession

from candleflow.operators import gaps, indicators, quality, resample, rollups
from candleflow.operators.minutes import (
    deduplicate_minutes,
    delivery_priority,
    fill_missing_minutes,
    to_valid_bars,
    with_average_prices,
)
from candleflow.plans.transform import (
    validate_and_deduplicate_minutes,
    quarantine_invalid_rows,
)
from candleflow.plans.workspace import Workspace
from candleflow.queries import inputs
from candleflow.schema import (
    AVG_PRICE_COLUMNS,
    BAR_KEY,
    MINUTE_COLUMNS,
    MINUTE_VALUE_COLUMNS,
)
from candleflow.sources.tables import read_table


def _read_raw_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "minute_rows")


def dedup_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate minute rows by delivery priority, quarantining rows with invalid timestamps."""
    raw = _read_raw_minutes(spark, data_dir)
    quarantine_invalid_rows(raw, Workspace.create(spark, "dedup").audit)
    minutes = deduplicate_minutes(to_valid_bars(raw), delivery_priority())
    return minutes.select(*MINUTE_COLUMNS, "file_name", "line_no")


def dense_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-free minute series, filling missing minutes with flat bars at the prior close."""
    dense = fill_missing_minutes(
        inputs.minutes(spark, data_dir), in_use=MINUTE_VALUE_COLUMNS
    )
    return dense.select(*MINUTE_COLUMNS, "is_filled")


def minute_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the VWAP of each minute and of the five-minute window starting at that minute."""
    dense = fill_missing_minutes(
        inputs.minutes(spark, data_dir), in_use=("open", "volume", "quote_volume")
    )
    with_vwap = with_average_prices(dense)
    return with_vwap.select(
        *BAR_KEY, *AVG_PRICE_COLUMNS, "volume_5m", "quote_volume_5m"
    )


def hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-free, unlabelled hourly bars with entry prices, quarantining invalid rows."""
    audit = Workspace.create(spark, "hourly-bars").audit
    return resample.hourly_bars(
        validate_and_deduplicate_minutes(_read_raw_minutes(spark, data_dir), audit)
    )


def multi_timeframe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to 5m, 15m, 1h (offset by 30 minutes), 4h and daily bars in a single pass."""
    return rollups.resample_timeframes(inputs.minutes(spark, data_dir))


def turnover_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build variable-duration bars that each cover one million USDT of turnover."""
    return rollups.turnover_bars(inputs.minutes(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' daily realized volatility from one-minute returns."""
    return indicators.realized_volatility(inputs.minutes(spark, data_dir))


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run of missing minutes and the price used to forward-fill it."""
    return gaps.find_minute_gaps(inputs.minutes(spark, data_dir))


def market_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find market-wide gaps in activity, which low liquidity cannot explain."""
    return gaps.market_outages(to_valid_bars(_read_raw_minutes(spark, data_dir)))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes with conflicting duplicates, along with the version deduplication keeps."""
    return quality.find_duplicate_conflicts(_read_raw_minutes(spark, data_dir))


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each source file that are duplicates or fail candle validation."""
    return quality.compute_file_quality(_read_raw_minutes(spark, data_dir))


def epoch_unit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover bars from rows whose epoch timestamps are in microseconds or seconds."""
    return quality.repair_epoch_units(_read_raw_minutes(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes over 10% from their neighbours' median, which would falsely trigger barriers."""
    return quality.find_price_spikes(inputs.minutes(spark, data_dir))


def approx_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the one-minute range, the noise floor that a barrier must exceed."""
    return quality.estimate_range_quantiles(inputs.minutes(spark, data_dir))


def approx_minute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bar and symbol counts in the raw minute rows, without cleaning them."""
    return quality.estimate_delivery_coverage(_read_raw_minutes(spark, data_dir))
