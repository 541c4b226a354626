"""Research queries on the hourly history: roll-ups, factors, indexes and similarity."""

from pyspark.sql import DataFrame, SparkSession

from candleflow.operators import cross_section, indicators, peers, rollups
from candleflow.operators.hours import exclude_leveraged_tokens
from candleflow.operators.similar_days import find_similar_days
from candleflow.queries.inputs import read_history, read_valid_history


def calendar_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hourly history into daily, weekly and monthly bars."""
    return rollups.build_calendar_bars(read_valid_history(spark, data_dir))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's trailing return, volatility, range, turnover and taker share."""
    return indicators.compute_rolling_features(read_valid_history(spark, data_dir))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and weekly EMAs and the average true range over each series' full history."""
    return indicators.compute_smoothed_indicators(read_valid_history(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' maximum drawdown and its recovery time, if any."""
    return indicators.max_drawdown(read_valid_history(spark, data_dir))


def entry_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-series slippage from entering at the VWAP instead of the hourly open."""
    return indicators.compute_entry_slippage(read_valid_history(spark, data_dir))


def spot_swap_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly premium of each perpetual swap over its spot price."""
    return cross_section.compute_spot_swap_basis(read_valid_history(spark, data_dir))


def liquidity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each market's 20 most liquid symbols per day, using only data from before that day."""
    return cross_section.rank_by_liquidity(
        exclude_leveraged_tokens(read_valid_history(spark, data_dir))
    )


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's equal-weighted index and breadth, including delisted symbols."""
    return cross_section.compute_market_index(
        exclude_leveraged_tokens(read_valid_history(spark, data_dir))
    )


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-day growth by trailing one-day momentum quintile, for every hour."""
    return cross_section.momentum_quintiles(
        exclude_leveraged_tokens(read_valid_history(spark, data_dir))
    )


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' five most correlated symbols in the same market."""
    return peers.correlated_peers(read_valid_history(spark, data_dir))


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into connected components of the graph of strong correlations."""
    return peers.cluster_peers(
        read_history(spark, data_dir), correlated_peers(spark, data_dir)
    )


def similar_price_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five earlier days, of any symbol, most similar to each series' latest full day."""
    return find_similar_days(read_valid_history(spark, data_dir))
