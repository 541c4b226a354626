"""Common filters and transforms that prepare stored hourly bars for analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.functions.names import DEFAULT_FILTER, SymbolFilter
from candleflow.operators.timeline import HOURS
from candleflow.schema import ACTIVITY_COLUMNS, AVG_PRICE_COLUMNS, PRICE_COLUMNS

HOURS_PER_DAY = 24


def sound_hours(history_df: DataFrame) -> DataFrame:
    """Return valid bars: those with finite, positive prices and finite, non-negative activity."""
    lower_bounds = {
        **dict.fromkeys((*PRICE_COLUMNS, *AVG_PRICE_COLUMNS), "> 0"),
        **dict.fromkeys(ACTIVITY_COLUMNS, ">= 0"),
    }
    predicates = (
        f"{name} {bound} AND {name} < double('inf')"
        for name, bound in lower_bounds.items()
    )
    return history_df.filter(" AND ".join(predicates))


def exclude_leveraged_tokens(
    df: DataFrame, symbol_filter: SymbolFilter = DEFAULT_FILTER
) -> DataFrame:
    """Drop rows whose symbol is a leveraged token."""
    return df.filter(~symbol_filter.is_leveraged(F.col("symbol")))


def with_growth(hourly_df: DataFrame) -> DataFrame:
    """Add ``previous_close`` and the ``growth`` ratio, dropping bars whose prior hour is missing."""
    lagged_df = HOURS.overlap(hourly_df, before=1).withColumn(
        "previous_close",
        F.when(HOURS.is_unbroken(before=1), F.lag("close").over(HOURS.window())),
    )
    return lagged_df.filter(
        HOURS.is_home() & F.col("previous_close").isNotNull()
    ).withColumn("growth", F.col("close") / F.col("previous_close"))
