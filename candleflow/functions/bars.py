"""Column expressions over the values of a single bar."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleflow.schema import ACTIVITY_COLUMNS, PRICE_COLUMNS, value_type


def vwap(quote_volume_col: str, volume_col: str) -> Column:
    """Compute the volume-weighted average price, or use the open if a volume is null or the divisor is 0."""
    return F.coalesce(F.try_divide(quote_volume_col, volume_col), "open")


def flat_bar(price: Column) -> list[Column]:
    """Return the columns of a bar with no trades: all prices at ``price`` and zero activity."""
    return [
        *(price.alias(name) for name in PRICE_COLUMNS),
        *(F.lit(0).cast(value_type(name)).alias(name) for name in ACTIVITY_COLUMNS),
    ]


def has_invalid_price() -> Column:
    """Check whether any non-null price is non-positive or outside the bar's high-low range."""
    min_price = F.least(*PRICE_COLUMNS)
    max_price = F.greatest(*PRICE_COLUMNS)
    return (min_price <= 0) | (F.col("high") < max_price) | (F.col("low") > min_price)


def has_invalid_activity() -> Column:
    """Check whether the non-null volumes and trade count are negative or inconsistent."""
    volume = F.col("volume")
    return (
        (F.least(*ACTIVITY_COLUMNS) < 0)
        | ((volume == 0) & (F.col("quote_volume") > 0))
        | (F.col("taker_buy_base_asset_volume") > volume)
    )
