"""Column names and explicit schemas shared across the library."""

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

SERIES_KEY = ("market", "symbol")
FILE = ("market", "file_name")
TIME_COLUMN = "candle_begin_time"
BAR_KEY = (*SERIES_KEY, TIME_COLUMN)

PRICE_COLUMNS = ("open", "high", "low", "close")
ACTIVITY_COLUMNS = (
    "volume",
    "quote_volume",
    "trade_num",
    "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume",
)
AVG_PRICE_COLUMNS = ("avg_price_1m", "avg_price_5m")

MINUTE_VALUE_COLUMNS = (*PRICE_COLUMNS, *ACTIVITY_COLUMNS)
HOURLY_VALUE_COLUMNS = (*MINUTE_VALUE_COLUMNS, *AVG_PRICE_COLUMNS)
MINUTE_COLUMNS = (*BAR_KEY, *MINUTE_VALUE_COLUMNS)
HOURLY_COLUMNS = (*BAR_KEY, *HOURLY_VALUE_COLUMNS)

# Column order of hourly CSV files; label columns follow.
CSV_COLUMNS = (TIME_COLUMN, *MINUTE_VALUE_COLUMNS, "symbol", *AVG_PRICE_COLUMNS)

# The twelve fields of a raw minute record, in file order.
RAW_SCHEMA = StructType(
    [
        StructField("open_time", LongType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("close_time", LongType()),
        StructField("quote_volume", DoubleType()),
        StructField("count", LongType()),
        StructField("taker_buy_volume", DoubleType()),
        StructField("taker_buy_quote_volume", DoubleType()),
        StructField("ignore", StringType()),
    ]
)

# Maps raw field names to canonical bar column names where they differ.
RAW_RENAMES = {
    "count": "trade_num",
    "taker_buy_volume": "taker_buy_base_asset_volume",
    "taker_buy_quote_volume": "taker_buy_quote_asset_volume",
}


def value_type(name: str) -> str:
    """Return the SQL type of a bar value column."""
    return "bigint" if name == "trade_num" else "double"
