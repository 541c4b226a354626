"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in the data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candleflow.schema import HOURLY_VALUE_COLUMNS, RAW_SCHEMA, TIME_COLUMN, value_type

_SERIES_KEY_DDL = "market STRING, symbol STRING"
_FILE_KEY_DDL = "market STRING, file_name STRING"
_RAW_FIELDS_DDL = ", ".join(
    f"`{field.name}` {field.dataType.simpleString()}" for field in RAW_SCHEMA
)
_HOURLY_FIELDS_DDL = ", ".join(
    [
        f"{TIME_COLUMN} TIMESTAMP",
        *(f"{name} {value_type(name)}" for name in HOURLY_VALUE_COLUMNS),
    ]
)

HOURLY_SCHEMA = f"{_SERIES_KEY_DDL}, {_HOURLY_FIELDS_DDL}"
SCHEMAS = {
    "minute_rows": f"{_SERIES_KEY_DDL}, file_name STRING, line_no BIGINT, landed_at TIMESTAMP, {_RAW_FIELDS_DDL}",
    "archive_files": f"{_FILE_KEY_DDL}, landed_at TIMESTAMP, content BINARY",
    "checksum_files": f"{_FILE_KEY_DDL}, landed_at TIMESTAMP, body STRING",
    "hourly_history": f"{HOURLY_SCHEMA}, stop_3_3 INT, stop_6_3 INT",
    "staged_bars": f"{HOURLY_SCHEMA}, stop_3_3 INT, stop_3_6 INT, staged_at TIMESTAMP",
    "history_files": f"{_FILE_KEY_DDL}, content BINARY",
    "live_history_files": f"{_FILE_KEY_DDL}, content BINARY",
    "market_sentinels": _SERIES_KEY_DDL,
    "catalog_responses": "response_id BIGINT, market STRING, fetched_at TIMESTAMP, body STRING",
    "fetch_tries": (
        f"try_id BIGINT, tried_at TIMESTAMP, run_date DATE, {_FILE_KEY_DDL}, attempt INT, "
        "http_status INT, error_text STRING"
    ),
    "checksum_checks": (
        f"check_id BIGINT, checked_at TIMESTAMP, run_date DATE, {_FILE_KEY_DDL}, attempt INT, "
        "file_digest STRING, listed_digest STRING"
    ),
    "market_settings": "market STRING, base_url STRING, as_of DATE, last_month_published BOOLEAN",
}

# Cap the input size per micro-batch so that a backlog is committed incrementally.
MAX_BYTES_PER_TRIGGER = 64 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream. If it is a directory, new files are picked up as well."""
    # The file stream source accepts a single file only when its path is a glob pattern.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER
    )
    return reader.parquet(pattern)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any query plan."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def filter_markets(df: DataFrame, markets: Sequence[str] | None) -> DataFrame:
    """Filter to the given markets, or return all rows if ``markets`` is None."""
    return df if markets is None else df.filter(df["market"].isin(list(markets)))
