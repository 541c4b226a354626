"""Reference data for a live run: market catalogs and market settings."""

from collections.abc import Mapping
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.functions import names
from candleflow.sources import files
from candleflow.sources.download import SUCCESS, Fetcher
from candleflow.sources.tables import SCHEMAS

# This symbol always trades, so its monthly archive shows whether a month has been published.
PROBE_SYMBOL = "BTCUSDT"


def save_catalog(fetcher: Fetcher, market: str, url: str, folder: str) -> None:
    """Download a market's current catalog and save the response under ``folder``."""
    file_name = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}.json"
    response = fetcher.download(market, file_name, url)
    if response.status != SUCCESS:
        raise ConnectionError(
            f"The catalog of {market} could not be fetched from {url}"
        )
    files.write_bytes(files.file_uri(folder, market, file_name), response.content)


def read_saved_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<market>/*.json`` as catalog responses, timestamped by modification time."""
    path = F.col("_metadata.file_path")
    reader = spark.read.options(pathGlobFilter="*.json", recursiveFileLookup=True)
    return reader.text(folder, wholetext=True).select(
        F.xxhash64(path).alias("response_id"),
        F.url_decode(F.element_at(F.split(path, "/"), -2)).alias("market"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def market_settings(
    spark: SparkSession,
    base_urls: Mapping[str, str],
    as_of: date,
    fetcher: Fetcher,
    probe_symbol: str = PROBE_SYMBOL,
) -> DataFrame:
    """Build one settings row per market, probing the source to check if last month is published."""
    symbol = F.lit(probe_symbol)
    granularity = F.lit("monthly")
    last_month = F.add_months(F.trunc(F.lit(as_of), "month"), -1)
    sidecar_name = F.concat(
        names.archive_name(symbol, granularity, last_month),
        F.lit(names.CHECKSUM_SUFFIX),
    )
    base_urls_df = spark.createDataFrame(
        list(base_urls.items()), "market string, base_url string"
    )
    url = names.archive_url(F.col("base_url"), granularity, symbol, sidecar_name)
    probes_df = base_urls_df.select("market", sidecar_name, url)
    rows = [
        (
            probe.market,
            base_urls[probe.market],
            as_of,
            fetcher.download(*probe).status == SUCCESS,
        )
        for probe in probes_df.collect()
    ]
    return spark.createDataFrame(rows, SCHEMAS["market_settings"])
