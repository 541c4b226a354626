"""Column expressions for symbols and the file names and URLs built from them.

The source uses undashed symbols (``BTCUSDT``); bars and stores use dashed symbols (``BTC-USDT``).
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE_ASSET = "USDT"
# Substrings that identify a leveraged token.
LEVERAGED_KEYWORDS = ("UP", "DOWN", "BEAR", "BULL")

INTERVAL = "1m"
ARCHIVE_SUFFIX = ".zip"
CHECKSUM_SUFFIX = ".CHECKSUM"
CSV_SUFFIX = ".csv"


@dataclass(frozen=True)
class SymbolFilter:
    """Filter that selects the symbols to maintain.

    Keywords match as substrings, so they also match regular symbols such as ``JUPUSDT``.
    To keep these false positives, list them undashed in ``allowed``.
    """

    keywords: tuple[str, ...] = LEVERAGED_KEYWORDS
    allowed: tuple[str, ...] = ()

    def is_leveraged(self, symbol: Column) -> Column:
        """Check whether a dashed or undashed symbol is classified as a leveraged token."""
        has_keyword = reduce(
            or_, (symbol.contains(keyword) for keyword in self.keywords), F.lit(False)
        )
        return (
            has_keyword & ~remove_dashes(symbol).isin(*self.allowed)
            if self.allowed
            else has_keyword
        )

    def is_wanted(self, symbol: Column) -> Column:
        """Check whether a symbol is quoted in :data:`QUOTE_ASSET` and is not leveraged."""
        return has_quote_asset(symbol) & ~self.is_leveraged(symbol)


DEFAULT_FILTER = SymbolFilter()


def has_quote_asset(symbol: Column) -> Column:
    """Check whether a symbol is quoted in :data:`QUOTE_ASSET`."""
    return symbol.endswith(QUOTE_ASSET)


def strip_suffix(name: Column, suffix: str) -> Column:
    """Remove ``suffix`` from a name. Assumes that the name ends with it."""
    return F.left(name, F.length(name) - len(suffix))


def _replace_suffix(name: Column, old_suffix: str, new_suffix: str) -> Column:
    replaced = F.concat(strip_suffix(name, old_suffix), F.lit(new_suffix))
    return F.when(name.endswith(old_suffix), replaced).otherwise(name)


def dashed(symbol: Column) -> Column:
    """Convert ``BTCUSDT`` to ``BTC-USDT``. Only a trailing quote asset gets a dash."""
    return _replace_suffix(symbol, QUOTE_ASSET, f"-{QUOTE_ASSET}")


def remove_dashes(symbol: Column) -> Column:
    """Convert ``BTC-USDT`` to ``BTCUSDT``."""
    return _replace_suffix(symbol, f"-{QUOTE_ASSET}", QUOTE_ASSET)


def parse_archive_symbol(file_name: Column | str) -> Column:
    """Extract the undashed symbol from an archive file name: the part before the first dash."""
    return F.substring_index(file_name, "-", 1)


def is_daily_file(file_name: Column, suffix: str) -> Column:
    """Check whether a name ends in ``-yyyy-MM-dd`` plus ``suffix``, without validating the date."""
    return file_name.rlike(rf"-\d{{4}}-\d\d-\d\d\Q{suffix}\E\z")


def archive_name(symbol: Column, granularity: Column, period_start: Column) -> Column:
    """Build the file name of a symbol's ``monthly`` or ``daily`` archive."""
    date_str = period_start.cast("string")
    period = F.when(granularity == "daily", date_str).otherwise(
        F.substring_index(date_str, "-", 2)
    )
    return F.concat(symbol, F.lit(f"-{INTERVAL}-"), period, F.lit(ARCHIVE_SUFFIX))


def archive_url(
    base_url: Column, granularity: Column, symbol: Column, file_name: Column
) -> Column:
    """Build the URL of an archive from a market's base URL."""
    return F.concat_ws(
        "/", base_url, granularity, F.lit("klines"), symbol, F.lit(INTERVAL), file_name
    )


def parse_archive_period(file_name: Column) -> dict[str, Column]:
    """Parse ``granularity``, ``first_day`` and ``last_day`` from an archive file name.

    All are null unless the name matches the :func:`archive_name` format with a valid month or date.
    """
    pattern = rf"\A[^-]+-{INTERVAL}-(\d{{4}}-\d\d(?:-\d\d)?)\Q{ARCHIVE_SUFFIX}\E\z"
    period = F.regexp_extract(file_name, pattern, 1)
    first_day = period.try_cast("date")
    is_monthly = F.length(period) == len("yyyy-MM")
    granularity = F.when(is_monthly, "monthly").otherwise("daily")
    return {
        "granularity": F.when(first_day.isNotNull(), granularity),
        "first_day": first_day,
        "last_day": F.when(is_monthly, F.last_day(first_day)).otherwise(first_day),
    }
