"""UTC time arithmetic on epoch values, so that results are independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Source timestamps are considered valid only within these UTC years, inclusive.
MIN_VALID_YEAR = 2017
MAX_VALID_YEAR = 2029

TICKS_PER_SECOND = {"s": 1, "ms": 1_000, "us": 1_000_000}
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def timestamp_to_slot(timestamp: Column | str, slot_seconds: int) -> Column:
    """Return the index since the epoch of the ``slot_seconds`` interval containing ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / slot_seconds)


def slot_to_timestamp(slot: Column, slot_seconds: int) -> Column:
    """Return the start timestamp of a slot; the inverse of :func:`timestamp_to_slot`."""
    return F.timestamp_seconds(slot.cast("bigint") * slot_seconds)


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert a number of days since 1970-01-01 to a date."""
    return F.date_from_unix_date(epoch_day.cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_day_to_date(timestamp_to_slot(timestamp, SECONDS_PER_DAY))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return slot_to_timestamp(F.unix_date(date), SECONDS_PER_DAY)


def is_plausible_epoch(epoch: Column, unit: str = "ms") -> Column:
    """Check whether an epoch value in ``unit`` falls within the valid year range."""
    start, end = (
        int(datetime(year, 1, 1, tzinfo=timezone.utc).timestamp())
        * TICKS_PER_SECOND[unit]
        for year in (MIN_VALID_YEAR, MAX_VALID_YEAR + 1)
    )
    return (epoch >= start) & (epoch < end)


def is_whole_minute(epoch: Column, unit: str = "ms") -> Column:
    """Check whether an epoch value is in the valid year range and aligned to a minute boundary."""
    return is_plausible_epoch(epoch, unit) & (
        epoch % (SECONDS_PER_MINUTE * TICKS_PER_SECOND[unit]) == 0
    )


def epoch_to_timestamp(epoch: Column, unit: str = "ms") -> Column:
    """Convert an epoch value to a timestamp without rounding."""
    return F.timestamp_micros(
        epoch * (TICKS_PER_SECOND["us"] // TICKS_PER_SECOND[unit])
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a UTC string that exactly matches :data:`TIMESTAMP_FORMAT`; otherwise return null."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as a UTC string in :data:`TIMESTAMP_FORMAT`."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY))
    parts = (
        F.floor(second_of_day / SECONDS_PER_HOUR),
        F.floor(second_of_day % SECONDS_PER_HOUR / SECONDS_PER_MINUTE),
        second_of_day % SECONDS_PER_MINUTE,
    )
    time_of_day = F.concat_ws(
        ":", *(F.lpad(part.cast("string"), 2, "0") for part in parts)
    )
    return F.concat(utc_date(timestamp).cast("string"), F.lit(" "), time_of_day)
