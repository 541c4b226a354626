"""Reports on landed archives, download logs and checksum verification logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.functions import clock, names
from candleflow.operators.timeline import DAYS
from candleflow.schema import FILE, SERIES_KEY

# Maximum number of attempts per download and checksum verifications per archive.
MAX_DOWNLOAD_ATTEMPTS = 10
MAX_CHECKSUM_ATTEMPTS = 10

HTTP_OK = 200
HTTP_NOT_FOUND = 404
DOWNLOAD_KEY = ("run_date", *FILE)


def with_symbol(files: DataFrame) -> DataFrame:
    """Add the undashed ``symbol`` parsed from the archive's file name prefix."""
    return files.withColumn("symbol", names.parse_archive_symbol("file_name"))


def build_archive_inventory(listing: DataFrame) -> DataFrame:
    """Summarise archive counts, total size, date range and file names per series."""
    granularity = F.col("granularity")
    return (
        with_symbol(listing)
        .withColumns(names.parse_archive_period(F.col("file_name")))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("archives"),
            F.count_if(granularity == "monthly").alias("monthly"),
            F.count_if(granularity == "daily").alias("daily"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.array_join(F.sort_array(F.collect_list("file_name")), ",").alias(
                "file_names"
            ),
        )
    )


def find_coverage_gaps(listing: DataFrame) -> DataFrame:
    """Find date ranges that archive names cover never (``missing``) or repeatedly (``overlap``)."""
    days = F.sequence(F.unix_date("first_day"), F.unix_date("last_day"))
    daily_coverage = (
        with_symbol(listing)
        .withColumns(names.parse_archive_period(F.col("file_name")))
        .withColumn(DAYS.slot, F.explode(days))
        .groupBy(*SERIES_KEY, DAYS.slot)
        .count()
    )
    first_slot = F.col("first_slot")
    last_slot = F.col("last_slot")
    state = F.col("state")
    return (
        DAYS.runs(daily_coverage, F.col("count") > 1)
        .filter(state.isNull() | state)
        .select(
            *SERIES_KEY,
            clock.epoch_day_to_date(first_slot).alias("first_day"),
            clock.epoch_day_to_date(last_slot).alias("last_day"),
            F.when(state, "overlap").otherwise("missing").alias("kind"),
            (last_slot - first_slot + 1).alias("days"),
        )
    )


def compute_archive_digests(archives: DataFrame) -> DataFrame:
    """Replace archive content with its size and SHA-256 ``digest`` to keep shuffles small."""
    metadata = {
        "size_bytes": F.length("content").cast("bigint"),
        "digest": F.sha2("content", 256),
    }
    return archives.withColumns(metadata).drop("content")


def parse_sidecar_digests(sidecars: DataFrame) -> DataFrame:
    """Parse each sidecar's digest (first token of ``body``, if any), keyed by archive name."""
    file_name = F.col("file_name")
    return (
        sidecars.filter(file_name.endswith(names.CHECKSUM_SUFFIX))
        .withColumns(
            {
                "file_name": names.strip_suffix(file_name, names.CHECKSUM_SUFFIX),
                "listed_digest": F.regexp_substr("body", F.lit(r"\S+")),
            }
        )
        .drop("body")
    )


def checksum_status(digest: Column, expected_digest: Column) -> Column:
    """Return ``no_file``, ``no_sidecar``, ``match`` or ``mismatch``, comparing case-sensitively."""
    return (
        F.when(digest.isNull(), "no_file")
        .when(expected_digest.isNull(), "no_sidecar")
        .when(digest == expected_digest, "match")
        .otherwise("mismatch")
    )


def verify_checksums(digests: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Compare each archive's digest with its sidecar in the same market and add a ``verdict``."""
    expected_digests = parse_sidecar_digests(sidecars).select(*FILE, "listed_digest")
    return (
        digests.select(*FILE, "size_bytes", "digest")
        .join(expected_digests, list(FILE), "left")
        .withColumn("verdict", checksum_status(F.col("digest"), F.col("listed_digest")))
    )


def is_success() -> Column:
    """Return whether a download attempt transferred the complete file."""
    return F.col("http_status").eqNullSafe(HTTP_OK) & F.col("error_text").isNull()


def is_not_found() -> Column:
    """Return whether a download attempt received HTTP 404."""
    return F.col("http_status").eqNullSafe(HTTP_NOT_FOUND)


def get_completed_downloads(attempts: DataFrame) -> DataFrame:
    """Return each file's latest ``landed_at``. ``size_bytes`` is null because it is not logged."""
    latest = (
        attempts.filter(is_success())
        .groupBy(*FILE)
        .agg(F.max("tried_at").alias("landed_at"))
    )
    return latest.withColumn("size_bytes", F.lit(None).cast("bigint"))


def fetch_outcomes(
    attempts: DataFrame, max_attempts: int = MAX_DOWNLOAD_ATTEMPTS
) -> DataFrame:
    """Classify each download as ``success``, ``failed`` or ``stopped`` (retries not exhausted).

    The first attempt that succeeded or returned 404 determines the outcome. Files that do not
    exist are not treated as errors and are omitted.
    """
    terminal_attempt = F.when(
        is_success() | is_not_found(),
        F.struct("attempt", "try_id", is_success().alias("found")),
    )
    found = F.col("decisive.found")
    last_attempt = F.col("last_attempt")
    status = (
        F.when(found, "success")
        .when(last_attempt >= max_attempts, "failed")
        .otherwise("stopped")
    )
    return (
        attempts.groupBy(*reversed(DOWNLOAD_KEY))
        .agg(
            F.min(terminal_attempt).alias("decisive"),
            F.max("attempt").alias("last_attempt"),
        )
        .filter(found.isNull() | found)
        .select(
            *DOWNLOAD_KEY,
            status.alias("status"),
            F.coalesce("decisive.attempt", last_attempt).alias("attempts"),
            (F.zeroifnull("decisive.attempt") > 1).alias("retried"),
        )
    )


def compute_fetch_health(
    attempts: DataFrame, window_duration: str = "10 minutes"
) -> DataFrame:
    """Count distinct attempts by result, per market and time window. Supports streaming input."""
    return (
        attempts.select(
            "try_id",
            "market",
            "tried_at",
            "attempt",
            is_success().alias("succeeded"),
            is_not_found().alias("not_found"),
        )
        .distinct()
        .groupBy("market", F.window("tried_at", window_duration))
        .agg(
            F.count("*").alias("tries"),
            F.count_if("succeeded").alias("succeeded"),
            F.count_if("not_found").alias("not_found"),
            F.count_if(~F.col("succeeded") & ~F.col("not_found")).alias("failed"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
        )
        .withColumn("window", F.col("window.start"))
        .withColumnRenamed("window", "window_start")
    )


def verification_audit(checks: DataFrame) -> DataFrame:
    """Report retried or failed verifications per run; ``refetch`` flags unresolved failures."""
    verdict = checksum_status(F.col("file_digest"), F.col("listed_digest"))
    has_failed = F.col("verdict") != "match"
    last_run = F.max("run_date").over(Window.partitionBy(*reversed(FILE)))
    return (
        checks.select(*DOWNLOAD_KEY, "attempt", "check_id", verdict.alias("verdict"))
        .distinct()
        .groupBy(*reversed(DOWNLOAD_KEY))
        .agg(
            (F.count("*") - 1).alias("retries"),
            F.max_by("verdict", F.struct("attempt", "check_id")).alias("verdict"),
        )
        .withColumn("refetch", has_failed & (F.col("run_date") == last_run))
        .filter(has_failed | (F.col("retries") > 0))
        .transform(with_symbol)
        .select(*DOWNLOAD_KEY, "symbol", "retries", "verdict", "refetch")
    )
