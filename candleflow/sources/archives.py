"""Extract, parse and validate ZIP archives of minute bars."""

import zipfile
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, suppress
from functools import cached_property, partial, reduce
from operator import or_
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from candleflow.functions import clock, names
from candleflow.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    finite_or_null,
)
from candleflow.operators.landing import with_symbol
from candleflow.operators.minutes import to_canonical_bars, delivery_priority
from candleflow.operators.skew import join_lookup
from candleflow.runtime import checkpoint_and_coalesce, save_with_metrics, scratch_table
from candleflow.schema import (
    FILE,
    MINUTE_VALUE_COLUMNS,
    RAW_SCHEMA,
    SERIES_KEY,
    TIME_COLUMN,
)
from candleflow.sources import files
from candleflow.sources.listing import in_folder, list_files

# A member's first line is a header if it contains one of these keywords.
HEADER_KEYWORDS = ("open", "high", "low", "close")
UNVERIFIED = ("no_file", "no_sidecar", "mismatch")
# In priority order: an archive with several errors is reported under the first one listed.
REJECT_REASONS = (
    *UNVERIFIED,
    "unreadable",
    "empty",
    "bad_header",
    "field_count",
    "bad_number",
    "bad_time",
)
# Archives above this uncompressed size are validated in a first pass instead of being buffered.
HELD_BYTES = 64 << 20

ARCHIVE_LINE_KEY = (*FILE, "member", "line_no")


def list_archives(
    spark: SparkSession, folder: str, markets: Sequence[str] | None = None
) -> DataFrame:
    """List the archives in a landing folder."""
    return list_files(spark, folder, f"*{names.ARCHIVE_SUFFIX}", markets)


def list_sidecars(
    spark: SparkSession, folder: str, markets: Sequence[str] | None = None
) -> DataFrame:
    """List the checksum sidecar files in a landing folder."""
    return list_files(spark, folder, f"*{names.CHECKSUM_SUFFIX}", markets)


def read_sidecars(listing: DataFrame) -> DataFrame:
    """Read the listed checksum sidecars as ``market``, ``file_name`` and ``body``."""
    return files.with_content(listing).select(
        *FILE, F.col("content").cast("string").alias("body")
    )


def listed_digest(sidecar: bytes | None) -> str | None:
    """Return the expected digest from a sidecar (its first token), or None if it is empty."""
    tokens = (sidecar or b"").split()
    return tokens[0].decode(errors="replace") if tokens else None


def _get_checksum_status(path: str, digest: str) -> str:
    """Compare an archive's digest with its sidecar and return the checksum status."""
    with suppress(FileNotFoundError):
        if expected_digest := listed_digest(
            files.read_bytes(path + names.CHECKSUM_SUFFIX)
        ):
            return "match" if expected_digest == digest else "mismatch"
    return "no_sidecar"


def verify_archives_by_name(archives: DataFrame, folder: str) -> DataFrame:
    """Return ``size_bytes`` and checksum ``verdict`` for the given archives found in ``folder``.

    Archives are looked up by name, so the folder is not listed and no unrelated file is opened.
    """

    def verify_checksum(file: files.File) -> Iterator[dict]:
        with suppress(FileNotFoundError), file.open() as stream:
            file_stats = files.compute_size_and_digest(stream)
            yield file_stats | {
                "verdict": _get_checksum_status(file.path, file_stats["digest"])
            }

    sidecar_name = F.concat("file_name", F.lit(names.CHECKSUM_SUFFIX))
    paths_df = archives.filter(files.is_valid_name(sidecar_name)).transform(
        in_folder, folder
    )
    return files.map_files(
        paths_df,
        verify_checksum,
        {"size_bytes": pa.int64(), "verdict": pa.string()},
        "path",
    )


def archive_priority() -> list[Column]:
    """Return the priority columns used to deduplicate minute bars read from archives."""
    return delivery_priority(names.ARCHIVE_SUFFIX, ("file_name", "member", "line_no"))


def _read_member_chunks(archive: zipfile.ZipFile) -> Iterator[dict]:
    members = {info.filename: info for info in archive.infolist() if not info.is_dir()}
    if not members:
        yield {"reason": "empty"}
    for name, info in members.items():
        has_lines = False
        with archive.open(info) as stream:
            for chunk in files.read_text_chunks(stream, "utf-8"):
                has_lines = has_lines or bool(chunk["text"].strip("\n"))
                yield {"member": name, **chunk}
        if not has_lines:
            yield {"member": name, "reason": "empty"}


def _read_archive_chunks(file: files.File, verify: bool) -> Iterator[dict]:
    with ExitStack() as stack:
        try:
            stream = stack.enter_context(file.open())
        except FileNotFoundError:
            if not verify:
                raise
            yield {"reason": "no_file"}
            return
        status = verify and _get_checksum_status(
            file.path, files.compute_size_and_digest(stream)["digest"]
        )
        yield from (
            [{"reason": status}] if status in UNVERIFIED else _unpack_archive(stream)
        )


def _unpack_archive(stream: BinaryIO) -> Iterable[dict]:
    """Return an archive's text chunks, reading it fully first to rule out partial output."""
    try:
        archive = zipfile.ZipFile(stream)
        if sum(info.file_size for info in archive.infolist()) <= HELD_BYTES:
            return list(_read_member_chunks(archive))
        deque(_read_member_chunks(archive), maxlen=0)
    except (MemoryError, files.StorageError):
        raise
    except Exception:
        # Corrupt data can raise almost any exception type, depending on the decompressor.
        return [{"reason": "unreadable"}]
    return _read_member_chunks(archive)


def read_archive_lines(archives: DataFrame, verify: bool = False) -> DataFrame:
    """Read numbered lines from every member of the archives, given by ``path`` or ``content``.

    An unreadable archive, or an empty archive or member, produces a row with only a ``reason``.
    With ``verify``, so does an archive that is missing or fails checksum verification.
    """
    read_chunks = partial(_read_archive_chunks, verify=verify)
    chunks_df = files.map_text_files(archives, read_chunks, "member", "reason")
    return files.explode_lines(chunks_df).select(*ARCHIVE_LINE_KEY, "line", "reason")


def parse_lines(lines: DataFrame, unit: str = "ms") -> DataFrame:
    """Parse data lines with :data:`RAW_SCHEMA`. Invalid rows keep ``line`` and get a ``reason``.

    Headers are detected per member, so a member without one does not lose its first line.
    """
    line, fields = F.col("line"), F.col("fields")
    is_header = (F.col("line_no") == 1) & line.rlike("|".join(HEADER_KEYWORDS))
    is_valid_header = (F.col("line_no") == 1) & line.eqNullSafe(
        ",".join(RAW_SCHEMA.names)
    )

    full_patterns = {
        LongType(): f"(?:{INTEGER_PATTERN})?+",
        DoubleType(): f"(?:{DECIMAL_PATTERN})?+",
    }
    # Most lines match these cheaper patterns. The cast catches values with misplaced dots.
    unsigned_patterns = {LongType(): "[0-9]*", DoubleType(): "[.0123456789]*"}
    line_pattern = "|".join(
        ",".join(patterns.get(field.dataType, "[^,]*+") for field in RAW_SCHEMA)
        for patterns in (unsigned_patterns, full_patterns)
    )
    # Codegen puts all of this in one method, which must stay small enough to be JIT-compiled.
    typed_columns, cast_failures = {}, []
    for index, field in enumerate(RAW_SCHEMA):
        text = F.get(fields, index)
        if field.dataType not in full_patterns:
            typed_columns[field.name] = F.nullif(text, F.lit(""))
            continue
        typed_columns[field.name] = text.try_cast(field.dataType)
        value = (
            finite_or_null(field.name)
            if field.dataType == DoubleType()
            else F.col(field.name)
        )
        cast_failures.append(value.isNull() & (text != ""))
    reason = (
        F.when(line.isNull(), F.col("reason"))
        .when(is_header, "bad_header")
        .when(
            fields.isNull() & (F.size(F.split(line, ",")) != len(RAW_SCHEMA)),
            "field_count",
        )
        .when(reduce(or_, cast_failures, fields.isNull()), "bad_number")
        .when(~clock.is_plausible_epoch(F.col("open_time"), unit), "bad_time")
    )
    return (
        lines.filter(~is_valid_header)
        .withColumn(
            "fields", F.when(line.rlike(rf"\A(?:{line_pattern})\z"), F.split(line, ","))
        )
        .withColumns(typed_columns)
        .withColumn("reason", reason)
        .withColumn("line", F.when(F.col("reason").isNotNull(), line))
        .drop("fields")
        .transform(with_symbol)
    )


class ArchiveScan:
    """Extracts and parses archives once, then exposes their valid and rejected rows.

    Symbols have no dashes, as in all raw rows. Parsed lines are materialized under ``scratch``,
    which defaults to the session's shared folder.
    """

    def __init__(
        self,
        archives: DataFrame,
        unit: str = "ms",
        verify: bool = False,
        scratch: str | None = None,
    ):
        self._unit = unit
        parsed_df = parse_lines(read_archive_lines(archives, verify), unit).drop(
            "close_time", "ignore"
        )
        double_columns = [
            field.name for field in RAW_SCHEMA if field.dataType == DoubleType()
        ]
        save_fn = partial(
            scratch_table, name="parsed-lines", parent=scratch, varied=double_columns
        )
        self._parsed, self._found = save_with_metrics(
            parsed_df, save_fn, rejects=F.count("reason")
        )

    @property
    def rejects(self) -> DataFrame:
        """All rejected archives, members and lines, each with its ``reason``."""
        rejected_df = self._parsed.filter(F.col("reason").isNotNull())
        return rejected_df.select(*ARCHIVE_LINE_KEY, "symbol", "reason", "line")

    @cached_property
    def faults(self) -> DataFrame:
        """One row per invalid archive, with its ``symbol`` and highest-priority ``reason``."""
        reason_rank = F.array_position(F.lit(list(REJECT_REASONS)), F.col("reason"))
        faults = self.rejects.groupBy(*FILE, "symbol")
        faults = faults.agg(F.min_by("reason", reason_rank).alias("reason"))
        return (
            checkpoint_and_coalesce(faults)
            if self._found["rejects"]
            else faults.limit(0)
        )

    def _rows_without(self, keys: Sequence[str]) -> DataFrame:
        df = self._parsed.drop("reason", "line")
        if not self._found["rejects"]:
            return df
        invalid_keys_df = self.faults.select(*keys).distinct()
        return join_lookup(
            df, invalid_keys_df, keys, "left_anti", spread_by=ARCHIVE_LINE_KEY
        )

    def rows_of_sound_series(self) -> DataFrame:
        """Return the raw rows of series whose archives are all valid.

        An invalid archive excludes its whole series, because gap filling would otherwise
        fabricate flat bars for the missing period.
        """
        return self._rows_without(SERIES_KEY)

    def rows_of_sound_archives(self) -> DataFrame:
        """Return the raw rows of valid archives, regardless of others in the same series."""
        return self._rows_without(FILE)

    def bars_of_sound_archives(self) -> DataFrame:
        """Return one bar per data line of the valid archives, without any cleaning."""
        timestamp = clock.epoch_to_timestamp(F.col("open_time"), self._unit)
        bars = to_canonical_bars(self.rows_of_sound_archives(), timestamp)
        return bars.select(
            *ARCHIVE_LINE_KEY, "symbol", TIME_COLUMN, *MINUTE_VALUE_COLUMNS
        )


def build_quarantine_report(faults: DataFrame, listing: DataFrame) -> DataFrame:
    """Return invalid archives with their dashed symbol and their series' blocked archive count."""
    counts_df = (
        with_symbol(listing)
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("held_archives"))
    )
    return faults.join(counts_df, list(SERIES_KEY)).select(
        *FILE, names.dashed(F.col("symbol")).alias("symbol"), "reason", "held_archives"
    )
