"""A Parquet table that supports overwriting individual series and individual time chunks.

    versions/<n>.json          the schema, and which write holds each chunk's manifest segment
    writes/<n>-<id>/rows/      data files, sorted by chunk, key and time
    writes/<n>-<id>/parts/     the manifest segments of the chunks that this write modified

Files are immutable. A write commits by publishing the version after the one that it read, so an
interrupted write leaves the table unchanged, and one of two concurrent writers fails.
"""

import dataclasses
import math
from collections.abc import Collection, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candleflow.functions import clock
from candleflow.functions.numbers import finite_or_null
from candleflow.operators.skew import BROADCAST_THRESHOLD_BYTES, top_n_per_group
from candleflow.operators.timeline import last_known
from candleflow.runtime import (
    FEW_ROWS,
    checkpoint,
    discard,
    coalesce_if_small,
    checkpoint_and_coalesce,
    save_with_metrics,
    require_shared_storage,
)
from candleflow.schema import SERIES_KEY, TIME_COLUMN
from candleflow.sources import files
from candleflow.sources.tables import empty_table
from candleflow.sources.versions import ConcurrentWriteError, CommitLog

# Target file size for compaction. Files with under a tenth of this many rows are also merged,
# once they come from more than SMALL_WRITES writes.
MAX_ROWS_PER_FILE = 2_000_000
SMALL_WRITES = 16
# Compaction commits each time it has rewritten this many rows or this many files.
MAX_ROWS_PER_STEP = 1_000 * MAX_ROWS_PER_FILE
MAX_FILES_PER_STEP = 10_000

_PARTITION_METADATA_SCHEMA = """chunk BIGINT, write_id STRING, file STRING, file_rows BIGINT, rows BIGINT,
    first_time TIMESTAMP, last_time TIMESTAMP, last_close DOUBLE"""
_INTERNAL_COLUMNS = ("chunk", "write_id")
_MAX_LONG = 2**63 - 1
# Initial batch size, in segments, and growth factor for scanning the manifest newest first.
_NEWEST_CHUNKS, _STEP_GROWTH = 2, 16


class _Snapshot(NamedTuple):
    """The metadata of one table version.

    ``dead_rows`` counts rows overwritten since the last compaction, or not reclaimed by it.
    ``staged`` maps each chunk to an upper bound on its rows' ``staged_at``, in microseconds.
    """

    number: int
    schema: StructType
    segments: dict[int, str]
    staged: dict[int, int]
    parts: int
    live_rows: int
    dead_rows: int


class _WriteResult(NamedTuple):
    write_id: str
    schema: StructType
    rows: int
    chunks: set[int]
    staged: int | None


class _EmptiedPartitions(NamedTuple):
    parts: DataFrame | None = None
    rows: int = 0
    chunks: Collection[int] = ()


class CompactionResult(NamedTuple):
    """Rewrite counts, and the expired paths from other runs that compaction may not delete."""

    rewritten_files: int
    rewritten_rows: int
    expired: list[str]


@dataclass(frozen=True)
class Store:
    """A versioned table partitioned by ``key`` (string columns) and time *chunk*.

    A partition (``parts`` in the API) holds the rows of one key within one chunk. A chunk spans
    ``chunk_days`` of ``time``; a table without a time column has a single chunk. A write saves only
    the partitions it overwrites, and manifest rows only for their chunks. When dead rows outnumber
    live rows, the write also compacts the table (see :meth:`compact`). Superseded files are kept
    for ``retention``; set it longer than any read that runs concurrently with a writer.

    Schema evolution is additive only. Rows written before a column was added read it as null.
    """

    spark: SparkSession
    folder: str
    key: tuple[str, ...] = SERIES_KEY
    time: str | None = TIME_COLUMN
    chunk_days: int = 16
    retention: timedelta = timedelta(0)
    _pinned: _Snapshot | None = dataclasses.field(default=None, repr=False)

    def __post_init__(self) -> None:
        require_shared_storage(self.spark, self.folder)

    def snapshot(self) -> "Store":
        """Return the table pinned to its current version. Use it for read-modify-write operations.

        Writing to it raises :class:`ConcurrentWriteError` if another commit happened in between.
        """
        return dataclasses.replace(self, _pinned=self._version())

    def exists(self) -> bool:
        """Return whether at least one write has been committed."""
        return self._version().number > 0

    def chunk(self, time: str | None = None) -> Column:
        """Return the chunk number for the ``time`` column, which defaults to the table's own."""
        if self.time is None:
            return F.lit(0).cast("bigint").alias("chunk")
        return clock.timestamp_to_slot(
            time or self.time, self.chunk_days * clock.SECONDS_PER_DAY
        ).alias("chunk")

    def chunks(self, first: float = -math.inf, last: float = math.inf) -> set[int]:
        """Return the non-empty chunks in an inclusive range, without reading the manifest."""
        return {chunk for chunk in self._version().segments if first <= chunk <= last}

    def chunks_staged_after(self, micros: int) -> set[int]:
        """Return the chunks that may contain a row with ``staged_at`` later than ``micros``."""
        return {
            chunk
            for chunk, max_staged in self._version().staged.items()
            if max_staged > micros
        }

    def parts(self, chunks: Collection[int] | None = None) -> DataFrame:
        """Return the manifest for ``chunks`` (default: all).

        Each row gives one partition's file, row count, time range and last close.
        """
        schema = ", ".join(
            [*(f"{name} STRING" for name in self.key), _PARTITION_METADATA_SCHEMA]
        )
        version = self._existing()
        segments = version.segments
        if chunks is not None:
            segments = {chunk: segments[chunk] for chunk in chunks if chunk in segments}
        if not segments:
            return empty_table(self.spark, schema)
        folders = [self._path(write_id, "parts") for write_id in set(segments.values())]
        segment_ids = ", ".join(
            f"'{write_id}/{chunk}'" for chunk, write_id in segments.items()
        )
        with files.batched_discovery(self.spark):
            manifest = self.spark.read.schema(f"{schema}, segment STRING").parquet(
                *folders
            )
        return coalesce_if_small(
            manifest.filter(f"segment IN ({segment_ids})").drop("segment"),
            version.parts,
        )

    def parts_of(self, rows: DataFrame) -> DataFrame:
        """Return the stored partitions that ``rows`` map to, reading only their chunks' segments."""
        affected = rows.select(*self.key, self.chunk()).distinct()
        affected, metrics = save_with_metrics(
            affected, checkpoint, chunks=F.collect_set("chunk")
        )
        parts = self.parts(metrics["chunks"])
        return checkpoint_and_coalesce(
            parts.join(affected, affected.columns, "left_semi")
        )

    def tails(
        self, starts: DataFrame, chunks: Collection[int] | None = None
    ) -> DataFrame:
        """Return each key's partition with its last row at or before ``start``, and all later ones.

        If ``chunks`` is given, only those chunks are considered.
        """
        candidate_chunk = F.when(F.col("first_time") <= F.col("start"), F.col("chunk"))
        # The window needs the partitions sorted by key anyway, so a broadcast would save nothing.
        return checkpoint_and_coalesce(
            self.parts(chunks)
            .join(starts.select(*self.key, "start").hint("merge"), list(self.key))
            .withColumn(
                "first_chunk",
                F.max(candidate_chunk).over(Window.partitionBy(*self.key)),
            )
            .filter(F.col("chunk") >= F.coalesce("first_chunk", "chunk"))
            .drop("start", "first_chunk")
        )

    def between(self, spans: DataFrame) -> DataFrame:
        """Return each key's partitions from its ``start`` chunk through its ``end`` chunk.

        A null ``end`` is unbounded. Segments before the earliest start or after the latest end are
        not read.
        """
        first = self.chunk("start")
        last = F.coalesce(self.chunk("end"), F.lit(_MAX_LONG))
        ranges = spans.select(
            *self.key, first.alias("first_chunk"), last.alias("last_chunk")
        )
        ranges, metrics = save_with_metrics(
            ranges,
            checkpoint,
            n=F.count("*"),
            first=F.min("first_chunk"),
            last=F.max("last_chunk"),
        )
        return checkpoint_and_coalesce(
            self.parts(
                self.chunks(metrics["first"], metrics["last"]) if metrics["n"] else ()
            )
            .join(coalesce_if_small(ranges, metrics["n"]), list(self.key))
            .filter("chunk BETWEEN first_chunk AND last_chunk")
            .drop("first_chunk", "last_chunk")
        )

    def ends(self, keys: DataFrame) -> DataFrame:
        """Return the ``last_time`` of each stored key that occurs in ``keys``.

        Segments are read newest first, in growing batches, until every key is found. The whole
        manifest is read only if a key is new or has rows only in the oldest chunks.
        """
        store = self.snapshot()
        batch_size = _NEWEST_CHUNKS
        remaining = sorted(store.chunks(), reverse=True)
        max_time = F.max("last_time").alias("last_time")
        end_times = keys.select(
            *self.key, F.lit(None).cast("timestamp").alias("last_time")
        ).distinct()
        while remaining:
            matched = store.parts(remaining[:batch_size]).join(
                end_times, list(self.key), "left_semi"
            )
            end_times = (
                end_times.unionByName(matched.select(*end_times.columns))
                .groupBy(*self.key)
                .agg(max_time)
            )
            end_times, metrics = save_with_metrics(
                end_times, checkpoint, n=F.count("*"), known=F.count("last_time")
            )
            end_times = coalesce_if_small(end_times, metrics["n"])
            remaining = remaining[batch_size:]
            if metrics["known"] == metrics["n"]:
                break
            batch_size *= _STEP_GROWTH
        return end_times.dropna(subset=["last_time"])

    def last_parts(self, days: int) -> DataFrame:
        """Return a bounded number of recent partitions per key, regardless of history length.

        These include every partition that overlaps the key's last day or the preceding ``days``,
        and the latest earlier partition that has a finite close.
        """
        count = math.ceil(days / self.chunk_days) + 2
        parts = self.parts().withColumn("has_close", F.col("last_close").isNotNull())
        latest = top_n_per_group(
            parts, [*self.key, "has_close"], [F.desc("chunk")], count
        )
        return latest.drop("has_close", "place")

    def surroundings(self, rows: DataFrame, reach: int) -> DataFrame:
        """Return the partitions that ``rows`` map to, and those within ``reach`` rows of them."""
        affected = rows.select(
            *self.key, self.chunk(), F.lit(True).alias("is_touched")
        ).distinct()
        parts = self.parts().join(affected, list(self.key), "left_semi")
        flagged = parts.join(affected, [*self.key, "chunk"], "full")
        for side, order in (("before", F.asc("chunk")), ("after", F.desc("chunk"))):
            window = Window.partitionBy(*self.key).orderBy(order)
            row_count = F.zeroifnull("rows")
            affected_offset = F.max(F.when(F.col("is_touched"), F.col("passed"))).over(
                window
            )
            flagged = flagged.withColumn("passed", F.sum(row_count).over(window))
            flagged = flagged.withColumn(
                side, F.col("passed") - row_count - affected_offset < reach
            )
        in_range = flagged.filter("rows IS NOT NULL AND (before OR after)")
        return checkpoint_and_coalesce(in_range.select(*parts.columns))

    def read(self, parts: DataFrame | None = None) -> DataFrame:
        """Read the partitions listed in ``parts`` (default: all), opening only their files.

        No data folder is listed. The selected file names are collected to the driver, as in any
        Spark scan.
        """
        store = self.snapshot()
        parts = store.parts() if parts is None else parts
        selected_files = store._files_of(parts)
        schema = _with_internal_columns(store._existing().schema)

        def scan(whole: bool) -> DataFrame:
            paths = [
                self._path(row.write_id, "rows", row.file)
                for row in selected_files
                if (row.rows == row.file_rows) == whole
            ]
            if not paths:
                return self.spark.createDataFrame([], schema).limit(0)
            with files.batched_discovery(self.spark):
                return self.spark.read.schema(schema).parquet(*paths)

        rows = scan(whole=True)
        if any(row.rows != row.file_rows for row in selected_files):
            # Partition size is bounded, so a shuffle join needs no salting.
            can_broadcast = (
                sum(row.key_bytes for row in selected_files)
                <= BROADCAST_THRESHOLD_BYTES
            )
            selected_parts = F.broadcast(parts) if can_broadcast else parts
            filtered = scan(whole=False).join(
                selected_parts, [*self.key, *_INTERNAL_COLUMNS], "left_semi"
            )
            rows = rows.unionByName(filtered)
        return rows.drop(*_INTERNAL_COLUMNS)

    def read_series(self, keys: DataFrame) -> DataFrame:
        """Read all stored rows for the keys that occur in ``keys``."""
        return self.read(self._parts_of_keys(keys))

    def disk_usage(self) -> DataFrame:
        """Count ``disk_rows`` and ``data_files`` per key on storage, including unreferenced data."""
        reader = self.spark.read.schema(
            ", ".join(f"{name} STRING" for name in self.key)
        )
        write_dirs = (
            self._path(write_id) for write_id in files.list_subfolders(self._path())
        )
        folders = [
            f"{path}/rows"
            for path in write_dirs
            if "rows" in files.list_subfolders(path)
        ]
        with files.batched_discovery(self.spark):
            rows = reader.parquet(*folders).select(*self.key, "_metadata.file_path")
        return rows.groupBy(*self.key).agg(
            F.count("*").alias("disk_rows"),
            F.count_distinct("file_path").alias("data_files"),
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite all rows of the keys that occur in ``rows``, which may derive from this table.

        Range partitioning samples the rows first, so checkpoint them if their last stage is costly.
        """
        store = self.snapshot()
        write = store._write_rows(rows)
        emptied = store._parts_of_keys(store._saved(write)) if store.exists() else None
        store._tidy(store._commit(write, _summarize_emptied_partitions(emptied)))

    def replace_parts(
        self,
        rows: DataFrame,
        emptied: DataFrame | None = None,
        new_rows: int | None = None,
    ) -> None:
        """Overwrite the partitions that ``rows`` map to, and drop any others listed in ``emptied``.

        ``new_rows`` is an optional upper bound on the rows that do not come from ``emptied``. If it
        shows that the write is small, a single file is written and sampling is skipped.
        """
        store = self.snapshot()
        dropped = _summarize_emptied_partitions(emptied)
        is_small = new_rows is not None and new_rows + dropped.rows <= FEW_ROWS
        store._tidy(
            store._commit(store._write_rows(rows, 1 if is_small else None), dropped)
        )

    def compact(
        self, dead_share: float = 0, step_rows: int = MAX_ROWS_PER_STEP
    ) -> CompactionResult:
        """Rewrite files whose fraction of dead rows exceeds ``dead_share``, then :meth:`expire`.

        A rewrite is an ordinary write, so readers see the same data throughout, an interruption
        loses no data and a rerun finishes the work. In-flight writes can never commit afterwards:
        a concurrent writer either commits first, failing the compaction, or fails itself.

        Files are processed in time order and committed in batches of about ``step_rows``. An
        interruption or write conflict loses only the current batch, and each batch modifies few
        manifest segments.
        """
        store = self.snapshot()
        base = store._existing()
        rewritten = store._rewrite(dead_share, step_rows)
        write_versions = map(_parse_write_version, files.list_subfolders(self._path()))
        if not rewritten and max(write_versions, default=0) > base.number:
            store._publish(base._replace(number=base.number + 1))
        return CompactionResult(
            len(rewritten), sum(row.rows for row in rewritten), self.expire()
        )

    def expire(self) -> list[str]:
        """Delete the unused files that this process wrote, and return the other unused paths.

        Unused files are versions, data and manifests superseded more than ``retention`` ago, and
        orphans from failed writes. No future version can reference the returned paths, so a
        trusted cleanup job can delete them at any time.
        """
        commit_times = self._versions.times()
        cutoff = datetime.now(timezone.utc) - self.retention
        eligible = [
            number
            for number, time in commit_times.items()
            if time <= cutoff or not self.retention
        ]
        if not eligible:
            return []
        # Later versions reference only files of the oldest retained version, or newer files.
        oldest_retained = dataclasses.replace(
            self, _pinned=self._read_version(max(eligible))
        )
        version_paths = [
            [self._versions.uri(number)]
            for number in sorted(commit_times)
            if number < max(eligible)
        ]
        unused = [*version_paths, *oldest_retained._unused_paths()]
        return ["/".join(path) for path in unused if not files.remove_own(*path)]

    @property
    def _versions(self) -> CommitLog:
        return CommitLog(f"{self.folder}/versions")

    def _path(self, *names: str) -> str:
        return "/".join([self.folder, "writes", *names])

    def _version(self) -> _Snapshot:
        return self._pinned or self._read_version(
            max(self._versions.times(), default=0)
        )

    def _existing(self) -> _Snapshot:
        if not (version := self._version()).number:
            raise FileNotFoundError(f"There is no table at {self.folder}")
        return version

    def _read_version(self, number: int) -> _Snapshot:
        if not number:
            return _Snapshot(0, StructType(), {}, {}, 0, 0, 0)
        metadata = self._versions.read(number)
        for name in ("segments", "staged"):
            metadata[name] = {
                int(chunk): value for chunk, value in metadata[name].items()
            }
        return _Snapshot(
            **metadata | {"schema": StructType.fromJson(metadata["schema"])}
        )

    def _publish(self, version: _Snapshot) -> None:
        def require_latest_version(number: int) -> None:
            if max(self._versions.times(), default=0) != number:
                raise ConcurrentWriteError(f"Another writer has changed {self.folder}")

        # An expired version number could be reused, and readers would never see that commit.
        require_latest_version(version.number - 1)
        metadata = version._asdict() | {"schema": version.schema.jsonValue()}
        self._versions.publish(version.number, metadata)
        require_latest_version(version.number)

    def _parts_of_keys(self, keys: DataFrame) -> DataFrame:
        distinct_keys = keys.select(*self.key).distinct()
        return checkpoint_and_coalesce(
            self.parts().join(distinct_keys, distinct_keys.columns, "left_semi")
        )

    def _files_of(self, parts: DataFrame) -> list[Row]:
        key_bytes = F.octet_length(F.concat_ws(",", *self.key, *_INTERNAL_COLUMNS))
        per_file = parts.groupBy("write_id", "file", "file_rows")
        totals = F.sum("rows").alias("rows"), F.sum(key_bytes).alias("key_bytes")
        chunk_range = F.min("chunk").alias("first_chunk"), F.max("chunk").alias(
            "last_chunk"
        )
        return per_file.agg(*totals, *chunk_range).collect()

    def _write_rows(
        self, rows: DataFrame, file_count: int | None = None
    ) -> _WriteResult:
        """Write rows to a new, uncommitted folder. No partition is split across files."""
        base = self._version()
        if not base.number:
            self._require_vacant()
        schema = _merge_schemas(base.schema, rows.schema.toNullable())
        folder = files.generate_unique_name(self._path(), f"{base.number + 1:010}-")
        write_id = folder.rpartition("/")[2]
        partition_cols = ["chunk", *self.key]
        sorted_rows = (
            rows.select("*", self.chunk(), F.lit(write_id).alias("write_id"))
            .repartitionByRange(*filter(None, [file_count]), *partition_cols)
            .sortWithinPartitions(*partition_cols, *filter(None, [self.time]))
        )
        staged_micros = F.unix_micros(
            "staged_at" if "staged_at" in rows.columns else F.lit(None)
        )
        _, metrics = save_with_metrics(
            sorted_rows,
            lambda rows: rows.write.option("maxRecordsPerFile", 0).parquet(
                f"{folder}/rows"
            ),
            rows=F.count("*"),
            chunks=F.collect_set("chunk"),
            staged=F.max(staged_micros),
        )
        return _WriteResult(
            write_id, schema, metrics["rows"], set(metrics["chunks"]), metrics["staged"]
        )

    def _require_vacant(self) -> None:
        unexpected_dirs = set(files.list_subfolders(self.folder)) - {
            "versions",
            "writes",
        }
        if unexpected_dirs or not all(
            map(_parse_write_version, files.list_subfolders(self._path()))
        ):
            raise FileExistsError(f"{self.folder} holds other data than a store")

    def _saved(self, write: _WriteResult) -> DataFrame:
        reader = self.spark.read.schema(_with_internal_columns(write.schema))
        return coalesce_if_small(
            reader.parquet(self._path(write.write_id, "rows")), write.rows
        )

    def _parts_in(self, write: _WriteResult) -> DataFrame:
        """Build the manifest rows for a write, reading back only the required columns."""
        time = F.col(self.time) if self.time else F.lit(None).cast("timestamp")
        close = (
            finite_or_null("close")
            if "close" in write.schema.names
            else F.lit(None).cast("double")
        )
        return (
            self._saved(write)
            .groupBy(
                *self.key,
                *_INTERNAL_COLUMNS,
                F.col("_metadata.file_name").alias("file"),
            )
            .agg(
                F.count("*").alias("rows"),
                F.min(time).alias("first_time"),
                F.max(time).alias("last_time"),
                last_known(close, time).alias("last_close"),
            )
            .withColumn("file_rows", F.sum("rows").over(Window.partitionBy("file")))
        )

    def _commit(
        self,
        write: _WriteResult,
        emptied: _EmptiedPartitions,
        dead_rows: int | None = None,
    ) -> _Snapshot:
        """Write the manifest segments of the affected chunks and publish a new version."""
        base = self._version()
        affected_chunks = write.chunks.union(emptied.chunks)
        parts = self._parts_in(write)
        partition_cols = [*self.key, "chunk"]
        is_replaced = F.lit(False)
        is_existing = F.coalesce(F.col("write_id") != write.write_id, F.lit(False))
        if emptied.rows:
            parts = parts.unionByName(
                emptied.parts.select(*partition_cols), allowMissingColumns=True
            )
        if affected_chunks & base.segments.keys():
            parts = parts.unionByName(self.parts(affected_chunks))
            is_replaced = is_existing & F.bool_or(~is_existing).over(
                Window.partitionBy(*partition_cols)
            )

        is_live = ~F.col("is_replaced") & F.col("rows").isNotNull()
        segment = F.concat_ws("/", F.lit(write.write_id), "chunk")

        def write_manifest(rows: DataFrame) -> None:
            live_parts = (
                rows.filter(is_live).withColumn("segment", segment).drop("is_replaced")
            )
            live_parts.write.parquet(self._path(write.write_id, "parts"))

        _, metrics = save_with_metrics(
            parts.withColumn("is_replaced", is_replaced),
            write_manifest,
            replaced=F.zeroifnull(F.sum(F.when(F.col("is_replaced"), F.col("rows")))),
            more_parts=F.count_if(is_live & ~is_existing) - F.count_if("is_replaced"),
            chunks=F.collect_set(F.when(is_live, F.col("chunk"))),
        )
        unchanged = {
            chunk: write_id
            for chunk, write_id in base.segments.items()
            if chunk not in affected_chunks
        }
        segments = unchanged | dict.fromkeys(metrics["chunks"], write.write_id)
        staged = {
            chunk: max_staged
            for chunk, max_staged in base.staged.items()
            if chunk in segments
        }
        for chunk in write.chunks if write.staged is not None else ():
            staged[chunk] = max(staged.get(chunk, write.staged), write.staged)
        version = _Snapshot(
            base.number + 1,
            write.schema,
            segments,
            staged,
            base.parts + metrics["more_parts"],
            base.live_rows + write.rows - metrics["replaced"],
            base.dead_rows + metrics["replaced"] if dead_rows is None else dead_rows,
        )
        self._publish(version)
        return version

    def _tidy(self, version: _Snapshot) -> None:
        """Compact the table if dead rows outnumber live rows.

        At most one dead row per three live rows remains, so compaction is not soon triggered again.
        """
        if version.dead_rows > version.live_rows:
            # The write is already committed. On a conflict, the other writer compacts instead.
            with suppress(ConcurrentWriteError):
                dataclasses.replace(self, _pinned=version)._rewrite(dead_share=0.25)
                self.expire()

    def _rewrite(
        self, dead_share: float, step_rows: int = MAX_ROWS_PER_STEP
    ) -> list[Row]:
        """Rewrite the live partitions of files that need compaction, and return those files."""
        base = self._version()
        in_use = self._files_of(self.parts())
        to_rewrite = {
            row
            for row in in_use
            if row.file_rows - row.rows > dead_share * row.file_rows
        }
        small_files = {row for row in in_use if 10 * row.file_rows < MAX_ROWS_PER_FILE}
        if len({row.write_id for row in small_files}) + bool(to_rewrite) > SMALL_WRITES:
            to_rewrite |= small_files
        store, dead_rows = self, _count_dead_rows(in_use)
        for batch in _steps(to_rewrite, step_rows):
            dead_rows -= _count_dead_rows(batch)
            store = dataclasses.replace(
                store, _pinned=store._move_out(batch, dead_rows)
            )
        if not to_rewrite and dead_rows != base.dead_rows:
            self._publish(base._replace(number=base.number + 1, dead_rows=dead_rows))
        return sorted(to_rewrite)

    def _move_out(self, batch: list[Row], dead_rows: int) -> _Snapshot:
        """Rewrite the live partitions of a batch of files and commit the remaining ``dead_rows``."""
        first = min(row.first_chunk for row in batch)
        last = max(row.last_chunk for row in batch)
        file_ids = ", ".join(f"'{row.write_id}/{row.file}'" for row in batch)
        parts = self.parts(self.chunks(first, last))
        rows = self.read(parts.filter(f"concat(write_id, '/', file) IN ({file_ids})"))
        file_count = math.ceil(sum(row.rows for row in batch) / MAX_ROWS_PER_FILE)
        write = self._write_rows(rows, file_count)._replace(staged=None)
        return self._commit(write, _EmptiedPartitions(), dead_rows)

    def _unused_paths(self) -> Iterator[list[str]]:
        """Yield the paths from writes up to this version that it does not reference.

        Each path is a list of the write's folder followed by any path components below it.
        """
        version, in_use = self._version(), {}
        for row in self._files_of(self.parts()):
            in_use.setdefault(row.write_id, set()).add(row.file)
        manifest_write_ids = set(version.segments.values())
        for write_id in files.list_subfolders(self._path()):
            folder = self._path(write_id)
            if not 0 < _parse_write_version(write_id) <= version.number:
                continue
            if write_id not in in_use and write_id not in manifest_write_ids:
                yield [folder]
                continue
            is_used = {
                "rows": write_id in in_use,
                "parts": write_id in manifest_write_ids,
            }
            subfolders = is_used.keys() & files.list_subfolders(folder)
            yield from ([folder, name] for name in subfolders if not is_used[name])
            for entry in files.entries(f"{folder}/rows") if write_id in in_use else ():
                # Hadoop stores a local file's checksums in a sidecar file, ``.<name>.crc``.
                name = entry.base_name.removeprefix(".").removesuffix(".crc")
                if name.endswith(".parquet") and name not in in_use[write_id]:
                    yield [folder, "rows", entry.base_name]


def _summarize_emptied_partitions(emptied: DataFrame | None) -> _EmptiedPartitions:
    if emptied is None:
        return _EmptiedPartitions()
    aggregates = {"rows": F.zeroifnull(F.sum("rows")), "chunks": F.collect_set("chunk")}
    return _EmptiedPartitions(
        emptied, **save_with_metrics(emptied, discard, **aggregates)[1]
    )


def _count_dead_rows(in_use: Collection[Row]) -> int:
    return sum(row.file_rows - row.rows for row in in_use)


def _steps(file_stats: Collection[Row], step_rows: int) -> Iterator[list[Row]]:
    """Yield batches of files in time order.

    A batch ends once it reaches ``step_rows`` live rows or ``MAX_FILES_PER_STEP`` files.
    """
    batch, row_count = [], 0
    for row in sorted(file_stats, key=lambda row: (row.first_chunk, row)):
        batch.append(row)
        row_count += row.rows
        if row_count >= step_rows or len(batch) == MAX_FILES_PER_STEP:
            yield batch
            batch, row_count = [], 0
    if batch:
        yield batch


def _parse_write_version(write_id: str) -> int:
    """Return a write's target version number, or 0 if the folder name is not a write ID."""
    number, separator, _ = write_id.partition("-")
    return int(number) if separator and number.isdecimal() else 0


def _with_internal_columns(schema: StructType) -> StructType:
    return StructType(list(schema)).add("chunk", "long").add("write_id", "string")


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    for field in incoming:
        if (
            field.name in existing.names
            and field.dataType != existing[field.name].dataType
        ):
            raise TypeError(
                f"{field.name} is stored as {existing[field.name].dataType}"
            )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in existing.names)]
    )
