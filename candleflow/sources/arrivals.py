"""The arrival log: an append-only log of files added to and removed from a landing folder.

    commits/<n>.json      points to the entries folder of the n-th commit
    entries/<id>/         that commit's entries, as Parquet
    summaries/<id>/       periodic snapshot of each file's latest entry, partitioned by file month

A *position* is the number of commits so far. Entries between two positions are immutable, so a
reader can resume or replay from a saved position without listing the landing folder. The acquire
stage logs the files it lands; :meth:`ArrivalLog.reconcile` detects external changes.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.runtime import checkpoint, save_with_metrics, require_shared_storage
from candleflow.schema import FILE
from candleflow.sources import files
from candleflow.sources.listing import Paginator, list_files
from candleflow.sources.tables import empty_table, filter_markets
from candleflow.sources.versions import CommitLog, retried

# A file is new only the first time it is seen. One that reappears after deletion is replaced.
NEW = "new"
REPLACED = "replaced"
GONE = "gone"
KNOWN = "known"
ENTRY_SCHEMA = (
    "market STRING, file_name STRING, event STRING, logged_at TIMESTAMP, size_bytes BIGINT, "
    "position BIGINT"
)
# Commits between snapshots of each file's latest entry, so writers need not read the whole log.
SUMMARY_EVERY = 64

_MONTH_PATTERN = r"20\d\d-(?:0[1-9]|1[0-2])"


@dataclass(frozen=True)
class ArrivalLog:
    """Log of the files in ``landing``, stored in ``folder``. Supports concurrent writers."""

    spark: SparkSession
    folder: str
    landing: str

    def __post_init__(self) -> None:
        require_shared_storage(self.spark, self.folder)

    def position(self) -> int:
        """Return the position of the latest commit."""
        return get_commit_log(self.folder).last_from()

    def entries(self, after: int = 0, upto: int | None = None) -> DataFrame:
        """Return the entries in the position range ``(after, upto]``, by default all of them."""
        upto = self.position() if upto is None else upto
        return self._read(list_entry_folders(self.folder, after, upto))

    def last_entries(
        self, upto: int | None = None, months: Collection[str] | None = None
    ) -> DataFrame:
        """Return the latest entry per file. A file exists unless its ``event`` is ``gone``.

        ``months`` (such as ``2024-01`` or ``undated``) filters by the month in the file name and
        prunes the other summary partitions.
        """
        upto = self.position() if upto is None else upto
        summary_position = upto - upto % SUMMARY_EVERY
        entries = _with_month(
            self._read(list_entry_folders(self.folder, summary_position, upto))
        )
        if summary_position:
            summary_uri = f"{self.folder}/{get_commit_log(self.folder).read(summary_position)['summary']}"
            with files.batched_discovery(self.spark):
                entries = entries.union(
                    self.spark.read.schema(entries.schema).parquet(summary_uri)
                )
        if months is not None:
            entries = entries.filter(F.col("month").isin(*months))
        return _get_latest_entry_per_file(entries.drop("month"))

    def record(self, arrivals_df: DataFrame) -> None:
        """Log files with their ``landed_at`` and ``size_bytes``, skipping unchanged ones.

        Files are compared only with log entries for the same months, not with the full history.
        """
        months = None
        if self.position():
            with_month_df = _with_month(arrivals_df)
            arrivals_df, metrics = save_with_metrics(
                with_month_df, checkpoint, months=F.collect_set("month")
            )
            months = metrics["months"]
        self._append(
            lambda latest_df: _detect_file_changes(latest_df, arrivals_df, "right"),
            months,
        )

    def reconcile(
        self, markets: Sequence[str] | None = None, pages: Paginator | None = None
    ) -> DataFrame:
        """List the markets' landing folders and append entries to bring the log in sync.

        Returns every listed or logged file with its ``state``: ``new``, ``known``, ``gone``, or
        ``replaced`` if it landed after ``logged_at`` or its size changed. Changes are committed
        atomically, and nothing is committed if there are none. No landed file is opened.
        """

        def detect_changes(last: DataFrame) -> DataFrame:
            # List after reading the log, so a file just logged by another writer isn't marked gone.
            listing = list_files(self.spark, self.landing, "*", markets, pages)
            return checkpoint(
                _detect_file_changes(filter_markets(last, markets), listing, "full")
            )

        return self._append(detect_changes).select(
            *FILE, "state", "logged_at", "landed_at", "size_bytes"
        )

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, ENTRY_SCHEMA)
        with files.batched_discovery(self.spark):
            return self.spark.read.schema(ENTRY_SCHEMA).parquet(*folders)

    def _append(
        self,
        detect_changes: Callable[[DataFrame], DataFrame],
        months: Collection[str] | None = None,
    ) -> DataFrame:
        """Commit the changes from ``detect_changes``, recomputing them on a commit conflict."""

        def try_append() -> DataFrame:
            base_position = self.position()
            states_df = detect_changes(self.last_entries(base_position, months))
            self._commit(states_df, base_position)
            return states_df

        return retried(try_append)

    def _commit(self, states_df: DataFrame, base_position: int) -> None:
        changes_df = states_df.filter("is_news").select(
            *FILE,
            F.col("state").alias("event"),
            F.coalesce("landed_at", "logged_at").alias("logged_at"),
            "size_bytes",
            F.lit(base_position + 1).cast("bigint").alias("position"),
        )
        uris = {"entries": files.generate_unique_name(f"{self.folder}/entries")}
        _, metrics = save_with_metrics(
            changes_df, lambda df: df.write.parquet(uris["entries"]), n=F.count("*")
        )
        if not metrics["n"]:
            files.remove_own(uris["entries"])
            return
        if (base_position + 1) % SUMMARY_EVERY == 0:
            uris["summary"] = files.generate_unique_name(f"{self.folder}/summaries")
            combined_df = self.last_entries(base_position).unionByName(
                self._read([uris["entries"]])
            )
            summary_df = _with_month(_get_latest_entry_per_file(combined_df)).hint(
                "rebalance", "month"
            )
            summary_df.write.partitionBy("month").parquet(uris["summary"])
        relative_paths = {
            kind: uri.removeprefix(f"{self.folder}/") for kind, uri in uris.items()
        }
        get_commit_log(self.folder).publish(base_position + 1, relative_paths)


def get_commit_log(folder: str) -> CommitLog:
    """Return the commit log of the arrival log in ``folder``."""
    return CommitLog(f"{folder}/commits")


def list_entry_folders(folder: str, after: int, upto: int) -> list[str]:
    """Return the entry folders for the commits in the position range ``(after, upto]``."""
    commits = map(get_commit_log(folder).read, range(after + 1, upto + 1))
    return [f"{folder}/{commit['entries']}" for commit in commits]


def _with_month(df: DataFrame) -> DataFrame:
    month = F.regexp_substr("file_name", F.lit(_MONTH_PATTERN))
    return df.withColumn("month", F.coalesce(month, F.lit("undated")))


def _get_latest_entry_per_file(entries: DataFrame) -> DataFrame:
    value_columns = [name for name in entries.columns if name not in FILE]
    latest_entry = F.max_by(F.struct(*value_columns), "position").alias("last")
    return entries.groupBy(*FILE).agg(latest_entry).select(*FILE, "last.*")


def _detect_file_changes(last: DataFrame, listing: DataFrame, how: str) -> DataFrame:
    """Return each file's ``state`` and an ``is_news`` flag for changes that need logging."""
    logged_df = last.withColumnRenamed("size_bytes", "logged_bytes")
    was_deleted = F.col("event").eqNullSafe(GONE)
    return (
        logged_df.join(
            listing.select(*FILE, "landed_at", "size_bytes"), list(FILE), how
        )
        .withColumn("state", _classify_file_state(was_deleted))
        .withColumn(
            "is_news", F.col("state") != F.when(was_deleted, GONE).otherwise(KNOWN)
        )
    )


def _classify_file_state(was_deleted: Column) -> Column:
    is_newer = F.col("landed_at") > F.col("logged_at")
    return (
        F.when(F.col("landed_at").isNull(), GONE)
        .when(F.col("event").isNull(), NEW)
        .when(
            was_deleted | is_newer | (F.col("size_bytes") != F.col("logged_bytes")),
            REPLACED,
        )
        .otherwise(KNOWN)
    )
