"""Track archives rejected during ingestion and which of them are still pending a retry.

    batch_id=<n>/wave=<m>/    archives a micro-batch rejected, or ingested after a prior rejection
    _open/<n>.json            pointer to a summary of the unresolved rejects before batch n

An archive often lands before its sidecar, so the table grows with almost every batch. Each batch
reads only the latest summary and the status rows written since, regardless of the stream's age.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.schema import FILE
from candleflow.sources import files
from candleflow.sources.tables import empty_table
from candleflow.sources.versions import CommitLog
from candleflow.streaming.runner import get_batch_folder, has_batch, get_last_batch_id

# Reason value that marks an archive's earlier rejection as resolved.
CLEARED = "cleared"
# Number of batches between summaries of the unresolved rejects.
SUMMARY_EVERY = 32

_SCHEMA = "market STRING, file_name STRING, reason STRING, batch_id BIGINT"


@dataclass(frozen=True)
class RejectsTable:
    """Table of archive rejection statuses stored in ``folder``."""

    spark: SparkSession
    folder: str

    def open(self) -> DataFrame:
        """Return rejected archives that have not been ingested since, with the latest ``reason``."""
        return self._open_after(get_last_batch_id(self.folder) or 0).drop("batch_id")

    def waiting_for(self, batch_id: int) -> DataFrame:
        """Return the archives that a batch must revalidate if it has log entries for them.

        This includes archives recorded by an interrupted attempt at the same batch, so that a
        replay processes the same archives and leaves no stale status rows.
        """
        is_current_batch = F.col("batch_id") == batch_id
        return (
            self._verdicts(batch_id)
            .filter((F.col("reason") != CLEARED) | is_current_batch)
            .select(*FILE)
        )

    def _open_after(self, batch_id: int) -> DataFrame:
        return self._verdicts(batch_id).filter(F.col("reason") != CLEARED)

    def _verdicts(self, upto: int) -> DataFrame:
        """Return each archive's latest status as of batch ``upto``.

        Archives cleared before the most recent summary are omitted.
        """
        summary_batch_id = upto - upto % SUMMARY_EVERY
        written_batch_ids = (
            batch_id
            for batch_id in range(summary_batch_id, upto + 1)
            if has_batch(self.folder, batch_id)
        )
        status_df = empty_table(self.spark, _SCHEMA)
        if batch_folders := [
            get_batch_folder(self.folder, batch_id) for batch_id in written_batch_ids
        ]:
            reader = self.spark.read.schema(_SCHEMA).option("basePath", self.folder)
            with files.batched_discovery(self.spark):
                status_df = reader.parquet(*batch_folders).select(*status_df.columns)
        if summary_batch_id:
            status_df = status_df.unionByName(self._summary(summary_batch_id))
        return status_df.groupBy(*FILE).agg(
            F.max_by("reason", "batch_id").alias("reason"),
            F.max("batch_id").alias("batch_id"),
        )

    def _summary(self, batch_id: int) -> DataFrame:
        """Return the rejects that were unresolved at the start of a batch.

        The result is persisted on first use, which is safe because earlier batches are immutable.
        """
        commit_log = CommitLog(f"{self.folder}/_open")
        if not files.get_file_info(commit_log.uri(batch_id)):
            summary_path = files.generate_unique_name(commit_log.folder)
            self._open_after(batch_id - 1).write.parquet(summary_path)
            commit_log.publish(batch_id, {"rejects": summary_path.rpartition("/")[2]})
        summary_name = commit_log.read(batch_id)["rejects"]
        return self.spark.read.schema(_SCHEMA).parquet(
            f"{commit_log.folder}/{summary_name}"
        )
