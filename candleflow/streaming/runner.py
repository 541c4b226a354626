"""Helpers for running streaming queries: checkpoints, triggers and idempotent batch writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candleflow.sources import files
from candleflow.sources.tables import empty_table
from candleflow.sources.versions import retried


@dataclass(frozen=True)
class Schedule:
    """A stream's ``progress_folder`` on shared storage, and its trigger.

    With an interval such as ``"1 minute"`` in ``every``, the stream keeps running. Without, it
    works off what has arrived and stops; starting it again continues from there.
    """

    progress_folder: str
    every: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer`` with this checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.progress_folder)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_fn`` on each micro-batch. It must be idempotent, as batches can be replayed.

        A batch is also retried on a commit conflict, so a concurrent repair or compaction does not
        fail the stream.
        """

        def process_with_retry(batch_df: DataFrame, batch_id: int) -> None:
            retried(lambda: batch_fn(batch_df, batch_id))

        return self.start(
            stream_df.writeStream.outputMode(mode).foreachBatch(process_with_retry)
        )

    def append_to(self, stream_df: DataFrame, folder: str) -> StreamingQuery:
        """Append each row exactly once to a Parquet table."""
        return self.start(
            stream_df.writeStream.format("parquet").option("path", folder)
        )


def append_batch(rows: DataFrame, folder: str, batch_id: int, **piece: int) -> None:
    """Write a micro-batch to its own partition, which is overwritten if the batch is replayed.

    To split a batch into sub-partitions, pass extra partition columns, such as ``wave=2``.
    """
    partition_spec = {"batch_id": batch_id, **piece}
    (
        rows.withColumns({name: F.lit(value) for name, value in partition_spec.items()})
        .write.partitionBy(*partition_spec)
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(folder)
    )


def get_batch_folder(folder: str, batch_id: int, **piece: int) -> str:
    """Return the path where :func:`append_batch` writes a micro-batch or sub-partition."""
    partition_spec = {"batch_id": batch_id, **piece}
    return "/".join(
        [folder, *(f"{name}={value}" for name, value in partition_spec.items())]
    )


def has_batch(folder: str, batch_id: int, **piece: int) -> bool:
    """Return whether ``folder`` has any rows for the given micro-batch or sub-partition."""
    return bool(files.entries(get_batch_folder(folder, batch_id, **piece)))


def get_last_batch_id(folder: str) -> int | None:
    """Return the ID of the latest micro-batch that wrote rows to ``folder``, if any."""
    parsed_names = (name.partition("=") for name in files.list_subfolders(folder))
    return max(
        (int(value) for column, _, value in parsed_names if column == "batch_id"),
        default=None,
    )


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all rows appended to ``folder``, or return an empty DataFrame if there are none."""
    empty_df = empty_table(spark, schema)
    if get_last_batch_id(folder) is None:
        return empty_df
    return spark.read.schema(schema).parquet(folder).select(*empty_df.columns)
