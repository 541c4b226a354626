"""Append-only audit tables for rejected records and other job diagnostics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.sources import files


@dataclass(frozen=True)
class AuditLog:
    """A folder with one Parquet table per entry type."""

    spark: SparkSession
    folder: str

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, adding a ``logged_at`` timestamp."""
        timestamped_df = df.withColumn("logged_at", F.current_timestamp())
        timestamped_df.write.mode("append").parquet(f"{self.folder}/{table}")

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return table in files.list_subfolders(self.folder)

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table."""
        return self.spark.read.parquet(f"{self.folder}/{table}")
