"""Working directory layout for a single run."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from candleflow.runtime import require_shared_storage, new_work_folder
from candleflow.sources import files
from candleflow.sources.arrivals import ArrivalLog
from candleflow.sources.audit import AuditLog
from candleflow.sources.staging import StagingArea


@dataclass(frozen=True)
class Workspace:
    """Working directory for a run, on storage shared by all executors.

    To resume an interrupted run, rerun it with the same workspace. A new run needs a new workspace.
    """

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        require_shared_storage(self.spark, self.root)

    @classmethod
    def create(cls, spark: SparkSession, name: str) -> "Workspace":
        """Create a workspace in the session's shared folder."""
        return cls(spark, new_work_folder(spark, name))

    def path(self, name: str) -> str:
        """Return the path of a folder inside the workspace."""
        return f"{self.root}/{name}"

    def pinned(
        self, name: str, markets: Sequence[str] | None, df: DataFrame
    ) -> DataFrame:
        """Save ``df`` once per name and markets, and return that snapshot even after a restart."""
        name = "-".join([name, *sorted(markets or ())])
        marker_path = self.path(f"{name}/_current.txt")
        if not files.read_marker(marker_path):
            attempt_id = uuid.uuid4().hex
            df.write.parquet(self.path(f"{name}/{attempt_id}"))
            files.write_bytes(marker_path, attempt_id.encode())
        snapshot_path = self.path(f"{name}/{files.read_marker(marker_path)}")
        return self.spark.read.schema(df.schema).parquet(snapshot_path)

    @property
    def landing(self) -> str:
        """Landing folder for archives and their checksum sidecars, with a subfolder per market."""
        return self.path("landing")

    @property
    def arrivals(self) -> ArrivalLog:
        """Log of files added to and removed from the landing folder."""
        return ArrivalLog(self.spark, self.path("arrivals"), self.landing)

    @property
    def held(self) -> str:
        """Quarantine folder for downloaded archives that never passed checksum verification."""
        return self.path("held")

    @property
    def staging(self) -> StagingArea:
        """Staging area for completed hourly batches."""
        return StagingArea(self.spark, self.path("staging"))

    @property
    def audit(self) -> AuditLog:
        """Audit log for rejected records and run reports."""
        return AuditLog(self.spark, self.path("audit"))
