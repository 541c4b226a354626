"""Spark session utilities: shared scratch storage, checkpointing and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import Any, TypeVar
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# A single task can aggregate or sort this many narrow rows faster than Spark can set up a shuffle.
FEW_ROWS = 100_000
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
_JIT_METHOD_LIMIT_BYTES = 8_000

_verified_folders: set[str] = set()
_Result = TypeVar("_Result")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the URI of this application's folder under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="candleflow-")
        )
    require_shared_storage(spark, context.getCheckpointDir())
    return context.getCheckpointDir()


def require_shared_storage(spark: SparkSession, folder: str) -> None:
    """Raise ``ValueError`` on a cluster if ``folder`` would resolve to each node's local disk.

    A ``file:`` URI may be a network mount, so it is checked with a one-time test write.
    """
    if spark.sparkContext.master.startswith("local") or folder in _verified_folders:
        return
    scheme = urlparse(folder).scheme
    if not scheme or (scheme == "file" and not _is_shared_mount(spark, folder)):
        raise ValueError(f"On a cluster, give {folder} as a full URI of shared storage")
    _verified_folders.add(folder)


def _is_shared_mount(spark: SparkSession, folder: str) -> bool:
    """Return whether files that executors write to ``folder`` are visible to the driver."""
    path = Path(urlparse(folder).path)
    num_tasks = spark.sparkContext.defaultParallelism
    path.mkdir(parents=True, exist_ok=True)
    with tempfile.TemporaryDirectory(prefix="_probe-", dir=path) as probe_dir:
        Path(probe_dir).chmod(path.stat().st_mode)
        spark.range(num_tasks, numPartitions=num_tasks).write.csv(
            f"file:{probe_dir}/ids"
        )
        return len(list(Path(probe_dir, "ids").glob("part-*"))) == num_tasks


def new_work_folder(spark: SparkSession, name: str) -> str:
    """URI of a new, unused folder on shared storage."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and keep them on shared storage, where they outlive any executor."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(
    rows: DataFrame, name: str, parent: str | None = None, varied: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table and read it back.

    Prefer this to :func:`checkpoint` for large data that is read selectively. Upstream shuffle
    files are no longer needed after the write, so they are cleaned up immediately. Dictionary
    encoding is disabled for the high-cardinality columns listed in ``varied``.
    """
    folder = f"{parent}/{name}" if parent else new_work_folder(rows.sparkSession, name)
    options = {f"parquet.enable.dictionary#{column}": False for column in varied}
    with default_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, True):
        rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def save_with_metrics(
    rows: DataFrame, save_fn: Callable[[DataFrame], _Result], /, **metrics: Column
) -> tuple[_Result, dict[str, Any]]:
    """Call ``save_fn`` on ``rows`` and return its result along with the observed metrics.

    This avoids a separate job for each count or emptiness check. ``save_fn`` must consume all rows
    unchanged: an additional sort or shuffle could cause some to be counted twice.
    """
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return save_fn(rows.observe(observation, *metric_columns)), observation.get


def coalesce_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Coalesce to one partition to avoid shuffles if ``count``, a row upper bound, is small."""
    return rows.coalesce(1) if count <= FEW_ROWS else rows


def checkpoint_and_coalesce(rows: DataFrame) -> DataFrame:
    """Checkpoint and count a metadata DataFrame, then apply :func:`coalesce_if_small`.

    Small results are checkpointed as a single partition. ``coalesce`` alone is not enough: Spark
    pushes semi and anti joins below it, so the single task would set up the join, and be charged
    for its memory, once per input partition.
    """
    checkpointed_df, metrics = save_with_metrics(rows, checkpoint, count=F.count("*"))
    if metrics["count"] <= FEW_ROWS and checkpointed_df.rdd.getNumPartitions() > 1:
        checkpointed_df = checkpoint(checkpointed_df.coalesce(1))
    return coalesce_if_small(checkpointed_df, metrics["count"])


def discard(rows: DataFrame) -> None:
    """Write ``rows`` to the no-op sink, for side effects or for :func:`save_with_metrics`."""
    rows.write.format("noop").mode("append").save()


@contextmanager
def default_setting(
    spark: SparkSession, name: str, value: str | int | bool
) -> Iterator[None]:
    """Temporarily set a Spark config option unless it is already set on the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def split_wide_codegen(spark: SparkSession) -> AbstractContextManager:
    """Limit generated method size so that code for very wide schemas is still JIT-compiled."""
    return default_setting(
        spark, "spark.sql.codegen.hugeMethodLimit", _JIT_METHOD_LIMIT_BYTES
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession) -> int:
    """Return the parallelism for work whose cost shuffle size does not reflect, such as file I/O.

    In local mode, running more tasks than cores would only add overhead.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if _is_local(spark) else max(cores, get_shuffle_partitions(spark))
