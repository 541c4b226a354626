"""Skew-resistant joins and rankings, for data in which one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.operators.timeline import preceding_frame, unbounded_frame
from candleflow.runtime import checkpoint, save_with_metrics

# Maximum size of a broadcast lookup table, measured with its rows cast to strings.
BROADCAST_THRESHOLD_BYTES = 32 << 20
# Larger lookups use a salted join: one salt per this many rows of a key, for the hottest keys only.
ROWS_PER_SALT = 1_000_000
MAX_SALTED_KEYS = 10_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join a large table to a lookup table with one row per key, such as a cutoff per series.

    The lookup is broadcast if its measured size fits in ``broadcast_bytes``. Otherwise both sides
    are shuffled, and hot keys are salted in proportion to their row count by hashing the
    ``spread_by`` columns of ``df``. Any other key holds less than 1/``MAX_SALTED_KEYS`` of the rows.
    """
    keys = list(keys)
    size_bytes = F.zeroifnull(F.sum(F.octet_length(F.struct("*").cast("string"))))
    lookup, metrics = save_with_metrics(lookup, checkpoint, size=size_bytes)
    if metrics["size"] <= broadcast_bytes:
        return df.join(F.broadcast(lookup), keys, how)

    hot_keys = df.groupBy(*keys).count().orderBy(F.desc("count")).limit(MAX_SALTED_KEYS)
    salt_counts = F.broadcast(
        checkpoint(
            hot_keys.select(
                *keys, F.ceil(F.col("count") / rows_per_salt).alias("salts")
            )
        )
    )
    num_salts = F.coalesce("salts", F.lit(1))
    left = df.join(salt_counts, keys, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    right = lookup.join(salt_counts, keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        left.drop("salts").join(right.drop("salts"), [*keys, "salt"], how).drop("salt")
    )


def with_group_rank(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``place``, the 1-based rank by ascending ``order_by`` within a group, and ``group_size``.

    Rows are range-partitioned, so a large group spans many partitions, and each partition's row
    numbers are offset by the counts of the preceding ones. ``order_by`` must be unique per group.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "part", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_by).orderBy("part")
    offsets = (
        partitioned.groupBy(*group_by, "part")
        .count()
        .select(
            *group_by,
            "part",
            F.zeroifnull(F.sum("count").over(preceding_frame(group_window))).alias(
                "place"
            ),
            F.sum("count").over(unbounded_frame(group_window)).alias("group_size"),
        )
    )
    partition_window = Window.partitionBy(*group_by, "part").orderBy(*order_by)
    return (
        partitioned.join(offsets, [*group_by, "part"])
        .withColumn("place", F.col("place") + F.row_number().over(partition_window))
        .drop("part")
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank in ``place``.

    Spark also applies the limit map-side, so a whole group is never shuffled to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
