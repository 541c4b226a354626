"""Merge recomputed hourly bars into stored history by replacing each series' tail.

A batch consists of the rows that share a series key and ``staged_at``. It deletes all rows of older
batches from its first hour onwards, including those after its last hour. Stored rows retain their
batch's ``staged_at`` (null sorts oldest), so merges are idempotent, order-independent and can be
applied incrementally.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.functions import clock
from candleflow.functions.barriers import DEFAULT_HORIZON
from candleflow.functions.bars import flat_bar
from candleflow.functions.numbers import finite_or_null
from candleflow.operators.backfill import restart_day
from candleflow.operators.minutes import SKEWED_DAY_LINES, deduplicate_minutes_by_day
from candleflow.operators.skew import join_lookup
from candleflow.operators.timeline import MINUTES, last_known
from candleflow.runtime import checkpoint, save_with_metrics
from candleflow.schema import BAR_KEY, HOURLY_VALUE_COLUMNS, SERIES_KEY, TIME_COLUMN

_MIN_VERSION = -(2**63)


def batch_version() -> Column:
    """Return the version used to order batches: ``staged_at`` in microseconds."""
    return F.coalesce(F.unix_micros("staged_at"), F.lit(_MIN_VERSION))


def _with_merge_flags(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Union both inputs, adding ``is_incoming`` and ``is_cut`` (deleted by a newer batch)."""
    combined = (
        history.withColumn("is_incoming", F.lit(False))
        .unionByName(
            batches.withColumn("is_incoming", F.lit(True)), allowMissingColumns=True
        )
        .withColumn("version", batch_version())
    )
    batch_key = [*SERIES_KEY, "version"]
    batch_starts = (
        combined.filter(F.col("staged_at").isNotNull())
        .groupBy(*batch_key)
        .agg(F.min(TIME_COLUMN).alias("first_hour"))
    )
    # A version's cutoff is the earliest first hour across all newer batches.
    newest_first = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("version"))
    cutoffs = batch_starts.select(
        *SERIES_KEY,
        F.min("first_hour").over(newest_first).alias("cutoff"),
        F.lead("version", 1, _MIN_VERSION).over(newest_first).alias("version"),
    )
    return (
        join_lookup(combined, cutoffs, batch_key, "left", spread_by=[TIME_COLUMN])
        .withColumn(
            "is_cut", F.coalesce(F.col(TIME_COLUMN) >= F.col("cutoff"), F.lit(False))
        )
        .drop("version", "cutoff")
    )


def replace_tail(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Merge all batches into the history. Columns missing from either side are filled with null."""
    if "staged_at" in history.columns:
        row_key = [*BAR_KEY, "staged_at"]
        duplicate_keys = history.select(*row_key).join(
            batches.select(*row_key), row_key, "left_semi"
        )
        history = join_lookup(
            history, duplicate_keys, row_key, "left_anti", spread_by=[TIME_COLUMN]
        )
    return (
        _with_merge_flags(history, batches)
        .filter(~F.col("is_cut"))
        .drop("is_incoming", "is_cut")
    )


def compute_restatements(
    history: DataFrame, batches: DataFrame, label_column: str
) -> DataFrame:
    """Return the hours that :func:`replace_tail` would add, delete, change or relabel.

    Only the replaced tails are compared; the rest of the history is never shuffled.
    """
    flagged = _with_merge_flags(history, batches)
    payload = F.struct(
        F.struct(*HOURLY_VALUE_COLUMNS).alias("bar"), F.col(label_column).alias("label")
    )
    is_incoming = F.col("is_incoming")
    is_superseded = F.col("is_cut")
    removed = flagged.filter(~is_incoming & is_superseded).select(
        *BAR_KEY, payload.alias("old")
    )
    added = flagged.filter(is_incoming & ~is_superseded)
    if "staged_at" in history.columns:
        added = added.join(history, [*BAR_KEY, "staged_at"], "left_anti")
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "deleted")
        .when(~old["bar"].eqNullSafe(new["bar"]), "changed")
        .when(~old["label"].eqNullSafe(new["label"]), "relabelled")
    )
    return (
        removed.join(
            added.select(*BAR_KEY, payload.alias("new")), list(BAR_KEY), "full"
        )
        .select(
            *BAR_KEY,
            change_type.alias("change"),
            old["bar"]["close"].alias("old_close"),
            new["bar"]["close"].alias("new_close"),
            old["label"].alias("old_label"),
            new["label"].alias("new_label"),
        )
        .filter(F.col("change").isNotNull())
    )


def get_restart_points(history: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Return the ``start`` of each stored series' next update and the last finite close before it.

    Each series is processed by a single task, so pass only recent rows or one file per series.
    """
    last_hour = F.max(TIME_COLUMN).over(Window.partitionBy(*SERIES_KEY))
    close_before_start = F.when(
        F.col(TIME_COLUMN) < F.col("start"), finite_or_null("close")
    )
    return (
        history.withColumn("start", clock.utc_midnight(restart_day(last_hour, horizon)))
        .groupBy(*SERIES_KEY, "start")
        .agg(last_known(close_before_start, TIME_COLUMN).alias("seed_close"))
    )


def get_planned_restart_points(plan: DataFrame) -> DataFrame:
    """Return a restart point on each series' first planned day, with a null ``seed_close``.

    Use this for plans that ignore where a series' stored history ends: days that were not fetched
    must not be overwritten or forward-filled from a stale close.
    """
    return plan.select(
        "market",
        F.col("dashed_symbol").alias("symbol"),
        clock.utc_midnight(F.col("restart_day")).alias("start"),
        F.lit(None).cast("double").alias("seed_close"),
    )


def build_seeded_minutes(
    bars: DataFrame,
    priority: Sequence[Column],
    restart_points: DataFrame,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Deduplicate minute bars from each series' restart point on, adding seed bars where needed.

    A batch that starts inside a gap would overwrite a complete stored hour with a partial one, or
    leave a gap. To prevent this, a flat seed bar is inserted at the restart minute using the last
    stored close, if any. Series without new bars are not seeded, because a seed alone would delete
    their tail.

    A single pass over the keys finds the series to seed and detects days skewed by duplicates.
    """
    cold_start = clock.utc_midnight(restart_day(F.lit(None).cast("timestamp"), horizon))
    batch = join_lookup(
        bars, restart_points, SERIES_KEY, "left", spread_by=[TIME_COLUMN]
    ).filter(F.col(TIME_COLUMN) >= F.coalesce("start", cold_start))
    series_stats = (
        MINUTES.index(batch)
        .groupBy(*MINUTES.partition, "start", "seed_close")
        .agg(F.min(TIME_COLUMN).alias("first_minute"), F.count("*").alias("lines"))
        .groupBy(*SERIES_KEY, "start", "seed_close")
        .agg(
            F.min("first_minute").alias("first_minute"),
            F.max("lines").alias("most_lines"),
        )
    )
    series_stats, metrics = save_with_metrics(
        series_stats, checkpoint, most_lines=F.zeroifnull(F.max("most_lines"))
    )
    needs_seed = F.col("seed_close").isNotNull() & (
        F.col("first_minute") > F.col("start")
    )
    seeds = series_stats.filter(needs_seed).select(
        *SERIES_KEY, F.col("start").alias(TIME_COLUMN), *flat_bar(F.col("seed_close"))
    )
    seeded = batch.select(*bars.columns).unionByName(seeds, allowMissingColumns=True)
    return deduplicate_minutes_by_day(
        seeded, priority, is_crowded=metrics["most_lines"] > SKEWED_DAY_LINES
    )
