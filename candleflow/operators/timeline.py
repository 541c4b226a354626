"""Window operations on long time series that never load a whole series into one task.

A :class:`Timeline` maps time to integer slots and partitions each series into blocks of slots.
Windows run per block. A block gets data from neighbouring blocks in one of two ways:

* *overlap*: the few rows near a block boundary are replicated into the blocks that read them;
* *carry*: each block is aggregated to one summary row, a window runs over only the summaries, and
  the result is joined back.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candleflow.functions import clock
from candleflow.runtime import checkpoint, get_shuffle_partitions, task_count
from candleflow.schema import SERIES_KEY, TIME_COLUMN


def first_non_null(value: Column, order: Column | str) -> Column:
    """Aggregate function: return the earliest non-null value in a group."""
    return F.min_by(value, F.nvl2(value, order, F.lit(None)))


def last_known(value: Column, order: Column | str) -> Column:
    """Aggregate function: return the latest non-null value in a group."""
    return F.max_by(value, F.nvl2(value, order, F.lit(None)))


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class RunningAggregate(NamedTuple):
    """A running aggregate that can be computed per block and then combined."""

    value: Column
    summarise: Callable[[Column, str], Column]
    running: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_last(value: Column) -> RunningAggregate:
    """Return a running aggregate that forward-fills the most recent non-null value."""
    return RunningAggregate(
        value, last_known, lambda column: F.last(column, ignorenulls=True), F.coalesce
    )


def running_last_by_row(value: Column, *others: str) -> RunningAggregate:
    """Like :func:`running_last`, but the block summary also reads the ``others`` columns.

    If those are all the columns in use, the summaries and the rows need the same input. Spark then
    scans and shuffles it once, instead of making a column-pruned copy for the summaries.
    """
    return running_last(value)._replace(
        summarise=partial(_last_value_by_row, others=others)
    )


def _last_value_by_row(value: Column, order: str, others: Sequence[str]) -> Column:
    if not others:
        return last_known(value, order)
    row = F.struct(value.alias("carried"), *others)
    return F.max_by(row, F.nvl2(value, order, F.lit(None)))["carried"]


def total(value: Column) -> RunningAggregate:
    """Return a running sum that starts at 0."""
    return RunningAggregate(
        value,
        lambda column, _: F.sum(column),
        F.sum,
        lambda block_sum, prior_sum: F.zeroifnull(block_sum) + F.zeroifnull(prior_sum),
    )


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum."""
    return RunningAggregate(value, lambda column, _: F.max(column), F.max, F.greatest)


@dataclass(frozen=True)
class Timeline:
    """Time series identified by ``keys``, with at most one row per value of the integer ``slot``.

    A block holds ``block_size`` slots. If the slot duration ``seconds`` is set, the slot can be
    derived from a bar's timestamp.
    """

    keys: tuple[str, ...]
    slot: str
    seconds: int | None = None
    block_size: int = 1_440

    @property
    def block(self) -> str:
        """Name of the block column."""
        return f"{self.slot}_block"

    @property
    def partition(self) -> list[str]:
        """Columns that identify a block, with the highest-cardinality key first for cheaper sorts."""
        return [*reversed(self.keys), self.block]

    def window(self) -> WindowSpec:
        """Return a window over the rows of one block, in time order."""
        return Window.partitionBy(*self.partition).orderBy(self.slot)

    def block_window(self) -> WindowSpec:
        """Return a window over the block summaries of one series, in time order."""
        return Window.partitionBy(*reversed(self.keys)).orderBy(self.block)

    def time(self, slot: Column | None = None) -> Column:
        """Return the start timestamp of ``slot``, which defaults to the current row's slot."""
        return clock.slot_to_timestamp(
            F.col(self.slot) if slot is None else slot, self.seconds
        )

    def block_of(self, slot: Column) -> Column:
        """Return the number of the block that contains ``slot``."""
        return F.floor(slot / self.block_size)

    def index(self, rows: DataFrame) -> DataFrame:
        """Add the slot and block columns, keeping existing ones so that their shuffle is reused."""
        if self.slot not in rows.columns:
            rows = rows.withColumn(
                self.slot, clock.timestamp_to_slot(TIME_COLUMN, self.seconds)
            )
        if self.block not in rows.columns:
            rows = rows.withColumn(self.block, self.block_of(F.col(self.slot)))
        return rows

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition by block across all tasks, for work that is expensive for its input size."""
        return rows.repartition(task_count(rows.sparkSession), *self.partition)

    def is_home(self) -> Column:
        """Return false for rows replicated by an overlap; filter on it after the windows have run."""
        return F.col(self.block) == self.block_of(F.col(self.slot))

    def is_unbroken(self, before: int = 0, after: int = 0) -> Column:
        """Return whether every slot from ``before`` slots earlier to ``after`` later has a row."""
        window = self.window()
        span = F.lead(self.slot, after).over(window) - F.lag(self.slot, before).over(
            window
        )
        return span.eqNullSafe(before + after)

    def overlap(self, rows: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        """Replicate into each block the rows up to ``before`` and ``after`` slots outside it."""
        slot = F.col(self.slot)
        target_blocks = F.sequence(
            self.block_of(slot - after), self.block_of(slot + before)
        )
        return self.index(rows).withColumn(self.block, F.explode(target_blocks))

    def overlap_rows(
        self, rows: DataFrame, before: int = 0, after: int = 0
    ) -> DataFrame:
        """Replicate into each block ``before`` earlier and ``after`` later rows, across any gaps.

        Only the first or last few rows of a block are needed by other blocks. A lag over just these
        boundary rows finds the farthest block that needs each of them.

        The input is scanned and repartitioned once. The boundary rows reuse that shuffle and are
        repartitioned the same way, so the union is still partitioned by block and its windows need
        no further shuffle.
        """
        # Spark would infer this filter for only one branch, which would prevent shuffle reuse.
        rows = self.spread(self.index(rows).filter(F.col(self.block).isNotNull()))
        result = rows
        for num_rows, order in ((after, F.asc(self.slot)), (before, F.desc(self.slot))):
            if not num_rows:
                continue
            row_number = F.row_number().over(
                Window.partitionBy(*self.partition).orderBy(order)
            )
            series_window = Window.partitionBy(*reversed(self.keys)).orderBy(order)
            farthest_block = F.coalesce(
                F.lag(self.block, num_rows).over(series_window),
                F.first(self.block).over(unbounded_frame(series_window)),
            )
            replicas = (
                rows.withColumn("edge_place", row_number)
                .filter(F.col("edge_place") <= num_rows)
                .withColumn("farthest_reader", farthest_block)
                .withColumn(
                    self.block, F.explode(F.sequence("farthest_reader", self.block))
                )
                .filter(~self.is_home())
            )
            result = result.unionByName(
                self.spread(replicas.drop("edge_place", "farthest_reader"))
            )
        return result

    def carry(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per named aggregate, computed over the series' strictly earlier rows."""
        earlier_blocks = preceding_frame(self.block_window())
        earlier_rows = preceding_frame(self.window())
        summary_aggs = []
        prefix_cols = {}
        combined_cols = {}
        for name, agg in aggregates.items():
            summary_aggs.append(agg.summarise(agg.value, self.slot).alias(name))
            prefix_cols[name] = agg.running(F.col(name)).over(earlier_blocks)
            within_block = agg.running(agg.value).over(earlier_rows)
            combined_cols[name] = agg.combine(within_block, F.col(name))
        rows = self._joinable(rows)
        block_prefixes = (
            rows.groupBy(*self.partition).agg(*summary_aggs).withColumns(prefix_cols)
        )
        return rows.join(block_prefixes, self.partition).withColumns(combined_cols)

    def compound(self, rows: DataFrame, **factors: str) -> DataFrame:
        """Add cumulative products, including the current row, of columns of positive factors."""
        log_sums = {name: total(F.log(factor)) for name, factor in factors.items()}
        with_log_sums = self.carry(checkpoint(rows), **log_sums)
        return with_log_sums.withColumns(
            {name: F.exp(name) * F.col(factor) for name, factor in factors.items()}
        )

    def runs(self, rows: DataFrame, state: Column) -> DataFrame:
        """Run-length encode ``state`` into rows of ``first_slot``, ``last_slot`` and ``state``.

        Missing slots between a series' first and last row form runs with a null state.
        """
        slot, null = F.col(self.slot), F.lit(None)
        boundaries = F.stack(F.lit(2), slot, null, state, slot + 1, state, null)
        transitions = (
            self.index(rows)
            .select(*self.keys, boundaries.alias(self.slot, "before", "after"))
            .groupBy(*self.keys, self.slot)
            .agg(F.max("before").alias("before"), F.max("after").alias("after"))
            .filter(~F.col("before").eqNullSafe(F.col("after")))
        )
        return (
            self.carry(transitions, first_slot=running_last(slot))
            .filter(F.col("first_slot").isNotNull())
            .select(
                *self.keys,
                "first_slot",
                (slot - 1).alias("last_slot"),
                F.col("before").alias("state"),
            )
        )

    def fill(
        self,
        rows: DataFrame,
        previous: Sequence[str] = (),
        upcoming: Sequence[str] = (),
        in_use: Sequence[str] = (),
    ) -> DataFrame:
        """Fill gaps so that each series has one row for every slot from its first to its last.

        Inserted rows contain nulls and have ``is_filled`` set. Every row also gets the series'
        ``first_slot`` and ``last_slot``, ``previous_<name>`` (the latest earlier non-null value)
        for the columns in ``previous``, and ``upcoming_<name>`` (the value in the next original
        row) for those in ``upcoming``. No row explodes to more than one block, and the blocks of a
        long gap are distributed across all tasks. For ``in_use``, see :func:`running_last_by_row`.
        """
        rows = self._joinable(rows)
        value_cols = [
            name
            for name in rows.columns
            if name not in (*self.partition, self.slot, TIME_COLUMN)
        ]
        slot, window = F.col(self.slot), self.window()
        block_start = F.col(self.block) * self.block_size
        block_end = F.least(block_start + self.block_size - 1, "last_slot")

        # Each row covers its slot and the gap after it; a block's first row also covers the gap before.
        span_cols = {
            "span_start": F.nvl2(
                F.lag(slot).over(window), slot, F.greatest(block_start, "first_slot")
            ),
            "span_end": F.coalesce(F.lead(slot).over(window) - 1, block_end),
        }
        source_slot = F.col("source_slot")
        output_cols = {
            name: F.expr(f"IF({self.slot} = source_slot, `{name}`, NULL)")
            for name in value_cols
        }
        for name in previous:
            output_name = f"previous_{name}"
            within_block = F.last(name, ignorenulls=True).over(preceding_frame(window))
            span_cols[output_name] = F.coalesce(within_block, output_name)
            output_cols[output_name] = F.coalesce(
                F.when(slot > source_slot, F.col(name)), output_name
            )
        for name in upcoming:
            output_name = f"upcoming_{name}"
            span_cols[output_name] = F.coalesce(F.lead(name).over(window), output_name)
            output_cols[output_name] = F.when(
                slot < source_slot, F.col(name)
            ).otherwise(F.col(output_name))

        return (
            self._calendar(rows, previous, upcoming, in_use)
            .join(rows.hint("merge"), self.partition, "left")
            .withColumns(span_cols)
            .withColumnRenamed(self.slot, "source_slot")
            .withColumn(self.slot, F.explode(F.sequence("span_start", "span_end")))
            .withColumns(
                {
                    **output_cols,
                    "is_filled": ~slot.eqNullSafe(source_slot),
                    TIME_COLUMN: self.time(),
                }
            )
            .drop("source_slot", "span_start", "span_end")
        )

    def _joinable(self, rows: DataFrame) -> DataFrame:
        """Drop null join keys. A join would filter only one side, which prevents shuffle reuse."""
        keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in self.partition)
        return self.index(rows).filter(keys_not_null)

    def _calendar(
        self,
        rows: DataFrame,
        previous: Sequence[str],
        upcoming: Sequence[str],
        in_use: Sequence[str],
    ) -> DataFrame:
        """Return one row per series and block, empty or not, with its previous and upcoming values."""
        summaries = rows.groupBy(*self.partition).agg(
            F.min(self.slot).alias("first_slot"),
            F.max(self.slot).alias("last_slot"),
            *(
                _last_value_by_row(F.col(name), self.slot, in_use).alias(name)
                for name in previous
            ),
            *(F.min_by(name, self.slot).alias(f"own_{name}") for name in upcoming),
        )
        block_window = self.block_window()
        with_neighbours = summaries.select(
            *self.keys,
            F.col(self.block).alias("own_block"),
            F.coalesce(F.lag(self.block).over(block_window) + 1, self.block).alias(
                "gap_block"
            ),
            F.min("first_slot").over(unbounded_frame(block_window)).alias("first_slot"),
            F.max("last_slot").over(unbounded_frame(block_window)).alias("last_slot"),
            *(
                F.last(name, ignorenulls=True)
                .over(preceding_frame(block_window))
                .alias(f"previous_{name}")
                for name in previous
            ),
            *(f"own_{name}" for name in upcoming),
            *(
                F.lead(f"own_{name}").over(block_window).alias(f"upcoming_{name}")
                for name in upcoming
            ),
        )
        is_empty = F.col(self.block) < F.col("own_block")
        upcoming_cols = {
            f"upcoming_{name}": F.coalesce(
                F.when(is_empty, F.col(f"own_{name}")), f"upcoming_{name}"
            )
            for name in upcoming
        }
        return (
            with_neighbours.withColumn(
                self.block, F.explode(F.sequence("gap_block", "own_block"))
            )
            .withColumns(upcoming_cols)
            .drop("gap_block", "own_block", *(f"own_{name}" for name in upcoming))
            # Match the partition count of the rows so that the join does not reshuffle them.
            .repartition(get_shuffle_partitions(rows.sparkSession), *self.partition)
        )


MINUTES = Timeline(SERIES_KEY, "minute", clock.SECONDS_PER_MINUTE)
HOURS = Timeline(SERIES_KEY, "hour", clock.SECONDS_PER_HOUR)
DAYS = Timeline(SERIES_KEY, "day_no", clock.SECONDS_PER_DAY)
MARKET_MINUTES = Timeline(("market",), "minute", clock.SECONDS_PER_MINUTE)
MARKET_HOURS = Timeline(("market",), "hour", clock.SECONDS_PER_HOUR)
MARKET_DAYS = Timeline(("market",), "day_no", clock.SECONDS_PER_DAY)
