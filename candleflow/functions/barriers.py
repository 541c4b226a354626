"""Take-profit and stop-loss barriers: the parameter grid, label names and crossing rules."""

import re
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label values: which barrier a price path crosses first.
PROFIT_FIRST = 1
LOSS_FIRST = -1
SAME_BAR = 2
NEITHER = 0
OUTCOMES = {
    "profit_first": PROFIT_FIRST,
    "loss_first": LOSS_FIRST,
    "same_bar": SAME_BAR,
    "neither": NEITHER,
}

# Default barriers as fractions of the entry price. The last value in each tuple is effectively
# unreachable, which disables that side.
DEFAULT_TAKE_PROFITS = (0.02, 0.05, 0.08, 0.1, 0.12, 0.15, 0.2, 0.3, 0.5, 100)
DEFAULT_STOP_LOSSES = (-0.02, -0.05, -0.08, -0.1, -0.12, -0.15, -0.2, -0.3, -0.5, -1)
# Default maximum holding period, in bars.
DEFAULT_HORIZON = 24

_COLUMN_NAME_PATTERN = re.compile(r"stop_(\d+(?:p\d+)?)_(\d+(?:p\d+)?)")
_HEADER_NAME_PATTERN = re.compile(r"stop\[(\d+(?:\.\d+)?)_(-\d+(?:\.\d+)?)\]")


def _format_decimal(fraction: float, scale: int = 1) -> str:
    return format((Decimal(repr(fraction)) * scale).normalize(), "f")


def _format_percent(fraction: float) -> str:
    """Format a fraction as an unsigned percentage for column names: -0.025 becomes ``2p5``."""
    return _format_decimal(abs(fraction), 100).replace(".", "p")


def touch_column(fraction: float) -> str:
    """Return the name of a barrier's first-touch column, such as ``up_5`` or ``down_2``."""
    return f"{'up' if fraction > 0 else 'down'}_{_format_percent(fraction)}"


class BarrierPair(NamedTuple):
    """A take-profit fraction (positive) paired with a stop-loss fraction (negative)."""

    profit: float
    loss: float

    @property
    def column(self) -> str:
        """The label's column name in tables, such as ``stop_2_5``."""
        return f"stop_{_format_percent(self.profit)}_{_format_percent(self.loss)}"

    @property
    def header(self) -> str:
        """The label's name in CSV files, such as ``stop[0.02_-0.05]``."""
        return f"stop[{_format_decimal(self.profit)}_{_format_decimal(self.loss)}]"

    @classmethod
    def from_name(cls, name: str) -> "BarrierPair | None":
        """Parse a label's column name or CSV header. Return None if it matches neither format."""
        if match := _HEADER_NAME_PATTERN.fullmatch(name):
            return cls(*map(float, match.groups()))
        if match := _COLUMN_NAME_PATTERN.fullmatch(name):
            profit, loss = (
                float(Decimal(part.replace("p", ".")) / 100) for part in match.groups()
            )
            return cls(profit, -loss)
        return None


def parse_label_columns(column_names: list[str]) -> dict[str, BarrierPair]:
    """Map each label column in ``column_names`` to its barrier pair, preserving order."""
    return {
        name: pair for name in column_names if (pair := BarrierPair.from_name(name))
    }


@dataclass(frozen=True)
class BarrierGrid:
    """Cartesian product of take-profits and stop-losses, evaluated over ``horizon`` bars."""

    profits: tuple[float, ...] = DEFAULT_TAKE_PROFITS
    losses: tuple[float, ...] = DEFAULT_STOP_LOSSES
    horizon: int = DEFAULT_HORIZON

    def __post_init__(self) -> None:
        if not self.profits or min(self.profits) <= 0:
            raise ValueError("profits must be positive fractions")
        if not self.losses or max(self.losses) >= 0:
            raise ValueError("losses must be negative fractions")
        if len(set(self.pairs)) < len(self.pairs):
            raise ValueError("a barrier is listed twice")
        if self.horizon < 1:
            raise ValueError("the horizon must be at least one bar")

    @property
    def pairs(self) -> list[BarrierPair]:
        """All barrier pairs, with the take-profit varying slowest."""
        return [
            BarrierPair(profit, loss) for profit in self.profits for loss in self.losses
        ]


DEFAULT_GRID = BarrierGrid()
FIVE_PERCENT_PAIR = BarrierPair(0.05, -0.05)


def double_array_literal(values: tuple[float, ...]) -> Column:
    """Build an ``array<double>`` literal."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def first_above(barrier: Column, horizon: int) -> Column:
    """Return the first offset at which the price path is strictly above ``barrier``, or null.

    Reads the path columns added by :func:`candleflow.operators.labels.with_paths`. Most barriers
    are never reached, so the path is scanned only if its maximum exceeds the barrier.
    """
    crossed = F.transform("highs", lambda price: price > barrier)
    return F.when(F.col("path_high") > barrier, _first_true_index(crossed)).when(
        F.col("horizon_price") > barrier, horizon
    )


def first_below(barrier: Column, horizon: int) -> Column:
    """Return the first offset at which the price path is strictly below ``barrier``, or null."""
    crossed = F.transform("lows", lambda price: price < barrier)
    return F.when(F.col("path_low") < barrier, _first_true_index(crossed)).when(
        F.col("horizon_price") < barrier, horizon
    )


def _first_true_index(flags: Column) -> Column:
    return (F.array_position(flags, True) - 1).cast("int")


def barrier_label_sql(profit_touch_col: str, loss_touch_col: str) -> str:
    """Build the SQL that derives a label from two first-touch columns (null means never crossed).

    Returns a SQL string rather than a Column because a grid puts a hundred of these expressions
    into one projection.
    """
    return f"""
        CASE WHEN {profit_touch_col} IS NULL THEN IF({loss_touch_col} IS NULL, {NEITHER}, {LOSS_FIRST})
             WHEN {loss_touch_col} < {profit_touch_col} THEN {LOSS_FIRST}
             WHEN {loss_touch_col} = {profit_touch_col} THEN {SAME_BAR}
             ELSE {PROFIT_FIRST} END"""


def outcome_counts(label: Column) -> list[Column]:
    """Return a count aggregate for each label value, aliased to its key in :data:`OUTCOMES`."""
    return [F.count_if(label == value).alias(name) for name, value in OUTCOMES.items()]
