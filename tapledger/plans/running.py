"""Window expressions that a scan can compute over each key's ordered rows.

Each expression defines how to evaluate it over a whole key and how to merge partial results from slices.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

# A column that increases with row order within a slice, used by summaries to select the first or last row.
POSITION = "_position"


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _entire_partition(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True, eq=False)
class ScanExpression(ABC):
    """An expression evaluated for each row over the ordered rows of its key."""

    value: Column

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Return the result for a window partition that contains all rows of the key."""

    def in_slice(self, window: WindowSpec) -> Column:
        """Return the row's partial result within its own slice."""
        return self.within(window)

    @abstractmethod
    def summary(self) -> Column:
        """Return the per-slice aggregate that the other slices need to compute their results."""

    @abstractmethod
    def inherited(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Return the value carried into a slice, computed from its key's slice summaries."""

    @abstractmethod
    def combined(self, partial_result: Column, carry: Column) -> Column:
        """Merge a row's ``in_slice`` result with the value carried into its slice, which may be null."""


class RunningSum(ScanExpression):
    """The sum of a non-null ``value`` up to and including the current row."""

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(_through_current_row(window))

    def summary(self) -> Column:
        return F.sum(self.value)

    def inherited(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(_preceding_rows(summary_window))

    def combined(self, partial_result: Column, carry: Column) -> Column:
        return partial_result + zeroifnull(carry)


class RunningCount(RunningSum):
    """The count of rows matching ``condition`` through the current row, or the row number if it is omitted."""

    def __init__(self, condition: Column | None = None) -> None:
        super().__init__(
            lit(1) if condition is None else when(condition, 1).otherwise(0)
        )


class PartitionSum(ScanExpression):
    """The sum of ``value`` over all rows of the key."""

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(_entire_partition(window))

    def summary(self) -> Column:
        return F.sum(self.value)

    def inherited(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(_entire_partition(summary_window))

    def combined(self, partial_result: Column, carry: Column) -> Column:
        return carry


class RunningMax(ScanExpression):
    """The maximum ``value`` up to and including the current row."""

    def within(self, window: WindowSpec) -> Column:
        return F.max(self.value).over(_through_current_row(window))

    def summary(self) -> Column:
        return F.max(self.value)

    def inherited(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.max(summary).over(_preceding_rows(summary_window))

    def combined(self, partial_result: Column, carry: Column) -> Column:
        return greatest(partial_result, carry)


class LastNonNull(ScanExpression):
    """The last non-null ``value`` up to and including the current row (forward fill)."""

    def within(self, window: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(_through_current_row(window))

    def summary(self) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), col(POSITION)))

    def inherited(self, summary: Column, summary_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(_preceding_rows(summary_window))

    def combined(self, partial_result: Column, carry: Column) -> Column:
        return coalesce(partial_result, carry)


class Lag(ScanExpression):
    """The previous row's ``value``; null for a key's first row."""

    def within(self, window: WindowSpec) -> Column:
        return lag(self.value).over(window)

    def in_slice(self, window: WindowSpec) -> Column:
        return lag(struct(self.value.alias("value"))).over(window)

    def summary(self) -> Column:
        return max_by(self.value, POSITION)

    def inherited(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lag(summary).over(summary_window)

    def combined(self, partial_result: Column, carry: Column) -> Column:
        return when(partial_result.isNull(), carry).otherwise(partial_result["value"])


class Lead(ScanExpression):
    """The next row's ``value``; null for a key's last row."""

    def within(self, window: WindowSpec) -> Column:
        return lead(self.value).over(window)

    def in_slice(self, window: WindowSpec) -> Column:
        return lead(struct(self.value.alias("value"))).over(window)

    def summary(self) -> Column:
        return min_by(self.value, POSITION)

    def inherited(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lead(summary).over(summary_window)

    def combined(self, partial_result: Column, carry: Column) -> Column:
        return when(partial_result.isNull(), carry).otherwise(partial_result["value"])
