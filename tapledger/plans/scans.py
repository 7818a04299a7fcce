"""Skew-aware window computations over each key's ordered rows that never put a hot key into a single task.

Sessionization and attribution process a user's events in order. ``Window.partitionBy(user)`` does that
well until one user accounts for a third of the table. An operator therefore defines its transform once,
in terms of a ``scan`` function, and ``scan_by_key`` runs it in two ways:

* Non-hot keys are shuffled once by key, and ``scan`` is a plain window.
* Hot keys are split into contiguous slices. ``scan`` is a window over each slice, merged with the values
  carried in from the other slices, which are computed from one summary row per slice.

Example::

    def number_events(events, scan):
        return scan(events, ["eventTime"], num=RunningCount(), nextTime=Lead(F.col("eventTime")))

    scan_by_key(events, "userId", number_events)
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from tapledger.plans.hot_keys import (
    detect_hot_keys,
    get_min_hot_rows,
    compute_range_count,
    get_estimated_row_count,
    repartition_by_size,
)
from tapledger.plans.lineage import materialize
from tapledger.plans.running import POSITION, ScanExpression
from tapledger.plans.slices import SLICE, Order, Slicer

_KEY = "_key"


class Scan(Protocol):
    """Adds window columns to ``rows``. Rows that tie in ``order`` must be interchangeable."""

    def __call__(
        self, rows: DataFrame, order: Order, /, **columns: ScanExpression
    ) -> DataFrame: ...


def scan_by_key(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame, Scan], DataFrame],
    *,
    time: str | None = "eventTime",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform``, which must process each value of ``key`` independently, to non-hot and hot keys.

    Null is treated as a regular key. Besides ``scan``, the transform may use any grouping that includes the key:
    non-hot keys need no further shuffle, and hot keys are aggregated map-side. Scans whose sort order
    starts with the column name given in ``time`` can be sliced by minute.

    Hot keys are detected eagerly. Pass ``sized_by`` to detect them in a table that is cheaper to read than ``rows``.
    The same pass estimates the row count, and the number of tasks scales with it.
    """
    sizing_df = rows if sized_by is None else sized_by
    hot_keys = detect_hot_keys(sizing_df, key, time)
    non_hot_df, hot_row_count = (
        (rows, 0)
        if hot_keys is None
        else (rows.filter(~hot_keys.matches), hot_keys.size)
    )
    result_df = transform(
        repartition_by_size(
            non_hot_df, get_estimated_row_count(sizing_df) - hot_row_count, key
        ),
        partial(_scan_unsliced, [key]),
    )
    if hot_keys is None:
        return result_df
    slicer = Slicer(
        [key],
        time,
        hot_keys.crowded,
        compute_range_count(rows.sparkSession, hot_row_count),
    )
    return result_df.unionByName(
        transform(
            rows.filter(hot_keys.matches), partial(_scan_sliced, slicer, hot_row_count)
        )
    )


def scan_table(
    rows: DataFrame, order: Order, /, **columns: ScanExpression
) -> DataFrame:
    """Add window columns over a whole table, slicing it unless its row count is small."""
    materialized_df = materialize(rows)
    row_count = materialized_df.count()
    if row_count <= get_min_hot_rows(rows.sparkSession):
        return _scan_unsliced([], materialized_df, order, **columns)
    return _scan_sliced(Slicer([]), row_count, materialized_df, order, **columns)


def _scan_unsliced(
    keys: list[str], rows: DataFrame, order: Order, /, **columns: ScanExpression
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: expr.within(window) for name, expr in columns.items()}
    )


def _scan_sliced(
    slicer: Slicer,
    size: float,
    rows: DataFrame,
    order: Order,
    /,
    **columns: ScanExpression,
) -> DataFrame:
    # Wrapping the key in a struct makes a plain equi-join null-safe.
    labelled_df = slicer.label(rows, order).withColumn(_KEY, struct(*slicer.keys))
    # Sort by every column so that the summaries and the rows need the same columns and reuse one shuffle.
    order = [*order, *rows.columns]
    sliced_df = repartition_by_size(
        labelled_df, size, SLICE, _KEY
    ).sortWithinPartitions(SLICE, _KEY, *order)

    summary_df = (
        sliced_df.withColumn(POSITION, monotonically_increasing_id())
        .groupBy(SLICE, _KEY)
        .agg(*(expr.summary().alias(name) for name, expr in columns.items()))
    )
    summary_window = Window.partitionBy(_KEY).orderBy(SLICE)
    carry_df = summary_df.select(
        SLICE,
        _KEY,
        *(
            expr.inherited(col(name), summary_window).alias(f"_{name}")
            for name, expr in columns.items()
        ),
    )
    slice_window = Window.partitionBy(SLICE, _KEY).orderBy(*order)
    return (
        sliced_df.withColumns(
            {name: expr.in_slice(slice_window) for name, expr in columns.items()}
        )
        .join(carry_df, [SLICE, _KEY], "left")
        .select(
            *rows.columns,
            *(
                expr.combined(col(name), col(f"_{name}")).alias(name)
                for name, expr in columns.items()
            ),
        )
    )
