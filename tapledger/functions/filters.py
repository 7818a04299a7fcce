"""Null-aware filter predicates."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull


def not_null(*columns: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this is pushed down into a Parquet scan."""
    return reduce(and_, map(isnotnull, columns))


def is_one_of(column: str, values: Collection) -> Column:
    """Null-safe ``isin``: ``None`` matches null and the result is never null, so it is safe to negate."""
    matches_non_null = col(column).isNotNull() & col(column).isin(
        [value for value in values if value is not None]
    )
    return (
        matches_non_null | col(column).isNull() if None in values else matches_non_null
    )
