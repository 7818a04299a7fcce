"""Exact money arithmetic.

Costs arrive as doubles, and floating-point sums are order-dependent, which would break ranking ties
nondeterministically. Costs are therefore summed as "amounts" and converted to doubles ("revenue") only
for output.

An amount is a struct whose ``exact`` field is a decimal. Costs of magnitude ``LARGE_COST_THRESHOLD`` or more
only come from faulty feeds and could overflow that decimal, so they are summed in the double field ``vast``
instead. An amount that is null, or has both fields null, represents a missing cost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when, zeroifnull
from pyspark.sql.types import DecimalType, DoubleType
from pyspark.sql.window import WindowSpec

from tapledger.schemas import build_schema

EXACT_DECIMAL_TYPE = DecimalType(38, 6)
AMOUNT_SCHEMA = build_schema(exact=EXACT_DECIMAL_TYPE, vast=DoubleType())
LARGE_COST_THRESHOLD = 1e18


def to_amount(cost_col: str = "billingCost") -> Column:
    """Convert a cost to an amount, rounding half up to six decimals. Null, NaN and infinity count as missing."""
    magnitude = F.abs(cost_col)
    exact = when(
        magnitude < LARGE_COST_THRESHOLD, col(cost_col).cast(EXACT_DECIMAL_TYPE)
    )
    large = when(
        (magnitude >= LARGE_COST_THRESHOLD) & (magnitude < float("inf")), col(cost_col)
    )
    return struct(exact.alias("exact"), large.alias("vast"))


def confirmed_amount() -> Column:
    """Return the amount if the purchase is confirmed, otherwise null."""
    return when(col("isConfirmed"), to_amount())


def sum_amounts(
    amounts: Column | str = "amount", over: WindowSpec | None = None
) -> Column:
    """Sum amounts within a group, or within the window ``over`` if given."""
    return _map_amount_fields(
        amounts, lambda field: F.sum(field) if over is None else F.sum(field).over(over)
    )


def multiply_amount(amount: Column | str, count: Column) -> Column:
    """Multiply an amount by an integer count."""
    return _map_amount_fields(amount, lambda field: field * count)


def to_revenue(amount: Column | str = "amount") -> Column:
    """Convert an amount to a double, or null if it is missing."""
    exact, large = _get_amount_fields(amount)
    return coalesce(exact.cast("double") + zeroifnull(large), large)


def to_revenue_or_zero(amount: Column | str = "amount") -> Column:
    """Convert an amount to a double, or 0 if it is missing."""
    return zeroifnull(to_revenue(amount))


def revenue_difference(minuend: Column | str, subtrahend: Column | str) -> Column:
    """Return the exact difference of two amounts as a double, treating missing amounts as 0."""
    exact, large = (
        zeroifnull(a) - zeroifnull(b)
        for a, b in zip(_get_amount_fields(minuend), _get_amount_fields(subtrahend))
    )
    return exact.cast("double") + large


def amount_sort_keys(amount: Column | str = "amount") -> tuple[Column, Column]:
    """Return sort keys for an amount. The second breaks ties between amounts that round to the same double."""
    return to_revenue(amount), zeroifnull(_get_amount_fields(amount)[0])


def _get_amount_fields(amount: Column | str) -> list[Column]:
    return [
        (col(amount) if isinstance(amount, str) else amount)[name]
        for name in AMOUNT_SCHEMA.names
    ]


def _map_amount_fields(
    amount: Column | str, transform: Callable[[Column], Column]
) -> Column:
    return struct(
        *(
            transform(field).alias(name)
            for name, field in zip(AMOUNT_SCHEMA.names, _get_amount_fields(amount))
        )
    )
