"""Multi-touch attribution: allocating each purchase's value across its journey's touches under four models."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    unix_micros,
    zeroifnull,
)

from tapledger.functions.money import (
    confirmed_amount,
    to_revenue,
    to_revenue_or_zero,
    multiply_amount,
    sum_amounts,
)
from tapledger.functions.times import to_micros, period_number
from tapledger.operators.journeys.paths import is_touch


def multi_touch_attribution(
    steps: DataFrame, purchases: DataFrame, half_life: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute revenue per campaign and channel under first-touch, last-touch, linear and time-decay attribution.

    A converted journey's value is the sum of all confirmed ledger rows for its purchase id, so the four columns
    have the same total. Under time decay a touch's weight halves with each ``half_life`` before the conversion.
    """
    purchase_values = purchases.groupBy("purchaseId").agg(
        sum_amounts(confirmed_amount()).alias("value")
    )
    single_touch_columns = ("firstTouch", "lastTouch")
    multi_touch_columns = ("linearCredit", "decayCredit")
    return (
        _compute_journey_shares(steps, half_life)
        .groupBy("purchaseId", "campaignId", "channelId")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in single_touch_columns + multi_touch_columns
            )
        )
        .join(purchase_values, "purchaseId", "left")
        .groupBy("campaignId", "channelId")
        .agg(
            *(
                to_revenue_or_zero(
                    sum_amounts(multiply_amount("value", col(name)))
                ).alias(name)
                for name in single_touch_columns
            ),
            *(
                zeroifnull(F.sum(to_revenue("value") * col(name))).alias(name)
                for name in multi_touch_columns
            ),
        )
    )


def _compute_journey_shares(steps: DataFrame, half_life: timedelta) -> DataFrame:
    """Compute each converted journey's credit shares per campaign, channel and half-life period.

    Pre-aggregating keeps each journey's window partition small regardless of its touch count. Only the ratios
    of decay weights matter, so they are computed relative to the journey's last half-life period. This prevents
    them from all underflowing, even when a clock reset dates the touches decades before the conversion.
    """
    period_fraction = pmod(
        unix_micros("eventTime"), lit(to_micros(half_life))
    ) / to_micros(half_life)
    period = period_number("eventTime", half_life).alias("period")
    touch_aggregates = (
        steps.filter(is_touch())
        .groupBy("userId", "journeyNo", "campaignId", "channelId", period)
        .agg(
            F.max("nextPurchase").alias("purchaseId"),
            count_if(col("previousChannel").isNull()).alias("firstTouch"),
            count_if(col("nextChannel").isNull()).alias("lastTouch"),
            count("*").alias("touches"),
            F.sum(F.pow(2.0, period_fraction)).alias("weight"),
        )
    )
    journey_window = Window.partitionBy("userId", "journeyNo")
    return (
        touch_aggregates.withColumns(
            {
                "purchaseId": F.max("purchaseId").over(journey_window),
                "weight": col("weight")
                * F.pow(2.0, col("period") - F.max("period").over(journey_window)),
            }
        )
        .filter(col("purchaseId").isNotNull())
        .withColumns(
            {
                "linearCredit": col("touches") / F.sum("touches").over(journey_window),
                "decayCredit": col("weight") / F.sum("weight").over(journey_window),
            }
        )
    )
