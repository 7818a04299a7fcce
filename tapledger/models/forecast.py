"""Daily revenue forecasts: an exponentially smoothed level per campaign, scaled by shared weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    get,
    greatest,
    lit,
    sequence,
    zeroifnull,
)

from tapledger.plans.lineage import materialize

HISTORY_DAYS = 28
HALF_LIFE_DAYS = 14

# Shrinkage of the seasonal factors towards 1, so that a single outlier weekday cannot dominate.
FLAT_SHARE = 0.2


def campaign_revenue_forecast(
    daily_revenue: DataFrame, start: date, days: int = 7
) -> DataFrame:
    """Forecast revenue for ``days`` days from ``start`` for each campaign with data in the preceding ``HISTORY_DAYS``.

    ``daily_revenue`` has ``campaignId``, ``purchaseDate`` and ``revenue`` columns; missing days count as 0.
    Revenue on or after ``start`` is reported as ``actualRevenue`` but never used for fitting.
    """
    age_days = datediff(lit(start), "purchaseDate")
    revenue_in_range = materialize(
        daily_revenue.select("campaignId", "purchaseDate", "revenue").filter(
            col("campaignId").isNotNull() & age_days.between(1 - days, HISTORY_DAYS)
        )
    )
    history = revenue_in_range.filter(age_days > 0)
    seasonality = _compute_weekly_seasonality(history)
    total_weight = sum(
        0.5 ** (lag / HALF_LIFE_DAYS)
        * seasonality[(start - timedelta(days=lag)).weekday()]
        for lag in range(1, HISTORY_DAYS + 1)
    )
    level = F.sum(F.pow(0.5, age_days / HALF_LIFE_DAYS) * col("revenue")) / total_weight
    forecast_dates = explode(
        sequence(lit(start), lit(start + timedelta(days=days - 1)))
    )
    return (
        history.groupBy("campaignId")
        .agg(greatest(level, lit(0.0)).alias("level"))
        .withColumn("purchaseDate", forecast_dates)
        .join(revenue_in_range, ["campaignId", "purchaseDate"], "left")
        .select(
            "campaignId",
            col("purchaseDate").alias("forecastDate"),
            zeroifnull("revenue").alias("actualRevenue"),
            (col("level") * get(lit(seasonality), F.weekday("purchaseDate"))).alias(
                "forecastRevenue"
            ),
        )
    )


def _compute_weekly_seasonality(history: DataFrame) -> list[float]:
    """Return each weekday's seasonal factor relative to average daily revenue, starting with Monday."""
    positive_revenue = history.filter(col("revenue") > 0)
    weekday_totals = dict(
        positive_revenue.groupBy(F.weekday("purchaseDate"))
        .agg(F.sum("revenue"))
        .collect()
    )
    average = sum(weekday_totals.values()) / 7 or 1.0
    return [
        FLAT_SHARE + (1 - FLAT_SHARE) * weekday_totals.get(weekday, 0.0) / average
        for weekday in range(7)
    ]
