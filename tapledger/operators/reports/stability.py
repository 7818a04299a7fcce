"""Campaign ranking stability, estimated with the Poisson bootstrap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tapledger.functions.hashing import uniform_to_poisson, hash_uniform
from tapledger.functions.money import EXACT_DECIMAL_TYPE, to_revenue
from tapledger.functions.ordering import collect_ordered_list
from tapledger.operators.reports.campaigns import (
    DEFAULT_MAX_RANK,
    aggregate_confirmed_purchases,
    rank_by_revenue,
)
from tapledger.plans.hot_keys import repartition_for_fanout

_OBSERVED_REPLICATE = 0


def top_campaigns_stability(
    projection: DataFrame, num_replicates: int = 256, seed: int = 0
) -> DataFrame:
    """Return each campaign's revenue, its standard error, and the share of replicates ranking it in the top ten.

    In each replicate, every order gets a Poisson(1) weight derived from a hash of its ID, so an order attributed
    to two campaigns has the same weight in both. Replicates are aggregated map-side; only one row per
    campaign and replicate is shuffled. Replicate 0 is the observed data.
    """
    is_resampled = col("replicate") != _OBSERVED_REPLICATE
    weight = when(is_resampled, uniform_to_poisson(col("draw"))).otherwise(1)
    # Summing whole units and millionths as primitive types is exact and much faster than summing wide decimals.
    units = floor("amount.exact")
    orders = aggregate_confirmed_purchases(
        projection, "campaignId", "purchaseId"
    ).withColumns(
        {
            "units": units.cast("double"),
            "millionths": ((col("amount.exact") - units) * 10**6).cast("bigint"),
        }
    )
    exact_sum = (
        F.sum(col("units") * weight).cast(EXACT_DECIMAL_TYPE)
        + F.sum(col("millionths") * weight).cast(EXACT_DECIMAL_TYPE) / 10**6
    )
    total_amount = struct(
        zeroifnull(exact_sum).alias("exact"),
        F.sum(col("amount.vast") * weight).alias("vast"),
    )
    replicate_totals = (
        repartition_for_fanout(orders, "purchaseId")
        .withColumn(
            "replicate",
            explode(sequence(lit(_OBSERVED_REPLICATE), lit(num_replicates))),
        )
        .withColumn("draw", hash_uniform(seed, "purchaseId", "replicate"))
        .groupBy("campaignId", "replicate")
        .agg(total_amount.alias("amount"))
        .withColumn("inTopTen", rank_by_revenue("replicate") <= DEFAULT_MAX_RANK)
    )
    resampled_revenues = collect_ordered_list(
        when(is_resampled, to_revenue()), by="replicate"
    )
    return replicate_totals.groupBy("campaignId").agg(
        F.max(when(~is_resampled, to_revenue())).alias("revenue"),
        _standard_deviation(resampled_revenues, num_replicates).alias("standardError"),
        (count_if(is_resampled & col("inTopTen")) / num_replicates).alias(
            "topTenShare"
        ),
    )


def _standard_deviation(values: Column, count: int) -> Column:
    """Compute the sample standard deviation. Summing in array order makes it deterministic, unlike ``stddev``."""

    def stddev_from_mean(mean: Column) -> Column:
        sum_of_squares = aggregate(
            values, lit(0.0), lambda acc, value: acc + (value - mean) ** 2
        )
        return sqrt(sum_of_squares / (count - 1))

    return aggregate(
        values, lit(0.0), lambda acc, value: acc + value / count, stddev_from_mean
    )
