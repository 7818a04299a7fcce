"""Channel attribution by removal effect in a first-order Markov chain over the journeys.

A walk goes from a start state through channels to an absorbing state: won or lost. Removing a channel loses
exactly the converting walks that pass through it. With ``visits(a, b)`` as the expected visits to ``b`` from ``a``::

    lost(c) = visits(start, c) / visits(c, c) * visits(c, won)

A single fundamental matrix, the inverse of ``I - P`` for transition matrix ``P``, therefore covers all channels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
    substr,
    try_divide,
    when,
    zeroifnull,
)

from tapledger.operators.journeys.paths import is_touch
from tapledger.plans.lineage import materialize
from tapledger.plans.stacking import union_with_source

# Prefix channel states so that channel names cannot collide with the reserved states.
_START = "start"
_WON = "won"
_LOST = "lost"
_CHANNEL = "channel:"

_PROBABILITY_TOLERANCE = 1e-15


def markov_channel_attribution(steps: DataFrame) -> DataFrame:
    """Compute each channel's touch count, removal effect and share of the total removal effect.

    The removal effect is the fraction of conversions lost without the channel. Journeys are aggregated to one
    transition count per state pair, and the chain is solved with joins. Both ``removalEffect`` and
    ``creditShare`` are null if there are no conversions.
    """
    transitions = materialize(_compute_transition_probabilities(steps))
    channels = union_with_source(
        touches=transitions.select(col("origin").alias("state"), "moves"),
        effects=_compute_removal_effects(transitions),
    ).filter(col("state").startswith(_CHANNEL))
    return (
        channels.groupBy(substr("state", lit(len(_CHANNEL) + 1)).alias("channelId"))
        .agg(
            F.sum("moves").alias("touchCount"),
            F.max("removalEffect").alias("removalEffect"),
        )
        .withColumn(
            "creditShare",
            try_divide(
                "removalEffect", F.sum("removalEffect").over(Window.partitionBy())
            ),
        )
    )


def _compute_transition_probabilities(steps: DataFrame) -> DataFrame:
    """Compute the transition count (``moves``) and probability (``chance``) per ``origin`` and ``target``."""

    def to_channel_state(channel_column: str) -> Column:
        return concat(lit(_CHANNEL), channel_column)

    def build_transition(origin: Column, target: Column) -> Column:
        return struct(origin.alias("origin"), target.alias("target"))

    absorbing_state = when(col("nextPurchase").isNotNull(), _WON).otherwise(_LOST)
    outgoing = build_transition(
        to_channel_state("channelId"),
        coalesce(to_channel_state("nextChannel"), absorbing_state),
    )
    initial = build_transition(lit(_START), to_channel_state("channelId"))
    transitions = when(
        col("previousChannel").isNull(), array(initial, outgoing)
    ).otherwise(array(outgoing))
    return (
        steps.filter(is_touch())
        .select(inline(transitions))
        .groupBy("origin", "target")
        .agg(count("*").alias("moves"))
        .withColumn(
            "chance", col("moves") / F.sum("moves").over(Window.partitionBy("origin"))
        )
    )


def _compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute removal effects by summing powers of the transition matrix, doubling the walk length per iteration."""
    # "chance" sums probabilities over walks up to the current length, and "longest" over walks of exactly that length.
    visits = transitions.select(
        "origin", "target", "chance", col("chance").alias("longest")
    )
    while not visits.filter(col("longest") > _PROBABILITY_TOLERANCE).isEmpty():
        visits = _double_walk_length(visits)

    origin, target = col("origin"), col("target")
    conversion_probability = (
        visits.filter((origin == _START) & (target == _WON))
        .agg(F.sum("chance"))
        .first()[0]
    )
    terms = union_with_source(
        entering=visits.filter(origin == _START).select(
            target.alias("state"), col("chance").alias("entered")
        ),
        looping=visits.filter(origin == target).select(
            origin.alias("state"), col("chance").alias("returns")
        ),
        winning=visits.filter(target == _WON).select(
            origin.alias("state"), col("chance").alias("wins")
        ),
    )
    conversion_loss = (
        F.sum("entered")
        / (1 + zeroifnull(F.sum("returns")))
        * zeroifnull(F.sum("wins"))
    )
    return terms.groupBy("state").agg(
        (conversion_loss / lit(conversion_probability)).alias("removalEffect")
    )


def _double_walk_length(visits: DataFrame) -> DataFrame:
    """Double the covered walk length by adding each maximum-length walk extended by any covered walk."""
    measures = ("chance", "longest")
    prefixes = (
        visits.filter(col("longest") > 0).drop("chance").toDF("origin", "via", "lead")
    )
    pairs = prefixes.join(visits.withColumnRenamed("origin", "via"), "via")
    new_walks = pairs.select(
        "origin",
        "target",
        *((col("lead") * col(name)).alias(name) for name in measures),
    )
    sum_exprs = (F.sum(name).alias(name) for name in measures)
    existing_walks = visits.withColumn("longest", lit(0.0))
    return materialize(
        existing_walks.unionByName(new_walks)
        .groupBy("origin", "target")
        .agg(*sum_exprs)
    )
