"""Campaign recommendations based on the app opens of similar users.

Users are assigned to peer groups by their highest TF-IDF campaign. A campaign's score is the share of peers
who opened it, with time decay applied to old opens and small groups smoothed towards the global average.

Scores depend only on the peer group, so campaigns are ranked once per group, avoiding a cross join with
users. For a user who has opened ``k`` campaigns, the top ``n`` unopened ones are within the first ``k + n``
of the group ranking or the global ranking, so the result is exact at a cost linear in the number of opens.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    log,
    max_by,
    row_number,
    sequence,
    struct,
)

from tapledger.functions.attributes import filter_by_id_presence
from tapledger.functions.filters import not_null
from tapledger.functions.times import to_micros, micros_between
from tapledger.plans.joins import LookupTable
from tapledger.plans.lineage import materialize

INTEREST_HALF_LIFE = timedelta(days=7)

# Weight of the global prior, expressed as a pseudo-count of peers.
PRIOR_PEERS = 50


def campaign_recommendations(
    clicks: DataFrame, cutoff: datetime, top_n: int = 5
) -> DataFrame:
    """Return the top unopened campaigns as of ``cutoff`` for each user with an open before that time."""
    time_decay = F.pow(
        0.5,
        micros_between(F.max("eventTime"), lit(cutoff)) / to_micros(INTEREST_HALF_LIFE),
    )
    user_opens = materialize(
        filter_by_id_presence(clicks, "campaignId")
        .filter(not_null("userId") & (col("eventTime") < cutoff))
        .groupBy("userId", "campaignId")
        .agg(count("*").alias("opens"), time_decay.alias("interest"))
    )
    user_count = user_opens.select("userId").distinct().count()
    idf = log(user_count / count("*"))
    mean_interest = F.sum("interest") / user_count
    campaigns = LookupTable(
        user_opens.groupBy("campaignId").agg(
            idf.alias("rarity"), mean_interest.alias("overall")
        ),
        "campaignId",
    )
    users = materialize(
        campaigns.join(user_opens)
        .groupBy("userId")
        .agg(
            max_by(
                "campaignId", struct(col("opens") * col("rarity"), "campaignId")
            ).alias("group"),
            count("*").alias("known"),
        )
    )
    rank_slots = users.select(
        "userId",
        "group",
        explode(sequence(lit(1), col("known") + top_n)).alias("place"),
    )
    return _select_top_unopened_campaigns(
        _generate_candidates(rank_slots, user_opens, users, campaigns.table),
        user_opens,
        users,
        top_n,
    )


def _rank_by_votes(*partition_cols: str) -> Column:
    return row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("votes"), "campaignId")
    )


def _generate_candidates(
    rank_slots: DataFrame, user_opens: DataFrame, users: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Generate candidates by joining each user's rank slots to the peer group and global rankings."""
    prior = campaigns.select(
        "campaignId", (col("overall") * PRIOR_PEERS).alias("votes")
    )
    group_votes = (
        user_opens.join(users, "userId")
        .groupBy("group", "campaignId")
        .agg(F.sum("interest").alias("peerVotes"))
        .join(prior, "campaignId")
        .select("group", "campaignId", (col("peerVotes") + col("votes")).alias("votes"))
    )
    # Every user joins to the top few ranks, so a plain shuffle join on rank would be skewed for both rankings.
    join_key = concat_ws(" ", "place", "group")
    group_ranking = group_votes.withColumn("place", _rank_by_votes("group")).select(
        join_key.alias("seat"), "campaignId", "votes"
    )
    peer_candidates = (
        LookupTable(group_ranking, "seat")
        .join(rank_slots.withColumn("seat", join_key))
        .drop("seat")
    )
    return peer_candidates.unionByName(
        LookupTable(prior.withColumn("place", _rank_by_votes()), "place").join(
            rank_slots
        )
    )


def _select_top_unopened_campaigns(
    candidates: DataFrame, user_opens: DataFrame, users: DataFrame, top_n: int
) -> DataFrame:
    top_candidates = (
        candidates.unionByName(
            user_opens.select("userId", "campaignId", "opens"), allowMissingColumns=True
        )
        .repartition("userId")
        .groupBy("userId", "campaignId")
        .agg(
            F.max("votes").alias("votes"),
            F.max("group").alias("group"),
            F.max("opens").alias("opens"),
        )
        .filter(col("opens").isNull())
        .withColumn("choiceNo", _rank_by_votes("userId"))
        .filter(col("choiceNo") <= top_n)
    )
    smoothed_group_sizes = LookupTable(
        users.groupBy("group").agg((count("*") + PRIOR_PEERS).alias("voters")), "group"
    )
    score = col("votes") / col("voters")
    return smoothed_group_sizes.join(top_candidates).select(
        "userId", "choiceNo", "campaignId", score.alias("score")
    )
