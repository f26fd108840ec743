"""Approximate counts and quantiles in bounded memory, with Spark's sketch aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_voters(votes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per term and club (NULL a club): HyperLogLog++ estimate of distinct members casting ballots."""
    return votes.groupBy("term", "club_at_vote").agg(
        F.approx_count_distinct("mp_id", rsd).cast("double").alias("n_voters")
    )


def approx_cohesion_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per term and club: number of cohesion values and approximate median and 90th percentile.

    `percentile_approx` keeps a Greenwald-Khanna summary per group, so memory per
    group is bounded by `accuracy`, and the rank error is at most n / accuracy.
    """
    q = F.percentile_approx("cohesion_voted", [0.5, 0.9], accuracy)
    return (
        lines.where(F.col("cohesion_voted").isNotNull())
        .groupBy("term", "club_at_vote")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
        .select("term", "club_at_vote", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_top_absentees(votes: DataFrame, k: int = 10) -> DataFrame:
    """Per term, the `k` members with the most ABSENT ballots.

    The counts come from one hash-aggregation pass whose state is one counter per
    member (map-side combined before the shuffle), so they are exact and the
    ranking is a window over one row per member.
    """
    per_member = (
        votes.where((F.col("vote_normalized") == "ABSENT") & F.col("mp_id").isNotNull())
        .groupBy("term", "mp_id")
        .agg(F.count(F.lit(1)).alias("n_absent"))
    )
    rank = Window.partitionBy("term").orderBy(F.col("n_absent").desc(), F.col("mp_id").asc())
    return (
        per_member.withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= k)
        .select("term", "rank", "mp_id", F.col("n_absent").cast("double").alias("n_absent_est"))
    )
