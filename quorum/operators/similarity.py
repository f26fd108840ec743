"""Member-to-member voting similarity from blocked co-voting matrices.

Pair counts are sums over votings, so they are computed in blocks: the votings
of a term are hashed into chunks of at most `chunk_votings`, each (term, chunk)
group builds member-by-voting count matrices and multiplies them in numpy (the
output is at most one row per member pair), and Spark sums the per-chunk pair
counts with a map-side partial aggregation.  No voting's ballots are ever paired
row by row, and no group holds more than one chunk of votings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quorum.operators.packing import packed_runs, unpacked_frame

LABELS = ("YES", "NO", "ABSTAIN")
PAIR_SCHEMA = "term int, mp_id_a int, mp_id_b int, n_both bigint, n_same bigint"
SET_SCHEMA = "term int, mp_id_a int, mp_id_b int, n_common bigint"
SIZE_SCHEMA = "term int, mp_id int, n_set bigint"


def with_chunks(ballots: DataFrame, chunk_votings: int = 1024) -> DataFrame:
    """Tag ballots with a chunk of their term's votings, at most about `chunk_votings` per chunk.

    The per-term voting counts are one row per term, sent to every executor; the ballots stay where they are.
    """
    per_term = (
        ballots.select("term", "sitting", "vote_id")
        .distinct()
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("_n_votings"))
        .select("term", F.greatest(F.lit(1), F.ceil(F.col("_n_votings") / F.lit(chunk_votings))).alias("_n_chunks"))
    )
    chunk = F.pmod(F.xxhash64("sitting", "vote_id"), F.col("_n_chunks")).cast("int")
    return ballots.join(F.broadcast(per_term), "term").withColumn("chunk", chunk).drop("_n_chunks")


def by_chunk(ballots: DataFrame, chunk_votings: int, count, schema: str) -> DataFrame:
    """Rows that `count` makes of each chunk of a term's votings; ballots are shuffled as one compressed row for each voting."""
    runs = packed_runs(with_chunks(ballots, chunk_votings), ["term", "chunk", "sitting", "vote_id"])
    return runs.groupBy("term", "chunk").applyInPandas(lambda group: count(unpacked_frame(group)), schema)


def _matrices(pdf: pd.DataFrame, binary: bool):
    members, row = np.unique(pdf["mp_id"].to_numpy(), return_inverse=True)
    votings = pdf["sitting"].astype("int64").to_numpy() * (1 << 32) + pdf["vote_id"].astype("int64").to_numpy()
    _, col = np.unique(votings, return_inverse=True)
    shape = (len(members), int(col.max()) + 1 if len(col) else 0)
    mats = {}
    for label in LABELS:
        m = np.zeros(shape)
        sel = (pdf["vote_normalized"] == label).to_numpy()
        np.add.at(m, (row[sel], col[sel]), 1.0)
        mats[label] = np.minimum(m, 1.0) if binary else m
    return members, mats


def _pair_counts(pdf: pd.DataFrame) -> pd.DataFrame:
    members, mats = _matrices(pdf, binary=False)
    total = sum(mats.values())
    n_both = total @ total.T
    n_same = sum(m @ m.T for m in mats.values())
    a, b = np.triu_indices(len(members), 1)
    keep = n_both[a, b] > 0
    a, b = a[keep], b[keep]
    return pd.DataFrame(
        {
            "term": np.full(len(a), pdf["term"].iloc[0], dtype="int32"),
            "mp_id_a": members[a].astype("int32"),
            "mp_id_b": members[b].astype("int32"),
            "n_both": n_both[a, b].round().astype("int64"),
            "n_same": n_same[a, b].round().astype("int64"),
        }
    )


def cast_ballots(ballots: DataFrame) -> DataFrame:
    """Ballots with a cast vote and a member number, narrowed to what pairing needs."""
    return ballots.where(F.col("did_vote") & F.col("mp_id").isNotNull()).select(
        "term", "sitting", "vote_id", "mp_id", "vote_normalized"
    )


def member_pair_agreement(ballots: DataFrame, chunk_votings: int = 1024) -> DataFrame:
    """For every pair of members of a term: votings both cast a vote in, and how often the same.

    Repeated ballots repeat pairs (counts multiply); clubs play no part.
    """
    per_chunk = by_chunk(cast_ballots(ballots).where(F.col("term").isNotNull()), chunk_votings, _pair_counts, PAIR_SCHEMA)
    return (
        per_chunk.groupBy("term", "mp_id_a", "mp_id_b")
        .agg(F.sum("n_both").cast("long").alias("n_both"), F.sum("n_same").cast("long").alias("n_same"))
        .withColumn("agreement_pct", F.col("n_same") / F.col("n_both") * F.lit(100.0))
    )


def member_similarity_topk(pairs: DataFrame, k: int = 5, min_both: int = 50) -> DataFrame:
    """For each member, the `k` members of the same term who voted most like them."""
    seen_from = lambda a, b: F.struct(F.col(a).alias("mp_id"), F.col(b).alias("other_mp_id"))
    ways = F.inline(F.array(seen_from("mp_id_a", "mp_id_b"), seen_from("mp_id_b", "mp_id_a")))
    both_ways = pairs.where(F.col("n_both") >= min_both).select("term", ways, "agreement_pct", "n_both")
    w = Window.partitionBy("term", "mp_id").orderBy(
        F.col("agreement_pct").desc(), F.col("n_both").desc(), F.col("other_mp_id").asc()
    )
    return (
        both_ways.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("term", "mp_id", "rank", "other_mp_id", "agreement_pct", "n_both")
    )


def _set_overlaps(pdf: pd.DataFrame) -> pd.DataFrame:
    members, mats = _matrices(pdf, binary=True)
    common = sum(m @ m.T for m in mats.values())
    a, b = np.triu_indices(len(members), 1)
    keep = common[a, b] > 0
    a, b = a[keep], b[keep]
    return pd.DataFrame(
        {
            "term": np.full(len(a), pdf["term"].iloc[0], dtype="int32"),
            "mp_id_a": members[a].astype("int32"),
            "mp_id_b": members[b].astype("int32"),
            "n_common": common[a, b].round().astype("int64"),
        }
    )


def similar_member_pairs(ballots: DataFrame, threshold: float = 0.85, chunk_votings: int = 1024) -> DataFrame:
    """Pairs of members of a term whose sets of cast votes (voting, label) have Jaccard index
    at least `threshold`.

    Set overlaps come from the blocked matrices (0/1 entries), set sizes from a
    distinct count per member, so the index is exact: `jaccard_est` is the true value.
    """
    cast = cast_ballots(ballots).where(F.col("term").isNotNull())
    elements = cast.select("term", "sitting", "vote_id", "mp_id", "vote_normalized").distinct()
    sizes = elements.groupBy("term", "mp_id").agg(F.count(F.lit(1)).alias("n_set"))
    overlaps = (
        by_chunk(cast, chunk_votings, _set_overlaps, SET_SCHEMA)
        .groupBy("term", "mp_id_a", "mp_id_b")
        .agg(F.sum("n_common").cast("long").alias("n_common"))
    )
    sa = sizes.select("term", F.col("mp_id").alias("mp_id_a"), F.col("n_set").alias("n_a"))
    sb = sizes.select("term", F.col("mp_id").alias("mp_id_b"), F.col("n_set").alias("n_b"))
    jac = F.col("n_common") / (F.col("n_a") + F.col("n_b") - F.col("n_common"))
    return (
        overlaps.join(sa, ["term", "mp_id_a"]).join(sb, ["term", "mp_id_b"])
        .select("term", "mp_id_a", "mp_id_b", jac.cast("double").alias("jaccard_est"))
        .where(F.col("jaccard_est") >= F.lit(threshold))
    )
