"""Voting positions of members: ideal points (first principal axis) and learned clusters.

Per term, the member-by-voting matrix X (+1 YES, -1 NO, 0 otherwise) is column
centred and its first left singular vector is the top eigenvector of the member
Gram matrix G = Xc Xc^T.  G is a sum over votings, so it is built in voting
chunks exactly like the pair counts (`similarity.by_chunk`):

    G[i,k] = (X X^T)[i,k] - (r_i + r_k) / m + s / m^2,   r_i = sum_j c_j X_ij,   s = sum_j c_j^2

where c_j is the sum of column j and m the number of the term's members.  Ballots are
shuffled once, to their chunk.  Only the final m x m
matrix of a term (bounded by the roster, not by the
number of votings) meets in one group, where numpy takes its eigenvectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.operators.similarity import by_chunk

GRAM_SCHEMA = "term int, i int, k int, g double"
SCORE_SCHEMA = "term int, mp_id int, score double"
CLUSTER_SCHEMA = "term int, mp_id int, cluster int, x double, y double"


def _gram_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
    """Contribution of one chunk of votings to X X^T, as (i, k, value) with i <= k, plus r_i and s.

    A member's entry is +1 or -1 only when all their ballots in the voting are YES
    (or all NO); a voting is a column when it has at least one YES and one NO ballot, whoever
    cast them: ballots without a member number count for this, but have no row.
    """
    keys = pdf["sitting"].astype("int64").to_numpy() * (1 << 32) + pdf["vote_id"].astype("int64").to_numpy()
    _, col = np.unique(keys, return_inverse=True)
    vote, named = pdf["v"].to_numpy(), pdf["named"].to_numpy()
    contested = (np.bincount(col, vote == 1) > 0) & (np.bincount(col, vote == -1) > 0)
    members, row = np.unique(pdf["mp_id"].to_numpy()[named], return_inverse=True)
    shape = (len(members), len(contested))
    cell = row * shape[1] + col[named]
    n = np.bincount(cell, minlength=shape[0] * shape[1])
    total = np.bincount(cell, vote[named], minlength=len(n))
    x = ((n > 0) & (total == n)).astype(float) - ((n > 0) & (total == -n))
    x = x.reshape(shape)[:, contested]
    c = x.sum(axis=0)
    a, b = np.triu_indices(len(members))
    out = [
        pd.DataFrame({"i": members[a], "k": members[b], "g": (x @ x.T)[a, b]}),
        pd.DataFrame({"i": members, "k": np.full(len(members), -1), "g": x @ c}),
        pd.DataFrame({"i": [-1], "k": [-1], "g": [float(c @ c)]}),
    ]
    res = pd.concat(out, ignore_index=True)
    res.insert(0, "term", pdf["term"].iloc[0])
    return res.astype({"term": "int32", "i": "int32", "k": "int32", "g": "float64"})


def gram_entries(ballots: DataFrame, chunk_votings: int = 1024) -> tuple[DataFrame, DataFrame]:
    """Summed pieces of each term's Gram matrix, and the term's members.

    Rows with k = -1 hold r_i, the row i = k = -1 holds s; other rows are (X X^T)[i,k], with one row i = k for
    every member, also of those who took part in uncontested votings only.  All values are whole numbers, so their sums are exact.
    """
    v = F.col("vote_normalized")
    coded = ballots.where(F.col("term").isNotNull()).select(
        "term",
        "sitting",
        "vote_id",
        F.coalesce("mp_id", F.lit(0)).alias("mp_id"),
        F.col("mp_id").isNotNull().alias("named"),
        F.when(v == "YES", 1).when(v == "NO", -1).otherwise(0).cast("tinyint").alias("v"),
    )
    pieces = (
        by_chunk(coded, chunk_votings, _gram_chunk, GRAM_SCHEMA)
        .groupBy("term", "i", "k")
        .agg(F.sum("g").alias("g"))
        .checkpoint()
    )
    return pieces, pieces.where("i = k and i <> -1").select("term", F.col("i").alias("mp_id"))


def _top_axes(pdf: pd.DataFrame, n_axes: int):
    """Sorted member numbers and their coordinates on the first `n_axes` principal axes,
    scaled by sqrt(members), the first axis signed so the largest roster club's mean is non-negative."""
    mem = pdf[pdf["kind"] == "member"]
    members = np.sort(mem["mp_id"].to_numpy())
    m = len(members)
    gram = pdf[pdf["kind"] == "gram"]
    i, k, val = gram["i"].to_numpy(), gram["k"].to_numpy(), gram["g"].to_numpy()
    scalar = i == -1
    linear = (k == -1) & ~scalar
    pair = (k != -1) & ~scalar
    s = float(val[scalar].sum())
    r = np.zeros(m)
    r[np.searchsorted(members, i[linear])] = val[linear]
    g = np.zeros((m, m))
    a, b = np.searchsorted(members, i[pair]), np.searchsorted(members, k[pair])
    g[a, b] = val[pair]
    g[b, a] = val[pair]
    g = g - (r[:, None] + r[None, :]) / m + s / m**2
    _, vecs = np.linalg.eigh(g)
    axes = vecs[:, ::-1][:, :n_axes] * np.sqrt(m)
    in_top = mem.set_index("mp_id").loc[members, "in_top_club"].to_numpy().astype(bool)
    if in_top.any() and axes[in_top, 0].mean() < 0:
        axes[:, 0] = -axes[:, 0]
    return members, axes


def _scores(pdf: pd.DataFrame) -> pd.DataFrame:
    members, axes = _top_axes(pdf, 1)
    return pd.DataFrame(
        {"term": np.full(len(members), pdf["term"].iloc[0], dtype="int32"), "mp_id": members.astype("int32"), "score": axes[:, 0]}
    )


def _kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Lloyd's k-means with farthest-point initialisation (deterministic), until no centre moves."""
    centres = [points[np.argmax(np.linalg.norm(points - points.mean(axis=0), axis=1))]]
    while len(centres) < k:
        d = np.min([np.linalg.norm(points - c, axis=1) for c in centres], axis=0)
        centres.append(points[np.argmax(d)])
    c = np.array(centres)
    labels = np.zeros(len(points), dtype=int)
    while True:
        labels = np.argmin(((points[:, None, :] - c[None, :, :]) ** 2).sum(axis=2), axis=1)
        new = np.array([points[labels == j].mean(axis=0) if (labels == j).any() else c[j] for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    return labels


def _clusters(pdf: pd.DataFrame) -> pd.DataFrame:
    members, axes = _top_axes(pdf, 2)
    n_clubs = int(pdf["n_clubs"].iloc[0]) if "n_clubs" in pdf else 2
    k = max(1, min(n_clubs, len(members)))
    labels = _kmeans(axes, k) if len(members) else np.array([], dtype=int)
    # number clusters by their mean first-axis position, left to right
    order = np.argsort([axes[labels == j, 0].mean() if (labels == j).any() else np.inf for j in range(k)])
    rank = np.empty(k, dtype=int)
    rank[order] = np.arange(k)
    return pd.DataFrame(
        {
            "term": np.full(len(members), pdf["term"].iloc[0], dtype="int32"),
            "mp_id": members.astype("int32"),
            "cluster": rank[labels].astype("int32"),
            "x": axes[:, 0],
            "y": axes[:, 1] if axes.shape[1] > 1 else np.zeros(len(members)),
        }
    )


def _per_term_inputs(ballots: DataFrame, mps: DataFrame, chunk_votings: int) -> DataFrame:
    """Gram pieces and the member list of each term in one frame, ready for a per-term group."""
    pieces, members = gram_entries(ballots, chunk_votings)
    club_size = mps.where(F.col("club").isNotNull()).groupBy("term", "club").agg(F.count_distinct("mp_id").alias("n"))
    top_club = club_size.groupBy("term").agg(F.max("n").alias("n_max"))
    # the club with the most roster members; ties go to the least club name
    leader = (
        club_size.join(top_club, "term")
        .where(F.col("n") == F.col("n_max"))
        .groupBy("term")
        .agg(F.min("club").alias("top_club"))
    )
    n_clubs = mps.where(F.col("club").isNotNull()).groupBy("term").agg(F.count_distinct("club").alias("n_clubs"))
    in_top = (
        mps.join(leader, "term")
        .where(F.col("club") == F.col("top_club"))
        .select("term", "mp_id")
        .distinct()
        .withColumn("in_top_club", F.lit(True))
    )
    member_rows = (
        members.join(in_top, ["term", "mp_id"], "left")
        .join(n_clubs, "term", "left")
        .select(
            "term",
            F.lit("member").alias("kind"),
            "mp_id",
            F.lit(None).cast("int").alias("i"),
            F.lit(None).cast("int").alias("k"),
            F.lit(None).cast("double").alias("g"),
            F.coalesce("in_top_club", F.lit(False)).alias("in_top_club"),
            F.coalesce("n_clubs", F.lit(2)).cast("long").alias("n_clubs"),
        )
    )
    gram_rows = pieces.select(
        "term",
        F.lit("gram").alias("kind"),
        F.lit(None).cast("int").alias("mp_id"),
        "i",
        "k",
        "g",
        F.lit(False).alias("in_top_club"),
        F.lit(None).cast("long").alias("n_clubs"),
    )
    return member_rows.unionByName(gram_rows)


def ideal_points(ballots: DataFrame, mps: DataFrame, chunk_votings: int = 1024) -> DataFrame:
    """Per term and member, the position on the first principal axis of the ballot matrix.

    Scores are the unit first left singular vector times sqrt(members), signed so
    that the largest roster club has a non-negative mean score.
    """
    return _per_term_inputs(ballots, mps, chunk_votings).groupBy("term").applyInPandas(_scores, SCORE_SCHEMA)


def member_clusters(ballots: DataFrame, mps: DataFrame, chunk_votings: int = 1024) -> DataFrame:
    """Per term, k-means clusters of members on the first two principal axes of their voting
    records, with as many clusters as the term has roster clubs; clusters are numbered
    from left to right along the first axis."""
    return _per_term_inputs(ballots, mps, chunk_votings).groupBy("term").applyInPandas(_clusters, CLUSTER_SCHEMA)
