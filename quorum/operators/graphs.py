"""Groups in member graphs: cross-term identities (connected groups) and voting blocs (communities).

Components are found by iterative minimum-label propagation over an edge frame.
Each round is one join and one aggregation; the labels are checkpointed every
round (to the session's checkpoint directory) so lineage stays short, and the
loop ends when no label changes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.functions import normalize_name


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of an undirected graph with the least vertex of its component.

    `edges` has string columns `src` and `dst`; the result has `vertex` and `label`.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = both.select(F.col("src").alias("vertex")).distinct().withColumn("label", F.col("vertex")).checkpoint()
    while True:
        offered = both.join(labels, both.src == labels.vertex).select(F.col("dst").alias("vertex"), F.col("label").alias("offer"))
        best = offered.groupBy("vertex").agg(F.min("offer").alias("offer"))
        updated = (
            labels.join(best, "vertex", "left")
            .select("vertex", F.least("label", F.coalesce("offer", "label")).alias("label"), (F.col("offer") < F.col("label")).alias("_changed"))
            .checkpoint()
        )
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    return labels


def identity_links(mps: DataFrame) -> DataFrame:
    """Person ids linked when normalised first names and birth dates are equal and one
    normalised last name is a prefix of the other.

    Every prefix of each last name is a join key, so only real prefix pairs meet:
    the links are at most the total length of the names, never all pairs of a
    (first name, birth date) block.
    """
    people = (
        mps.where(F.col("person_id").isNotNull() & F.col("birth_date").isNotNull())
        .select(
            "person_id",
            normalize_name(F.col("first_name")).alias("first"),
            "birth_date",
            normalize_name(F.col("last_name")).alias("last"),
        )
        .where(F.col("first").isNotNull() & F.col("last").isNotNull())
        .distinct()
    )
    prefixes = people.select(
        F.col("person_id").alias("dst"),
        "first",
        "birth_date",
        F.explode(F.transform(F.sequence(F.lit(0), F.length("last")), lambda n: F.substring(F.col("last"), 1, n))).alias("prefix"),
    )
    shorter = people.select(F.col("person_id").alias("src"), "first", "birth_date", F.col("last").alias("prefix"))
    return shorter.join(prefixes, ["first", "birth_date", "prefix"]).select("src", "dst").where(F.col("src") != F.col("dst"))


def cross_term_identity(mps: DataFrame) -> DataFrame:
    """Roster nodes (term, mp_id, person_id) with the identity of their connected group:
    the least person id in it and the number of distinct person ids."""
    nodes = mps.where(F.col("person_id").isNotNull()).select("term", "mp_id", "person_id").distinct()
    edges = identity_links(mps)
    labels = connected_components(edges)
    resolved = nodes.join(labels.withColumnRenamed("vertex", "person_id"), "person_id", "left").select(
        "term", "mp_id", "person_id", F.coalesce("label", "person_id").alias("identity_id")
    )
    sizes = resolved.select("identity_id", "person_id").distinct().groupBy("identity_id").agg(F.count(F.lit(1)).alias("group_size"))
    return resolved.join(sizes, "identity_id").select("term", "mp_id", "person_id", "identity_id", "group_size")


def blocs_of(weights: np.ndarray) -> np.ndarray:
    """The group of each member that gives the greatest sum of weights within groups, as far as single moves and mergers reach.

    Members move one by one to the group that they have the most weight with; then the two groups with the
    most weight between them merge, as long as there is any, and members move again.
    """
    n = len(weights)
    group, changed = np.arange(n), True
    while changed:
        changed = False
        to_group = weights @ np.eye(n)[group]
        for i in range(n):
            best = int(np.argmax(to_group[i]))
            if to_group[i, best] > to_group[i, group[i]] + 1e-9:
                to_group[:, group[i]] -= weights[:, i]
                to_group[:, best] += weights[:, i]
                group[i], changed = best, True
        if changed:
            continue
        between = np.eye(n)[group].T @ to_group
        np.fill_diagonal(between, 0)
        a, b = np.unravel_index(np.argmax(between), between.shape)
        if between[a, b] > 1e-9:
            group[group == b], changed = a, True
    return group


def agreement_communities(pairs: DataFrame) -> DataFrame:
    """Voting blocs per term: communities of members who agree with one another more than the term's members do on average.

    `pairs` has the rows of `member_pair_agreement`.  A pair weighs the votings that both took part in times
    how far its agreement lies above that average, so pairs below it pull apart.  Returns
    every member of a pair with their bloc (the least member number in it) and its size.  One task has the pairs of
    one term, at most one for each two members of a parliament.
    """

    def blocs(term: pd.DataFrame) -> pd.DataFrame:
        members, place = np.unique(term[["mp_id_a", "mp_id_b"]].to_numpy(), return_inverse=True)
        a, b = place.reshape(-1, 2).T
        both, pct = term["n_both"].to_numpy(float), term["agreement_pct"].fillna(0).to_numpy()
        weights = np.zeros((len(members), len(members)))
        weights[a, b] = weights[b, a] = both * (pct - both @ pct / max(both.sum(), 1)) / 100
        group = blocs_of(weights)
        found = pd.DataFrame({"term": term["term"].iloc[0], "mp_id": members, "group": group})
        own = found.groupby("group")["mp_id"]
        return found.assign(bloc=own.transform("min"), bloc_size=own.transform("size"))[["term", "mp_id", "bloc", "bloc_size"]]

    return pairs.groupBy("term").applyInPandas(blocs, "term int, mp_id int, bloc int, bloc_size bigint")
