"""Member-level jobs at sf0.001 against brute-force computations in pandas and numpy."""

import itertools
import re

import numpy as np
import pandas as pd
import pytest

from quorum.operators import positions, similarity
from quorum.plans import jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def cast(spark, root):
    eb = jobs._electronic(spark, root).select("term", "sitting", "vote_id", "mp_id", "vote_normalized", "did_vote")
    return eb.toPandas()


def test_pair_agreement_and_jaccard(spark, root, cast):
    voted = cast[cast.did_vote & cast.mp_id.notna()]
    counts, sets = {}, {}
    for (term, s, v), g in voted.groupby(["term", "sitting", "vote_id"]):
        for (a, la), (b, lb) in itertools.permutations(zip(g.mp_id, g.vote_normalized), 2):
            if a < b:
                both, same = counts.get((term, a, b), (0, 0))
                counts[(term, a, b)] = (both + 1, same + (la == lb))
    got = {(r.term, r.mp_id_a, r.mp_id_b): (r.n_both, r.n_same) for r in jobs.member_pair_agreement(spark, root).collect()}
    assert got == counts
    for r in voted.itertuples():
        sets.setdefault((r.term, r.mp_id), set()).add((r.sitting, r.vote_id, r.vote_normalized))
    want = {}
    for (term, a, b) in counts:
        sa, sb = sets[(term, a)], sets[(term, b)]
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.85:
            want[(term, a, b)] = j
    got_j = {(r.term, r.mp_id_a, r.mp_id_b): r.jaccard_est for r in jobs.similar_member_pairs(spark, root).collect()}
    assert got_j.keys() == want.keys()
    assert all(abs(got_j[k] - want[k]) < 1e-12 for k in want)


def test_ideal_points_match_svd(spark, root, cast):
    rows = cast[cast.mp_id.notna()]
    mps = jobs._mps(spark, root).select("term", "mp_id", "club").toPandas()
    got = jobs.ideal_points(spark, root).toPandas()
    for term, g in rows.groupby("term"):
        members = np.sort(g.mp_id.unique())
        cols = [k for k, v in g.groupby(["sitting", "vote_id"]).vote_normalized if (v == "YES").any() and (v == "NO").any()]
        x = np.zeros((len(members), len(cols)))
        for j, (s, v) in enumerate(cols):
            cell = g[(g.sitting == s) & (g.vote_id == v)].groupby("mp_id").vote_normalized
            for mp, labels in cell:
                if (labels == "YES").all():
                    x[np.searchsorted(members, mp), j] = 1
                elif (labels == "NO").all():
                    x[np.searchsorted(members, mp), j] = -1
        xc = x - x.mean(axis=0)
        u = np.linalg.svd(xc, full_matrices=False)[0][:, 0] * np.sqrt(len(members))
        sizes = mps[(mps.term == term) & mps.club.notna()].groupby("club").mp_id.nunique()
        top = sorted(sizes[sizes == sizes.max()].index)[0]
        in_top = np.isin(members, mps[(mps.term == term) & (mps.club == top)].mp_id)
        if in_top.any() and u[in_top].mean() < 0:
            u = -u
        mine = got[got.term == term].set_index("mp_id").loc[members, "score"].to_numpy()
        assert np.abs(mine - u).max() <= 0.01 * np.abs(u).max()


def _nn(s):
    if s is None:
        return None
    s = s.lower().translate(str.maketrans("ąćęłńóśźż", "acelnoszz"))
    return re.sub(" +", " ", re.sub("[^a-z ]", "", s))


def test_cross_term_identity(spark, root):
    mps = jobs._mps(spark, root).select("term", "mp_id", "person_id", "first_name", "last_name", "birth_date").toPandas()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for p in mps.person_id:
        find(p)
    known = mps[mps.birth_date.notna()]
    people = {(p, _nn(f), b, _nn(l)) for p, f, b, l in zip(known.person_id, known.first_name, known.birth_date, known.last_name)}
    for (p1, f1, b1, l1), (p2, f2, b2, l2) in itertools.product(people, people):
        if f1 == f2 and b1 == b2 and l2.startswith(l1):
            r1, r2 = find(p1), find(p2)
            if r1 != r2:
                parent[max(r1, r2)] = min(r1, r2)
    got = jobs.cross_term_identity(spark, root).toPandas()
    assert all(find(p) == i for p, i in zip(got.person_id, got.identity_id))
    groups = pd.Series({p: find(p) for p in mps.person_id}).groupby(lambda p: find(p)).size()
    assert all(groups[i] == n for i, n in zip(got.identity_id, got.group_size))


@pytest.mark.parametrize("block", [256, 2, 1])
def test_absence_streaks(spark, root, cast, block):
    from quorum.operators import summaries

    rows = cast[cast.mp_id.notna()].copy()
    rows["absent"] = rows.vote_normalized == "ABSENT"
    rows = rows.sort_values(["term", "mp_id", "sitting", "vote_id", "absent"], ascending=[True, True, True, True, False])
    want = {}
    for (term, mp), g in rows.groupby(["term", "mp_id"]):
        best = run = 0
        for a in g.absent:
            run = run + 1 if a else 0
            best = max(best, run)
        want[(term, mp)] = (len(g), int(g.absent.sum()), best)
    streaks = summaries.absence_streaks(jobs._electronic(spark, root), block_votings=block)
    got = {(r.term, r.mp_id): (r.n_ballots, r.n_absent, r.longest_absent_run) for r in streaks.collect()}
    assert got == want


def test_quantiles_within_rank_bounds(spark, root):
    lines = jobs.party_lines(spark, root).toPandas()
    got = jobs.approx_cohesion_quantiles(spark, root).toPandas()
    for r in got.itertuples():
        club = lines.club_at_vote.isna() if r.club_at_vote is None else lines.club_at_vote == r.club_at_vote
        vals = np.sort(lines[(lines.term == r.term) & club].cohesion_voted.dropna().to_numpy())
        n = len(vals)
        assert r.n_values == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = np.nonzero(vals == v)[0] + 1
            assert np.min(np.abs(ranks - np.ceil(q * n))) <= 0.01 * n + 1


def test_gram_pieces_of_a_small_term(spark):
    # member 3 has no say in a contested voting but is a member; the ballot without a number makes voting 2 contested
    rows = [(1, 1, 1, 1, "YES"), (1, 1, 1, 2, "NO"), (1, 1, 2, 1, "YES"), (1, 1, 2, None, "NO"), (1, 1, 3, 3, "YES"), (1, 1, 1, 3, "ABSENT")]
    ballots = spark.createDataFrame(rows, "term int, sitting int, vote_id int, mp_id int, vote_normalized string")
    pieces, members = positions.gram_entries(ballots)
    assert {(r.i, r.k): r.g for r in pieces.collect()} == {
        (1, 1): 2, (1, 2): -1, (1, 3): 0, (2, 2): 1, (2, 3): 0, (3, 3): 0, (1, -1): 1, (2, -1): 0, (3, -1): 0, (-1, -1): 1
    }
    assert {r.mp_id for r in members.collect()} == {1, 2, 3}


def test_ballots_stay_where_they_are_when_chunked(spark, capsys):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        ballots = spark.range(100).selectExpr("1 AS term", "1 AS sitting", "CAST(id AS int) AS vote_id")
        similarity.with_chunks(ballots).explain()
    finally:
        spark.conf.set(key, before)
    plan = capsys.readouterr().out
    assert "BuildRight" in plan and "SortMergeJoin" not in plan
