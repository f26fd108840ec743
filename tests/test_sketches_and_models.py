"""Approximate jobs within their stated error, unsupervised jobs well formed, and the landing
monitor counting late files in their day."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from quorum import schemas
from quorum.operators import graphs
from quorum.plans import jobs
from quorum.streaming import landing


def test_distinct_voters_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    votes = jobs.silver_votes(spark, root)
    exact = {(r.term, r.club_at_vote): r.n for r in votes.groupBy("term", "club_at_vote").agg(F.count_distinct("mp_id").alias("n")).collect()}
    est = {(r.term, r.club_at_vote): r.n_voters for r in jobs.approx_distinct_voters(spark, root).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_top_absentees_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    votes = jobs.silver_votes(spark, root).where("vote_normalized = 'ABSENT' AND mp_id IS NOT NULL")
    counts = votes.groupBy("term", "mp_id").count().toPandas()
    got = jobs.approx_top_absentees(spark, root).toPandas()
    for term, g in got.groupby("term"):
        exact = counts[counts.term == term].set_index("mp_id")["count"]
        c10 = exact.sort_values(ascending=False).iloc[min(9, len(exact) - 1)]
        assert len(g) == min(10, len(exact))
        assert list(g.sort_values("rank").n_absent_est) == sorted(g.n_absent_est, reverse=True)
        for r in g.itertuples():
            assert exact[r.mp_id] >= 0.95 * c10
            assert abs(r.n_absent_est - exact[r.mp_id]) <= 0.02 * exact[r.mp_id]


def test_clusters_and_communities_cover_every_member(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    members = jobs._electronic(spark, root).where("mp_id IS NOT NULL").select("term", "mp_id").distinct().toPandas()
    clusters = jobs.member_clusters(spark, root).toPandas()
    assert len(clusters) == len(members)
    assert set(map(tuple, clusters[["term", "mp_id"]].to_numpy())) == set(map(tuple, members.to_numpy()))
    n_clubs = jobs._mps(spark, root).where("club IS NOT NULL").groupBy("term").agg(F.count_distinct("club").alias("k")).toPandas()
    k = dict(zip(n_clubs.term, n_clubs.k))
    assert all(g.cluster.nunique() <= k.get(t, 2) for t, g in clusters.groupby("term"))
    blocs = jobs.agreement_communities(spark, root).toPandas()
    assert not blocs.duplicated(["term", "mp_id"]).any()
    sizes = blocs.groupby(["term", "bloc"]).size()
    assert all(sizes[(r.term, r.bloc)] == r.bloc_size for r in blocs.itertuples())
    assert all(r.bloc <= r.mp_id for r in blocs.itertuples())


def test_landing_monitor_counts_late_files_in_their_day(spark, scratch):
    day1, day2 = dt.datetime(2020, 1, 1, 23, 59), dt.datetime(2020, 1, 2, 8, 0)
    # made-up landed files; the last one lands late for the first day
    first = [("a/term1_proceeding1_vote1.json", '{"votes": []}', day1), ("b/x.json", "7", day2)]
    late = [("c/term1_proceeding1_vote2.json", '{"votes": [1]}', day1)]

    def frame(rows):
        return spark.createDataFrame([(p, t, len(t), ts) for p, t, ts in rows], schemas.LANDED_FILES)

    land, out, ckpt = f"{scratch}/land", f"{scratch}/counts", f"{scratch}/ckpt"
    for rows in (first, late):
        frame(rows).coalesce(1).write.mode("append").parquet(land)
        landing.start_landing_triage(landing.read_landing_stream(spark, land), out, ckpt).awaitTermination()
    got = {(r.day, r.status): (r.n_files, r.n_bytes) for r in landing.read_triage_counts(spark, out).collect()}
    assert got == {(dt.date(2020, 1, 1), "processed"): (2, 27), (dt.date(2020, 1, 2), "error"): (1, 1)}


def test_club_loyalty_summary_matches_careers(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    career = jobs.mp_career(spark, root).toPandas()
    got = {(r.term, r.club_end_of_term): r for r in jobs.club_loyalty_summary(spark, root).collect()}
    career["club"] = career.club_end_of_term.fillna("<no club>")
    assert len(got) == career.groupby(["term", "club"]).ngroups
    for (term, club), g in career.groupby(["term", "club"]):
        r = got[(term, None if club == "<no club>" else club)]
        assert r.n_members == len(g)
        assert r.n_below_threshold == int((g.loyalty_simple_voted_pct < 80).sum())
        mean = g.loyalty_simple_voted_pct.mean()
        assert (r.mean_loyalty_simple_voted_pct is None and mean != mean) or abs(r.mean_loyalty_simple_voted_pct - mean) < 1e-9


def test_sql_over_tables_agrees_with_the_summary_job(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    via_sql = {(r.term, r.club_at_vote): (r.n_votings, r.mean_cohesion_voted) for r in jobs.sql_over_tables(spark, root).collect()}
    summary = {(r.term, r.club_at_vote): (r.n_votings, r.mean_cohesion_voted) for r in jobs.club_cohesion_summary(spark, root).collect()}
    assert via_sql.keys() == summary.keys()
    for key, (n, mean) in summary.items():
        assert via_sql[key][0] == n
        assert (mean is None and via_sql[key][1] is None) or abs(via_sql[key][1] - mean) < 1e-9


def test_known_clubs_come_apart():
    # made-up agreement: 90% within each of three clubs, 60% between the first two, 40% with the third
    club = np.repeat([0, 1, 2], [12, 7, 20])
    agree = np.where(club[:, None] == club, 0.9, np.where((club[:, None] < 2) & (club < 2), 0.6, 0.4))
    order = np.random.default_rng(3).permutation(len(club))
    weights = (agree - agree.mean())[np.ix_(order, order)]
    np.fill_diagonal(weights, 0)
    found = graphs.blocs_of(weights)
    assert len({(a, b) for a, b in zip(found, club[order])}) == len(set(found)) == 3
