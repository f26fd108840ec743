"""Whole documents and wide rows stay where they are read: plans shuffle only what a step needs."""

import pytest
from pyspark.sql import functions as F

from quorum import sources
from quorum.operators import corrections, gold, matrices, quality, silver, similarity
from quorum.plans import jobs


@pytest.fixture()
def plan(spark, capsys):
    """The nodes of a plan made without Spark's own guesses about small tables."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")

    def nodes(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out.split("\n\n")

    yield nodes
    spark.conf.set(key, before)


@pytest.fixture()
def votings(spark, data_dir):
    return sources.votings(spark, f"{data_dir}/sf0.001")


def test_current_documents_are_not_shuffled(plan, votings):
    assert not any(") Exchange" in node and "votes#" in node for node in plan(silver.latest_documents(votings)))


def test_fetches_are_compared_without_shuffling_all_documents(plan, votings):
    for report in (quality.duplicate_voting_documents, corrections.ballot_corrections):
        assert any(") BroadcastHashJoin" in node and "LeftSemi" in node for node in plan(report(votings)))


def test_roll_calls_are_spread_once_by_voting(plan, votings):
    nodes = plan(matrices.rollcall_matrix(silver.latest_documents(votings)))
    spread = [node for node in nodes if ") Exchange" in node and "hashpartitioning" in node and "mp_id#" in node]
    assert not any("vote_id#" in (key := node.split("hashpartitioning(")[1]) and "mp_id#" in key for node in spread)


def test_predictions_count_clubs_inside_documents(spark, data_dir, plan):
    nodes = plan(jobs.ballot_prediction(spark, f"{data_dir}/sf0.001"))
    assert not any(") Window" in node and "club_at_vote#" in node for node in nodes)


def test_party_lines_from_tallies_equal_those_from_ballots(votings):
    docs = silver.latest_documents(votings)
    meta = silver.voting_meta(docs)
    # one voting has two headers, so its ballots count twice
    twice = meta.where("kind = 'ELECTRONIC'").orderBy("term", "sitting", "vote_id").limit(1).withColumn("title", F.lit("made up for the test"))
    votes, meta = silver.votes(docs), meta.unionByName(twice)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(gold.party_lines_of_tables(votes, meta)) == rows(gold.party_lines(gold.electronic_ballots(votes, meta)))


def test_ballots_meet_stored_lines_as_packed_votings(plan, votings):
    docs = silver.latest_documents(votings)
    meta = silver.voting_meta(docs)
    # one voting has two headers, so its ballots count twice
    twice = meta.where("kind = 'ELECTRONIC'").orderBy("term", "sitting", "vote_id").limit(1).withColumn("title", F.lit("made up for the test"))
    votes, meta = silver.votes(docs), meta.unionByName(twice)
    found = gold.electronic_ballots_of_tables(votes, meta, gold.party_lines_of_tables(votes, meta))
    assert not any(") Window" in node or ") Exchange" in node and "mp_id#" in node for node in plan(found))
    columns = [c for c in found.columns if c != "_voting_lines"]
    rows = lambda df: sorted(map(tuple, df.select(*columns, F.size("_voting_lines")).collect()), key=str)
    assert rows(found) == rows(gold._with_voting_lines(gold.electronic_ballots(votes, meta), 70.0))


def test_tables_with_more_terms_than_open_files_are_written_whole(spark, scratch):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    rows = spark.range(400).selectExpr("cast(id % 100 as int) term", "1 sitting", "cast(id as int) vote_id", "1 mp_id", "'A' club_at_vote", "'YES' vote_raw", "'YES' vote_normalized", "true did_vote")
    sources.write_table(rows, scratch, "votes", spread=True)
    assert sorted(map(tuple, sources.read_table(spark, scratch, "votes").collect())) == sorted(map(tuple, rows.collect()))
    assert spark.conf.get(key) == before


def test_pairs_are_counted_from_packed_votings(plan, votings):
    ballots = gold.electronic_ballots_from_docs(silver.latest_documents(votings))
    for count in (similarity.member_pair_agreement, similarity.similar_member_pairs):
        exchanges = [node for node in plan(count(ballots)) if ") Exchange" in node and "chunk#" in node]
        assert exchanges and not any("vote_normalized#" in node for node in exchanges)


def test_nearest_members_come_from_packed_votings(spark, data_dir, plan):
    for job in (jobs.member_similarity_topk, jobs.agreement_communities):
        exchanges = [node for node in plan(job(spark, f"{data_dir}/sf0.001")) if ") Exchange" in node]
        assert any("packed#" in node for node in exchanges) and not any("vote_normalized#" in node for node in exchanges)


def test_nearest_members_read_pair_counts_once(plan, spark):
    # made up for the test: three members who agree in different measure
    ballots = spark.range(60).selectExpr(
        "1 term", "1 sitting", "cast(id as int) vote_id", "stack(3, 1, 'YES', 2, 'YES', 3, if(id < 6, 'NO', 'YES')) as (mp_id, vote_normalized)", "true did_vote"
    )
    found = similarity.member_similarity_topk(similarity.member_pair_agreement(ballots), k=1)
    assert sum(") FlatMapGroups" in node for node in plan(found)[1:]) == 1
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1, 2, 100.0, 60), (1, 2, 1, 1, 100.0, 60), (1, 3, 1, 1, 90.0, 60)]
