"""Raw JSON files: landing, the roster and voting readers, and silver built from raw files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quorum import schemas, sources
from quorum.operators import gold, silver
from tests import corpus


def test_unknown_members_pool_by_club_in_agreement_but_not_in_careers(spark):
    votings, rosters = corpus.frames(spark)
    extra = votings.where("votingNumber = 1").withColumn(
        "votes", F.concat("votes", F.array(F.struct(F.lit(7).cast("long").alias("MP"), F.lit(None).cast("string").alias("club"),
                                                         F.lit("NO").alias("vote"), F.lit(None).cast("map<string,string>").alias("listVotes"))))
    )
    docs = silver.latest_documents(votings.where("votingNumber <> 1").unionByName(extra))
    g = gold.Gold(gold.electronic_ballots_from_docs(docs), silver.mps(rosters))
    careers = {r.mp_id for r in g.mp_career.collect() if r.person_id is None}
    assert careers == {6, 7}
    pooled = [r for r in g.mp_vs_all_parties.collect() if r.person_id is None and r.club_at_vote is None]
    # member 7's NO ties the NULL club's voting 1 (YES against NO), so only B keeps strict lines
    assert {r.evaluated_club for r in pooled} == {"B"}
    by_club = {r.evaluated_club: (r.n_agree, r.n_compared, r.n_votes_total) for r in pooled}
    # member 6 (YES) and member 7 (NO) in voting 1, member 6 in voting 2
    assert by_club["B"] == (1, 2, 3)


def test_member_never_voting_on_strict_lines_has_null_agreement(spark):
    votings, rosters = corpus.frames(spark)
    absent = votings.withColumn(
        "votes", F.transform("votes", lambda b: b.withField("vote", F.when(b["MP"] == 5, F.lit("ABSENT")).otherwise(b["vote"])))
    )
    g = gold.Gold(gold.electronic_ballots_from_docs(silver.latest_documents(absent)), silver.mps(rosters))
    mp5 = [r for r in g.mp_vs_all_parties.join(silver.mps(rosters).where("mp_id = 5").select("person_id"), "person_id").collect()]
    assert mp5 and all(r.n_compared == 0 and r.agreement_pct is None for r in mp5)


def test_a_second_write_drops_absent_terms_and_may_read_the_first(spark, scratch):
    row = lambda term, club: (term, 1, 1, 1, club, "YES", "YES", True)
    write = lambda rows: sources.write_table(spark.createDataFrame(rows, schemas.VOTES), scratch, "votes")
    read = lambda: sources.read_table(spark, scratch, "votes")
    with pytest.raises(FileNotFoundError):
        read()
    write([row(1, "A"), row(2, "B"), row(None, "C")])
    assert sorted(r.club_at_vote for r in read().collect()) == ["A", "B", "C"]
    sources.write_table(read().where("term = 2"), scratch, "votes")
    assert [(r.term, r.club_at_vote) for r in read().collect()] == [(2, "B")]
    write([])
    assert read().count() == 0


def test_publishing_some_terms_leaves_the_others(spark, scratch):
    row = lambda term, club: (term, 1, 1, 1, club, "YES", "YES", True)
    frame = lambda rows: spark.createDataFrame(rows, schemas.VOTES)
    sources.write_table(frame([row(1, "A"), row(2, "B"), row(3, "C"), row(None, "D")]), scratch, "votes")
    before = sources.table_folders(spark, scratch, "votes")
    version = sources.stage_table(frame([row(1, "new"), row(2, "unpublished"), row(None, "null")]), scratch, "votes")
    assert sources.read_table(spark, scratch, "votes").count() == 4
    sources.publish(spark, scratch, "votes", version, [1, 3, None])
    assert {(r.term, r.club_at_vote) for r in sources.read_table(spark, scratch, "votes").collect()} == {(1, "new"), (2, "B"), (None, "null")}
    assert [f for f in sources.table_folders(spark, scratch, "votes") if f in before] == [f for f in before if f.endswith("term=2")]


def test_latest_fetch_wins_though_its_header_changed(spark):
    votings, _ = corpus.frames(spark)
    first = votings.where("votes is not null").limit(1)
    again = first.withColumn("votingNumber", F.lit(99).cast("long")).withColumn("fetched_at", F.lit(dt.datetime(2099, 1, 1)))
    rows = silver.latest_documents(first.unionByName(again)).collect()
    assert [r.vote_id for r in rows] == [99]
