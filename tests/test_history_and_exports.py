"""Past party lines, restored voting documents, roll-call matrices and loyalty by members' background."""

import datetime as dt
import json

import duckdb
import pytest

from quorum import schemas, sources
from quorum.operators import gold, history, matrices, member_sql, members, silver
from quorum.plans import jobs
from tests import corpus
from tests.test_reports_sql import _rows


@pytest.mark.parametrize("name", ["member_group_report", "rollcall_matrix", "restore_flattened_votings"])
def test_matches_sql(spark, data_dir, name):
    root = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for t in ("votings", "rosters", "landed_files", "listings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    got = getattr(jobs, name)(spark, root).toPandas()
    want = con.execute(getattr(member_sql, name.upper())).df()
    assert list(got.columns) == list(want.columns)
    assert _rows(got) == _rows(want)


def _versions(spark):
    """Made-up fetches: a correction, a change of kind and back, a second file of one voting, copies and a lost array."""
    day = lambda d: dt.datetime(2020, 1, d)
    rest = lambda kind: (9, 1, 1, None, None, "t", None, None, kind, None, None, 0, 0, 0, 0, 0, 0)
    first = [(1, "A", "YES", None), (2, "A", "NO", None), (3, "B", "YES", None), (4, None, "NO", None)]
    second = [(1, "A", "YES", None), (2, "A", "YES", None), (3, "B", "YES", None), (4, None, "NO", None)]
    fetches = [
        ("p", 1, "ELECTRONIC", first), ("p", 1, "ELECTRONIC", first), ("p", 3, "ELECTRONIC", second), ("p", 5, "ON_LIST", second),
        ("p", 7, "ELECTRONIC", second), ("p", 9, "ELECTRONIC", None), ("q", 4, "ELECTRONIC", [(5, "B", "NO", None)]), ("q", 8, "ELECTRONIC", []),
    ]
    return spark.createDataFrame([(path, day(d), *rest(kind), votes) for path, d, kind, votes in fetches], schemas.VOTINGS), [day(d) for d in range(1, 11)]


def _check_past_states(votings, past, moments):
    for at in moments:
        until = gold.party_lines(gold.electronic_ballots_from_docs(silver.latest_documents(votings.where(votings.fetched_at <= at))))
        assert _rows(history.party_lines_as_of(past, at).toPandas()) == _rows(until.toPandas()), at


def test_history_gives_every_past_state(spark):
    votings, moments = _versions(spark)
    past = history.party_line_history(votings).cache()
    _check_past_states(votings, past, moments)
    b = sorted((r.known_from.day, r.known_to and r.known_to.day, r.yes_count, r.no_count) for r in past.where("club_at_vote = 'B'").collect())
    assert b == [(1, 4, 1, 0), (4, 5, 1, 1), (5, 7, 0, 1), (7, 8, 1, 1), (8, 9, 1, 0)]


def test_stored_history_of_the_corpus(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    past = jobs.party_line_history(spark, root)
    votings = sources.votings(spark, root)
    times = sorted(r[0] for r in votings.select("fetched_at").distinct().collect())
    _check_past_states(votings, past, [times[len(times) // 3], times[-2], times[-1]])


def test_matrix_csv_holds_the_same_values(spark, scratch):
    votings, _ = corpus.frames(spark)
    docs = silver.latest_documents(votings)
    matrix = matrices.rollcall_matrix(docs)
    rows = {str(r.mp_id): list(r.votes) for r in matrix.collect()}
    assert rows["6"] == ["YES", "ABSENT", None] and rows["2"] == ["YES", "NO", "OTHER"]
    matrices.write_matrix_csv(matrix, docs, f"{scratch}/matrix")
    table = spark.read.option("header", True).csv(f"{scratch}/matrix/term=9")
    assert table.columns == ["mp_id", "sitting1_vote1", "sitting1_vote2", "sitting1_vote3"]
    assert {r[0]: list(r[1:]) for r in table.collect()} == rows


def test_expected_loyalty_has_the_mean_of_actual_loyalty(spark):
    votings, rosters = corpus.frames(spark)
    facts = gold.Gold.from_votings(votings, rosters).loyalty_facts.cache()
    weights = facts.groupBy("voivodeship", "term").agg({"agrees_simple_voted": "count"}).toPandas()
    report = members.member_group_report(facts).where("attribute = 'voivodeship' and term = 9").toPandas()
    both = report.merge(weights, left_on=["value", "term"], right_on=["voivodeship", "term"])
    n = both["count(agrees_simple_voted)"]
    assert n.sum() > 0 and (both.loyalty_pct.fillna(0) * n).sum() == pytest.approx((both.expected_pct.fillna(0) * n).sum())
