"""Corrected ballots, unlisted members, reports per person and decisive dissent."""

import datetime as dt
import json

import duckdb
import pytest

from quorum import schemas
from quorum.operators import corrections, member_sql, members
from quorum.plans import jobs
from tests.test_reports_sql import _norm, _rows


@pytest.mark.parametrize("name", ["ballot_corrections", "identify_unlisted_members", "member_reports", "decisive_dissent"])
def test_matches_sql(spark, data_dir, name):
    root = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for t in ("votings", "rosters", "landed_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    got = getattr(jobs, name)(spark, root).toPandas()
    want = con.execute(getattr(member_sql, name.upper())).df()
    assert list(got.columns) == list(want.columns)
    if name == "member_reports":
        flat = lambda pdf: {r.person_id: (r.n_terms, [tuple(_norm(v) for v in (t.values() if isinstance(t, dict) else t)) for t in r.terms]) for r in pdf.itertuples()}
        assert flat(got) == flat(want)
    else:
        assert _rows(got) == _rows(want)


def test_corrections_of_repeated_and_missing_member_numbers(spark):
    # made-up fetches of one document; member 1 stands twice, one ballot has no member
    day = lambda d: dt.datetime(2020, 1, d)
    options = {"1": "YES", "2": "NO"}
    fetches = [
        (day(1), [(1, "A", "NO", None), (1, "A", "YES", None), (None, "A", "NO", None), (2, "B", "LIST", options), (3, "B", "NO", None)]),
        (day(1), [(1, "A", "NO", None), (1, "A", "YES", None), (None, "A", "NO", None), (2, "B", "LIST", options), (3, "B", "NO", None)]),
        (day(2), [(1, "A", "YES", None), (None, "A", "YES", None), (2, "B", "LIST", dict(reversed(options.items()))), (4, None, "NO", None)]),
        (day(3), None),
        (day(4), [(4, None, "NO", None)]),
    ]
    rest = (9, 1, 1, None, None, "t", None, None, "ELECTRONIC", None, None, 0, 0, 0, 0, 0, 0)
    votings = spark.createDataFrame([("p", at, *rest, votes) for at, votes in fetches] + [("q", day(1), *rest, fetches[0][1])], schemas.VOTINGS)
    got = {(r.fetched_at.day, r.mp_id, r.change, r.vote_before, r.vote_after) for r in corrections.ballot_corrections(votings).collect()}
    assert got == {
        (2, 3, "removed", "NO", None), (2, 4, "added", None, "NO"),
        (3, 1, "removed", "YES", None), (3, 2, "removed", "LIST", None), (3, 4, "removed", "NO", None),
        (4, 4, "added", None, "NO"),
    }


def test_names_by_frequency_ties_and_namesakes(spark):
    # made-up ballots with names: 7 is mostly Ann Żak; 8 has a tie; 9 never has both names
    ballot = lambda mp, first, last: {"MP": mp, "vote": "YES", "firstName": first, "lastName": last}
    texts = [
        [ballot(7, "Ann", "Żak"), ballot(8, "Bo", "Y"), ballot(9, None, "Z")],
        [ballot(7, "Ann", "Żak"), ballot(8, "Al", "Y")],
        [ballot(7, "An", "Zak")],
    ]
    files = spark.createDataFrame([(f"f{i}.json", json.dumps({"term": 3, "votes": votes})) for i, votes in enumerate(texts)], "path string, text string")
    unknown = spark.createDataFrame([(3, 7), (3, 8), (3, 9)], "term int, mp_id int")
    mps = spark.createDataFrame(
        [("same", 2, "ANN", "ZAK"), ("namesake", 4, "Ann", "żak"), ("own term", 3, "Ann", "Żak"), ("no term", None, "Ann", "Żak"), ("other", 2, "An", "Zak")],
        "person_id string, term int, first_name string, last_name string",
    )
    got = {r.mp_id: (r.first_name, r.last_name, r.n_named, r.person_ids) for r in members.identify_unlisted_members(unknown, files, mps).collect()}
    assert got == {7: ("Ann", "Żak", 2, ["namesake", "same"]), 8: ("Al", "Y", 1, []), 9: (None, None, 0, [])}
