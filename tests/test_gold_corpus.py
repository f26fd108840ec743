"""Gold tables of the hand-made corpus against values worked out by hand from the rules."""

import pytest

from quorum.operators import gold, silver
from tests import corpus


@pytest.fixture(scope="module")
def tables(spark):
    votings, rosters = corpus.frames(spark)
    docs = silver.latest_documents(votings)
    g = gold.Gold(gold.electronic_ballots_from_docs(docs), silver.mps(rosters))
    return {"docs": docs, "gold": g, "mps": silver.mps(rosters)}


def test_silver_row_counts(tables):
    docs = tables["docs"]
    assert tables["mps"].count() == 5
    assert silver.voting_meta(docs).count() == 5
    assert silver.votes(docs).count() == 21
    assert silver.votes_on_list(docs).count() == 3


def test_person_ids(tables):
    ids = {r.mp_id: r.person_id for r in tables["mps"].collect()}
    assert ids[1] == "6ab58e1e6875407305c3ec834f3be0479d8b7627fcd48ddbb60d7a7b4f469d8f"
    assert ids[4] == "620ee7db73e32dde01c8f87f5ed02da1e8a4803cd0057635a05571b04bbec689"


def test_party_lines(tables):
    rows = {(r.vote_id, r.club_at_vote): r for r in tables["gold"].party_lines.collect()}
    assert len(rows) == 8
    expected = {
        (1, "A"): (2, 1, 0, 3, 3, 66.67, 66.67, 1, "YES", None),
        (1, "B"): (0, 2, 0, 2, 2, 100.0, 100.0, 1, "NO", "NO"),
        (1, None): (1, 0, 0, 1, 1, 100.0, 100.0, 1, "YES", "YES"),
        (2, "A"): (1, 1, 0, 2, 2, 50.0, 50.0, 2, "TIE", None),
        (2, "B"): (2, 0, 0, 2, 3, 100.0, 66.67, 1, "YES", "YES"),
        (2, None): (0, 0, 0, 0, 1, None, 0.0, 3, None, None),
        (3, "A"): (0, 0, 0, 0, 2, None, 0.0, 3, None, None),
        (3, "B"): (0, 0, 2, 2, 3, 100.0, 66.67, 1, "ABSTAIN", "ABSTAIN"),
    }
    for key, exp in expected.items():
        r = rows[key]
        got = (r.yes_count, r.no_count, r.abstain_count, r.voted_count, r.total_count, r.cohesion_voted,
               r.cohesion_all, r.n_max_categories, r.party_line_simple, r.party_line_strict)
        assert got == exp, key
    assert all(r.present_count == 0 for r in rows.values())


def test_mp_vs_all_parties(tables):
    g = tables["gold"]
    mps = {r.person_id: r.mp_id for r in tables["mps"].collect()}
    got = {
        (mps.get(r.person_id, 6), r.club_at_vote, r.evaluated_club): (r.n_agree, r.n_compared, r.n_votes_total)
        for r in g.mp_vs_all_parties.collect()
    }
    expected = {
        (1, "A", "B"): (1, 2, 3), (1, "A", None): (1, 1, 1),
        (2, "A", "B"): (0, 2, 3), (2, "A", None): (1, 1, 1),
        (3, "A", "B"): (1, 1, 1), (3, "A", None): (0, 1, 1),
        (3, "B", "B"): (2, 2, 2),
        (4, "B", "B"): (3, 3, 3), (4, "B", None): (0, 1, 1),
        (5, "B", "B"): (1, 1, 3), (5, "B", None): (0, 1, 1),
        (6, None, "B"): (0, 1, 2), (6, None, None): (1, 1, 1),
    }
    assert got == expected


def test_strict_lines_and_silver_facade(spark, tables):
    strict = {(r.vote_id, r.evaluated_club): r.evaluated_line for r in gold.strict_lines(tables["gold"].party_lines).collect()}
    assert strict == {(1, "B"): "NO", (1, None): "YES", (2, "B"): "YES", (3, "B"): "ABSTAIN"}
    votings, rosters = corpus.frames(spark)
    s = silver.Silver(votings, rosters)
    assert s.mps.count() == 5 and s.voting_meta.count() == 5 and s.votes.count() == 21 and s.votes_on_list.count() == 3
    assert s.electronic_docs().count() == 4
    assert s.electronic_votes().count() == 17
