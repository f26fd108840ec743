"""Invariants of the gold tables on random small votings, and party lines against plain Python."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quorum import schemas
from quorum.operators import gold, silver

LABELS = ["YES", "NO", "ABSTAIN", "ABSENT", "PRESENT", "yes", " NO", "", None]
CLUBS = ["A", "B", "C", None]

ballot = st.tuples(st.integers(1, 8), st.sampled_from(CLUBS), st.sampled_from(LABELS))
voting = st.tuples(st.sampled_from(["ELECTRONIC", "ELECTRONIC", "ON_LIST", "electronic"]), st.lists(ballot, max_size=12))


def pct(num, den):
    if den == 0:
        return None
    return float(Decimal(num / den * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def expected_lines(votings):
    out = {}
    for number, (kind, ballots) in enumerate(votings, start=1):
        if kind != "ELECTRONIC":
            continue
        for club in {c for _, c, _ in ballots}:
            votes = [v if v in ("YES", "NO", "ABSTAIN", "ABSENT") else "OTHER" for _, c, v in ballots if c == club]
            yes, no, abstain = votes.count("YES"), votes.count("NO"), votes.count("ABSTAIN")
            voted = yes + no + abstain
            top = max(yes, no, abstain)
            n_max = [yes, no, abstain].count(top)
            simple = None if voted == 0 else "TIE" if n_max > 1 else ["YES", "NO", "ABSTAIN"][[yes, no, abstain].index(top)]
            cohesion = pct(top, voted)
            strict = simple if simple != "TIE" and cohesion is not None and cohesion > 70 else None
            out[(number, club)] = (yes, no, abstain, voted, len(votes), cohesion, pct(top, len(votes)), n_max, simple, strict)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(voting, min_size=1, max_size=4))
def test_gold_invariants(spark, votings):
    rows = []
    for number, (kind, ballots) in enumerate(votings, start=1):
        votes = [(mp, club, v, None) for mp, club, v in ballots]
        rows.append((f"p/term1_proceeding1_vote{number}.json", dt.datetime(2020, 1, 1), 1, 1, number, 1, None, "t", None,
                     None, kind, None, None, 0, 0, 0, 0, 0, 0, votes))
    docs = silver.latest_documents(spark.createDataFrame(rows, schemas.VOTINGS))
    roster = spark.createDataFrame(
        [("r/term1_mps.json", mp, f"F{mp}", f"L{mp}", None, None, "A", True, "d", 1, None, None, "v", None, 1) for mp in range(1, 6)],
        schemas.ROSTERS,
    )
    g = gold.Gold(gold.electronic_ballots_from_docs(docs), silver.mps(roster))
    lines = g.party_lines.collect()
    got = {
        (r.vote_id, r.club_at_vote): (r.yes_count, r.no_count, r.abstain_count, r.voted_count, r.total_count, r.cohesion_voted,
                                      r.cohesion_all, r.n_max_categories, r.party_line_simple, r.party_line_strict)
        for r in lines
    }
    assert got == expected_lines(votings)
    for r in lines:
        assert r.yes_count + r.no_count + r.abstain_count + r.absent_count + r.present_count + r.other_count == r.total_count
        assert r.present_count == 0
        assert r.cohesion_voted is None or r.cohesion_all <= r.cohesion_voted
        assert r.party_line_strict is None or r.party_line_strict == r.party_line_simple
    n_electronic = sum(len(b) for k, b in votings if k == "ELECTRONIC")
    assert g.loyalty_facts.count() == n_electronic
    for r in g.mp_vs_all_parties.collect():
        assert 0 <= r.n_agree <= r.n_compared <= r.n_votes_total
