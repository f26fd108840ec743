"""A small hand-made parliament: five roster members, five votings of one sitting.

All names and values are made up for the tests.  Member 3 changes club after
voting 1; member 6 has no club and is missing from the roster.
"""

from __future__ import annotations

import datetime as dt

from quorum import schemas

FETCHED = dt.datetime(2020, 1, 2, 3, 4, 5)

ROSTER = [
    (1, "Łucja", "Żółć-Nowak", "1970-01-02", "A"),
    (2, "Jan", "Kowal", "1965-03-04", "A"),
    (3, "Ewa", "Lis", "1980-05-06", "B"),
    (4, "Olaf", "Müller", None, "B"),
    (5, "Iga", "Bąk", "1990-07-08", "B"),
]

VOTINGS = {
    1: ("ELECTRONIC", [(1, "A", "YES"), (2, "A", "YES"), (3, "A", "NO"), (4, "B", "NO"), (5, "B", "NO"), (6, None, "YES")]),
    2: ("ELECTRONIC", [(1, "A", "YES"), (2, "A", "NO"), (3, "B", "YES"), (4, "B", "YES"), (5, "B", "PRESENT"), (6, None, "ABSENT")]),
    3: ("ELECTRONIC", [(1, "A", "ABSENT"), (2, "A", None), (3, "B", "ABSTAIN"), (4, "B", "ABSTAIN"), (5, "B", "ABSENT")]),
    4: (
        "ON_LIST",
        [(1, "A", "LIST", {"1": "YES", "2": "NO"}), (2, "A", "ABSENT"), (4, "B", "LIST", {"2": "YES", "3": None}), (5, "B", "LIST", {})],
    ),
    5: ("ELECTRONIC", []),
}


def roster_rows(term: int = 9):
    path = f"raw/mps/{term}/term{term}_mps.json"
    return [
        (path, mp, first, last, birth, None, club, True, "Okręg", 1, None, None, "mazowieckie", None, None)
        for mp, first, last, birth, club in ROSTER
    ]


def voting_rows(term: int = 9, sitting: int = 1):
    rows = []
    for number, (kind, ballots) in VOTINGS.items():
        votes = [(b[0], b[1], b[2], b[3] if len(b) > 3 else None) for b in ballots]
        path = f"raw/votings/{term}/proceeding/term{term}_proceeding{sitting}_vote{number}.json"
        rows.append(
            (path, FETCHED, term, sitting, number, 1, f"2020-01-0{number}T10:00:00", f"title {number}", f"topic {number}",
             None, kind, None, None, 0, 0, 0, 0, 0, 0, votes)
        )
    return rows


def frames(spark, term: int = 9):
    rosters = spark.createDataFrame(roster_rows(term), schemas.ROSTERS)
    votings = spark.createDataFrame(voting_rows(term), schemas.VOTINGS)
    return votings, rosters
