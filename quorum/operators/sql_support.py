"""Helpers for the DuckDB SQL that states what a query returns, used to test the Spark jobs.

The SQL runs over the input tables registered as views under their own names
(`votings`, `rosters`, `landed_files`, `listings`).
"""

from __future__ import annotations


def round2_sql(x: str) -> str:
    """DuckDB expression rounding double `x` half-up to 2 decimals on its exact binary value.

    Rounds the shortest decimal string of `x`, except when that string is exactly a
    midpoint (`d.dd5`) while the double lies below it; the side is decided with an
    exact Veltkamp split, as in the Spark implementation.
    """
    v = f"({x})"
    k = f"CAST(round({v} * 200.0) AS BIGINT)"
    c = f"({v} * 134217729.0)"
    hi = f"({c} - ({c} - {v}))"
    lo = f"({v} - {hi})"
    below = f"(({hi} * 200.0 - CAST({k} AS DOUBLE)) < -({lo} * 200.0))"
    mid = f"regexp_full_match(CAST({v} AS VARCHAR), '[0-9]+\\.[0-9][0-9]5')"
    lower = f"(CAST(({k} - 1) // 2 AS DOUBLE) / 100.0)"
    plain = f"CAST(round(CAST(CAST({v} AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)"
    return f"(CASE WHEN {v} IS NULL THEN NULL WHEN {mid} AND {below} THEN {lower} ELSE {plain} END)"


def pct_sql(num: str, den: str) -> str:
    """DuckDB form of `percentage`: num/den*100 in doubles, exactly rounded; NULL if den is 0."""
    return round2_sql(f"CASE WHEN ({den}) = 0 THEN NULL ELSE CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) * 100.0 END")


# Latest fetch per source path, the voting key cast to int.
LATEST_DOCS_CTE = """
docs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT CAST(term AS INT) AS t_term, CAST(sitting AS INT) AS t_sitting,
           CAST(votingNumber AS INT) AS t_vote_id, *,
           row_number() OVER (PARTITION BY source_path ORDER BY fetched_at DESC) AS rn
    FROM votings) WHERE rn = 1
)"""

# Silver ballots of those documents, with the document header fields the queries need.
BALLOTS_CTE = """
ballots AS (
  SELECT t_term AS term, t_sitting AS sitting, t_vote_id AS vote_id, kind, date, title, topic,
         CAST(b.MP AS INT) AS mp_id, b.club AS club_at_vote, b.vote AS vote_raw,
         CASE WHEN b.vote IN ('YES','NO','ABSTAIN','ABSENT') THEN b.vote ELSE 'OTHER' END AS vote_normalized,
         coalesce(b.vote IN ('YES','NO','ABSTAIN'), false) AS did_vote,
         b.listVotes AS list_votes
  FROM (SELECT *, unnest(votes) AS b FROM docs WHERE votes IS NOT NULL)
)"""
