"""DuckDB SQL stating member pair agreement, top-k similar members and similar pairs by brute force."""

from quorum.operators.sql_support import BALLOTS_CTE, LATEST_DOCS_CTE

_CAST = f"""WITH {LATEST_DOCS_CTE}, {BALLOTS_CTE},
cast_ballots AS (
  SELECT term, sitting, vote_id, mp_id, vote_normalized FROM ballots
  WHERE kind = 'ELECTRONIC' AND did_vote AND mp_id IS NOT NULL AND term IS NOT NULL
),
pairs AS (
  SELECT a.term, a.mp_id AS mp_id_a, b.mp_id AS mp_id_b, count(*) AS n_both,
         count(*) FILTER (WHERE a.vote_normalized = b.vote_normalized) AS n_same
  FROM cast_ballots a JOIN cast_ballots b
    ON a.term = b.term AND a.sitting = b.sitting AND a.vote_id = b.vote_id AND a.mp_id < b.mp_id
  GROUP BY ALL
)"""

MEMBER_PAIR_AGREEMENT = (
    _CAST + "\nSELECT term, mp_id_a, mp_id_b, n_both, n_same, n_same::DOUBLE / n_both::DOUBLE * 100.0 AS agreement_pct FROM pairs"
)

MEMBER_SIMILARITY_TOPK = (
    _CAST
    + """,
both_ways AS (
  SELECT term, mp_id_a AS mp_id, mp_id_b AS other_mp_id, n_same::DOUBLE / n_both::DOUBLE * 100.0 AS agreement_pct, n_both
  FROM pairs WHERE n_both >= 50
  UNION ALL
  SELECT term, mp_id_b, mp_id_a, n_same::DOUBLE / n_both::DOUBLE * 100.0, n_both FROM pairs WHERE n_both >= 50
)
SELECT term, mp_id, rank, other_mp_id, agreement_pct, n_both FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY term, mp_id ORDER BY agreement_pct DESC, n_both DESC, other_mp_id) AS INT) AS rank
  FROM both_ways) WHERE rank <= 5"""
)

SIMILAR_MEMBER_PAIRS = (
    _CAST
    + """,
elements AS (SELECT DISTINCT term, sitting, vote_id, mp_id, vote_normalized FROM cast_ballots),
sizes AS (SELECT term, mp_id, count(*) AS n FROM elements GROUP BY ALL),
common AS (
  SELECT a.term, a.mp_id AS mp_id_a, b.mp_id AS mp_id_b, count(*) AS n_common
  FROM elements a JOIN elements b ON a.term = b.term AND a.sitting = b.sitting AND a.vote_id = b.vote_id
    AND a.vote_normalized = b.vote_normalized AND a.mp_id < b.mp_id
  GROUP BY ALL
)
SELECT c.term, c.mp_id_a, c.mp_id_b, c.n_common::DOUBLE / (sa.n + sb.n - c.n_common)::DOUBLE AS jaccard_est
FROM common c JOIN sizes sa ON sa.term = c.term AND sa.mp_id = c.mp_id_a
JOIN sizes sb ON sb.term = c.term AND sb.mp_id = c.mp_id_b
WHERE c.n_common::DOUBLE / (sa.n + sb.n - c.n_common)::DOUBLE >= 0.85"""
)
