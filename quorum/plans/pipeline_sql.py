"""DuckDB SQL stating the rows written per table and term by the pipeline jobs."""

from quorum.operators.gold_sql import _ELECTRONIC
from quorum.operators.report_sql import _MPS_FULL

_TABLES = (
    _ELECTRONIC
    + ", "
    + _MPS_FULL
    + """,
list_entries AS (
  SELECT term FROM (SELECT term, unnest(map_entries(list_votes)) AS e FROM ballots WHERE list_votes IS NOT NULL)
  WHERE e.value IS NOT NULL
),
agreement AS (
  SELECT DISTINCT m.person_id, eb.term, eb.club_at_vote, pl.club_at_vote AS evaluated_club
  FROM eb JOIN party_lines pl USING (term, sitting, vote_id)
  LEFT JOIN mps m ON m.term = eb.term AND m.mp_id = eb.mp_id
  WHERE pl.party_line_strict IS NOT NULL
),
career AS (
  SELECT DISTINCT person_id, term, mp_id, first_name, last_name, birth_date, voivodeship, education_level,
         profession, number_of_votes, club_end_of_term
  FROM facts
),
silver_counts AS (
  SELECT 'mps' AS table_name, term, count(*) AS n_rows FROM full_mps GROUP BY ALL
  UNION ALL SELECT 'voting_meta', t_term, count(*) FROM docs GROUP BY ALL
  UNION ALL SELECT 'votes', term, count(*) FROM ballots GROUP BY ALL
  UNION ALL SELECT 'votes_on_list', term, count(*) FROM list_entries GROUP BY ALL
),
gold_counts AS (
  SELECT 'party_lines' AS table_name, term, count(*) AS n_rows FROM party_lines GROUP BY ALL
  UNION ALL SELECT 'loyalty_facts', term, count(*) FROM facts GROUP BY ALL
  UNION ALL SELECT 'mp_vs_all_parties', term, count(*) FROM agreement GROUP BY ALL
  UNION ALL SELECT 'mp_career', term, count(*) FROM career GROUP BY ALL
)"""
)

BUILD_SILVER = _TABLES + "\nSELECT table_name, CAST(term AS INT) AS term, n_rows FROM silver_counts"
BUILD_GOLD = _TABLES + "\nSELECT table_name, CAST(term AS INT) AS term, n_rows FROM gold_counts"
RAW_TO_GOLD = (
    _TABLES
    + "\nSELECT table_name, CAST(term AS INT) AS term, n_rows FROM silver_counts"
    + "\nUNION ALL SELECT table_name, CAST(term AS INT) AS term, n_rows FROM gold_counts"
)
