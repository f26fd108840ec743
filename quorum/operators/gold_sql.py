"""DuckDB SQL stating the rows of the gold tables over the input tables."""

from quorum.operators.sql_support import BALLOTS_CTE, LATEST_DOCS_CTE, pct_sql, round2_sql

_ELECTRONIC = f"""WITH {LATEST_DOCS_CTE}, {BALLOTS_CTE},
eb AS (SELECT * FROM ballots WHERE kind = 'ELECTRONIC'),
tallies AS (
  SELECT term, sitting, vote_id, club_at_vote,
         count(*) FILTER (WHERE vote_normalized = 'YES') AS yes_count,
         count(*) FILTER (WHERE vote_normalized = 'NO') AS no_count,
         count(*) FILTER (WHERE vote_normalized = 'ABSTAIN') AS abstain_count,
         count(*) FILTER (WHERE vote_normalized = 'ABSENT') AS absent_count,
         count(*) FILTER (WHERE vote_normalized = 'PRESENT') AS present_count,
         count(*) FILTER (WHERE vote_normalized = 'OTHER') AS other_count,
         count(*) FILTER (WHERE did_vote) AS voted_count,
         count(*) AS total_count
  FROM eb GROUP BY ALL
),
c AS (
  SELECT *, greatest(yes_count, no_count, abstain_count) AS max_votes FROM tallies
),
c2 AS (
  SELECT *, {pct_sql('max_votes', 'voted_count')} AS cohesion_voted,
         {pct_sql('max_votes', 'total_count')} AS cohesion_all,
         CAST((yes_count = max_votes)::INT + (no_count = max_votes)::INT + (abstain_count = max_votes)::INT AS INT)
           AS n_max_categories
  FROM c
),
party_lines AS (
  SELECT *, CASE WHEN party_line_simple <> 'TIE' AND cohesion_voted > 70 THEN party_line_simple END
              AS party_line_strict
  FROM (SELECT *, CASE WHEN voted_count = 0 THEN NULL WHEN n_max_categories > 1 THEN 'TIE'
                       WHEN yes_count = max_votes THEN 'YES' WHEN no_count = max_votes THEN 'NO'
                       ELSE 'ABSTAIN' END AS party_line_simple FROM c2)
),
mps AS (
  SELECT sha256(concat_ws('|', nn_first, nn_last, birthDate)) AS person_id, CAST(id AS INT) AS mp_id,
         firstName AS first_name, lastName AS last_name, birthDate AS birth_date,
         districtName AS district_name, voivodeship, educationLevel AS education_level,
         profession, numberOfVotes AS number_of_votes, club AS club_end_of_term,
         TRY_CAST(nullif(regexp_extract(source_path, '.*term=?([0-9]+)', 1), '') AS INT) AS term
  FROM (SELECT *,
          regexp_replace(regexp_replace(translate(lower(firstName), 'ąćęłńóśźż', 'acelnoszz'), '[^a-z ]', '', 'g'), ' +', ' ', 'g') AS nn_first,
          regexp_replace(regexp_replace(translate(lower(lastName), 'ąćęłńóśźż', 'acelnoszz'), '[^a-z ]', '', 'g'), ' +', ' ', 'g') AS nn_last
        FROM rosters)
),
facts AS (
  SELECT eb.term, eb.sitting, eb.vote_id, eb.date, eb.title, eb.topic, m.person_id, eb.mp_id,
         m.first_name, m.last_name, m.birth_date, eb.club_at_vote, m.club_end_of_term, m.district_name,
         m.voivodeship, m.education_level, m.profession, m.number_of_votes, eb.vote_normalized, eb.did_vote,
         pl.party_line_simple, pl.party_line_strict, pl.cohesion_voted, pl.cohesion_all,
         CASE WHEN pl.party_line_simple IN ('YES','NO','ABSTAIN') AND eb.did_vote
              THEN eb.vote_normalized = pl.party_line_simple END AS agrees_simple_voted,
         coalesce(pl.party_line_simple IN ('YES','NO','ABSTAIN') AND eb.vote_normalized = pl.party_line_simple, false)
              AS agrees_simple_all,
         CASE WHEN pl.party_line_strict IN ('YES','NO','ABSTAIN') AND eb.did_vote
              THEN eb.vote_normalized = pl.party_line_strict END AS agrees_strict_voted,
         coalesce(pl.party_line_strict IN ('YES','NO','ABSTAIN') AND eb.vote_normalized = pl.party_line_strict, false)
              AS agrees_strict_all
  FROM eb
  LEFT JOIN party_lines pl USING (term, sitting, vote_id, club_at_vote)
  LEFT JOIN mps m ON m.term = eb.term AND m.mp_id = eb.mp_id
)"""

PARTY_LINES = (
    _ELECTRONIC
    + """
SELECT term, sitting, vote_id, club_at_vote, yes_count, no_count, abstain_count, absent_count, present_count,
       other_count, voted_count, total_count, max_votes, cohesion_voted, cohesion_all, n_max_categories,
       party_line_simple, party_line_strict
FROM party_lines"""
)

LOYALTY_FACTS = _ELECTRONIC + "\nSELECT * FROM facts"

MP_VS_ALL_PARTIES = (
    _ELECTRONIC
    + f""",
pairs AS (
  SELECT m.person_id, eb.term, eb.club_at_vote, pl.club_at_vote AS evaluated_club,
         eb.vote_normalized, eb.did_vote, pl.party_line_strict AS line
  FROM eb JOIN party_lines pl USING (term, sitting, vote_id)
  LEFT JOIN mps m ON m.term = eb.term AND m.mp_id = eb.mp_id
  WHERE pl.party_line_strict IS NOT NULL
)
SELECT person_id, term, club_at_vote, evaluated_club,
       count(*) FILTER (WHERE did_vote AND vote_normalized = line) AS n_agree,
       count(*) FILTER (WHERE did_vote) AS n_compared,
       count(*) AS n_votes_total,
       {pct_sql("count(*) FILTER (WHERE did_vote AND vote_normalized = line)", "count(*) FILTER (WHERE did_vote)")}
         AS agreement_pct
FROM pairs GROUP BY ALL"""
)

CAREER_SELECT = f"""
SELECT person_id, term, mp_id, first_name, last_name, birth_date, voivodeship, education_level, profession,
       number_of_votes, club_end_of_term,
       count(*) AS n_votes_total,
       count(*) FILTER (WHERE did_vote) AS n_voted,
       count(*) FILTER (WHERE vote_normalized = 'ABSENT') AS n_absent,
       count(*) FILTER (WHERE vote_normalized = 'PRESENT') AS n_present_no_vote,
       {round2_sql("avg(CAST(agrees_simple_voted AS DOUBLE)) * 100.0")} AS loyalty_simple_voted_pct,
       {round2_sql("avg(CAST(agrees_simple_all AS DOUBLE)) * 100.0")} AS loyalty_simple_all_pct,
       {round2_sql("avg(CAST(agrees_strict_voted AS DOUBLE)) * 100.0")} AS loyalty_strict_voted_pct,
       {round2_sql("avg(CAST(agrees_strict_all AS DOUBLE)) * 100.0")} AS loyalty_strict_all_pct
FROM facts GROUP BY ALL"""

MP_CAREER = _ELECTRONIC + CAREER_SELECT
