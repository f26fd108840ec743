"""DuckDB SQL stating the rows of silver tables, reports, quality checks and summaries."""

from quorum.operators.gold_sql import _ELECTRONIC, CAREER_SELECT
from quorum.operators.sql_support import BALLOTS_CTE, LATEST_DOCS_CTE

_DOCS = f"WITH {LATEST_DOCS_CTE}, {BALLOTS_CTE}"

SILVER_VOTING_META = (
    _DOCS
    + """
SELECT t_term AS term, t_sitting AS sitting, t_vote_id AS vote_id, sittingDay AS sitting_day, date, title, topic,
       description, kind, majorityType AS majority_type, majorityVotes AS majority_vote, yes, no, abstain,
       notParticipating AS not_participating, present, totalVoted AS total_voted
FROM docs"""
)

SILVER_VOTES = (
    _DOCS
    + """
SELECT term, sitting, vote_id, mp_id, club_at_vote, vote_raw, vote_normalized, did_vote FROM ballots"""
)

ATTENDANCE = (
    _ELECTRONIC
    + """
SELECT term, mp_id, first_name, last_name, count(*) AS total_votes,
       count(*) FILTER (WHERE vote_normalized <> 'ABSENT') AS attended
FROM facts GROUP BY ALL"""
)

ROW_COUNT = _ELECTRONIC + "\nSELECT count(*) AS n_rows FROM facts"

CLUB_COHESION_SUMMARY = (
    _ELECTRONIC
    + """
SELECT term, club_at_vote, count(*) AS n_votings,
       count(*) FILTER (WHERE party_line_strict IS NOT NULL) AS n_strict,
       count(*) FILTER (WHERE party_line_simple = 'TIE') AS n_tie,
       count(*) FILTER (WHERE voted_count = 0) AS n_silent,
       avg(cohesion_voted) AS mean_cohesion_voted,
       count(*) FILTER (WHERE party_line_strict IS NOT NULL) / count(*) * 100.0 AS strict_share
FROM party_lines GROUP BY ALL"""
)

CLOSE_VOTINGS = (
    _ELECTRONIC
    + """
SELECT term, sitting, vote_id, sum(yes_count)::BIGINT AS yes_count, sum(no_count)::BIGINT AS no_count,
       (sum(yes_count) - sum(no_count))::BIGINT AS margin,
       count(*) FILTER (WHERE party_line_simple = 'TIE' OR (party_line_strict IS NULL AND voted_count > 0)) AS n_clubs_split
FROM party_lines GROUP BY ALL
HAVING sum(yes_count) + sum(no_count) > 0 AND abs(sum(yes_count) - sum(no_count)) <= 5"""
)

VOTING_TURNOUT = (
    _DOCS
    + """
SELECT t_term AS term, t_sitting AS sitting, t_vote_id AS vote_id, kind,
       coalesce(len(votes), 0)::BIGINT AS n_ballots,
       coalesce(len(list_filter(votes, lambda b: b.vote IN ('YES','NO','ABSTAIN'))), 0)::BIGINT AS n_voted,
       coalesce(len(list_filter(votes, lambda b: b.vote = 'ABSENT')), 0)::BIGINT AS n_absent,
       coalesce(len(list_filter(votes, lambda b: b.vote IS NULL OR b.vote NOT IN ('YES','NO','ABSTAIN','ABSENT'))), 0)::BIGINT AS n_other,
       CASE WHEN coalesce(len(votes), 0) = 0 THEN NULL
            ELSE len(list_filter(votes, lambda b: b.vote IN ('YES','NO','ABSTAIN')))::DOUBLE / len(votes)::DOUBLE * 100.0 END
         AS turnout_pct
FROM docs"""
)

RECONCILE_PUBLISHED_TOTALS = (
    _DOCS
    + """,
counted AS (
  SELECT term, sitting, vote_id, yes, no, abstain, not_participating, total_voted,
         count(*) FILTER (WHERE vote_normalized = 'YES') AS counted_yes,
         count(*) FILTER (WHERE vote_normalized = 'NO') AS counted_no,
         count(*) FILTER (WHERE vote_normalized = 'ABSTAIN') AS counted_abstain,
         count(*) FILTER (WHERE vote_normalized = 'ABSENT') AS counted_absent,
         count(*) FILTER (WHERE did_vote) AS counted_voted
  FROM (SELECT b.*, d.yes, d.no, d.abstain, d.notParticipating AS not_participating, d.totalVoted AS total_voted
        FROM ballots b JOIN docs d ON b.term = d.t_term AND b.sitting = d.t_sitting AND b.vote_id = d.t_vote_id)
  GROUP BY ALL
)
SELECT term, sitting, vote_id, yes, counted_yes, no, counted_no, abstain, counted_abstain,
       not_participating, counted_absent, total_voted, counted_voted
FROM counted
WHERE yes IS DISTINCT FROM counted_yes OR no IS DISTINCT FROM counted_no OR abstain IS DISTINCT FROM counted_abstain
   OR not_participating IS DISTINCT FROM counted_absent OR total_voted IS DISTINCT FROM counted_voted"""
)

TOPIC_SUMMARY = (
    _ELECTRONIC
    + """,
topics AS (SELECT DISTINCT term, sitting, vote_id, topic FROM eb)
SELECT pl.term, t.topic, count(DISTINCT (pl.sitting, pl.vote_id)) AS n_votings, count(*) AS n_club_lines,
       avg(pl.cohesion_voted) AS mean_cohesion_voted
FROM party_lines pl JOIN topics t USING (term, sitting, vote_id) GROUP BY ALL"""
)

UNKNOWN_MEMBERS = (
    _ELECTRONIC
    + """,
all_ballots AS (SELECT * FROM ballots WHERE mp_id IS NOT NULL AND term IS NOT NULL)
SELECT term, mp_id, count(*) AS n_ballots, list_sort(list_distinct(list(club_at_vote))) AS clubs
FROM all_ballots b
WHERE NOT EXISTS (SELECT 1 FROM mps m WHERE m.term = b.term AND m.mp_id = b.mp_id)
GROUP BY ALL"""
)

ROSTER_QUALITY = """
WITH r AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(source_path, '.*term=?([0-9]+)', 1), '') AS INT) AS path_term FROM rosters
)
SELECT path_term AS term, count(*) AS n_entries, count(DISTINCT id) AS n_members,
       count(*) - count(DISTINCT (source_path, id, firstName, lastName, birthDate, birthLocation, club, active,
                                  districtName, districtNum, educationLevel, numberOfVotes, voivodeship, profession, term))
         AS n_repeated,
       count(*) FILTER (WHERE birthDate IS NULL) AS n_no_birth_date,
       count(*) FILTER (WHERE club IS NULL) AS n_no_club,
       count(*) FILTER (WHERE term IS NULL OR term IS DISTINCT FROM path_term) AS n_term_mismatch
FROM r GROUP BY ALL"""

LIST_VOTE_RESULTS = (
    _DOCS
    + """,
entries AS (
  SELECT term, sitting, vote_id, mp_id,
         CASE WHEN regexp_full_match(e.key, '-?[0-9]+') THEN TRY_CAST(e.key AS INT) END AS option_number,
         CASE WHEN e.value IN ('YES','NO','ABSTAIN','ABSENT') THEN e.value ELSE 'OTHER' END AS vote_normalized
  FROM (SELECT *, unnest(map_entries(list_votes)) AS e FROM ballots WHERE kind = 'ON_LIST' AND list_votes IS NOT NULL)
  WHERE e.value IS NOT NULL
)
SELECT term, sitting, vote_id, option_number,
       count(*) FILTER (WHERE vote_normalized = 'YES') AS yes_count,
       count(*) FILTER (WHERE vote_normalized = 'NO') AS no_count,
       count(*) FILTER (WHERE vote_normalized = 'ABSTAIN') AS abstain_count,
       count(DISTINCT mp_id) AS n_members
FROM entries GROUP BY ALL"""
)

PERSON_CAREERS = (
    _ELECTRONIC
    + """
SELECT person_id, count(DISTINCT term) AS n_terms, min(term) AS first_term, max(term) AS last_term,
       list_sort(list_distinct(list(term))) AS terms, list_sort(list_distinct(list(club_end_of_term))) AS clubs,
       count(*) AS n_entries
FROM mps WHERE person_id IS NOT NULL GROUP BY ALL"""
)

_MPS_FULL = """
full_mps AS (
  SELECT sha256(concat_ws('|',
           regexp_replace(regexp_replace(translate(lower(firstName), 'ąćęłńóśźż', 'acelnoszz'), '[^a-z ]', '', 'g'), ' +', ' ', 'g'),
           regexp_replace(regexp_replace(translate(lower(lastName), 'ąćęłńóśźż', 'acelnoszz'), '[^a-z ]', '', 'g'), ' +', ' ', 'g'),
           birthDate)) AS person_id,
         CAST(id AS INT) AS mp_id, firstName AS first_name, lastName AS last_name, birthDate AS birth_date,
         birthLocation AS birth_location, club, active, districtName AS district_name, districtNum AS district_num,
         educationLevel AS education_level, numberOfVotes AS number_of_votes, voivodeship, profession,
         TRY_CAST(nullif(regexp_extract(source_path, '.*term=?([0-9]+)', 1), '') AS INT) AS term
  FROM rosters
)"""

SILVER_MPS = "WITH " + _MPS_FULL + "\nSELECT * FROM full_mps"

SILVER_VOTES_ON_LIST = (
    _DOCS
    + """
SELECT term, sitting, vote_id, mp_id, club_at_vote,
       CASE WHEN regexp_full_match(e.key, '-?[0-9]+') THEN TRY_CAST(e.key AS INT) END AS option_number,
       e.value AS vote_raw,
       CASE WHEN e.value IN ('YES','NO','ABSTAIN','ABSENT') THEN e.value ELSE 'OTHER' END AS vote_normalized,
       coalesce(e.value IN ('YES','NO','ABSTAIN'), false) AS did_vote
FROM (SELECT *, unnest(map_entries(list_votes)) AS e FROM ballots WHERE list_votes IS NOT NULL)
WHERE e.value IS NOT NULL"""
)

LOWEST_ATTENDANCE = (
    ATTENDANCE
    + """
ORDER BY attended ASC, term ASC NULLS FIRST, mp_id ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST
LIMIT 20"""
)

PREVIEW_PARTY_COHESION = (
    _ELECTRONIC
    + """
SELECT term, sitting, vote_id, club_at_vote, cohesion_voted FROM party_lines
ORDER BY term ASC NULLS FIRST, sitting ASC NULLS FIRST, vote_id ASC NULLS FIRST, club_at_vote ASC NULLS FIRST
LIMIT 30"""
)

PREVIEW_VOTED_FACTS = (
    _ELECTRONIC
    + """
SELECT term, sitting, vote_id, mp_id, vote_normalized, party_line_simple FROM facts WHERE did_vote
ORDER BY term ASC NULLS FIRST, sitting ASC NULLS FIRST, vote_id ASC NULLS FIRST, mp_id ASC NULLS FIRST,
         vote_normalized ASC NULLS FIRST, party_line_simple ASC NULLS FIRST
LIMIT 30"""
)

VOTE_LABEL_PROFILE = (
    _DOCS
    + """
SELECT term, kind, vote_raw, vote_normalized, count(*) AS n_ballots,
       count(*) FILTER (WHERE list_votes IS NOT NULL) AS n_with_list
FROM ballots GROUP BY ALL"""
)

LATE_DOCUMENTS = (
    _DOCS
    + """,
timed AS (
  SELECT t_term AS term,
         (epoch_us(fetched_at) - epoch_us(strptime(date, '%Y-%m-%dT%H:%M:%S')))::DOUBLE / 86400e6 AS delay_days
  FROM docs WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT term, count(*) AS n_documents, count(*) FILTER (WHERE delay_days > 30) AS n_late, max(delay_days) AS max_delay_days
FROM timed GROUP BY ALL"""
)

DAILY_PARTICIPATION = (
    _DOCS
    + """
SELECT term, left(date, 10) AS day, count(DISTINCT (sitting, vote_id)) AS n_votings, count(*) AS n_ballots,
       count(*) FILTER (WHERE did_vote) AS n_voted,
       (count(*) FILTER (WHERE did_vote))::DOUBLE / count(*)::DOUBLE * 100.0 AS voted_pct
FROM ballots WHERE kind = 'ELECTRONIC' AND date IS NOT NULL GROUP BY ALL"""
)

CLUB_SWITCHERS = (
    _DOCS
    + ", "
    + _MPS_FULL
    + """,
uses AS (
  SELECT term, mp_id, club_at_vote, min((date, sitting, vote_id)) AS first_use
  FROM ballots WHERE club_at_vote IS NOT NULL AND date IS NOT NULL GROUP BY ALL
),
per_member AS (
  SELECT term, mp_id, count(*) AS n_clubs, list(club_at_vote ORDER BY first_use, club_at_vote) AS clubs
  FROM uses GROUP BY ALL HAVING count(*) >= 2
)
SELECT p.term, p.mp_id, p.n_clubs, p.clubs,
       (SELECT min(club) FROM full_mps m WHERE m.term = p.term AND m.mp_id = p.mp_id) AS club_end_of_term
FROM per_member p"""
)

CLUB_SIZES = (
    _DOCS
    + ", "
    + _MPS_FULL
    + """,
r AS (SELECT term, club, count(DISTINCT mp_id) AS n FROM full_mps GROUP BY ALL),
v AS (SELECT term, club_at_vote AS club, count(DISTINCT mp_id) AS n FROM ballots GROUP BY ALL)
SELECT coalesce(r.term, v.term) AS term, coalesce(r.club, v.club) AS club,
       coalesce(r.n, 0) AS n_roster_members, coalesce(v.n, 0) AS n_voters
FROM r FULL OUTER JOIN v ON r.term IS NOT DISTINCT FROM v.term AND r.club IS NOT DISTINCT FROM v.club"""
)

TOP_REBELS = (
    _ELECTRONIC
    + """,
per_member AS (
  SELECT eb.term, eb.mp_id,
         count(*) FILTER (WHERE eb.did_vote AND pl.party_line_strict IS NOT NULL AND eb.vote_normalized <> pl.party_line_strict) AS n_rebel,
         count(*) FILTER (WHERE eb.did_vote AND pl.party_line_strict IS NOT NULL) AS n_compared
  FROM eb LEFT JOIN party_lines pl USING (term, sitting, vote_id, club_at_vote) GROUP BY ALL
)
SELECT term, rank, mp_id, n_rebel, n_compared FROM (
  SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY n_rebel DESC, mp_id ASC NULLS FIRST) AS INT) AS rank,
         mp_id, n_rebel, n_compared
  FROM per_member WHERE n_rebel > 0) WHERE rank <= 10"""
)

CLUB_PAIR_AGREEMENT = (
    _ELECTRONIC
    + """,
s AS (SELECT * FROM party_lines WHERE party_line_strict IS NOT NULL AND club_at_vote IS NOT NULL)
SELECT a.term, a.club_at_vote AS club_a, b.club_at_vote AS club_b, count(*) AS n_both,
       count(*) FILTER (WHERE a.party_line_strict = b.party_line_strict) AS n_same,
       (count(*) FILTER (WHERE a.party_line_strict = b.party_line_strict))::DOUBLE / count(*)::DOUBLE * 100.0 AS agreement_pct
FROM s a JOIN s b ON a.term = b.term AND a.sitting = b.sitting AND a.vote_id = b.vote_id
     AND a.club_at_vote::BLOB < b.club_at_vote::BLOB
GROUP BY ALL"""
)

MEMBER_LOYALTY_CHANGE = (
    _ELECTRONIC
    + ",\ncareer AS ("
    + CAREER_SELECT
    + """),
picked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id, term ORDER BY n_votes_total DESC, mp_id ASC NULLS LAST) AS rn
    FROM career WHERE person_id IS NOT NULL AND loyalty_simple_voted_pct IS NOT NULL) WHERE rn = 1
)
SELECT person_id, term AS term_from, term_to, pct_from, pct_to, pct_to - pct_from AS change FROM (
  SELECT person_id, term, loyalty_simple_voted_pct AS pct_from,
         lead(term) OVER (PARTITION BY person_id ORDER BY term) AS term_to,
         lead(loyalty_simple_voted_pct) OVER (PARTITION BY person_id ORDER BY term) AS pct_to
  FROM picked) WHERE term_to IS NOT NULL"""
)

DUPLICATE_VOTING_DOCUMENTS = """
SELECT source_path, count(*) AS n_rows, count(DISTINCT fetched_at) AS n_versions,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       count(DISTINCT coalesce(to_json(votes)::VARCHAR, 'null')) > 1 AS ballots_changed
FROM votings GROUP BY ALL HAVING count(*) > 1"""

SITTING_SUMMARY = (
    _DOCS
    + """
SELECT t_term AS term, t_sitting AS sitting, count(*) AS n_votings,
       count(*) FILTER (WHERE kind = 'ELECTRONIC') AS n_electronic,
       min(left(date, 10)) AS first_date, max(left(date, 10)) AS last_date,
       CAST(sum(coalesce(len(votes), 0)) AS BIGINT) AS n_ballots,
       avg(CASE WHEN coalesce(len(votes), 0) = 0 THEN NULL
                ELSE len(list_filter(votes, lambda b: b.vote IN ('YES','NO','ABSTAIN')))::DOUBLE / len(votes)::DOUBLE * 100.0 END)
         AS mean_turnout_pct
FROM docs GROUP BY ALL"""
)
