"""DuckDB SQL stating the results of reports on single members and on corrected or dissenting votes."""

from quorum.operators.gold_sql import _ELECTRONIC, LOYALTY_FACTS, MP_CAREER, MP_VS_ALL_PARTIES
from quorum.operators.report_sql import UNKNOWN_MEMBERS
from quorum.operators.sql_support import BALLOTS_CTE, LATEST_DOCS_CTE

_NORMALISED = "regexp_replace(regexp_replace(translate(lower({}), 'ąćęłńóśźż', 'acelnoszz'), '[^a-z ]', '', 'g'), ' +', ' ', 'g')"

BALLOT_CORRECTIONS = """
WITH versions AS (SELECT source_path, fetched_at, any_value(votes) AS votes FROM votings GROUP BY ALL),
pairs AS (
  SELECT source_path, fetched_at, votes, lag(votes) OVER w AS earlier, row_number() OVER w AS n
  FROM versions WINDOW w AS (PARTITION BY source_path ORDER BY fetched_at)
),
sides AS (
  SELECT source_path, fetched_at, 'after' AS side, unnest(votes) AS b, unnest(range(len(votes))) AS i FROM pairs WHERE n > 1
  UNION ALL
  SELECT source_path, fetched_at, 'before', unnest(earlier), unnest(range(len(earlier))) FROM pairs WHERE n > 1
),
last_ones AS (
  SELECT source_path, fetched_at, side, b.MP AS mp, arg_max(b, i) AS b FROM sides WHERE b.MP IS NOT NULL GROUP BY ALL
),
matched AS (
  SELECT coalesce(x.source_path, y.source_path) AS source_path, coalesce(x.fetched_at, y.fetched_at) AS fetched_at,
         coalesce(x.mp, y.mp) AS mp, x.b AS x, y.b AS y, x.mp IS NULL AS no_x, y.mp IS NULL AS no_y
  FROM (SELECT * FROM last_ones WHERE side = 'before') x
  FULL JOIN (SELECT * FROM last_ones WHERE side = 'after') y
    ON x.source_path = y.source_path AND x.fetched_at = y.fetched_at AND x.mp = y.mp
)
SELECT source_path, fetched_at, CAST(mp AS INT) AS mp_id,
       CASE WHEN no_x THEN 'added' WHEN no_y THEN 'removed' ELSE 'changed' END AS change,
       x.vote AS vote_before, y.vote AS vote_after, x.club AS club_before, y.club AS club_after
FROM matched
WHERE no_x OR no_y OR x.vote IS DISTINCT FROM y.vote OR x.club IS DISTINCT FROM y.club
   OR list_sort(map_entries(x.listVotes)) IS DISTINCT FROM list_sort(map_entries(y.listVotes))"""

IDENTIFY_UNLISTED_MEMBERS = f"""
WITH missing AS (SELECT term, mp_id FROM ({UNKNOWN_MEMBERS})),
good AS (
  SELECT text FROM landed_files
  WHERE json_valid(text) AND NOT suffix(path, '_mps.json') AND text LIKE '%"votes"%'
),
docs AS (
  SELECT CASE WHEN json_type(text, '$.term') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(text, '$.term') AS INT) END AS term,
         unnest(CAST(json_extract(text, '$.votes') AS JSON[])) AS b
  FROM good WHERE json_type(text) = 'OBJECT' AND json_type(text, '$.votes') = 'ARRAY'
),
named AS (
  SELECT term, CAST(b->>'$.MP' AS INT) AS mp_id, b->>'$.firstName' AS first_name, b->>'$.lastName' AS last_name, count(*) AS n_named
  FROM docs WHERE b->>'$.firstName' IS NOT NULL AND b->>'$.lastName' IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT term, mp_id, first_name, last_name, n_named FROM missing LEFT JOIN named USING (term, mp_id)
  QUALIFY row_number() OVER (PARTITION BY term, mp_id ORDER BY n_named DESC, last_name, first_name) = 1
),
listed AS (
  SELECT DISTINCT TRY_CAST(nullif(regexp_extract(source_path, '.*term=?([0-9]+)', 1), '') AS INT) AS other,
         {_NORMALISED.format('firstName')} AS f, {_NORMALISED.format('lastName')} AS l, birthDate
  FROM rosters
)
SELECT term, mp_id, first_name, last_name, coalesce(n_named, 0)::BIGINT AS n_named,
       coalesce((SELECT list_sort(list(DISTINCT sha256(concat_ws('|', f, l, birthDate)))) FROM listed
                 WHERE other <> best.term AND f = {_NORMALISED.format('best.first_name')} AND l = {_NORMALISED.format('best.last_name')}),
                []::VARCHAR[]) AS person_ids
FROM best"""

MEMBER_REPORTS = f"""
WITH career AS ({MP_CAREER}), agreement AS ({MP_VS_ALL_PARTIES}),
pooled AS (
  SELECT person_id, term, evaluated_club AS club, sum(n_agree) / sum(n_compared) * 100 AS pct
  FROM agreement a WHERE evaluated_club IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM agreement o WHERE o.person_id = a.person_id AND o.term = a.term AND o.club_at_vote = a.evaluated_club)
  GROUP BY ALL HAVING sum(n_compared) > 0
),
closest AS (SELECT * FROM pooled QUALIFY row_number() OVER (PARTITION BY person_id, term ORDER BY pct DESC, club) = 1)
SELECT c.person_id, count(DISTINCT c.term) AS n_terms,
       list({{'term': c.term, 'mp_id': mp_id, 'first_name': first_name, 'last_name': last_name, 'club': club_end_of_term,
              'n_votes_total': n_votes_total, 'n_voted': n_voted, 'loyalty_simple_voted_pct': loyalty_simple_voted_pct,
              'closest_other_club': x.club, 'closest_pct': x.pct}} ORDER BY c.term, mp_id) AS terms
FROM career c LEFT JOIN closest x ON x.person_id = c.person_id AND x.term = c.term
WHERE c.person_id IS NOT NULL GROUP BY c.person_id"""

DECISIVE_DISSENT = (
    _ELECTRONIC
    + """,
needed AS (SELECT t_term AS term, t_sitting AS sitting, t_vote_id AS vote_id, title, majorityVotes AS majority_vote FROM docs WHERE kind = 'ELECTRONIC'),
followed AS (
  SELECT term, sitting, vote_id, vote_normalized AS cast_vote, did_vote, club_at_vote IS NOT NULL AND party_line_simple <> 'TIE' AS led, party_line_simple
  FROM eb LEFT JOIN party_lines p USING (term, sitting, vote_id, club_at_vote)
),
sums AS (
  SELECT term, sitting, vote_id, count(*) FILTER (cast_vote = 'YES') AS yes_count,
         count(*) FILTER (did_vote AND CASE WHEN led THEN party_line_simple ELSE cast_vote END = 'YES') AS yes_if_loyal,
         count(*) FILTER (did_vote AND led AND cast_vote <> party_line_simple) AS n_dissenters
  FROM followed GROUP BY ALL
)
SELECT term, sitting, vote_id, title, majority_vote, yes_count, yes_if_loyal, yes_count >= majority_vote AS passed, n_dissenters
FROM sums JOIN needed USING (term, sitting, vote_id)
WHERE majority_vote IS NOT NULL AND (yes_count >= majority_vote) <> (yes_if_loyal >= majority_vote)"""
)

MEMBER_GROUP_REPORT = f"""
WITH facts AS ({LOYALTY_FACTS}),
clubs AS (SELECT term, club_at_vote, avg(agrees_simple_voted::INT) AS share FROM facts GROUP BY ALL),
attributes AS (
  SELECT f.term AS served, mp_id, did_vote, agrees_simple_voted AS flag, share,
         unnest([{{'name': 'voivodeship', 'value': voivodeship}}, {{'name': 'education_level', 'value': education_level}},
                 {{'name': 'profession', 'value': profession}}]) AS a
  FROM facts f JOIN clubs c ON f.term = c.term AND f.club_at_vote IS NOT DISTINCT FROM c.club_at_vote
),
named AS (SELECT *, a.name AS attribute, a.value AS value FROM attributes)
SELECT attribute, value, served AS term, count(DISTINCT (served, mp_id)) FILTER (mp_id IS NOT NULL) AS n_members, count(*) AS n_ballots,
       avg(did_vote::INT) * 100 AS voted_pct, avg(flag::INT) * 100 AS loyalty_pct, avg(share) FILTER (flag IS NOT NULL) * 100 AS expected_pct
FROM named GROUP BY GROUPING SETS ((attribute, value, served), (attribute, value))"""

ROLLCALL_MATRIX = f"""
WITH {LATEST_DOCS_CTE}, {BALLOTS_CTE},
held AS (SELECT DISTINCT term, sitting, vote_id FROM ballots WHERE kind = 'ELECTRONIC'),
labels AS (
  SELECT term, sitting, vote_id, mp_id, CASE WHEN count(DISTINCT vote_normalized) = 1 THEN any_value(vote_normalized) ELSE 'OTHER' END AS label
  FROM ballots WHERE kind = 'ELECTRONIC' AND mp_id IS NOT NULL GROUP BY ALL
),
members AS (SELECT DISTINCT term, mp_id FROM labels)
SELECT term, mp_id, list(label ORDER BY sitting, vote_id) AS votes
FROM members JOIN held USING (term) LEFT JOIN labels USING (term, sitting, vote_id, mp_id) GROUP BY term, mp_id"""

RESTORE_FLATTENED_VOTINGS = r"""
WITH flat AS (
  SELECT path, unnest(regexp_extract(path, 'term([0-9]+)_proceeding([0-9]+)_vote([0-9]+)\.json$', ['term', 'sitting', 'vote_id'])),
         CASE WHEN json_valid(text) AND json_type(text) = 'ARRAY' THEN CAST(text AS JSON[]) END AS items
  FROM landed_files WHERE regexp_matches(path, 'term[0-9]+_proceeding[0-9]+_vote[0-9]+\.json$')
),
files AS (
  SELECT path, term::INT AS term, sitting::INT AS sitting, vote_id::INT AS vote_id, list_filter(items, lambda i: json_type(i) = 'OBJECT') AS items
  FROM flat WHERE items IS NOT NULL
),
votes AS (SELECT path, unnest(items)->>'$.vote' AS vote FROM files),
counts AS (
  SELECT path, count(*) FILTER (vote = 'YES') AS yes, count(*) FILTER (vote = 'NO') AS no, count(*) FILTER (vote = 'ABSTAIN') AS abstain,
         count(*) FILTER (vote = 'ABSENT') AS absent
  FROM votes GROUP BY path
),
headers AS (
  SELECT term, sitting, votingNumber AS vote_id, title, date, kind, true AS found FROM votings
  QUALIFY row_number() OVER (PARTITION BY term, sitting, votingNumber ORDER BY fetched_at DESC, source_path) = 1
),
listed AS (
  SELECT term, sitting, fetched_at, unnest(CASE WHEN json_valid(payload) THEN CAST(payload AS JSON[]) END) AS item
  FROM listings WHERE endpoint = 'votings'
),
titles AS (
  SELECT term, sitting, CAST(item->>'$.votingNumber' AS INT) AS vote_id, item->>'$.title' AS listed_title FROM listed
  WHERE json_type(item, '$.title') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY term, sitting, vote_id ORDER BY fetched_at DESC, listed_title) = 1
)
SELECT path, term, sitting, vote_id, CASE WHEN found THEN 'votings' WHEN listed_title IS NOT NULL THEN 'listings' ELSE 'none' END AS header_source,
       CASE WHEN found THEN title ELSE listed_title END AS title, date, kind, len(items) AS n_ballots, coalesce(yes, 0) AS yes, coalesce(no, 0) AS no,
       coalesce(abstain, 0) AS abstain, coalesce(absent, 0) AS not_participating, coalesce(yes + no + abstain, 0) AS total_voted
FROM files LEFT JOIN counts USING (path) LEFT JOIN headers USING (term, sitting, vote_id) LEFT JOIN titles USING (term, sitting, vote_id)"""
