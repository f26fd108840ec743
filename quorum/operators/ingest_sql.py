"""DuckDB SQL stating the results of the ingest jobs over `listings`, `votings`, `rosters` and `landed_files`."""

_EXPECTED_CTES = """
items AS (
  SELECT endpoint, term, sitting,
         unnest(CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY' THEN from_json(payload, '["JSON"]') END) AS item
  FROM listings
),
numbers AS (
  SELECT endpoint, term, sitting,
         CASE endpoint WHEN 'terms' THEN json_extract(item, '$.num') WHEN 'proceedings' THEN json_extract(item, '$.number')
                       ELSE json_extract(item, '$.votingNumber') END AS n_json
  FROM items
),
listed AS (
  SELECT endpoint, term, sitting, CAST(CAST(n_json AS BIGINT) AS INT) AS n
  FROM numbers WHERE json_type(n_json) IN ('BIGINT', 'UBIGINT')
),
listed_terms AS (SELECT DISTINCT n AS term FROM listed WHERE endpoint = 'terms'),
listed_sittings AS (
  SELECT DISTINCT term, n AS sitting FROM listed
  WHERE endpoint = 'proceedings' AND term IN (SELECT term FROM listed_terms)
),
listed_votings AS (
  SELECT DISTINCT l.term, l.sitting, l.n AS vote_id FROM listed l
  JOIN listed_sittings s ON l.term = s.term AND l.sitting = s.sitting
  WHERE l.endpoint = 'votings'
),
expected AS (
  SELECT 'roster' AS kind, term, CAST(NULL AS INT) AS sitting, CAST(NULL AS INT) AS vote_id FROM listed_terms
  UNION SELECT 'voting', term, sitting, vote_id FROM listed_votings
),
paths AS (
  SELECT source_path AS path FROM votings UNION ALL SELECT source_path FROM rosters UNION ALL SELECT path FROM landed_files
),
names AS (SELECT regexp_extract(path, '([^/]*)$', 1) AS name FROM paths),
stored AS (
  SELECT DISTINCT 'voting' AS kind,
         TRY_CAST(regexp_extract(name, '^term([0-9]+)_proceeding([0-9]+)_vote([0-9]+)\\.json$', 1) AS INT) AS term,
         TRY_CAST(regexp_extract(name, '^term([0-9]+)_proceeding([0-9]+)_vote([0-9]+)\\.json$', 2) AS INT) AS sitting,
         TRY_CAST(regexp_extract(name, '^term([0-9]+)_proceeding([0-9]+)_vote([0-9]+)\\.json$', 3) AS INT) AS vote_id
  FROM names WHERE regexp_full_match(name, 'term[0-9]+_proceeding[0-9]+_vote[0-9]+\\.json')
  UNION
  SELECT DISTINCT 'roster', TRY_CAST(regexp_extract(name, '^term([0-9]+)_mps\\.json$', 1) AS INT), NULL, NULL
  FROM names WHERE regexp_full_match(name, 'term[0-9]+_mps\\.json')
),
flagged AS (
  SELECT e.*, EXISTS (
    SELECT 1 FROM stored s WHERE s.kind = e.kind AND s.term IS NOT DISTINCT FROM e.term
      AND s.sitting IS NOT DISTINCT FROM e.sitting AND s.vote_id IS NOT DISTINCT FROM e.vote_id) AS is_stored
  FROM expected e
)"""

EXPECTED_DOCUMENTS = "WITH " + _EXPECTED_CTES + "\nSELECT kind, term, sitting, vote_id FROM expected"

PENDING_DOCUMENTS = "WITH " + _EXPECTED_CTES + "\nSELECT kind, term, sitting, vote_id FROM flagged WHERE NOT is_stored"

INGEST_PROGRESS = (
    "WITH "
    + _EXPECTED_CTES
    + """
SELECT term, sitting, count(*) AS n_listed, count(*) FILTER (WHERE is_stored) AS n_skipped,
       count(*) FILTER (WHERE NOT is_stored) AS n_pending
FROM flagged WHERE kind = 'voting' GROUP BY ALL"""
)

_TRIAGE_CTE = """
triaged AS (
  SELECT path, text, size_bytes, landed_at,
         CASE WHEN text IS NULL OR NOT json_valid(text) THEN 'invalid_json'
              WHEN json_type(text) = 'OBJECT' AND json_exists(text, '$.votes') THEN 'processed'
              WHEN json_type(text) IN ('OBJECT', 'ARRAY', 'VARCHAR') THEN 'no_votes_key'
              ELSE 'error' END AS status
  FROM landed_files
)"""

TRIAGE_DOCUMENTS = "WITH " + _TRIAGE_CTE + "\nSELECT path, status FROM triaged"

PARSE_LANDED_VOTINGS = (
    "WITH "
    + _TRIAGE_CTE
    + """
SELECT path,
       CASE WHEN json_type(text, '$.term') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(text, '$.term') AS BIGINT) END AS term,
       CASE WHEN json_type(text, '$.sitting') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(text, '$.sitting') AS BIGINT) END AS sitting,
       CASE WHEN json_type(text, '$.votingNumber') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(text, '$.votingNumber') AS BIGINT) END
         AS voting_number,
       json_extract_string(text, '$.kind') AS kind,
       CASE WHEN json_type(text, '$.votes') = 'ARRAY' THEN CAST(json_array_length(text, '$.votes') AS INT) END AS n_ballots
FROM triaged WHERE status = 'processed' AND NOT suffix(path, '_mps.json')"""
)

PARSE_LANDED_ROSTERS = """
WITH elements AS (
  SELECT TRY_CAST(nullif(regexp_extract(path, '.*term=?([0-9]+)', 1), '') AS INT) AS term,
         unnest(from_json(text, '["JSON"]')) AS e
  FROM landed_files
  WHERE suffix(path, '_mps.json') AND json_valid(text) AND json_type(text) = 'ARRAY'
)
SELECT term, TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS id,
       json_extract_string(e, '$.firstName') AS firstName, json_extract_string(e, '$.lastName') AS lastName,
       json_extract_string(e, '$.birthDate') AS birthDate, json_extract_string(e, '$.club') AS club
FROM elements WHERE json_type(e) = 'OBJECT'"""

MERGE_LANDED_VOTINGS = (
    "WITH "
    + _TRIAGE_CTE
    + """,
landed AS (
  SELECT CASE WHEN json_type(text, '$.term') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(text, '$.term') AS INT) END AS term,
         CASE WHEN json_type(text, '$.sitting') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(text, '$.sitting') AS INT) END AS sitting,
         CASE WHEN json_type(text, '$.votingNumber') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(text, '$.votingNumber') AS INT) END
           AS vote_id,
         'landed_files' AS source, landed_at AS version_at,
         CASE WHEN json_type(text, '$.votes') = 'ARRAY' THEN CAST(json_array_length(text, '$.votes') AS INT) END AS n_ballots,
         0 AS priority
  FROM triaged WHERE status = 'processed' AND NOT suffix(path, '_mps.json')
),
candidates AS (
  SELECT CAST(term AS INT) AS term, CAST(sitting AS INT) AS sitting, CAST(votingNumber AS INT) AS vote_id,
         'votings' AS source, fetched_at AS version_at, CAST(len(votes) AS INT) AS n_ballots, 1 AS priority
  FROM votings
  UNION ALL SELECT * FROM landed
)
SELECT term, sitting, vote_id, source, version_at, n_ballots FROM (
  SELECT *, row_number() OVER (PARTITION BY term, sitting, vote_id
                               ORDER BY version_at DESC, priority ASC, n_ballots DESC NULLS LAST) AS rn
  FROM candidates WHERE term IS NOT NULL AND sitting IS NOT NULL AND vote_id IS NOT NULL
) WHERE rn = 1"""
)

LAND_RAW_DOCUMENTS = """
SELECT TRY_CAST(nullif(regexp_extract(path, '.*term=?([0-9]+)', 1), '') AS INT) AS term,
       count(*) AS n_files, CAST(coalesce(sum(octet_length(encode(text))), 0) AS BIGINT) AS n_bytes
FROM landed_files GROUP BY ALL"""

STREAM_LANDING_TRIAGE = (
    "WITH "
    + _TRIAGE_CTE
    + """
SELECT CAST(landed_at AS DATE) AS day, status, count(*) AS n_files, CAST(sum(size_bytes) AS BIGINT) AS n_bytes
FROM triaged GROUP BY ALL"""
)
