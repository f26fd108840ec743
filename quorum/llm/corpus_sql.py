"""SQL (DuckDB) that states the results of corpus jobs, for comparison in tests."""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
),
texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
words AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w, min(doc_id) OVER (PARTITION BY text) AS first_id FROM texts),
fails AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
        (CASE WHEN len(w) < 200 THEN 'A' ELSE '' END)
        || (CASE WHEN 100 * len(list_distinct(w)) < 50 * len(w) THEN 'B' ELSE '' END)
        || (CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text) THEN 'C' ELSE '' END)
        || (CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END)
        || (CASE WHEN doc_id > first_id THEN 'E' ELSE '' END) AS fails
    FROM words LEFT JOIN labels USING (doc_id)
),
cells AS (SELECT part, fails, good, toxic, count(*) AS n FROM fails GROUP BY ALL),
steps AS (
    SELECT part, filter_order, s AS step, substr(filter_order, s, 1) AS own, n, good, toxic, fails,
        contains(fails, substr(filter_order, s, 1)) AS hit,
        len(translate(fails, substr(filter_order, 1, s - 1), '')) < len(fails) AS gone
    FROM cells, orders, (SELECT unnest(range(1, 6)) AS s)
),
counts AS (
    SELECT part, filter_order, step::INT AS step, own,
        coalesce(sum(n) FILTER (NOT gone AND NOT hit), 0)::BIGINT AS kept,
        coalesce(sum(n) FILTER (hit AND NOT gone), 0)::BIGINT AS removed,
        coalesce(sum(n) FILTER (hit AND gone), 0)::BIGINT AS redundant,
        coalesce(sum(n) FILTER (fails = own), 0)::BIGINT AS unique_fails,
        coalesce(sum(n) FILTER (hit AND NOT gone AND good), 0)::BIGINT AS good_lost,
        coalesce(sum(n) FILTER (hit AND NOT gone AND toxic), 0)::BIGINT AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley
FROM counts
"""
