WITH RECURSIVE keyed AS (
    SELECT DISTINCT
        id,
        year,
        nullif(upper(trim(regexp_replace(clee, '[\t-\r\x{85}\pZ]+', ' ', 'g'))), '') AS key
    FROM readings
    WHERE id IS NOT NULL
),
links AS (
    SELECT id, min(id) OVER (PARTITION BY key) AS hub FROM keyed WHERE key IS NOT NULL
),
edges AS (SELECT id, hub AS other FROM links UNION SELECT hub, id FROM links),
reached AS (
    SELECT DISTINCT id, id AS origin FROM keyed
    UNION
    SELECT other, origin FROM reached JOIN edges USING (id) WHERE origin < other
),
members AS (SELECT id, min(origin) AS identity_id FROM reached GROUP BY id)
SELECT id, identities.*
FROM members
JOIN (
    SELECT identity_id, count(DISTINCT id) AS n_ids, min(year) AS first_year, max(year) AS last_year
    FROM members JOIN keyed USING (id)
    GROUP BY ALL
) AS identities USING (identity_id)
