WITH RECURSIVE keyed AS (
    SELECT id, phone AS key FROM readings WHERE id IS NOT NULL
    UNION
    SELECT id, nullif(upper(trim(regexp_replace(correoelec, '[\t-\r\x{85}\pZ]+', ' ', 'g'))), '')
    FROM readings
    WHERE id IS NOT NULL AND contains(correoelec, '@')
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
members AS (SELECT id, min(origin) AS network_id FROM reached GROUP BY id)
SELECT *, count(*) OVER (PARTITION BY network_id) AS n_ids FROM members
