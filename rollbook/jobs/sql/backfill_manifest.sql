WITH advertised AS (
    SELECT regexp_extract(url, '^[^?#]*') AS url, federation, seen_at, visit_id
    FROM harvested
    WHERE is_archive
)
SELECT
    url,
    federation,
    min(seen_at) AS first_seen,
    max(seen_at) AS last_seen,
    count(DISTINCT visit_id) AS n_visits,
    url IN (SELECT url FROM portal_archives) AS still_served
FROM advertised
WHERE 'data/downloads/' || regexp_replace(url, '^[^:]+://', '')
    NOT IN (SELECT source_file FROM establishments)
GROUP BY url, federation
