SELECT
    url,
    federation,
    min(seen_at) AS first_seen,
    max(seen_at) AS last_seen,
    last(coalesce(link_text, '') ORDER BY seen_at, visit_id, pos) AS link_text
FROM harvested
WHERE is_archive
GROUP BY url, federation
