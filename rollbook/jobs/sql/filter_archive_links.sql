SELECT url, regexp_matches(path, '(?i)_\d{8}_csv\.zip$') AS is_strict, count(*) AS n_anchors
FROM harvested
WHERE is_archive
GROUP BY ALL
