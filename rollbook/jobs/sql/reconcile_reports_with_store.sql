SELECT
    source_file,
    coalesce(reported, 0)::BIGINT AS reported_rows,
    coalesce(held, 0) AS stored_rows,
    CASE sign(stored_rows - reported_rows)
        WHEN 0 THEN 'match' WHEN 1 THEN 'unreported' ELSE 'lost'
    END AS status
FROM (SELECT source_file, sum(written_rows) AS reported FROM attempts GROUP BY ALL)
FULL JOIN (SELECT source_file, count(*) AS held FROM establishments GROUP BY ALL)
    USING (source_file)
WHERE source_file IS NOT NULL AND (reported_rows <> 0 OR stored_rows <> 0)
