WITH marked AS (
    SELECT
        source_file,
        EXISTS (
            SELECT 1 FROM attempts AS a
            WHERE failed AND a.source_file = r.source_file
                AND load_time BETWEEN started_at AND finished_at
        ) AS removed
    FROM readings AS r
)
SELECT
    source_file,
    count(*) AS rows_before,
    count(*) FILTER (removed) AS rows_removed,
    count(*) FILTER (NOT removed) AS rows_after
FROM marked
GROUP BY ALL
