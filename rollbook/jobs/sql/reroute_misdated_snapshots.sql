WITH files AS (
    SELECT
        source_file,
        snapshot_period AS old_period,
        regexp_extract(split_part(source_file, '/', -1), '_(\d{8})_', 1) AS d,
        TRY_CAST(d[1:4] || '-' || d[5:6] || '-' || d[7:8] AS DATE) AS year_first,
        TRY_CAST(d[5:8] || '-' || d[3:4] || '-' || d[1:2] AS DATE) AS day_first
    FROM establishments
)
SELECT
    source_file,
    old_period,
    CASE
        WHEN year(year_first) BETWEEN 2000 AND 2030 THEN year_first
        WHEN year(day_first) BETWEEN 2000 AND 2030 THEN day_first
    END AS release_date,
    coalesce(year(release_date)::VARCHAR, old_period) AS new_period,
    new_period <> old_period AS moved,
    count(*) AS n_rows
FROM files
GROUP BY ALL
