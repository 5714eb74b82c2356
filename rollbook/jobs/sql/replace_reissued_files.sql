WITH issues AS (
    SELECT file_id, source_file FROM raw_files
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY staged_at DESC, file_id DESC) = 1
),
staged AS (
    SELECT issues.source_file, count(row_no) AS n_rows, count(DISTINCT id) AS n_ids
    FROM issues LEFT JOIN harmonized USING (file_id)
    GROUP BY ALL
),
stored AS (
    SELECT source_file, count(*) AS n_rows, count(DISTINCT id) AS n_ids
    FROM establishments
    GROUP BY ALL
)
SELECT
    source_file,
    CASE
        WHEN staged.n_rows IS NULL THEN 'kept' WHEN stored.n_rows IS NULL THEN 'added'
        ELSE 'replaced'
    END AS action,
    coalesce(stored.n_rows, 0) AS rows_before,
    coalesce(staged.n_rows, stored.n_rows) AS rows_after,
    coalesce(staged.n_ids, stored.n_ids) AS ids_after
FROM stored FULL JOIN staged USING (source_file)
