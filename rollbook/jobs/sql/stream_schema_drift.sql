SELECT
    kind,
    column_name,
    count(*) AS n_files,
    first(file_id ORDER BY staged_at, file_id) AS first_file_id,
    min(staged_at) AS first_staged_at,
    max(staged_at) AS last_staged_at
FROM findings JOIN raw_files USING (file_id)
GROUP BY ALL
