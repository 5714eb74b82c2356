SELECT
    file_id,
    snapshot_period,
    coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (kind = 'missing'), '')
        AS missing_required,
    coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (kind = 'unknown'), '')
        AS unknown_columns,
    (count(*) FILTER (kind = 'missing'))::INTEGER AS n_missing,
    (count(*) FILTER (kind = 'unknown'))::INTEGER AS n_unknown
FROM raw_files LEFT JOIN findings USING (file_id)
GROUP BY ALL
