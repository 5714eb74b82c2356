WITH layouts AS (
    SELECT
        file_id,
        string_agg(resolved_name, ',' ORDER BY resolved_name) AS names,
        count(column_name) AS n_present
    FROM headers LEFT JOIN source_columns ON resolved_name = column_name
    GROUP BY ALL
)
SELECT
    coalesce(names, '') AS layout,
    count(*) AS n_files,
    coalesce(sum(n_records), 0)::BIGINT AS n_rows,
    count(DISTINCT header_cells) AS n_spellings,
    min(snapshot_period) AS first_period,
    max(snapshot_period) AS last_period,
    (42 - coalesce(max(n_present), 0))::INTEGER AS n_absent
FROM raw_files
LEFT JOIN layouts USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS n_records FROM raw_rows GROUP BY ALL) USING (file_id)
GROUP BY ALL
