SELECT
    snapshot_period,
    key AS extra_name,
    count(*) AS n_rows,
    count(*) FILTER (text <> '') AS n_filled,
    count(DISTINCT source_file) AS n_files
FROM establishments LEFT JOIN overflow_entries USING (raw_extra_json)
WHERE raw_extra_json NOT SIMILAR TO '\s*\{\s*\}\s*'
GROUP BY ALL
