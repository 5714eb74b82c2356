SELECT
    snapshot_period,
    federation,
    count(*) AS n_rows,
    count(DISTINCT id) AS n_ids,
    count(DISTINCT source_file) AS n_files,
    count(DISTINCT (source_file, extraction_ts)) AS n_loads
FROM establishments
GROUP BY ALL
