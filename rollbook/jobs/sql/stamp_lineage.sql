SELECT
    file_id, snapshot_period, source_file, federation, schema_version, extraction_ts,
    count(*) AS n_rows
FROM harmonized
GROUP BY ALL
