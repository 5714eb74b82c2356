-- What each table holds after the staged records are appended to an empty store.
SELECT table_name, count(*) AS n_rows, count(DISTINCT source_file) AS n_files
FROM harmonized JOIN period_tables USING (snapshot_period)
GROUP BY ALL
