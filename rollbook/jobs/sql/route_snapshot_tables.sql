SELECT
    table_name,
    count(*) AS n_rows,
    string_agg(DISTINCT snapshot_period, '|' ORDER BY snapshot_period) AS periods
FROM establishments JOIN period_tables USING (snapshot_period)
GROUP BY ALL
