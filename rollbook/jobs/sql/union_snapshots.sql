SELECT
    snapshot_period,
    count(*) AS n_rows,
    count(*) FILTER (is_staged) AS n_staged,
    count(DISTINCT id) AS n_ids
FROM (
    SELECT snapshot_period, id, false AS is_staged FROM establishments
    UNION ALL SELECT snapshot_period, id, true FROM harmonized
)
GROUP BY ALL
