SELECT
    resolved_name,
    coalesce(cell, '(absent)') AS token,
    count(*) AS n_cells,
    count(DISTINCT file_id) AS n_files,
    count(*) / max(n_all) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY resolved_name) AS n_all FROM staged_cells)
WHERE value IS NULL AND resolved_name IS NOT NULL
GROUP BY ALL
