WITH instants AS (
    SELECT
        *,
        epoch_us(load_time) - epoch_us(lag(load_time) OVER in_time) > 6 * 3600e6 AS after_pause
    FROM (SELECT DISTINCT federation, load_time FROM readings WHERE load_time IS NOT NULL)
    WINDOW in_time AS (PARTITION BY federation ORDER BY load_time)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (after_pause) OVER (PARTITION BY federation ORDER BY load_time) AS session
    FROM instants
)
SELECT
    federation,
    min(load_time) AS session_start,
    max(load_time) AS session_end,
    count(*) AS n_rows,
    count(DISTINCT source_file) AS n_files,
    count(*) - count(id) AS n_without_id
FROM readings JOIN numbered USING (federation, load_time)
GROUP BY federation, session
