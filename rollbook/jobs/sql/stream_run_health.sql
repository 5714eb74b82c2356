SELECT
    (day - to_days(back::INTEGER)) AT TIME ZONE 'UTC' AS window_start,
    count(*) AS n_runs,
    sum(expected_files)::BIGINT AS expected_files,
    sum(processed_files)::BIGINT AS processed_files,
    sum(written_rows)::BIGINT AS written_rows,
    count(*) - count(finished_at) AS n_unfinished,
    10 * sum(processed_files) < 9 * sum(expected_files) AS alert
FROM (
    SELECT *, date_trunc('day', started_at AT TIME ZONE 'UTC') AS day, unnest(range(7)) AS back
    FROM runs
)
GROUP BY window_start
