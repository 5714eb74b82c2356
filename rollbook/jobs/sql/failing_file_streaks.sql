WITH ordered AS (
    SELECT
        *,
        row_number() OVER in_time AS attempt_no,
        count(*) FILTER (NOT failed) OVER in_time AS successes
    FROM (
        SELECT *, regexp_replace(source_file, '^(data/downloads/|https://)', '') AS file
        FROM attempts
        WHERE source_file IS NOT NULL
    )
    WINDOW in_time AS (PARTITION BY file ORDER BY started_at, run_id, pos)
)
SELECT
    file,
    count(*) AS n_attempts,
    count(*) FILTER (failed) AS n_failures,
    max(streak) AS longest_streak,
    last(streak ORDER BY attempt_no) AS open_streak,
    max(started_at) FILTER (failed) AS last_failed_at,
    last(errors[1] ORDER BY attempt_no) FILTER (failed) AS last_error
FROM (SELECT *, count(*) FILTER (failed) OVER (PARTITION BY file, successes) AS streak FROM ordered)
GROUP BY file
HAVING bool_or(failed)
