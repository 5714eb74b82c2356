WITH months AS (
    SELECT
        date_trunc('month', started_at AT TIME ZONE 'UTC')::DATE AS run_month,
        count(*) AS n_runs,
        count(*) FILTER (processed_files < expected_files) AS n_incomplete,
        sum(written_rows)::BIGINT AS written_rows,
        sum(processed_files) AS processed,
        sum(expected_files) AS expected,
        median((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS median_seconds
    FROM runs
    GROUP BY ALL
)
SELECT
    run_month,
    n_runs,
    n_incomplete,
    written_rows,
    coalesce(processed / nullif(expected, 0), 1) AS completeness,
    coalesce(sum(processed) OVER past / nullif(sum(expected) OVER past, 0), 1) AS completeness_12m,
    median_seconds
FROM months
WINDOW past AS (ORDER BY run_month RANGE INTERVAL 11 MONTH PRECEDING)
