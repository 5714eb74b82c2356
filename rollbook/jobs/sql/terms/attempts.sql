-- Each file report of each run.
SELECT run_id, started_at, finished_at, pos, report.*, coalesce(len(report.errors), 0) > 0 AS failed
FROM (
    SELECT *, generate_subscripts(file_reports, 1) AS pos, unnest(file_reports) AS report FROM runs
)
