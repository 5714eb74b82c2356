-- Each archived run report once.
SELECT DISTINCT * FROM run_reports
