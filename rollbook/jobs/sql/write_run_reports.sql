SELECT
    run_id,
    replace(strftime(started_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
        AS started_at,
    replace(strftime(finished_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
        AS finished_at,
    expected_files,
    processed_files,
    written_rows,
    CASE expected_files
        WHEN 0 THEN 1.0
        ELSE ((20000 * processed_files + expected_files) // (2 * expected_files)) / 10000
    END AS completeness_ratio,
    len(file_reports)::INTEGER AS n_file_reports,
    len(errors)::INTEGER AS n_errors,
    file_reports[1].source_file AS first_source_file
FROM runs
