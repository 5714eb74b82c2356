SELECT raw_name, snake_name, count(DISTINCT file_id) AS n_files FROM headers GROUP BY ALL
